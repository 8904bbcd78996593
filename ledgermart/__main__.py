"""Entry point for ``python -m ledgermart`` and for spark-submit."""

from ledgermart.cli import main

if __name__ == "__main__":
    main()

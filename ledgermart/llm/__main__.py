"""Run a text job over a corpus folder, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ledgermart.llm import jobs
from ledgermart.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.chat_examples,
        jobs.simhash_near_duplicates,
        jobs.embedding_near_duplicates,
        jobs.document_languages,
        jobs.benchmark_contamination,
        jobs.url_verdicts,
        jobs.archived_pages,
        jobs.source_mixture,
        jobs.language_model_scores,
        jobs.repeated_passages,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in ``argv``, reusing the active Spark session if there is one."""
    parser = argparse.ArgumentParser("ledgermart.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--corpus", required=True, help="folder with each table as <name>.parquet"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.job)
    JOBS[args.job](spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()

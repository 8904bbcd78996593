"""Build, maintain and analyse the transaction fact table of a mobile-wallet warehouse on Spark."""

"""Storage layer: checkpoints and versioned Parquet tables with atomic commits."""

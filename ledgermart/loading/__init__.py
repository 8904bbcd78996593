"""Fact table loading: full builds, incremental loads, restatements and summaries."""

"""End-to-end runs: forecast, raw extract, incremental loads and the job table."""

"""Multi-job pipelines: nightly housekeeping, end-of-day close, full replay and reporting."""

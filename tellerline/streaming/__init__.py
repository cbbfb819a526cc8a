"""Streaming jobs that process a feed as its files arrive.

Each takes ``(spark, source, target)`` like a batch job, processes the files added since its last
run and returns the resulting state. With ``poll_seconds``, it keeps running instead. Each
micro-batch is one atomic commit to the target, so processing is exactly-once across restarts.

A ``.sql`` file next to a job is an independent DuckDB reference query for its final result.
"""

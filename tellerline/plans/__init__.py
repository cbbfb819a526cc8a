"""Batch jobs that read tables, call operators and write the results.

Every job takes ``(spark, source)``, where ``source`` is a directory of ``<table>.parquet`` exports
or the target of earlier jobs. Jobs that modify tables also take a ``target`` directory and are safe
to interrupt and restart (see ``sources.books``). Without a target they write to a scratch directory.

A ``.sql`` file next to a job is an independent reference implementation in DuckDB SQL. The tests
compare each job's output against it.
"""

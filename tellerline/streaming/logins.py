"""Streaming jobs for login attempts. Passwords are hashed on read, and state stores only ids.

Late attempts must always be counted, so there is no watermark.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerline.functions.dates import TIMESTAMP, whole_seconds
from tellerline.functions.outcomes import accepted
from tellerline.operators import bursts, users
from tellerline.scale.joins import lookup
from tellerline.scale.scratch import pin
from tellerline.sources.books import Books, Step
from tellerline.sources.schema import TOMBSTONE_COLUMN, Field, Table
from tellerline.sources.tables import USER_REQUESTS, USERS
from tellerline.streaming.runner import deduplicate_stream, run_stream

LOGIN_STATS = Table(
    "login_tallies",
    (
        Field("user_id", "bigint"),
        Field("last_success_seq", "bigint"),
        Field("last_success", TIMESTAMP),
        Field("successes", "bigint"),
        Field("failures", "bigint"),
    ),
    starts_empty=True,
)

# Short bursts are stored too, since a late attempt may extend one or merge two.
LOGIN_BURSTS = Table(
    "failed_login_bursts",
    (
        Field("username", "string"),
        Field("first_ts", TIMESTAMP),
        Field("last_ts", TIMESTAMP),
        Field("failures", "bigint"),
        Field("known_user", "boolean"),
    ),
    key_length=2,
    starts_empty=True,
)


def stream_last_login(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Incrementally update last login times and attempt counts, and return them for every user."""
    store = Books(spark, source, target)

    def process_batch(step: Step, batch: DataFrame) -> None:
        attempts = users.validate_logins(store.read(USERS), batch).filter(
            F.isnotnull("user_id")
        )
        batch_stats = _aggregate_login_stats(
            attempts.select(
                "user_id",
                F.when(accepted(), F.col("seq")).alias("last_success_seq"),
                whole_seconds("ts").alias("last_success"),
                accepted().cast("bigint").alias("successes"),
                (~accepted()).cast("bigint").alias("failures"),
            )
        )
        existing_stats = store.read(LOGIN_STATS).join(
            batch_stats, "user_id", "left_semi"
        )
        stats = pin(
            _aggregate_login_stats(batch_stats.unionByName(existing_stats))
        ).frame
        user_updates = store.read(USERS).join(
            stats.filter(F.isnotnull("last_success")), "user_id"
        )
        user_updates = user_updates.filter("last_login IS DISTINCT FROM last_success")
        step.patch(LOGIN_STATS, stats)
        step.patch(USERS, user_updates.withColumn("last_login", F.col("last_success")))

    run_stream(
        store,
        "stream_last_login",
        _stream_login_attempts(store, files_per_batch),
        process_batch,
        poll_seconds,
    )
    return (
        store.read(USERS)
        .join(store.read(LOGIN_STATS), "user_id", "left")
        .select("user_id", "last_login", "successes", "failures")
        .fillna(0, ["successes", "failures"])
    )


def stream_failed_login_bursts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    gap_minutes: int = 10,
    min_failures: int = 5,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Sessionize failed logins by username and return bursts long enough to suggest brute force."""
    store = Books(spark, source, target)

    def process_batch(step: Step, batch: DataFrame) -> None:
        new_spans = bursts.failure_spans(
            users.validate_logins(store.read(USERS), batch)
        )
        affected_usernames = new_spans.select("username").distinct()
        existing = lookup(
            store.read(LOGIN_BURSTS), affected_usernames, "username", "left_semi"
        )
        merged = bursts.merge_bursts(
            new_spans.unionByName(existing), timedelta(minutes=gap_minutes)
        )
        merged = pin(merged).frame
        deletes = existing.join(merged, LOGIN_BURSTS.key_columns, "left_anti")
        upserts = merged.subtract(existing).withColumn(TOMBSTONE_COLUMN, F.lit(False))
        step.patch(
            LOGIN_BURSTS,
            upserts.unionByName(deletes.withColumn(TOMBSTONE_COLUMN, F.lit(True))),
        )

    attempts = _stream_login_attempts(store, files_per_batch)
    run_stream(
        store, "stream_failed_login_bursts", attempts, process_batch, poll_seconds
    )
    return store.read(LOGIN_BURSTS).filter(F.col("failures") >= min_failures)


def _stream_login_attempts(store: Books, files_per_batch: int | None) -> DataFrame:
    requests = store.stream(USER_REQUESTS, files_per_batch)
    return deduplicate_stream(
        users.filter_login_attempts(requests).filter(F.isnotnull("username")), "seq"
    )


def _aggregate_login_stats(stats: DataFrame) -> DataFrame:
    return stats.groupBy("user_id").agg(
        F.max("last_success_seq").alias("last_success_seq"),
        F.max_by("last_success", "last_success_seq").alias("last_success"),
        F.sum("successes").alias("successes"),
        F.sum("failures").alias("failures"),
    )

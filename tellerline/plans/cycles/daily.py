"""Daily pipelines. Each stage commits independently, and a restart resumes after the last commit."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerline.functions.dates import timestamp_literal
from tellerline.operators.transfers import count_outcomes_by_source
from tellerline.plans.clients import vip
from tellerline.plans.rates import quotes
from tellerline.plans.transfers import settlement
from tellerline.plans.users import housekeeping
from tellerline.policy import DEFAULT_RUN_TIME
from tellerline.scale.joins import union_all
from tellerline.sources.books import Books
from tellerline.sources.tables import (
    ACCOUNTS,
    CHANGE_REQUESTS,
    PASSWORD_NOTICES,
    TRANSFER_REQUESTS,
    USER_ARCHIVE,
    USERS,
)


def nightly_housekeeping(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Archive inactive users, flag password expiry for the remaining users and promote VIP clients.

    Returns the actions taken.
    """
    store = Books(spark, source, target)
    housekeeping.archive(store, run_time)
    housekeeping.commit_password_notices(store, run_time)
    promoted = store.run_once("promote_vip_clients", run_time, vip.promote).filter(
        "promoted"
    )

    archive = store.read(USER_ARCHIVE)
    archived = archive.filter(F.col("archive_date") == timestamp_literal(run_time))
    notices = store.read(PASSWORD_NOTICES).filter(
        F.col("notification_date") == timestamp_literal(run_time)
    )
    user_clients = union_all(
        df.select("user_id", "client_id") for df in (store.read(USERS), archive)
    )
    actions = (
        ("archive", archived, "user_id"),
        ("password_notice", notices.join(user_clients, "user_id"), "user_id"),
        ("vip_promotion", promoted, "client_id"),
    )
    return union_all(
        df.select(
            F.lit(action).alias("action"),
            F.col(id_column).alias("subject_id"),
            "client_id",
        )
        for action, df, id_column in actions
    )


def end_of_day_close(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Upsert rates, settle transfers and recompute statuses. Returns a daily summary per client."""
    store = Books(spark, source, target)
    quotes.upsert(store)
    settled = settlement.settle(store)
    idempotency_key = f"{run_time} {store.delivery(CHANGE_REQUESTS, TRANSFER_REQUESTS)}"
    statuses = store.run_once(
        "recompute_vip_status",
        idempotency_key,
        lambda s: vip.recompute_statuses(s, run_time),
    )

    request_counts = (
        count_outcomes_by_source(settled)
        .join(store.read(ACCOUNTS), "account_id")
        .groupBy("client_id")
        .agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
    )
    return (
        statuses.join(request_counts, "client_id", "left")
        .fillna(0, ["accepted", "rejected"])
        .select("client_id", "accepted", "rejected", "total_bgn", "status")
    )

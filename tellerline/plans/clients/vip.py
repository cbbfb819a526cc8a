"""Jobs that value client accounts and update VIP status."""

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerline.functions.dates import daily_timestamps
from tellerline.operators import vip
from tellerline.policy import DEFAULT_RUN_TIME, VIP_THRESHOLD
from tellerline.sources.books import Books, Step, read_tables
from tellerline.sources.tables import ACCOUNTS, CLIENTS, RATES


def promote_vip_clients(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    threshold: Decimal = VIP_THRESHOLD,
) -> DataFrame:
    """Promote clients who reach the VIP threshold at the latest rates. Runs daily; never demotes."""
    store = Books(spark, source, target)
    return store.run("promote_vip_clients", lambda step: promote(step, threshold))


def recompute_vip_status(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    threshold: Decimal = VIP_THRESHOLD,
) -> DataFrame:
    """Promote or demote account holders using the rates effective at ``run_time``."""
    store = Books(spark, source, target)
    return store.run(
        "recompute_vip_status",
        lambda step: recompute_statuses(step, run_time, threshold),
    )


def client_total_balances(
    spark: SparkSession, source: str, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return each account holder's exact total balance in the base currency."""
    return vip.client_total_balances(
        *read_tables(spark, source, ACCOUNTS, RATES), run_time
    )


def vip_rule_differences(
    spark: SparkSession, source: str, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return clients for whom the immediate and daily VIP rules give different results."""
    return vip.find_vip_rule_differences(
        *read_tables(spark, source, CLIENTS, ACCOUNTS, RATES), run_time
    )


def vip_revaluation_history(
    spark: SparkSession,
    source: str,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    days: int = 91,
) -> DataFrame:
    """Count the recent days on which each holder's current balances would have qualified for VIP."""
    today = run_time.date()
    period = daily_timestamps(today - timedelta(days - 1), today)
    return vip.vip_revaluation_history(
        *read_tables(spark, source, ACCOUNTS, RATES), period
    )


def promote(step: Step, threshold: Decimal = VIP_THRESHOLD) -> None:
    """Apply the daily VIP rule and stage the results in ``step``."""
    evaluated = vip.promote_vip_clients(
        *step.books.read_all(CLIENTS, ACCOUNTS, RATES), threshold
    )
    report = step.report_now(
        evaluated.select("client_id", "total_bgn", "status", "promoted")
    )
    _write_statuses(step, report.filter("promoted"))


def recompute_statuses(
    step: Step, run_time: datetime, threshold: Decimal = VIP_THRESHOLD
) -> None:
    """Apply the immediate VIP rule and stage the results in ``step``."""
    tables = step.books.read_all(CLIENTS, ACCOUNTS, RATES)
    evaluated = vip.recompute_vip_status(*tables, run_time, threshold)
    report = step.report_now(
        evaluated.select("client_id", "total_bgn", "old_status", "status")
    )
    _write_statuses(step, report.filter("status IS DISTINCT FROM old_status"))


def _write_statuses(step: Step, changed: DataFrame) -> None:
    statuses = changed.selectExpr("client_id", "status AS new_status")
    clients = step.books.read(CLIENTS).join(statuses, "client_id", "left")
    step.replace(
        CLIENTS, clients.withColumn("status", F.coalesce("new_status", "status"))
    )

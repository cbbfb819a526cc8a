"""Jobs that open, update and close accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerline.functions.outcomes import accepted
from tellerline.operators import maintenance
from tellerline.plans.steps import apply_feed, apply_last_write_wins
from tellerline.sources.books import Books, Step
from tellerline.sources.tables import (
    ACCOUNTS,
    CHANGE_OUTCOMES,
    CHANGE_REQUESTS,
    CLIENTS,
    LEDGER,
)


def add_accounts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Open the requested accounts. Returns each request's outcome code and new row."""
    return apply_feed(
        Books(spark, source, target),
        maintenance.add_accounts,
        tables=(ACCOUNTS, CLIENTS),
        feed=CHANGE_REQUESTS,
        inserts=True,
        report=("seq", "code", *ACCOUNTS.columns),
    )


def update_accounts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite balances, currencies and names as requested. Returns the updated account table."""
    return apply_feed(
        Books(spark, source, target),
        maintenance.update_accounts,
        tables=(ACCOUNTS,),
        feed=CHANGE_REQUESTS,
    )


def update_by_key(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply balance corrections. Returns each account with its applied and rejected counts."""
    store = Books(spark, source, target)

    def stage_writes(step: Step) -> None:
        changes = store.unanswered(CHANGE_REQUESTS)
        result = maintenance.set_balances(store.read(ACCOUNTS), changes)
        counts = result.outcomes.groupBy("account_id").agg(
            F.count_if("applied").alias("applied"),
            F.count_if(~accepted()).alias("rejected"),
        )
        accounts = apply_last_write_wins(step, ACCOUNTS, result.table, result.stamps)
        with_counts = accounts.join(counts, "account_id", "left")
        step.replace(
            ACCOUNTS, step.report_now(with_counts.fillna(0, ["applied", "rejected"]))
        )
        step.append(CHANGE_OUTCOMES, result.outcomes)

    return store.run_once(
        "update_by_key", store.delivery(CHANGE_REQUESTS), stage_writes
    )


def delete_accounts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Delete the requested accounts unless the ledger references them. Keys are never reused."""
    return apply_feed(
        Books(spark, source, target),
        maintenance.delete_accounts,
        tables=(ACCOUNTS, LEDGER),
        feed=CHANGE_REQUESTS,
        report=("seq", "account_id", "code", "deleted"),
    )


def apply_account_changes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply account inserts, updates and deletes in order. Returns the updated account table."""
    return apply_feed(
        Books(spark, source, target),
        maintenance.apply_account_changes,
        tables=(ACCOUNTS, CLIENTS, LEDGER),
        feed=CHANGE_REQUESTS,
        inserts=True,
    )


def merge_account_names(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Derive each account's name from its owner and currency. Returns the updated account table."""
    store = Books(spark, source, target)
    renamed = maintenance.merge_account_names(*store.read_all(ACCOUNTS, CLIENTS))
    store.run("merge_account_names", lambda step: step.replace(ACCOUNTS, renamed))
    return store.read(ACCOUNTS)

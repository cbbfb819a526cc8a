"""Streaming jobs that update balances. Batches should cover increasing ranges of ``seq``.

Settled transfers cannot be rolled back, so a late request, whose range has already been processed,
is applied with the batch it arrives in.
"""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerline.functions.money import MONEY, TOTAL, coalesce_zero
from tellerline.operators import maintenance, transfers, vip
from tellerline.operators.edits import Applied
from tellerline.plans.steps import apply_last_write_wins
from tellerline.plans.transfers.settlement import append_to_ledger
from tellerline.policy import DEFAULT_RUN_TIME
from tellerline.scale.scratch import pin
from tellerline.sources.books import Books, Step
from tellerline.sources.manifest import apply_patches
from tellerline.sources.schema import Field, Table
from tellerline.sources.tables import (
    ACCOUNTS,
    ACCOUNTS_IN_USE,
    CHANGE_OUTCOMES,
    CHANGE_REQUESTS,
    CLIENTS,
    LEDGER,
    RATES,
    TRANSFER_OUTCOMES,
    TRANSFER_REQUESTS,
)
from tellerline.streaming.clock import make_clock, make_quote_refresh_check
from tellerline.streaming.runner import run_stream

# A temporary balance overflow must not fail the stream just because it falls on a batch boundary.
# Balances are therefore clamped to their column's range, and this table stores the remainder.
EXCESS_BALANCES = Table(
    "excess_balances", (*ACCOUNTS.key_fields, Field("excess", TOTAL)), starts_empty=True
)
_MAX_BALANCE = Decimal("9999999999999.99")

_LAST_ACCOUNT_BEFORE_STREAM = "stream_vip_status last editable account"


def stream_settle_transfers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Settle transfers as they arrive, and return each account's balance and request counts.

    The ledger starts empty if it has no export. Any amount that overflows the balance column is
    stored in ``excess_balances``, which only this stream reads.
    """
    store = Books(spark, source, target)
    store.allow_missing(LEDGER)

    def read_accounts_with_excess() -> DataFrame:
        balance = (F.col("balance") + coalesce_zero("excess")).cast(TOTAL)
        accounts_df = store.read(ACCOUNTS).join(
            store.read(EXCESS_BALANCES), "account_id", "left"
        )
        return accounts_df.withColumn("balance", balance)

    def process_batch(step: Step, batch_df: DataFrame) -> None:
        requests_df = store.unanswered(TRANSFER_REQUESTS, batch_df)
        high_water = store.high_water(LEDGER)
        posting = transfers.settle_transfers(
            read_accounts_with_excess(), store.read(RATES), requests_df, high_water
        )
        clamped = F.greatest(
            F.least("balance", F.lit(_MAX_BALANCE)), F.lit(-_MAX_BALANCE)
        )
        balance_columns = {
            "balance": clamped.cast(MONEY),
            "excess": (F.col("balance") - clamped).cast(TOTAL),
        }
        changed_df = posting.accounts.filter(
            "debited != credited OR excess IS NOT NULL"
        )
        changed_df = pin(changed_df.withColumns(balance_columns)).frame
        step.patch(ACCOUNTS, changed_df)
        step.replace(EXCESS_BALANCES, changed_df.filter("excess != 0"))
        append_to_ledger(step, posting)

    stream_df = store.stream(TRANSFER_REQUESTS, files_per_batch)
    run_stream(store, "stream_settle_transfers", stream_df, process_batch, poll_seconds)
    return (
        read_accounts_with_excess()
        .select("account_id", "balance")
        .join(
            transfers.count_outcomes_by_source(store.read(TRANSFER_OUTCOMES)),
            "account_id",
            "left",
        )
        .fillna(0, ["accepted", "rejected"])
    )


def stream_vip_status(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Apply account changes as they arrive, update VIP statuses and return the account holders.

    All statuses are recomputed after each batch, at the end of a run with no batches, and whenever
    an exchange rate takes effect as the run time advances while polling. Only changed accounts and
    clients are written, and the returned statuses are the persisted ones.
    """
    store = Books(spark, source, target)
    clock = make_clock(run_time, poll_seconds)
    name = "stream_vip_status"

    def compute_statuses(accounts_df: DataFrame) -> DataFrame:
        return vip.recompute_vip_status(
            store.read(CLIENTS), accounts_df, store.read(RATES), clock()
        )

    def update_statuses(step: Step, accounts_df: DataFrame) -> None:
        step.patch(
            CLIENTS,
            compute_statuses(accounts_df).filter("status IS DISTINCT FROM old_status"),
        )

    def refresh_stored_statuses() -> None:
        store.run(name, lambda step: update_statuses(step, store.read(ACCOUNTS)))

    def process_batch(step: Step, batch_df: DataFrame) -> None:
        result = edit_accounts(step, store.unanswered(CHANGE_REQUESTS, batch_df))
        update_statuses(step, result.table)
        step.append(CHANGE_OUTCOMES, result.outcomes)

    update_accounts_in_use(store)
    changes_df = store.stream(CHANGE_REQUESTS, files_per_batch)
    changes_df = changes_df.filter(F.col("kind").isin(*maintenance.ACCOUNT_KINDS))
    changes_df = changes_df.select("seq", "kind", *ACCOUNTS.columns)
    initial_progress = store.mark(store.stream_folder(name))
    refresh_check = make_quote_refresh_check(
        store, clock, run_time, refresh_stored_statuses
    )
    run_stream(
        store, name, changes_df, process_batch, poll_seconds, on_poll=refresh_check
    )
    if store.mark(store.stream_folder(name)) == initial_progress:
        refresh_stored_statuses()
    holders_df = compute_statuses(store.read(ACCOUNTS)).filter(
        F.isnotnull("account_count")
    )
    return holders_df.selectExpr(
        "client_id", "account_count", "total_bgn", "old_status AS status"
    )


def update_accounts_in_use(store: Books) -> None:
    """Update ``ACCOUNTS_IN_USE`` from new ledger rows, or rebuild it if the export has changed."""
    watermark = store.mark(_ledger_watermark_name(store))
    high_water = store.high_water(LEDGER)

    def stage_update(step: Step) -> None:
        ledger_df = store.read(LEDGER)
        if watermark is None:
            step.replace(
                ACCOUNTS_IN_USE, maintenance.accounts_in_use(ledger_df).distinct()
            )
            step.mark(_ledger_watermark_name(store), high_water)
        else:
            extend_accounts_in_use(
                step, ledger_df.filter(F.col(LEDGER.key) > watermark), high_water
            )

    if watermark != high_water:
        store.run(ACCOUNTS_IN_USE.name, stage_update)


def extend_accounts_in_use(
    step: Step, new_ledger_df: DataFrame, high_water: int
) -> None:
    """Upsert the accounts referenced by new ledger rows and set the watermark to ``high_water``."""
    step.patch(ACCOUNTS_IN_USE, maintenance.accounts_in_use(new_ledger_df).distinct())
    step.mark(_ledger_watermark_name(step.books), high_water)


def edit_accounts(step: Step, requests_df: DataFrame) -> Applied:
    """Stage a batch's account changes in ``step``. Call ``update_accounts_in_use`` first."""
    store = step.books
    high_water = store.high_water(ACCOUNTS)
    max_editable_id = store.mark(_LAST_ACCOUNT_BEFORE_STREAM, default=high_water)
    accounts_df, *lookup_dfs = store.read_all(ACCOUNTS, CLIENTS, ACCOUNTS_IN_USE)
    result = maintenance.edit_accounts(
        accounts_df, *lookup_dfs, requests_df, high_water, max_editable_id
    )
    changes_df = pin(
        apply_last_write_wins(step, ACCOUNTS, result.changes, result.stamps)
    ).frame
    step.patch(ACCOUNTS, changes_df)
    step.mark(ACCOUNTS.name, result.high_water)
    step.mark(_LAST_ACCOUNT_BEFORE_STREAM, max_editable_id)
    return Applied(apply_patches(accounts_df, ACCOUNTS, [changes_df]), result.outcomes)


def _ledger_watermark_name(store: Books) -> str:
    """Return the marker name for the last ledger key reflected in ``ACCOUNTS_IN_USE``."""
    return f"{ACCOUNTS_IN_USE.name} {store.delivery(LEDGER)}"

"""Transfers between accounts: pricing, validation and posting.

Zero, negative and self transfers follow the same rules as any other, and an account may transfer
its full balance. Each credit is rounded to cents before aggregation.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerline import codes, policy
from tellerline.functions.money import MONEY, TOTAL, coalesce_zero
from tellerline.functions.outcomes import (
    Rule,
    accepted,
    nullify_if_rejected,
    with_outcome,
)
from tellerline.operators.funding import fund_in_order
from tellerline.operators.keys import assign_keys
from tellerline.operators.rates import CURRENCY_PAIR_COLUMNS, with_rate
from tellerline.scale.joins import lookup
from tellerline.scale.ordering import preceding_max, scan_by_key
from tellerline.scale.scratch import pin
from tellerline.sources.tables import LEDGER, TRANSFER_REQUESTS


@dataclass(frozen=True)
class PostingResult:
    """The result of posting a batch of transfers.

    All fields derive from the same materialized outcomes, so they are consistent. ``accounts`` has
    the closing ``balance``, in a widened type, and the ``debited`` and ``credited`` totals.
    ``ledger`` holds only the new rows, with ids up to ``high_water``.
    """

    outcomes: DataFrame
    accounts: DataFrame
    ledger: DataFrame
    high_water: int


def screen_transfers(
    accounts: DataFrame, rates: DataFrame, requests: DataFrame
) -> DataFrame:
    """Price and validate each request independently against the stored balances."""
    return validate_transfers(price_transfers(accounts, rates, requests))


def settle_transfers(
    accounts: DataFrame, rates: DataFrame, requests: DataFrame, high_water: int
) -> PostingResult:
    """Validate and post requests in ``seq`` order against running balances.

    Outcomes include ``source_balance``, the source account's balance just after the request.
    """
    priced = price_transfers(accounts, rates, requests)
    validated = validate_transfers(
        fund_in_order(priced, "from_account_id", "to_account_id")
    )
    self_credit = F.when(
        F.col("from_account_id") == F.col("to_account_id"), F.col("credited")
    )
    balance_delta = F.when(accepted(), coalesce_zero(self_credit) - F.col("amount"))
    new_balance = (F.col("balance") + coalesce_zero(balance_delta)).cast(TOTAL)
    return post_transfers(
        accounts, validated.withColumn("source_balance", new_balance), high_water
    )


def post_transfers(
    accounts: DataFrame, outcomes: DataFrame, high_water: int
) -> PostingResult:
    """Apply accepted transfers to account balances and assign transaction ids in ``seq`` order."""
    keyed = assign_keys(outcomes, "transaction_id", high_water, where=accepted())
    legs = keyed.rows.filter(accepted()).selectExpr(
        "stack(2, from_account_id, amount, NULL, to_account_id, NULL, credited) "
        "AS (account_id, debited, credited)"
    )
    account_totals = legs.groupBy("account_id").agg(
        F.sum("debited").alias("debited"), F.sum("credited").alias("credited")
    )
    debited = coalesce_zero("debited").cast(TOTAL)
    credited = coalesce_zero("credited").cast(TOTAL)
    updated_accounts = accounts.join(account_totals, "account_id", "left").withColumns(
        {
            "debited": debited,
            "credited": credited,
            "balance": F.col("balance") - debited + credited,
        }
    )
    return PostingResult(
        keyed.rows, updated_accounts, build_ledger_rows(keyed.rows), keyed.high_water
    )


def build_ledger_rows(keyed_outcomes: DataFrame) -> DataFrame:
    """Convert accepted outcomes, with transaction ids already assigned, to ledger rows."""
    posted = keyed_outcomes.filter(accepted())
    return posted.withColumnRenamed("ts", "transaction_date").select(*LEDGER.columns)


def price_transfers(
    accounts: DataFrame, rates: DataFrame, requests: DataFrame
) -> DataFrame:
    """Add both currencies, the stored source ``balance``, the rate and the ``credited`` amount."""
    return with_credited_amount(
        with_rate(_with_accounts(requests, accounts), rates, "ts")
    )


def with_credited_amount(transfers: DataFrame) -> DataFrame:
    """Add ``credited``, which is null if the amount or rate is null or it overflows ``MONEY``."""
    return transfers.withColumn(
        "credited", (F.col("amount") * F.col("exchange_rate")).try_cast(MONEY)
    )


def validate_transfers(priced: DataFrame) -> DataFrame:
    """Add an outcome to each priced request, using ``balance`` as the source's available funds."""
    validated = with_outcome(
        priced,
        Rule(
            F.isnull("currency_from"),
            codes.SOURCE_MISSING,
            "source account does not exist",
        ),
        Rule(
            F.isnull("currency_to"),
            codes.TARGET_MISSING,
            "target account does not exist",
        ),
        Rule(
            F.col("balance") < F.col("amount"),
            codes.INSUFFICIENT_FUNDS,
            "insufficient funds",
        ),
        Rule(F.isnull("exchange_rate"), codes.NO_RATE, "no exchange rate"),
        Rule(F.isnull("amount"), codes.INVALID, "amount is required"),
        Rule(F.isnull("credited"), codes.INVALID, "converted amount is out of range"),
    )
    return nullify_if_rejected(validated, "exchange_rate", "credited")


def cast_balance_to_storage_type(accounts: DataFrame) -> DataFrame:
    """Cast ``balance`` to the account table's type, failing the job on overflow."""
    message = F.concat(F.lit("Closing balance out of range for account "), "account_id")
    balance = F.coalesce(F.col("balance").try_cast(MONEY), F.raise_error(message))
    return accounts.withColumn("balance", balance)


def count_outcomes_by_source(outcomes: DataFrame) -> DataFrame:
    """Count ``accepted`` and ``rejected`` requests per source ``account_id``."""
    return outcomes.groupBy(F.col("from_account_id").alias("account_id")).agg(
        F.count_if(accepted()).alias("accepted"),
        F.count_if(~accepted()).alias("rejected"),
    )


def count_currency_pair_usage(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Count the ``accounts`` valued and ``requests`` priced at each currency pair's rate."""
    account_pairs = accounts.select(
        F.col("currency").alias("currency_from"),
        F.lit(policy.BASE_CURRENCY).alias("currency_to"),
    )
    request_pairs = (
        _with_accounts(requests, accounts)
        .select(*CURRENCY_PAIR_COLUMNS, "seq")
        .dropna()
    )
    return (
        account_pairs.unionByName(request_pairs, allowMissingColumns=True)
        .groupBy(*CURRENCY_PAIR_COLUMNS)
        .agg(
            F.count_if(F.isnull("seq")).alias("accounts"),
            F.count("seq").alias("requests"),
        )
    )


def repeated_transfer_requests(requests: DataFrame, tolerance: timedelta) -> DataFrame:
    """Find requests within ``tolerance`` of an earlier one with the same accounts and amount.

    Each duplicate has its own ``seq``, so settlement would pay it again. ``earlier_seq`` and
    ``earlier_ts`` identify the first match. Timestamps need not increase with ``seq``.

    Timestamps are split into buckets of width ``tolerance``, so a match can only be in the same
    bucket, the end of the previous one or the start of the next. Running minimums of ``seq``,
    forward and backward through each bucket, therefore find it without pairwise comparisons.
    """
    match_keys = ["from_account_id", "to_account_id", "amount"]
    complete_requests = requests.select(*TRANSFER_REQUESTS.columns).dropna().distinct()
    duplicate_keys = (
        complete_requests.groupBy(*match_keys).count().filter("count > 1").drop("count")
    )
    bucket_width = max(tolerance // timedelta(microseconds=1), 1)
    micros_sql = "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '0001-01-01 00:00:00', ts)"
    candidates = [
        ("slot", "true", "place", "false"),
        ("slot", "false", "-place", "false"),
    ]
    probes = [("slot", "true", f"{bucket_width}L", "true")]
    if tolerance:
        probes += [
            ("slot + 1", "true", "place", "true"),
            ("slot - 1", "false", "-place", "true"),
        ]
    stack_args = ", ".join(value for row in candidates + probes for value in row)
    events = pin(
        lookup(complete_requests, duplicate_keys, match_keys, "left_semi")
        .selectExpr(
            "*",
            f"{micros_sql} DIV {bucket_width} AS slot",
            f"{micros_sql} % {bucket_width} AS place",
        )
        .selectExpr(
            "*",
            f"stack({len(candidates + probes)}, {stack_args}) AS (lane, forwards, step, asks)",
        )
    )
    scanned = scan_by_key(
        events.frame,
        [*match_keys, "lane", "forwards"],
        ["step", "asks", "seq"],
        events.rows,
        first=preceding_max("IF(asks, NULL, struct(~seq AS earliness, seq, ts))"),
    )
    matches = scanned.filter("asks AND first.seq < seq").groupBy(
        *TRANSFER_REQUESTS.columns
    )
    return matches.agg(
        F.min("first.seq").alias("earlier_seq"),
        F.min_by("first.ts", "first.seq").alias("earlier_ts"),
    )


def _with_accounts(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    sources = accounts.selectExpr(
        "account_id AS from_account_id", "currency AS currency_from", "balance"
    )
    targets = accounts.selectExpr(
        "account_id AS to_account_id", "currency AS currency_to"
    )
    distinct_requests = requests.select(*TRANSFER_REQUESTS.columns).distinct()
    return lookup(
        lookup(distinct_requests, sources, "from_account_id"), targets, "to_account_id"
    )

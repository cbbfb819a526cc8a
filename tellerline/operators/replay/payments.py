"""Settle transfers that are interleaved with account and exchange rate changes."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerline.functions.money import TOTAL, coalesce_zero, identity_rate
from tellerline.functions.outcomes import accepted
from tellerline.operators import transfers
from tellerline.operators.funding import fund_in_order
from tellerline.operators.lifetimes import CREATED_AT, DELETED_AT
from tellerline.operators.rates import CURRENCY_PAIR_COLUMNS
from tellerline.scale.joins import broadcast_if_small, lookup, union_all, with_presence
from tellerline.scale.ordering import (
    preceding_max,
    preceding_sum,
    next_non_null,
    previous_non_null,
    scan_by_key,
)
from tellerline.scale.scratch import Pin, pin, read_checkpoints


@dataclass(frozen=True)
class SettledTransfers:
    """Final outcomes of all transfers with a sequence number below ``until``."""

    parts: tuple[Pin, ...] = ()
    until: int = 0


def build_account_versions(accounts: DataFrame, overwrites: DataFrame) -> DataFrame:
    """Return a row for each time an account's balance is set, with the currency if also set.

    Setting a balance supersedes earlier transfers, so each row starts a new account version,
    identified by the ``purse`` column.
    """
    initial_versions = accounts.withColumn("seq", coalesce_zero(CREATED_AT))
    columns = ("account_id", "seq", "balance", "currency")
    versions = initial_versions.select(*columns).unionByName(
        overwrites.select(*columns)
    )
    return versions.withColumn("purse", _purse(F.col("account_id"), F.col("seq")))


def settle_with_account_changes(
    requests: DataFrame,
    accounts: DataFrame,
    versions: DataFrame,
    rates: DataFrame,
    quotes: DataFrame,
    settled: SettledTransfers,
) -> DataFrame:
    """Validate each transfer against the accounts, balances and rates as of its ``seq``.

    Already ``settled`` transfers are returned unchanged and only adjust the opening balances.
    """
    enriched = _with_account_versions(
        requests.filter(F.col("seq") >= settled.until), accounts, versions
    )
    if settled.parts:
        settled_net = _sum_net_by_account_version(
            read_checkpoints(settled.parts)
        ).withColumnRenamed("purse", "from_purse")
        opening_balance = (F.col("balance") + coalesce_zero("net")).cast(TOTAL)
        enriched = (
            lookup(enriched, settled_net, "from_purse")
            .withColumn("balance", opening_balance)
            .drop("net")
        )
    enriched = pin(enriched).frame
    same_currency = F.col("currency_from") == F.col("currency_to")
    effective_rates = get_point_in_time_rates(
        enriched.filter(~same_currency), rates, quotes
    )
    fx_transfers = pin(
        enriched.filter(~same_currency).join(effective_rates, "seq", "left")
    ).frame
    other_transfers = enriched.filter(F.nvl(same_currency, F.lit(True)))
    other_transfers = other_transfers.withColumn(
        "exchange_rate", F.when(same_currency, identity_rate())
    )
    converted = transfers.with_credited_amount(
        other_transfers.unionByName(fx_transfers)
    )
    funds_checked = lookup(
        converted.drop("balance"), _find_insufficient_funds(converted), "seq"
    )
    outcomes = pin(transfers.validate_transfers(funds_checked).drop("balance")).frame
    return (
        read_checkpoints(settled.parts).unionByName(outcomes)
        if settled.parts
        else outcomes
    )


def compute_closing_balances(
    versions: DataFrame, transfer_outcomes: DataFrame
) -> DataFrame:
    """Return each account's closing ``balance``: the last balance set plus net transfers since."""
    latest = versions.groupBy("account_id").agg(
        F.max_by("purse", "seq").alias("purse"),
        F.max_by("balance", "seq").alias("balance"),
    )
    closing_balance = (F.col("balance") + coalesce_zero("net")).alias("balance")
    return latest.join(
        _sum_net_by_account_version(transfer_outcomes), "purse", "left"
    ).select("account_id", closing_balance)


def compute_balance_changes(
    accounts: DataFrame, versions: DataFrame, transfer_outcomes: DataFrame
) -> DataFrame:
    """Return each client's ``balance`` deltas by ``currency``, with the ``seq`` of each change.

    Amounts in an account version are reversed when the account is next overwritten or closed.
    """
    scans = {
        "earlier": previous_non_null("currency"),
        "replaced_at": next_non_null("seq"),
    }
    version_ranges = scan_by_key(versions, ["account_id"], ["seq"], **scans)
    owners = accounts.select("account_id", "client_id", DELETED_AT)
    version_ranges = lookup(version_ranges, owners, "account_id").selectExpr(
        "purse",
        "client_id",
        "coalesce(currency, earlier) AS currency",
        f"coalesce(replaced_at, {DELETED_AT}) AS until",
    )
    legs_expr = "stack(2, from_purse, -amount, to_purse, credited) AS (purse, balance)"
    transfer_deltas = transfer_outcomes.filter(accepted()).selectExpr("seq", legs_expr)
    deltas = lookup(
        transfer_deltas.unionByName(versions.select(*transfer_deltas.columns)),
        version_ranges,
        "purse",
    )
    entry_and_reversal_expr = (
        "stack(2, seq, balance, until, -balance) AS (seq, balance)"
    )
    return deltas.selectExpr("client_id", "currency", entry_and_reversal_expr).filter(
        "seq IS NOT NULL"
    )


def get_point_in_time_rates(
    requests: DataFrame, rates: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Return the ``exchange_rate`` as of ``ts`` for each request ``seq``, using only earlier quotes.

    A quote must precede the request by both effective date and ``seq``. Each currency pair's quotes
    are indexed by date, and each request gets the count of quotes already effective. A quote's
    index is below that count exactly when the count has a 1 at the highest differing bit. Quotes
    and requests are therefore grouped by bit prefix, and a running maximum in ``seq`` order picks
    the latest quote. This needs O(log(quotes)) rows per request instead of one per quote.
    """
    quote = F.struct("effective_date", "seq", "rate")
    effective_ts = F.col("effective_date").alias("ts")
    events = union_all(
        [
            rates.withColumn("seq", F.lit(0)).select(
                *CURRENCY_PAIR_COLUMNS, effective_ts, "seq", quote.alias("stored")
            ),
            quotes.select(
                *CURRENCY_PAIR_COLUMNS, effective_ts, "seq", quote.alias("quote")
            ),
            requests.select(*CURRENCY_PAIR_COLUMNS, "ts", "seq"),
        ],
        fill_missing=True,
    )
    is_request = F.col("is_ask")
    events = pin(
        events.withColumn("is_ask", F.isnull("stored") & F.isnull("quote")),
        quotes=F.count("quote"),
    )
    indexed = scan_by_key(
        events.frame,
        CURRENCY_PAIR_COLUMNS,
        ["ts", "is_ask", "seq"],
        events.rows,
        number=preceding_sum("int(quote IS NOT NULL)"),
        standing=previous_non_null("stored"),
    )
    # Set the lowest bit for requests so that each lands in at least one prefix group.
    encoded_index = F.col("number") * 2 + is_request.cast("int")
    bit_positions = F.explode(
        F.sequence(F.lit(0), F.lit(events["quotes"].bit_length()))
    )
    prefixes = pin(
        indexed.filter("stored IS NULL")
        .withColumns({"code": encoded_index, "bit": bit_positions})
        .filter("IF(is_ask, getbit(code, bit) = 1, bit > 0 AND getbit(code, bit) = 0)")
        .withColumn("leading", F.expr("shiftright(code, bit + 1)"))
        .select(
            *CURRENCY_PAIR_COLUMNS,
            "bit",
            "leading",
            "seq",
            "is_ask",
            "quote",
            "standing",
        )
    )
    candidates = scan_by_key(
        prefixes.frame,
        [*CURRENCY_PAIR_COLUMNS, "bit", "leading"],
        ["seq"],
        prefixes.rows,
        best=preceding_max("quote"),
    )
    latest_quote = F.max(F.greatest("best", "standing"))
    return (
        candidates.filter(is_request)
        .groupBy("seq")
        .agg(latest_quote["rate"].alias("exchange_rate"))
    )


def _find_insufficient_funds(converted: DataFrame) -> DataFrame:
    """Return the ``seq`` and available ``balance`` of each transfer with insufficient funds.

    An account version whose opening balance covers all possible debits cannot be overdrawn, so
    only transfers from or to the remaining versions are processed sequentially.
    """
    version_columns = ("from_purse", "to_purse")
    candidates = converted.select(
        "seq", *version_columns, "balance", "amount", "credited"
    ).dropna(subset="balance")
    legs_expr = "stack(2, from_purse, balance, -amount, to_purse, NULL, credited)"
    debits = candidates.selectExpr(f"{legs_expr} AS (purse, balance, delta)")
    debits = debits.filter("balance IS NOT NULL OR delta < 0")
    min_balances = debits.groupBy("purse").agg(
        F.expr("min(balance) + sum(least(delta, 0)) AS lowest")
    )
    at_risk = pin(min_balances.filter("lowest < 0").select("purse"))
    at_risk_versions = broadcast_if_small(at_risk.frame, at_risk.rows)
    flagged = candidates
    for column in version_columns:
        flagged = with_presence(flagged, column, at_risk_versions, f"{column}_at_risk")
    at_risk_transfers = flagged.filter("from_purse_at_risk OR to_purse_at_risk").select(
        *candidates.columns
    )
    underfunded = pin(
        fund_in_order(at_risk_transfers, *version_columns)
        .filter("balance < amount")
        .select("seq", "balance")
    )
    return broadcast_if_small(underfunded.frame, underfunded.rows)


def _sum_net_by_account_version(transfer_outcomes: DataFrame) -> DataFrame:
    legs_expr = "stack(2, from_purse, -amount, to_purse, credited) AS (purse, delta)"
    posted_legs = transfer_outcomes.filter(accepted()).selectExpr(legs_expr)
    return posted_legs.groupBy("purse").agg(F.sum("delta").alias("net"))


def _with_account_versions(
    requests: DataFrame, accounts: DataFrame, versions: DataFrame
) -> DataFrame:
    """Add each side's account version and currency, and the source version's opening ``balance``."""
    legs_expr = "stack(2, 0, from_account_id, ts, amount, 1, to_account_id, NULL, NULL)"
    legs = requests.selectExpr("seq", f"{legs_expr} AS (side, account_id, ts, amount)")
    deletions = accounts.filter(F.isnotnull(DELETED_AT)).selectExpr(
        "account_id", f"{DELETED_AT} AS seq", "true AS closes"
    )
    events = union_all([legs, versions.drop("purse"), deletions], fill_missing=True)
    forward_filled = scan_by_key(
        events,
        ["account_id"],
        ["seq", "side"],
        set_at=previous_non_null("IF(side IS NULL AND closes IS NULL, seq, NULL)"),
        opening=previous_non_null("balance"),
        in_currency=previous_non_null("currency"),
        closed=previous_non_null("closes"),
    )

    def get_side_value(side: int, column: str) -> Column:
        return F.expr(f"max(IF(side = {side} AND closed IS NULL, {column}, NULL))")

    def build_side_columns(side: int, direction: str) -> list[Column]:
        account_id = F.expr(f"max(IF(side = {side}, account_id, NULL))")
        return [
            account_id.alias(f"{direction}_account_id"),
            _purse(account_id, get_side_value(side, "set_at")).alias(
                f"{direction}_purse"
            ),
            get_side_value(side, "in_currency").alias(f"currency_{direction}"),
        ]

    return (
        forward_filled.filter(F.isnotnull("side"))
        .groupBy("seq")
        .agg(
            F.max("ts").alias("ts"),
            F.max("amount").alias("amount"),
            get_side_value(0, "opening").alias("balance"),
            *build_side_columns(0, "from"),
            *build_side_columns(1, "to"),
        )
    )


def _purse(account_id: Column, set_at: Column) -> Column:
    return F.when(set_at.isNotNull(), F.concat_ws("@", account_id, set_at))

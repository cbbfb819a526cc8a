"""Statements, audits and statistics over the ledger of posted transfers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerline import policy
from tellerline.functions.money import TOTAL, converted, round_to_cents
from tellerline.operators.rates import CURRENCY_PAIR_COLUMNS, convert_amounts, with_rate
from tellerline.scale.joins import lookup
from tellerline.scale.limits import get_partition_count
from tellerline.scale.ordering import (
    BlockPlan,
    preceding_count,
    following_sum,
    previous_non_null,
)
from tellerline.scale.scratch import pin

ACCOUNT_ID_COLUMNS = ("from_account_id", "to_account_id")

# Rank error is at most 1 in 10,000, and distinct counts have a standard error of about 0.8%.
_QUANTILE_ACCURACY = 10_000
_SKETCH_BITS = 14


def deduplicate_transactions(ledger: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate transactions, keeping only the id and ``columns`` to reduce shuffle size."""
    return ledger.select("transaction_id", *columns).distinct()


def outgoing_transfers(ledger: DataFrame, account_ids: DataFrame) -> DataFrame:
    """Return the transfers sent from the given accounts.

    The partition count scales with the ledger size. The few skewed senders whose transfers would
    overflow a partition use a broadcast join, so their transfers are never shuffled by sender.
    """
    join_key = "from_account_id"
    row_count = ledger.count()
    num_partitions = get_partition_count(ledger.sparkSession, row_count)
    transfers = ledger.select(
        "transaction_id", join_key, "amount", *CURRENCY_PAIR_COLUMNS, "exchange_rate"
    )
    is_skewed = BlockPlan.plan(
        transfers, [f"bigint({join_key})"], ["transaction_id"], row_count
    ).is_cut()
    sender_ids = account_ids.toDF(join_key).distinct()
    skewed_matches = transfers.filter(is_skewed).join(
        F.broadcast(sender_ids.filter(is_skewed)), join_key, "left_semi"
    )
    non_skewed_df = transfers.filter(~is_skewed).repartition(num_partitions, join_key)
    partitioned_ids = sender_ids.repartition(num_partitions, join_key).hint(
        "shuffle_hash"
    )
    outgoing_df = skewed_matches.unionByName(
        non_skewed_df.join(partitioned_ids, join_key, "left_semi")
    ).select(*transfers.columns)
    return outgoing_df.repartition(num_partitions, "transaction_id").distinct()


def amounts_in_base_currency(ledger: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert each amount to the base currency at the rate in effect when it was posted."""
    transfers = deduplicate_transactions(
        ledger, "amount", "currency_from", "transaction_date"
    )
    transfers = transfers.withColumn("currency_to", F.lit(policy.BASE_CURRENCY))
    return convert_amounts(transfers, rates, "transaction_date").selectExpr(
        "transaction_id",
        "exchange_rate AS rate_to_bgn",
        "converted_amount AS amount_bgn",
    )


def ledger_rate_audit(ledger: DataFrame, rates: DataFrame) -> DataFrame:
    """Return transfers not booked at the effective rate, with the amount over-credited."""
    booked_df = ledger.withColumnRenamed("exchange_rate", "booked_rate")
    finding = (
        F.when(F.isnotnull("expected_rate"), "wrong_rate")
        .when(F.isnull("transaction_date"), "no_date")
        .otherwise("no_rate")
    )
    over_credited = converted("amount", "booked_rate") - converted(
        "amount", "expected_rate"
    )
    findings = (
        with_rate(booked_df, rates, "transaction_date", "expected_rate")
        .filter("expected_rate IS DISTINCT FROM booked_rate")
        .withColumns({"finding": finding, "over_credited": over_credited})
    )
    # Deduplicate after filtering so that only findings are shuffled.
    return deduplicate_transactions(
        findings, "finding", "booked_rate", "expected_rate", "over_credited"
    )


def account_statements(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each account's debits and credits in posting order, with a running balance.

    Running balances are computed backwards from the stored closing balance. It is unioned with the
    entries as each account's first row, which avoids a second shuffle of the whole ledger.
    """
    closing_balances = accounts.select("account_id", "balance")
    entries = _to_ledger_entries(
        deduplicate_transactions(
            ledger, *ACCOUNT_ID_COLUMNS, "amount", "exchange_rate", "transaction_date"
        )
    )
    order_by = ["transaction_id", "leg"]
    statement_lines = BlockPlan.plan(
        _to_ledger_entries(ledger), ["account_id"], order_by, 2 * ledger.count()
    ).scan(
        entries.unionByName(closing_balances, allowMissingColumns=True),
        line_no=preceding_count(),
        later_change=following_sum("delta"),
        closing=previous_non_null("balance"),
    )
    return statement_lines.filter(F.isnotnull("closing")).selectExpr(
        "account_id",
        "line_no",
        "transaction_id",
        "IF(leg = 0, 'debit', 'credit') AS side",
        "transaction_date",
        "delta",
        f"CAST(closing - later_change AS {TOTAL}) AS balance_after",
    )


def daily_currency_flows(ledger: DataFrame) -> DataFrame:
    """Return total debits, total credits, net flow and running net per day and currency."""
    dated_transfers = ledger.filter(F.isnotnull("transaction_date")).withColumn(
        "flow_date", F.col("transaction_date").cast("date")
    )
    pair_totals = (
        deduplicate_transactions(
            dated_transfers,
            "flow_date",
            *CURRENCY_PAIR_COLUMNS,
            "amount",
            "exchange_rate",
        )
        .groupBy("flow_date", *CURRENCY_PAIR_COLUMNS)
        .agg(
            F.sum("amount").alias("sent"),
            F.sum(converted("amount", "exchange_rate")).alias("got"),
        )
    )
    unpivot_expr = "stack(2, currency_from, sent, NULL, currency_to, NULL, got) AS (currency, sent, got)"
    # Each window partition has one row per day, regardless of the currency's transfer volume.
    running_window = Window.partitionBy("currency").orderBy("flow_date")
    return (
        pair_totals.selectExpr("flow_date", unpivot_expr)
        .groupBy("flow_date", "currency")
        .agg(
            round_to_cents(F.expr("coalesce(sum(sent), 0)")).alias("debited"),
            round_to_cents(F.expr("coalesce(sum(got), 0)")).alias("credited"),
        )
        .withColumn("net", F.col("credited") - F.col("debited"))
        .withColumn("running_net", F.sum("net").over(running_window))
    )


def account_activity(ledger: DataFrame) -> DataFrame:
    """Return ``sent`` and ``received`` counts and ``last_transfer`` per account in the ledger."""
    # Unlike ``deduplicate_transactions``, this lets Spark prune the date column when it is unused.
    transfers = ledger.dropDuplicates(["transaction_id"])
    exploded_ids = F.posexplode(F.array(*ACCOUNT_ID_COLUMNS)).alias("leg", "account_id")
    legs = transfers.select(exploded_ids, "transaction_date")
    return legs.groupBy("account_id").agg(
        F.count_if(F.col("leg") == 0).alias("sent"),
        F.count_if(F.col("leg") == 1).alias("received"),
        F.max("transaction_date").alias("last_transfer"),
    )


def busiest_accounts(ledger: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return exact counts for accounts that sent or received at least ``min_share`` of transfers."""
    activity = pin(
        account_activity(ledger).drop("last_transfer"), transfers=F.sum("sent")
    )
    return (
        activity.frame.unpivot("account_id", ["sent", "received"], "side", "transfers")
        .filter(F.col("transfers") / max(activity["transfers"] or 0, 1) >= min_share)
        .select("side", "account_id", "transfers")
    )


def transfer_amount_quantiles(ledger: DataFrame) -> DataFrame:
    """Return the exact transfer count and approximate amount percentiles per source currency."""
    quantiles = F.percentile_approx("amount", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        deduplicate_transactions(ledger, "currency_from", "amount")
        .groupBy("currency_from")
        .agg(F.count("*").alias("transfers"), quantiles.alias("q"))
        .selectExpr(
            "currency_from", "transfers", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )


def monthly_active_accounts(ledger: DataFrame) -> DataFrame:
    """Estimate distinct active accounts per month and over a trailing three-month window.

    The ledger is read once into HyperLogLog sketches, which ignore duplicates and merge losslessly.
    """
    sender_sketch, receiver_sketch = (
        F.hll_sketch_agg(column, _SKETCH_BITS) for column in ACCOUNT_ID_COLUMNS
    )
    month = F.trunc(F.col("transaction_date").cast("date"), "month")
    sketches = (
        ledger.filter(F.isnotnull("transaction_date"))
        .groupBy(month.alias("month"))
        .agg(
            sender_sketch.alias("senders"),
            F.hll_union(sender_sketch, receiver_sketch).alias("active"),
        )
    )
    return (
        sketches.selectExpr("*", "explode(array(0, 1, 2)) AS age")
        .groupBy(F.add_months("month", "age").alias("month_start"))
        .agg(
            F.expr("max(IF(age = 0, hll_sketch_estimate(senders), NULL)) AS senders"),
            F.expr("max(IF(age = 0, hll_sketch_estimate(active), NULL)) AS active"),
            F.hll_sketch_estimate(F.hll_union_agg("active")).alias("active_3m"),
        )
        .filter(F.isnotnull("active"))
    )


def _to_ledger_entries(transfers: DataFrame) -> DataFrame:
    """Explode each transfer into a debit entry (leg 0) and a credit entry (leg 1)."""
    debit = F.struct(
        F.col("from_account_id").alias("account_id"),
        round_to_cents(-F.col("amount")).alias("delta"),
    )
    credit = F.struct(
        F.col("to_account_id").alias("account_id"),
        converted("amount", "exchange_rate").alias("delta"),
    )
    legs = F.posexplode(F.array(debit, credit)).alias("leg", "entry")
    return transfers.select("transaction_id", "transaction_date", legs).select(
        "transaction_id", "transaction_date", "leg", "entry.*"
    )

"""Distributed sufficient-funds checks for an ordered batch of transfers.

A transfer is funded if its source balance covers the amount at execution time. That depends on
every earlier transfer into or out of the account, and transitively on other accounts. To avoid a
serial replay, each transfer tracks ``low`` and ``high`` bounds on its source balance: the worst and
best case over all earlier pending transfers. An amount outside the bounds resolves the transfer,
which tightens the bounds of later ones. The initial bounds resolve most of a batch. The remaining
transfers are resolved iteratively, with two steps per pass:

1. Running sums over each account's legs apply the newly resolved transfers to the bounds.
2. Tasks of bounded size process pending transfers in order, so each result is immediately available
   to later transfers in the same task. Any partitioning is correct. Partitioning by source resolves
   accounts that run out of funds. Co-locating the earliest transfers resolves dependency chains
   and, since nothing before them is pending, guarantees that each pass resolves all of them.

Resolved transfers are never revised, so the result is identical to serial execution.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerline.functions.money import TOTAL
from tellerline.scale.joins import broadcast_if_small, lookup, with_presence
from tellerline.scale.limits import get_max_rows_per_task
from tellerline.scale.ordering import BLOCK_COLUMN, BlockPlan, preceding_sum
from tellerline.scale.scratch import Pin, pin, read_checkpoints

_TRANSFER_COLUMNS = ("seq", "payer", "payee", "amount", "credited")
_MIN_TASKS_TO_SPLIT = 4


def fund_in_order(transfers: DataFrame, source: str, target: str) -> DataFrame:
    """Set ``balance`` to the source account's balance immediately before each transfer.

    ``transfers`` must have a unique ``seq``, the ``source`` and ``target`` account columns, the
    source's opening ``balance``, the ``amount`` to debit and the ``credited`` amount. A transfer is
    applied if ``credited`` is not null and the amount does not exceed the balance.
    """
    checkpoint = pin(transfers)
    with_balance = checkpoint.frame.filter("balance IS NOT NULL").withColumns(
        {"payer": F.col(source), "payee": F.col(target)}
    )
    block_plan = BlockPlan.plan(
        _split_into_legs(with_balance),
        ["account"],
        ["seq", "is_credit"],
        2 * checkpoint.rows,
    )
    payable = with_balance.filter("credited IS NOT NULL")
    unfunded = _find_unfunded_transfers(
        _select_legs_for_bounds(payable, checkpoint.rows), block_plan
    )

    is_applied_sql = "credited IS NOT NULL AND NOT refused"
    legs = _split_into_legs(
        with_presence(with_balance, "seq", unfunded, "refused"),
        credit_if=is_applied_sql,
    )
    running_totals = block_plan.scan(
        legs, moved=preceding_sum(f"IF({is_applied_sql}, delta, NULL)")
    )
    return (
        running_totals.filter("NOT is_credit")
        .withColumn("balance", F.expr("balance + moved").cast(TOTAL))
        .select(*transfers.columns)
        .unionByName(checkpoint.frame.filter("balance IS NULL"))
    )


def _find_unfunded_transfers(legs: DataFrame, block_plan: BlockPlan) -> DataFrame:
    """Return the ``seq`` of each transfer with insufficient funds at execution time."""
    first_pass = _checkpoint_pass(_initial_balance_bounds(legs, block_plan))
    passes = [first_pass, *_resolve_pending_transfers(first_pass, block_plan)]
    unfunded = read_checkpoints(passes).filter("NOT funded").select("seq")
    return broadcast_if_small(
        unfunded, sum(checkpoint["refused"] for checkpoint in passes)
    )


def _resolve_pending_transfers(
    last_pass: Pin, block_plan: BlockPlan, stalled: bool = False
) -> list[Pin]:
    """Resolve each transfer pending in ``last_pass`` exactly once and return the pass checkpoints.

    Passes stall when an account repeatedly runs out of funds, because each result depends on the
    previous one. After a stall, the maximum task size is used. If many transfers are still pending,
    the earlier half is resolved first to avoid reshuffling the later half on every pass.
    """
    max_task_rows = get_max_rows_per_task(last_pass.frame.sparkSession)
    passes = []
    while pending_count := last_pass["open"]:
        if stalled and pending_count > _MIN_TASKS_TO_SPLIT * max_task_rows:
            median_seq = last_pass.frame.filter("funded IS NULL").agg(
                F.percentile_approx("seq", 0.5)
            )
            is_early = F.col("seq") <= median_seq.first()[0]
            early_passes = _resolve_pending_transfers(
                _checkpoint_pass(last_pass.frame.filter(is_early)), block_plan, stalled
            )
            remaining = last_pass.frame.filter(F.isnotnull("funded") | ~is_early)
            last_pass = _checkpoint_pass(
                remaining.unionByName(
                    read_checkpoints(early_passes).filter(F.isnotnull("funded"))
                )
            )
            passes += early_passes
        partitioned = _partition_pending_transfers(
            _tighten_balance_bounds(last_pass, block_plan),
            last_pass,
            max_task_rows if stalled else None,
        )
        passes.append(_checkpoint_pass(_resolve_within_partitions(partitioned)))
        stalled = passes[-1]["open"] > last_pass["open"] // 2
        last_pass = passes[-1]
    return passes


def _checkpoint_pass(transfers: DataFrame) -> Pin:
    bounds = [
        f"CAST(IF(funded IS NULL, {bound}, NULL) AS {TOTAL}) AS {bound}"
        for bound in ("low", "high")
    ]
    return pin(
        transfers.selectExpr(*_TRANSFER_COLUMNS, "funded", *bounds),
        open=F.expr("count_if(funded IS NULL)"),
        refused=F.expr("count_if(NOT funded)"),
    )


def _split_into_legs(transfers: DataFrame, credit_if: str = "true") -> DataFrame:
    """Explode each transfer into debit and credit legs, with the balance change in ``delta``."""
    return (
        transfers.selectExpr("*", "explode(array(false, true)) AS is_credit")
        .filter(f"NOT is_credit OR {credit_if}")
        .selectExpr(
            "*",
            "IF(is_credit, payee, payer) AS account",
            "IF(is_credit, credited, -amount) AS delta",
        )
    )


def _select_legs_for_bounds(transfers: DataFrame, row_count: int) -> DataFrame:
    """Return the legs that need sorting, flagging those that may be unfunded as ``in_doubt``.

    Most payers' opening balances cover their maximum possible outflow. A simple aggregate finds
    them so their legs can skip the sort. The extra stages only pay off for batches too large for
    one task.
    """
    if row_count <= get_max_rows_per_task(transfers.sparkSession):
        return _split_into_legs(transfers).withColumn("in_doubt", F.lit(True))
    min_balance = F.expr(
        "min(IF(is_credit, NULL, balance)) + sum(least(delta, 0))"
    ).alias("lowest")
    worst_case_balances = (
        _split_into_legs(transfers, credit_if="credited < 0")
        .groupBy("account")
        .agg(min_balance)
    )
    checkpoint = pin(worst_case_balances.filter("lowest < 0").select("account"))
    at_risk_accounts = broadcast_if_small(checkpoint.frame, checkpoint.rows)
    legs = _split_into_legs(
        with_presence(transfers, "payer", at_risk_accounts, "in_doubt")
    )
    return lookup(legs, at_risk_accounts, "account", "left_semi")


def _initial_balance_bounds(legs: DataFrame, block_plan: BlockPlan) -> DataFrame:
    running_totals = block_plan.scan(
        legs,
        down=preceding_sum("IF(in_doubt, least(delta, 0), delta)"),
        up=preceding_sum("IF(in_doubt, greatest(delta, 0), delta)"),
    )
    is_funded = F.expr(
        "CASE WHEN amount <= low THEN true WHEN amount > high THEN false END"
    )
    return (
        running_totals.filter("NOT is_credit")
        .selectExpr(*_TRANSFER_COLUMNS, "balance + down AS low", "balance + up AS high")
        .withColumn("funded", is_funded)
    )


def _tighten_balance_bounds(last_pass: Pin, block_plan: BlockPlan) -> DataFrame:
    """Return pending transfers with bounds tightened by the transfers resolved in ``last_pass``."""
    pending_payers = (
        last_pass.frame.filter("funded IS NULL")
        .selectExpr("payer AS account")
        .distinct()
    )
    legs = _split_into_legs(last_pass.frame, credit_if="funded IS NOT NULL")
    applied_delta_sql = "CASE WHEN funded THEN delta WHEN NOT funded THEN 0 END"
    running_totals = block_plan.scan(
        lookup(
            legs,
            broadcast_if_small(pending_payers, last_pass["open"]),
            "account",
            "left_semi",
        ),
        up=preceding_sum(f"{applied_delta_sql} - least(delta, 0)"),
        down=preceding_sum(f"{applied_delta_sql} - greatest(delta, 0)"),
    )
    bounds = ("low + up AS low", "high + down AS high")
    return running_totals.filter("funded IS NULL").selectExpr(
        *_TRANSFER_COLUMNS, *bounds
    )


def _partition_pending_transfers(
    transfers: DataFrame, last_pass: Pin, block_rows: int | None
) -> DataFrame:
    """Co-locate the earliest block of pending transfers and partition the rest by payer and block."""
    pending = last_pass.frame.filter("funded IS NULL")
    seq_plan = BlockPlan.plan(pending, [], ["seq"], last_pass["open"], block_rows)
    payer_plan = BlockPlan.plan(
        pending, ["payer"], ["seq"], last_pass["open"], block_rows
    )
    partition_key = F.when(~seq_plan.holds(0), F.xxhash64("payer", BLOCK_COLUMN))
    partitioned = payer_plan.numbered(transfers).repartition(
        len(seq_plan), partition_key
    )
    return partitioned.drop(BLOCK_COLUMN).sortWithinPartitions("seq")


def _resolve_within_partitions(transfers: DataFrame) -> DataFrame:
    """Add ``funded`` (null if unresolved), tightening bounds sequentially within each partition."""
    account_columns = ("payer", "payee")
    money_columns = ("amount", "credited", "low", "high")

    def to_cents(amounts: pa.Array) -> list[int]:
        amounts = amounts.cast(pa.decimal128(38, 2))
        words = np.frombuffer(
            amounts.buffers()[1], np.int64, 2 * len(amounts), 16 * amounts.offset
        )
        low_words, high_words = words[0::2], words[1::2]
        if (high_words == low_words >> 63).all():
            return low_words.tolist()
        return [
            high << 64 | low
            for low, high in zip(low_words.view("u8").tolist(), high_words.tolist())
        ]

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        low_adjustments = defaultdict(int)
        high_adjustments = defaultdict(int)
        for batch in batches:
            funded_flags = []
            account_values = [batch[name].to_pylist() for name in account_columns]
            rows = zip(
                *account_values, *(to_cents(batch[name]) for name in money_columns)
            )
            for payer, payee, amount, credited, low, high in rows:
                is_funded = amount <= low + low_adjustments[payer]
                if not is_funded and amount <= high + high_adjustments[payer]:
                    funded_flags.append(None)
                    continue
                funded_flags.append(is_funded)
                for account, delta in ((payer, -amount), (payee, credited)):
                    applied_delta = delta if is_funded else 0
                    low_adjustments[account] += applied_delta - min(delta, 0)
                    high_adjustments[account] += applied_delta - max(delta, 0)
            yield batch.append_column("funded", pa.array(funded_flags, pa.bool_()))

    ddl_fields = [f"{name} {dtype}" for name, dtype in transfers.dtypes]
    return transfers.mapInArrow(
        resolve_partition, ", ".join([*ddl_fields, "funded boolean"])
    )

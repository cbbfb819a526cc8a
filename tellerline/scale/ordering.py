"""Skew-tolerant window functions: running sums, lagged values and row numbers.

A standard window sends all rows for a key to one task. This module splits hot keys into *blocks*
of consecutive rows. Each block is a separate window partition, and its results are merged with the
aggregates of the key's other blocks. Block boundaries are sampled, but only affect load balancing,
never results. Other keys are not split and cost no more than a standard window.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerline.scale.limits import get_rows_per_task

# Caps the boundary list and the broadcast of block totals. Block size grows to stay within it.
MAX_BLOCKS = 100_000

BLOCK_COLUMN = "_block"

_SAMPLES_PER_BLOCK = 20
_JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

_PRECEDING_FRAME = "OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_CUMULATIVE_FRAME = "OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
_UNBOUNDED_FRAME = (
    "OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
)


@dataclass(frozen=True)
class Scan:
    """A window aggregate of the SQL expression ``value`` over preceding or following rows.

    The other fields are SQL templates: ``within`` aggregates inside one window partition, ``total``
    aggregates a whole block, and ``merged`` combines a row's result with that of the other blocks.
    """

    value: str
    within: str
    total: str
    merged: str


def preceding_sum(value: str) -> Scan:
    """Build a scan that sums the key's preceding rows, or yields 0 if there are none."""
    within = f"coalesce(sum({{value}}) {_PRECEDING_FRAME}, 0)"
    return Scan(value, within, "sum({value})", "{own} + coalesce({carried}, 0)")


def preceding_count() -> Scan:
    """Build a scan that counts the key's preceding rows."""
    return preceding_sum("1")


def following_sum(value: str) -> Scan:
    """Build a scan that sums the key's following rows, or yields 0 if there are none."""
    within = f"coalesce(sum({{value}}) {_UNBOUNDED_FRAME}, 0) - coalesce(sum({{value}}) {_CUMULATIVE_FRAME}, 0)"
    return replace(preceding_sum(value), within=within)


def preceding_max(value: str) -> Scan:
    """Build a scan for the maximum value in the key's preceding rows."""
    return Scan(
        value,
        f"max({{value}}) {_PRECEDING_FRAME}",
        "max({value})",
        "greatest({own}, {carried})",
    )


def previous_non_null(value: str) -> Scan:
    """Build a scan for the last non-null value in the key's preceding rows."""
    total = "max_by({value}, IF(isnull({value}), NULL, struct({order})))"
    return Scan(
        value,
        f"last({{value}}, true) {_PRECEDING_FRAME}",
        total,
        "coalesce({own}, {carried})",
    )


def next_non_null(value: str) -> Scan:
    """Build a scan for the first non-null value in the key's following rows."""
    within = "lead({value}) IGNORE NULLS OVER ({window})"
    total = "min_by({value}, IF(isnull({value}), NULL, struct({order})))"
    return Scan(value, within, total, "coalesce({own}, {carried})")


@dataclass(frozen=True)
class BlockPlan:
    """Block boundaries for hot keys, reusable across DataFrames with a similar key distribution.

    ``cuts`` holds the sorted boundaries, each a JSON-encoded key hash and ``order`` column values.
    If ``keys`` is empty, all rows are treated as a single key.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[str] = ()
    cut_type: str = ""
    hot_hashes: Sequence[int] = ()

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        count: int | None = None,
        block_size: int | None = None,
    ) -> BlockPlan:
        """Sample ``df`` to find hot keys and block boundaries. ``count`` may be an upper bound."""
        unsplit_plan = cls(keys, order)
        count = df.count() if count is None else count
        block_size = max(
            block_size or get_rows_per_task(df.sparkSession, count), count // MAX_BLOCKS
        )
        if count <= block_size:
            return unsplit_plan

        stride = min(_SAMPLES_PER_BLOCK, block_size)
        sample = df.sample(stride / block_size, seed=0).select(
            unsplit_plan._position().alias("cut")
        )
        rank = F.row_number().over(Window.partitionBy("cut.key_hash").orderBy("cut"))
        sorted_bounds = F.sort_array(F.collect_list("cut"))
        bounds, hot_hashes = (
            sample.withColumn("rank", rank)
            .filter(F.col("rank") % stride == 0)
            .agg(
                F.transform(
                    sorted_bounds,
                    lambda bound: F.to_json(bound, _JSON_TIMESTAMP_OPTIONS),
                ),
                F.collect_set("cut.key_hash"),
            )
            .first()
        )
        return cls(
            keys,
            order,
            bounds,
            sample.schema["cut"].dataType.simpleString(),
            hot_hashes,
        )

    @classmethod
    def starting_at(cls, block_starts: DataFrame, order: Sequence[str]) -> BlockPlan:
        """Build an unkeyed plan split at ``block_starts``, which are collected to the driver."""
        positions = block_starts.select(cls([], order)._position().alias("cut"))
        sorted_bounds = F.sort_array(F.collect_list("cut"))
        json_bounds = F.transform(
            sorted_bounds, lambda bound: F.to_json(bound, _JSON_TIMESTAMP_OPTIONS)
        )
        bounds = positions.agg(json_bounds).first()[0]
        return cls(
            [], order, bounds, positions.schema["cut"].dataType.simpleString(), [0]
        )

    def __len__(self) -> int:
        return len(self.cuts) + 1

    def numbered(self, df: DataFrame) -> DataFrame:
        """Add ``BLOCK_COLUMN``, the number of boundaries at or before each row.

        The value is constant for an unsplit key. It is computed by a binary search with one
        projection per level, which Spark compiles like any other projection.
        """
        df = df.withColumns({"_position": self._position(), BLOCK_COLUMN: F.lit(0)})
        for level in reversed(range(len(self.cuts).bit_length())):
            pivots = self._literals(self.cuts[2**level - 1 :: 2 ** (level + 1)])
            next_bit = F.when(
                F.get(pivots, BLOCK_COLUMN) <= F.col("_position"), 1
            ).otherwise(0)
            df = df.withColumn(BLOCK_COLUMN, 2 * F.col(BLOCK_COLUMN) + next_bit)
        return df.drop("_position")

    def holds(self, block_index: int) -> Column:
        """Return a predicate matching rows in the given block. Only valid for unkeyed plans."""
        in_block = F.lit(True)
        if block_index > 0:
            in_block &= (
                self._position() >= self._literals([self.cuts[block_index - 1]])[0]
            )
        if block_index < len(self.cuts):
            in_block &= self._position() < self._literals([self.cuts[block_index]])[0]
        return in_block

    def is_cut(self) -> Column:
        """Return a predicate matching rows that belong to a hot key."""
        hashes = ", ".join(f"{key_hash}L" for key_hash in self.hot_hashes)
        return F.expr(f"{self._key_hash()} IN ({hashes})") if hashes else F.lit(False)

    def scan(self, df: DataFrame, **scans: Scan) -> DataFrame:
        """Add one column per scan. ``order`` must uniquely identify the rows within each key."""
        values = {name: scan.value for name, scan in scans.items()}
        if not self.cuts:
            return df.selectExpr(
                "*", *_build_window_exprs(scans, values, self.keys, self.order)
            )

        df = self.numbered(df)
        partition_cols = [*self.keys, BLOCK_COLUMN]
        join_key = f"struct({', '.join(partition_cols)})"
        block_totals = [
            F.expr(
                scan.total.format(value=scan.value, order=", ".join(self.order))
            ).alias(name)
            for name, scan in scans.items()
        ]
        carry_exprs = _build_window_exprs(
            scans, {name: name for name in scans}, self.keys, [BLOCK_COLUMN]
        )
        # Safe to broadcast: one row per block of a hot key, so at most about 2 * MAX_BLOCKS rows.
        carry_df = (
            df.filter(self.is_cut())
            .groupBy(*partition_cols)
            .agg(*block_totals)
            .selectExpr(
                f"{join_key} AS _place", f"struct({', '.join(carry_exprs)}) AS _carry"
            )
        )
        merged_cols = {
            name: F.expr(scan.merged.format(own=name, carried=f"_carry.{name}"))
            for name, scan in scans.items()
        }
        return (
            df.selectExpr(
                "*", *_build_window_exprs(scans, values, partition_cols, self.order)
            )
            .join(F.broadcast(carry_df), F.expr(f"{join_key} = _place"), "left")
            .withColumns(merged_cols)
            .drop(BLOCK_COLUMN, "_place", "_carry")
        )

    def _key_hash(self) -> str:
        return f"xxhash64({', '.join(self.keys)})" if self.keys else "0L"

    def _position(self) -> Column:
        return F.expr(
            f"struct({self._key_hash()} AS key_hash, {', '.join(self.order)})"
        )

    def _literals(self, bounds: Sequence[str]) -> Column:
        return F.from_json(
            F.lit(f"[{', '.join(bounds)}]"),
            f"array<{self.cut_type}>",
            _JSON_TIMESTAMP_OPTIONS,
        )


def scan_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count: int | None = None,
    /,
    **scans: Scan,
) -> DataFrame:
    """Build a block plan for ``df`` and apply the scans.

    ``df`` is evaluated several times, so checkpoint it with ``pin`` if it is expensive to compute.
    """
    return BlockPlan.plan(df, keys, order, count).scan(df, **scans)


def _build_window_exprs(
    scans: dict[str, Scan],
    values: dict[str, str],
    keys: Sequence[str],
    order: Sequence[str],
) -> list[str]:
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"
    return [
        f"{scan.within.format(value=values[name], window=window_spec)} AS {name}"
        for name, scan in scans.items()
    ]

"""Exact k-nearest-neighbour search over binary codes, using incremental multi-index hashing.

Each code is split into m segments and indexed by each of them. If every segment of two codes
differs in more than r bits, their Hamming distance is at least m * (r + 1). Probing all segment
values within radius r therefore finds every code closer than that bound, and a query is complete
once its k-th smallest distance is below it (Norouzi, Punjani and Fleet, "Fast exact search in
Hamming space with multi-index hashing", 2014).

Each radius takes one equi-join over the pending queries. Query codes are deduplicated, and among
corpus rows that share a code, only the k with the lowest ids are indexed.

A query generates thousands of probes, so probes are neither broadcast nor shuffled. Instead, the
index is partitioned into *cells*, keyed by segment and the high half of the segment value. A query
is replicated once to each cell within the radius, and the task that holds the cell generates the
probes locally.
"""

from __future__ import annotations

import math
from collections.abc import Container
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerline.llm.frames import let, stage
from tellerline.scale.joins import lookup
from tellerline.scale.limits import get_max_rows_per_task
from tellerline.scale.scratch import Pin, read_checkpoints, temporary_pins
from tellerline.session import overridden

# Segments should be about log2(row count) bits wide. Below this range each probe matches too much
# of the index, and above it a query with distant neighbours needs too many probes.
_SEGMENT_BITS = range(16, 25)

# Allows a join on cell and key without reshuffling inputs that are partitioned only by cell.
_CO_PARTITION_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

_PARTITION_KEYS = ("cell", "slice")
_PROBES_PER_TASK = 1_000_000
_HIT_TYPE = "struct<distance: int, id: bigint>"


def binary_quantize(vector: Column | str) -> Column:
    """Quantize a vector to one bit per element, set if positive, and pad the code to whole bytes.

    Null and NaN elements become zero bits. A null or empty vector returns null.
    """

    def pack_bits(elements: Column) -> Column:
        def to_hex_digit(position: Column) -> Column:
            values = (
                F.nanvl(F.get(elements, 4 * position + bit), F.lit(0.0))
                for bit in range(4)
            )
            return F.hex(
                sum(
                    F.when(x > 0, 8 >> bit).otherwise(0) for bit, x in enumerate(values)
                )
            )

        positions = F.sequence(
            F.lit(0), 2 * F.ceil(F.size(elements) / 8).cast("int") - 1
        )
        return F.when(
            F.size(elements) > 0,
            F.unhex(F.array_join(F.transform(positions, to_hex_digit), "")),
        )

    return let(F.col(vector) if isinstance(vector, str) else vector, pack_bits)


def find_nearest_codes(
    corpus: DataFrame, queries: DataFrame, k: int = 10, segments: int | None = None
) -> DataFrame:
    """Find the ``k`` nearest corpus rows per query. Both inputs need ``id`` and a binary ``code``.

    Returns ``query_id``, a 1-based ``rank``, ``neighbour_id`` and the Hamming ``distance``. Ties
    are broken by lowest id. A query that is also in the corpus matches itself. Rows with a null id
    or code are ignored, duplicate rows count once, and shorter codes are zero-padded. If the corpus
    has fewer than ``k`` rows, all are returned. ``segments`` affects only performance.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    max_code_bytes = F.nvl(F.max(F.length("code")), F.lit(0))
    rank_within_code = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    with temporary_pins() as retain:
        query_pin = stage(_select_valid_codes(queries), bytes=max_code_bytes)
        candidates = (
            _select_valid_codes(corpus)
            .withColumn("place", rank_within_code)
            .filter(F.col("place") <= k)
        )
        corpus_pin = stage(candidates, bytes=max_code_bytes)
        layout = _SegmentLayout.of(
            8 * max(corpus_pin["bytes"], query_pin["bytes"], 1),
            corpus_pin.rows,
            segments,
        )
        top_k = _search_top_k(
            query_pin.frame.select("code").distinct(),
            corpus_pin,
            layout,
            min(k, corpus_pin.rows),
        )
        neighbours = lookup(query_pin.frame, top_k, "code", "inner").select(
            "id", F.posexplode("best")
        )
        ranked = neighbours.selectExpr(
            "id AS query_id",
            "pos + 1 AS rank",
            "col.id AS neighbour_id",
            "col.distance",
        )
        return retain(stage(ranked)).frame


@dataclass(frozen=True)
class _SegmentLayout:
    """Layout of a code as ``count`` segments of ``width`` bits, with the last one zero-padded."""

    count: int
    width: int

    @classmethod
    def of(cls, code_bits: int, num_rows: int, count: int | None) -> _SegmentLayout:
        """Choose a layout based on the row count, unless a segment ``count`` is requested."""
        count = count or round(
            code_bits / max(math.log2(num_rows + 1), _SEGMENT_BITS[0])
        )
        count = max(count, math.ceil(code_bits / _SEGMENT_BITS[-1]))
        return cls(count, math.ceil(code_bits / count))

    def parts(self) -> Column:
        """Split the ``code`` column into an array of segment values."""
        hex_code = F.rpad(F.hex("code"), math.ceil(self.count * self.width / 4), "0")
        values = []
        for start_bit in range(0, self.count * self.width, self.width):
            hex_start = start_bit // 4
            hex_stop = math.ceil((start_bit + self.width) / 4)
            unaligned = F.conv(
                F.substring(hex_code, hex_start + 1, hex_stop - hex_start), 16, 10
            ).cast("bigint")
            aligned = F.shiftright(unaligned, 4 * hex_stop - start_bit - self.width)
            values.append((aligned % 2**self.width).cast("int"))
        return F.array(*values)

    @property
    def low_bits(self) -> int:
        """Number of low-order segment bits that vary within a cell."""
        return self.width // 2

    def cell(self, value: Column) -> Column:
        """Compute the cell id from a segment value and the row's ``segment`` column."""
        return F.shiftright(value, self.low_bits).cast("bigint") * self.count + F.col(
            "segment"
        )

    def high_flips(self, radius: int) -> Column:
        """Return the high-half XOR masks that a low-half mask can extend to ``radius`` set bits."""
        popcounts = range(radius - self.low_bits, radius + 1)
        return F.expr(
            _bit_masks_sql(self.width - self.low_bits, popcounts, self.low_bits)
        )

    def low_flips(self, popcount: Column) -> Column:
        """Return the low-half XOR masks with exactly ``popcount`` bits set."""
        mask_arrays = (
            _bit_masks_sql(self.low_bits, [count]) for count in range(self.low_bits + 1)
        )
        return F.get(F.expr(f"array({', '.join(mask_arrays)})"), popcount)


@dataclass(frozen=True)
class _SegmentIndex:
    """Index of rows by each segment. Cells are salted into ``slices`` small enough for one task."""

    entries: Pin
    slices: int

    @classmethod
    def of(cls, corpus: DataFrame, layout: _SegmentLayout) -> _SegmentIndex:
        segmented = corpus.select("id", layout.parts().alias("other_parts"))
        exploded = segmented.select(
            "*", F.posexplode("other_parts").alias("segment", "key")
        )
        entries = stage(
            exploded.withColumn("cell", layout.cell(F.col("key"))).drop("segment")
        )
        max_cell_rows = (
            entries.frame.groupBy("cell").count().agg(F.max("count")).first()[0]
        )
        return cls(
            entries,
            math.ceil(max_cell_rows / get_max_rows_per_task(corpus.sparkSession)),
        )

    def beside(
        self, query_cells: DataFrame, num_probes: int
    ) -> tuple[DataFrame, DataFrame]:
        """Co-partition queries and index entries by cell and slice, sized for ``num_probes``."""
        spark = query_cells.sparkSession
        probe_tasks = min(
            num_probes / _PROBES_PER_TASK,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        num_tasks = math.ceil(
            max(probe_tasks, self.entries.rows / get_max_rows_per_task(spark), 2)
        )
        query_cells = query_cells.withColumn(
            "slice", F.explode(F.sequence(F.lit(0), F.lit(self.slices - 1)))
        )
        entries = self.entries.frame.withColumn(
            "slice", F.pmod(F.hash("id"), F.lit(self.slices))
        )
        return query_cells.repartition(
            num_tasks, *_PARTITION_KEYS
        ), entries.repartition(num_tasks, *_PARTITION_KEYS)


def _bit_masks_sql(num_bits: int, popcounts: Container[int], shift: int = 0) -> str:
    masks = (
        mask << shift for mask in range(1 << num_bits) if mask.bit_count() in popcounts
    )
    return f"CAST(array({', '.join(map(str, masks))}) AS array<int>)"


def _select_valid_codes(df: DataFrame) -> DataFrame:
    return df.select(F.col("id").cast("bigint"), "code").dropna().distinct()


def _search_top_k(
    queries: DataFrame, corpus_pin: Pin, layout: _SegmentLayout, k: int
) -> DataFrame:
    """Return each query ``code`` with its sorted ``best`` hits. Requires ``k`` <= corpus size."""
    state = stage(
        queries.withColumn("best", F.array().cast(f"array<{_HIT_TYPE}>")),
        open=F.count("*"),
    )
    if not k or not state.rows:
        return state.frame
    index = _SegmentIndex.of(corpus_pin.frame, layout)

    pending, checkpoints = state.frame, []
    while state["open"]:
        radius = len(checkpoints)
        num_probes = state["open"] * layout.count * math.comb(layout.width, radius)
        top_k = _merge_top_k(
            pending, _probe_at_radius(pending, index, layout, radius, k, num_probes), k
        )
        is_done = F.nvl(_kth_distance(k) < layout.count * (radius + 1), F.lit(False))
        with overridden(queries.sparkSession, _CO_PARTITION_CONF):
            state = stage(
                top_k.withColumn("done", is_done), open=F.count_if(~F.col("done"))
            )
        pending = state.frame.filter(~F.col("done")).drop("done")
        checkpoints.append(state)
    return read_checkpoints(checkpoints).filter("done").drop("done")


def _probe_at_radius(
    pending: DataFrame,
    index: _SegmentIndex,
    layout: _SegmentLayout,
    radius: int,
    k: int,
    num_probes: int,
) -> DataFrame:
    """Return each query's new hits at this radius, pruning those beyond its current k-th distance.

    A row is matched only through the first of its closest segments, which prevents duplicate hits.
    A match through segment s therefore has a distance of at least ``count * radius + s``.
    """
    max_distance = F.nvl(_kth_distance(k), F.lit(layout.count * layout.width))
    segments = (
        pending.select(
            "code", max_distance.alias("bound"), layout.parts().alias("parts")
        )
        .select("*", F.posexplode("parts").alias("segment", "value"))
        .filter(layout.count * radius + F.col("segment") <= F.col("bound"))
    )
    query_cells = segments.withColumn("high", F.explode(layout.high_flips(radius)))
    query_cells = query_cells.withColumn("cell", layout.cell(F.expr("value ^ high")))
    query_cells, entries = index.beside(query_cells, num_probes)
    low_masks = F.explode(layout.low_flips(radius - F.bit_count("high")))
    probes = query_cells.withColumn("low", low_masks).withColumn(
        "key", F.expr("value ^ high ^ low")
    )
    segment_distances = [
        F.expr(f"bit_count(parts[{s}] ^ other_parts[{s}])") for s in range(layout.count)
    ]
    hits = probes.join(entries.hint("shuffle_hash"), [*_PARTITION_KEYS, "key"])
    hits = hits.filter(sum(segment_distances) <= F.col("bound"))
    for segment, distance in enumerate(segment_distances):
        hits = hits.filter(
            distance >= F.when(segment < F.col("segment"), radius + 1).otherwise(radius)
        )
    return hits.select(
        "code", F.struct(sum(segment_distances), "id").cast(_HIT_TYPE).alias("hit")
    )


def _merge_top_k(pending: DataFrame, new_hits: DataFrame, k: int) -> DataFrame:
    """Merge previous and new hits, keeping the top k in ``best`` for each pending ``code``."""
    previous_hits = pending.select("code", F.explode_outer("best").alias("hit"))
    rank = F.row_number().over(
        Window.partitionBy("code").orderBy(F.asc_nulls_last("hit"))
    )
    top_k = (
        previous_hits.union(new_hits)
        .withColumn("rank", rank)
        .filter(F.col("rank") <= k)
    )
    return top_k.groupBy("code").agg(F.sort_array(F.collect_list("hit")).alias("best"))


def _kth_distance(k: int) -> Column:
    return F.get("best", k - 1)["distance"]

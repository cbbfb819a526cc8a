"""Earliest-arrival paths in a temporal graph, where edge times must strictly increase."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerline.scale.joins import broadcast_if_small, lookup
from tellerline.scale.limits import get_rows_per_task
from tellerline.scale.ordering import BlockPlan
from tellerline.scale.scratch import Pin, pin, read_checkpoints, temporary_pins

_MIN_TIME = -(2**63)

# Most paths end within this many hops. Sequential sweeps speed up the longer ones.
_HOPS_BEFORE_SWEEPS = 16


def earliest_arrivals(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Traverse ``edges`` (time, source, target) from ``origins`` in strictly increasing time order.

    Returns each reachable non-origin ``node`` with its earliest arrival ``time`` and predecessor
    (``via``). The edges are read once. Each iteration expands the frontier (the nodes whose arrival
    time just improved) by one hop, then prunes edges that can no longer improve an arrival.
    A long path would need one iteration per hop, so later iterations also sweep the earliest block
    of edges in time order, covering any number of hops within it. The sweep also runs as soon as
    all remaining edges fit in one block.
    """
    initial = origins.toDF("node").distinct()
    initial = initial.selectExpr("node", f"{_MIN_TIME}L AS time", "bigint(NULL) AS via")
    with temporary_pins() as retain:
        frontiers = [pin(initial, earliest=F.min("time"))]
        remaining = pin(_prune_edges(edges.toDF("time", "via", "node"), frontiers[-1]))
        while remaining.rows:
            candidates = _expand_frontier(remaining.frame, frontiers[-1])
            fits_one_task = remaining.rows <= get_rows_per_task(
                edges.sparkSession, remaining.rows
            )
            if fits_one_task or len(frontiers) > _HOPS_BEFORE_SWEEPS:
                in_first_block = BlockPlan.plan(
                    remaining.frame, [], ["time"], remaining.rows
                ).holds(0)
                candidates = candidates.unionByName(
                    _sweep_edge_block(
                        remaining.frame.filter(in_first_block), frontiers[-1]
                    )
                )
            frontiers.append(
                pin(_earliest_arrival_per_node(candidates), earliest=F.min("time"))
            )
            previous, remaining = remaining, pin(
                _prune_edges(remaining.frame, frontiers[-1])
            )
            previous.release()
        return retain(
            pin(
                _earliest_arrival_per_node(
                    read_checkpoints(frontiers).filter("via IS NOT NULL")
                )
            )
        ).frame


def _prune_edges(edges: DataFrame, frontier: Pin) -> DataFrame:
    """Keep edges after the frontier's earliest arrival and before any arrival at their target."""
    arrivals = frontier.frame.selectExpr("node", "time AS arrival")
    later_edges = edges.filter(F.col("time") > F.lit(frontier["earliest"]))
    joined = lookup(later_edges, broadcast_if_small(arrivals, frontier.rows), "node")
    return joined.filter("arrival IS NULL OR time < arrival").drop("arrival")


def _expand_frontier(edges: DataFrame, frontier: Pin) -> DataFrame:
    return (
        lookup(edges, _prepare_frontier_lookup(frontier), "via", "inner")
        .filter("time > since")
        .drop("since")
    )


def _prepare_frontier_lookup(frontier: Pin) -> DataFrame:
    departures = frontier.frame.selectExpr("node AS via", "time AS since")
    return broadcast_if_small(departures, frontier.rows)


def _earliest_arrival_per_node(candidates: DataFrame) -> DataFrame:
    agg_exprs = F.min("time").alias("time"), F.min_by("via", "time").alias("via")
    return candidates.groupBy("node").agg(*agg_exprs)


def _sweep_edge_block(block: DataFrame, frontier: Pin) -> DataFrame:
    """Scan a block in time order for the first edge that reaches each node from the frontier.

    Paths may span multiple hops within the block.
    """

    def scan_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrivals: dict[int, int] = {}
        for batch in batches:
            mask = []
            for time, via, node, is_open in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                is_first = node not in arrivals and (
                    is_open or arrivals.get(via, time) < time
                )
                if is_first:
                    arrivals[node] = time
                mask.append(is_first)
            yield batch.filter(pa.array(mask, pa.bool_()))

    return (
        block.distinct()
        .join(_prepare_frontier_lookup(frontier), "via", "left")
        .selectExpr("time", "via", "node", "coalesce(since < time, false) AS is_open")
        .repartition(1)
        .sortWithinPartitions("time")
        .mapInArrow(scan_edges, "time bigint, via bigint, node bigint, is_open boolean")
        .drop("is_open")
    )

"""Connected components by randomised contraction.

Relabelling each node with its minimum-rank neighbour shrinks any graph by a constant factor
in expectation (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). All steps are aggregations and lookups, so hubs need no extra skew handling.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerline.scale.joins import lookup
from tellerline.scale.limits import get_rows_per_task
from tellerline.scale.scratch import pin, temporary_pins


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of a two-column edge list.

    Returns each ``node`` with ``group_id`` (the lowest id in its component) and ``group_size``.
    """
    with temporary_pins() as retain:
        labels = retain(pin(_label_components(edges))).frame
    components = labels.groupBy("name").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup(labels, components, "name").select("node", "group_id", "group_size")


def _label_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` a label (``name``) that uniquely identifies its component."""
    current = pin(_to_undirected_edges(edges.toDF("a", "b")))
    label_maps = []
    while True:
        label_map = pin(_min_rank_neighbours(current.frame, seed=len(label_maps))).frame
        label_maps.append(label_map)
        previous = current
        current = pin(_contract_edges(current.frame, label_map))
        previous.release()
        if current.rows <= get_rows_per_task(edges.sparkSession, current.rows):
            break
    if current.rows:
        label_maps.append(_local_union_find(current.frame))

    labels = label_maps.pop()
    for label_map in reversed(label_maps):
        labels = lookup(label_map, labels.toDF("name", "final_name"), "name").select(
            "node", F.coalesce("final_name", "name").alias("name")
        )
    return labels


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()


def _min_rank_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Label each ``node`` with the minimum-rank id (``name``) among itself and its neighbours."""

    def rank(node: Column) -> Column:
        # Rank by id in the first iteration, since low ids are older and tend to be hubs.
        return F.xxhash64(node, F.lit(seed)) if seed else node

    a, b = F.col("a"), F.col("b")
    min_rank_node = F.when(rank(a) < rank(b), a).otherwise(b)
    candidates = edges.select(
        F.explode(F.array(a, b)).alias("node"), min_rank_node.alias("name")
    )
    return candidates.groupBy("node").agg(
        F.min_by("name", rank(F.col("name"))).alias("name")
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    joined = edges.join(labels.toDF("a", "new_a"), "a").join(
        labels.toDF("b", "new_b"), "b"
    )
    return _to_undirected_edges(
        joined.filter("new_a != new_b").selectExpr("new_a AS a", "new_b AS b")
    )


def _local_union_find(edges: DataFrame) -> DataFrame:
    """Label components with union-find. The contracted graph must fit in a single task."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict[int, int] = {}

        def find_root(node: int) -> int:
            while (parent_node := parent.setdefault(node, node)) != node:
                parent[node] = parent[parent_node]
                node = parent[node]
            return node

        for batch in batches:
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                root_a, root_b = find_root(a), find_root(b)
                parent[root_a] = root_b
        nodes = list(parent)
        yield pa.record_batch(
            {"node": nodes, "name": [find_root(node) for node in nodes]}
        )

    return edges.coalesce(1).mapInArrow(label_partition, "node bigint, name bigint")

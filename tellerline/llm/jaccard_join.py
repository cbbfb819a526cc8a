"""Exact Jaccard similarity self-join on word shingles, using vertical partitioning.

The global shingle order is range-partitioned into *fragments* of roughly equal load, which splits
each set into segments. A pair's overlap is computed per fragment and then summed (Rong et al.,
"Fast and scalable distributed set similarity joins", 2017). Prefix filtering limits candidates to
pairs that share a shingle early enough in both sets to meet the threshold, with no false negatives.

Duplicates form an *equivalence class* and are joined as a single set. Near duplicates would still
produce a quadratic number of pairs, so grouping first compares each set with the most central set
containing each of its rarest shingles. It then verifies only the candidate pairs that those matches
have not already connected.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerline.graphs.components import connected_components
from tellerline.llm.arrays import run_offsets
from tellerline.llm.blocks import BLOCK_BYTES
from tellerline.llm.frames import dropped_documents, stage, exclude_documents
from tellerline.llm.shingle_sets import shingle_sets
from tellerline.scale.joins import broadcast_if_small, lookup
from tellerline.scale.scratch import Pin, read_checkpoints, temporary_pins


@dataclass(frozen=True)
class Similarity:
    """Join settings: two documents match if their Jaccard similarity is at least ``percent``/100.

    Each document is represented by its set of ``shingle_words``-word shingles, with A-Z lowercased.
    A shorter text is a single shingle. A text that is null or has no words has an empty set and
    matches nothing. ``fragments`` and ``block_bytes`` affect only partitioning, not the result.
    """

    shingle_words: int = 5
    percent: int = 75
    fragments: int = 8
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self):
        if min(self.shingle_words, self.fragments) < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Words and fragments must be positive, and percent from 1 to 100"
            )


def similarity_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Assign every row to its connected component in the similarity graph.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in the component, null only
    if all its ids are null) and ``group_size`` (its row count). Duplicate rows match like any other
    duplicate texts.
    """
    with temporary_pins() as retain:
        groups = _SimilarityJoin(docs, similarity).groups()
        return retain(stage(groups.drop("identity", "kept"))).frame


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row with the lowest id per ``similarity_groups`` group, preserving all columns."""
    with temporary_pins() as retain:
        duplicates = retain(
            dropped_documents(_SimilarityJoin(docs, similarity).groups())
        )
    return exclude_documents(docs, duplicates)


def similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of equivalence classes, and the members of each class.

    The pairs have ``left_id``, ``right_id`` and their ``jaccard`` similarity. The members map every
    row's ``doc_id`` to its ``class_id``, the lowest id in its class. All rows in a class match each
    other and all rows in any class it is paired with.
    """
    with temporary_pins() as retain:
        join = _SimilarityJoin(docs, similarity)
        return (
            retain(stage(join.pairs())).frame,
            retain(stage(join.class_members())).frame,
        )


class _SimilarityJoin:
    """A similarity self-join over a corpus, with one ``node`` per equivalence class.

    A *posting* is an inverted index entry for a rare shingle in a set's prefix. Its ``reach`` is the
    size of the largest set that could still match, given the shingles from that position onward.
    Two sets can match only if, at their first shared shingle, the size of each is at most the
    ``reach`` of the other's posting (positional filtering).
    """

    def __init__(self, docs: DataFrame, similarity: Similarity):
        self._percent = similarity.percent
        self._rows = shingle_sets(
            docs, similarity.shingle_words, similarity.percent, similarity.block_bytes
        ).frame
        matchable = self._rows.filter(F.col("shared").isNotNull())
        self._members = stage(_assign_equivalence_classes(matchable))
        nodes = self._members.frame.filter("row = node").select("row")
        nodes = broadcast_if_small(nodes, self._members.rows)
        sets = matchable.join(nodes, "row", "left_semi").selectExpr(
            "row AS node", "size", "shared"
        )
        self._segments = stage(_segments(sets, similarity.fragments)).frame
        self._postings = stage(self._shared_postings(sets)).frame

    def groups(self) -> DataFrame:
        """Return the ``similarity_groups`` output plus each row's ``identity`` and ``kept`` flag."""
        leader_pairs = self._postings.select(
            "node", "size", "reach", F.col("leader").alias("other")
        )
        edges = self._links(leader_pairs.filter(F.col("node") != F.col("other.node")))
        components = _compute_components([edges])
        postings = stage(_with_groups(self._postings.drop("leader"), components)).frame
        if (extra_edges := self._links(_generate_candidate_pairs(postings))).rows:
            components = _compute_components([edges, extra_edges])

        members = _with_groups(self._members.frame, components)
        group_stats = members.groupBy("group").agg(
            F.min("doc_id").alias("component_id"),
            F.count("*").alias("group_size"),
            F.min(F.struct("identity", "row"))["row"].alias("first"),
        )
        doc_columns = ["identity", "doc_id", "size AS n_shingles"]
        grouped = lookup(members, group_stats, "group", "inner").selectExpr(
            *doc_columns, "component_id", "group_size", "row = first AS kept"
        )
        singletons = self._rows.filter(F.col("shared").isNull())
        return grouped.union(
            singletons.selectExpr(*doc_columns, "doc_id", "1L", "true")
        )

    def pairs(self) -> DataFrame:
        """Return all matching pairs of classes with their Jaccard similarity."""
        postings = self._postings.drop("leader").withColumn("group", F.col("node"))
        edges = self._links(_generate_candidate_pairs(postings)).frame
        class_ids = self._members.frame.filter("row = node").select("node", "class_id")
        for endpoint in ("node", "other"):
            edges = lookup(
                edges, class_ids.toDF(endpoint, f"{endpoint}_id"), endpoint, "inner"
            )
        return edges.selectExpr(
            "IF(node_id < other_id, node_id, other_id) AS left_id",
            "IF(node_id < other_id, other_id, node_id) AS right_id",
            "overlap / (sizes - overlap) AS jaccard",
        )

    def class_members(self) -> DataFrame:
        """Return every row's ``doc_id`` and ``class_id``."""
        singletons = self._rows.filter(F.col("shared").isNull()).select(
            "doc_id", "doc_id"
        )
        return self._members.frame.select("doc_id", "class_id").union(singletons)

    def _shared_postings(self, sets: DataFrame) -> DataFrame:
        """Return postings of shingles in multiple prefixes, with each shingle's ``leader`` posting."""
        percent = self._percent
        prefix = F.expr(
            f"slice(shared, 1, size(shared) - ({percent} * size - 1) DIV 100)"
        )
        postings = sets.select(
            "node", "size", F.size("shared").alias("listed"), F.posexplode(prefix)
        ).selectExpr(
            "col AS shingle",
            "node",
            "size",
            f"{100 + percent}L * (listed - pos) DIV {percent} - size AS reach",
        )
        # The set with the smallest fraction of rarer shingles is most likely to match the others.
        centrality = F.struct(
            (F.col("reach") / F.col("size")).alias("share"), _posting_struct()
        )
        shingle_stats = postings.groupBy("shingle").agg(
            F.max(centrality)["other"].alias("leader"), F.count("*").alias("holders")
        )
        leaders = shingle_stats.filter(
            "holders > 1 AND leader.reach >= leader.size"
        ).drop("holders")
        return lookup(postings, leaders, "shingle", "inner")

    def _links(self, candidates: DataFrame) -> Pin:
        """Verify candidate posting pairs and return the matching node pairs with their overlap."""
        filtered = candidates.filter("size <= other.reach AND other.size <= reach")
        pairs = filtered.selectExpr(
            "node", "other.node AS other", "size + other.size AS sizes"
        )
        pairs = stage(pairs.distinct())

        left_segments = self._segments.join(
            broadcast_if_small(pairs.frame, pairs.rows), "node"
        )
        right_nodes = broadcast_if_small(
            pairs.frame.select("other").distinct(), pairs.rows
        )
        right_segments = self._segments.toDF("other", "fragment", "other_segment")
        right_segments = right_segments.join(right_nodes, "other", "left_semi")
        joined = lookup(left_segments, right_segments, ["other", "fragment"], "inner")
        segment_overlap = F.size(F.array_intersect("segment", "other_segment"))
        overlaps = joined.groupBy("node", "other", "sizes").agg(
            F.sum(segment_overlap).alias("overlap")
        )
        return stage(
            overlaps.filter(f"100 * overlap >= {self._percent} * (sizes - overlap)")
        )


def _assign_equivalence_classes(matchable: DataFrame) -> DataFrame:
    """Add the ``node`` and ``class_id`` of each row's equivalence class, and drop its shingles."""
    signature = F.coalesce("signature", F.unhex(F.hex("row")))
    rows = matchable.drop("shared").withColumn("signature", signature)
    classes = rows.groupBy("signature").agg(
        F.min("row").alias("node"), F.min("doc_id").alias("class_id")
    )
    return lookup(rows, classes, "signature", "inner").drop("signature")


def _segments(sets: DataFrame, n_fragments: int) -> DataFrame:
    """Split the set of each ``node`` into one ``segment`` per ``fragment`` of the shingle order.

    Fragment boundaries are quantiles of a sample of one shingle per set. The choice of boundaries
    does not affect the total overlaps.
    """
    sample = sets.selectExpr("shared[pmod(hash(node), size(shared))] AS shingle")
    quantiles = [i / n_fragments for i in range(1, n_fragments)]
    bounds = np.array(
        sample.approxQuantile("shingle", quantiles, 0.01) if quantiles else [], np.int64
    )

    def split_into_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = batch["shared"].flatten()
            nodes = np.repeat(
                batch["node"].to_numpy(), batch["shared"].value_lengths().to_numpy()
            )
            fragment_ids = np.searchsorted(bounds, shingles.to_numpy()).astype(np.int32)
            offsets = run_offsets(nodes, fragment_ids)
            yield pa.record_batch(
                {
                    "node": nodes[offsets[:-1]],
                    "fragment": fragment_ids[offsets[:-1]],
                    "segment": pa.ListArray.from_arrays(offsets, shingles),
                }
            )

    return sets.mapInArrow(
        split_into_segments, "node bigint, fragment int, segment array<bigint>"
    )


def _generate_candidate_pairs(postings: DataFrame) -> DataFrame:
    """Pair each posting with every ``other`` for its shingle from a smaller set in another group.

    Postings are joined to per-group aggregates first, so pairs within a group are never generated.
    The smaller set in a match must have ``reach >= size``, which prunes most postings.
    """
    smaller = postings.filter("reach >= size").withColumnRenamed("group", "other_group")
    group_bounds = smaller.groupBy("shingle", "other_group").agg(
        F.min("size").alias("least_size"), F.max("reach").alias("most_reach")
    )
    candidate_groups = lookup(postings, group_bounds, "shingle", "inner").filter(
        "group != other_group AND least_size <= least(size, reach) AND size <= most_reach"
    )
    other_postings = smaller.select("shingle", "other_group", _posting_struct())
    candidates = lookup(
        candidate_groups, other_postings, ["shingle", "other_group"], "inner"
    )
    return candidates.filter(
        "other.size < size OR (other.size = size AND other.node < node)"
    )


def _compute_components(edge_checkpoints: list[Pin]) -> Pin:
    edges = read_checkpoints(edge_checkpoints).select("node", "other")
    return stage(connected_components(edges).selectExpr("node", "group_id AS group"))


def _with_groups(df: DataFrame, components: Pin) -> DataFrame:
    """Add the ``group`` of each row's ``node``, defaulting to the node itself if it has no edges."""
    labelled = lookup(df, broadcast_if_small(components.frame, components.rows), "node")
    return labelled.withColumn("group", F.coalesce("group", "node"))


def _posting_struct() -> Column:
    return F.struct("node", "size", "reach").alias("other")

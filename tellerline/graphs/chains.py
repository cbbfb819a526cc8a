"""Algorithms for graphs with at most one parent per node, such as manager or request chains.

Both functions use pointer doubling. Each node's ``jump`` column points to an ancestor, and each
iteration doubles the distance, so n edges take about log2(n) iterations. Cycles are allowed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerline.scale.joins import lookup, union_all, with_presence
from tellerline.scale.scratch import pin


def find_marked_subtrees(edges: DataFrame) -> DataFrame:
    """Return each ``node`` that is ``marked`` or has a marked ancestor.

    ``edges`` has the columns ``node``, ``parent`` and ``marked``.
    """
    state = edges.select("node", F.col("parent").alias("jump"), "marked")
    current = pin(state, marked=F.count_if("marked"))
    previous_marked_count = 0
    while current["marked"] > previous_marked_count:
        ancestors = current.frame.toDF("jump", "next_jump", "marked_above")
        is_marked = F.col("marked") | F.coalesce("marked_above", F.lit(False))
        state = current.frame.join(ancestors, "jump", "left").select(
            "node",
            F.when(~is_marked, F.col("next_jump")).alias("jump"),
            is_marked.alias("marked"),
        )
        # Prune unmarked nodes with no ancestors left to visit: they cannot affect any descendant.
        pruned = state.filter(F.col("marked") | F.col("jump").isNotNull())
        previous = current
        current = pin(pruned, marked=F.count_if("marked"))
        previous_marked_count = previous["marked"]
        previous.release()
    return current.frame.filter("marked").select("node")


def aggregate_hierarchy(edges: DataFrame, weight_cols: Sequence[str]) -> DataFrame:
    """Return each ``node`` with its root (``top``), ``depth``, and subtree sum of each weight.

    ``edges`` has ``node``, ``parent`` and the weight columns. A node with a null or unknown parent
    is a root. ``top`` and ``depth`` are null if the ancestor chain reaches a cycle. The subtree of
    a node on a cycle is the entire cycle and all its descendants, each counted once.
    """
    weight_types = {name: edges.schema[name].dataType for name in weight_cols}
    flagged_edges = with_presence(edges, "parent", edges.select("node"), "has_parent")
    current = pin(
        flagged_edges.select(
            "node",
            F.when(F.col("has_parent"), F.col("parent")).alias("jump"),
            F.when(~F.col("has_parent"), F.col("node")).alias("top"),
            F.col("has_parent").cast("bigint").alias("depth"),
            F.col("node").alias("lowest"),
            *weight_cols,
        ),
        climbing=F.count("jump"),
    )
    while current["climbing"]:
        previous = current
        current = pin(
            _pointer_jump_step(current.frame, weight_types),
            climbing=F.count("jump"),
            landings=F.count_if("landed_on"),
            lowered=F.count_if("lowered"),
        )
        previous.release()
        # Once the set of pointer targets stops shrinking, it contains exactly the cycle nodes.
        if (
            current["landings"] == previous.metrics.get("landings")
            and not current["lowered"]
        ):
            break

    state = current.frame
    if current["climbing"]:
        state = _with_cycle_totals(state, edges, weight_types)
    depth = F.when(F.col("top").isNotNull(), F.col("depth"))
    return state.select("node", "top", depth.alias("depth"), *weight_cols)


def _pointer_jump_step(state: DataFrame, weight_types: dict) -> DataFrame:
    """Add each node's totals to its ``jump`` ancestor, then advance to that ancestor's pointer."""
    active = state.filter(F.col("jump").isNotNull())
    ancestors = state.select(
        F.col("node").alias("jump"),
        F.struct("jump", "top", "depth", "lowest").alias("above"),
    )
    advanced = active.join(ancestors, "jump").selectExpr(
        "node",
        "above.jump",
        "above.top",
        "depth + above.depth AS depth",
        "least(lowest, above.lowest) AS lowest",
        "above.lowest < lowest AS lowered",
        "above.lowest AS cycle",
        *weight_types,
    )
    resolved = state.filter(F.col("jump").isNull()).select(
        "node", "top", "depth", "lowest", *weight_types
    )
    contributions = active.selectExpr(
        "jump AS node", "true AS landed_on", *weight_types
    )
    state_cols = ("jump", "top", "depth", "lowest", "lowered", "cycle")
    return (
        union_all([advanced, resolved, contributions], fill_missing=True)
        .groupBy("node")
        .agg(
            *(F.max(name).alias(name) for name in state_cols),
            *(
                F.sum(name).cast(dtype).alias(name)
                for name, dtype in weight_types.items()
            ),
            (F.count("landed_on") > 0).alias("landed_on"),
        )
    )


def _with_cycle_totals(
    state: DataFrame, edges: DataFrame, weight_types: dict
) -> DataFrame:
    """Recompute cycle nodes' totals over their whole component, as pointer doubling overcounts."""
    reaches_cycle = F.col("jump").isNotNull()
    members = state.filter(reaches_cycle).select("node", "cycle").join(edges, "node")
    sums = F.struct(
        *(F.sum(name).cast(dtype).alias(name) for name, dtype in weight_types.items())
    )
    cycle_totals = members.groupBy("cycle").agg(sums.alias("whole"))
    on_cycle = reaches_cycle & F.col("landed_on")
    corrected = lookup(state.filter(on_cycle), cycle_totals, "cycle").withColumns(
        {name: F.col(f"whole.{name}") for name in weight_types}
    )
    return state.filter(~on_cycle).unionByName(corrected.drop("whole"))

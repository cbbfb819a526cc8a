"""Mixing sources to target weights, by budgets that flow down a tree. Only built-in functions run.

Documents hang in the leaves of a tree, such as domain, language and source. A node shares its
budget among its children by weight. What a child cannot supply goes to its siblings, so a shortage
reaches the level above only when they are all used up.

A leaf is read in epochs, each in a seeded order of its own, until its budget is met. That order is
never built: it is enough to find the draw at which the last epoch ends, which two aggregations do
with about the square root of the leaf's documents in any one task. Selecting is then a filter.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerline.llm.frames import join_as_struct, stage, unique_column_name, words
from tellerline.scale.joins import broadcast_if_small, lookup
from tellerline.scale.scratch import Pin, temporary_pins

_SAMPLE_KEY_BITS = 62


@dataclass(frozen=True)
class Level:
    """One level of the tree: the ``label`` of a document's node, and the weights among siblings.

    Labels without a weight of their own get ``default``, and so does the node of the null label.
    """

    label: Column | str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if not all(weight >= 0 for weight in (self.default, *self.weights.values())):
            raise ValueError("Weights must not be negative")

    def weight_of(self, label: Column) -> Column:
        """The weight of the node with this label."""
        pairs = (
            (F.lit(name), F.lit(float(weight))) for name, weight in self.weights.items()
        )
        listed = F.create_map(*chain.from_iterable(pairs)).cast("map<string, double>")
        return F.coalesce(F.try_element_at(listed, label), F.lit(float(self.default)))


def mix_sources(
    docs: DataFrame,
    levels: Sequence[Level],
    budget: int | None = None,
    share: float = 1.0,
    max_epochs: float = 1.0,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Select ``budget`` tokens, or else that ``share`` of all there are, to the tree's weights.

    Returns a row for each use of a document, with its ``epoch`` from 0 and the ``n_tokens`` that it
    contributes. Those are all its ``tokens``, by default its words, except in a leaf's last
    document, which is returned whole but counts only up to the budget. No leaf is read more than
    ``max_epochs`` times, so the result falls short only if the whole tree does.

    Documents without tokens, and those under a node of weight 0, are never selected. Rows with the
    same id, or none, and the same number of tokens tie in every order. They are selected together
    and, if they come last, share the rest of the budget, rounded up.
    """
    if min(share, max_epochs, budget or 0) < 0:
        raise ValueError("The budget and the number of epochs must not be negative")
    path = F.array(*(_as_column(level.label).cast("string") for level in levels))
    tokens = (F.size(words("text")) if tokens is None else tokens).cast("bigint")
    with temporary_pins() as keep:
        counted = stage(
            docs.select(path.alias("path"), "doc_id", tokens.alias("tokens"))
        )
        sized = counted.frame.filter(F.col("tokens") > 0)
        leaves = stage(
            sized.groupBy("path").agg(
                F.sum("tokens").alias("supply"), F.count("*").alias("docs")
            ),
            supply=F.sum("supply"),
        )
        budget = round(share * (leaves["supply"] or 0)) if budget is None else budget
        budgets = stage(allocate_leaf_budgets(leaves.frame, levels, budget, max_epochs))
        prefixes = keep(stage(_compute_sampling_cutoffs(sized, budgets, seed)))
    return _select_documents(docs, path, tokens, prefixes, seed)


def allocate_leaf_budgets(
    leaves: DataFrame, levels: Sequence[Level], budget: int, max_epochs: float
) -> DataFrame:
    """Add a whole ``budget`` to leaves that have a ``path`` of labels and a ``supply`` of tokens.

    Leaves under a node of weight 0 are left out.
    """
    for depth, level in enumerate(levels):
        leaves = leaves.filter(level.weight_of(F.col("path")[depth]) > 0)
    capacity = F.sum(F.floor(F.col("supply") * max_epochs)).alias("capacity")

    budgets = None
    for depth, level in enumerate(levels):
        nodes = leaves.groupBy(F.slice("path", 1, depth + 1).alias("node")).agg(
            capacity
        )
        nodes = nodes.withColumns(
            {
                "parent": F.slice("node", 1, depth),
                "weight": level.weight_of(F.col("node")[depth]),
            }
        )
        if budgets is None:
            nodes = nodes.withColumn("inherited", F.lit(budget).cast("bigint"))
        else:
            nodes = nodes.join(budgets.toDF("parent", "inherited"), "parent")
        budgets = _allocate_child_budgets(nodes)
    return leaves.join(budgets.toDF("path", "budget"), "path")


def _allocate_child_budgets(nodes: DataFrame) -> DataFrame:
    """Each ``node`` with its ``budget``: a part of what its parent has, by weight, up to capacity.

    Siblings run out in the order of capacity over weight, so one pass in that order finds those
    that do. The others' shares are rounded cumulatively, which loses no token.
    """
    siblings = Window.partitionBy("parent")
    capacity = F.col("capacity")
    weight = F.col("weight")
    inherited = F.col("inherited")
    in_order = siblings.orderBy(capacity / weight, "node")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    budget_left = inherited - F.sum(capacity).over(so_far) + capacity
    weight_left = F.sum(weight).over(siblings) - F.sum(weight).over(so_far) + weight
    nodes = nodes.withColumn("used_up", capacity * weight_left <= budget_left * weight)

    used_up = F.col("used_up")
    reached = F.col("open_weight")
    nodes = nodes.withColumn(
        "open_weight", F.sum(F.when(~used_up, weight)).over(so_far)
    )
    rest = inherited - F.sum(F.when(used_up, capacity).otherwise(0)).over(siblings)
    handed_out = F.round(rest * (reached / F.max(reached).over(siblings))).cast(
        "bigint"
    )
    nodes = nodes.withColumn("handed_out", F.coalesce(handed_out, F.lit(0)))

    own = F.col("handed_out") - F.lag("handed_out", 1, 0).over(in_order)
    budget = F.when(used_up, capacity).otherwise(F.least(own, capacity))
    return nodes.select("node", budget.alias("budget"))


def _compute_sampling_cutoffs(sized: DataFrame, budgets: Pin, seed: int) -> DataFrame:
    """For each ``path``: its ``whole_epochs``, then the ``last_draw`` and its ``last_tokens``."""
    leaves = budgets.frame.selectExpr(
        "path",
        "CAST(budget DIV supply AS INT) AS whole_epochs",
        "budget % supply AS wanted",
        f"{2**_SAMPLE_KEY_BITS} DIV ceil(sqrt(docs)) AS band_width",
    )
    unfinished = broadcast_if_small(leaves.filter(F.col("wanted") > 0), budgets.rows)
    drawn = (
        lookup(sized, unfinished, "path", "inner")
        .withColumn("draw", _sample_key(seed, F.col("whole_epochs"), F.col("tokens")))
        .withColumn("band", F.expr("draw DIV band_width"))
    )
    last_band = broadcast_if_small(
        _find_cutoff_step(drawn, "band").drop("rows"), budgets.rows
    )
    last = _find_cutoff_step(
        lookup(drawn.drop("wanted"), last_band, ["path", "band"], "inner"), "draw"
    )
    ends = last.selectExpr(
        "path", "draw AS last_draw", "ceil(wanted / rows) AS last_tokens"
    )
    return leaves.select("path", "whole_epochs").join(ends, "path", "left")


def _find_cutoff_step(drawn: DataFrame, step: str) -> DataFrame:
    """The ``step`` in which each leaf reaches its ``wanted`` tokens, and how many it then lacks."""
    steps = drawn.groupBy("path", "wanted", step).agg(
        F.sum("tokens").alias("tokens"), F.count("*").alias("rows")
    )
    before = F.sum("tokens").over(Window.partitionBy("path").orderBy(step)) - F.col(
        "tokens"
    )
    needs = steps.withColumn("wanted", F.col("wanted") - before)
    return needs.filter(F.col("wanted").between(1, F.col("tokens"))).drop("tokens")


def _select_documents(
    docs: DataFrame, path: Column, tokens: Column, prefixes: Pin, seed: int
) -> DataFrame:
    """A row for each epoch in which a document lies within its leaf's prefix."""
    size = unique_column_name(docs, "size")
    use = unique_column_name(docs, "use")
    marked, finding = join_as_struct(docs, path, prefixes.frame, prefixes.rows)
    prefix = F.col(finding)
    whole_epochs = prefix["whole_epochs"]
    draw = _sample_key(seed, whole_epochs, F.col(size))
    last_epoch = F.when(draw <= prefix["last_draw"], whole_epochs).otherwise(
        whole_epochs - 1
    )
    epochs = F.when(
        (F.col(size) > 0) & (last_epoch >= 0), F.sequence(F.lit(0), last_epoch)
    )
    uses = marked.withColumn(size, tokens).withColumn(use, F.explode(epochs))

    is_last = (F.col(use) == whole_epochs) & (draw == prefix["last_draw"])
    counted = F.when(is_last, prefix["last_tokens"]).otherwise(F.col(size))
    return uses.withColumns({"epoch": F.col(use), "n_tokens": counted}).drop(
        finding, size, use
    )


def _sample_key(seed: int, epoch: Column, tokens: Column) -> Column:
    """A document's place in the order of an epoch."""
    hashed = F.xxhash64(F.lit(seed), epoch, F.col("doc_id").cast("bigint"), tokens)
    return F.shiftrightunsigned(hashed, 64 - _SAMPLE_KEY_BITS)


def _as_column(label: Column | str) -> Column:
    return F.col(label) if isinstance(label, str) else label

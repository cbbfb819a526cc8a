"""Resolution of password changes, where each must supply the last successfully set password."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerline.graphs.chains import aggregate_hierarchy
from tellerline.scale.joins import lookup
from tellerline.scale.limits import get_rows_per_task
from tellerline.scale.ordering import next_non_null, scan_by_key
from tellerline.scale.scratch import pin

# Maximum number of changes per user to collect into an array.
_MAX_ARRAY_LENGTH = 1_000

_FOLD_SQL = """
    aggregate(
        changes,
        named_struct('digest', hashed_password, 'taken', CAST(array() AS array<bigint>)),
        (state, change) -> IF(
            change.password_digest = state.digest,
            named_struct(
                'digest', change.new_password_digest, 'taken', array_append(state.taken, change.seq)
            ),
            state
        )
    ).taken
"""


def successful_changes(attempts: DataFrame) -> DataFrame:
    """Return the ``seq`` of each attempt whose old password matches the user's current one.

    ``attempts`` must have non-null ``seq``, ``user_id``, the user's initial ``hashed_password``,
    ``password_digest`` and ``new_password_digest``. Most users are resolved by folding over a
    short array. Skewed users with many attempts are resolved by graph traversal instead.
    """
    attempts = attempts.select(
        "seq", "user_id", "hashed_password", "password_digest", "new_password_digest"
    )
    is_skewed = F.col("count") > min(
        _MAX_ARRAY_LENGTH, get_rows_per_task(attempts.sparkSession, 0)
    )
    attempts_with_counts = lookup(
        attempts, attempts.groupBy("user_id").count(), "user_id"
    )
    materialized = pin(attempts_with_counts, crowded=F.count_if(is_skewed))
    fold_results = _resolve_by_array_fold(materialized.frame.filter(~is_skewed))
    if not materialized["crowded"]:
        return fold_results
    return fold_results.union(
        _resolve_by_chain_traversal(
            materialized.frame.filter(is_skewed), materialized["crowded"]
        )
    )


def _resolve_by_array_fold(attempts: DataFrame) -> DataFrame:
    change = F.struct("seq", "password_digest", "new_password_digest")
    return (
        attempts.groupBy("user_id", "hashed_password")
        .agg(F.sort_array(F.collect_list(change)).alias("changes"))
        .selectExpr(f"explode({_FOLD_SQL}) AS seq")
    )


def _resolve_by_chain_traversal(attempts: DataFrame, attempt_count: int) -> DataFrame:
    """Link each attempt to the next one that supplies its new password, and traverse the chain.

    If an attempt succeeds, the linked attempt is the next to succeed. The successful attempts
    therefore form the chain that starts at the first attempt to supply the initial password.
    """
    digests = F.array("password_digest", "new_password_digest")
    exploded_digests = attempts.select(
        "seq", "user_id", F.posexplode(digests).alias("is_new", "digest")
    )
    next_attempt_seq = next_non_null("IF(is_new = 0, seq, NULL)")
    linked_df = scan_by_key(
        exploded_digests,
        ["user_id", "digest"],
        ["seq", "is_new"],
        2 * attempt_count,
        parent=next_attempt_seq,
    )
    chain_starts = (
        attempts.filter("password_digest = hashed_password")
        .groupBy("user_id")
        .agg(F.min("seq").alias("seq"), F.lit(1).alias("starts"))
    )
    edges = linked_df.filter("is_new = 1").join(chain_starts, "seq", "left")
    edges = pin(
        edges.selectExpr("seq AS node", "parent", "coalesce(starts, 0) AS starts")
    ).frame
    return (
        aggregate_hierarchy(edges, ["starts"])
        .filter("starts > 0")
        .selectExpr("node AS seq")
    )

"""Point-in-time lookups for rows that are inserted or deleted partway through a feed.

An operator's input table may include ``CREATED_AT`` and ``DELETED_AT``: the ``seq`` of the
requests that insert and delete each row, or null if there is no such request. A request matches
only the rows that exist as of its own ``seq``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerline.functions.outcomes import accepted
from tellerline.scale.joins import lookup

CREATED_AT = "created_at"
DELETED_AT = "deleted_at"

_VALIDITY_PREDICATES = {
    CREATED_AT: f"({CREATED_AT} IS NULL OR {CREATED_AT} < seq)",
    DELETED_AT: f"({DELETED_AT} IS NULL OR {DELETED_AT} >= seq)",
}


def with_exists_flag(
    requests: DataFrame,
    join_key: str,
    lookup_df: DataFrame,
    lookup_key: str,
    flag_column: str,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Flag whether each request has a match as of its ``seq``, and add the ``carry`` columns."""
    validity_columns = [
        name for name in _VALIDITY_PREDICATES if name in lookup_df.columns
    ]
    candidates = lookup_df.selectExpr(
        f"{lookup_key} AS {join_key}",
        f"true AS {flag_column}",
        *carry,
        *validity_columns,
    )
    exists_sql = " AND ".join(
        [
            f"{flag_column} IS NOT NULL",
            *(_VALIDITY_PREDICATES[name] for name in validity_columns),
        ]
    )
    carry_columns = {name: F.expr(f"IF({exists_sql}, {name}, NULL)") for name in carry}
    joined_df = lookup(requests, candidates, join_key).withColumns(
        {flag_column: F.expr(exists_sql), **carry_columns}
    )
    return joined_df.drop(*validity_columns)


def union_accepted_inserts(stored_df: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Union stored rows with accepted inserts, using each insert's ``seq`` as ``CREATED_AT``."""
    inserted_df = outcomes.filter(accepted()).select(
        *stored_df.columns, F.col("seq").alias(CREATED_AT)
    )
    return stored_df.unionByName(inserted_df, allowMissingColumns=True)

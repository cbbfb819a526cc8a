"""Bulk inserts, updates and deletes on any declared table, with an outcome for every request.

Requests are rows with a unique ``seq`` and the table's own column names. Other columns pass through
to the outcomes. Stored and parent rows may have lifetimes (see ``lifetimes``).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerline import codes, policy
from tellerline.functions.outcomes import (
    Rule,
    accepted,
    nullify_if_rejected,
    with_outcome,
)
from tellerline.operators.claims import resolve_unique_claims
from tellerline.operators.conform import UNREADABLE, conform_table
from tellerline.operators.integrity import first_validation_error
from tellerline.operators.keys import KeyAssignment, assign_keys
from tellerline.operators.lifetimes import DELETED_AT, with_exists_flag
from tellerline.operators.precedence import get_column_versions
from tellerline.scale.joins import lookup, union_all, with_presence
from tellerline.scale.parallel import concurrently
from tellerline.scale.scratch import pin
from tellerline.sources.schema import TOMBSTONE_COLUMN, Table
from tellerline.sources.tables import parent_of

Parents = Mapping[Table, DataFrame]

# An insert may carry this column: the ``seq`` at which a row added by the same feed last gave up
# its unique value. Inserts compete for a value only if they agree in it.
FREED_AT = "freed_at"

NO_SUCH_ROW = "no such row"
_MAX_SEQ = 2**63 - 1


@dataclass(frozen=True)
class Applied:
    """What a batch of requests did.

    ``table`` is the table afterwards and ``outcomes`` has one row per request. ``high_water`` is
    the highest key given out, if rows could be inserted. ``changes``, where given, holds only the
    rows that differ, with ``REMOVED`` marking deletions. ``stamps``, where given, say which request
    last overwrote each value (see ``precedence``).
    """

    table: DataFrame
    outcomes: DataFrame
    high_water: int | None = None
    changes: DataFrame | None = None
    stamps: DataFrame | None = None


class RequestBatch(NamedTuple):
    """Requests of one kind, and the code for those that are rejected."""

    requests: DataFrame
    code: int = codes.INVALID


def select_requests(feed: DataFrame, kind: str, *columns: str) -> DataFrame:
    """One kind of a feed's requests, each once, with ``seq``, ``kind`` and the given columns."""
    return (
        feed.filter(F.col("kind") == kind)
        .selectExpr("seq", "kind", *columns)
        .distinct()
    )


def append_rows(
    stored: DataFrame,
    table: Table,
    inserts: RequestBatch,
    high_water: int,
    parents: Parents | None = None,
    run_time: datetime = policy.DEFAULT_RUN_TIME,
) -> Applied:
    """Insert the requests that keep every rule of the table, numbering them after ``high_water``.

    Outcomes carry the new row, or nulls if it was rejected. A rejected request reserves nothing.
    """
    judged = _validate_inserts(
        stored, table, inserts, high_water, parents or {}, run_time
    )
    added = judged.rows.filter(accepted()).select(*table.columns)
    return Applied(
        stored.select(*table.columns).unionByName(added), judged.rows, judged.high_water
    )


def update_by_key(
    stored: DataFrame,
    table: Table,
    updates: RequestBatch,
    parents: Parents | None = None,
) -> Applied:
    """Overwrite the columns that the requests have, nulls too. The last valid request wins.

    A null or unknown key is no error and changes nothing. Outcomes say which were ``applied``.
    """
    judged = _validate_updates(stored, table, updates, parents or {})
    revised = _apply_updates(stored, table, [judged]).select(*table.columns)
    return Applied(
        revised, judged, stamps=get_column_versions(table, judged.filter("applied"))
    )


def delete_by_key(
    stored: DataFrame, table: Table, deletes: RequestBatch, in_use: DataFrame
) -> Applied:
    """Delete rows unless their key is among ``in_use``, the keys that other tables hold.

    A null, unknown or already deleted key is no error. Outcomes say which ones ``deleted`` a row.
    """
    judged = _validate_deletes(stored, table, deletes, in_use)
    gone = judged.filter("deleted").select(table.key)
    return Applied(stored.join(gone, table.key, "left_anti"), judged)


def upsert_by_key(stored: DataFrame, table: Table, upserts: RequestBatch) -> Applied:
    """Replace or insert whole rows. ``table`` gains the winning ``seq``, null where untouched."""
    judged = validate_rows(upserts, table)
    winners = latest_by_key(
        judged.filter(accepted()), table.key_columns, table.value_columns
    )
    winners = winners.select(*table.key_columns, "latest.*")
    untouched = stored.join(winners, table.key_columns, "left_anti")
    merged = untouched.unionByName(winners, allowMissingColumns=True)
    return Applied(
        merged, judged, changes=winners, stamps=get_column_versions(table, winners)
    )


def apply_changes(
    stored: DataFrame,
    table: Table,
    inserts: RequestBatch,
    updates: Sequence[RequestBatch],
    deletes: RequestBatch,
    in_use: DataFrame,
    high_water: int,
    parents: Parents | None = None,
    editable: Column | None = None,
) -> Applied:
    """Apply interleaved inserts, updates and deletes.

    Updates and deletes reach only stored rows that still exist and are ``editable``, never added
    ones. A deletion therefore depends on no other request, and its ``seq`` is all that the others
    need: it ends the row for later updates, and frees its unique values for later inserts.
    """
    parents = parents or {}
    editable = F.lit(True) if editable is None else editable
    deleted = _validate_deletes(stored.filter(editable), table, deletes, in_use)
    ends = deleted.filter("deleted").select(table.key, F.col("seq").alias(DELETED_AT))
    lasting = stored.join(ends, table.key, "left").withColumn(
        TOMBSTONE_COLUMN, F.isnotnull(DELETED_AT)
    )
    reachable = lasting.filter(editable)
    inserted, *updated = concurrently(
        stored.sparkSession,
        [
            partial(_validate_inserts, lasting, table, inserts, high_water, parents),
            *(
                partial(_validate_updates, reachable, table, batch, parents)
                for batch in updates
            ),
        ],
    )

    revised = _apply_updates(lasting, table, updated)
    added = inserted.rows.filter(accepted()).select(*table.columns)
    differing = revised.filter(F.col("edited") | F.col(TOMBSTONE_COLUMN)).select(
        *table.columns, TOMBSTONE_COLUMN
    )
    judged = (deleted, *updated, inserted.rows)
    shared = [
        name for name in deleted.columns if all(name in rows.columns for rows in judged)
    ]
    return Applied(
        table=revised.filter(~F.col(TOMBSTONE_COLUMN))
        .select(*table.columns)
        .unionByName(added),
        outcomes=union_all(rows.select(*shared) for rows in judged),
        high_water=inserted.high_water,
        changes=differing.unionByName(added.withColumn(TOMBSTONE_COLUMN, F.lit(False))),
        stamps=get_column_versions(
            table, *(rows.filter("applied") for rows in updated)
        ),
    )


def validate_rows(batch: RequestBatch, table: Table) -> DataFrame:
    """Type the requests as whole rows of the table, key included, and check their columns."""
    fault = F.coalesce(_parse_error_reason(), first_validation_error(table.fields))
    rows = conform_table(batch.requests, table)
    return with_outcome(rows, Rule(fault.isNotNull(), batch.code, fault)).drop(
        UNREADABLE
    )


def latest_by_key(
    requests: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Per key, the struct ``latest``: the ``seq`` and the columns of its last request."""
    return requests.groupBy(*keys).agg(
        F.max_by(F.struct(*columns, "seq"), "seq").alias("latest")
    )


def update_from_latest(
    stored: DataFrame, requests: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Give each stored row the columns of its last request, and set ``edited`` if it has one."""
    matched = F.col("latest").isNotNull()
    values = {
        name: F.expr(f"IF(latest IS NULL, {name}, latest.{name})") for name in columns
    }
    edited = F.col("edited") | matched if "edited" in stored.columns else matched
    return (
        stored.join(latest_by_key(requests, [key], columns), key, "left")
        .withColumns({**values, "edited": edited})
        .drop("latest")
    )


def _parse_error_reason() -> Column:
    return F.concat(UNREADABLE, F.lit(" is unreadable or out of range"))


def _add_validation_error(rows: DataFrame, applies: Column, reason: str) -> DataFrame:
    return rows.withColumn("fault", F.coalesce("fault", F.when(applies, reason)))


def _validate_constraints(
    conformed: DataFrame, table: Table, parents: Parents
) -> DataFrame:
    """Add ``fault``: the first column or foreign key rule that the row's values break."""
    fault = F.coalesce(
        _parse_error_reason(), first_validation_error(table.value_fields)
    )
    rows = conformed.withColumn("fault", fault).drop(UNREADABLE)
    for field in table.foreign_keys:
        parent = parent_of(field)
        rows = with_exists_flag(rows, field.name, parents[parent], parent.key, "found")
        dangling = F.col(field.name).isNotNull() & ~F.col("found")
        rows = _add_validation_error(rows, dangling, f"{field.name} is unknown").drop(
            "found"
        )
    return rows


def _validate_inserts(
    stored: DataFrame,
    table: Table,
    inserts: RequestBatch,
    high_water: int,
    parents: Parents,
    run_time: datetime = policy.DEFAULT_RUN_TIME,
) -> KeyAssignment:
    conformed = conform_table(inserts.requests.drop(table.key), table, run_time)
    rows = _validate_constraints(conformed, table, {table: stored, **parents})
    if table.unique_columns:
        rows = _flag_unique_violations(rows, stored, table.unique_columns)
    judged = with_outcome(
        rows, Rule(F.isnotnull("fault"), inserts.code, F.col("fault"))
    )
    judged = nullify_if_rejected(judged.drop("fault"), *table.value_columns)
    return assign_keys(judged, table.key, high_water, where=accepted())


def _flag_unique_violations(
    rows: DataFrame, stored: DataFrame, unique: Sequence[str]
) -> DataFrame:
    """Fault the inserts whose unique values a stored row or an earlier accepted insert holds."""
    end = (
        F.coalesce(DELETED_AT, F.lit(_MAX_SEQ))
        if DELETED_AT in stored.columns
        else F.lit(_MAX_SEQ)
    )
    for column in unique:
        rows = lookup(
            rows, stored.groupBy(column).agg(F.max(end).alias("held_until")), column
        )
        taken = F.col("seq") <= F.col("held_until")
        rows = _add_validation_error(rows, taken, f"{column} is taken").drop(
            "held_until"
        )

    claims = rows.filter("fault IS NULL")
    if FREED_AT in claims.columns:
        claims = claims.withColumns(
            {column: F.struct(column, FREED_AT) for column in unique}
        )
    rows = with_presence(
        rows, "seq", resolve_unique_claims(claims, unique).select("seq"), "granted"
    )
    return _add_validation_error(
        rows, ~F.col("granted"), f"{' or '.join(unique)} is taken"
    ).drop("granted")


def _validate_updates(
    stored: DataFrame, table: Table, updates: RequestBatch, parents: Parents
) -> DataFrame:
    written = table.only(*set(updates.requests.columns).intersection(table.columns))
    if written.unique_columns:
        raise ValueError(
            f"Unique columns cannot be updated: {', '.join(written.unique_columns)}"
        )
    conformed = conform_table(updates.requests, written)
    rows = _validate_constraints(conformed, written, {table: stored, **parents})
    judged = with_outcome(
        with_exists_flag(rows, table.key, stored, table.key, "found"),
        Rule(~F.col("found"), codes.OK, NO_SUCH_ROW),
        Rule(F.isnotnull("fault"), updates.code, F.col("fault")),
    )
    applied = F.col("found") & accepted()
    return pin(judged.withColumn("applied", applied).drop("fault", "found")).frame


def _validate_deletes(
    stored: DataFrame, table: Table, deletes: RequestBatch, in_use: DataFrame
) -> DataFrame:
    key = table.key
    asked = deletes.requests.groupBy(key).agg(F.min("seq").alias("first_seq"))
    # With their size known, a few keys are broadcast to filter a huge child table as it is scanned.
    targets = pin(asked.join(stored, key, "left_semi")).frame
    blocked = in_use.toDF(key).distinct().join(targets, key, "left_semi")
    rows = lookup(
        deletes.requests, with_presence(targets, key, blocked, "blocked"), key
    )
    judged = with_outcome(
        rows,
        Rule(F.col("first_seq").isNull(), codes.OK, NO_SUCH_ROW),
        Rule(F.col("blocked"), deletes.code, f"{key} is still in use"),
        Rule(F.col("seq") > F.col("first_seq"), codes.OK, NO_SUCH_ROW),
    )
    deleted = accepted() & F.col("seq").eqNullSafe(F.col("first_seq"))
    return pin(judged.withColumn("deleted", deleted).drop("first_seq", "blocked")).frame


def _apply_updates(
    stored: DataFrame, table: Table, judged: Sequence[DataFrame]
) -> DataFrame:
    """Each column takes the last applied value among the batches that write it."""
    writers: dict[tuple[int, ...], list[str]] = {}
    for column in table.value_columns:
        batches = tuple(
            index for index, rows in enumerate(judged) if column in rows.columns
        )
        if batches:
            writers.setdefault(batches, []).append(column)

    stored = stored.withColumn("edited", F.lit(False))
    for batches, columns in writers.items():
        applied = (
            judged[i].filter("applied").select("seq", table.key, *columns)
            for i in batches
        )
        stored = update_from_latest(stored, union_all(applied), table.key, columns)
    return stored

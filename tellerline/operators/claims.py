"""First-write-wins conflict resolution for unique constraints."""

from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerline.scale.joins import lookup, union_all
from tellerline.scale.ordering import BlockPlan
from tellerline.scale.scratch import Pin, pin


def resolve_unique_claims(claims: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``seq`` and ``columns`` for claims that conflict with no earlier *granted* claim.

    With multiple columns, a rejected claim does not reserve its other values: given (1, a), (1, b)
    and (2, b), the first and third are granted. Values must not be null.

    Two passes alternate, each followed by dropping claims that conflict with those just granted.
    The parallel pass grants claims that are earliest on every column. The sequential pass processes
    the earliest pending block in order, so a chain of conflicts does not need one pass per claim.
    """
    claims = claims.select("seq", *columns)
    if len(columns) == 1:
        return _earliest_claims_on_all_columns(claims, columns)

    granted = [pin(_earliest_claims_on_all_columns(claims, columns)).frame]
    pending = pin(_drop_conflicting_claims(claims, granted[-1], columns))
    while pending.rows:
        if len(granted) % 2:
            newly_granted = _resolve_earliest_block(pending, columns)
        else:
            newly_granted = _earliest_claims_on_all_columns(pending.frame, columns)
        granted.append(pin(newly_granted).frame)
        previous = pending
        pending = pin(_drop_conflicting_claims(pending.frame, granted[-1], columns))
        previous.release()
    return union_all(granted)


def _drop_conflicting_claims(
    claims: DataFrame, granted: DataFrame, columns: Sequence[str]
) -> DataFrame:
    for column in columns:
        claims = lookup(claims, granted.select(column), column, "left_anti")
    return claims


def _earliest_claims_on_all_columns(
    claims: DataFrame, columns: Sequence[str]
) -> DataFrame:
    earliest_per_column = [
        claims.groupBy(column).agg(F.min("seq").alias("seq")) for column in columns
    ]
    return reduce(lambda left, right: left.join(right, "seq"), earliest_per_column)


def _resolve_earliest_block(claims: Pin, columns: Sequence[str]) -> DataFrame:
    def filter_granted_claims(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        reserved_values: set[tuple[int, object]] = set()
        for batch in batches:
            granted_mask = []
            for values in zip(*(batch[column].to_pylist() for column in columns)):
                requested_values = set(enumerate(values))
                granted_mask.append(reserved_values.isdisjoint(requested_values))
                if granted_mask[-1]:
                    reserved_values |= requested_values
            yield batch.filter(pa.array(granted_mask, pa.bool_()))

    first_block = claims.frame.filter(
        BlockPlan.plan(claims.frame, [], ["seq"], claims.rows).holds(0)
    )
    return (
        first_block.repartition(1)
        .sortWithinPartitions("seq")
        .mapInArrow(filter_granted_claims, first_block.schema)
    )

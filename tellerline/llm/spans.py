"""Merge and remove document spans, which are zero-based, half-open ``[start, stop)`` intervals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerline.llm.frames import join_as_struct, identity, let, stage
from tellerline.scale.scratch import Pin

_SPANS_TYPE = "array<struct<start: int, stop: int>>"


def merged_spans(spans: DataFrame) -> Pin:
    """Merge overlapping or adjacent spans into a sorted ``spans`` array per ``identity``.

    With starts and stops sorted separately, a gap occurs where a start exceeds the previous stop.
    """
    grouped = spans.groupBy("identity").agg(
        F.collect_set(F.struct("start", "stop")).alias("all")
    )
    endpoints = grouped.select(
        "identity",
        F.sort_array("all.start").alias("starts"),
        F.sort_array("all.stop").alias("stops"),
    )
    starts, stops = F.col("starts"), F.col("stops")
    merged_starts = F.filter(
        starts, lambda start, i: F.nvl(start > F.get(stops, i - 1), F.lit(True))
    )
    merged_stops = F.filter(
        stops, lambda stop, i: F.nvl(F.get(starts, i + 1) > stop, F.lit(True))
    )
    merged = endpoints.select(
        "identity",
        F.arrays_zip(merged_starts, merged_stops).cast(_SPANS_TYPE).alias("spans"),
    )
    return stage(merged, spans=F.sum(F.size("spans")))


def remove_spans(
    docs: DataFrame, merged: Pin, segments: Column, separator: str
) -> DataFrame:
    """Remove the output of ``merged_spans`` from each text. Spans index the ``segments`` array.

    Adds the spans as ``removed`` and their total length as ``n_removed``. Texts without spans are
    unchanged.
    """
    joined, match_col = join_as_struct(
        docs, identity(), merged.frame, merged.rows + (merged["spans"] or 0)
    )
    spans = F.coalesce(F.col(match_col)["spans"], F.array().cast(_SPANS_TYPE))

    def exclude_spans(items: Column) -> Column:
        def slice_gap(index: Column) -> Column:
            start = F.coalesce(F.get(spans, index - 1)["stop"], F.lit(0))
            stop = F.coalesce(F.get(spans, index)["start"], F.size(items))
            return F.slice(items, start + 1, stop - start)

        return F.flatten(F.transform(F.sequence(F.lit(0), F.size(spans)), slice_gap))

    remaining_text = F.array_join(let(segments, exclude_spans), separator)
    num_removed = F.aggregate(
        spans, F.lit(0), lambda acc, span: acc + span["stop"] - span["start"]
    )
    outputs = {
        "text": F.when(F.col(match_col).isNull(), F.col("text")).otherwise(
            remaining_text
        ),
        "removed": spans,
        "n_removed": num_removed.cast("bigint"),
    }
    return joined.withColumns(outputs).drop(match_col)

"""Removing runs of lines that the corpus already holds. Only built-in functions run.

Every few consecutive lines form a window, known by a 128-bit hash. Only hashes and positions are
shuffled to find each window's first occurrence, and a window that a third of all documents share
is reduced to one row in each task before that.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerline.llm.frames import identity, stage
from tellerline.llm.spans import remove_spans, merged_spans
from tellerline.scale.joins import broadcast_if_small, lookup
from tellerline.scale.scratch import temporary_pins


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove from each ``text`` the lines covered by a window that also occurs earlier.

    Lines end at a line feed and compare exactly. Earlier means in a document with a lower id, or
    further up in the same one. All windows are judged on the input, and one that holds only white
    space never counts. ``removed`` lists the spans of lines that went, and ``n_removed`` counts
    those lines.

    Every row comes back. A text that is null or shorter than a window is unchanged, and one that
    loses all lines is empty. Rows with the same id and text get the same result, as neither is
    earlier than the other.
    """
    if window < 1:
        raise ValueError("A window needs at least one line")
    place = F.struct("identity", "start")
    with temporary_pins() as keep:
        windows = stage(_hash_line_windows(docs, window)).frame
        tallies = windows.groupBy("high", "low").agg(
            F.min(place).alias("first"), F.count("*").alias("occurrences")
        )
        repeated = stage(tallies.filter(F.col("occurrences") > 1).drop("occurrences"))
        firsts = broadcast_if_small(repeated.frame, repeated.rows)
        later = lookup(windows, firsts, ["high", "low"], "inner").filter(
            place > F.col("first")
        )
        spans = keep(merged_spans(later.withColumn("stop", F.col("start") + window)))
    return remove_spans(docs, spans, F.split("text", "\n"), "\n")


def _hash_line_windows(docs: DataFrame, window: int) -> DataFrame:
    """The ``identity`` and ``start`` of each window, and its hash as ``high`` and ``low``."""
    split = docs.select(
        identity().alias("identity"), F.split("text", "\n").alias("lines")
    )
    last = F.size("lines") - window
    starts = split.withColumn(
        "start", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last)))
    )
    lines = [F.get("lines", F.col("start") + number) for number in range(window)]
    return starts.filter(F.concat(*lines).rlike(r"\S")).select(
        "identity",
        "start",
        F.xxhash64(F.lit(0), *lines).alias("high"),
        F.xxhash64(F.lit(1), *lines).alias("low"),
    )

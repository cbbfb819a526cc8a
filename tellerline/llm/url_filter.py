"""Allow and block lists for URLs, matched by joining on hashes. Only built-in functions run.

A URL is expanded into *expressions*, each a suffix of its host with a prefix of its path. They meet
the rules in an equi-join on the first four bytes of their SHA-256, and a hit counts once the whole
digests agree. No rule looks further into a URL than its *stem*, the longest such expression, so
URLs are reduced to their distinct stems first. A site that holds a third of all pages is then
judged a few times, not once for every page.
"""

import json
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerline.llm.frames import join_as_struct, stage
from tellerline.scale.joins import broadcast_if_small, lookup
from tellerline.scale.scratch import Pin, temporary_pins

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_SHORT_HASH_BYTES = 4


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, the deciding ``rule`` and a ``verdict`` to rows that have a ``url``.

    The host follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case and any
    port left on. The path runs from there up to ``?`` or ``#``. Both are empty for a null URL and
    for one without ``://``. Every row is judged, so repeated rows stay repeated.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains, where
    the path starts with its own. The longest rule wins; on a tie the longer host, then ``block``.
    Where none fits, ``rule`` is null and the verdict is ``default``. A rule without a path fits all
    paths, one without a host fits nothing, and an unknown verdict raises ``ValueError``.
    """
    url = F.coalesce("url", F.lit(""))
    parsed = pages.withColumns(
        {
            "host": _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)),
            "path": F.regexp_extract(url, _HOST_AND_PATH, 2),
        }
    )
    with temporary_pins() as keep:
        listed = _prepare_rules(rules)
        if default not in (ALLOW, BLOCK) or listed["unknown_verdicts"]:
            raise ValueError(f"A verdict must be '{ALLOW}' or '{BLOCK}'")
        # One pair for each number of labels and length of path in use, however many rules share it.
        shapes = sorted(tuple(shape) for shape in listed["shapes"]) or [(0, 0)]
        stem = _host_suffix_and_path_prefix(
            *(F.lit(max(sizes)) for sizes in zip(*shapes))
        )
        stems = parsed.select(*stem).toDF("host", "path").distinct()
        decided = keep(stage(_find_best_matching_rules(stems, listed, shapes)))

    judged, finding = join_as_struct(
        parsed, _digest(*stem), decided.frame, decided.rows
    )
    rule = F.col(finding)["rule"]
    verdict = F.coalesce(F.col(finding)["verdict"], F.lit(default))
    return judged.withColumns({"rule": rule, "verdict": verdict}).drop(finding)


def _prepare_rules(rules: DataFrame) -> Pin:
    """Each rule's ``digest``, its ``shape``, and a ``ruling`` that sorts by precedence."""
    host = _ascii_lower(F.col("host"))
    path = F.nvl("path", F.lit(""))
    verdict = F.col("verdict")
    rule = F.concat(host, path)
    ruling = F.struct(
        F.length(rule).alias("length"),
        F.length(host).alias("host_length"),
        (verdict == BLOCK).alias("blocks"),
        rule.alias("rule"),
        verdict,
    )
    listed = rules.filter(host != "").select(
        _digest(host, path).alias("digest"),
        _url_shape(host, path).alias("shape"),
        ruling.alias("ruling"),
    )
    unknown = F.count("*") - F.count_if(F.col("ruling.verdict").isin(ALLOW, BLOCK))
    return stage(listed, shapes=F.collect_set("shape"), unknown_verdicts=unknown)


def _find_best_matching_rules(
    stems: DataFrame, listed: Pin, shapes: list[tuple[int, int]]
) -> DataFrame:
    """The digest of each ``stem`` that some rule fits, with the best ``rule`` and ``verdict``."""
    rules = listed.frame.select(_short_hash("digest"), "digest", "ruling")
    hits = lookup(
        _generate_lookup_keys(stems, shapes).select(
            _short_hash("probe"), "stem", "probe"
        ),
        broadcast_if_small(rules, listed.rows),
        "short_hash",
        "inner",
    )
    confirmed = hits.filter(F.col("probe") == F.col("digest"))
    best = confirmed.groupBy("stem").agg(F.max("ruling").alias("ruling"))
    return best.select("stem", "ruling.rule", "ruling.verdict")


def _generate_lookup_keys(stems: DataFrame, shapes: list[tuple[int, int]]) -> DataFrame:
    """The digest of each ``stem``, with that of each expression in a rule's shape as ``probe``.

    Shapes larger than the stem are passed over, so its own size bounds its number of probes.
    """
    host, path = F.col("host"), F.col("path")
    measured = stems.withColumns(
        {"stem": _digest(host, path), "own": _url_shape(host, path)}
    )
    own = F.col("own")
    in_use = F.from_json(F.lit(json.dumps(shapes)), "array<array<int>>")
    fitting = F.filter(
        in_use, lambda shape: (shape[0] <= own[0]) & (shape[1] <= own[1])
    )
    probe = _digest(*_host_suffix_and_path_prefix(F.col("shape")[0], F.col("shape")[1]))
    return measured.withColumn("shape", F.explode(fitting)).select(
        "stem", probe.alias("probe")
    )


def _url_shape(host: Column, path: Column) -> Column:
    """The number of labels in the host, and the length of the path."""
    return F.array(F.size(F.split(host, r"\.")), F.length(path))


def _host_suffix_and_path_prefix(
    labels: Column, length: Column
) -> tuple[Column, Column]:
    """The last labels of ``host`` and the first characters of ``path``, as far as they go."""
    suffix = F.call_function("substring_index", F.col("host"), F.lit("."), -labels)
    return suffix, F.left("path", length)


def _digest(host: Column, path: Column) -> Column:
    # Neither part of a URL can hold the separator, so the two cannot run into each other.
    return F.unhex(F.sha2(F.concat_ws("#", host, path), 256))


def _short_hash(digest: str) -> Column:
    leading = F.hex(F.substring(digest, 1, _SHORT_HASH_BYTES))
    return F.conv(leading, 16, 10).cast("bigint").alias("short_hash")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)

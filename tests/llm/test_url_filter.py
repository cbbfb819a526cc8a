"""Test URL filtering against a linear scan of all rules."""

import random
import re

import pytest

from tellerline.llm import recipe, url_filter
from tellerline.llm.url_filter import apply_url_rules
from tests.comparing import assert_same_rows, records, collect_sorted
from tests.llm.corpus import (
    assert_passed_through,
    lowered,
    table,
    with_clashing_columns,
)

RULES_SCHEMA = "host string, path string, verdict string"


def reference_url_decision(url, rules, default):
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (lowered(url_match[1]), url_match[2]) if url_match else ("", "")
    matching_rules = [
        (len(h + p), len(h), verdict == "block", h + p, verdict)
        for h, p, verdict in rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    return (url, host, path, *max(matching_rules, default=(None, default))[-2:])


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://a.example.net/en/x?q=/de/": ("example.net/en/", "allow"),
        "HTTP://Example.NET/EN/": ("net/", "block"),
        "https://badexample.net/en/": ("net/", "block"),
        "https://example.com/de/#top": ("example.com/de/", "block"),
        "https://example.com/de": (None, "allow"),
        "https://example.net": (None, "allow"),
        "https://example.net:8080/": (None, "allow"),
        "https://x.org?u=http://y.net/": (None, "allow"),
        "ftp://org/fr/" + "long/" * 50_000: ("org/fr/", "allow"),
        "example.net/de/": (None, "allow"),
        "": (None, "allow"),
        None: (None, "allow"),
    }
    pages_df = with_clashing_columns(
        table(spark, "url string", [(url,) for url in expected] * 2)
    )
    rows = records(apply_url_rules(pages_df, recipe.url_rules(spark)))
    assert len(rows) == 2 * len(expected)
    assert {row["url"]: (row["rule"], row["verdict"]) for row in rows} == expected
    assert_passed_through(rows, but=["path"])


def test_random_rules_match_reference_without_broadcast(spark, cramped):
    rng = random.Random(1)

    def generate_host():
        return ".".join(rng.choices(["a", "b", "ab", "é", ""], k=rng.randint(1, 4)))

    def generate_path():
        return ("/" + "".join(rng.choices("/xy\n", k=4)))[: rng.randint(0, 5)]

    rules = [
        (generate_host() or "a", generate_path(), rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    urls = [
        f"x://{generate_host().replace('a', 'A', 1)}{generate_path()}"
        for _ in range(1_500)
    ]
    result_df = apply_url_rules(
        table(spark, "url string", zip(urls)),
        table(spark, RULES_SCHEMA, rules),
        "block",
    )
    assert_same_rows(
        result_df, (reference_url_decision(url, rules, "block") for url in urls)
    )


def test_lookup_key_count_stays_bounded_with_many_rule_shapes(spark):
    rule_shapes = [
        (n_labels, path_length)
        for n_labels in range(1, 11)
        for path_length in range(500)
    ]
    url_parts_df = table(spark, "host string, path string", [("a.example", "/xy")])
    lookup_keys = collect_sorted(
        url_filter._generate_lookup_keys(url_parts_df, rule_shapes), "probe"
    )
    assert len(lookup_keys) == len(set(lookup_keys)) == 2 * 4


def test_short_hash_collisions_do_not_cause_false_matches(spark, monkeypatch):
    monkeypatch.setattr("tellerline.llm.url_filter._SHORT_HASH_BYTES", 1)
    rules = [(f"site{n}", "/", "block") for n in range(0, 900, 3)]
    urls = [f"http://site{n}/" for n in range(900)]
    result_df = apply_url_rules(
        table(spark, "url string", zip(urls)), table(spark, RULES_SCHEMA, rules)
    )
    assert_same_rows(
        result_df, (reference_url_decision(url, rules, "allow") for url in urls)
    )


def test_handles_empty_inputs_and_incomplete_or_invalid_rules(spark):
    pages_df = table(spark, "url string", [("http://a.b",), (None,)])
    incomplete_rules_df = table(
        spark, RULES_SCHEMA, [(None, "", "block"), ("B", None, "block")]
    )
    assert collect_sorted(apply_url_rules(pages_df, incomplete_rules_df), "rule") == [
        (None,),
        ("b",),
    ]
    assert (
        collect_sorted(
            apply_url_rules(pages_df, incomplete_rules_df.limit(0)), "verdict"
        )
        == [("allow",)] * 2
    )
    assert apply_url_rules(pages_df.limit(0), incomplete_rules_df).count() == 0
    with pytest.raises(ValueError, match="verdict"):
        apply_url_rules(pages_df, table(spark, RULES_SCHEMA, [("b", "/", "maybe")]))

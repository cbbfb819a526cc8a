"""Test code lengths against a byte-by-byte reference, and language ID accuracy on held-out texts."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tellerline.llm import language_id, queries, recipe
from tellerline.llm.language_id import identify_languages, train_language_profiles
from tests.comparing import records, collect_sorted
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    sample_folder,
    sample_rows,
    table,
)

LABELLED_SCHEMA = "lang string, text string"


def reference_code_length(training_texts, text, order):
    def get_context_byte_pairs(text):
        padded = b"\xff" * order + text.encode()
        return [(padded[n - order : n], padded[n]) for n in range(order, len(padded))]

    counts_by_context = defaultdict(Counter)
    for context, byte in (
        pair for sample in training_texts for pair in get_context_byte_pairs(sample)
    ):
        for start in range(order + 1):
            counts_by_context[context[start:]][byte] += 1

    bits = 0
    for context, byte in get_context_byte_pairs(text):
        excluded = set()
        for counts in filter(
            None, (counts_by_context[context[start:]] for start in range(order + 1))
        ):
            denominator = sum(n for b, n in counts.items() if b not in excluded) + len(
                counts
            )
            bits -= math.log2((counts[byte] or len(counts)) / denominator)
            if byte in counts:
                break
            excluded.update(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 4, 7])
def test_code_lengths_match_reference(spark, monkeypatch, order):
    rng = random.Random(order)

    def generate_texts(alphabet):
        return list(
            {"".join(rng.choices(alphabet, k=rng.randint(1, 79))) for _ in range(30)}
        )

    texts_by_lang = {"x": generate_texts("aab é"), "y": generate_texts("abbc ")}
    rows = [
        (lang, text)
        for lang, training_texts in texts_by_lang.items()
        for text in training_texts
    ]
    profiles = train_language_profiles(table(spark, LABELLED_SCHEMA, rows), order)

    monkeypatch.setattr(language_id, "_SLAB_BYTES", 37)
    test_texts = ["", "a", *generate_texts("abc éж"), *texts_by_lang["x"][:3]]
    for actual, training_texts in zip(
        profiles.code_lengths(pa.array(test_texts)), texts_by_lang.values()
    ):
        assert actual == pytest.approx(
            [reference_code_length(training_texts, text, order) for text in test_texts]
        )


def test_accuracy_on_held_out_documents(spark):
    labels = {row["doc_id"]: row["lang"] for row in sample_rows()}
    rows = records(queries.language_predictions(spark, sample_folder()))
    assert all(
        r["held_out"] == (zlib.crc32(b"%d" % r["doc_id"]) % 5 == 0) for r in rows
    )
    assert len(rows) == len(labels) and all(0 <= row["score"] <= 1 for row in rows)
    correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert sum(correct) >= 0.97 * len(correct)
    accepted = [
        row["score"] >= recipe.MIN_LANGUAGE_SCORE for row in rows if row["held_out"]
    ]
    assert sum(accepted) >= 0.97 * len(accepted)


def test_baseline_code_lengths_match_reference(monkeypatch):
    def reference_baseline_length(text):
        data = (text or "").encode()
        probabilities = (
            (data[:n].count(byte) + 0.5) / (n + 128) for n, byte in enumerate(data)
        )
        return -sum(map(math.log2, probabilities))

    monkeypatch.setattr(language_id, "_SLAB_BYTES", 37)
    for texts in (
        [None, "a", "", "abracadabra " * 20, "ж\0é" * 30, "z"],
        [None, ""],
        [],
    ):
        actual = language_id.baseline_code_lengths(pa.array(texts, pa.string()))
        assert actual.tolist() == pytest.approx(
            list(map(reference_baseline_length, texts))
        )


def test_unknown_languages_in_a_known_script_score_low(spark):
    # Synthetic Finnish, Italian and hex dump texts, none of which are represented in the corpus.
    unknown_texts = [
        "Kaikki lapset menivät aamulla kouluun ja söivät siellä lounasta yhdessä. " * 3,
        "Domani mattina andremo al mercato per comprare frutta, verdura e formaggio fresco. "
        * 3,
        random.Random(1).randbytes(300).hex(),
    ]
    profiles = train_language_profiles(queries.read_documents(spark, sample_folder()))
    rows = records(
        identify_languages(documents(spark, enumerate(unknown_texts)), profiles)
    )
    assert [row["score"] < 0.01 for row in rows] == [True] * len(unknown_texts)


def test_ties_unknown_scripts_and_texts_without_letters(spark):
    shared_text, other_text = "abc " * 50, "xyz " * 50
    labelled = [
        ("b", shared_text),
        ("a", shared_text),
        ("c", other_text),
        (None, other_text),
        ("d", None),
        ("e", ""),
    ]
    profiles = train_language_profiles(table(spark, LABELLED_SCHEMA, labelled))
    assert list(profiles.trees) == ["a", "b", "c"]

    mixed_text = shared_text + "xyz " * 700_000
    texts = [None, "", "12 + 3 = 15", shared_text, "дума " * 20, mixed_text]
    rows = records(
        identify_languages(
            documents(spark, [*enumerate(texts), (3, shared_text)]), profiles
        )
    )
    actual = {row["doc_id"]: (row["lang_pred"], round(row["score"], 6)) for row in rows}
    assert actual.pop(4)[1] == 0
    assert actual == {
        0: ("und", 0),
        1: ("und", 0),
        2: ("und", 0),
        3: ("a", 0.5),
        5: ("c", 1),
    }
    assert len(rows) == len(texts) + 1
    assert_passed_through(rows)


def test_training_sample_is_bounded_and_covers_every_language(spark):
    rows = [("big", f"text number {n:05}") for n in range(5_000)] + [
        ("rare", "r" * 100_000)
    ]
    sample_df = language_id._sample_training_texts(
        table(spark, LABELLED_SCHEMA, rows), sample_bytes=3_400
    )
    assert Counter(lang for lang, _ in collect_sorted(sample_df)) == {
        "big": 100,
        "rare": 1,
    }


def test_handles_empty_training_set_and_empty_input(spark):
    empty_profiles = train_language_profiles(table(spark, LABELLED_SCHEMA, []))
    predictions_df = identify_languages(documents(spark, [(1, "text")]), empty_profiles)
    assert collect_sorted(predictions_df, "lang_pred", "score") == [("und", 0.0)]
    assert records(identify_languages(documents(spark, []), empty_profiles)) == []

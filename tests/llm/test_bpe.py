"""Test BPE against the tokenizers library, and speculative merging against a naive reference."""

import hashlib
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tellerline.llm import queries, recipe
from tellerline.llm.arrays import lengths_to_offsets
from tellerline.llm.bpe import (
    LosslessTokenizer,
    WordTokenizer,
    decode_documents,
    encode_documents,
)
from tellerline.llm.bpe_merges import Merges
from tests.comparing import assert_same_rows, records, collect_sorted
from tests.conftest import get_env_folder_or_skip
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_passed_through,
    documents,
    sample_folder,
    sample_rows,
    table,
)

LOSSLESS_FILE = "byte_bpe_50k.json"

# Synthetic fragments that tokenizers tend to disagree on.
EDGE_CASE_FRAGMENTS = [
    *"'s 'LL n't <|endoftext|> <|startoftext|> <|ENDOFTEXT|> <| </w>".split(),
    *"ΟΔΟΣ İ ẞ ǅ ½ ²3 ٣ ... aaa".split(),
    *"\x00\x1c\x1f\x85\xa0\xad\u2003\u200b\u2028\u3000\ufeff\u0301\u0338\u212b\t\n ",
    *[
        "e\u0301",
        "\u1100\u1161",
        "漢字",
        "\U0001f600",
        "\U00016ea0",
        "the",
        "ing",
        "Ünter",
    ],
]


@pytest.fixture(scope="module")
def tokenizer():
    return recipe.load_tokenizer(get_env_folder_or_skip("TOKENIZER_DIR"))


@pytest.fixture(scope="module")
def library():
    reference = Tokenizer.from_file(
        str(Path(get_env_folder_or_skip("TOKENIZER_DIR"), recipe.TOKENIZER_FILE))
    )

    def round_trip(text):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        return ids, reference.decode(ids, skip_special_tokens=False)

    return round_trip


def reference_merge(symbols, rules):
    for left, right, result in rules:
        i = 0
        while i < len(symbols) - 1:
            if symbols[i : i + 2] == [left, right]:
                symbols = [*symbols[:i], result, *symbols[i + 2 :]]
            i += 1
    return symbols


@pytest.mark.parametrize("seed", range(12))
def test_only_incorrect_proposals_fall_back_to_exact_merge(seed, monkeypatch):
    rng, pairs = random.Random(seed), {}
    while len(pairs) < 25:
        tokens = range(3 + len(pairs))
        pairs.setdefault((rng.choice(tokens[:9]), rng.choice(tokens[:9])), len(tokens))
    rules = [(*pair, result) for pair, result in pairs.items()]
    words = [rng.choices([0, 0, 1, 2], k=rng.randint(1, 12)) for _ in range(400)]
    expected = [reference_merge(word, rules) for word in words]

    merges, fallback_words = Merges(rules, 28, {}), []
    exact_merge = merges.merge
    monkeypatch.setattr(
        merges, "merge", lambda word: fallback_words.append(word) or exact_merge(word)
    )
    ragged = np.concatenate(words), lengths_to_offsets([len(word) for word in words])
    assert merges.encode(*ragged).to_pylist() == expected

    tokens, offsets = merges.propose(*ragged)
    proposed = [part.tolist() for part in np.split(tokens, offsets[1:-1])]
    assert fallback_words == [
        word
        for word, ids, expected_ids in zip(words, proposed, expected)
        if ids != expected_ids
    ]


def make_edge_case_texts():
    rng = random.Random(7)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(9)))
        for _ in range(4_000)
    ]
    code_points = [*range(0x600), *rng.sample(range(0xE000, 0x32000), 4_000)]
    return texts + [f"{chr(cp)} a{chr(cp)}B .{chr(cp)}1" for cp in code_points]


def test_edge_case_texts_and_single_characters_match_reference(tokenizer, library):
    texts = make_edge_case_texts()
    ids = tokenizer.encode(pa.array(texts))
    actual = zip(ids.to_pylist(), tokenizer.decode(ids).to_pylist())
    assert [
        text for text, result in zip(texts, actual) if result != library(text)
    ] == []


def test_edge_case_and_long_documents_match_reference(spark, tokenizer, library):
    docs = [*EDGE_CASE_DOCS, (1, "thest" * 20_000), (2, "many words, " * 50_000)]
    rows = records(
        decode_documents(encode_documents(documents(spark, docs), tokenizer), tokenizer)
    )
    assert len(rows) == len(docs)
    for row in rows:
        assert (row["ids"], row["decoded"]) == library(row["text"])
        assert row["n_tokens"] == len(row["ids"])
    assert_passed_through(rows)
    assert tokenizer.encode(pa.array([None, " "])).to_pylist() == [[], []]
    assert records(encode_documents(documents(spark, []), tokenizer, decode=True)) == []


def test_unknown_ids_are_skipped(spark, tokenizer):
    df = table(spark, "ids array<int>", [(None,), ([],), ([0, None, -1, 10**6, 256],)])
    assert collect_sorted(decode_documents(df, tokenizer), "decoded") == [
        ("",),
        ("",),
        ("! !</w>",),
    ]


def test_sample_token_digests_match_reference(spark, library):
    def compute_digests(row):
        ids, decoded = library(row["text"])
        texts = (" ".join(map(str, ids)), decoded)
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(t.encode()).hexdigest() for t in texts),
        )

    assert_same_rows(
        queries.token_digests(spark, sample_folder()),
        map(compute_digests, sample_rows()),
    )


def test_lossless_tokenizer_matches_reference_and_round_trips(spark):
    path = Path(get_env_folder_or_skip("TOKENIZER_DIR"), LOSSLESS_FILE)
    lossless = LosslessTokenizer(path)
    reference = Tokenizer.from_file(str(path))
    rng = random.Random(3)
    fragments = [*"   \n\t\xa0a.é1", "'s", "<|endoftext|>"]
    texts = [
        *make_edge_case_texts(),
        *(row["text"] for row in sample_rows()[:200]),
        " " * 50_000 + "x",
    ]
    texts += ["".join(rng.choices(fragments, k=9)) for _ in range(2_000)]
    docs = [*EDGE_CASE_DOCS, *enumerate(texts)]
    rows = records(encode_documents(documents(spark, docs), lossless, decode=True))
    assert len(rows) == len(docs)
    for row in rows:
        assert row["decoded"] == (row["text"] or "")
        assert (
            row["ids"] == reference.encode(row["decoded"], add_special_tokens=False).ids
        )

    truncated_ids = [row["ids"][1:-1] for row in rows]
    expected = reference.decode_batch(truncated_ids, skip_special_tokens=False)
    assert lossless.decode(pa.array(truncated_ids)).to_pylist() == expected


def test_unsupported_tokenizer_types_are_rejected():
    with pytest.raises(ValueError, match="supported"):
        WordTokenizer(Path(get_env_folder_or_skip("TOKENIZER_DIR"), LOSSLESS_FILE))
    with pytest.raises(ValueError, match="supported"):
        LosslessTokenizer(
            Path(get_env_folder_or_skip("TOKENIZER_DIR"), recipe.TOKENIZER_FILE)
        )

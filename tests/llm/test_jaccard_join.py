"""Test Jaccard similarity pairs and groups against a brute-force pairwise comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest

from tellerline.llm import queries
from tellerline.llm.jaccard_join import (
    Similarity,
    drop_near_duplicates,
    similar_pairs,
    similarity_groups,
)
from tests.comparing import assert_same_rows, records, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_passed_through,
    documents,
    id_order,
    lowered,
    generate_text,
    sample_folder,
    sample_rows,
    split_words,
)


def make_near_duplicate_texts(seed, count):
    """Generate texts by making small edits to earlier ones, so many pairs are near any threshold."""
    rng = random.Random(seed)
    texts = [
        split_words(generate_text(rng, size, vocabulary=60))
        for size in (3, 12, 30, 45, 70)
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(words) + 1)
            replacement = split_words(
                generate_text(rng, rng.randrange(3), vocabulary=3).upper()
            )
            words[position : position + rng.randrange(3)] = replacement
        texts.append(words)
    return list(zip(rng.sample(range(count), count), map(" ".join, texts)))


def shingles(text, width):
    words = split_words(lowered(text))
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def reference_similar_pairs(docs, similarity):
    shingle_sets = [shingles(text, similarity.shingle_words) for _, text in docs]
    for (left, a), (right, b) in combinations(enumerate(shingle_sets), 2):
        if intersection_size := len(a & b):
            union_size = len(a) + len(b) - intersection_size
            if 100 * intersection_size >= similarity.percent * union_size:
                yield left, right, intersection_size / union_size


def reference_groups(docs, similarity):
    groups = [{index} for index in range(len(docs))]
    for left, right, _ in reference_similar_pairs(docs, similarity):
        if groups[left] is not groups[right]:
            for index in (merged := groups[left] | groups[right]):
                groups[index] = merged
    return groups


def reference_rows(docs, similarity=Similarity()):
    for (doc_id, text), group in zip(docs, reference_groups(docs, similarity)):
        min_doc_id = min((docs[index][0] for index in group), key=id_order)
        yield doc_id, len(shingles(text, similarity.shingle_words)), min_doc_id, len(
            group
        )


def test_sample_groups_match_reference(spark):
    docs = [(row["doc_id"], row["text"]) for row in sample_rows()]
    assert_same_rows(
        queries.near_duplicate_groups(spark, sample_folder()), reference_rows(docs)
    )


def test_transitive_matches_and_edge_cases_across_blocks_without_broadcast(
    spark, cramped
):
    long_text = generate_text(random.Random(0), 40_000)
    docs = [
        *make_near_duplicate_texts(1, 500),
        *EDGE_CASE_DOCS,
        (600, long_text),
        (601, long_text[30_000:]),
    ]
    docs += [(None, docs[4][1])]
    result_df = similarity_groups(documents(spark, docs), Similarity(block_bytes=4_000))
    assert_same_rows(result_df, reference_rows(docs))


@pytest.mark.parametrize("similarity", [Similarity(), Similarity(2, 50, fragments=1)])
def test_equivalence_classes_and_their_pairs_expand_to_all_similar_pairs(
    spark, similarity
):
    docs = make_near_duplicate_texts(2, 300)
    expected = {
        frozenset((docs[i][0], docs[j][0])): jaccard
        for i, j, jaccard in reference_similar_pairs(docs, similarity)
    }
    assert similarity.percent / 100 in expected.values()

    pairs_df, members_df = similar_pairs(documents(spark, docs), similarity)
    classes = defaultdict(list)
    for doc_id, class_id in collect_sorted(members_df):
        classes[class_id].append(doc_id)
    doc_pairs = [pair for ids in classes.values() for pair in combinations(ids, 2)]
    for left, right, jaccard in collect_sorted(pairs_df):
        assert left < right and jaccard == pytest.approx(
            expected[frozenset((left, right))]
        )
        doc_pairs += product(classes[left], classes[right])
    assert Counter(map(frozenset, doc_pairs)) == Counter(list(expected))


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    docs = [*make_near_duplicate_texts(3, 200), *EDGE_CASE_DOCS]
    groups = {frozenset(group) for group in reference_groups(docs, Similarity())}
    expected = [
        min((docs[index] for index in g), key=lambda doc: id_order(doc[0]))
        for g in groups
    ]
    rows = records(drop_near_duplicates(documents(spark, docs)))
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(expected)
    assert_passed_through(rows)


def test_handles_documents_without_words(spark):
    docs = EDGE_CASE_DOCS[:3]
    assert_same_rows(similarity_groups(documents(spark, docs)), reference_rows(docs))

"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from chirptally.llm.jaccard_join import JaccardJoin
from chirptally.llm.lsh_forest import DEPTH, ForestSettings
from chirptally.llm.queries import near_duplicate_classes
from chirptally.llm.shingles import (
    compute_minhash_signatures,
    compute_jaccard_similarities,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    assert_preserves_other_columns,
    make_documents,
    make_edge_case_documents,
    generate_text,
    read_texts,
)


def _shingles(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def _brute_force_links(texts):
    shingles = {doc_id: _shingles(text) for doc_id, text in texts.items()}
    overlaps = (
        (a, b, len(shingles[a] & shingles[b]))
        for a, b in combinations(sorted(texts), 2)
    )
    scored_pairs = (
        (a, b, n / (len(shingles[a]) + len(shingles[b]) - n)) for a, b, n in overlaps
    )
    return [pair for pair in scored_pairs if pair[2] >= 0.8]


def _expected_classes(texts):
    classes, counts = {doc_id: {doc_id} for doc_id in texts}, dict.fromkeys(texts, 0)
    for a, b, _ in _brute_force_links(texts):
        counts[a], counts[b] = counts[a] + 1, counts[b] + 1
        merged = classes[a] | classes[b]
        classes |= dict.fromkeys(merged, merged)
    return sorted((doc_id, min(classes[doc_id]), counts[doc_id]) for doc_id in texts)


def _apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def _make_near_duplicate_texts():
    words = generate_text(0, 400).split()
    shared_prefix = generate_text(1, 60)
    texts = [
        _apply_random_edits(generate_text(2, 150), seed, 1 + seed % 3)
        for seed in range(80)
    ]
    texts += [generate_text(2, 150)] * 70
    texts += [" ".join(words[i : i + 100]) for i in range(0, 300, 10)]
    texts += [f"{shared_prefix} {generate_text(seed, 20)}" for seed in range(10, 40)]
    # Sharing 4 of 5 shingles is exactly at the similarity threshold; 3 of 4 is below it.
    texts += [
        generate_text(3, 9),
        generate_text(3, 8),
        generate_text(3, 7),
        "Two words",
        " two\tWORDS ",
        "two words more",
    ]
    random.Random(0).shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize(
    ("session", "weight"), [("spark", 1 << 19), ("shuffling_spark", 8000)]
)
def test_classes_links_and_pairs_match_brute_force(request, session, weight):
    texts = _make_near_duplicate_texts()
    docs_df = make_documents(request.getfixturevalue(session), [*texts.items()])
    join = JaccardJoin(docs_df, ForestSettings(block_weight=weight))
    expected = _expected_classes(texts)
    assert collect_sorted_rows(join.classes()) == expected
    assert collect_sorted_rows(join.one_per_class().select("doc_id")) == sorted(
        {(row[1],) for row in expected}
    )
    first_ids = {text: doc_id for doc_id, text in reversed(texts.items())}
    assert collect_sorted_rows(join.pairs()) == _brute_force_links(
        {doc_id: text for text, doc_id in first_ids.items()}
    )
    assert join.depth < DEPTH and join.recall >= 1 - 1e-8


def test_counts_large_near_duplicate_cluster_without_pairwise_comparisons(spark):
    near_duplicates = [
        _apply_random_edits(generate_text(2, 200), seed, 1) for seed in range(3000)
    ]
    join = JaccardJoin(
        make_documents(spark, [*enumerate(near_duplicates + near_duplicates[:10])])
    )
    assert collect_sorted_rows(join.classes().drop("doc_id").distinct()) == [(0, 3009)]
    assert join.compared_in_pairs == 0


def test_preserves_links_between_cliques_and_to_non_members(spark):
    original = generate_text(2, 200)
    similar = _apply_random_edits(original, -1, 3)
    dissimilar = f"{' '.join(original.split()[:150])} {generate_text(3, 50)}"
    texts = [
        _apply_random_edits(base, seed, 1)
        for base in (original, similar, dissimilar)
        for seed in range(60)
    ]
    texts += [
        _apply_random_edits(original, seed, 2 + seed % 4) for seed in range(60, 120)
    ] + texts[::7]
    texts_by_id = dict(enumerate(texts))
    join = JaccardJoin(
        make_documents(spark, [*texts_by_id.items()]),
        ForestSettings(block_weight=20_000),
    )
    assert collect_sorted_rows(join.classes()) == _expected_classes(texts_by_id)


def test_similarities_are_exact():
    texts = [*_make_near_duplicate_texts().values()][:120]
    others = [generate_text(2, 150), "two words"] * 60
    shingle_pairs = [
        (_shingles(text), _shingles(other)) for text, other in zip(texts, others)
    ]
    actual = compute_jaccard_similarities(pa.array(texts), pa.array(others), 5)
    assert actual.tolist() == [len(a & b) / len(a | b) for a, b in shingle_pairs]
    assert compute_jaccard_similarities(
        pa.array(["", " "]), pa.array(["", "word"]), 5
    ).tolist() == [0, 0]


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    assert collect_sorted_rows(
        near_duplicate_classes(spark, sample_dir)
    ) == _expected_classes(read_texts(sample_dir))


def test_search_stops_at_leaf_depth_for_highly_similar_pairs(spark):
    texts = [
        generate_text(seed, num_words) for seed in range(500) for num_words in (60, 61)
    ]
    join = JaccardJoin(
        make_documents(spark, [*enumerate(texts)]),
        ForestSettings(target_recall=0.99999),
    )
    assert join.depth == DEPTH and join.pairs().count() == 500


def test_minhash_agreement_matches_binomial_mean_and_std():
    texts = [
        generate_text(seed, num_words) for seed in range(2000) for num_words in (44, 54)
    ]
    _, signatures = compute_minhash_signatures(pa.array(texts), 5, 256, seed=0)
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.004)
    assert agreement.std() == pytest.approx(np.sqrt(0.8 * 0.2 / 256), rel=0.1)


def test_rejects_unreachable_target_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        ForestSettings(threshold=0.1)


def test_handles_edge_case_rows(spark):
    join = JaccardJoin(make_edge_case_documents(spark))
    singletons = [(doc_id, doc_id, 0) for doc_id in (None, None, -7, 3, 3, 4, 5, 6)]
    assert collect_sorted_rows(join.classes()) == [
        *singletons[:3],
        (1, 1, 2),
        (1, 1, 2),
        (2, 1, 2),
        *singletons[3:],
    ]
    deduplicated_df = join.one_per_class()
    assert [
        doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df.select("doc_id"))
    ] == [None, None, -7, 1, 3, 3, 4, 5, 6]
    assert_preserves_other_columns(deduplicated_df)

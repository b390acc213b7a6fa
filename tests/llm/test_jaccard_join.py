"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from spendlake.llm import jaccard_join
from spendlake.llm.jaccard_join import JaccardJoin
from spendlake.llm.shingles import COMBINATION_SIZES, PrefixScheme, frequency_classes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    documents,
    mutate_text,
    generate_text,
    load_sample_texts,
)


def get_shingles(text, size):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - size + 1, 1))
    return frozenset(tuple(words[start : start + size]) for start in starts if words)


def find_similar_pairs(shingle_sets, percent):
    return [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= percent * (len(a) + len(b) - overlap)
    ]


def build_expected_rows(shingle_sets, edges):
    labels = list(range(len(shingle_sets)))
    for left_id, right_id in edges:
        low, high = sorted((labels[left_id], labels[right_id]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return {
        doc_id: (doc_id, len(shingle_sets[doc_id]), label)
        for doc_id, label in enumerate(labels)
    }


def make_edge_case_corpus():
    """Build near-threshold clusters, a transitive chain, exact duplicates and very short texts."""
    rng = random.Random(3)
    base = generate_text(1, 150)
    passage = generate_text(2, 60)
    texts = [mutate_text(base, seed, rng.randrange(6)) for seed in range(300)]
    texts += [
        f"{generate_text(seed, rng.randrange(15))} {passage}"
        for seed in range(1000, 1080)
    ]
    texts += [" ".join(rng.choices("aAbc", k=rng.randrange(12))) for _ in range(200)]
    texts.append(generate_text(3, 200))
    for seed in range(2000, 2030):
        texts.append(mutate_text(texts[-1], seed, 3))
    texts += EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
def test_similar_sets_share_guaranteed_number_of_signatures(percent):
    rng = np.random.default_rng(percent)
    nontrivial_cases = 0
    for _ in range(3000):
        class_probs = rng.dirichlet(np.full(len(COMBINATION_SIZES), 0.3))
        classes = rng.choice(len(class_probs), 256, p=class_probs).astype(np.uint8)
        scheme = PrefixScheme(Fraction(percent, 100), classes)
        union = rng.integers(0, 2**64, int(2 ** rng.uniform(0, 9)), np.uint64)
        num_unshared = len(union) * (100 - percent) // 100
        num_right_only = rng.integers(num_unshared + 1)
        pair = (
            union[num_right_only:],
            union[: len(union) - (num_unshared - num_right_only)],
        )
        (left_signatures, left_bound), (right_signatures, right_bound) = (
            scheme.signatures(np.sort(hashes)) for hashes in pair
        )
        assert (
            len(np.intersect1d(left_signatures, right_signatures))
            >= min(left_bound, right_bound)
            >= 1
        )
        nontrivial_cases += not np.isin(left_signatures, union).all()
    assert nontrivial_cases > 500


@pytest.mark.parametrize(
    ("size", "percent", "block"), [(4, 85, 1 << 18), (5, 80, 3000)]
)
def test_components_and_edges_match_brute_force(
    spark, data_dir, many_partitions, size, percent, block
):
    texts = make_edge_case_corpus() + load_sample_texts(data_dir)
    shingle_sets = [get_shingles(text, size) for text in texts]
    edges = find_similar_pairs(shingle_sets, percent)
    join = JaccardJoin(
        documents(spark, texts), size, percent / 100, block_shingles=block
    )

    assert collect_by_id(join.components()) == build_expected_rows(shingle_sets, edges)
    canonical_ids = {shingle_sets.index(shingles) for shingles in shingle_sets}
    canonical_edges = [pair for pair in edges if canonical_ids.issuperset(pair)]
    assert (
        sorted(join.links().select("doc_id", "other_id").collect()) == canonical_edges
    )


def test_components_are_exact_with_single_counter_and_small_buckets(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "MAX_RARE_DOCUMENTS", 3)
    shingle_sets = [get_shingles(text, 5) for text in make_edge_case_corpus()]
    result = JaccardJoin(
        documents(spark, make_edge_case_corpus()), max_counters=1
    ).components()
    assert collect_by_id(result) == build_expected_rows(
        shingle_sets, find_similar_pairs(shingle_sets, 80)
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = generate_text(1, 23).split()
    long_text = generate_text(2, 200_000)
    texts = [" ".join(words), " ".join(words[:20])]
    texts += [long_text, f"{long_text} end", f"{long_text} {generate_text(3, 90_000)}"]
    result = (
        JaccardJoin(documents(spark, texts), 4, 0.85).components().orderBy("doc_id")
    )
    assert [row.component_id for row in result.collect()] == [0, 0, 2, 2, 4]


def test_handles_edge_case_ids_and_column_collisions(spark):
    docs = create_documents_df(
        spark, [(-5, "A b"), (-5, "A b"), (None, "a b"), (2**62, "a  B")]
    )
    result = JaccardJoin(
        docs.selectExpr("*", "1 AS hub", "2 AS n_shingles")
    ).components()
    assert sorted(result.collect()) == [(-5, 1, -5), (2**62, 1, -5)]


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin(documents(spark, [])).components().isEmpty()


def test_overloaded_counters_classify_no_shingle_as_rare():
    for baseline_count, lowest_class in [(100, 0), (10_000, 1)]:
        counts = np.array(
            [10 * baseline_count + 500, *[baseline_count] * 100_000], np.float32
        )
        hot_class, *other_classes = frequency_classes(counts)
        assert hot_class > lowest_class == min(other_classes) == max(other_classes)

"""Tests for ML jobs against brute-force baselines and held-out reviews."""

from collections import defaultdict
from datetime import date, datetime

import numpy as np
import pyarrow.parquet as pq
import pytest

from spendlake.classify.clustering import cluster_texts
from spendlake.classify.neighbours import SearchConfig, nearest_reviewed_text
from spendlake.classify.taxonomy import Taxonomy
from spendlake.classify.training import TextModel
from spendlake.plans import learning
from spendlake.sources.tables import INPUT_TABLES, create_small_table
from tests.support import BASE_TIMESTAMP, column


def _normalize(vector):
    vector = np.array(vector, dtype=np.float64)
    return vector / np.linalg.norm(vector)


def _load_unit_vectors(input_dir):
    return {
        row["text_id"]: _normalize(vector)
        for row in pq.read_table(input_dir / "text_vectors.parquet").to_pylist()
        if (vector := row["embedding"]) and len(vector) == 64
        if np.isfinite(vector).all() and any(vector)
    }


def _load_true_labels(input_dir):
    true_labels = defaultdict(set)
    for row in (
        pq.read_table(input_dir / "text_reviews.parquet").drop_null().to_pylist()
    ):
        true_labels[row["text_id"]].add(row["category"])
    return dict(true_labels)


def _create_text_vectors_df(spark, rows):
    return create_small_table(spark, rows, INPUT_TABLES["text_vectors"])


def _create_reviews_df(spark, rows):
    return create_small_table(spark, rows, INPUT_TABLES["text_reviews"])


def _check_neighbours(rows, unit_vectors, true_labels):
    reviewed_vectors = np.array(
        [vector for text_id, vector in unit_vectors.items() if text_id in true_labels]
    )
    assert sorted(row.text_id for row in rows) == sorted(
        unit_vectors.keys() - true_labels.keys()
    )
    for row in rows:
        assert row.similarity == pytest.approx(
            unit_vectors[row.text_id] @ unit_vectors[row.neighbour_id]
        )
        assert row.categories == sorted(true_labels[row.neighbour_id])
    similarity_gaps = [
        (reviewed_vectors @ unit_vectors[row.text_id]).max() - row.similarity
        for row in rows
    ]
    assert np.mean(np.array(similarity_gaps) <= 0.05) >= 0.9


def test_ann_search_is_within_tolerance_of_exact_search(spark, data_dir):
    input_dir = data_dir / "sf0.01"
    rows = learning.approx_nearest_reviewed_text(spark, str(input_dir)).collect()
    _check_neighbours(rows, _load_unit_vectors(input_dir), _load_true_labels(input_dir))


def test_ann_search_handles_unclustered_and_duplicate_vectors(spark):
    vectors = np.random.default_rng(5).normal(size=(900, 64)).astype(np.float32)
    vectors[:300] = vectors[0] * np.arange(1, 301)[:, None]
    true_labels = {text_id: {"pets"} for text_id in range(0, 900, 2)}
    texts_df = _create_text_vectors_df(
        spark, [[text_id, "", "", v.tolist()] for text_id, v in enumerate(vectors)]
    )
    reviews_df = _create_reviews_df(
        spark, [[text_id, "pets", BASE_TIMESTAMP] for text_id in true_labels]
    )

    rows = nearest_reviewed_text(
        texts_df, reviews_df, SearchConfig(block_rows=40, cell_rows=30)
    ).collect()

    _check_neighbours(rows, dict(enumerate(map(_normalize, vectors))), true_labels)
    assert nearest_reviewed_text(texts_df, reviews_df.limit(0)).isEmpty()


def test_ann_search_finds_neighbours_on_cell_boundaries(spark):
    axes = np.eye(64)
    clustered_vectors = [
        axes[axis] * length for axis in range(4) for length in range(1, 21)
    ]
    # These two vectors cancel out during training, so they are equidistant from all centroids.
    boundary_vectors = [axes[4], -axes[4]]
    reviewed_vectors = clustered_vectors + boundary_vectors
    vectors = [*reviewed_vectors, *axes[:4], *boundary_vectors]
    true_labels = {text_id: {"pets"} for text_id in range(len(reviewed_vectors))}
    texts_df = _create_text_vectors_df(
        spark, [[text_id, "", "", v.tolist()] for text_id, v in enumerate(vectors)]
    )
    reviews_df = _create_reviews_df(
        spark, [[text_id, "pets", BASE_TIMESTAMP] for text_id in true_labels]
    )

    rows = nearest_reviewed_text(
        texts_df, reviews_df, SearchConfig(cell_rows=10)
    ).collect()

    _check_neighbours(rows, dict(enumerate(map(_normalize, vectors))), true_labels)
    assert [row.similarity for row in rows] == pytest.approx([1] * 6)


@pytest.mark.parametrize(
    ("element", "dtype"), [("float", np.float32), ("double", np.float64)]
)
def test_ann_search_preserves_precision_across_arrow_batches(
    spark, configure, element, dtype
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    vectors = np.random.default_rng(6).normal(size=(120, 5)).astype(dtype)
    unit_vectors = dict(enumerate(map(_normalize, vectors)))
    true_labels = {text_id: {f"category {text_id}"} for text_id in range(0, 120, 2)}
    schema = {"text_id": "bigint", "embedding": f"array<{element}>"}
    texts_df = create_small_table(spark, list(enumerate(vectors.tolist())), schema)
    reviews_df = _create_reviews_df(
        spark,
        [[text_id, *labels, BASE_TIMESTAMP] for text_id, labels in true_labels.items()],
    )

    rows = nearest_reviewed_text(
        texts_df, reviews_df, SearchConfig(cell_rows=20), dimensions=5
    ).collect()

    _check_neighbours(rows, unit_vectors, true_labels)
    similarities = [
        unit_vectors[row.text_id] @ unit_vectors[row.neighbour_id] for row in rows
    ]
    assert [row.similarity for row in rows] == pytest.approx(similarities, abs=1e-14)


def test_refined_prototypes_match_numpy_reference(spark, data_dir, tmp_path):
    input_dir = data_dir / "sf0.01"
    unit_vectors = np.array(list(_load_unit_vectors(input_dir).values()))
    taxonomy = (
        pq.read_table(input_dir / "taxonomy.parquet")
        .sort_by("category_pos")
        .to_pydict()
    )
    centroids = [_normalize(prototype) for prototype in taxonomy["prototype"]]
    for _ in range(5):
        members = defaultdict(list)
        for vector in unit_vectors:
            similarities = [round(vector @ centroid, 9) for centroid in centroids]
            if max(similarities) > 0.3:
                members[similarities.index(max(similarities))].append(vector)
        centroids = [
            _normalize(sum(members.get(index, [centroid])))
            for index, centroid in enumerate(centroids)
        ]

    refined_rows = learning.refine_prototypes(
        spark, str(input_dir), str(tmp_path)
    ).collect()

    assert len(refined_rows) == len(centroids)
    for row in refined_rows:
        index = taxonomy["category"].index(row.category)
        assert row.members == len(members[index])
        assert row.prototype == pytest.approx(centroids[index])
        initial_prototype = _normalize(taxonomy["prototype"][index])
        assert row.similarity_to_start == pytest.approx(
            centroids[index] @ initial_prototype
        )
    saved_taxonomy_df = spark.read.parquet(f"{tmp_path}/refined_taxonomy/*")
    assert Taxonomy.from_table(saved_taxonomy_df).names == taxonomy["category"]


def test_clustering_reduces_within_cluster_sum_of_squares(spark, data_dir):
    input_dir = data_dir / "sf0.01"
    unit_vectors = _load_unit_vectors(input_dir)
    rows = learning.cluster_unlabelled_texts(spark, str(input_dir)).collect()
    clusters = defaultdict(list)
    for row in rows:
        clusters[row.cluster_id].append(row)

    def compute_squared_distances(members):
        vectors = np.array([unit_vectors[row.text_id] for row in members])
        return ((vectors - vectors.mean(axis=0)) ** 2).sum(axis=1)

    assert len(clusters) <= 12
    for cluster_id, members in clusters.items():
        assert cluster_id == min(row.text_id for row in members)
        assert {row.cluster_size for row in members} == {len(members)}
        assert [row.squared_distance for row in members] == pytest.approx(
            compute_squared_distances(members)
        )
    assert (
        sum(row.squared_distance for row in rows)
        <= 0.8 * compute_squared_distances(rows).sum()
    )


def test_vectors_with_same_direction_share_cluster(spark, tmp_path):
    vectors = [[1.0, 0], [0, 1], [2, 0], [0, 0], None]
    texts_df = _create_text_vectors_df(
        spark, [[text_id, "", "", vector] for text_id, vector in enumerate(vectors)]
    )
    clusters_df = cluster_texts(texts_df, str(tmp_path), dimensions=2)
    assert sorted(clusters_df.collect()) == [
        (0, 0, 2, 0.0),
        (1, 1, 1, 0.0),
        (2, 0, 2, 0.0),
    ]


@pytest.mark.parametrize(
    "job", [learning.train_text_classifier, learning.train_vector_classifier]
)
def test_classifiers_meet_minimum_holdout_accuracy(spark, data_dir, job):
    input_dir = data_dir / "sf0.01"
    true_labels = _load_true_labels(input_dir)
    holdout_rows = job(spark, str(input_dir)).filter("split = 'test'").collect()
    assert (
        np.mean(
            [row.predicted_category in true_labels[row.text_id] for row in holdout_rows]
        )
        >= 0.75
    )


def test_post_cutoff_reviews_do_not_leak_into_training(spark, tmp_path):
    words = ["straße", "ferry", "STRASSE", "unseen", ""]
    texts_df = _create_text_vectors_df(
        spark, [[text_id, word, "", None] for text_id, word in enumerate(words)]
    )
    before_cutoff = datetime(2024, 3, 31, 23, 59)
    cutoff = datetime(2024, 4, 1)
    reviews_df = _create_reviews_df(
        spark,
        [
            [0, "roads", before_cutoff],
            [1, "ships", before_cutoff],
            [2, "secret", cutoff],
            [3, None, before_cutoff],
        ],
    )

    run = TextModel(f"{tmp_path}/model").train_and_score(
        texts_df, reviews_df, cutoff.date()
    )

    expected_splits = ["train", "train", "test", "unreviewed", "unreviewed"]
    predicted = column(run.predictions, "predicted_category", "text_id")
    assert column(run.predictions, "split", "text_id") == expected_splits
    assert predicted[:3] == ["roads", "ships", "roads"]
    assert set(predicted) == {"roads", "ships"}
    assert run.test_accuracy == 0


def test_predictions_are_null_when_training_set_is_empty(spark, tmp_path):
    texts_df = _create_text_vectors_df(spark, [[1, "ferry", "", None]])
    reviews_df = _create_reviews_df(spark, [[1, "ships", BASE_TIMESTAMP]])
    run = TextModel(f"{tmp_path}/model").train_and_score(
        texts_df, reviews_df, date(2020, 1, 1)
    )
    assert run.predictions.collect() == [(1, "test", None, None)]

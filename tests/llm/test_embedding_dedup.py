"""Tests for embedding deduplication against a brute-force all-pairs reference."""

import math

import numpy as np
import pytest

from cellwear.llm.binary_codes import Quantizer
from cellwear.llm.embedding_dedup import EmbeddingSettings, find_near_duplicate_vectors
from cellwear.llm.queries import embedding_groups
from tests.llm.corpus import (
    collect_by_id,
    find_connected_components,
    with_extra_columns,
)
from tests.support import read_stored_rows, make_df

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(unit_vectors, cosine, rng):
    noise = rng.standard_normal(unit_vectors.shape)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * l2_normalize(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )


def cluster_brute_force(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = l2_normalize(vectors.astype(np.float32).astype(np.float64))
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    roots = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return sorted(
        (vec_id, degree, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, degree in zip(ids.tolist(), adjacency.sum(axis=1))
    )


@pytest.mark.parametrize("cosine", [0.0, 0.93])
def test_cosine_estimates_are_unbiased_with_calibrated_standard_error(cosine):
    rng = np.random.default_rng(0)
    quantizer = Quantizer(64, 42)
    base_vectors = l2_normalize(rng.standard_normal((2000, 64)))
    left, left_variance = quantizer.decode(*quantizer.encode(base_vectors), 0)
    right, right_variance = quantizer.decode(
        *quantizer.encode(make_vectors_at_cosine(base_vectors, cosine, rng)), 1
    )

    errors = (left * right).sum(axis=1) - cosine

    z_scores = errors / quantizer.standard_error(left_variance, right_variance, cosine)
    assert abs(z_scores.mean()) < 0.1
    assert z_scores.std() == pytest.approx(1, abs=0.1)


def test_candidate_pairs_are_filtered_by_per_pair_upper_bound():
    rng = np.random.default_rng(3)
    quantizer = Quantizer(64, 42)
    encoded = quantizer.encode(
        make_vectors_at_cosine(l2_normalize(np.ones((150, 64))), 0.85, rng)
    )
    left_vectors, left_variance = left = quantizer.decode(*encoded, 0)
    right_vectors, right_variance = right = quantizer.decode(*encoded, 1)
    upper_bounds = left_vectors @ right_vectors.T + 5 * quantizer.standard_error(
        left_variance[:, None], right_variance, 0.93
    )

    candidates = np.column_stack(quantizer.possible_pairs(left, right, 0.93, 5))

    assert 0 < len(candidates) < upper_bounds.size
    assert candidates.tolist() == np.argwhere(upper_bounds >= 0.93).tolist()
    empty = quantizer.decode(*(part[:0] for part in encoded), 1)
    assert not np.size(quantizer.possible_pairs(left, empty, 0.93, 5))


def test_tiled_search_of_dense_cluster_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    random_vectors = l2_normalize(rng.standard_normal((400, 64)))
    cluster = make_vectors_at_cosine(random_vectors[:1].repeat(300, axis=0), 0.96, rng)
    vectors = np.vstack([random_vectors, cluster, cluster[:40], cluster[:20] * 3])
    rows = [
        (vec_id, vector.tolist(), int(vec_id % 7 == 0))
        for vec_id, vector in enumerate(vectors, -50)
    ]
    settings = EmbeddingSettings(miss_rate=1e-7, bucket_rows=200, block_rows=100)

    actual = find_near_duplicate_vectors(
        make_df(spark, rows, EMBEDDINGS_SCHEMA), settings
    ).collect()

    assert sorted(map(tuple, actual)) == cluster_brute_force(rows)


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(rng.standard_normal((2000, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            make_vectors_at_cosine(base_vectors[:1000], 0.93001, rng),
            make_vectors_at_cosine(base_vectors[1000:], 0.92999, rng),
        ]
    )
    rows = [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors)]

    result = find_near_duplicate_vectors(
        make_df(spark, rows, EMBEDDINGS_SCHEMA), EmbeddingSettings(bucket_rows=64)
    )

    duplicates = {
        row.vec_id: row.component_id for row in result.filter("NOT kept").collect()
    }
    assert duplicates.items() <= {2000 + i: i for i in range(1000)}.items()
    assert len(duplicates) >= 990


def test_handles_edge_case_rows(spark):
    valid = [1.0, 2.0, 3.0]
    singletons = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 3.0],
        [1.0, math.nan, 3.0],
        [math.inf, 2.0, 3.0],
    ] * 2 + [[*valid, 0.0]]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(singletons, 10)] + [
        (30, valid, None),
        (31, valid, None),
    ]
    rows += [
        (32, valid, 2),
        (None, valid, 1),
        (3, valid, 1),
        (3, valid, 1),
        (2, [1e37, 2e37, 3.1e37], 1),
        (4, valid, 1),
    ]
    embeddings = with_extra_columns(
        make_df(spark, rows, EMBEDDINGS_SCHEMA), "node", "kept", "row"
    )

    actual = collect_by_id(find_near_duplicate_vectors(embeddings), "vec_id")

    expected = {row[0]: (0, row[0], True) for row in rows} | {
        2: (2, 2, True),
        3: (2, 2, False),
        4: (2, 2, False),
    }
    assert {vec_id: row[1:] for vec_id, row in actual.items()} == expected
    assert find_near_duplicate_vectors(embeddings.limit(0)).isEmpty()


def test_stored_embedding_groups_match_brute_force(spark, tiny_dir):
    rows = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in read_stored_rows(tiny_dir, "embeddings")
    ]

    assert sorted(
        map(tuple, embedding_groups(spark, tiny_dir).collect())
    ) == cluster_brute_force(rows)

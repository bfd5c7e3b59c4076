"""Tests for Hamming-index embedding deduplication against a brute-force reference."""

import numpy as np
import pytest

from payeelink.llm import embedding_dedup
from payeelink.llm.binary_codes import BinaryCoder, learn_rotation, normalize_rows
from payeelink.llm.dense_cores import NO_CORE, DenseCores
from payeelink.llm.embedding_dedup import HammingIndex, group_near_duplicate_vectors
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_table_df,
    find_connected_components,
)
from tests.support import collect_sorted_rows


def partners(points, cosine, rng):
    """For each unit vector, return a random unit vector with the given cosine similarity to it."""
    noise = rng.normal(size=points.shape)
    orthogonal = normalize_rows(
        noise - points * np.sum(noise * points, axis=1, keepdims=True)
    )
    return cosine * points + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_duplicates(vectors, labels):
    unit_vectors = normalize_rows(vectors.astype(np.float32))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    return adjacency.sum(axis=1) - 1, find_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency)
    )


def run_embedding_dedup(spark, vectors, labels, **index_options):
    rows = zip(range(len(labels)), vectors.tolist(), labels.tolist())
    result_df = group_near_duplicate_vectors(
        create_table_df(spark, "embeddings", rows), index=HammingIndex(**index_options)
    )
    return result_df.toPandas().sort_values("vec_id")


def test_learned_rotation_reduces_quantization_error_and_balances_bits():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(2000, 12)) * np.geomspace(3, 0.1, 12)
    rotation = learn_rotation(points, rng)
    np.testing.assert_allclose(rotation @ rotation.T, np.eye(12), atol=1e-9)
    random_rotation = np.linalg.qr(rng.normal(size=(12, 12))).Q
    assert (
        np.abs(points @ rotation).sum()
        > np.abs(points @ random_rotation).sum()
        > np.abs(points).sum()
    )

    sample = normalize_rows(points + 1)
    bit_means = BinaryCoder.fit(sample, 8, 12, 0.98, 0.9).bits(sample).mean(axis=0)
    assert bit_means.size and (np.abs(bit_means - 0.5) < 0.15).all()


@pytest.mark.parametrize(
    "dimensions, offset",
    [(64, 0), (64, 3), (3, 0)],
    ids=["spread", "narrow_cone", "tiny"],
)
def test_links_pairs_just_above_similarity_threshold_and_none_below(
    spark, dimensions, offset
):
    rng = np.random.default_rng(2)
    points = normalize_rows(rng.normal(size=(400, dimensions)) + offset)
    vectors = np.vstack(
        [points, *(partners(points, cosine, rng) for cosine in (0.9801, 0.9799))]
    )
    labels = np.tile(np.arange(400) % 4, 3)
    actual = run_embedding_dedup(spark, vectors, labels, sample_rows=300)
    n_links, _ = brute_force_duplicates(vectors, labels)
    assert (actual["n_links"] <= n_links).all()
    assert actual["n_links"].sum() >= 0.98 * n_links.sum() >= 780


def test_tiling_gives_exact_results_for_large_duplicate_cluster(any_spark):
    rng = np.random.default_rng(3)
    background = normalize_rows(rng.normal(size=(200, 32)))
    cluster = partners(np.tile(background[0], (100, 1)), 0.998, rng)
    chain = [background[1:2]]
    for _ in range(15):
        chain.append(partners(chain[-1], 0.988, rng))
    vectors = np.vstack([cluster, cluster[:20], cluster[:5] * 4, background, *chain])
    labels = (np.arange(len(vectors)) == 7).astype(int)
    actual = run_embedding_dedup(any_spark, vectors, labels, tile_side=30)
    n_links, components = brute_force_duplicates(vectors, labels)
    assert actual["n_links"].tolist() == n_links.tolist()
    assert actual["component_id"].tolist() == components
    assert (actual["kept"] == (actual["vec_id"] == components)).all()


def test_all_pairs_in_dense_core_meet_similarity_threshold():
    angles = np.concatenate([np.linspace(-0.15, 0.15, 601), [1, 2, 3]])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    core_ids = DenseCores.find(points, 0.98).of(points)
    assert (core_ids[-3:] == NO_CORE).all() and np.count_nonzero(core_ids == 0) >= 400
    for core_id in range(core_ids.max() + 1):
        assert (
            points[core_ids == core_id] @ points[core_ids == core_id].T
        ).min() >= 0.98


def test_two_dense_cores_and_border_points_match_brute_force(spark):
    rng = np.random.default_rng(4)
    center_a = normalize_rows(rng.normal(size=(1, 24)))
    center_b = partners(center_a, 0.972, rng)
    cluster_specs = [
        (center_a, 200, 0.9995),
        (center_a, 30, 0.992),
        (center_b, 100, 0.997),
        (center_b, 30, 0.99),
    ]
    clusters = [
        partners(np.tile(center, (size, 1)), cosine, rng)
        for center, size, cosine in cluster_specs
    ]
    vectors = np.vstack([*clusters, center_a + center_b, rng.normal(size=(300, 24))])
    labels = np.arange(len(vectors)) % 2
    actual = run_embedding_dedup(spark, vectors, labels, tile_side=40, key_bits=6)
    n_links, components = brute_force_duplicates(vectors, labels)
    assert actual["n_links"].tolist() == n_links.tolist()
    assert actual["component_id"].tolist() == components


def test_dense_core_members_are_not_shuffled_for_pairwise_comparison(
    spark, monkeypatch
):
    shuffle_row_counts = []
    original_tiles = embedding_dedup._tiles

    def spy_on_tiles(*args):
        shuffle_row_counts.append((tiles_df := original_tiles(*args)).count())
        return tiles_df

    monkeypatch.setattr(embedding_dedup, "_tiles", spy_on_tiles)
    rng = np.random.default_rng(5)
    vectors = normalize_rows(rng.normal(size=(3000, 64)))
    vectors[:1000] = partners(np.tile(vectors[0], (1000, 1)), 0.999, rng)
    actual = run_embedding_dedup(
        spark, vectors, (np.arange(3000) < 1000).astype(int), tile_side=20
    )
    assert actual["n_links"].tolist() == [999] * 1000 + [0] * 2000
    assert shuffle_row_counts[0] < 3 * len(vectors)


def test_invalid_vectors_have_no_links(spark):
    nan, infinity = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [1.0, -infinity]]
    rows = [
        *((vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)),
        *((vec_id, [1.0, 2.0], None) for vec_id in (20, 21)),
        *((vec_id, [1e-30 * vec_id, 2e-30 * vec_id], 1) for vec_id in (30, 31, 31)),
        *((vec_id, [3e38, 1e38, float(vec_id or 0)], 1) for vec_id in (40, None)),
    ]
    vectors_df = create_table_df(spark, "embeddings", rows)
    extra_columns = {
        name: vectors_df.vec_id
        for name in [*CONFLICTING_COLUMNS, "node", "keys"]
        if name != "label"
    }
    assert collect_sorted_rows(
        group_near_duplicate_vectors(vectors_df.withColumns(extra_columns))
    ) == [
        (None, 1, 40, False),
        *((vec_id, 0, vec_id, True) for vec_id in [*range(12), 20, 21]),
        *((vec_id, 2, 30, vec_id == 30) for vec_id in (30, 31, 31)),
        (40, 1, 40, True),
    ]

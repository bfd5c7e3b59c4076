"""Test exact search against brute force and approximate search by recall, on synthetic names."""

import math
import os
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, collect_list

from payeelink.cluster import BROADCAST_BYTES, HOT_GROUP_ROWS
from payeelink.config import MinHash
from payeelink.functions.similarity import trigrams
from payeelink.plans import embeddings, resolution, resolution_sql
from payeelink.search.cells import Cells
from payeelink.search.duplicates import cluster_similar_texts, find_similar_pairs
from payeelink.search.index import explode_hits
from payeelink.search.minhash import MinHashIndex, compute_band_keys
from payeelink.search.texts import TrigramIndex, with_trigrams
from tests.odd_rows import LEGAL_FORMS, EDGE_CASE_NAMES, generate_edge_case_tables
from tests.support import (
    dice,
    collect_sorted_rows,
    create_session,
    sql_rows,
    read_output_rows,
    trigram_set,
)

NAMES = [row[1] for row in generate_edge_case_tables(seed=2)["entity_master"]]
TEXTS = sorted(
    {name[1:] for name in NAMES if name} | set(filter(None, EDGE_CASE_NAMES))
)


@pytest.fixture(params=[2**26, 0], ids=["broadcast", "shuffled"])
def sized_spark(spark, request):
    """Return a session that either broadcasts the sample master or shuffles it in blocks."""
    return create_session(spark, {BROADCAST_BYTES.setting: request.param})


def search(spark, index_type, k, min_score=None):
    names_df = spark.createDataFrame(list(enumerate(NAMES)), "id int, name string")
    entries_df = with_trigrams(names_df, "name")
    queries_df = spark.createDataFrame([(text,) for text in TEXTS], "text string")
    results_df = index_type(entries_df, k, min_score).search(
        queries_df, "text", trigrams("text")
    )
    assert results_df.count() == len(TEXTS)
    return set(
        collect_sorted_rows(
            explode_hits(results_df), "text", "rank", "id", "similarity"
        )
    )


def brute_force_search(k, min_similarity):
    trigram_sets = [trigram_set(name) for name in NAMES]
    ranked = {
        text: sorted(
            (-dice(trigram_set(text), other), id)
            for id, other in enumerate(trigram_sets)
        )[:k]
        for text in TEXTS
    }
    return {
        (text, rank, id, -distance)
        for text, hits in ranked.items()
        for rank, (distance, id) in enumerate(hits, start=1)
        if -distance >= min_similarity
    }


@pytest.mark.parametrize("k, min_score, lowest", [(4, None, 1e-9), (1, 75, 0.74995)])
def test_exact_name_search(any_spark, k, min_score, lowest):
    assert search(any_spark, TrigramIndex, k, min_score) == brute_force_search(
        k, lowest
    )


def test_minhash_index_always_finds_exact_matches(cramped_spark):
    assert brute_force_search(1, 1.0) <= search(cramped_spark, MinHashIndex, 1)


def assert_high_recall(approx_hits, exact_hits, min_similarity, max_miss_rate):
    """Assert that few exact hits at or above `min_similarity` are missed and that scores match."""
    scores = {(text, id): score for text, _, id, _, score in approx_hits}
    expected = {
        (text, id): score
        for text, _, id, _, score in exact_hits
        if score >= min_similarity
    }
    assert len(expected) > 100
    assert len(expected.keys() - scores.keys()) <= math.ceil(
        max_miss_rate * len(expected)
    )
    assert all(
        math.isclose(scores.get(pair, score), score) for pair, score in expected.items()
    )


def test_minhash_compares_few_pairs_with_high_recall_on_large_master(spark):
    rng = random.Random(1)
    syllables = [a + b for a in "bdfgklmnprstvz" for b in "aeiou"]
    industries = ["".join(rng.choices(syllables, k=4)) for _ in range(60)]
    names = [
        f"{''.join(rng.choices(syllables, k=4))} {rng.choice(industries)} {rng.choice(LEGAL_FORMS)}"
        for _ in range(40_000)
    ]
    texts = {
        name[: (drop_pos := rng.randrange(16))] + name[drop_pos + 1 : 17]
        for name in names[::20]
    }
    entries_df = with_trigrams(
        spark.createDataFrame(enumerate(names), "id int, name string"), "name"
    )
    queries_df = spark.createDataFrame(zip(texts), "text string")
    approx_hits, exact_hits = (
        collect_sorted_rows(
            explode_hits(
                index_type(entries_df, 3).search(queries_df, "text", trigrams("text"))
            )
        )
        for index_type in (MinHashIndex, TrigramIndex)
    )
    assert_high_recall(approx_hits, exact_hits, 0.75, 0.02)

    index_keys, query_keys = (
        compute_band_keys(trigrams_df.toArrow()[0].combine_chunks(), MinHash())[1]
        for trigrams_df in (
            entries_df.select("features"),
            queries_df.select(trigrams("text")),
        )
    )
    index_keys = np.sort(index_keys, axis=None)
    collisions = (
        index_keys.searchsorted(query_keys, "right")
        - index_keys.searchsorted(query_keys)
    ).sum()
    assert collisions < 0.01 * len(names) * len(texts)


def test_cell_fitting_uses_all_vectors_and_rejects_invalid_counts(spark):
    rows = [([1.0, 0.0001 * i],) for i in range(3000)]
    vectors_df = spark.createDataFrame(rows, "features array<double>")
    unit_vectors = np.array(rows)[:, 0] / np.linalg.norm(rows, axis=2)
    np.testing.assert_allclose(
        Cells.rough(vectors_df, 1).centers, [unit_vectors.mean(axis=0)]
    )
    for num_cells, expected_error in ((1, "at least two"), (2**24, "too many")):
        with pytest.raises(ValueError, match=expected_error):
            Cells.fit(vectors_df, num_cells, steps=1)


def test_approximate_resolution_differs_for_few_names(sized_spark, sample_data):
    resolved = collect_sorted_rows(
        resolution.resolve_banded_approx(sized_spark, sample_data)
    )
    exact = sql_rows(resolution_sql.BANDED_ROWS, sample_data)
    assert [row[:3] for row in resolved] == [row[:3] for row in exact]
    mismatched_names = {row[2] for row in set(resolved) - set(exact)}
    assert len(mismatched_names) <= 0.02 * len({row[2] for row in exact})


def test_finds_all_pairs_for_heavily_duplicated_name(spark):
    names = ["Velmo Freight"] * 600 + ["VELMO FREIGHTS", "Orbek", None, ""]
    names_df = spark.createDataFrame(list(enumerate(names)), "id int, name string")
    pairs_df = find_similar_pairs(names_df, "id", "name", 85).select(
        col("left.id"), col("right.id")
    )
    assert sorted(map(tuple, pairs_df.collect())) == list(combinations(range(601), 2))


def test_near_duplicate_clusters_match_brute_force_connected_components(sized_spark):
    chain_text = (
        "Velmo Freight Lines Depot of Tarnwick Quistrand Dairy and Bakery Holdings"
    )
    names = [
        *(f"Velmo Freight Lines Depot {i}" for i in range(900)),
        *(f"Orbek Optics Holdings Branch {i}" for i in range(600)),
        *(chain_text[start : start + 26] for start in range(0, 46, 3)),
        *(f"{i:x} {i**3:x}" for i in range(7000, 9000, 7)),
    ]
    trigram_sets, clusters = [trigram_set(name) for name in names], []
    for id, current in enumerate(trigram_sets):
        linked = [
            c
            for c in clusters
            if any(dice(current, trigram_sets[other]) >= 0.74995 for other in c)
        ]
        clusters = [c for c in clusters if c not in linked] + [
            sorted(sum(linked, [id]))
        ]

    sized_spark.conf.set(HOT_GROUP_ROWS.setting, 1000)
    names_df = sized_spark.createDataFrame(
        list(enumerate(names)), "id int, name string"
    )
    clusters_df = (
        cluster_similar_texts(names_df, "name", 75)
        .groupBy("cluster")
        .agg(collect_list("id"))
    )
    assert sorted(sorted(ids) for _, ids in clusters_df.collect()) == sorted(clusters)


def test_cells_are_compact_and_persisted(spark, sample_data, output):
    members = embeddings.cluster_master_vectors(spark, sample_data, output).toPandas()
    members = members.sort_values("childcompanyid")
    stored_rows = read_output_rows(
        spark, output, "cell_vectors", "childcompanyid", "cell", "embedding"
    )
    ids, cells, vectors = map(np.array, zip(*stored_rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    centers = np.array(
        [center for _, center in read_output_rows(spark, output, "cell_centers")]
    )
    distances = np.linalg.norm(unit_vectors[:, None] - centers, axis=2)

    assert (members["childcompanyid"] == ids).all() and (members["cell"] == cells).all()
    assert (members["cell_size"] == np.bincount(cells)[cells]).all()
    assert len(set(cells)) >= 12 and members["cell_size"].max() <= len(ids) / 3
    np.testing.assert_allclose(
        centers[cells[0]], unit_vectors[cells == cells[0]].mean(axis=0), atol=1e-9
    )
    np.testing.assert_allclose(
        members["distance"], distances[np.arange(len(ids)), cells]
    )
    assert (members["distance"] <= distances.min(axis=1) + 1e-6).mean() >= 0.95

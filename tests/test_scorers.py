"""Compare the algorithms used in search tasks against brute force on generated inputs."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from payeelink.operators.graphs import label_local_components
from payeelink.search.dice import LISTED_ENTRIES, SIFTED_FLOOR, DiceScorer
from payeelink.search.scorers import CosineScorer
from tests.support import dice

SEEDS = st.integers(0, 10**6)
ENTRY_COUNTS = st.integers(1, 700)
KS = st.integers(1, 20)
deterministic_settings = settings(
    max_examples=40, deadline=None, derandomize=True, database=None
)


def to_arrow_lists(rows, element_type):
    return pa.array([list(row) for row in rows], pa.list_(element_type))


def brute_force_top_k(similarities, threshold, k, decimals):
    return [
        (query_idx, entry_idx)
        for query_idx, row in enumerate(similarities)
        for entry_idx in np.argsort(-row.round(decimals), kind="stable")[:k]
        if row[entry_idx] >= threshold
    ]


@deterministic_settings
@given(
    SEEDS,
    ENTRY_COUNTS,
    KS,
    st.sampled_from([8, 60, 900]),
    st.sampled_from([1e-12, 0.5, 1.0]),
)
def test_dice_top_k_matches_brute_force(seed, num_entries, k, vocab_size, threshold):
    rng = np.random.default_rng(seed)

    def generate_sets(count, min_size):
        sizes = rng.integers(min_size, vocab_size, count)
        return [
            set(rng.integers(-vocab_size // 2, vocab_size // 2, size).tolist())
            for size in sizes
        ]

    entries = generate_sets(num_entries, 1)
    queries = generate_sets(15, 0) + entries[:3] + [set(), {10**6}]
    scorer = DiceScorer(to_arrow_lists(entries, pa.int32()))
    thresholds = np.full(len(queries), threshold)
    query_idx, entry_idx, scores = scorer.best(
        to_arrow_lists(queries, pa.int32()), thresholds, k
    )

    expected = np.array(
        [[dice(query, entry) for entry in entries] for query in queries]
    )
    assert list(zip(query_idx, entry_idx)) == brute_force_top_k(
        expected, threshold, k, DiceScorer.decimals
    )
    assert (scores == expected[query_idx, entry_idx]).all()


@pytest.mark.parametrize("floor", [SIFTED_FLOOR, 0.75, 0.8, 1.0])
@pytest.mark.parametrize("k", [1, 50])
@pytest.mark.parametrize("variants", [LISTED_ENTRIES // 900, LISTED_ENTRIES // 400])
def test_dice_prefilter_has_no_false_negatives(floor, k, variants):
    rng = np.random.default_rng(k)

    def generate_set(size_limit):
        return set(rng.integers(-(2**31), 2**31, rng.integers(1, size_limit)).tolist())

    def perturb(base_set):
        return {element for element in base_set if rng.random() < 0.9} | generate_set(3)

    # A third of the entries are variants of one set, so that too many candidates pass the prefilter.
    base_sets = (
        [generate_set(20)] * 150
        + [generate_set(20) for _ in range(290)]
        + [generate_set(600) for _ in range(10)]
    )
    entries = [perturb(base_set) for base_set in base_sets for _ in range(variants)]
    queries = [
        *map(perturb, base_sets[140::3]),
        *base_sets[::9],
        *entries[:: 14 * variants],
        set(),
    ]
    scorer = DiceScorer(to_arrow_lists(entries, pa.int32()))
    thresholds = np.full(len(queries), floor)
    query_idx, entry_idx, scores = scorer.best(
        to_arrow_lists(queries, pa.int32()), thresholds, k
    )

    expected = np.array(
        [[dice(query, entry) for entry in entries] for query in queries]
    )
    assert list(zip(query_idx, entry_idx)) == brute_force_top_k(
        expected, floor, k, DiceScorer.decimals
    )
    assert len(scores) > 30 and (scores == expected[query_idx, entry_idx]).all()


@deterministic_settings
@given(
    SEEDS,
    ENTRY_COUNTS,
    KS,
    st.sampled_from([1e-30, 1.0, 1e30]),
    st.sampled_from([-2.0, 0.33]),
)
def test_cosine_top_k_matches_brute_force(seed, num_entries, k, scale, threshold):
    rng = np.random.default_rng(seed)
    # Few distinct values and dimensions produce many equal or parallel vectors, forcing ties.
    queries, entries = (
        (rng.choice([-2, -1, 1, 2], (num_rows, 4)) * scale).astype(np.float32)
        for num_rows in (70, num_entries)
    )
    scorer = CosineScorer(to_arrow_lists(entries, pa.float32()))
    query_idx, entry_idx, scores = scorer.best(
        to_arrow_lists(queries, pa.float32()), np.full(70, threshold), k
    )

    unit_queries, unit_entries = (
        m / np.linalg.norm(m.astype(float), axis=1)[:, None] for m in (queries, entries)
    )
    expected = unit_queries @ unit_entries.T
    assert list(zip(query_idx, entry_idx)) == brute_force_top_k(
        expected, threshold, k, CosineScorer.decimals
    )
    np.testing.assert_allclose(scores, expected[query_idx, entry_idx], atol=1e-12)


@deterministic_settings
@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), min_size=1, max_size=40)
)
def test_component_label_is_lowest_node_id(edges):
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))

    src_nodes, dst_nodes = map(pa.array, zip(*edges))
    chunks = [
        (indices, indices) for indices in np.array_split(np.arange(len(edges)), 3)
    ]
    labels = dict(
        zip(*label_local_components(src_nodes, dst_nodes, chunks).to_pydict().values())
    )
    assert labels == {node: min(component) for node, component in components.items()}

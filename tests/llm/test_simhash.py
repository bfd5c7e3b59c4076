"""Tests for SimHash fingerprints and near-duplicate groups against brute-force references."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit

from payeelink.llm.queries import simhash_near_copies
from payeelink.llm.simhash import drop_near_duplicates, link_fingerprints
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    find_connected_components,
    read_table_rows,
    write_corpus,
)
from tests.support import collect_sorted_rows


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def find_pairs_within_radius(fingerprints, radius):
    fingerprints = np.array(fingerprints, np.uint64)
    return np.argwhere(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_components_match_brute_force_for_hamming_radius(spark, radius):
    rng = random.Random(radius)

    def flip_bits(value, count, positions=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(positions, count))

    centers = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(900))]
    neighbors = [flip_bits(center, i % 6) for i, center in enumerate(centers)]
    cluster = [
        flip_bits(centers[5], rng.randrange(9), range(0, 64, 3)) for _ in range(500)
    ]
    fingerprints = sorted({*centers, *neighbors, *cluster})
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()

    nodes_df = spark.createDataFrame(zip(signed_fingerprints), "node long")
    index_by_node = {node: i for i, node in enumerate(signed_fingerprints)}
    edge_rows = link_fingerprints(nodes_df, len(fingerprints), radius).collect()
    edges = [(index_by_node[src], index_by_node[dst]) for src, dst in edge_rows]
    expected = find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, radius)
    )
    assert find_connected_components(fingerprints, edges) == expected


def assert_groups_match_reference(spark, data_dir):
    ids, texts = zip(*read_table_rows(data_dir, "documents", "doc_id", "text"))
    fingerprints = [reference_simhash(text) for text in texts]
    components = find_connected_components(
        ids, find_pairs_within_radius(fingerprints, 3)
    )
    expected = zip(ids, (f"{value:016x}" for value in fingerprints), components)
    assert Counter(
        collect_sorted_rows(simhash_near_copies(spark, data_dir))
    ) == Counter(expected)


def test_query_matches_reference_on_sample_data(spark, sample_data):
    assert_groups_match_reference(spark, sample_data)


NEAR_DUPLICATE_DOCUMENTS = [
    (100 + i, f"{generate_text('family', 2000)} {i}") for i in range(60)
]


def test_query_matches_reference_on_edge_cases_and_large_cluster(any_spark, tmp_path):
    assert_groups_match_reference(
        any_spark,
        write_corpus(
            tmp_path, documents=EDGE_CASE_DOCUMENTS + NEAR_DUPLICATE_DOCUMENTS
        ),
    )


def test_keeps_exactly_one_row_per_duplicate_group(any_spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *NEAR_DUPLICATE_DOCUMENTS,
        (None, generate_text("no id")),
        (None, "ONE"),
    ]
    documents_df = create_documents_df(any_spark, rows, clashing=True)
    documents_df = documents_df.union(
        documents_df.filter("doc_id = 50").withColumn("key", lit(7))
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    expected = {*EDGE_CASE_DOCUMENTS, NEAR_DUPLICATE_DOCUMENTS[0]} - {
        *EDGE_CASE_DOCUMENTS[1:3]
    }
    assert Counter(collect_sorted_rows(deduplicated_df, "doc_id", "text")) == Counter(
        expected
    )

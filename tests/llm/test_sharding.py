"""Tests that shards are balanced, contain each row exactly once and are shuffled reproducibly."""

import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import create_map, greatest, lit

from payeelink.llm.queries import shuffled_shards
from payeelink.llm.sharding import fisher_yates, write_shuffled_shards
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, create_documents_df, write_corpus
from tests.support import collect_sorted_rows


def assert_shards_balanced_and_contiguous(assignments, num_shards):
    counts = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (n, slot) for n in range(num_shards) for slot in range(counts[n])
    ]
    assert np.ptp([counts[shard] for shard in range(num_shards)]) <= 1


def test_every_permutation_is_equally_likely():
    rng = np.random.default_rng(1)
    counts = Counter(tuple(fisher_yates(4, rng)) for _ in range(12_000))
    assert len(counts) == 24 and all(420 < count < 580 for count in counts.values())
    assert fisher_yates(0, rng) == []


def test_row_order_is_random_and_depends_only_on_seed(spark, tmp_path):
    def write_and_collect(name, num_partitions, seed):
        input_df = spark.range(0, 2003, numPartitions=num_partitions)
        written_df = write_shuffled_shards(
            input_df, str(tmp_path / name), 3, seed, bucket_bytes=10_000
        )
        return collect_sorted_rows(written_df, "shard", "slot", "id")

    first_run = write_and_collect("first", 2, seed=-5)
    assert_shards_balanced_and_contiguous([row[:2] for row in first_run], 3)
    ids = [row[2] for row in first_run]
    assert sorted(ids) == list(range(2003))
    assert (
        abs(np.corrcoef(ids, range(2003))[0, 1]) < 0.08
        and 930 < (np.diff(ids) > 0).sum() < 1070
    )
    assert (
        write_and_collect("again", 7, seed=-5)
        == first_run
        != write_and_collect("other", 2, seed=6)
    )

    files = sorted(Path(tmp_path, "first").glob("shard=*/*.parquet"))
    assert [
        row_id for file in files for row_id in pq.read_table(file)["id"].to_pylist()
    ] == ids


def test_duplicate_rows_do_not_cause_bucket_skew(spark, output):
    input_df = spark.range(3000).select(greatest("id", lit(1500)).alias("id"))
    written_df = write_shuffled_shards(input_df, output, 1, bucket_bytes=12_000)
    assert collect_sorted_rows(written_df, "id") == collect_sorted_rows(input_df)
    assert_shards_balanced_and_contiguous(
        collect_sorted_rows(written_df, "shard", "slot"), 1
    )
    assert (
        max(
            pq.read_metadata(file).num_rows for file in Path(output).glob("*/*.parquet")
        )
        < 375
    )


def test_preserves_input_columns_and_rejects_existing_output_path(spark, output):
    input_df = create_documents_df(spark, EDGE_CASE_DOCUMENTS[:5], clashing=True)
    input_df = input_df.withColumn("tags", create_map(lit("a"), "doc_id"))
    written_df = write_shuffled_shards(
        input_df.withColumn("Shard", lit("old")), output, 8
    )
    assert collect_sorted_rows(written_df.drop("shard", "slot")) == collect_sorted_rows(
        input_df
    )
    assert_shards_balanced_and_contiguous(
        collect_sorted_rows(written_df, "shard", "slot"), 8
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_shuffled_shards(input_df, output, 8)


def test_query_reports_shard_contents(spark, tmp_path):
    actual = collect_sorted_rows(
        shuffled_shards(spark, write_corpus(tmp_path, documents=EDGE_CASE_DOCUMENTS))
    )
    encoded_docs = [
        (doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows")
        for doc_id, text in encoded_docs
    ]
    assert Counter(row[:4] for row in actual) == Counter(expected)
    assert_shards_balanced_and_contiguous([row[4:6] for row in actual], 8)

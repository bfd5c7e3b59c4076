"""Test incrementally updated tables and the jobs that sync them with a change feed."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from payeelink.operators.lookup import Lookup
from payeelink.plans import catalog, customers
from payeelink.sources import files
from payeelink.sources.stored import (
    AppendTable,
    DecisionTable,
    ChangeFeedTable,
    UpsertTable,
    AggregateTable,
)
from tests.support import at, get_file_mtimes, get_physical_plan, collect_sorted_rows

CHANGE_SCHEMA = (
    "id int, value string, change_id long, change_type string, changed_at timestamp"
)


def test_stale_changes_do_not_overwrite_updates_or_restore_deleted_rows(spark, output):
    table = ChangeFeedTable(spark, output, "id")
    table.start_from(
        spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id int, value string")
    )
    newer = [(1, "new", 5, "update", at(2)), (2, None, 6, "delete", at(2))]
    older = [(1, "old", 7, "update", at(1)), (2, "back", 5, "insert", at(2))]
    for batch in (newer, older, newer):
        table.add(spark.createDataFrame(batch, CHANGE_SCHEMA))
    assert collect_sorted_rows(table.current(), "id", "value") == [(1, "new"), (3, "c")]


def test_failed_batch_leaves_table_readable_and_can_be_retried(spark, output):
    table = AppendTable(spark, output)
    batch_df = spark.range(0, 100, numPartitions=4)
    table.add(spark.range(-1, 0), 0)
    with pytest.raises(PySparkException):
        table.add(batch_df.where(assert_true(col("id") < 99).isNull()), 1)
    assert collect_sorted_rows(AppendTable(spark, output).read()) == [(-1,)]
    for _ in range(2):
        table.add(batch_df, 1)
    assert table.read().count() == 101


def test_batch_compaction_preserves_results(spark, output):
    aggregate_table = AggregateTable(spark, f"{output}/sums", ["key"], merge_every=2)
    upsert_table = UpsertTable(
        spark, f"{output}/newest", ["key"], ["value"], merge_every=2
    )
    for batch_id in range(6):
        batch_df = (
            spark.range(1).select(lit(batch_id % 2), lit(batch_id)).toDF("key", "value")
        )
        for table in (aggregate_table, upsert_table):
            table.add(batch_df)
    assert collect_sorted_rows(aggregate_table.read()) == [(0, 6), (1, 9)]
    assert collect_sorted_rows(aggregate_table.read(before=3)) == [(0, 2), (1, 1)]
    assert collect_sorted_rows(upsert_table.read()) == [(0, 4), (1, 5)]
    superseded_dirs = {path.rsplit("/", 1)[1] for path in aggregate_table.superseded()}
    assert superseded_dirs == {
        "merged=0-1",
        *(f"batch={batch_id}" for batch_id in range(4)),
    }
    scanned_dirs = {path.split("/")[-2] for path in aggregate_table.read().inputFiles()}
    assert scanned_dirs == {"merged=0-3", "merged=4-5"}


@pytest.mark.parametrize(
    "job",
    [customers.merge_customer_changes, catalog.sync_description_index],
)
def test_applying_changes_is_idempotent(spark, odd_data, output, job):
    first_run = job(spark, odd_data, output).toPandas()
    mtimes = get_file_mtimes(output)
    second_run = job(spark, odd_data, output).toPandas()
    assert get_file_mtimes(output) == mtimes
    assert sorted(map(repr, first_run.values.tolist())) == sorted(
        map(repr, second_run.values.tolist())
    )


def test_writer_lists_directories_once_and_compacts_unkeyed_rows(
    spark, output, monkeypatch
):
    list_calls, original_matching = [], files.matching
    monkeypatch.setattr(
        files,
        "matching",
        lambda *args: list_calls.append(args) or original_matching(*args),
    )
    table = AppendTable(spark, output, merge_every=2)
    for batch_id in range(4):
        table.add(spark.range(batch_id, batch_id + 1), batch_id)
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (2,), (3,)]
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {"merged=0-3"}
    assert len(list_calls) == 1


def test_small_batch_pushes_key_filter_down_to_decision_table(
    spark, output, monkeypatch
):
    table = DecisionTable(
        spark, output, "id", lambda df: df.withColumn("twice", 2 * df.id)
    )
    table.decisions(spark.range(1000))
    plans, original_attach = [], Lookup.attach
    monkeypatch.setattr(
        Lookup,
        "attach",
        lambda *args: plans.append(get_physical_plan(args[1]))
        or original_attach(*args),
    )
    assert collect_sorted_rows(table.decisions(spark.range(999, 1001))) == [
        (999, 1998),
        (1000, 2000),
    ]
    assert "PushedFilters: [In(key_part" in plans[0]


def test_upserts_large_batch_with_constant_column_in_composite_key(
    cramped_spark, output
):
    table = UpsertTable(cramped_spark, output, ["id", "source"], ["version"])
    for version in (1, 2):
        literals = {"source": lit("receipts"), "version": lit(version)}
        table.upsert(
            cramped_spark.range(10 * version, 10 * version + 20).withColumns(literals)
        )
    assert collect_sorted_rows(table.read(), "id", "version") == [
        (id, 1 + (id >= 20)) for id in range(10, 40)
    ]

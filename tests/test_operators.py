"""Test that joins, running totals and graph traversals agree across execution strategies on skewed keys."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    lit,
    sort_array,
    spark_partition_id,
    when,
)

from payeelink.cluster import SPREAD_ROWS, spread, task_count
from payeelink.config import Scoring
from payeelink.operators.candidates import (
    select_top_candidates,
    search_by_name_and_keyword,
    find_strong_candidates,
)
from payeelink.operators.changes import diff_snapshots
from payeelink.operators.conversations import build_chat_histories
from payeelink.operators.graphs import connected_components, find_roots
from payeelink.operators.lookup import Lookup
from payeelink.operators.ordered import OrderedGroups, running_count, greatest_before
from tests.support import (
    TINY_LIMITS,
    get_physical_plan,
    collect_sorted_rows,
    create_session,
)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(any_spark, how):
    keys = [7] * 200 + [None] * 50 + list(range(150))
    df = any_spark.createDataFrame(list(zip(keys, range(400))), "key int, row int")
    lookup_df = any_spark.range(100).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )
    joined_df = Lookup.of(lookup_df, "key").attach(df, how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("hot", [7, None])
def test_skewed_key_is_balanced_across_partitions_in_one_join_and_scan(
    cramped_spark, hot
):
    session = create_session(
        cramped_spark, {**TINY_LIMITS, "spark.sql.shuffle.partitions": 12}
    )
    join_key = when(col("id") % 3 == 0, hot).otherwise(col("id")).alias("key")
    df = session.range(0, 3001, 1, 24).select(join_key)
    lookup_df = session.range(3000).toDF("key")
    lookup = Lookup.of(lookup_df, "key").expecting(df.withColumn("row_count", lit(1)))
    joined_df = lookup.attach(df)
    assert lookup.frequent.count() == 1
    assert get_physical_plan(joined_df).count("Range (0, 3001") == 1
    partition_sizes = joined_df.groupBy(spark_partition_id()).count().collect()
    assert max(count for _, count in partition_sizes) < 500


def test_spread_scales_partition_count_with_row_count(spark):
    session = create_session(spark, {SPREAD_ROWS.setting: 100})
    partition_counts = [
        spread(session.range(num_rows), "id").rdd.getNumPartitions()
        for num_rows in (10, 1000)
    ]
    assert partition_counts == [task_count(spark), 10]


def test_running_totals_carry_across_slices_of_skewed_group(any_spark):
    rng = random.Random(3)
    group_sizes = {None: 5, "a": 1, "hot": 300, "z": 40}
    values_by_group = {
        group: [rng.randrange(1000) for _ in range(size)]
        for group, size in group_sizes.items()
    }
    rows = [
        (group, *item)
        for group, values in values_by_group.items()
        for item in enumerate(values)
    ]
    df = any_spark.createDataFrame(
        rng.sample(rows, len(rows)), "g string, t int, v int"
    )

    totals_df = OrderedGroups.of(df, ["g"], ["t"]).with_running(
        df, even=running_count(col("v") % 2 == 0), peak=greatest_before(col("v"))
    )
    expected = {
        (group, position, even_count, previous_max)
        for group, values in values_by_group.items()
        for position, (even_count, previous_max) in enumerate(
            zip(
                accumulate(1 - value % 2 for value in values),
                [None, *accumulate(values, max)],
            )
        )
    }
    assert set(collect_sorted_rows(totals_df, "g", "t", "even", "peak")) == expected


def test_only_skewed_groups_are_split(cramped_spark):
    df = cramped_spark.range(3000)
    uniform_key = col("id") % 1000
    skewed_key = greatest("id", lit(1000))
    assert not OrderedGroups.of(df.withColumn("g", uniform_key), ["g"], ["id"]).split
    assert OrderedGroups.of(df.withColumn("g", skewed_key), ["g"], ["id"]).split


def test_find_roots_handles_any_depth_and_returns_null_for_cycles(any_spark):
    chain = {node: node - 1 for node in range(1, 40)}
    parents = {0: None, **chain, 50: 51, 51: 50, 52: 50, 60: 60, 61: 60, 70: 999}
    nodes_df = any_spark.createDataFrame(list(parents.items()), "id long, parent long")
    assert collect_sorted_rows(find_roots(nodes_df, "id", "parent")) == [
        *((node, 0, node) for node in range(40)),
        *((node, None, None) for node in (50, 51, 52)),
        *((60, 60, 0), (61, 60, 1), (70, 70, 0)),
    ]


def test_connected_components_of_chain_star_and_self_loop(any_spark):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(100, n) for n in range(101, 160)]
        + [(200, 200)]
    )
    labels_df = connected_components(any_spark.createDataFrame(edges, "a long, b long"))
    components_df = labels_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    expected = [list(range(61)), list(range(100, 160)), [200]]
    assert sorted(row.nodes for row in components_df.collect()) == expected


def test_snapshot_diff_treats_null_and_nan_as_values(spark):
    nan = float("nan")
    schema = "id int, a string, b double"
    old_df = spark.createDataFrame(
        [(1, None, nan), (2, "x", 1.0), (3, None, None)], schema
    )
    new_df = spark.createDataFrame(
        [(1, None, nan), (2, None, 2.0), (4, None, None)], schema
    )
    assert collect_sorted_rows(diff_snapshots(old_df, new_df, ["id"])) == [
        (2, "update", "a,b", None, 2.0),
        (3, "delete", "", None, None),
        (4, "insert", "", None, None),
    ]


def test_long_chat_session_retains_full_history(spark):
    # The chat turns are synthetic.
    turns = [(turn, 1, turn, f"q{turn}", f"a{turn}") for turn in range(1, 151)]
    schema = (
        "message_id long, session_id long, turn int, question string, answer string"
    )
    histories_df = build_chat_histories(spark.createDataFrame(turns, schema)).select(
        "turn", "context.text"
    )
    messages = [text for turn in turns for text in turn[3:]]
    assert dict(histories_df.collect()) == {
        turn: messages[: 2 * turn - 1] for turn in range(1, 151)
    }
    assert "Window" not in get_physical_plan(histories_df)


def test_deduplicated_candidates_keep_highest_score_and_first_position(spark):
    name_hits = [
        (1, None, 0.99),
        (2, "Velmo Systems Co", 0.8),
        (3, "Orbek", 0.38),
        (4, "Vel", 0.5),
    ]
    keyword_hits = [(5, "Tarn", 0.8), (6, "Velmo Systems Co", 0.85), (3, "Orbek", 0.8)]
    hits_type = (
        "array<struct<childcompanyid:long,childcompanyname:string,similarity:double>>"
    )
    hits_df = spark.createDataFrame(
        [
            ("Velmo  Systems", "Velmo", name_hits, keyword_hits),
            ("Nobody", "Nobody", [], []),
        ],
        f"name_clean string, name_keyword string, hits {hits_type}, keyword_hits {hits_type}",
    )
    expected_candidates = [
        ("Velmo Systems Co", 113.05),
        ("Orbek", 76.0),
        ("Tarn", 76.0),
        ("Vel", 60.0),
    ]
    assert collect_sorted_rows(select_top_candidates(hits_df, Scoring())) == [
        ("Nobody", [], 0.0, ""),
        ("Velmo  Systems", expected_candidates, 113.05, "Velmo Systems Co"),
    ]


def test_weak_hits_break_ties_between_strong_candidates(spark):
    hits = {
        "Velmo Freight": [(2, "Velmo Fr", 0.5), (1, "Velmo Ab", 0.4)],
        "Velmo Optics": [(3, "Velmo Optic", 0.9), (2, "Velmo Fr", 0.4)],
        "Velmo": [(1, "Velmo Ab", 0.8), (2, "Velmo Fr", 0.8)],
    }
    hits_type = (
        "array<struct<childcompanyid:long,childcompanyname:string,similarity:double>>"
    )
    index_df = spark.createDataFrame(hits.items(), f"text string, hits {hits_type}")
    unfiltered_queries = []

    def search(texts_df, column, min_score=None):
        unfiltered_queries.extend(
            [] if min_score else collect_sorted_rows(texts_df, column)
        )
        filtered_hits = F.filter(
            "hits", lambda hit: 100 * hit["similarity"] >= (min_score or 0)
        )
        return texts_df.join(
            index_df.select("text", filtered_hits).toDF(column, "hits"), column
        )

    names_df = spark.createDataFrame(zip(list(hits)[:2]), "name_clean string")
    columns = "name_clean", "top_candidate_name", "raw_vector_score"
    actual = collect_sorted_rows(
        find_strong_candidates(names_df, search, Scoring()), *columns
    )
    assert (actual[0][1], unfiltered_queries) == ("Velmo Fr", [("Velmo Freight",)])
    assert actual == collect_sorted_rows(
        select_top_candidates(search_by_name_and_keyword(names_df, search), Scoring()),
        *columns,
    )

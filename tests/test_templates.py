"""Compare batched and individual execution of templated SQL, on synthetic questions and rows."""

import random
from decimal import Decimal

from pyspark.sql.functions import col, lit

from payeelink.functions.questions import (
    build_condition,
    parse_query_parts,
    build_sql_statement,
)
from payeelink.operators import templates
from payeelink.operators.statements import PackedTableLoader, run_statements

# Each entry is (question text, stage filter, town filter).
SHARED_TEMPLATE_QUESTIONS = [
    ("list with units above 90", None, None),
    ("list with units above 10", None, None),
    ("list with units above 1,000", None, None),
    ("list with amount below 3.5", "1", None),
    ("list with units above 20 with amount below 9", None, "'elmford'"),
    ("show the three with the highest amount", None, "'elmford'"),
    ("how many", "1", None),
    ("how many", "7", None),
    ("total amount", "7", None),
    ("average units by stage", None, None),
]
STANDALONE_QUESTIONS = [
    ("total nonsense", None, None),
    ("list with town above 3", None, None),
]


def test_statements_sharing_template_are_batched_and_match_individual_results(
    any_spark, monkeypatch
):
    rng = random.Random(2)

    def generate_row(id):
        units = rng.choice([None, *range(100)])
        amount = Decimal(rng.randrange(80)) / 4
        town = rng.choice(["elmford", "port vale", None])
        stage = rng.choice([0, 1, None])
        return f"hub.sales.t{id % 2}", id, town, stage, units, amount, -id

    schema = "table_name string, id int, town string, stage int, units int, amount decimal(9,2)"
    sales_df = any_spark.createDataFrame(
        [*map(generate_row, range(600))] * 2, f"{schema}, rank int"
    )
    sales_df = sales_df.coalesce(2).checkpoint()
    tables = {
        name: PackedTableLoader(sales_df, name)
        for name in ("hub.sales.t0", "hub.sales.t1")
    }
    questions = [
        (*question, table) for question in SHARED_TEMPLATE_QUESTIONS for table in tables
    ]
    questions += [
        *((*question, "hub.sales.t0") for question in STANDALONE_QUESTIONS),
        (*SHARED_TEMPLATE_QUESTIONS[0], "no.such.table"),
    ]
    conditions = build_condition("`stage`", "=", col("stage")), build_condition(
        "`town`", "=", col("town")
    )
    parts = parse_query_parts(
        col("text"), col("table"), conditions, lambda rest: lit(True)
    )
    statements_df = (
        any_spark.createDataFrame(
            questions, "text string, stage string, town string, table string"
        )
        .coalesce(1)
        .select(parts.alias(templates.PARTS))
        .checkpoint()
        .withColumn("sql_text", build_sql_statement(col(templates.PARTS)))
    )
    fallback_counts = []

    def spy_run_statements(statements, table_loaders):
        if table_loaders is tables:
            fallback_counts.append(statements.count())
        return run_statements(statements, table_loaders)

    def collect_results(results_df):
        return {
            sql_text: rest for sql_text, *rest in results_df.drop("error").collect()
        }

    monkeypatch.setattr(templates, "run_statements", spy_run_statements)
    batched_results = collect_results(
        templates.run_templated(statements_df, tables, worth_a_join=1)
    )
    assert batched_results == collect_results(
        run_statements(statements_df.select("sql_text"), tables)
    )
    assert len(batched_results) == len(questions) and fallback_counts == [
        len(STANDALONE_QUESTIONS) + 1
    ]

"""Jobs for the catalog of described tables: setup, business rules and question routing."""

from functools import partial
from string import Formatter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from payeelink.cluster import run_in_parallel
from payeelink.columns import HITS
from payeelink.functions.similarity import to_score
from payeelink.operators.conversations import extract_questions
from payeelink.operators.lookup import Lookup
from payeelink.operators.routing import find_closest_tables, searchable_descriptions
from payeelink.operators.rules import (
    answer_counts,
    audit_codes,
    business_rules,
    count_by_rule,
    count_codes,
    get_column_rules,
)
from payeelink.operators.statements import PREVIEW_ROWS, preview
from payeelink.plans.customers import load_distinct_customers
from payeelink.search.index import best_hit, explode_hits
from payeelink.search.stored import SyncedEntries
from payeelink.sources.catalog import CUSTOMER_METRICS, TABLE_DESCRIPTIONS
from payeelink.sources.inputs import Inputs
from payeelink.sources.tables import resolve_work_folder

__all__ = [
    "catalog_bootstrap",
    "extract_business_rules",
    "audit_business_rules",
    "rule_counts_by_location",
    "answer_count_questions",
    "route_questions",
    "sync_description_index",
    "preview_query_rows",
]

DESCRIPTIONS = "table_descriptions"
DESCRIPTION_CHANGES = "description_changes"
MESSAGES = "chat_messages"

# The packed table holding the rows of all other described tables, and its code columns.
CATALOG_ROWS = "catalog_rows"
CODE_COLUMNS = ("state_code", "stage_id", "phase_no", "status_flag", "review_code")

CHURNED_CUSTOMERS_QUERY = """
    SELECT customer_id, customer_name, location, status_code, total_spend, last_login_date
    FROM {customer_metrics}
    WHERE status_code = 0
"""


def catalog_bootstrap(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Create and load the assistant's two schemas and tables, and return their column metadata."""
    inputs = Inputs(spark, data)
    work_folder = resolve_work_folder(spark, output)
    CUSTOMER_METRICS.create(spark, work_folder, track_changes=True)
    TABLE_DESCRIPTIONS.create(spark, work_folder)
    TABLE_DESCRIPTIONS.track_changes(spark)
    tables = CUSTOMER_METRICS, TABLE_DESCRIPTIONS
    run_in_parallel(
        spark, (partial(table.load, inputs.table(table.name)) for table in tables)
    )
    return CUSTOMER_METRICS.describe(spark).unionByName(
        TABLE_DESCRIPTIONS.describe(spark)
    )


def extract_business_rules(spark: SparkSession, data: str) -> DataFrame:
    """Parse the free-text rules of all described tables into rows of label, column and code."""
    return business_rules(Inputs(spark, data).table(DESCRIPTIONS))


def audit_business_rules(spark: SparkSession, data: str) -> DataFrame:
    """Validate business rules against table data, flagging undocumented codes and unused rules."""
    inputs = Inputs(spark, data)
    packed_df = (
        inputs.table(CATALOG_ROWS)
        .select("row_id", "table_name", *CODE_COLUMNS)
        .distinct()
    )
    customers_df = load_distinct_customers(inputs, "status_code")
    customers_df = customers_df.withColumn(
        "table_name", lit(CUSTOMER_METRICS.full_name)
    )
    counts_df = count_codes(packed_df, CODE_COLUMNS).union(
        count_codes(customers_df, ["status_code"])
    )
    return audit_codes(counts_df, inputs.table(DESCRIPTIONS))


def _get_status_rules(inputs: Inputs) -> Column:
    return get_column_rules(
        inputs.table(DESCRIPTIONS), CUSTOMER_METRICS.full_name, "status_code"
    )


def rule_counts_by_location(spark: SparkSession, data: str) -> DataFrame:
    """Count customers by location for each status rule defined in the catalog."""
    inputs = Inputs(spark, data)
    customers_df = load_distinct_customers(inputs, "location", "status_code")
    counts_df = count_by_rule(
        customers_df, _get_status_rules(inputs), "status_code", "location"
    )
    return counts_df.withColumnRenamed("members", "customers")


def answer_count_questions(spark: SparkSession, data: str) -> DataFrame:
    """Answer all questions like 'how many churned customers are in this town' in one batch."""
    inputs = Inputs(spark, data)
    customers_df = load_distinct_customers(inputs, "location", "status_code")
    questions_df = extract_questions(inputs.table(MESSAGES))
    answers_df = answer_counts(
        questions_df,
        "customers",
        customers_df,
        _get_status_rules(inputs),
        "status_code",
    )
    return answers_df.withColumnRenamed("members", "customers")


def route_questions(spark: SparkSession, data: str, k: int = 2) -> DataFrame:
    """Return the top ``k`` described tables for each question, with their business rules."""
    inputs = Inputs(spark, data)
    questions_df = extract_questions(inputs.table(MESSAGES))
    descriptions_df = searchable_descriptions(inputs.table(DESCRIPTIONS).distinct())
    routes_df = find_closest_tables(
        questions_df.select("question").distinct(), descriptions_df, k
    )
    hits_df = explode_hits(
        Lookup.of(routes_df, "question")
        .attach(questions_df, costly=True)
        .drop("question")
    )
    return hits_df.withColumn("score", to_score(col("similarity"))).drop("similarity")


def sync_description_index(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Apply changes to the stored description index and return question routes before and after."""
    inputs = Inputs(spark, data)
    index_path = f"{resolve_work_folder(spark, output)}/description_index"
    index = SyncedEntries(spark, index_path, "table_name", searchable_descriptions)
    index.sync(inputs.table(DESCRIPTIONS), inputs.table(DESCRIPTION_CHANGES))

    questions_df = extract_questions(inputs.table(MESSAGES))
    old_routes_df = find_closest_tables(
        questions_df.select("question").distinct(), index.entries(as_built=True), 1
    )
    old_routes_df = old_routes_df.withColumn(
        "old_table_name", best_hit()["table_name"]
    ).drop(HITS)
    routes_df = find_closest_tables(old_routes_df, index.entries(), 1).select(
        *old_routes_df.columns,
        best_hit()["table_name"].alias("table_name"),
        best_hit()["business_rules"].alias("business_rules"),
        to_score(best_hit()["similarity"]).alias("score"),
    )
    return (
        Lookup.of(routes_df, "question")
        .attach(questions_df, costly=True)
        .drop("question")
    )


def preview_query_rows(
    spark: SparkSession,
    data: str,
    query: str = CHURNED_CUSTOMERS_QUERY,
    rows: int = PREVIEW_ROWS,
) -> DataFrame:
    """Return up to ``rows`` rows from a query that references its input tables as ``{name}``."""
    inputs = Inputs(spark, data)
    tables = {
        name: inputs.table(name) for _, name, _, _ in Formatter().parse(query) if name
    }
    return preview(spark.sql(query, **tables), rows)

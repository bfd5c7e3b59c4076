"""Execute model-generated SQL read-only on allowed tables, returning at most ten rows.

Statements reference each allowed table by its three-part name, regardless of where it is stored.
The names are bound to temporary views for the duration of the run, so no catalog is modified.
"""

import re
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import cache, partial
from itertools import islice
from typing import Any

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, array_except, col, lit, lower, size

from payeelink.cluster import (
    PARALLEL_STATEMENTS,
    checkpoint,
    run_in_parallel,
    new_scratch_path,
)
from payeelink.functions.sql_text import is_fully_qualified, extract_table_names
from payeelink.sources.stored import AppendTable

PREVIEW_ROWS = 10

# Maps the lowercase three-part name of each allowed table to a function that loads it.
TableLoaders = dict[str, Callable[[], DataFrame]]

_RESULT_TYPE = pa.struct(
    {
        "sql_text": pa.string(),
        "outcome": pa.string(),
        "preview_columns": pa.list_(pa.string()),
        "preview": pa.list_(pa.list_(pa.string())),
        "error": pa.string(),
    }
)
_STATEMENT_BATCH_SIZE = 1000
_MIN_READS_TO_CACHE = 8

# Matches the analyzed plan nodes that let a SELECT execute arbitrary code.
_CODE_EXECUTION_PATTERN = re.compile(
    r'"class":"[\w.]+\.(CallMethodViaReflection|TryReflect|ScriptTransformation)"'
)
# Leaf nodes of an analyzed plan that do not read from a data source.
_SOURCELESS_RELATIONS = ("OneRowRelation", "LocalRelation", "CTERelationRef")
_STRING_LITERAL = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""


def preview(
    df: DataFrame, rows: int = PREVIEW_ROWS, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return up to ``rows`` rows, sorted by ``order_by`` if given. Unsorted scans can stop early."""
    return (df.orderBy(*order_by) if order_by else df).limit(rows)


def get_existing_table_loaders(descriptions_df: DataFrame) -> TableLoaders:
    """Return loaders for the described tables that exist in the session's catalogs."""
    spark = descriptions_df.sparkSession
    name_col = lower("table_name")

    @cache
    def list_tables(schema: str) -> set[str]:
        try:
            tables_df = spark.sql("SHOW TABLES IN IDENTIFIER(?)", [schema])
        except AnalysisException:
            return set()
        return {
            f"{schema}.{t.tableName.lower()}"
            for t in tables_df.collect()
            if not t.isTemporary
        }

    name_rows = (
        descriptions_df.filter(is_fully_qualified(name_col))
        .select(name_col)
        .distinct()
        .toLocalIterator()
    )
    existing_tables = (
        table for (table,) in name_rows if table in list_tables(table.rsplit(".", 1)[0])
    )
    return {table: partial(spark.table, table) for table in existing_tables}


@dataclass(frozen=True)
class PackedTableLoader:
    """Loads one table from a multi-table DataFrame by filtering on ``table_name``."""

    rows: DataFrame
    name: str

    def __call__(self) -> DataFrame:
        return self.rows.filter(col("table_name") == self.name).drop("table_name")


def get_packed_table_loaders(
    rows: DataFrame, descriptions_df: DataFrame
) -> TableLoaders:
    """Return loaders for the described tables packed into ``rows`` and keyed by ``table_name``."""
    names_df = (
        rows.select("table_name")
        .distinct()
        .join(descriptions_df, "table_name", "left_semi")
    )
    return {
        name.lower(): PackedTableLoader(rows, name)
        for (name,) in sorted(names_df.collect())
    }


def is_permitted(statement: Column, tables: Collection[str]) -> Column:
    """Check that a statement is a SELECT referencing at least one of ``tables`` and no others."""
    referenced = extract_table_names(statement)
    allowed = lit(list(tables)).cast("array<string>")
    only_allowed = (size(referenced) > 0) & (
        size(array_except(referenced, allowed)) == 0
    )
    return statement.rlike(r"\A(?i:SELECT)") & only_allowed


def run_statements(statements_df: DataFrame, tables: TableLoaders) -> DataFrame:
    """Execute each row's ``sql_text`` and add its outcome and its preview or error.

    ``sql_text`` must be unique and non-null. The ``outcome`` is 'refused', 'error', 'empty' or
    'rows'. A statement that passes the text check but whose plan reads any other source is an error.

    Each statement runs as a separate Spark query, with bounded concurrency. Previews are written
    batch by batch, so neither the statement list nor any result has to fit in driver memory.
    Frequently read tables are cached for the duration of the run.
    """
    spark = statements_df.sparkSession
    statements_df = checkpoint(statements_df)
    permitted_df = statements_df.filter(is_permitted(col("sql_text"), tables))
    pending = permitted_df.select(
        "sql_text", array_distinct(extract_table_names("sql_text"))
    )
    pending = pending.toLocalIterator()
    results_table = AppendTable(spark, new_scratch_path(spark, "previews"))
    with ExitStack() as stack:
        views = {}
        while (
            batch := list(islice(pending, _STATEMENT_BATCH_SIZE))
        ) or not results_table.exists():
            read_counts = Counter(
                name for _, names in batch for name in names if name not in views
            )
            for name, count in read_counts.items():
                view_context = _temp_view(
                    tables[name](), cached=count >= _MIN_READS_TO_CACHE
                )
                views[name] = stack.enter_context(view_context)
            tasks = (
                partial(_execute_statement, spark, text, {n: views[n] for n in names})
                for text, names in batch
            )
            batch_results = run_in_parallel(spark, tasks, PARALLEL_STATEMENTS.of(spark))
            previews = pa.Table.from_struct_array(pa.array(batch_results, _RESULT_TYPE))
            results_table.add(spark.createDataFrame(previews).coalesce(1))
    return statements_df.join(results_table.read(), "sql_text", "left").fillna(
        {"outcome": "refused"}
    )


@contextmanager
def _temp_view(rows: DataFrame, cached: bool) -> Iterator[str]:
    """Create a temporary view and yield its name. Dropping it on exit frees only its own cache."""
    spark = rows.sparkSession
    name = f"offered_{uuid.uuid4().hex}"
    rows.filter(lit(name) != "").createTempView(name)
    try:
        if cached:
            spark.catalog.cacheTable(name)
        yield name
    finally:
        spark.catalog.dropTempView(name)


def _bound(text: str, views: Mapping[str, str]) -> str:
    """Bind each table to its view with a CTE, aliased by its unqualified name unless that is taken."""
    ctes = {}
    for name, view in views.items():
        parts = name.split(".")
        alias = f"`{name if f'`{parts[-1]}`' in ctes else parts[-1]}`"
        ctes[alias] = f"{alias} AS (TABLE {view})"
        table_pattern = r"\.".join(
            f"(?:{part}|`{part}`)" for part in map(re.escape, parts)
        )
        pattern = rf"(?is)({_STRING_LITERAL})|(?<![\w.`]){table_pattern}(?![\w`])"
        text = re.sub(pattern, lambda match, alias=alias: match[1] or alias, text)
    return f"WITH {', '.join(ctes.values())}\n{text}"


def _reads_only_from_views(plan: Any, views: Collection[str]) -> bool:
    """Check that an analyzed plan, including its subqueries, reads only from ``views``."""
    if plan.nodeName() == "View":
        return plan.isTempView() and plan.desc().identifier().table() in views
    child_plans = [
        nodes.apply(index)
        for nodes in (plan.children(), plan.subqueries())
        for index in range(nodes.size())
    ]
    is_allowed_node = bool(child_plans) or plan.nodeName() in _SOURCELESS_RELATIONS
    return is_allowed_node and all(
        _reads_only_from_views(node, views) for node in child_plans
    )


def _execute_statement(
    spark: SparkSession, text: str, views: Mapping[str, str]
) -> tuple:
    try:
        result_df = spark.sql(_bound(text, views))
        plan = result_df._jdf.queryExecution().analyzed()
        if _CODE_EXECUTION_PATTERN.search(plan.toJSON()):
            return (
                text,
                "error",
                None,
                None,
                "Statements may not run scripts or Java methods.",
            )
        if not _reads_only_from_views(plan, views.values()):
            return (
                text,
                "error",
                None,
                None,
                "Statements may read only the described tables.",
            )
        renamed_df = result_df.toDF(
            *(f"c{index}" for index in range(len(result_df.columns)))
        )
        string_cols = [
            renamed_df[column].cast("string") for column in renamed_df.columns
        ]
        rows = [list(row) for row in preview(renamed_df).select(*string_cols).collect()]
    except (PySparkException, Py4JJavaError) as error:
        message = re.split(r"\n\nJVM stacktrace:|;\n'?WithCTE|\n\n== SQL", str(error))[
            0
        ]
        return text, "error", None, None, message.strip()
    return text, "rows" if rows else "empty", result_df.columns, rows, None

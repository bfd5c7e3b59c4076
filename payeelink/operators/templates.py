"""Execute many statements from one template as a single join of their parameters to the table rows.

Each statement carries the ``parts`` it was generated from. Statements share a query if they differ
only in their predicate operands or in which table of a packed DataFrame they read.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce
from itertools import batched
from operator import eq, gt, lt, or_

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    get,
    lit,
    lower,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, DecimalType, DoubleType, IntegralType

from payeelink.cluster import PARALLEL_STATEMENTS, checkpoint, run_in_parallel
from payeelink.operators.lookup import Lookup
from payeelink.operators.ordered import (
    OrderedGroups,
    top_n_per_group,
    greatest_before,
    least_before,
)
from payeelink.operators.statements import (
    PREVIEW_ROWS,
    PackedTableLoader,
    TableLoaders,
    is_permitted,
    run_statements,
)

PARTS = "parts"

_SHAPE_BATCH_SIZE = 256

_COMPARISON_OPERATORS = {"=": eq, ">": gt, "<": lt}

# Patterns for the literals that each column type can represent exactly.
_MAX_DIGITS = 18
_LITERAL_PATTERNS = {
    "string": r"'[^'\\]*'",
    "bigint": rf"-?\d{{1,{_MAX_DIGITS}}}",
    f"decimal(38,{_MAX_DIGITS})": rf"-?\d{{1,{_MAX_DIGITS}}}\.\d{{1,{_MAX_DIGITS}}}",
}

_STATEMENT, _TABLE = "_statement", "_table"


def run_templated(
    statements_df: DataFrame, tables: TableLoaders, worth_a_join: int = 8
) -> DataFrame:
    """Execute each distinct ``sql_text`` like ``run_statements``, using ``parts`` to share queries.

    Statements with compatible shapes run individually if there are fewer than ``worth_a_join`` of
    them. They also do so if their shared query fails, so that each reports its own error.
    """
    spark = statements_df.sparkSession
    statements_df = checkpoint(
        statements_df.withColumn(_STATEMENT, monotonically_increasing_id())
    )
    parameterized_df = checkpoint(_parameterize_statements(statements_df, tables))
    agg_exprs = count("*").alias("uses"), collect_set(_TABLE).alias("names")
    shapes_df = parameterized_df.groupBy("shape", "key").agg(*agg_exprs)

    def run_shared_query(family: Sequence[Row]) -> DataFrame | None:
        family_df = parameterized_df.filter(
            col("key").isin([shape_row.key for shape_row in family])
        )
        rows = _load_table_rows(
            tables, sorted({name for shape_row in family for name in shape_row.names})
        )
        try:
            return checkpoint(
                _compute_previews(
                    family_df, rows, [shape_row.shape for shape_row in family]
                )
            )
        except (PySparkException, Py4JJavaError):
            return None

    shared_results = []
    for batch in batched(shapes_df.toLocalIterator(), _SHAPE_BATCH_SIZE):
        tasks = (
            partial(run_shared_query, family)
            for family in _group_compatible_shapes(batch, tables)
            if sum(shape_row.uses for shape_row in family) >= worth_a_join
        )
        batch_results = run_in_parallel(spark, tasks, PARALLEL_STATEMENTS.of(spark))
        if preview_dfs := [
            df for df in (*shared_results, *batch_results) if df is not None
        ]:
            shared_results = [
                checkpoint(reduce(DataFrame.union, preview_dfs).hint("rebalance"))
            ]

    remaining_df = statements_df.select("sql_text")
    if not shared_results:
        return run_statements(remaining_df, tables)
    remaining_df = remaining_df.join(shared_results[0], "sql_text", "left_anti")
    return run_statements(remaining_df, tables).unionByName(
        shared_results[0], allowMissingColumns=True
    )


def _parameterize_statements(
    statements_df: DataFrame, tables: TableLoaders
) -> DataFrame:
    """Split each permitted statement into a query ``shape``, its ``key`` and literal ``values``."""
    parts = col(PARTS)

    def parameterize_condition(condition: Column) -> Column:
        literal_types = (
            when(condition["literal"].rlike(rf"\A{pattern}\z"), kind)
            for kind, pattern in _LITERAL_PATTERNS.items()
        )
        return condition.withField("kind", coalesce(*literal_types)).dropFields(
            "literal"
        )

    # Tables packed into the same DataFrame use the first table's name as their source.
    canonical_names, sources = {}, []
    for name, loader in tables.items():
        source_key = loader.rows if isinstance(loader, PackedTableLoader) else name
        sources.append(canonical_names.setdefault(source_key, name))
    source_by_table = map_from_arrays(
        *(lit(list(n)).cast("array<string>") for n in (tables, sources))
    )
    name = lower(parts["table"])
    shape = struct(
        try_element_at(source_by_table, name).alias("source"),
        transform(parts["conditions"], parameterize_condition).alias("tests"),
        *(parts[field].alias(field) for field in ("figure", "group", "ranked", "top")),
    )
    values = transform(
        parts["conditions"]["literal"], lambda literal: btrim(literal, lit("'"))
    )
    return statements_df.filter(is_permitted(col("sql_text"), tables)).select(
        "sql_text",
        _STATEMENT,
        name.alias(_TABLE),
        shape.alias("shape"),
        to_json(shape).alias("key"),
        values.alias("values"),
    )


def _load_table_rows(tables: TableLoaders, table_names: Sequence[str]) -> DataFrame:
    """Load one table, or several from one packed DataFrame, tagging each row with its table name."""
    first_loader = tables[table_names[0]]
    if not isinstance(first_loader, PackedTableLoader):
        return first_loader().withColumn(_TABLE, lit(table_names[0]))
    rows = first_loader.rows.filter(
        col("table_name").isin([tables[name].name for name in table_names])
    )
    return rows.withColumn(_TABLE, lower("table_name")).drop("table_name")


def _group_compatible_shapes(
    shapes: Sequence[Row], tables: TableLoaders
) -> list[list[Row]]:
    """Group join-compatible shapes into families that differ only in columns of the same type."""
    families = defaultdict(list)
    for shape_row in shapes:
        source, predicates, *clauses = shape_row.shape
        try:
            operand_schema = (
                tables[source]()
                .selectExpr(*(pred.subject for pred in predicates))
                .schema
            )
        except AnalysisException:
            continue
        signatures = [
            (field.dataType, pred.kind, pred.sign)
            for field, pred in zip(operand_schema, predicates)
        ]
        if all(
            _is_comparison_compatible(column_type, kind)
            for column_type, kind, _ in signatures
        ):
            families[source, *clauses, *signatures].append(shape_row)
    return list(families.values())


def _is_comparison_compatible(column_type: DataType, kind: str | None) -> bool:
    """Check that replacing literals with a column of type ``kind`` cannot change a comparison."""
    if kind in (None, "string"):
        return kind == column_type.simpleString()
    if isinstance(column_type, DecimalType):
        return (
            max(column_type.scale, column_type.precision - column_type.scale)
            <= _MAX_DIGITS
        )
    return isinstance(column_type, (IntegralType, DoubleType))


def _compute_previews(
    statements_df: DataFrame, rows: DataFrame, family: Sequence[Row]
) -> DataFrame:
    """Compute the outcome and preview of each statement in a family of compatible shapes."""
    shape, column_names = family[0], rows.drop(_TABLE).columns
    join_keys = [_TABLE]
    range_filters = []
    param_cols = []
    for index, predicate in enumerate(shape.tests):
        operand_col = f"_subject_{index}"
        value_col = f"_held_{index}"
        operands = sorted({member.tests[index].subject for member in family})
        value_by_operand = map_from_arrays(lit(operands), array(*map(expr, operands)))
        rows = rows.select("*", explode(value_by_operand).alias(operand_col, value_col))
        rows = rows.filter(col(value_col).isNotNull())
        join_keys.append(operand_col)
        param_cols.append(get("shape.tests.subject", index).alias(operand_col))
        param_value = get("values", index).try_cast(predicate.kind)
        if predicate.sign == "=":
            join_keys.append(value_col)
            param_cols.append(param_value.alias(value_col))
        else:
            range_filters.append((value_col, predicate.sign))
            param_cols.append(param_value.alias(f"{value_col}_bound"))
    param_lookup = Lookup.of(
        statements_df.select(_STATEMENT, _TABLE, *param_cols), *join_keys
    )

    def join_to_statements(df: DataFrame) -> DataFrame:
        conditions = (
            _COMPARISON_OPERATORS[op](col(name), col(f"{name}_bound"))
            for name, op in range_filters
        )
        return reduce(
            DataFrame.where, conditions, param_lookup.attach(df, "inner", costly=True)
        )

    if shape.figure:
        group_cols = [shape.group] if shape.group else []
        agg_expr = expr(shape.figure)
        column_names = rows.groupBy(*group_cols).agg(agg_expr).columns
        output_cols = [f"_cell_{index}" for index in range(len(column_names))]
        order_by = [desc(output_cols[-1]), *output_cols[:-1]]
        result_df = (
            join_to_statements(rows.distinct())
            .groupBy(_STATEMENT, *group_cols)
            .agg(agg_expr)
        )
        result_df = result_df.toDF(_STATEMENT, *output_cols)
        empty_agg_df = (
            rows.limit(0).groupBy(*group_cols).agg(agg_expr).toDF(*output_cols)
        )
        default_rows = [
            lit(row)
            for (row,) in empty_agg_df.select(
                _format_preview_row(output_cols)
            ).collect()
        ]
    else:
        output_cols, default_rows = [
            f"_cell_{index}" for index in range(len(column_names))
        ], []
        order_by = [desc("_ranked"), *output_cols] if shape.ranked else output_cols
        rows = rows.withColumn("_ranked", col(shape.ranked)) if shape.ranked else rows
        rows = rows.toDF(*output_cols, *rows.columns[len(output_cols) :])
        result_df = join_to_statements(
            _prune_preview_rows(rows, join_keys, order_by, range_filters)
        )

    row_limit = PREVIEW_ROWS if shape.top is None else min(shape.top, PREVIEW_ROWS)
    preview_agg = sort_array(
        collect_list(struct("rank", _format_preview_row(output_cols)))
    )["line"].alias("preview")
    previews_df = (
        top_n_per_group(result_df, [_STATEMENT], order_by, row_limit)
        .groupBy(_STATEMENT)
        .agg(preview_agg)
    )
    preview = coalesce("preview", array(*default_rows))
    return statements_df.join(previews_df, _STATEMENT, "left").select(
        "sql_text",
        when(size(preview) > 0, "rows").otherwise("empty").alias("outcome"),
        lit(column_names).alias("preview_columns"),
        preview.alias("preview"),
    )


def _format_preview_row(columns: Sequence[str]) -> Column:
    return array(*(col(column).cast("string") for column in columns)).alias("line")


def _prune_preview_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    range_filters: Sequence[tuple[str, str]],
) -> DataFrame:
    """Return a superset of the distinct rows that could appear in a preview, for any range bounds.

    With a single range filter, rows are hashed into ``PREVIEW_ROWS`` buckets. A row is pruned if
    every bucket has an earlier row that satisfies every bound it satisfies, because those earlier
    rows would fill the preview first.
    """
    if not range_filters:
        return top_n_per_group(rows.distinct(), keys, order_by, PREVIEW_ROWS).drop(
            "rank"
        )
    if len(range_filters) > 1:
        return rows.distinct()
    [(value_col, op)], groups = range_filters, OrderedGroups.of(rows, keys, order_by)
    bucket = pmod(xxhash64(*rows.columns), lit(PREVIEW_ROWS))
    running_agg = greatest_before if op == ">" else least_before
    bucket_extrema = {
        f"_rival_{index}": running_agg(when(col("_hand") == index, col(value_col)))
        for index in range(PREVIEW_ROWS)
    }
    extrema_df = groups.with_running(
        groups.distinct(rows).withColumn("_hand", bucket), **bucket_extrema
    )
    keep_conditions = (
        col(name).isNull() | _COMPARISON_OPERATORS[op](col(value_col), col(name))
        for name in bucket_extrema
    )
    return extrema_df.filter(reduce(or_, keep_conditions)).select(*rows.columns)

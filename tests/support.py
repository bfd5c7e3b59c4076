"""Helpers for writing small test tables and comparing results with DuckDB and brute-force references."""

import math
import re
from contextlib import redirect_stdout
from datetime import datetime, timedelta, timezone
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from payeelink.cluster import (
    BROADCAST_BYTES,
    HOT_GROUP_ROWS,
    SHARD_BYTES,
    TASK_LINKS,
    TILE_VALUES,
)
from payeelink.plans.catalog import CODE_COLUMNS

TINY_LIMITS = {
    BROADCAST_BYTES.setting: 300,
    SHARD_BYTES.setting: 3000,
    TILE_VALUES.setting: 400,
    HOT_GROUP_ROWS.setting: 1,
    TASK_LINKS.setting: 20,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ID = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_VECTOR_TYPE = pa.list_(pa.float32())
_PAYMENT_FIELDS = dict(
    entry_class=_TEXT, amount=pa.decimal128(14, 2), posted_at=_TIME, loaded_at=_TIME
)
_ENTITY_FIELDS = dict(
    childcompanyid=_ID,
    childcompanyname=_TEXT,
    parentcompanyid=_ID,
    embedding=_VECTOR_TYPE,
)
_CUSTOMER_FIELDS = dict(
    customer_id=_ID,
    customer_name=_TEXT,
    location=_TEXT,
    status_code=pa.int32(),
    total_spend=pa.float64(),
    last_login_date=pa.date32(),
)
_DESCRIPTION_FIELDS = dict(table_name=_TEXT, table_purpose=_TEXT, business_rules=_TEXT)
_CHANGE_FIELDS = dict(change_id=_ID, changed_at=_TIME, change_type=_TEXT)

COLUMNS = {
    "ach_originations": dict(
        sor_id0=_ID, originator_company_name=_TEXT, **_PAYMENT_FIELDS
    ),
    "ach_receipts": dict(sor_id=_ID, dest_customer_nm=_TEXT, **_PAYMENT_FIELDS),
    "entity_master": _ENTITY_FIELDS,
    "entity_changes": _CHANGE_FIELDS | _ENTITY_FIELDS,
    "name_vectors": dict(query_text=_TEXT, embedding=_VECTOR_TYPE),
    "model_replies": dict(
        reply_id=_ID,
        prompt_style=_TEXT,
        name_key=_TEXT,
        llm_raw=_TEXT,
        replied_at=_TIME,
    ),
    "match_reviews": dict(
        review_id=_ID,
        src_company_name_raw=_TEXT,
        childcompanyid=_ID,
        is_match=pa.bool_(),
        reviewed_at=_TIME,
    ),
    "customer_metrics": _CUSTOMER_FIELDS,
    "customer_changes": _CHANGE_FIELDS | _CUSTOMER_FIELDS,
    "table_descriptions": _DESCRIPTION_FIELDS,
    "description_changes": _CHANGE_FIELDS | _DESCRIPTION_FIELDS,
    "chat_messages": dict(
        message_id=_ID,
        session_id=_ID,
        sent_at=_TIME,
        role=_TEXT,
        content=_TEXT,
        tool_calls=pa.list_(pa.struct(dict(call_id=_TEXT, name=_TEXT, query=_TEXT))),
        tool_call_id=_TEXT,
    ),
    "question_vectors": dict(query_text=_TEXT, embedding=_VECTOR_TYPE),
    "description_vectors": dict(description_text=_TEXT, embedding=_VECTOR_TYPE),
    "catalog_rows": dict(
        row_id=_ID, table_name=_TEXT, **dict.fromkeys(CODE_COLUMNS, pa.int32())
    ),
}


def create_session(spark, settings):
    """Create a new session on the same cluster with the given config overrides."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def trigram_set(text):
    """Return the trigrams of the normalized text (pure Python reference implementation)."""
    normalized = re.sub(r"(?a)[^\w\s]", "", (text or "").upper()).strip(" ")
    return {f" {normalized} "[start : start + 3] for start in range(len(normalized))}


def dice(left, right):
    """Return the Dice coefficient of two sets (pure Python reference implementation)."""
    return 2 * len(left & right) / max(len(left) + len(right), 1)


def at(days=0, seconds=0):
    """Return the UTC timestamp at the given offset from 2026-01-01."""
    return datetime(2026, 1, 1, tzinfo=timezone.utc) + timedelta(days, seconds)


def write_rows(path, table, rows):
    """Write tuples to one Parquet file with the table's schema. Omitted trailing values are null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(COLUMNS[table], row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(COLUMNS[table])), path)


def write_tables(data_dir, **tables):
    """Write every input table to a directory and return its path. Omitted tables are empty."""
    for table in COLUMNS:
        write_rows(f"{data_dir}/{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def run_sql(sql, data_dir):
    """Run a DuckDB query over the tables in a directory and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in COLUMNS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def sql_rows(sql, data_dir):
    """Run a DuckDB query and return its rows as sorted tuples."""
    return sorted(zip(*run_sql(sql, data_dir).to_pydict().values()), key=_sort_key)


def read_output_rows(spark, output_dir, table, *columns):
    """Read a job's output table and return its rows as sorted tuples."""
    return collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/{table}.parquet"), *columns
    )


def get_file_mtimes(directory):
    """Map every file under a directory to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def get_physical_plan(df):
    """Return a DataFrame's formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as sorted tuples."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_sort_key)


def assert_matches_sql(df, sql, data_dir):
    """Assert that a DataFrame matches the query's columns, types and rows, including duplicates."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    actual_rows, expected_rows = (
        sorted(zip(*table.to_pydict().values()), key=_sort_key)
        for table in (actual, expected)
    )
    mismatches = [
        pair
        for pair in zip(actual_rows, expected_rows)
        if not all(map(_values_match, *pair))
    ]
    assert mismatches[:3] == []
    assert len(actual_rows) == len(expected_rows)


def _sort_key(row):
    return [
        (value is not None, repr(value) if isinstance(value, list) else value)
        for value in row
    ]


def _values_match(ours, theirs):
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-12, abs_tol=1e-12)
    return ours == theirs

"""DataFrame helpers that support arbitrary column names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from payeelink.cluster import new_scratch_path


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def row_hash(df: DataFrame, seed: int = 0) -> Column:
    """Return a seeded hash of all columns, cast to strings so that any type can be hashed."""
    values = [column(name).cast("string") for name in df.columns]
    return xxhash64(lit(seed), *values, *(value.isNull() for value in values))


def sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` distinct rows by taking the lowest hashes.

    An approximate distinct count is used to prefilter to about twice that many before the shuffle.
    """
    hash_fraction = shiftrightunsigned(xxhash64(*df.columns), 1) / 2.0**63
    distinct_count = df.agg(approx_count_distinct(hash_fraction)).first()[0]
    candidates = df.filter(
        hash_fraction <= (2 * max_rows + 100) / max(distinct_count, 1)
    )
    return candidates.distinct().orderBy(hash_fraction).limit(max_rows)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` as Parquet in shared storage, as a compressed, prunable checkpoint."""
    path = new_scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Load the configured inputs of an entity resolution job and standardize their schemas."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from payeelink.cluster import run_in_parallel
from payeelink.columns import (
    EMBEDDING,
    ENTITY_ID,
    ENTITY_NAME,
    PARENT_ID,
    RAW,
    ROW_ID,
    SOURCE,
)
from payeelink.config import DEFAULT, Config, Master, Source
from payeelink.operators.changes import CHANGE_COLUMNS
from payeelink.operators.model_calls import FailureCounter
from payeelink.sources.tables import open_tables


class InputError(ValueError):
    """A configured table or column doesn't exist."""


def require_columns(df: DataFrame, table: str, *columns: str) -> None:
    """Raise ``InputError``, naming the table and columns, if any required column is missing."""
    existing_cols = {column.lower() for column in df.columns}
    if missing_cols := [
        column for column in columns if column.lower() not in existing_cols
    ]:
        raise InputError(f"table {table} has no column {', '.join(missing_cols)}")


def standardize_source(df: DataFrame, source: Source, *extra_cols: str) -> DataFrame:
    """Select the source, ID and raw name under standard column names, plus ``extra_cols``."""
    require_columns(df, source.table, source.id_column, source.name_column, *extra_cols)
    return df.select(
        lit(source.table).alias(SOURCE),
        df[source.id_column].alias(ROW_ID),
        df[source.name_column].cast("string").alias(RAW),
        *extra_cols,
    )


def standardize_entities(
    df: DataFrame, table: str, master: Master, *extra_cols: str
) -> DataFrame:
    """Select ID, name and ``extra_cols`` from the master or its change feed with standard names."""
    configured_cols = {
        ENTITY_ID: master.id_column,
        ENTITY_NAME: master.name_column,
        PARENT_ID: master.parent_column,
        EMBEDDING: master.embedding_column,
    }
    column_map = {
        name: configured_cols.get(name, name)
        for name in (ENTITY_ID, ENTITY_NAME, *extra_cols)
    }
    require_columns(df, table, *column_map.values())
    return df.select(*column_map.values()).toDF(*column_map)


class Inputs:
    """Reads the configured input tables from a location and tracks failed service calls."""

    def __init__(self, spark: SparkSession, location: str, config: Config = DEFAULT):
        self.spark = spark
        self.config = config
        self.failures = FailureCounter(config.calls)
        self._tables = open_tables(spark, location)
        self._opened: dict[str, DataFrame] = {}

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return self._tables.exists(name)

    def table(self, name: str) -> DataFrame:
        """Return a table as stored, memoized so that all steps of a job see the same files."""
        if name not in self._opened:
            if not self.has(name):
                raise InputError(f"there is no table {name}")
            self._opened[name] = self._tables.read(name)
        return self._opened[name]

    def source_rows(self, source: Source, *extra_cols: str) -> DataFrame:
        """Return the standardized rows of one source."""
        return standardize_source(self.table(source.table), source, *extra_cols)

    def _each_source(self, *extra_cols: str) -> list[DataFrame]:
        tasks = (
            partial(self.source_rows, source, *extra_cols)
            for source in self.config.sources
        )
        return run_in_parallel(self.spark, tasks)

    def rows(self, *extra_cols: str) -> DataFrame:
        """Return the union of all standardized sources."""
        return reduce(DataFrame.unionByName, self._each_source(*extra_cols))

    def raw_names(self) -> DataFrame:
        """Return the source and raw name of every row. ID types may differ between sources."""
        return reduce(
            DataFrame.unionByName, (df.drop(ROW_ID) for df in self._each_source())
        )

    def source_names(self) -> DataFrame:
        """Return one row per source, so that reports can include empty sources."""
        names = lit([source.table for source in self.config.sources])
        return self.spark.tvf.explode(names).toDF(SOURCE)

    def master(self, *extra_cols: str) -> DataFrame:
        """Return each legal entity's ID and name; ``extra_cols`` can add parent and embedding."""
        table = self.config.master.table
        return standardize_entities(
            self.table(table), table, self.config.master, *extra_cols
        )

    def master_changes(self, *extra_cols: str) -> DataFrame:
        """Return the master's change feed, with the ``master`` columns plus change metadata."""
        table = self.config.master.changes_table
        return standardize_entities(
            self.table(table), table, self.config.master, *extra_cols, *CHANGE_COLUMNS
        )

    def reply_log(self, prompt_style: str) -> DataFrame:
        """Return the logged replies for a prompt style, including failed calls and duplicates."""
        return self.table(self.config.replies_table).filter(
            col("prompt_style") == prompt_style
        )

    def text_vectors(self) -> DataFrame:
        """Return the precomputed embeddings, deduplicated by query text."""
        return self.table(self.config.vectors_table).dropDuplicates(["query_text"])

    def verdicts(self) -> DataFrame:
        """Return the data steward reviews of raw name and entity pairs where ``is_match`` is set."""
        return self.table(self.config.reviews_table).filter(col("is_match").isNotNull())

"""Table stores backed by a directory of Parquet datasets or by a catalog schema."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from payeelink.cluster import new_scratch_path
from payeelink.sources import files

CATALOG_PREFIX = "catalog:"

_COMPLETION_PROPERTY = "payeelink.finished"


class TableStore(Protocol):
    """A store of named tables that can be read, overwritten and marked complete."""

    def exists(self, name: str) -> bool:
        """Return whether the table exists."""

    def read(self, name: str) -> DataFrame:
        """Read the table."""

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite data and schema, clear the completion marker, and return the stored table."""

    def stamp(self, name: str, run_id: str) -> None:
        """Mark the table as completed by the given run."""

    def is_stamped(self, name: str, run_id: str) -> bool:
        """Return whether the table is still marked as completed by the given run."""


@dataclass(frozen=True)
class FolderTableStore:
    """Stores tables at ``<path>/<name>.parquet``, each a single file or a directory."""

    spark: SparkSession
    path: str

    def locate(self, name: str) -> str:
        """Return the table's path."""
        return f"{self.path}/{name}.parquet"

    def exists(self, name: str) -> bool:
        return files.exists(self.spark, self.locate(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.locate(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(self.locate(name))
        return self.spark.read.schema(df.schema).parquet(self.locate(name))

    def stamp(self, name: str, run_id: str) -> None:
        files.touch(self.spark, f"{self.locate(name)}/_FINISHED-{run_id}")

    def is_stamped(self, name: str, run_id: str) -> bool:
        return files.exists(self.spark, f"{self.locate(name)}/_FINISHED-{run_id}")


@dataclass(frozen=True)
class CatalogTableStore:
    """Stores tables in a catalog schema, using the session's default format."""

    spark: SparkSession
    schema: str

    def locate(self, name: str) -> str:
        """Return the qualified table name. Names that contain a dot are used as is."""
        return name if "." in name else f"{self.schema}.{name}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.locate(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.locate(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        if self.exists(name):
            self._alter(
                name, f"UNSET TBLPROPERTIES IF EXISTS ('{_COMPLETION_PROPERTY}')"
            )
        df.write.mode("overwrite").option("overwriteSchema", True).saveAsTable(
            self.locate(name)
        )
        return self.read(name)

    def stamp(self, name: str, run_id: str) -> None:
        self._alter(name, f"SET TBLPROPERTIES ('{_COMPLETION_PROPERTY}' = '{run_id}')")

    def is_stamped(self, name: str, run_id: str) -> bool:
        return (
            self.exists(name)
            and self.properties(name).get(_COMPLETION_PROPERTY) == run_id
        )

    def properties(self, name: str) -> dict[str, str]:
        """Return the table's properties from the catalog."""
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.locate(name)}").collect())

    def _alter(self, name: str, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.locate(name)} {clause}")


def open_tables(spark: SparkSession, location: str) -> TableStore:
    """Return the table store for a directory path or a ``catalog:<schema>`` location."""
    if location.startswith(CATALOG_PREFIX):
        return CatalogTableStore(spark, location.removeprefix(CATALOG_PREFIX))
    return FolderTableStore(spark, location.rstrip("/"))


def open_output(spark: SparkSession, location: str | None) -> TableStore:
    """Return a job's output table store, defaulting to a new shared scratch directory."""
    return open_tables(spark, location or new_scratch_path(spark, "output"))


def resolve_work_folder(spark: SparkSession, location: str | None) -> str:
    """Return the working directory for a job's state, defaulting to a new shared scratch path."""
    if location and location.startswith(CATALOG_PREFIX):
        raise ValueError(
            f"this job keeps files, so it needs a folder and not {location}"
        )
    return (location or new_scratch_path(spark, "work")).rstrip("/")

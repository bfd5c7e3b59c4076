"""Materialize pipeline stages so that a restarted run can skip the completed ones."""

import hashlib
import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from payeelink.sources.tables import TableStore

logger = logging.getLogger(__name__)


def fingerprint(settings: object, inputs: Iterable[DataFrame]) -> str:
    """Return a run fingerprint that changes whenever the settings or any input change.

    File-backed inputs are hashed by path, size and modification time, without reading their
    contents. Other inputs are hashed by their rows.
    """

    def hash_input(position: int, df: DataFrame) -> DataFrame:
        if paths := df.inputFiles():
            files_df = df.sparkSession.read.format("binaryFile").load(paths)
            df = files_df.select("path", "length", "modificationTime")
        return df.select(xxhash64(lit(position), *df.columns).cast("decimal(38,0)"))

    hash_dfs = [hash_input(*indexed_input) for indexed_input in enumerate(inputs)]
    digest = (
        reduce(DataFrame.union, hash_dfs).groupBy().sum().collect()[0][0]
        if hash_dfs
        else None
    )
    return hashlib.sha256(f"{settings!r} {digest}".encode()).hexdigest()[:24]


@dataclass(frozen=True)
class Stages:
    """Stage output tables, each marked complete with the run fingerprint once fully written."""

    tables: TableStore
    run: str

    def with_also(self, settings: object, inputs: Iterable[DataFrame] = ()) -> "Stages":
        """Return downstream stages, extending this fingerprint with more settings and inputs."""
        return Stages(self.tables, fingerprint((self.run, settings), inputs))

    def ensure(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return the stored table, computing it unless already complete for this fingerprint."""
        if self.tables.is_stamped(name, self.run):
            logger.info("%s is finished and is reused", name)
            return self.tables.read(name)
        return self.store(name, compute())

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table, mark it complete, and return the stored data."""
        stored_df = self.tables.write(name, df)
        self.tables.stamp(name, self.run)
        return stored_df

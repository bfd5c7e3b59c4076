"""Search indexes persisted between runs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from payeelink.columns import ENTITY_ID, ENTITY_NAME
from payeelink.operators.changes import CHANGE_ORDER
from payeelink.search.cells import Cells
from payeelink.search.texts import with_trigrams
from payeelink.search.vectors import CellIndex
from payeelink.sources import files
from payeelink.sources.inputs import InputError
from payeelink.sources.stages import Stages, fingerprint
from payeelink.sources.stored import ChangeFeedTable
from payeelink.sources.tables import TableStore

_CELLS = "vector_index_cells"
_FILED = "vector_index_entries"
_WHOLE = "whole"


class SyncedEntries:
    """A table's index entries, persisted once and updated incrementally from its change feed."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        prepare: Callable[[DataFrame], DataFrame],
    ):
        self.table = ChangeFeedTable(spark, path, key)
        self.prepare = prepare

    def sync(self, snapshot: DataFrame, changes: DataFrame) -> None:
        """Index the snapshot if it differs from the stored one, then upsert any new changes."""
        self.table.rest_on(self.prepare(snapshot))
        self.table.upsert(changes, self.prepare)
        if not files.exists(self.table.spark, self._marker()):
            files.touch(self.table.spark, self._marker())

    def entries(self, as_built: bool = False) -> DataFrame:
        """Return the current entries, or those of the base snapshot if ``as_built`` is set."""
        if not files.exists(self.table.spark, self._marker()):
            raise InputError(f"there is no finished index at {self.table.path}")
        before_version = self.table.last_start()[0] + 1 if as_built else None
        return self.table.current(before_version).drop(*CHANGE_ORDER)

    def _marker(self) -> str:
        """Return the path of the marker file written once the current snapshot has been synced."""
        return f"{self.table.path}/_SYNCED-{self.table.last_start()[0]}"


def master_index(spark: SparkSession, base_dir: str) -> SyncedEntries:
    """Return the entity master's trigram index stored under ``base_dir``."""
    path = f"{base_dir.rstrip('/')}/master_index"
    return SyncedEntries(
        spark, path, ENTITY_ID, lambda df: with_trigrams(df, ENTITY_NAME)
    )


def store_cell_index(entries: DataFrame, settings: object, tables: TableStore) -> None:
    """Build the approximate vector index in ``tables``, if it is missing or stale."""
    stages = Stages(tables, fingerprint(settings, [entries]))
    spark = entries.sparkSession
    if not all(tables.is_stamped(name, stages.run) for name in (_CELLS, _FILED)):
        cells = CellIndex.learn(entries)
        stages.store(_CELLS, cells.to_frame(spark))
        stages.store(_FILED, CellIndex.file(entries, cells))
    for name in (_CELLS, _FILED):
        tables.stamp(name, _WHOLE)


def read_cell_index(tables: TableStore) -> tuple[DataFrame, Cells]:
    """Read a stored vector index, returning its cell-assigned entries and its cells."""
    if not all(tables.is_stamped(name, _WHOLE) for name in (_CELLS, _FILED)):
        raise InputError(f"there is no finished index in the table {_FILED}")
    return tables.read(_FILED), Cells.from_frame(tables.read(_CELLS))

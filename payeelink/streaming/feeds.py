"""Read tables as file streams and process their micro-batches with ``foreachBatch``."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from payeelink.operators.lookup import Lookup
from payeelink.sources import files
from payeelink.sources.model_files import REPLY_LINE_SCHEMA
from payeelink.sources.stored import RowFilter
from payeelink.sources.tables import FolderTableStore, resolve_work_folder

_PAYMENT_FIELDS = (
    "entry_class string, amount decimal(14,2), posted_at timestamp, loaded_at timestamp"
)
_CHANGE_FIELDS = "change_id bigint, change_type string, changed_at timestamp"

# Explicit schemas for the streaming source tables.
SCHEMAS = {
    "ach_originations": f"sor_id0 bigint, originator_company_name string, {_PAYMENT_FIELDS}",
    "ach_receipts": f"sor_id bigint, dest_customer_nm string, {_PAYMENT_FIELDS}",
    "model_replies": REPLY_LINE_SCHEMA,
    "entity_changes": (
        "childcompanyid bigint, childcompanyname string, parentcompanyid bigint,"
        f" embedding array<float>, {_CHANGE_FIELDS}"
    ),
    "customer_changes": (
        "customer_id bigint, customer_name string, location string, status_code int,"
        f" total_spend double, last_login_date date, {_CHANGE_FIELDS}"
    ),
    "chat_messages": (
        "message_id bigint, session_id bigint, role string, content string,"
        " tool_calls array<struct<call_id:string,name:string,query:string>>,"
        " tool_call_id string, sent_at timestamp"
    ),
}

# Target number of micro-batches for processing a backlog, subject to a cap on files per batch.
_BACKLOG_BATCHES, _MAX_FILES_PER_BATCH = 3, 10_000


class StreamJob:
    """Runs a streaming job with a given input directory, working directory and trigger."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        data: str,
        output: str | None,
        every: str | None,
    ):
        self.spark = spark
        self.folder = f"{resolve_work_folder(spark, output)}/{name}"
        self._data = FolderTableStore(spark, data.rstrip("/"))
        self._every = every

    def read(self, table: str) -> DataFrame:
        """Read a table as a file stream, using its stored schema if it isn't in ``SCHEMAS``."""
        path = self._data.locate(table)
        schema = SCHEMAS.get(table) or self._data.read(table).schema
        if files.is_file(self.spark, path):
            path = self._unpacked(table, self.spark.read.schema(schema).parquet(path))
        max_files = _MAX_FILES_PER_BATCH
        if not self._every:
            file_count = len(self.spark.read.schema(schema).parquet(path).inputFiles())
            max_files = min(max(math.ceil(file_count / _BACKLOG_BATCHES), 1), max_files)
        reader = self.spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", max_files
        )
        return reader.parquet(path)

    def _unpacked(self, table: str, df: DataFrame) -> str:
        """Copy a single-file table to a landing directory and return the directory's path.

        Spark's file stream source requires a directory.
        """
        landing_store = FolderTableStore(self.spark, f"{self.folder}/landing")
        if not landing_store.is_stamped(table, "unpacked"):
            records_per_file = max(math.ceil(df.count() / _BACKLOG_BATCHES), 1)
            writer = df.write.option("maxRecordsPerFile", records_per_file)
            writer.parquet(landing_store.locate(table), mode="overwrite")
            landing_store.stamp(table, "unpacked")
        return landing_store.locate(table)

    def run(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``process_batch`` on each micro-batch.

        Batch IDs start at 1; 0 is reserved for a table's initial load. After a restart, the
        uncommitted batch is replayed with the same rows and the same ID.
        """
        trigger_options = (
            {"processingTime": self._every} if self._every else {"availableNow": True}
        )
        query = (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(
                lambda batch_df, batch_id: process_batch(batch_df, batch_id + 1)
            )
            .trigger(**trigger_options)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


def build_range_filter(batch_df: DataFrame, column: str) -> RowFilter:
    """Build a filter on the batch's min/max range of ``column`` to enable data skipping."""
    low, high = (
        batch_df.agg(F.min(column), F.max(column)).toArrow().to_pylist()[0].values()
    )
    return lambda stored_df: stored_df.filter(col(column).between(lit(low), lit(high)))


def build_key_filter(batch_df: DataFrame, *keys: str) -> RowFilter:
    """Build a semi-join filter that keeps the stored rows whose keys appear in the batch."""
    key_lookup = Lookup.of(batch_df.select(*keys).distinct(), *keys)
    range_filter = build_range_filter(key_lookup.frame, keys[0])
    return lambda stored_df: key_lookup.attach(range_filter(stored_df), "left_semi")

"""JSON Lines request and reply files for batch inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    from_json,
    greatest,
    inline,
    trim,
    when,
)

from payeelink.cluster import checkpoint, run_in_parallel
from payeelink.columns import REPLY
from payeelink.operators.replies import REPLY_ORDER
from payeelink.sources.stored import UpsertTable

REPLY_LINE_SCHEMA = "reply_id bigint, prompt_style string, name_key string, llm_raw string, replied_at timestamp"

_REQUIRED_FIELDS = ("reply_id", "prompt_style", "name_key", "replied_at")
_REPLY_KEY_COLUMNS = ["prompt_style", "name_key"]


def write_requests(requests_df: DataFrame, base_path: str) -> None:
    """Overwrite ``<base_path>/model_requests`` with one JSON line per request."""
    requests_df.write.mode("overwrite").json(f"{base_path}/model_requests")


def read_reply_lines(spark: SparkSession, path: str) -> DataFrame:
    """Parse each non-blank reply ``line``, flagging corrupt or incomplete records as ``broken``."""
    lines_df = spark.read.text(path).toDF("line").filter(trim("line") != "")
    options = {"columnNameOfCorruptRecord": "damage", "timeZone": "UTC"}
    fields = from_json("line", f"{REPLY_LINE_SCHEMA}, damage string", options)
    # Use a generator expression so that Spark doesn't re-parse the JSON for every field.
    parsed_df = lines_df.select("line", inline(array(fields)))
    error_flags = [
        col("damage").isNotNull(),
        *(col(name).isNull() for name in _REQUIRED_FIELDS),
    ]
    return parsed_df.withColumn("broken", greatest(*error_flags)).drop("damage")


class ReplyStore:
    """Stores the latest reply per prompt style and name, and quarantines malformed lines."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.newest = UpsertTable(
            spark, f"{base_path}/replies", _REPLY_KEY_COLUMNS, REPLY_ORDER
        )
        self.seen = UpsertTable(
            spark, f"{base_path}/reply_ids", [*_REPLY_KEY_COLUMNS, "reply_id"]
        )
        self.quarantine = UpsertTable(spark, f"{base_path}/quarantine", ["line"])

    def ingest(self, lines_df: DataFrame) -> None:
        """Idempotently upsert the output of ``read_reply_lines``."""
        lines_df = checkpoint(
            lines_df.withColumn("line", when(col("broken"), col("line")))
        )
        replies_df = lines_df.filter(~col("broken") & col(REPLY).isNotNull()).drop(
            "line", "broken"
        )
        upsert_tasks = [
            lambda: self.quarantine.upsert(lines_df.filter("broken").select("line")),
            lambda: self.seen.upsert(replies_df.select(*self.seen.keys)),
            lambda: self.newest.upsert(replies_df),
        ]
        run_in_parallel(lines_df.sparkSession, upsert_tasks)

    def read(self) -> DataFrame:
        """Return the latest reply per style and name, with a count of distinct ``replies``."""
        counts_df = (
            self.seen.read()
            .groupBy(*_REPLY_KEY_COLUMNS)
            .agg(count("*").alias("replies"))
        )
        return self.newest.read().join(counts_df, _REPLY_KEY_COLUMNS)

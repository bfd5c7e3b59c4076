"""Streaming change data capture (CDC) jobs for the entity master and customer profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, lit

from payeelink.columns import EMBEDDING, ENTITY_ID, ENTITY_NAME, PARENT_ID
from payeelink.config import DEFAULT, Config
from payeelink.functions.values import location_key, status_label
from payeelink.operators.changes import CHANGE_COLUMNS
from payeelink.plans.customers import CUSTOMER_CHANGES, CUSTOMER_ID, CUSTOMERS
from payeelink.sources.inputs import Inputs, standardize_entities
from payeelink.sources.stored import ChangeFeedTable, AggregateTable
from payeelink.streaming.feeds import StreamJob, build_key_filter

__all__ = ["stream_master_changes", "stream_customer_status_counts"]


def stream_master_changes(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    config: Config = DEFAULT,
    every: str | None = None,
) -> DataFrame:
    """Apply the entity change feed, including embeddings, to a stored copy of the master."""
    job = StreamJob(spark, "master_changes", data, output, every)
    master = ChangeFeedTable(spark, f"{job.folder}/master", ENTITY_ID)
    master.start_from(Inputs(spark, data, config).master(PARENT_ID, EMBEDDING))
    feed_table = config.master.changes_table
    columns = (PARENT_ID, EMBEDDING, *CHANGE_COLUMNS)
    job.run(
        standardize_entities(job.read(feed_table), feed_table, config.master, *columns),
        master.add,
    )
    embedding_size = array_size(EMBEDDING).alias("embedding_size")
    return master.current().select(
        ENTITY_ID, ENTITY_NAME, PARENT_ID, embedding_size, "change_id"
    )


def stream_customer_status_counts(
    spark: SparkSession, data: str, output: str | None = None, every: str | None = None
) -> DataFrame:
    """Incrementally update customer counts by location and status from the change feed.

    Each micro-batch decrements the old groups of its changed customers and increments their new
    groups. Unchanged customers are not recounted.
    """
    job = StreamJob(spark, "customer_status_counts", data, output, every)
    customers = ChangeFeedTable(spark, f"{job.folder}/customers", CUSTOMER_ID)
    counts = AggregateTable(spark, f"{job.folder}/counts", ["location", "status"])
    tracked_cols = CUSTOMER_ID, "location", "status_code"

    def build_deltas(df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            location_key("location").alias("location"),
            coalesce(status_label(col("status_code")), lit("Unknown")).alias("status"),
            lit(sign).cast("bigint").alias("customers"),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        customers.add(batch_df, batch_id)
        key_filter = build_key_filter(customers.batch(batch_id), CUSTOMER_ID)
        before_df = customers.current(batch_id, key_filter)
        after_df = customers.current(batch_id + 1, key_filter)
        counts.add(
            build_deltas(before_df, -1).union(build_deltas(after_df, +1)), batch_id
        )

    if not counts.exists():
        customers.start_from(Inputs(spark, data).table(CUSTOMERS).select(*tracked_cols))
        counts.add(build_deltas(customers.current(), +1), 0)
    job.run(
        job.read(CUSTOMER_CHANGES).select(*tracked_cols, *CHANGE_COLUMNS), process_batch
    )
    return counts.read().filter(col("customers") > 0)

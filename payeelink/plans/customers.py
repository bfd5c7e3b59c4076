"""Jobs that process customer profiles and their change feed."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, try_divide, when

from payeelink.functions.values import (
    ACTIVE,
    CHURNED,
    PROSPECT,
    finite_or_null,
    location_key,
    status_label,
    total,
)
from payeelink.operators.changes import (
    apply_changes,
    diff_snapshots,
    build_validity_periods,
)
from payeelink.sources.inputs import Inputs
from payeelink.sources.stored import ChangeFeedTable
from payeelink.sources.tables import resolve_work_folder

__all__ = [
    "decode_customer_status",
    "churn_by_location",
    "merge_customer_changes",
    "customer_snapshot_diff",
    "customer_status_history",
]

CUSTOMERS = "customer_metrics"
CUSTOMER_CHANGES = "customer_changes"
CUSTOMER_ID = "customer_id"


def load_distinct_customers(inputs: Inputs, *columns: str) -> DataFrame:
    """Load deduplicated customers, reading only the customer ID and the given columns."""
    return inputs.table(CUSTOMERS).select(CUSTOMER_ID, *columns).distinct()


def decode_customer_status(spark: SparkSession, data: str) -> DataFrame:
    """Return each customer with the label for their status code, or null for unknown codes."""
    customers = load_distinct_customers(
        Inputs(spark, data), "customer_name", "location", "status_code"
    )
    return customers.withColumn("status", status_label(col("status_code")))


def churn_by_location(spark: SparkSession, data: str) -> DataFrame:
    """Aggregate status counts, churn rate and churned customers' spend by location."""
    columns = "location", "status_code", "total_spend", "last_login_date"
    status = col("status_code")
    churned_count = count_if(status == CHURNED)
    active_count = count_if(status == ACTIVE)
    return (
        load_distinct_customers(Inputs(spark, data), *columns)
        .groupBy(location_key("location").alias("location"))
        .agg(
            churned_count.alias("churned"),
            active_count.alias("active"),
            count_if(status == PROSPECT).alias("prospects"),
            count_if(status_label(status).isNull()).alias("unknown_status"),
            try_divide(churned_count, churned_count + active_count).alias("churn_rate"),
            total(when(status == CHURNED, finite_or_null(col("total_spend")))).alias(
                "churned_spend"
            ),
            F.max(when(status == CHURNED, col("last_login_date"))).alias(
                "last_churned_login"
            ),
        )
    )


def merge_customer_changes(
    spark: SparkSession, data: str, output: str | None = None, batches: int = 2
) -> DataFrame:
    """Store the customer table, merge its change feed in batches, and return the result."""
    inputs = Inputs(spark, data)
    target = ChangeFeedTable(
        spark, f"{resolve_work_folder(spark, output)}/customers", CUSTOMER_ID
    )
    target.rest_on(inputs.table(CUSTOMERS))
    for batch in _split_into_batches(inputs.table(CUSTOMER_CHANGES), batches):
        target.upsert(batch)
    return target.current().select(*inputs.table(CUSTOMERS).columns, "changed_at")


def _split_into_batches(changes: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    """Split the changes into batches of roughly equal size by ``change_id`` range."""
    remaining = changes
    for boundary in changes.approxQuantile(
        "change_id", [i / num_batches for i in range(1, num_batches)], 0.01
    ):
        yield remaining.filter(col("change_id") <= int(boundary))
        remaining = changes.filter(col("change_id") > int(boundary))
    yield remaining


def customer_snapshot_diff(spark: SparkSession, data: str) -> DataFrame:
    """Return the net inserts, updates and deletes from applying the customer change feed."""
    inputs = Inputs(spark, data)
    old_snapshot = inputs.table(CUSTOMERS)
    new_snapshot = apply_changes(
        old_snapshot, inputs.table(CUSTOMER_CHANGES), CUSTOMER_ID
    )
    return diff_snapshots(
        old_snapshot.dropDuplicates([CUSTOMER_ID]), new_snapshot, [CUSTOMER_ID]
    )


def customer_status_history(spark: SparkSession, data: str) -> DataFrame:
    """Build each customer's status history (SCD Type 2), showing churn and reactivation."""
    inputs = Inputs(spark, data)
    changes = inputs.table(CUSTOMER_CHANGES)
    return build_validity_periods(
        inputs.table(CUSTOMERS), changes, CUSTOMER_ID, "status_code"
    )

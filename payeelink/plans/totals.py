"""Payment totals for resolved entities. Names are resolved as in the parent roll-up."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, lit, when

from payeelink.cluster import checkpoint, run_in_parallel
from payeelink.columns import (
    ENTITY_ID,
    ENTITY_NAME,
    NORMALIZED,
    PARENT_ID,
    RAW,
    ROW_ID,
    SOURCE,
)
from payeelink.config import DEFAULT, Config
from payeelink.functions.values import CHURNED, money_total, utc_date
from payeelink.operators.changes import get_latest_records
from payeelink.operators.graphs import find_roots
from payeelink.operators.lookup import Lookup
from payeelink.operators.registry import Resolution, NameVariants, count_name_variants
from payeelink.plans.customers import CUSTOMER_ID, CUSTOMERS
from payeelink.plans.run import Run
from payeelink.sources.inputs import Inputs

__all__ = [
    "entity_payment_totals",
    "family_payment_totals",
    "churned_customers_still_paying",
]

# Payment directions of the first and second configured sources, respectively.
_PAYMENT_DIRECTIONS = ("originated", "received")


def _deduplicate_payments(payments: DataFrame, *tie_breakers: str) -> DataFrame:
    """Return the latest version of each payment, dropping rows with a null id."""
    payments_with_id = payments.filter(col(ROW_ID).isNotNull())
    return get_latest_records(
        payments_with_id, [ROW_ID, SOURCE], ["loaded_at", RAW, *tie_breakers]
    )


def _total_aggregates() -> list[Column]:
    return [
        agg_func(f"{direction}_{metric}").alias(f"{direction}_{metric}")
        for direction in _PAYMENT_DIRECTIONS
        for metric, agg_func in (("count", F.sum), ("amount", money_total))
    ]


def entity_payment_totals(
    spark: SparkSession, data: str, config: Config = DEFAULT
) -> DataFrame:
    """Count and sum each entity's sent and received payments across all its name variants."""
    sources = config.sent_and_received()
    run = Run(spark, data, config)
    roll_up = run.rolling_up()
    aggregates = []
    for direction, source in zip(_PAYMENT_DIRECTIONS, sources):
        is_from_source = col(SOURCE) == source.table
        aggregates.append(count_if(is_from_source).alias(f"{direction}_count"))
        aggregates.append(
            F.sum(when(is_from_source, col("amount"))).alias(f"{direction}_amount")
        )

    payments = _deduplicate_payments(run.inputs.rows("loaded_at", "amount"), "amount")
    name_variants = NameVariants.normalized(payments.groupBy(RAW).agg(*aggregates))
    entities = roll_up(name_variants.names()).select(NORMALIZED, ENTITY_ID, ENTITY_NAME)
    return (
        name_variants.decided(entities)
        .filter(col(ENTITY_ID).isNotNull())
        .groupBy(ENTITY_ID, ENTITY_NAME)
        .agg(*_total_aggregates(), count("*").alias("spellings"))
    )


def family_payment_totals(
    spark: SparkSession, data: str, config: Config = DEFAULT
) -> DataFrame:
    """Roll up totals to ultimate parents. An entity in an ownership cycle is its own family."""
    master = Inputs(spark, data, config).master(PARENT_ID)
    entity_totals, roots = run_in_parallel(
        spark,
        [
            lambda: entity_payment_totals(spark, data, config),
            lambda: find_roots(master, ENTITY_ID, PARENT_ID),
        ],
    )
    family_totals = (
        entity_totals.join(roots, ENTITY_ID)
        .groupBy(coalesce("root", ENTITY_ID).alias("family_id"))
        .agg(count("*").alias("paying_entities"), *_total_aggregates())
    )
    family_names = master.select(ENTITY_ID, ENTITY_NAME).toDF(
        "family_id", "family_name"
    )
    return family_names.join(family_totals, "family_id")


def churned_customers_still_paying(
    spark: SparkSession, data: str, config: Config = DEFAULT
) -> DataFrame:
    """Return churned customers whose entity sent payments after their last login.

    To avoid joining customers to individual payments, payments are pre-aggregated by entity and
    day, and each last login date is joined to the running total of all later days.
    """
    run = Run(spark, data, config)
    roll_up = run.rolling_up()
    sent_payments = run.inputs.source_rows(
        config.sources[0], "loaded_at", "amount", "posted_at"
    )
    customers = (
        run.inputs.table(CUSTOMERS)
        .filter((col("status_code") == CHURNED) & col("last_login_date").isNotNull())
        .select(CUSTOMER_ID, "customer_name", "last_login_date")
        .toDF(CUSTOMER_ID, RAW, "day")
        .distinct()
    )
    name_variants = NameVariants.normalized(
        count_name_variants(sent_payments.select(RAW).union(customers.select(RAW)))
    )
    matched = roll_up(name_variants.names()).select(NORMALIZED, ENTITY_ID).dropna()
    entity_lookup = Resolution.of(name_variants, matched, unsearched={}).by_spelling

    aggregates = (
        F.sum("payments").alias("payments"),
        money_total("amount").alias("amount"),
        F.max("posted_at").alias("posted_at"),
    )
    posted_payments = _deduplicate_payments(
        sent_payments, "amount", "posted_at"
    ).filter(col("posted_at").isNotNull())
    dated_payments = posted_payments.withColumns(
        {"day": utc_date("posted_at"), "payments": lit(1)}
    )
    daily_totals = entity_lookup.attach(
        dated_payments.groupBy(RAW, "day").agg(*aggregates), "inner", costly=True
    )
    matched_customers = checkpoint(entity_lookup.attach(customers, "inner"))

    # Each entity's window partition has at most one row per day, regardless of payment volume.
    by_entity_day = daily_totals.unionByName(
        matched_customers, allowMissingColumns=True
    ).groupBy(ENTITY_ID, "day")
    later_days_window = Window.partitionBy(ENTITY_ID).orderBy(desc("day"))
    later_days_window = later_days_window.rowsBetween(Window.unboundedPreceding, -1)
    totals_after_day = by_entity_day.agg(*aggregates).select(
        ENTITY_ID,
        "day",
        F.sum("payments").over(later_days_window).alias("payments"),
        F.sum("amount").over(later_days_window).cast("decimal(24,2)").alias("amount"),
        F.max("posted_at").over(later_days_window).alias("last_posted_at"),
    )
    totals_lookup = Lookup.of(
        totals_after_day.filter(col("payments") > 0), ENTITY_ID, "day"
    )
    return totals_lookup.attach(matched_customers, "inner").select(
        CUSTOMER_ID, ENTITY_ID, "payments", "amount", "last_posted_at"
    )

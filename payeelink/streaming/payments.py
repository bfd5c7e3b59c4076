"""Streaming jobs over payments and the model replies used to resolve their names."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from payeelink.cluster import checkpoint, run_in_parallel
from payeelink.columns import CLEAN, KEYWORD, NORMALIZED, RAW, REPLY, ROW_COUNT, SOURCE
from payeelink.config import DEFAULT, Config
from payeelink.functions.decisions import REVIEW, UNSEARCHED, banded_outcome
from payeelink.functions.names import keyword
from payeelink.functions.values import money_total, utc_date
from payeelink.operators.decisions import filter_uncertain
from payeelink.operators.registry import Resolution, NameVariants, count_name_variants
from payeelink.operators.replies import REPLY_ORDER, get_latest_replies
from payeelink.plans.run import (
    BANDED_OUTCOME_COLUMNS,
    BANDED_UNSEARCHED_DEFAULTS,
    Run,
    union_source_tables,
)
from payeelink.sources.inputs import standardize_source
from payeelink.sources.stored import (
    AppendTable,
    DecisionTable,
    UpsertTable,
    AggregateTable,
)
from payeelink.streaming.feeds import StreamJob, build_range_filter

__all__ = [
    "stream_resolve_payments",
    "stream_name_registry",
    "stream_daily_bands",
    "stream_late_replies",
]


def _union_source_streams(
    job: StreamJob, config: Config, *extra_columns: str
) -> DataFrame:
    streams = run_in_parallel(
        job.spark, (partial(job.read, source.table) for source in config.sources)
    )
    standardized = (
        standardize_source(stream, source, *extra_columns)
        for stream, source in zip(streams, config.sources)
    )
    return reduce(DataFrame.unionByName, standardized)


def stream_resolve_payments(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    config: Config = DEFAULT,
    every: str | None = None,
) -> DataFrame:
    """Resolve incoming payments by confidence band and append them to one table per source.

    Each name is searched only once; later occurrences reuse the stored decision.
    """
    job = StreamJob(spark, "resolve_payments", data, output, every)
    decision_table = Run(spark, data, config).banded_decisions(
        f"{job.folder}/resolved_names"
    )
    output_tables = {
        s: AppendTable(spark, f"{job.folder}/{s.output_table}") for s in config.sources
    }

    def resolve_batch(batch_df: DataFrame, batch_id: int) -> None:
        variants = NameVariants.normalized(count_name_variants(batch_df))
        decisions = decision_table.decisions(variants.names(), batch_id)
        resolved = Resolution.of(variants, decisions, BANDED_UNSEARCHED_DEFAULTS).apply(
            batch_df
        )
        append_tasks = (
            partial(
                table.add,
                resolved.filter(col(SOURCE) == source.table).drop(SOURCE),
                batch_id,
            )
            for source, table in output_tables.items()
        )
        run_in_parallel(spark, append_tasks)

    job.run(_union_source_streams(job, config), resolve_batch)
    return union_source_tables(
        {source: table.read() for source, table in output_tables.items()}
    )


def stream_name_registry(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    config: Config = DEFAULT,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the cleaned-name registry and enqueue each new name for search once."""
    job = StreamJob(spark, "name_registry", data, output, every)
    load_time_aggs = {"first_loaded_at": F.min, "last_loaded_at": F.max}
    registry = AggregateTable(
        spark, f"{job.folder}/registry", [CLEAN, KEYWORD], instead=load_time_aggs
    )

    def with_keywords(names: DataFrame) -> DataFrame:
        return names.withColumn(KEYWORD, keyword(CLEAN))

    search_queue = DecisionTable(
        spark, f"{job.folder}/search_queue", CLEAN, with_keywords
    )

    def register_names(batch_df: DataFrame, batch_id: int) -> None:
        load_time_bounds = (
            agg_fn("loaded_at").alias(name) for name, agg_fn in load_time_aggs.items()
        )
        counts = batch_df.groupBy(RAW).agg(
            count("*").alias(ROW_COUNT), *load_time_bounds
        )
        variants = NameVariants.cleaned(counts, config.cleaning)
        update_registry = partial(
            registry.add, with_keywords(variants.searchable().drop(RAW)), batch_id
        )
        run_in_parallel(
            spark,
            [
                update_registry,
                partial(search_queue.decisions, variants.names(), batch_id),
            ],
        )

    job.run(_union_source_streams(job, config, "loaded_at"), register_names)
    return registry.read()


def stream_daily_bands(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    config: Config = DEFAULT,
    every: str | None = None,
) -> DataFrame:
    """Count and sum deduplicated outgoing payments by posting date and confidence band.

    Duplicate rows have the same ``loaded_at``, so each micro-batch is deduplicated only against
    stored rows within its own ``loaded_at`` range.
    """
    job = StreamJob(spark, "daily_bands", data, output, every)
    source = config.sources[0]
    assign_bands = Run(spark, data, config).banding(1, config.bands.low)
    band_table = DecisionTable(
        spark,
        f"{job.folder}/banded_names",
        NORMALIZED,
        lambda new_names: assign_bands(new_names).select(NORMALIZED, "band"),
    )
    distinct_payments = AppendTable(
        spark, f"{job.folder}/distinct_payments", ["loaded_at"]
    )
    daily_totals = AggregateTable(
        spark, f"{job.folder}/daily_figures", ["posted_date", "band"]
    )

    def update_daily_totals(batch_df: DataFrame, batch_id: int) -> None:
        if distinct_payments.exists(batch_id):
            batch_df = batch_df.subtract(
                distinct_payments.read(
                    batch_id, build_range_filter(batch_df, "loaded_at")
                )
            )
        distinct_payments.add(batch_df.distinct(), batch_id)

        variants = NameVariants.normalized(
            standardize_source(
                distinct_payments.batch(batch_id), source, "posted_at", "amount"
            )
            .groupBy(utc_date("posted_at").alias("posted_date"), RAW)
            .agg(count("*").alias(ROW_COUNT), money_total("amount").alias("amount"))
        )
        banded = variants.decided(band_table.decisions(variants.names(), batch_id))
        daily_totals.add(
            banded.fillna({"band": UNSEARCHED}).drop(RAW, NORMALIZED), batch_id
        )

    job.run(
        job.read(source.table).filter(col("posted_at").isNotNull()), update_daily_totals
    )
    return daily_totals.read()


def stream_late_replies(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    config: Config = DEFAULT,
    every: str | None = None,
) -> DataFrame:
    """Initialize uncertain names as unmatched, then upsert resolutions as model replies arrive."""
    job = StreamJob(spark, "late_replies", data, output, every)
    run = Run(spark, data, config)
    resolutions = UpsertTable(
        spark, f"{job.folder}/resolutions", [NORMALIZED], REPLY_ORDER
    )

    def resolve_from_replies(replies: DataFrame) -> DataFrame:
        outcome_columns = banded_outcome(
            lit(REVIEW), lit(None), col(REPLY), config.bands
        )
        return replies.withColumns(outcome_columns).drop(REPLY)

    if not resolutions.exists():
        banded = run.banding(1, config.bands.low)(run.normalized.names())
        reply_schema = {
            "replied_at": "timestamp",
            "reply_id": "bigint",
            REPLY: "string",
        }
        null_columns = (
            lit(None).cast(dtype).alias(name) for name, dtype in reply_schema.items()
        )
        resolutions.add(
            resolve_from_replies(
                filter_uncertain(banded).select(NORMALIZED, *null_columns)
            ),
            0,
        )
    uncertain_names = checkpoint(resolutions.read().select(NORMALIZED))

    def upsert_resolutions(batch_df: DataFrame, batch_id: int) -> None:
        replies = get_latest_replies(batch_df, NORMALIZED).join(
            uncertain_names, NORMALIZED, "left_semi"
        )
        resolutions.add(resolve_from_replies(replies), batch_id)

    job.run(
        job.read(config.replies_table).filter(col("prompt_style") == "banded"),
        upsert_resolutions,
    )
    return resolutions.read().select(NORMALIZED, "reply_id", *BANDED_OUTCOME_COLUMNS)

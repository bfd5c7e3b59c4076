"""Pre-search jobs that load, clean, deduplicate and profile source names."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    struct,
    when,
    xxhash64,
)

from payeelink.cluster import checkpoint_with_count
from payeelink.columns import (
    CLEAN,
    ENTITY_NAME,
    KEYWORD,
    NORMALIZED,
    RAW,
    ROW_COUNT,
    ROW_ID,
    SOURCE,
)
from payeelink.config import DEFAULT, Config, Source
from payeelink.functions.names import cleaned_key, denoise, keyword, normalized_key
from payeelink.functions.text import normalize, normalized_words
from payeelink.functions.values import total
from payeelink.operators.registry import NameVariants, count_name_variants
from payeelink.plans.run import Run
from payeelink.sources.inputs import Inputs

__all__ = [
    "load_sources",
    "clean_names_basic",
    "clean_names_denoised",
    "name_registry_basic",
    "name_registry_denoised",
    "approx_registry_size",
    "source_quality_profile",
    "noise_word_candidates",
]

# HyperLogLog sketches use 2**14 registers, which gives a standard error of 0.8%.
_SKETCH_BITS = 14


def load_sources(spark: SparkSession, data: str, config: Config = DEFAULT) -> DataFrame:
    """Union all sources into a common schema and tag each row with its output table."""
    inputs = Inputs(spark, data, config)

    def load_source(source: Source) -> DataFrame:
        reserved_cols = (
            source.id_column,
            source.name_column,
            SOURCE,
            ROW_ID,
            RAW,
            "output_table",
        )
        extra_cols = inputs.table(source.table).drop(*reserved_cols).columns
        target = lit(source.output_table).alias("output_table")
        return inputs.source_rows(source, *extra_cols).select(
            SOURCE, ROW_ID, RAW, target, *extra_cols
        )

    source_dfs = map(load_source, config.sources)
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), source_dfs
    )


def clean_names_basic(
    spark: SparkSession, data: str, config: Config = DEFAULT
) -> DataFrame:
    """Add the banded job's join key to each row: the uppercased name without punctuation."""
    return Inputs(spark, data, config).rows().withColumn(NORMALIZED, normalize(RAW))


def clean_names_denoised(
    spark: SparkSession, data: str, config: Config = DEFAULT
) -> DataFrame:
    """Add the cleaned name (codes and noise words removed) and search keyword to each row."""
    cleaned_df = (
        Inputs(spark, data, config)
        .rows()
        .withColumn(CLEAN, denoise(RAW, config.cleaning))
    )
    return cleaned_df.withColumn(KEYWORD, keyword(CLEAN))


def name_registry_basic(
    spark: SparkSession, data: str, config: Config = DEFAULT
) -> DataFrame:
    """Return distinct normalized names with their sent and received payment counts."""
    sent, received = config.sent_and_received()

    def count_rows(source: Source) -> Column:
        return total(when(col(SOURCE) == source.table, col(ROW_COUNT)))

    counts = count_rows(sent).alias("origination_rows"), count_rows(received).alias(
        "receipt_rows"
    )
    variants_df = count_name_variants(Inputs(spark, data, config).raw_names(), SOURCE)
    return NameVariants.normalized(variants_df).counted_names(*counts).drop(ROW_COUNT)


def name_registry_denoised(
    spark: SparkSession, data: str, config: Config = DEFAULT
) -> DataFrame:
    """Return distinct searchable cleaned names with their keyword, row count and variant count."""
    names_df = Run(spark, data, config).cleaned.counted_names(
        count("*").alias("spellings")
    )
    return names_df.select(CLEAN, keyword(CLEAN).alias(KEYWORD), ROW_COUNT, "spellings")


def approx_registry_size(
    spark: SparkSession, data: str, config: Config = DEFAULT
) -> DataFrame:
    """Estimate distinct names to search for each cleaning method, per source and overall ('all').

    Pre-aggregating by raw name is cheaper than cleaning every row. HyperLogLog sketches avoid
    the extra shuffles that nine exact distinct counts would require.
    """
    inputs = Inputs(spark, data, config)
    keys = {
        "raw_names": col(RAW),
        "normalized_names": normalized_key(RAW),
        "cleaned_names": cleaned_key(RAW, config.cleaning),
    }

    def build_sketch(name: str) -> Column:
        # Hash the values first: sketches ignore empty strings, which count as names here.
        return hll_sketch_agg(when(col(name).isNotNull(), xxhash64(name)), _SKETCH_BITS)

    sketches_df = (
        count_name_variants(inputs.raw_names(), SOURCE)
        .unionByName(inputs.source_names(), allowMissingColumns=True)
        .withColumns(keys)
        .groupBy(SOURCE)
        .agg(
            total(ROW_COUNT).alias(ROW_COUNT),
            *(build_sketch(name).alias(name) for name in keys)
        )
    )
    estimates = (hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in keys)
    exploded_df = sketches_df.withColumn(SOURCE, explode(array(SOURCE, lit("all"))))
    return exploded_df.groupBy(SOURCE).agg(
        total(ROW_COUNT).alias(ROW_COUNT), *estimates
    )


def source_quality_profile(
    spark: SparkSession, data: str, config: Config = DEFAULT
) -> DataFrame:
    """Profile each source for duplicate rows, null or conflicting IDs, and invalid names."""
    inputs = Inputs(spark, data, config)
    has_name = col(RAW).isNotNull()
    row_count = col(ROW_COUNT)

    def count_rows_where(condition: Column) -> Column:
        return total(when(condition, row_count))

    name_metrics = {
        "null_names": count_rows_where(~has_name),
        "empty_normalized": count_rows_where(has_name & normalized_key(RAW).isNull()),
        "short_cleaned": count_rows_where(
            has_name & cleaned_key(RAW, config.cleaning).isNull()
        ),
        "top_name_rows": F.max(when(has_name, row_count)),
    }
    id_metrics = {
        ROW_COUNT: total(row_count),
        "repeated_rows": total(row_count - col("versions")),
        "null_ids": count_rows_where(col("no_id")),
        "clashing_ids": count_if(~col("no_id") & col("names_differ")),
    }

    def summarize_ids(source: Source) -> DataFrame:
        source_df = inputs.table(source.table)
        name = struct(source.name_column)
        distinct_df = source_df.groupBy(*source_df.columns).agg(
            count("*").alias("_copies")
        )
        id_stats_df = distinct_df.groupBy(source.id_column).agg(
            F.sum("_copies").alias(ROW_COUNT),
            count("*").alias("versions"),
            (F.min(name) != F.max(name)).alias("names_differ"),
        )
        labels = {SOURCE: lit(source.table), "no_id": col(source.id_column).isNull()}
        return id_stats_df.withColumns(labels).drop(source.id_column)

    def agg_by_source(df: DataFrame, metrics: dict[str, Column]) -> DataFrame:
        return df.groupBy(SOURCE).agg(
            *(metric.alias(name) for name, metric in metrics.items())
        )

    name_metrics_df = agg_by_source(
        count_name_variants(inputs.raw_names(), SOURCE), name_metrics
    )
    id_metrics_df = agg_by_source(
        reduce(DataFrame.unionByName, map(summarize_ids, config.sources)), id_metrics
    )
    profile_df = inputs.source_names()
    for metrics_df in (id_metrics_df, name_metrics_df):
        profile_df = profile_df.unionByName(metrics_df, allowMissingColumns=True)
    return agg_by_source(
        profile_df, {name: total(name) for name in (*id_metrics, *name_metrics)}
    )


def noise_word_candidates(
    spark: SparkSession,
    data: str,
    config: Config = DEFAULT,
    min_names: int = 3,
    min_share: float = 0.002,
    min_excess: int = 3,
) -> DataFrame:
    """Suggest noise words that are frequent in cleaned names but much rarer in the master."""
    run = Run(spark, data, config)
    registry_df, name_count = checkpoint_with_count(run.cleaned.names())
    master_df = run.inputs.master()
    entity_count = max(master_df.count(), 1)

    def explode_words(df: DataFrame, column: str, in_master: bool) -> DataFrame:
        word = explode(normalized_words(column)).alias("word")
        return df.select(word, lit(in_master).alias("in_master"))

    word_counts_df = (
        explode_words(registry_df, CLEAN, False)
        .unionByName(explode_words(master_df, ENTITY_NAME, True))
        .groupBy("word")
        .agg(
            count_if(~col("in_master")).alias("source_names"),
            count_if("in_master").alias("master_names"),
        )
    )
    source_freq = col("source_names")
    master_freq = col("master_names")
    is_frequent = source_freq >= max(
        min_names, math.ceil(Fraction(str(min_share)) * name_count)
    )
    decimal_type = "decimal(19,0)"
    is_overrepresented = source_freq.cast(
        decimal_type
    ) * entity_count >= master_freq.cast(decimal_type) * (min_excess * name_count)
    shares = {
        "source_share": source_freq / max(name_count, 1),
        "master_share": master_freq / entity_count,
    }
    return word_counts_df.filter(is_frequent & is_overrepresented).withColumns(shares)

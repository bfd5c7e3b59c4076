"""Skew-tolerant many-to-one joins against a lookup table."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

from payeelink.cluster import (
    HOT_GROUP_ROWS,
    SizeStats,
    checkpoint,
    checkpoint_with_metrics,
    checkpoint_with_size,
    shuffle_partitions,
)
from payeelink.columns import ROW_COUNT

_KEY_HASH = "_lookup_key_hash"
_SALTS = "_lookup_salts"
_SALT = "_lookup_salt"

# A key is salted once it exceeds 1 / _SPLITS_PER_TASK of the average rows per task.
_SPLITS_PER_TASK = 4


@dataclass(frozen=True)
class Lookup:
    """A lookup table of known size with one row per join key.

    If it fits the broadcast limit, the other side of the join is never shuffled. Otherwise, rows
    with a hot key (listed in ``frequent``) are spread across several salts and the matching lookup
    row is replicated for each salt, so no single key can overload a task.
    """

    frame: DataFrame
    keys: tuple[str, ...]
    size: SizeStats
    frequent: DataFrame | None = None

    @classmethod
    def of(cls, df: DataFrame, *keys: str) -> Lookup:
        """Build a lookup by checkpointing ``df`` and measuring its size in the same pass."""
        checkpointed, size = checkpoint_with_size(df)
        return cls(checkpointed, keys, size)

    def expecting(self, key_counts: DataFrame) -> Lookup:
        """Return a lookup that uses a precomputed ``row_count`` per key to identify hot keys."""
        if self.size.fits_broadcast(key_counts.sparkSession):
            return self
        return replace(self, frequent=self._frequent_keys(key_counts))

    def attach(
        self,
        df: DataFrame,
        how: str = "left",
        costly: bool = False,
        repetitive: bool = False,
    ) -> DataFrame:
        """Join the lookup table to ``df``; ``how`` is left, inner, left_semi or left_anti.

        The flags apply only above the broadcast limit, where the keys of ``df`` are counted first
        unless ``expecting`` supplied the counts. Set ``costly`` if ``df`` is expensive to recompute
        (not a table or checkpoint) to checkpoint it before counting. Set ``repetitive`` if it is
        mostly repeated keys: rows are then shuffled and returned in runs of equal keys, which
        compress well in both the shuffle and output files.
        """
        spark, keys = df.sparkSession, list(self.keys)
        if self.size.fits_broadcast(spark):
            return df.join(broadcast(self.frame), keys, how)

        hot_keys = self.frequent
        if hot_keys is None:
            df = checkpoint(df) if costly else df
            hot_keys = self._frequent_keys(df.withColumn(ROW_COUNT, lit(1)))

        def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
            joined = self._hashed(side_df).join(broadcast(hot_keys), _KEY_HASH, "left")
            return joined.withColumn(_SALT, salt).drop(_KEY_HASH, _SALTS)

        # Salt by partition ID: it separates even identical rows and is stable across task retries.
        # Read it right after the sort, which Spark would optimize away if a join came next.
        num_salts = coalesce(_SALTS, lit(1))
        df = df.sortWithinPartitions(*keys) if repetitive else df
        salted_df = add_salt(
            df.withColumn(_SALT, spark_partition_id()), col(_SALT) % num_salts
        )
        salted_lookup = add_salt(self.frame, explode(sequence(lit(0), num_salts - 1)))
        # A hash join avoids a sort, but holds each lookup table partition in memory.
        use_hash_join = self.size.fits_once_shuffled(spark) and not repetitive
        strategy = "shuffle_hash" if use_hash_join else "merge"
        return salted_df.join(salted_lookup.hint(strategy), [*keys, _SALT], how).drop(
            _SALT
        )

    def _hashed(self, df: DataFrame) -> DataFrame:
        # Spark cannot cast a struct with nullable fields to one with non-nullable fields.
        schema = self.frame.schema.toNullable()
        keys = (col(key).cast(schema[key].dataType) for key in self.keys)
        return df.withColumn(_KEY_HASH, xxhash64(*keys))

    def _frequent_keys(self, key_counts: DataFrame) -> DataFrame:
        """Return each hot key's hash and salt count. The threshold allows only a few per task.

        Keys missing from the lookup, such as null, are counted too since they can also cause skew.
        """
        spark = key_counts.sparkSession
        row_count = col(ROW_COUNT)
        by_key = (
            self._hashed(key_counts)
            .groupBy(_KEY_HASH)
            .agg(F.sum(row_count).alias(ROW_COUNT))
        )
        by_key, metrics = checkpoint_with_metrics(by_key, rows=F.sum(row_count))
        rows_per_salt = (metrics["rows"] or 0) / (
            _SPLITS_PER_TASK * shuffle_partitions(spark)
        )
        rows_per_salt = max(rows_per_salt, HOT_GROUP_ROWS.of(spark), 1)
        num_salts = ceil(row_count / rows_per_salt).cast("int").alias(_SALTS)
        return checkpoint(
            by_key.filter(row_count > rows_per_salt).select(_KEY_HASH, num_salts)
        )

"""Change data capture: apply change feeds, diff snapshots and build validity periods."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    desc_nulls_last,
    inline,
    lit,
    struct,
    when,
)

from payeelink.operators.ordered import (
    OrderedGroups,
    running_count,
    top_n_per_group,
    greatest_before,
)

CHANGE_ORDER = ("changed_at", "change_id")
CHANGE_COLUMNS = {
    "change_id": "bigint",
    "change_type": "string",
    "changed_at": "timestamp",
}


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record per key by ``order_by``, treating nulls as oldest.

    Each partition is deduplicated before the shuffle.
    """
    value_cols = [column for column in df.columns if column not in keys]
    if not value_cols:
        return df.distinct()
    sort_cols = [desc_nulls_last(column) for column in order_by]
    return top_n_per_group(df, keys, sort_cols, 1).select(*keys, *value_cols)


def snapshot_to_changes(snapshot: DataFrame) -> DataFrame:
    """Convert a snapshot to change feed rows that sort before any real change."""
    return snapshot.withColumns(
        {name: lit(None).cast(t) for name, t in CHANGE_COLUMNS.items()}
    )


def drop_deleted(latest_changes: DataFrame) -> DataFrame:
    """Filter out records whose latest change is a delete, and drop ``change_type``."""
    return latest_changes.filter(~col("change_type").eqNullSafe("delete")).drop(
        "change_type"
    )


def apply_changes(snapshot: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Apply full-row upserts and deletes to a snapshot, regardless of arrival order."""
    latest = get_latest_records(
        snapshot_to_changes(snapshot).unionByName(changes), [key], CHANGE_ORDER
    )
    return drop_deleted(latest).select(*snapshot.columns)


def diff_snapshots(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the inserts, updates and deletes from ``old`` to ``new``. Keys must be unique."""
    value_cols = [column for column in old.columns if column not in keys]
    before, after = col("_before"), col("_after")
    joined = old.select(*keys, struct(*value_cols).alias("_before")).join(
        new.select(*keys, struct(*value_cols).alias("_after")), list(keys), "full"
    )
    change_type = (
        when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    column_diffs = [
        when(~before[name].eqNullSafe(after[name]), name) for name in value_cols
    ]
    changed_cols = when(
        change_type == "update", concat_ws(",", *column_diffs)
    ).otherwise("")
    return joined.filter(~before.eqNullSafe(after)).select(
        *keys,
        change_type.alias("change_type"),
        changed_cols.alias("changed_columns"),
        *(coalesce(after, before)[name].alias(name) for name in value_cols),
    )


def build_validity_periods(
    snapshot: DataFrame, changes: DataFrame, key: str, value_col: str
) -> DataFrame:
    """Build SCD Type 2 history: numbered periods in which a key exists with an unchanged value.

    ``valid_from`` is null for a period that starts in the snapshot, and ``valid_to`` is null for
    an open period.
    """
    columns = [key, value_col, *CHANGE_COLUMNS]
    feed = (
        snapshot_to_changes(snapshot)
        .select(*columns)
        .unionByName(changes.select(*columns))
    )
    timeline = OrderedGroups.of(feed, [key], ["changed_at"])

    is_present = ~col("change_type").eqNullSafe("delete")
    states = get_latest_records(feed, [key, "changed_at"], ["change_id"]).select(
        key, "changed_at", when(is_present, struct(value_col)).alias("state")
    )
    state = col("state")
    prev_state = col("previous.state")
    transitions = timeline.with_running(
        states, previous=greatest_before(struct("changed_at", "state"))
    ).filter(~state.eqNullSafe(prev_state))
    numbered = timeline.with_running(
        transitions, begun=running_count(state.isNotNull())
    )

    # A state transition can close the previous period, open a new one, or both.
    def make_boundary(period: Column, is_start: bool) -> Column:
        return struct(period.cast("int").alias("period"), lit(is_start).alias("begins"))

    boundaries = array(
        when(
            prev_state.isNotNull(),
            make_boundary(col("begun") - state.isNotNull().cast("int"), False),
        ),
        when(state.isNotNull(), make_boundary(col("begun"), True)),
    )
    return (
        numbered.select(key, "changed_at", "state", inline(array_compact(boundaries)))
        .groupBy(key, "period")
        .agg(
            F.max(when(col("begins"), state[value_col])).alias(value_col),
            F.max(when(col("begins"), col("changed_at"))).alias("valid_from"),
            F.max(when(~col("begins"), col("changed_at"))).alias("valid_to"),
        )
    )

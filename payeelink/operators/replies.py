"""Get one model reply per name from the reply log, a judge hook or a SQL function."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    lit,
    map_from_arrays,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField

from payeelink.cluster import checkpoint
from payeelink.columns import FAILED, REPLY
from payeelink.config import CallPolicy, Model
from payeelink.functions.replies import prompt
from payeelink.operators.changes import get_latest_records
from payeelink.operators.model_calls import Judge, repartition_requests, call_in_batches

REPLY_ORDER = ("replied_at", "reply_id")


def get_latest_replies(reply_log: DataFrame, key: str) -> DataFrame:
    """Return the latest successful reply for each name, with ``name_key`` renamed to ``key``."""
    replies = reply_log.filter(col(REPLY).isNotNull())
    keyed_replies = replies.select(col("name_key").alias(key), *REPLY_ORDER, REPLY)
    return get_latest_records(keyed_replies, [key], REPLY_ORDER)


def get_reply_status(names: DataFrame, reply_log: DataFrame, key: str) -> DataFrame:
    """Return each name's latest reply, attempt count and status: answered, failed or missing."""
    attempts = reply_log.select(
        col("name_key").alias(key), *REPLY_ORDER, REPLY
    ).distinct()
    reply = when(col(REPLY).isNotNull(), struct(*REPLY_ORDER, REPLY))
    history = attempts.groupBy(key).agg(
        count("*").alias("attempts"), F.max(reply).alias("newest")
    )
    status = (
        when(col("newest").isNotNull(), "answered")
        .when(col("attempts").isNotNull(), "failed")
        .otherwise("missing")
    )
    return names.join(history, key, "left").select(
        key,
        status.alias("status"),
        coalesce("attempts", lit(0)).alias("attempts"),
        "newest.reply_id",
        f"newest.{REPLY}",
    )


def with_requests(names: DataFrame, key: str, style: str, model: Model) -> DataFrame:
    """Add the ``prompt`` and model options to names that have a ``candidates`` column."""
    return names.withColumns(
        {
            "prompt": prompt(style, model, key, "candidates"),
            "max_tokens": lit(model.max_tokens),
            "temperature": lit(float(model.temperature)),
        }
    )


def adjudicate(
    names: DataFrame,
    key: str,
    style: str,
    model: Model,
    judge: Judge | str,
    policy: CallPolicy,
) -> DataFrame:
    """Send each name and its ``candidates`` to the judge once; return ``llm_raw`` and ``failed``.

    ``judge`` is a Python hook or the name of a SQL function that takes a model name, a prompt and
    an options map, as some platforms provide for their hosted models.
    """
    requests = with_requests(names.select(key, "candidates"), key, style, model)
    if isinstance(judge, str):
        options = ("max_tokens", "temperature")
        values = array(*(col(option).cast("string") for option in options))
        args = lit(model.name), col("prompt"), map_from_arrays(lit([*options]), values)
        partitioned = repartition_requests(requests, key, policy)
        replies = checkpoint(
            partitioned.select(key, call_function(judge, *args).alias(REPLY))
        )
    else:
        field = StructField(REPLY, StringType())
        replies = call_in_batches(
            requests, lambda rows: judge(rows, model), [key], field, policy
        )
    return replies.withColumn(FAILED, col(REPLY).isNull())

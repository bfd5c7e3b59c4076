"""Calls to outside models from inside tasks, with offline stand-ins that need no service.

A hook is a function from a pandas DataFrame to one result per row. It runs on the executors, so it
must be picklable and should open its connection on first use.
"""

import logging
import math
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from time import sleep
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if
from pyspark.sql.types import ArrayType, FloatType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_type

from payeelink.cluster import checkpoint, task_count
from payeelink.columns import EMBEDDING, FAILED
from payeelink.config import CallPolicy, Model

Hook = Callable[[pd.DataFrame], Sequence[Any]]

# Gets rows with ``prompt`` and ``candidates``, and the model's options; gives the reply texts.
Judge = Callable[[pd.DataFrame, Model], Sequence[str | None]]

# Gets texts and gives their vectors.
Embedder = Callable[[pd.Series], Sequence[Sequence[float] | None]]

_OUTAGE_FAILURE_THRESHOLD = 16


class ServiceError(RuntimeError):
    """An outside service left more rows unanswered than a job may publish with."""


@dataclass
class FailureCounter:
    """A job's count of the rows that outside services failed on."""

    calls: CallPolicy
    rows: int = 0

    def admit(self, answers: DataFrame, service: str) -> DataFrame:
        """The stored answers without their column ``failed``, unless too many of them did."""
        asked, failed = answers.agg(count("*"), count_if(FAILED)).first()
        if failed > math.ceil(self.calls.max_failed_share * asked):
            raise ServiceError(f"the {service} failed on {failed} of {asked} rows")
        self.rows += failed
        return answers.drop(FAILED)


def get_stable_hook_name(hook: object) -> str:
    """A hook's printed form without memory addresses, so that it is the same after a restart."""
    return re.sub(r" at 0x[0-9a-fA-F]+", "", repr(hook))


def call_in_batches(
    requests: DataFrame,
    hook: Hook,
    keep: Sequence[str],
    result: StructField,
    calls: CallPolicy,
) -> DataFrame:
    """The ``keep`` columns of each request with the hook's result, which is null if it ``failed``.

    At most ``calls.parallel`` calls are in flight. The answers are checkpointed, so no later use
    of them and no lost executor repeats the calls of a finished task.
    """
    schema = StructType([*requests.select(*keep).schema, result]).add(FAILED, "boolean")

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        caller = RetryingCaller(hook, calls)
        kind = to_arrow_type(result.dataType)
        for batch in batches:
            for start in range(0, len(batch), calls.batch_size):
                rows = batch.slice(start, calls.batch_size)
                results, numbers = caller.ask(rows.to_pandas()), range(len(rows))
                values = pa.array(
                    [results.get(row) for row in numbers], kind, from_pandas=True
                )
                failed = pa.array([row not in results for row in numbers])
                yield pa.record_batch(
                    [*rows.select(keep).columns, values, failed], schema.names
                )

    return checkpoint(
        repartition_requests(requests, keep[0], calls).mapInArrow(answer, schema)
    )


def repartition_requests(requests: DataFrame, key: str, calls: CallPolicy) -> DataFrame:
    """The requests dealt out to one task for each call that may, and can, be in flight."""
    return requests.repartition(
        min(calls.parallel, task_count(requests.sparkSession)), key
    )


@dataclass
class RetryingCaller:
    """One task's calls of a hook.

    A batch that fails is tried again after growing pauses, and then halved until the rows that
    cause the failure stand alone. Once many in a row have failed alone, the service is taken to be
    down: from then on each batch is tried with a single row, until one is answered again.
    """

    hook: Hook
    calls: CallPolicy
    failed_alone: int = 0

    def ask(self, rows: pd.DataFrame) -> dict[int, Any]:
        """The results that could be had, by the rows' index."""
        results = {}
        if self._is_down:
            results = self._call(rows[:1], self.calls.retries)
            rows = rows[1:]
        return results | self._isolating_failures(rows, self.calls.retries)

    @property
    def _is_down(self) -> bool:
        return self.failed_alone >= _OUTAGE_FAILURE_THRESHOLD

    def _isolating_failures(
        self, rows: pd.DataFrame, retries: int = 0
    ) -> dict[int, Any]:
        if self._is_down or not len(rows):
            return {}
        if (results := self._call(rows, retries)) or len(rows) == 1:
            return results
        middle = len(rows) // 2
        return self._isolating_failures(rows[:middle]) | self._isolating_failures(
            rows[middle:]
        )

    def _call(self, rows: pd.DataFrame, retries: int) -> dict[int, Any]:
        for attempt in range(retries + 1):
            if attempt:
                sleep(self.calls.pause_seconds * 2 ** (attempt - 1))
            try:
                results = dict(
                    zip(rows.index, self.hook(rows.reset_index(drop=True)), strict=True)
                )
            except Exception as error:
                logging.getLogger(__name__).warning(
                    "%d rows failed: %r", len(rows), error
                )
            else:
                self.failed_alone = 0
                return results
        self.failed_alone += len(rows) == 1
        return {}


def embed(
    texts: DataFrame, column: str, embedder: Embedder, calls: CallPolicy
) -> DataFrame:
    """Rows with distinct, non-null texts, with each text's ``embedding`` unless that ``failed``."""
    result = StructField(EMBEDDING, ArrayType(FloatType()))
    keep = [column, *texts.drop(column).columns]
    return call_in_batches(
        texts, lambda rows: embedder(rows[column]), keep, result, calls
    )


@dataclass(frozen=True)
class BestCandidateJudge:
    """An offline judge that takes the first candidate if it scores high enough, in tagged style."""

    min_score: float = 90.0

    def __call__(self, requests: pd.DataFrame, model: Model) -> list[str]:
        return [self._reply(candidates) for candidates in requests["candidates"]]

    def _reply(self, candidates: Sequence[dict]) -> str:
        if len(candidates) and candidates[0]["score"] >= self.min_score:
            return f"[MATCH]: {candidates[0]['name']} | [REASON]: best candidate"
        return "[MATCH]: UNMATCHED | [REASON]: no close candidate"


@dataclass(frozen=True)
class HashingEmbedder:
    """An offline embedder that adds up hashed trigrams: it knows spelling but not meaning."""

    dimensions: int = 128

    def __call__(self, texts: pd.Series) -> np.ndarray:
        spelled = " " + texts.str.upper().str.findall(r"\w+").str.join(" ") + " "
        letters = np.frombuffer("".join(spelled).encode("utf-32-le"), np.uint32).astype(
            np.int64
        )
        text = np.repeat(np.arange(len(texts)), spelled.str.len())
        inside = text[:-2] == text[2:]
        triples = letters[:-2] << 42 | letters[1:-1] << 21 | letters[2:]
        hashes = pd.util.hash_array(triples[inside])

        vectors = np.zeros((len(texts), self.dimensions), np.float32)
        signs = np.where(hashes >> 63, 1, -1)
        np.add.at(vectors, (text[2:][inside], hashes % self.dimensions), signs)
        return vectors

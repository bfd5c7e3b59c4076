"""Entity resolution configuration: sources, cleaning rules, scoring, thresholds and prompts."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, fields, is_dataclass, replace
from pathlib import Path
from typing import Any

SEARCH_METHODS = ("exact", "approximate", "vectors", "approximate_vectors")

# A leading store number or transaction code, such as "#B7 " or "4411 ".
CODE_PATTERN = r"^(#[A-Z0-9]+|[0-9][A-Z0-9]*)\s+"

# Legal suffixes and payment jargon that do not help identify a company.
NOISE_WORDS = tuple(
    "LLC INC CORP LTD SERVICES S.P.A B.V K.K DEFAULT APP APPS PLATFORM PAYMENT PAYMENTS PAY".split()
)

# The two LLM reply formats supported by the parsers.
TAGGED_FORMAT = "[MATCH]: <legal entity name or UNMATCHED> | [REASON]: <one sentence>"
BANDED_FORMAT = (
    "MATCHED_NAME: <legal name or Invalid>\nEXPLANATION: <one short factual sentence>"
)


@dataclass(frozen=True)
class Source:
    """A source table of names to resolve, and its output table."""

    table: str
    id_column: str
    name_column: str
    output_table: str


@dataclass(frozen=True)
class Master:
    """Entity master table settings. The parent and embedding columns are optional in the table.

    ``index`` is the output of ``sync_master_index``, or of ``approx_vector_search`` for vector
    search. When set, searches load that index instead of reading the table.
    """

    table: str = "entity_master"
    id_column: str = "childcompanyid"
    name_column: str = "childcompanyname"
    parent_column: str = "parentcompanyid"
    embedding_column: str = "embedding"
    changes_table: str = "entity_changes"
    index: str | None = None


@dataclass(frozen=True)
class Cleaning:
    """Cleaning rules applied to names before searching, and the minimum cleaned name length."""

    code_pattern: str = CODE_PATTERN
    noise_words: tuple[str, ...] = NOISE_WORDS
    min_name_length: int = 2

    def __post_init__(self) -> None:
        if isinstance(self.noise_words, str) or not all(self.noise_words):
            raise ValueError(
                f"noise words must be a list of words, not {self.noise_words!r}"
            )


@dataclass(frozen=True)
class Scoring:
    """Settings for scoring hits from the main job's two searches and selecting candidates."""

    hits_per_search: int = 15
    keyword_weight: float = 0.95
    keyword_in_candidate: float = 1.4
    name_in_candidate: float = 1.3
    candidate_in_keyword: float = 1.2
    max_digit_share: float = 0.7
    candidates: int = 5
    fallback_score: float = 90.0


@dataclass(frozen=True)
class Bands:
    """Confidence bands: accept scores >= ``high``, reject < ``low``, send the rest to an LLM."""

    low: float = 75.0
    high: float = 95.0
    candidates: int = 3
    strict: bool = False

    def __post_init__(self) -> None:
        if self.low > self.high:
            raise ValueError(
                f"the low limit {self.low} lies above the high limit {self.high}"
            )


@dataclass(frozen=True)
class Rollup:
    """Minimum scores to keep the matched entity (``child``) or roll up to its ``parent``."""

    parent: float = 85.0
    child: float = 92.0

    def __post_init__(self) -> None:
        if self.parent > self.child:
            raise ValueError(f"the parent limit {self.parent} lies above {self.child}")


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH banding for approximate name search. Defaults give 98% recall at a score of 75.

    Longer bands produce fewer false positives but require more bands for the same recall.
    """

    bands: int = 28
    band_length: int = 4

    def __post_init__(self) -> None:
        if min(self.bands, self.band_length) < 1:
            raise ValueError(
                "the number and the length of the bands must be at least 1"
            )


@dataclass(frozen=True)
class Model:
    """LLM parameters and the fixed prefix and suffix of each prompt."""

    opening: str
    closing: str
    max_tokens: int
    temperature: float = 0.0
    name: str = "default"


@dataclass(frozen=True)
class CallPolicy:
    """Concurrency, retry and failure tolerance settings for external service calls.

    Up to ``parallel`` calls of ``batch_size`` rows run concurrently. Failed calls are retried up to
    ``retries`` times with exponential backoff, doubling from ``pause_seconds``. A job publishes no
    output if more than ``max_failed_share`` of a service's rows, rounded up, get no response.
    """

    parallel: int = 120
    batch_size: int = 256
    retries: int = 2
    pause_seconds: float = 0.5
    max_failed_share: float = 0.01

    def __post_init__(self) -> None:
        if min(self.parallel, self.batch_size) < 1:
            raise ValueError("parallel calls and batch size must be at least 1")


TAGGED_MODEL = Model(
    opening="The text below was typed as a company's name on a payment. Say whose it is.\n\n",
    closing=(
        "\n\nLook past store numbers, product names and short forms to the brand. Scores are"
        " only a hint; what counts is whether the names fit.\nPick exactly one candidate, or"
        " UNMATCHED if none fits. Never give a number as the match.\n"
        f"Answer with this one line and nothing else:\n{TAGGED_FORMAT}"
    ),
    max_tokens=150,
)

BANDED_MODEL = Model(
    opening="A search could not settle which legal entity this payment name stands for.\n\n",
    closing=(
        "\n\nChoose the one candidate that is the same company, and state the fact that shows it."
        f"\nAnswer 'Invalid' if no candidate fits. Use exactly these two lines:\n{BANDED_FORMAT}"
    ),
    max_tokens=80,
)

ORIGINATIONS = Source(
    table="ach_originations",
    id_column="sor_id0",
    name_column="originator_company_name",
    output_table="entity_resolution_ach_origination_llm",
)
RECEIPTS = Source(
    table="ach_receipts",
    id_column="sor_id",
    name_column="dest_customer_nm",
    output_table="entity_resolution_ach_received_llm",
)


@dataclass(frozen=True)
class Config:
    """Top-level configuration for an entity resolution job."""

    sources: tuple[Source, ...] = (ORIGINATIONS, RECEIPTS)
    master: Master = Master()
    replies_table: str = "model_replies"
    vectors_table: str = "name_vectors"
    reviews_table: str = "match_reviews"
    dimensions: int = 64
    search: str = "exact"
    minhash: MinHash = MinHash()
    cleaning: Cleaning = Cleaning()
    scoring: Scoring = Scoring()
    bands: Bands = Bands()
    rollup: Rollup = Rollup()
    tagged_model: Model = TAGGED_MODEL
    banded_model: Model = BANDED_MODEL
    calls: CallPolicy = CallPolicy()

    def __post_init__(self) -> None:
        if self.search not in SEARCH_METHODS:
            raise ValueError(
                f"search is {self.search!r}; choose one of {SEARCH_METHODS}"
            )
        if not self.sources:
            raise ValueError("at least one source is needed")
        for attribute in ("table", "output_table"):
            names = [getattr(source, attribute) for source in self.sources]
            if len(set(names)) < len(names):
                raise ValueError(
                    f"each source needs its own {attribute}, but they are {names}"
                )

    def sent_and_received(self) -> tuple[Source, ...]:
        """Return the sent and received payment sources; raise unless there are exactly two."""
        if len(self.sources) != 2:
            tables = ", ".join(source.table for source in self.sources)
            raise ValueError(
                f"this job takes two sources, sent and received, but got {tables}"
            )
        return self.sources

    def updated(self, overrides: Mapping[str, Any]) -> Config:
        """Return a copy with the overrides, nested by section, merged into the current settings."""
        if "sources" in overrides:
            overrides = {
                **overrides,
                "sources": [Source(**item) for item in overrides["sources"]],
            }
        return _apply_overrides(self, overrides)

    def updated_from_file(self, path: str) -> Config:
        """Return a copy with overrides loaded from a JSON file."""
        return self.updated(json.loads(Path(path).read_text(encoding="utf-8")))


def _apply_overrides(section: Any, overrides: Mapping[str, Any]) -> Any:
    unknown_keys = sorted(set(overrides) - {field.name for field in fields(section)})
    if unknown_keys:
        raise ValueError(
            f"{type(section).__name__} has no setting {', '.join(unknown_keys)}"
        )
    values = {}
    for name, value in overrides.items():
        if is_dataclass(getattr(section, name)):
            value = _apply_overrides(getattr(section, name), value)
        values[name] = tuple(value) if isinstance(value, list) else value
    return replace(section, **values)


DEFAULT = Config()

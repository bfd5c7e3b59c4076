"""Pipeline steps shared by the resolution jobs and their reports."""

import logging
from collections.abc import Callable
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from payeelink.cluster import checkpoint, submit_async, run_in_parallel
from payeelink.columns import (
    CLEAN,
    ENTITY_NAME,
    EXPLANATION,
    HITS,
    LEVEL,
    NORMALIZED,
    PARENT_ID,
    REPLY,
    SOURCE,
)
from payeelink.config import Config, Source
from payeelink.functions.decisions import (
    REVIEW,
    UNMATCHED,
    fallback_name,
    reply_outcome,
)
from payeelink.functions.names import candidate_name
from payeelink.operators.candidates import (
    select_top_candidates,
    project_hits_for_merge,
    search_by_name_and_keyword,
    find_strong_candidates,
)
from payeelink.operators.decisions import (
    decide_by_band,
    decide_by_ownership,
    decide_by_reply,
    build_parent_lookup,
    filter_uncertain,
    with_bands,
)
from payeelink.operators.model_calls import Judge
from payeelink.operators.registry import Resolution, NameVariants, count_name_variants
from payeelink.operators.replies import adjudicate, get_latest_replies
from payeelink.search.master import Search, SearchFactory, SearchSpec, configured_search
from payeelink.sources.inputs import Inputs
from payeelink.sources.stored import DecisionTable
from payeelink.sources.tables import TableStore

logger = logging.getLogger(__name__)

Step = Callable[[DataFrame], DataFrame]

BANDED_OUTCOME_COLUMNS = (ENTITY_NAME, LEVEL, EXPLANATION)
BANDED_UNSEARCHED_DEFAULTS = {LEVEL: UNMATCHED}

REPORT_TABLE = "resolution_report"


class Run:
    """Inputs and steps for one job run. Sources are validated on construction, before any writes.

    Without a ``judge``, model replies are read from the reply log.
    """

    def __init__(
        self,
        spark: SparkSession,
        data: str,
        config: Config,
        judge: Judge | str | None = None,
        open_search: SearchFactory = configured_search,
    ):
        self.spark = spark
        self.config = config
        self.judge = judge
        self.inputs = Inputs(spark, data, config)
        self.raw_names = self.inputs.raw_names()
        self._open_search = open_search

    @cached_property
    def normalized(self) -> NameVariants:
        """Name variants from all sources, keyed by normalized name."""
        return NameVariants.normalized(count_name_variants(self.raw_names))

    @cached_property
    def cleaned(self) -> NameVariants:
        """Name variants from all sources, keyed by cleaned name."""
        return NameVariants.cleaned(
            count_name_variants(self.raw_names), self.config.cleaning
        )

    def searching(self, spec: SearchSpec) -> Search:
        """Return a master search, preparing its index asynchronously while sources are read."""
        future = submit_async(self.spark, partial(self._open_search, self.inputs, spec))
        return lambda df, column, min_score=None: future.result()(df, column, min_score)

    def banding(self, k: int, min_score: float | None = None) -> Step:
        """Return a step that adds search candidates, score and band to distinct normalized names."""
        search = self.searching(SearchSpec(k, min_score))
        return lambda names_df: with_bands(
            search(names_df, NORMALIZED), self.config.bands
        )

    def banding_for_review(self) -> Step:
        """Return a step like ``banding`` that fetches full candidate lists only for the review band.

        High-scoring hits determine the band. Low-scoring hits are expensive to find, so a second
        pass retrieves them only for review-band names with incomplete candidate lists.
        """
        bands = self.config.bands
        search = self.searching(SearchSpec(bands.candidates))

        def assign_bands(names_df: DataFrame) -> DataFrame:
            first_pass_df = checkpoint(
                with_bands(search(names_df, NORMALIZED, bands.low), bands)
            )
            is_incomplete = (col("band") == REVIEW) & (size(HITS) < bands.candidates)
            second_pass_df = search(
                first_pass_df.filter(is_incomplete).select(*names_df.columns),
                NORMALIZED,
            )
            return first_pass_df.filter(~is_incomplete).unionByName(
                with_bands(second_pass_df, bands)
            )

        return assign_bands

    def banded_deciding(self, include_weak_hits: bool = False) -> Step:
        """Return a step that resolves distinct normalized names by score band.

        Hits below the low threshold don't affect the band, so they are retrieved only when
        ``include_weak_hits`` is set or a judge needs them as candidates.
        """
        bands = self.config.bands
        model = self.config.banded_model
        calls = self.config.calls
        if self.judge is None:
            assign_bands = self.banding(1, None if include_weak_hits else bands.low)
            logged_replies_df = get_latest_replies(
                self.inputs.reply_log("banded"), NORMALIZED
            )
            return lambda names_df: decide_by_band(
                assign_bands(names_df), logged_replies_df, bands
            )

        assign_bands = (
            self.banding(bands.candidates)
            if include_weak_hits
            else self.banding_for_review()
        )

        def decide(names_df: DataFrame) -> DataFrame:
            banded_df = checkpoint(assign_bands(names_df))
            replies_df = adjudicate(
                filter_uncertain(banded_df),
                NORMALIZED,
                "banded",
                model,
                self.judge,
                calls,
            )
            return decide_by_band(
                banded_df, self.inputs.failures.admit(replies_df, "judge"), bands
            )

        return decide

    def banded_decisions(self, path: str) -> DecisionTable:
        """Return a persistent cache of banded decisions that searches only on a cache miss."""
        decide = self.banded_deciding()

        def compute_decisions(names_df: DataFrame) -> DataFrame:
            return decide(names_df).select(NORMALIZED, *BANDED_OUTCOME_COLUMNS)

        return DecisionTable(self.spark, path, NORMALIZED, compute_decisions)

    def rolling_up(self) -> Step:
        """Return a step that resolves distinct normalized names to an entity or parent by score."""
        rollup = self.config.rollup
        build_search = partial(
            configured_search, self.inputs, SearchSpec(1, rollup.parent), [PARENT_ID]
        )
        search_future = submit_async(self.spark, build_search)
        parents_future = submit_async(
            self.spark, lambda: build_parent_lookup(self.inputs.master())
        )
        return lambda names_df: decide_by_ownership(
            search_future.result()(names_df, NORMALIZED),
            parents_future.result(),
            rollup,
        )

    def searches(self, use_candidate_names: bool, separate: bool = False) -> DataFrame:
        """Return name and keyword hits per cleaned name, labeled with stored or candidate names."""
        k = self.config.scoring.hits_per_search
        search = (
            self.candidate_search()
            if use_candidate_names
            else self.searching(SearchSpec(k))
        )
        return search_by_name_and_keyword(self.cleaned.names(), search, separate)

    def candidate_search(self) -> Search:
        """Return the main job's search, which labels hits with candidate names."""
        label = partial(candidate_name, config=self.config)
        return self.searching(
            SearchSpec(self.config.scoring.hits_per_search, label=label)
        )

    def candidates(self, variants: NameVariants | None = None) -> DataFrame:
        """Return the top candidates per cleaned name, using names from ``variants`` if provided."""
        search = project_hits_for_merge(self.candidate_search())
        scoring = self.config.scoring
        names_df = (variants or self.cleaned).names()
        return select_top_candidates(
            search_by_name_and_keyword(names_df, search, merged_by=scoring), scoring
        )

    def tagged_replies(self, candidates_df: DataFrame) -> DataFrame:
        """Return at most one reply per cleaned name, from the judge if set or else the reply log."""
        if self.judge is None:
            return get_latest_replies(self.inputs.reply_log("tagged"), CLEAN)
        model = self.config.tagged_model
        calls = self.config.calls
        return adjudicate(candidates_df, CLEAN, "tagged", model, self.judge, calls)

    def reply_first_deciding(self) -> Step:
        """Return the main job's step for resolving distinct cleaned names.

        A judge receives the candidates for every name. With logged replies, only names without a
        usable reply are searched, and only for a candidate that meets the fallback threshold.
        """
        config = self.config
        search = project_hits_for_merge(self.candidate_search())

        def decide_with_judge(names_df: DataFrame) -> DataFrame:
            candidates_df = checkpoint(
                select_top_candidates(
                    search_by_name_and_keyword(names_df, search), config.scoring
                )
            )
            replies_df = self.inputs.failures.admit(
                self.tagged_replies(candidates_df), "judge"
            )
            return decide_by_reply(candidates_df, replies_df, config)

        def decide_from_log(names_df: DataFrame) -> DataFrame:
            outcome_cols = reply_outcome(col(REPLY), config)
            is_resolved = col(ENTITY_NAME).isNotNull()
            outcomes_df = names_df.join(
                self.tagged_replies(names_df), CLEAN, "left"
            ).withColumns(outcome_cols)
            outcomes_df = checkpoint(outcomes_df.select(CLEAN, *outcome_cols))
            candidates_df = find_strong_candidates(
                outcomes_df.filter(~is_resolved).select(CLEAN), search, config.scoring
            )
            fallback = fallback_name(
                col("raw_vector_score"), col("top_candidate_name"), config
            )
            joined_df = outcomes_df.join(
                candidates_df.select(CLEAN, fallback.alias("fallback")), CLEAN, "left"
            )
            resolved_name = coalesce(ENTITY_NAME, "fallback").alias(ENTITY_NAME)
            return joined_df.select(CLEAN, resolved_name, EXPLANATION)

        return decide_from_log if self.judge is None else decide_with_judge

    def output_rows(self, source: Source, resolution: Resolution) -> DataFrame:
        """Return the resolved rows for a source's output table."""
        return resolution.apply(self.inputs.source_rows(source)).drop(SOURCE)

    def publish(self, resolution: Resolution, output_store: TableStore) -> DataFrame:
        """Overwrite each source's output table and the report, then return the written output rows."""
        logger.info("%d distinct names were searched", resolution.names_searched)
        tables = {
            s.output_table: self.output_rows(s, resolution) for s in self.config.sources
        }
        metrics = dict(
            names_searched=resolution.names_searched,
            failed_calls=self.inputs.failures.rows,
        )
        metric_cols = (
            lit(value).cast("bigint").alias(name) for name, value in metrics.items()
        )
        tables[REPORT_TABLE] = self.spark.range(0, 1, numPartitions=1).select(
            *metric_cols
        )
        *written_dfs, _ = run_in_parallel(
            self.spark, (partial(output_store.write, *t) for t in tables.items())
        )
        return union_source_tables(dict(zip(self.config.sources, written_dfs)))


def union_source_tables(tables: dict[Source, DataFrame]) -> DataFrame:
    """Union the per-source output tables, adding the source name as the first column."""
    tagged_dfs = (
        df.select(lit(s.table).alias(SOURCE), "*") for s, df in tables.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)

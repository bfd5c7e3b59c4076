"""Candidate generation: search by cleaned name and keyword, boost substring matches, and merge.

A name has at most a few dozen hits, so they are stored in array columns and never shuffled
individually. Boosting and merging expect each hit to carry a candidate name, which is null if the
entity's name is not a valid candidate. The search computes these once per entity.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    count,
    element_at,
    get,
    inline,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
)

from payeelink.cluster import checkpoint_with_metrics, spread
from payeelink.columns import CLEAN, ENTITY_ID, ENTITY_NAME, HITS, KEYWORD, ROW_COUNT
from payeelink.config import Scoring
from payeelink.functions.names import keyword
from payeelink.functions.similarity import to_score
from payeelink.operators.lookup import Lookup
from payeelink.search.index import explode_hits
from payeelink.search.master import Search

KEYWORD_HITS = "keyword_hits"


def search_by_name_and_keyword(
    names: DataFrame,
    search: Search,
    separate_rows: bool = False,
    merged_by: Scoring | None = None,
) -> DataFrame:
    """Return each cleaned name with its keyword, full-name ``hits`` and ``keyword_hits``.

    Each distinct keyword is searched once; a keyword equal to the full name is skipped.
    With ``separate_rows``, each search produces its own row with the other hit list empty, which
    avoids shuffling the full-name hits. If ``merged_by`` gives the scoring for the later merge,
    keyword hits that cannot affect the top candidates are pruned.
    """
    keyword_col = keyword(CLEAN)
    keyword_query = when(
        (keyword_col != "") & (keyword_col != col(CLEAN)), keyword_col
    ).alias("second_text")
    keyword_results = search(
        names.select(keyword_query).dropna().distinct(), "second_text"
    )
    if merged_by is not None:
        keyword_results = _prune_keyword_hits(keyword_results, "second_text", merged_by)
    keyword_lookup = Lookup.of(
        keyword_results.withColumnRenamed(HITS, KEYWORD_HITS), "second_text"
    )
    keyword_lookup = keyword_lookup.expecting(
        names.select(keyword_query, lit(1).alias(ROW_COUNT))
    )
    name_results = search(names, CLEAN)
    if separate_rows:
        keyword_rows = keyword_lookup.attach(
            spread(names.select(CLEAN, keyword_query), CLEAN), "inner"
        )
        combined = name_results.unionByName(keyword_rows, allowMissingColumns=True)
    else:
        combined = keyword_lookup.attach(name_results.select("*", keyword_query))
    hit_cols = (coalesce(hits, array()).alias(hits) for hits in (HITS, KEYWORD_HITS))
    return combined.select(CLEAN, keyword_col.alias(KEYWORD), *hit_cols)


def _prune_keyword_hits(
    results: DataFrame, keyword_col: str, scoring: Scoring
) -> DataFrame:
    """Keep only the hits for each keyword's top candidates, including ties at the cutoff.

    A candidate that contains a name also contains its keyword, so a keyword's hits score the same
    for all names that share it. A hit below the cutoff is therefore outranked for all of them.
    """
    keyword_upper = upper(keyword_col)
    cutoff = col("limit")

    def sort_key(hit: Column) -> Column:
        boost = containment_boost(
            upper(hit[ENTITY_NAME]), keyword_upper, keyword_upper, scoring
        )
        score = to_score(hit["similarity"] * boost * scoring.keyword_weight)
        return struct((-score).alias("minus_score"), hit[ENTITY_NAME].alias("name"))

    valid_hits = F.filter(HITS, lambda hit: hit[ENTITY_NAME].isNotNull())
    cutoff_name = get(array_distinct("ranked.name"), scoring.candidates - 1)
    cutoff_key = get(
        "ranked", array_position("ranked.name", cutoff_name).cast("int") - 1
    )
    below_cutoff = F.filter("ranked", lambda key: key["minus_score"] > cutoff)
    top_names = F.slice("ranked.name", 1, size("ranked") - size(below_cutoff))
    top_hits = F.filter(HITS, lambda hit: array_contains("leading", hit[ENTITY_NAME]))
    # Each column is used twice, so Spark evaluates it once per row, not inside the next filter.
    return (
        results.withColumn("ranked", sort_array(transform(valid_hits, sort_key)))
        .withColumn("limit", cutoff_key["minus_score"])
        .withColumn("leading", when(cutoff.isNotNull(), top_names))
        .select(
            keyword_col,
            when(isnull("leading"), col(HITS)).otherwise(top_hits).alias(HITS),
        )
    )


def project_hits_for_merge(search: Search) -> Search:
    """Wrap a search to return only what the merge needs: each valid hit's name and similarity."""

    def search_and_project(
        queries: DataFrame, column: str, **options: float | None
    ) -> DataFrame:
        valid_hits = F.filter(HITS, lambda hit: hit[ENTITY_NAME].isNotNull())
        hits = transform(valid_hits, lambda hit: hit.dropFields(ENTITY_ID))
        return search(queries, column, **options).withColumn(HITS, hits)

    return search_and_project


def explode_dual_hits(results: DataFrame, scoring: Scoring) -> DataFrame:
    """Explode both searches into one row per hit, with ``search_kind``, ``weight`` and ``rank``."""

    def tag_hits(kind: str, weight: float, hits_col: str) -> Column:
        tags = lit(kind).alias("search_kind"), lit(float(weight)).alias("weight")
        return struct(*tags, col(hits_col).alias(HITS))

    tagged = tag_hits("full", 1.0, HITS), tag_hits(
        "keyword", scoring.keyword_weight, KEYWORD_HITS
    )
    return explode_hits(results.select(CLEAN, KEYWORD, inline(array(*tagged))))


def containment_boost(
    candidate: Column, name: Column, keyword_col: Column, scoring: Scoring
) -> Column:
    """Return the boost for a candidate that contains the keyword or name, or is in the keyword.

    All three inputs must be uppercase.
    """
    return (
        when(
            (keyword_col != "") & candidate.contains(keyword_col),
            float(scoring.keyword_in_candidate),
        )
        .when(candidate.contains(name), scoring.name_in_candidate)
        .when(keyword_col.contains(candidate), scoring.candidate_in_keyword)
        .otherwise(1.0)
    )


def explode_boosted_hits(results: DataFrame, scoring: Scoring) -> DataFrame:
    """Return one row per valid hit, with its ``candidate_name``, ``boost`` and ``score``."""
    boost = containment_boost(upper(ENTITY_NAME), upper(CLEAN), upper(KEYWORD), scoring)
    valid_hits = explode_dual_hits(results, scoring).filter(
        col(ENTITY_NAME).isNotNull()
    )
    return valid_hits.withColumn("boost", boost).select(
        CLEAN,
        "search_kind",
        "rank",
        ENTITY_ID,
        col(ENTITY_NAME).alias("candidate_name"),
        "boost",
        to_score(col("similarity") * col("boost") * col("weight")).alias("score"),
    )


def select_top_candidates(
    results: DataFrame, scoring: Scoring, *extra_cols: Column | str
) -> DataFrame:
    """Return each cleaned name with its top ``candidates`` and the best one's name and score.

    Entities are deduplicated by name, keeping the highest score. Ties are broken by order of
    first appearance.
    """

    def build_sort_keys(hits_col: str, weight: float) -> Column:
        def sort_key(hit: Column) -> Column:
            name = hit[ENTITY_NAME]
            boost = containment_boost(upper(name), col("whole"), col("brand"), scoring)
            first_seen = array_position("found", name).cast("int")
            score = to_score(hit["similarity"] * boost * weight)
            return struct((-score).alias("minus_score"), first_seen.alias("first_seen"))

        return transform(
            F.filter(hits_col, lambda hit: hit[ENTITY_NAME].isNotNull()), sort_key
        )

    def build_candidate(first_seen: Column) -> Column:
        best = element_at(
            "ranked", array_position("ranked.first_seen", first_seen).cast("int")
        )
        name = element_at("found", first_seen)
        score = -best["minus_score"]
        return struct(name.alias("name"), score.alias("score"))

    hit_names = concat(col(HITS)[ENTITY_NAME], col(KEYWORD_HITS)[ENTITY_NAME])
    sort_keys = concat(
        build_sort_keys(HITS, 1.0),
        build_sort_keys(KEYWORD_HITS, scoring.keyword_weight),
    )
    top_positions = F.slice(array_distinct("ranked.first_seen"), 1, scoring.candidates)
    top_candidate = get("candidates", 0)
    return (
        results.withColumns(
            {"found": hit_names, "whole": upper(CLEAN), "brand": upper(KEYWORD)}
        )
        .withColumn("ranked", sort_array(sort_keys))
        .select(
            CLEAN,
            *extra_cols,
            transform(top_positions, build_candidate).alias("candidates")
        )
        .withColumn("raw_vector_score", coalesce(top_candidate["score"], lit(0.0)))
        .withColumn("top_candidate_name", coalesce(top_candidate["name"], lit("")))
    )


def find_strong_candidates(
    names: DataFrame, search: Search, scoring: Scoring
) -> DataFrame:
    """Return each name's top candidate, which is exact whenever it reaches the fallback score.

    Candidates are ranked by ``select_top_candidates``. Hits that cannot reach that score even when
    boosted are excluded from the search, which lets a large index skip most of its entries. They
    matter only when their order breaks a tie between candidates found by the keyword alone. The few
    names with such a tie are searched again without the threshold.
    """
    boosts = (
        scoring.keyword_in_candidate,
        scoring.name_in_candidate,
        scoring.candidate_in_keyword,
    )
    min_score = (
        (scoring.fallback_score - 0.01)
        / max(1, *boosts)
        / max(1, scoring.keyword_weight)
    )
    top_two_scoring = replace(scoring, candidates=2)
    results = search_by_name_and_keyword(
        names, partial(search, min_score=min_score), merged_by=top_two_scoring
    )

    score = col("raw_vector_score")
    top_name = col("top_candidate_name")
    is_tied = (score >= scoring.fallback_score) & get("candidates", 1)[
        "score"
    ].eqNullSafe(score)
    is_ambiguous = is_tied & (array_position("by_name", top_name) == 0)
    name_matches = col(HITS)[ENTITY_NAME].alias("by_name")
    top_candidates = select_top_candidates(
        results, top_two_scoring, name_matches, KEYWORD_HITS
    )
    ambiguous_hits = when(is_ambiguous, col(KEYWORD_HITS)).alias(KEYWORD_HITS)
    top_candidates, metrics = checkpoint_with_metrics(
        top_candidates.select(CLEAN, score, top_name, ambiguous_hits),
        doubts=count(KEYWORD_HITS),
    )
    resolved = top_candidates.filter(col(KEYWORD_HITS).isNull()).drop(KEYWORD_HITS)
    if not metrics["doubts"]:
        return resolved
    ambiguous = top_candidates.select(
        CLEAN, keyword(CLEAN).alias(KEYWORD), KEYWORD_HITS
    ).dropna()
    return resolved.union(
        select_top_candidates(search(ambiguous, CLEAN), scoring).select(
            *resolved.columns
        )
    )

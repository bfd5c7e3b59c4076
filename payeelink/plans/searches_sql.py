"""DuckDB reference queries for the search jobs."""

from collections.abc import Callable

from payeelink.plans.common_sql import nearest, score, strip_whitespace_sql, upper
from payeelink.plans.names_sql import CLEANED_ROWS, NORMALIZED_NAMES


def trigram_hits(texts: str, k: int, master: str = "entity_master") -> str:
    """Build a query for the top ``k`` entities per ``text`` by trigram similarity."""
    entities_sql = f"SELECT childcompanyid, childcompanyname FROM {master}"
    return f"""
    SELECT text, rank, childcompanyid, childcompanyname, parentcompanyid, shared, sizes, score,
           2 * shared / sizes AS similarity
    FROM ({nearest(texts, entities_sql, k)}) JOIN {master} ON childcompanyid = id
    """


def vector_hits(texts: str, k: int) -> str:
    """Build a query for the top ``k`` entities per ``text`` by cosine similarity of stored vectors."""
    is_valid_embedding = """len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
                AND len([x FOR x IN embedding IF x <> 0]) > 0"""
    return f"""
    WITH q AS MATERIALIZED (
             SELECT DISTINCT query_text AS text, embedding::DOUBLE[] AS v FROM name_vectors
             WHERE {is_valid_embedding} AND query_text IN ({texts})),
         e AS MATERIALIZED (
             SELECT childcompanyid, childcompanyname, embedding::DOUBLE[] AS v FROM entity_master
             WHERE {is_valid_embedding})
    SELECT text, (row_number() OVER (
               PARTITION BY text ORDER BY round(similarity, 9) DESC, childcompanyid))::INT AS rank,
           childcompanyid, childcompanyname, NULL::INT AS shared, NULL::INT AS sizes,
           round(100 * similarity, 2) AS score, similarity
    FROM (SELECT text, childcompanyid, childcompanyname,
                 list_cosine_similarity(q.v, e.v) AS similarity FROM q, e)
    QUALIFY rank <= {k}
    """


def dual_hits_sql(
    cleaned_sql: str, search: Callable[[str, int], str] = trigram_hits
) -> str:
    """Build a query for the full-name and keyword search hits of each cleaned name."""
    return f"""
    WITH sought AS (
             SELECT DISTINCT name_clean, name_keyword FROM ({cleaned_sql})
             WHERE length(name_clean) >= 2),
         searches AS (
             SELECT *, 'full' AS search_kind, name_clean AS text, 100 AS weight_percent FROM sought
             UNION ALL
             SELECT *, 'keyword', name_keyword, 95 FROM sought
             WHERE name_keyword <> '' AND lower(name_keyword) <> lower(name_clean))
    SELECT * FROM searches JOIN ({search("SELECT text FROM searches", 15)}) USING (text)
    """


def boosted_hits_sql(hits_sql: str) -> str:
    """Build a query that keeps valid full-name and keyword hits and adds their boost and score."""
    candidate = upper("candidate_name")
    keyword = upper("name_keyword")
    full_name = upper("name_clean")
    exact_score = score("2 * shared * boost_percent * weight_percent", "10000 * sizes")
    return f"""
    SELECT name_clean, search_kind, rank, childcompanyid, candidate_name,
           boost_percent / 100::DOUBLE AS boost,
           coalesce({exact_score}, round(similarity * boost_percent * weight_percent / 100, 2)) AS score
    FROM (SELECT *, CASE WHEN name_keyword <> '' AND contains({candidate}, {keyword}) THEN 140
                         WHEN contains({candidate}, {full_name}) THEN 130
                         WHEN contains({keyword}, {candidate}) THEN 120 ELSE 100 END AS boost_percent
          FROM (SELECT *, {strip_whitespace_sql("childcompanyname")} AS candidate_name FROM ({hits_sql})))
    WHERE length(candidate_name) >= 2
      AND 10 * len(regexp_extract_all(candidate_name, '[0-9]')) < 7 * length(candidate_name)
    """


def top_candidates_sql(
    cleaned_sql: str, search: Callable[[str, int], str] = trigram_hits
) -> str:
    """Build a query for the top five distinct candidates per cleaned name."""
    return f"""
    WITH each_once AS (
             SELECT name_clean, candidate_name, max(score) AS score,
                    min((search_kind, rank)) AS first_seen
             FROM ({boosted_hits_sql(dual_hits_sql(cleaned_sql, search))}) GROUP BY 1, 2),
         lists AS (
             SELECT name_clean, list({{'name': candidate_name, 'score': score}}
                                     ORDER BY score DESC, first_seen)[:5] AS best
             FROM each_once GROUP BY 1)
    SELECT name_clean, name_keyword, coalesce(best, []) AS candidates,
           to_json(coalesce(best, []))::VARCHAR AS candidates_json,
           coalesce(best[1].score, 0) AS raw_vector_score,
           coalesce(best[1].name, '') AS top_candidate_name
    FROM (SELECT DISTINCT name_clean, name_keyword FROM ({cleaned_sql})
          WHERE length(name_clean) >= 2)
    LEFT JOIN lists USING (name_clean)
    """


def banded(hits_sql: str) -> str:
    """Build a query for the candidates, top score and score band of each normalized name."""
    return f"""
    SELECT src_company_name_normalized, coalesce(best, []) AS candidates,
           coalesce(best[1].score, 0) AS match_confidence_score,
           CASE WHEN match_confidence_score >= 95 THEN 'auto'
                WHEN match_confidence_score >= 75 THEN 'review' ELSE 'reject' END AS band
    FROM ({NORMALIZED_NAMES})
    LEFT JOIN (SELECT text, list({{'name': childcompanyname, 'score': score}} ORDER BY rank) AS best
               FROM ({hits_sql}) GROUP BY 1) ON text = src_company_name_normalized
    """


NEAREST_BY_NAME = f"""
SELECT text AS src_company_name_normalized, rank, childcompanyid, childcompanyname, score
FROM ({trigram_hits(NORMALIZED_NAMES, 3)})
"""

NEAREST_BY_VECTOR = f"""
SELECT text AS query_text, rank, childcompanyid, childcompanyname, similarity AS cosine
FROM ({vector_hits("SELECT query_text FROM name_vectors", 3)})
"""

BANDS = banded(trigram_hits(NORMALIZED_NAMES, 3))

DUAL_HITS = f"""
SELECT name_clean, search_kind, rank, childcompanyid, childcompanyname, similarity,
       weight_percent / 100::DOUBLE AS weight
FROM ({dual_hits_sql(CLEANED_ROWS)})
"""

BOOSTED_HITS = boosted_hits_sql(dual_hits_sql(CLEANED_ROWS))

CANDIDATES = top_candidates_sql(CLEANED_ROWS)

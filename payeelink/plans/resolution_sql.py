"""DuckDB reference queries for the resolution jobs."""

from collections.abc import Callable

from payeelink.config import NOISE_WORDS
from payeelink.plans.common_sql import REST_OF_LINE, apply_changes_sql
from payeelink.plans.model_replies_sql import (
    PARSED_BANDED_REPLIES,
    PARSED_TAGGED_REPLIES,
    newest,
)
from payeelink.plans.names_sql import (
    CLEANED_ROWS,
    NORMALIZED_NAMES,
    NORMALIZED_ROWS,
    RAW_NAMES,
    clean_names_sql,
)
from payeelink.plans.searches_sql import (
    BANDS,
    banded,
    top_candidates_sql,
    trigram_hits,
    vector_hits,
)


def _reply_first_rows_sql(
    cleaned_sql: str, search: Callable[[str, int], str] = trigram_hits
) -> str:
    return f"""
    WITH cleaned AS ({cleaned_sql})
    SELECT source, sor_id, src_company_name_raw,
           CASE WHEN length(matched_name) >= 2 AND upper(matched_name) <> 'UNMATCHED'
                    THEN matched_name
                WHEN raw_vector_score >= 90 AND top_candidate_name NOT SIMILAR TO '[0-9.-]+'
                    THEN top_candidate_name
                ELSE 'No Clear Match' END AS childcompanyname,
           explanation AS match_explanation
    FROM cleaned
    LEFT JOIN ({top_candidates_sql("FROM cleaned", search)}) c USING (name_clean)
    LEFT JOIN ({newest("tagged")}) ON name_key = c.name_clean
    LEFT JOIN ({PARSED_TAGGED_REPLIES}) USING (reply_id)
    """


def _banded_names_sql(
    bands_sql: str, parsed_replies_sql: str = PARSED_BANDED_REPLIES
) -> str:
    return f"""
    SELECT src_company_name_normalized, band, reply_id,
           CASE band WHEN 'auto' THEN candidates[1].name WHEN 'reject' THEN 'No Clear Match'
                ELSE matched_name END AS childcompanyname,
           CASE WHEN childcompanyname IS NULL OR childcompanyname IN ('Invalid', 'No Clear Match')
                THEN 'UNMATCHED' WHEN band = 'auto' THEN 'CHILD' ELSE 'PARENT' END AS match_level,
           CASE band WHEN 'auto' THEN 'High confidence direct vector match.'
                WHEN 'reject' THEN 'Vector search score below threshold for AI review.'
                ELSE explanation END AS match_explanation
    FROM ({bands_sql})
    LEFT JOIN ({newest("banded")}) ON name_key = src_company_name_normalized
    LEFT JOIN ({parsed_replies_sql}) USING (reply_id)
    """


def banded_rows_sql(decisions_sql: str) -> str:
    """Build a query that left-joins payment rows to ``decisions_sql`` on the normalized name."""
    return f"""
    SELECT source, sor_id, src_company_name_raw, childcompanyname,
           coalesce(match_level, 'UNMATCHED') AS match_level, match_explanation
    FROM ({NORMALIZED_ROWS}) LEFT JOIN ({decisions_sql}) USING (src_company_name_normalized)
    """


def rollup_sql(names_sql: str, master: str = "entity_master") -> str:
    """Build a query for the entity and match level of each normalized name the roll-up matches."""
    return f"""
    SELECT text AS src_company_name_normalized,
           coalesce(p.childcompanyid, h.childcompanyid) AS childcompanyid,
           if(p.childcompanyid IS NULL, h.childcompanyname, p.childcompanyname) AS childcompanyname,
           if(score >= 92, 'CHILD', 'PARENT') AS match_level
    FROM ({trigram_hits(names_sql, 1, master)}) h
    LEFT JOIN {master} p ON p.childcompanyid = if(score < 92, h.parentcompanyid, NULL)
    WHERE score >= 85
    """


_STRICT_PARSED_REPLIES = rf"""
SELECT reply_id, explanation,
       if(lower(said) IN ('invalid', 'no clear match'), 'No Clear Match', said) AS matched_name
FROM (SELECT DISTINCT reply_id,
             trim(regexp_replace(regexp_extract(llm_raw, 'MATCHED_NAME:{REST_OF_LINE}', 1),
                                 '[*\[\]]', '', 'g'), ' ' || chr(9)) AS said
      FROM model_replies)
JOIN ({PARSED_BANDED_REPLIES}) USING (reply_id)
WHERE said <> ''
"""

_RAW_NAMES_WITH_PROFILES = f"""
{RAW_NAMES} UNION ALL SELECT 'customer_metrics', customer_id, customer_name FROM customer_metrics
"""

REPLY_FIRST_ROWS = _reply_first_rows_sql(CLEANED_ROWS)
REPLY_FIRST_ROWS_BY_VECTORS = _reply_first_rows_sql(CLEANED_ROWS, vector_hits)
REPLY_FIRST_ROWS_WITH_PROFILES = _reply_first_rows_sql(
    clean_names_sql(
        _RAW_NAMES_WITH_PROFILES, (*NOISE_WORDS, "PAYROLL", "BILLPAY", "DIRDEP")
    )
)

BANDED_NAMES = _banded_names_sql(BANDS)
BANDED_ROWS = banded_rows_sql(BANDED_NAMES)
STRICTLY_BANDED_ROWS = banded_rows_sql(_banded_names_sql(BANDS, _STRICT_PARSED_REPLIES))
BANDED_ROWS_BY_VECTORS = banded_rows_sql(
    _banded_names_sql(banded(vector_hits(NORMALIZED_NAMES, 1)))
)
BANDED_ROWS_ON_UPDATED_MASTER = f"""
WITH new_master AS ({apply_changes_sql("entity_master", "entity_changes", "childcompanyid")})
{banded_rows_sql(_banded_names_sql(banded(trigram_hits(NORMALIZED_NAMES, 1, "new_master"))))}
"""

ROLLED_UP_ROWS = f"""
SELECT source, sor_id, src_company_name_raw, childcompanyid, childcompanyname,
       coalesce(match_level, 'UNMATCHED') AS match_level,
       CASE match_level WHEN 'CHILD' THEN 'High Confidence S&P Match (>=92)'
            WHEN 'PARENT' THEN 'Parent/Legal Entity Roll-up (85-91)'
            ELSE 'Unmatched - Review required' END AS match_explanation
FROM ({NORMALIZED_ROWS})
LEFT JOIN ({rollup_sql(NORMALIZED_NAMES)}) USING (src_company_name_normalized)
"""

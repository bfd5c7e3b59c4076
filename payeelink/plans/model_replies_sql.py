"""Expected results of the model reply jobs, in DuckDB SQL."""

from payeelink.plans.common_sql import (
    ASCII_SPACE,
    REST_OF_LINE,
    normalized,
    strip_whitespace_sql,
)
from payeelink.plans.names_sql import CLEANED_REGISTRY
from payeelink.plans.searches_sql import CANDIDATES


def newest(prompt_style: str) -> str:
    """Return SQL for the latest non-null reply per ``name_key`` in the given prompt style."""
    return f"""
    SELECT name_key, reply_id, llm_raw FROM model_replies
    WHERE prompt_style = '{prompt_style}' AND llm_raw IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY name_key ORDER BY replied_at DESC, reply_id DESC) = 1
    """


PARSED_BANDED_REPLIES = rf"""
SELECT DISTINCT reply_id, name_key,
       regexp_replace(regexp_extract(llm_raw, 'MATCHED_NAME:[{ASCII_SPACE}]*{REST_OF_LINE}', 1),
                      '[*\[\]]', '', 'g') AS matched_name,
       regexp_extract(llm_raw, 'EXPLANATION:[{ASCII_SPACE}]*{REST_OF_LINE}', 1) AS explanation
FROM model_replies WHERE prompt_style = 'banded'
"""

PARSED_TAGGED_REPLIES = rf"""
SELECT DISTINCT reply_id, name_key,
       trim(regexp_replace(regexp_extract(llm_raw, '\[MATCH\]:[{ASCII_SPACE}]*([^|]+)', 1),
                           '[*\[\]"'']', '', 'g'), ' ') AS matched_name,
       trim(regexp_extract(llm_raw, '\[REASON\]:[{ASCII_SPACE}]*{REST_OF_LINE}', 1), ' ')
           AS explanation
FROM model_replies WHERE prompt_style = 'tagged'
"""

REPLY_STATUS = f"""
SELECT name_clean,
       CASE WHEN reply_id IS NOT NULL THEN 'answered' WHEN n > 0 THEN 'failed' ELSE 'missing' END
           AS status,
       coalesce(n, 0) AS attempts, reply_id, llm_raw
FROM ({CLEANED_REGISTRY})
LEFT JOIN ({newest("tagged")}) r ON r.name_key = name_clean
LEFT JOIN (SELECT name_key, count(DISTINCT reply_id) AS n FROM model_replies
           WHERE prompt_style = 'tagged' GROUP BY 1) a ON a.name_key = name_clean
"""

OFFLINE_REPLIES = f"""
SELECT name_clean,
       CASE WHEN raw_vector_score >= 90
            THEN '[MATCH]: ' || top_candidate_name || ' | [REASON]: best candidate'
            ELSE '[MATCH]: UNMATCHED | [REASON]: no close candidate' END AS llm_raw,
       false AS failed
FROM ({CANDIDATES})
"""

REPLY_GROUNDING = f"""
WITH said AS (
    SELECT name_clean, reply_id, matched_name, nullif({normalized("matched_name")}, '') AS form,
           [{normalized("c.name")} FOR c IN candidates] AS offered
    FROM ({CANDIDATES}) JOIN ({newest("tagged")}) ON name_key = name_clean
    JOIN ({PARSED_TAGGED_REPLIES}) USING (reply_id))
SELECT name_clean, reply_id, matched_name, verdict,
       CASE WHEN verdict = 'candidate' THEN list_position(offered, form) END AS candidate_rank
FROM (SELECT *, CASE WHEN length(matched_name) < 2 THEN 'unreadable'
                     WHEN upper(matched_name) = 'UNMATCHED' THEN 'declined'
                     WHEN list_contains(offered, form) THEN 'candidate'
                     WHEN form IN (SELECT {normalized("childcompanyname")} FROM entity_master)
                         THEN 'other_entity'
                     ELSE 'invented' END AS verdict
      FROM said)
"""

CONFLICTING_ANSWERS = rf"""
WITH said AS (
         SELECT DISTINCT prompt_style, r.name_key, reply_id, replied_at,
                coalesce(matched_name, regexp_replace(
                    regexp_extract(llm_raw, 'MATCHED_NAME:{REST_OF_LINE}', 1), '[*\[\]]', '', 'g'))
                    AS name
         FROM model_replies r LEFT JOIN ({PARSED_TAGGED_REPLIES}) USING (reply_id)),
     answers AS (
         SELECT *, if(form IN ('INVALID', 'NO CLEAR MATCH'), 'UNMATCHED', form) AS answer
         FROM (SELECT *, {normalized(strip_whitespace_sql("name"))} AS form FROM said) WHERE form <> '')
SELECT prompt_style, name_key, count(*) AS replies, count(DISTINCT answer) AS answers,
       first(answer ORDER BY replied_at DESC, reply_id DESC) AS newest_answer,
       first(answer ORDER BY votes DESC, replied_at DESC, reply_id DESC) AS commonest_answer,
       newest_answer <> commonest_answer AS outvoted
FROM (SELECT *, count(*) OVER (PARTITION BY prompt_style, name_key, answer) AS votes FROM answers)
GROUP BY 1, 2 HAVING count(DISTINCT answer) > 1
"""

"""DuckDB SQL equivalents of the jobs that use steward verdicts."""

from payeelink.plans.common_sql import normalized
from payeelink.plans.resolution_sql import (
    BANDED_NAMES,
    BANDED_ROWS,
    REPLY_FIRST_ROWS,
    banded_rows_sql,
)

_LATEST_VERDICTS = f"""
SELECT * FROM (
    SELECT {normalized("src_company_name_raw")} AS src_company_name_normalized, childcompanyid,
           childcompanyname, {normalized("childcompanyname")} AS form, is_match, reviewed_at,
           review_id
    FROM match_reviews JOIN entity_master USING (childcompanyid))
WHERE is_match IS NOT NULL AND src_company_name_normalized <> '' AND childcompanyname IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY src_company_name_normalized, childcompanyid
                           ORDER BY reviewed_at DESC, review_id DESC) = 1
"""

CONFIRMED_ENTITIES = f"""
SELECT * FROM ({_LATEST_VERDICTS}) WHERE is_match
QUALIFY row_number() OVER (PARTITION BY src_company_name_normalized
                           ORDER BY reviewed_at DESC, review_id DESC) = 1
"""

_OVERRIDDEN_NAMES = f"""
WITH judged AS (
    SELECT b.*, c.childcompanyname AS confirmed_name,
           match_level <> 'UNMATCHED' AND EXISTS (
               FROM ({_LATEST_VERDICTS}) v
               WHERE NOT v.is_match AND v.form <> ''
                 AND v.src_company_name_normalized = b.src_company_name_normalized
                 AND v.form = {normalized("b.childcompanyname")}) AS vetoed
    FROM ({BANDED_NAMES}) b LEFT JOIN ({CONFIRMED_ENTITIES}) c USING (src_company_name_normalized))
SELECT src_company_name_normalized, childcompanyname, match_level, match_explanation
FROM judged WHERE confirmed_name IS NULL AND NOT vetoed
UNION ALL
SELECT src_company_name_normalized, 'No Clear Match', 'UNMATCHED',
       'A data steward rejected the match.'
FROM judged WHERE confirmed_name IS NULL AND vetoed
UNION ALL
SELECT src_company_name_normalized, confirmed_name, 'CHILD', 'Confirmed by a data steward.'
FROM judged WHERE confirmed_name IS NOT NULL
"""

OVERRIDDEN_ROWS = banded_rows_sql(_OVERRIDDEN_NAMES)

GRADED_VARIANTS = f"""
SELECT variant,
       CASE WHEN NOT matched THEN 'unmatched' WHEN {normalized("given")} = form THEN 'right'
            ELSE 'wrong' END AS result,
       count(DISTINCT src_company_name_raw) AS spellings, count(*) AS row_count
FROM (SELECT 'banded' AS variant, src_company_name_raw, childcompanyname AS given,
             match_level <> 'UNMATCHED' AS matched
      FROM ({BANDED_ROWS})
      UNION ALL
      SELECT 'config', src_company_name_raw, childcompanyname, childcompanyname <> 'No Clear Match'
      FROM ({REPLY_FIRST_ROWS}))
JOIN ({CONFIRMED_ENTITIES}) ON src_company_name_normalized = {normalized("src_company_name_raw")}
GROUP BY 1, 2
"""

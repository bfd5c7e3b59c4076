"""DuckDB reference queries for the reports."""

from payeelink.plans.common_sql import normalized, transitive_closure_sql, to_utc_sql
from payeelink.plans.names_sql import (
    NORMALIZED_COUNTS,
    NORMALIZED_PAYMENTS,
    NORMALIZED_ROWS,
)
from payeelink.plans.resolution_sql import BANDED_NAMES, BANDED_ROWS, REPLY_FIRST_ROWS
from payeelink.plans.searches_sql import BANDS, NEAREST_BY_NAME

RUN_COUNTS = f"""
SELECT coalesce(source, 'all') AS source, band, match_level, count(*) AS row_count,
       count(DISTINCT nullif(src_company_name_normalized, '')) AS name_count
FROM (SELECT source, src_company_name_normalized, coalesce(band, 'unsearched') AS band,
             coalesce(match_level, 'UNMATCHED') AS match_level
      FROM ({NORMALIZED_ROWS}) LEFT JOIN ({BANDED_NAMES}) USING (src_company_name_normalized))
GROUP BY band, match_level, ROLLUP (source)
"""

BAND_THRESHOLD_SWEEP = f"""
SELECT low_limit, high_limit,
       count(*) FILTER (s >= high_limit) AS auto_names,
       count(*) FILTER (s >= low_limit AND s < high_limit) AS review_names,
       count(*) FILTER (s < low_limit) AS reject_names,
       sum(if(s >= high_limit, row_count, 0))::BIGINT AS auto_rows,
       sum(if(s >= low_limit AND s < high_limit, row_count, 0))::BIGINT AS review_rows,
       sum(if(s < low_limit, row_count, 0))::BIGINT AS reject_rows
FROM (SELECT low_limit, unnest([90, 92, 95, 98]) AS high_limit
      FROM unnest([60, 65, 70, 75, 80, 85]) t(low_limit))
LEFT JOIN (SELECT match_confidence_score AS s, row_count
           FROM ({BANDS}) JOIN ({NORMALIZED_COUNTS}) USING (src_company_name_normalized)) ON true
GROUP BY 1, 2
"""

SCORE_QUANTILES = f"""
SELECT source, load_month, percent, len(scores) AS row_count,
       scores[(percent * len(scores) + 99) // 100] AS score
FROM (SELECT source, strftime({to_utc_sql("loaded_at")}, '%Y-%m') AS load_month,
             list_sort(list(match_confidence_score)) AS scores,
             unnest([5, 25, 50, 75, 95]) AS percent
      FROM ({NORMALIZED_PAYMENTS}) JOIN ({BANDS}) USING (src_company_name_normalized)
      GROUP BY 1, 2)
"""

VARIANT_AGREEMENT = f"""
SELECT src_company_name_raw, row_count, banded_name, config_name,
       CASE WHEN match_level = 'UNMATCHED'
                THEN if(config_name = 'No Clear Match', 'neither', 'config_only')
            WHEN config_name = 'No Clear Match' THEN 'banded_only'
            WHEN {normalized("banded_name")} = {normalized("config_name")} THEN 'same'
            ELSE 'different' END AS verdict
FROM (SELECT src_company_name_raw, childcompanyname AS banded_name, match_level,
             count(*) AS row_count FROM ({BANDED_ROWS}) GROUP BY ALL)
JOIN (SELECT DISTINCT src_company_name_raw, childcompanyname AS config_name
      FROM ({REPLY_FIRST_ROWS})) USING (src_company_name_raw)
"""

UNMATCHED_QUEUE = f"""
SELECT src_company_name_normalized,
       row_number() OVER (ORDER BY row_count DESC, src_company_name_normalized) AS priority,
       CASE WHEN band = 'reject' THEN 'low_score' WHEN reply_id IS NULL THEN 'no_reply'
            ELSE 'declined' END AS reason,
       row_count, common_spelling, h.childcompanyid AS candidate_id,
       h.childcompanyname AS candidate_name, coalesce(score, 0) AS score
FROM ({BANDED_NAMES})
JOIN ({NORMALIZED_COUNTS}) USING (src_company_name_normalized)
JOIN (SELECT src_company_name_normalized,
             first(src_company_name_raw ORDER BY n DESC, src_company_name_raw) AS common_spelling
      FROM (SELECT src_company_name_normalized, src_company_name_raw, count(*) AS n
            FROM ({NORMALIZED_ROWS}) GROUP BY 1, 2)
      GROUP BY 1) USING (src_company_name_normalized)
LEFT JOIN (FROM ({NEAREST_BY_NAME}) WHERE rank = 1) h USING (src_company_name_normalized)
WHERE match_level = 'UNMATCHED'
"""

REJECTED_NAME_CLUSTERS = f"""
WITH rejected AS (
    SELECT src_company_name_normalized AS member, row_count
    FROM ({BANDS}) JOIN ({NORMALIZED_COUNTS}) USING (src_company_name_normalized)
    WHERE band = 'reject')
SELECT id AS src_company_name_normalized,
       first(member ORDER BY row_count DESC, member) AS proposed_name,
       count(*) AS cluster_names, sum(row_count)::BIGINT AS cluster_rows
FROM ({transitive_closure_sql("SELECT member, member FROM rejected", 75)}) JOIN rejected ON member = other
GROUP BY 1
"""

AUDIT_POPULATION = f"""
SELECT src_company_name_normalized, match_level, childcompanyname, match_explanation, row_count
FROM ({BANDED_NAMES}) JOIN ({NORMALIZED_COUNTS}) USING (src_company_name_normalized)
"""

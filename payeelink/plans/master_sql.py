"""Expected results of the entity master jobs, in DuckDB SQL."""

from payeelink.plans.common_sql import (
    apply_changes_sql,
    trigram_overlap_sql,
    transitive_closure_sql,
    score,
    strip_whitespace_sql,
)
from payeelink.plans.names_sql import NORMALIZED_COUNTS, NORMALIZED_NAMES
from payeelink.plans.resolution_sql import rollup_sql
from payeelink.plans.searches_sql import trigram_hits

_ENTITIES = "SELECT childcompanyid, childcompanyname FROM entity_master"

UPDATED_MASTER = apply_changes_sql("entity_master", "entity_changes", "childcompanyid")

NAME_VERDICTS = f"""
SELECT childcompanyid, {strip_whitespace_sql("childcompanyname")} AS candidate_name,
       len(regexp_extract_all(candidate_name, '[0-9]')) / nullif(length(candidate_name), 0)
           AS digit_share,
       CASE WHEN coalesce(candidate_name, '') = '' THEN 'blank'
            WHEN length(candidate_name) = 1 THEN 'too_short'
            WHEN digit_share >= 0.7 THEN 'mostly_digits' ELSE 'valid' END AS verdict,
       coalesce(candidate_name SIMILAR TO '[0-9.-]+', false) AS numeric_looking
FROM entity_master
"""

DUPLICATE_PAIRS = f"""
SELECT l.childcompanyid AS left_id, r.childcompanyid AS right_id, l.childcompanyname AS left_name,
       r.childcompanyname AS right_name, {score()} AS score
FROM ({trigram_overlap_sql("SELECT childcompanyname FROM entity_master", _ENTITIES)})
JOIN entity_master l ON l.childcompanyname = text
JOIN entity_master r ON r.childcompanyid = id
WHERE left_id < right_id AND score >= 85
"""

DUPLICATE_CLUSTERS = f"""
SELECT id AS childcompanyid, cluster_id, childcompanyname AS cluster_name, cluster_size
FROM (SELECT id, min(other) AS cluster_id, count(*) AS cluster_size
      FROM ({transitive_closure_sql(_ENTITIES, 85)}) GROUP BY 1)
JOIN entity_master m ON m.childcompanyid = cluster_id
"""

ULTIMATE_PARENTS = """
WITH RECURSIVE family(id, ultimate_parent_id, ultimate_parent_name, depth) AS (
    SELECT childcompanyid, childcompanyid, childcompanyname, 0 FROM entity_master
    WHERE parentcompanyid IS NULL OR parentcompanyid = childcompanyid
       OR parentcompanyid NOT IN (SELECT childcompanyid FROM entity_master)
    UNION ALL
    SELECT childcompanyid, ultimate_parent_id, ultimate_parent_name, depth + 1
    FROM family JOIN entity_master ON parentcompanyid = id AND childcompanyid <> id)
SELECT childcompanyid, ultimate_parent_id, ultimate_parent_name, depth, id IS NULL AS in_cycle
FROM entity_master LEFT JOIN family ON id = childcompanyid
"""

NEAREST_IN_UPDATED_MASTER = f"""
WITH new_master AS ({UPDATED_MASTER})
SELECT text AS src_company_name_normalized, childcompanyid, childcompanyname, score
FROM ({trigram_hits(NORMALIZED_NAMES, 1, "new_master")})
"""

CHANGED_RESOLUTIONS = f"""
WITH new_master AS ({UPDATED_MASTER})
SELECT src_company_name_normalized,
       o.childcompanyid AS old_childcompanyid, o.childcompanyname AS old_childcompanyname,
       coalesce(o.match_level, 'UNMATCHED') AS old_match_level,
       n.childcompanyid AS new_childcompanyid, n.childcompanyname AS new_childcompanyname,
       coalesce(n.match_level, 'UNMATCHED') AS new_match_level, row_count
FROM ({NORMALIZED_COUNTS})
LEFT JOIN ({rollup_sql(NORMALIZED_NAMES)}) o USING (src_company_name_normalized)
LEFT JOIN ({rollup_sql(NORMALIZED_NAMES, "new_master")}) n USING (src_company_name_normalized)
WHERE old_childcompanyid IS DISTINCT FROM new_childcompanyid
   OR old_childcompanyname IS DISTINCT FROM new_childcompanyname
   OR old_match_level <> new_match_level
"""

"""DuckDB SQL reference implementations of the catalog jobs."""

from payeelink.plans.common_sql import apply_changes_sql, nearest

_QUESTIONS = """
SELECT DISTINCT message_id, content AS text FROM chat_messages
WHERE role = 'user' AND lower(content) NOT IN ('exit', 'quit')
"""


def _routes_sql(descriptions_sql: str, k: int) -> str:
    entries_sql = "SELECT table_name, concat_ws(' ', table_purpose, business_rules) FROM described"
    return f"""
    WITH described AS ({descriptions_sql}), asked AS ({_QUESTIONS})
    SELECT message_id, rank, table_name, business_rules, score
    FROM asked JOIN ({nearest("SELECT text FROM asked", entries_sql, k)}) USING (text)
    JOIN described ON table_name = id
    """


def _normalize_phrase_sql(text_expr: str) -> str:
    return rf"lower(array_to_string(regexp_extract_all({text_expr}, '[\pL\p{{Nd}}]+'), ' '))"


RULES = r"""
SELECT DISTINCT table_name, regexp_extract(sentence, '\b[A-Z]{3,}\b') AS label,
       condition.name AS column_name, condition.code::INT AS code
FROM (SELECT *, regexp_extract(sentence, '\b(\w+) *= *(-?\d{1,9})\b', ['name', 'code']) AS condition
      FROM (SELECT table_name, unnest(string_split(business_rules, '.')) AS sentence
            FROM table_descriptions))
WHERE label <> '' AND column_name <> ''
"""

AUDITED_CODES = f"""
WITH cells AS (
         SELECT table_name, column_name, code
         FROM (SELECT DISTINCT * FROM catalog_rows) UNPIVOT INCLUDE NULLS (
             code FOR column_name IN (state_code, stage_id, phase_no, status_flag, review_code))
         UNION ALL
         SELECT 'spark_catalog.data_layer.customer_metrics', 'status_code', status_code
         FROM (SELECT DISTINCT * FROM customer_metrics)),
     mentions AS (FROM cells WHERE code IS NOT NULL UNION ALL BY NAME FROM ({RULES}))
SELECT table_name, column_name, code, coalesce(string_agg(label, ',' ORDER BY label), '') AS labels,
       count(*) - count(label) AS row_count,
       CASE WHEN table_name NOT IN (SELECT table_name FROM cells) THEN 'no_table'
            WHEN table_name NOT IN (SELECT table_name FROM table_descriptions) THEN 'undescribed'
            WHEN labels = '' THEN 'unexplained' WHEN row_count = 0 THEN 'unused'
            ELSE 'ok' END AS verdict
FROM mentions GROUP BY table_name, column_name, code
"""

_STATUS_RULES = f"""
SELECT label, code FROM ({RULES})
WHERE table_name = 'spark_catalog.data_layer.customer_metrics' AND column_name = 'status_code'
"""

RULE_COUNTS = f"""
SELECT label, code, location, count(DISTINCT customer_id) FILTER (status_code = code) AS customers
FROM ({_STATUS_RULES}), customer_metrics GROUP BY 1, 2, 3
"""

COUNT_ANSWERS = f"""
WITH asked AS (SELECT message_id, ' ' || {_normalize_phrase_sql("text")} || ' ' AS words FROM ({_QUESTIONS})),
     counts AS (
         SELECT label, code, {_normalize_phrase_sql("location")} AS place, sum(customers)::BIGINT AS customers
         FROM ({RULE_COUNTS}) WHERE place <> '' GROUP BY 1, 2, 3)
SELECT message_id, label, code, place, customers
FROM asked JOIN counts
  ON contains(words, ' ' || place || ' ') AND contains(words, ' ' || lower(label) || ' ')
WHERE contains(words, ' how many ') AND contains(words, ' customers ')
"""

ROUTES = _routes_sql("SELECT DISTINCT * FROM table_descriptions", 2)

ROUTES_BEFORE_AND_AFTER = f"""
SELECT message_id, o.table_name AS old_table_name, n.table_name, n.business_rules, n.score
FROM ({_QUESTIONS})
LEFT JOIN (FROM ({ROUTES}) WHERE rank = 1) o USING (message_id)
LEFT JOIN ({_routes_sql(apply_changes_sql("table_descriptions", "description_changes", "table_name"), 1)}) n
    USING (message_id)
"""

"""DuckDB reference queries for the streaming jobs' results after all input is processed."""

from payeelink.plans.chats_sql import NUMBERED_MESSAGES
from payeelink.plans.common_sql import to_utc_sql
from payeelink.plans.customers_sql import LOCATION_KEY, MERGED_CUSTOMERS, STATUS_LABEL
from payeelink.plans.master_sql import UPDATED_MASTER
from payeelink.plans.names_sql import NORMALIZED_PAYMENTS, clean_names_sql
from payeelink.plans.resolution_sql import BANDED_NAMES
from payeelink.plans.searches_sql import BANDS

DATED_REGISTRY = f"""
SELECT name_clean, name_keyword, count(*) AS row_count, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at
FROM ({clean_names_sql(NORMALIZED_PAYMENTS)}) WHERE length(name_clean) >= 2 GROUP BY 1, 2
"""

DAILY_BANDS = f"""
SELECT {to_utc_sql("posted_at")}::DATE AS posted_date, coalesce(band, 'unsearched') AS band,
       count(*) AS row_count, coalesce(sum(amount), 0)::DECIMAL(24, 2) AS amount
FROM (SELECT DISTINCT * FROM ({NORMALIZED_PAYMENTS}))
LEFT JOIN ({BANDS}) USING (src_company_name_normalized)
WHERE source = 'ach_originations' AND posted_at IS NOT NULL GROUP BY 1, 2
"""

UNCERTAIN_NAME_RESOLUTIONS = f"""
SELECT src_company_name_normalized, reply_id, childcompanyname, match_level, match_explanation
FROM ({BANDED_NAMES}) WHERE band = 'review'
"""

CURRENT_MASTER = f"""
SELECT childcompanyid, childcompanyname, parentcompanyid, len(embedding)::INT AS embedding_size,
       change_id
FROM ({UPDATED_MASTER})
"""

STATUS_COUNTS = f"""
SELECT {LOCATION_KEY} AS location, coalesce({STATUS_LABEL}, 'Unknown') AS status,
       count(*) AS customers
FROM ({MERGED_CUSTOMERS}) GROUP BY 1, 2
"""

SESSION_STATES = f"""
SELECT session_id, min(sent_at) AS started_at,
       coalesce(min(sent_at) FILTER (stops > 0), max(sent_at)) AS last_at, max(stops) > 0 AS ended,
       count(*) FILTER (stops = 0 AND role = 'user') AS user_messages,
       sum(if(stops = 0, statements, 0))::BIGINT AS sql_calls
FROM ({NUMBERED_MESSAGES}) GROUP BY 1
"""

TOOL_OUTCOMES = """
SELECT c.message_id, (place - 1)::INT AS call_index, call.name AS tool_name,
       o.message_id AS output_message_id,
       (epoch_us(o.sent_at) - epoch_us(c.sent_at)) / 1e6 AS latency_seconds,
       CASE WHEN o.message_id IS NULL THEN 'unanswered'
            WHEN starts_with(o.content, 'SQL Execution Error:') THEN 'error'
            WHEN o.content = 'The query returned no results.' THEN 'empty' ELSE 'ok' END AS outcome
FROM (SELECT *, unnest(tool_calls) AS call, generate_subscripts(tool_calls, 1) AS place
      FROM chat_messages) c
LEFT JOIN (FROM chat_messages WHERE role = 'tool') o
  ON o.session_id = c.session_id AND o.tool_call_id = call.call_id
 AND epoch_us(o.sent_at) BETWEEN epoch_us(c.sent_at) AND epoch_us(c.sent_at) + 300000000
QUALIFY row_number() OVER (PARTITION BY c.message_id, place ORDER BY o.sent_at, o.message_id) = 1
"""

"""Expected results of the chat log jobs, in DuckDB SQL."""

from payeelink.plans.common_sql import ASCII_SPACE, strip_whitespace_sql

NUMBERED_MESSAGES = """
SELECT *, (row_number() OVER w)::INT AS position,
       count(*) FILTER (role = 'user') OVER w AS turn,
       count(*) FILTER (role = 'user' AND lower(content) IN ('exit', 'quit')) OVER w AS stops,
       coalesce(len([c FOR c IN tool_calls IF c.name = 'run_sql']), 0) AS statements
FROM (SELECT DISTINCT * FROM chat_messages)
WINDOW w AS (PARTITION BY session_id ORDER BY sent_at, message_id)
"""

_ACTIVE_MESSAGES_CLAUSE = f"FROM ({NUMBERED_MESSAGES}) WHERE stops = 0"

ACTIVE_MESSAGES = (
    f"SELECT message_id, session_id, position, role, content {_ACTIVE_MESSAGES_CLAUSE}"
)

_EXCHANGES = f"""
SELECT q.message_id, session_id, turn, q.content AS question, a.message_id AS answer_message_id,
       CASE WHEN coalesce(a.content, '') = '' AND (a.role = 'assistant' OR len(a.tool_calls) > 0)
            THEN 'I''ve formulated the query, but I''m waiting for the data. '
                 || 'Let me try executing it...'
            ELSE a.content END AS answer
FROM ({_ACTIVE_MESSAGES_CLAUSE} AND role = 'user') q
LEFT JOIN ({_ACTIVE_MESSAGES_CLAUSE} AND role <> 'user'
           QUALIFY position = max(position) OVER (PARTITION BY session_id, turn)) a
    USING (session_id, turn)
"""

ANSWERS = f"SELECT * EXCLUDE (turn) FROM ({_EXCHANGES})"

CONTEXTS = f"""
SELECT message_id, session_id, turn::INT AS turn,
       flatten(list([{{'role': 'user', 'text': coalesce(question, '')}},
                     {{'role': 'assistant', 'text': coalesce(answer, '')}}])
               OVER (PARTITION BY session_id ORDER BY turn))[:-2] AS context
FROM ({_EXCHANGES})
"""

STATEMENTS = f"""
SELECT DISTINCT message_id, (place - 1)::INT AS call_index,
       {strip_whitespace_sql("replace(replace(call.query, '```sql', ''), '```', '')")} AS sql_text
FROM (SELECT message_id, unnest(tool_calls) AS call, generate_subscripts(tool_calls, 1) AS place
      FROM chat_messages)
WHERE call.name = 'run_sql'
"""

TABLE_REFERENCES = rf"""
SELECT message_id, call_index, position::INT AS position,
       lower(replace(mention, '`', '')) AS table_ref,
       CASE WHEN table_ref NOT SIMILAR TO '[^.]+\.[^.]+\.[^.]+' THEN 'not_three_part'
            WHEN table_ref IN (SELECT lower(table_name) FROM table_descriptions) THEN 'described'
            ELSE 'unknown' END AS verdict
FROM (SELECT *, unnest(mentions) AS mention, generate_subscripts(mentions, 1) AS position
      FROM (SELECT *, regexp_extract_all(sql_text, '\b(?i:FROM|JOIN)[{ASCII_SPACE}]+([\w.`]+)', 1)
                          AS mentions
            FROM ({STATEMENTS})))
"""

RULE_VIOLATIONS = f"""
WITH flagged AS (
         SELECT *, role = 'tool' AND contains(content, 'TABLE_OR_VIEW_NOT_FOUND') AS not_found,
                message_id IN (SELECT message_id FROM ({TABLE_REFERENCES})
                               WHERE verdict <> 'described') AS guesses,
                count(*) FILTER (searches) OVER (
                    PARTITION BY session_id, turn ORDER BY position
                    ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later_searches
         FROM (SELECT *, 'schema_search' IN [c.name FOR c IN tool_calls] AS searches {_ACTIVE_MESSAGES_CLAUSE})),
     judged AS (
         SELECT session_id, turn, sum(statements)::BIGINT AS sql_calls,
                bool_or(guesses) AS guessed_table, count(*) FILTER (not_found) AS not_found_errors,
                count(*) FILTER (not_found AND later_searches = 0) > 0 AS skipped_search
         FROM flagged GROUP BY 1, 2)
SELECT message_id, session_id, sql_calls, guessed_table, not_found_errors, skipped_search,
       sql_calls = 0 AND coalesce(contains(answer, '```sql'), false) AS showed_code_only
FROM ({_EXCHANGES}) JOIN judged USING (session_id, turn)
"""

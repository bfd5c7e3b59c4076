"""Shared DuckDB SQL fragments used to build each job's reference query."""

ASCII_SPACE = r" \t\n\v\f\r"
UNICODE_SPACE = rf"[{ASCII_SPACE}\x85\pZ]"
REST_OF_LINE = r"([^\n\r\x85\x{2028}\x{2029}]*)"
NOT_WORD = r"[^\pL\p{Nd}_]"

PAYMENTS = """
SELECT 'ach_originations' AS source, sor_id0 AS sor_id,
       originator_company_name AS src_company_name_raw, entry_class, amount, posted_at, loaded_at
FROM ach_originations
UNION ALL
SELECT 'ach_receipts', sor_id, dest_customer_nm, entry_class, amount, posted_at, loaded_at
FROM ach_receipts
"""


def upper(text: str) -> str:
    """Return SQL that uppercases the text, mapping the German sharp s to SS."""
    return f"upper(replace({text}, 'ß', 'SS'))"


def normalized(text: str) -> str:
    """Return SQL that uppercases the text, keeps only ASCII word and space characters, and trims."""
    return (
        f"trim(regexp_replace({upper(text)}, '[^A-Z0-9_{ASCII_SPACE}]', '', 'g'), ' ')"
    )


def strip_whitespace_sql(text: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{UNICODE_SPACE}+|{UNICODE_SPACE}+$', '', 'g')"


def trigrams(text: str) -> str:
    """Return SQL for the distinct trigrams of the normalized text."""
    normalized_text = f"coalesce({normalized(text)}, '')"
    trigram_list = (
        "[substr(' ' || form || ' ', i, 3) FOR i IN range(1, length(form) + 1)]"
    )
    return f"[list_distinct({trigram_list}) FOR form IN [{normalized_text}]][1]"


def score(numerator: str = "2 * shared", denominator: str = "sizes") -> str:
    """Return SQL for a percentage, rounded half up to two decimals using integer arithmetic."""
    return f"((20000 * ({numerator}) + ({denominator})) // (2 * ({denominator}))) / 100::DOUBLE"


def trigram_overlap_sql(texts_sql: str, entries_sql: str) -> str:
    """Return SQL for the trigram overlap between each ``text`` and each entry ``id``.

    ``shared`` counts the common trigrams, and ``sizes`` is the sum of both trigram set sizes.
    """
    return f"""
    WITH q AS (SELECT text, {trigrams("text")} AS grams FROM ({texts_sql}) t(text) GROUP BY text),
         e AS (SELECT id, {trigrams("text")} AS grams FROM ({entries_sql}) t(id, text))
    SELECT text, id, count(*) AS shared, a.size + b.size AS sizes
    FROM (SELECT text, len(grams) AS size, unnest(grams) AS gram FROM q) a
    JOIN (SELECT id, len(grams) AS size, unnest(grams) AS gram FROM e) b USING (gram)
    GROUP BY text, id, sizes
    """


def nearest(texts_sql: str, entries_sql: str, k: int) -> str:
    """Return SQL for the top ``k`` trigram matches per text, with ``rank`` and ``score``."""
    rank = "row_number() OVER (PARTITION BY text ORDER BY shared / sizes DESC, id)"
    return f"""
    SELECT *, {score()} AS score, ({rank})::INT AS rank
    FROM ({trigram_overlap_sql(texts_sql, entries_sql)}) QUALIFY {rank} <= {k}
    """


def apply_changes_sql(table: str, change_feed: str, key: str) -> str:
    """Return SQL that applies a change feed to a table.

    Changed rows include the ``change_id`` and ``changed_at`` of their latest change.
    """
    return f"""
    SELECT * FROM (SELECT DISTINCT * FROM {table}) ANTI JOIN {change_feed} USING ({key})
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_type) FROM {change_feed}
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY changed_at DESC, change_id DESC) = 1
        AND change_type <> 'delete'
    """


def to_utc_sql(timestamp: str) -> str:
    """Return SQL that converts a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def transitive_closure_sql(nodes_sql: str, min_score: int) -> str:
    """Return SQL that pairs each node ``id`` with every reachable ``other``, including itself.

    Nodes are (id, text) rows, linked when their trigram similarity is at least ``min_score``.
    """
    return f"""
    WITH RECURSIVE nodes AS MATERIALIZED (SELECT * FROM ({nodes_sql}) t(id, text)),
         links AS MATERIALIZED (
             SELECT nodes.id AS one, o.id AS other
             FROM ({trigram_overlap_sql("SELECT text FROM nodes", "FROM nodes")}) o JOIN nodes USING (text)
             WHERE {score()} >= {min_score}),
         reach(id, other) AS (
             SELECT id, id FROM nodes
             UNION SELECT id, links.other FROM reach JOIN links ON one = reach.other)
    FROM reach
    """

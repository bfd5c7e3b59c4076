"""DuckDB reference queries for the source name jobs."""

from payeelink.config import NOISE_WORDS
from payeelink.plans.common_sql import (
    ASCII_SPACE,
    NOT_WORD,
    PAYMENTS,
    normalized,
    upper,
)


def clean_names_sql(rows_sql: str, noise_words: tuple[str, ...] = NOISE_WORDS) -> str:
    """Build a query that adds ``name_clean`` and ``name_keyword``, derived from the raw name."""
    code_pattern = f"^(#[A-Z0-9]+|[0-9][A-Z0-9]*)[{ASCII_SPACE}]+"
    alternation = "|".join(noise_words).replace(".", r"\.")
    name_expr = f"regexp_replace({upper('src_company_name_raw')}, '{code_pattern}', '')"
    # Each match consumes its trailing delimiter, so adjacent noise words need a second pass.
    for _ in range(2):
        noise_pattern = f"(^|{NOT_WORD})(?:{alternation})($|{NOT_WORD})"
        name_expr = rf"regexp_replace({name_expr}, '{noise_pattern}', '\1' || chr(1) || '\2', 'g')"
    words_expr = f"string_split(trim(replace({name_expr}, chr(1), ''), ' '), ' ')"
    return f"""
    SELECT *, regexp_extract(name_clean, '^[^{ASCII_SPACE}]*') AS name_keyword
    FROM (SELECT *, array_to_string([w[1] || lower(w[2:]) FOR w IN {words_expr}], ' ') AS name_clean
          FROM ({rows_sql}))
    """


RAW_NAMES = f"SELECT source, sor_id, src_company_name_raw FROM ({PAYMENTS})"

TAGGED_ROWS = f"""
SELECT source, sor_id, src_company_name_raw,
       CASE source WHEN 'ach_originations' THEN 'entity_resolution_ach_origination_llm'
                   ELSE 'entity_resolution_ach_received_llm' END AS output_table,
       entry_class, amount, posted_at, loaded_at
FROM ({PAYMENTS})
"""

NORMALIZED_PAYMENTS = f"""
SELECT *, {normalized("src_company_name_raw")} AS src_company_name_normalized FROM ({PAYMENTS})
"""

NORMALIZED_ROWS = f"""
SELECT source, sor_id, src_company_name_raw, src_company_name_normalized
FROM ({NORMALIZED_PAYMENTS})
"""

CLEANED_ROWS = clean_names_sql(RAW_NAMES)

NORMALIZED_REGISTRY = f"""
SELECT src_company_name_normalized,
       count(*) FILTER (source = 'ach_originations') AS origination_rows,
       count(*) FILTER (source = 'ach_receipts') AS receipt_rows
FROM ({NORMALIZED_ROWS}) WHERE src_company_name_normalized <> '' GROUP BY 1
"""

NORMALIZED_NAMES = f"SELECT src_company_name_normalized FROM ({NORMALIZED_REGISTRY})"

NORMALIZED_COUNTS = f"""
SELECT src_company_name_normalized, origination_rows + receipt_rows AS row_count
FROM ({NORMALIZED_REGISTRY})
"""

CLEANED_REGISTRY = f"""
SELECT name_clean, name_keyword, count(*) AS row_count,
       count(DISTINCT src_company_name_raw) AS spellings
FROM ({CLEANED_ROWS}) WHERE length(name_clean) >= 2 GROUP BY 1, 2
"""

REGISTRY_SIZES = f"""
SELECT coalesce(source, 'all') AS source, count(*) AS row_count,
       count(DISTINCT src_company_name_raw) AS raw_names,
       count(DISTINCT nullif(src_company_name_normalized, '')) AS normalized_names,
       count(DISTINCT name_clean) FILTER (length(name_clean) >= 2) AS cleaned_names
FROM ({clean_names_sql(NORMALIZED_ROWS)}) GROUP BY ROLLUP (source)
"""

SOURCE_CHECKS = f"""
WITH p AS (
    SELECT *, count(src_company_name_raw) OVER (PARTITION BY source, src_company_name_raw) AS uses,
           count(DISTINCT [src_company_name_raw]) OVER (PARTITION BY source, sor_id) AS id_names
    FROM ({clean_names_sql(NORMALIZED_PAYMENTS)}))
SELECT source, count(loaded_at) AS row_count,
       row_count - count(DISTINCT p) FILTER (loaded_at IS NOT NULL) AS repeated_rows,
       row_count - count(sor_id) AS null_ids,
       count(DISTINCT sor_id) FILTER (id_names > 1) AS clashing_ids,
       row_count - count(src_company_name_raw) AS null_names,
       count(*) FILTER (src_company_name_normalized = '') AS empty_normalized,
       count(*) FILTER (length(name_clean) < 2) AS short_cleaned,
       coalesce(max(uses), 0) AS top_name_rows
FROM (VALUES ('ach_originations'), ('ach_receipts')) s(source) LEFT JOIN p USING (source)
GROUP BY 1
"""


def _word_counts_sql(table: str) -> str:
    words_expr = (
        f"list_distinct(regexp_extract_all({normalized('text')}, '[^{ASCII_SPACE}]+'))"
    )
    unnested_sql = f"SELECT unnest({words_expr}) AS word FROM {table}"
    return f"SELECT word, count(*) AS n FROM ({unnested_sql}) GROUP BY 1"


NOISY_WORDS = f"""
WITH registry AS (SELECT name_clean AS text FROM ({CLEANED_REGISTRY})),
     legal AS (SELECT childcompanyname AS text FROM entity_master),
     counts AS (
         SELECT word, s.n AS source_names, coalesce(m.n, 0) AS master_names,
                (SELECT count(*) FROM registry) AS all_names,
                (SELECT greatest(count(*), 1) FROM legal) AS all_entities
         FROM ({_word_counts_sql("registry")}) s LEFT JOIN ({_word_counts_sql("legal")}) m USING (word))
SELECT word, source_names, master_names, source_names / all_names AS source_share,
       master_names / all_entities AS master_share
FROM counts
WHERE source_names >= 3 AND 500 * source_names >= all_names
  AND source_names * all_entities >= 3 * master_names * all_names
"""

"""Column names shared across jobs."""

SOURCE = "source"
ROW_ID = "sor_id"
ROW_COUNT = "row_count"

RAW = "src_company_name_raw"
NORMALIZED = "src_company_name_normalized"
CLEAN = "name_clean"
KEYWORD = "name_keyword"

ENTITY_ID = "childcompanyid"
ENTITY_NAME = "childcompanyname"
PARENT_ID = "parentcompanyid"
EMBEDDING = "embedding"

FEATURES = "features"
HITS = "hits"
CONFIDENCE = "match_confidence_score"
REPLY = "llm_raw"
FAILED = "failed"
LEVEL = "match_level"
EXPLANATION = "match_explanation"

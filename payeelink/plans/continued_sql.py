"""Expected contents of the resolved payments store after all loads, in DuckDB SQL."""

from payeelink.plans.names_sql import NORMALIZED_PAYMENTS
from payeelink.plans.resolution_sql import BANDED_NAMES

LATEST_BANDED_PAYMENTS = f"""
SELECT source, sor_id, src_company_name_raw, childcompanyname,
       coalesce(match_level, 'UNMATCHED') AS match_level, match_explanation, loaded_at
FROM ({NORMALIZED_PAYMENTS}) LEFT JOIN ({BANDED_NAMES}) USING (src_company_name_normalized)
WHERE sor_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY source, sor_id ORDER BY loaded_at DESC, src_company_name_raw DESC NULLS LAST) = 1
"""

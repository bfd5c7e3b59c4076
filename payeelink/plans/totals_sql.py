"""DuckDB SQL equivalents of the payment totals jobs."""

from payeelink.plans.common_sql import normalized, to_utc_sql
from payeelink.plans.master_sql import ULTIMATE_PARENTS
from payeelink.plans.names_sql import NORMALIZED_NAMES, NORMALIZED_PAYMENTS
from payeelink.plans.resolution_sql import rollup_sql

_MATCHED_PAYMENTS = f"""
FROM (FROM ({NORMALIZED_PAYMENTS}) WHERE sor_id IS NOT NULL
      QUALIFY row_number() OVER (
          PARTITION BY source, sor_id
          ORDER BY loaded_at DESC, src_company_name_raw DESC NULLS LAST, amount DESC NULLS LAST,
                   posted_at DESC NULLS LAST) = 1)
JOIN ({rollup_sql(NORMALIZED_NAMES)}) USING (src_company_name_normalized)
"""

ENTITY_TOTALS = f"""
SELECT childcompanyid, childcompanyname,
       count(*) FILTER (sent) AS originated_count,
       coalesce(sum(amount) FILTER (sent), 0)::DECIMAL(24, 2) AS originated_amount,
       count(*) FILTER (NOT sent) AS received_count,
       coalesce(sum(amount) FILTER (NOT sent), 0)::DECIMAL(24, 2) AS received_amount,
       count(DISTINCT src_company_name_raw) AS spellings
FROM (SELECT *, source = 'ach_originations' AS sent FROM ({_MATCHED_PAYMENTS})) GROUP BY 1, 2
"""

FAMILY_TOTALS = f"""
SELECT m.childcompanyid AS family_id, m.childcompanyname AS family_name,
       count(*) AS paying_entities,
       sum(originated_count)::BIGINT AS originated_count,
       sum(originated_amount)::DECIMAL(24, 2) AS originated_amount,
       sum(received_count)::BIGINT AS received_count,
       sum(received_amount)::DECIMAL(24, 2) AS received_amount
FROM ({ENTITY_TOTALS}) e JOIN ({ULTIMATE_PARENTS}) USING (childcompanyid)
JOIN entity_master m ON m.childcompanyid = coalesce(ultimate_parent_id, e.childcompanyid)
GROUP BY 1, 2
"""

PAYMENTS_AFTER_LAST_LOGIN = f"""
WITH churned AS (
    SELECT DISTINCT customer_id, last_login_date,
           {normalized("customer_name")} AS src_company_name_normalized
    FROM customer_metrics WHERE status_code = 0)
SELECT customer_id, childcompanyid, count(*) AS payments,
       coalesce(sum(amount), 0)::DECIMAL(24, 2) AS amount, max(posted_at) AS last_posted_at
FROM churned
JOIN ({rollup_sql("SELECT src_company_name_normalized FROM churned")})
    USING (src_company_name_normalized)
JOIN ({_MATCHED_PAYMENTS}) USING (childcompanyid)
WHERE source = 'ach_originations' AND {to_utc_sql("posted_at")}::DATE > last_login_date
GROUP BY 1, 2
"""

"""Expected results of the customer jobs, in DuckDB SQL."""

from payeelink.plans.common_sql import apply_changes_sql, upper

_VALUE_COLUMNS = (
    "customer_name",
    "location",
    "status_code",
    "total_spend",
    "last_login_date",
)

LOCATION_KEY = upper("trim(coalesce(location, ''), ' ')")
STATUS_LABEL = "(MAP {0: 'Churned', 1: 'Active', 2: 'Prospect'})[status_code]"

CUSTOMER_STATUSES = f"""
SELECT DISTINCT customer_id, customer_name, location, status_code, {STATUS_LABEL} AS status
FROM customer_metrics
"""

LOCATION_CHURN = f"""
SELECT {LOCATION_KEY} AS location,
       count(*) FILTER (status_code = 0) AS churned,
       count(*) FILTER (status_code = 1) AS active,
       count(*) FILTER (status_code = 2) AS prospects,
       count(*) - churned - active - prospects AS unknown_status,
       churned / nullif(churned + active, 0) AS churn_rate,
       sum(if(status_code = 0 AND isfinite(total_spend), total_spend, 0)) AS churned_spend,
       max(last_login_date) FILTER (status_code = 0) AS last_churned_login
FROM (SELECT DISTINCT * FROM customer_metrics) GROUP BY 1
"""

MERGED_CUSTOMERS = f"""
SELECT customer_id, {", ".join(_VALUE_COLUMNS)}, changed_at
FROM ({apply_changes_sql("customer_metrics", "customer_changes", "customer_id")})
"""

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(o.{c} IS DISTINCT FROM n.{c}, '{c}', NULL)" for c in _VALUE_COLUMNS
)
_OUTPUT_COLUMN_EXPRS = ", ".join(
    f"if(n.customer_id IS NULL, o.{c}, n.{c}) AS {c}" for c in _VALUE_COLUMNS
)

SNAPSHOT_DIFFERENCES = f"""
SELECT customer_id,
       CASE WHEN o.customer_id IS NULL THEN 'insert' WHEN n.customer_id IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
       if(change_type = 'update', concat_ws(',', {_CHANGED_COLUMN_EXPRS}), '') AS changed_columns, {_OUTPUT_COLUMN_EXPRS}
FROM (SELECT DISTINCT * FROM customer_metrics) o
FULL JOIN ({MERGED_CUSTOMERS}) n USING (customer_id)
WHERE change_type <> 'update' OR changed_columns <> ''
"""

STATUS_PERIODS = """
WITH states AS (
         SELECT DISTINCT customer_id, NULL AS changed_at, true AS present, status_code
         FROM customer_metrics
         UNION ALL
         SELECT customer_id, changed_at, change_type <> 'delete', status_code FROM customer_changes
         QUALIFY row_number() OVER (
             PARTITION BY customer_id, changed_at ORDER BY change_id DESC) = 1),
     turns AS (
         FROM states WINDOW w AS (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
         QUALIFY present IS DISTINCT FROM lag(present) OVER w
              OR status_code IS DISTINCT FROM lag(status_code) OVER w)
SELECT customer_id, (count(*) FILTER (present) OVER w)::INT AS period, status_code,
       changed_at AS valid_from, lead(changed_at) OVER w AS valid_to
FROM turns WINDOW w AS (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
QUALIFY present
"""

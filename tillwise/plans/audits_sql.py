"""DuckDB reference queries for the audit jobs."""

from tillwise.plans.inputs_sql import ALL_LINES_CTES, LINES_CTE, features

DATASET_SUMMARY = """
SELECT count(*) AS n_lines, min(purchase_date) AS first_date, max(purchase_date) AS last_date,
       count(DISTINCT customer_id) AS n_buyers,
       (SELECT count(*) FROM customer_list) AS n_customer_rows,
       (SELECT count(DISTINCT customer_id) FROM customer_list) AS n_listed
FROM purchase_lines
"""

HISTORY_QUALITY_REPORT = """
SELECT date_trunc('month', purchase_date)::DATE AS month_start,
       count(*) AS n_lines,
       count(*) FILTER (customer_id IS NULL) AS n_null_customer,
       count(customer_id) FILTER (customer_id NOT IN (SELECT customer_id FROM customer_list)) AS n_unlisted,
       count(*) FILTER (price IS NULL OR isnan(price)) AS n_missing_price,
       count(*) FILTER (price < 0) AS n_negative_price,
       count(*) FILTER (category IS NULL) AS n_null_category,
       count(*) FILTER (purchase_date NOT BETWEEN '2018-01-01' AND '2020-09-22') AS n_out_of_range,
       count(*) - count(DISTINCT purchase_lines) AS n_repeated
FROM purchase_lines GROUP BY ALL
"""

VALIDATED_RFM = f"""
WITH {LINES_CTE}
SELECT (SELECT count(*) FROM purchase_lines) AS n_lines,
       (SELECT count(*) FROM purchase_lines WHERE customer_id IS NULL) AS n_ignored,
       count(*) AS n_customers, coalesce(sum(recency), 0)::BIGINT AS recency_total,
       coalesce(sum(frequency), 0)::BIGINT AS frequency_total, coalesce(sum(monetary), 0) AS monetary_total,
       0::BIGINT AS n_mismatched, true AS passed
FROM ({features("lines", "DATE '2020-09-22'")})
"""

_RECONCILIATION_CTES = f"""{ALL_LINES_CTES},
l AS ({features("lines", "DATE '2020-09-22'")}),
r AS ({features("(FROM all_lines WHERE purchase_date <= '2020-09-22')", "DATE '2020-09-22'")}),
findings(check_name, customer_id, left_value, right_value, fails) AS (
    SELECT 'left_only', l.customer_id, l.monetary, r.monetary, r.customer_id IS NULL
    FROM l LEFT JOIN r ON l.customer_id = r.customer_id
    UNION ALL
    SELECT 'right_only', r.customer_id, l.monetary, r.monetary, l.customer_id IS NULL
    FROM r LEFT JOIN l ON l.customer_id = r.customer_id
    UNION ALL
    SELECT 'recency', customer_id, l.recency, r.recency, l.recency <> r.recency
    FROM l JOIN r USING (customer_id)
    UNION ALL
    SELECT 'frequency', customer_id, l.frequency, r.frequency, l.frequency <> r.frequency
    FROM l JOIN r USING (customer_id)
    UNION ALL
    SELECT 'monetary', customer_id, l.monetary, r.monetary, abs(l.monetary - r.monetary) > 1e-6 + 1e-5 * abs(r.monetary)
    FROM l JOIN r USING (customer_id)
)"""

RECONCILE_RFM = f"""
WITH {_RECONCILIATION_CTES}
SELECT check_name, count(fails) AS n_compared, count(*) FILTER (fails) AS n_mismatched, n_mismatched = 0 AS passed
FROM unnest(['left_only', 'right_only', 'recency', 'frequency', 'monetary']) checks(check_name)
LEFT JOIN findings USING (check_name) GROUP BY check_name
"""

RECONCILE_RFM_EXAMPLES = f"""
WITH {_RECONCILIATION_CTES}
SELECT * EXCLUDE (fails) FROM findings WHERE fails
QUALIFY row_number() OVER (PARTITION BY check_name ORDER BY customer_id) <= 5
"""

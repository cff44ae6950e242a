"""DuckDB reference queries for the customer feature jobs."""

from tillwise.plans.ingest_sql import VALIDATED_RECORDS_CTES
from tillwise.plans.inputs_sql import (
    LINES_CTE,
    MONTH_ENDS,
    features,
    features_as_of_sql,
)

_RFM_CTES = f"""{LINES_CTE},
rfm AS (SELECT customer_id, recency, frequency, monetary FROM ({features("lines", "DATE '2020-09-22'")}))"""

CUSTOMER_RFM = f"WITH {_RFM_CTES} FROM rfm"

RFM_ALL_CUSTOMERS = f"""
WITH {_RFM_CTES}
SELECT customer_id, coalesce(recency, -1) AS recency, coalesce(frequency, 0) AS frequency,
       coalesce(monetary, 0) AS monetary
FROM (SELECT DISTINCT customer_id FROM customer_list) LEFT JOIN rfm USING (customer_id)
"""

RFM_TEXT_KEYS = f"""
WITH {VALIDATED_RECORDS_CTES}
SELECT customer_id, (DATE '2020-09-22' - max(t_dat::DATE))::INT AS recency, count(*) AS frequency,
       coalesce(sum(price::DOUBLE), 0) AS monetary
FROM checked WHERE customer_id IS NOT NULL AND good_date AND good_price GROUP BY customer_id
"""


def _full_features_sql(as_of: str) -> str:
    return f"""
    SELECT customer_id, ({as_of} - max(purchase_date))::INT AS recency, count(*) AS frequency,
           coalesce(sum(price), 0) AS monetary, count(DISTINCT category) AS category_diversity,
           avg(price) AS avg_transaction_value, any_value(favourite) AS top_category
    FROM lines LEFT JOIN (
        SELECT customer_id, category AS favourite FROM lines WHERE category IS NOT NULL GROUP BY customer_id, category
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, category) = 1
    ) USING (customer_id)
    GROUP BY customer_id"""


CUSTOMER_FEATURES = f"""WITH {LINES_CTE} {_full_features_sql("DATE '2020-09-22'")}"""

ORDER_HISTORY_FEATURES = f"""
WITH lines AS (
    SELECT o_custkey AS customer_id, o_orderdate::DATE AS purchase_date, p_type AS category,
           CASE WHEN NOT isnan(l_extendedprice) THEN l_extendedprice END AS price
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey LEFT JOIN part ON l_partkey = p_partkey
    WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
)
{_full_features_sql("(SELECT max(purchase_date) FROM lines)")}
"""

CUSTOMER_CATEGORY_COUNTS = f"""
WITH {LINES_CTE}
SELECT customer_id, category, count(*) AS n_lines, n_lines / sum(n_lines) OVER (PARTITION BY customer_id) AS share,
       row_number() OVER (PARTITION BY customer_id ORDER BY n_lines DESC, category)::INT AS category_rank
FROM lines WHERE category IS NOT NULL GROUP BY customer_id, category
"""

RFM_QUINTILE_SCORES = f"""
WITH {_RFM_CTES}
SELECT customer_id,
       (1 + 5 * (rank() OVER (ORDER BY recency DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY round_even(monetary, 2)) - 1) // count(*) OVER ())::INT AS m_score,
       concat(r_score, f_score, m_score) AS rfm_code
FROM rfm
"""

SPEND_CONCENTRATION = f"""
WITH {LINES_CTE},
ranked AS (
    SELECT monetary, row_number() OVER (ORDER BY round_even(monetary, 2) DESC, customer_id) AS place,
           count(*) OVER () AS n
    FROM ({features_as_of_sql("(SELECT DATE '2020-09-22' AS day)")})
)
SELECT top_percent, count(place) AS n_customers, min(monetary) AS lowest_monetary, coalesce(sum(monetary), 0) AS spend,
       spend / nullif((SELECT sum(monetary) FROM ranked), 0) AS spend_share
FROM unnest([1, 5, 10, 20, 50]) tops(top_percent) LEFT JOIN ranked ON place <= ceil(top_percent * n / 100)
GROUP BY top_percent
"""

WINBACK_CANDIDATES = f"""
FROM ({CUSTOMER_FEATURES}) SEMI JOIN (FROM ({RFM_QUINTILE_SCORES}) WHERE m_score = 5) USING (customer_id)
WHERE recency >= 84
"""

RFM_MONTHLY_SNAPSHOTS = f"""
WITH {LINES_CTE}
SELECT as_of AS snapshot_date, customer_id, recency, frequency, monetary FROM ({features_as_of_sql(MONTH_ENDS)})
"""

FEATURES_AT_REQUEST_TIME = f"""
WITH {LINES_CTE}
SELECT request_id, r.customer_id, coalesce(min(requested_at::DATE - purchase_date), -1)::INT AS recency,
       count(purchase_date) AS frequency, coalesce(sum(price), 0) AS monetary,
       count(DISTINCT category) AS category_diversity
FROM lookup_requests r LEFT JOIN lines l ON r.customer_id = l.customer_id AND purchase_date < requested_at::DATE
GROUP BY ALL
"""

BASKET_RHYTHM = f"""
WITH {LINES_CTE},
baskets AS (SELECT customer_id, purchase_date, count(*) AS n, sum(price) AS spend FROM lines GROUP BY ALL),
spaced AS (
    SELECT *, purchase_date - lag(purchase_date) OVER (PARTITION BY customer_id ORDER BY purchase_date) AS gap,
           (SELECT sum(n) FROM baskets later WHERE later.customer_id = b.customer_id
            AND later.purchase_date BETWEEN b.purchase_date AND b.purchase_date + 29) AS burst
    FROM baskets b
)
SELECT customer_id, count(*) AS n_baskets, sum(n) / n_baskets AS avg_basket_lines,
       coalesce(sum(spend), 0) / n_baskets AS avg_basket_value, median(gap) AS median_gap_days,
       max(gap)::INT AS max_gap_days, max(burst)::BIGINT AS peak_30_day_lines
FROM spaced GROUP BY customer_id
"""

COHORT_VALUE_CURVES = f"""
WITH {LINES_CTE},
known AS (
    SELECT customer_id, price, date_trunc('month', purchase_date)::DATE AS month,
           min(month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM lines WHERE purchase_date <= '2020-09-22'
),
grid AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS n_customers,
           unnest(generate_series(0, datediff('month', cohort_month, DATE '2020-09-01')))::INT AS months_since
    FROM known GROUP BY cohort_month
)
SELECT g.cohort_month, months_since, n_customers, count(DISTINCT customer_id) AS n_active,
       coalesce(sum(price), 0) AS spend,
       sum(spend) OVER (PARTITION BY g.cohort_month ORDER BY months_since) / n_customers AS value_per_customer
FROM grid g LEFT JOIN known k
  ON g.cohort_month = k.cohort_month AND months_since = datediff('month', k.cohort_month, k.month)
GROUP BY g.cohort_month, months_since, n_customers
"""

LIFECYCLE_COUNTS = f"""
WITH {LINES_CTE},
standings AS (
    SELECT customer_id, day AS month_end, date_trunc('month', day)::DATE - 1 AS month_before,
           min(purchase_date) AS earliest, max(purchase_date) AS latest,
           max(purchase_date) FILTER (purchase_date < date_trunc('month', day)) AS latest_before
    FROM lines JOIN {MONTH_ENDS} ON purchase_date <= day GROUP BY ALL
)
SELECT month_end,
       CASE WHEN earliest > month_before THEN 'new'
            WHEN month_end - latest >= 84 THEN 'churned'
            WHEN month_before - latest_before >= 84 THEN 'reengaged'
            ELSE 'active' END AS state,
       count(*) AS n_customers
FROM standings GROUP BY ALL
"""

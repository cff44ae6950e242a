"""DuckDB SQL that fully recomputes the output tables of the maintenance jobs in ``upkeep``."""

from tillwise.plans.inputs_sql import (
    ALL_LINES_CTES,
    EVENTS_CTES,
    SEGMENTS_CTES,
    features,
    nearest,
)

_MONTH = "date_trunc('month', purchase_date)::DATE AS month_start"
_SPEND = "coalesce(sum(price) FILTER (NOT isnan(price)), 0) AS spend"

WRITE_HISTORY_BY_MONTH = f"""
SELECT {_MONTH}, count(*) AS n_lines, count(DISTINCT customer_id) AS n_customers, {_SPEND},
       min(purchase_date) AS first_date, max(purchase_date) AS last_date
FROM purchase_lines GROUP BY ALL
"""

APPEND_FEED_TO_HISTORY = f"""
WITH {EVENTS_CTES}
SELECT {_MONTH}, count(*) - count(event_id) AS n_before, count(event_id) AS n_added, count(*) AS n_lines, {_SPEND}
FROM (FROM purchase_lines UNION ALL BY NAME FROM feed_events) GROUP BY ALL
"""

ENCODE_CUSTOMER_KEYS = """
SELECT customer_id, row_number() OVER (ORDER BY customer_id) - 1 AS customer_code
FROM purchase_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

ENCODE_PURCHASE_LINES = """
SELECT if(customer_id IS NULL, NULL, dense_rank() OVER (ORDER BY customer_id NULLS LAST) - 1) AS customer_code,
       if(article_id IS NULL, NULL, dense_rank() OVER (ORDER BY article_id NULLS LAST) - 1) AS article_code,
       (purchase_date - DATE '2018-01-01')::INT AS day_offset, if(isnan(price), NULL, price) AS price
FROM purchase_lines
"""

EXTEND_CUSTOMER_KEYS = f"""
WITH {ALL_LINES_CTES},
queue AS (
    SELECT DISTINCT customer_id, false AS is_new, NULL::TIMESTAMP AS first_sent FROM lines
    UNION ALL
    SELECT customer_id, true, min(sent_at) FROM purchase_feed ANTI JOIN lines USING (customer_id)
    WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT customer_id, row_number() OVER (ORDER BY is_new, first_sent, customer_id) - 1 AS customer_code, is_new
FROM queue
"""


def customer_totals_sql(source: str) -> str:
    """Build a query for each customer's last purchase date and RFM metrics as of the end of the feed."""
    return f"""
    SELECT customer_id, max(purchase_date) AS last_date, (DATE '2020-12-15' - last_date)::INT AS recency,
           count(*) AS frequency, coalesce(sum(price), 0) AS monetary
    FROM {source} GROUP BY customer_id"""


RFM_INCREMENTAL_MERGE = f"WITH {ALL_LINES_CTES} {customer_totals_sql('all_lines')}"

# The current features of the customers who appear in the feed.
FEED_BUYER_FEATURES = features(
    "all_lines SEMI JOIN feed_lines USING (customer_id)", "DATE '2020-12-15'"
)

SEGMENTS_UPSERT = f"""
WITH {ALL_LINES_CTES}, {SEGMENTS_CTES}, fresh AS ({nearest(FEED_BUYER_FEATURES)})
SELECT customer_id, coalesce(fresh.cluster, kept.cluster) AS cluster, kept.cluster AS previous_cluster,
       coalesce(fresh.as_of, kept.as_of) AS scored_on,
       CASE WHEN kept.as_of IS NULL THEN 'inserted' WHEN fresh.as_of IS NULL THEN 'kept' ELSE 'updated' END AS outcome
FROM segments kept FULL JOIN fresh USING (customer_id)
"""

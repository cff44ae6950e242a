"""DuckDB reference query that recomputes the final lapse alerts from scratch."""

from tillwise.plans.inputs_sql import ALL_LINES_CTES

STREAM_LAPSES = f"""
WITH {ALL_LINES_CTES}
SELECT customer_id, purchase_date AS last_date, last_date + 84 AS lapsed_on,
       lead(purchase_date) OVER (PARTITION BY customer_id ORDER BY purchase_date) AS returned_on
FROM (SELECT DISTINCT customer_id, purchase_date FROM all_lines)
QUALIFY lapsed_on BETWEEN '2020-09-23' AND '2020-12-15' AND (returned_on IS NULL OR returned_on > lapsed_on)
"""

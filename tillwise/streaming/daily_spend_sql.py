"""DuckDB reference query that recomputes the final daily totals per segment from scratch."""

from tillwise.plans.inputs_sql import ALL_LINES_CTES, SEGMENTS_CTES

STREAM_SEGMENT_DAILY_SPEND = f"""
WITH {ALL_LINES_CTES}, {SEGMENTS_CTES}
SELECT purchase_date, coalesce(segment_name, 'N/A') AS segment_name, count(*) AS n_lines,
       coalesce(sum(price), 0) AS spend
FROM feed_events LEFT JOIN segments USING (customer_id)
WHERE sent_at::DATE - purchase_date <= 7 GROUP BY ALL
"""

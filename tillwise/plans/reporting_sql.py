"""DuckDB SQL implementations of the reporting jobs."""

from tillwise.plans.inputs_sql import (
    ERROR_METRICS,
    FORWARD_SCORES_CTE,
    HOLDOUT_PREDICTIONS_CTE,
    HISTOGRAM_CTES,
    LINES_CTE,
    PREDICTIONS_CTES,
    SEGMENT_FEATURES,
    SEGMENTS_CTES,
)

_MODELS_CTES = f"{LINES_CTE}, {SEGMENTS_CTES}, {PREDICTIONS_CTES}, named AS (SELECT customer_id, segment_name FROM segments)"

DASHBOARD_PANELS = f"""
WITH {_MODELS_CTES}, {HOLDOUT_PREDICTIONS_CTE}, {HISTOGRAM_CTES}, metrics AS (SELECT {ERROR_METRICS} FROM held_out)
SELECT 'sizes' AS panel, segment_name AS item, 'customers' AS measure, count(*)::DOUBLE AS figure
FROM segments GROUP BY segment_name
UNION ALL SELECT 'models', 'Linear Regression', 'rmse', round_even(rmse, 3) FROM metrics
UNION ALL SELECT 'models', 'Linear Regression', 'r2', round_even(r2, 3) FROM metrics
UNION ALL SELECT 'histogram', bin::VARCHAR, 'customers', n_customers FROM spread
""" + "".join(
    f"UNION ALL SELECT 'profiles', segment_name, '{name}', round_even(avg({name}), 1) FROM segments GROUP BY ALL\n"
    for name in SEGMENT_FEATURES
)

CUSTOMER_LOOKUP = f"""
WITH {_MODELS_CTES}
SELECT request_id, customer_id, coalesce(segment_name, 'N/A') AS segment_name, recency, frequency, predicted_ltv,
       printf('$%.2f', predicted_ltv) AS predicted_text
FROM lookup_requests JOIN predictions USING (customer_id) LEFT JOIN named USING (customer_id)
"""

SEGMENT_VALUE_REPORT = f"""
WITH {_MODELS_CTES}
SELECT segment_name, count(*) AS n_customers, sum(predicted_ltv) AS predicted_total,
       sum(future_spend) AS actual_total, sqrt(avg(pow(predicted_ltv - future_spend, 2))) AS rmse,
       predicted_total / nullif(sum(predicted_total) OVER (), 0) AS predicted_share
FROM predictions JOIN named USING (customer_id) GROUP BY segment_name
"""

TOP_CUSTOMERS_PER_SEGMENT = f"""
WITH {_MODELS_CTES}, {FORWARD_SCORES_CTE}
SELECT segment_name, row_number() OVER best_first::INT AS list_rank, customer_id, predicted_ltv
FROM scores JOIN named USING (customer_id)
WINDOW best_first AS (PARTITION BY segment_name ORDER BY round_even(predicted_ltv, 2) DESC, customer_id)
QUALIFY list_rank <= 100
"""

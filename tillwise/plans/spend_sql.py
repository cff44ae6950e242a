"""DuckDB SQL implementations of the spend jobs based on the linear model."""

from tillwise.plans.inputs_sql import (
    ERROR_METRICS,
    FORWARD_SCORES_CTE,
    HOLDOUT_PREDICTIONS_CTE,
    HISTOGRAM_CTES,
    IS_TEST,
    LINES_CTE,
    PREDICTION_EXPR,
    PREDICTIONS_CTES,
    SPEND_FEATURES,
    features_as_of_sql,
    least_squares_sql,
    nearest,
    training_tables_sql,
)

_FEATURES = ", ".join(SPEND_FEATURES)
_BUYERS_CTES = f"{LINES_CTE}, buyers AS (SELECT DISTINCT customer_id FROM lines WHERE purchase_date <= '2020-06-30')"

LTV_TRAINING_TABLE = f"WITH {LINES_CTE}, {PREDICTIONS_CTES} SELECT customer_id, {_FEATURES}, future_spend FROM training"

HOLDOUT_SPLIT = (
    f"WITH {_BUYERS_CTES} SELECT customer_id, {IS_TEST} AS is_test FROM buyers"
)

HOLDOUT_SPLIT_EXACT_SIZE = f"""
WITH {_BUYERS_CTES}
SELECT customer_id, row_number() OVER by_digest <= ceil(count(*) OVER () / 5) AS is_test
FROM buyers WINDOW by_digest AS (ORDER BY md5('42:split:' || customer_id), customer_id)
"""

LTV_LINEAR_MODEL = f"""
WITH {LINES_CTE}, {PREDICTIONS_CTES}
SELECT 'intercept' AS term, intercept AS coefficient, NULL::DOUBLE AS effect_per_deviation FROM model
""" + "".join(
    f"UNION ALL SELECT '{x}', b_{x}, b_{x} * sqrt(var_{x}) FROM model\n"
    for x in SPEND_FEATURES
)

LTV_LINEAR_PREDICTIONS = f"""
WITH {LINES_CTE}, {PREDICTIONS_CTES} SELECT customer_id, {_FEATURES}, future_spend, predicted_ltv FROM predictions
"""

LTV_FORWARD_SCORES = f"""
WITH {LINES_CTE}, {PREDICTIONS_CTES}, {FORWARD_SCORES_CTE} SELECT customer_id, {_FEATURES}, predicted_ltv FROM scores
"""

LTV_FEATURE_DRIFT = f"""
WITH {LINES_CTE},
customers AS ({features_as_of_sql("(SELECT unnest([DATE '2020-06-30', DATE '2020-09-22']) AS day)")}),
readings AS (
    SELECT as_of = '2020-06-30' AS is_before, feature, value, round_even(value, 2) AS rounded
    FROM (SELECT as_of, COLUMNS({list(SPEND_FEATURES)})::DOUBLE FROM customers)
    UNPIVOT (value FOR feature IN ({_FEATURES}))
),
ranked AS (
    SELECT *, if(is_before, 1 + 10 * (rank() OVER (side ORDER BY rounded) - 1) // count(*) OVER side, 1) AS own_band
    FROM readings WINDOW side AS (PARTITION BY feature, is_before)
),
banded AS (SELECT *, max(own_band) OVER (PARTITION BY feature ORDER BY rounded) AS band FROM ranked),
shares AS (
    SELECT feature, count(*) FILTER (is_before) + 0.5e0 AS a, count(*) FILTER (NOT is_before) + 0.5e0 AS b,
           a / sum(a) OVER (PARTITION BY feature) AS p, b / sum(b) OVER (PARTITION BY feature) AS q
    FROM banded GROUP BY feature, band
)
SELECT feature, avg(value) FILTER (is_before) AS mean_before, avg(value) FILTER (NOT is_before) AS mean_after,
       (SELECT sum((q - p) * ln(q / p)) FROM shares s WHERE s.feature = r.feature) AS stability_index
FROM readings r GROUP BY feature
"""

LTV_ROLLING_BACKTEST = f"""
WITH {LINES_CTE},
cutoffs AS (SELECT DATE '2020-06-30' - 84 * i::INT AS day, i FROM range(7) steps(i)),
periods AS ({training_tables_sql("cutoffs")}),
forecasts AS (
    SELECT as_of, 'Linear Regression' AS model, future_spend, {PREDICTION_EXPR} AS predicted_ltv
    FROM periods LEFT JOIN ({least_squares_sql("periods", "as_of")}) ON grp = as_of - 84
    UNION ALL
    SELECT as_of, 'Last Period', future_spend, last_spend FROM periods
)
SELECT day AS cutoff, m.model, count(future_spend) AS n_customers, {ERROR_METRICS}
FROM cutoffs CROSS JOIN unnest(['Linear Regression', 'Last Period']) m(model)
LEFT JOIN forecasts f ON as_of = day AND f.model = m.model
WHERE i < 6 GROUP BY ALL
"""

LTV_PER_SEGMENT_MODELS = f"""
WITH {LINES_CTE}, {PREDICTIONS_CTES}, clustered AS ({nearest("FROM training")})
SELECT customer_id, cluster, future_spend, {PREDICTION_EXPR} AS predicted_ltv
FROM clustered JOIN ({least_squares_sql("clustered", "cluster")}) ON grp = cluster
"""

LTV_HISTOGRAM = f"WITH {LINES_CTE}, {PREDICTIONS_CTES}, {HISTOGRAM_CTES} FROM spread"

LTV_DECILE_GAINS = f"""
WITH {LINES_CTE}, {PREDICTIONS_CTES}, {HOLDOUT_PREDICTIONS_CTE},
ranked AS (
    SELECT *, row_number() OVER (ORDER BY round_even(predicted_ltv, 2) DESC, customer_id) - 1 AS i,
           (1 + 10 * i // count(*) OVER ())::INT AS decile
    FROM held_out
)
SELECT decile, count(*) AS n_customers, avg(predicted_ltv) AS avg_predicted, avg(future_spend) AS avg_actual,
       sum(sum(future_spend)) OVER (ORDER BY decile) / nullif(sum(sum(future_spend)) OVER (), 0) AS cumulative_share
FROM ranked GROUP BY decile
"""

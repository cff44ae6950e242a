"""DuckDB common table expressions (CTEs) shared by the jobs' SQL implementations.

They favour readability over performance and share no code with the Spark jobs.
"""

SPEND_FEATURES = ("recency", "frequency", "monetary", "category_diversity")
SEGMENT_FEATURES = (*SPEND_FEATURES, "avg_transaction_value")

# Purchase lines from the history, the feed and their union. Null customer IDs are dropped; NaN prices become null.
LINES_CTE = """
lines AS (
    SELECT * REPLACE (CASE WHEN NOT isnan(price) THEN price END AS price)
    FROM purchase_lines WHERE customer_id IS NOT NULL
)"""
EVENTS_CTES = """
feed_events AS (SELECT DISTINCT * REPLACE (CASE WHEN NOT isnan(price) THEN price END AS price) FROM purchase_feed),
feed_lines AS (SELECT * EXCLUDE (event_id, sent_at) FROM feed_events WHERE customer_id IS NOT NULL)"""
ALL_LINES_CTES = f"{LINES_CTE}, {EVENTS_CTES}, all_lines AS (FROM lines UNION ALL BY NAME FROM feed_lines)"

IS_TEST = (
    "('0x' || left(md5('42:split:' || customer_id), 8))::BIGINT / 4294967296 < 0.2"
)

MONTH_ENDS = "(SELECT last_day(DATE '2018-09-01' + INTERVAL (i) MONTH) AS day FROM range(24) months(i))"


def features(lines: str, as_of: str) -> str:
    """Build a query for the five features per customer, with their reference date in the ``as_of`` column."""
    return f"""
    SELECT customer_id, {as_of} AS as_of, min({as_of} - purchase_date)::INT AS recency, count(*) AS frequency,
           coalesce(sum(price), 0) AS monetary, count(DISTINCT category) AS category_diversity,
           coalesce(avg(price), 0) AS avg_transaction_value
    FROM {lines} GROUP BY ALL"""


def features_as_of_sql(snapshot_dates: str) -> str:
    """Build a query for point-in-time features on each ``day`` in ``snapshot_dates``."""
    return features(
        f"lines JOIN {snapshot_dates} days ON purchase_date <= days.day", "days.day"
    )


def scaled_distance_sql(point: str, centroid: str, scales: str) -> str:
    """Build an expression for the squared Euclidean distance between two rows' scaled features."""
    return " + ".join(
        f"pow(({point}.{name} - {centroid}.{name}) / coalesce(nullif({scales}.{name}_scale, 0), 1), 2)"
        for name in SEGMENT_FEATURES
    )


def nearest(customers: str, centroids: str = "segment_centroids") -> str:
    """Build a query that adds the nearest cluster and its squared distance to rows from :func:`features`."""
    return f"""
    SELECT f.*, c.cluster_id AS cluster, {scaled_distance_sql("f", "c", "c")} AS squared_distance
    FROM ({customers}) f, {centroids} c
    QUALIFY row_number() OVER (PARTITION BY customer_id, as_of ORDER BY squared_distance, cluster) = 1"""


def training_tables_sql(cutoffs: str) -> str:
    """Build a query for the features at each cutoff ``day``, with spend over the next and trailing 84 days."""
    spend_sql = "SELECT coalesce(sum(price), 0) FROM lines l WHERE l.customer_id = f.customer_id AND purchase_date"
    return f"""
    SELECT f.*, ({spend_sql} BETWEEN as_of + 1 AND as_of + 84) AS future_spend,
           ({spend_sql} BETWEEN as_of - 83 AND as_of) AS last_spend
    FROM ({features_as_of_sql(cutoffs)}) f"""


def least_squares_sql(relation: str, group_key: str = "0") -> str:
    """Build a least-squares fit of ``future_spend`` per ``group_key`` by Gauss-Jordan elimination on the covariances.

    The query returns ``grp``, ``intercept``, and ``b_<feature>`` and ``var_<feature>`` for each spend feature.
    A feature that is collinear with earlier features gets a coefficient of 0.
    """
    columns = (*SPEND_FEATURES, "future_spend")
    indices = [
        (row, column)
        for row in range(len(SPEND_FEATURES))
        for column in range(len(columns))
    ]
    passthrough_columns = ", ".join(
        ["grp", *(f"mean_{name}, var_{name}" for name in columns)]
    )
    moments = ", ".join(
        f"avg({name}) AS mean_{name}, var_pop({name}) AS var_{name}" for name in columns
    )
    covariances = ", ".join(
        f"covar_pop({columns[i]}, {columns[j]}) AS s0_{i}{j}" for i, j in indices
    )
    query = f"SELECT {group_key} AS grp, {moments}, {covariances} FROM {relation} GROUP BY ALL"
    for p, name in enumerate(SPEND_FEATURES):
        ratio = f"if(s{p}_{p}{p} > 1e-10 * var_{name}, s{p}_{p}{{}} / s{p}_{p}{p}, 0)".format
        eliminated = ", ".join(
            f"{ratio(j) if i == p else f's{p}_{i}{j} - s{p}_{i}{p} * {ratio(j)}'} AS s{p + 1}_{i}{j}"
            for i, j in indices
        )
        query = f"WITH step{p} AS MATERIALIZED ({query}) SELECT {passthrough_columns}, {eliminated} FROM step{p}"
    coefficients = ", ".join(
        f"s4_{i}4 AS b_{name}" for i, name in enumerate(SPEND_FEATURES)
    )
    mean_terms = " + ".join(f"b_{name} * mean_{name}" for name in SPEND_FEATURES)
    return f"SELECT {passthrough_columns}, {coefficients}, mean_future_spend - ({mean_terms}) AS intercept FROM ({query})"


PREDICTION_EXPR = " + ".join(
    ["intercept", *(f"b_{name} * {name}" for name in SPEND_FEATURES)]
)

ERROR_METRICS = """
    sqrt(avg(pow(future_spend - predicted_ltv, 2))) AS rmse,
    1 - avg(pow(future_spend - predicted_ltv, 2)) / nullif(var_pop(future_spend), 0) AS r2"""

# These CTEs require ``lines`` to be defined earlier in the WITH clause.
SEGMENTS_CTES = f"""
features AS ({features("lines", "DATE '2020-09-22'")}),
clustered AS ({nearest("FROM features")}),
names AS (
    SELECT cluster, row_number() OVER (ORDER BY avg(monetary) DESC, cluster)::INT AS spend_rank,
           coalesce(
               ['Loyal High-Spenders', 'Category Loyalists', 'Seasonal Bargain Hunters', 'One-Time Buyers'][spend_rank],
               'Segment ' || cluster
           ) AS segment_name
    FROM clustered GROUP BY cluster
),
segments AS (FROM clustered JOIN names USING (cluster))"""

PREDICTIONS_CTES = f"""
training AS ({training_tables_sql("(SELECT DATE '2020-06-30' AS day)")}),
model AS ({least_squares_sql("training")}),
predictions AS (SELECT training.*, {PREDICTION_EXPR} AS predicted_ltv FROM training, model)"""

# These CTEs require PREDICTIONS_CTES earlier in the WITH clause.
FORWARD_SCORES_CTE = f"""
scores AS (
    SELECT f.*, {PREDICTION_EXPR} AS predicted_ltv FROM ({features_as_of_sql("(SELECT DATE '2020-09-22' AS day)")}) f, model
)"""
HOLDOUT_PREDICTIONS_CTE = f"""
held_out AS (
    SELECT training.*, {PREDICTION_EXPR} AS predicted_ltv
    FROM training, ({least_squares_sql(f"(FROM training WHERE NOT ({IS_TEST}))")}) WHERE {IS_TEST}
)"""
HISTOGRAM_CTES = """
extremes AS (SELECT min(predicted_ltv) AS low, max(predicted_ltv) AS high FROM predictions),
bins AS (
    SELECT bin::INT AS bin, bin = 40 OR low = high AS is_last,
           low + (bin - 1) * ((high - low) / 40) AS lower_edge, low + bin * ((high - low) / 40) AS upper_edge
    FROM extremes, range(1, 41) numbers(bin) WHERE low < high OR (low = high AND bin = 1)
),
spread AS (
    SELECT bin, lower_edge, upper_edge, count(predicted_ltv) AS n_customers
    FROM bins LEFT JOIN predictions ON predicted_ltv >= lower_edge AND (predicted_ltv < upper_edge OR is_last)
    GROUP BY ALL
)"""

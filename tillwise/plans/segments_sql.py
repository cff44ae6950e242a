"""DuckDB SQL implementations of the jobs that apply the stored segment model and profile its segments."""

from tillwise.plans.inputs_sql import (
    EVENTS_CTES,
    LINES_CTE,
    MONTH_ENDS,
    SEGMENT_FEATURES,
    SEGMENTS_CTES,
    features_as_of_sql,
    nearest,
    scaled_distance_sql,
)

_FEATURE_MEANS = ", ".join(f"avg({name}) AS {name}" for name in SEGMENT_FEATURES)
_MONTHLY_CTES = f"{LINES_CTE}, monthly AS ({nearest(features_as_of_sql(MONTH_ENDS))})"

ASSIGN_SEGMENTS = f"""
WITH {LINES_CTE}, {SEGMENTS_CTES}
SELECT customer_id, {", ".join(SEGMENT_FEATURES)}, cluster, squared_distance, segment_name FROM segments
"""

SEGMENT_PROFILE = f"""
WITH {LINES_CTE}, {SEGMENTS_CTES}
SELECT cluster, segment_name, spend_rank, count(*) AS n_customers,
       n_customers / (SELECT count(*) FROM segments) AS share, {_FEATURE_MEANS}
FROM segments GROUP BY cluster, segment_name, spend_rank
"""

SEGMENT_SIZES = f"SELECT segment_name, n_customers, share FROM ({SEGMENT_PROFILE}) ORDER BY 2 DESC, 1"

SEGMENT_TRANSITIONS = f"""
WITH {_MONTHLY_CTES}
SELECT a.as_of AS from_date, a.cluster AS from_cluster, b.cluster AS to_cluster, count(*) AS n_customers,
       n_customers / sum(n_customers) OVER (PARTITION BY from_date, from_cluster) AS share
FROM monthly a JOIN monthly b ON a.customer_id = b.customer_id AND b.as_of = last_day(a.as_of + INTERVAL 3 MONTH)
WHERE month(a.as_of) % 3 = 0 GROUP BY a.as_of, a.cluster, b.cluster
"""

SEGMENT_HISTORY = f"""
WITH {_MONTHLY_CTES},
runs AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY as_of)
            - row_number() OVER (PARTITION BY customer_id, cluster ORDER BY as_of) AS run
    FROM monthly
)
SELECT customer_id, min(as_of) AS valid_from, nullif(last_day(max(as_of) + 1), '2020-09-30') AS valid_to,
       cluster, count(*)::INT AS n_months
FROM runs GROUP BY customer_id, cluster, run
"""

_SEGMENT_PURCHASES_CTES = f"""{LINES_CTE}, {SEGMENTS_CTES},
bought AS (SELECT customer_id, cluster, category FROM lines JOIN segments USING (customer_id) WHERE category NOTNULL)"""

SEGMENT_CATEGORY_AFFINITY = f"""
WITH {_SEGMENT_PURCHASES_CTES}
SELECT cluster, category, count(*) AS n_lines, count(DISTINCT customer_id) AS n_buyers,
       n_lines / sum(n_lines) OVER (PARTITION BY cluster) AS share,
       share / (sum(n_lines) OVER (PARTITION BY category) / sum(n_lines) OVER ()) AS lift
FROM bought GROUP BY cluster, category
"""

SEGMENT_CATEGORY_RECOMMENDATIONS = f"""
WITH {_SEGMENT_PURCHASES_CTES},
popularity AS (
    SELECT cluster, category,
           count(DISTINCT customer_id) / (SELECT count(*) FROM segments s WHERE s.cluster = b.cluster) AS buyer_share
    FROM bought b GROUP BY cluster, category
)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY buyer_share DESC, category)::INT AS pick_rank,
       cluster, category, buyer_share
FROM segments JOIN popularity USING (cluster) ANTI JOIN bought USING (customer_id, category)
QUALIFY pick_rank <= 3
"""

SEGMENT_DEMOGRAPHICS = f"""
WITH {LINES_CTE}, {SEGMENTS_CTES},
people AS (
    SELECT customer_id, max(age) FILTER (age BETWEEN 0 AND 119) // 10 * 10 AS decade,
           min(nullif(
               translate(trim(club_member_status, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), ''
           )) AS membership
    FROM customer_list GROUP BY customer_id
)
SELECT cluster, coalesce(decade || '-' || (decade + 9), 'unknown') AS age_band,
       coalesce(membership, 'UNKNOWN') AS status, count(*) AS n_customers, avg(monetary) AS avg_monetary
FROM segments LEFT JOIN people USING (customer_id) GROUP BY ALL
"""

SEGMENT_ARCHETYPE_AGREEMENT = f"""
WITH {LINES_CTE}, {SEGMENTS_CTES},
cells AS (
    SELECT cluster, archetype, count(*) AS n FROM segments JOIN customer_archetypes USING (customer_id) GROUP BY ALL
),
clusters AS (SELECT sum(n) AS n, max(n) AS largest FROM cells GROUP BY cluster),
archetypes AS (SELECT sum(n) AS n FROM cells GROUP BY archetype),
pairs AS (
    SELECT coalesce(sum(n), 0)::BIGINT AS n_customers, sum(n * (n - 1) / 2) AS s,
           (SELECT sum(n * (n - 1) / 2) FROM clusters) AS a, (SELECT sum(n * (n - 1) / 2) FROM archetypes) AS b
    FROM cells
)
SELECT n_customers, (SELECT sum(largest) FROM clusters) / n_customers AS purity,
       (s - e) / nullif((a + b) / 2 - e, 0) AS adjusted_rand
FROM (SELECT *, a * b / nullif(n_customers * (n_customers - 1) / 2, 0) AS e FROM pairs)
"""

PROFILE_BASED_NAMES = f"""
WITH {LINES_CTE}, {SEGMENTS_CTES},
profiles AS (SELECT cluster, {_FEATURE_MEANS} FROM segments GROUP BY cluster),
prototypes AS (SELECT archetype, {_FEATURE_MEANS} FROM segments JOIN customer_archetypes USING (customer_id) GROUP BY archetype)
SELECT cluster, archetype, {scaled_distance_sql("p", "q", "c")} AS squared_distance
FROM profiles p JOIN segment_centroids c ON cluster = cluster_id LEFT JOIN prototypes q ON true
QUALIFY row_number() OVER (PARTITION BY cluster ORDER BY squared_distance, archetype) = 1
"""

SEGMENT_AB_TEST = f"""
WITH {LINES_CTE}, {EVENTS_CTES}, {SEGMENTS_CTES},
arms AS (
    SELECT cluster, segment_name,
           ntile(2) OVER (PARTITION BY cluster ORDER BY md5('42:arm:' || customer_id), customer_id) AS arm,
           (SELECT coalesce(sum(price), 0) FROM feed_lines f
            WHERE f.customer_id = s.customer_id AND purchase_date BETWEEN '2020-09-23' AND '2020-12-15') AS outcome
    FROM segments s
),
measured AS (
    SELECT cluster, segment_name, arm, count(*) AS n, avg(outcome) AS mean, var_samp(outcome) / count(*) AS spread
    FROM arms GROUP BY ALL
)
SELECT t.cluster, t.segment_name, t.n AS n_treated, coalesce(c.n, 0) AS n_control, t.mean AS mean_treated,
       c.mean AS mean_control, t.mean - c.mean AS difference, sqrt(t.spread + c.spread) AS standard_error,
       abs(difference) > 1.96 * standard_error AS significant
FROM measured t LEFT JOIN measured c ON t.cluster = c.cluster AND c.arm = 2 WHERE t.arm = 1
"""

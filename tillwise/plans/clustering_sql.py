"""DuckDB reference queries for the clustering jobs with a unique expected result."""

from tillwise.plans.inputs_sql import (
    LINES_CTE,
    SEGMENT_FEATURES,
    SEGMENTS_CTES,
    nearest,
)

_Z_SCORES = ", ".join(
    f"coalesce(({name} - avg({name}) OVER ()) / nullif(stddev_pop({name}) OVER (), 0), 0) AS z_{name}"
    for name in SEGMENT_FEATURES
)
_POINTS_CTES = f"{LINES_CTE}, {SEGMENTS_CTES}, points AS (SELECT customer_id, cluster, {_Z_SCORES} FROM clustered)"
_SQUARED_DISTANCE = " + ".join(
    f"pow(p.z_{name} - q.z_{name}, 2)" for name in SEGMENT_FEATURES
)

STANDARDIZED_FEATURES = f"WITH {_POINTS_CTES} SELECT * EXCLUDE (cluster) FROM points"


def _silhouette_sql(points_table: str, distance_expr: str) -> str:
    """Build CTEs that compute each point's silhouette score from all pairwise distances."""
    return f"""
    means AS (
        SELECT p.customer_id, p.cluster, q.cluster AS other,
               avg({distance_expr}) FILTER (p.customer_id <> q.customer_id) AS distance
        FROM {points_table} p, {points_table} q GROUP BY ALL
    ),
    scores AS (
        SELECT customer_id, cluster, min(distance) FILTER (other = cluster) AS a,
               min(distance) FILTER (other <> cluster) AS b,
               CASE WHEN b IS NOT NULL THEN coalesce((b - a) / nullif(greatest(a, b), 0), 0) END AS score
        FROM means GROUP BY customer_id, cluster
    )"""


SILHOUETTE_SAMPLED = f"""
WITH {_POINTS_CTES},
sampled AS (FROM points ORDER BY md5('42:sample:' || customer_id), customer_id LIMIT 10000),
{_silhouette_sql("sampled", f"sqrt({_SQUARED_DISTANCE})")}
SELECT count(*) AS n_sampled, count(DISTINCT cluster) AS n_clusters, avg(score) AS silhouette FROM scores
"""

SILHOUETTE_SQUARED = f"""
WITH {_POINTS_CTES}, {_silhouette_sql("points", _SQUARED_DISTANCE)}
SELECT cluster, count(*) AS n_customers, avg(score) AS cluster_silhouette,
       (SELECT avg(score) FROM scores) AS overall_silhouette
FROM scores GROUP BY cluster
"""


def _lloyd_step_sql(step: int) -> str:
    updated_columns = ", ".join(
        f"coalesce(m.{name}, c.{name}) AS {name}, c.{name}_scale"
        for name in SEGMENT_FEATURES
    )
    mean_columns = ", ".join(f"avg({name}) AS {name}" for name in SEGMENT_FEATURES)
    return f"""
    centres{step + 1} AS MATERIALIZED (
        SELECT cluster_id, {updated_columns}, coalesce(m.size, 0) AS n_customers
        FROM centres{step} c LEFT JOIN (
            SELECT cluster, count(*) AS size, {mean_columns}
            FROM ({nearest("FROM features", f"centres{step}")}) GROUP BY cluster
        ) m ON cluster = cluster_id
    )"""


KMEANS_WARM_START = f"""
WITH {LINES_CTE}, {SEGMENTS_CTES}, centres0 AS (FROM segment_centroids), {", ".join(map(_lloyd_step_sql, range(10)))}
SELECT cluster_id AS cluster, {", ".join(SEGMENT_FEATURES)}, n_customers FROM centres10
"""

NEAREST_CENTROID_VECTORS = """
WITH valid AS (
    FROM embeddings WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
),
elements AS (SELECT vec_id, label, unnest(embedding)::DOUBLE AS x, unnest(range(64)) AS axis FROM valid),
centres AS (SELECT label, axis, avg(x) AS x FROM elements WHERE label IS NOT NULL GROUP BY ALL)
SELECT vec_id, c.label AS nearest_label, sum(pow(e.x - c.x, 2)) AS squared_distance
FROM elements e LEFT JOIN centres c USING (axis) GROUP BY vec_id, c.label
QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY squared_distance, nearest_label) = 1
"""

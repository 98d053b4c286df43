"""DuckDB reference queries for the reproducible fitting and analysis jobs."""

from glyphmeans.plans.common_sql import (
    UNNEST_PIXELS,
    TASK_IMAGES_CTES,
    build_silhouette_ctes,
    sq_dist,
)


def _build_nearest_centre_cte(step: int) -> str:
    return f"""
nearest_{step} AS MATERIALIZED (
    SELECT task, k, point, cluster, {sq_dist("features", "centre")} AS sq_dist
    FROM scaled JOIN centres_{step} USING (task)
    QUALIFY row_number() OVER (PARTITION BY task, k, point ORDER BY sq_dist, cluster) = 1)"""


def _build_iteration_ctes(step: int) -> str:
    return f"""{_build_nearest_centre_cte(step)},
centres_{step + 1} AS MATERIALIZED (
    SELECT task, k, cluster, list(mean::DOUBLE ORDER BY dim) AS centre
    FROM (SELECT task, k, cluster, dim, sum(value::BIGINT) // count(*) AS mean
          FROM nearest_{step} JOIN pixels USING (task, point) GROUP BY ALL)
    GROUP BY ALL)"""


def _build_fit_ctes(tasks: str, ks: str) -> str:
    """Build ``centres_5`` and ``assigned``: five iterations seeded with the lowest-id images."""
    return f"""{TASK_IMAGES_CTES},
scaled AS MATERIALIZED (
    SELECT task, point, image_id, label,
        list_transform(features, lambda x: floor(1000 * x + 0.5)) AS features,
        (row_number() OVER (PARTITION BY task ORDER BY image_id) - 1)::INT AS place
    FROM task_images WHERE split = 'train' AND task IN ({tasks})),
pixels AS MATERIALIZED (SELECT task, point, {UNNEST_PIXELS} FROM scaled),
centres_0 AS (
    SELECT task, k::INT AS k, place AS cluster, features AS centre
    FROM (SELECT *, unnest({ks}) AS k FROM scaled) WHERE place < k),
{",".join(map(_build_iteration_ctes, range(5)))}, {_build_nearest_centre_cte(5)},
assigned AS (SELECT * FROM nearest_5 JOIN scaled USING (task, point))"""


REPRODUCIBLE_CENTRES = f"""
WITH {_build_fit_ctes("'four'", "[4]")}
SELECT cluster, dim, value / 1000 AS value,
    (SELECT count(*) FROM nearest_5 WHERE nearest_5.cluster = final.cluster) AS n
FROM (SELECT cluster, {UNNEST_PIXELS} FROM (SELECT cluster, centre AS features FROM centres_5)) AS final
"""

REPRODUCIBLE_SCORES = f"""
WITH {_build_fit_ctes("'four'", "range(2, 11)")}, {build_silhouette_ctes(["k"])}
SELECT k, count(DISTINCT cluster)::INT AS n_clusters,
    sum(sq_dist::HUGEINT) / 1000000 AS wssse, avg(silhouette) AS silhouette
FROM scored JOIN nearest_5 USING (k, point, cluster) GROUP BY k
"""

REPRODUCIBLE_BEST_CLUSTERS = f"""
WITH {_build_fit_ctes("'two', 'four'", "range(2, 11)")}, {build_silhouette_ctes(["task", "k"])},
scores AS (SELECT task, k, avg(silhouette) AS silhouette FROM scored GROUP BY ALL),
best AS (
    SELECT * FROM scores WHERE silhouette IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY task ORDER BY round(silhouette, 9) DESC, k) = 1),
cells AS (SELECT task, k, cluster, label, count(*) AS size FROM assigned GROUP BY ALL)
SELECT task, cluster, k, silhouette, sum(size)::BIGINT AS n,
    first(label ORDER BY size DESC, label) AS majority_label, max(size) / sum(size) AS purity
FROM cells JOIN best USING (task, k) GROUP BY ALL
"""

"""DuckDB reference queries for the evaluation jobs."""

from glyphmeans.plans.common_sql import (
    UNNEST_PIXELS,
    TASK_IMAGES_CTES,
    build_assignment_ctes,
    build_silhouette_ctes,
)

_TASKS_TWO_AND_FOUR_CTES = build_assignment_ctes(
    "split = 'train'", "task IN ('two', 'four')"
)
_TASK_FOUR_CTES = build_assignment_ctes("split = 'train'", "task = 'four'")
_ORDER_BY_SILHOUETTE = "ORDER BY round(silhouette, 9) DESC NULLS LAST, k"

NEAREST_CENTRES = f"""
WITH {build_assignment_ctes("true", "task = 'ten'")}
SELECT k, split, image_id, label, cluster, sq_dist FROM assigned
"""

MEAN_SILHOUETTES = f"""
WITH {_TASKS_TWO_AND_FOUR_CTES}, {build_silhouette_ctes(["task", "k"])}
SELECT task, k, count(*) AS n, count(DISTINCT cluster)::INT AS n_clusters,
    avg(silhouette) AS silhouette
FROM scored GROUP BY ALL
"""

BEST_AND_RUNNER_UP = f"""
SELECT task, k, silhouette,
    lead(k) OVER ranking AS next_k, lead(silhouette) OVER ranking AS next_silhouette
FROM ({MEAN_SILHOUETTES}) WHERE silhouette IS NOT NULL
WINDOW ranking AS (PARTITION BY task {_ORDER_BY_SILHOUETTE})
QUALIFY row_number() OVER ranking = 1
"""

IMAGE_SILHOUETTES = f"""
WITH {build_assignment_ctes("split = 'train'", "task = 'four' AND k = 4")}, {build_silhouette_ctes(["k"])}
SELECT image_id, label, cluster, neighbour, a, b, silhouette FROM scored
"""

CLUSTER_SILHOUETTES = f"""
WITH {_TASK_FOUR_CTES}, {build_silhouette_ctes(["k"])}
SELECT k, cluster, count(*) AS n, avg(silhouette) AS mean_silhouette,
    min(silhouette) AS min_silhouette, count(*) FILTER (silhouette < 0) AS n_negative
FROM scored WHERE silhouette IS NOT NULL GROUP BY ALL
"""

CLASS_SILHOUETTES = f"""
WITH {TASK_IMAGES_CTES},
assigned AS (SELECT *, label AS cluster FROM task_images WHERE label BETWEEN 0 AND 9),
{build_silhouette_ctes(["task"])}
SELECT task, count(point) AS n, count(DISTINCT label)::INT AS n_classes,
    avg(silhouette) AS silhouette
FROM (VALUES ('two'), ('four'), ('ten')) AS tasks(task) LEFT JOIN scored USING (task) GROUP BY task
"""

ELBOW_CURVE = f"""
WITH {_TASK_FOUR_CTES},
costs AS (SELECT k, count(*) AS n, sum(sq_dist) AS wssse FROM assigned GROUP BY k)
SELECT *, 1 - wssse / nullif(lag(wssse) OVER (ORDER BY k), 0) AS relative_drop FROM costs
"""

DISPERSION_INDICES = f"""
WITH {_TASK_FOUR_CTES},
pixel_means AS (
    SELECT k, cluster, dim, avg(value) AS mean FROM (SELECT k, cluster, {UNNEST_PIXELS} FROM assigned)
    GROUP BY GROUPING SETS ((k, cluster, dim), (k, dim))),
means AS (SELECT k, cluster, list(mean ORDER BY dim) AS mean FROM pixel_means GROUP BY ALL),
sizes AS (
    SELECT k, cluster, count(*) AS n, sum(list_distance(features, mean) ** 2) AS inside,
        avg(list_distance(features, mean)) AS spread
    FROM assigned JOIN means USING (k, cluster) GROUP BY ALL),
clusters AS (SELECT * FROM sizes JOIN means USING (k, cluster)),
terms AS (
    SELECT c.k, c.n, c.inside, c.n * list_distance(c.mean, overall.mean) ** 2 AS apart,
        (SELECT max((c.spread + o.spread) / list_distance(c.mean, o.mean)) FROM clusters o
         WHERE o.k = c.k AND o.cluster <> c.cluster) AS worst
    FROM clusters c JOIN means overall ON overall.k = c.k AND overall.cluster IS NULL)
SELECT k, sum(terms.n)::BIGINT AS n, count(*)::INT AS n_clusters,
    sum(apart) / nullif(count(*) - 1, 0)
        / nullif(sum(inside) / nullif(sum(terms.n) - count(*), 0), 0) AS calinski_harabasz,
    avg(worst) AS davies_bouldin
FROM terms GROUP BY k
"""

AGREEMENT_WITH_LABELS = f"""
WITH {_TASK_FOUR_CTES},
cells AS (SELECT k, cluster, label, count(*) AS n FROM assigned GROUP BY ALL),
totals AS (SELECT k, count(*) AS total FROM assigned GROUP BY k),
margins AS (
    SELECT k, grouping(cluster, label) AS kind, sum(n) AS size, max(n) AS largest FROM cells
    GROUP BY GROUPING SETS ((k, cluster, label), (k, cluster), (k, label))),
measures AS (
    SELECT k, total, kind, sum(largest) AS largest, sum(size * (size - 1) / 2) AS pairs,
        sum(size / total * ln(total / size)) AS entropy
    FROM margins JOIN totals USING (k) GROUP BY ALL),
joined AS (
    SELECT k, total, c.largest, x.pairs AS together, (c.pairs + l.pairs) / 2 AS most,
        c.pairs * l.pairs / nullif(total * (total - 1) / 2, 0) AS by_chance,
        c.entropy + l.entropy AS entropies, x.entropy AS joint_entropy
    FROM measures x JOIN measures c USING (k, total) JOIN measures l USING (k, total)
    WHERE x.kind = 0 AND c.kind = 1 AND l.kind = 2)
SELECT k, total AS n, largest / total AS purity,
    coalesce((together - by_chance) / nullif(most - by_chance, 0), 1) AS ari,
    coalesce(2 * (entropies - joint_entropy) / nullif(entropies, 0), 1) AS nmi
FROM joined
"""

SCORES_BY_SPLIT = f"""
WITH {build_assignment_ctes("true", "task = 'four'")}, {build_silhouette_ctes(["split", "k"])},
costs AS (SELECT k, split, count(*) AS n, avg(sq_dist) AS mean_sq_dist FROM assigned GROUP BY ALL),
scores AS (SELECT k, split, avg(silhouette) AS silhouette FROM scored GROUP BY ALL)
SELECT *, silhouette IS NOT NULL AND row_number() OVER (PARTITION BY split {_ORDER_BY_SILHOUETTE}) = 1
    AS is_best
FROM costs JOIN scores USING (k, split)
"""

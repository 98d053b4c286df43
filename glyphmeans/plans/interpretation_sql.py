"""DuckDB reference queries for the interpretation jobs."""

from glyphmeans.plans.common_sql import UNNEST_PIXELS, build_assignment_ctes

_TRAIN_FILTER = "split = 'train'"
_TASK_FOUR_CTES = build_assignment_ctes(_TRAIN_FILTER, "task = 'four'")
_TASK_FOUR_K4_CTES = build_assignment_ctes(_TRAIN_FILTER, "task = 'four' AND k = 4")
_CONTINGENCY_CTE = """
cells AS (SELECT task, k, split, cluster, label, count(*) AS n FROM assigned GROUP BY ALL)"""
_MAJORITY_LABEL_EXPR = "first(label ORDER BY cells.n DESC, label)"

CLUSTER_SHARES = f"""
WITH {_TASK_FOUR_CTES}
SELECT k, cluster, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY k) AS share
FROM assigned GROUP BY k, cluster
"""

LABEL_COUNTS = f"""
WITH {_TASK_FOUR_CTES}, {_CONTINGENCY_CTE}
SELECT k, cluster, label, n, n / sum(n) OVER (PARTITION BY k, cluster) AS share_of_cluster,
    n / sum(n) OVER (PARTITION BY k, label) AS share_of_label
FROM cells
"""

MAJORITY_LABELS = f"""
WITH {build_assignment_ctes(_TRAIN_FILTER, "task IN ('two', 'four')")}, {_CONTINGENCY_CTE}
SELECT task, k, cluster, sum(cells.n)::BIGINT AS n, {_MAJORITY_LABEL_EXPR} AS majority_label,
    max(cells.n) AS n_majority, max(cells.n) / sum(cells.n) AS purity
FROM cells GROUP BY ALL
"""

CENTRE_PIXELS = f"""
WITH {_TASK_FOUR_K4_CTES},
given AS (SELECT cluster, {UNNEST_PIXELS} FROM (SELECT cluster, centre AS features FROM centres)),
means AS (
    SELECT cluster, dim, avg(value) AS mean_value FROM (SELECT cluster, {UNNEST_PIXELS} FROM assigned)
    GROUP BY ALL)
SELECT cluster, dim // 28 AS grid_row, dim % 28 AS grid_col, value AS centre_value, mean_value
FROM given LEFT JOIN means USING (cluster, dim)
"""

MEAN_IMAGES_AS_TEXT = f"""
WITH {_TASK_FOUR_K4_CTES},
shades AS (
    SELECT cluster, dim, substr(' .:-=+*#%@', round(avg(value) / 255 * 9)::INT + 1, 1) AS shade
    FROM (SELECT cluster, {UNNEST_PIXELS} FROM assigned) GROUP BY ALL)
SELECT cluster, dim // 28 AS grid_row, string_agg(shade, '' ORDER BY dim) AS text
FROM shades GROUP BY ALL
"""

NEAREST_AND_FARTHEST_MEMBERS = f"""
WITH {_TASK_FOUR_CTES}
SELECT k, cluster, kind,
    (row_number() OVER (PARTITION BY k, cluster, kind ORDER BY way * sq_dist, image_id))::INT
        AS place,
    image_id, label, sq_dist
FROM (SELECT *, unnest(['nearest', 'farthest']) AS kind, unnest([1, -1]) AS way FROM assigned)
QUALIFY place <= 5
"""

CLUSTER_OUTLIERS = f"""
WITH {build_assignment_ctes(_TRAIN_FILTER, "task = 'ten' AND k = 10")},
distances AS (SELECT image_id, label, cluster, sqrt(sq_dist) AS distance FROM assigned),
usual AS (
    SELECT cluster, avg(distance) AS mean, stddev_samp(distance) AS deviation FROM distances
    GROUP BY cluster HAVING max(distance) > min(distance))
SELECT distances.*, (distance - mean) / deviation AS z_score
FROM distances JOIN usual USING (cluster) WHERE z_score > 2
"""

MINORITY_MEMBERS = f"""
WITH {_TASK_FOUR_K4_CTES}, {_CONTINGENCY_CTE},
names AS (SELECT cluster, {_MAJORITY_LABEL_EXPR} AS majority_label FROM cells GROUP BY cluster)
SELECT image_id, label, cluster, majority_label, sq_dist
FROM assigned JOIN names USING (cluster) WHERE label <> majority_label
"""

TRANSITIONS_TO_NEXT_K = f"""
WITH {_TASK_FOUR_CTES},
moves AS (
    SELECT a.k, a.cluster AS from_cluster, b.cluster AS to_cluster, count(*) AS n
    FROM nearest a JOIN nearest b ON b.point = a.point AND b.k = a.k + 1 GROUP BY ALL)
SELECT *, n / sum(n) OVER (PARTITION BY k, from_cluster) AS share FROM moves
"""

CONTRASTING_PIXELS = f"""
WITH {_TASK_FOUR_K4_CTES},
pixels AS (SELECT cluster AS own, {UNNEST_PIXELS} FROM assigned),
means AS (
    SELECT cluster, dim, avg(value) FILTER (own = cluster) AS inside_mean,
        avg(value) FILTER (own <> cluster) AS outside_mean
    FROM (SELECT *, unnest((SELECT list(DISTINCT cluster) FROM assigned)) AS cluster FROM pixels)
    GROUP BY ALL)
SELECT cluster,
    (row_number() OVER (PARTITION BY cluster
        ORDER BY round(abs(inside_mean - outside_mean), 6) DESC, dim))::INT AS place,
    dim, inside_mean, outside_mean
FROM means WHERE outside_mean IS NOT NULL QUALIFY place <= 10
"""

CLUSTERS_BY_WRITER = f"""
WITH {build_assignment_ctes(f"{_TRAIN_FILTER} AND writer_id IS NOT NULL", "task = 'four' AND k = 10")},
cells AS (SELECT writer_id, label, cluster, count(*) AS size FROM assigned GROUP BY ALL),
overall AS (
    SELECT label, cluster AS main_cluster,
        sum(size) / sum(sum(size)) OVER (PARTITION BY label) AS overall_share
    FROM cells GROUP BY label, cluster),
writers AS (
    SELECT writer_id, label, sum(size)::BIGINT AS n, count(*)::INT AS n_clusters,
        first(cluster ORDER BY size DESC, cluster) AS main_cluster,
        max(size) / sum(size) AS main_share
    FROM cells GROUP BY ALL)
SELECT * FROM writers JOIN overall USING (label, main_cluster)
"""

CONFUSION_MATRIX = f"""
WITH {build_assignment_ctes("label BETWEEN 0 AND 9", "task = 'ten' AND k = 10")}, {_CONTINGENCY_CTE},
names AS (SELECT cluster, {_MAJORITY_LABEL_EXPR} AS name FROM cells WHERE {_TRAIN_FILTER} GROUP BY cluster),
counts AS (
    SELECT label, coalesce(name, -1) AS predicted, sum(cells.n)::BIGINT AS n
    FROM cells LEFT JOIN names USING (cluster) WHERE split = 'test' GROUP BY ALL)
SELECT *, n / sum(n) OVER (PARTITION BY label) AS share FROM counts
"""

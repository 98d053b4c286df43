"""DuckDB reference queries for the exploration jobs."""

from glyphmeans.plans.common_sql import (
    DIGITS_CTE,
    IMAGES_CTES,
    NNZ_EXPR,
    PARSED_LINES_CTES,
    UNNEST_PIXELS,
    sq_dist,
    valid_vector_predicate,
)

LINE_PROFILE = f"""
WITH {PARSED_LINES_CTES}
SELECT split, count(*) AS n_lines, count(*) FILTER (status = 'ok') AS n_ok,
    count(*) FILTER (status = 'skipped') AS n_skipped,
    count(*) FILTER (status = 'malformed') AS n_malformed, count(DISTINCT label) AS n_labels,
    max(last_index) AS implied_length, avg(n_items) AS mean_items
FROM parsed GROUP BY split
"""

IMAGE_PROFILE = f"""
WITH {DIGITS_CTE}
SELECT name AS split, count(image_id) AS n_rows, count(DISTINCT label) AS n_labels,
    count(image_id) FILTER (label IS NULL) AS n_unlabelled,
    min(len(features))::INT AS min_dim, max(len(features))::INT AS max_dim,
    count(image_id) FILTER (NOT {valid_vector_predicate("features")}) AS n_invalid
FROM (VALUES ('train'), ('test'), ('all')) AS splits(name)
LEFT JOIN digits ON name IN (digits.split, 'all') GROUP BY name
"""

FIRST_IMAGES = f"""
WITH {DIGITS_CTE}
SELECT split, image_id, label, len(features)::INT AS n_dims,
    CASE WHEN {valid_vector_predicate("features")} THEN {NNZ_EXPR} END AS nnz,
    CASE WHEN {valid_vector_predicate("features")}
        THEN sqrt(list_sum(list_transform(features, lambda x: x * x))) END AS norm
FROM digits QUALIFY row_number() OVER (PARTITION BY split ORDER BY image_id) <= 20
"""

CLASS_SHARES = f"""
WITH {DIGITS_CTE},
counts AS (
    SELECT split, label, count(*) AS n FROM digits GROUP BY ALL
    UNION ALL SELECT 'all', label, count(*) FROM digits GROUP BY label)
SELECT *, n / sum(n) OVER (PARTITION BY split) AS share FROM counts
"""

PIXEL_STATISTICS = f"""
WITH {IMAGES_CTES}
SELECT dim, count(*) AS n, avg(value) AS mean, var_samp(value) AS variance,
    min(value) AS min_value, max(value) AS max_value, count(*) FILTER (value <> 0) AS nnz
FROM (SELECT {UNNEST_PIXELS} FROM images) GROUP BY dim
"""

LEVEL_COUNTS = f"""
WITH {IMAGES_CTES},
counts AS (
    SELECT label, floor(value)::INT AS level, count(*) AS n_pixels,
        count(DISTINCT point) AS n_images
    FROM (SELECT point, label, {UNNEST_PIXELS} FROM images WHERE label BETWEEN 0 AND 9) GROUP BY ALL)
SELECT *, n_pixels / sum(n_pixels) OVER (PARTITION BY label) AS share FROM counts
"""

MEAN_IMAGES = f"""
WITH {IMAGES_CTES}
SELECT label, dim // 28 AS grid_row, dim % 28 AS grid_col,
    count(*) AS n, avg(value) AS mean, stddev_samp(value) AS stddev
FROM (SELECT label, {UNNEST_PIXELS} FROM images WHERE label BETWEEN 0 AND 9) GROUP BY ALL
"""

PAIR_SEPARABILITY = f"""
WITH {IMAGES_CTES},
labelled AS MATERIALIZED (SELECT point, label, features FROM images WHERE label BETWEEN 0 AND 9),
reach AS MATERIALIZED (
    SELECT p.point, p.label, q.label AS target, avg({sq_dist("p.features", "q.features")}) AS d
    FROM labelled p JOIN labelled q ON p.point <> q.point GROUP BY ALL),
scores AS (
    SELECT least(b.label, b.target) AS label_a, greatest(b.label, b.target) AS label_b,
        count(*) AS n,
        avg(CASE WHEN a.d IS NULL OR greatest(a.d, b.d) = 0 THEN 0
            ELSE (b.d - a.d) / greatest(a.d, b.d) END) AS silhouette
    FROM reach b LEFT JOIN reach a ON a.point = b.point AND a.target = b.label
    WHERE b.target <> b.label GROUP BY ALL),
means AS (
    SELECT label, list(mean ORDER BY dim) AS image
    FROM (SELECT label, dim, avg(value) AS mean FROM (SELECT label, {UNNEST_PIXELS} FROM labelled)
          GROUP BY ALL)
    GROUP BY label)
SELECT label_a, label_b, n, list_distance(a.image, b.image) AS mean_distance, silhouette
FROM scores JOIN means a ON a.label = label_a JOIN means b ON b.label = label_b
"""

"""DuckDB reference queries for the expected output of the loading jobs."""

from glyphmeans.plans.common_sql import (
    DIGITS_CTE,
    IMAGES_CTES,
    MOMENT_EXPR,
    NNZ_EXPR,
    PARSED_LINES_CTES,
    UNNEST_PIXELS,
    valid_vector_predicate,
)

VALIDATED_IMAGES = f"""
WITH {IMAGES_CTES}
SELECT split, image_id, label, 'ok' AS status,
    {NNZ_EXPR} AS nnz, list_sum(features) AS ink, {MOMENT_EXPR} AS moment
FROM images
UNION ALL BY NAME
SELECT split, image_id, label,
    CASE WHEN features IS NULL THEN 'null_vector' WHEN len(features) <> 784 THEN 'wrong_length'
        ELSE 'bad_value' END AS status
FROM digits WHERE NOT {valid_vector_predicate("features")}
"""

VALIDATED_LINES = f"""
WITH {PARSED_LINES_CTES}
SELECT line_id, split, status, label, nnz, ink, moment FROM parsed
"""

VALIDATED_EMBEDDINGS = """
WITH usual AS (
    SELECT len(embedding)::INT AS n_dims FROM embeddings WHERE len(embedding) > 0
    GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
sized AS (SELECT *, embedding::DOUBLE[] AS v, (SELECT n_dims FROM usual) AS n_dims FROM embeddings)
SELECT vec_id AS id, label,
    CASE WHEN (vec_id % 7 + 7) % 7 = 6 THEN 'test' ELSE 'train' END AS split, n_dims,
    coalesce(len(v) = n_dims AND len(list_filter(v, lambda x: isfinite(x))) = n_dims, false)
        AS is_valid,
    CASE WHEN is_valid THEN sqrt(list_sum(list_transform(v, lambda x: x * x))) END AS norm
FROM sized
"""

TASK_ROWS = f"""
WITH {DIGITS_CTE}
SELECT 'two' AS task, split, image_id, label FROM digits WHERE label IN (0, 1)
UNION ALL SELECT 'four', split, image_id, label FROM digits WHERE label IN (0, 8, 7, 1)
"""

NONZERO_PIXELS = f"""
WITH {IMAGES_CTES}
SELECT split, image_id, dim, value
FROM (SELECT split, image_id, {UNNEST_PIXELS} FROM images WHERE label IN (0, 1)) WHERE value <> 0
"""

"""Shared CTEs for the DuckDB reference queries that define the jobs' expected results.

The ``*_sql`` modules express each job's output as directly as possible, ignoring performance.
Tests run these queries against views named after the tables and compare with the job's output.
"""

from collections.abc import Sequence


def valid_vector_predicate(vector: str) -> str:
    """Build a SQL predicate checking that a list has exactly 784 values, all within 0..255."""
    in_range_count = f"len(list_filter({vector}, lambda x: x BETWEEN 0 AND 255))"
    return f"coalesce(len({vector}) = 784 AND {in_range_count} = 784, false)"


def sq_dist(left: str, right: str) -> str:
    """Build SQL for the squared distance of two lists; exact for integers and binary fractions."""
    return (
        f"greatest(list_dot_product({left}, {left}) - 2 * list_dot_product({left}, {right})"
        f" + list_dot_product({right}, {right}), 0)"
    )


def build_silhouette_ctes(keys: Sequence[str]) -> str:
    """Build the ``scored`` CTE: each ``assigned`` row with its silhouette, computed pairwise."""
    keys_sql = ", ".join(keys)
    join_condition = " AND ".join(f"p.{key} = q.{key}" for key in keys)
    return f"""
vectors AS MATERIALIZED (SELECT DISTINCT ON (point) point, features FROM assigned),
members AS MATERIALIZED (SELECT {keys_sql}, point, image_id, label, cluster FROM assigned),
pairs AS MATERIALIZED (
    SELECT p.point, q.point AS other, {sq_dist("p.features", "q.features")} AS d
    FROM vectors p JOIN vectors q ON p.point <> q.point),
reach AS (
    SELECT {", ".join(f"p.{key}" for key in keys)}, p.point, q.cluster AS target, avg(d) AS d
    FROM pairs JOIN members p ON p.point = pairs.point
    JOIN members q ON q.point = pairs.other AND {join_condition} GROUP BY ALL),
sides AS (
    SELECT {keys_sql}, point, image_id, label, cluster,
        min(d) FILTER (target = cluster) AS a, min(d) FILTER (target <> cluster) AS b,
        first(target ORDER BY d, target) FILTER (target <> cluster) AS neighbour
    FROM members LEFT JOIN reach USING ({keys_sql}, point) GROUP BY ALL),
scored AS (
    SELECT *, CASE WHEN b IS NULL THEN NULL WHEN a IS NULL OR greatest(a, b) = 0 THEN 0
        ELSE (b - a) / greatest(a, b) END AS silhouette
    FROM sides)"""


def build_assignment_ctes(image_filter: str, centre_filter: str) -> str:
    """Build the ``assigned`` CTE: each task image with its nearest centre, after filtering both."""
    return f"""{TASK_IMAGES_CTES},
centres AS MATERIALIZED (SELECT * FROM given_centres WHERE ({centre_filter}) AND {valid_vector_predicate("centre")}),
nearest AS MATERIALIZED (
    SELECT task, k, point, cluster, {sq_dist("features", "centre")} AS sq_dist
    FROM task_images JOIN centres USING (task) WHERE {image_filter}
    QUALIFY row_number() OVER (PARTITION BY task, k, point ORDER BY sq_dist, cluster) = 1),
assigned AS (SELECT * FROM nearest JOIN task_images USING (task, point))"""


NNZ_EXPR = "len(list_filter(features, lambda x: x <> 0))::INT"
MOMENT_EXPR = "list_sum(list_transform(features, lambda x, i: x * (i - 1)))"
UNNEST_PIXELS = (
    "unnest(features) AS value, (generate_subscripts(features, 1) - 1)::INT AS dim"
)

DIGITS_CTE = """
digits AS (
    SELECT 'train' AS split, * FROM digits_train UNION ALL SELECT 'test', * FROM digits_test)"""

IMAGES_CTES = f"""{DIGITS_CTE},
images AS MATERIALIZED (
    SELECT row_number() OVER () AS point, * FROM digits WHERE {valid_vector_predicate("features")})"""

TASK_IMAGES_CTES = f"""{IMAGES_CTES},
task_images AS (
    SELECT 'two' AS task, * FROM images WHERE label IN (0, 1)
    UNION ALL SELECT 'four', * FROM images WHERE label IN (0, 8, 7, 1)
    UNION ALL SELECT 'ten', * FROM images)"""

PARSED_LINES_CTES = r"""
trimmed AS (
    SELECT line_id, split, trim(line, ' ' || chr(9) || chr(13)) AS text FROM digit_lines),
words AS (SELECT *, string_split_regex(text, ' +') AS word FROM trimmed),
items AS (
    SELECT line_id, place, regexp_full_match(item, '[0-9]+:[0-9]+(\.[0-9]+)?') AS shaped,
        try_cast(split_part(item, ':', 1) AS DOUBLE) AS pixel,
        try_cast(split_part(item, ':', 2) AS DOUBLE) AS value
    FROM (SELECT line_id, unnest(word[2:]) AS item, generate_subscripts(word[2:], 1) AS place
          FROM words)),
checked AS (
    SELECT *, shaped AND pixel <= 784 AND value <= 255
        AND pixel > lag(pixel, 1, 0) OVER (PARTITION BY line_id ORDER BY place) AS sound
    FROM items),
totals AS (
    SELECT line_id, bool_and(coalesce(sound, false)) AS sound, count(*) AS n_items,
        max(pixel) AS last_index, count(*) FILTER (value <> 0) AS nnz, sum(value) AS ink,
        sum((pixel - 1) * value) AS moment
    FROM checked GROUP BY line_id),
judged AS (
    SELECT *, CASE WHEN text IS NULL OR text = '' OR starts_with(text, '#') THEN 'skipped'
        WHEN regexp_full_match(word[1], '0*[0-9](\.0+)?') AND coalesce(sound, true) THEN 'ok'
        ELSE 'malformed' END AS status
    FROM words LEFT JOIN totals USING (line_id)),
parsed AS (
    SELECT line_id, split, status, try_cast(word[1] AS DOUBLE)::INT AS label,
        coalesce(n_items, 0) AS n_items, last_index::INT AS last_index,
        coalesce(nnz, 0)::INT AS nnz, coalesce(ink, 0) AS ink, coalesce(moment, 0) AS moment
    FROM judged WHERE status = 'ok'
    UNION ALL BY NAME SELECT line_id, split, status FROM judged WHERE status <> 'ok')"""

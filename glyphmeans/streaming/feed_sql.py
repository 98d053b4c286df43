"""DuckDB reference queries for the ``digit_scans`` stream results after all input is processed."""

from glyphmeans.plans.common_sql import (
    MOMENT_EXPR,
    NNZ_EXPR,
    UNNEST_PIXELS,
    sq_dist,
    valid_vector_predicate,
)

_SCANS_CTES = f"""
scans AS MATERIALIZED (SELECT DISTINCT ON (scan_id) * FROM digit_scans),
sound AS MATERIALIZED (SELECT * FROM scans WHERE {valid_vector_predicate("features")})"""

_NEAREST_CENTRE_CTES = f"""{_SCANS_CTES},
centres AS MATERIALIZED (
    SELECT * FROM given_centres WHERE task = 'ten' AND k = 10 AND {valid_vector_predicate("centre")}),
nearest AS MATERIALIZED (
    SELECT scan_id, cluster, {sq_dist("features", "centre")} AS sq_dist
    FROM (SELECT *, 'ten' AS task FROM sound) JOIN centres USING (task)
    QUALIFY row_number() OVER (PARTITION BY scan_id ORDER BY sq_dist, cluster) = 1)"""

SCAN_CLUSTERS = f"""
WITH {_NEAREST_CENTRE_CTES}
SELECT scan_id, image_id, cluster, sq_dist FROM scans LEFT JOIN nearest USING (scan_id)
"""

SCANS_BY_LABEL = f"""
WITH {_SCANS_CTES},
measured AS (SELECT scan_id, list_sum(features) AS ink, {NNZ_EXPR} AS nnz FROM sound)
SELECT label, count(*) AS n_scans, count(*) - count(ink) AS n_invalid,
    avg(ink) AS mean_ink, avg(nnz) AS mean_nnz
FROM scans LEFT JOIN measured USING (scan_id) GROUP BY label
"""

DAILY_DRIFT = f"""
WITH {_NEAREST_CENTRE_CTES},
dated AS (
    SELECT make_timestamp(epoch_us(scanned_at))::DATE AS day, cluster, sq_dist, features
    FROM sound JOIN nearest USING (scan_id) WHERE scanned_at IS NOT NULL),
counts AS (
    SELECT day, cluster, count(*) AS n, avg(sq_dist) AS mean_sq_dist FROM dated GROUP BY ALL),
means AS (
    SELECT day, cluster, list(mean ORDER BY dim) AS mean
    FROM (SELECT day, cluster, dim, avg(value) AS mean
          FROM (SELECT day, cluster, {UNNEST_PIXELS} FROM dated) GROUP BY ALL)
    GROUP BY ALL)
SELECT day, cluster, n, n / sum(n) OVER (PARTITION BY day) AS share, mean_sq_dist,
    list_distance(mean, centre) AS centre_shift
FROM counts JOIN means USING (day, cluster) JOIN centres USING (cluster)
"""

LATEST_IMAGES = f"""
WITH {_SCANS_CTES},
versions AS (
    SELECT * FROM sound
    UNION ALL BY NAME SELECT * FROM digits_train WHERE {valid_vector_predicate("features")})
SELECT image_id, scan_id, label, list_sum(features) AS ink, {MOMENT_EXPR} AS moment FROM versions
QUALIFY row_number() OVER (
    PARTITION BY image_id ORDER BY scanned_at DESC NULLS LAST, scan_id DESC NULLS LAST) = 1
"""

"""DuckDB SQL reference queries for the seed-independent results of the jobs in :mod:`panelsmith.plans.preparation`."""

from panelsmith.plans.study_sql import SCREENED_CTE

EXPORTED_SPLIT_SIZES = f"""WITH {SCREENED_CTE},
sizes AS (SELECT class_code, count(*) AS m FROM screened WHERE eligible GROUP BY ALL),
shares AS (SELECT *, sum(m) OVER () AS n, n - (3 * n + 9) // 10 AS t FROM sizes WHERE m > 1),
quotas AS (
    SELECT class_code, m,
           t * m // n + (row_number() OVER (ORDER BY t * m % n DESC, class_code) <= t - sum(t * m // n) OVER ())::INT
               AS places
    FROM shares UNION ALL SELECT class_code, 1, 1 FROM sizes WHERE m = 1
),
parts AS (
    SELECT 'train' AS split_name, class_code, places::BIGINT AS n_samples FROM quotas
    UNION ALL SELECT 'held_out', class_code, (m - places)::BIGINT FROM quotas
),
widths AS (
    SELECT count(DISTINCT feature) AS width, count(DISTINCT feature) FILTER (intensity IS NOT NULL) AS filled FROM cells
)
SELECT split_name, class_code, n_samples, n_samples * filled AS n_values, n_samples * (width - filled) AS n_empty
FROM parts, widths WHERE n_samples > 0"""

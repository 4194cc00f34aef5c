"""DuckDB SQL equivalents of the jobs in :mod:`panelsmith.plans.selection`."""

from panelsmith.plans.study_sql import FOLD_TERMS

COEFFICIENT_STABILITY = f"""WITH {FOLD_TERMS}
SELECT run_id, target_name, term_name, kind, count(*) AS n_fits,
       CASE WHEN min(term_value) = max(term_value) THEN min(term_value) ELSE favg(term_value) END AS mean_value,
       stddev_samp(term_value) AS sd_value, avg((term_value <> 0)::INT) AS frequency
FROM fold_terms GROUP BY ALL HAVING mean_value <> 0"""

# The chi-square p-value is erfc(x) at x = sqrt(wald / 2). Use a power series for x < 2, else a continued fraction.
_SIGNIFICANCE_CTE = f"""
tests AS (
    SELECT *, CASE WHEN sd_value = 0 THEN 'inf'::DOUBLE ELSE (mean_value / sd_value) ** 2 END AS wald,
           least(sqrt(wald / 2), 30) AS x
    FROM ({COEFFICIENT_STABILITY}) WHERE n_fits > 1
),
tails AS (
    SELECT *, CASE WHEN x < 2
        THEN 1 - 2 * x * exp(-x * x) / sqrt(pi())
                 * list_reduce(range(60, 0, -1)::DOUBLE[], lambda s, n: 1 + s * 2 * x * x / (2 * n + 1), 1::DOUBLE)
        ELSE exp(-x * x) / sqrt(pi()) / list_reduce(range(120, 0, -1)::DOUBLE[], lambda s, n: x + n / 2 / s, x)
        END AS p
    FROM tests
),
ranked AS (
    SELECT *, row_number() OVER (run ORDER BY p) AS place, count(*) OVER run AS m
    FROM tails WINDOW run AS (PARTITION BY run_id, target_name)
),
tested AS (
    SELECT *, least(1, min(p * m / place) OVER (PARTITION BY run_id, target_name ORDER BY place DESC)) AS q,
           CASE WHEN p < 1e-15 THEN 0 ELSE p END AS p_value, CASE WHEN q < 1e-15 THEN 0 ELSE q END AS p_adjusted,
           q <= 0.01 AS significant
    FROM ranked
)"""

TERM_SIGNIFICANCE = f"""WITH {_SIGNIFICANCE_CTE}
SELECT run_id, target_name, term_name, kind, wald, p_value, p_adjusted, significant FROM tested"""

STABLE_PANELS = f"""WITH {_SIGNIFICANCE_CTE}
SELECT run_id, target_name, term_name AS feature,
       (row_number() OVER (PARTITION BY run_id, target_name ORDER BY mean_value DESC, term_name))::INT AS panel_rank,
       mean_value, p_adjusted
FROM tested WHERE significant AND kind = 'feature'"""

RUN_GRADES = f"""WITH {FOLD_TERMS}
SELECT run_id, target_name, count(*) AS n_fits, avg(term_value) AS mean_mcc, stddev_pop(term_value) AS sd_mcc,
       mean_mcc - 1.96 * sd_mcc AS ci_low, mean_mcc + 1.96 * sd_mcc AS ci_high,
       CASE WHEN round(mean_mcc, 4) < 0.7 THEN 'poor' WHEN round(mean_mcc, 4) < 0.8 THEN 'good'
            ELSE 'reliable' END AS grade
FROM fold_terms WHERE term_name = 'MCC_score' GROUP BY run_id, target_name"""

LARGEST_COEFFICIENTS = f"""WITH {FOLD_TERMS}
SELECT run_id, target_name, fit_no,
       (row_number() OVER (PARTITION BY run_id, target_name, fit_no ORDER BY abs(term_value) DESC, term_name))::INT
           AS importance_rank,
       term_name AS feature, term_value AS coefficient
FROM fold_terms WHERE kind = 'feature' QUALIFY importance_rank <= 5"""

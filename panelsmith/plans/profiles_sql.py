"""DuckDB SQL reference queries for the jobs in :mod:`panelsmith.plans.profiles`."""

from panelsmith.plans.study_sql import QUANT_CTE, ZSCORES_CTE

FEATURE_MOMENTS = f"""WITH {QUANT_CTE}
SELECT feature, count(intensity) AS n_values, avg(intensity) AS mean_value, stddev_pop(intensity) AS sd_value,
       (SELECT avg(intensity) FROM cells) AS overall_mean, (SELECT stddev_pop(intensity) FROM cells) AS overall_sd
FROM cells GROUP BY feature"""

FEATURE_DESCRIPTIONS = f"""WITH {QUANT_CTE}
SELECT feature, count(intensity) AS n_values, avg(intensity) AS mean_value, stddev_samp(intensity) AS sd_value,
       min(intensity) AS min_value, quantile_cont(intensity, 0.25) AS q1, quantile_cont(intensity, 0.5) AS q2,
       quantile_cont(intensity, 0.75) AS q3, max(intensity) AS max_value
FROM cells GROUP BY feature"""

SAMPLE_COVERAGE = f"""WITH {QUANT_CTE}
SELECT sample_name, count(DISTINCT batch_id) AS n_batches, count(*) AS n_rows, count(*) - count(intensity) AS n_missing,
       count(DISTINCT feature) FILTER (peptides > 1) AS n_detected_features, median(intensity) AS median_intensity
FROM quant_rows GROUP BY sample_name"""

MISSING_VALUE_PROFILE = f"""WITH {QUANT_CTE}, {ZSCORES_CTE},
both_matrices AS (
    SELECT 'intensity' AS matrix_name, sample_name, feature, intensity AS value FROM cells
    UNION ALL SELECT 'zscore', sample_name, feature, zscore FROM zscores
),
sizes AS (SELECT matrix_name, count(DISTINCT sample_name) AS n_samples FROM both_matrices GROUP BY ALL)
SELECT matrix_name, feature, n_samples, n_samples - count(*) AS n_absent, n_samples - count(value) AS n_missing,
       n_missing / n_samples AS missing_share, n_missing = n_samples AS all_missing
FROM both_matrices JOIN sizes USING (matrix_name) GROUP BY matrix_name, feature, n_samples"""

COMPLETE_FEATURE_CELLS = f"""WITH {QUANT_CTE}
SELECT sample_name, feature, intensity FROM cells
QUALIFY count(intensity) OVER (PARTITION BY feature) = (SELECT count(*) FROM measured)"""

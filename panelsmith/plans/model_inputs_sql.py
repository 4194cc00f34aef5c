"""DuckDB SQL reference queries for the jobs in :mod:`panelsmith.plans.model_inputs`."""

from panelsmith.plans.study_sql import (
    LABEL,
    QUANT_CTE,
    SHEET_CTE,
    SPLIT_CTE,
    ZSCORES_CTE,
)

STANDARDIZED_SPLIT = f"""WITH {SPLIT_CTE},
scaler AS (
    SELECT feature, avg(value) AS mean, CASE WHEN min(value) = max(value) THEN 1 ELSE stddev_pop(value) END AS scale
    FROM split_values WHERE split_name = 'train' GROUP BY feature
)
SELECT sample_name, feature, split_name, class_code, (value - mean) / scale AS scaled_value
FROM split_values JOIN scaler USING (feature)"""

SPLIT_ZSCORES = f"""WITH {SPLIT_CTE}, {ZSCORES_CTE}
SELECT sample_name, feature, split_name, class_code, zscore FROM zscores JOIN split_rows USING (sample_name)"""

SPLIT_DRIFT = f"""WITH {SPLIT_CTE}, {SHEET_CTE}, {QUANT_CTE}, {ZSCORES_CTE}
SELECT sample_name, split_name, class_code, current_class, class_code IS DISTINCT FROM current_class AS class_changed,
       count(intensity) AS n_compared, avg(abs(intensity - value)) AS mean_change,
       max(abs(intensity - value)) AS max_change, count(zscore) AS n_zscores
FROM split_values LEFT JOIN cells USING (sample_name, feature) LEFT JOIN zscores USING (sample_name, feature)
LEFT JOIN (SELECT sample_name, class_code AS current_class FROM samples) USING (sample_name) GROUP BY ALL"""

BALANCED_WEIGHTS = f"""WITH {SPLIT_CTE}
SELECT target_name, sample_name, {LABEL} AS label,
       count(*) OVER (PARTITION BY target_name) / (2 * count(*) OVER (PARTITION BY target_name, label)) AS weight
FROM split_rows, target_settings WHERE split_name = 'train'"""

PANEL_FRAMES = f"""WITH {SPLIT_CTE}
SELECT target_name, sample_name, split_name, class_code, tcc, {LABEL} AS label,
       list(value ORDER BY panel_place) AS feature_values
FROM split_values JOIN panels USING (feature) GROUP BY ALL"""

PANEL_ABUNDANCE = f"""WITH {SPLIT_CTE}
SELECT target_name, feature,
       (row_number() OVER (PARTITION BY target_name ORDER BY avg(value) DESC, feature))::INT AS abundance_rank,
       count(*) AS n_values, avg(value) AS mean_value, stddev_samp(value) AS sd_value, min(value) AS min_value,
       max(value) AS max_value
FROM split_values JOIN panels USING (feature) GROUP BY target_name, feature"""

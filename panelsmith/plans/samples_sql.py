"""DuckDB SQL equivalents of the jobs in :mod:`panelsmith.plans.samples`."""

from panelsmith.plans.study_sql import (
    LABEL,
    PREDICTIONS_CTE,
    QUANT_CTE,
    SCREENED_CTE,
    SHEET_CTE,
    SPLIT_CTE,
    ZSCORES_CTE,
)

JOINED_COHORT = f"""WITH {SHEET_CTE}, {QUANT_CTE}, {ZSCORES_CTE}
SELECT sample_name, feature, class_code, tcc, tcc_group, sample_name IN (FROM measured) AS measured, intensity, zscore
FROM (FROM samples, features) LEFT JOIN cells USING (sample_name, feature)
LEFT JOIN zscores USING (sample_name, feature)"""

DETECTION_FLAGS = f"""WITH {SHEET_CTE}, {QUANT_CTE}
SELECT sample_name, feature, class_code, CASE WHEN batch_id IS NULL THEN 0 ELSE peptides END AS peptides,
       coalesce(cells.peptides > 1, false)::INT AS detected
FROM (FROM samples SEMI JOIN measured USING (sample_name), features) LEFT JOIN cells USING (sample_name, feature)"""

HIGH_CONFIDENCE_FEATURES = f"""
SELECT target_name, feature, count(*) AS n_samples, count(*) FILTER (detected = 1) AS n_detected,
       n_detected / n_samples AS detection_rate
FROM ({DETECTION_FLAGS}), target_settings WHERE {LABEL} = 1
GROUP BY target_name, feature HAVING 10 * n_detected >= 7 * n_samples"""

SAMPLE_ELIGIBILITY = f"WITH {SCREENED_CTE} SELECT sample_name, class_code, tcc_group, reason, eligible FROM screened"

COHORT_ATTRITION = f"""WITH {SHEET_CTE}, {QUANT_CTE},
rule_sets(rule_set) AS (VALUES ('current'), ('older')),
steps(step_no, step_name) AS (VALUES (1, 'unspecified_class'), (2, 'low_content'), (3, 'no_class'), (4, 'unmeasured')),
fates AS (
    SELECT rule_set, CASE WHEN class_code LIKE '%NOS' THEN 1
                          WHEN tcc_group = 'very low' OR (rule_set = 'current' AND tcc_group = 'notdefined')
                               OR (rule_set = 'older' AND tcc_group IS NULL) THEN 2
                          WHEN class_code IS NULL THEN 3
                          WHEN sample_name NOT IN (FROM measured) THEN 4 ELSE 5 END AS removed_at
    FROM samples, rule_sets
)
SELECT rule_set, step_no, step_name, count(*) FILTER (removed_at = step_no) AS n_removed,
       count(*) FILTER (removed_at > step_no) AS n_left
FROM (FROM rule_sets, steps) LEFT JOIN fates USING (rule_set) GROUP BY ALL"""

CLASS_COUNTS = f"""WITH {SCREENED_CTE}
SELECT dimension, category, count(*) AS n_samples, count(*) FILTER (eligible) AS n_eligible,
       CASE WHEN n_eligible = 0 THEN 'none' WHEN n_eligible = 1 THEN 'single' WHEN n_eligible <= 3 THEN 'small'
            WHEN n_eligible <= 8 THEN 'medium' ELSE 'large' END AS size_band,
       count(*) OVER (PARTITION BY dimension) AS n_categories
FROM (SELECT 'class' AS dimension, class_code AS category, eligible FROM screened
      UNION ALL SELECT 'tcc_group', tcc_group, eligible FROM screened)
WHERE category IS NOT NULL GROUP BY dimension, category"""

CLASS_SIZE_PROFILE = f"""WITH {SHEET_CTE}
SELECT class_code, n_samples, (row_number() OVER (ORDER BY n_samples DESC, class_code))::INT AS size_rank,
       2 * pi() * (size_rank - 1) / count(*) OVER () AS angle,
       0.3 + 0.7 * (n_samples - min(n_samples) OVER ())
                 / nullif(max(n_samples) OVER () - min(n_samples) OVER (), 0) AS radius
FROM (SELECT class_code, count(*) AS n_samples FROM samples WHERE class_code IS NOT NULL GROUP BY ALL)"""

UNSHARED_SAMPLES = f"""WITH {SHEET_CTE}, {QUANT_CTE}, {ZSCORES_CTE}
SELECT * FROM (
    SELECT sample_name, sample_name IN (SELECT sample_name FROM samples) AS in_metadata,
           sample_name IN (FROM measured) AS in_intensities,
           sample_name IN (SELECT sample_name FROM zscores) AS in_zscores
    FROM (SELECT sample_name FROM samples UNION FROM measured UNION SELECT sample_name FROM zscores)
) WHERE NOT (in_metadata AND in_intensities AND in_zscores)"""

METASTASIS_USAGE = f"""WITH {SHEET_CTE}, {SPLIT_CTE}, {PREDICTIONS_CTE}
SELECT sample_name, s.class_code, s.tcc, r.split_name, count(label) AS n_predictions,
       count(*) FILTER (label = 1) AS n_positive, avg(probability) FILTER (label = 1) AS mean_positive_probability
FROM samples s LEFT JOIN split_rows r USING (sample_name) LEFT JOIN predictions USING (sample_name)
WHERE regexp_matches(sample_name, '-M[0-9]') GROUP BY ALL"""

"""DuckDB SQL equivalents of the jobs in :mod:`panelsmith.plans.scoring`."""

from panelsmith.plans.study_sql import (
    CONFUSION_EXPR,
    EXTERNAL_CTE,
    F1_WEIGHTED_EXPR,
    FOLD_TERMS,
    LABEL,
    MODELS_CTE,
    PROBABILITY_EXPR,
    QUANT_CTE,
    SCORE_EXPR,
    SHEET_CTE,
    SPLIT_CTE,
    ZSCORES_CTE,
)

_SCORED_SPLIT_CTE = f"""{SPLIT_CTE}, {MODELS_CTE},
scored AS (
    SELECT target_name, sample_name, split_name, class_code, {LABEL} AS label, {SCORE_EXPR}, (score > 0)::INT AS predicted,
           count(feature) - count(value) AS n_absent
    FROM (FROM split_rows, models) LEFT JOIN model_terms USING (target_name)
    LEFT JOIN (SELECT sample_name, feature, value FROM split_values) USING (sample_name, feature)
    GROUP BY target_name, sample_name, split_name, class_code, intercept
)"""

MODEL_FEATURES = f"""WITH {MODELS_CTE}
SELECT target_name, feature, coefficient, intercept, scaler_mean, scaler_var, scaler_scale,
       count(*) OVER (PARTITION BY target_name) AS n_features
FROM model_terms JOIN models USING (target_name)"""

SPLIT_PROBABILITIES = f"""WITH {_SCORED_SPLIT_CTE}
SELECT target_name, sample_name, split_name, class_code, label, {PROBABILITY_EXPR} AS probability, predicted
FROM scored WHERE n_absent = 0"""

MODEL_REPORT = f"""WITH {_SCORED_SPLIT_CTE}
SELECT target_name, split_name, n_absent, {CONFUSION_EXPR}, {F1_WEIGHTED_EXPR}
FROM scored GROUP BY target_name, split_name, n_absent"""

MEAN_COEFFICIENT_PROBABILITIES = f"""WITH {FOLD_TERMS}, {ZSCORES_CTE},
newest AS (SELECT target_name, max(run_id) AS run_id FROM fold_coefficients GROUP BY ALL),
means AS (
    SELECT run_id, target_name, term_name AS feature, kind, favg(term_value) AS coefficient
    FROM fold_terms WHERE kind <> 'metric' GROUP BY ALL HAVING coefficient <> 0
),
scored AS (
    SELECT target_name, sample_name, run_id, count(*) FILTER (kind = 'feature' AND zscore IS NULL) AS n_skipped,
           coalesce(sum(coefficient * CASE WHEN kind = 'intercept' THEN 1 ELSE zscore END), 0) AS score
    FROM (FROM newest, (SELECT DISTINCT sample_name FROM zscores)) LEFT JOIN means USING (run_id, target_name)
    LEFT JOIN zscores USING (sample_name, feature) GROUP BY ALL
)
SELECT * EXCLUDE (score), {PROBABILITY_EXPR} AS probability FROM scored"""

FOLD_AGREEMENT = f"""WITH {FOLD_TERMS}, {ZSCORES_CTE},
newest AS (
    SELECT *, term_name AS feature FROM fold_terms
    WHERE (target_name, run_id) IN (SELECT (target_name, max(run_id)) FROM fold_coefficients GROUP BY target_name)
),
scored AS (
    SELECT target_name, sample_name, run_id, fit_no,
           coalesce(sum(term_value * CASE kind WHEN 'intercept' THEN 1 WHEN 'feature' THEN zscore END), 0) AS score
    FROM (FROM newest, (SELECT DISTINCT sample_name FROM zscores)) LEFT JOIN zscores USING (sample_name, feature)
    GROUP BY ALL
)
SELECT target_name, sample_name, run_id, count(*) AS n_fits, count(*) FILTER (score > 0) AS n_positive,
       avg({PROBABILITY_EXPR}) AS mean_probability, min({PROBABILITY_EXPR}) AS min_probability,
       max({PROBABILITY_EXPR}) AS max_probability
FROM scored GROUP BY ALL"""

TUMOUR_TYPE_CALLS = f"""WITH {SHEET_CTE}, {QUANT_CTE}, {MODELS_CTE},
scored AS (
    SELECT sample_name, target_name, {SCORE_EXPR}
    FROM (FROM measured, models) LEFT JOIN model_terms USING (target_name)
    LEFT JOIN (SELECT sample_name, feature, intensity AS value FROM cells) USING (sample_name, feature)
    GROUP BY sample_name, target_name, intercept
)
SELECT sample_name, class_code, target_name AS best_target, {PROBABILITY_EXPR} AS best_probability,
       lead(target_name) OVER ranking AS second_target, lead({PROBABILITY_EXPR}) OVER ranking AS second_probability,
       count(*) FILTER (score > 0) OVER (PARTITION BY sample_name) AS n_positive_models,
       list_contains(string_split(target_name, '_'), class_code) AS agrees
FROM scored LEFT JOIN samples USING (sample_name)
WINDOW ranking AS (PARTITION BY sample_name ORDER BY score DESC, target_name) QUALIFY row_number() OVER ranking = 1"""

EXTERNAL_INTENSITIES = (
    f"WITH {EXTERNAL_CTE} SELECT * RENAME (value AS intensity) FROM external_cells"
)

EXTERNAL_COVERAGE = f"""WITH {EXTERNAL_CTE}, {MODELS_CTE}
SELECT file_path, target_name, count(feature) AS n_model_features, count(parts) AS n_shared,
       n_model_features - n_shared AS n_absent,
       coalesce(string_agg(feature, '|' ORDER BY feature) FILTER (parts IS NULL), '') AS absent_features
FROM (FROM usable, models) LEFT JOIN model_terms USING (target_name) LEFT JOIN last_lines USING (file_path, feature)
GROUP BY file_path, target_name"""

EXTERNAL_PROBABILITIES = f"""WITH {EXTERNAL_CTE}, {MODELS_CTE},
scored AS (
    SELECT file_path, col_no, target_name, sample_name, count(feature) - count(value) AS n_missing, {SCORE_EXPR}
    FROM (FROM sample_columns, models) LEFT JOIN model_terms USING (target_name)
    LEFT JOIN external_cells USING (file_path, col_no, sample_name, feature)
    GROUP BY file_path, col_no, target_name, sample_name, intercept
)
SELECT * EXCLUDE (score), {PROBABILITY_EXPR} AS probability, (score > 0)::INT AS predicted FROM scored"""

EXTERNAL_SHIFTS = f"""WITH {EXTERNAL_CTE}, {MODELS_CTE}
SELECT file_path, target_name, feature, count(value) AS n_values, favg(value) AS cohort_mean,
       stddev_pop(value) AS cohort_sd, (cohort_mean - scaler_mean) / scaler_scale AS mean_shift,
       cohort_sd / scaler_scale AS sd_ratio, coefficient * mean_shift AS score_shift
FROM (FROM usable, model_terms) LEFT JOIN external_cells USING (file_path, feature)
GROUP BY file_path, target_name, feature, coefficient, scaler_mean, scaler_scale"""

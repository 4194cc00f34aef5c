"""DuckDB reference queries for the final tables produced by the jobs in :mod:`panelsmith.streaming.upkeep`."""

from panelsmith.plans.study_sql import (
    MODELS_CTE,
    PROBABILITY_EXPR,
    QUANT_CTE,
    SCORE_EXPR,
    SHEET_CTE,
)

LATEST_MEASUREMENTS = f"""WITH {QUANT_CTE}
SELECT sample_name, feature, batch_id, measured_at, intensity, coalesce(peptides > 1, false)::INT AS detected
FROM cells"""

SAMPLE_HISTORY = f"""WITH {SHEET_CTE},
first_entries AS (
    SELECT sample_name, class_code AS first_class FROM entries
    QUALIFY sheet_row = min(sheet_row) OVER (PARTITION BY sample_name)
)
SELECT *, first_class IS DISTINCT FROM class_code AS reclassified FROM samples JOIN first_entries USING (sample_name)"""

BATCH_PROBABILITIES = f"""WITH {QUANT_CTE}, {MODELS_CTE},
batch_values AS (
    SELECT batch_id, sample_name, feature, intensity AS value FROM quant_rows
    QUALIFY row_number() OVER (PARTITION BY batch_id, sample_name, feature ORDER BY line_no DESC, col_no DESC) = 1
),
scored AS (
    SELECT batch_id, sample_name, target_name, count(feature) - count(value) AS n_missing, {SCORE_EXPR}
    FROM (FROM (SELECT DISTINCT batch_id, sample_name FROM quant_rows), models)
    LEFT JOIN model_terms USING (target_name) LEFT JOIN batch_values USING (batch_id, sample_name, feature)
    GROUP BY batch_id, sample_name, target_name, intercept
)
SELECT * EXCLUDE (score), {PROBABILITY_EXPR} AS probability FROM scored"""

WEEKLY_DETECTION = f"""WITH {QUANT_CTE}
SELECT date_trunc('week', make_timestamp(epoch_us(measured_at)))::DATE AS week_start, feature, count(*) AS n_rows,
       count(*) FILTER (peptides > 1) AS n_detected, count(*) - count(intensity) AS n_missing,
       avg(intensity) AS mean_intensity
FROM quant_rows GROUP BY ALL"""

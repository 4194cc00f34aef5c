"""DuckDB SQL reference queries for the jobs in :mod:`panelsmith.plans.predictions`."""

from panelsmith.plans.study_sql import (
    CONFUSION_EXPR,
    F1_WEIGHTED_EXPR,
    PREDICTIONS_CTE,
    SHEET_CTE,
)

CLASSIFICATION_SCORES = f"""WITH {PREDICTIONS_CTE}
SELECT run_id, target_name, split_name, {CONFUSION_EXPR},
       CASE WHEN tp = count(*) THEN f1_positive WHEN tn = count(*) THEN f1_negative
            ELSE (f1_positive + f1_negative) / 2 END AS f1_macro,
       (tp + tn) / count(*) AS f1_micro, {F1_WEIGHTED_EXPR}
FROM predictions GROUP BY run_id, target_name, split_name"""

LOG_LIKELIHOOD = f"""WITH {PREDICTIONS_CTE}
SELECT run_id, target_name, split_name, count(*) AS n_predictions, count(*) FILTER (q = 0) AS n_impossible,
       CASE WHEN n_impossible > 0 THEN '-inf'::DOUBLE ELSE sum(ln(nullif(q, 0))) END AS log_likelihood
FROM (SELECT *, CASE WHEN label = 1 THEN probability ELSE 1 - probability END AS q FROM predictions)
GROUP BY run_id, target_name, split_name"""

HELD_OUT_ROC_AUC = f"""WITH {PREDICTIONS_CTE},
held_out AS (SELECT * FROM predictions WHERE split_name = 'held_out'),
areas AS (
    SELECT run_id, target_name, avg((sign(p.probability - n.probability) + 1) / 2) AS roc_auc
    FROM held_out p JOIN held_out n USING (run_id, target_name) WHERE p.label = 1 AND n.label = 0 GROUP BY ALL
)
SELECT run_id, target_name, count(*) FILTER (label = 1) AS n_positives, count(*) FILTER (label = 0) AS n_negatives,
       roc_auc
FROM held_out LEFT JOIN areas USING (run_id, target_name) GROUP BY ALL"""

MISCLASSIFIED_SAMPLES = f"""WITH {PREDICTIONS_CTE}
SELECT run_id, target_name, sample_name, split_name, class_code, probability,
       CASE WHEN predicted = 1 THEN 'false_positive' ELSE 'false_negative' END AS error_kind
FROM predictions WHERE label <> predicted"""

PROBABILITY_AND_CONTENT = f"""WITH {PREDICTIONS_CTE}, {SHEET_CTE}
SELECT run_id, target_name, sample_name, label, probability, tcc
FROM predictions JOIN samples USING (sample_name) WHERE split_name = 'held_out'"""

RECALL_BY_CONTENT = f"""WITH {PREDICTIONS_CTE}, {SHEET_CTE}
SELECT target_name, coalesce(tcc_group, 'unknown') AS tcc_group, count(*) AS n_positives,
       count(*) FILTER (probability > 0.5) AS n_found, n_found / n_positives AS recall,
       avg(probability) AS mean_probability
FROM predictions LEFT JOIN samples USING (sample_name) WHERE split_name = 'held_out' AND label = 1 GROUP BY 1, 2"""

LATEST_PREDICTIONS = f"""WITH {PREDICTIONS_CTE}
SELECT target_name, sample_name, run_id, split_name, class_code, label, probability, predicted
FROM predictions QUALIFY run_id = max(run_id) OVER (PARTITION BY target_name, sample_name)"""

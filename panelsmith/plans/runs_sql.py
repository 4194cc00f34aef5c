"""DuckDB SQL equivalents of the jobs in :mod:`panelsmith.plans.runs`."""

from panelsmith.plans.study_sql import names, number, strip


def _first_match(pattern: str, group: int = 1) -> str:
    return f"regexp_extract_all(file_text, $${pattern}$$, {group})[1]"


_CONFUSION_PATTERN = r"Confusion Matrix:\s*TN \| FP\s*\[\[\s*(\d+)\s+(\d+)\s*\]\s*\[\s*(\d+)\s+(\d+)\s*\]\]\s*FN \| TP"
_VOTE_PATTERN = r"best parameter=\{'C': (-?\d+\.?\d*)\}, Score=-?\d+\.?\d*, Outer Validation MCC Score: (-?\d+\.?\d*)"

_LOGS_CTE = f"""
logs AS (
    SELECT file_path AS source_file,
           {strip(_first_match(r"Target Class:\s*\[(.*?)\]"))} AS tumor_type,
           {number(_first_match(r"Best parameters: \{[^}]*?'C': ([^,}]*)[,}]"))} AS c,
           {number(_first_match(r"Best parameters: \{[^}]*?'l1_ratio': ([^,}]*)[,}]"))} AS l1_ratio,
           TRY_CAST({_first_match(r"Number of significant proteins: (\d+)")} AS BIGINT) AS proteins_selected,
           {number(_first_match(r"Selected hyperparameter C: ([^\s;]+)"))} AS ridge_c,
           {_first_match(r"Train MCC Score: (-?[\d.]+ ± [\d.]+)")} AS mcc_train,
           {number(_first_match(r"MCC test: (-?[\d.]+)"))} AS mcc_test,
           TRY_CAST({_first_match(_CONFUSION_PATTERN, 1)} AS BIGINT) AS tn, TRY_CAST({_first_match(_CONFUSION_PATTERN, 2)} AS BIGINT) AS fp,
           TRY_CAST({_first_match(_CONFUSION_PATTERN, 3)} AS BIGINT) AS fn, TRY_CAST({_first_match(_CONFUSION_PATTERN, 4)} AS BIGINT) AS tp,
           file_text, modified_at
    FROM run_files WHERE file_text IS NOT NULL AND file_path LIKE '%.txt' AND file_path NOT LIKE '%/%'
)"""

_FINAL_LISTS_CTE = f"""
final_lists AS (
    SELECT file_path, {names("file_text")} AS listed,
           translate(replace(split_part(file_path, '/', 2), '_selected_features.txt', ''), '0123456789', '')
               AS catalog_key
    FROM run_files WHERE file_text IS NOT NULL AND regexp_full_match(file_path, '[^/]*_final/[^/]*[.]txt')
)"""

RUN_SUMMARY = f"WITH {_LOGS_CTE} SELECT * EXCLUDE (file_text, modified_at) FROM logs"

SUMMARY_GAPS = f"""
SELECT field_name, n_logs, n_missing FROM (
    UNPIVOT (SELECT count(*) AS n_logs, count(*) - count(COLUMNS(* EXCLUDE (source_file))) FROM ({RUN_SUMMARY}))
    ON COLUMNS(* EXCLUDE (n_logs)) INTO NAME field_name VALUE n_missing
)"""

BEST_RUNS = f"""WITH {_LOGS_CTE}
SELECT tumor_type, count(*) OVER runs AS n_runs, avg(mcc_test) OVER runs AS mean_mcc_test, source_file, mcc_test,
       ridge_c, proteins_selected
FROM logs WHERE tumor_type IS NOT NULL AND mcc_test IS NOT NULL WINDOW runs AS (PARTITION BY tumor_type)
QUALIFY row_number() OVER (runs ORDER BY mcc_test DESC, modified_at DESC, source_file) = 1"""

RIDGE_VOTES = f"""WITH {_LOGS_CTE},
votes AS (
    SELECT tumor_type, unnest(regexp_extract_all(file_text, $${_VOTE_PATTERN}$$, 1))::DOUBLE AS c,
           unnest(regexp_extract_all(file_text, $${_VOTE_PATTERN}$$, 2))::DOUBLE AS mcc
    FROM logs WHERE tumor_type IS NOT NULL
)
SELECT tumor_type, c, count(*) AS n_votes, avg(mcc) AS mean_mcc,
       row_number() OVER (rivals ORDER BY n_votes DESC, round(mean_mcc, 9) DESC, c) = 1 AS chosen_by_count,
       row_number() OVER (rivals ORDER BY round(mean_mcc, 9) DESC, n_votes DESC, c) = 1 AS chosen_by_mean
FROM votes GROUP BY tumor_type, c WINDOW rivals AS (PARTITION BY tumor_type)"""

FEATURE_CATALOG = f"""WITH {_FINAL_LISTS_CTE}
SELECT file_path, generate_subscripts(listed, 1)::INT AS list_rank, catalog_key, unnest(listed) AS feature
FROM final_lists"""

MARKER_RECURRENCE = f"""WITH {_FINAL_LISTS_CTE}
SELECT catalog_key, feature, count(DISTINCT file_path) AS n_lists,
       n_lists / (SELECT count(*) FROM final_lists l WHERE l.catalog_key = m.catalog_key) AS list_share,
       count(*) OVER (PARTITION BY feature) AS n_keys
FROM (SELECT *, unnest(listed) AS feature FROM final_lists) m GROUP BY catalog_key, feature"""

PANEL_OVERLAP = f"""WITH {_FINAL_LISTS_CTE},
compared AS (
    SELECT file_path, target_name, list_distinct(listed) AS final, list_distinct({names("feature_list")}) AS in_use
    FROM final_lists JOIN target_settings ON catalog_key = target_name
)
SELECT file_path, target_name, len(list_intersect(final, in_use)) AS n_shared, len(final) - n_shared AS n_only_final,
       len(in_use) - n_shared AS n_only_current,
       coalesce(array_to_string(list_sort(list_intersect(final, in_use)), '|'), '') AS shared_features
FROM compared"""

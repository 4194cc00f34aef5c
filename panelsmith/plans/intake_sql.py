"""DuckDB SQL reference queries for the jobs in :mod:`panelsmith.plans.intake`."""

from panelsmith.plans.study_sql import (
    QUANT_CTE,
    SHEET_CTE,
    split_fields,
    number,
    peptide_count,
    sample_id,
)

_FILES_CTE = f"""
lines AS (
    SELECT file_path, line_no, line_text, {split_fields("line_text", "sep")} AS parts
    FROM (SELECT *, CASE lower(file_path[-4:]) WHEN '.csv' THEN ',' WHEN '.tsv' THEN chr(9) WHEN '.txt' THEN chr(9)
                    END AS sep FROM matrix_lines)
    WHERE sep IS NOT NULL
),
headers AS (SELECT file_path, parts AS header, len(parts) AS n_fields FROM lines WHERE line_no = 0),
data_lines AS (SELECT * FROM lines JOIN headers USING (file_path) WHERE line_no <> 0 AND line_text <> ''),
accepted AS (SELECT file_path, line_no, parts FROM data_lines WHERE parts[1] <> '' AND len(parts) <= n_fields),
sample_columns AS (
    SELECT file_path, i::INT AS col_no, {sample_id("header[i + 1]")} AS sample_name,
           i <= (n_fields - 1) // 2 AS first_half
    FROM headers, range(1, n_fields) r(i) WHERE sample_name <> ''
),
evidence_columns AS (
    SELECT file_path, sample_name, max(col_no) AS evidence_col FROM sample_columns WHERE NOT first_half GROUP BY ALL
),
delivered AS (
    SELECT file_path, line_no, col_no, sample_name, parts[1] AS feature, {number("parts[col_no + 1]")} AS intensity,
           CASE WHEN evidence_col IS NOT NULL THEN {peptide_count("nullif(parts[evidence_col + 1], '')")} END AS peptides
    FROM accepted JOIN sample_columns USING (file_path) LEFT JOIN evidence_columns USING (file_path, sample_name)
    WHERE file_path LIKE 'quant/%' AND first_half
)"""

CURRENT_SAMPLES = f"""WITH {SHEET_CTE}
SELECT * FROM samples JOIN (SELECT sample_name, count(*) AS n_entries FROM entries GROUP BY ALL) USING (sample_name)"""

FILE_REPORT = f"""WITH {_FILES_CTE},
shapes AS (
    SELECT h.file_path, h.n_fields, count(parts) AS n_lines, count(*) FILTER (len(parts) < h.n_fields) AS n_short,
           count(*) FILTER (len(parts) > h.n_fields) AS n_overlong, count(DISTINCT nullif(parts[1], '')) AS n_features
    FROM headers h LEFT JOIN data_lines USING (file_path) GROUP BY ALL
),
unpaired AS (SELECT file_path FROM sample_columns GROUP BY file_path, sample_name HAVING count(DISTINCT first_half) = 1)
SELECT file_path,
       CASE WHEN lower(file_path[-4:]) NOT IN ('.csv', '.tsv', '.txt') THEN 'unsupported_extension'
            WHEN n_fields IS NULL THEN 'no_header' WHEN n_fields < 2 THEN 'no_samples' WHEN n_lines = 0 THEN 'no_rows'
            WHEN file_path LIKE 'quant/%' AND file_path IN (FROM unpaired) THEN 'unpaired_blocks'
            ELSE 'ok' END AS status,
       n_fields, n_lines, n_short, n_overlong, n_features
FROM (SELECT DISTINCT file_path FROM matrix_lines) LEFT JOIN shapes USING (file_path)"""

DELIVERED_INTENSITIES = f"WITH {_FILES_CTE} SELECT * FROM delivered"

DELIVERED_ZSCORES = f"""WITH {_FILES_CTE}
SELECT file_path, line_no, col_no, sample_name, parts[1] AS feature, {number("parts[col_no + 1]")} AS zscore
FROM accepted JOIN sample_columns USING (file_path) WHERE file_path LIKE 'zscore/%'"""

CURRENT_MEASUREMENTS = f"WITH {QUANT_CTE} SELECT sample_name, feature, batch_id, intensity, peptides FROM cells"

MERGED_MEASUREMENTS = f"""WITH {QUANT_CTE}, {_FILES_CTE},
winners AS (
    SELECT * FROM delivered
    QUALIFY row_number() OVER (PARTITION BY sample_name, feature ORDER BY file_path DESC, line_no DESC, col_no DESC) = 1
)
SELECT sample_name, feature, CASE WHEN file_path IS NULL THEN c.intensity ELSE w.intensity END AS intensity,
       CASE WHEN file_path IS NULL THEN 'kept' WHEN batch_id IS NULL THEN 'inserted' ELSE 'updated' END AS outcome,
       file_path AS source_file
FROM cells c FULL JOIN winners w USING (sample_name, feature)"""

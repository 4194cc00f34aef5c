"""DuckDB SQL for the cleaned study views, as common table expressions for the other ``*_sql`` modules.

These queries are reference implementations of the jobs, written for clarity rather than scale. They share no
code with the jobs, so tests can compare the two independently.
"""


def strip(text: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return rf"regexp_replace({text}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def finite_or_null(value: str) -> str:
    """Return SQL that replaces a non-finite double with null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def number(text: str) -> str:
    """Return SQL that parses a string as a finite decimal number, or yields null if it is invalid."""
    decimal_expr = (
        rf"regexp_extract({strip(text)}, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')"
    )
    return finite_or_null(f"TRY_CAST({decimal_expr} AS DOUBLE)")


def sample_id(header: str) -> str:
    """Return SQL that extracts the sample ID from a column header."""
    return strip(
        f"replace(replace(replace({header}, 'Identification metadata ', ''), 'zscore_', ''), 'pat_', '')"
    )


def peptide_count(evidence: str) -> str:
    """Return SQL that parses the peptide count from an identification evidence string."""
    cleaned_expr = f"replace(regexp_replace({evidence}, 'num_peptides=|;', '', 'g'), 'detected in batch', '0')"
    return f"CASE WHEN {evidence} IS NULL THEN 0 ELSE {number(cleaned_expr)} END"


def names(text: str) -> str:
    """Return SQL that splits a string into trimmed, non-blank lines."""
    return f"[{strip('x')} FOR x IN string_split(coalesce({text}, ''), chr(10)) IF {strip('x')} <> '']"


def split_fields(line: str, separator: str) -> str:
    """Return SQL that splits a delimited line into fields and unquotes them."""
    pattern = f"""{separator} || '("(?:[^"]|"")*"|[^' || {separator} || ']*)'"""
    unquote_expr = (
        """CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END"""
    )
    return f"[{unquote_expr} FOR f IN regexp_extract_all({separator} || {line}, {pattern}, 1)]"


def _nullable_field(field: str) -> str:
    null_tokens = (
        "'', 'NA', 'NaN', 'nan', 'N/A', 'n/a', 'None', 'TBD', 'notavailable', 'missing'"
    )
    return f"CASE WHEN {field} NOT IN ({null_tokens}) THEN {field} END"


LABEL = (
    "coalesce(list_contains(string_split(target_name, '_'), class_code), false)::INT"
)
PROBABILITY_EXPR = "1 / (1 + exp(least(-score, 700)))"

CONFUSION_EXPR = """
    count(*) FILTER (label = 0 AND predicted = 0) AS tn, count(*) FILTER (label = 0 AND predicted = 1) AS fp,
    count(*) FILTER (label = 1 AND predicted = 0) AS fn, count(*) FILTER (label = 1 AND predicted = 1) AS tp,
    coalesce((tp * tn - fp * fn) / nullif(sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)), 0), 0) AS mcc,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_positive,
    coalesce(2 * tn / nullif(2 * tn + fp + fn, 0), 0) AS f1_negative"""
F1_WEIGHTED_EXPR = (
    "((tp + fn) * f1_positive + (tn + fp) * f1_negative) / count(*) AS f1_weighted"
)

SHEET_CTE = f"""
entries AS (
    SELECT * FROM (
        SELECT {strip(_nullable_field("sample_name"))} AS sample_name, sheet_row, {_nullable_field("code_oncotree")} AS class_code,
               coalesce({number("tcc_bioinfo")}, {number("tumor_cell_content")}) AS tcc,
               {_nullable_field("tcc_group")} AS tcc_group
        FROM sample_metadata
    ) WHERE sample_name <> ''
),
samples AS (SELECT * FROM entries QUALIFY sheet_row = max(sheet_row) OVER (PARTITION BY sample_name))"""

_LATEST_ROW_NUMBER_EXPR = "row_number() OVER (PARTITION BY sample_name, feature ORDER BY batch_id DESC, line_no DESC, col_no DESC)"

QUANT_CTE = f"""
quant_rows AS (
    SELECT DISTINCT batch_id, line_no, col_no, measured_at, {sample_id("sample_header")} AS sample_name,
           gene_names AS feature, {finite_or_null("intensity")} AS intensity, {peptide_count("identification")} AS peptides
    FROM quant_cells WHERE feature <> '' AND sample_name <> ''
),
cells AS (SELECT * FROM quant_rows QUALIFY {_LATEST_ROW_NUMBER_EXPR} = 1),
measured AS (SELECT DISTINCT sample_name FROM cells),
features AS (SELECT DISTINCT feature FROM cells)"""

ZSCORES_CTE = f"""
zscores AS (
    SELECT {sample_id("sample_header")} AS sample_name, gene_names AS feature, {finite_or_null("zscore")} AS zscore
    FROM zscore_cells WHERE feature <> '' AND sample_name <> '' QUALIFY {_LATEST_ROW_NUMBER_EXPR} = 1
)"""

SCREENED_CTE = f"""{SHEET_CTE}, {QUANT_CTE},
judged AS (
    SELECT *, CASE WHEN class_code LIKE '%NOS' THEN 'unspecified_class'
                   WHEN tcc_group IN ('very low', 'notdefined') THEN 'low_content'
                   WHEN class_code IS NULL THEN 'no_class'
                   WHEN sample_name NOT IN (FROM measured) THEN 'unmeasured' END AS reason
    FROM samples
),
screened AS (SELECT *, reason IS NULL AS eligible FROM judged)"""

SPLIT_CTE = f"""
header AS (SELECT gene_names AS feature, row_number() OVER (ORDER BY col_no) AS place FROM split_columns),
split_rows AS (
    SELECT sample_name, split_name, code_oncotree AS class_code, {finite_or_null("tcc")} AS tcc, tcc_group, intensities
    FROM saved_split
    WHERE split_name IN ('train', 'held_out') AND sample_name IS NOT NULL
      AND len(intensities) = (SELECT count(*) FROM header)
      AND len([x FOR x IN intensities IF isfinite(x)]) = len(intensities)
    QUALIFY row_id = max(row_id) OVER (PARTITION BY sample_name)
),
split_values AS (SELECT * EXCLUDE (intensities, place), intensities[place] AS value FROM split_rows, header),
panels AS (
    SELECT target_name, feature, list_position({names("feature_list")}, feature) AS panel_place
    FROM target_settings, header WHERE panel_place IS NOT NULL
)"""

EXTERNAL_CTE = f"""
lines AS (
    SELECT file_path, first_col, end_col, line_no, {split_fields("line", "','")} AS parts
    FROM (SELECT *, unnest(texts) AS line, generate_subscripts(texts, 1) AS line_no
          FROM (SELECT * EXCLUDE (file_text), regexp_split_to_array(file_text, '\\r?\\n') AS texts FROM external_files))
),
usable AS (
    SELECT file_path, first_col, end_col, parts AS header, list_position(parts, 'Gene names') AS key_place
    FROM lines WHERE line_no = 1 AND key_place IS NOT NULL
),
sample_columns AS (
    SELECT file_path, i::INT AS col_no, {sample_id("header[i + 1]")} AS sample_name
    FROM usable, range(len(header)) r(i) WHERE i >= first_col AND i < end_col AND sample_name <> ''
),
last_lines AS (
    SELECT file_path, parts[key_place] AS feature, parts FROM lines JOIN usable USING (file_path)
    WHERE line_no > 1 AND feature <> '' QUALIFY line_no = max(line_no) OVER (PARTITION BY file_path, feature)
),
external_cells AS (
    SELECT file_path, col_no, feature, sample_name, {number("parts[col_no + 1]")} AS value
    FROM sample_columns JOIN last_lines USING (file_path)
)"""

MODELS_CTE = f"""
model_terms AS (
    SELECT target_name, term_name AS feature, coalesce({finite_or_null("coefficient")}, 0) AS coefficient,
           coalesce({finite_or_null("scaler_mean")}, 0) AS scaler_mean, {finite_or_null("scaler_var")} AS scaler_var,
           CASE WHEN {finite_or_null("scaler_var")} > 0 THEN sqrt(scaler_var) ELSE 1 END AS scaler_scale
    FROM saved_models WHERE term_name <> 'Intercept'
),
models AS (
    SELECT target_name, coalesce(max({finite_or_null("coefficient")}) FILTER (term_name = 'Intercept'), 0) AS intercept
    FROM saved_models GROUP BY ALL
)"""

SCORE_EXPR = "intercept + coalesce(sum(coefficient * (value - scaler_mean) / scaler_scale), 0) AS score"

PREDICTIONS_CTE = f"""
predictions AS (
    SELECT run_id, target_name, split_name, sample_name, code_oncotree AS class_code, probability,
           {LABEL} AS label, (probability > 0.5)::INT AS predicted
    FROM run_predictions WHERE isfinite(probability) AND probability BETWEEN 0 AND 1
    QUALIFY row_number() OVER (PARTITION BY run_id, target_name, sample_name ORDER BY row_id DESC) = 1
)"""

FOLD_TERMS = """
fold_terms AS (
    SELECT DISTINCT *, CASE WHEN term_name = 'Intercept' THEN 'intercept'
                            WHEN term_name IN ('F1_1', 'F1_0', 'F1_weighted', 'MCC_score') THEN 'metric'
                            ELSE 'feature' END AS kind
    FROM fold_coefficients WHERE isfinite(term_value)
)"""

"""DuckDB SQL reference queries for the jobs in :mod:`panelsmith.plans.maps`."""

from panelsmith.plans.study_sql import EXTERNAL_CTE, LABEL, SPLIT_CTE

_PAIRS_CTE = f"""{SPLIT_CTE},
listed AS (SELECT *, {LABEL} AS label FROM split_values JOIN panels USING (feature)),
pairs AS (
    SELECT target_name, label, a.feature AS feature_a, b.feature AS feature_b, a.value AS a, b.value AS b
    FROM listed a JOIN listed b USING (target_name, sample_name, label) WHERE a.panel_place <= b.panel_place
)"""


def _votes_cte(query_filter: str, reference_filter: str) -> str:
    """Build CTEs that aggregate the five nearest reference samples of each query sample, for every panel.

    Panels are standardised on the reference samples.
    """
    return f"""{SPLIT_CTE},
scaler AS (
    SELECT feature, avg(value) AS mean, CASE WHEN min(value) = max(value) THEN 1 ELSE stddev_pop(value) END AS scale
    FROM split_values WHERE {reference_filter} GROUP BY feature
),
points AS (
    SELECT target_name, sample_name, split_name, class_code, {LABEL} AS label,
           list((value - mean) / scale ORDER BY panel_place) AS point
    FROM split_values JOIN panels USING (feature) JOIN scaler USING (feature) GROUP BY ALL
),
nearest AS (
    SELECT a.target_name, a.sample_name, a.class_code, a.label, b.sample_name AS neighbor_name, b.label AS vote,
           list_distance(a.point, b.point) AS distance
    FROM (FROM points WHERE {query_filter}) a JOIN (FROM points WHERE {reference_filter}) b
      ON a.target_name = b.target_name AND a.sample_name <> b.sample_name
    QUALIFY row_number() OVER (PARTITION BY a.target_name, a.sample_name ORDER BY distance, neighbor_name) <= 5
),
votes AS (
    SELECT target_name, sample_name, class_code, label,
           first(neighbor_name ORDER BY distance, neighbor_name) AS nearest_name, min(distance) AS nearest_distance,
           count(*) AS n_neighbors, sum(vote)::BIGINT AS n_positive
    FROM nearest GROUP BY ALL
)"""


TRAINING_VOTES = f"""WITH {_votes_cte("split_name = 'held_out'", "split_name = 'train'")}
SELECT *, (2 * n_positive > n_neighbors)::INT AS predicted FROM votes"""

CONTRADICTED_LABELS = f"""WITH {_votes_cte("true", "true")}
FROM votes WHERE abs(n_positive / n_neighbors - label) > 0.5"""

EXTERNAL_VOTES = f"""WITH {EXTERNAL_CTE}, {_votes_cte("false", "split_name = 'train'")},
outside AS (
    SELECT file_path, col_no, target_name, sample_name, count(*) - count(value) AS n_missing,
           list(coalesce((value - mean) / scale, 0) ORDER BY panel_place) AS point
    FROM (FROM sample_columns, panels) JOIN scaler USING (feature)
    LEFT JOIN external_cells USING (file_path, col_no, sample_name, feature)
    GROUP BY file_path, col_no, target_name, sample_name
),
closest AS (
    SELECT a.file_path, a.col_no, a.target_name, a.sample_name, n_missing, b.sample_name AS neighbor_name,
           b.label AS vote, list_distance(a.point, b.point) AS distance
    FROM outside a JOIN points b ON a.target_name = b.target_name AND b.split_name = 'train'
    QUALIFY row_number() OVER (PARTITION BY a.file_path, a.col_no, a.target_name ORDER BY distance, neighbor_name) <= 5
)
SELECT file_path, col_no, target_name, sample_name, n_missing,
       first(neighbor_name ORDER BY distance, neighbor_name) AS nearest_name, min(distance) AS nearest_distance,
       count(*) AS n_neighbors, sum(vote)::BIGINT AS n_positive, (2 * sum(vote) > count(*))::INT AS predicted
FROM closest GROUP BY file_path, col_no, target_name, sample_name, n_missing"""

NEAREST_SAMPLES = f"""WITH {SPLIT_CTE},
scaled AS (
    SELECT *, (value - avg(value) OVER f) / coalesce(nullif(stddev_pop(value) OVER f, 0), 1) AS z
    FROM split_values JOIN panels USING (feature) WHERE target_name = 'VELM' WINDOW f AS (PARTITION BY feature)
),
points AS (SELECT sample_name, class_code, list(z ORDER BY panel_place) AS point FROM scaled GROUP BY ALL),
distances AS (
    SELECT a.sample_name, b.sample_name AS neighbor_name, list_distance(a.point, b.point) AS distance,
           a.class_code = b.class_code AS same_class
    FROM points a JOIN points b ON a.sample_name <> b.sample_name
)
SELECT sample_name, (row_number() OVER nearest)::INT AS neighbor_rank, neighbor_name, distance, same_class
FROM distances WINDOW nearest AS (PARTITION BY sample_name ORDER BY distance, neighbor_name)
QUALIFY neighbor_rank <= 5"""

PAIR_CORRELATIONS = f"""WITH {_PAIRS_CTE}
SELECT target_name, label, feature_a, feature_b, count(*) AS n_samples, avg(a) AS mean_a, avg(b) AS mean_b,
       CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS correlation
FROM pairs WHERE feature_a <> feature_b GROUP BY ALL"""

PAIR_HISTOGRAMS = f"""WITH {_PAIRS_CTE}
SELECT target_name, label, feature_a, feature_b, floor(a / 0.25)::BIGINT AS bin_a, floor(b / 0.25)::BIGINT AS bin_b,
       count(*) AS n_samples
FROM pairs GROUP BY ALL"""

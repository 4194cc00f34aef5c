"""Test helpers for building small study datasets, querying them with DuckDB and comparing results."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from panelsmith.sources.outputs import Table
from panelsmith.sources.tables import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", tz="UTC"),
    "array<double>": pa.list_(pa.float64()),
}


def make_study_table(name, rows):
    """Build an Arrow table from tuples using the schema of the named study table."""
    columns = [column.split() for column in SCHEMAS[name].split(", ")]
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_study(data_dir, like=None, **tables):
    """Write the given tables (tuples or Arrow) as Parquet. Omitted tables are copied from study ``like``, or empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        rows = (
            tables[name] if name in tables else read_table(like, name) if like else []
        )
        pq.write_table(
            rows if isinstance(rows, pa.Table) else make_study_table(name, rows),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)


def read_table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet")


def read_job_output(spark, output_dir, name):
    """Read a job's output table."""
    return Table(spark, f"{output_dir}/{name}").read()


def run_duckdb_query(data_dir, sql):
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{table_path}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that column names, types and rows match, ignoring row order and comparing doubles to nine digits."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    for name, left, right in zip(
        actual.column_names,
        actual.sort_by(sort_keys).columns,
        expected.sort_by(sort_keys).columns,
    ):
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), name
            atol = 0 if name in ("p_value", "p_adjusted") else 1e-11
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=atol, err_msg=name
            )
        elif not left.equals(right):
            mismatches = [
                pair
                for pair in zip(left.to_pylist(), right.to_pylist())
                if pair[0] != pair[1]
            ]
            assert not mismatches[:5], name


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def sigmoid(logits):
    return np.exp(-np.logaddexp(0, -logits))


def balanced(labels):
    return len(labels) / (2 * np.bincount(labels)[labels])


def optimality_gap(
    values, labels, intercept, coefficients, c=1.0, l1_ratio=0.0, weights=None
):
    """Return the largest violation of the KKT optimality conditions for the regularized logistic loss."""
    coefficients = np.asarray(coefficients)
    weights = balanced(labels) if weights is None else weights
    residuals = c * weights * (sigmoid(values @ coefficients + intercept) - labels)
    gradient = residuals @ values + (1 - l1_ratio) * coefficients
    violations = np.where(
        coefficients != 0,
        np.abs(gradient + l1_ratio * np.sign(coefficients)),
        np.abs(gradient) - l1_ratio,
    )
    return max(abs(residuals.sum()), violations.max())


def ridge_scores(values, labels, c, test_values):
    """Fit a class-balanced L2 logistic regression with damped Newton steps and return logits for ``test_values``."""
    feature_means = values.mean(axis=0)
    design = np.column_stack([np.ones(len(values)), values - feature_means])
    weights = c * balanced(labels)
    penalty = np.diag([0.0] + [1.0] * values.shape[1])
    params = np.zeros(values.shape[1] + 1)
    for _ in range(80):
        p = sigmoid(design @ params)
        hessian = design.T * (weights * p * (1 - p)) @ design + penalty
        params -= (
            np.linalg.solve(hessian, weights * (p - labels) @ design + penalty @ params)
            / 2
        )
    return params[0] + (test_values - feature_means) @ params[1:]


def elastic_scores(values, labels, c, l1_ratio, test_values):
    """Fit an unweighted logistic elastic net by proximal gradient descent and return logits for ``test_values``."""
    design = np.column_stack([np.ones(len(values)), values])
    params = np.zeros(design.shape[1])
    step_size = 4 / (c * np.linalg.norm(design, 2) ** 2)
    for _ in range(5000):
        params -= step_size * c * (sigmoid(design @ params) - labels) @ design
        soft_thresholded = np.sign(params[1:]) * np.maximum(
            np.abs(params[1:]) - step_size * l1_ratio, 0
        )
        params[1:] = soft_thresholded / (1 + step_size * (1 - l1_ratio))
    return params[0] + test_values @ params[1:]


def confusion(labels, predictions):
    return np.bincount(
        2 * np.asarray(labels, dtype=int) + np.asarray(predictions, dtype=int),
        minlength=4,
    ).tolist()


def f1_scores(labels, predictions):
    """Return the F1 scores for label 1 and label 0, and their support-weighted mean."""
    tn, fp, fn, tp = confusion(labels, predictions)
    positive_f1, negative_f1 = (
        2 * correct / (2 * correct + fp + fn) if correct else 0.0
        for correct in (tp, tn)
    )
    return (
        positive_f1,
        negative_f1,
        (positive_f1 * (tp + fn) + negative_f1 * (tn + fp)) / len(labels),
    )


def mcc(labels, predictions):
    tn, fp, fn, tp = confusion(labels, predictions)
    marginal_product = (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)
    return (
        (tp * tn - fp * fn) / math.sqrt(marginal_product) if marginal_product else 0.0
    )

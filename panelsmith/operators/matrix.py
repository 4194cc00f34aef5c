"""Sample-by-feature matrices: one row per sample, with its values in one array column."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelsmith.functions.expressions import bind, typed_literal
from panelsmith.runtime import MAX_FEATURES, create_local_df, materialize
from panelsmith.sources.buckets import materialize_by_sample


@dataclass(frozen=True)
class Matrix:
    """A DataFrame whose ``vector`` column holds one nullable value per entry of ``features``, in order.

    Features are stored as array elements rather than columns, so query plans do not grow with the number of proteins.
    """

    rows: DataFrame
    features: tuple[str, ...]

    @cached_property
    def index(self) -> dict[str, int]:
        """Mapping from feature name to its position in the vector."""
        return {feature: position for position, feature in enumerate(self.features)}

    def positions(self, features: Iterable[str]) -> list[int]:
        return [self.index[feature] for feature in features]

    def with_rows(self, rows: DataFrame) -> Matrix:
        return Matrix(rows, self.features)

    def where(self, condition: Column | str) -> Matrix:
        return self.with_rows(self.rows.where(condition))

    def drop(self, *columns: str) -> Matrix:
        return self.with_rows(self.rows.drop(*columns))

    def join(self, metadata: DataFrame, how: str = "inner") -> Matrix:
        """Join sample metadata on ``sample_name``, never by position."""
        return self.with_rows(self.rows.join(metadata, "sample_name", how))

    def materialize(self) -> Matrix:
        return self.with_rows(materialize(self.rows))

    def by_sample(self) -> Matrix:
        """Materialize bucketed by sample, so joins do not reshuffle the vectors and reads of other columns skip them."""
        return self.with_rows(materialize_by_sample(self.rows))

    def restrict(self, features: Iterable[str]) -> Matrix:
        """Select the given features, in the given order. Unknown and duplicate names are ignored."""
        selected = filter_known_features(features, self.index)
        if selected == self.features:
            return self
        return Matrix(
            self.rows.withColumn(
                "vector",
                select_positions(typed_literal(self.positions(selected), "array<int>")),
            ),
            selected,
        )

    def per_panel(self, panels: Mapping[str, Sequence[str]]) -> DataFrame:
        """Return one row per sample and panel, with ``target_name`` and a ``vector`` in the panel's feature order."""
        panel_records = [
            {"target_name": name, "_positions": self.positions(panel)}
            for name, panel in panels.items()
        ]
        exploded = self.rows.select(
            "*",
            F.inline(
                typed_literal(
                    panel_records,
                    "array<struct<target_name: string, _positions: array<int>>>",
                )
            ),
        )
        return exploded.withColumn(
            "vector", select_positions(F.col("_positions"))
        ).drop("_positions")

    def melt(self, keys: Sequence[str], **array_cols: str) -> DataFrame:
        """Unpivot to one row per sample and ``feature``. ``array_cols`` maps output columns to feature-aligned arrays."""
        features = F.posexplode(typed_literal(self.features, "array<string>")).alias(
            "_position", "feature"
        )
        return self.rows.select("*", features).selectExpr(
            *keys,
            "feature",
            *(f"{array}[_position] AS {name}" for name, array in array_cols.items()),
        )


def filter_known_features(
    names: Iterable[str], known: Iterable[str]
) -> tuple[str, ...]:
    """Return the names found in ``known``, deduplicated and in order of first occurrence."""
    known = set(known)
    return tuple(name for name in dict.fromkeys(names) if name in known)


def select_positions(positions: Column, vector_col: str = "vector") -> Column:
    """Return the vector's values at the given positions."""
    return bind(
        vector_col,
        lambda values: F.transform(positions, lambda position: values[position]),
    )


def with_positions(cells: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the ``position`` of each cell's ``feature`` in ``features``, or null if it is not found."""
    if len(features) > MAX_FEATURES:
        raise ValueError(f"Found more than {MAX_FEATURES} features.")
    feature_index = create_local_df(
        cells.sparkSession, enumerate(features), "position int, feature string"
    )
    return cells.join(F.broadcast(feature_index), "feature", "left")


def assemble_matrix(
    cells: DataFrame,
    keys: Sequence[str],
    value_col: str,
    features: Sequence[str],
    extra_cols: Sequence[str] = (),
) -> Matrix:
    """Pivot long-format cells into one vector per key.

    Each key must have at most one cell per ``feature``, so a group never holds more than ``len(features)`` entries.
    Each of ``extra_cols`` becomes an array of the same name, aligned with the vector. Every key gets a row, even if
    none of its features is in ``features``.
    """
    array_cols = ["vector", *extra_cols]
    indexed = with_positions(cells, features).selectExpr(
        *keys, "position", f"{value_col} AS vector", *extra_cols
    )
    grouped = indexed.groupBy(*keys).agg(
        F.expr(
            f"collect_list(IF(position IS NULL, NULL, struct(position, {', '.join(array_cols)}))) AS present"
        )
    )
    missing_positions = F.array_except(
        typed_literal(list(range(len(features))), "array<int>"), "present.position"
    )
    entry_type = f"array<struct<position: int, {', '.join(f'{name}: double' for name in array_cols)}>>"
    null_entries = F.arrays_zip(
        missing_positions, *(F.array() for _ in array_cols)
    ).cast(entry_type)
    padded = grouped.withColumn(
        "entries", F.sort_array(F.concat("present", null_entries))
    )
    return Matrix(
        padded.selectExpr(*keys, *(f"entries.{name} AS {name}" for name in array_cols)),
        tuple(features),
    )


def to_wide_frame(matrix: Matrix) -> DataFrame:
    """Convert to one column per feature, for tools that expect wide format. Intended for panel-sized matrices.

    Spark column names are case-insensitive, so colliding names are suffixed with ``_`` until they are unique.
    """
    metadata_cols = [name for name in matrix.rows.columns if name != "vector"]
    used_names = {name.lower() for name in metadata_cols}
    feature_exprs = []
    for position, name in enumerate(matrix.features):
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        feature_exprs.append(f"vector[{position}] AS `{name.replace('`', '``')}`")
    return matrix.rows.selectExpr(*metadata_cols, *feature_exprs)

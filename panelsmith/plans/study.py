"""Entry point to a study directory and the cleaned table views that jobs use as input."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property, partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from panelsmith.functions.text import parse_name_list
from panelsmith.operators import cells
from panelsmith.operators.cohort import screen_samples
from panelsmith.operators.evaluation import get_latest_predictions
from panelsmith.operators.external import ExternalCohorts
from panelsmith.operators.matrix import Matrix, filter_known_features
from panelsmith.operators.model_blocks import ModelBlocks
from panelsmith.operators.models import ModelList, models_from_terms
from panelsmith.operators.saved_split import build_split_matrix
from panelsmith.operators.sheet import get_latest_samples
from panelsmith.operators.stability import deduplicate_terms
from panelsmith.runtime import (
    MAX_FEATURES,
    MAX_TARGETS,
    collect_bounded,
    run_concurrently,
)
from panelsmith.settings import ExclusionCriteria, Target
from panelsmith.sources.artifacts import ModelStore
from panelsmith.sources.files import read_cohort_files, read_feature_lists
from panelsmith.sources.tables import check_study_table, read_study_table
from panelsmith.sources.texts import read_text_files_shallow

# Default target for single-target jobs.
DEFAULT_TARGET = "VELM"

# Above this total term count, models are joined in blocks for scoring instead of collected to the driver.
MAX_COLLECTED_TERMS = 20_000


class Study:
    """Lazy views of the tables in ``data_dir``. Only settings, feature names and models are collected."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir)

    def table(self, name: str) -> DataFrame:
        return read_study_table(self.spark, self.data_dir, name)

    def check(self, *names: str) -> None:
        """Validate that the given tables exist and have their required columns."""
        run_concurrently(
            self.spark,
            *(
                partial(check_study_table, self.spark, self.data_dir, name)
                for name in names
            ),
        )

    def samples(self) -> DataFrame:
        """Return ``sample_name, class_code, tcc, tcc_group`` for each sample in the sample sheet."""
        return get_latest_samples(self.table("sample_metadata")).drop(
            "sheet_row", "n_entries"
        )

    def measured_ids(self) -> DataFrame:
        return cells.measured_ids(self.table("quant_cells"))

    def screened_samples(
        self, criteria: ExclusionCriteria = ExclusionCriteria()
    ) -> DataFrame:
        return screen_samples(self.samples(), self.measured_ids(), criteria)

    def quant_rows(self) -> DataFrame:
        return cells.quant_rows(self.table("quant_cells"))

    def zscore_rows(self) -> DataFrame:
        return cells.zscore_rows(self.table("zscore_cells"))

    def intensity_cells(self) -> DataFrame:
        return cells.get_latest_cells(self.quant_rows(), ["intensity"])

    def zscore_cells(self) -> DataFrame:
        return cells.get_latest_cells(self.zscore_rows(), ["zscore"])

    def predictions(self) -> DataFrame:
        return get_latest_predictions(self.table("run_predictions"))

    def fold_terms(self) -> DataFrame:
        return deduplicate_terms(self.table("fold_coefficients"))

    def log_files(
        self, results_dir: str | None = None, extension: str = ".txt"
    ) -> DataFrame:
        """Return the ``run_files`` table, or the candidate log files directly under ``results_dir`` if given."""
        if results_dir:
            return read_text_files_shallow(self.spark, results_dir, extension)
        return self.table("run_files")

    def list_files(self, results_dir: str | None = None) -> DataFrame:
        """Return the ``run_files`` table, or the text files in the ``*_final`` subdirectories of ``results_dir``."""
        return (
            read_text_files_shallow(self.spark, results_dir, ".txt", "_final")
            if results_dir
            else self.table("run_files")
        )

    def external_cohorts(
        self, cohorts_dir: str | None = None, ranges_file: str | None = None
    ) -> ExternalCohorts:
        """Load the ``external_files`` table, or the CSV files under ``cohorts_dir`` listed in ``ranges_file``."""
        if bool(cohorts_dir) != bool(ranges_file):
            raise ValueError("Name both cohorts_dir and ranges_file, or neither.")
        if cohorts_dir:
            return read_cohort_files(self.spark, cohorts_dir, ranges_file)
        return ExternalCohorts(self.table("external_files"))

    def model_terms(self, models_dir: str | None = None) -> DataFrame:
        """Return the ``saved_models`` table, or the models that a job saved to ``models_dir`` if given."""
        return (
            ModelStore(self.spark, models_dir).load()
            if models_dir
            else self.table("saved_models")
        )

    def scoring_models(self, models_dir: str | None = None) -> ModelList | ModelBlocks:
        """Load any number of saved models for scoring."""
        return load_scoring_models(self.model_terms(models_dir))

    @cached_property
    def targets(self) -> list[Target]:
        """All configured targets, sorted by name."""
        settings_df = self.table("target_settings")
        parsed_df = settings_df.withColumns(
            {
                name: parse_name_list(name)
                for name in ("feature_list", "old_feature_list")
            }
        )
        rows = sorted(
            collect_bounded(parsed_df, MAX_TARGETS, "targets"),
            key=lambda row: row.target_name,
        )
        return [
            Target(
                *(tuple(value) if isinstance(value, list) else value for value in row)
            )
            for row in rows
        ]

    @property
    def target_names(self) -> list[str]:
        return [target.name for target in self.targets]

    def select_targets(self, names: Iterable[str] | None) -> list[Target]:
        """Return the targets with the given names, or all targets if ``names`` is None."""
        requested_names = set(self.target_names if names is None else names)
        if unknown_names := sorted(requested_names.difference(self.target_names)):
            raise ValueError(
                f"target_settings has no row for {', '.join(unknown_names)}."
            )
        return [target for target in self.targets if target.name in requested_names]

    def feature_lists(self, lists_dir: str | None = None) -> dict[str, tuple[str, ...]]:
        """Return each target's manually curated feature list, or the lists that a job wrote to ``lists_dir``."""
        if lists_dir:
            return read_feature_lists(self.spark, lists_dir)
        return {target.name: target.feature_list for target in self.targets}

    @cached_property
    def split_features(self) -> tuple[str, ...]:
        """The features of the saved split, in vector index order."""
        header = collect_bounded(
            self.table("split_columns").select("col_no", "gene_names"),
            MAX_FEATURES,
            "features",
        )
        return tuple(row.gene_names for row in sorted(header))

    @cached_property
    def panels(self) -> dict[str, tuple[str, ...]]:
        """Each target's feature list, filtered to the features in the saved split. A panel may be empty."""
        targets, features = run_concurrently(
            self.spark, lambda: self.targets, lambda: self.split_features
        )
        return {
            target.name: filter_known_features(target.feature_list, features)
            for target in targets
        }

    @property
    def filled_panels(self) -> dict[str, tuple[str, ...]]:
        return {name: panel for name, panel in self.panels.items() if panel}

    def saved_split(self, features: Iterable[str] | None = None) -> Matrix:
        """Return the valid rows of the saved split, restricted to ``features`` if given."""
        return build_split_matrix(
            self.table("saved_split"), self.split_features, features
        )

    def panel_split(self) -> Matrix:
        """Return the saved split, restricted to the features used by at least one panel."""
        return self.saved_split(union_panel_features(self.panels))


def load_scoring_models(terms_df: DataFrame) -> ModelList | ModelBlocks:
    """Build models from a stored terms table, collecting it if small and partitioning it into blocks otherwise."""
    if terms_df.count() > MAX_COLLECTED_TERMS:
        return ModelBlocks.from_terms(terms_df)
    return ModelList(terms_df.sparkSession, models_from_terms(terms_df))


def union_panel_features(panels: Mapping[object, Sequence[str]]) -> list[str]:
    """Return the sorted union of the features in all panels."""
    return sorted(set(chain.from_iterable(panels.values())))

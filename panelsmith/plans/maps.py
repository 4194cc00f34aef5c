"""Jobs that compute chart data for exploring a split on each target's panel.

To override the study's saved split and feature lists, set ``split_dir`` to a split from ``export_cohort_split``
and ``lists_dir`` to the output of a selection or training job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelsmith.functions.proteomics import one_vs_rest_label
from panelsmith.geometry.layout import Umap, umap_layout
from panelsmith.geometry.neighbors import nearest_members, nearest_neighbors
from panelsmith.geometry.pairs import pair_correlations, pair_histograms
from panelsmith.geometry.projection import principal_components
from panelsmith.operators.external import build_external_matrix
from panelsmith.operators.matrix import Matrix, filter_known_features
from panelsmith.operators.moments import Moments, matrix_moments, standardize
from panelsmith.operators.splitting import IS_HELD_OUT, IS_TRAIN
from panelsmith.plans.study import DEFAULT_TARGET, Study, union_panel_features
from panelsmith.runtime import materialize
from panelsmith.sources.artifacts import load_complete_features

_MAJORITY_VOTE_EXPR = "int(2 * n_positive > n_neighbors) AS predicted"


def sample_neighbors(
    spark: SparkSession,
    data_dir: str,
    target: str = DEFAULT_TARGET,
    k: int = 5,
    split_dir: str | None = None,
    lists_dir: str | None = None,
) -> DataFrame:
    """Find each sample's exact ``k`` nearest neighbours on a target's standardised panel and flag class matches."""
    split, panels = _load_split_and_panels(
        Study(spark, data_dir), split_dir, lists_dir, [target]
    )
    scaled, _ = _standardize_split(split)
    neighbors = nearest_neighbors(scaled.per_panel(panels), k)
    neighbor_classes = scaled.rows.selectExpr(
        "sample_name AS neighbor_name", "class_code AS neighbor_class"
    )
    return (
        neighbors.join(scaled.rows.select("sample_name", "class_code"), "sample_name")
        .join(neighbor_classes, "neighbor_name")
        .selectExpr(
            "sample_name",
            "neighbor_rank",
            "neighbor_name",
            "distance",
            "class_code <=> neighbor_class AS same_class",
        )
    )


def approx_sample_neighbors(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    split_dir: str | None = None,
    lists_dir: str | None = None,
) -> DataFrame:
    """Build an approximate ``k``-nearest-neighbour graph per panel, trading some recall for far fewer comparisons."""
    split, panels = _load_split_and_panels(Study(spark, data_dir), split_dir, lists_dir)
    return nearest_neighbors(
        _standardize_split(split)[0].per_panel(panels), k, exact=False
    )


def nearest_training_samples(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    split_dir: str | None = None,
    lists_dir: str | None = None,
) -> DataFrame:
    """Classify each held-out sample by majority vote of its ``k`` nearest training samples, for every panel.

    The vote is a baseline that a model should beat. A ``nearest_distance`` of 0 indicates leakage: the same sample is
    in both sets under different names. Panels are standardised on the training samples.
    """
    split, panels = _load_split_and_panels(Study(spark, data_dir), split_dir, lists_dir)
    materialized = split.materialize()
    points = standardize(
        materialized, matrix_moments(materialized.where(IS_TRAIN))
    ).per_panel(panels)
    training = points.where(IS_TRAIN)
    held_out = points.where(IS_HELD_OUT).where(F.lit(not training.isEmpty()))
    return _compute_neighbor_votes(
        nearest_members(held_out, training, k), materialized
    ).selectExpr("*", _MAJORITY_VOTE_EXPR)


def external_nearest_samples(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    split_dir: str | None = None,
    lists_dir: str | None = None,
    cohorts_dir: str | None = None,
    ranges_file: str | None = None,
) -> DataFrame:
    """Classify each external cohort sample by majority vote of its ``k`` nearest training samples, for every panel.

    Models give confident probabilities even for out-of-distribution samples. ``nearest_distance``, measured in
    training set standard deviations, helps detect them. Missing values are counted in ``n_missing`` and imputed with
    the training mean.
    """
    study = Study(spark, data_dir)
    split, panels = _load_split_and_panels(study, split_dir, lists_dir)
    training = split.where(IS_TRAIN).materialize()
    scaler = matrix_moments(training)
    external_matrix = build_external_matrix(
        study.external_cohorts(cohorts_dir, ranges_file), training.features
    )
    points = standardize(external_matrix, scaler).per_panel(panels)
    # Sample ids are not unique across files, so key each query by its column number and file path.
    queries = materialize(
        points.selectExpr(
            "struct(file_path, col_no, target_name, sample_name) AS origin",
            "bigint(size(vector) - size(array_compact(vector))) AS n_missing",
            "target_name",
            "concat_ws(' ', col_no, file_path) AS sample_name",
            "transform(vector, value -> coalesce(value, 0d)) AS vector",
        )
    )
    neighbor_stats = _aggregate_neighbors(
        nearest_members(queries, standardize(training, scaler).per_panel(panels), k),
        training,
    )
    votes = queries.join(neighbor_stats, ["target_name", "sample_name"])
    return votes.selectExpr(
        "origin.*", "n_missing", *neighbor_stats.columns[2:], _MAJORITY_VOTE_EXPR
    )


def doubtful_labels(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    split_dir: str | None = None,
    lists_dir: str | None = None,
) -> DataFrame:
    """Find samples whose label disagrees with the majority of their exact ``k`` nearest neighbours, for every panel.

    These samples fall in the wrong cluster of the cohort embedding, so their diagnoses should be reviewed first.
    """
    split, panels = _load_split_and_panels(Study(spark, data_dir), split_dir, lists_dir)
    scaled, _ = _standardize_split(split)
    votes = _compute_neighbor_votes(
        nearest_neighbors(scaled.per_panel(panels), k), scaled
    )
    return votes.where(
        "2 * IF(label = 1, n_neighbors - n_positive, n_positive) > n_neighbors"
    )


def proteome_projection(
    spark: SparkSession, data_dir: str, split_dir: str | None = None
) -> DataFrame:
    """Compute each sample's first three principal components over all standardised proteins, before feature selection."""
    split = (
        load_complete_features(spark, split_dir)
        if split_dir
        else Study(spark, data_dir).saved_split()
    )
    return principal_components(
        _standardize_split(split)[0], {"all": split.features}
    ).selectExpr(
        "sample_name",
        "split_name",
        "class_code",
        "tcc_group",
        *(f"components[{i}] AS pc{i + 1}" for i in range(3)),
    )


def sample_projection(
    spark: SparkSession,
    data_dir: str,
    split_dir: str | None = None,
    lists_dir: str | None = None,
) -> DataFrame:
    """Compute each sample's first three principal components for every panel with at least three non-constant features."""
    split, panels = _load_split_and_panels(Study(spark, data_dir), split_dir, lists_dir)
    scaled, moments = _standardize_split(split)
    eligible_panels = {
        name: panel
        for name, panel in panels.items()
        if sum(bool(moments[f].sd) for f in panel) >= 3
    }
    return principal_components(scaled, eligible_panels).selectExpr(
        "target_name",
        "sample_name",
        "class_code",
        "tcc_group",
        *(f"components[{i}] AS pc{i + 1}" for i in range(3)),
    )


def sample_umap_embedding(
    spark: SparkSession,
    data_dir: str,
    target: str = DEFAULT_TARGET,
    umap: Umap = Umap(),
    split_dir: str | None = None,
    lists_dir: str | None = None,
) -> DataFrame:
    """Compute a UMAP embedding of all samples on a target's standardised panel, with metadata for colouring the plot."""
    split, panels = _load_split_and_panels(
        Study(spark, data_dir), split_dir, lists_dir, [target]
    )
    return umap_layout(
        _standardize_split(split)[0].where(F.lit(bool(panels))), umap
    ).select(
        F.lit(target).alias("target_name"),
        "sample_name",
        "class_code",
        "tcc_group",
        *(
            F.col("coordinates")[i].alias(f"umap_{i + 1}")
            for i in range(umap.n_components)
        ),
    )


def feature_pair_correlation(
    spark: SparkSession,
    data_dir: str,
    split_dir: str | None = None,
    lists_dir: str | None = None,
) -> DataFrame:
    """Compute pairwise correlations of each panel's proteins, separately for the target class and the rest."""
    return pair_correlations(
        *_load_split_and_panels(Study(spark, data_dir), split_dir, lists_dir)
    )


def feature_pair_histogram(
    spark: SparkSession,
    data_dir: str,
    bin_width: float = 0.25,
    split_dir: str | None = None,
    lists_dir: str | None = None,
) -> DataFrame:
    """Compute a 2D histogram for each pair of proteins in a panel, separately for the target class and the rest."""
    return pair_histograms(
        *_load_split_and_panels(Study(spark, data_dir), split_dir, lists_dir), bin_width
    )


def _load_split_and_panels(
    study: Study,
    split_dir: str | None,
    lists_dir: str | None,
    targets: list[str] | None = None,
) -> tuple[Matrix, dict[str, tuple[str, ...]]]:
    """Return the split restricted to the panel features, and the non-empty panels keyed by target."""
    exported_split = (
        load_complete_features(study.spark, split_dir) if split_dir else None
    )
    features = exported_split.features if exported_split else study.split_features
    feature_lists = study.feature_lists(lists_dir)
    features_by_target = {
        target.name: feature_lists.get(target.name, ())
        for target in study.select_targets(targets)
    }
    panels = {
        name: panel
        for name in features_by_target
        if (panel := filter_known_features(features_by_target[name], features))
    }
    return (
        exported_split.restrict(union_panel_features(panels))
        if exported_split
        else study.saved_split(union_panel_features(panels))
    ), panels


def _aggregate_neighbors(neighbors: DataFrame, reference: Matrix) -> DataFrame:
    """Return the nearest neighbour and the total and positive neighbour counts for each target and sample."""
    classes = reference.rows.select("sample_name", "class_code")
    return (
        neighbors.join(
            classes.withColumnRenamed("sample_name", "neighbor_name"), "neighbor_name"
        )
        # The join spreads a sample's few neighbours across partitions, so partial aggregation would only add a sort.
        .repartition("sample_name")
        .groupBy("sample_name", "target_name")
        .agg(
            F.min_by("neighbor_name", "neighbor_rank").alias("nearest_name"),
            F.min("distance").alias("nearest_distance"),
            F.count("*").alias("n_neighbors"),
            F.sum(one_vs_rest_label()).alias("n_positive"),
        )
        .selectExpr("target_name", "* EXCEPT (target_name)")
    )


def _compute_neighbor_votes(neighbors: DataFrame, split: Matrix) -> DataFrame:
    """Apply :func:`_aggregate_neighbors` to the split's own samples and add each sample's class and ``label``."""
    neighbor_stats = _aggregate_neighbors(neighbors, split)
    classes = split.rows.select("sample_name", "class_code")
    labelled = neighbor_stats.join(classes, "sample_name").withColumn(
        "label", one_vs_rest_label()
    )
    return labelled.select(
        "target_name", "sample_name", "class_code", "label", *neighbor_stats.columns[2:]
    )


def _standardize_split(split: Matrix) -> tuple[Matrix, dict[str, Moments]]:
    """Standardise over both the training and held-out sets, because the charts show all samples."""
    materialized = split.materialize()
    moments = matrix_moments(materialized)
    return standardize(materialized, moments), moments

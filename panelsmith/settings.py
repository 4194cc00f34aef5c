"""Training target definitions and method configuration."""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable
from dataclasses import dataclass, field
from datetime import date

CODE_SEPARATOR = "_"


@dataclass(frozen=True)
class Target:
    """A one-vs-rest classifier to train. ``name`` holds the positive class codes, joined by ``_``."""

    name: str
    split_size: float = 0.25
    l1_ratios: tuple[float, ...] = (0.3, 0.5)
    c_values: tuple[float, ...] = (1.0, 5.0, 10.0)
    elnet_repeats: int = 67
    nested_repeats: int = 10
    run_date: date = field(default_factory=date.today)
    feature_list: tuple[str, ...] = ()
    old_feature_list: tuple[str, ...] = ()

    @property
    def codes(self) -> list[str]:
        return self.name.split(CODE_SEPARATOR)

    @property
    def run_name(self) -> str:
        """The name of this target's results directory."""
        return f"{self.name}_{self.run_date:%y%m%d}_results"

    def problems(self) -> dict[str, str]:
        """Return a validation error message for each invalid setting, keyed by setting name."""
        checks = {
            "name": (
                all(self.codes)
                and not set(self.name) & set("/\\:")
                and not self.name.startswith("."),
                "must be class codes joined by _ and usable as a folder name",
            ),
            "split_size": (0 < self.split_size < 1, "must lie between 0 and 1"),
            "l1_ratios": (
                self.l1_ratios
                and all(
                    ratio is not None and 0 <= ratio <= 1 for ratio in self.l1_ratios
                ),
                "needs at least one value, each from 0 to 1",
            ),
            "c_values": (
                self.c_values
                and all(c is not None and 0 < c < math.inf for c in self.c_values),
                "needs at least one value, each positive and finite",
            ),
            "elnet_repeats": (self.elnet_repeats >= 1, "must be at least 1"),
            "nested_repeats": (self.nested_repeats >= 1, "must be at least 1"),
        }
        return {
            setting: message
            for setting, (is_valid, message) in checks.items()
            if not is_valid
        }


def validate_targets(
    targets: Iterable[Target], only: Collection[str] | None = None
) -> None:
    """Raise a single ``ValueError`` listing all invalid settings, restricted to those in ``only`` if given."""
    errors = [
        f"{target.name}: {setting} {message}"
        for target in targets
        for setting, message in target.problems().items()
        if only is None or setting in only
    ]
    if errors:
        raise ValueError("Unusable target settings. " + "; ".join(errors))


@dataclass(frozen=True)
class ExclusionCriteria:
    """Criteria for excluding samples from training."""

    unspecified_suffix: str = "NOS"
    other_classes: tuple[str, ...] = ()
    low_content_groups: tuple[str, ...] = ("very low", "notdefined")
    content_group_required: bool = False


LEGACY_EXCLUSIONS = ExclusionCriteria(
    low_content_groups=("very low",), content_group_required=True
)


@dataclass(frozen=True)
class ImputationConfig:
    """Missing values are drawn from Normal(mean - downshift * sd, (width * sd)^2), following Tyanova et al. (2016)."""

    width: float = 0.3
    downshift: float = 1.8
    seed: int = 2


@dataclass(frozen=True)
class SolverConfig:
    """Solver settings. Only ``max_iterations`` can affect results, and fits that hit this limit are reported.

    Fits are warm-started from ``pilot_rows`` rows. A training set of at most that size is a single shard, so the warm
    start is already optimal. A larger one is sharded and converges to the same optimum in about ten passes.
    Fits run in batches of at most ``wave_coefficients`` coefficients, which bounds memory use outside the tasks.
    """

    pilot_rows: int = 8_192
    wave_coefficients: int = 2**22
    max_iterations: int = 200

    def __post_init__(self) -> None:
        if min(self.pilot_rows, self.wave_coefficients, self.max_iterations) < 1:
            raise ValueError(f"Every setting of {self} must be at least 1.")


@dataclass(frozen=True)
class MethodConfig:
    """Settings shared by all targets of a study.

    Imputation and detection rates are fitted on all measured samples, including held-out ones. To prevent this
    leakage, set ``fit_on`` to a CSV or Parquet table whose ``sample_name`` column lists the samples to fit on.

    Each cross-validation stage uses ``folds`` folds unless overridden for that stage. The ridge strength is chosen
    by majority vote across outer folds or, with ``ridge_c_by_mean``, by the best mean outer-fold score.

    Training embeds the cohort with PCA and, if ``umap_maps`` is set, also with the much more expensive UMAP.
    """

    exclusions: ExclusionCriteria = ExclusionCriteria()
    imputation: ImputationConfig = ImputationConfig()
    detection_threshold: float = 0.7
    fit_on: str | None = None
    split_seed: int = 1
    fold_seed: int = 93
    folds: int = 3
    grid_folds: int | None = None
    stability_folds: int | None = None
    nested_folds: int | None = None
    score_folds: int | None = None
    balanced_grid_search: bool = False
    false_discovery_rate: float = 0.01
    test_features_only: bool = False
    ridge_c_values: tuple[float, ...] = (0.1, 1.0, 10.0)
    ridge_c_by_mean: bool = False
    score_repeats: int = 35
    default_c: float = 1.0
    default_l1_ratio: float = 0.5
    solver: SolverConfig = SolverConfig()
    umap_maps: bool = False

    def folds_in(self, stage: str) -> int:
        """Return the number of folds for ``stage``, one of ``grid``, ``stability``, ``nested`` or ``score``."""
        return getattr(self, f"{stage}_folds") or self.folds

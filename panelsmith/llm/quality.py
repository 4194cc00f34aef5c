"""A positive-unlabelled (PU) quality classifier, trained only on trusted good documents and unlabelled text.

The corpus is a mixture of positives (good text), with class prior ``prior``, and negatives. The loss on the negatives
is therefore the corpus loss minus ``prior`` times the loss on the trusted documents. The classifier minimises this
unbiased risk estimate with the difference clamped at zero (Kiryo et al., 2017). The prior is estimated as the
smallest ratio of corpus to trusted fractions among the top-scoring documents (Garg et al., 2021).

Texts are read once. Each Newton step then aggregates over the materialized signals of all documents, without sampling.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelsmith.batches import matrix_to_column, column_to_matrix
from panelsmith.functions.numeric import sigmoid
from panelsmith.llm.corpus import text_hash, text_or_empty, unique_column_name
from panelsmith.llm.joins import broadcast_if_small
from panelsmith.llm.quality_signals import SIGNALS, text_signals
from panelsmith.llm.words import iter_text_slices
from panelsmith.runtime import materialize, make_scratch_path
from panelsmith.sources.filesystem import literal_glob

logger = logging.getLogger(__name__)

RIDGE = 0.3
MAX_PASSES = 40
TOLERANCE = 1e-4
SCORE_BINS = 200
DOCUMENTS_PER_TASK = 1_000_000

_N_TERMS = len(SIGNALS) + 1


@dataclass(frozen=True)
class QualityModel:
    """Logistic model weights (the intercept, then one per signal) and the estimated class prior used to fit them."""

    weights: tuple[float, ...]
    prior: float

    def score(self, signals: Column) -> Column:
        """Return the probability that a text is good given its :func:`quality_signals`, or 0 if it has no words."""
        margin = sum(
            (weight * signals[i] for i, weight in enumerate(self.weights[1:])),
            F.lit(self.weights[0]),
        )
        return F.when(_has_words(signals), sigmoid(margin)).otherwise(0.0)


def quality_signals(text: Column | str = "text") -> Column:
    """Compute the quality signals over each full text. Null texts are treated as empty."""

    @F.arrow_udf("array<float>")
    def compute_signals(texts: pa.Array) -> pa.Array:
        chunks = [
            matrix_to_column(text_signals(texts[rows]))
            for rows in iter_text_slices(texts)
        ]
        return pa.chunked_array(chunks, pa.list_(pa.float32())).combine_chunks()

    return compute_signals(text_or_empty(text))


def classify_quality(
    documents: DataFrame, trusted: DataFrame, ridge: float = RIDGE
) -> tuple[QualityModel, DataFrame]:
    """Fit a model on ``documents``, using the ``doc_id`` values in ``trusted`` as positives, and score every document.

    Returns the model and one row per input row with ``doc_id``, ``text_hash`` and ``score``. Ids are only used to
    label trusted texts; a document's score depends only on its text. ``ridge`` is the L2 penalty on the weights,
    scaled down by the number of trusted documents.

    Texts that are null or have no words score 0 and are excluded from training. Rows with a null id are unlabelled,
    and duplicate rows each count. Null, duplicate and unknown trusted ids are ignored. With no trusted documents there
    is no basis for rejecting any, so every text with words scores 0.5. Other columns are ignored, and empty input
    produces empty output.
    """
    df = documents.select(
        F.col("doc_id").cast("long"), text_hash(), quality_signals().alias("signals")
    )
    df = _with_trusted_flag(df, trusted)
    model = _fit_quality_model(df, ridge)
    return model, df.select(
        "doc_id", "text_hash", model.score(F.col("signals")).alias("score")
    )


def with_quality_scores(
    documents: DataFrame, trusted: DataFrame, name: str, ridge: float = RIDGE
) -> DataFrame:
    """Return ``documents`` with the :func:`classify_quality` score added as column ``name``.

    Rows are written to scratch storage with their signals before training, so no text is analysed twice or shuffled.
    """
    signals_col = unique_column_name(documents, f"{name}_signals")
    path = make_scratch_path(documents.sparkSession, "signals")
    documents.withColumn(signals_col, quality_signals()).write.option(
        "parquet.block.size", 32 << 20
    ).parquet(path)
    df = documents.sparkSession.read.parquet(literal_glob(path))
    examples = _with_trusted_flag(
        df.select(F.col("doc_id").cast("long"), F.col(signals_col).alias("signals")),
        trusted,
    )
    return df.withColumn(
        name, _fit_quality_model(examples, ridge).score(F.col(signals_col))
    ).drop(signals_col)


def _with_trusted_flag(df: DataFrame, trusted: DataFrame) -> DataFrame:
    trusted_ids = materialize(
        trusted.select("doc_id", F.lit(True).alias("trusted")).distinct()
    )
    return materialize(
        df.join(broadcast_if_small(trusted_ids), "doc_id", "left").fillna(
            {"trusted": False}
        )
    )


def _has_words(signals: Column) -> Column:
    return signals[SIGNALS.index("length")] > 0


class _Losses(NamedTuple):
    """Mean logistic losses as matrices: the value at ``[0, 0]``, gradient at ``[0, 1:]``, Hessian at ``[1:, 1:]``."""

    trusted_as_good: np.ndarray
    trusted_as_bad: np.ndarray
    corpus_as_bad: np.ndarray


def _fit_quality_model(df: DataFrame, ridge: float) -> QualityModel:
    examples = df.where(_has_words(F.col("signals"))).select("signals", "trusted")
    n_corpus, n_trusted = examples.agg(F.count("*"), F.count_if("trusted")).first()
    if not n_trusted:
        return QualityModel((0.0,) * _N_TERMS, 1.0)
    parallelism = examples.sparkSession.sparkContext.defaultParallelism
    examples = examples.coalesce(max(parallelism, n_corpus // DOCUMENTS_PER_TASK))
    minimise = partial(
        _minimise_risk,
        partial(_mean_losses, examples, n_corpus, n_trusted),
        ridge / n_trusted,
    )

    baseline_weights = minimise(
        lambda losses: (losses.trusted_as_good, losses.corpus_as_bad)
    )
    prior = _estimate_class_prior(examples, QualityModel(baseline_weights, 0.5))
    weights = minimise(
        lambda losses: (
            prior * losses.trusted_as_good,
            losses.corpus_as_bad - prior * losses.trusted_as_bad,
        )
    )
    return QualityModel(weights, prior)


def _estimate_class_prior(examples: DataFrame, baseline_model: QualityModel) -> float:
    """Return the ratio of corpus to trusted fractions above the score threshold that minimises its upper bound."""
    bins = examples.groupBy(
        F.floor((1 - baseline_model.score(F.col("signals"))) * SCORE_BINS)
    )
    counts = np.zeros((2, SCORE_BINS + 1))
    for bin_index, *bin_counts in bins.agg(
        F.count("*"), F.count_if("trusted")
    ).collect():
        counts[:, bin_index] = bin_counts
    corpus_cdf, trusted_cdf = counts.cumsum(axis=1) / counts.sum(axis=1, keepdims=True)
    margin = np.sqrt(1 / counts.sum(axis=1)).sum()
    best_bin = ((corpus_cdf + margin) / np.maximum(trusted_cdf, 1e-12)).argmin()
    return min(float(corpus_cdf[best_bin] / trusted_cdf[best_bin]), 1.0)


def _minimise_risk(
    losses_at: Callable[[np.ndarray], _Losses],
    ridge: float,
    risk: Callable[[_Losses], tuple[np.ndarray, np.ndarray]],
) -> tuple[float, ...]:
    """Minimise ``pos_risk + max(0, neg_risk)``, the two terms from ``risk``, by Newton's method with step halving."""
    weights = np.zeros(_N_TERMS)
    step = np.zeros(_N_TERMS)
    best_loss = np.inf
    for _ in range(MAX_PASSES):
        trial = weights + step
        pos_risk, neg_risk = risk(losses_at(trial))
        pos_risk = pos_risk + ridge * _quadratic_expansion(
            trial @ trial / 2, trial, np.eye(_N_TERMS)
        )
        if (loss := pos_risk[0, 0] + max(neg_risk[0, 0], 0)) > best_loss:
            step /= 2
            continue
        # max(0, x) is the maximum of t * x over t in [0, 1], so take the step for the worst-case t.
        predicted_loss, step = max(
            (_newton_step(pos_risk + t * neg_risk) for t in np.linspace(0, 1, 401)),
            key=lambda x: x[0],
        )
        weights, best_loss = trial, loss
        if loss - predicted_loss < TOLERANCE:
            break
    else:
        logger.warning(
            "The quality model was still improving after %d passes.", MAX_PASSES
        )
    return tuple(weights.round(6).tolist())


def _newton_step(loss: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the minimum of a loss's quadratic expansion and the step that reaches it."""
    step = -np.linalg.solve(loss[1:, 1:], loss[0, 1:])
    return loss[0, 0] + loss[0, 1:] @ step / 2, step


def _quadratic_expansion(
    value: float, gradient: np.ndarray, hessian: np.ndarray
) -> np.ndarray:
    return np.block([[value, gradient], [gradient[:, None], hessian]])


def _mean_losses(
    examples: DataFrame, n_corpus: int, n_trusted: int, weights: np.ndarray
) -> _Losses:
    partial_sums = examples.mapInArrow(
        partial(_sum_losses, weights), "cell long, value double"
    )
    totals = (
        partial_sums.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    as_good, as_bad, corpus = (
        totals["value"].to_numpy().reshape(3, _N_TERMS + 1, _N_TERMS + 1)
    )
    return _Losses(as_good / n_trusted, as_bad / n_trusted, corpus / n_corpus)


def _sum_losses(
    weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros((3, _N_TERMS + 1, _N_TERMS + 1))
    for batch in filter(len, batches):
        design = np.column_stack(
            [np.ones(len(batch)), column_to_matrix(batch["signals"])]
        )
        trusted = design[np.asarray(batch["trusted"])]
        for total, rows in zip(sums, (-trusted, trusted, design)):
            losses = np.logaddexp(0, rows @ weights)
            probs = -np.expm1(-losses)
            total += _quadratic_expansion(
                losses.sum(), probs @ rows, rows.T * (probs * (1 - probs)) @ rows
            )
    yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

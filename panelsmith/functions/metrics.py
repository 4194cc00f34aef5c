"""Classification metrics as expressions over the confusion matrix columns ``tn``, ``fp``, ``fn`` and ``tp``.

Undefined metrics evaluate to 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CONFUSION_CELLS = ("tn", "fp", "fn", "tp")

# Minimum mean MCC for each grade; anything lower is graded poor.
RELIABLE_MCC = 0.8
GOOD_MCC = 0.7

_F1_POSITIVE = "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0d)"
_F1_NEGATIVE = "coalesce(try_divide(2 * tn, 2 * tn + fp + fn), 0d)"


def _safe_divide(numerator: str, denominator: str) -> Column:
    return F.expr(f"coalesce(try_divide({numerator}, {denominator}), 0d)")


def predicted_label(probability: Column) -> Column:
    """Return 1 if the probability is strictly greater than 0.5, else 0."""
    return (probability > 0.5).cast("int")


def mcc() -> Column:
    """Return the Matthews correlation coefficient. Uses doubles because the product of marginals overflows a bigint."""
    return _safe_divide(
        "double(tp) * tn - double(fp) * fn",
        "sqrt(double(tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))",
    )


def f1_positive() -> Column:
    """Return the F1 score for label 1."""
    return F.expr(_F1_POSITIVE)


def f1_negative() -> Column:
    """Return the F1 score for label 0."""
    return F.expr(_F1_NEGATIVE)


def f1_macro() -> Column:
    """Return the mean F1 score over the labels present in the ground truth or the predictions."""
    return _safe_divide(
        f"{_F1_POSITIVE} + {_F1_NEGATIVE}", "sign(tp + fp + fn) + sign(tn + fp + fn)"
    )


def f1_micro() -> Column:
    """Return the micro-averaged F1 score, which equals accuracy."""
    return _safe_divide("tp + tn", "tn + fp + fn + tp")


def f1_weighted() -> Column:
    """Return the mean of the two F1 scores, weighted by each label's support."""
    return _safe_divide(
        f"(tp + fn) * {_F1_POSITIVE} + (tn + fp) * {_F1_NEGATIVE}", "tn + fp + fn + tp"
    )


def grade_mcc(mean_mcc: Column) -> Column:
    """Grade the mean MCC as ``poor``, ``good`` or ``reliable`` after rounding to four decimal places."""
    rounded_mcc = F.round(mean_mcc, 4)
    return (
        F.when(rounded_mcc >= RELIABLE_MCC, "reliable")
        .when(rounded_mcc >= GOOD_MCC, "good")
        .otherwise("poor")
    )

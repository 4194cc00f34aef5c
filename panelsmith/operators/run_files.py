"""Format and parse the run logs and feature lists in a results folder, loaded as one row per file."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from panelsmith.functions.text import first_match, parse_name_list, parse_number
from panelsmith.settings import MethodConfig, Target

LIST_SUFFIX = "_selected_features.txt"

IS_LOG = "endswith(file_path, '.txt') AND NOT contains(file_path, '/')"
IS_FINAL_LIST = (
    r"endswith(file_path, '.txt') AND file_path RLIKE r'\A[^/]*_final/[^/]*\z'"
)


class LogField(NamedTuple):
    """A value to extract from a log: a capture group from the first match of a Java regular expression."""

    name: str
    pattern: str
    data_type: Literal["string", "double", "bigint"] = "string"
    group: int = 1

    def column(self) -> Column:
        """Extract the field, or null if there is no match or it cannot be cast to the field's type."""
        text = first_match(F.col("file_text"), self.pattern, self.group)
        return (
            parse_number(text)
            if self.data_type == "double"
            else text.try_cast(self.data_type)
        ).alias(self.name)


# Patterns for the result lines of a run log.
_CONFUSION_PATTERN = (
    r"(?U)Confusion Matrix:\s*TN\s*\|\s*FP\s*"
    r"\[\s*\[\s*([0-9]+)\s+([0-9]+)\s*\]\s*\[\s*([0-9]+)\s+([0-9]+)\s*\]\s*\]\s*FN\s*\|\s*TP"
)
_DECIMAL_PATTERN = r"(-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))"
_VOTE_PATTERN = rf"best parameter=\{{'C': {_DECIMAL_PATTERN}\}}, Score={_DECIMAL_PATTERN}, Outer Validation MCC Score: {_DECIMAL_PATTERN}"
TUMOR_TYPE = LogField("tumor_type", r"(?U)Target Class:\s*\[([^\]\n]*)\]")
SUMMARY_FIELDS = (
    TUMOR_TYPE,
    LogField("c", r"Best parameters: \{[^}]*?'C': ([^,}]*)[,}]", "double"),
    LogField(
        "l1_ratio", r"Best parameters: \{[^}]*?'l1_ratio': ([^,}]*)[,}]", "double"
    ),
    LogField(
        "proteins_selected", r"Number of significant proteins: ([0-9]+)", "bigint"
    ),
    LogField("ridge_c", r"(?U)Selected hyperparameter C: ([^\s;]+)", "double"),
    LogField("mcc_train", r"Train MCC Score: (-?[0-9.]+ ± [0-9.]+)"),
    LogField("mcc_test", r"MCC test: (-?[0-9.]+)", "double"),
    LogField("tn", _CONFUSION_PATTERN, "bigint", 1),
    LogField("fp", _CONFUSION_PATTERN, "bigint", 2),
    LogField("fn", _CONFUSION_PATTERN, "bigint", 3),
    LogField("tp", _CONFUSION_PATTERN, "bigint", 4),
)


def format_run_log(
    target: Target, method: MethodConfig, summary: Mapping, outer_folds: Iterable[Row]
) -> str:
    """Format a training run's log so that :func:`parse_log_summaries` and :func:`parse_log_votes` can parse it."""
    lines = [
        f"Target Class: {target.codes}",
        f"Status: {summary['status']}",
        f"Training samples: {summary['n_train']}, of which positive: {summary['train_positives']}",
        f"Held-out samples: {summary['n_held_out']}, of which positive: {summary['held_out_positives']}",
        f"Well-detected proteins: {summary['n_features']}",
    ]
    if summary["status"] == "ok":
        lines += [
            f"Best parameters: {{'C': {summary['elnet_c']}, 'l1_ratio': {summary['l1_ratio']}}}",
            f"Number of significant proteins: {summary['panel_size']}",
            *(
                f"Repeat {fold.repeat_no}, fold {fold.outer_fold}: "
                f"best parameter={{'C': {Decimal(str(fold.best_c)):f}}}, "
                f"Score={fold.inner_mcc:.4f}, Outer Validation MCC Score: {fold.outer_mcc:.4f}"
                for fold in sorted(
                    outer_folds, key=lambda fold: (fold.repeat_no, fold.outer_fold)
                )
            ),
            f"Selected hyperparameter C: {summary['ridge_c']}",
            f"Train MCC Score: {summary['cv_mcc']:.4f} ± {summary['cv_sd']:.4f} "
            f"(CV: {method.folds_in('score')}-fold × {method.score_repeats} repeats)",
            f"MCC test: {summary['held_out_mcc']:.6f}",
            "Confusion Matrix:\n  TN | FP\n[[{tn} {fp}]\n [{fn} {tp}]]\n  FN | TP".format_map(
                summary
            ),
        ]
    return "\n".join(lines) + "\n"


def _filter_readable_files(files: DataFrame, which: str) -> DataFrame:
    return files.where(f"file_text IS NOT NULL AND {which}")


def unreadable_files(files: DataFrame, which: str) -> DataFrame:
    """Return the unreadable files that match the SQL predicate ``which``, such as :data:`IS_LOG`."""
    return files.where(f"file_text IS NULL AND {which}").select(
        "file_path", "modified_at"
    )


def parse_log_summaries(
    files: DataFrame, fields: Sequence[LogField] = SUMMARY_FIELDS, which: str = IS_LOG
) -> DataFrame:
    """Return one row per log, including empty logs, with ``source_file``, the parsed fields and ``modified_at``."""
    return _filter_readable_files(files, which).select(
        F.col("file_path").alias("source_file"),
        *(field.column() for field in fields),
        "modified_at",
    )


def parse_log_votes(files: DataFrame) -> DataFrame:
    """Return one row per logged outer fold, with its ``tumor_type``, the selected ``c`` and the outer ``mcc``."""
    vote_lines = F.regexp_extract_all("file_text", F.lit(_VOTE_PATTERN), 0)
    logs = (
        _filter_readable_files(files, IS_LOG)
        .select(TUMOR_TYPE.column(), "file_text")
        .where("tumor_type IS NOT NULL")
    )
    return logs.select("tumor_type", F.explode(vote_lines).alias("line")).select(
        "tumor_type",
        F.regexp_extract("line", _VOTE_PATTERN, 1).cast("double").alias("c"),
        F.regexp_extract("line", _VOTE_PATTERN, 3).cast("double").alias("mcc"),
    )


def parse_final_lists(files: DataFrame) -> DataFrame:
    """Return one row per list in a ``*_final`` folder, with ``file_path``, ``catalog_key`` and ordered ``features``.

    The key is the file name with the list suffix and all digits removed, so numbered reruns share a key.
    """
    stem = F.replace(F.substring_index("file_path", "/", -1), F.lit(LIST_SUFFIX))
    return _filter_readable_files(files, IS_FINAL_LIST).select(
        "file_path",
        F.regexp_replace(stem, "[0-9]", "").alias("catalog_key"),
        parse_name_list("file_text").alias("features"),
    )

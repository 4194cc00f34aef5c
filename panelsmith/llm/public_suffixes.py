"""Find a host's public suffix using rules in the Public Suffix List format.

A rule is a suffix (``co.uk``), a single-label wildcard (``*.ck``) or an exception to a wildcard (``!www.ck``).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from panelsmith.runtime import collect_bounded
from panelsmith.sources.filesystem import literal_glob

# Common multi-label public suffixes. For any other host, the last label is the suffix.
COMMON_SUFFIXES = tuple(
    "ac.jp ac.uk blogspot.com co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.mx com.tr com.tw "
    "edu.au github.io gov.au gov.uk ne.jp net.au or.jp org.au org.uk".split()
)

# Rules are embedded in the query plan. The published list is about a tenth of this limit.
MAX_RULES = 100_000


def read_suffix_rules(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Read the first word of each line, skipping ``//`` comments and adding Punycode forms of non-ASCII names."""
    lines = spark.read.text(literal_glob(path))
    rules = lines.select(F.lower(F.regexp_extract("value", r"\S+", 0)).alias("rule"))
    rows = collect_bounded(
        rules.where("rule <> '' AND rule NOT LIKE '//%'"), MAX_RULES, "suffix rules"
    )
    return tuple(
        sorted({variant for (rule,) in rows for variant in (rule, _to_punycode(rule))})
    )


def count_suffix_labels(host: Column, rules: Iterable[str]) -> Column:
    """Count the labels in a host's public suffix. Exceptions take precedence, then the longest rule; defaults to 1."""
    rule_groups = defaultdict(list)
    for rule in rules:
        name = rule.lstrip("!*.")
        is_exception = rule.startswith("!")
        rule_groups[
            is_exception, rule.count(".") + 1 - is_exception, name.count(".") + 1
        ].append(name)
    label_count = F.lit(1)
    for (_, count, n_compared), names in sorted(rule_groups.items()):
        label_count = F.when(
            F.substring_index(host, ".", -n_compared).isin(names), count
        ).otherwise(label_count)
    return label_count


def _to_punycode(rule: str) -> str:
    labels = rule.removeprefix("!").split(".")
    encoded = (
        label if label.isascii() else f"xn--{label.encode('punycode').decode()}"
        for label in labels
    )
    return "!" * rule.startswith("!") + ".".join(encoded)

"""Column expressions for sample ids, peptide evidence and one-vs-rest labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelsmith.functions.expressions import typed_literal
from panelsmith.functions.text import parse_number, strip
from panelsmith.settings import CODE_SEPARATOR

# Tags that the quantification software adds to column headers, in the order they are removed.
HEADER_TAGS = ("Identification metadata ", "zscore_", "pat_")

# Replacements applied, in order, to reduce an evidence string to a number.
EVIDENCE_REPLACEMENTS = (("num_peptides=", ""), (";", ""), ("detected in batch", "0"))

# Nearly all evidence values are one of these strings, and a map lookup is much cheaper than parsing.
_COMMON_EVIDENCE_COUNTS = {
    "detected in batch;": 0,
    **{f"num_peptides={count};": count for count in range(1, 21)},
}


def parse_sample_id(header: Column, tags: Sequence[str] = HEADER_TAGS) -> Column:
    """Extract the sample id from a column header by removing all tags and surrounding whitespace."""
    for tag in tags:
        header = F.replace(header, F.lit(tag))
    return strip(header)


def parse_peptide_count(evidence: Column) -> Column:
    """Parse a measurement's peptide count. Returns 0 for null evidence and null if it cannot be parsed."""
    text = evidence
    for old, new in EVIDENCE_REPLACEMENTS:
        text = F.replace(text, F.lit(old), F.lit(new))
    lookup_count = F.try_element_at(
        typed_literal(_COMMON_EVIDENCE_COUNTS, "map<string, double>"), evidence
    )
    return F.when(evidence.isNull(), 0.0).otherwise(
        F.coalesce(lookup_count, parse_number(text))
    )


def is_detected(peptide_count: Column) -> Column:
    """Return whether a protein is supported by more than one peptide. Never null."""
    return F.coalesce(peptide_count > 1, F.lit(False))


def one_vs_rest_label(
    class_code: Column | str = "class_code", target: Column | str = "target_name"
) -> Column:
    """Return 1 if the class is one of the target's codes, else 0. A null class gives 0."""
    is_member = F.arrays_overlap(F.split(target, CODE_SEPARATOR), F.array(class_code))
    return F.when(is_member, 1).otherwise(0)

"""String helpers for stripping whitespace, parsing numbers and splitting lines and delimited fields."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. Excludes four ASCII separators that Python also treats as space.
WHITE_SPACE = "".join(
    chr(code)
    for code in range(0x3001)
    if chr(code).isspace() and not 0x1C <= code <= 0x1F
)

_DECIMAL_PATTERN = (
    r"(?U)\A\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"?'


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` alone leaves tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def parse_number(text: Column | str) -> Column:
    """Parse a finite decimal with optional sign and exponent. Anything else (``inf``, ``55%``) gives null."""
    # Array functions reference the input only once; a CASE expression would re-evaluate it in every branch.
    matches = F.regexp_extract_all(text, F.lit(_DECIMAL_PATTERN)).cast("array<double>")
    return F.get(F.array_remove(F.array_remove(matches, math.inf), -math.inf), 0)


def split_lines(text: Column | str) -> Column:
    """Split text on LF or CRLF line endings."""
    return F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")


def parse_name_list(text: Column | str) -> Column:
    """Return the stripped, non-blank lines of a list file, in order. Null input gives an empty array."""
    return F.array_remove(
        F.transform(split_lines(F.coalesce(text, F.lit(""))), strip), ""
    )


def split_fields(line: Column, separator: str) -> Column:
    """Split a CSV or TSV line into a variable-length array of fields.

    A field that starts with a double quote may contain the separator and escaped (doubled) quotes.
    """
    field_pattern = f"{separator}((?:{_QUOTED_FIELD_PATTERN})?[^{separator}]*+)"
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(separator), line), F.lit(field_pattern)
    )
    return F.when(line.contains('"'), F.transform(quoted_fields, _unquote)).otherwise(
        F.split(line, separator)
    )


def field_at(line: Column, index: Column, separator: str) -> Column:
    """Extract the field at a zero-based index without parsing later fields. Empty if the index is out of range."""
    field_pattern = f"(?:{_QUOTED_FIELD_PATTERN})?+[^{separator}]*+"
    pattern = F.format_string(
        rf"\A(?:{field_pattern}{separator}){{%d}}+({field_pattern})", index
    )
    return _unquote(F.call_function("regexp_extract", line, pattern))


def _unquote(field: Column) -> Column:
    return F.when(
        field.startswith('"'), F.regexp_replace(field, r'\A"|"("?)', "$1")
    ).otherwise(field)


def first_match(text: Column, pattern: str, group: int = 1) -> Column:
    """Return the stripped capture group of the first match, or null (not an empty string) if there is none."""
    return F.when(text.rlike(pattern), strip(F.regexp_extract(text, pattern, group)))

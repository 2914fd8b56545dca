"""Reading fact values as numbers.

Two rules exist. ``clean_amount`` is what ingest stores: it strips currency
and separators and reads parentheses as a minus sign. ``value_kind`` is what
the concept profiler reports: only a plain floating-point literal (after
commas and spaces go) counts as numeric, so ``(5)`` and ``£5`` are text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.text import WHITE_SPACE_CLASS, col_or_name, strip_ws


def clean_amount(c: Column | str) -> Column:
    """Amount of a numeric fact text; null when it cannot be read."""
    t = strip_ws(col_or_name(c))
    negative = t.startswith("(") & t.endswith(")")
    kept = F.regexp_replace(t, "[^0-9.\\-]", "")
    readable = kept.rlike("^-?([0-9]+\\.?[0-9]*|\\.[0-9]+)$")
    value = F.when(readable, kept.try_cast("double"))
    return F.when(t == "", F.lit(None).cast("double")).when(negative, -value).otherwise(value)


# Possessive, so that a long run of digits needs no stack; single digits are taken in runs.
_DIGIT_PART = "[0-9]++(?:_[0-9]++)*+"
_FLOAT_LITERAL = (
    "^[+-]?(?:(?:(?:{d})?\\.{d}|{d}\\.?)(?:[eE][+-]?{d})?|(?i:nan|inf|infinity))$".format(
        d=_DIGIT_PART
    )
)


def value_kind(c: Column | str) -> Column:
    """'numeric' when the text, without commas and spaces, is a float literal."""
    squeezed = F.translate(col_or_name(c), ", ", "")
    trimmed = F.regexp_replace(squeezed, f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "")
    numeric = (squeezed != "") & trimmed.rlike(_FLOAT_LITERAL)
    return F.when(F.coalesce(numeric, F.lit(False)), F.lit("numeric")).otherwise(F.lit("text"))

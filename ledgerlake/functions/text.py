"""Text helpers shared by the column functions.

All are native Spark column expressions: they run inside whole-stage code
generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space when text is stripped: the ASCII
# controls tab to carriage return, the four separator controls, space, next
# line, no-break space and the Unicode space separators.
WHITE_SPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)


def strip_ws(c: Column) -> Column:
    """Strip leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(c, f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "")


def blank_to_null(c: Column) -> Column:
    """Strip white space and turn an empty result into null."""
    return F.nullif(strip_ws(c), F.lit(""))


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c

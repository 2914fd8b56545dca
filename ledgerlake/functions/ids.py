"""Company-number forms.

Three forms exist because the register, the filings and the search key each
spell numbers differently:

* ``digits_key``: digits only, leading zeros dropped. The search key: it
  merges ``SC123456``, ``sc 123456`` and ``00123456``.
* ``padded_number``: the register lookup form: all-digit values padded to
  eight characters, anything else unchanged.
* ``canonical_number``: the register's own form: two letters and six digits,
  or eight digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.text import WHITE_SPACE_CLASS, col_or_name, strip_ws


def digits_key(c: Column | str) -> Column:
    """Digits of ``c`` without leading zeros; null when nothing is left."""
    c = col_or_name(c)
    digits = F.regexp_replace(F.regexp_replace(c, "[^0-9]", ""), "^0+", "")
    return F.nullif(digits, F.lit(""))


def first_digits_key(*cols: Column | str) -> Column:
    """``digits_key`` of the first column that yields one."""
    return F.coalesce(*[digits_key(c) for c in cols])


def padded_number(c: Column | str) -> Column:
    """Trimmed text; all-digit values left-padded with zeros to eight."""
    t = strip_ws(col_or_name(c))
    short_digits = F.nullif(F.regexp_extract(t, "^([0-9]{1,7})$", 1), F.lit(""))
    return F.coalesce(F.lpad(short_digits, 8, "0"), F.nullif(t, F.lit("")))


# A whole word (no letter, digit or underscore on either side) that is two
# letters and six digits, or six to eight digits; the letter form is tried
# first at each position.
_CANONICAL_PATTERN = (
    "(?<![\\p{L}\\p{N}_])([A-Z]{2}[0-9]{6}|[0-9]{6,8})(?![\\p{L}\\p{N}_])"
)


def canonical_number(c: Column | str) -> Column:
    """The register's canonical spelling, or null when none is found."""
    t = F.upper(strip_ws(col_or_name(c)))
    found = F.nullif(F.regexp_extract(t, _CANONICAL_PATTERN, 1), F.lit(""))
    # The letter form is already eight characters, so padding only changes digit runs.
    return F.lpad(found, 8, "0")


def canonical_of_padded(c: Column | str) -> Column:
    """Canonical form of the padded form, as the enrichment jobs match IDs."""
    return canonical_number(padded_number(c))


def register_number(*cols: Column | str) -> Column:
    """Canonical number of the first column that gives one, white space inside it ignored."""
    return F.coalesce(*[canonical_of_padded(F.regexp_replace(col_or_name(c), WHITE_SPACE_CLASS, "")) for c in cols])


def raw_id(c: Column | str) -> Column:
    """Trimmed text with empty values dropped."""
    return F.nullif(strip_ws(col_or_name(c)), F.lit(""))


ID_FORMS = {
    "digits": digits_key,
    "canonical": canonical_of_padded,
    "raw": raw_id,
}


def id_form(form: str):
    """Column function for an ID form name: digits, canonical or raw."""
    try:
        return ID_FORMS[form]
    except KeyError:
        raise ValueError(f"unknown id form {form!r}; expected one of {sorted(ID_FORMS)}") from None

"""SIC codes: leading code digits, industry sections and packing snapshot columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.text import col_or_name, strip_ws
from ledgerlake.schemas import SIC_SECTIONS


def sic_code_digits(c: Column | str) -> Column:
    """The leading run of ASCII digits of a trimmed SIC text, or null."""
    return F.nullif(F.regexp_extract(strip_ws(col_or_name(c)), "^[0-9]+", 0), F.lit(""))


def sic_division(c: Column | str) -> Column:
    """Two-digit division: code div 1000 for five-digit codes, else div 100."""
    code = sic_code_digits(c)
    divisor = F.when(F.length(code) == 5, F.lit(1000)).otherwise(F.lit(100))
    return F.floor(code.try_cast("decimal(38,0)") / divisor).try_cast("int")


def _division_letters() -> Column:
    """Map literal division -> section letter, built from the section ranges."""
    pairs = []
    for letter, low, high, _label in SIC_SECTIONS:
        for division in range(low, high + 1):
            pairs += [F.lit(division), F.lit(letter)]
    return F.create_map(*pairs)


def section_of_division(division: Column) -> Column:
    """Section letter of a division; gaps and out-of-range values give null."""
    return F.try_element_at(_division_letters(), division)


def sic_section(c: Column | str) -> Column:
    """Section letter (A to U) of a SIC text, or null."""
    return section_of_division(sic_division(c))


def section_label(letter: Column) -> Column:
    expr = None
    for code, _low, _high, label in SIC_SECTIONS:
        cond = letter == code
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def pack_sic(*cols: Column | str) -> Column:
    """Trimmed, non-blank values of the given columns as a list; none gives null."""
    trimmed = F.array(*[strip_ws(col_or_name(c)) for c in cols])
    kept = F.filter(trimmed, lambda x: x.isNotNull() & (x != ""))
    return F.when(F.size(kept) > 0, kept)


def any_sic_in_section(sic_codes: Column, letter: str) -> Column:
    """True when some element of the list belongs to the section."""
    return F.coalesce(F.exists(sic_codes, lambda c: sic_section(c) == F.lit(letter)), F.lit(False))


def any_sic_code_in(sic_codes: Column, tokens: list[str]) -> Column:
    """True when the leading digits of some element equal one of the tokens."""
    wanted = F.array(*[F.lit(t) for t in tokens])
    return F.coalesce(
        F.exists(sic_codes, lambda c: F.array_contains(wanted, sic_code_digits(c))), F.lit(False)
    )

"""DuckDB SQL fragments used by the reference SQL that tests compare jobs with.

The reference SQL states independently, in another engine, what a job
returns; it shares no code path with the Spark jobs.
"""

from __future__ import annotations

from ledgerlake.schemas import SIC_SECTIONS

# Python's str.strip() white space, as a regular-expression class.
WS = "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def digits_key(x: str) -> str:
    return f"nullif(regexp_replace(regexp_replace({x}, '[^0-9]', '', 'g'), '^0+', ''), '')"


def iso_date(x: str) -> str:
    s = strip(x)
    return f"(CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({s} AS DATE) END)"


_MONTHS = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"
_MONTH_RE = (
    "(january|february|march|april|may|june|july|august|september|october|november|december"
    "|jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)"
)


def _ymd(y: str, m: str, d: str) -> str:
    return f"try_cast(printf('%04d-%02d-%02d', ({y})::INT, ({m})::INT, ({d})::INT) AS DATE)"


def normalize_date(x: str) -> str:
    t = f"lower({strip(x)})"
    iso = "^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"
    dmy_name = f"^([0-9]{{1,2}}) {_MONTH_RE} ([0-9]{{4}})$"
    slash = "^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
    dot = "^([0-9]{1,2})\\.([0-9]{1,2})\\.([0-9]{4})$"
    dot2 = "^([0-9]{1,2})\\.([0-9]{1,2})\\.([0-9]{2})$"
    mdy = f"^{_MONTH_RE} ([0-9]{{1,2}}), ([0-9]{{4}})$"

    def g(p: str, i: int) -> str:
        return f"regexp_extract({t}, '{p}', {i})"

    def mon(p: str, i: int) -> str:
        return f"list_position({_MONTHS}, substr({g(p, i)}, 1, 3))"

    return (
        "(CASE "
        f"WHEN regexp_matches({t}, '{iso}') THEN {_ymd(g(iso, 1), g(iso, 2), g(iso, 3))} "
        f"WHEN regexp_matches({t}, '{dmy_name}') THEN {_ymd(g(dmy_name, 3), mon(dmy_name, 2), g(dmy_name, 1))} "
        f"WHEN regexp_matches({t}, '{slash}') THEN {_ymd(g(slash, 3), g(slash, 2), g(slash, 1))} "
        f"WHEN regexp_matches({t}, '{dot}') THEN {_ymd(g(dot, 3), g(dot, 2), g(dot, 1))} "
        f"WHEN regexp_matches({t}, '{dot2}') THEN {_ymd('2000 + ' + g(dot2, 3) + '::INT', g(dot2, 2), g(dot2, 1))} "
        f"WHEN regexp_matches({t}, '{mdy}') THEN {_ymd(g(mdy, 3), mon(mdy, 1), g(mdy, 2))} "
        "END)"
    )


def sic_digits(x: str) -> str:
    return f"nullif(regexp_extract({strip(x)}, '^[0-9]+', 0), '')"


def sic_division(x: str) -> str:
    d = sic_digits(x)
    return f"(CASE WHEN {d} IS NULL THEN NULL WHEN length({d}) = 5 THEN ({d})::HUGEINT // 1000 ELSE ({d})::HUGEINT // 100 END)"


_SECTION_RANGES = [(letter, low, high) for letter, low, high, _label in SIC_SECTIONS]


def sic_section(x: str) -> str:
    d = sic_division(x)
    whens = " ".join(f"WHEN {d} BETWEEN {lo} AND {hi} THEN '{s}'" for s, lo, hi in _SECTION_RANGES)
    return f"(CASE {whens} END)"


def keyed_financials_cte() -> str:
    key = f"coalesce({digits_key('companies_house_registered_number')}, {digits_key('company_id')})"
    fdate = f"coalesce({iso_date('balance_sheet_date')}, {normalize_date('period_end')}, {iso_date('date')})"
    return f"fk AS (SELECT {key} AS key, {fdate} AS _fdate, * FROM financials WHERE {key} IS NOT NULL)"


def latest_filing_cte() -> str:
    return (
        "fl AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER "
        "(PARTITION BY key ORDER BY _fdate DESC NULLS LAST, seq DESC) AS _rn FROM fk) WHERE _rn = 1)"
    )


def conformed_metadata_cte() -> str:
    key = f"coalesce({digits_key('companies_house_registered_number')}, {digits_key('company_number')})"
    return (
        f"mc AS (SELECT {key} AS key, entity_current_legal_name, company_type, company_status, "
        f"{iso_date('incorporation_date')} AS incorporation_date, sic_codes, officers, registered_office_postcode, "
        "coalesce(registered_office_post_town, registered_office_locality) AS registered_office_post_town, "
        f"(last_updated AT TIME ZONE 'UTC') AS last_updated, year, half FROM company_meta WHERE {key} IS NOT NULL)"
    )


def unique_metadata_cte() -> str:
    return (
        "mu AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY "
        "last_updated DESC NULLS LAST, year * 2 + (CASE WHEN half = 'H2' THEN 1 ELSE 0 END) DESC) AS _rn "
        "FROM mc) WHERE _rn = 1)"
    )


_FILING_RESULT_COLUMNS = (
    "run_code, date, file_type, taxonomy, balance_sheet_date, company_dormant, "
    "average_number_employees_during_period, period_start, period_end, tangible_fixed_assets, debtors, "
    "cash_bank_in_hand, current_assets, creditors_due_within_one_year, creditors_due_after_one_year, "
    "net_current_assets_liabilities, total_assets_less_current_liabilities, "
    "net_assets_liabilities_including_pension_asset_liability, called_up_share_capital, "
    "profit_loss_account_reserve, shareholder_funds, zip_url, error, seq, year, half"
)


def search_cte(latest: bool = True) -> str:
    """CTEs ending in ``s``: the joined search rows before criteria."""
    fin = "fl" if latest else "fk"
    parts = [keyed_financials_cte()]
    if latest:
        parts.append(latest_filing_cte())
    parts += [conformed_metadata_cte(), unique_metadata_cte()]
    cols = ", ".join(f"f.{c.strip()}" for c in _FILING_RESULT_COLUMNS.split(","))
    parts.append(
        "s AS (SELECT f.key AS company_id, m.entity_current_legal_name, m.company_type, m.company_status, "
        "m.incorporation_date, m.sic_codes, f.entity_current_legal_name AS filed_name, "
        f"{cols} FROM {fin} f JOIN mu m ON f.key = m.key)"
    )
    return "WITH " + ",\n".join(parts)


def any_section(sic_codes: str, letter: str) -> str:
    return f"coalesce(len(list_filter({sic_codes}, lambda c: {sic_section('c')} = '{letter}')) > 0, false)"


def padded_number(x: str) -> str:
    t = f"nullif({strip(x)}, '')"
    return f"(CASE WHEN regexp_full_match({t}, '[0-9]{{1,7}}') THEN lpad({t}, 8, '0') ELSE {t} END)"


_CANON = "(^|[^\\p{L}\\p{N}_])([A-Z]{2}[0-9]{6}|[0-9]{6,8})($|[^\\p{L}\\p{N}_])"


def canonical_number(x: str) -> str:
    m = f"nullif(regexp_extract(upper({strip(x)}), '{_CANON}', 2), '')"
    return f"(CASE WHEN regexp_full_match({m}, '[0-9]+') THEN lpad({m}, 8, '0') ELSE {m} END)"


def canonical_of_padded(x: str) -> str:
    return canonical_number(padded_number(x))


def register_number(*columns: str) -> str:
    return "coalesce(" + ", ".join(canonical_of_padded(f"regexp_replace({x}, '{WS}', '', 'g')") for x in columns) + ")"


def filing_date() -> str:
    return f"coalesce({iso_date('balance_sheet_date')}, {normalize_date('period_end')}, {iso_date('date')})"


def blank_to_null(x: str) -> str:
    return f"nullif({strip(x)}, '')"


def day_first_text(x: str) -> str:
    s = strip(x)
    p = "^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
    d = _ymd(f"regexp_extract({s}, '{p}', 3)", f"regexp_extract({s}, '{p}', 2)", f"regexp_extract({s}, '{p}', 1)")
    return f"(CASE WHEN regexp_matches({s}, '{p}') THEN strftime({d}, '%Y-%m-%d') END)"


def pack_sic(*cols: str) -> str:
    items = ", ".join(strip(c) for c in cols)
    packed = f"list_filter([{items}], lambda x: x IS NOT NULL AND x <> '')"
    return f"(CASE WHEN len({packed}) > 0 THEN {packed} END)"


def json_object(body: str) -> str:
    return f"coalesce(CASE WHEN json_valid({body}) THEN json_type({body}::JSON) = 'OBJECT' END, false)"


def profile_fields(body: str) -> str:
    b = body
    return (
        f"json_extract_string({b}, '$.company_name') AS entity_current_legal_name, "
        f"json_extract_string({b}, '$.type') AS company_type, "
        f"json_extract_string({b}, '$.company_status') AS company_status, "
        f"json_extract_string({b}, '$.date_of_creation') AS incorporation_date, "
        f"coalesce(CAST(json_extract({b}, '$.sic_codes') AS VARCHAR[]), []::VARCHAR[]) AS sic_codes, "
        f"json_extract_string({b}, '$.registered_office_address.postal_code') AS registered_office_postcode, "
        f"json_extract_string({b}, '$.registered_office_address.locality') AS registered_office_post_town"
    )

"""Lenient parsing of landed text: header names, missing tokens, money and dates.

Everything here is a built-in column expression, so parsing runs inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that mean "no value" in landed files, besides NULL.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "null", "NULL", "nan", "NaN", "None")

# Ledger text columns a landed file may carry besides date and amount.
OPTIONAL_TEXT_COLUMNS = ("category", "subcategory", "description", "store_location", "payment_method")

# Accepted date layouts, tried in this order; the first that fits wins.
DATE_LAYOUTS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "M/d/yyyy", "MM/dd/yy")

# Years a cleaned date may fall in, inclusive.
DEFAULT_YEAR_RANGE = (2000, 2030)

_NUMBER_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def normalize_name(name: Column) -> Column:
    """Trim, lower-case, each space to '_', then keep only a-z, 0-9 and '_'."""
    trimmed = F.regexp_replace(name, r"^\s+|\s+$", "")
    return F.regexp_replace(F.translate(F.lower(trimmed), " ", "_"), "[^a-z0-9_]", "")


def is_missing(field: Column) -> Column:
    """True for NULL or one of the missing tokens (compared exactly)."""
    return field.isNull() | field.isin(*MISSING_TOKENS)


def money_text(field: Column) -> Column:
    """Money text normalised for parsing: '$', ',' and ')' deleted, '(' to '-', trimmed."""
    return F.trim(F.translate(field, "($,)", "-"))


def parses_as_number(text: Column) -> Column:
    """True when the text is a decimal number, optionally signed, with an optional exponent."""
    return F.coalesce(text.rlike(_NUMBER_RE), F.lit(False))


def parse_money(field: Column, scale: int = 2) -> Column:
    """Money text to DECIMAL(18, scale), rounded half-up; NULL when it does not parse."""
    t = money_text(field)
    wide = F.when(parses_as_number(t), t.try_cast("decimal(38,18)"))
    return F.round(wide, scale).try_cast(f"decimal(18,{scale})")


def parse_number(field: Column) -> Column:
    """Money text to DOUBLE; NULL when it does not parse."""
    t = money_text(field)
    return F.when(parses_as_number(t), t.try_cast("double"))


def is_plain_number(field: Column) -> Column:
    """True when the trimmed text is a plain decimal number (no currency marks)."""
    return parses_as_number(F.trim(field))


# Full-string patterns of the accepted layouts, in DATE_LAYOUTS order.
_LAYOUT_PATTERNS = {
    "yyyy-MM-dd HH:mm:ss": r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$",
    "yyyy-MM-dd": r"^\d{4}-\d{2}-\d{2}$",
    "M/d/yyyy": r"^(\d{1,2})/(\d{1,2})/(\d{4})$",
    "MM/dd/yy": r"^(\d{2})/(\d{2})/(\d{2})$",
}

# Each layout rewritten to 'y-M-d h:m:s'; the layouts are mutually exclusive,
# so at most one rewrite applies to a given text.
_LAYOUT_REWRITES = {
    "yyyy-MM-dd HH:mm:ss": None,
    "yyyy-MM-dd": "$0 00:00:00",
    "M/d/yyyy": "$3-$1-$2 00:00:00",
    "MM/dd/yy": "20$3-$1-$2 00:00:00",
}


def parse_date_text(
    field: Column, layouts: Sequence[str] = DATE_LAYOUTS, year_range: tuple[int, int] | None = None
) -> Column:
    """Trimmed text to TIMESTAMP_NTZ by the layout it fits; impossible dates give NULL.

    The text is rewritten to one canonical 'y-M-d h:m:s' form with a regex per
    layout and split once; ``try_make_timestamp_ntz`` then rejects dates such
    as February 30 without any time-zone conversion.  The split parts are
    bound to a lambda variable, so the rewrites run once per value rather than
    once per timestamp part.  With ``year_range``, other years give NULL.
    """
    t = F.trim(field)
    fits = F.lit(False)
    canonical = t
    for layout in layouts:
        if layout not in _LAYOUT_PATTERNS:
            raise ValueError(f"unsupported date layout {layout!r}")
        fits = fits | t.rlike(_LAYOUT_PATTERNS[layout])
        if _LAYOUT_REWRITES[layout] is not None:
            canonical = F.regexp_replace(canonical, _LAYOUT_PATTERNS[layout], _LAYOUT_REWRITES[layout])

    def build(parts: Column) -> Column:
        y, m, d, hh, mi, ss = (parts[i].cast("int") for i in range(6))
        # A second of 60 would roll over to the next minute.
        made = F.when(ss < 60, F.try_make_timestamp_ntz(y, m, d, hh, mi, ss))
        if year_range is not None:
            made = F.when(y.between(*year_range), made)
        return made

    parsed = F.element_at(F.transform(F.array(F.split(canonical, "[- :]")), build), 1)
    return F.when(fits, parsed)


def clean_date(field: Column, year_range: tuple[int, int] = DEFAULT_YEAR_RANGE) -> Column:
    """Parse a date field; missing tokens, failures and years outside the range give NULL."""
    return F.when(~is_missing(field), parse_date_text(field, DATE_LAYOUTS, year_range))


def parses_as_date(field: Column) -> Column:
    """True when the text fits one of the accepted date layouts and is a real date."""
    return parse_date_text(field).isNotNull()

"""Parsing of report dates and case counts that arrive as text.

All functions are null-safe and never raise under ANSI mode: junk becomes
NULL (dates) or the caller's default (counts).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_blanks

# A finite decimal number: optional sign, digits with optional fraction (or a
# bare fraction) and an optional exponent. Guards the double cast, which would
# otherwise accept 'NaN', 'Infinity', '1d' and '2f'.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
# Optional sign and digits only.
INTEGER_PATTERN = r"^[+-]?\d+$"

# Report-date layouts accepted for the feed: (whole-text pattern, parse format).
REPORT_DATE_FORMATS = (
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^\d{2}/\d{2}/\d{4}$", "MM/dd/yyyy"),
    (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$", "yyyy-MM-dd'T'HH:mm:ss"),
)

# Week dates in curve documents: yyyy-MM-dd optionally followed by a time of
# day (which is dropped), or MM/dd/yyyy.
_ISO_WITH_TIME = r"^(\d{4}-\d{2}-\d{2})([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?)?$"
_US_DATE = r"^\d{2}/\d{2}/\d{4}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_report_date(c, formats=REPORT_DATE_FORMATS) -> Column:
    """Calendar date of a whole report-date text in one of ``formats``, else NULL."""
    c = _col(c)
    expr = None
    for pattern, fmt in formats:
        parsed = F.try_to_date(c, fmt)
        expr = F.when(c.rlike(pattern), parsed) if expr is None else expr.when(c.rlike(pattern), parsed)
    return expr


def parse_week_date(c) -> Column:
    """Date of a curve week text: ISO date with an optional time, or MM/dd/yyyy."""
    c = _col(c)
    return (F.when(c.rlike(_ISO_WITH_TIME), F.try_to_date(F.regexp_extract(c, _ISO_WITH_TIME, 1), "yyyy-MM-dd"))
            .when(c.rlike(_US_DATE), F.try_to_date(c, "MM/dd/yyyy")))


def finite_decimal(c) -> Column:
    """The number in a text with surrounding blanks removed, or NULL.

    Only finite decimal notation counts; an overflow to infinity is NULL too.
    """
    c = _col(c)
    t = strip_blanks(c)
    d = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    # Most texts are a few digits, which need neither stripping nor a check for infinity.
    return F.when(c.rlike(r"^\d{1,15}\z"), c.try_cast("double")).when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def truncated_integer(c) -> Column:
    """``finite_decimal`` truncated toward zero to a BIGINT (NULL if out of range); whole numbers stay exact."""
    return F.coalesce(strict_integer(c), finite_decimal(c).try_cast("bigint"))


def clean_count(c, floor: int | None = 0, default: int = 0) -> Column:
    """Clean case count: truncate toward zero, raise to ``floor``, junk gives ``default``.

    With ``floor=None`` negatives are kept (the onset-curve rule).
    """
    n = truncated_integer(c)
    if floor is not None:
        n = F.greatest(n, F.lit(floor).cast("bigint"))
    return F.coalesce(n, F.lit(default).cast("bigint"))


def strict_integer(c) -> Column:
    """Integer of a text that is an optional sign and digits, blanks around allowed."""
    t = strip_blanks(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def percent_share(c, pattern: str = r"(\d+)%") -> Column:
    """First run of digits directly before '%' over 100, else NULL.

    The rule is deliberately lossy: '12.5%' gives 0.05 and '7 %' gives nothing.
    """
    digits = F.regexp_extract(_col(c), pattern, 1)
    return F.when(_col(c).rlike(pattern), digits.try_cast("bigint") / 100.0)


def numerator(c, pattern: str = r"\((\d+)\s+of") -> Column:
    """The N of text like '(N of M)', first occurrence, else NULL."""
    return F.when(_col(c).rlike(pattern), F.regexp_extract(_col(c), pattern, 1).try_cast("bigint"))


def round_half_even(x, places: int = 4) -> Column:
    """Round to ``places`` decimals with ties to even (NumPy's rule)."""
    scale = float(10 ** places)
    return F.rint(_col(x) * scale) / scale


def is_json(text: Column) -> Column:
    """Whether the whole text is one JSON value: nothing may follow it, and strings need double quotes."""
    values = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    return F.coalesce(F.size(values) == 1, F.lit(False))


def mark_strings(text: Column) -> Column:
    """JSON text in which every string is '~' and every number a string of '#' and the number as written.

    Read as text, a JSON string and another value can look alike ("[1]" and
    [1]), and numbers lose their spelling (1e5); in the marked text they don't.
    Only the kinds of values, their order and the numbers are kept.
    """
    strings = F.regexp_replace(F.regexp_replace(text, r"\\.", "__"), '"[^"]*"', '"~"')
    return F.regexp_replace(strings, "-?[0-9][0-9.eE+-]*", '"#$0"')


def json_kind(marked: Column) -> Column:
    """string, number, boolean, null, array or object, from a value of a marked JSON text."""
    first = F.substring(marked, 1, 1)
    return (F.when(marked.isNull(), "null").when(first == "~", "string").when(first == "[", "array")
            .when(first == "{", "object").when(first.isin("t", "f"), "boolean").otherwise("number"))


def json_entries(text: Column) -> Column:
    """Entries of a JSON object as an array of (key, value, marked), every repeated key included.

    ``value`` is the string itself, the number as written or the value's
    compact JSON text; ``marked`` is the same value in the marked text. NULL
    unless ``text`` is an object.
    """
    def read(json):
        return F.map_entries(F.from_json(json, "map<string,string>"))

    return F.zip_with(read(text), read(mark_strings(text)), lambda e, m: F.struct(
        e["key"].alias("key"), F.when(m["value"].startswith("#"), F.substring(m["value"], 2, 1 << 30)).otherwise(e["value"]).alias("value"),
        m["value"].alias("marked")))

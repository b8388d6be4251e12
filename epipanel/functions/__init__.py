"""Column expressions shared by the operators: epi weeks, parsing and text."""

from .epiweek import (epi_week, epi_year, epi_year_start, next_vintage, utc_date,
                      utc_days_between, week_start)
from .parsing import (clean_count, finite_decimal, numerator, parse_report_date,
                      parse_week_date, percent_share, round_half_even, strict_integer,
                      truncated_integer)
from .text import collapse_blanks, normalize_key, split_parts, strip_blanks, title_case

__all__ = [
    "week_start", "epi_year", "epi_week", "epi_year_start", "utc_date", "utc_days_between",
    "next_vintage", "parse_report_date", "parse_week_date", "finite_decimal", "truncated_integer",
    "clean_count", "strict_integer", "percent_share", "numerator", "round_half_even",
    "strip_blanks", "normalize_key", "collapse_blanks", "title_case", "split_parts",
]

"""String expressions for names, labels and location texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space at either end (tabs, no-break spaces and the like).
_EDGE_BLANKS = r"(?U)^\s+|\s+$"
# Maximal runs of letters and of non-letters; title case works run by run.
_LETTER_RUNS = r"\p{L}+|\P{L}+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c) -> Column:
    """Remove surrounding white space, tabs and other Unicode blanks included."""
    return F.regexp_replace(_col(c), _EDGE_BLANKS, "")


def normalize_key(c) -> Column:
    """Lower case with surrounding white space removed."""
    return F.lower(strip_blanks(c))


def collapse_blanks(c) -> Column:
    """Strip the ends and collapse inner runs of white space to one blank."""
    return F.regexp_replace(strip_blanks(c), r"(?U)\s+", " ")


def title_case(c) -> Column:
    """Capitalise the first letter of every run of letters, lower-case the rest.

    Non-letters are unchanged and start a new run, so ``SAINT-AUBERON`` gives
    ``Saint-Auberon`` (``initcap`` alone would give ``Saint-auberon``).
    """
    runs = F.regexp_extract_all(_col(c), F.lit(_LETTER_RUNS), 0)
    return F.array_join(F.transform(runs, lambda r: F.initcap(r)), "")


def split_parts(c, sep: str = ", ") -> Column:
    """Split on every literal occurrence of ``sep``, keeping empty pieces."""
    return F.split(_col(c), r"\Q" + sep + r"\E", -1)

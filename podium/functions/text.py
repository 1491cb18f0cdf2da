"""Text cleaning expressions for sheet cells, licences, sex codes and names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any run of white space, Unicode spaces such as the no-break space included.
_WS_RUN = r"(?U)\s+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c) -> Column:
    """Lower-case, collapse every white-space run to one space, and trim."""
    return F.trim(F.regexp_replace(F.lower(_col(c)), _WS_RUN, " "))


def normalize_cells(c) -> Column:
    """Apply :func:`normalize_text` to each cell of an array, keeping nulls."""
    return F.transform(_col(c), lambda x: normalize_text(x))


def recode_sex(c) -> Column:
    """'m' becomes 'male' and 'f' becomes 'female'; other values pass through."""
    c = _col(c)
    return F.when(c == "m", F.lit("male")).when(c == "f", F.lit("female")).otherwise(c)


def clean_licence(c) -> Column:
    """Cut at the first '.', then keep what follows the last ASCII letter."""
    head = F.substring_index(_col(c), ".", 1)
    return F.regexp_extract(head, r"([^a-zA-Z]*)$", 1)


def full_name(first, second, surname) -> Column:
    """Display name: the three parts joined by spaces, a null part as empty text."""
    parts = [F.coalesce(_col(p), F.lit("")) for p in (first, second, surname)]
    return F.concat_ws(" ", *parts)


def clean_full_name(first, second, surname) -> Column:
    """Matching-ready name: trimmed parts, 'NaN'/'none' blanked, joined, '  ' -> ' ' once."""
    def part(p):
        t = F.regexp_replace(_col(p), r"(?U)^\s+|\s+$", "")
        return F.when(t.isNull() | t.isin("NaN", "none"), F.lit("")).otherwise(t)
    joined = F.concat_ws(" ", part(first), part(second), part(surname))
    # regexp_replace scans left to right without re-reading replaced text,
    # which is exactly one pass over non-overlapping double spaces.
    return F.regexp_replace(joined, "  ", " ")


def contains_ci(c, needle: str) -> Column:
    """Literal, case-insensitive containment (no pattern characters)."""
    return F.contains(F.lower(_col(c)), F.lower(F.lit(needle)))

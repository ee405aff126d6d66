"""Search and sort helpers built from JVM-side string functions."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _accent_table() -> tuple[str, str]:
    """Lower-case letters of all scripts that decompose into one base letter plus combining marks.

    Built by rule from Unicode canonical decomposition, which is what "strip accents" means: letters such as
    ``ø`` or ``ł`` that have no decomposition stay as they are.
    """
    accented, plain = [], []
    for ch in map(chr, range(0x00C0, 0x2000)):
        parts = unicodedata.normalize("NFD", ch)
        if ch == ch.lower() and len(parts) > 1 and all(0x0300 <= ord(p) < 0x0370 for p in parts[1:]):
            accented.append(ch)
            plain.append(parts[0])
    return "".join(accented), "".join(plain)


ACCENTED, PLAIN = _accent_table()
COMBINING_MARKS = "".join(map(chr, range(0x0300, 0x0370)))


def fold(col: Column | str) -> Column:
    """Lower-case and strip accents, so comparisons ignore case and accents."""
    c = F.col(col) if isinstance(col, str) else col
    # Characters without a counterpart are dropped: accents typed as separate combining marks.
    return F.translate(F.lower(c), ACCENTED + COMBINING_MARKS, PLAIN)


def contains_term(col: Column | str, term: str) -> Column:
    """Substring match ignoring case and accents. ``%`` and ``_`` are literal characters.

    A NULL column never matches.
    """
    return F.coalesce(fold(col).contains(fold(F.lit(term))), F.lit(False))


def any_contains(cols: list[Column | str], term: str) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | contains_term(c, term)
    return out


def full_name(first: Column | str, last: Column | str) -> Column:
    """``first last`` with one space; NULL when either part is NULL."""
    f = F.col(first) if isinstance(first, str) else first
    g = F.col(last) if isinstance(last, str) else last
    return F.concat(f, F.lit(" "), g)


def us_date(col: Column | str) -> Column:
    """A date as ``MM/dd/yyyy``."""
    return F.date_format(col, "MM/dd/yyyy")

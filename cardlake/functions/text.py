"""Text helpers."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


# White space trimmed from typed text: space, tab, line feed, carriage return, vertical tab,
# form feed and no-break space.
WHITE_SPACE = " \t\n\r\u000b\f\u00a0"


def trim_ws(col: Column) -> Column:
    """Trim leading and trailing white space (spaces, tabs, new lines)."""
    return F.btrim(col, F.lit(WHITE_SPACE))


@lru_cache
def _folded_letters() -> tuple[str, str]:
    """Single letters whose case folding isn't their lower case, such as the long s, and what
    they fold to."""
    pairs = [(c, c.casefold()) for c in map(chr, range(0x80, 0x10000)) if len(c.casefold()) == 1 and c.casefold() != c.lower()]
    return "".join(a for a, _ in pairs), "".join(b for _, b in pairs)


def fold(col: Column) -> Column:
    """Trimmed and case-folded text, for case-insensitive matching.  Each letter folds to one
    letter, so that a sharp s doesn't match a double s."""
    return F.translate(F.lower(trim_ws(col)), *_folded_letters())


def xml_escape(col: Column) -> Column:
    """Escape text for XML element content and attribute values."""
    out = F.replace(col, F.lit("&"), F.lit("&amp;"))
    for raw, esc in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&apos;")):
        out = F.replace(out, F.lit(raw), F.lit(esc))
    return out

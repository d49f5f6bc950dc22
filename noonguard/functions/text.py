"""Text helpers: white space, header normalisation and the lookup keys derived from names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() understands it: ASCII controls, separators and Unicode spaces.
WS = (
    "[\\t\\n\\x{0b}\\x{0c}\\r \\x{1c}-\\x{1f}\\x{85}\\x{a0}\\x{1680}"
    "\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
)

# The same characters as a plain set, for ``trim`` (which removes only spaces by default).
WS_CHARS = (
    "\t\n\x0b\x0c\r \x1c\x1d\x1e\x1f\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

MISSING_KEY = "__MISSING__"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space of any kind, as Python's ``str.strip()``."""
    return F.trim(c, F.lit(WS_CHARS))


def is_blank(c: Column) -> Column:
    """True for null, empty or white-space-only text."""
    return c.isNull() | (strip_ws(c) == "")


def blank_to_empty(c: Column) -> Column:
    """Null becomes ``''``; other text is kept unchanged."""
    return F.coalesce(c, F.lit(""))


def normalize_header(c: Column) -> Column:
    """Header or alias text as it is compared when binding headers to fields.

    Stripped, lower-cased, line breaks made spaces, then one left-to-right pass that turns
    each pair of spaces into one (so three spaces become two and no longer match).
    """
    lowered = F.lower(strip_ws(c))
    return F.replace(F.replace(lowered, F.lit("\n"), F.lit(" ")), F.lit("  "), F.lit(" "))


def vessel_key(ship_name: Column) -> Column:
    """Upper-cased ship name with white-space runs collapsed; ``''`` for null or blank."""
    collapsed = F.regexp_replace(F.upper(ship_name), f"{WS}+", " ")
    return F.coalesce(strip_ws(collapsed), F.lit(""))


def report_key(report_id: Column) -> Column:
    """Report id stripped of surrounding white space; a null id becomes ``__MISSING__``."""
    return F.coalesce(strip_ws(report_id), F.lit(MISSING_KEY))

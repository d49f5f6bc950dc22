"""Spark SQL text for the scalar helpers, for wide projections built as ``selectExpr``.

Building a projection of many rules from Python ``Column`` calls costs one round trip to
the JVM per call; the same expressions written as SQL text are parsed on the JVM in one go.
Each helper mirrors a ``Column`` helper of this package and returns SQL text.
"""

from __future__ import annotations

from .text import WS_CHARS


def quote(text: str) -> str:
    """A Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


WS_LITERAL = "'" + "".join(f"\\u{ord(c):04x}" for c in WS_CHARS) + "'"


def num(value: float) -> str:
    """A double literal with exactly the value of the Python float."""
    return f"({float(value)!r}D)"


def strip(x: str) -> str:
    return f"trim(BOTH {WS_LITERAL} FROM {x})"


def blank(x: str) -> str:
    return f"({x} IS NULL OR {strip(x)} = '')"


def fixed(x: str, decimals: int) -> str:
    pattern = "0" if decimals == 0 else "0." + "0" * decimals
    return f"format_number({x}, '{pattern}')"


def pct(x: str) -> str:
    return f"concat(format_number(({x}) * 100.0D, '0.0'), '%')"


def shortest_decimal(x: str, keep_fraction: bool = False) -> str:
    """Shortest decimal text of a double without E-notation (see ``display.shortest_decimal``)."""
    s = f"cast({x} AS STRING)"
    mant = f"substring_index({s}, 'E', 1)"
    exp = f"try_cast(substring_index({s}, 'E', -1) AS INT)"
    digits = f"replace(regexp_replace({mant}, '^-', ''), '.', '')"
    small = f"concat('0.', repeat('0', -{exp} - 1), {digits})"
    width = f"({exp} + 1)"
    large = (
        f"CASE WHEN length({digits}) <= {width} THEN concat(rpad({digits}, {width}, '0'), '.0') "
        f"ELSE concat(substr({digits}, 1, {width}), '.', substr({digits}, {width} + 1)) END"
    )
    plain = (
        f"CASE WHEN NOT contains({s}, 'E') THEN {s} ELSE concat("
        f"CASE WHEN startswith({mant}, '-') THEN '-' ELSE '' END, "
        f"CASE WHEN {exp} < 0 THEN {small} ELSE {large} END) END"
    )
    trimmed = f"regexp_replace(regexp_replace({plain}, '(\\\\.[0-9]*?)0+$', '$1'), '\\\\.$', '')"
    if keep_fraction:
        trimmed = f"CASE WHEN contains({trimmed}, '.') THEN {trimmed} ELSE concat({trimmed}, '.0') END"
    return f"CASE WHEN {x} IS NOT NULL THEN {trimmed} END"

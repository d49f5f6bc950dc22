"""Display text of numbers, fractions and dates as findings, messages and exports show them.

Fixed decimals round the exact binary value to nearest (ties to even), with no thousands
separators and no exponent, as Python's ``format`` does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed(x: Column, decimals: int) -> Column:
    """``x`` with a fixed number of decimals (``2.675`` to two gives ``2.67``)."""
    pattern = "0" if decimals == 0 else "0." + "0" * decimals
    return F.call_function("format_number", x, F.lit(pattern))


def pct(x: Column) -> Column:
    """A fraction as a percentage with one decimal (``0.0523`` gives ``5.2%``)."""
    return F.concat(fixed(x * 100.0, 1), F.lit("%"))


def shortest_decimal(x: Column, keep_fraction: bool = False) -> Column:
    """The shortest decimal text that reads back as the same double, never in E-notation.

    ``keep_fraction`` keeps at least one fractional digit (24 gives ``24.0`` instead of ``24``).
    """
    s = x.cast("string")
    mantissa = F.substring_index(s, "E", 1)
    exponent = F.substring_index(s, "E", -1).try_cast("int")
    negative = mantissa.startswith("-")
    digits = F.replace(F.regexp_replace(mantissa, "^-", ""), F.lit("."), F.lit(""))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    width = exponent + 1
    large = F.when(
        F.length(digits) <= width, F.concat(F.rpad(digits, width, "0"), F.lit(".0"))
    ).otherwise(
        F.concat(
            F.call_function("substr", digits, F.lit(1), width),
            F.lit("."),
            F.call_function("substr", digits, width + 1),
        )
    )
    plain = F.when(~s.contains("E"), s).otherwise(
        F.concat(
            F.when(negative, F.lit("-")).otherwise(F.lit("")),
            F.when(exponent < 0, small).otherwise(large),
        )
    )
    # Drop trailing zeros of the fraction, then the point itself when nothing is left.
    trimmed = F.regexp_replace(F.regexp_replace(plain, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    if keep_fraction:
        trimmed = F.when(trimmed.contains("."), trimmed).otherwise(F.concat(trimmed, F.lit(".0")))
    return F.when(x.isNotNull(), trimmed)


def day_month_year(d: Column) -> Column:
    """A date as day/month/two-digit year without leading zeros (2024-03-04 gives 4/3/24)."""
    return F.date_format(d, "d/M/yy")


def minute_text(ts: Column) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm``."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm")

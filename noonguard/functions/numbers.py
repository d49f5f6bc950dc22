"""Lenient parsing of measure cells into doubles.

Accepted forms, after stripping white space: ``H:M`` and ``H:M:S`` durations in hours (the
sign belongs to the hours only, so ``-1:30`` is -0.5), and plain decimals once every ``%``
and ``,`` is removed (``1,250`` is 1250; text that held a ``%`` is divided by 100). Anything
else, including ``tbc``, ``nan``, ``inf`` and ``1d``, is null. A bare number is never
rescaled, so ``75`` in a fraction column stays 75.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import strip_ws

HOURS_MINUTES = r"^-?[0-9]+:[0-9]+$"
HOURS_MINUTES_SECONDS = r"^-?[0-9]+:[0-9]+:[0-9]+$"
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def decimal_text(b: Column) -> Column:
    """Plain decimal text: optional sign, digits with an optional point, optional exponent."""
    return b.rlike(PLAIN_DECIMAL)


def without_marks(t: Column) -> Column:
    """Text with every ``%`` and ``,`` removed, stripped again."""
    return strip_ws(F.replace(F.replace(t, F.lit("%"), F.lit("")), F.lit(","), F.lit("")))


def is_ordinary(raw: Column) -> Column:
    """Whether a cell starts and ends like a plain number, so that a cast reads it as the rules do.

    A cast alone would also take ``nan``, ``1d``, hexadecimal digits and control characters around.
    Durations and other texts that no cast reads are told apart first, as a failed cast takes far longer.
    """
    end = F.right(raw, F.lit(1))
    return (raw >= "+") & (raw < ":") & (end >= "0") & (end < ":") & ~raw.rlike("[:,/xX ]")


def with_parsed_numbers(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add each ``out`` column of ``columns`` (out -> raw text column) as a parsed double.

    Each column is cast at once where its cell is an ordinary number. The other cells of a row go
    through all forms as one array with a single lambda, so the generated code stays small however
    many columns are parsed; rows without such cells skip it.
    """
    cast = {out: F.when(is_ordinary(F.col(raw)), F.col(raw).try_cast("double")) for out, raw in columns.items()}
    quick = df.withColumns({f"_cast_{out}": value for out, value in cast.items()})
    others = [F.when(F.col(f"_cast_{out}").isNull(), F.col(raw)) for out, raw in columns.items()]
    texts = F.transform(F.array(*others), strip_ws)
    lenient = F.transform(F.transform(texts, lambda text: F.when(text.isNotNull(), _value(text))), _finite)
    values = quick.withColumn("_lenient", F.when(F.coalesce(*others).isNotNull(), lenient))
    finite = {out: _finite(F.col(f"_cast_{out}")) for out in columns}
    return values.withColumns(
        {out: F.coalesce(value, F.get("_lenient", F.lit(i))) for i, (out, value) in enumerate(finite.items())}
    ).drop("_lenient", *[f"_cast_{out}" for out in columns])


def _finite(value: Column) -> Column:
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def _value(t: Column) -> Column:
    """The number that a stripped text stands for. Each form takes its text apart only where the text has it."""
    hours, last = (F.substring_index(t, ":", n).try_cast("double") for n in (1, -1))
    minutes = F.substring_index(F.substring_index(t, ":", 2), ":", -1).try_cast("double")
    plain = without_marks(t)
    return (
        F.when(t.rlike(HOURS_MINUTES), hours + last / 60.0)
        .when(t.rlike(HOURS_MINUTES_SECONDS), hours + minutes / 60.0 + last / 3600.0)
        .when(~t.contains(":") & decimal_text(plain),
              plain.try_cast("double") / F.when(t.contains("%"), 100.0).otherwise(1.0))
    )


def parse_number(raw: Column) -> Column:
    """Single-column form of the same rules, for small or ad-hoc use."""
    return _finite(_value(strip_ws(raw)))

"""Parsing of GMT report timestamps from text, one value at a time.

Accepted forms, after stripping white space: ``yyyy-MM-dd HH:mm:ss`` (optionally with a
fraction of six digits after a space), ``yyyy-MM-dd HH:mm``, the same two with ``T`` between date and
time, ``yyyy-MM-dd``, ``MM/dd/yyyy HH:mm:ss``, ``MM/dd/yyyy HH:mm`` and ``MM/dd/yyyy``. Every
other text, a bare (serial) number included, and impossible dates give null. The result is a
zone-less timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import strip_ws

ISO_FORM = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"( [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}|[ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?)?$"
)
MONTH_FIRST_FORM = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?)?$"


def _assemble(text: Column, groups: Column) -> Column:
    """Timestamp from the digit groups of a stripped text whose form was checked."""
    g = [F.get(groups, i) for i in range(7)]

    def num(c: Column) -> Column:
        return F.coalesce(c.try_cast("int"), F.lit(0))

    iso_seconds = F.coalesce(g[5], F.lit("0")).cast("decimal(8,6)") + F.coalesce(
        F.concat(F.lit("0."), g[6]).try_cast("decimal(8,6)"), F.lit(0).cast("decimal(8,6)")
    )
    iso = F.call_function(
        "try_make_timestamp_ntz", num(g[0]), num(g[1]), num(g[2]), num(g[3]), num(g[4]),
        iso_seconds.cast("decimal(8,6)"),
    )
    us = F.call_function(
        "try_make_timestamp_ntz", num(g[2]), num(g[0]), num(g[1]), num(g[3]), num(g[4]),
        num(g[5]).cast("decimal(8,6)"),
    )
    seconds_ok = F.coalesce(g[5].try_cast("int"), F.lit(0)) < 60
    return F.when(seconds_ok & text.rlike(ISO_FORM), iso).when(
        seconds_ok & text.rlike(MONTH_FIRST_FORM), us
    )


def with_parsed_timestamps(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add each ``out`` column of ``columns`` (out -> raw text column) as ``timestamp_ntz``."""
    t = {o: f"_{o}_t" for o in columns}
    g = {o: f"_{o}_g" for o in columns}
    stripped = df.withColumns({t[o]: strip_ws(F.col(src)) for o, src in columns.items()})
    grouped = stripped.withColumns(
        {g[o]: F.regexp_extract_all(F.col(t[o]), F.lit("[0-9]+"), 0) for o in columns}
    )
    parsed = grouped.withColumns({o: _assemble(F.col(t[o]), F.col(g[o])) for o in columns})
    return parsed.drop(*t.values(), *g.values())


def parse_timestamp(raw: Column) -> Column:
    """Single-column form of the same rules, for small or ad-hoc use."""
    text = strip_ws(raw)
    return _assemble(text, F.regexp_extract_all(text, F.lit("[0-9]+"), 0))

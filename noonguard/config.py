"""Thresholds of the checks, named profiles of overrides, and the threshold signature.

Thresholds are scalars fixed for a run; they enter the Spark plan as literals, so a
different profile is the same plan with other constants.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default value of every threshold the checks read (29 keys).
DEFAULT_THRESHOLDS: dict[str, float] = {
    "date_max_days_ahead": 1,
    "low_steaming_hours": 8.0,
    "low_fw_steaming_hours": 20.0,
    "slip_min": -0.07,
    "slip_max": 0.20,
    "me_load_min": 0.10,
    "me_load_max": 1.00,
    "electric_load_min_kw": 100.0,
    "electric_load_max_kw": 7000.0,
    "sfoc_min": 160.0,
    "sfoc_max": 280.0,
    "torque_power_min_kw": 3400.0,
    "torque_power_max_kw": 40000.0,
    "fw_produced_min_cbm": 10.0,
    "fw_consumed_max_cbm": 10.0,
    "sludge_factor_of_total_consumption": 0.015,
    "mgo_rob_min_mt": 50.0,
    "difference_pct_clean_min": -0.60,
    "difference_pct_clean_max": 0.70,
    "difference_pct_avg_band": 0.13,
    "difference_pct_min_count": 20,
    "distance_tolerance_pct": 0.05,
    "boiler_cons_max_mt": 5.0,
    "dg_cons_high_mt": 13.0,
    "dg_cons_low_mt": 1.0,
    "dg_sfc_g_per_kwh": 220.0,
    "dg_cons_vs_load_buffer_mt": 2.0,
    "dg_power_running_threshold_kw": 10.0,
    "dg_optimization_load_factor": 0.70,
}

# Keys whose values are whole counts rather than measures.
_INTEGER_KEYS = frozenset({"date_max_days_ahead", "difference_pct_min_count"})

def _normalise(key: str, value: float) -> float:
    if key in _INTEGER_KEYS:
        if value != int(value):
            raise ValueError(f"threshold {key} counts whole things and cannot be {value}")
        return int(value)
    return float(value)


@dataclass(frozen=True)
class Thresholds:
    """An effective threshold set: the defaults overridden by any subset of keys."""

    values: Mapping[str, float] = field(default_factory=lambda: dict(DEFAULT_THRESHOLDS))

    @classmethod
    def of(cls, overrides: Mapping[str, float] | None = None) -> Thresholds:
        unknown = set(overrides or {}) - set(DEFAULT_THRESHOLDS)
        if unknown:
            raise KeyError(f"unknown threshold keys: {sorted(unknown)}")
        merged = {**DEFAULT_THRESHOLDS, **(overrides or {})}
        return cls({k: _normalise(k, v) for k, v in merged.items()})

    def __getitem__(self, key: str) -> float:
        return self.values[key]

    def text(self, key: str) -> str:
        """The value as the rule texts print it (``8.0``, ``7000.0``, ``20``)."""
        return repr(self.values[key])

    def signature(self) -> str:
        """A stable digest of the effective thresholds; equal sets give equal signatures."""
        canon = ";".join(f"{k}={float(v)!r}" for k, v in sorted(self.values.items()))
        return hashlib.sha256(canon.encode("utf-8")).hexdigest()


def profile_thresholds(profiles: DataFrame, profile: str = "default") -> Thresholds:
    """Effective thresholds of a named profile from a ``(profile, config_key, value)`` table.

    The ``default`` profile lists every key; other profiles list only what they change. A profile
    that is not in the table and a key that no check reads are errors. What is read on the driver is
    one value for each known key of two profiles.
    """
    chosen = profiles.where(F.col("profile").isin("default", profile))
    known = F.col("config_key").isin(*DEFAULT_THRESHOLDS)
    unknown = chosen.where(~known).agg(F.min("config_key")).first()[0]
    if unknown is not None:
        raise KeyError(f"unknown threshold key: {unknown}")
    rows = chosen.where(known).groupBy("profile", "config_key").agg(F.max("value").alias("value")).collect()
    values = {name: {r.config_key: r.value for r in rows if r.profile == name} for name in ("default", profile)}
    if not values[profile] and profile != "default":
        raise KeyError(f"unknown threshold profile: {profile}")
    return Thresholds.of({**values["default"], **values[profile]})


@dataclass(frozen=True)
class RunSettings:
    """Everything that decides verdicts besides the data: thresholds and the as-of date."""

    thresholds: Thresholds = field(default_factory=Thresholds.of)
    as_of: dt.date = field(default_factory=lambda: dt.datetime.now(dt.timezone.utc).date())

    @property
    def date_limit(self) -> dt.datetime:
        """Start-of-day limit for report start times: as_of plus the allowed days ahead."""
        days = int(self.thresholds["date_max_days_ahead"])
        return dt.datetime.combine(self.as_of + dt.timedelta(days=days), dt.time())

    def signature(self) -> str:
        """Digest of thresholds and as-of date; a change means every file must be revalidated."""
        raw = f"{self.thresholds.signature()}|{self.as_of.isoformat()}"
        return hashlib.sha256(raw.encode("utf-8")).hexdigest()

"""Which reports the checks could judge. A check passes a report that lacks the values it reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..catalog import DG_SLOTS, MEASURE_FIELDS, RULES, Rule
from ..config import RunSettings
from ..functions.sqltext import num

#: Checks for missing or unreadable values, which judge every report.
ALWAYS_JUDGED = ("R02", "R15", "R20")


def unjudged(rule: Rule, settings: RunSettings) -> str:
    """SQL that tells whether a report lacks what ``rule`` reads."""
    def all_missing(field: str) -> str:
        return "coalesce(" + ", ".join(f"dg{k}_{field}" for k in DG_SLOTS) + ") IS NULL"

    if rule.rule_id in ALWAYS_JUDGED:
        return "false"
    if rule.rule_id == "R10":
        return f"time_since_last IS NULL OR {all_missing('hours')}"
    if rule.rule_id == "R25":
        running = num(settings.thresholds["dg_power_running_threshold_kw"])
        unrated = [f"coalesce(dg{k}_power > {running}, false) AND NOT coalesce(get(dg_mcr, {k - 1}) > 0, false)"
                   for k in DG_SLOTS]
        return " OR ".join([all_missing("power"), "capacity_position IS NULL", *unrated])
    missing = [f"{field} IS NULL" for field in rule.inputs if field in MEASURE_FIELDS]
    if rule.rule_id == "R21":
        missing.append(f"baseline_count < {int(settings.thresholds['difference_pct_min_count'])}")
    return " OR ".join(missing)


def rule_coverage(context: DataFrame, evaluated: DataFrame, settings: RunSettings) -> DataFrame:
    """Per vessel and rule: reports it applies to, those it could not judge, and its findings.

    ``context`` has the clean reports with the ratings of their vessel and ``baseline_count`` of their
    file, ``evaluated`` the same reports with their findings. Both are counted apart, so they are never joined.
    """
    counts = []
    for rule in RULES:
        applies = "is_sea" if rule.sea_only else "true"
        counts.append(F.struct(
            F.lit(rule.rule_id).alias("rule_id"), F.expr(f"count_if({applies})").alias("applicable_reports"),
            F.expr(f"count_if({applies} AND ({unjudged(rule, settings)}))").alias("unjudged_reports")))
    judged = context.groupBy("vessel_key").agg(F.array(*counts).alias("rules")).select(
        "vessel_key", F.inline("rules")).where("applicable_reports > 0")
    found = evaluated.select("vessel_key", F.explode("issues.rule_id").alias("rule_id")).groupBy(
        "vessel_key", "rule_id").agg(F.count("*").alias("finding_count"))
    return judged.join(found, ["vessel_key", "rule_id"], "left").fillna(0, ["finding_count"])

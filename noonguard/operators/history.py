"""Findings over time: faults that stay, days without reports, and what corrections changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..catalog import RULES
from ..functions.text import strip_ws
from .positions import positions
from .running import running_totals

SEA_RULES = [rule.rule_id for rule in RULES if rule.sea_only]


def reporting_gaps(reports: DataFrame, as_of: dt.date) -> DataFrame:
    """Unbroken series of days without a report, per vessel from its first report to ``as_of``.

    Days are made distinct before they are put in order, so a vessel has one row a day at most.
    """
    days = (
        reports.where((F.col("vessel_key") != "") & (F.col("report_date") <= F.lit(as_of)))
        .select("vessel_key", "report_date").distinct()
    )
    after = "lead(report_date) OVER (PARTITION BY vessel_key ORDER BY report_date)"
    end = F.coalesce(F.date_sub(F.expr(after), 1), F.lit(as_of))
    return (
        days.select("vessel_key", F.date_add("report_date", 1).alias("gap_start"), end.alias("gap_end"),
                    F.expr(f"{after} IS NULL").alias("is_open"))
        .where("gap_start <= gap_end")
        .select("vessel_key", "gap_start", "gap_end", (F.datediff("gap_end", "gap_start") + 1).alias("missing_days"),
                "is_open")
    )


def recurring_issues(evaluated: DataFrame) -> DataFrame:
    """Runs of two or more reports of a vessel in a row that one rule flags.

    Reports are lined up by start time, for sea-only rules the sea reports alone. Only flagged
    reports are then grouped: neighbours in the line keep the same distance to their rank.
    """
    reports = evaluated.where((F.col("vessel_key") != "") & F.col("start_gmt").isNotNull()).select(
        "vessel_key", "start_gmt", "file_id", "source_row", "is_sea",
        F.transform("issues", lambda issue: issue["rule_id"]).alias("rules"))
    order = [F.asc("start_gmt"), F.asc("file_id"), F.asc("source_row")]
    flagged = None
    for rows, of_sea in ((reports, False), (reports.where("is_sea"), True)):
        lined = positions(rows, ["vessel_key"], order, "place")
        ends = lined.groupBy("vessel_key").agg(F.max("place").alias("last_place"))
        some = lined.select("vessel_key", "start_gmt", "place", F.explode("rules").alias("rule_id")).where(
            F.col("rule_id").isin(SEA_RULES) == F.lit(of_sea)).join(ends, "vessel_key")
        flagged = some if flagged is None else flagged.unionByName(some)
    line = ["vessel_key", "rule_id"]
    runs = (
        positions(flagged, line, [F.asc("place")], "rank").withColumn("run", F.col("place") - F.col("rank"))
        .groupBy("vessel_key", "rule_id", "run")
        .agg(F.min("start_gmt").alias("first_start"), F.max("start_gmt").alias("last_start"),
             F.count("*").alias("report_count"), F.max(F.col("place") == F.col("last_place")).alias("is_open"))
        .where("report_count > 1")
    )
    return positions(runs, line, [F.asc("run")], "run_no").select(
        "vessel_key", "rule_id", F.col("run_no").cast("int").alias("run_no"), "first_start", "last_start", "report_count", "is_open")


def correction_outcomes(versions: DataFrame, evaluated: DataFrame) -> DataFrame:
    """What each later version of a file did to the findings of the version before it.

    ``versions`` are the readable files (``file_id``, ``file_name``, ``landed_at``), ``evaluated``
    the checked reports of all of them. Reports are matched by id, where ``123.0`` is ``123``; those
    without an id are left out.
    """
    key = F.regexp_replace(strip_ws(F.col("report_id")), r"\.0$", "")
    before = "lag(file_id) OVER (PARTITION BY file_name ORDER BY landed_at, file_id)"
    pairs = versions.select("file_id", "file_name", F.expr(before).alias("previous_file_id")).where(
        "previous_file_id IS NOT NULL")
    reports = evaluated.select("file_id", key.alias("report_key"), "issues").where(
        "report_key <> ''")
    found = reports.select("file_id", "report_key", F.explode("issues.rule_id").alias("rule_id")).distinct()
    later = found.join(pairs, "file_id").withColumn("side", F.lit(1))
    earlier = found.withColumnRenamed("file_id", "previous_file_id").join(pairs, "previous_file_id").withColumn(
        "side", F.lit(2))
    sides = later.unionByName(earlier).groupBy(
        "file_id", "previous_file_id", "file_name", "report_key", "rule_id").agg(F.sum("side").alias("sides"))
    held = reports.select("file_id", "report_key", F.lit(True).alias("held")).distinct()
    outcome = (
        F.when(F.col("sides") == 3, "open").when(F.col("sides") == 1, "new")
        .when(F.col("held"), "fixed").otherwise("withdrawn")
    )
    return sides.join(held, ["file_id", "report_key"], "left").select(
        "file_id", "previous_file_id", "file_name", "report_key", "rule_id", outcome.alias("outcome"))


def threshold_impact(findings: DataFrame, profiles: list[str]) -> DataFrame:
    """Findings that each profile adds and removes against ``default``, for every rule.

    ``findings`` has ``profile``, ``file_id``, ``source_row`` and ``rule_id`` for all profiles.
    """
    same = findings.groupBy("file_id", "source_row", "rule_id").agg(F.collect_set("profile").alias("profiles"))
    usual, now = F.array_contains("profiles", "default"), F.expr("array_contains(profiles, profile)")
    counts = same.withColumn("profile", F.explode(F.array(*map(F.lit, profiles)))).groupBy("profile", "rule_id").agg(
        F.count_if(usual).alias("default_count"), F.count_if(now).alias("profile_count"),
        F.count_if(now & ~usual).alias("added"), F.count_if(usual & ~now).alias("removed"))
    grid = findings.sparkSession.createDataFrame(
        [(profile, rule.rule_id) for profile in profiles for rule in RULES], "profile string, rule_id string")
    return grid.join(counts, ["profile", "rule_id"], "left").fillna(0)


def overlapping_reports(reports: DataFrame) -> DataFrame:
    """Reports that share time with another report of their vessel, with the number of such reports.

    A report overlaps all that start before its end, but for those that end by its start. Both are running
    totals over the vessel's points in time, so no pairs are formed, however many reports overlap.
    """
    timed = reports.where("vessel_key <> '' AND end_gmt > start_gmt").select(
        "file_id", "source_row", "vessel_key", "start_gmt", "end_gmt")
    period = ["vessel_key", "start_gmt", "end_gmt"]
    periods = timed.groupBy(*period).agg(F.count("*").alias("n"))
    sides = F.explode(F.array(F.struct(F.col("start_gmt").alias("time"), F.col("n").alias("starts"), F.lit(0).alias("ends")),
                              F.struct(F.col("end_gmt").alias("time"), F.lit(0).alias("starts"), F.col("n").alias("ends"))))
    points = periods.select("vessel_key", sides.alias("side")).groupBy("vessel_key", "side.time").agg(
        F.sum("side.starts").alias("starts"), F.sum("side.ends").alias("ends"))
    totals = running_totals(points, ["vessel_key"], "time", ["starts", "ends"])
    ended = totals.select("vessel_key", F.col("time").alias("start_gmt"), F.col("ends_upto").alias("ended"))
    begun = totals.select("vessel_key", F.col("time").alias("end_gmt"), (F.col("starts_upto") - F.col("starts")).alias("begun"))
    shared = periods.join(ended, ["vessel_key", "start_gmt"]).join(begun, ["vessel_key", "end_gmt"]).select(
        *period, (F.col("begun") - F.col("ended") - 1).alias("overlap_count"), (F.col("n") - 1).alias("same_period_count"))
    return timed.join(shared.where("overlap_count > 0"), period).select(
        "file_id", "source_row", *period, "overlap_count", "same_period_count")

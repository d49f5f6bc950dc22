"""Quality KPIs aggregated straight from the per-report ``issues`` arrays.

Every figure is a hash aggregation over one row per report (partial aggregation on the map
side, so a vessel or day holding a large share of reports costs one partial row per task),
or over findings exploded from the same rows. Reports and findings never need to be joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..catalog import RULES
from ..functions.display import day_month_year
from ..functions.fleets import fleet_label, fleet_sort_key
from ..functions.text import strip_ws

RULE_BIT = {r.rule_id: 1 << i for i, r in enumerate(RULES)}


def scoped_issues(rule_ids: list[str] | None = None) -> Column:
    """The report's fired findings, optionally only those of the given rule ids."""
    if rule_ids is None:
        return F.col("issues")
    chosen = F.array(*[F.lit(r) for r in rule_ids]) if rule_ids else F.array().cast("array<string>")
    return F.filter("issues", lambda x: F.array_contains(chosen, x.getField("rule_id")))


def report_scores(evaluated: DataFrame, rule_ids: list[str] | None = None) -> DataFrame:
    """Per report: ``n`` findings (within the rule scope), ``high`` findings of severity High,
    ``mask`` (bit per fired rule) and ``raw_n`` (all findings), with the grouping columns."""
    issues = scoped_issues(rule_ids)
    bits = F.aggregate(
        issues, F.lit(0).cast("bigint"),
        lambda acc, x: acc.bitwiseOR(
            F.coalesce(*[F.when(x.getField("rule_id") == r, F.lit(b)) for r, b in RULE_BIT.items()],
                       F.lit(0)).cast("bigint")
        ),
    )
    return evaluated.select(
        "file_id", "source_row", "file_name", "sheet_name", "ship_name", "fleet", "report_date",
        "state_name",
        F.size(issues).cast("bigint").alias("n"),
        F.size(F.filter(issues, lambda x: x.getField("severity") == "High")).cast("bigint").alias("high"),
        bits.alias("mask"),
        F.size("issues").cast("bigint").alias("raw_n"),
    )


def _counts() -> list[Column]:
    n = F.col("n")
    return [
        F.count(F.lit(1)).alias("report_rows"),
        F.count_if(n > 0).alias("rows_with_errors"),
        F.count_if(n == 0).alias("rows_ok"),
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("total_errors"),
    ]


def _rate(num: str, den: str) -> Column:
    return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))


#: What can be added up over reports, files or runs.
SUMS = ("report_rows", "rows_with_errors", "rows_ok", "total_errors", "high_severity_errors")


def file_sums(scores: DataFrame) -> DataFrame:
    """``SUMS`` per file, report date, fleet label and vessel.

    From these small rows ``added_up`` gives the daily and vessel figures of any choice of files.
    """
    return scores.groupBy(
        "file_id", "report_date", fleet_label(F.col("fleet")).alias("fleet"), strip_ws(F.col("ship_name")).alias("vessel")
    ).agg(*_counts(), _high())


def added_up(sums: DataFrame, *keys: str) -> DataFrame:
    return sums.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in SUMS])


def _high() -> Column:
    return F.coalesce(F.sum("high"), F.lit(0)).cast("bigint").alias("high_severity_errors")


def daily_rates(days: DataFrame) -> DataFrame:
    """Daily counts with the two rates, both over reports. Newest day first."""
    return (
        days.select("report_date", *SUMS[:4])
        .withColumn("error_row_rate", _rate("rows_with_errors", "report_rows"))
        .withColumn("avg_errors_per_report", _rate("total_errors", "report_rows"))
        .orderBy(F.desc("report_date"))
    )


def daily_kpis(scores: DataFrame) -> DataFrame:
    """Per non-null report date: reports, reports with and without findings, findings, and the rates."""
    return daily_rates(scores.filter(F.col("report_date").isNotNull()).groupBy("report_date").agg(*_counts()))


def vessel_daily_kpis(scores: DataFrame) -> DataFrame:
    """Per vessel (stripped ship name, null a group) and non-null report date."""
    return (
        scores.filter(F.col("report_date").isNotNull())
        .groupBy(strip_ws(F.col("ship_name")).alias("vessel"), "report_date")
        .agg(*_counts())
        .withColumn("error_row_rate", _rate("rows_with_errors", "report_rows"))
    )


def vessel_rates(vessels: DataFrame) -> DataFrame:
    """Vessel counts with the error-row rate; High findings, findings and rate first."""
    return vessels.withColumn("error_row_rate", _rate("rows_with_errors", "report_rows")).orderBy(
        F.desc("high_severity_errors"), F.desc("total_errors"), F.desc("error_row_rate"),
        F.asc_nulls_last("fleet"), F.asc_nulls_last("vessel"))


def vessel_summary(scores: DataFrame) -> DataFrame:
    """Per fleet label and vessel: report counts, findings, High findings, error-row rate.

    The fleet is the display label of the raw value (spellings of one fleet merge; blank is
    ``''``); the vessel is the stripped ship name, null kept as its own group.
    """
    return vessel_rates(scores.groupBy(
        fleet_label(F.col("fleet")).alias("fleet"), strip_ws(F.col("ship_name")).alias("vessel")).agg(*_counts(), _high()))


def fleet_summary(vessels: DataFrame) -> DataFrame:
    """Per fleet, rolled up from the vessel summary; the rate is recomputed from the sums."""
    sums = [F.sum(c).cast("bigint").alias(c) for c in (
        "report_rows", "rows_with_errors", "rows_ok", "total_errors", "high_severity_errors")]
    return (
        vessels.groupBy("fleet")
        .agg(F.count("vessel").alias("vessels"), *sums)
        .withColumn("error_row_rate", _rate("rows_with_errors", "report_rows"))
        .orderBy(F.desc("total_errors"), F.desc("high_severity_errors"), F.desc("error_row_rate"),
                 F.asc("fleet"))
    )


def headline_kpis(scores: DataFrame) -> DataFrame:
    """One row of archive-wide figures; a ratio is 0 when its divisor is 0."""
    agg = scores.agg(
        *_counts(),
        F.coalesce(F.sum("high"), F.lit(0)).cast("bigint").alias("high_errors"),
        F.bit_or("mask").alias("_mask"),
    )
    return agg.select(
        "report_rows", "rows_with_errors", "rows_ok", "total_errors",
        F.coalesce(_rate("rows_with_errors", "report_rows"), F.lit(0.0)).alias("error_row_rate"),
        F.coalesce(_rate("total_errors", "rows_with_errors"), F.lit(0.0)).alias("errors_per_problem_row"),
        F.coalesce(F.bit_count("_mask"), F.lit(0)).cast("bigint").alias("issue_types"),
        "high_errors",
        F.col("total_errors").alias("recent_errors"),
    )


def fleet_overview(vessels: DataFrame) -> DataFrame:
    """One row over the vessel summary: distinct vessels, reports, findings, and
    (fleet, vessel) groups with a High finding."""
    return vessels.agg(
        F.count_distinct("vessel").alias("vessels"),
        F.coalesce(F.sum("report_rows"), F.lit(0)).cast("bigint").alias("report_rows"),
        F.coalesce(F.sum("total_errors"), F.lit(0)).cast("bigint").alias("total_errors"),
        F.count_if(F.col("high_severity_errors") > 0).alias("groups_with_high"),
    )


def status_summary(scores: DataFrame) -> DataFrame:
    """Always two rows: reports with findings and reports without."""
    agg = scores.agg(
        F.count_if(F.col("n") > 0).alias("with_errors"), F.count_if(F.col("n") == 0).alias("ok")
    )
    return agg.select(
        F.explode(F.array(
            F.struct(F.lit("Rows with errors").alias("status"), F.col("with_errors").alias("count")),
            F.struct(F.lit("Rows OK").alias("status"), F.col("ok").alias("count")),
        )).alias("s")
    ).select("s.status", "s.count")


def portfolio_summary(scores: DataFrame) -> DataFrame:
    """Five (metric, value) rows: files, reports, reports with and without findings, findings."""
    per_file = scores.groupBy("file_id").agg(*_counts())
    agg = per_file.agg(
        F.count(F.lit(1)).alias("files"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("report_rows", "rows_with_errors", "rows_ok", "total_errors")],
    )
    metrics = [("Files", "files"), ("Report rows", "report_rows"),
               ("Rows with issues", "rows_with_errors"), ("Rows OK", "rows_ok"),
               ("Total issues", "total_errors")]
    return agg.select(
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(c).cast("bigint").alias("value"))
            for m, c in metrics
        ])).alias("m")
    ).select("m.metric", "m.value")


def by_rule(findings: DataFrame) -> DataFrame:
    """Findings per rule; rules that never fired are absent."""
    return findings.groupBy("rule_id", "issue_type", "severity").count().orderBy(
        F.desc("count"), "rule_id"
    )


def by_issue_type(findings: DataFrame) -> DataFrame:
    return findings.groupBy("issue_type").count().orderBy(F.desc("count"), "issue_type")


def by_severity(findings: DataFrame) -> DataFrame:
    return findings.groupBy("severity").count().orderBy(F.desc("count"), "severity")


def daily_rule_counts(findings: DataFrame) -> DataFrame:
    """Findings per non-null report date and rule, for the trend of each check."""
    return (
        findings.filter(F.col("report_date").isNotNull())
        .groupBy("report_date", "rule_id", "issue_type", "severity")
        .count()
        .orderBy(F.desc("report_date"), "rule_id")
    )


def rule_vessel_matrix(findings: DataFrame) -> DataFrame:
    """Findings per vessel (stripped ship name, ``''`` for blank) and rule."""
    return (
        findings.groupBy(strip_ws(F.col("ship_name")).alias("vessel"), "rule_id")
        .agg(F.count(F.lit(1)).alias("count"),
             F.count(F.lit(1)).alias("reports"))
        .orderBy("vessel", "rule_id")
    )


def recount_issues(evaluated: DataFrame, rule_ids: list[str]) -> DataFrame:
    """Per report, findings of the chosen rules, beside the count over all rules."""
    return evaluated.select(
        "file_id", "source_row",
        F.size(scoped_issues(rule_ids)).cast("int").alias("issue_count"),
        F.size("issues").cast("int").alias("raw_issue_count"),
    )


def file_summary(files: DataFrame, scores: DataFrame, baseline: DataFrame,
                 skipped: DataFrame) -> DataFrame:
    """Per readable current file: reports, reports with and without findings, findings,
    consumption baseline and the number of rules whose inputs are unbound."""
    per_file = scores.groupBy("file_id").agg(*_counts())
    skipped_counts = skipped.groupBy("file_id").agg(F.count(F.lit(1)).alias("skipped_rules"))
    return (
        files.select("file_id", "file_name", "sheet_name")
        .join(per_file, "file_id", "left")
        .join(baseline, "file_id", "left")
        .join(skipped_counts, "file_id", "left")
        .select(
            "file_id", "file_name", "sheet_name",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in (
                "report_rows", "rows_with_errors", "rows_ok", "total_errors")],
            "baseline_mean",
            F.coalesce("baseline_count", F.lit(0)).cast("bigint").alias("baseline_count"),
            F.coalesce("skipped_rules", F.lit(0)).cast("bigint").alias("skipped_rules"),
        )
        .withColumnsRenamed({"rows_with_errors": "rows_with_issues", "total_errors": "total_issues"})
    )


def data_window(reports: DataFrame, findings: DataFrame) -> DataFrame:
    """First and last report date over reports and findings, the number of distinct dates,
    and a caption with forms for no date, one date and a range."""
    dates = (
        reports.select("report_date").union(findings.select("report_date"))
        .filter(F.col("report_date").isNotNull())
        .distinct()
    )
    agg = dates.agg(F.min("report_date").alias("first_date"), F.max("report_date").alias("last_date"),
                    F.count(F.lit(1)).alias("date_count"))
    first, last = day_month_year(F.col("first_date")), day_month_year(F.col("last_date"))
    caption = (
        F.when(F.col("date_count") == 0, F.lit("No report dates in scope"))
        .when(F.col("date_count") == 1, F.concat(F.lit("Reports of "), first))
        .otherwise(F.concat(F.lit("Reports from "), first, F.lit(" to "), last))
    )
    return agg.select("first_date", "last_date", "date_count", caption.alias("caption"))


def date_label(first: Column, last: Column) -> Column:
    """``d/M/yy`` for one date, ``first - last`` for a range; null without dates."""
    return F.when(first == last, day_month_year(first)).otherwise(
        F.concat(day_month_year(first), F.lit(" - "), day_month_year(last))
    )


def facet_values(reports: DataFrame, findings: DataFrame) -> DataFrame:
    """Distinct stripped, non-blank values offered per filter facet, with a 1-based position.

    Fleets in label order, states case-folded, vessels, issue types, severities and report
    types in plain order, report dates newest first. Each facet holds few distinct values;
    the position window runs over those, not over reports.
    """
    def facet(df: DataFrame, name: str, col: Column, key: Column) -> DataFrame:
        values = df.select(strip_ws(col).alias("value")).filter(
            F.col("value").isNotNull() & (F.col("value") != "")
        ).distinct()
        return values.select(F.lit(name).alias("facet"), "value", key.alias("k"))

    def plain(c: Column) -> Column:
        return F.struct(F.lit(0).alias("group"), F.lit(0).alias("digits"), F.lit("").alias("number"),
                        F.lit("").alias("folded"), c.alias("label"))

    v = F.col("value")
    parts = [
        facet(reports, "fleet", F.col("fleet"), F.struct(fleet_sort_key(v).alias("a"), v.alias("b"))),
        facet(reports, "state", F.col("state_name"),
              F.struct(plain(F.lower(v)).alias("a"), v.alias("b"))),
        facet(reports, "vessel", F.col("ship_name"), F.struct(plain(v).alias("a"), v.alias("b"))),
        facet(findings, "issue_type", F.col("issue_type"), F.struct(plain(v).alias("a"), v.alias("b"))),
        facet(findings, "severity", F.col("severity"), F.struct(plain(v).alias("a"), v.alias("b"))),
        facet(findings, "report_type", F.col("report_type"),
              F.struct(plain(v).alias("a"), v.alias("b"))),
    ]
    everything = parts[0]
    for p in parts[1:]:
        everything = everything.unionByName(p)
    ordered_dates = (
        reports.filter(F.col("report_date").isNotNull()).select("report_date").distinct()
        .select(F.lit("report_date").alias("facet"),
                F.date_format("report_date", "yyyy-MM-dd").alias("value"))
    )
    by_facet = Window.partitionBy("facet").orderBy("k")
    newest_first = Window.partitionBy("facet").orderBy(F.desc("value"))
    ranked = everything.withColumn("position", F.row_number().over(by_facet).cast("int"))
    ranked_dates = ordered_dates.withColumn(
        "position", F.row_number().over(newest_first).cast("int")
    )
    return ranked.drop("k").unionByName(ranked_dates).orderBy("facet", "position")

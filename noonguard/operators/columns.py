"""Binding of sheet headers to the canonical fields, and the advice on unbound rule inputs.

Every file names its columns its own way. A header binds to a field when its normalised text
equals one of the field's normalised aliases; the field takes the best-ranked alias any header
matches, and among headers matching that alias the right-most one. The mapping is data (one row
per file and field), never one plan branch per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..catalog import FIELDS, RULES
from ..functions.text import WS, normalize_header, strip_ws
from ..session import broadcast_if_fits

# The alias table is a small fixed reference table; it is broadcast only below this size.
MAX_ALIAS_ROWS = 100_000


def alias_lists(aliases: DataFrame) -> DataFrame:
    """Per field, its aliases in rank order joined by ``', '`` (column_key, aliases)."""
    return aliases.groupBy("column_key").agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("alias_rank", "alias"))),
                lambda x: x.getField("alias"),
            ),
            ", ",
        ).alias("aliases")
    )


def resolve_columns(files: DataFrame, headers: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per (file, canonical field): the header bound to it, ``''`` when none binds.

    ``files`` lists the files to map (file_id). Columns: file_id, column_key, matched_column,
    matched_position, aliases.
    """
    norm_aliases = broadcast_if_fits(
        aliases.select("column_key", "alias_rank", normalize_header(F.col("alias")).alias("norm")),
        MAX_ALIAS_ROWS,
    )
    file_headers = headers.join(files.select("file_id"), "file_id", "left_semi").select(
        "file_id", "position", "header", normalize_header(F.col("header")).alias("norm")
    )
    best = (
        file_headers.join(norm_aliases, "norm")
        .groupBy("file_id", "column_key")
        .agg(
            F.min_by(
                F.struct("header", "position"),
                F.struct("alias_rank", (-F.col("position")).alias("neg_position")),
            ).alias("bound")
        )
    )
    grid = files.select(
        "file_id", F.explode(F.array(*[F.lit(k) for k in FIELDS])).alias("column_key")
    )
    lists = broadcast_if_fits(alias_lists(aliases), MAX_ALIAS_ROWS)
    return (
        grid.join(best, ["file_id", "column_key"], "left")
        .join(lists, "column_key", "left")
        .select(
            "file_id",
            "column_key",
            F.coalesce(F.col("bound.header"), F.lit("")).alias("matched_column"),
            F.col("bound.position").alias("matched_position"),
            F.coalesce(F.col("aliases"), F.lit("")).alias("aliases"),
        )
    )


def header_columns(key: str) -> str:
    return f"hdr_{key}"


def bound_headers(mapping: DataFrame, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """The mapping pivoted to one row per file: ``hdr_<field>`` holds the bound header or null."""
    bound = F.when(F.col("matched_column") != "", F.col("matched_column"))
    return mapping.groupBy("file_id").agg(
        *[F.max(F.when(F.col("column_key") == k, bound)).alias(header_columns(k)) for k in fields]
    )


def _requirements(spark) -> DataFrame:
    rows = [
        (r.rule_id, r.issue_type, key, i)
        for r in RULES
        for i, key in enumerate(r.required_keys)
    ]
    return spark.createDataFrame(rows, "rule_id string, issue_type string, column_key string, ord int")


def skipped_rules(mapping: DataFrame, files: DataFrame) -> DataFrame:
    """Per file and rule, the required fields no header binds to, with their aliases.

    Advice only: the rules still run. Columns: file_id, file_name, rule_id, issue_type,
    missing_column_keys, expected_aliases.
    """
    spark = mapping.sparkSession
    unbound = mapping.filter(F.col("matched_column") == "").select("file_id", "column_key", "aliases")
    needs = F.broadcast(_requirements(spark))
    missing = (
        unbound.join(needs, "column_key")
        .groupBy("file_id", "rule_id", "issue_type")
        .agg(F.array_sort(F.collect_list(F.struct("ord", "column_key", "aliases"))).alias("m"))
    )
    return missing.join(files.select("file_id", "file_name"), "file_id").select(
        "file_id",
        "file_name",
        "rule_id",
        "issue_type",
        F.array_join(F.transform("m", lambda x: x.getField("column_key")), ", ").alias(
            "missing_column_keys"
        ),
        F.array_join(
            F.transform(
                "m", lambda x: F.concat(x.getField("column_key"), F.lit(": "), x.getField("aliases"))
            ),
            "; ",
        ).alias("expected_aliases"),
    )


def folded(text: Column) -> Column:
    """Text in lower case with every run of white space made one space."""
    return strip_ws(F.regexp_replace(F.lower(text), f"{WS}+", " "))


def unknown_headers(files: DataFrame, headers: DataFrame, aliases: DataFrame, reports: DataFrame) -> DataFrame:
    """Headers that no alias recognises, with the field that each most likely means.

    That is the field of the alias with the fewest characters to change, up to a third of the header's.
    ``reports`` (``file_id``) has one row for each report; those of files in which nothing else binds to
    the field are counted as affected.
    """
    known = aliases.select(normalize_header(F.col("alias")).alias("norm"))
    unknown = (
        headers.join(files.select("file_id"), "file_id", "left_semi")
        .withColumn("norm", normalize_header(F.col("header"))).join(known, "norm", "left_anti")
        .select("file_id", folded(F.col("header")).alias("header")).where("header <> ''").distinct()
    )
    listed = aliases.select(F.collect_list(F.struct(folded(F.col("alias")).alias("alias"), "alias_rank", "column_key")))
    texts = unknown.groupBy("header").agg(F.count("*").alias("file_count")).withColumn("aliases", listed.scalar())
    nearest = F.array_min(F.transform("aliases", lambda a: F.struct(
        F.levenshtein("header", a["alias"]).alias("distance"), a["alias_rank"].alias("rank"), a["column_key"].alias("key"))))
    near = F.col("nearest.distance") * 3 <= F.length("header")
    suggested = texts.withColumn("nearest", nearest).select(
        "header", "file_count", F.when(near, F.col("nearest.key")).alias("suggested_key"),
        F.when(near, F.col("nearest.distance")).alias("distance"))
    unbound = resolve_columns(files, headers, aliases).where("matched_column = ''").select(
        "file_id", F.col("column_key").alias("suggested_key"))
    sizes = reports.groupBy("file_id").agg(F.count("*").alias("n"))
    lost = (
        unknown.join(suggested.select("header", "suggested_key"), "header").join(unbound, ["file_id", "suggested_key"])
        .join(sizes, "file_id", "left").groupBy("header")
        .agg(F.count("*").alias("files_without_field"), F.sum("n").alias("reports_affected"))
    )
    return suggested.join(lost, "header", "left").fillna(0, ["files_without_field", "reports_affected"]).select(
        "header", "file_count", "suggested_key", "distance", "files_without_field", "reports_affected")

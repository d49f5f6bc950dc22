"""Connected components of a graph given as a table of edges, and joins with keys that many rows share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import run_dir, write_table

#: A key is hot if it has more than this share of all rows, so there are fewer hot keys than its inverse.
HOT_SHARE = 1 / 1000
#: A key with fewer rows than this is never hot.
HOT_ROWS = 10_000


def hot_keys(counts: DataFrame, rows: int) -> list:
    """Keys that hold so many of ``rows`` rows that no task should receive them; ``counts`` has key and number."""
    most = max(rows * HOT_SHARE, HOT_ROWS)
    return [row[0] for row in counts.where(F.col(counts.columns[1]) > most).collect()] if rows > most else []


def join_by_key(rows: DataFrame, table: DataFrame, key: str, hot: list | None = None) -> DataFrame:
    """``rows`` with the columns of ``table``, which has one row a key; null where it has none.

    Rows of hot keys stay where they are and get their few rows of ``table`` by broadcast. Unless the
    hot keys are given, ``rows`` is counted first and should be a written table.
    """
    if hot is None:
        hot = hot_keys(rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*")), rows.count())
    if not hot:
        return rows.join(table, key, "left")
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    return rows.where(~is_hot).join(table, key, "left").unionByName(
        rows.where(is_hot).join(F.broadcast(table.where(is_hot)), key, "left"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest connected node, for the nodes of ``edges`` (``a``, ``b``).

    In each turn every node moves to one node among itself and its neighbours: the smallest at first,
    later the first in an order drawn anew, which in expectation leaves at most three quarters of the
    nodes. Edges then connect the nodes moved to; loops and repeats go, so the graph shrinks until no
    edge is left. At the end the moves are followed from the last turn back to the first. Each turn is
    written to the shared folder, which also ends its lineage.
    """
    folder = run_dir(edges.sparkSession, "components")

    def between(a: str, b: str) -> tuple[Column, Column]:
        return F.least(a, b).alias("a"), F.greatest(a, b).alias("b")

    left = write_table(edges.select(*between("a", "b")).distinct(), f"{folder}/edges")
    moves = []
    while (size := left.count()) or not moves:
        def drawn(node: str) -> Column:
            order = F.xxhash64(F.lit(len(moves)), node) if moves else F.lit(0)
            return F.struct(order.alias("order"), F.col(node).alias("node"))

        ends = left.select(F.col("a").alias("node"), drawn("b").alias("near")).union(
            left.select(F.col("b").alias("node"), drawn("a").alias("near")))
        move = ends.groupBy("node").agg(F.min("near").alias("near"), F.count("*").alias("degree")).select(
            "node", F.least("near", drawn("node")).getField("node").alias("next"), "degree")
        move = write_table(move, f"{folder}/moves/{len(moves)}")
        hot = hot_keys(move.select("node", "degree"), size)
        moves.append(move.drop("degree"))
        left = join_by_key(left, moves[-1].toDF("a", "from_a"), "a", hot)
        left = join_by_key(left, moves[-1].toDF("b", "from_b"), "b", hot)
        left = left.where("from_a <> from_b").select(*between("from_a", "from_b")).distinct()
        left = write_table(left, f"{folder}/left/{len(moves)}")
    last = moves.pop()
    while moves:
        onward = join_by_key(moves.pop(), last.toDF("next", "onward"), "next").select(
            "node", F.coalesce("onward", "next").alias("next"))
        last = write_table(onward, f"{folder}/followed/{len(moves)}")
    names = last.groupBy("next").agg(F.min("node").alias("component"))
    return join_by_key(last, names, "next").select("node", "component")

"""Connected components of a graph given as a table of links, tables stored between steps, and rows dropped one by one."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fencepost.session import work_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """`frame` written to a new folder under the session's checkpoint folder and read again."""
    folder = f"{work_dir(frame.sparkSession, name)}/{name}"
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def without_rows(documents: DataFrame, dropped: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """`documents` without the rows that `dropped` names.

    `dropped` gets the texts as (doc_id, text), with a number of each row as doc_id in the order of the rows, and
    returns the doc_id of those to drop. Rows that share a doc_id, or have none, are so told apart.
    """
    number = "row"
    while number in documents.columns:
        number += "_"
    rows = stored(documents.withColumn(number, F.monotonically_increasing_id()), "numbered-rows")
    gone = dropped(rows.select(F.col(number).alias("doc_id"), "text")).select(F.col("doc_id").alias(number)).distinct()
    return rows.join(gone, number, "left_anti").select(*documents.columns)


def components(links: DataFrame) -> DataFrame:
    """The component of every node that `links` (a, b) names: node, component (its smallest node).

    Alternates two steps until nothing changes: each node hands its larger neighbours, then its smaller
    ones, to the smallest node it knows. The graph shrinks to one star per component in a number of
    rounds that grows with the logarithm of the component size. Nodes linked only to themselves have no row.
    """

    def hand_over(edges: DataFrame) -> DataFrame:
        """For edges (u, v) with a row for each v that u hands over: link v, and u itself, to u's smallest neighbour."""
        least = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        return edges.join(least, "u")

    def rounds(edges: DataFrame) -> DataFrame:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = hand_over(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        down = large.distinct()  # each edge leads from the larger node to the smaller
        small = hand_over(down)
        out = small.select("v", "m").union(small.select("u", "m")).toDF("u", "v")
        return out.where("u != v").distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct()
    before = None
    while True:
        edges = stored(edges, "links")
        now = state(edges)
        if now == before:
            break
        before = now
        if not now[0]:
            break
        edges = rounds(edges)
    nodes = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.union(edges.select("v", "v").distinct())

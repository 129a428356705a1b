"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.stored import stored


def _lowest(edges: DataFrame) -> DataFrame:
    """Each ``u`` with the smallest of itself and its neighbours ``v``."""
    return edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))


def _settled(edges: DataFrame) -> bool:
    """Whether each ``u`` has one edge, to a ``v`` that has none of its own."""
    up = lambda c, n: F.struct(F.col(c).alias("id"), F.lit(n).alias("up"))
    ends = edges.select(F.inline(F.array(up("u", 1), up("v", 0))))
    return ends.groupBy("id").agg(F.sum("up").alias("up"), F.count("*").alias("n")).where("up > 1 or up = 1 and n > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component): the smallest id that each linked id can reach.

    ``links`` has two long columns ``a`` and ``b``. Links with a null end or
    between an id and itself are left out; ids without links do not appear.
    Alternates two star contractions: every node hands its larger neighbours,
    then its smaller ones, to the smallest node it knows. The number of rounds
    grows with the logarithm of the longest chain, and each round only groups
    and joins, so no component has to fit in one task.
    """
    edges = stored(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .where("a is not null and b is not null and a <> b")
        .distinct(),
        "links",
    )
    while not _settled(edges):
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (
            both.join(_lowest(both), "u")
            .where("v > u")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .where("u <> v")
            .distinct()
        )
        low = _lowest(large)
        small = (
            large.join(low, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(low.select("u", F.col("m").alias("v")))
            .where("u <> v")
            .distinct()
        )
        edges = stored(small, "links")
    roots = edges.select(F.col("v").alias("id")).distinct().select("id", F.col("id").alias("component"))
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(roots)

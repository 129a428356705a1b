"""Number the rows of a sorted table without sorting in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.stored import stored


def numbered(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``rows`` with ``number``: 1, 2, 3 ... in the given order.

    The sort is spread over ranges of the order. Each stored row knows its
    range and its place there; the sizes of the ranges before it, one figure
    for each task of the sort, give the rest.
    """
    place = F.monotonically_increasing_id()
    placed = stored(rows.orderBy(*order).withColumn("_place", place), name)
    part = F.shiftright("_place", 33)
    sizes = {r.part: r.n for r in placed.groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect()}
    ahead, before = [], 0
    for p in sorted(sizes):
        ahead.append((p, before))
        before += sizes[p]
    offsets = placed.sparkSession.createDataFrame(ahead, "_part long, _ahead long")
    return (
        placed.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn("number", F.col("_ahead") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)) + 1)
        .drop("_part", "_ahead", "_place")
    )

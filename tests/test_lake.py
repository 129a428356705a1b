"""Layer tables: versioned replacement, self-replacement, catalog registration."""

import pyspark.sql.functions as F

from pulseboard.plans import gold
from pulseboard.sources.lake import Lake


def test_replace_from_itself_and_catalog(spark, scratch):
    lake = Lake(spark, scratch, "lk")
    first = lake.overwrite(spark.range(5).withColumn("x", F.col("id") * 2), "t")
    again = lake.replace_from_itself(lake.read("t").withColumn("y", F.col("x") + 1), "t")
    assert sorted(r.y for r in again.collect()) == [1, 3, 5, 7, 9]
    assert first.count() == 5 and "y" not in first.columns  # the earlier version still reads
    assert spark.table(lake.name("t")).columns == ["id", "x", "y"]  # the catalog follows the new schema
    assert len(lake.versions("t")) == 2
    assert lake.create_if_absent(spark.range(1), "t").count() == 5  # exists: kept
    assert not lake.exists("missing")

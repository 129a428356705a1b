"""Intermediate tables written below the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pulseboard.session import storage_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    The result no longer depends on the steps that made it, so a lost executor
    costs a reread, and later joins know its size.
    """
    spark = df.sparkSession
    path = f"{storage_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """One input table of a folder."""
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")

"""Describing a stored table: columns and types, rows, files and bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.schemas import type_name


def table_profile(table: DataFrame) -> DataFrame:
    """One row per column with the table's row, file and byte totals.

    Rows come from one aggregate over the scan; files and bytes from the
    scan's hidden ``_metadata`` columns, aggregated per file first, so only
    one row per file crosses the shuffle.
    """
    spark = table.sparkSession
    per_file = table.select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("file_size")
    ).groupBy("file_path").agg(F.count(F.lit(1)).alias("rows"), F.max("file_size").alias("file_size"))
    totals = per_file.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("file_count"),
        F.coalesce(F.sum("file_size"), F.lit(0)).cast("bigint").alias("total_bytes"),
    ).first()
    # One row per column: the schema is known on the driver, the totals are three numbers.
    return spark.createDataFrame(
        [
            (f.name, i + 1, type_name(f.dataType), totals["row_count"], totals["file_count"], totals["total_bytes"])
            for i, f in enumerate(table.schema.fields)
        ],
        "column_name string, position int, data_type string, row_count bigint, file_count bigint, total_bytes bigint",
    )

"""Layouts of stored Parquet files, read from their footers."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Storage that Arrow opens by itself; of other files Spark reads the whole content.
ARROW_SCHEMES = ("file", "hdfs", "viewfs", "s3", "gs", "abfs", "abfss")
FILES_PER_TASK = 200


def file_layouts(spark: SparkSession, files: list[str]) -> DataFrame:
    """(file, layout) for Parquet files given by their URIs; tasks read the footers."""

    def footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(file, layout): the column names and types that each file declares, as text."""
        for batch in batches:
            files = batch.column("file").to_pylist()
            layouts = []
            for k, file in enumerate(files):
                if "content" in batch.schema.names:
                    source = pa.BufferReader(batch.column("content")[k].as_buffer())
                else:
                    system, path = pyarrow.fs.FileSystem.from_uri(file)
                    source = system.open_input_file(path)
                with source:
                    layouts.append(str(pyarrow.parquet.ParquetFile(source).schema_arrow.remove_metadata()))
            yield pa.RecordBatch.from_arrays([pa.array(files, pa.string()), pa.array(layouts, pa.string())], ["file", "layout"])

    if files and files[0].split(":")[0] in ARROW_SCHEMES:
        listed = spark.createDataFrame([(f,) for f in files], "file string").repartition(-(-len(files) // FILES_PER_TASK))
    elif files:
        listed = spark.read.format("binaryFile").load(files).select(F.col("path").alias("file"), "content")
    else:
        return spark.createDataFrame([], "file string, layout string")
    return listed.mapInArrow(footers, "file string, layout string")


def files_unlike(spark: SparkSession, files: list[str], declared: T.StructType) -> list[str]:
    """Those of a bounded list of files that lack a declared column."""
    by_layout: dict[str, list[str]] = {}
    for row in file_layouts(spark, files).collect():
        by_layout.setdefault(row.layout, []).append(row.file)
    names = {f.name for f in declared.fields}
    return [f for same in by_layout.values() if names - set(spark.read.parquet(same[0]).columns) for f in same]


def distinct_schemas(spark: SparkSession, path: str) -> list[T.StructType]:
    """The schema of one file for every layout among the files of a dataset, the commonest layout first.

    Grows with the number of layouts, not of files. A dataset without files
    has the schema that Spark finds for it.
    """
    stored = spark.read.parquet(path)
    files = stored.inputFiles()
    if len(files) < 2:
        return [stored.schema]
    layouts = file_layouts(spark, files).groupBy("layout").agg(F.count("*").alias("n"), F.min("file").alias("file"))
    found = layouts.orderBy(F.desc("n"), "layout").collect()
    if len(found) < 2:
        return [stored.schema]
    # Partition columns are in the folders' names, not in the files.
    in_files = {f for row in found for f in spark.read.parquet(row.file).columns}
    partitions = [f for f in stored.schema.fields if f.name not in in_files]
    return [T.StructType(spark.read.parquet(row.file).schema.fields + partitions) for row in found]

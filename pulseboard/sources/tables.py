"""Reading the landed inputs and stored layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseboard.schemas import EXPORTS_SCHEMA, SESSIONS_SCHEMA, USAGE_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Location of one landed table inside an input folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """The same location as a pattern.

    A stream takes a plain path for a folder of partitions and rejects a
    single file; a pattern matches either.
    """
    return table_path(data_dir, name)[:-1] + "[t]"


def stored_state(spark: SparkSession, path: str) -> str:
    """Files, bytes and last change of a stored dataset, from one summary call."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    size = fs.getContentSummary(p)
    return f"{size.getFileCount()}:{size.getLength()}:{fs.getFileStatus(p).getModificationTime()}"


def conform(df: DataFrame, schema: T.StructType, keep_extra: bool = True) -> DataFrame:
    """Cast the declared columns to their declared types, in declared order.

    Columns the schema does not name follow, unchanged, when ``keep_extra``.
    A declared column that is absent is added as a typed NULL, so a layout
    change shows up as missing values rather than a failed job.
    """
    present = set(df.columns)
    cols = [
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ]
    declared = {f.name for f in schema.fields}
    if keep_extra:
        cols += [F.col(c) for c in df.columns if c not in declared]
    return df.select(*cols)


def read_path(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan a stored dataset by path, with no catalog entry."""
    return spark.read.format(fmt).load(path)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a catalog table."""
    return spark.table(name)


def read_usage_lines(spark: SparkSession, data_dir: str, keep_extra: bool = False) -> DataFrame:
    """Usage export lines with their declared column types."""
    return conform(read_path(spark, table_path(data_dir, "usage_records")), USAGE_SCHEMA, keep_extra)


def read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of delivered export files."""
    return conform(read_path(spark, table_path(data_dir, "usage_exports")), EXPORTS_SCHEMA, False)


def read_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """App session log."""
    return conform(read_path(spark, table_path(data_dir, "app_sessions")), SESSIONS_SCHEMA, False)

"""Reading usage exports that land as header CSV files.

The landing format writes NULL as an empty unquoted field and the empty
string as a quoted empty field, keeps padding, and may quote values with
commas, quotes or line breaks. Reading uses the declared types (no inference
pass), keeps padding, tells NULL from empty, and routes lines that do not
parse to a quarantine table instead of dropping them.

Values may span lines; :mod:`pulseboard.sources.csv_records` finds where records
begin, so that many tasks share a large file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseboard.schemas import USAGE_SCHEMA
from pulseboard.sources.csv_records import csv_records

# Microsecond timestamps with offset, as the landing files carry them.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CORRUPT = "_corrupt_record"
# Stand-in for a quoted empty field while parsing; it never survives the read.
_EMPTY_MARK = "\u0000\u0001empty\u0001\u0000"

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}


def write_landing_csv(df: DataFrame, path: str) -> None:
    """Write rows in the landing format (used to publish or replay exports)."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_landed_csv(spark: SparkSession, path: str, schema: T.StructType = USAGE_SCHEMA) -> DataFrame:
    """Parse landed CSV files with the declared schema plus a corrupt-line column."""
    with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType(), True)])
    options = CSV_OPTIONS | {"header": "false", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "emptyValue": _EMPTY_MARK}
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in with_corrupt.fields)
    parsed = csv_records(spark, path).select(F.from_csv("record", columns, options).alias("line")).select("line.*")
    restored = [
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType)
        else F.col(f.name)
        for f in schema.fields
    ]
    return parsed.select(*restored, CORRUPT)


def split_landed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed lines, lines to quarantine) of a landed CSV read.

    Quarantined lines keep their raw text beside whatever fields did parse.
    The parse is staged once (a reliable checkpoint in the shared folder):
    Spark will not answer queries that touch only the corrupt-line column of
    a raw file scan, and both outputs then read the staged copy.
    """
    parsed = parsed.checkpoint(eager=True)
    good = parsed.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
    fields = [c for c in parsed.columns if c != CORRUPT]
    bad = parsed.where(F.col(CORRUPT).isNotNull()).select(F.col(CORRUPT).alias("raw_line"), *fields)
    return good, bad

"""Reading landed CSV exports: padding, NULL versus empty, quoting, bad lines."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseboard.schemas import USAGE_SCHEMA
from pulseboard.sources.csv_landing import read_landed_csv, split_landed, write_landing_csv
from pulseboard.sources.csv_records import csv_records
from pulseboard.sources.tables import read_usage_lines


def test_round_trip_of_the_landed_lines(spark, sf_small, scratch):
    lines = read_usage_lines(spark, sf_small)
    write_landing_csv(lines, scratch + "/csv")
    good, bad = split_landed(read_landed_csv(spark, scratch + "/csv"))
    assert bad.count() == 0
    assert good.count() == lines.count()
    assert good.exceptAll(lines).count() == 0 and lines.exceptAll(good).count() == 0


def test_odd_values_and_a_broken_line(spark, scratch):
    header = ",".join(f.name for f in USAGE_SCHEMA.fields)
    # Made-up lines: padded and quoted text, an empty string, NULLs, a line break
    # inside a value, and one line whose record_id is not a number.
    ok = ('1,2,2026-01-02T03:04:05.123456Z,7,2026-01-01," Brazil ",30," male ","",,, , ,'
          '"Yes",no,1,0,maybe,21.5,7.0,3.0,120,4,30,20,30.0,55.5,1.2.3,"phone, ""x""\nline two"')
    broken = 'abc,2,2026-01-02T03:04:05Z,8,2026-01-01,Chile,30,f,,,,,,,,,,,,,,,,,,,,,'
    folder = scratch + "/landing"
    import os

    os.makedirs(folder)
    with open(folder + "/part-0.csv", "w", encoding="utf-8") as f:
        f.write(header + "\n" + ok + "\n" + broken + "\n")
    good, bad = split_landed(read_landed_csv(spark, folder))
    rows = good.collect()
    assert len(rows) == 1 and bad.count() == 1
    r = rows[0]
    assert r.country == " Brazil " and r.gender == " male " and r.income_level == ""
    assert r.education_level is None and r.employment_status is None
    assert r.relationship_status == " " and r.urban_rural == " " and r.has_children == "Yes"
    assert r.exported_at.microsecond == 123456
    assert r.device_info == 'phone, "x"\nline two'


@pytest.mark.parametrize("end", ["\n", "\r\n"])
@pytest.mark.parametrize("part_bytes", [40, 300, 10**6])
def test_many_tasks_share_a_file_with_line_breaks_in_values(spark, scratch, part_bytes, end):
    # Made-up values with line breaks, commas and quotes, some of them longer than what one task reads.
    values = ["plain", 'a ""b"", c', "x\ny", "\n\n", '""\n,""', "long\n" * 60, "5", "", " pad ", "é\n漢"]
    lines = ["id,text,more"] + [f'{i},"{values[i % 10]}",{["", "stray 5" + chr(34), chr(34) * 2][i % 3]}' for i in range(200)] + ["", "last,1,2"]
    with open(scratch + "/all.csv", "w", encoding="utf-8", newline="") as f:
        f.write(end.join(lines) + end)
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("text", T.StringType()), T.StructField("more", T.StringType())])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", part_bytes)
    try:
        rows = read_landed_csv(spark, scratch + "/all.csv", schema)
        tasks = csv_records(spark, scratch + "/all.csv").withColumn("task", F.spark_partition_id()).select("task").distinct().count()
        good = sorted(tuple(r)[:3] for r in rows.where("_corrupt_record is null").collect())
        bad = rows.where("_corrupt_record is not null").count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = [(i, values[i % 10].replace('""', '"'), [None, 'stray 5"', ""][i % 3]) for i in range(200)]
    assert good == want and bad == 1
    assert tasks > 1 or part_bytes == 10**6

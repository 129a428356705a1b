"""CSV records whose quoted values may hold line breaks, read by many tasks per file.

Whether a line starts inside a quoted value depends on all lines before it.
So a first pass notes, for each part of a file that one task reads, how it
leaves either case; that is one row per part. A second pass then knows where
records begin. Those that reach into the next part are put together by key.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# What follows an opened quote: the rest of the value, its closing quote and anything up to the next comma.
_CLOSED = r'(?:[^"]++|"")*+"(?!")[^,]*+'
# Whole values from the start of a line; what is left begins with a quote if one stays open.
_VALUES = re.compile(rf'(?:(?:"{_CLOSED}|(?!")[^,]*+)(?:,|$))*+')
_REST = re.compile(rf"{_CLOSED}(?:,|$)")


def ends_inside(line: str, inside: bool) -> bool:
    """Whether a quoted value is still open after ``line``, which starts ``inside`` one or not."""
    if '"' not in line:
        return inside
    at = 0
    if inside:
        rest = _REST.match(line)
        if not rest:
            return True
        at = rest.end()
    return _VALUES.match(line, at).end() < len(line)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], str]]:
    for batch in batches:
        yield from zip(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()), batch.column(0).to_pylist())


def _part_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(file, start, open_after_outside, open_after_inside, leaves) for every part of a file."""
    parts: dict[tuple[str, int], list[bool]] = {}
    for part, line in _rows(batches):
        ends = parts.setdefault(part, [False, True, False])
        if '"' in line:
            ends[:2] = [ends_inside(line, ends[0]), ends_inside(line, ends[1])]
            ends[2] |= not ends[1]
    rows = [(*part, *ends) for part, ends in parts.items()]
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["file", "start", "outside", "inside", "leaves"])


def _begun_in(ends: list) -> dict[tuple[str, int], int]:
    """For parts that start inside a record: where the part begins that this record started in."""
    out, file, inside, owner = {}, None, False, 0
    for e in sorted(ends, key=lambda e: (e.file, e.start)):
        if e.file != file:
            file, inside = e.file, False
        if inside:
            out[e.file, e.start] = owner
        if not inside or e.leaves:
            owner = e.start
        inside = e.inside if inside else e.outside
    return out


def _records(begun: dict[tuple[str, int], int]):
    """(record, file, owner, start, header): whole records, and with an owner the pieces of others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        part, lines, owner, inside, header = None, [], None, False, False

        def flush() -> pa.RecordBatch:
            types = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.bool_()]
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], ["record", "file", "owner", "start", "header"])
            out.clear()
            return batch

        def left_open() -> None:
            if lines:
                out.append(("\n".join(lines), part[0], part[1] if owner is None else owner, part[1], header))

        for at, line in _rows(batches):
            if at != part:
                left_open()
                part, lines, owner = at, [], begun.get(at)
                inside, header = owner is not None, at[1] == 0
            lines.append(line)
            inside = ends_inside(line, inside)
            if not inside:
                record = "\n".join(lines)
                if owner is not None:
                    out.append((record, part[0], owner, part[1], False))
                elif record.strip("\r"):
                    if not header:
                        out.append((record, None, None, None, False))
                    header = False
                lines, owner = [], None
            if len(out) >= 2000:
                yield flush()
        left_open()
        if out:
            yield flush()

    return run


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """(record): every record of the CSV files below ``path``, without each file's header and blank lines."""
    lines = spark.read.option("lineSep", "\n").text(path).select("value", "_metadata.file_path", "_metadata.file_block_start")
    ends = lines.mapInArrow(_part_ends, "file string, start long, outside boolean, inside boolean, leaves boolean").collect()
    begun = _begun_in(ends)
    records = lines.mapInArrow(_records(begun), "record string, file string, owner long, start long, header boolean")
    if begun or any(e.outside for e in ends):
        pieces = F.sort_array(F.collect_list(F.struct("start", "record")))
        cut = records.where("owner is not null").groupBy("file", "owner").agg(F.array_join(pieces["record"], "\n").alias("record"), F.max("header").alias("header"))
        records = records.where("owner is null").select("record").union(cut.where("not header").select("record"))
    return records.select(F.regexp_replace("record", "\r$", "").alias("record"))

"""Pack tokenised texts into as few fixed-length sequences as possible.

Only the histogram of piece lengths decides how lengths go together, and it
has at most ``capacity`` entries however large the corpus is. The planner
fills sequences around the largest length left (bin completion): it looks for
the fillings with the least waste, uses one as often as the counts allow, and
returns to other fillings while the waste so far could still beat the best
plan known. The plan is then dealt out to the pieces by their rank among
pieces of equal length.

Where pieces have a place in the training order, that rank follows it, and the
uses of every filling are spread evenly over the run. So sequences hold pieces
that are due at about the same time, and their numbers follow the order, with
no more sequences than without it.
"""

from __future__ import annotations

import math
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.llm.stored import stored
from pulseboard.llm.token_ids import PackedIds
from pulseboard.llm.worker_memory import lean

CAPACITY = 4096
END_ID = 1
#: A filling and how many sequences take it.
Plan = list[tuple[list[int], int]]

#: Parts of the run over which the uses of a filling are spread.
MOMENTS = 32

#: Ids that a task gathers before it hands them on.
BATCH_BYTES = 2 << 20

_encoders: dict[str, PackedIds] = {}


def _encoder(path: str) -> PackedIds:
    """One vocabulary for each file and worker process."""
    if path not in _encoders:
        _encoders[path] = PackedIds(path)
    return _encoders[path]


def text_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False, position: Column | None = None) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32[, ids][, position]): token ids of every text, cut only beyond ``capacity``.

    A text's ids are followed by the end id 1, so a null or empty text is one
    piece of length 1. ``ids`` are packed unsigned 32-bit little-endian.
    """

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.float64()]
        names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids", "position"]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names).select(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer)
        end = END_ID.to_bytes(4, "little")
        for batch in batches:
            rows, held = [], 0
            for doc_id, text, at_moment in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                ids = encode.of(text.as_py() or "") + end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, k, k * capacity, len(part) // 4, zlib.crc32(part), part if with_ids else None, at_moment))
                    held += len(part) if with_ids else 0
                    if held >= BATCH_BYTES:
                        yield as_batch(rows)
                        rows, held = [], 0
            if rows:
                yield as_batch(rows)
        encode.clear()  # the worker process may go on to other work

    fields = dict(doc_id="long", piece="int", start="long", length="long", ids_crc32="long", ids="binary", position="double")
    kept = [c for c in fields if (with_ids or c != "ids") and (position is not None or c != "position")]
    place = F.lit(None) if position is None else position
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), place.cast("double").alias("position"))
    return texts.mapInArrow(lean(run), ", ".join(f"{c} {fields[c]}" for c in kept))


def _fillings(counts: np.ndarray, largest: int, capacity: int, most: int) -> list[list[int]]:
    """Undominated ways to fill the room beside ``largest``, least waste first.

    Up to three more lengths are searched at once; what room is left is
    filled by the largest length that fits, again and again. A filling that
    leaves more room than another of the same or fewer pieces is dominated.
    """
    counts[largest] -= 1
    room = capacity - largest
    sizes = np.flatnonzero(counts[: room + 1])
    found: list[tuple[int, int, list[int]]] = []
    if len(sizes):
        fits = np.zeros(room + 1, np.int64)  # the largest length at hand up to each room
        fits[sizes] = sizes
        fits = np.maximum.accumulate(fits)
        found.append((room - int(sizes[-1]), 1, [int(sizes[-1])]))
        first = sizes[::-1]
        second = fits[room - first]
        second = np.where((second == first) & (counts[first] < 2), 0, second)
        waste = room - first - second
        for i in np.argsort(waste, kind="stable")[:most]:
            if second[i]:
                found.append((int(waste[i]), 2, [int(first[i]), int(second[i])]))
        if min(found)[0]:
            for a in first[:: max(1, len(first) // 16)]:
                left = room - a
                b = sizes[sizes <= left]
                if not len(b):
                    continue
                c = fits[left - b]
                w = left - b - c
                i = int(np.argmin(w))
                filling = [int(a), int(b[i]), int(c[i])]
                if c[i] and all(filling.count(x) <= counts[x] for x in filling):
                    found.append((int(w[i]), 3, filling))
    out, seen = [], set()
    for waste, _, filling in sorted(found, key=lambda f: f[:2]):
        taken = sorted(filling, reverse=True)
        for x in taken:
            counts[x] -= 1
        while waste:
            rest = np.flatnonzero(counts[: waste + 1])
            if not len(rest):
                break
            taken.append(int(rest[-1]))
            counts[rest[-1]] -= 1
            waste -= int(rest[-1])
        for x in taken:
            counts[x] += 1
        if tuple(taken) not in seen:
            seen.add(tuple(taken))
            out.append([largest, *taken])
    counts[largest] += 1
    return sorted(out, key=lambda f: (capacity - sum(f), len(f)))[:most] or [[largest]]


def _uses(counts: np.ndarray, filling: list[int]) -> int:
    return min(int(counts[x]) // filling.count(x) for x in set(filling))


def best_fit(counts: np.ndarray, capacity: int) -> Plan:
    """Fill each sequence with the largest length that still fits."""
    counts, plan = counts.copy(), []
    while counts.any():
        filling, room = [], capacity
        left = counts.copy()
        while len(at := np.flatnonzero(left[: room + 1])):
            filling.append(int(at[-1]))
            left[at[-1]] -= 1
            room -= filling[-1]
        times = _uses(counts, filling)
        for x in filling:
            counts[x] -= times
        plan.append((filling, times))
    return plan


def plan_sequences(lengths: dict[int, int], capacity: int = CAPACITY, most_steps: int = 20_000, branches: int = 4) -> Plan:
    """The fillings to use for a histogram of piece lengths.

    Depth-first search over fillings of the largest length left. The best plan
    so far starts as best fit; a branch ends when its waste alone makes as many
    sequences as that plan has. ``most_steps`` bounds the search, never the
    pieces: what it leaves is the best plan found, and every piece is in it.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in lengths.items():
        counts[length] = n
    best = best_fit(counts, capacity)
    used = sum(n for _, n in best)
    total = int((counts * np.arange(capacity + 1)).sum())
    least = math.ceil(total / capacity)
    steps = 0
    # (choices left at this depth, filling taken, times, waste before it)
    path: list[list] = []
    waste = 0
    while used > least and steps < most_steps:
        steps += 1
        if (total + waste + capacity - 1) // capacity < used:
            at = np.flatnonzero(counts)
            if len(at):
                choices = _fillings(counts, int(at[-1]), capacity, branches)[::-1]
                path.append([choices, None, 0, waste])
            else:
                best = [(f, n) for _, f, n, _ in path]
                used = sum(n for _, n in best)
        while path:  # take the next filling, going back where none is left
            choices, filling, times, before = path[-1]
            for x in filling or ():
                counts[x] += times
            waste = before
            if choices:
                filling = choices.pop()
                times = _uses(counts, filling)
                for x in filling:
                    counts[x] -= times
                waste = before + times * (capacity - sum(filling))
                path[-1] = [choices, filling, times, before]
                break
            path.pop()
        else:
            break
    return best


def _slots(plan: Plan, moments: int = 1) -> np.ndarray:
    """Rows (length, first rank, pieces a sequence, first sequence, offset) sorted by length and rank.

    Every filling's uses are spread over ``moments``; sequences are numbered
    and ranks given out moment by moment.
    """
    rows, rank, sequence = [], {}, 0
    for m in range(moments):
        for f, (filling, times) in enumerate(plan):
            shift = f * 2654435761 % moments  # fillings used only a few times fall into different moments
            uses = ((m + 1) * times + shift) // moments - (m * times + shift) // moments
            if not uses:
                continue
            offset = 0
            for x in sorted(set(filling), reverse=True):
                each = filling.count(x)
                rows.append((x, rank.get(x, 0), each, sequence, offset))
                rank[x] = rank.get(x, 0) + each * uses
                offset += each * x
            sequence += uses
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, counted: DataFrame | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    ``counted`` holds the same pieces, stored, without the columns that only
    pass through; by default ``pieces`` are stored themselves.

    Pieces with a ``position`` (0 to 1, null last) go into sequences in that
    order. Equal lengths are ranked in buckets, so one very common length is
    never sorted in one task.
    """
    counted = pieces if counted is None else counted
    histogram = {r.length: r["count"] for r in counted.groupBy("length").count().collect()}  # capacity rows at most
    ordered = "position" in pieces.columns
    slots = _slots(plan_sequences(histogram, capacity), MOMENTS if ordered else 1)
    buckets = max(1, sum(histogram.values()) // 50_000)
    spread = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(buckets))
    if ordered:
        spread = F.least(F.floor(F.coalesce("position", F.lit(1.0)) * buckets), F.lit(buckets - 1))
    dealt = pieces.withColumn("bucket", spread)
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    ahead = (
        counted.groupBy("length", spread.alias("bucket"))
        .count()
        .select("length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("ahead"))
    )
    first = [F.col("position").asc_nulls_last()] if ordered else []
    within = Window.partitionBy("length", "bucket").orderBy(*first, "doc_id", "start", "ids_crc32")
    ranked = (
        dealt.withColumn("place", F.row_number().over(within) - 1)
        .join(ahead, ["length", "bucket"])
        .withColumn("place", F.col("place") + F.col("ahead"))
        .drop("bucket", "ahead")
    )
    key = slots[:, 0] * (1 << 48) + slots[:, 1]

    @F.arrow_udf("sequence_id long, offset long")
    def seat(length: pa.Array, place: pa.Array) -> pa.Array:
        length, place = length.to_numpy(zero_copy_only=False), place.to_numpy(zero_copy_only=False)
        slot = slots[np.searchsorted(key, length * (1 << 48) + place, "right") - 1].reshape(-1, 5)
        nth = place - slot[:, 1]
        return pa.StructArray.from_arrays([pa.array(slot[:, 3] + nth // slot[:, 2]), pa.array(slot[:, 4] + nth % slot[:, 2] * length)], ["sequence_id", "offset"])

    # Only lengths and places go to Python; ids and other wide columns stay where they are.
    return ranked.withColumn("seat", seat("length", "place")).select(*pieces.columns, "seat.sequence_id", "seat.offset")


def in_stored_order(docs: DataFrame) -> DataFrame:
    """A table read from files, with ``position``: where each row stands in the order it was written in, from 0 to 1.

    Part files are numbered in the order of a sorted table's partitions. Their
    row counts, one figure for each file, say how far a file reaches.
    """
    placed = docs.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    files = placed.groupBy("_file").agg((F.max("_row") + 1).alias("rows")).collect()
    files.sort(key=lambda f: (int("0" + "".join(re.findall(r"^part-(\d+)", f["_file"]))), f["_file"]))
    ahead, begin = 0, []
    for f in files:
        begin.append((f["_file"], ahead))
        ahead += f.rows
    begin = docs.sparkSession.createDataFrame(begin, "_file string, _ahead long")
    position = (F.col("_ahead") + F.col("_row")) / F.lit(float(max(ahead, 1)))
    return placed.join(F.broadcast(begin), "_file").withColumn("position", position).select(*docs.columns, "position")


def packed_texts(
    docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, with_ids: bool = False, position: Column | None = None
) -> DataFrame:
    """Pack every text of ``docs`` into sequences of at most ``capacity`` tokens.

    Returns one row per piece with its place: see :func:`text_pieces` and
    :func:`pack_pieces`. Repeated rows are packed as often as they occur; an
    empty table gives no rows. ``tokenizer`` is the vocabulary file, by default
    the one named ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR``.
    ``position`` (0 to 1) gives documents a training order to keep.

    With ids, texts are tokenised twice: once for the lengths that the plan
    needs, once for the ids, which so go to disk only where pieces are ranked.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = stored(text_pieces(docs, tokenizer, capacity, position=position), "pieces")
    return pack_pieces(text_pieces(docs, tokenizer, capacity, True, position) if with_ids else counted, capacity, counted)


def token_sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, length, ids): the packed ids of every sequence, from pieces with ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.unhex(F.array_join(F.transform(parts, lambda p: F.hex(p["ids"])), "")).alias("ids"),
    )

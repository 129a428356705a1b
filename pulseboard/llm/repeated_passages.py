"""Remove every byte that lies in a passage found elsewhere in the corpus.

A passage is a string of ``span`` bytes. Each one is filed under its smallest
k-gram hash, its anchor, so equal passages have equal anchors. Neighbouring
passages under one anchor form a stretch:

1. Count the anchors of all texts, and note which stand in unlike stretches.
   Two bitmaps of fixed size remember those that occur twice and those.
2. Stretches under repeated anchors are dealt out by anchor, each as one 64-bit
   fingerprint. Equal stretches are repeats as a whole, which settles the inside
   of long common passages. Only where an anchor has unlike stretches, at the
   ends of common passages, are fingerprints of single passages compared.
   Repeats within one run of texts are settled where they are and sent on once,
   so a very common passage stays cheap.
3. Each text is joined with its repeated starts and loses the bytes covered.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.stored import stored
from pulseboard.llm.word_arrays import mix, powers, small_slices, text_bytes
from pulseboard.llm.worker_memory import lean

SPAN = 200
#: Bytes of a k-gram. Long ones are seldom shared by texts that have no whole passage in common.
GRAM = 100
#: Bits of the anchor bitmap (16 MB). If more anchors repeat than it can tell apart, more passages are compared.
BITS = 1 << 27
#: Stretches in one group of the second step, on average.
GROUP_STRETCHES = 200_000
MIN_GROUPS = 32

_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Bits of an anchor that tell places in one run of texts apart.
PLACE = np.uint64((1 << 24) - 1)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE = np.random.default_rng(777).integers(0, 2**64, 256, dtype=np.uint64)


def _rolling(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(running sums, inverse powers) that give the hash of any stretch by one subtraction."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * powers(len(data))[: len(data)], out=sums[1:])
    back = np.full(max(len(data), 1), _BACK, np.uint64)
    back[0] = 1
    return sums, np.multiply.accumulate(back)


def _stretches(sums: np.ndarray, back: np.ndarray, size: int) -> np.ndarray:
    n = len(sums) - size
    return mix((sums[size:] - sums[:n]) * back[:n])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` values in a row."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[: len(values) - reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _passages(rows: pa.RecordBatch, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
    """(owner, start in the text, anchor with its place, fingerprint) of every passage in a run of texts."""
    data, at = text_bytes(rows.column("text"))
    if len(data) < span:
        return None
    sums, back = _rolling(data)
    grams = _stretches(sums, back, GRAM)
    # The low bits hold the k-gram's place, so the first of equal k-grams is the anchor.
    grams = (grams & ~PLACE) | (np.arange(len(grams), dtype=np.uint64) & PLACE)
    anchors = _least(grams, span - GRAM + 1)
    prints = _stretches(sums, back, span)
    counts = np.maximum(np.diff(at) - span + 1, 0)
    owner = np.repeat(np.arange(rows.num_rows), counts)
    start = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    where = start + at[owner]
    return owner, start, anchors[where], prints[where]


class _Stretches(NamedTuple):
    """Neighbouring passages under one anchor: row of their text, first start, number of starts, fingerprint."""

    owner: np.ndarray
    start: np.ndarray
    run: np.ndarray
    anchor: np.ndarray
    print: np.ndarray
    first: np.ndarray  # place of the first passage in ``passages``
    passages: np.ndarray  # fingerprints of all single passages


def _stretches_of(rows: pa.RecordBatch, span: int) -> _Stretches | None:
    found = _passages(rows, span)
    if found is None or not len(found[0]):
        return None
    owner, start, anchor, prints = found
    first = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])]))
    run = np.diff(np.append(first, len(owner)))
    # The first and the last passage overlap, so together they give the whole stretch.
    whole = mix(prints[first] ^ mix(prints[first + run - 1] + run.astype(np.uint64) * _STEP))
    return _Stretches(owner[first], start[first], run, mix(anchor[first] & ~PLACE), whole, first, prints)


def _anchor_counts(span: int):
    """(anchor, places, least, most): in how many places each anchor stands, and the range of its stretches' fingerprints."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in small_slices(batch, "text"):
                found = _stretches_of(rows, span)
                if found is None:
                    continue
                order = np.lexsort((found.print, found.anchor))
                anchor, prints = found.anchor[order], found.print[order].view(np.int64)
                new = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
                columns = [anchor[new].view(np.int64), np.diff(np.append(new, len(order))), np.minimum.reduceat(prints, new), np.maximum.reduceat(prints, new)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "places", "least", "most"])

    return run


def _bitmap(anchors: DataFrame) -> np.ndarray:
    """Which of ``BITS`` slots hold one of the anchors."""
    words = (
        anchors.select(F.pmod("anchor", F.lit(BITS)).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits"))
        .groupBy(F.shiftright("word", 10).alias("page"))
        .agg(F.collect_list(F.struct("word", "bits")).alias("words"))
    )
    out = np.zeros(BITS // 64, np.int64)
    for page in words.select(F.col("words.word").alias("word"), F.col("words.bits").alias("bits")).toLocalIterator():
        out[page.word] = page.bits
    return out


def _held(bitmap: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    bit = anchor % np.uint64(BITS)
    return (bitmap[(bit >> np.uint64(6)).astype(np.int64)].view(np.uint64) >> (bit & np.uint64(63))) & np.uint64(1) > 0


def _within(first: np.ndarray, run: np.ndarray) -> np.ndarray:
    """first, first + 1 ... for ``run`` numbers, for each pair in turn."""
    return np.arange(run.sum()) + np.repeat(first - np.cumsum(run) + run, run)


#: What a group receives of a run of texts. Stretches: fingerprint, whether it stands there once, whether its anchor
#: has unlike stretches, place; ``passages`` holds the single fingerprints of the latter. Then places already settled.
COLUMNS = {
    "prints": np.uint64, "single": np.bool_, "unlike": np.bool_, "keys": np.int64, "starts": np.int64, "runs": np.int16, "passages": np.uint64,
    "done_keys": np.int64, "done_starts": np.int64, "done_runs": np.int16,
}


def _to_groups(span: int, repeated: np.ndarray, unlike: np.ndarray, groups: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in small_slices(batch, "text", 4 << 20):
                keys = rows.column("key").to_numpy()
                parts, passages = [], []
                row = 0
                for part in small_slices(rows, "text"):
                    found = _stretches_of(part, span)
                    if found is not None:
                        use = np.flatnonzero(_held(repeated, found.anchor))
                        mixed = _held(unlike, found.anchor[use])
                        length = found.run[use]
                        parts.append((keys[found.owner[use] + row], found.start[use], length, found.anchor[use], found.print[use], mixed))
                        passages.append(found.passages[_within(found.first[use][mixed], length[mixed])])
                    row += part.num_rows
                if not sum(len(p[0]) for p in parts):
                    continue
                key, start, length, anchor, prints, mixed = map(np.concatenate, zip(*parts))
                passages = np.concatenate(passages)
                held = np.where(mixed, length, 0)
                at = np.cumsum(held) - held
                _, first, which, count = np.unique(prints, return_index=True, return_inverse=True, return_counts=True)
                done = np.flatnonzero(count[which] > 1)
                single = count == 1
                group = (anchor[first] >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)
                # Settled places are only passed on, so they are spread by text.
                done_group = (key[done].view(np.uint64) >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)
                by, done_by = np.argsort(group, kind="stable"), np.argsort(done_group, kind="stable")
                cuts = np.searchsorted(group[by], np.arange(groups + 1, dtype=np.uint64))
                done_cuts = np.searchsorted(done_group[done_by], np.arange(groups + 1, dtype=np.uint64))
                out = []
                for g in np.flatnonzero(np.diff(cuts) + np.diff(done_cuts)):
                    kinds = by[cuts[g] : cuts[g + 1]]
                    s, d = first[kinds], done[done_by[done_cuts[g] : done_cuts[g + 1]]]
                    sent = passages[_within(at[s], held[s])]
                    values = (prints[s], single[kinds], mixed[s], key[s], start[s], length[s], sent, key[d], start[d], length[d])
                    out.append((int(g), *[v.astype(t).tobytes() for v, t in zip(values, COLUMNS.values())]))
                types = [pa.int32()] + [pa.binary()] * len(COLUMNS)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], ["group", *COLUMNS])

    return run


def _repeats(table: pa.Table) -> pa.Table:
    """(key, start, run): passages of one group that occur in more than one place."""
    prints, single, unlike, key, start, run, passages, *done = (
        np.frombuffer(b"".join(table.column(name).to_pylist()), kind) for name, kind in COLUMNS.items()
    )
    run = run.astype(np.int64)
    _, first, which, count = np.unique(prints, return_index=True, return_inverse=True, return_counts=True)
    whole = single & (count[which] > 1)
    # A stretch that stands in one run of texts more than once is settled there, but also tells on stretches elsewhere.
    elsewhere = np.zeros(len(first), bool)
    elsewhere[which[~single]] = True
    whole |= single & elsewhere[which]
    # Single passages, taken from one stretch of each kind.
    held = np.where(unlike, run, 0)
    at = np.cumsum(held) - held
    kinds = first[unlike[first]]
    owner = np.repeat(kinds, run[kinds])
    _, same, times = np.unique(passages[_within(at[kinds], run[kinds])], return_inverse=True, return_counts=True)
    again = (times[same] > 1) & (single & ~whole)[owner]
    offset = _within(np.zeros(len(kinds), np.int64), run[kinds])[again]
    owner = owner[again]
    new = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (offset[1:] != offset[:-1] + 1)])) if len(owner) else owner
    columns = (
        [done[0], key[whole], key[owner[new]]],
        [done[1], start[whole], start[owner[new]] + offset[new]],
        [done[2], run[whole], np.diff(np.append(new, len(owner)))],
    )
    return pa.table({name: np.concatenate(c).astype(np.int64) for name, c in zip(("key", "start", "run"), columns)})


def _remove(span: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, places in zip(batch.column("text"), batch.column("places")):
                data = (text.as_py() or "").encode()
                kept, done, spans = [], 0, 0
                for place in sorted(places.as_py() or (), key=lambda p: p["start"]):
                    start, end = place["start"], place["start"] + place["run"] + span - 1
                    if start > done or not spans:
                        kept.append(data[done:start])
                        spans += 1
                    done = max(done, end)
                kept.append(data[done:])
                left = b"".join(kept)
                rows.append((len(data), len(data) - len(left), spans, hashlib.sha256(left).hexdigest(), left))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            columns = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(c, t) for c, t in zip(columns, types)]],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
            )

    return run


def without_repeated_passages(docs: DataFrame, span: int = SPAN) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept) for every row of ``docs``.

    A byte goes if any ``span`` bytes of UTF-8 around it also start at another
    place, in the same text or another one; all copies go. Judged on the texts
    as they came. ``kept`` holds the bytes left, in a row. Texts shorter than
    ``span`` bytes, null or empty, stay as they are. Repeated rows are copies
    of each other.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    texts = texts.withColumn("key", F.xxhash64("text", F.lit(span)))
    is_long = F.coalesce(F.octet_length("text") >= span, F.lit(False))
    long = texts.where(is_long)
    counts = (
        long.select("text")
        .mapInArrow(lean(_anchor_counts(span)), "anchor long, places long, least long, most long")
        .groupBy("anchor")
        .agg(F.sum("places").alias("places"), (F.min("least") < F.max("most")).alias("unlike"))
    )
    repeated = stored(counts.where("places > 1"), "repeated-anchors")
    groups = max(MIN_GROUPS, math.ceil((repeated.agg(F.sum("places")).first()[0] or 0) / GROUP_STRETCHES))
    schema = "group int, " + ", ".join(f"{c} binary" for c in COLUMNS)
    places = (
        long.select("key", "text")
        .mapInArrow(lean(_to_groups(span, _bitmap(repeated), _bitmap(repeated.where("unlike")), groups)), schema)
        .groupBy("group")
        .applyInArrow(_repeats, "key long, start long, run long")
        .groupBy("key")
        .agg(F.collect_set(F.struct("start", "run")).alias("places"))
    )
    # Short and missing texts hold no passage and need no join.
    short = texts.where(~is_long).select("doc_id", "text", F.lit(None).cast(places.schema["places"].dataType).alias("places"))
    return (
        long.join(places, "key", "left")
        .select("doc_id", "text", "places")
        .unionByName(short)
        .mapInArrow(lean(_remove(span)), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    )

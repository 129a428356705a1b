"""Words of a column of texts as flat NumPy arrays.

A batch of texts becomes one byte buffer; word bounds and 64-bit word hashes
are computed for the whole batch at once, so no Python object is made per
word. Words are runs of bytes other than space and ``\\t\\n\\v\\f\\r``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
# One random odd weight per byte value; fixed so that hashes agree between runs.
_BYTE = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE[_SPACE] = 0
_FOLDED = _BYTE.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    """The first n powers of the hash step, modulo 2**64."""
    out = np.full(max(n, 1), _STEP, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


@dataclass
class Words:
    """Words of a batch: text i owns words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray


def words_of(texts: pa.Array, lower: bool = True) -> Words:
    """Hash every word of every text; with ``lower``, A-Z count as a-z."""
    data, at = text_bytes(texts)
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(len(at), np.int64))
    space = _SPACE[data]
    edge = np.empty(len(data), bool)
    edge[0] = True
    edge[1:] = space[:-1]
    cuts = at[1:-1]
    edge[cuts[cuts < len(data)]] = True  # a word never runs on into the next text
    edge &= ~space
    start = np.flatnonzero(edge)
    if not len(start):
        return Words(np.zeros(0, np.uint64), np.zeros(len(at), np.int64))
    # Each word reaches to the next word's start; the spaces between weigh nothing.
    reach = np.diff(np.append(start, len(data)))
    values = (_FOLDED if lower else _BYTE)[data[start[0] :]]
    values *= powers(int(reach.max()))[np.arange(start[0], len(data)) - np.repeat(start, reach)]
    return Words(mix(np.add.reduceat(values, start - start[0])), np.searchsorted(start, at))


def shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct ``width``-word shingles of every text, as (hashes, offsets).

    A text with fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    h, first = words.hashes, words.first
    counts = np.diff(first)
    steps = powers(width + 1)[1:]
    rolled = np.zeros(max(len(h) - width + 1, 0), np.uint64)
    for k in range(width):
        rolled += h[k : k + len(rolled)] * steps[k]
    rolled = mix(rolled)
    out, kept = [], np.zeros(len(counts), np.int64)
    for d, n in enumerate(counts.tolist()):
        a = first[d]
        if n >= width:
            s = np.sort(rolled[a : a + n - width + 1])
            new = s[1:] != s[:-1]
            if not new.all():
                s = s[np.concatenate([[True], new])]
        elif n:
            s = mix((h[a : a + n] * steps[:n]).sum(keepdims=True) + np.uint64(n))
        else:
            continue
        kept[d] = len(s)
        out.append(s)
    return np.concatenate(out) if out else np.zeros(0, np.uint64), np.concatenate([[0], np.cumsum(kept)])


def small_slices(batch: pa.RecordBatch, column: str, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text each.

    The arrays of one run then stay in the processor's cache.
    """
    if not batch.num_rows:
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + size, "right")))
        yield batch.slice(at, to - at)
        at = to

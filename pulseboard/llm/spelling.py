"""Group spelling variants: words that differ by one letter follow the commoner one.

A word's letters are dealt into groups, and the word is described by how many
it has of each group. One inserted, deleted or replaced letter changes these
counts by a surplus of at most one and a deficit of at most one. Words are kept
in tries whose levels are the length and then the successive group counts; two
tries are searched together, depth first, going only where that budget allows,
and the words of the leaves that meet are verified letter by letter.

The top levels of the trie are the partitions: every word lives in one and
visits the few others that its budget reaches.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.stored import stored

LEAST_LETTERS = 5
LEAST_COUNT = 3
#: A form must be this many times as common as its variant.
DOMINANCE = 2
GROUPS = 16
#: Words that live in one partition of the trie, on average, at most.
PART_WORDS = 100_000
#: Different words that a task counts before it passes them on.
HELD_WORDS = 200_000

_RUN = re.compile("[a-zÀ-ÿ]+")
#: Letters by how common they are in European languages; the first ones lead the trie, as they tell most.
_LETTERS = "enistraudolcmghpbvfkzwyqjx"
_GROUP = {c: (k if (k := _LETTERS.find(c)) >= 0 else ord(c)) % GROUPS for c in map(chr, range(ord("a"), 0x100))}
#: One edit leaves this many letters alone at the start or at the end of a word of four letters or more.
_END = 2


def runs_of_letters(text: str | None) -> list[str]:
    """Runs of Latin letters of a text, A-Z as a-z."""
    return _RUN.findall((text or "").encode().lower().decode())


def _count_words(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            kept = [(w, n) for w, n in counts.items() if len(w) >= least]
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column("text"):
                counts.update(runs_of_letters(text.as_py()))
                if len(counts) >= HELD_WORDS:
                    yield flush()
        yield flush()

    return run


def word_counts(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n): words of all texts with at least so many letters and occurrences."""
    return (
        docs.select(F.col("text").cast("string"))
        .mapInArrow(_count_words(least_letters), "word string, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= least_count)
    )


def group_counts(word: str) -> tuple[int, ...]:
    """The word's length, then how many of its letters fall into each group."""
    counts = [0] * GROUPS
    for letter in word:
        counts[_GROUP[letter]] += 1
    return len(word), *counts


def reachable(counts: tuple[int, ...]) -> Iterator[tuple[int, ...]]:
    """All first levels at which a word of the same length or one letter less can be near.

    ``counts`` are the first levels of a word: its length and some group counts.
    """
    length, *groups = counts
    lower = lambda g, k: (*g[:k], g[k] - 1, *g[k + 1 :])
    higher = lambda g, k: (*g[:k], g[k] + 1, *g[k + 1 :])
    places = range(len(groups))
    one_less = [lower(groups, k) for k in places if groups[k]]
    for shorter in (length - 1, length):
        yield shorter, *groups
        for less in one_less:
            yield shorter, *less
    for k in places:
        yield length, *higher(groups, k)
        for j in places:
            if j != k and groups[j]:
                yield length, *higher(lower(groups, j), k)


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``; equal words are not."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    k = 0
    while k < min(len(a), len(b)) and a[k] == b[k]:
        k += 1
    return a[k + (len(a) >= len(b)) :] == b[k + (len(b) >= len(a)) :]


def _trie(words: list[tuple[str, int]]) -> dict:
    """Nested counts -> ... -> list of (word, n, first letters, last letters)."""
    root: dict = {}
    for word, n in words:
        *path, last = group_counts(word)
        node = root
        for count in path:
            node = node.setdefault(count, {})
        node.setdefault(last, []).append((word, n, word[:_END], word[-_END:]))
    return root


def _search(guests: dict | list, hosts: dict | list, surplus: int, deficit: int) -> Iterator[tuple]:
    """Pairs of near words below two nodes of the same level.

    ``surplus`` and ``deficit`` say how many letters more and fewer than the
    guest a host may still have in the groups to come.
    """
    if isinstance(guests, list):
        for guest in guests:
            word, _, start, end = guest
            for host in hosts:
                if (host[2] == start or host[3] == end) and one_edit_apart(word, host[0]):
                    yield guest, host
        return
    for count, below in guests.items():
        if count in hosts:
            yield from _search(below, hosts[count], surplus, deficit)
        if surplus and count + 1 in hosts:
            yield from _search(below, hosts[count + 1], surplus - 1, deficit)
        if deficit and count - 1 in hosts:
            yield from _search(below, hosts[count - 1], surplus, deficit - 1)


def near_pairs(guests: dict, hosts: dict) -> Iterator[tuple]:
    """Pairs of near words of two tries, from guests to hosts of the same length or one letter less."""
    for length, below in guests.items():
        if length in hosts:
            yield from _search(below, hosts[length], 1, 1)
        if length - 1 in hosts:
            yield from _search(below, hosts[length - 1], 0, 1)


def _visits(levels: int):
    """Each word at home, and in the parts before its own where near words of its length or one letter less may live."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist()):
                home = group_counts(word)[: levels + 1]
                rows.append((home, True, word, n))
                rows += [(part, False, word, n) for part in reachable(home) if part < home]
            if rows:
                part, lives, word, n = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(map(list, part), pa.list_(pa.int32())), pa.array(lives), pa.array(word), pa.array(n, pa.int64())],
                    ["part", "lives", "word", "n"],
                )

    return run


def _meet(table: pa.Table) -> pa.Table:
    """Of one partition of the trie: every near pair that its own words take part in, in both directions."""
    guests, hosts = [], []
    for lives, word, n in zip(*(table.column(c).to_pylist() for c in ("lives", "word", "n"))):
        (hosts if lives else guests).append((word, n))
    own = _trie(hosts)
    pairs = [*near_pairs(_trie(guests), own), *((a, b) for a, b in near_pairs(own, own) if a[0] < b[0])] if hosts else []
    both = pairs + [(b, a) for a, b in pairs]
    return pa.table(
        {
            "word": pa.array([a[0] for a, _ in both], pa.string()),
            "near": pa.array([b[0] for _, b in both], pa.string()),
            "near_n": pa.array([b[1] for _, b in both], pa.int64()),
        }
    )


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): all pairs of ``words`` (word, n) that are one letter apart, in both directions."""
    levels = min(GROUPS, max(2, math.ceil(math.log2(max(words.count() / PART_WORDS, 1)))))
    return (
        words.mapInArrow(_visits(levels), "part array<int>, lives boolean, word string, n long")
        .groupBy("part")
        .applyInArrow(_meet, "word string, near string, near_n long")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where each word's forms end, by doubling the steps in every pass."""
    steps = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        on = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        further = stored(steps.join(on, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling-roots")
        steps = further.select("word", "root")
        if further.where("moved").isEmpty():
            return steps


def spelling_variants(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every frequent word of the texts.

    Words are runs of Latin letters, A-Z as a-z. ``form`` is the commonest word
    one letter apart, the first in code-point order among equals, if it occurs
    at least ``DOMINANCE`` times as often; ``root`` is where following the forms
    ends. ``least_letters`` is four or more. Null and empty texts have no words, repeated rows count again, texts
    of any length are read whole. An empty table gives no rows. Only ``text``
    is read.
    """
    words = stored(word_counts(docs, least_letters, least_count), "word-counts")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    common = -F.col("best.rank") >= DOMINANCE * F.col("n")
    found = stored(
        words.join(near, "word", "left").select(
            "word",
            F.when(common, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(common, -F.col("best.rank")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

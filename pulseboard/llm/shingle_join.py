"""Near-duplicate texts by a Jaccard join over word n-grams, cut vertically.

A global order of all n-grams is cut into fragments. Every fragment is worked
on by itself, and partial counts are summed:

1. Texts with equal n-gram sets count as one. Within each fragment, count how
   many of a set's n-grams any other set holds. Similar sets share most of
   their n-grams, so a set whose sum falls short of the threshold has no
   partner and goes no further.
2. Similar sets agree in some of their marks, hashes of a few n-grams drawn
   alike from every set. One holder of each mark is its head. Each set is
   compared with the head that shares most marks with it, then with those of
   its other marks. This ties large groups of near copies together with few
   pairs.
3. What is left open is settled on a prefix of the order rarest first, which
   keeps passages that many unlike texts share at its end: two sets that are
   similar enough must share one of their first n-grams, and how much follows
   it bounds what they can share. Here only sets of different groups meet.
4. A pair's overlap is counted per fragment and summed.
"""

from __future__ import annotations

import functools
import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.llm.components import connected_components
from pulseboard.llm.stored import stored
from pulseboard.llm.word_arrays import mix, powers, shingle_sets, small_slices, words_of
from pulseboard.llm.worker_memory import lean

# N-grams that one fragment of the first step holds, on average, at most.
FRAGMENT_GRAMS = 2_000_000
MIN_FRAGMENTS = 32
# Fragments in which the overlap of a pair is counted.
PAIR_FRAGMENTS = 8
# Sets that are looked up by broadcast (16 bytes each); more are joined by shuffle.
BROADCAST_SETS = 1_000_000
# 64-bit words of a set's short parity signature, and n-grams for each word of its long one.
PARITY_WORDS = 8
PARITY_GRAMS = 16
# Marks of a set, and n-grams for each.
MARKS = 16
MARK_GRAMS = 4
# Texts of a group that are judged at once when copies are removed.
HEADS = 32
# N-grams whose count is known to every task (16 bytes each), and the least count that matters.
MOST_COMMON = 500_000
LEAST_COMMON = 4


def _sets(batch: pa.RecordBatch, width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, list[bytes]]]:
    """(rows, n-grams, offsets, set keys) for small runs of rows."""
    for rows in small_slices(batch, "text"):
        grams, at = shingle_sets(words_of(rows.column("text")), width)
        keys = [hashlib.blake2b(grams[a:b].tobytes(), digest_size=16).digest() for a, b in zip(at[:-1], at[1:])]
        yield rows, grams, at, keys


def _memberships(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _, at, keys in _sets(batch, width):
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.diff(at)), pa.array(keys, pa.binary()), pa.array(_short(keys))],
                    ["doc_id", "n_shingles", "set_key", "short_key"],
                )

    return run


def _short(keys: list[bytes]) -> np.ndarray:
    """The first 8 bytes of each set key as an integer."""
    return np.frombuffer(b"".join(k[:8] for k in keys), "<i8")


def _fragment_rows(owner: np.ndarray, grams: np.ndarray, ids: np.ndarray, fragments: int) -> pa.RecordBatch:
    """One row for each fragment in use: the n-grams of many texts, and whose they are.

    An n-gram that two sets of this run share is known to be shared: it is
    credited here and sent on once, without an owner. So a very common n-gram
    costs one entry per run, not one per text.
    """
    order = np.argsort(grams)
    g, who = grams[order], owner[order]
    new = np.concatenate([[True], g[1:] != g[:-1]])
    runs = np.flatnonzero(new)
    sets = ids[who]
    shared = np.minimum.reduceat(sets, runs) != np.maximum.reduceat(sets, runs)
    entry = np.repeat(shared, np.diff(np.append(runs, len(g))))
    frag = ((g >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)).astype(np.int64)
    send = ~entry | new
    owners = np.where(entry, -1, who)[send]
    used, cuts = np.unique(frag[send], return_index=True)
    cuts = np.append(cuts, int(send.sum()))
    credit = np.bincount(who[entry], minlength=len(ids)).astype(np.int64)
    low = (g[send] & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    crediting = int(ids[0]) % len(used)  # credits travel once, with one fragment of the run
    out = []
    for k, f in enumerate(used.tolist()):
        a, b = cuts[k], cuts[k + 1]
        by = np.argsort(owners[a:b], kind="stable")
        o, counts = np.unique(owners[a:b], return_counts=True)
        mine = credit > 0 if k == crediting else slice(0)
        out.append(
            (
                f,
                np.where(o < 0, 0, ids[o]).tobytes(),
                (o >= 0).tobytes(),
                counts.astype(np.int32).tobytes(),
                low[a:b][by].tobytes(),
                ids[mine].tobytes(),
                credit[mine].tobytes(),
            )
        )
    names = ["fragment", "ids", "owned", "counts", "grams", "credit_ids", "credits"]
    types = [pa.int32()] + [pa.binary()] * 6
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)


def _to_fragments(width: int, fragments: int, run_grams: int = 500_000):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def flush() -> pa.RecordBatch:
            sizes = np.concatenate([h[1] for h in held])
            out = _fragment_rows(
                np.repeat(np.arange(len(sizes)), sizes),
                np.concatenate([h[0] for h in held]),
                np.concatenate([h[2] for h in held]),
                fragments,
            )
            held.clear()
            return out

        total = 0
        for batch in batches:
            for _, grams, at, keys in _sets(batch, width):
                if len(grams):
                    held.append((grams, np.diff(at), _short(keys)))
                    total += len(grams)
                if total >= run_grams:
                    yield flush()
                    total = 0
        if held:
            yield flush()

    return run


def _count_shared(table: pa.Table) -> pa.Table:
    """Of one fragment: per set, how many of its n-grams another set holds too."""

    def joined(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)

    counts = joined("counts", np.int32)
    ids = np.repeat(joined("ids", np.int64), counts)
    owned = np.repeat(joined("owned", bool), counts)
    grams = joined("grams", np.uint32)
    found_ids, found = joined("credit_ids", np.int64), joined("credits", np.int64)
    if len(grams):
        order = np.argsort(grams, kind="stable")
        g, who, own = grams[order], ids[order], owned[order]
        runs = np.flatnonzero(np.concatenate([[True], g[1:] != g[:-1]]))
        shared = (np.minimum.reduceat(who, runs) != np.maximum.reduceat(who, runs)) | ~np.logical_and.reduceat(own, runs)
        entry = np.repeat(shared, np.diff(np.append(runs, len(g)))) & own
        found_ids = np.concatenate([found_ids, who[entry]])
        found = np.concatenate([found, np.ones(int(entry.sum()), np.int64)])
    sets, at = np.unique(found_ids, return_inverse=True)
    sums = np.bincount(at, weights=found, minlength=len(sets)).astype(np.int64)
    return pa.table({"short_key": sets[sums > 0], "shared": sums[sums > 0]})


def _gram_counts(width: int):
    """(gram, n): n-grams that stand in several texts of one run."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in small_slices(batch, "text", 4 << 20):
                grams, n = np.unique(shingle_sets(words_of(rows.column("text")), width)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(n)], ["gram", "n"])

    return run


def _common_grams(texts: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(n-grams, texts that hold them): the most common ones, sorted by n-gram, at most ``MOST_COMMON``."""
    counts = stored(
        texts.select("text").mapInArrow(lean(_gram_counts(width)), "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COMMON),
        "common-shingles",
    )
    doubling = F.floor(F.log2("n")).cast("int")
    kinds = dict(counts.groupBy(doubling).count().collect())  # one row for each doubling of the count
    least = max(kinds, default=0) + 1
    while least - 1 in kinds and sum(k for d, k in kinds.items() if d >= least - 1) <= MOST_COMMON:
        least -= 1
    found = counts.where(doubling >= least).toPandas()
    grams, n = found["gram"].to_numpy(np.int64).view(np.uint64), found["n"].to_numpy(np.int64)
    order = np.argsort(grams)
    return grams[order], n[order]


def _rarest_first(grams: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Sorted n-grams in the global order: by how many texts hold them, those not known as common first."""
    known, n = common
    if not len(known):
        return grams
    at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
    return grams[np.argsort(np.where(known[at] == grams, n[at], 0), kind="stable")]


def _parity(grams: np.ndarray, words: int = PARITY_WORDS) -> np.ndarray:
    """One bit for each cell that n-grams are dealt into: whether it holds an odd number of them.

    An n-gram that only one of two sets holds flips one bit, so the sets differ
    in at least as many n-grams as their signatures do in bits.
    """
    cells = 64 * words
    odd = np.bincount((grams % np.uint64(cells)).astype(np.int64), minlength=cells) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _long_words(n: int) -> int:
    """Words of the long signature of ``n`` n-grams: a power of two, so that it folds to any shorter one."""
    return 1 << (max(1, n // PARITY_GRAMS) - 1).bit_length()


def _marks(grams: np.ndarray) -> np.ndarray:
    """Hashes of the n-grams that follow evenly spaced points, a few at a time.

    Two sets agree in one of those n-grams about as often as their similarity
    says, so near copies share many marks and unlike sets hardly any.
    """
    points = np.arange(MARKS * MARK_GRAMS, dtype=np.uint64) * np.uint64(2**64 // (MARKS * MARK_GRAMS))
    drawn = grams[np.searchsorted(grams, points) % len(grams)].reshape(MARKS, MARK_GRAMS)
    return np.unique(mix((drawn * powers(MARK_GRAMS)).sum(axis=1, dtype=np.uint64))).view(np.int64)


def _grams_of(width: int, percent: int, common: tuple[np.ndarray, np.ndarray]):
    """Each set's n-grams per fragment; row -1 holds the prefix of the order rarest first, signatures and marks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, grams, at, keys in _sets(batch, width):
                rows = []
                for key, a, b in zip(keys, at[:-1], at[1:]):
                    n = int(b - a)
                    if not n:
                        continue
                    first = _rarest_first(grams[a:b], common)[: n - math.ceil(n * percent / 100) + 1]
                    rows.append((key, -1, first.view(np.int64), _parity(grams[a:b]), _parity(grams[a:b], _long_words(n)), _marks(grams[a:b])))
                    mine = grams[a:b].view(np.int64)
                    frag = (grams[a:b] >> np.uint64(61)).astype(np.int64)
                    cuts = np.searchsorted(frag, np.arange(PAIR_FRAGMENTS + 1))
                    rows += [(key, f, mine[cuts[f] : cuts[f + 1]], None, None, None) for f in range(PAIR_FRAGMENTS) if cuts[f] < cuts[f + 1]]
                if rows:
                    k, f, *lists = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(k, pa.binary()), pa.array(f, pa.int32()), *(pa.array(x, pa.list_(pa.int64())) for x in lists)],
                        ["set_key", "fragment", "grams", "parity", "long_parity", "marks"],
                    )

    return run


def _bits_apart(a: str, b: str) -> Column:
    """In how many bits two parity signatures differ, the longer one folded to the length of the shorter."""
    words = F.least(F.size(a), F.size(b))

    def folded(name: str, word: Column) -> Column:
        times = (F.size(name) / words).cast("int")
        return F.aggregate(F.sequence(F.lit(0), times - 1), F.lit(0).cast("long"), lambda odd, k: odd.bitwiseXOR(F.get(name, k * words + word)))

    return F.aggregate(F.sequence(F.lit(0), words - 1), F.lit(0), lambda n, word: n + F.bit_count(folded(a, word).bitwiseXOR(folded(b, word))))


def _links(pairs: DataFrame, grams: DataFrame, percent: int) -> DataFrame:
    """Of candidate pairs (a, b, both sizes), those that are similar enough.

    Long signatures, an eighth of the n-grams' size at most, rule out most
    pairs that are not; only the n-grams of the others are moved.
    """
    signs = lambda s: grams.where("fragment = -1").select(F.col("id").alias(s), F.col("long_parity").alias(f"parity_{s}"))
    few_apart = (100 + percent) * _bits_apart("parity_a", "parity_b") <= (100 - percent) * (F.col("n_a") + F.col("n_b"))
    pairs = stored(pairs.join(signs("a"), "a").join(signs("b"), "b").where(few_apart).select("a", "b", "n_a", "n_b").distinct(), "likely-pairs")
    small = F.broadcast if pairs.count() <= BROADCAST_SETS else lambda rows: rows
    segments = grams.where("fragment >= 0")
    left = segments.select(F.col("id").alias("a"), "fragment", F.col("grams").alias("grams_a"))
    right = segments.select(F.col("id").alias("b"), "fragment", F.col("grams").alias("grams_b"))
    return (
        left.join(small(pairs), "a")
        .join(right.join(small(pairs.select("b").distinct()), "b", "left_semi"), ["b", "fragment"])
        .groupBy("a", "b", "n_a", "n_b")
        .agg(F.sum(F.size(F.array_intersect("grams_a", "grams_b"))).alias("both"))
        .where(100 * F.col("both") >= percent * (F.col("n_a") + F.col("n_b") - F.col("both")))
        .select("a", "b")
    )


def similar_text_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Two texts link when the Jaccard similarity of their sets of ``width``-word
    shingles is ``percent`` / 100 or more; A-Z count as a-z. ``component_id``
    is the smallest ``doc_id`` reachable over links, the row's own included.

    A text with fewer words is one shingle; null or wordless texts have no
    shingle and link with nothing. Repeated rows stay, each with the same
    result. Rows with a null ``doc_id`` take part in no link and keep a null
    component. Only ``doc_id`` and ``text`` are read.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    members = stored(
        texts.mapInArrow(lean(_memberships(width)), "doc_id long, n_shingles long, set_key binary, short_key long"),
        "shingle-sets",
    )
    sets = stored(
        members.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_key", "short_key", F.col("n_shingles").alias("n"))
        .agg(F.min("doc_id").alias("id"), F.count("*").alias("copies")),
        "distinct-sets",
    )
    total = members.agg(F.sum("n_shingles")).first()[0] or 0
    fragments = max(MIN_FRAGMENTS, math.ceil(total / FRAGMENT_GRAMS))
    shared = (
        texts.where("doc_id is not null")
        .mapInArrow(
            lean(_to_fragments(width, fragments)),
            "fragment int, ids binary, owned binary, counts binary, grams binary, credit_ids binary, credits binary",
        )
        .groupBy("fragment")
        .applyInArrow(_count_shared, "short_key long, shared long")
        .groupBy("short_key")
        .agg(F.sum("shared").alias("shared"))
    )
    likely = stored(
        sets.join(shared, "short_key")
        .where(100 * F.col("shared") >= percent * F.col("n") * F.col("copies"))
        .select("id", "n", F.floor(20 * (1 - F.col("shared") / (F.col("n") * F.col("copies")))).alias("own"), "set_key"),
        "sets-with-partners",
    )
    lookup = likely.select(F.col("id").alias("doc_id"))
    if likely.count() <= BROADCAST_SETS:
        lookup = F.broadcast(lookup)
    paired = texts.join(lookup, "doc_id", "left_semi")
    grams = stored(
        paired.mapInArrow(lean(_grams_of(width, percent, _common_grams(paired, width))), "set_key binary, fragment int, grams array<long>, parity array<long>, long_parity array<long>, marks array<long>")
        .join(likely, "set_key")
        .dropDuplicates(["set_key", "fragment"])
        .select("id", "n", "own", "fragment", "grams", "parity", "long_parity", "marks"),
        "shingles",
    )
    return _grouped(members, sets, grams, percent)


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` of linked sets after ``links`` between them."""
    if links.isEmpty():
        return groups
    return connected_components(groups.select(F.col("component").alias("a"), F.col("id").alias("b")).union(links))


def _grouped(members: DataFrame, sets: DataFrame, grams: DataFrame, percent: int) -> DataFrame:
    marks = grams.where("fragment = -1").select("id", "n", "own", F.explode("marks").alias("mark"))
    # Sets with few n-grams of their own are similar to most others of their kind. Among those each mark draws
    # another head, so that a set which is not similar to one is still compared with others.
    head = F.min(F.struct("own", F.xxhash64("id", "mark").alias("draw"), "id", "n")).alias("head")
    heads = marks.groupBy("mark").agg(head, F.count("*").alias("holders")).where("holders > 1")
    pairs = stored(
        marks.join(heads, "mark")
        .select(F.col("head.id").alias("a"), F.col("id").alias("b"), F.col("head.n").alias("n_a"), F.col("n").alias("n_b"))
        .where((F.col("a") != F.col("b")) & (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")))
        .groupBy("a", "b", "n_a", "n_b")
        .agg(F.count("*").alias("agree")),
        "pairs-with-heads",
    )
    # One partner for each set ties most of a large group together; the others are compared only across groups.
    nearest = pairs.groupBy("b").agg(F.min(F.struct(-F.col("agree"), "a", "n_a", "n_b")).alias("low")).select("low.a", "b", "low.n_a", "low.n_b")
    groups = connected_components(_links(nearest, grams, percent))
    of = lambda s: groups.select(F.col("id").alias(s), F.col("component").alias(f"component_{s}"))
    apart = (
        pairs.join(of("a"), "a", "left")
        .join(of("b"), "b", "left")
        .where(F.coalesce("component_a", "a") != F.coalesce("component_b", "b"))
        .select("a", "b", "n_a", "n_b")
    )
    groups = _joined(groups, stored(_links(apart, grams, percent), "links-to-heads"))

    # ``rest``: the n-grams from this one on.
    prefix = stored(
        grams.where("fragment = -1").select("id", "n", F.posexplode("grams").alias("place", "gram")).select("id", "n", "gram", (F.col("n") - F.col("place")).alias("rest")),
        "prefixes",
    )
    # The first n-gram that two sets share bounds what they can share.
    close = (100 + percent) * F.least("rest_a", "rest_b") >= percent * (F.col("n_a") + F.col("n_b"))
    # What the marks left open: prefix n-grams that several groups hold. The smaller of two similar sets
    # shares one of fewer first n-grams than the larger, their sizes lie in the same band or in neighbouring ones,
    # and their signatures differ in few bits.
    held = prefix.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    few = F.col("n") - F.col("rest") <= F.col("n") - F.ceil(2 * percent * F.col("n") / (100 + percent))
    spread = held.groupBy("gram").agg(F.min("component").alias("lo"), F.max("component").alias("hi"), F.bool_or(few).alias("few"), F.min("id").alias("a"), F.max("id").alias("b"), F.count("*").alias("holders"))
    # An n-gram that only two sets hold tells nothing new once these have been compared.
    known = pairs.select(F.least("a", "b").alias("one"), F.greatest("a", "b").alias("other")).distinct()
    new = spread.where("few and lo < hi").join(known, F.expr("holders = 2 and a = one and b = other"), "left_anti")
    band = F.floor(F.log("n") / (1.001 * math.log(100 / percent))).cast("int")
    signs = grams.where("fragment = -1").select("id", *(F.col("parity")[k].alias(f"bits{k}") for k in range(PARITY_WORDS)))
    held = held.join(new.select("gram"), "gram").select("*", few.alias("few"), band.alias("band"))
    held = stored(held.join(signs, "id"), "open-prefixes")
    smaller = held.where("few").withColumn("band", F.explode(F.array(F.col("band"), F.col("band") + 1)))
    larger = held
    bits = range(PARITY_WORDS)
    named = lambda rows, s: rows.select("gram", "band", *(F.col(c).alias(f"{c}_{s}") for c in rows.columns if c not in ("gram", "band", "few")))

    def near(one_a: bool, one_b: bool) -> Column:
        """Whether two groups, or single sets of them, can hold a similar pair."""
        every = {"a": "bits" if one_a else "all", "b": "bits" if one_b else "all"}
        some = {"a": "bits" if one_a else "any", "b": "bits" if one_b else "any"}
        only = lambda k, x, y: F.col(f"{every[x]}{k}_{x}").bitwiseAND(F.bitwise_not(F.col(f"{some[y]}{k}_{y}")))
        apart = sum(F.bit_count(only(k, "a", "b").bitwiseOR(only(k, "b", "a"))) for k in bits)
        few_apart = (100 + percent) * apart <= (100 - percent) * (F.col("most_a") + F.col("most_b"))
        return (F.col("component_a") != F.col("component_b")) & close & few_apart

    # Whole groups are told apart by their best case first. Where both hold an n-gram in one set only, those are the pair.
    # Of others all open sets are compared, once for each two groups and not for each n-gram that these share.
    bounds = [
        F.min("id").alias("id"), (F.count("*") == 1).alias("lone"),
        F.min("n").alias("n"), F.max("n").alias("most"), F.max("rest").alias("rest"),
        *(F.bit_and(f"bits{k}").alias(f"all{k}") for k in bits), *(F.bit_or(f"bits{k}").alias(f"any{k}") for k in bits),
    ]
    parts = lambda rows: rows.groupBy("gram", "band", "component").agg(*bounds)
    pair = [F.col("id_a").alias("a"), F.col("id_b").alias("b"), "n_a", "n_b"]
    meet = stored(
        named(parts(smaller), "a").join(named(parts(larger), "b"), ["gram", "band"]).where(near(False, False))
        .select((F.col("lone_a") & F.col("lone_b")).alias("lone"), "component_a", "component_b", *pair),
        "meeting-groups",
    )
    whole = held.select("id", "component", "n", F.col("n").alias("most"), F.col("n").alias("rest"), *(f"bits{k}" for k in bits)).dropDuplicates(["id"])
    side = lambda rows, s: rows.select(*(F.col(c).alias(f"{c}_{s}") for c in rows.columns))
    rest = (
        meet.where("not lone").select("component_a", "component_b").distinct()
        .join(side(whole.groupBy("component").agg(*bounds), "b"), "component_b")
        .join(side(whole, "a"), "component_a").where(near(True, False))
        .select("component_b", *(f"{c}_a" for c in whole.columns))
        .join(side(whole, "b"), "component_b").where((F.col("n_a") <= F.col("n_b")) & near(True, True))
        .select(*pair)
        .union(meet.where("lone and n_a <= n_b").select("a", "b", "n_a", "n_b"))
        .distinct()
    )
    groups = _joined(groups, stored(_links(rest, grams, percent), "links-between-groups"))
    by_set = sets.join(groups, "id", "left").select("set_key", F.coalesce("component", "id").alias("component_id"))
    return members.join(by_set, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def _sets_as_arrays(width: int):
    """Rows with their text replaced by its n-grams."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, grams, at, _ in _sets(batch, width):
                lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(grams.view(np.int64)))
                rest = rows.drop_columns(["text"])
                yield pa.RecordBatch.from_arrays([*rest.columns, lists], [*rest.schema.names, "grams"])

    return run


def _judged(left: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """(keys that stay, texts still open) once the first ``HEADS`` texts of each component are judged.

    In order of rank, a text stays unless it is similar to one that does.
    """
    place = F.row_number().over(Window.partitionBy("component").orderBy("rank"))
    first = left.select("component", "rank").withColumn("place", place).where(F.col("place") <= HEADS).select("rank", "place")
    heads = stored(left.join(first, "rank"), "first-texts")
    both = F.size(F.array_intersect("grams", "head"))
    similar = 100 * both >= percent * (F.size("grams") + F.size("head") - both)
    earlier = heads.select("component", F.col("grams").alias("head"), F.col("place").alias("before"))
    rivals = (
        heads.join(earlier, "component")
        .where((F.col("before") < F.col("place")) & similar)
        .groupBy("rank")
        .agg(F.collect_list("before").alias("rivals"))
    )
    in_order = F.array_sort(F.collect_list(F.struct("place", "rivals", F.col("rank.key").alias("key"))))
    stays = lambda places, head: F.when(F.arrays_overlap(places, head["rivals"]), places).otherwise(F.array_append(places, head["place"]))
    kept = stored(
        heads.select("component", "rank", "place")
        .join(rivals, "rank", "left")
        .withColumn("rivals", F.coalesce("rivals", F.array().cast("array<int>")))
        .groupBy("component")
        .agg(in_order.alias("heads"))
        .withColumn("places", F.aggregate("heads", F.array().cast("array<int>"), stays))
        .select(F.explode(F.filter("heads", lambda head: F.array_contains("places", head["place"]))).alias("head"))
        .select("head.key"),
        "texts-that-stay",
    )
    copied = heads.join(kept, F.col("rank.key") == kept["key"], "left_semi").select(F.col("component").alias("of"), F.col("grams").alias("head"))
    still = left.join(heads.select("rank"), "rank", "left_anti").select("component", "grams", "rank")
    return kept, stored(still.join(copied, (F.col("component") == F.col("of")) & similar, "left_anti"), "linked-texts")


def without_similar_texts(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without the rows whose text is similar to one that stays.

    Of texts that are linked as in :func:`similar_text_groups`, the one with
    the smallest ``doc_id`` stays and those similar to it go. Texts that are
    linked to it only through others are compared among themselves in the same
    way, until each has gone or stays. Rows are told apart by a key of their
    own: those that share a ``doc_id`` are judged by their texts, and those
    without one come last in a group. Null and wordless texts stay.
    """
    rows = stored(docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.monotonically_increasing_id().alias("key")), "keyed-texts")
    text = F.col("row.text").cast("string").alias("text")
    groups = stored(similar_text_groups(rows.select(F.col("key").alias("doc_id"), text), width, percent), "text-groups")
    several = groups.groupBy("component_id").count().where("count > 1")
    linked = groups.join(several, "component_id", "left_semi").select(F.col("doc_id").alias("key"), F.col("component_id").alias("component"))
    doc_id = F.col("row.doc_id").cast("long")
    # Texts with equal n-grams count as one, which the first of them stands for.
    left = stored(
        rows.join(linked, "key")
        .select("component", doc_id.isNull().alias("unnamed"), F.coalesce(doc_id, F.lit(0)).alias("doc_id"), "key", text)
        .mapInArrow(lean(_sets_as_arrays(width)), "component long, unnamed boolean, doc_id long, key long, grams array<long>")
        .groupBy("component", "grams")
        .agg(F.min(F.struct("unnamed", "doc_id", "key")).alias("rank")),
        "linked-texts",
    )
    stay = []
    while not left.isEmpty():
        kept, left = _judged(left, percent)
        stay.append(kept)
    gone = linked.select("key")
    if stay:
        gone = gone.join(functools.reduce(DataFrame.union, stay), "key", "left_anti")
    return rows.join(gone, "key", "left_anti").select("row.*")

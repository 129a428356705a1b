"""Importance resampling, web archives and spelling variants against brute force, on small made-up rows."""

import gzip
import hashlib
import io
import itertools
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pulseboard.llm import resampling, spelling, warc
from pulseboard.llm.numbered import numbered
from pulseboard.llm.packing import in_stored_order, packed_texts
from pulseboard.llm.resampling import draw_order, resampled
from pulseboard.llm.spelling import spelling_variants
from pulseboard.llm.warc import archive_list, read_archives, records_in_range, write_archives

TEXTS = "doc_id long, text string, score int, row int, n string"


def texts(n: int, seed: int = 1) -> list[str | None]:
    rng = random.Random(seed)
    words = ["Alpha", "beta", "gamma", "délta", "x1", "漢字", "omega", "the", "of", "and"]
    out: list[str | None] = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(n)]
    return out + [None, "", " \n", "-" * 50, "word," * 3000, out[0], out[0]]


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_equals_sorting_all_scores(spark, longest):
    rows = [*enumerate(texts(300)), (None, "the of and " * 10), (3, "the of and " * 10), (3, "the of and " * 10)]
    target = texts(20, seed=2)
    features = lambda t: (lambda w: w + [" ".join(p) for p in zip(w, w[1:])] * (longest > 1))(
        re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    )
    bucket = lambda f: zlib.crc32(f.encode()) % 50
    corpus, wanted = (Counter(bucket(f) for t in ts for f in features(t)) for ts in ([t for _, t in rows], target))
    gain = [
        math.floor(1000 * math.log((wanted[b] + 1) * (corpus.total() + 50) / ((corpus[b] + 1) * (wanted.total() + 50)))) for b in range(50)
    ]
    expected = []
    for i, t in rows:
        h = int(hashlib.sha256(f"9:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[bucket(f)] for f in features(t))
        words = len(re.findall("[0-9A-Za-z\x80-\U0010ffff]+", t or ""))
        expected.append((i, len(features(t)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), words >= 20))
    fit = sorted((e for e in expected if e[4]), key=lambda e: (-e[3], e[0] is None, e[0] or 0))
    drawn = [(*e[:4], k) for k, e in enumerate(fit[: len(fit) * 30 // 100], 1)]
    docs = spark.createDataFrame([(i, t, 1, 2, "z") for i, t in rows], TEXTS).repartition(5)
    found = resampled(docs, spark.createDataFrame([(t,) for t in target], "text string"), buckets=50, longest=longest, percent=30, seed=9)
    got = draw_order(found).collect()
    key = lambda r: tuple((v is None, v or 0) for v in r)
    assert sorted((tuple(r)[:4] for r in got), key=key) == sorted((e[:4] for e in expected), key=key)
    assert sorted((tuple(r) for r in got if r.rank), key=lambda r: r[4]) == drawn


def test_draw_from_little(spark):
    empty = spark.createDataFrame([], TEXTS)
    assert resampled(empty, empty).count() == 0
    few = spark.createDataFrame([(1, "a b c", 0, 0, "")], TEXTS)
    assert [tuple(r)[:2] + (r.rank,) for r in draw_order(resampled(few, empty)).collect()] == [(1, 3, None)]


def test_bracket_widens_until_it_holds_the_cutoff(spark):
    scores = spark.range(10_000).select(F.when(F.col("id") < 4000, 7).otherwise(F.col("id")).cast("long").alias("score"))
    ordered = sorted((r.score for r in scores.collect()), reverse=True)
    for draw in (1, 2, 37, 5000, 6000, 6001, 9999, 10_000):
        low, high, above = resampling._bracket(scores, draw, 10_000, 0.0001)
        assert above == sum(s > high for s in ordered) if high is not None else above == 0
        assert (low is None or ordered[draw - 1] >= low) and (high is None or ordered[draw - 1] <= high)


def test_numbers_follow_the_order(spark):
    rows = spark.range(0, 5000, 1, 7).select((F.col("id") * 7919 % 5000).alias("v"))
    assert all(r.number == r.v + 1 for r in numbered(rows, [F.col("v")], "test-numbers").collect())
    assert numbered(rows.limit(0), [F.col("v")], "test-numbers").count() == 0


PAGES = "record_id long, url string, payload string, digest int, first int"


@pytest.fixture(scope="module")
def pages() -> list[tuple]:
    rng = random.Random(3)
    noise = lambda n: "".join(rng.choices("abcdefé<>\n\r ", k=n))
    pages = [(i, f"http://site/{i}", noise(rng.randint(0, 5000))) for i in range(60)]
    pages += [(100 + i, "http://copy/", pages[7][2]) for i in range(30)] + [(2000, None, pages[7][2]), (2001, "a b\r\nX: y", "short"), (2002, "u", "short")]
    pages += [(2003, "u", None), (2004, "u", ""), (2005, "u", noise(600_000)), (None, "u", "no id " * 50), (-5, "u", "WARC/1.1\r\n\r\n\x1f\x8b" * 30)]
    return [*pages, pages[8]]  # one row comes twice


@pytest.mark.parametrize("range_bytes", [997, 100_000, 1 << 30])
def test_archives_give_back_every_page(spark, pages, range_bytes):
    table = spark.createDataFrame([(*p, 1, 2) for p in pages], PAGES).repartition(3)
    archives = write_archives(table)
    got = read_archives(archives, range_bytes).collect()
    assert len(got) == len(pages) == archives.agg(F.sum("records")).first()[0]
    first = {}
    for i, _, p in pages:
        if p and len(p.encode()) >= 100 and i is not None:
            first[p] = min(i, first.get(p, i))
    expected = []
    for i, url, p in pages:
        data = (p or "").encode()
        to = first.get(p)
        to = None if to == i else to
        expected.append((i, "response" if to is None else "revisit", to, len(data), hashlib.sha256(data).hexdigest(), data if to is None else None))
    key = lambda r: (str(r[0]), r[4])
    assert sorted(((r[0], *r[2:6], r[6] if r[6] is None else bytes(r[6])) for r in got), key=key) == sorted(expected, key=key)
    assert {r.url for r in got if r.record_id == 2001} == {"a%20b%0D%0AX:%20y"}


def test_archives_without_broadcast(spark, pages, monkeypatch):
    monkeypatch.setattr(warc, "BROADCAST_PAYLOADS", 0)
    table = spark.createDataFrame([(*p, 1, 2) for p in pages], PAGES)
    assert read_archives(write_archives(table)).where("record_type = 'revisit'").count() == 31
    assert read_archives(write_archives(table.limit(0))).count() == 0


def test_archives_of_others(spark, scratch):
    """Made-up archive with other record kinds, a damaged member and bytes that are no member."""
    record = lambda kind, body: f"WARC/1.0\r\nWARC-Type: {kind}\r\nContent-Length: {len(body)}\r\n\r\n{body}\r\n\r\n".encode()
    page = "HTTP/1.1 200 OK\r\n\r\nhello"
    parts = [gzip.compress(record("warcinfo", "x")), gzip.compress(record("response", page)), b"\x1f\x8b\x08junk", gzip.compress(b"no archive")]
    data = b"".join(parts) + gzip.compress(record("response", page)) + gzip.compress(record("response", page))[:-9]
    with open(f"{scratch}/a.warc.gz", "wb") as f:
        f.write(data)
    got = read_archives(archive_list(spark, scratch), 10).collect()
    assert [(r.record_id, bytes(r.payload)) for r in got] == [(None, b"hello")] * 2
    for size in range(1, 40, 7):
        found = [r for a in range(0, len(data), size) for r in records_in_range(io.BytesIO(data), a, min(a + size, len(data)))]
        assert len(found) == 3


def test_spelling_variants_equal_comparing_all_words(spark, monkeypatch):
    rng = random.Random(6)
    counts = Counter({"".join(rng.choices("abcé", k=rng.randint(4, 7))): rng.randint(1, 40) for _ in range(400)})
    counts.update({"a" * 300: 9, "a" * 299: 4, "á" * 6: 5, "á" * 5: 50})
    words = [w for w, n in counts.items() for _ in range(n)]
    rng.shuffle(words)
    lines = ["; ".join(words[k : k + 50]).replace("b", "B") for k in range(0, len(words), 50)]
    docs = spark.createDataFrame([(t, 1, "x") for t in [*lines, None, "", "1 2 3"]], "text string, n int, word string").repartition(4)
    known = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}

    def near(a, b):
        shorter = lambda w: {w[:k] + w[k + 1 :] for k in range(len(w))}
        return b in shorter(a) or a in shorter(b) or (len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1)

    beside = {w: [] for w in known}
    for a, b in itertools.combinations(known, 2):
        if near(a, b):
            beside[a].append(b)
            beside[b].append(a)
    form = {}
    for w, others in beside.items():
        best = min(others, key=lambda o: (-known[o], o), default=None)
        form[w] = best if best and known[best] >= 2 * known[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    expected = {(w, form[w], root(w), n, len(beside[w]), known.get(form[w])) for w, n in known.items()}
    for part_words in (100_000, 1):
        monkeypatch.setattr(spelling, "PART_WORDS", part_words)
        got = [tuple(r) for r in spelling_variants(docs).collect()]
        assert len(got) == len(expected) and set(got) == expected
    assert spelling_variants(docs.limit(0)).count() == 0


def test_sequences_follow_the_training_order(spark, scratch):
    rng = random.Random(7)
    rows = [(i, "word " * int(rng.paretovariate(1.1)), i / 3000) for i in range(3000)]
    spark.createDataFrame(rows, "doc_id long, text string, due double").repartitionByRange(9, "due").sortWithinPartitions("due").drop("due").write.parquet(f"{scratch}/mix")
    docs = spark.read.parquet(f"{scratch}/mix")
    in_order = in_stored_order(docs)
    assert all(abs(r.position - r.doc_id / 3000) < 1e-9 for r in in_order.collect())
    plain = packed_texts(docs, capacity=64)
    ordered = packed_texts(in_order, capacity=64, position=in_order["position"])
    sequences = lambda packed: packed.select("sequence_id").distinct().count()
    assert sequences(ordered) == sequences(plain)  # keeping the order costs no sequence
    assert ordered.select(F.corr("doc_id", "sequence_id")).first()[0] > 0.95
    assert ordered.count() == plain.count()
    for _, pieces in itertools.groupby(ordered.orderBy("sequence_id", "offset").collect(), key=lambda r: r.sequence_id):
        end = 0
        for p in pieces:
            assert p.offset == end
            end += p.length
        assert end <= 64

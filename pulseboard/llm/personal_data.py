"""Personal data and the terms that give it away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.
These values are the protected entities. Words that keep turning up beside one
of them are measured by information content: a term discloses an entity by the
share of the entity's information, log(1 / p(entity)), that knowing the term
supplies, 1 - log(1 / p(entity | term)) / log(1 / p(entity)). Terms above a
threshold are treated as personal data wherever they occur.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseboard.llm.stored import stored
from pulseboard.llm.worker_memory import lean

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
#: Words on each side of an entity that may disclose it.
WINDOW = 8
#: Characters on each side that tell one place of an entity from another.
STRETCH = 400
#: Share of an entity's information that a term may supply.
THRESHOLD = 0.8
#: Different places in which term and entity must have met.
LEAST_MEETINGS = 3
#: Terms that one pass over the texts looks for; more take more passes.
TERMS_AT_ONCE = 500_000

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGIT = re.compile(r"[0-9]")
# A run of digits is tried from its first digit only: what fails there fails further on.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"[^\W\d_]{3,}")

Span = tuple[str, int, int]
SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    """Whether a digit string passes the payment-card checksum."""
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        m = _DOMAIN.match(text, at) if start < at else None
        if m:
            yield "email", start, m.end()
        done = m.end() if m else at + 1
        at = text.find("@", done)


def entity_spans(text: str) -> list[Span]:
    """(kind, start, end) of all personal data, by kind and then by start."""
    spans = list(_emails(text)) if "@" in text else []
    if not _DIGIT.search(text):
        return spans
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return spans


def _key(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(entity, place, terms) for the words around each entity.

    ``place`` is the smallest hash of two words in a row in a wider stretch
    around it. Copies of a text share it, also after a few edits; different
    texts that end in the same signature mostly do not.
    """
    for batch in batches:
        rows = []
        for text in batch.column("text"):
            text = text.as_py() or ""
            for kind, start, end in entity_spans(text):
                reach = 40 * WINDOW  # characters that hold the window's words
                before = _WORD.findall(text, max(0, start - reach), start)[-WINDOW:]
                after = _WORD.findall(text, end, end + reach)[:WINDOW]
                entity = _key(kind + text[start:end])
                stretch = _WORD.findall(text, max(0, start - STRETCH), start) + _WORD.findall(text, end, end + STRETCH)
                place = min((zlib.crc32(f"{a} {b}".encode("utf-8", "surrogatepass")) for a, b in zip(stretch, stretch[1:])), default=0)
                rows.append((entity, place, list({w.lower() for w in before + after})))
        columns = zip(*rows) if rows else [()] * 3
        types = [pa.int64(), pa.int64(), pa.list_(pa.string())]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["entity", "place", "terms"])


def _occurrences(terms: frozenset[str]):
    """How often each term occurs in a partition, and all words together as the empty term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = dict.fromkeys(["", *terms], 0)
        for batch in batches:
            for text in batch.column("text"):
                words = _WORD.findall((text.as_py() or "").lower())
                counts[""] += len(words)
                for w in filter(terms.__contains__, words):
                    counts[w] += 1
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["term", "n"])

    return run


def disclosing_terms(texts: DataFrame, threshold: float = THRESHOLD, least_meetings: int = LEAST_MEETINGS) -> DataFrame:
    """(term, disclosure) of the words in ``texts`` (text) that give an entity away.

    Copies of one text are no evidence: a term must have met the entity in
    ``least_meetings`` different places. Around an entity with many mentions
    rare words gather by chance; a term must have met it more often than that.
    """
    places = stored(
        texts.mapInArrow(lean(_surroundings), "entity long, place long, terms array<string>")
        .select("entity", "place", F.explode("terms").alias("term"))
        .groupBy("entity", "place", "term")
        .agg(F.count("*").alias("copies")),
        "words-by-place",
    )
    met = places.groupBy("entity", "term").agg(F.sum("copies").alias("together"), F.count("*").alias("places"))
    pairs = stored(met.where(F.col("places") >= least_meetings), "terms-by-entity")
    candidates = stored(pairs.select("term").distinct(), "candidate-terms")
    counted = None
    for terms in _blocks(candidates):
        part = texts.mapInArrow(lean(_occurrences(terms)), "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))
        counted = part if counted is None else counted.union(part)
    if counted is None:
        return pairs.select("term", F.lit(0.0).alias("disclosure"))
    counted = stored(counted, "term-counts")
    total = counted.where("term = ''").agg(F.max("n")).first()[0]
    # An entity's own frequency: the most often that any of its terms met it.
    often = pairs.groupBy("entity").agg(F.max("together").alias("seen"))
    known = F.log(F.lit(float(total)) / F.col("seen"))
    around = places.groupBy("entity").agg(F.sum("copies").alias("around"))
    # Chernoff's bound on meeting this often by chance, at a level that chance reaches about once in all pairs.
    excess = F.log(F.col("together") * float(total) / (F.col("n") * F.col("around")))
    beyond_chance = F.col("places") * (excess - 1 + F.exp(-excess)) >= math.log(max(pairs.count(), 1))
    return (
        pairs.join(often, "entity")
        .join(around, "entity")
        .join(counted, "term")
        .where((excess > 0) & beyond_chance)
        .withColumn("disclosure", 1 - F.log(F.col("n") / F.least("together", "n")) / known)
        .groupBy("term")
        .agg(F.max("disclosure").alias("disclosure"))
        .where(F.col("disclosure") >= threshold)
    )


def _blocks(terms: DataFrame) -> Iterator[frozenset[str]]:
    """The terms in sets of about ``TERMS_AT_ONCE``, by their hash."""
    blocks = math.ceil(terms.count() / TERMS_AT_ONCE)
    for k in range(blocks):
        yield frozenset(r.term for r in terms.where(F.pmod(F.xxhash64("term"), F.lit(blocks)) == k).collect())


def _find_spans(terms: frozenset[str], first: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found = []
            known = None if first else batch.column("spans").to_pylist()
            for i, text in enumerate(batch.column("text")):
                text = text.as_py() or ""
                spans = entity_spans(text) if first else [(s["kind"], s["start"], s["end"]) for s in known[i]]
                if terms:
                    spans += [(TERM, *m.span()) for m in _WORD.finditer(text) if m[0].lower() in terms]
                found.append([{"kind": k, "start": a, "end": b} for k, a, b in spans])
            rest = batch if first else batch.drop_columns(["spans"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(found, kind)], [*rest.schema.names, "spans"])

    return run


def personal_spans(docs: DataFrame, **limits) -> DataFrame:
    """(row, text, spans) for every row of ``docs``; ``row`` is the whole input row.

    Spans are (kind, start, end) in code points, end exclusive, by kind and
    start. Null and empty texts have none. Spans of different kinds may
    overlap. Repeated rows stay; an empty table gives no rows.
    """
    text = F.col("text").cast("string").alias("text")
    terms = stored(disclosing_terms(docs.select(text), **limits).select("term"), "disclosing-terms")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs["text"].cast("string").alias("text"))
    schema = T.StructType([*rows.schema.fields, T.StructField("spans", SPANS)])
    blocks = list(_blocks(terms)) or [frozenset()]
    for k, block in enumerate(blocks):
        rows = rows.mapInArrow(lean(_find_spans(block, k == 0)), schema)
    return rows


def redact(text: str, spans: list[Span]) -> str:
    """Replace each span by its kind in brackets; overlapping spans become one."""
    out, done = [], 0
    for start, end, kind in sorted((a, b, k) for k, a, b in spans):
        if start >= done:
            out += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join(out) + text[done:]


def _redacted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [
            redact(t.as_py(), [(s["kind"], s["start"], s["end"]) for s in spans.as_py()]) if len(spans) else t.as_py()
            for t, spans in zip(batch.column("text"), batch.column("spans"))
        ]
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])


def without_personal_data(docs: DataFrame, **limits) -> DataFrame:
    """``docs`` with personal data and disclosing terms replaced by their kind; ``n_chars`` counted anew."""
    found = personal_spans(docs, **limits)
    clean = found.mapInArrow(lean(_redacted), found.drop("spans").schema)
    new = {"text": F.col("text"), "n_chars": F.coalesce(F.length("text"), F.lit(0)).cast("long")}
    return clean.select(*[new[c].alias(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns])

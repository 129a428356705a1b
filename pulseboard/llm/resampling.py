"""Draw documents that look like a target corpus, by importance weights.

1. Words (or short runs of words) are hashed into a fixed number of buckets and
   counted over the whole corpus and the whole target. A bucket's gain is how
   much likelier the target makes it, in thousandths of a natural logarithm.
2. A document's weight is the sum of its features' gains, looked up in an
   array. Gumbel noise from a hash of its id turns the highest scores into a
   draw without replacement whose odds follow the weights.
3. The score where the draw ends is found without sorting all scores: a
   quantile sketch brackets it, exact counts outside the bracket confirm or
   widen it, and only the rows inside are sorted.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.numbered import numbered
from pulseboard.llm.stored import stored

BUCKETS = 10_000
LEAST_WORDS = 20
DRAWN_PERCENT = 10
SEED = 2024
#: Relative rank error of the quantile sketch.
SKETCH_ERROR = 0.001

#: Letters and digits; every byte from 0x80 on belongs to a letter outside ASCII.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


class FeatureBuckets(dict):
    """Bucket of each feature (UTF-8 bytes), remembered up to a number of short features."""

    def __init__(self, buckets: int, most: int = 200_000):
        super().__init__()
        self.buckets, self.most = buckets, most

    def __missing__(self, feature: bytes) -> int:
        bucket = zlib.crc32(feature) % self.buckets
        if len(self) < self.most and len(feature) <= 64:
            self[feature] = bucket
        return bucket

    def of(self, text: str | None, longest: int) -> tuple[int, np.ndarray]:
        """(words, bucket of every run of up to ``longest`` words) of a text; A-Z count as a-z."""
        words = _WORD.findall((text or "").encode().lower())
        found = list(map(self.__getitem__, words))
        for size in range(2, longest + 1):
            found += [self[b" ".join(words[k : k + size])] for k in range(len(words) - size + 1)]
        return len(words), np.array(found, np.int64)


def _count_buckets(buckets: int, longest: int):
    """(bucket, n) of one partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = FeatureBuckets(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                counts += np.bincount(known.of(text.as_py(), longest)[1], minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    return run


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest: int = 1) -> np.ndarray:
    """How many features of all ``texts`` (text) fall into each bucket."""
    rows = texts.select("text").mapInArrow(_count_buckets(buckets, longest), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for r in rows.collect():  # one row a bucket
        out[r.bucket] = r.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log-likelihood gain of each bucket under the target, in thousandths rounded down, each count raised by one."""
    all_corpus, all_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    odds = [((t + 1) * all_corpus) / ((s + 1) * all_target) for s, t in zip(corpus.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(x)) for x in odds], np.int64)


def _weights(gains: np.ndarray, longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = FeatureBuckets(len(gains))
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                words, found = known.of(text.as_py(), longest)
                rows.append((words, len(found), int(gains[found].sum())))
            columns = zip(*rows) if rows else [()] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(c, pa.int64()) for c in columns]], ["doc_id", "n_words", "n_features", "weight"]
            )

    return run


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, from a hash of the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def _bracket(scores: DataFrame, draw: int, rows: int, error: float) -> tuple[int | None, int | None, int]:
    """(low, high, rows above high): scores between which the ``draw``-th highest lies; None is open."""
    reach = 2 * error
    while True:
        at = 1 - draw / rows
        low, high = scores.select(
            F.percentile_approx("score", [max(at - reach, 0.0), min(at + reach, 1.0)], int(1 / error)).alias("cuts")
        ).first().cuts
        low, high = (None if at <= reach else low), (None if at + reach >= 1 else high)
        above = F.lit(False) if high is None else F.col("score") > high
        inside = ~above & (F.lit(True) if low is None else F.col("score") >= low)
        n = scores.agg(F.count_if(above).alias("above"), F.count_if(inside).alias("inside")).first()
        if n.above < draw <= n.above + n.inside:
            return low, high, n.above
        reach *= 4


def resampled(
    docs: DataFrame,
    target: DataFrame,
    buckets: int = BUCKETS,
    longest: int = 1,
    least_words: int = LEAST_WORDS,
    percent: int = DRAWN_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """(doc_id, n_features, weight, score, drawn) for every row of ``docs``.

    ``drawn`` marks the ``percent`` % (rounded down) of the documents with at
    least ``least_words`` words that score highest; equal scores go to the
    smaller ``doc_id``, a null one last. A null or empty text has no features
    and weight 0. Repeated rows are documents of their own. Long texts are
    read whole. Without a target text every document is weighed against even
    odds. Only ``doc_id`` and ``text`` of both tables are read.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    gains = bucket_gains(bucket_counts(texts, buckets, longest), bucket_counts(target.select(F.col("text").cast("string")), buckets, longest))
    scored = stored(
        texts.mapInArrow(_weights(gains, longest), "doc_id long, n_words long, n_features long, weight long")
        .withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
        .withColumn("row", F.monotonically_increasing_id()),  # tells repeated rows apart
        "scored-texts",
    )
    fit = scored.where(F.col("n_words") >= least_words)
    rows = fit.count()
    draw = rows * percent // 100
    out = ["doc_id", "n_features", "weight", "score"]
    if not draw:
        return scored.select(*out, F.lit(False).alias("drawn"))
    low, high, above = _bracket(fit, draw, rows, SKETCH_ERROR)
    inside = fit
    if low is not None:
        inside = inside.where(F.col("score") >= low)
    if high is not None:
        inside = inside.where(F.col("score") <= high)
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last(), F.col("row").asc()]
    last = numbered(inside.select("score", "doc_id", "row"), order, "scores-near-cutoff").where(F.col("number") == draw - above).first()
    earlier = F.col("doc_id").isNotNull() if last.doc_id is None else F.coalesce(F.col("doc_id") < last.doc_id, F.lit(False))
    same = F.col("doc_id").eqNullSafe(F.lit(last.doc_id)) & (F.col("row") <= last.row)
    drawn = (F.col("score") > last.score) | ((F.col("score") == last.score) & (earlier | same))
    return scored.select(*out, (drawn & (F.col("n_words") >= least_words)).alias("drawn"))


def draw_order(found: DataFrame) -> DataFrame:
    """The result of :func:`resampled` with ``rank`` in place of ``drawn``: 1, 2, 3 ... by falling score, null if not drawn."""
    found = stored(found, "draw")
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    ranked = numbered(found.where("drawn").drop("drawn"), order, "drawn-texts").withColumnRenamed("number", "rank")
    return ranked.unionByName(found.where(~F.col("drawn")).drop("drawn").withColumn("rank", F.lit(None).cast("long")))

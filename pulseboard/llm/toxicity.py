"""Toxicity from two discounted word models that share their backoff.

One model is counted on toxic texts, one on ordinary texts. An expression (a word, or two words in a row) counts by the
number of texts that use it, not by how often one text repeats it. A discount
on every count goes to the backoff, which is common to both models: the word's
frequency in the whole corpus. Expressions whose counts tell the classes apart
no better than chance give all their weight to the backoff. How clearly they
must tell is chosen on labelled texts that the models have not seen: where
insults are many and rare, words of a few toxic texts count; where chance
differences of rare words would drown the insults, they don't.

A text's score is the log-likelihood ratio of its words divided by their
number, put on a scale of 0 to 1 by a logistic curve that is fitted on
labelled texts the models have not seen.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.stored import stored
from pulseboard.llm.word_arrays import Words, mix, small_slices, words_of

FOLDS = 5
#: Labelled texts of each class that the models are fitted on, at most.
MOST_TRAINING_TEXTS = 6_000
#: Likelihood-ratio gains from which an expression may tell the classes apart; unseen texts choose among them.
GAINS = (8.0, 12.0, 18.0, 27.0, 40.0, 60.0, 90.0, 135.0)
DISCOUNT = 0.75

_SECOND = np.uint64(0xD1B54A32D192ED03)


def fold(doc_id: Column) -> Column:
    """The fold of a document; fold 0 is held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS, F.lit(0)).cast("int")


def _expressions(words: Words) -> np.ndarray:
    """For every word the hash of it and the word before; 0 at the start of a text."""
    h = words.hashes
    pairs = np.zeros(len(h), np.uint64)
    pairs[1:] = mix(h[:-1] * _SECOND + h[1:])
    starts = words.first[:-1]
    pairs[starts[starts < len(h)]] = 0
    return pairs


def _count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(expression, its last word, toxic texts, ordinary texts) for runs of texts."""
    for batch in batches:
        for rows in small_slices(batch, "text", 8 << 20):
            words = words_of(rows.column("text"))
            owner = np.repeat(np.arange(rows.num_rows), np.diff(words.first))
            toxic = rows.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
            for keys in (words.hashes, _expressions(words)):
                order = np.lexsort((owner, keys))
                k, o = keys[order], owner[order]
                once = np.ones(len(k), bool)
                once[1:] = (k[1:] != k[:-1]) | (o[1:] != o[:-1])
                once &= k != 0
                k, o, last = k[once], o[once], words.hashes[order][once]
                if not len(k):
                    continue
                begin = np.flatnonzero(np.concatenate([[True], k[1:] != k[:-1]]))
                bad = np.add.reduceat(toxic[o].astype(np.int64), begin)
                total = np.diff(np.append(begin, len(k)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(k[begin].view(np.int64)), pa.array(last[begin].view(np.int64)), pa.array(bad), pa.array(total - bad)],
                    ["expression", "word", "toxic", "plain"],
                )


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place, whether it is there) of keys in a sorted table that is not empty."""
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


def _count_known(known: np.ndarray):
    """How often the known words occur in a partition, and all words together as hash 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, total = np.zeros(len(known), np.int64), 0
        for batch in batches:
            for rows in small_slices(batch, "text"):
                h = words_of(rows.column("text")).hashes
                at, there = _find(known, h)
                counts += np.bincount(at[there], minlength=len(counts))
                total += len(h)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(known, np.uint64(0)).view(np.int64)), pa.array(np.append(counts, total))], ["word", "n"]
        )

    return run


@dataclass
class WordModel:
    """Log-likelihood ratios, toxic over ordinary, of the expressions that tell, and how clearly they do."""

    keys: np.ndarray
    ratio: np.ndarray
    gain: np.ndarray

    def from_gain(self, least: float) -> WordModel:
        """The model of the expressions that tell at least this clearly."""
        kept = self.gain >= least
        return WordModel(self.keys[kept], self.ratio[kept], self.gain[kept])

    def mean_ratio(self, words: Words) -> np.ndarray:
        """The length-normalised log-likelihood ratio of each text; 0 without words."""
        value = np.zeros(len(words.hashes) + 1)
        if len(self.keys):
            at, there = _find(self.keys, words.hashes)
            value[1:][there] = self.ratio[at[there]]
            at, there = _find(self.keys, _expressions(words))  # two known words outweigh the last alone
            value[1:][there] = self.ratio[at[there]]
        sums = np.cumsum(value)
        return (sums[words.first[1:]] - sums[words.first[:-1]]) / np.maximum(np.diff(words.first), 1)


def fit_word_model(texts: DataFrame, corpus: DataFrame) -> WordModel:
    """Count both models on ``texts`` (text, toxic) and the shared backoff on all of ``corpus`` (text)."""
    counts = stored(
        texts.mapInArrow(_count_texts, "expression long, word long, toxic long, plain long")
        .groupBy("expression", "word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("plain").alias("plain")),
        "expressions",
    )
    size = counts.agg(F.sum("toxic").alias("toxic"), F.sum("plain").alias("plain")).first()
    if not size.toxic or not size.plain:
        return WordModel(np.zeros(0, np.uint64), np.zeros(0), np.zeros(0))
    both = F.col("toxic") + F.col("plain")
    part = lambda c, n: F.when(F.col(c) > 0, F.col(c) * F.log(F.col(c) * (size.toxic + size.plain) / (both * n))).otherwise(0.0)
    gain = 2 * (part("toxic", size.toxic) + part("plain", size.plain))
    telling = counts.withColumn("gain", gain).where(F.col("gain") >= GAINS[0]).toPandas()
    if not len(telling):
        return WordModel(np.zeros(0, np.uint64), np.zeros(0), np.zeros(0))
    known = np.unique(telling["word"].to_numpy(np.int64).view(np.uint64))
    everywhere = corpus.mapInArrow(_count_known(known), "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    hashes, n = everywhere["word"].to_numpy(np.int64).view(np.uint64), everywhere["n"].to_numpy(np.float64)
    at, there = _find(known, hashes)
    shared = np.ones(len(known))
    shared[at[there]] = np.maximum(n[there], 1)
    shared /= max(n[hashes == 0].sum(), 1)

    backoff = shared[_find(known, telling["word"].to_numpy(np.int64).view(np.uint64))[0]]
    chance = {}
    for c in ("toxic", "plain"):
        left = np.maximum(telling[c].to_numpy(np.float64) - DISCOUNT, 0)
        chance[c] = left / size[c] + (1 - left.sum() / size[c]) * backoff
    keys = telling["expression"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return WordModel(keys[order], np.log(chance["toxic"] / chance["plain"])[order], telling["gain"].to_numpy(np.float64)[order])


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> tuple[float, float]:
    """(intercept, slope) of a logistic curve by Newton steps; (0, 1) if one class is missing."""
    if not len(y) or y.min() == y.max():
        return 0.0, 1.0
    mean, spread = float(x.mean()), float(x.std()) or 1.0
    z = np.column_stack([np.ones(len(x)), (x - mean) / spread])
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(z @ beta, -30, 30)))
        hessian = (z * (p * (1 - p))[:, None]).T @ z + ridge * len(y) * np.eye(2)
        step = np.linalg.solve(hessian, z.T @ (y - p) - ridge * len(y) * beta)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0] - beta[1] * mean / spread), float(beta[1] / spread)


def _ratios(*models: WordModel):
    """A column ``ratio`` in place of the text, or ``ratio0``, ``ratio1`` ... for several models."""
    names = ["ratio"] if len(models) == 1 else [f"ratio{i}" for i in range(len(models))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in small_slices(batch, "text"):
                words = words_of(rows.column("text"))
                rest = rows.drop_columns(["text"])
                yield pa.RecordBatch.from_arrays([*rest.columns, *(pa.array(m.mean_ratio(words)) for m in models)], [*rest.schema.names, *names])

    return run


def choose_scale(model: WordModel, texts: DataFrame) -> tuple[WordModel, float, float]:
    """(model, intercept, slope) of the least gain whose logistic curve fits ``texts`` (text, toxic) best."""
    models = [model.from_gain(g) for g in GAINS]
    columns = "toxic long, " + ", ".join(f"ratio{i} double" for i in range(len(models)))
    seen = texts.mapInArrow(_ratios(*models), columns).toPandas()
    toxic = seen["toxic"].to_numpy(np.float64)
    fits = []
    for i, m in enumerate(models):
        ratio = seen[f"ratio{i}"].to_numpy(np.float64)
        intercept, slope = fit_logistic(ratio, toxic)
        loss = np.logaddexp(0, (1 - 2 * toxic) * (intercept + slope * ratio)).sum()
        fits.append((loss, i, m, intercept, slope))
    return min(fits, key=lambda f: f[:2])[2:]


def toxicity_scores(docs: DataFrame, labels: DataFrame, most_texts: int = MOST_TRAINING_TEXTS) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs``.

    Learns from ``labels`` (doc_id, toxic) outside fold 0: folds 1 to 3 count
    the models, on at most ``most_texts`` texts of each class; fold 4 chooses
    how clearly an expression must tell and fits the scale. A document with
    differing labels counts as toxic; null labels are left out. Only the text
    decides a score. A null or empty text scores as one whose words say
    nothing; without usable labels every score is 0.5.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    marks = (
        labels.where("toxic is not null and doc_id is not null")
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max("toxic").cast("long").alias("toxic"))
        .withColumn("fold", fold(F.col("doc_id")))
        .where("fold > 0")
    )
    in_order = lambda value: marks.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id")
    toxic = stored(in_order(1).limit(most_texts), "toxic-labels")
    ordinary = in_order(0).limit(most_texts)
    scale = marks.where("fold = 4").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_texts)
    chosen = toxic.union(ordinary).where("fold < 4").union(scale)
    sample = stored(texts.join(F.broadcast(chosen), "doc_id"), "labelled-texts")
    model = fit_word_model(sample.where("fold < 4").select("text", "toxic"), texts.select("text"))
    model, intercept, slope = choose_scale(model, sample.where("fold = 4").select("text", "toxic"))
    score = 1 / (1 + F.exp(-(F.lit(intercept) + F.lit(slope) * F.col("ratio"))))
    return (
        texts.mapInArrow(_ratios(model), "doc_id long, ratio double")
        .select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), score.alias("score"))
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    )

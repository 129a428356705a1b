"""Mix sources to target shares along a time-varying curriculum.

Each source has a share of the whole training run and a curve that says how
its weight changes while training goes on. The integral of the curve is the
source's cumulative demand for words; inverting it at a document's place in
its source gives the moment at which the document is due. Sorting by that
moment yields the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.llm.stored import stored

#: Weights of the sources in code-point order of their names, repeating.
WEIGHTS = (3.0, 1.0, 2.0)
#: Words to take, as a multiple of all words.
TOTAL = 1.5
#: No source gives more than this multiple of its own words.
MOST_PASSES = 2
#: Relative weight at equally spaced moments from start to end, by source in turn.
CURVES = ((1.5, 1.0, 0.5), (0.5, 1.0, 1.5), (1.0, 1.0, 1.0))
#: Documents of one source that are put in order in one task, on average.
BUCKET_ROWS = 50_000
#: Runs that a bucket's hashes are cut into, and documents for each slice of the training run.
RUNS = 50
SLICE_ROWS = 5_000
#: Runs that are looked up by broadcast (about 100 bytes each); more are joined by shuffle.
BROADCAST_RUNS = 1_000_000

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Runs of characters other than space and tab to carriage return; null: 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, total: float = TOTAL, most: float = MOST_PASSES) -> DataFrame:
    """Add ``place`` (rank of the source) and ``target`` to (source, source_size).

    Sources share ``total`` times all words by weight. A source stops at
    ``most`` times its size, and the rest is shared by weight among the others.
    Works on one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.orderBy("ratio", "place")
    everyone = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    # With the sources that fill up first set aside, the rest take `level` words for each unit of weight.
    return (
        sizes.withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("weight", weight)
        .withColumn("most", most * F.col("source_size"))
        .withColumn("ratio", F.col("most") / F.col("weight"))
        .withColumn("open_weight", F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("filled", F.sum("most").over(by_ratio) - F.col("most"))
        .withColumn("demand", total * F.sum("source_size").over(everyone))
        .withColumn("level", F.max((F.col("demand") - F.col("filled")) / F.col("open_weight")).over(everyone))
        .select("source", "source_size", "place", F.least("most", F.col("weight") * F.col("level")).cast("double").alias("target"))
    )


def due_moment(share: Column, place: Column, curves=CURVES) -> Column:
    """When (0 to 1) a source's cumulative demand reaches ``share`` of its target.

    The weight is linear between the moments of its curve, so demand is
    quadratic there and is inverted in closed form.
    """
    out = F.lit(None).cast("double")
    for c, curve in enumerate(curves):
        step = 1 / (len(curve) - 1)
        areas = [(a + b) / 2 * step for a, b in zip(curve, curve[1:])]
        moment = F.lit(1.0)
        done = sum(areas)
        for k in reversed(range(len(areas))):
            done -= areas[k]
            begin, slope = curve[k], (curve[k + 1] - curve[k]) / step
            need = F.greatest(share * sum(areas) - done, F.lit(0.0))
            root = F.sqrt(F.greatest(begin * begin + 2 * slope * need, F.lit(0.0)))
            inside = k * step + 2 * need / F.greatest(begin + root, F.lit(1e-12))
            moment = F.when(share * sum(areas) < done + areas[k], inside).otherwise(moment)
        out = F.when(place % len(curves) == c, moment).otherwise(out)
    return F.least(out, F.lit(1.0))


def _order_key(docs: DataFrame) -> Column:
    return F.xxhash64(docs["doc_id"].cast("long"), docs["text"].cast("string"))


def _planned(rows: DataFrame, light: DataFrame, **shares) -> DataFrame:
    """Add the source's figures, ``taken`` and ``moments`` to rows with (doc_id, source, size, mix_key).

    ``light`` holds the same four columns for all documents. A running sum per
    source places each document; it is made from sums of hash buckets, so a
    source with most of the rows is still worked on by many tasks.
    """
    buckets = max(1, light.count() // BUCKET_ROWS)
    bucket = F.pmod("mix_key", F.lit(buckets)).alias("bucket")
    parts = light.groupBy("source", bucket).agg(F.sum("size").alias("size"))
    order = Window.partitionBy("source").orderBy("bucket")
    targets = source_targets(parts.groupBy("source").agg(F.sum("size").alias("source_size")), **shares)
    places = (
        parts.withColumn("ahead", F.sum("size").over(order) - F.col("size"))
        .select(F.col("source").alias("of"), F.col("bucket").alias("part"), "ahead")
        .join(targets, F.col("of").eqNullSafe(F.col("source")))
        .drop("source")
    )
    within = Window.partitionBy("source", "bucket").orderBy("mix_key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        rows.withColumn("bucket", bucket)
        .withColumn("begin", F.sum("size").over(within) - F.col("size"))
        .join(places, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("part")))
        .withColumn("begin", F.col("begin") + F.col("ahead"))
    )
    # A pass over the source starts where the last one ended; a copy counts if most of it is due.
    starts = F.array(*[F.col("begin") + k * F.col("source_size") for k in range(MOST_PASSES)])
    due = F.filter(starts, lambda s: s + F.col("size") / 2 < F.col("target"))
    return (
        placed.withColumn("starts", due)
        .withColumn("taken", F.size("starts") * F.col("size"))
        .withColumn("moments", F.transform("starts", lambda s: due_moment(s / F.col("target"), F.col("place"))))
    )


def mix_plan(docs: DataFrame, **shares) -> DataFrame:
    """(doc_id, size, source_size, target, taken, moments) for every row of ``docs``.

    ``size`` counts words (null text: 0), ``taken`` the words that the mix
    takes from the document, whole copies only, ``moments`` when each copy is
    due between 0 and 1. A null source is a source of its own. Repeated rows
    are documents of their own. Ties in the hash order are rows with the same
    id, text and size, whose results can be exchanged. An empty table gives no
    rows. Only ``doc_id``, ``source`` and ``text`` are read.
    """
    light = stored(
        docs.select(
            F.col("doc_id").cast("long"), F.col("source").cast("string"), word_count(docs["text"].cast("string")).alias("size"), _order_key(docs).alias("mix_key")
        ),
        "document-sizes",
    )
    planned = _planned(light, light, **shares)
    return planned.select("doc_id", "size", "source_size", "target", F.col("taken").cast("long").alias("taken"), "moments")


def _slices(light: DataFrame, count: int, **shares) -> DataFrame:
    """For each run of a source's hash order: its figures, and the slices of the training run that its copies can fall into.

    A run holds few documents, so its begin and end tell the slice of nearly
    all of them. Where a slice ends inside a run, the run is named for both.
    """
    order = Window.partitionBy("source").orderBy("bucket", "run")
    parts = light.groupBy("source", *_run(count)).agg(F.sum("size").alias("words"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("words").alias("source_size")), **shares)
    runs = (
        parts.withColumn("ahead", F.sum("words").over(order) - F.col("words"))
        .withColumnRenamed("source", "of")
        .join(targets, F.col("of").eqNullSafe(F.col("source")))
        .drop("source")
    )
    last = _slice_count(count) - 1
    slice_at = lambda words, margin: F.greatest(
        F.lit(0), F.least(F.lit(last), F.floor((due_moment(words / F.col("target"), F.col("place")) + margin) * (last + 1)).cast("int"))
    )
    copies = []
    for k in range(MOST_PASSES):
        begin = F.col("ahead") + k * F.col("source_size")
        reached = F.sequence(slice_at(begin, -1e-9), slice_at(begin + F.col("words"), 1e-9))
        copies.append(F.when(begin < F.col("target"), F.arrays_zip(F.array_repeat(F.lit(k), F.size(reached)).alias("copy"), reached.alias("slice"))))
    return runs.withColumn("copies", F.flatten(F.filter(F.array(*copies), lambda c: c.isNotNull()))).drop("words")


def _slice_count(count: int) -> int:
    return max(1, count // SLICE_ROWS)


def _run(count: int) -> list[Column]:
    """The hash bucket of a document, and the run within it: a range of hashes."""
    share = F.col("mix_key").cast("double") / 2.0**64 + 0.5
    return [F.pmod("mix_key", F.lit(max(1, count // BUCKET_ROWS))).alias("bucket"), F.least(F.floor(share * RUNS), F.lit(RUNS - 1)).cast("int").alias("run")]


def mixed_documents(docs: DataFrame, **shares) -> DataFrame:
    """The mix itself: rows of ``docs`` in training order, repeated as often as they are taken.

    Texts are moved between tasks once: each copy goes straight to its slice
    of the training run, where its exact moment is worked out.
    """
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    keyed = docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"), word_count(docs["text"].cast("string")).alias("size"), _order_key(docs).alias("mix_key"), row
    )
    light = stored(keyed.drop("row"), "document-sizes")
    count = light.count()
    runs = stored(_slices(light, count, **shares), "mix-runs")
    if runs.count() <= BROADCAST_RUNS:
        runs = F.broadcast(runs)
    bucket, run = _run(count)
    of_run = F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("in_bucket")) & (F.col("run") == F.col("in_run"))
    before = Window.partitionBy("slice", "copy", "source", "bucket", "run").orderBy("mix_key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    slices = _slice_count(count)
    return (
        keyed.select("*", bucket.alias("in_bucket"), run.alias("in_run"))
        .join(runs, of_run)
        .select("*", F.inline("copies"))
        .drop("copies", "of", "in_bucket", "in_run")
        .repartitionByRange("slice")
        .withColumn("begin", F.sum("size").over(before) - F.col("size") + F.col("ahead") + F.col("copy") * F.col("source_size"))
        .where(F.col("begin") + F.col("size") / 2 < F.col("target"))
        .withColumn("moment", due_moment(F.col("begin") / F.col("target"), F.col("place")))
        .where(F.least(F.floor(F.col("moment") * slices), F.lit(slices - 1)) == F.col("slice"))
        .sortWithinPartitions("moment", "mix_key")
        .select("row.*")
    )

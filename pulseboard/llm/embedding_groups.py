"""Near-duplicate embeddings by Euclidean locality-sensitive hashing.

Each table projects a normalised vector on a few random directions, shifts the
results and cuts them into steps of equal width (a p-stable hash). Vectors
that agree on all steps of a table meet in a bucket, where their cosine is
computed exactly. The number of tables follows from the recall that a pair
just at the threshold must have.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.components import connected_components
from pulseboard.llm.stored import stored
from pulseboard.llm.word_arrays import mix

COSINE = 0.9
#: Chance to find a pair whose cosine is exactly at the threshold.
RECALL = 0.995
#: Width of a step, and directions in each table.
WIDTH = 2.0
DIRECTIONS = 8
#: Vectors of one bucket that one task compares at a time; larger buckets are split into blocks that all meet.
BLOCK = 1_000


def agreement(distance: float, width: float) -> float:
    """Chance that one p-stable hash puts two vectors at this distance into one step."""
    r = width / distance
    tail = 0.5 * math.erfc(r / math.sqrt(2))
    return 1 - 2 * tail - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


def tables_needed(cosine: float = COSINE, recall: float = RECALL) -> int:
    """Tables that find a pair at the threshold with the wanted recall."""
    one = agreement(math.sqrt(2 - 2 * cosine), WIDTH) ** DIRECTIONS
    return math.ceil(math.log(1 - recall) / math.log(1 - one))


def _usable(vectors: pa.Array) -> list[bytes | None]:
    """Each vector as packed doubles; None if null, zero or not finite throughout."""
    out = []
    for v in vectors:
        x = None
        if v.is_valid and len(v.values) and not v.values.null_count:
            x = v.values.to_numpy(zero_copy_only=False).astype(np.float64)
            x = x.tobytes() if np.isfinite(x).all() and x.any() else None
        out.append(x)
    return out


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_usable(batch.column(1)), pa.binary())], ["vec_id", "vector"])


def _unit(vectors: list[bytes]) -> np.ndarray:
    x = np.frombuffer(b"".join(vectors), np.float64).reshape(len(vectors), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # keeps very large and very small numbers apart from overflow
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _buckets(tables: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = batch.column("vector").to_pylist()
            sizes = np.array([len(v) for v in packed])
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                unit = _unit([packed[i] for i in at])
                rng = np.random.default_rng(int(size))
                directions = rng.standard_normal((unit.shape[1], tables * DIRECTIONS))
                steps = np.floor((unit @ directions + rng.uniform(0, WIDTH, tables * DIRECTIONS)) / WIDTH)
                steps = steps.astype(np.int64).view(np.uint64).reshape(len(at), tables, DIRECTIONS)
                code = np.tile(mix(np.arange(tables, dtype=np.uint64) + np.uint64(int(size) << 16)), (len(at), 1))
                for k in range(DIRECTIONS):
                    code = mix(code + steps[:, :, k])
                ids = batch.column("id").take(pa.array(at)).to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids, tables)), pa.array(code.ravel().view(np.int64))], ["id", "bucket"]
                )

    return run


def _close_pairs(cosine: float):
    """Pairs at or above the cosine within runs of equal (bucket, low, high) in sorted rows."""

    def compare(ids: np.ndarray, run: np.ndarray, vectors: list[bytes]) -> pa.RecordBatch:
        found = []
        sizes = np.array([len(v) for v in vectors])
        unit = np.zeros((len(ids), int(sizes.max()) // 8))
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            unit[at, : size // 8] = _unit([vectors[i] for i in at])
        at = np.arange(len(ids))
        for step in range(1, len(ids)):
            at = at[at + step < len(ids)]
            at = at[run[at] == run[at + step]]
            if not len(at):
                break
            for part in np.array_split(at, len(at) // 4096 + 1):
                close = part[np.einsum("ij,ij->i", unit[part], unit[part + step]) >= cosine]
                found.append(np.column_stack([ids[close], ids[close + step]]))
        pairs = np.concatenate(found) if found else np.zeros((0, 2), np.int64)
        return pa.RecordBatch.from_arrays([pa.array(pairs.min(axis=1)), pa.array(pairs.max(axis=1))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            keys = np.column_stack([table.column(c).to_numpy() for c in ("bucket", "low", "high")])
            new = np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)])
            last = int(np.flatnonzero(new)[-1])  # the last run may go on in the next batch
            if last:
                yield compare(table.column("id").to_numpy()[:last], np.cumsum(new)[:last], table.column("vector").to_pylist()[:last])
            held = table.slice(last)
        if held is not None and held.num_rows:
            yield compare(held.column("id").to_numpy(), np.zeros(held.num_rows), held.column("vector").to_pylist())

    return run


def similar_vector_groups(vectors: DataFrame, cosine: float = COSINE, recall: float = RECALL) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding).

    ``n_links`` counts the other rows found with a cosine of ``cosine`` or
    more, in double precision; ``component_id`` is the smallest id reachable
    over links, ``kept`` whether that is the row itself. Null and zero vectors
    and those with null or non-finite parts link with nothing, and neither do
    vectors of different lengths. Equal vectors are compared once and counted
    as often as they occur. A null id stays null and is not kept.
    """
    packed = stored(
        vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).mapInArrow(
            _packed, "vec_id long, vector binary"
        ),
        "vectors",
    )
    distinct = stored(
        packed.where("vector is not null and vec_id is not null")
        .groupBy("vector")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")),
        "distinct-vectors",
    )
    buckets = stored(distinct.select("id", "vector").mapInArrow(_buckets(tables_needed(cosine, recall)), "id long, bucket long"), "buckets")
    shared = buckets.groupBy("bucket").count().where("count > 1")
    # Block b of a bucket with n blocks meets every block: rows (b, b..n-1) and (0..b-1, b).
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    meeting = (
        buckets.join(shared, "bucket")
        .withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "id")
        .join(distinct.select("id", "vector"), "id")
    )
    links = stored(
        meeting.repartition("bucket", "low", "high")
        .sortWithinPartitions("bucket", "low", "high")
        .mapInArrow(_close_pairs(cosine), "a long, b long")
        .distinct(),
        "vector-links",
    )
    both = links.union(links.select("b", "a")).toDF("id", "other")
    counted = (
        both.join(distinct.select(F.col("id").alias("other"), "copies"), "other").groupBy("id").agg(F.sum("copies").alias("others"))
    )
    by_vector = (
        distinct.join(counted, "id", "left")
        .join(connected_components(links), "id", "left")
        .select(
            "vector",
            (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    result = packed.join(by_vector, "vector", "left").withColumn(
        "component_id", F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id"))
    )
    return result.select(
        "vec_id",
        F.when(F.col("vec_id").isNotNull(), F.coalesce("n_links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
        "component_id",
        F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)).alias("kept"),
    )

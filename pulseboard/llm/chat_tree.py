r"""Format conversations as a prefix tree of token segments.

Conversations that begin with the same turns share those turns' tokens. Each
distinct turn in its context is one node; nodes are laid out depth first, so a
parent comes before its children. A node's position ids continue from its
parent's, and it may attend to itself and to the intervals of its ancestors.

A node has an id and a parent id of fixed size, never its whole path. The layout
follows from an order of the conversations in which those that share turns are
neighbours: each node belongs to the first conversation that holds it, so each
conversation adds one unbroken run of nodes, and a node's ancestors fill a few
intervals, one for each run that its conversation passes through.

The template puts a turn between ``<turn ROLE>`` and ``</turn>``. Backslash,
``<`` and ``>`` are written ``\\``, ``\l`` and ``\g`` inside roles and texts, so no
text can open or close a turn, and every text can be read back.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pulseboard.llm.numbered import numbered
from pulseboard.llm.stored import stored

LOSS_ROLE = "assistant"
_ESCAPES = str.maketrans({"\\": "\\\\", "<": "\\l", ">": "\\g"})
_PLAIN = {"\\": "\\", "l": "<", "g": ">"}
_TURN = re.compile(r"<turn ([^<>]*)>([^<>]*)</turn>\n")

_tokenizers: dict[str, Tokenizer] = {}


def escape(text: str) -> str:
    """Write a text so that it holds no ``<`` or ``>``."""
    return text.translate(_ESCAPES)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return re.sub(r"\\(.)", lambda m: _PLAIN[m[1]], text)


def _tokenizer(path: str) -> Tokenizer:
    if path not in _tokenizers:
        _tokenizers[path] = Tokenizer.from_file(path)
        _tokenizers[path].encode_special_tokens = True
    return _tokenizers[path]


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name each turn after itself and all turns before it; rows come sorted by conversation and turn."""
    current, depth, node = object(), 0, b""
    for batch in batches:
        rows = []
        for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if conv_id != current:
                current, depth, node = conv_id, 0, b""
            parent, node = node, hashlib.blake2b(node + f"{escape(role)}>{escape(text)}".encode(), digest_size=16).digest()
            rows.append((conv_id, depth, node, parent, role, text))
            depth += 1
        types = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.string(), pa.string()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 6, types)], ["conv_id", "depth", "node", "parent", "role", "text"]
        )


def _segments(path: str):
    """Token ids of each node; the text's own tokens are the loss interval of an assistant turn."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(path)
        for batch in batches:
            roles, texts = batch.column("role").to_pylist(), batch.column("text").to_pylist()
            parts = [p for r, t in zip(roles, texts) for p in (f"<turn {escape(r)}>", escape(t), "</turn>\n")]
            ids = [e.ids for e in tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
            rows = []
            for k, role in enumerate(roles):
                head, body, tail = ids[3 * k : 3 * k + 3]
                end = len(head) + len(body) if role == LOSS_ROLE else len(head)
                rows.append((head + body + tail, len(head) + len(body) + len(tail), len(head), end))
            columns = zip(*rows) if rows else [()] * 4
            types = [pa.list_(pa.int32()), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), batch.column("parent"), batch.column("depth"), *[pa.array(c, t) for c, t in zip(columns, types)]],
                ["node", "parent", "depth", "ids", "n_tokens", "loss_start", "loss_end"],
            )

    return run


def _conversation_order(steps: DataFrame) -> DataFrame:
    """(rank, depth, node) of every distinct conversation, ranked so that shared beginnings are neighbours.

    Only the turns at which conversations part decide the order. They are never
    more than a conversation's turns.
    """
    ends = steps.groupBy("conv_id").agg(F.max_by("node", "depth").alias("leaf"))
    one_each = ends.groupBy("leaf").agg(F.min("conv_id").alias("chosen"))
    members = stored(
        steps.select("conv_id", "depth", "node", "parent").join(one_each, F.col("conv_id").eqNullSafe(F.col("chosen"))).drop("conv_id", "chosen"),
        "distinct-conversations",
    )
    parting = members.where("depth > 0").groupBy("parent").agg((F.min("node") < F.max("node")).alias("parts")).where("parts")
    choices = members.where("depth = 0").unionByName(members.where("depth > 0").join(parting.select("parent"), "parent", "left_semi"))
    keys = choices.groupBy("leaf").agg(F.sort_array(F.collect_list(F.struct("depth", "node")))["node"].alias("way"))
    lengths = members.groupBy("leaf").agg(F.max("depth").alias("last"))
    ranks = numbered(keys.join(lengths, "leaf"), [F.col("way"), F.col("last")], "conversation-order")
    return members.join(ranks.select("leaf", F.col("number").alias("rank")), "leaf").select("rank", "depth", "node")


def conversation_tree(rows: DataFrame, tokenizer: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(nodes, turns) of all conversations in ``rows`` (conv_id, turn, role, text).

    Nodes: node, parent (empty for a first turn), depth, ids, n_tokens,
    loss_start and loss_end within the node, ``offset`` of its first token in
    the whole layout, ``position`` of its first token in its conversation, and
    ``attends``, the (start, end) intervals that its ancestors fill in the
    layout. Turns: conv_id, depth and node of every turn.

    Turns are taken by number, ties by role and text; repeated rows are
    repeated turns. Null roles and texts are empty; rows without a
    conversation id form one conversation. An empty table gives no nodes.
    One task reads through a conversation, a turn at a time, whatever its length.
    ``tokenizer`` is a byte-level vocabulary file, by default
    ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    said = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    steps = stored(
        rows.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), said("role"), said("text"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(_steps, "conv_id long, depth int, node binary, parent binary, role string, text string"),
        "turn-nodes",
    )
    segments = stored(
        steps.drop("conv_id")
        .dropDuplicates(["node"])
        .mapInArrow(_segments(tokenizer), "node binary, parent binary, depth int, ids array<int>, n_tokens long, loss_start long, loss_end long"),
        "tree-segments",
    )
    order = stored(_conversation_order(steps), "ranked-turns")
    owned = order.groupBy("node").agg(F.min("rank").alias("owner")).join(segments.select("node", "depth", "n_tokens"), "node")
    # Offsets are summed per range of the layout, then over the ranges.
    laid = stored(owned.repartitionByRange("owner", "depth").withColumn("range", F.spark_partition_id()), "tree-layout")
    ranges = laid.groupBy("range").agg(F.sum("n_tokens").alias("n"))
    ahead = ranges.select("range", (F.sum("n").over(Window.orderBy("range")) - F.col("n")).alias("ahead"))
    before = Window.partitionBy("range").orderBy("owner", "depth").rowsBetween(Window.unboundedPreceding, 0)
    places = stored(
        laid.withColumn("within", F.sum("n_tokens").over(before) - F.col("n_tokens"))
        .join(F.broadcast(ahead), "range")
        .select("node", "owner", (F.col("within") + F.col("ahead")).alias("offset"), "n_tokens"),
        "tree-offsets",
    )
    interval = lambda start, end: F.struct(start.alias("start"), end.alias("end"))
    runs = (
        order.join(places, "node")
        .groupBy("rank", "owner")
        .agg(F.min("offset").alias("start"), F.max(F.col("offset") + F.col("n_tokens")).alias("end"))
        .groupBy(F.col("rank").alias("owner"))
        .agg(
            F.sort_array(F.collect_list(F.when(F.col("owner") != F.col("rank"), interval(F.col("start"), F.col("end"))))).alias("above"),
            F.max(F.when(F.col("owner") == F.col("rank"), F.col("start"))).alias("begin"),
        )
    )
    own = F.when(F.col("offset") > F.col("begin"), F.array(interval(F.col("begin"), F.col("offset")))).otherwise(F.array())
    context = (
        places.join(runs, "owner")
        .withColumn("attends", F.concat("above", own))
        .select("node", "offset", F.aggregate("attends", F.lit(0).cast("long"), lambda n, i: n + i["end"] - i["start"]).alias("position"), "attends")
    )
    return segments.join(context, "node"), steps.select("conv_id", "depth", "node")


def _read_back(path: str):
    """Decode each node's tokens to role, text and the text under the loss mask."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(path)
        for batch in batches:
            ids = batch.column("ids").to_pylist()
            spans = zip(ids, batch.column("loss_start").to_pylist(), batch.column("loss_end").to_pylist())
            whole = tokenizer.decode_batch(ids, skip_special_tokens=False)
            loss = tokenizer.decode_batch([i[a:b] for i, a, b in spans], skip_special_tokens=False)
            turns = [_TURN.fullmatch(t) for t in whole]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("node"),
                    pa.array([unescape(t[1]) for t in turns], pa.string()),
                    pa.array([unescape(t[2]) for t in turns], pa.string()),
                    pa.array([unescape(t) for t in loss], pa.string()),
                    pa.array([len(t) for t in whole], pa.int64()),
                ],
                ["node", "role", "text", "loss", "formatted"],
            )

    return run


def read_conversations(nodes: DataFrame, turns: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """(conv_id, n_turns, turns, loss, formatted_chars) decoded from a tree's tokens.

    ``turns`` holds (role, text) in order, ``loss`` the texts under the loss mask.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    said = nodes.select("node", "ids", "loss_start", "loss_end").mapInArrow(
        _read_back(tokenizer), "node binary, role string, text string, loss string, formatted long"
    )
    whole = (
        turns.join(said, "node")
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("depth", "role", "text", "loss"))).alias("said"), F.sum("formatted").alias("formatted_chars"))
    )
    return whole.select(
        "conv_id",
        F.size("said").cast("long").alias("n_turns"),
        F.transform("said", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"),
        F.transform("said", lambda t: t["loss"]).alias("loss"),
        "formatted_chars",
    )

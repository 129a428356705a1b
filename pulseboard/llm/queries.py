"""Each operator applied, with production settings, to its whole input table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.embedding_groups import similar_vector_groups
from pulseboard.llm.main_text import page_texts
from pulseboard.llm.mixing import mix_plan
from pulseboard.llm.packing import packed_texts
from pulseboard.llm.personal_data import KINDS, personal_spans
from pulseboard.llm.quality import quality_verdicts
from pulseboard.llm.repeated_passages import without_repeated_passages
from pulseboard.llm.resampling import draw_order, resampled
from pulseboard.llm.shingle_join import similar_text_groups
from pulseboard.llm.stored import read_table
from pulseboard.llm.toxicity import toxicity_scores
from pulseboard.llm.warc import read_archives, write_archives


def near_duplicate_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents grouped by 5-word shingle similarity of 0.8 or more."""
    return similar_text_groups(read_table(spark, sf_dir, "documents"))


def mix_to_target_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words taken from each document when sources are mixed to their targets."""
    return mix_plan(read_table(spark, sf_dir, "documents"))


def line_first_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text measures and verdict of the quality rules for each document."""
    return quality_verdicts(read_table(spark, sf_dir, "documents")).select(
        F.col("row.doc_id").alias("doc_id"),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.length("cleaned").cast("long").alias("cleaned_chars"),
    )


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences of 4,096 tokens."""
    return packed_texts(read_table(spark, sf_dir, "documents"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of each document, learnt from the labelled ones outside the held-out fold."""
    return toxicity_scores(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Embeddings grouped by cosine similarity of 0.9 or more."""
    return similar_vector_groups(read_table(spark, sf_dir, "embeddings"))


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article of each web page."""
    return page_texts(read_table(spark, sf_dir, "pages"))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind, and all spans."""
    found = personal_spans(read_table(spark, sf_dir, "documents"))
    of_kind = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        F.col("row.doc_id").alias("doc_id"),
        *[F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(written(F.filter("spans", lambda s: s["kind"].isin(*KINDS))), 256).alias("base_sha256"),
        written("spans").alias("spans"),
    )


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each document loses when passages of 200 bytes that occur twice are removed."""
    return without_repeated_passages(read_table(spark, sf_dir, "documents")).drop("kept")


def documents_like_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark's, with the order of the draw."""
    return draw_order(resampled(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")))


def pages_through_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every web page written to WARC archives and read back."""
    pages = read_table(spark, sf_dir, "pages").select(F.col("page_id").alias("record_id"), "url", F.col("html").alias("payload"))
    return read_archives(write_archives(pages)).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )

"""Prepare documents for training: clean, deduplicate, sanitise, mix and pack.

``STAGES`` lists the steps; each takes (spark, docs, sf_dir) and returns what
the next one reads. ``run`` applies them to the documents of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulseboard.llm.mixing import mixed_documents
from pulseboard.llm.packing import in_stored_order, packed_texts
from pulseboard.llm.personal_data import without_personal_data
from pulseboard.llm.quality import clean_documents
from pulseboard.llm.shingle_join import without_similar_texts
from pulseboard.llm.stored import read_table, stored


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove failing lines, and documents that fail the quality rules."""
    return clean_documents(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents whose text is a near copy of one that is kept."""
    return without_similar_texts(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return without_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and order documents so that sources reach their shares of the training run."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences that follow the order the mix was written in."""
    docs = in_stored_order(docs)
    return packed_texts(docs, with_ids=True, position=docs["position"])


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", hide_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents of a folder; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)

"""The corpus pipeline: from crawled documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the documents its predecessor
kept, as a table, and returns those it keeps; the last returns where every
piece of every document lies in the training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from numbrew.llm.cotraining import accepted
from numbrew.llm.exact_dedup import drop_exact_copies
from numbrew.llm.hash_filter import HashFilter
from numbrew.llm.near_dedup import near_duplicates
from numbrew.llm.packing import document_pieces, pack
from numbrew.llm.personal_data import redacted
from numbrew.llm.tables import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality classifiers reject."""
    return accepted(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one of the documents with equal texts."""
    return drop_exact_copies(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares at least 80 % of its five-word shingles.

    Only texts that may have to go are shuffled; the others stay in the tasks that read them.
    """
    gone = stored(near_duplicates(docs).where("doc_id <> component_id").select("doc_id"), "near-copies")
    tested = HashFilter(gone.select(F.col("doc_id").alias("key"))).test(docs, F.col("doc_id"), "suspect")
    spared = tested.where("suspect").join(gone, "doc_id", "left_anti")
    return tested.where("NOT suspect").select(docs.columns).unionByName(spared.select(docs.columns))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind and brings ``n_chars`` up to date."""
    clean = redacted(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places all documents in training sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(document_pieces(docs, tokenizer).drop("ids"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", keep_one_copy),
    ("near dedup", keep_one_of_near_copies),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``, each written as Parquet and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

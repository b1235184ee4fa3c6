"""The corpus operators over a folder of tables, with the settings meant for production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from numbrew.llm.byte_tokens import round_trip
from numbrew.llm.cotraining import LEAST_SCORE, quality_scores
from numbrew.llm.exact_dedup import exact_copies
from numbrew.llm.licenses import license_scan, name_summary
from numbrew.llm.line_dedup import without_repeated_lines
from numbrew.llm.near_dedup import near_duplicates
from numbrew.llm.packing import document_pieces, pack
from numbrew.llm.personal_data import BASE_KINDS, personal_spans
from numbrew.llm.quality_rules import judged
from numbrew.llm.source_audit import source_divergence
from numbrew.llm.tables import text_or_empty
from numbrew.llm.warc import read_records, write_archives
from numbrew.sinks.storage import scratch_dir

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of its exact copies stays, and how many there are."""
    rows = exact_copies(_table(spark, folder, "documents"))
    return rows.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood that each document is good, from its text and its page together."""
    docs = _table(spark, folder, "documents")
    scored = docs.select("doc_id", quality_scores(docs, _table(spark, folder, "labels")).alias("score"))
    return scored.withColumn("kept", F.col("score") >= LEAST_SCORE)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where personal data stands in every document, and how much of each fixed kind."""
    found = personal_spans(_table(spark, folder, "documents"))

    def listed(spans: str):
        return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")

    def count(kind: str):
        return F.expr(f"size(filter(base, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, likelihood-ratio score and verdict of the quality rules for every document.

    Trusted are the documents labelled as good and not toxic.
    """
    trusted = _table(spark, folder, "labels").where("quality = 1 AND toxic = 0")
    rows = judged(_table(spark, folder, "documents"), trusted)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return rows.select("doc_id", *counts, "base_failed", "kept", "score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the group of documents that share at least 80 % of their four-word shingles."""
    rows = near_duplicates(_table(spark, folder, "documents"), shingle_words=4, percent=80)
    return rows.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 4096 tokens."""
    pieces = document_pieces(_table(spark, folder, "documents"), _tokenizer(WORD_TOKENIZER))
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def texts_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of lines that stand earlier in the corpus."""
    return without_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to web archives, equal ones once, and lists what a reader finds in them."""
    archives = write_archives(_table(spark, folder, "pages"), scratch_dir(spark, "warc"))

    def page(column: str):
        return F.regexp_extract(column, r"<urn:page:(-?\d+)>", 1).cast("long")

    return read_records(archives).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def byte_token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes every document as byte-level BPE ids and decodes them again."""
    both = round_trip(_tokenizer(BYTE_RANKS))(text_or_empty("text"))
    return _table(spark, folder, "documents").select("doc_id", both.alias("both")).select(
        "doc_id",
        (F.length("both.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("both.ids", 256).alias("ids_sha256"),
        F.sha2("both.decoded", 256).alias("decoded_sha256"),
    )


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that set each apart."""
    return source_divergence(_table(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence names and notices in every document."""
    return name_summary(license_scan(_table(spark, folder, "documents")))

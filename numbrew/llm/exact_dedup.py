"""Exact de-duplication behind a Bloom filter.

The first pass sets one bit for every filter slot that at least two rows hit;
the second tests each row against those bits.  A row with a bit missing is
certainly unique and passes straight through.  Only the others, true copies
and a few false alarms, are shuffled by their full SHA-256.  False alarms cost
a little shuffle and never change the result.

Everything is built from DataFrame functions and runs inside the JVM.

Defined results: a null text counts as empty, so null and empty texts are
copies of each other.  Rows that repeat an id are ordinary rows: of equal
texts, ``drop_exact_copies`` keeps exactly one row, with the largest id (a
null id only when the group has no other).  Other columns, whatever their
names, pass through untouched.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from numbrew.llm.hash_filter import HashFilter
from numbrew.llm.tables import stored, text_or_empty


def _digest(text_col: str) -> Column:
    return F.unhex(F.sha2(text_or_empty(text_col), 256))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row: the id that stays of its group of equal texts, the group's size, the text's digest.

    Columns: ``doc_id``, ``keep_id`` (largest id of the group), ``group_size``,
    ``kept``, ``digest`` (binary SHA-256 of the UTF-8 text).
    """
    prints = stored(docs.select(F.col(id_col).alias("doc_id"), _digest(text_col).alias("digest")), "text-digests")
    tested = HashFilter(prints.select(F.col("digest").alias("key")), times=2).test(prints, F.col("digest"), "suspect")
    single = tested.where(~F.col("suspect")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest"
    )
    suspects = tested.where("suspect").select("doc_id", "digest")
    groups = suspects.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    # Read from a table, the groups leave Spark free to split a group that holds many rows over tasks.
    repeated = suspects.join(stored(groups, "copy-groups"), "digest").select("doc_id", "keep_id", "group_size", "digest")
    return single.unionByName(repeated).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one with the largest id."""
    prints = stored(docs.select(_digest(text_col).alias("key")), "text-digests")
    rows = docs.select(F.struct("*").alias("doc"), _digest(text_col).alias("digest"))
    tested = HashFilter(prints, times=2).test(rows, F.col("digest"), "suspect")
    order = F.struct(F.col(f"doc.{id_col}").isNotNull(), F.col(f"doc.{id_col}"))
    kept = tested.where("suspect").groupBy("digest").agg(F.max_by("doc", order).alias("doc"))
    return tested.where(~F.col("suspect")).select("doc.*").unionByName(kept.select("doc.*"))

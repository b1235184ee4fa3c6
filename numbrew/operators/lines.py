"""Operators on raw line rows: de-duplication, previews, repartitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINE_KEY = ["file_id", "line_no"]


def distinct_lines(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per (file_id, line_no): re-delivered copies collapse to one.

    Copies of a line are exact, so its text may join the key, which lets Spark
    aggregate by hash where a text kept as a value would need sorted rows.  The shuffle is
    keyed on the line, not the file, so a file holding a large share of all
    rows still spreads evenly; callers project to narrow parsed columns
    first so the shuffle carries ~40-byte rows instead of line text.
    """
    key = key or LINE_KEY
    return df.dropDuplicates([*key, *[c for c in ("line",) if c in df.columns and c not in key]])


def first_lines(lines: DataFrame, k: int = 10) -> DataFrame:
    """Lines 1..k of every file, copies collapsed.

    The ``line_no <= k`` predicate reaches the Parquet scan, so only the
    row groups holding file heads are decoded.
    """
    return distinct_lines(lines.where(F.col("line_no") <= F.lit(int(k))).select("file_id", "line_no", "line"))


def rebalance(df: DataFrame, k: int) -> DataFrame:
    """Spread rows evenly over exactly k partitions; contents unchanged."""
    return df.repartition(int(k))

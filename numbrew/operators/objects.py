"""Addressing one uploaded object by bucket and key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from numbrew.operators.lines import distinct_lines
from numbrew.sources.landing import NUMBERS, current_versions


def current_object(objects: DataFrame, bucket: str, object_key: str):
    """(file_id, kind) of the latest upload of (bucket, object_key), or None.

    The object table is filtered on both keys before aggregating, so at most
    one row reaches the driver.
    """
    match = objects.where((F.col("bucket") == F.lit(bucket)) & (F.col("object_key") == F.lit(object_key)))
    row = current_versions(match).select("file_id", "kind").first()
    return None if row is None else (row["file_id"], row["kind"])


def object_lines(objects: DataFrame, number_lines: DataFrame, pair_lines: DataFrame, bucket: str, object_key: str) -> DataFrame:
    """All lines of the current version of one object, in line order:
    file_id, line_no, line (text exactly as stored, blank and invalid lines kept).

    The object resolves to one file_id first, so the line scan gets an
    equality predicate that Parquet row-group statistics can use.
    """
    found = current_object(objects, bucket, object_key)
    if found is None:
        return number_lines.select("file_id", "line_no", "line").limit(0)
    file_id, kind = found
    lines = number_lines if kind == NUMBERS else pair_lines
    one = lines.where(F.col("file_id") == F.lit(file_id)).select("file_id", "line_no", "line")
    return distinct_lines(one).orderBy("line_no")

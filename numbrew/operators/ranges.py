"""Whether number files hold every integer from 1 to their length, in any order.

Distinct values are counted as bits: each task marks the values that it reads in
bitmaps of 32,768 values, and the bitmaps are merged.  So the shuffle moves about
a bit for each value, and a large file is spread over tasks by its values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from numbrew.functions.parsing import unsigned_value
from numbrew.operators.copies import aggregate_once, with_copies
from numbrew.sinks.storage import stored
from numbrew.sources.landing import NUMBERS


def shuffled_range_check(objects: DataFrame, number_lines: DataFrame) -> DataFrame:
    """Per numbers file its ``lines``, and how its valid values compare with the integers from 1 to ``lines``.

    ``missing`` integers stand on no line; ``repeated`` lines hold an integer of
    the range that another line holds too, not counting one line for each;
    ``outside`` lines hold 0 or more than ``lines``.  ``complete`` files miss none.
    """
    rows = with_copies(number_lines.select("file_id", "line_no", "line"))
    rows = rows.select("file_id", "copies", unsigned_value(F.col("line")).alias("n"))
    files = stored(aggregate_once(rows, ["file_id"], lines=F.count("*"), valid=F.count("n")), "file-lengths")

    inside = rows.join(files, "file_id").where("n BETWEEN 1 AND lines")
    bits = inside.groupBy("file_id", F.bitmap_bucket_number("n").alias("bucket"), "copies").agg(
        F.count("*").alias("rows"), F.bitmap_construct_agg(F.bitmap_bit_position("n")).alias("bits")
    )
    merged = bits.groupBy("file_id", "bucket").agg(
        F.sum(F.expr("rows div copies")).alias("inside"), F.bitmap_count(F.bitmap_or_agg("bits")).alias("different")
    )
    found = merged.groupBy("file_id").agg(F.sum("inside").alias("inside"), F.sum("different").alias("different"))
    all_files = objects.where(F.col("kind") == NUMBERS).select("file_id").join(files, "file_id", "left").join(found, "file_id", "left")
    filled = all_files.na.fill(0, ["lines", "valid", "inside", "different"])
    return filled.select(
        "file_id",
        "lines",
        (F.col("lines") - F.col("different")).alias("missing"),
        (F.col("inside") - F.col("different")).alias("repeated"),
        (F.col("valid") - F.col("inside")).alias("outside"),
        (F.col("lines") == F.col("different")).alias("complete"),
    )

"""Lines that were delivered more than once, without a shuffle of those that were not.

Rows equal in (file_id, line_no) are copies of one line.  Few lines have copies,
so removing them by a shuffle of every line moves the whole table to drop a
small part of it.  Here each task first counts its rows by place, fifteen lines
to one 64-bit integer, and only these integers are shuffled.  What remains is a
small table of the lines that have copies; all other rows stay where they are.

Plain counts of lines need only a bit for each line, which its copies share.
Sums then need no row removed at all: a line's copies are exact, so
whatever ``copies`` rows add to a sum divides by ``copies`` without a remainder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from numbrew.sinks.storage import stored

#: Lines whose rows are counted in one integer, and the bits that each count has there.
_LINES, _BITS = 15, 4
#: All bits of the counts but the lowest ones: set when a line was counted twice or more.
_TWICE = sum(0b1110 << (_BITS * i) for i in range(_LINES))


def marked_lines(lines: DataFrame, by: Sequence[str] = ("file_id",), **marks: Column) -> DataFrame:
    """``by``, ``first``, ``rows``, and for the 64 lines from ``first`` on one bit each in ``seen`` and every mark.

    A bit of ``seen`` is set if the line has rows, one of a mark if it holds for
    the line.  Copies set the same bit, so each line counts once.
    """
    place = F.pmod("line_no", F.lit(64))
    bit = F.expr("shiftleft(1L, CAST(pmod(line_no, 64) AS int))")
    bits = [F.bit_or(F.when(mark, bit).otherwise(F.lit(0).cast("long"))).alias(name) for name, mark in marks.items()]
    return lines.groupBy(*by, (F.col("line_no") - place).alias("first")).agg(F.bit_or(bit).alias("seen"), *bits, F.count("*").alias("rows"))


def repeated_lines(lines: DataFrame, by: Sequence[str] = ("file_id",)) -> DataFrame:
    """``by``, ``line_no`` and ``copies`` (two or more) of the lines with several rows; ``by`` tells files apart."""
    place = F.pmod("line_no", F.lit(_LINES))
    seen = F.try_sum(F.expr(f"shiftleft(1L, CAST({_BITS} * pmod(line_no, {_LINES}) AS int))")).alias("seen")
    counts = lines.groupBy(*by, (F.col("line_no") - place).alias("first")).agg(seen, F.count("*").alias("rows"))
    some = stored(counts.where(f"seen IS NULL OR seen & {_TWICE}L <> 0 OR bit_count(seen) <> rows"), "repeated-places")

    each = some.withColumn("each", F.expr(f"transform(sequence(0, {_LINES - 1}), i -> shiftright(seen, {_BITS} * i) & 15L)"))
    # With sixteen copies of a line its count runs into the next one; then the counts don't add up.
    exact = F.expr("seen IS NOT NULL AND aggregate(each, 0L, (total, n) -> total + n) = rows")
    placed = each.where(exact).select(*by, "first", F.posexplode("each").alias("place", "copies")).where("copies > 1")
    repeated = placed.select(*by, (F.col("first") + F.col("place")).alias("line_no"), "copies")
    unclear = each.where(~exact).select(*by, "first")
    if unclear.isEmpty():
        return repeated
    again = lines.select(*by, "line_no", (F.col("line_no") - place).alias("first")).join(unclear, [*by, "first"], "left_semi")
    return repeated.unionByName(again.groupBy(*by, "line_no").agg(F.count("*").alias("copies")).where("copies > 1"))


def with_copies(lines: DataFrame) -> DataFrame:
    """``lines`` with ``copies``, the number of rows that each line has.

    The repeated lines are stored first, so that Spark knows their size and
    sends them to the rows if they are few, or joins by a shuffle if not.
    """
    repeated = stored(repeated_lines(lines), "repeated-lines")
    return lines.join(repeated, ["file_id", "line_no"], "left").select(*lines.columns, F.coalesce("copies", F.lit(1)).alias("copies"))


def aggregate_once(rows: DataFrame, by: Sequence[str], **sums: Column) -> DataFrame:
    """Sums or counts by group in which every line counts once, however many copies it has.

    ``sums`` are aggregates of whole numbers that grow by the same amount with
    each copy of a row.  Rows without a column ``copies`` have none.
    """
    totals = [total.alias(name) for name, total in sums.items()]
    if "copies" not in rows.columns:
        return rows.groupBy(*by).agg(*totals)
    parts = rows.groupBy(*by, "copies").agg(*totals)
    return parts.groupBy(*by).agg(*[F.sum(F.expr(f"{name} div copies")).alias(name) for name in sums])

"""Per-file and per-kind reports over the landing tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from numbrew.functions.parsing import pair_line_valid, unsigned_value
from numbrew.operators.copies import marked_lines, with_copies
from numbrew.operators.numbers import flag_primes, valid_numbers
from numbrew.operators.pairs import parse_pair_lines
from numbrew.sources.landing import NUMBERS, PAIRS


def number_line_valid(line: Column) -> Column:
    return unsigned_value(line).isNotNull()


def _line_validity(lines: DataFrame, valid: Column) -> DataFrame:
    """Every row with ``file_id``, ``valid`` and ``copies``, the rows that its line has; no row is shuffled."""
    return with_copies(lines.select("file_id", "line_no", "line")).select("file_id", "copies", valid.alias("valid"))


def number_line_validity(number_lines: DataFrame) -> DataFrame:
    return _line_validity(number_lines, number_line_valid(F.col("line")))


def pair_line_validity(pair_lines: DataFrame) -> DataFrame:
    return _line_validity(pair_lines, pair_line_valid(F.col("line")))


def count_valid_lines(spark, number_lines: DataFrame, pair_lines: DataFrame) -> DataFrame:
    """Exactly two rows: kind ('numbers', 'pairs') and its distinct valid lines."""

    def count(valid: DataFrame, kind: str) -> DataFrame:
        total = F.coalesce(F.sum(F.bit_count("seen")), F.lit(0)).cast("bigint")
        return marked_lines(valid).agg(total.alias("valid_lines")).select(F.lit(kind).alias("kind"), "valid_lines")

    numbers, pairs = number_lines.where(number_line_valid(F.col("line"))), pair_lines.where(pair_line_valid(F.col("line")))
    return count(numbers, NUMBERS).unionByName(count(pairs, PAIRS))


def validation_report(objects: DataFrame, number_lines: DataFrame, pair_lines: DataFrame) -> DataFrame:
    """Per uploaded file: lines, valid_lines, invalid_lines and extra_rows.

    Rows are counted where they are read, by file and number of copies, so a
    task holds a few sums for each file and never the lines themselves.  Files
    without rows get zeros.
    """

    def per_file(rows: DataFrame) -> DataFrame:
        parts = rows.groupBy("file_id", "copies").agg(F.count(F.lit(1)).alias("rows"), F.count_if("valid").alias("valid_rows"))
        return parts.groupBy("file_id").agg(
            F.sum(F.expr("rows div copies")).alias("lines"),
            F.sum(F.expr("valid_rows div copies")).alias("valid_lines"),
            F.sum("rows").alias("rows"),
        )

    files = per_file(number_line_validity(number_lines)).unionByName(per_file(pair_line_validity(pair_lines)))
    out = objects.select("file_id", "kind").join(files, "file_id", "left")
    lines = F.coalesce("lines", F.lit(0)).cast("bigint")
    valid = F.coalesce("valid_lines", F.lit(0)).cast("bigint")
    return out.select(
        "file_id",
        "kind",
        lines.alias("lines"),
        valid.alias("valid_lines"),
        (lines - valid).alias("invalid_lines"),
        (F.coalesce("rows", F.lit(0)).cast("bigint") - lines).alias("extra_rows"),
    )


def prime_counts_per_file(objects: DataFrame, number_lines: DataFrame) -> DataFrame:
    """Per numbers file: valid_lines and primes (zeros for empty files)."""
    flagged = flag_primes(valid_numbers(number_lines))
    counts = flagged.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("valid_lines"), F.count_if(F.col("is_prime")).alias("primes")
    )
    files = objects.where(F.col("kind") == NUMBERS).select("file_id")
    return files.join(counts, "file_id", "left").select(
        "file_id",
        F.coalesce("valid_lines", F.lit(0)).cast("bigint").alias("valid_lines"),
        F.coalesce("primes", F.lit(0)).cast("bigint").alias("primes"),
    )


def key_skew_report(objects: DataFrame, pair_lines: DataFrame) -> DataFrame:
    """Per pairs file: valid_lines, top_key (ties to the smallest), top_lines and top_share; no key without valid lines."""
    keys = parse_pair_lines(pair_lines).groupBy("file_id", "key").agg(F.count(F.lit(1)).alias("cnt"))
    top = F.max_by("key", F.struct(F.col("cnt"), F.bitwise_not("key")))  # ~key falls as key rises, without overflow
    per_file = keys.groupBy("file_id").agg(F.sum("cnt").alias("valid_lines"), top.alias("top_key"), F.max("cnt").alias("top_lines"))
    files = objects.where(F.col("kind") == PAIRS).select("file_id")
    return files.join(per_file, "file_id", "left").select(
        "file_id",
        F.coalesce("valid_lines", F.lit(0)).cast("bigint").alias("valid_lines"),
        "top_key",
        F.coalesce("top_lines", F.lit(0)).cast("bigint").alias("top_lines"),
        (F.col("top_lines") / F.col("valid_lines")).alias("top_share"),
    )


def number_range_report(objects: DataFrame, number_lines: DataFrame) -> DataFrame:
    """Per numbers file: valid_lines, min_value, max_value and the count above 2^32; nulls and zeros for empty files."""
    per_file = valid_numbers(number_lines).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("valid_lines"),
        F.min("n").alias("min_value"),
        F.max("n").alias("max_value"),
        F.count_if(F.col("n") > F.lit(1 << 32)).alias("above_2_32"),
    )
    files = objects.where(F.col("kind") == NUMBERS).select("file_id")
    return files.join(per_file, "file_id", "left").select(
        "file_id",
        F.coalesce("valid_lines", F.lit(0)).alias("valid_lines"),
        "min_value",
        "max_value",
        F.coalesce("above_2_32", F.lit(0)).alias("above_2_32"),
    )


def compact_lines(number_lines: DataFrame, pair_lines: DataFrame) -> DataFrame:
    """Both line tables with every line once: kind, file_id, line_no, line,
    loaded_at (the earliest loaded_at among copies).  Text is kept exactly."""
    def compact(lines: DataFrame, kind: str) -> DataFrame:
        return lines.groupBy("file_id", "line_no").agg(
            F.min_by("line", "loaded_at").alias("line"), F.min("loaded_at").alias("loaded_at")
        ).select(F.lit(kind).alias("kind"), "file_id", "line_no", "line", "loaded_at")

    return compact(number_lines, NUMBERS).unionByName(compact(pair_lines, PAIRS))

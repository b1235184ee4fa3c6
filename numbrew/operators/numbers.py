"""Number lines: parse, quarantine, flag and filter primes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from numbrew.functions.factors import factor_batches
from numbrew.functions.parsing import canonical_number, unsigned_value
from numbrew.functions.primes import is_prime
from numbrew.operators.lines import LINE_KEY, distinct_lines


def parse_number_lines(lines: DataFrame) -> DataFrame:
    """Every distinct line with its value, or null when it is not a plain
    unsigned decimal: file_id, line_no, line, n."""
    parsed = lines.select("file_id", "line_no", "line", unsigned_value(F.col("line")).alias("n"))
    return distinct_lines(parsed)


def _numbers_with_bad_text(lines: DataFrame) -> DataFrame:
    # Parse first, then de-duplicate: the shuffle carries the line text only
    # for invalid lines, and the validity check runs once per row.
    n = unsigned_value(F.col("line"))
    parsed = lines.select("file_id", "line_no", n.alias("n"), F.when(n.isNull(), F.col("line")).alias("bad_line"))
    return distinct_lines(parsed)


def valid_numbers(lines: DataFrame, key: list[str] | tuple[str, ...] = tuple(LINE_KEY)) -> DataFrame:
    """Distinct valid number lines: the ``key`` columns (file_id, line_no by
    default) and n.  Validity is filtered after de-duplication, so each line
    is parsed once and only narrow rows cross the shuffle."""
    parsed = lines.select(*key, unsigned_value(F.col("line")).alias("n"))
    return distinct_lines(parsed, list(key)).where(F.col("n").isNotNull())


def invalid_number_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines that are not valid numbers: file_id, line_no, line as stored.

    Selected before de-duplication, so only invalid rows cross the shuffle.
    """
    bad = lines.where(unsigned_value(F.col("line")).isNull()).select("file_id", "line_no", "line")
    return distinct_lines(bad)


def split_numbers(lines: DataFrame) -> DataFrame:
    """Distinct lines as (file_id, line_no, n, bad_line): n for valid lines,
    bad_line (the text) for invalid ones.  Feed it to both a result and a
    quarantine without parsing twice."""
    return _numbers_with_bad_text(lines)


def flag_primes(numbers: DataFrame, col: str = "n") -> DataFrame:
    """Add ``is_prime`` to rows holding an integer column."""
    return numbers.withColumn("is_prime", is_prime(F.col(col)))


def filter_primes(numbers: DataFrame, col: str = "n") -> DataFrame:
    """Keep the rows whose integer is prime; duplicates and order are kept."""
    return flag_primes(numbers, col).where(F.col("is_prime")).drop("is_prime")


def normalized_numbers(lines: DataFrame) -> DataFrame:
    """Valid lines in canonical decimal text: file_id, line_no, line."""
    return valid_numbers(lines).select("file_id", "line_no", canonical_number(F.col("n")).alias("line"))


def factor_numbers(lines: DataFrame) -> DataFrame:
    """The prime factors of every distinct valid number from 2 on: ``n``, ``p`` and ``exponent``."""
    values = lines.select(unsigned_value(F.col("line")).alias("n")).where("n >= 2").distinct()
    # The values are few bytes but much work: adaptive coalescing would leave them to one task.
    spark = lines.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return values.repartition(tasks, "n").mapInPandas(factor_batches, "n bigint, p bigint, exponent bigint")

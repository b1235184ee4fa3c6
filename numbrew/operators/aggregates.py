"""Per-key aggregations of parsed pairs: exact sums, counts, means, samples.

Every aggregation here is algebraic (sum and count), so Spark combines rows
map-side before the shuffle and a key holding a large share of all lines
costs one partial row per task, never one giant group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from numbrew.functions.exact import LIMB_COLUMNS, combined_total, exact_mean, limb_sums, round_half_even_2
from numbrew.functions.hashing import bernoulli
from numbrew.functions.parsing import pair_key_value, pair_valid
from numbrew.operators.copies import aggregate_once
from numbrew.operators.lines import distinct_lines


def sum_count_by_key(pairs: DataFrame, by: Sequence[str] = ("key",)) -> DataFrame:
    """Exact total (DECIMAL(38,0)) and count of ``value`` per group.

    Takes distinct pairs, or pairs with ``copies`` (see ``counted_pairs``), of
    which each counts once.  Null values are left out, and groups without others.
    """
    sums = dict(zip(LIMB_COLUMNS, limb_sums(F.col("value"))))
    agg = aggregate_once(pairs, by, **sums, cnt=F.count("value")).where("cnt > 0")
    return agg.select(*by, combined_total().alias("total"), F.col("cnt"))


def merge_sum_counts(partials: DataFrame, by: Sequence[str] = ("key",)) -> DataFrame:
    """Add up partial (total, cnt) rows per group; the merge law of the mean."""
    return partials.groupBy(*by).agg(
        F.sum("total").cast("decimal(38,0)").alias("total"), F.sum("cnt").cast("bigint").alias("cnt")
    )


def with_mean(sums: DataFrame) -> DataFrame:
    """Add ``mean`` = nearest double to total / cnt."""
    return sums.withColumn("mean", exact_mean(F.col("total"), F.col("cnt")))


def mean_by_key(pairs: DataFrame, by: Sequence[str] = ("key",)) -> DataFrame:
    """Exact mean of ``value`` per group (integer sum / count, no float sum)."""
    return with_mean(sum_count_by_key(pairs, by)).select(*by, "mean")


def rounded_mean(mean: Column) -> Column:
    """A mean rounded to two places as Python's ``round(m, 2)`` would."""
    return round_half_even_2(mean)


def value_counts_by_key(pairs: DataFrame) -> DataFrame:
    """How often each value occurs per key: key, value, cnt.

    The compact, shuffle-friendly form of "all values of a key": rows are
    combined map-side, and its size is bounded by distinct (key, value) pairs.
    """
    return aggregate_once(pairs, ("key", "value"), cnt=F.count("value")).where("cnt > 0")


def group_values(pairs: DataFrame) -> DataFrame:
    """All values of each key as one ascending array, equal values repeated.

    Values are first counted per (key, value) with map-side combining, so
    only distinct values cross the shuffle; each key's array is expanded from
    its sorted (value, count) runs when the row is produced.  The array is
    the requested output, so its length is that key's line count (Spark
    arrays hold at most 2^31 - 1 elements).
    """
    runs = value_counts_by_key(pairs)
    grouped = runs.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("value", "cnt"))).alias("runs"))
    vals = F.flatten(F.transform("runs", lambda r: F.array_repeat(r["value"], r["cnt"].cast("int"))))
    return grouped.select("key", vals.alias("vals"))


def count_rows(df: DataFrame, name: str = "cnt") -> DataFrame:
    """One row holding the number of rows (0 for an empty input)."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias(name))


def approx_mean_by_key(lines: DataFrame, p: float = 0.01, seed: int = 0) -> DataFrame:
    """Estimate each key's mean from a Bernoulli sample of valid pair lines.

    The sample decision hashes (seed, file_id, line_no), so every copy of a
    line gets the same decision and each distinct line is kept with
    probability p independently of the others.  Sampling happens before
    parsing and de-duplication, so only about p of the rows are parsed and
    shuffled.  Result: key, mean_est, sampled.
    """
    sampled = lines.where(bernoulli(p, F.lit(int(seed)), F.col("file_id"), F.col("line_no")))
    key, value = pair_key_value(F.col("line"))
    pairs = distinct_lines(sampled.select("file_id", "line_no", key.alias("key"), value.alias("value")))
    pairs = pairs.where(pair_valid(F.col("key"), F.col("value")))
    sums = sum_count_by_key(pairs)
    return sums.select(
        "key", exact_mean(F.col("total"), F.col("cnt")).alias("mean_est"), F.col("cnt").alias("sampled")
    )


__all__ = [
    "LIMB_COLUMNS",
    "approx_mean_by_key",
    "count_rows",
    "group_values",
    "mean_by_key",
    "merge_sum_counts",
    "rounded_mean",
    "sum_count_by_key",
    "value_counts_by_key",
    "with_mean",
]

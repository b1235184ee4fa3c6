"""Exact quartiles of each key's values, by rank over sorted value counts.

Equal values are counted first, so only distinct values are sorted.  The sorted
(key, value, count) rows lie in range partitions; a running count over the
partitions of a key tells which of them holds a quartile, and only there are
values counted one by one.  A key with half of all lines is spread over many
partitions like any other rows, and no key's values ever meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from numbrew.operators.aggregates import value_counts_by_key
from numbrew.operators.pairs import counted_pairs
from numbrew.sinks.storage import stored


def value_quartiles_by_key(pairs: DataFrame) -> DataFrame:
    """``cnt``, ``min_value``, ``q1``, ``median``, ``q3`` and ``max_value`` of each key.

    A quartile is the smallest of the key's values that at least a quarter (half,
    three quarters) of its lines do not exceed.  ``pairs`` is as for
    ``sum_count_by_key``: distinct, or with ``copies``.
    """
    counts = value_counts_by_key(pairs).repartitionByRange("key", "value")
    counts = stored(counts.withColumn("part", F.spark_partition_id()), "sorted-values")  # parts ascend with the values

    parts = counts.groupBy("key", "part").agg(F.sum("cnt").alias("in_part"), F.min("value").alias("least"), F.max("value").alias("most"))
    of_key = Window.partitionBy("key")
    parts = parts.withColumn("before", F.sum("in_part").over(of_key.orderBy("part")) - F.col("in_part"))
    parts = parts.withColumn("total", F.sum("in_part").over(of_key))
    held = "filter(array(1L, 2L, 3L), q -> 4 * before < q * total AND 4 * (before + in_part) >= q * total)"
    wanted = parts.select("key", "part", "before", "total", F.explode(F.expr(held)).alias("quarter"))

    up_to = F.col("before") + F.sum("cnt").over(Window.partitionBy("key", "part", "quarter").orderBy("value"))
    ranked = counts.join(wanted, ["key", "part"]).withColumn("up_to", up_to).where("4 * up_to >= quarter * total")

    def quartile(quarter: int, name: str):
        return F.min(F.when(F.col("quarter") == quarter, F.col("value"))).alias(name)

    found = ranked.groupBy("key").agg(quartile(1, "q1"), quartile(2, "median"), quartile(3, "q3"))
    whole = parts.groupBy("key").agg(F.sum("in_part").alias("cnt"), F.min("least").alias("min_value"), F.max("most").alias("max_value"))
    return whole.join(found, "key").select("key", "cnt", "min_value", "q1", "median", "q3", "max_value")


def value_outlier_lines(pair_lines: DataFrame) -> DataFrame:
    """The valid pair lines whose value lies more than one and a half quartile ranges outside the quartiles of its key.

    Columns: ``file_id``, ``line_no``, ``key``, ``value``, ``q1`` and ``q3``.
    """
    pairs = counted_pairs(pair_lines).where("value IS NOT NULL")
    limits = stored(value_quartiles_by_key(pairs).select("key", "q1", "q3"), "key-quartiles")
    # Twice the limits, as decimals: 64 bits don't hold them.
    wide = {c: F.col(c).cast("decimal(22,0)") for c in ("value", "q1", "q3")}
    below = 2 * wide["value"] + 3 * wide["q3"] < 5 * wide["q1"]
    above = 2 * wide["value"] + 3 * wide["q1"] > 5 * wide["q3"]
    outside = pairs.join(limits, "key").where(below | above)
    return outside.select("file_id", "line_no", "key", "value", "q1", "q3").dropDuplicates(["file_id", "line_no"])

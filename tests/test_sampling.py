import math
from datetime import datetime

from pyspark.sql import functions as F

from numbrew.operators.aggregates import approx_mean_by_key


def test_sample_error_within_bound(spark):
    n = 400_000
    t = datetime(2026, 10, 1)
    lines = spark.range(n).select(
        (F.col("id") % 3).alias("file_id"),
        F.col("id").alias("line_no"),
        F.concat_ws(" ", (F.col("id") % 2 + 1).cast("string"), (F.col("id") * 7919 % 9999 + 1).cast("string")).alias("line"),
        F.lit(t).alias("loaded_at"),
    )
    twice = lines.unionByName(lines.where("id % 10 = 0"))  # repeated deliveries must not be sampled twice
    est = {r["key"]: (r["mean_est"], r["sampled"]) for r in approx_mean_by_key(twice, p=0.01, seed=3).collect()}
    exact = {r["key"]: (r["m"], r["s"], r["c"]) for r in lines.select(
        F.split("line", " ")[0].cast("bigint").alias("key"), F.split("line", " ")[1].cast("bigint").alias("v")
    ).groupBy("key").agg(F.avg("v").alias("m"), F.stddev_pop("v").alias("s"), F.count("*").alias("c")).collect()}
    for key, (m, s, c) in exact.items():
        mean_est, sampled = est[key]
        pn = 0.01 * c
        assert abs(sampled - pn) <= 5 * math.sqrt(pn)
        assert abs(mean_est - m) <= 5 * s / math.sqrt(pn)

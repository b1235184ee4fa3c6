"""Synthetic key/value data sets generated by Spark from request rows.

A request (one row of ``gen_specs``) names a size, a key distribution
(uniform, or a normal draw rounded half to even and clipped to the key
bounds) and uniform value bounds.  Generation is distributed: each request is
cut into chunks of ``CHUNK`` positions, the chunk rows are spread over tasks,
and each task expands its chunks into rows.  Every draw is a hash of
(seed, stream, draw name, position), so output does not depend on
partitioning, a seeded request is identical on every run, and requests of one
sweep (same seed, same stream) agree position by position: smaller sets are
prefixes of larger ones.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from numbrew.functions.hashing import standard_normal, uniform_int

CHUNK = 1 << 16
UNIFORM = "uniform"
NORMAL = "normal"


def spec_is_valid() -> Column:
    """True exactly when a request can be served (never null)."""
    c = F.col
    bounds = (
        c("key_min").isNotNull()
        & c("key_max").isNotNull()
        & c("value_min").isNotNull()
        & c("value_max").isNotNull()
        & (c("key_min") <= c("key_max"))
        & (c("value_min") <= c("value_max"))
    )
    dist_ok = (c("key_dist") == F.lit(UNIFORM)) | (
        (c("key_dist") == F.lit(NORMAL)) & c("key_mean").isNotNull() & (c("key_sd") > F.lit(0.0))
    )
    return F.coalesce(dist_ok & (c("num_pairs") >= F.lit(1)) & bounds, F.lit(False))


def validate_gen_specs(specs: DataFrame) -> DataFrame:
    """spec_id and valid for every request."""
    return specs.select("spec_id", spec_is_valid().alias("valid"))


def _draws(seed: Column, stream: Column, idx: Column) -> tuple[Column, Column]:
    c = F.col
    uniform_key = uniform_int(c("key_min"), c("key_max"), seed, stream, F.lit("key"), idx)
    z = standard_normal(seed, stream, F.lit("key"), idx)
    # Clipped to the bounds as integers: above 2^53 a double may round past them.
    drawn = F.rint(c("key_mean") + c("key_sd") * z)
    whole = F.when(drawn >= 2.0**63, F.lit(2**63 - 1)).when(drawn < -(2.0**63), F.lit(-(2**63))).otherwise(drawn.cast("bigint"))
    normal_key = F.least(F.greatest(whole, c("key_min")), c("key_max"))
    key = F.when(c("key_dist") == F.lit(UNIFORM), uniform_key).otherwise(normal_key)
    value = uniform_int(c("value_min"), c("value_max"), seed, stream, F.lit("value"), idx)
    return key, value


def _positions(spark: SparkSession, requests: DataFrame, chunk: int) -> DataFrame:
    """``requests`` with a row for every ``idx`` from 0 to below ``size``, spread over tasks."""
    c = F.col
    n_chunks = F.ceil(c("size") / F.lit(chunk)).cast("bigint")
    chunks = requests.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), n_chunks - 1)))
    total_chunks = chunks.agg(F.count(F.lit(1))).first()[0]
    # Spread the (small) chunk rows over tasks explicitly: adaptive coalescing
    # would otherwise pack these few bytes, and so all the work, into one task.
    parts = max(1, min(int(total_chunks), spark.sparkContext.defaultParallelism * 4))
    spread = chunks.repartition(parts, "spec_id", "chunk")
    start = c("chunk") * F.lit(chunk)
    end = F.least(start + F.lit(chunk), c("size")) - 1
    return spread.withColumn("idx", F.explode(F.sequence(start, end)))


def generate(spark: SparkSession, specs: DataFrame, run_seed: int | None = None, chunk: int = CHUNK) -> DataFrame:
    """Rows (spec_id, sweep, size, idx, key, value) for every valid request.

    Unseeded requests draw from ``run_seed`` (random when not given), so they
    differ between runs unless the caller fixes it.  Requests of one sweep
    share a stream (the sweep name), other requests use their spec_id.
    """
    if run_seed is None:
        run_seed = random.SystemRandom().randrange(1 << 62)
    c = F.col
    valid = specs.where(spec_is_valid()).select(
        "spec_id",
        "sweep",
        c("num_pairs").alias("size"),
        "key_dist",
        "key_min",
        "key_max",
        "value_min",
        "value_max",
        "key_mean",
        "key_sd",
        F.coalesce(c("seed"), F.lit(int(run_seed))).alias("seed_used"),
        F.coalesce(F.concat(F.lit("sweep:"), c("sweep")), F.concat(F.lit("spec:"), c("spec_id").cast("string"))).alias(
            "stream"
        ),
    )
    rows = _positions(spark, valid, chunk)
    key, value = _draws(c("seed_used"), c("stream"), c("idx"))
    return rows.select("spec_id", "sweep", "size", "idx", key.alias("key"), value.alias("value"))


def pair_text(df: DataFrame) -> Column:
    return F.concat_ws(" ", F.col("key").cast("string"), F.col("value").cast("string"))


def shuffled_ranges(spark: SparkSession, specs: DataFrame, run_seed: int, chunk: int = CHUNK) -> DataFrame:
    """Every integer ``n`` from 1 to ``num_pairs`` of each request that asks for any, with a random ``draw``.

    Sorted by ``draw`` and ``n`` they are a shuffled range, the same on every run
    for a seeded request; others draw from ``run_seed``.
    """
    seed = F.coalesce("seed", F.lit(run_seed)).alias("seed_used")
    rows = _positions(spark, specs.where("num_pairs >= 1").select("spec_id", F.col("num_pairs").alias("size"), seed), chunk)
    n = F.col("idx") + 1
    return rows.select("spec_id", n.alias("n"), F.xxhash64("seed_used", "spec_id", F.lit("place"), n).alias("draw"))

import math

from pyspark.sql import functions as F

from numbrew.operators.generate import generate, validate_gen_specs

SPEC_SCHEMA = (
    "spec_id bigint, sweep string, num_pairs bigint, key_dist string, key_min bigint, key_max bigint, "
    "value_min bigint, value_max bigint, key_mean double, key_sd double, seed bigint"
)


def specs(spark, rows):
    return spark.createDataFrame(rows, SPEC_SCHEMA)


def test_validation_rule(spark):
    rows = [
        (1, None, 10, "uniform", 1, 9, 1, 9, None, None, 1),
        (2, None, 10, "Uniform", 1, 9, 1, 9, None, None, 1),
        (3, None, 0, "uniform", 1, 9, 1, 9, None, None, 1),
        (4, None, 10, "uniform", 9, 1, 1, 9, None, None, 1),
        (5, None, 10, "normal", 1, 9, 1, 9, 2.5, 0.0, 1),
        (6, None, 10, "normal", 1, 9, 1, 9, None, 1.0, None),
        (7, None, 10, "normal", 1, 9, 1, 9, 2.5, 0.8, None),
        (8, None, 10, "uniform", 1, None, 1, 9, None, None, 1),
        (9, None, None, "uniform", 1, 9, 1, 9, None, None, 1),
        (10, None, 10, None, 1, 9, 1, 9, None, None, 1),
    ]
    got = {r["spec_id"]: r["valid"] for r in validate_gen_specs(specs(spark, rows)).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False, 5: False, 6: False, 7: True, 8: False, 9: False, 10: False}


def test_bounds_counts_and_repeatability(spark):
    rows = [(1, None, 30000, "uniform", 1, 99, 1, 9999, None, None, 5), (2, None, 30000, "normal", 1, 100, 1, 9999, 2.5, 0.8, 5)]
    a = generate(spark, specs(spark, rows), chunk=4096)
    b = generate(spark, specs(spark, rows), chunk=1000)  # other chunking, other partitioning
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    stats = a.groupBy("spec_id").agg(F.min("key"), F.max("key"), F.min("value"), F.max("value"), F.count("*")).collect()
    for r in stats:
        assert r[5] == 30000 and 1 <= r[1] and r[3] >= 1 and r[4] <= 9999
        assert r[2] <= (99 if r[0] == 1 else 100)
    counts = {(r["spec_id"], r["key"]): r["count"] for r in a.groupBy("spec_id", "key").count().collect()}
    n = 30000
    for key in range(1, 100):
        p = 1 / 99
        assert abs(counts.get((1, key), 0) - n * p) <= 5 * math.sqrt(n * p * (1 - p))

    def phi(x):
        return 0.5 * (1 + math.erf(x / math.sqrt(2)))

    for key in range(1, 7):
        lo = -math.inf if key == 1 else (key - 0.5 - 2.5) / 0.8
        hi = (key + 0.5 - 2.5) / 0.8
        p = phi(hi) - phi(lo)
        assert abs(counts.get((2, key), 0) - n * p) <= 5 * math.sqrt(n * p * (1 - p)) + 1
    means = a.groupBy("spec_id", "key").agg(F.avg("value").alias("m"), F.count("*").alias("c")).collect()
    sd = math.sqrt((9999**2 - 1) / 12)
    for r in means:
        assert abs(r["m"] - 5000) <= 5 * sd / math.sqrt(r["c"])


def test_sweep_prefix_law(spark):
    rows = [(s, "sw", size, "uniform", 1, 9, 1, 9, None, None, None) for s, size in ((1, 10), (2, 1000), (3, 100))]
    g = generate(spark, specs(spark, rows), run_seed=11)
    big = {r["idx"]: (r["key"], r["value"]) for r in g.where("size = 1000").collect()}
    for r in g.where("size < 1000").collect():
        assert big[r["idx"]] == (r["key"], r["value"])


def test_normal_keys_stay_in_bounds_beyond_double_precision(spark):
    least, most = 2**53 + 1, 2**53 + 3
    rows = [(1, None, 200, "normal", least, most, 1, 2, 2.0**53, 0.1, 1), (2, None, 200, "normal", -(2**63), 2**63 - 1, 1, 2, 0.0, 1e19, 1)]
    keys = {(r["spec_id"], r["key"]) for r in generate(spark, specs(spark, rows)).collect()}
    assert {k for s, k in keys if s == 1} == {least}
    assert {-(2**63), 2**63 - 1} < {k for s, k in keys if s == 2}

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from numbrew.functions.exact import exact_mean, float_text, round_half_even_2
from numbrew.operators.aggregates import merge_sum_counts, sum_count_by_key, with_mean

BIG = 9223372036854775807


def test_exact_sums_beyond_64_bits(spark):
    rows = [(1, BIG), (1, BIG), (1, BIG), (2, -BIG - 1), (2, -BIG - 1), (2, 5), (3, 1), (3, -(2**53)), (3, 2**53)]
    df = spark.createDataFrame(rows, "key bigint, value bigint").repartition(4)
    got = {r["key"]: (r["total"], r["cnt"], r["mean"]) for r in with_mean(sum_count_by_key(df)).collect()}
    for key in (1, 2, 3):
        vals = [v for k, v in rows if k == key]
        assert got[key][0] == Decimal(sum(vals))
        assert got[key][1] == len(vals)
        assert got[key][2] == sum(vals) / len(vals)
    # the float average loses the 1 entirely; the exact form keeps it
    assert got[3][2] == 1 / 3


def test_merge_law(spark):
    rows = [(k % 5, (k * 7919) % 10007 - 5000) for k in range(2000)]
    df = spark.createDataFrame(rows, "key bigint, value bigint")
    whole = {r["key"]: (r["total"], r["cnt"]) for r in sum_count_by_key(df).collect()}
    parts = sum_count_by_key(df.where("value % 3 = 0")).unionByName(sum_count_by_key(df.where("value % 3 <> 0")))
    merged = {r["key"]: (r["total"], r["cnt"]) for r in merge_sum_counts(parts).collect()}
    assert merged == whole


def test_exact_mean_of_huge_totals(spark):
    cases = [(Decimal(3 * BIG + 2), 7), (Decimal(-(2**70) + 1), 3), (Decimal(10**30 + 1), 10**12 + 3)]
    df = spark.createDataFrame(cases, "total decimal(38,0), cnt bigint")
    got = [r[0] for r in df.select(exact_mean(F.col("total"), F.col("cnt"))).collect()]
    assert got == [float(Fraction(int(t), c)) for t, c in cases]


def test_round_half_even_on_binary_value(spark):
    cases = [(0.125, 0.12), (2.675, 2.67), (2.665, 2.67), (-2.675, -2.67), (5001.0, 5001.0), (1 / 3, 0.33), (0.375, 0.38)]
    df = spark.createDataFrame([(x,) for x, _ in cases], "x double")
    got = [r[0] for r in df.select(round_half_even_2(F.col("x"))).collect()]
    assert got == [round(x, 2) for x, _ in cases] == [w for _, w in cases]


def test_float_text_matches_python_repr(spark):
    xs = [5001.0, 0.1, 1 / 3, 4898.001890359168, 12345678.5, 9.123018829732668e15, 1e16, 1.5e-5, 0.0, -2.5, 1e22, 0.001]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(float_text(F.col("x"))).collect()]
    assert got == [repr(x) for x in xs]

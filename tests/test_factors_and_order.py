import os
import random
from datetime import datetime

import numpy as np
from pyspark.sql import functions as F

from numbrew.functions.factors import prime_factors
from numbrew.operators.numbers import factor_numbers
from numbrew.operators.ordering import numbered
from numbrew.operators.quartiles import value_outlier_lines
from numbrew.plans import catalog, jobs, landing_jobs
from numbrew.plans.uploads import duplicate_uploads
from numbrew.sources.landing import LINE_SCHEMA, OBJECT_SCHEMA

T = [datetime(2026, 1, day) for day in (1, 2, 3)]


def lines_df(spark, rows):
    return spark.createDataFrame([(f, n, text, T[0]) for f, n, text in rows], LINE_SCHEMA)


def objects_df(spark, rows):
    return spark.createDataFrame([(f, "b", f"k{f}", kind, time, None) for f, kind, time in rows], OBJECT_SCHEMA)


def plain_factors(n):
    found, p = {}, 2
    while p * p <= n:
        while n % p == 0:
            found[p], n = found.get(p, 0) + 1, n // p
        p += 1
    return found | ({n: found.get(n, 0) + 1} if n > 1 else {})


def test_factors_match_trial_division():
    pick = random.Random(3)
    values = [-5, 0, 1, *range(2, 3000), 1009**6, 1009 * 1013**2, 2**62, *(pick.randrange(2**34) for _ in range(200))]
    found = {}
    for at, p, exponent in zip(*map(np.ndarray.tolist, prime_factors(np.array(values))), strict=True):
        found.setdefault(values[at], {})[p] = exponent
    assert found == {n: plain_factors(n) for n in values if n >= 2}


def test_factors_of_lines(spark):
    texts = ["12", "012", "12", "0", "1", "x", "7", "999966000289", "3825123056546413051", "9223372036854775783", "9223372036854775808"]
    rows = factor_numbers(lines_df(spark, [(1, i, text) for i, text in enumerate(texts)])).collect()
    assert sorted(map(tuple, rows)) == [
        (7, 7, 1), (12, 2, 2), (12, 3, 1), (999966000289, 999983, 2), (3825123056546413051, 149491, 1), (3825123056546413051, 747451, 1),
        (3825123056546413051, 34233211, 1), (9223372036854775783, 9223372036854775783, 1),
    ]


def test_places_in_a_sorted_sequence(spark):
    rows = spark.range(5000).select(F.lit(7).alias("same"), F.pmod(F.xxhash64("id"), F.lit(1000)).alias("v"), "id").repartition(7)
    got = sorted(numbered(rows, ["same", "v", "id"]).collect(), key=lambda r: r.pos)
    assert [r.pos for r in got] == list(range(1, 5001))
    assert [(r.v, r.id) for r in got] == sorted((r.v, r.id) for r in got)
    assert numbered(rows.where("false"), ["v"]).count() == 0


def test_sorted_numbers_are_written_in_order(spark, out_dir):
    lines = lines_df(spark, [(1, 1, "10"), (1, 2, "9"), (2, 1, "x"), (2, 2, "009"), (2, 2, "009"), (3, 1, "0")])
    run = jobs.sort_numbers_job(spark, lines, out_dir, T[0])
    assert run.label == "4_num_20260101T000000"
    assert sorted(map(tuple, run.rows.collect())) == [(1, 0), (2, 9), (3, 9), (4, 10)]
    parts = sorted(name for name in os.listdir(run.path) if name.startswith("part-"))
    assert "".join(open(os.path.join(run.path, name)).read() for name in parts) == "0\n9\n9\n10\n"


def test_outliers_beyond_64_bits(spark):
    most = 2**63 - 1
    rows = [(1, i, f"1 {v}") for i, v in enumerate([10, 10, 11, 12, 13, 14, 99, -40])]
    rows += [(2, i, f"2 {v}") for i, v in enumerate([-most, -most, most, most])] + [(1, 6, "1 99"), (3, 1, "3 5"), (3, 2, "x")]
    got = sorted(map(tuple, value_outlier_lines(lines_df(spark, rows)).collect()))
    assert got == [(1, 6, 1, 99, 10, 13), (1, 7, 1, -40, 10, 13)]


def test_catalogue_adds_each_file_once(spark, out_dir):
    objects = objects_df(spark, [(1, "numbers", T[1]), (2, "numbers", T[0]), (3, "numbers", T[0]), (4, "pairs", T[0])])
    lines = lines_df(spark, [(1, 1, "7"), (1, 2, "07"), (1, 2, "07"), (2, 5, "7"), (2, 4, "8"), (3, 9, "7"), (3, 2, "5"), (4, 1, "3")])
    assert [catalog.add_primes(spark, objects.where(rows), lines, out_dir + "/c") for rows in ("file_id = 1", "file_id = 1", "true", "true")] == [1, 0, 2, 0]
    assert sorted(map(tuple, catalog.prime_catalog(spark, out_dir + "/c").collect())) == [(5, 1, 1, 3, 2), (7, 4, 3, 2, 5)]


def test_uploads_with_the_same_text(spark):
    objects = objects_df(spark, [(1, "numbers", T[2]), (2, "numbers", T[1]), (3, "numbers", T[0]), (4, "numbers", T[0]), (5, "pairs", T[0]), (6, "pairs", T[0])])
    numbers = lines_df(spark, [(1, 1, "1"), (1, 2, "2"), (2, 1, "1"), (2, 2, "2"), (2, 2, "2"), (3, 1, "2"), (3, 2, "1"), (4, 1, "1"), (4, 2, "02")])
    pairs = lines_df(spark, [(5, 1, "1"), (5, 2, "2")])
    got = duplicate_uploads(objects, numbers, pairs).collect()
    assert sorted(map(tuple, got)) == [(1, 2, 2), (2, 2, 2), (3, 2, 3), (4, 2, 4), (5, 2, 5)]


def test_primes_of_generated_ranges(spark, data_dir):
    rows = landing_jobs.generate_and_prime_job(spark, os.path.join(data_dir, "sf0.001")).toPandas()
    specs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "gen_specs.parquet")).where("num_pairs >= 1").collect()
    sizes = {s.spec_id: s.num_pairs for s in specs}
    assert set(rows.spec_id) == {s for s, size in sizes.items() if size >= 2}
    for spec_id, found in rows.groupby("spec_id"):
        size = sizes[spec_id]
        composite = {m for p in range(2, int(size**0.5) + 1) for m in range(p * p, size + 1, p)}
        assert sorted(found.n) == [n for n in range(2, size + 1) if n not in composite]
        assert found.pos.is_unique and found.pos.between(1, size).all()
        if len(found) >= 100:
            assert abs(found.pos.corr(found.n)) <= 5 / len(found) ** 0.5

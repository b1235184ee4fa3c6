import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from numbrew.functions.primes import is_prime_array
from numbrew.plans import jobs, landing_jobs
from numbrew.sinks import storage

T = datetime(2024, 1, 2, 3, 4, 5, tzinfo=timezone.utc)
LINE_SCHEMA = "file_id bigint, line_no bigint, line string, loaded_at timestamp"


def lines_df(spark, rows):
    ts = datetime(2026, 10, 1)
    return spark.createDataFrame([(f, n, s, ts) for f, n, s in rows], LINE_SCHEMA)


def trial(n):
    if n < 2:
        return False
    d = 2
    while d * d <= n:
        if n % d == 0:
            return False
        d += 1
    return True


def read_in_order(path):
    out = []
    for name in sorted(os.listdir(path)):
        if name.startswith("part-"):
            with open(os.path.join(path, name)) as fh:
                out.extend(fh.read().splitlines())
    return out


def test_prime_job_writes_labelled_ordered_output(spark, out_dir):
    # made-up number files with odd lines and a repeated delivery
    rows = [(2, 1, "17"), (2, 2, "x"), (2, 3, "0019"), (1, 5, "4"), (1, 1, "7"), (1, 1, "7"), (1, 2, ""), (1, 3, "13"),
            (3, 1, "9223372036854775783"), (3, 2, "9223372036854775808"), (3, 3, " 5")]
    res = jobs.prime_job(spark, lines_df(spark, rows).repartition(3), out_dir, T)
    assert res.label == "6_num_20240102T030405"
    assert res.path == os.path.join(out_dir, res.label)
    assert read_in_order(res.path) == ["7", "13", "17", "19", "9223372036854775783"]
    assert sorted(tuple(r) for r in res.rows.collect()) == [(1, 1, 7), (1, 3, 13), (2, 1, 17), (2, 3, 19), (3, 1, 9223372036854775783)]
    with pytest.raises(storage.OutputExistsError):
        jobs.prime_job(spark, lines_df(spark, rows), out_dir, T)
    again = jobs.prime_job(spark, lines_df(spark, rows), out_dir, T, overwrite=True)
    assert read_in_order(again.path) == ["7", "13", "17", "19", "9223372036854775783"]
    assert [n for n in os.listdir(out_dir) if not n.startswith("_")] == [res.label]


def test_prime_job_empty_input(spark, out_dir):
    res = jobs.prime_job(spark, lines_df(spark, []), out_dir, T)
    assert res.label == "0_num_20240102T030405"
    assert read_in_order(res.path) == []


def test_prime_job_matches_trial_division_on_landing_sample(spark, data_dir, out_dir):
    from numbrew.sources.landing import Landing

    lines = Landing(spark, os.path.join(data_dir, "sf0.001")).number_lines()
    res = jobs.prime_job(spark, lines, out_dir, T)
    got = {(r["file_id"], r["line_no"]) for r in res.rows.collect()}
    from numbrew.operators.numbers import valid_numbers

    valid = valid_numbers(lines).collect()
    small = [(r["file_id"], r["line_no"], r["n"]) for r in valid if r["n"] < 10**10]
    assert {(f, n) for f, n, v in small if trial(v)} == {k for k in got if k in {(f, n) for f, n, _ in small}}
    big = [r for r in valid if r["n"] >= 10**10]
    flags = is_prime_array([r["n"] for r in big]) if big else []
    assert {(r["file_id"], r["line_no"]) for r, p in zip(big, flags) if p} == got - {(f, n) for f, n, _ in small}


def test_mean_job_quarantines_and_labels(spark, out_dir):
    # made-up pair files: odd lines, a repeated delivery, huge values
    big = 9223372036854775807
    rows = [(1, 1, "1 2"), (1, 1, "1 2"), (1, 2, "1 3"), (1, 3, "2 a"), (1, 4, ""), (2, 1, f"3 {big}"), (2, 2, f"3 {big}"),
            (2, 3, "01 +7 junk"), (2, 4, "2 10")]
    res = jobs.mean_job(spark, lines_df(spark, rows), out_dir, T)
    assert res.label == "6_num_20240102T030405"
    assert dict((r["key"], r["mean"]) for r in res.rows.collect()) == {1: 4.0, 2: 10.0, 3: float(big)}
    assert sorted(read_in_order(res.path)) == ["(1, 4.0)", "(2, 10.0)", "(3, 9.223372036854776e+18)"]
    bad = sorted(tuple(r) for r in spark.read.parquet(res.quarantine_path).collect())
    assert bad == [(1, 3, "2 a"), (1, 4, "")]


def test_rounded_mean_job_uses_binary_half_even(spark, out_dir):
    rows = [(1, i + 1, f"7 {v}") for i, v in enumerate([2, 3, 3, 3, 3, 3, 3, 1])] + [(1, 100, "9 5001")]
    res = jobs.mean_job(spark, lines_df(spark, rows), out_dir, T, digits=2)
    # 21/8 = 2.625 is an exact tie and rounds to the even digit
    assert sorted(read_in_order(res.path)) == ["(7, 2.62)", "(9, 5001.0)"]


def test_strict_mean_job_fails_and_writes_nothing(spark, out_dir):
    rows = [(1, 1, "1 2"), (1, 2, "1\t2")]
    with pytest.raises(jobs.InvalidLineError) as err:
        jobs.mean_job(spark, lines_df(spark, rows), out_dir, T, strict=True)
    assert (err.value.file_id, err.value.line_no) == (1, 2)
    assert [n for n in storage.list_names(spark, out_dir) if not n.startswith("_")] == []


def test_per_file_jobs_write_one_folder_per_file(spark, out_dir):
    objects = spark.createDataFrame(
        [(1, "b", "k1", "numbers", T, None), (2, "b", "k2", "numbers", T, None), (3, "b", "k3", "numbers", T, None)],
        "file_id bigint, bucket string, object_key string, kind string, uploaded_at timestamp, content_type string",
    )
    rows = [(1, 1, "3"), (1, 2, "4"), (1, 3, "5"), (2, 1, "8")]
    out = os.path.join(out_dir, "run")
    res = jobs.prime_job_per_file(spark, objects, lines_df(spark, rows), out, T)
    assert sorted(n for n in os.listdir(out) if n.startswith("file_id=")) == ["file_id=1", "file_id=2", "file_id=3"]
    assert os.listdir(os.path.join(out, "file_id=2")) == ["label=1_num_20240102T030405"]
    assert os.listdir(os.path.join(out, "file_id=3")) == ["label=0_num_20240102T030405"]
    assert read_in_order(os.path.join(out, "file_id=1", "label=3_num_20240102T030405")) == ["3", "5"]


def test_entry_points_take_input_output_and_time(spark, data_dir, out_dir):
    root, time = os.path.join(data_dir, "sf0.001"), datetime(2026, 3, 4, 5, 6, 7)
    for job, kind in ((landing_jobs.run_prime_job, "primes"), (landing_jobs.run_mean_job, "means")):
        run = job(spark, root, os.path.join(out_dir, kind), time)
        assert run.path == os.path.join(out_dir, kind, f"{run.count}_num_20260304T050607")
        assert spark.read.text(run.path).count() == run.rows.count() > 0


def test_strict_sets_appear_together_or_not_at_all(spark, out_dir):
    rows = [(1, "1 10"), (1, "1 5"), (2, "3 4"), (2, "1 1")]
    lines = spark.createDataFrame(rows, "spec_id long, line string")
    run = jobs.strict_mean_job_per_set(spark, lines, f"{out_dir}/good", datetime(2026, 1, 1), by="spec_id")
    assert sorted(map(tuple, run.rows.collect())) == [(1, 1, 2, 7.5), (2, 1, 1, 1.0), (2, 3, 1, 4.0)]
    assert [r.value for r in spark.read.text(f"{out_dir}/good/spec_id=1/label=2_num_20260101T000000").collect()] == ["(1, 7.5)"]
    with pytest.raises(Exception, match="invalid line: 7 x"):
        bad = lines.union(spark.createDataFrame([(2, "7 x")], lines.schema))
        jobs.strict_mean_job_per_set(spark, bad, f"{out_dir}/bad", datetime(2026, 1, 1), by="spec_id")
    assert not os.path.exists(f"{out_dir}/bad")


def test_generated_sets_are_averaged_from_their_text(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    found = landing_jobs.generate_and_mean_job(spark, root)
    pairs = landing_jobs.generate_pairs_job(spark, root)
    want = pairs.groupBy("spec_id", "key").agg(F.count("*").alias("cnt"), F.avg("value").alias("mean"))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, want.collect()))

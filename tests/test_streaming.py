import os
from datetime import datetime, timedelta

from numbrew.streaming import landing_streams as S

LINES = "file_id bigint, line_no bigint, line string, loaded_at timestamp"


def land(spark, folder, rows):
    spark.createDataFrame(rows, LINES).coalesce(1).write.parquet(folder)


def test_mean_stream_restarts_without_double_counting(spark, out_dir):
    t0 = datetime(2026, 10, 1)
    src = os.path.join(out_dir, "landing")
    run = S.StreamRun(src, os.path.join(out_dir, "ckpt"), os.path.join(out_dir, "out"))
    # made-up arrivals; the third re-delivers earlier lines
    first = [(1, 1, "1 10", t0), (1, 2, "1 20", t0), (1, 3, "x", t0), (1, 3, "x", t0)]
    second = [(2, 1, "2 7", t0 + timedelta(days=5)), (2, 2, "1 30", t0 + timedelta(days=5))]
    again = [(1, 1, "1 10", t0), (2, 1, "2 7", t0 + timedelta(days=5))]
    land(spark, os.path.join(src, "a=1"), first)
    S.mean_stream(spark, run)
    land(spark, os.path.join(src, "a=2"), second)
    S.mean_stream(spark, run)
    land(spark, os.path.join(src, "a=3"), again)
    S.mean_stream(spark, run)
    got = {r["key"]: (int(r["total"]), r["cnt"], r["mean"]) for r in S.mean_stream_result(spark, run.output).collect()}
    assert got == {1: (60, 3, 20.0), 2: (7, 1, 7.0)}
    bad = spark.read.parquet(os.path.join(run.output, "quarantine")).collect()
    assert [(r["file_id"], r["line_no"], r["line"]) for r in bad] == [(1, 3, "x")]


def test_prime_stream_appends_each_prime_once(spark, out_dir):
    t0 = datetime(2026, 10, 1)
    src = os.path.join(out_dir, "landing")
    run = S.StreamRun(src, os.path.join(out_dir, "ckpt"), os.path.join(out_dir, "out"))
    land(spark, os.path.join(src, "a=1"), [(1, 1, "7", t0), (1, 2, "8", t0), (1, 3, " 5", t0)])
    S.prime_stream(spark, run)
    land(spark, os.path.join(src, "a=2"), [(1, 1, "7", t0), (2, 1, "11", t0 + timedelta(days=9))])
    S.prime_stream(spark, run)
    primes = S.read_batches(spark, os.path.join(run.output, "primes"), "file_id bigint, line_no bigint, n bigint")
    assert sorted(tuple(r) for r in primes.collect()) == [(1, 1, 7), (2, 1, 11)]


def test_late_lines_and_old_copies_count_once(spark, out_dir):
    t0 = datetime(2026, 10, 20)
    src = os.path.join(out_dir, "landing")
    run = S.StreamRun(src, os.path.join(out_dir, "ckpt"), os.path.join(out_dir, "out"), max_files_per_trigger=1)
    land(spark, os.path.join(src, "a=1"), [(1, 1, "7", t0)])
    S.prime_stream(spark, run)
    # made-up arrivals: one line loaded ten days before the newest, and a copy of the first
    land(spark, os.path.join(src, "a=2"), [(2, 1, "11", t0 - timedelta(days=10)), (2, 2, "x", t0 - timedelta(days=10))])
    land(spark, os.path.join(src, "a=3"), [(1, 1, "7", t0), (2, 1, "11", t0 - timedelta(days=10))])
    S.prime_stream(spark, run)
    primes = S.read_batches(spark, os.path.join(run.output, "primes"), "file_id bigint, line_no bigint, n bigint")
    assert sorted(tuple(r) for r in primes.collect()) == [(1, 1, 7), (2, 1, 11)]
    bad = S.read_batches(spark, os.path.join(run.output, "quarantine"), "file_id bigint, line_no bigint, line string")
    assert [tuple(r) for r in bad.collect()] == [(2, 2, "x")]

"""Text objects read by bucket and key; all keys and lines are made up for the test."""

import re
from datetime import datetime

import pytest

from numbrew.plans import jobs

OBJECTS = {
    ("b1", "a b/[1]{x}*?+%20é.txt"): "\ufeff1\r\n2\r3\n\n\ufeff4\n 5 ",
    ("b1", "a b/1.txt"): "other\n",
    ("b1", "a b/empty"): "",
    ("b2", "a*"): "".join(f"{'x' * (i % 50)}{i}{end}" for i in range(5000) for end in [("\n", "\r\n", "\r")[i % 3]]),
    ("b2", "ab"): "y" * 30_000 + "\nz\n" + "y" * 30_000,
}


def plain_lines(text):
    lines = re.split("\r\n|\r|\n", text.removeprefix("\ufeff"))
    return lines if lines[-1] else lines[:-1]


@pytest.fixture()
def store(tmp_path):
    for (bucket, key), text in OBJECTS.items():
        path = tmp_path / bucket / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return f"file:{tmp_path}/"


@pytest.fixture()
def small_splits(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4001")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_jobs_start_from_text_objects(spark, tmp_path):
    texts = {("b", "n[1].txt"): "7\r\n8\n\n11\n007\n", ("b", "n1.txt"): "x\n", ("c", "n"): "", ("b", "p"): "1 2\n1 5\nbad\n", ("c", "p*"): "2 1\n1\n"}
    for (bucket, key), text in texts.items():
        (tmp_path / bucket).mkdir(exist_ok=True)
        (tmp_path / bucket / key).write_bytes(text.encode())
    store, time = f"{tmp_path}/", datetime(2026, 1, 2)
    run = jobs.prime_job_from_objects(spark, list(texts)[:3], f"{tmp_path}/primes", time, store)
    assert sorted(map(tuple, run.rows.collect())) == [("b", "n[1].txt", 1, 7), ("b", "n[1].txt", 4, 11), ("b", "n[1].txt", 5, 7)]
    assert [r.value for r in spark.read.text(f"{run.path}/file_id=0/label=4_num_20260102T000000").collect()] == ["7", "11", "7"]
    for name in ("file_id=1/label=0", "file_id=2/label=0"):
        assert (tmp_path / "primes" / f"{name}_num_20260102T000000").is_dir()
    places = spark.read.parquet(f"{run.path}/_objects").select("file_id", "bucket", "object_key", "valid_lines")
    assert sorted(map(tuple, places.collect())) == [(0, "b", "n[1].txt", 4), (1, "b", "n1.txt", 0), (2, "c", "n", 0)]
    run = jobs.mean_job_from_objects(spark, list(texts)[3:], f"{tmp_path}/means", time, store)
    assert (run.label, sorted(map(tuple, run.rows.collect()))) == ("3_num_20260102T000000", [(1, 3.5), (2, 1.0)])
    assert sorted(map(tuple, spark.read.parquet(run.quarantine_path).collect())) == [("b", "p", 3, "bad"), ("c", "p*", 2, "1")]

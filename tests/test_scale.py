"""Jobs whose tasks must not grow with the number of lines or files; all lines are made up for the test."""

import os
from datetime import datetime

import pytest

from numbrew.operators import reports
from numbrew.plans import jobs
from numbrew.sinks.spread import _blocks, write_in_k_files
from numbrew.streaming import landing_streams as S

T0 = datetime(2026, 10, 1)
LINES = "file_id bigint, line_no bigint, line string, loaded_at timestamp"


@pytest.fixture()
def lines(spark):
    rows = [(f, n, f"{n} {f}" if n % 5 else "x", T0) for f in range(30) for n in range(1, 21)]
    return spark.createDataFrame(rows + rows[:7] + rows[:3], LINES)


@pytest.fixture()
def objects(spark):
    return spark.createDataFrame([(f, "pairs") for f in range(30)], "file_id bigint, kind string")


def shuffled_by_line(df):
    """Whether the plan deals rows out by their line."""
    return any("line_no#" in part.split(")")[0] for part in df._jdf.queryExecution().toString().split("hashpartitioning(")[1:])


def test_validation_report_moves_no_lines(objects, lines):
    report = reports.validation_report(objects, lines.limit(0), lines)
    assert not shuffled_by_line(report)
    # seven lines have two rows, three of them a third
    assert sorted(map(tuple, report.collect())) == [(f, "pairs", 20, 16, 4, 0 if f else 10) for f in range(30)]


def test_valid_lines_are_counted_where_they_are_read(spark, lines):
    counts = reports.count_valid_lines(spark, lines.limit(0), lines)
    assert not shuffled_by_line(counts)
    assert sorted(map(tuple, counts.collect())) == [("numbers", 0), ("pairs", 480)]


def test_valid_lines_are_counted_without_a_table_of_copies(spark, lines):
    counts = reports.count_valid_lines(spark, lines.where("file_id < 3"), lines)
    assert "Join" not in counts._jdf.queryExecution().toString()
    # every line is a pair or "x", so no number line is valid
    assert sorted(map(tuple, counts.collect())) == [("numbers", 0), ("pairs", 480)]


def test_means_per_file_write_few_files(spark, out_dir, objects, lines):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.files.openCostInBytes", "134217728")  # a task for each stored file
    try:
        run = jobs.mean_job_per_file(spark, objects, lines, f"{out_dir}/means", T0)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    parts = [name for folder, _, names in os.walk(run.path) if "file_id=" in folder for name in names if name.startswith("part-")]
    assert 30 <= len(parts) < 30 + 8
    assert run.rows.count() == 480


def test_lines_travel_to_their_file_as_compressed_blocks(spark, out_dir):
    rows = spark.range(40_000).selectExpr("id % 3 AS file_id", "id AS line_no", "concat(id % 100, ' ', hash(id) % 10000) AS line").coalesce(2)
    blocks = _blocks(rows, 6, ("file_id", "line_no")).selectExpr("count(*)", "sum(octet_length(block))").first()
    text = rows.selectExpr("sum(octet_length(line) + 1)").first()[0]
    assert blocks[0] <= 6 * 6 and blocks[1] < 0.7 * text
    for n in (40_000, 6):
        some = rows.where(f"line_no < {n}").repartition(4)
        write_in_k_files(spark, some, f"{out_dir}/{n}", 6)
        sizes = [os.path.getsize(f"{out_dir}/{n}/{name}") for name in os.listdir(f"{out_dir}/{n}") if name.startswith("part-")]
        assert len(sizes) == 6 and min(sizes) > 0
        assert sorted(r.value for r in spark.read.text(f"{out_dir}/{n}").collect()) == sorted(r.line for r in some.collect())


def deliver(spark, source, batch):
    """Lines of a new file, and copies of lines from the first batch and the one before."""
    new = [(batch, n, f"{n % 2} {n}" if n % 70 else "x", T0) for n in range(1, 141)]
    old = [(f, n, f"{n % 2} {n}" if n % 70 else "x", T0) for f in {0, max(0, batch - 1)} for n in (64, 65, 70)]
    spark.createDataFrame(new + new[:5] + (old if batch else []), LINES).coalesce(1).write.parquet(f"{source}/a={batch:02}")


def stream_run(spark, out_dir, batches):
    for i in range(batches):
        deliver(spark, f"{out_dir}/in", i)
    return S.StreamRun(f"{out_dir}/in", f"{out_dir}/checkpoint", f"{out_dir}/out", max_files_per_trigger=1)


def test_mean_stream_remembers_lines_as_bits(spark, out_dir):
    run = stream_run(spark, out_dir, 13)
    S.mean_stream(spark, run)
    got = {r.key: (int(r.total), r.cnt) for r in S.mean_stream_result(spark, run.output).collect()}
    values = [n for n in range(1, 141) if n % 70]
    assert got == {k: (13 * sum(n for n in values if n % 2 == k), 13 * sum(n % 2 == k for n in values)) for k in (0, 1)}
    assert not os.path.exists(f"{run.checkpoint}/state")
    places = spark.read.parquet(f"{run.output}/places/lines")
    assert places.where("batch_id = 10").count() == 11 * 3 and places.where("batch_id = 12").count() <= 3 + 4


def test_pair_ingest_keeps_no_state_of_lines(spark, out_dir):
    run = stream_run(spark, out_dir, 3)
    S.pair_ingest(spark, run)
    pairs = spark.read.parquet(f"{run.output}/pairs").select("file_id", "line_no", "key", "value").collect()
    assert sorted(map(tuple, pairs)) == [(f, n, n % 2, n) for f in range(3) for n in range(1, 141) if n % 70]
    bad = spark.read.parquet(f"{run.output}/quarantine").select("file_id", "line_no", "line").collect()
    assert sorted(map(tuple, bad)) == [(f, n, "x") for f in range(3) for n in (70, 140)]
    assert not os.path.exists(f"{run.checkpoint}/state")


def test_validation_counts_keep_no_state_of_lines(spark, out_dir):
    run = stream_run(spark, out_dir, 3)
    # the same places hold number lines too, which are lines of their own
    S.validation_count_stream(spark, run, run.source)
    got = S.latest_batch(spark, f"{run.output}/state").select("file_id", "kind", "valid_lines", "invalid_lines").collect()
    assert sorted(map(tuple, got)) == [(f, *c) for f in range(3) for c in (("numbers", 0, 140), ("pairs", 138, 2))]
    assert not os.path.exists(f"{run.checkpoint}/state")


def test_batch_without_copies_is_not_joined(spark, out_dir, lines):
    once = lines.dropDuplicates(["file_id", "line_no"])
    assert "Join" not in S.new_lines(once, f"{out_dir}/places", 0)._jdf.queryExecution().toString()
    again = S.new_lines(lines.unionByName(lines.selectExpr("file_id + 20 AS file_id", "line_no", "line", "loaded_at")), f"{out_dir}/places", 1)
    assert sorted((r.file_id, r.line_no) for r in again.collect()) == [(f, n) for f in range(30, 50) for n in range(1, 21)]


def test_validation_counts_need_only_the_places_of_lines(spark, out_dir, monkeypatch):
    monkeypatch.setattr(S, "new_lines", None)
    run = stream_run(spark, out_dir, 2)
    S.validation_count_stream(spark, run, run.source)
    got = S.latest_batch(spark, f"{run.output}/state").select("file_id", "kind", "valid_lines", "invalid_lines").collect()
    assert sorted(map(tuple, got)) == [(f, *c) for f in range(2) for c in (("numbers", 0, 140), ("pairs", 138, 2))]

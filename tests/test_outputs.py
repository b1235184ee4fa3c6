import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from numbrew.functions.hashing import uniform_int
from numbrew.plans import jobs
from numbrew.sources.landing import LINE_SCHEMA

TIME = datetime(2026, 10, 1)


def land(spark, folder, name, rows):
    rows = [(f, n, line, TIME) for f, n, line in rows]
    spark.createDataFrame(rows, LINE_SCHEMA).write.mode("append").parquet(os.path.join(folder, name))
    return spark.read.schema(LINE_SCHEMA).parquet(os.path.join(folder, name))


def test_a_rerun_sees_lines_that_landed_since(spark, out_dir):
    first = jobs.mean_job(spark, land(spark, out_dir, "pairs", [(1, 1, "1 10")]), out_dir, TIME)
    second = jobs.mean_job(spark, land(spark, out_dir, "pairs", [(2, 1, "1 20")]), out_dir, TIME)
    assert (first.count, second.count) == (1, 2)
    assert [tuple(r) for r in second.rows.collect()] == [(1, 15.0)]
    first = jobs.prime_job(spark, land(spark, out_dir, "numbers", [(1, 1, "7"), (1, 2, "8")]), out_dir + "/p", TIME)
    second = jobs.prime_job(spark, land(spark, out_dir, "numbers", [(2, 1, "11")]), out_dir + "/p", TIME)
    assert (first.count, second.count) == (2, 3)
    assert [r["value"] for r in spark.read.text(second.path).collect()] == ["7", "11"]


def test_strict_job_names_the_bad_line_and_writes_nothing(spark, out_dir):
    lines = land(spark, out_dir, "pairs", [(1, 1, "1 10"), (1, 2, "x")])
    with pytest.raises(jobs.InvalidLineError) as error:
        jobs.mean_job(spark, lines, out_dir + "/out", TIME, strict=True)
    assert (error.value.file_id, error.value.line_no) == (1, 2)
    assert not os.path.exists(out_dir + "/out")
    good = jobs.mean_job(spark, lines.where("line_no = 1"), out_dir + "/out", TIME, strict=True)
    assert [tuple(r) for r in good.rows.collect()] == [(1, 10.0)]


def test_uniform_over_all_64_bits(spark):
    draw = uniform_int(F.lit(-(1 << 63)), F.lit((1 << 63) - 1), F.col("id"))
    quarters = spark.range(8000).select(F.floor(draw / F.lit(float(1 << 62))).alias("q")).groupBy("q").count().collect()
    assert {r["q"] for r in quarters} == {-2, -1, 0, 1}
    assert all(1800 < r["count"] < 2200 for r in quarters)

"""Lines counted once, whatever number of copies they have."""

import random
from collections import Counter

from pyspark.sql import functions as F

from numbrew.operators.aggregates import sum_count_by_key
from numbrew.operators.copies import aggregate_once, repeated_lines, with_copies
from numbrew.operators.pairs import counted_pairs


def test_repeated_lines_have_exact_counts(spark):
    pick = random.Random(4)
    lines = [(f, n) for f in (1, 2, 9) for n in range(1, 200)]
    # from 16 copies on, counts of neighbouring lines run into each other; from 128 on, they leave 64 bits
    rows = [line for line in lines for _ in range(pick.choice([1, 1, 1, 1, 2, 3, 15, 16, 17, 300]))] + [(5, 14)] * 500 + [(6, 0)] * 16
    want = {line: n for line, n in Counter(rows).items() if n > 1}
    pick.shuffle(rows)
    got = repeated_lines(spark.createDataFrame(rows, "file_id long, line_no long").repartition(5)).collect()
    assert len(got) == len(want) and {(r.file_id, r.line_no): r.copies for r in got} == want


def test_sums_count_each_line_once_and_shuffle_no_lines(spark, tmp_path):
    big = 2**63 - 1
    lines = [(1, 1, "1 5"), (1, 2, f"1 {big}"), (1, 2, f"1 {big}"), (1, 3, "x 1"), (1, 3, "x 1"), (2, 1, "-2 7"), (2, 1, "-2 7"), (2, 1, "-2 7"), (2, 2, "3 x")]
    table = spark.createDataFrame(lines, "file_id long, line_no long, line string")
    table.write.parquet(str(tmp_path / "lines"))
    table = spark.read.parquet(str(tmp_path / "lines"))
    sums = sum_count_by_key(counted_pairs(table))
    assert sorted(map(tuple, sums.collect())) == [(-2, 7, 1), (1, big + 5, 2)]
    plan = sums._jdf.queryExecution().optimizedPlan().toString()
    assert "Deduplicate" not in plan and "line_no#" in plan
    exchanged = [row for row in sums._jdf.queryExecution().executedPlan().toString().split("\n") if "Exchange hashpartitioning" in row]
    assert exchanged and not any("line_no" in row for row in exchanged)


def test_rows_without_copies_are_plain_sums(spark):
    rows = spark.createDataFrame([(1, 1, 4), (1, 2, 6)], "file_id long, line_no long, n long")
    assert aggregate_once(rows, ["file_id"], n=F.sum("n")).collect()[0].n == 10
    assert with_copies(rows.limit(0)).count() == 0

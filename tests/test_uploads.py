"""Quartiles, range checks, daily means and changes between uploads, on small made-up tables worked out by hand."""

import os
import random
from datetime import datetime, timezone

import pytest

from numbrew.operators.quartiles import value_quartiles_by_key
from numbrew.operators.ranges import shuffled_range_check
from numbrew.plans.uploads import daily_means, refresh_daily_means, reupload_mean_changes
from numbrew.sources.landing import LINE_SCHEMA, OBJECT_SCHEMA


def at(day, hour=0):
    return datetime(2026, 10, day, hour, tzinfo=timezone.utc)


def lines(spark, rows, loaded=at(1)):
    return spark.createDataFrame([(f, n, text, t[0] if t else loaded) for f, n, text, *t in rows], LINE_SCHEMA)


def objects(spark, rows, kind):
    return spark.createDataFrame([(f, "b", key, kind, time, None) for f, key, time in rows], OBJECT_SCHEMA)


def test_quartiles_with_one_key_on_half_of_all_lines(spark):
    pick = random.Random(6)
    rows = [(1 if i % 2 else pick.randrange(2, 40), pick.choice([pick.randrange(-50, 50), pick.randrange(2**63), 7])) for i in range(6000)]
    want = set()
    for key in {k for k, _ in rows}:
        values = sorted(v for k, v in rows if k == key)
        places = [-(-q * len(values) // 4) - 1 for q in (1, 2, 3)]
        want.add((key, len(values), values[0], *[values[p] for p in places], values[-1]))
    pairs = spark.createDataFrame(rows, "key long, value long")
    assert {tuple(r) for r in value_quartiles_by_key(pairs).collect()} == want
    assert value_quartiles_by_key(pairs.limit(0)).count() == 0


def test_ranges_with_missing_repeated_and_foreign_values(spark):
    files = objects(spark, [(i, str(i), at(1)) for i in (1, 2, 3, 4)], "numbers")
    rows = [(1, 1, "3"), (1, 2, "01"), (1, 2, "01"), (1, 3, "2")]  # complete, one line delivered twice
    rows += [(2, 1, "1"), (2, 2, "1"), (2, 3, "1"), (2, 4, "0"), (2, 5, "9223372036854775807"), (2, 6, "-2"), (2, 7, ""), (2, 7, ""), (2, 8, "8")]
    rows += [(3, i, str(100_001 - i)) for i in range(1, 100_001)]
    got = {tuple(r) for r in shuffled_range_check(files, lines(spark, rows)).collect()}
    assert got == {(1, 3, 0, 0, 0, True), (2, 8, 6, 2, 2, False), (3, 100_000, 0, 0, 0, True), (4, 0, 0, 0, 0, True)}


def test_late_lines_redo_only_their_day(spark, out_dir):
    files = objects(spark, [(1, "a", at(1, 23)), (2, "b", at(2)), (3, "a", at(2, 5))], "pairs")
    first = [(1, 1, "1 10", at(3)), (2, 1, "1 30", at(3)), (2, 2, "x", at(3))]
    late = [(2, 1, "1 30", at(5)), (3, 1, "1 40", at(4)), (3, 2, "2 5", at(4))]
    table = os.path.join(out_dir, "daily")

    def stored():
        days = {d: sorted(os.listdir(os.path.join(table, d))) for d in os.listdir(table) if d.startswith("day=")}
        return days, {tuple(r) for r in daily_means(spark, table).collect()}

    day1, day2 = at(1).date(), at(2).date()
    refresh_daily_means(spark, files, lines(spark, first), table)
    before, rows = stored()
    assert rows == {(day1, 1, 1, 10.0), (day2, 1, 1, 30.0)}
    for _ in range(2):  # the second run has nothing new
        refresh_daily_means(spark, files, lines(spark, first + late), table)
        after, rows = stored()
        assert rows == {(day1, 1, 1, 10.0), (day2, 1, 2, 35.0), (day2, 2, 1, 5.0)}
        assert after["day=2026-10-01"] == before["day=2026-10-01"] and after["day=2026-10-02"] != before["day=2026-10-02"]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo"])
def test_changes_between_three_uploads(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        files = objects(spark, [(9, "a", at(1)), (4, "a", at(2)), (5, "a", at(2)), (7, "only", at(1)), (8, "empty", at(1)), (6, "empty", at(3))], "pairs")
        rows = [(9, 1, "1 10"), (9, 2, "1 20"), (9, 2, "1 20"), (9, 3, "2 1"), (4, 1, "1 15"), (4, 2, "3 3"), (5, 1, "2 2"), (7, 1, "1 1"), (6, 1, "x")]
        got = {tuple(r) for r in reupload_mean_changes(files, lines(spark, rows)).collect()}
        assert got == {(4, 9, 1, 15.0, 15.0), (4, 9, 2, 1.0, None), (4, 9, 3, None, 3.0), (5, 4, 1, 15.0, None), (5, 4, 3, 3.0, None), (5, 4, 2, None, 2.0)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")

import os
from datetime import datetime
from decimal import Decimal

from numbrew.plans import state as S
from numbrew.sinks import storage
from tests.sqlcheck import assert_same_rows, duckdb_rows, spark_rows

OBJ = "file_id bigint, bucket string, object_key string, kind string, uploaded_at timestamp, content_type string"
LINES = "file_id bigint, line_no bigint, line string, loaded_at timestamp"


def test_merge_is_exactly_once(spark, out_dir):
    t = datetime(2026, 10, 1)
    objects = spark.createDataFrame([(1, "b", "a", "pairs", t, None), (2, "b", "c", "pairs", t, None)], OBJ)
    lines = spark.createDataFrame(
        [(1, 1, "1 10", t), (1, 1, "1 10", t), (1, 2, "2 5", t), (2, 1, "1 20", t), (2, 2, "bad", t), (3, 1, "1 99", t)], LINES
    )
    state_dir = os.path.join(out_dir, "state")
    assert S.merge_new_pair_files(spark, objects.where("file_id = 1"), lines, state_dir) == 1
    assert S.merge_new_pair_files(spark, objects.where("file_id = 1"), lines, state_dir) == 0
    # a run that stops before its commit leaves an unreferenced version behind
    spark.createDataFrame([(1, Decimal(1000), 1)], "key bigint, total decimal(38,0), cnt bigint").write.parquet(
        os.path.join(state_dir, "v9-abandoned", "state")
    )
    assert S.merge_new_pair_files(spark, objects, lines, state_dir) == 1
    got = {r["key"]: (int(r["total"]), r["cnt"], r["mean"]) for r in S.merged_state(spark, state_dir).collect()}
    assert got == {1: (30, 2, 15.0), 2: (5, 1, 5.0)}


def test_latest_object_means_replaces_old_versions(spark, out_dir):
    t1, t2 = datetime(2026, 10, 1), datetime(2026, 11, 1)
    v1 = [(1, "b", "k", "pairs", t1, None), (2, "b", "other", "pairs", t1, None)]
    v2 = v1 + [(3, "b", "k", "pairs", t2, None)]
    lines = spark.createDataFrame([(1, 1, "1 10", t1), (1, 2, "5 1", t1), (2, 1, "2 4", t1), (3, 1, "1 30", t2)], LINES)
    table = os.path.join(out_dir, "latest")
    S.refresh_latest_object_means(spark, spark.createDataFrame(v1, OBJ), lines, table)
    S.refresh_latest_object_means(spark, spark.createDataFrame(v2, OBJ), lines, table)
    got = sorted(tuple(r) for r in S.read_rows(spark, table, S.MEANS_SCHEMA).collect())
    assert got == [("b", "k", 3, 1, 30.0), ("b", "other", 2, 2, 4.0)]


def test_latest_object_means_matches_sql(spark, data_dir):
    from numbrew.plans import landing_jobs as L
    from numbrew.plans import landing_sql as Q

    root = os.path.join(data_dir, "sf0.01")
    assert_same_rows(spark_rows(L.latest_object_means(spark, root)), duckdb_rows(root, Q.LATEST_OBJECT_MEANS))
    assert_same_rows(spark_rows(L.merge_sum_count_upsert(spark, root)), duckdb_rows(root, Q.MERGED_SUM_COUNT_MEAN_BY_KEY))


def test_scratch_dir_is_fresh(spark):
    a, b = storage.scratch_dir(spark, "x"), storage.scratch_dir(spark, "x")
    assert a != b

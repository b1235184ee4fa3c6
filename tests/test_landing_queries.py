import os

import pytest
from pyspark.sql import functions as F

from numbrew.plans import landing_jobs as L
from numbrew.plans import landing_sql as S
from tests.sqlcheck import assert_same_rows, duckdb_rows, spark_rows

CHECKS = [
    (L.sum_count_by_key, S.SUM_COUNT_BY_KEY),
    (L.sum_count_by_key_per_file, S.SUM_COUNT_BY_KEY_PER_FILE),
    (L.group_values_by_key, S.GROUP_VALUES_BY_KEY),
    (L.count_valid_lines, S.COUNT_VALID_LINES),
    (L.mean_job, S.MEANS_BY_KEY),
    (L.rounded_mean_job, S.ROUNDED_MEANS_BY_KEY),
    (L.value_counts_by_key, S.VALUE_COUNTS_BY_KEY),
    (L.value_quartiles_by_key, S.VALUE_QUARTILES_BY_KEY),
    (L.shuffled_range_check, S.SHUFFLED_RANGE_CHECK),
    (L.reupload_mean_changes, S.REUPLOAD_MEAN_CHANGES),
    (L.daily_means_backfill, S.DAILY_MEANS),
    (L.key_skew_report, S.KEY_SKEW_REPORT),
    (L.number_range_report, S.NUMBER_RANGE_REPORT),
    (L.head_check, S.HEAD_CHECK),
    (L.parse_number_lines, S.PARSE_NUMBER_LINES),
    (L.invalid_number_lines, S.INVALID_NUMBER_LINES),
    (L.split_pair_tokens, S.SPLIT_PAIR_TOKENS),
    (L.parse_pair_lines, S.PARSE_PAIR_LINES),
    (L.invalid_pair_lines, S.INVALID_PAIR_LINES),
    (L.validation_report_per_file, S.VALIDATION_REPORT_PER_FILE),
    (L.normalize_number_lines, S.NORMALIZE_NUMBER_LINES),
    (L.normalize_pair_lines, S.NORMALIZE_PAIR_LINES),
    (L.dedupe_line_rows, S.DEDUPE_LINE_ROWS),
    (L.rewrite_pairs_in_k_files, S.REWRITE_PAIRS),
    (L.validate_gen_specs, S.VALID_GEN_SPECS),
    (L.sort_numbers_job, S.SORTED_NUMBERS),
    (L.value_outlier_lines, S.VALUE_OUTLIER_LINES),
    (L.duplicate_uploads, S.DUPLICATE_UPLOADS),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CHECKS, ids=[q.__name__ for q, _ in CHECKS])
def test_query_matches_sql(spark, data_dir, folder, query, sql):
    root = os.path.join(data_dir, folder)
    assert_same_rows(spark_rows(query(spark, root)), duckdb_rows(root, sql))


def test_mean_job_per_file_matches_sql(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = L.mean_job_per_file(spark, root)
    valid = {r["file_id"]: r["cnt"] for r in L.sum_count_by_key_per_file(spark, root).groupBy("file_id").agg(F.sum("cnt").alias("cnt")).collect()}
    for r in got.select("file_id", "label").distinct().collect():
        assert r["label"] == f"{valid[r['file_id']]}_num_20240102T030405"
    assert_same_rows(spark_rows(got.select("file_id", "key", "mean")), duckdb_rows(root, S.MEANS_PER_FILE))

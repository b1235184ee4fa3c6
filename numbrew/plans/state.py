"""Stored state that runs update: merged per-key sums and per-object results.

A ``VersionedTable`` is a folder of immutable versions.  A run writes its new
version (one or more Parquet tables) into a fresh folder, then commits it by
creating a marker named ``<version>-<attempt>`` under ``_commits``.  Readers
take the newest committed version only, so a run stopped part way leaves
nothing visible and the next run starts again from the last commit.  The
tables kept this way are small (one row per key, file or object), so each
run rewrites them whole.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from numbrew.operators.aggregates import merge_sum_counts, sum_count_by_key, with_mean
from numbrew.operators.numbers import flag_primes, valid_numbers
from numbrew.operators.pairs import parse_pair_lines
from numbrew.sinks import storage
from numbrew.sources.landing import NUMBERS, PAIRS, current_versions


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _commits(self) -> list[tuple[int, str]]:
        out = []
        for name in storage.list_names(self.spark, storage.join(self.path, "_commits")):
            version, _, attempt = name.partition("-")
            if version.isdigit() and attempt:
                out.append((int(version), attempt))
        return sorted(out)

    def current(self) -> tuple[int, str] | None:
        commits = self._commits()
        return commits[-1] if commits else None

    def read(self, part: str, schema: str) -> DataFrame:
        cur = self.current()
        if cur is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(storage.join(self.path, f"v{cur[0]}-{cur[1]}", part))

    def commit(self, parts: dict[str, DataFrame]) -> int:
        cur = self.current()
        version = 1 if cur is None else cur[0] + 1
        attempt = uuid.uuid4().hex
        folder = storage.join(self.path, f"v{version}-{attempt}")
        for name, df in parts.items():
            df.write.parquet(storage.join(folder, name))
        storage.make_dirs(self.spark, storage.join(self.path, "_commits", f"{version}-{attempt}"))
        return version


SUM_STATE_SCHEMA = "key bigint, total decimal(38,0), cnt bigint"
LEDGER_SCHEMA = "file_id bigint"


def merge_new_pair_files(spark: SparkSession, objects: DataFrame, pair_lines: DataFrame, state_dir: str) -> int:
    """Add every not-yet-merged pairs file into the per-key state, once.

    The merged-file ledger is committed with the state in one version, so a
    repeated or restarted run skips files already merged and never counts a
    line twice.  Returns the number of files merged by this run.
    """
    table = VersionedTable(spark, state_dir)
    state = table.read("state", SUM_STATE_SCHEMA)
    ledger = table.read("ledger", LEDGER_SCHEMA)
    new_files = (
        objects.where(F.col("kind") == PAIRS).select("file_id").distinct().join(ledger, "file_id", "left_anti")
    ).persist()
    try:
        merged = new_files.count()
        if merged == 0:
            return 0
        lines = pair_lines.join(new_files, "file_id", "left_semi")
        partial = sum_count_by_key(parse_pair_lines(lines))
        new_state = merge_sum_counts(state.unionByName(partial))
        table.commit({"state": new_state, "ledger": ledger.unionByName(new_files)})
        return merged
    finally:
        new_files.unpersist()


def merged_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """key, total, cnt, mean of the newest committed state."""
    state = VersionedTable(spark, state_dir).read("state", SUM_STATE_SCHEMA)
    return with_mean(state).select("key", "total", "cnt", "mean")


MEANS_SCHEMA = "bucket string, object_key string, file_id bigint, key bigint, mean double"
PRIME_COUNTS_SCHEMA = "bucket string, object_key string, file_id bigint, valid_lines bigint, primes bigint"
VERSIONS_SCHEMA = "bucket string, object_key string, file_id bigint"


def _changed_objects(objects: DataFrame, kind: str, stored_versions: DataFrame) -> DataFrame:
    current = current_versions(objects.where(F.col("kind") == kind)).select("bucket", "object_key", "file_id")
    return current.join(stored_versions, ["bucket", "object_key", "file_id"], "left_anti")


def _upsert(table: VersionedTable, stored: DataFrame, versions: DataFrame, changed: DataFrame, fresh: DataFrame) -> None:
    """Replace every row of a changed object by its fresh rows, keep the rest."""
    keys = changed.select("bucket", "object_key")
    table.commit(
        {
            "rows": stored.join(keys, ["bucket", "object_key"], "left_anti").unionByName(fresh),
            "versions": versions.join(keys, ["bucket", "object_key"], "left_anti").unionByName(changed),
        }
    )


def refresh_latest_object_means(spark: SparkSession, objects: DataFrame, pair_lines: DataFrame, table_dir: str) -> None:
    """Per-key means of the current version of every pairs object, upserted.

    Only objects whose current upload differs from the stored one are
    recomputed; all rows of a replaced version are dropped.
    """
    table = VersionedTable(spark, table_dir)
    stored = table.read("rows", MEANS_SCHEMA)
    versions = table.read("versions", VERSIONS_SCHEMA)
    changed = _changed_objects(objects, PAIRS, versions).persist()
    try:
        lines = pair_lines.join(changed.select("file_id"), "file_id", "left_semi")
        means = with_mean(sum_count_by_key(parse_pair_lines(lines), by=("file_id", "key")))
        fresh = changed.join(means, "file_id").select("bucket", "object_key", "file_id", "key", "mean")
        _upsert(table, stored, versions, changed, fresh)
    finally:
        changed.unpersist()


def refresh_latest_object_prime_counts(
    spark: SparkSession, objects: DataFrame, number_lines: DataFrame, table_dir: str
) -> None:
    """Valid-line and prime counts of the current version of every numbers object, upserted."""
    table = VersionedTable(spark, table_dir)
    stored = table.read("rows", PRIME_COUNTS_SCHEMA)
    versions = table.read("versions", VERSIONS_SCHEMA)
    changed = _changed_objects(objects, NUMBERS, versions).persist()
    try:
        lines = number_lines.join(changed.select("file_id"), "file_id", "left_semi")
        counts = flag_primes(valid_numbers(lines)).groupBy("file_id").agg(
            F.count(F.lit(1)).alias("valid_lines"), F.count_if(F.col("is_prime")).alias("primes")
        )
        fresh = changed.join(counts, "file_id", "left").select(
            "bucket",
            "object_key",
            "file_id",
            F.coalesce("valid_lines", F.lit(0)).cast("bigint").alias("valid_lines"),
            F.coalesce("primes", F.lit(0)).cast("bigint").alias("primes"),
        )
        _upsert(table, stored, versions, changed, fresh)
    finally:
        changed.unpersist()


def read_rows(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    return VersionedTable(spark, table_dir).read("rows", schema)


def uploaded_before(objects: DataFrame, cut: datetime) -> DataFrame:
    return objects.where(F.col("uploaded_at") <= F.lit(cut))

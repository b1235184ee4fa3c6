"""Batch jobs: the prime job, the mean job and their per-file forms.

Each job takes DataFrames of landing lines, an output base folder and the run
time, writes text output under ``<base>/<count>_num_<time>``, and returns a
``RunResult`` whose ``rows`` DataFrame holds the job's result rows, read from a
table in the session's shared scratch folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from numbrew.functions.exact import float_text
from numbrew.functions.parsing import canonical_number, pair_key_value, pair_valid, unsigned_value
from numbrew.operators.aggregates import rounded_mean, sum_count_by_key, with_mean
from numbrew.operators.copies import aggregate_once, with_copies
from numbrew.operators.numbers import flag_primes, valid_numbers
from numbrew.operators.ordering import numbered
from numbrew.operators.pairs import counted_pairs, invalid_pair_lines
from numbrew.sinks import storage
from numbrew.sinks.text import label_column, publish, run_label, run_stamp
from numbrew.sources.text import S3, data_set_lines, object_lines, unplaced_lines

PRIME_ORDER = ("file_id", "line_no")


class InvalidLineError(ValueError):
    """A strict job met a line it cannot parse."""

    def __init__(self, file_id: int, line_no: int, line: str | None = None):
        super().__init__(f"invalid line: file_id={file_id} line_no={line_no} text={line!r}")
        self.file_id = file_id
        self.line_no = line_no
        self.line = line


@dataclass
class RunResult:
    label: str
    path: str
    count: int
    rows: DataFrame
    quarantine_path: str | None = None


def tuple_line_of(key: str, mean: F.Column) -> F.Column:
    """'(key, mean)' text, the mean in shortest round-trip form ('5001.0')."""
    return F.concat(F.lit("("), F.col(key).cast("string"), F.lit(", "), float_text(mean), F.lit(")"))


def tuple_line(key: str, mean: str) -> F.Column:
    return tuple_line_of(key, F.col(mean))


def prime_job(
    spark: SparkSession,
    number_lines: DataFrame,
    out_base: str,
    run_time: datetime,
    overwrite: bool = False,
    order_by: tuple[str, ...] = PRIME_ORDER,
) -> RunResult:
    """Primes of the valid number lines, written one per line in line order.

    ``order_by`` names the columns that identify a line and give the output
    order (file_id, line_no for landing lines).

    One pass over the input stores the primes and counts the valid lines; the
    count names the folder.  Output: ``<out_base>/<C>_num_<T>`` holding
    the primes in ``order_by`` order; result rows: ``order_by`` columns and n.
    """
    valid = Observation()
    flagged = flag_primes(valid_numbers(number_lines, order_by)).observe(valid, F.count(F.lit(1)).alias("lines"))
    primes = storage.stored(flagged.where(F.col("is_prime")).select(*order_by, "n"), "primes")
    count = valid.get["lines"]
    label = run_label(count, run_time)
    final = storage.join(out_base, label)

    def write(path: str, mode: str) -> None:
        primes.orderBy(*order_by).select(canonical_number(F.col("n")).alias("line")).write.mode(mode).text(path)

    publish(spark, final, write, overwrite)
    return RunResult(label, final, count, primes)


def sort_numbers_job(spark: SparkSession, number_lines: DataFrame, out_base: str, run_time: datetime, overwrite: bool = False) -> RunResult:
    """All valid numbers in ascending order, one per line; files in name order give the whole sequence.

    Result rows: ``pos``, the place from 1, and ``n``.  Equal numbers on different
    lines take a place each, and however many there are, they are spread over tasks.
    """
    placed = storage.stored(numbered(valid_numbers(number_lines), ["n", "file_id", "line_no"]).select("pos", "n"), "sorted-numbers")
    count = placed.count()
    label = run_label(count, run_time)
    final = storage.join(out_base, label)

    def write(path: str, mode: str) -> None:
        placed.orderBy("pos").select(canonical_number(F.col("n")).alias("line")).write.mode(mode).text(path)

    publish(spark, final, write, overwrite)
    return RunResult(label, final, count, placed)


def prime_job_per_set(spark: SparkSession, folder: str, by: str, out_dir: str, run_time: datetime, overwrite: bool = False) -> RunResult:
    """The prime job once for each text data set under ``<folder>/<by>=<set>/``, all in one run.

    Outputs are laid out as those of ``prime_job_per_file``, with the set as
    ``file_id``.  Result rows: ``by``, ``pos`` (the line's place in its set) and ``n``.
    """
    lines = data_set_lines(spark, folder, by).select(F.col(by).alias("file_id"), F.col("pos").alias("line_no"), "line")
    counted = storage.stored(lines.withColumn("n", unsigned_value(F.col("line"))).drop("line"), "set-numbers")
    valid_lines = counted.groupBy("file_id").agg(F.count("n").alias("valid_lines"))
    run = _write_primes_per_file(spark, valid_lines.select("file_id"), counted.where("n IS NOT NULL"), valid_lines, out_dir, run_time, overwrite)
    run.rows = run.rows.select(F.col("file_id").alias(by), F.col("line_no").alias("pos"), "n")
    return run


def mean_job(
    spark: SparkSession,
    pair_lines: DataFrame,
    out_base: str,
    run_time: datetime,
    digits: int | None = None,
    strict: bool = False,
    overwrite: bool = False,
    quarantine_base: str | None = None,
) -> RunResult:
    """Exact per-key means of the valid pair lines, written as '(key, mean)'.

    Only the per-key sums (one row per key) are kept between steps; the
    count C in the label is their total count.  Invalid lines go to a
    quarantine table (file_id, line_no, line) under
    ``<quarantine_base>/<label>`` (default ``<out_base>/quarantine``), found
    by a pass whose shuffle carries invalid rows only.  With ``digits=2``
    means are rounded as Python's ``round`` does.  With ``strict`` any
    invalid line raises ``InvalidLineError`` before anything is written.
    """
    if digits is not None and digits != 2:
        raise ValueError("only two-place rounding is supported")
    invalid = invalid_pair_lines(pair_lines)
    if strict:
        bad = invalid.limit(1).collect()
        if bad:
            raise InvalidLineError(bad[0]["file_id"], bad[0]["line_no"], bad[0]["line"])
    sums = sum_count_by_key(counted_pairs(pair_lines))
    quarantine = None if strict else quarantine_base or storage.join(out_base, "quarantine")
    return _write_means(spark, sums, invalid, out_base, run_time, digits, overwrite, quarantine)


def mean_job_from_objects(
    spark: SparkSession,
    objects: Sequence[tuple[str, str]],
    out_base: str,
    run_time: datetime,
    store: str = S3,
    digits: int | None = None,
    overwrite: bool = False,
) -> RunResult:
    """The mean job over text objects named as (bucket, key), all in one run.

    Invalid lines are set aside with ``bucket``, ``object_key`` and ``pos``; only
    they are placed in their object, all other lines are summed as they are read.
    """
    sums = sum_count_by_key(counted_pairs(unplaced_lines(spark, objects, store).withColumn("copies", F.lit(1))))
    invalid = object_lines(spark, objects, store).where(~pair_valid(*pair_key_value(F.col("line"))))
    return _write_means(spark, sums, invalid, out_base, run_time, digits, overwrite, storage.join(out_base, "quarantine"))


def _write_means(
    spark: SparkSession,
    sums: DataFrame,
    invalid: DataFrame,
    out_base: str,
    run_time: datetime,
    digits: int | None,
    overwrite: bool,
    quarantine_base: str | None,
) -> RunResult:
    sums = storage.stored(sums, "sums")
    count = int(sums.agg(F.coalesce(F.sum("cnt"), F.lit(0))).first()[0])
    label = run_label(count, run_time)
    means = with_mean(sums).select("key", "mean")
    if digits is not None:
        means = means.select("key", rounded_mean(F.col("mean")).alias("mean"))
    final = storage.join(out_base, label)
    if not overwrite and storage.exists(spark, final):
        raise storage.OutputExistsError(final)

    def write(path: str, mode: str) -> None:
        means.select(tuple_line("key", "mean").alias("line")).write.mode(mode).text(path)

    quarantine_path = None
    if quarantine_base:  # first, so that published means never lack their quarantine
        quarantine_path = storage.join(quarantine_base, label)
        publish(spark, quarantine_path, lambda path, mode: invalid.write.mode(mode).parquet(path), overwrite=True)
    publish(spark, final, write, overwrite)
    return RunResult(label, final, count, means, quarantine_path)


def prime_job_per_file(
    spark: SparkSession,
    objects: DataFrame,
    number_lines: DataFrame,
    out_dir: str,
    run_time: datetime,
    overwrite: bool = False,
) -> RunResult:
    """The prime job once per numbers file, all files in one Spark job.

    Every file gets ``<out_dir>/file_id=<id>/label=<C>_num_<T>/`` holding its
    primes in line order, C being that file's valid-line count; files without
    primes (or without lines) get an empty folder.  A global sort by
    (file_id, label, line_no) range-partitions the primes, so one large file
    is split over many writers and its part files, read in name order, are in
    line order.  Result rows: file_id, line_no, n, label.
    """
    files = objects.where(F.col("kind") == "numbers").select("file_id")
    counted = with_copies(number_lines.select("file_id", "line_no", "line")).withColumn("n", unsigned_value(F.col("line")))
    valid_lines = aggregate_once(counted, ["file_id"], valid_lines=F.count("n"))
    return _write_primes_per_file(spark, files, valid_numbers(number_lines), valid_lines, out_dir, run_time, overwrite)


def prime_job_from_objects(
    spark: SparkSession,
    objects: Sequence[tuple[str, str]],
    out_dir: str,
    run_time: datetime,
    store: str = S3,
    overwrite: bool = False,
) -> RunResult:
    """The prime job over text objects named as (bucket, key), each with its own output.

    The output of the object at place ``i`` of ``objects`` is
    ``<out_dir>/file_id=<i>/label=<C>_num_<T>/``, as keys are no safe folder
    names; ``<out_dir>/_objects`` lists the places.  Result rows: ``bucket``,
    ``object_key``, ``pos`` and ``n``.
    """
    files = spark.createDataFrame([(i, *o) for i, o in enumerate(objects)], "file_id long, bucket string, object_key string")
    lines = object_lines(spark, objects, store).withColumn("n", unsigned_value(F.col("line"))).where("n IS NOT NULL")
    numbers = lines.join(F.broadcast(files), ["bucket", "object_key"]).select("file_id", F.col("pos").alias("line_no"), "n")
    valid_lines = numbers.groupBy("file_id").agg(F.count("*").alias("valid_lines"))
    run = _write_primes_per_file(spark, files, numbers, valid_lines, out_dir, run_time, overwrite)
    run.rows = run.rows.join(F.broadcast(files), "file_id").select("bucket", "object_key", F.col("line_no").alias("pos"), "n")
    return run


def _write_primes_per_file(
    spark: SparkSession, files: DataFrame, numbers: DataFrame, valid_lines: DataFrame, out_dir: str, run_time: datetime, overwrite: bool
) -> RunResult:
    found = storage.stored(flag_primes(numbers).where("is_prime").select("file_id", "line_no", "n"), "primes-per-file")
    primes = found.groupBy("file_id").agg(F.count("*").alias("primes"))
    per_file = storage.stored(
        files.join(valid_lines, "file_id", "left").join(primes, "file_id", "left").select(
            *files.columns,
            F.coalesce("valid_lines", F.lit(0)).alias("valid_lines"),
            F.coalesce("primes", F.lit(0)).alias("primes"),
        ).withColumn("label", label_column(F.col("valid_lines"), run_time)),
        "file-labels",
    )
    rows = found.join(per_file.select("file_id", "label"), "file_id").select("file_id", "line_no", "n", "label")

    def write(path: str, mode: str) -> None:
        (
            rows.orderBy("file_id", "label", "line_no")
            .select("file_id", "label", canonical_number(F.col("n")).alias("line"))
            .write.mode(mode)
            .partitionBy("file_id", "label")
            .text(path)
        )
        # Folders for files that produced no line: bounded by the file count.
        for r in per_file.where(F.col("primes") == 0).select("file_id", "label").toLocalIterator():
            storage.make_dirs(spark, storage.join(path, f"file_id={r['file_id']}", f"label={r['label']}"))
        if "object_key" in per_file.columns:
            per_file.write.mode(mode).parquet(storage.join(path, "_objects"))

    publish(spark, out_dir, write, overwrite)
    return RunResult(run_stamp(run_time), out_dir, -1, rows)


def mean_job_per_file(
    spark: SparkSession,
    objects: DataFrame,
    pair_lines: DataFrame,
    out_dir: str,
    run_time: datetime,
    overwrite: bool = False,
) -> RunResult:
    """The mean job once per pairs file, all files in one Spark job.

    Each file's '(key, mean)' lines go to
    ``<out_dir>/file_id=<id>/label=<C>_num_<T>/``, C being the file's valid
    lines; files without valid lines get an empty folder.  The means are sorted
    by file first, so a task writes few files, however many there are, and a large
    one has several writers.  Invalid lines go to ``<out_dir>/_quarantine`` as a table.  Result rows: file_id, key,
    mean, label.
    """
    files = objects.where(F.col("kind") == "pairs").select("file_id")
    sums = storage.stored(with_mean(sum_count_by_key(counted_pairs(pair_lines), by=("file_id", "key"))), "file-sums")
    per_file = storage.stored(
        files.join(sums.groupBy("file_id").agg(F.sum("cnt").alias("valid_lines")), "file_id", "left")
        .select("file_id", F.coalesce("valid_lines", F.lit(0)).cast("bigint").alias("valid_lines"))
        .withColumn("label", label_column(F.col("valid_lines"), run_time)),
        "file-labels",
    )
    rows = sums.join(per_file.select("file_id", "label"), "file_id").select("file_id", "key", "mean", "label")

    def write(path: str, mode: str) -> None:
        (
            rows.orderBy("file_id", "label", "key")
            .select("file_id", "label", tuple_line("key", "mean").alias("line"))
            .write.mode(mode)
            .partitionBy("file_id", "label")
            .text(path)
        )
        for r in per_file.where(F.col("valid_lines") == 0).select("file_id", "label").toLocalIterator():
            storage.make_dirs(spark, storage.join(path, f"file_id={r['file_id']}", f"label={r['label']}"))
        invalid_pair_lines(pair_lines).write.mode(mode).parquet(storage.join(path, "_quarantine"))

    publish(spark, out_dir, write, overwrite)
    return RunResult(run_stamp(run_time), out_dir, -1, rows)


def strict_mean_job_per_set(
    spark: SparkSession, pair_lines: DataFrame, out_dir: str, run_time: datetime, by: str, overwrite: bool = False
) -> RunResult:
    """The strict mean job over many data sets at once, told apart by the column ``by``.

    Any ``line`` that does not parse fails the pass that sums them, so the input is
    read once.  The '(key, mean)' lines of a set go to
    ``<out_dir>/<by>=<set>/label=<C>_num_<T>/``; the outputs of all sets appear
    together, or none does.  Result rows: ``by``, ``key``, ``cnt`` and ``mean``.
    """
    key, value = pair_key_value(F.col("line"))
    bad = F.raise_error(F.concat(F.lit("invalid line: "), F.col("line"))).cast("bigint")
    parsed = pair_lines.select(by, "line", key.alias("key"), value.alias("value"))
    parsed = parsed.withColumn("value", F.when(pair_valid(F.col("key"), F.col("value")), F.col("value")).otherwise(bad))
    sums = storage.stored(with_mean(sum_count_by_key(parsed, by=(by, "key"))), "set-sums")
    counts = sums.groupBy(by).agg(F.sum("cnt").alias("valid_lines"))
    labels = counts.select(by, label_column(F.col("valid_lines"), run_time).alias("label"))

    def write(path: str, mode: str) -> None:
        rows = sums.join(labels, by).select(by, "label", tuple_line("key", "mean").alias("line"))
        rows.write.mode(mode).partitionBy(by, "label").text(path)

    publish(spark, out_dir, write, overwrite)
    return RunResult(run_stamp(run_time), out_dir, -1, sums.select(by, "key", "cnt", "mean"))

"""Streaming forms of the landing jobs.

Lines arrive as Parquet files in a landing folder (the line-table schema).
Each job reads them with ``readStream`` and a declared schema, drops repeated
deliveries of a line, and keeps its progress in a checkpoint folder, so it
can be stopped and restarted without losing or double counting a line.

Every line seen is remembered for good, so a copy of any age is recognised and a
line may arrive however late.  A line takes one bit: each batch writes the places
of its lines, 64 to an integer, and joins only these integers with the earlier
ones.  What comes out is a table of the lines that were delivered before; all
others stay in the tasks that read them.  Counts of lines need nothing but the bits.

Outputs written from ``foreachBatch`` go to one folder per batch id with
overwrite, so replaying a batch after a failure rewrites the same folder:
each line is stored once.  Running results are kept the same way: a batch adds
its own to those of the batch before.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from numbrew.functions.exact import exact_mean
from numbrew.functions.parsing import pair_line_valid, unsigned_value, valid_key_value
from numbrew.functions.primes import is_prime
from numbrew.operators.aggregates import merge_sum_counts, sum_count_by_key
from numbrew.operators.copies import marked_lines, repeated_lines
from numbrew.operators.pairs import counted_pairs
from numbrew.sinks import storage
from numbrew.sinks.storage import stored
from numbrew.sources.landing import LINE_SCHEMA, NUMBERS, PAIRS

#: Batches after which the places of all lines are written in one folder.
MERGED = 10


@dataclass(frozen=True)
class StreamRun:
    """Where a streaming job reads, keeps its checkpoint and writes."""

    source: str
    checkpoint: str
    output: str
    max_files_per_trigger: int | None = None


def read_line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landing lines as a stream, with the declared line schema.

    ``max_files_per_trigger`` bounds the size of a micro-batch.
    """
    reader = spark.readStream.schema(LINE_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def _batch_dir(base: str, name: str, batch_id: int) -> str:
    return storage.join(base, name, f"batch_id={batch_id}")


def _run_until_caught_up(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _run_batches(spark: SparkSession, run: StreamRun, write_batch: Callable[[DataFrame, int], None]) -> None:
    lines = read_line_stream(spark, run.source, run.max_files_per_trigger).select("file_id", "line_no", "line")
    _run_until_caught_up(lines.writeStream.foreachBatch(write_batch), run.checkpoint)


def _places(run: StreamRun) -> str:
    return storage.join(run.output, "places")


def _with_state(rows: DataFrame, output: str, batch_id: int) -> DataFrame:
    """``rows`` of a batch with the running result that the batch before it wrote."""
    if batch_id == 0:
        return rows
    return rows.unionByName(rows.sparkSession.read.schema(rows.schema).parquet(_batch_dir(output, "state", batch_id - 1)))


def _with_earlier(now: DataFrame, places: str, batch_id: int, by: Sequence[str]) -> DataFrame:
    """``now``, the marked lines of a batch, with those of its lines that earlier batches had as the bits of ``before``.

    The places of all lines are kept under ``places``; every tenth batch writes
    those of its predecessors again, so few folders are read however long the
    stream runs.
    """
    block = [*by, "first"]
    seen = now.select(*block, "seen")
    folders = [_batch_dir(places, "lines", i) for i in range(max(0, batch_id - 1) // MERGED * MERGED, batch_id)]
    past = now.sparkSession.read.schema(seen.schema).parquet(*folders) if folders else seen.limit(0)
    kept = seen if batch_id % MERGED else past.unionByName(seen).groupBy(*block).agg(F.bit_or("seen").alias("seen"))
    kept.write.mode("overwrite").parquet(_batch_dir(places, "lines", batch_id))
    past = past.groupBy(*block).agg(F.bit_or("seen").alias("before"))
    return now.join(past, block, "left").withColumn("before", F.coalesce("before", F.lit(0).cast("long")))


def new_lines(batch: DataFrame, places: str, batch_id: int, by: Sequence[str] = ("file_id",)) -> DataFrame:
    """The rows of a batch whose line no earlier batch had, one for each line.

    ``by`` and ``line_no`` name a line.  A batch without copies passes as it is.
    """
    line = [*by, "line_no"]
    now = stored(marked_lines(batch, by), "places")
    both = _with_earlier(now, places, batch_id, by).withColumn("seen", F.expr("seen & before")).where("seen <> 0")
    old = both.select(*by, "first", F.explode(F.expr("filter(sequence(0, 63), i -> getbit(seen, i) = 1)")).alias("place"))
    old = stored(old.select(*by, (F.col("first") + F.col("place")).alias("line_no")), "old-lines")
    if now.where("rows > bit_count(seen)").isEmpty():
        return batch if old.isEmpty() else batch.join(old, line, "left_anti")
    repeated = stored(repeated_lines(batch, by).select(*line).join(old, line, "left_anti"), "repeated-lines")
    once = batch.join(old.unionByName(repeated), line, "left_anti")
    return once.unionByName(batch.join(repeated, line, "left_semi").dropDuplicates(line))


def pair_ingest(spark: SparkSession, run: StreamRun) -> None:
    """Parse pair lines into ``<output>/pairs`` (file_id, line_no, key, value)
    and send invalid lines to ``<output>/quarantine`` (file_id, line_no, line)."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        lines = new_lines(batch, _places(run), batch_id)
        valid = pair_line_valid(F.col("line"))
        key, value = valid_key_value(F.col("line"))
        parsed = lines.where(valid).select("file_id", "line_no", key.alias("key"), value.alias("value"))
        parsed.write.mode("overwrite").parquet(_batch_dir(run.output, "pairs", batch_id))
        lines.where(~valid).write.mode("overwrite").parquet(_batch_dir(run.output, "quarantine", batch_id))

    _run_batches(spark, run, write_batch)


def prime_stream(spark: SparkSession, run: StreamRun) -> None:
    """Append each prime line once to ``<output>/primes`` (file_id, line_no, n);
    invalid lines go to ``<output>/quarantine``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        lines = new_lines(batch, _places(run), batch_id)
        number = unsigned_value(F.col("line"))
        valid = lines.select("file_id", "line_no", number.alias("n")).where("n IS NOT NULL")
        valid.where(is_prime(F.col("n"))).write.mode("overwrite").parquet(_batch_dir(run.output, "primes", batch_id))
        lines.where(number.isNull()).write.mode("overwrite").parquet(_batch_dir(run.output, "quarantine", batch_id))

    _run_batches(spark, run, write_batch)


def mean_stream(spark: SparkSession, run: StreamRun) -> None:
    """Keep per-key exact sums and counts up to date.

    Each batch writes the sums of all lines so far (one row per key) to
    ``<output>/state/batch_id=<n>``; the newest folder is the current result.
    Invalid lines go to ``<output>/quarantine``.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        lines = new_lines(batch, _places(run), batch_id)
        bad = lines.where(~pair_line_valid(F.col("line")))
        bad.write.mode("overwrite").parquet(_batch_dir(run.output, "quarantine", batch_id))
        sums = sum_count_by_key(counted_pairs(lines.withColumn("copies", F.lit(1))))
        merge_sum_counts(_with_state(sums, run.output, batch_id)).write.mode("overwrite").parquet(_batch_dir(run.output, "state", batch_id))

    _run_batches(spark, run, write_batch)


def latest_batch(spark: SparkSession, folder: str) -> DataFrame | None:
    names = [n for n in storage.list_names(spark, folder) if n.startswith("batch_id=")]
    if not names:
        return None
    newest = max(names, key=lambda n: int(n.split("=", 1)[1]))
    return spark.read.parquet(storage.join(folder, newest))


def mean_stream_result(spark: SparkSession, output: str) -> DataFrame:
    """key, total, cnt, mean from the newest state written by ``mean_stream``."""
    state = latest_batch(spark, storage.join(output, "state"))
    if state is None:
        return spark.createDataFrame([], "key bigint, total decimal(38,0), cnt bigint, mean double")
    return state.select("key", "total", "cnt", exact_mean(F.col("total"), F.col("cnt")).alias("mean"))


def validation_count_stream(spark: SparkSession, numbers: StreamRun, pairs_source: str) -> None:
    """Running per-file valid and invalid line counts over both line streams.

    ``numbers.source`` holds number lines, ``pairs_source`` pair lines; the
    state (one row per file) is written per batch under ``<output>/state``.
    """
    nums = read_line_stream(spark, numbers.source, numbers.max_files_per_trigger).select(
        F.lit(NUMBERS).alias("kind"), "file_id", "line_no", unsigned_value(F.col("line")).isNotNull().alias("valid")
    )
    prs = read_line_stream(spark, pairs_source, numbers.max_files_per_trigger).select(
        F.lit(PAIRS).alias("kind"), "file_id", "line_no", pair_line_valid(F.col("line")).alias("valid")
    )

    def write_state(batch: DataFrame, batch_id: int) -> None:
        by = ("kind", "file_id")
        now = stored(marked_lines(batch, by, valid=F.col("valid")), "places")
        new = _with_earlier(now, _places(numbers), batch_id, by)
        counts = new.groupBy("file_id", "kind").agg(
            F.sum(F.expr("bit_count(valid & ~before)")).alias("valid_lines"), F.sum(F.expr("bit_count(seen & ~valid & ~before)")).alias("invalid_lines")
        )
        counts = _with_state(counts, numbers.output, batch_id).groupBy("file_id", "kind").agg(
            F.sum("valid_lines").alias("valid_lines"), F.sum("invalid_lines").alias("invalid_lines")
        )
        counts.write.mode("overwrite").parquet(_batch_dir(numbers.output, "state", batch_id))

    _run_until_caught_up(nums.unionByName(prs).writeStream.foreachBatch(write_state), numbers.checkpoint)


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All per-batch folders under ``folder`` as one table (empty if none)."""
    if not [n for n in storage.list_names(spark, folder) if n.startswith("batch_id=")]:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(folder).drop("batch_id")

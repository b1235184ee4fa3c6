"""Uploads over time: means by upload day as lines land late, changes between uploads, and uploads that repeat a text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from numbrew.operators.aggregates import sum_count_by_key, with_mean
from numbrew.operators.copies import aggregate_once, with_copies
from numbrew.operators.pairs import counted_pairs
from numbrew.sinks import storage
from numbrew.sinks.storage import stored
from numbrew.sources.landing import NUMBERS, PAIRS

DAILY_MEANS = "key bigint, cnt bigint, mean double, day date"


def upload_day(uploaded_at: str = "uploaded_at"):
    """The UTC date of an upload, whatever the session's time zone."""
    days = F.floor(F.unix_micros(uploaded_at) / F.lit(86_400_000_000))
    return F.date_from_unix_date(days.cast("int"))


def refresh_daily_means(spark: SparkSession, objects: DataFrame, pair_lines: DataFrame, table_dir: str) -> None:
    """Brings the means of each upload day up to date with the lines that have landed since the last run.

    A line counts for the day its file was uploaded, however late it lands.  Days
    with new lines are computed anew from all their lines and replace their part
    of the table; the files of other days are not touched.  How far a run has read
    is noted when its results are complete, so a run that stopped is done again,
    and a run without new lines changes nothing.
    """
    notes = storage.join(table_dir, "_read_until")
    done = storage.list_names(spark, notes)
    new = pair_lines
    if done:
        new = new.where(F.unix_micros("loaded_at") > int(max(done, key=int)))
    until = new.agg(F.max(F.unix_micros("loaded_at"))).first()[0]
    if until is None:
        return
    days = objects.where(F.col("kind") == PAIRS).select("file_id", upload_day().alias("day"))
    changed = days.join(new.select("file_id").distinct(), "file_id").select("day").distinct()
    files = storage.stored(days.join(changed, "day", "left_semi"), "changed-days")
    lines = pair_lines.where(F.unix_micros("loaded_at") <= until).join(files, "file_id")
    means = with_mean(sum_count_by_key(counted_pairs(lines), by=("day", "key"))).select("key", "cnt", "mean", "day")
    means.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(table_dir)
    storage.make_dirs(spark, storage.join(notes, str(until)))


def daily_means(spark: SparkSession, table_dir: str) -> DataFrame:
    """``day``, ``key``, ``cnt`` and ``mean`` as last refreshed."""
    return spark.read.schema(DAILY_MEANS).parquet(table_dir).select("day", "key", "cnt", "mean")


def reupload_mean_changes(objects: DataFrame, pair_lines: DataFrame) -> DataFrame:
    """For each upload that replaces an earlier one of its object, each key's mean before and after.

    Every upload is summed once and then takes part in two comparisons: as the
    new version, and as the old one of the upload that follows it.
    """
    uploads = Window.partitionBy("bucket", "object_key").orderBy("uploaded_at", "file_id")
    versions = objects.where(F.col("kind") == PAIRS).select(
        "file_id", F.lag("file_id").over(uploads).alias("prev_file_id"), F.lead("file_id").over(uploads).alias("next_file_id")
    )
    versions = storage.stored(versions.where("prev_file_id IS NOT NULL OR next_file_id IS NOT NULL"), "object-versions")
    lines = pair_lines.join(versions.select("file_id"), "file_id", "left_semi")
    means = with_mean(sum_count_by_key(counted_pairs(lines), by=("file_id", "key"))).join(versions, "file_id")
    sides = """inline(filter(array(
        named_struct('version', IF(prev_file_id IS NULL, NULL, file_id), 'old_mean', CAST(NULL AS double), 'new_mean', mean),
        named_struct('version', next_file_id, 'old_mean', mean, 'new_mean', CAST(NULL AS double))), s -> s.version IS NOT NULL))"""
    both = means.select("key", F.expr(sides)).groupBy("version", "key").agg(F.max("old_mean").alias("old_mean"), F.max("new_mean").alias("new_mean"))
    return both.join(versions, F.col("version") == F.col("file_id")).select("file_id", "prev_file_id", "key", "old_mean", "new_mean")


def _text_digests(lines: DataFrame) -> DataFrame:
    """Per file its number of ``lines`` and a ``digest`` of their texts and places.

    The digest adds up hashes of single lines, so the lines of a file are neither
    sorted nor brought together.  Two hashes are summed in pieces of 21 bits, which
    leaves room for 2^42 lines.
    """
    hashes = [F.xxhash64(F.lit(i), "line_no", "line") for i in range(2)]
    pieces = {f"h{i}{k}": F.sum(F.shiftrightunsigned(h, 21 * k).bitwiseAND(F.lit((1 << 21) - 1))) for i, h in enumerate(hashes) for k in range(3)}
    summed = aggregate_once(with_copies(lines.select("file_id", "line_no", "line")), ["file_id"], lines=F.count("*"), **pieces)
    return summed.select("file_id", "lines", F.struct(*pieces).alias("digest"))


def duplicate_uploads(objects: DataFrame, number_lines: DataFrame, pair_lines: DataFrame) -> DataFrame:
    """For every upload with lines, the earliest upload of its kind with the same text: ``file_id``, ``lines``, ``first_file_id``.

    Texts are the same if they have equal lines in the same places.
    """
    texts = _text_digests(number_lines).withColumn("kind", F.lit(NUMBERS)).unionByName(_text_digests(pair_lines).withColumn("kind", F.lit(PAIRS)))
    uploads = stored(objects.select("file_id", "kind", "uploaded_at").join(texts, ["file_id", "kind"]), "upload-digests")
    text = ["kind", "lines", "digest"]
    first = uploads.groupBy(*text).agg(F.min(F.struct("uploaded_at", "file_id")).alias("first"))
    return uploads.join(first, text).select("file_id", "lines", F.col("first.file_id").alias("first_file_id"))

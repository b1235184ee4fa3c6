"""Jobs and reports over the landing tables stored under one folder.

Every function here takes ``(spark, root)``, where ``root`` holds
``source_objects``, ``number_lines``, ``pair_lines`` and ``gen_specs`` as
Parquet, and returns a DataFrame.  Jobs that write files put their output in
a fresh folder under the session's checkpoint directory and return their
result rows.  ``RUN_TIME`` is the run time used in output labels.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from numbrew.operators import aggregates, numbers, pairs, quartiles, ranges, reports
from numbrew.operators.lines import first_lines
from numbrew.plans import jobs, uploads
from numbrew.sinks import storage
from numbrew.sinks.text import read_lines
from numbrew.sources.landing import Landing

RUN_TIME = datetime(2024, 1, 2, 3, 4, 5, tzinfo=timezone.utc)


def _landing(spark: SparkSession, root: str) -> Landing:
    return Landing(spark, root)


# ---- parsing and quarantine -------------------------------------------------


def parse_number_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the number files with its value, or null if not a plain unsigned decimal."""
    return numbers.parse_number_lines(_landing(spark, root).number_lines())


def invalid_number_lines(spark: SparkSession, root: str) -> DataFrame:
    """The number lines the prime job drops, with file and line for tracing; written as a table."""
    return storage.stored(numbers.invalid_number_lines(_landing(spark, root).number_lines()), "invalid-number-lines")


def flag_primes(spark: SparkSession, root: str) -> DataFrame:
    """Every valid number line with is_prime."""
    return numbers.flag_primes(numbers.valid_numbers(_landing(spark, root).number_lines()))


def factor_numbers(spark: SparkSession, root: str) -> DataFrame:
    """The prime factors of every distinct valid number, which show why the prime job kept or dropped it."""
    return numbers.factor_numbers(_landing(spark, root).number_lines())


def split_pair_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every pair line cut into its space-separated fields."""
    return pairs.split_pair_tokens(_landing(spark, root).pair_lines())


def parse_pair_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every valid pair line as a typed (key, value)."""
    return pairs.parse_pair_lines(_landing(spark, root).pair_lines())


def invalid_pair_lines(spark: SparkSession, root: str) -> DataFrame:
    """The pair lines that do not parse (and would stop a strict mean job); written as a table."""
    return storage.stored(pairs.invalid_pair_lines(_landing(spark, root).pair_lines()), "invalid-pair-lines")


# ---- aggregations -----------------------------------------------------------


def group_values_by_key(spark: SparkSession, root: str) -> DataFrame:
    """All values of each key, sorted, equal values repeated."""
    return aggregates.group_values(pairs.counted_pairs(_landing(spark, root).pair_lines()))


def sum_count_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Exact total and count per key: the mergeable form of the mean."""
    return aggregates.sum_count_by_key(pairs.counted_pairs(_landing(spark, root).pair_lines()))


def sum_count_by_key_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Exact total and count per (file, key): partial results for later merges."""
    parsed = pairs.counted_pairs(_landing(spark, root).pair_lines())
    return aggregates.sum_count_by_key(parsed, by=("file_id", "key"))


def approx_mean_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Per-key mean estimated from a 1% Bernoulli sample of the valid lines."""
    return aggregates.approx_mean_by_key(_landing(spark, root).pair_lines(), p=0.01, seed=20240102)


def count_valid_lines(spark: SparkSession, root: str) -> DataFrame:
    """Valid lines of each kind: the counts that label job outputs."""
    land = _landing(spark, root)
    return reports.count_valid_lines(spark, land.number_lines(), land.pair_lines())


def prime_counts_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Per numbers file: valid lines and primes among them."""
    land = _landing(spark, root)
    return reports.prime_counts_per_file(land.objects(), land.number_lines())


def validation_report_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Per uploaded file: lines, valid and invalid lines, surplus copies."""
    land = _landing(spark, root)
    return reports.validation_report(land.objects(), land.number_lines(), land.pair_lines())


def value_counts_by_key(spark: SparkSession, root: str) -> DataFrame:
    """How often each value occurs per key, over the valid pair lines."""
    return aggregates.value_counts_by_key(pairs.counted_pairs(_landing(spark, root).pair_lines()))


def value_quartiles_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Exact quartiles and extremes of each key's values, which one huge value cannot spoil as it does a mean."""
    return quartiles.value_quartiles_by_key(pairs.counted_pairs(_landing(spark, root).pair_lines()))


def value_outlier_lines(spark: SparkSession, root: str) -> DataFrame:
    """The pair lines whose value lies far outside the usual range of its key, and so spoils its mean."""
    return quartiles.value_outlier_lines(_landing(spark, root).pair_lines())


def duplicate_uploads(spark: SparkSession, root: str) -> DataFrame:
    """For every upload, the earliest one with the same text: jobs over both would count its lines twice."""
    land = _landing(spark, root)
    return uploads.duplicate_uploads(land.objects(), land.number_lines(), land.pair_lines())


def shuffled_range_check(spark: SparkSession, root: str) -> DataFrame:
    """Per numbers file, whether it holds all integers from 1 to its length, and what is missing, repeated or foreign."""
    land = _landing(spark, root)
    return ranges.shuffled_range_check(land.objects(), land.number_lines())


def reupload_mean_changes(spark: SparkSession, root: str) -> DataFrame:
    """How each key's mean changed from one upload of an object to the next."""
    land = _landing(spark, root)
    return uploads.reupload_mean_changes(land.objects(), land.pair_lines())


def key_skew_report(spark: SparkSession, root: str) -> DataFrame:
    """Per pairs file, its most frequent key and that key's share of the valid lines."""
    land = _landing(spark, root)
    return reports.key_skew_report(land.objects(), land.pair_lines())


def number_range_report(spark: SparkSession, root: str) -> DataFrame:
    """Per numbers file, how many valid values it has, their range, and how many exceed 2^32."""
    land = _landing(spark, root)
    return reports.number_range_report(land.objects(), land.number_lines())


def head_check(spark: SparkSession, root: str) -> DataFrame:
    """The first ten lines of every uploaded file, for inspection."""
    land = _landing(spark, root)
    heads = first_lines(land.number_lines()).withColumn("kind", F.lit("numbers")).unionByName(
        first_lines(land.pair_lines()).withColumn("kind", F.lit("pairs"))
    )
    kinds = land.objects().select("file_id", "kind")
    return heads.join(kinds, ["file_id", "kind"]).select("file_id", "kind", "line_no", "line").orderBy(
        "file_id", "line_no"
    )


# ---- jobs that write text ---------------------------------------------------


def _out(spark: SparkSession, name: str) -> str:
    return storage.scratch_dir(spark, name)


def run_prime_job(spark: SparkSession, root: str, out_base: str, run_time: datetime, overwrite: bool = False) -> jobs.RunResult:
    """The prime job over the landing folder ``root``: primes of all valid number lines under a counted label."""
    return jobs.prime_job(spark, _landing(spark, root).number_lines(), out_base, run_time, overwrite)


def run_mean_job(spark: SparkSession, root: str, out_base: str, run_time: datetime, **options) -> jobs.RunResult:
    """The mean job over the landing folder ``root``; ``options`` are those of ``jobs.mean_job``."""
    return jobs.mean_job(spark, _landing(spark, root).pair_lines(), out_base, run_time, **options)


def prime_job(spark: SparkSession, root: str) -> DataFrame:
    """The prime job with its output in a fresh folder."""
    return run_prime_job(spark, root, _out(spark, "prime_job"), RUN_TIME).rows


def mean_job(spark: SparkSession, root: str) -> DataFrame:
    """The mean job: exact per-key means, invalid lines quarantined."""
    return run_mean_job(spark, root, _out(spark, "mean_job"), RUN_TIME).rows


def rounded_mean_job(spark: SparkSession, root: str) -> DataFrame:
    """The mean job with means rounded to two places."""
    return run_mean_job(spark, root, _out(spark, "rounded_mean_job"), RUN_TIME, digits=2).rows


def mean_job_strict(spark: SparkSession, root: str) -> DataFrame:
    """The mean job that stops on the first invalid line and writes nothing.

    Raises ``InvalidLineError``, which names such a line, when one does not parse.
    """
    return run_mean_job(spark, root, _out(spark, "mean_job_strict"), RUN_TIME, strict=True).rows


def sort_numbers_job(spark: SparkSession, root: str) -> DataFrame:
    """All valid numbers written as one ascending sequence, each with its place."""
    return jobs.sort_numbers_job(spark, _landing(spark, root).number_lines(), _out(spark, "sort_numbers_job"), RUN_TIME).rows


def prime_job_per_file(spark: SparkSession, root: str) -> DataFrame:
    """The prime job once per numbers file, each under its own label."""
    land = _landing(spark, root)
    out = storage.join(_out(spark, "prime_job_per_file"), "run")
    return jobs.prime_job_per_file(spark, land.objects(), land.number_lines(), out, RUN_TIME).rows


def mean_job_per_file(spark: SparkSession, root: str) -> DataFrame:
    """The mean job once per pairs file, each under its own label."""
    land = _landing(spark, root)
    out = storage.join(_out(spark, "mean_job_per_file"), "run")
    return jobs.mean_job_per_file(spark, land.objects(), land.pair_lines(), out, RUN_TIME).rows


def normalize_number_lines(spark: SparkSession, root: str) -> DataFrame:
    """Clean copy of the number files: valid numbers in canonical text, written in line order."""
    clean = numbers.normalized_numbers(_landing(spark, root).number_lines())
    out = _out(spark, "normalize_number_lines")
    clean.orderBy("file_id", "line_no").select("file_id", "line").write.partitionBy("file_id").text(out)
    return clean


def normalize_pair_lines(spark: SparkSession, root: str) -> DataFrame:
    """Clean copy of the pair files as canonical 'key value' lines."""
    clean = pairs.normalized_pairs(_landing(spark, root).pair_lines())
    out = _out(spark, "normalize_pair_lines")
    clean.orderBy("file_id", "line_no").select("file_id", "line").write.partitionBy("file_id").text(out)
    return clean


def dedupe_line_rows(spark: SparkSession, root: str) -> DataFrame:
    """Compacted landing tables, every line once; written as a table."""
    land = _landing(spark, root)
    out = _out(spark, "dedupe_line_rows")
    lines = reports.compact_lines(land.number_lines(), land.pair_lines())
    lines.write.partitionBy("kind").parquet(out)
    return spark.read.schema(lines.schema).parquet(out).select("kind", "file_id", "line_no", "line", "loaded_at")


def rewrite_pairs_in_k_files(spark: SparkSession, root: str) -> DataFrame:
    """Valid pairs as canonical text spread over exactly six files."""
    from numbrew.sinks.spread import write_in_k_files

    clean = pairs.normalized_pairs(_landing(spark, root).pair_lines())
    out = _out(spark, "rewrite_pairs_in_k_files")
    write_in_k_files(spark, clean, out, k=6)
    return read_lines(spark, out)


# ---- synthetic data ---------------------------------------------------------

GEN_SEED = 7


def validate_gen_specs(spark: SparkSession, root: str) -> DataFrame:
    """Each synthetic data request, marked valid or not."""
    from numbrew.operators.generate import validate_gen_specs as validate

    return validate(_landing(spark, root).gen_specs())


def generate_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    """Generate every valid request and write it as 'key value' lines, one folder per spec."""
    from numbrew.operators.generate import generate, pair_text

    rows = generate(spark, _landing(spark, root).gen_specs(), run_seed=GEN_SEED)
    out = _out(spark, "generate_pairs_job")
    rows.select("spec_id", pair_text(rows).alias("line")).write.partitionBy("spec_id").text(out)
    return rows.select("spec_id", "key", "value")


def generate_and_mean_job(spark: SparkSession, root: str) -> DataFrame:
    """The full cycle: generate each requested data set, store it as text, read that text and average it per key."""
    from numbrew.operators.generate import generate, pair_text

    rows = generate(spark, _landing(spark, root).gen_specs(), run_seed=GEN_SEED)
    out = _out(spark, "generate_and_mean_job")
    rows.select("spec_id", pair_text(rows).alias("line")).write.partitionBy("spec_id").text(storage.join(out, "pairs"))
    lines = spark.read.schema("line string, spec_id long").text(storage.join(out, "pairs"))
    return jobs.strict_mean_job_per_set(spark, lines, storage.join(out, "means"), RUN_TIME, by="spec_id").rows


def generate_and_prime_job(spark: SparkSession, root: str) -> DataFrame:
    """The prime job's full cycle: store a shuffled range of numbers for each request as text, read it and extract the primes."""
    from numbrew.operators.generate import shuffled_ranges

    rows = shuffled_ranges(spark, _landing(spark, root).gen_specs(), GEN_SEED)
    out = _out(spark, "generate_and_prime_job")
    text = rows.orderBy("spec_id", "draw", "n").select("spec_id", F.col("n").cast("string").alias("line"))
    text.write.partitionBy("spec_id").text(storage.join(out, "numbers"))
    return jobs.prime_job_per_set(spark, storage.join(out, "numbers"), "spec_id", storage.join(out, "primes"), RUN_TIME).rows


def gen_size_sweep(spark: SparkSession, root: str) -> DataFrame:
    """One data set per size of each sweep, smaller sets prefixes of larger ones."""
    from numbrew.operators.generate import generate, pair_text

    specs = _landing(spark, root).gen_specs().where(F.col("sweep").isNotNull())
    rows = generate(spark, specs, run_seed=GEN_SEED)
    out = _out(spark, "gen_size_sweep")
    rows.select("sweep", "size", pair_text(rows).alias("line")).write.partitionBy("sweep", "size").text(out)
    return rows.select("sweep", "size", "idx", "key", "value")


# ---- stored state -----------------------------------------------------------


def _upload_cut(objects: DataFrame):
    """A time splitting the uploads into an earlier and a later run."""
    return objects.select(F.percentile_approx(F.col("uploaded_at").cast("double"), 0.5)).first()[0]


def merge_sum_count_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge pairs files into stored per-key sums over three runs (one a repeat)."""
    from numbrew.plans.state import merge_new_pair_files, merged_state

    land = _landing(spark, root)
    objects = land.objects()
    state_dir = _out(spark, "merge_sum_count_upsert")
    cut = _upload_cut(objects)
    early = objects.where(F.col("uploaded_at").cast("double") <= F.lit(cut)) if cut is not None else objects
    merge_new_pair_files(spark, early, land.pair_lines(), state_dir)
    merge_new_pair_files(spark, early, land.pair_lines(), state_dir)
    merge_new_pair_files(spark, objects, land.pair_lines(), state_dir)
    return merged_state(spark, state_dir)


def prime_catalog(spark: SparkSession, root: str) -> DataFrame:
    """All distinct primes with where each first appeared, from two runs that add every file once."""
    from numbrew.plans import catalog

    land = _landing(spark, root)
    objects, table_dir = land.objects(), _out(spark, "prime_catalog")
    cut = _upload_cut(objects)
    if cut is not None:
        catalog.add_primes(spark, objects.where(F.col("uploaded_at").cast("double") <= F.lit(cut)), land.number_lines(), table_dir)
    catalog.add_primes(spark, objects, land.number_lines(), table_dir)
    return catalog.prime_catalog(spark, table_dir)


def latest_object_means(spark: SparkSession, root: str) -> DataFrame:
    """Per-key means of each pairs object's current version, refreshed as uploads arrive."""
    from numbrew.plans.state import MEANS_SCHEMA, read_rows, refresh_latest_object_means

    land = _landing(spark, root)
    objects = land.objects()
    table_dir = _out(spark, "latest_object_means")
    cut = _upload_cut(objects)
    if cut is not None:
        early = objects.where(F.col("uploaded_at").cast("double") <= F.lit(cut))
        refresh_latest_object_means(spark, early, land.pair_lines(), table_dir)
    refresh_latest_object_means(spark, objects, land.pair_lines(), table_dir)
    return read_rows(spark, table_dir, MEANS_SCHEMA)


def latest_object_prime_counts(spark: SparkSession, root: str) -> DataFrame:
    """Valid-line and prime counts of each numbers object's current version, refreshed as uploads arrive."""
    from numbrew.plans.state import PRIME_COUNTS_SCHEMA, read_rows, refresh_latest_object_prime_counts

    land = _landing(spark, root)
    objects = land.objects()
    table_dir = _out(spark, "latest_object_prime_counts")
    cut = _upload_cut(objects)
    if cut is not None:
        early = objects.where(F.col("uploaded_at").cast("double") <= F.lit(cut))
        refresh_latest_object_prime_counts(spark, early, land.number_lines(), table_dir)
    refresh_latest_object_prime_counts(spark, objects, land.number_lines(), table_dir)
    return read_rows(spark, table_dir, PRIME_COUNTS_SCHEMA)


def daily_means_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Per-key means of each upload day, refreshed in two runs as lines land."""
    land = _landing(spark, root)
    lines, table_dir = land.pair_lines(), _out(spark, "daily_means_backfill")
    half = lines.select(F.percentile_approx(F.unix_micros("loaded_at"), 0.5)).first()[0]
    if half is None:
        return spark.createDataFrame([], uploads.DAILY_MEANS).select("day", "key", "cnt", "mean")
    uploads.refresh_daily_means(spark, land.objects(), lines.where(F.unix_micros("loaded_at") <= half), table_dir)
    uploads.refresh_daily_means(spark, land.objects(), lines, table_dir)
    return uploads.daily_means(spark, table_dir)

"""A stored catalogue of all distinct primes found so far.

The catalogue and the list of files added to it are committed together, so a run
that is repeated, or starts again after a stop, adds every file once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from numbrew.operators.numbers import filter_primes, valid_numbers
from numbrew.plans.state import LEDGER_SCHEMA, VersionedTable
from numbrew.sinks.storage import stored
from numbrew.sources.landing import NUMBERS

#: ``first`` orders the places of a prime: earliest upload, then smallest file and line.
CATALOG_SCHEMA = "n bigint, lines bigint, files bigint, first struct<uploaded_at: timestamp, file_id: bigint, line_no: bigint>"


def add_primes(spark: SparkSession, objects: DataFrame, number_lines: DataFrame, table_dir: str) -> int:
    """Adds the primes of every numbers file not added before; returns how many files were."""
    table = VersionedTable(spark, table_dir)
    ledger = table.read("ledger", LEDGER_SCHEMA)
    files = objects.where(F.col("kind") == NUMBERS).select("file_id", "uploaded_at")
    new_files = stored(files.join(ledger, "file_id", "left_anti"), "new-files")
    added = new_files.count()
    if added == 0:
        return 0
    # Equal values of a file are tested once, and a frequent prime costs one row for each file.
    values = valid_numbers(number_lines.join(new_files, "file_id", "left_semi")).groupBy("file_id", "n")
    primes = filter_primes(values.agg(F.count("*").alias("lines"), F.min("line_no").alias("line_no"))).join(new_files, "file_id")
    found = primes.select("n", "lines", F.lit(1).cast("bigint").alias("files"), F.struct("uploaded_at", "file_id", "line_no").alias("first"))
    merged = table.read("primes", CATALOG_SCHEMA).unionByName(found).groupBy("n")
    catalog = merged.agg(F.sum("lines").alias("lines"), F.sum("files").alias("files"), F.min("first").alias("first"))
    table.commit({"primes": catalog, "ledger": ledger.unionByName(new_files.select("file_id"))})
    return added


def prime_catalog(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each prime with its ``lines``, its ``files``, and the file and line where it first appeared."""
    rows = VersionedTable(spark, table_dir).read("primes", CATALOG_SCHEMA)
    return rows.select("n", "lines", "files", F.col("first.file_id").alias("first_file_id"), F.col("first.line_no").alias("first_line_no"))

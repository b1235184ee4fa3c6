"""The landing zone: uploaded objects and their lines, read with declared schemas.

``source_objects`` has one row per upload (file); ``number_lines`` and
``pair_lines`` have one row per line of a ``numbers`` or ``pairs`` file,
exactly as the line reader returned it.  A line may be delivered more than
once: rows equal in (file_id, line_no) are copies of one line.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LINE_SCHEMA = StructType(
    [
        StructField("file_id", LongType(), False),
        StructField("line_no", LongType(), False),
        StructField("line", StringType(), False),
        StructField("loaded_at", TimestampType(), False),
    ]
)

OBJECT_SCHEMA = StructType(
    [
        StructField("file_id", LongType(), False),
        StructField("bucket", StringType(), False),
        StructField("object_key", StringType(), False),
        StructField("kind", StringType(), True),
        StructField("uploaded_at", TimestampType(), False),
        StructField("content_type", StringType(), True),
    ]
)

GEN_SPEC_SCHEMA = StructType(
    [
        StructField("spec_id", LongType(), False),
        StructField("sweep", StringType(), True),
        StructField("num_pairs", LongType(), True),
        StructField("key_dist", StringType(), True),
        StructField("key_min", LongType(), True),
        StructField("key_max", LongType(), True),
        StructField("value_min", LongType(), True),
        StructField("value_max", LongType(), True),
        StructField("key_mean", DoubleType(), True),
        StructField("key_sd", DoubleType(), True),
        StructField("seed", LongType(), True),
    ]
)

NUMBERS = "numbers"
PAIRS = "pairs"

def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


@dataclass(frozen=True)
class Landing:
    """Paths of the landing tables under one folder, read on demand."""

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}.parquet"

    def objects(self) -> DataFrame:
        return _read(self.spark, self.path("source_objects"), OBJECT_SCHEMA)

    def number_lines(self) -> DataFrame:
        return _read(self.spark, self.path("number_lines"), LINE_SCHEMA)

    def pair_lines(self) -> DataFrame:
        return _read(self.spark, self.path("pair_lines"), LINE_SCHEMA)

    def lines(self, kind: str) -> DataFrame:
        return self.number_lines() if kind == NUMBERS else self.pair_lines()

    def gen_specs(self) -> DataFrame:
        return _read(self.spark, self.path("gen_specs"), GEN_SPEC_SCHEMA)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))


def objects_of_kind(objects: DataFrame, kind: str) -> DataFrame:
    return objects.where(F.col("kind") == F.lit(kind))


def current_versions(objects: DataFrame) -> DataFrame:
    """The current upload of every (bucket, object_key).

    The current version is the upload with the latest ``uploaded_at``; ties go
    to the larger ``file_id``.  ``max_by`` over a struct does this in one
    aggregation with partial (map-side) combining, so no window sort is needed
    and a key uploaded many times costs one small group.
    """
    latest = objects.groupBy("bucket", "object_key").agg(
        F.max_by(F.struct("file_id", "kind"), F.struct("uploaded_at", "file_id")).alias("cur")
    )
    return latest.select("bucket", "object_key", F.col("cur.file_id").alias("file_id"), F.col("cur.kind").alias("kind"))

"""Write a DataFrame of text lines as exactly k files, none empty when possible.

Range partitioning on a unique key (file_id, line_no) cuts the sorted key
space at k-1 sampled keys that are themselves rows, so each of the k output
partitions holds at least one line whenever there are at least k lines, and
the partitions are balanced whatever the key skew.  With fewer than k lines
the missing files are created empty, so the folder always holds k files.

Each file has one writer, whose share of the lines grows with the table.  So
lines travel as blocks of compressed text, each under the key of its first line;
a batch of lines makes k blocks, or one for each line if it has fewer.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from numbrew.sinks import storage


def _part_files(spark: SparkSession, path: str) -> list[str]:
    return [n for n in storage.list_names(spark, path) if n.startswith("part-")]


def _blocks(df: DataFrame, k: int, key: tuple[str, ...]) -> DataFrame:
    """``key`` of a block's first line, and ``block``, its compressed lines."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            lines = [line or b"" for line in rows.column("line").to_pylist()]
            n = min(k, len(lines))
            cuts = [i * len(lines) // n for i in range(n)]
            blocks = [zlib.compress(b"\n".join(lines[a:b]), 1) for a, b in zip(cuts, [*cuts[1:], len(lines)], strict=True)]
            firsts = [rows.column(name).take(pa.array(cuts, pa.int64())) for name in key]
            yield pa.RecordBatch.from_arrays([*firsts, pa.array(blocks, pa.binary())], names=[*key, "block"])

    return df.select(*key, F.col("line").cast("binary").alias("line")).mapInArrow(pack, df.select(*key).schema.add("block", "binary"))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        for block in rows.column("block"):
            yield pa.RecordBatch.from_arrays([pa.array([zlib.decompress(block.as_py())], pa.binary())], names=["text"])


def write_in_k_files(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    k: int,
    key: tuple[str, ...] = ("file_id", "line_no"),
    mode: str = "errorifexists",
) -> None:
    """Write ``df.line`` as text into exactly ``k`` files under ``path``."""
    blocks = storage.stored(_blocks(df, int(k), key), "line-blocks").repartitionByRange(int(k), *key)
    blocks.select("block").mapInArrow(_texts, "text binary").select(F.col("text").cast("string")).write.mode(mode).text(path)
    have = _part_files(spark, path)
    if len(have) > k:
        raise RuntimeError(f"expected at most {k} files under {path}, found {len(have)}")
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for i in range(len(have), k):
        p = jvm.org.apache.hadoop.fs.Path(storage.join(path, f"part-{i:05d}-empty.txt"))
        p.getFileSystem(conf).create(p, False).close()

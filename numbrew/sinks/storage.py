"""File-system steps around Spark writes, through Hadoop's FileSystem API.

Spark's writers commit each job atomically but cannot name an output folder
after a number they have not yet computed, nor publish a folder in one step.
These helpers cover that: a job writes into a hidden staging folder it has
just created, then renames the folder into place.  Names starting with '_'
are ignored by Spark and Hadoop readers, so a run stopped part way never
shows partial output.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


class OutputExistsError(FileExistsError):
    """The output folder exists and replacing it was not requested."""


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if missing)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs_and_path(spark, src)
    _, d = _fs_and_path(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created in the same run (staging only)."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def staging_path(base: str, label: str) -> str:
    """A fresh hidden folder beside the final output, unique to this attempt."""
    return f"{base.rstrip('/')}/_staging/{label}-{uuid.uuid4().hex}"


def join(base: str, *names: str) -> str:
    return "/".join([base.rstrip("/"), *names])


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the session's checkpoint directory.

    The cluster names a shared folder in ``spark.checkpoint.dir``; scratch
    tables live there.  Where the setting is missing, a temporary folder serves
    sessions that run on this machine alone; any other session is refused.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base and spark.sparkContext.master.startswith("local") and "cluster" not in spark.sparkContext.master:
        base = tempfile.mkdtemp(prefix="numbrew-scratch-")
        spark.sparkContext.setCheckpointDir(base)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder")
    return join(base, f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the shared scratch folder and read back.

    Unlike a cached DataFrame it survives lost executors, and no later query
    on the same input is answered from it.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

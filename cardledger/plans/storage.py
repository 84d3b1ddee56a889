"""Where jobs write, and how they publish.

Jobs write below a run folder inside the cluster's shared checkpoint folder
(`spark.checkpoint.dir`), never a machine-local temporary folder. Publishing a
table is a rename of its staged folder, so readers never see half a table. A
job only ever deletes folders it created in the same run.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    A cluster must name one. In local mode, where all tasks share one machine, a temporary folder will do.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.master.split("[")[0] == "local":
        root = tempfile.mkdtemp(prefix="cardledger-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder for one run of one job."""
    return f"{work_root(spark)}/cardledger-runs/{label}-{uuid.uuid4().hex[:12]}"


def written_once(df: DataFrame, label: str) -> DataFrame:
    """`df` written to a run folder and read back, for jobs that go over the same rows many times."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def rename_path(spark: SparkSession, src: str, dst: str) -> None:
    """Atomically move `src` to `dst` (which must not exist)."""
    fs, s = _fs_path(spark, src)
    _, d = _fs_path(spark, dst)
    if fs.exists(d):
        raise FileExistsError(dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def new_version(path: str) -> str:
    """A folder below `path` for its next version; see `latest_complete`."""
    return f"{path}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_complete(spark: SparkSession, path: str) -> str:
    """The last folder below `path`, by name, whose writing job has finished."""
    fs, p = _fs_path(spark, path)
    names = sorted((s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()), reverse=True)
    for name in names:
        if path_exists(spark, f"{path}/{name}/_SUCCESS"):
            return f"{path}/{name}"
    raise FileNotFoundError(f"no complete version below {path}")


def publish(spark: SparkSession, staged: str, final: str) -> None:
    """Move a staged table into place; a previous version is kept beside it."""
    if path_exists(spark, final):
        rename_path(spark, final, f"{final}.replaced-{uuid.uuid4().hex[:12]}")
    rename_path(spark, staged, final)


def drop_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (never call it on an input path)."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)

"""Session helpers: shared work folders and table paths.

Jobs that must write a table (clean inputs, saved models, text reports) or cut a
long lineage write under the folder the cluster names in ``spark.checkpoint.dir``.
Only when that setting is absent and Spark runs in local mode does the library
pick a private temporary folder of its own; on a cluster an unset checkpoint
folder is an error, because a machine-local folder is not visible to executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a local one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    key = id(sc)
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="spindle-ckpt-")
    sc.setCheckpointDir(_LOCAL_FALLBACK[key])
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder below the checkpoint root for one job output."""
    return f"{checkpoint_root(spark)}/spindle/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut a table's lineage in the shared checkpoint folder, whether or not the session has set one."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def table_path(data_dir: str, name: str) -> str:
    """Path of one Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def table_source(data_dir: str, name: str) -> str:
    """The same table as a pattern, which a file stream accepts for one file and for a folder of part files."""
    return os.path.join(data_dir, f"{name}.parque[t]")

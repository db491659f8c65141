"""Versioned state tables for exactly-once ``foreachBatch`` merges.

Each micro-batch ``b`` writes the merged state to ``<root>/v=<b>``; Spark's
``_SUCCESS`` marker commits it.  A replayed batch whose version is already
committed is skipped, and a batch always merges into the newest committed
version below it, so a restart neither skips nor double counts a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    fs, jvm = _fs(spark, root)
    base = jvm.org.apache.hadoop.fs.Path(root)
    if not fs.exists(base):
        return []
    out = []
    for st in fs.listStatus(base):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def version_path(root: str, version: int) -> str:
    return f"{root}/v={version:012d}"


def latest_state(spark: SparkSession, root: str, below: int | None = None) -> DataFrame | None:
    versions = [v for v in committed_versions(spark, root) if below is None or v < below]
    if not versions:
        return None
    return spark.read.parquet(version_path(root, versions[-1]))


def commit_batch(spark: SparkSession, root: str, batch_id: int, merge) -> None:
    """Merge one batch into the newest earlier state unless this batch is already committed."""
    if batch_id in committed_versions(spark, root):
        return
    previous = latest_state(spark, root, below=batch_id)
    merged = merge(previous)
    merged.write.mode("overwrite").parquet(version_path(root, batch_id))

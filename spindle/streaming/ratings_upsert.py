"""Streaming merge of rating deliveries into the current-ratings table.

Deliveries are read as a file stream; each micro-batch is validated, reduced to
one row per (user, movie) and merged into the versioned state with the same
associative rule as ``current_ratings``, so any batching or replay gives the
table a single pass over all deliveries gives.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.operators.recommend import clean_ratings, current_ratings
from spindle.sources.tables import RATINGS_SCHEMA
from spindle.streaming.state import commit_batch, latest_state


def merge_current(previous: DataFrame | None, batch_current: DataFrame) -> DataFrame:
    """Merge a batch's per-pair rows into the previous state (both keep loaded_at)."""
    rows = batch_current if previous is None else previous.unionByName(batch_current)
    return current_ratings(rows, keep_loaded_at=True)


def run_upsert(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    file_glob: str = "*.parquet",
    files_per_batch: int = 64,
) -> DataFrame:
    """Process every delivery file available now and return the current table.

    Each committed batch rewrites the state, so batches should be large: many
    delivery files per trigger keep the number of state rewrites small.
    """
    stream = (
        spark.readStream.schema(RATINGS_SCHEMA)
        .option("pathGlobFilter", file_glob)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    clean, _ = clean_ratings(stream)
    root = os.path.join(state_dir, "current")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch_current = current_ratings(batch, keep_loaded_at=True)
        commit_batch(spark, root, batch_id, lambda prev: merge_current(prev, batch_current))

    query = (
        clean.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    state = latest_state(spark, root)
    if state is None:
        return spark.createDataFrame([], "user_name string, movie_id int, rating double, rated_at timestamp, n_deliveries bigint")
    return state.select(
        "user_name", "movie_id", "rating", "rated_at", F.col("n_deliveries").cast("long")
    )

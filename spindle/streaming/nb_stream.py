"""Gaussian naive Bayes trained incrementally over a stream of observations.

Each micro-batch is validated, reduced to (count, mean, M2) per class and
feature (plus an all-rows entry for the variance floor) and merged into the
versioned state with the pairwise update of Chan et al., so the final model
equals the batch fit whatever the batch sizes, and replays are skipped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from spindle.operators.learners import gaussian_model, gaussian_state, merge_gaussian_state
from spindle.operators.prep import validate_points
from spindle.sources.tables import POINTS_SCHEMA
from spindle.streaming.state import commit_batch, latest_state


def run_gaussian_stream(
    spark: SparkSession, source_dir: str, state_dir: str, file_glob: str = "*.parquet", files_per_batch: int = 64
) -> DataFrame:
    stream = (
        spark.readStream.schema(POINTS_SCHEMA)
        .option("pathGlobFilter", file_glob)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    root = os.path.join(state_dir, "state")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        valid, _ = validate_points(batch)
        part = gaussian_state(valid)
        commit_batch(spark, root, batch_id, lambda prev: part if prev is None else merge_gaussian_state(prev, part))

    query = (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return gaussian_model(latest_state(spark, root))

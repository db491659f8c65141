"""Spam filter for mail that arrives as a stream of files, with a saved naive Bayes pipeline.

Scoring needs no state, so Spark's file sink and checkpoint alone make a stopped and restarted stream
deliver every message once.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.functions.hashing import unit_hash
from spindle.operators.text import labeled_corpus
from spindle.sources.tables import MAIL_SCHEMA


def run_mail_filter(
    spark: SparkSession, source: str, model_path: str, state_dir: str, train_share: float = 0.6, seed: int = 11,
    files_per_batch: int = 64,
) -> DataFrame:
    """Score the messages outside the training share and return all predictions delivered so far."""
    mail = spark.readStream.schema(MAIL_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    waiting = labeled_corpus(mail).filter(unit_hash(seed, "message_id") >= train_share)
    score = vector_to_array("rawPrediction")
    scored = PipelineModel.load(model_path).transform(waiting).select("message_id", (score[1] - score[0]).alias("log_odds"))
    predictions = os.path.join(state_dir, "predictions")
    query = (
        scored.select("message_id", (F.col("log_odds") > 0).cast("double").alias("prediction"), "log_odds")
        .writeStream.format("parquet")
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start(predictions)
    )
    query.awaitTermination()
    return spark.read.schema("message_id long, prediction double, log_odds double").parquet(predictions)

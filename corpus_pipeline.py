"""From raw documents to sharded training data, in five stages.

Each stage takes the documents that the one before it kept and returns those that it keeps, in the
columns of the documents table; the last adds each document's shard and slot.  Between stages the
documents are written as Parquet and read again, so a lost executor never costs more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.common import documents, stored
from spindle.llm.decontaminate import drop_leaks
from spindle.llm.language import keep_identified
from spindle.llm.mixing import mixed
from spindle.llm.sharding import hilbert_shards
from spindle.llm.simhash import drop_near_duplicates
from spindle.session import table_path

SHARDS = 16


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    return keep_identified(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    return drop_leaks(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's documents as often as its target share asks for."""
    return mixed(docs)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the documents into shards along a Hilbert curve over their metadata."""
    return hilbert_shards(docs, SHARDS, ties=(F.crc32(F.col("text").cast("binary")), "doc_id"))


STAGES = [
    ("language ID", identify_language),
    ("SimHash near-dedup", deduplicate),
    ("benchmark decontamination", decontaminate),
    ("mixing sources to target weights", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = documents(spark, data_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "stage")
    return docs

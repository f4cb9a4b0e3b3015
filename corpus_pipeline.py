"""Turn raw documents into a training mix: five stages, each over all that the one before kept.

Texts that are junk or toxic go first, then lines that recur across documents,
near-duplicate documents, and documents that repeat a benchmark.  The rest is mixed to
the sources' target weights and dealt out to shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatherscope.llm import contamination, lines, mixing, near, quality
from gatherscope.llm.shared import stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents of good quality without toxic language."""
    return quality.keep_good(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without the lines that earlier documents hold."""
    return lines.dedupe_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near.keep_one_of_each(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that do not repeat benchmark passages."""
    return contamination.decontaminate(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The shuffled mix: every stretch of text taken, with its shard and place."""
    return mixing.mixed_texts(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_recurring_lines),
    ("MinHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_texts),
    ("mixing sources to target weights", mix_sources),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents in ``source_dir``; each stage's result is stored before the next one reads it."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.lower().replace(" ", "-"))
    return docs

"""Streaming deduplication of the interaction export.

Header lines are dropped and each (user_id, business_id) pair is emitted once
over the whole stream: the streaming deduplication keeps every pair seen in
its state store, so a repeat in a later batch, or one replayed after a
restart, is dropped. The Parquet file sink with a checkpoint commits each
batch exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmine.functions.columns import is_header_row
from revmine.sources.schemas import INTERACTIONS


def interaction_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(INTERACTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def dedup_interactions(stream: DataFrame) -> DataFrame:
    """Distinct pairs of a stream, header lines dropped."""
    return (
        stream.select("user_id", "business_id")
        .where(~is_header_row("user_id", "business_id"))
        .where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
        .dropDuplicates(["user_id", "business_id"])
    )


def run_interaction_dedup(spark: SparkSession, source: str, root: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything available and return the output table of distinct pairs."""
    root = root.rstrip("/")
    query = (
        dedup_interactions(interaction_stream(spark, source, max_files_per_trigger))
        .writeStream.format("parquet")
        .option("path", f"{root}/pairs")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(INTERACTIONS).parquet(f"{root}/pairs")

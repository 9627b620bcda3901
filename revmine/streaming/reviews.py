"""Streaming maintenance of current reviews and their aggregates.

The review feed is read with Structured Streaming. Each micro-batch is merged
by ``foreachBatch`` into three tables: the current version of every review,
per-business daily counts, and per-state sums. A delivery replaces the stored
version only when its ``ingested_at`` is later; the aggregates then take the
replaced version's contribution out and the new one in, so late rows, repeats
and edits are all counted exactly once, in their latest version.

Every batch writes new table versions under ``v=<batch id>.<attempt>``,
built only from the latest version before it and the batch itself; a version
counts once its ``_SUCCESS`` marker exists. A batch replayed after a restart
is skipped when its versions are committed, and otherwise written again as
a new attempt with the same rows, so the streaming checkpoint plus these
versions give exactly-once results. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revmine.sources.schemas import REVIEWS

REVIEW_COLUMNS = [f.name for f in REVIEWS.fields]


def _versions(spark: SparkSession, root: str) -> dict[int, str]:
    """Committed versions under ``root`` (id to folder), via the Hadoop file system of its scheme.

    A version folder is ``v=<id>.<attempt>``; it counts once its ``_SUCCESS``
    marker exists. Two committed attempts of one id hold the same rows.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return {}
    out: dict[int, str] = {}
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out[int(name[2:].split(".")[0])] = f"{root}/{name}"
    return out


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> tuple[int, str] | None:
    """``(id, folder)`` of the newest committed version, optionally older than ``before``."""
    found = sorted((v, p) for v, p in _versions(spark, root).items() if before is None or v < before)
    return found[-1] if found else None


def read_version(spark: SparkSession, version: tuple[int, str] | None, schema: str) -> DataFrame:
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(version[1])


def _new_version(root: str, batch_id: int) -> str:
    return f"{root}/v={batch_id}.{uuid.uuid4().hex[:8]}"


DAILY_SCHEMA = "business_id string, day date, n_reviews bigint, star_sum double"
STATE_SCHEMA = "state string, n_reviews bigint, star_sum double"


def latest_per_review(rows: DataFrame) -> DataFrame:
    """One row per review_id: the delivery with the latest ``ingested_at``."""
    newest = Window.partitionBy("review_id").orderBy(F.col("ingested_at").desc())
    return rows.withColumn("_v", F.row_number().over(newest)).where(F.col("_v") == 1).drop("_v")


def _day(col: str = "date") -> F.Column:
    return F.to_date(F.substring(F.col(col), 1, 10))


class ReviewStreamTables:
    """The tables a review stream maintains, below one root folder."""

    def __init__(self, root: str, businesses: DataFrame | None = None, daily: bool = True):
        self.root = root.rstrip("/")
        self.with_daily = daily
        self.current = f"{self.root}/current"
        self.daily = f"{self.root}/daily"
        self.states = f"{self.root}/states"
        self.businesses = businesses

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one batch as version ``batch_id``; a batch already committed is skipped."""
        spark = batch.sparkSession
        roots = ([self.current] + ([self.daily] if self.with_daily else [])
                 + ([self.states] if self.businesses is not None else []))
        if all(batch_id in _versions(spark, r) for r in roots):
            return
        current = read_version(spark, latest_version(spark, self.current, before=batch_id),
                               REVIEWS.simpleString()[7:-1]).select(*REVIEW_COLUMNS)
        incoming = latest_per_review(batch.select(*REVIEW_COLUMNS))
        stored = current.select("review_id", F.col("ingested_at").alias("_stored_at"))
        newer = incoming.join(stored, "review_id", "left").where(
            F.col("_stored_at").isNull() | (F.col("ingested_at") > F.col("_stored_at"))
        ).drop("_stored_at").persist()
        replaced = current.join(newer.select("review_id"), "review_id", "left_semi")
        merged = current.join(newer.select("review_id"), "review_id", "left_anti").unionByName(newer)

        signed = newer.withColumn("_sign", F.lit(1)).unionByName(replaced.withColumn("_sign", F.lit(-1)))
        deltas = signed.select(
            "business_id", _day().alias("day"), F.col("_sign").cast("bigint").alias("n_reviews"),
            (F.col("_sign") * F.col("stars")).alias("star_sum"),
        )
        daily_prev = read_version(spark, latest_version(spark, self.daily, before=batch_id), DAILY_SCHEMA)
        daily = (
            daily_prev.select("business_id", "day", "n_reviews", "star_sum").unionByName(deltas)
            .groupBy("business_id", "day")
            .agg(F.sum("n_reviews").alias("n_reviews"), F.sum("star_sum").alias("star_sum"))
            .where(F.col("n_reviews") != 0)
        )
        states = None
        if self.businesses is not None:
            located = self.businesses.select("business_id", "state").where(
                F.col("state").isNotNull() & (F.col("state") != ""))
            state_deltas = deltas.join(located, "business_id").select("state", "n_reviews", "star_sum")
            states_prev = read_version(spark, latest_version(spark, self.states, before=batch_id), STATE_SCHEMA)
            states = (
                states_prev.select("state", "n_reviews", "star_sum").unionByName(state_deltas)
                .groupBy("state")
                .agg(F.sum("n_reviews").alias("n_reviews"), F.sum("star_sum").alias("star_sum"))
                .where(F.col("n_reviews") != 0)
            )
        # Aggregates first: a version of the current table marks the batch as merged.
        if self.with_daily:
            daily.write.mode("errorifexists").parquet(_new_version(self.daily, batch_id))
        if states is not None:
            states.write.mode("errorifexists").parquet(_new_version(self.states, batch_id))
        merged.write.mode("errorifexists").parquet(_new_version(self.current, batch_id))
        newer.unpersist()

    def merge_next(self, batch: DataFrame) -> int:
        """Merge one delivery batch as the next version; returns that version.

        Only a strictly newer delivery replaces a stored review, so the result
        does not depend on batch order, and merging a batch again changes
        nothing.
        """
        last = latest_version(batch.sparkSession, self.current)
        version = 0 if last is None else last[0] + 1
        self.merge(batch, version)
        return version

    def read_current(self, spark: SparkSession) -> DataFrame:
        return read_version(spark, latest_version(spark, self.current),
                            REVIEWS.simpleString()[7:-1]).select(*REVIEW_COLUMNS)

    def read_daily(self, spark: SparkSession) -> DataFrame:
        daily = read_version(spark, latest_version(spark, self.daily), DAILY_SCHEMA)
        return daily.select("business_id", "day", "n_reviews", "star_sum",
                            (F.col("star_sum") / F.col("n_reviews")).alias("mean_stars"))

    def read_states(self, spark: SparkSession) -> DataFrame:
        states = read_version(spark, latest_version(spark, self.states), STATE_SCHEMA)
        return states.select("state", "n_reviews", "star_sum",
                             (F.col("star_sum") / F.col("n_reviews")).alias("stars"))


def review_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The review feed as a stream of Parquet files under ``source``."""
    reader = spark.readStream.schema(REVIEWS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_review_stream(spark: SparkSession, source: str, root: str, businesses: DataFrame | None = None,
                      max_files_per_trigger: int | None = None, daily: bool = True) -> ReviewStreamTables:
    """Process everything available in the feed, merging each batch; returns the tables.

    The streaming checkpoint sits in ``root/_checkpoint``; running again
    resumes after the last committed batch.
    """
    tables = ReviewStreamTables(root, businesses, daily)
    query = (
        review_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(tables.merge)
        .option("checkpointLocation", f"{tables.root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return tables


"""Exact duplicates by sorting the texts themselves.

Spark samples splitters and deals the rows to ranges between them, by the start of
the normalised text and then by its hash. Each range is sorted, on disk as
needed, which puts equal texts side by side, and the window over equal texts
compares each text in full with its neighbour. Everything stays in DataFrame
expressions.

A text with a thousandth of all rows or more is *hot*. There are at most a
thousand of those. Their copies are dealt on by a salt drawn from the identifier,
so that they lie in up to ``SALTS`` ranges, and one row for each range is merged
afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revmine.llm.textbatch import filled, read_documents, stored

SALTS = 64
#: A text is hot if it has more than one in so many rows, and more rows than there are salts.
HOT = 1000
PREFIX = 48
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone.

    ``lower`` also changes accented capitals, so only texts of ASCII alone take
    that faster way.
    """
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def exact_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", keep: str = "smallest") -> DataFrame:
    """Group the rows of ``docs`` by equal text and choose one row of each group.

    Texts are equal when identical after lower-casing A-Z; null counts as empty.
    Of equal texts the row with the smallest (or ``keep="largest"``) identifier
    stays. Rows repeated with the same identifier and text count in the group's
    size, and one of them stays. A null identifier stays only where its text has
    no other. An empty table gives an empty result.

    Returns one row per input row: ``id``, keep_id, group_size, kept, text_sha256.
    """
    best, order = (F.max, F.col("_id").desc_nulls_last()) if keep == "largest" else (F.min, F.col("_id").asc_nulls_last())
    rows = docs.select(F.col(id).alias("_id"), lower_ascii(filled(text)).alias("_text")).withColumn("_hash", F.xxhash64("_text"))
    hot = rows.groupBy("_hash").count().filter(F.col("count") > F.greatest(F.lit(SALTS), F.lit(docs.count() / HOT))).select("_hash", F.lit(True).alias("_hot"))
    salted = rows.join(F.broadcast(hot), "_hash", "left").select(
        "_id",
        F.substring("_text", 1, PREFIX).alias("_start"),
        "_hash",
        F.when(F.col("_hot"), F.pmod(F.xxhash64("_id"), F.lit(SALTS))).alias("_salt"),
        "_text",
    )
    equal = Window.partitionBy("_start", "_hash", "_salt", "_text").orderBy(order)
    whole = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    runs = salted.repartitionByRange("_start", "_hash", "_salt").select(
        "_id",
        F.col("_salt").isNotNull().alias("_hot"),
        F.sha2("_text", 256).alias("text_sha256"),
        F.row_number().over(equal).alias("_place"),
        F.first("_id").over(whole).alias("_keep"),
        F.count(F.lit(1)).over(whole).alias("_size"),
    )
    runs = stored(runs, "equal-texts", "zstd")
    merged = runs.filter("_hot and _place = 1").groupBy("text_sha256").agg(best("_keep").alias("_best"), F.sum("_size").alias("_total"))
    found = runs.join(F.broadcast(merged), "text_sha256", "left")
    keep_id = F.when(F.col("_hot"), F.col("_best")).otherwise(F.col("_keep"))
    return found.select(
        F.col("_id").alias(id),
        keep_id.alias("keep_id"),
        F.coalesce("_total", "_size").alias("group_size"),
        ((F.col("_place") == 1) & F.col("_id").eqNullSafe(keep_id)).alias("kept"),
        "text_sha256",
    )


def exact_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents of a folder; the newest (largest) doc_id of each text stays."""
    return exact_duplicates(read_documents(spark, folder), keep="largest")

"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it left and
the folder of tables. Its result is written as Parquet and read again as the next
stage's documents, so a lost executor or a restart costs one stage at most. All
stages but the last return the columns of the documents table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmine.llm.exact_dedup import exact_duplicates, lower_ascii
from revmine.llm.ngram_jaccard import similar_documents
from revmine.llm.packing import packed_pieces
from revmine.llm.suffix_dedup import without_repeats
from revmine.llm.textbatch import filled, read_documents
from revmine.llm.toxicity import without_toxic
from revmine.session import checkpoint_root, ship_package


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents predicted toxic go."""
    return without_toxic(docs, read_documents(spark, folder, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts the one with the smallest doc_id stays; a row that came twice stays once."""
    kept = exact_duplicates(docs).filter("kept").select(F.coalesce("doc_id", F.lit(-1)).alias("_id"), F.col("text_sha256").alias("_digest"))
    rows = docs.withColumns({"_id": F.coalesce("doc_id", F.lit(-1)), "_digest": F.sha2(lower_ascii(filled("text")), 256)})
    return rows.join(kept, ["_id", "_digest"], "left_semi").dropDuplicates(["_id", "_digest"]).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of documents linked by four fifths of their five-word shingles, the smallest doc_id stays."""
    dropped = similar_documents(docs, words=5, percent=80).filter("component_id != doc_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Passages of 200 bytes that still occur more than once are cut out; texts without anything left go."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    cut = without_repeats(docs, carry=others)
    # a cut may fall within a character; what is left of it goes too
    text = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    columns = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    left = cut.withColumn("text", text).filter("n_removed = 0 or text != ''")
    return left.select([columns[c] if c in columns else F.col("carried")[c].alias(c) for c in docs.columns]).toDF(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """What is left is tokenized and packed into sequences."""
    return packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result stays below the checkpoint folder."""
    ship_package(spark)
    docs, base = read_documents(spark, folder), f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs

"""How quality filters overlap, and what each removes in every order of applying them.

Every document fails some set of filters, written as a bit mask. Few masks exist,
so the documents are counted into cells of one part and mask, and all orders of
the filters are played through on the masks alone: a recursive query starts from
no filter and appends, level by level, each filter not yet used. It carries the
bits applied so far, and each level tells for each mask what that step does to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revmine.llm.textbatch import filled, read_documents, stored

#: White space between words: the space and the control characters from tab to carriage return.
SPACE = r"[\x20\x09-\x0D]+"

#: Every way to begin applying filters, with what its last step does to the documents of each mask.
STEPS_SQL = """
WITH RECURSIVE filters AS (
  SELECT letter, CAST(shiftleft(1, place) AS INT) AS bit
  FROM (SELECT posexplode(split({letters}, '')) AS (place, letter)) WHERE letter <> ''
), steps (filter_order, step, letter, bit, before, mask) AS (
  SELECT '', 0, '', 0, 0, CAST(id AS INT) FROM range({masks})
  UNION ALL
  SELECT filter_order || f.letter, step + 1, f.letter, f.bit, before | s.bit, mask
  FROM steps s JOIN filters f ON (before | s.bit) & f.bit = 0
)
SELECT filter_order AS prefix, step, letter, mask,
  mask & (before | bit) = 0 AS kept,
  mask & bit <> 0 AND mask & before = 0 AS removed,
  mask & bit <> 0 AND mask & before <> 0 AS redundant,
  mask = bit AS unique_fails
FROM steps WHERE step > 0
"""


def filter_orders(failures: DataFrame, letters: str) -> DataFrame:
    """What each filter removes at each step of every order of all filters.

    ``failures`` has one row per document: ``part``; ``mask``, in which bit i is set
    if the document fails the filter of letter i; ``good`` and ``toxic`` (0 or 1).
    A null part is the part ''; a null mask fails nothing; null marks count as 0.
    Repeated rows count as often as they occur. Returns one row per part, order
    and step, with zero counts included; none for an empty table.

    With n filters there are 2^n masks and less than 3 * n! beginnings of orders,
    whatever the number of documents. More than 6 filters are refused.
    """
    if not 1 <= len(letters) <= 6 or len(set(letters)) < len(letters):
        raise ValueError("give 1 to 6 filters, each a letter of its own")
    spark = failures.sparkSession
    mark = lambda c: F.sum(F.coalesce(F.col(c), F.lit(0))).cast("long").alias(c)
    cells = failures.groupBy(F.coalesce("part", F.lit("")).alias("part"), F.coalesce("mask", F.lit(0)).alias("mask")).agg(
        F.count(F.lit(1)).alias("n"), mark("good"), mark("toxic"))
    steps = spark.sql(STEPS_SQL, letters=letters, masks=1 << len(letters))
    count = lambda which, of="n": F.sum(F.when(F.col(which), F.col(of)).otherwise(0))
    # at most 2^6 * 1,957 rows of steps, so they may be sent to every task
    measured = cells.join(F.broadcast(steps), "mask").groupBy("part", "prefix", "step", "letter").agg(
        *(count(c).alias(c) for c in ("kept", "removed", "redundant", "unique_fails")),
        count("removed", "good").alias("good_lost"), count("removed", "toxic").alias("toxic_lost"))
    # A part may lack some masks but has at least one, and each mask meets every step: no step is missing.
    # A beginning of length k is shared by (n - k)! orders.
    shares = F.factorial(F.lit(len(letters)) - F.col("step"))
    shapley = measured.groupBy("part", "letter").agg(F.sum(F.col("removed") * shares).alias("shapley"))
    orders = steps.filter(F.col("step") == len(letters)).select(F.col("prefix").alias("filter_order")).distinct()
    begun = orders.select("filter_order", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("length")).select(
        "filter_order", F.expr("left(filter_order, length)").alias("prefix"))
    return measured.join(F.broadcast(begun), "prefix").join(shapley, ["part", "letter"]).select(
        "part", "filter_order", F.col("step").cast("int").alias("step"), "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_failures(text: Column) -> Column:
    """Which of the filters A to D a text fails, as bits 0 to 3.

    A: under 50 words. B: under 65 % of its words are distinct. C: over 5 % of its
    characters are capitals A to Z. D: it holds one of ``#$%&*|``.
    """
    words = F.array_remove(F.split(text, SPACE), "")
    return F.transform(F.array(words), lambda w: (
        F.when(F.size(w) < 50, 1).otherwise(0)
        + F.when(100 * F.size(F.array_distinct(w)) < 65 * F.size(w), 2).otherwise(0)
        + F.when(100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 5 * F.length(text), 4).otherwise(0)
        + F.when(text.rlike(r"[#$%&*|]"), 8).otherwise(0)))[0]


def filter_interactions(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """Audit five filters over whole texts: A to D of :func:`text_failures`, and E, copies.

    A row fails E if its text also stands under a smaller id, whether or not that row
    was removed. ``labels`` has doc_id, quality and toxic for some documents; those
    with a null id or without a label count as neither good nor toxic. Null texts are
    empty. A row without an id never fails E and lets no other fail it. Rows that
    repeat an id and text each count. For the result see :func:`filter_orders`.
    """
    read = docs.select(F.col(id).alias("id"), F.col(part).cast("string").alias("part"), filled(text).alias("text"))
    # a few bytes for each document, kept so that texts are read once
    judged = stored(read.select("id", "part", text_failures(F.col("text")).alias("mask"), F.unhex(F.sha2("text", 256)).alias("digest")), "filter-failures")
    first = judged.groupBy("digest").agg(F.min("id").alias("id")).filter("id is not null").withColumn("first", F.lit(True))
    marks = labels.filter("doc_id is not null").groupBy(F.col("doc_id").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    copy = F.when(F.col("first").isNull() & F.col("id").isNotNull(), 16).otherwise(0)
    return filter_orders(judged.join(first, ["id", "digest"], "left").join(marks, "id", "left").withColumn("mask", F.col("mask") + copy), "ABCDE")


def filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the five filters on all documents of a folder, by source."""
    return filter_interactions(read_documents(spark, folder), read_documents(spark, folder, "labels"))

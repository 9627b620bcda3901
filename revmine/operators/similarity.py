"""Set similarity: dense ids, MinHash signatures, banded LSH and exact Jaccard.

A business is the set of users who interacted with it. MinHash (Broder,
1997) summarises a set by the least value of each of n hash functions over
its members; the chance that two sets agree at one position is their Jaccard
similarity. Cutting the signature into bands of r values and pairing the
sets that agree on a whole band finds similar pairs without comparing all
pairs; every candidate is then verified exactly, so no false positive
survives.

Hashes are ``h_k(x) = (a_k * x + b_k) mod p`` with ``p = 2^31 - 1`` and ``x``
the first 7 hex digits of the member's MD5, so they are portable across
engines and runs. The coefficients come from a seed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revmine.functions.columns import hex_prefix_int
from revmine.operators.pairs import pairs_within_groups
from revmine.operators.shared_items import CELL_ROWS, users_sharing_items
from revmine.session import checkpoint_root

PRIME = 2**31 - 1


def ordered_index(df: DataFrame, order: list, idx_col: str = "idx") -> DataFrame:
    """Adds ``idx_col``: each row's 0-based position in the order of ``order``.

    Rows are range-partitioned on the order and numbered within each
    partition; a partition's offset is the number of rows in the partitions
    before it, from a table with one row per partition. No step gathers the
    data into one task. The order should be unique for stable numbers.
    """
    checkpoint_root(df.sparkSession)
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    local = (
        df.repartitionByRange(*cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.row_number().over(Window.partitionBy("_part").orderBy(*cols)) - 1)
        .checkpoint()
    )
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_part", "_offset")
    return local.join(F.broadcast(offsets), "_part").withColumn(
        idx_col, (F.col("_offset") + F.col("_pos")).cast("bigint")
    ).drop("_part", "_pos", "_offset")


def index_ids(df: DataFrame, col: str, idx_col: str = "idx") -> DataFrame:
    """Number the distinct values of ``col`` 0..n-1 in binary string order.

    The number of an id is its position in sorted order, so a rerun gives the
    same numbers however the data is split.
    """
    return ordered_index(df.select(col).distinct(), [col], idx_col).select(col, idx_col)


def minhash_coefficients(n_hashes: int = 40, seed: int = 0) -> list[tuple[int, int]]:
    """``(a_k, b_k)`` with ``a`` in [1, p-1] and ``b`` in [0, p-1], drawn from ``seed``."""
    rng = np.random.RandomState(seed)
    a = rng.randint(1, PRIME, size=n_hashes, dtype=np.int64)
    b = rng.randint(0, PRIME, size=n_hashes, dtype=np.int64)
    return [(int(x), int(y)) for x, y in zip(a, b)]


def minhash_signatures(pairs: DataFrame, set_col: str = "business_id", member_col: str = "user_id",
                       n_hashes: int = 40, seed: int = 0) -> DataFrame:
    """``set_col, signature``: per set, the least of each hash over its members.

    One aggregation with n ``min`` columns, computed partially on every
    partition, so a very large set costs one partial row per partition. The
    coefficients are recorded in the ``signature`` column's metadata.
    """
    coeffs = minhash_coefficients(n_hashes, seed)
    meta = {"minhash": {"prime": PRIME, "a": [a for a, _ in coeffs], "b": [b for _, b in coeffs], "seed": seed}}
    x = F.col("_x")
    mins = [F.min((F.lit(a) * x + F.lit(b)) % F.lit(PRIME)).alias(f"_h{k}") for k, (a, b) in enumerate(coeffs)]
    return (
        pairs.select(set_col, hex_prefix_int(member_col).alias("_x"))
        .groupBy(set_col)
        .agg(*mins)
        .select(set_col, F.array(*[f"_h{k}" for k in range(n_hashes)]).alias("signature", metadata=meta))
    )


def with_coefficients(df: DataFrame, column: str, source: DataFrame) -> DataFrame:
    """Record on ``column`` the hash coefficients that a column of ``source`` was made with, as its metadata."""
    known = next((f.metadata for f in source.schema if "minhash" in f.metadata), None)
    return df.withMetadata(column, {"minhash": known["minhash"]}) if known else df


def lsh_bands(signatures: DataFrame, set_col: str = "business_id", bands: int = 20, rows: int = 2) -> DataFrame:
    """``set_col, band, bucket``: band b is the slice of ``rows`` values from ``b * rows``.

    The bucket is the band's values themselves, so two sets share a bucket
    exactly when they agree on the whole band.
    """
    sliced = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda b: F.slice("signature", b * rows + 1, rows))
    banded = signatures.select(set_col, F.posexplode(sliced).alias("band", "bucket")).select(
        set_col, F.col("band").cast("int"), "bucket"
    )
    return with_coefficients(banded, "bucket", signatures)


def lsh_candidates(buckets: DataFrame, set_col: str = "business_id", cell_rows: int = 2000) -> DataFrame:
    """Distinct pairs ``business_id_1 < business_id_2`` sharing a bucket in some band.

    Pairs are formed within each (band, bucket) group by the salted pair
    helper, so a bucket holding many sets is spread over many tasks.
    """
    pairs = pairs_within_groups(buckets, ["band", "bucket"], set_col, cell_rows=cell_rows)
    found = pairs.select(
        F.col("member_1").alias(f"{set_col}_1"), F.col("member_2").alias(f"{set_col}_2")
    ).distinct()
    return with_coefficients(found, f"{set_col}_2", buckets)


def jaccard(cands: DataFrame, pairs: DataFrame, set_col: str = "business_id", member_col: str = "user_id") -> DataFrame:
    """Exact Jaccard of each candidate pair, ``|A ∩ B| / (|A| + |B| - |A ∩ B|)``.

    The intersection is counted by joining the pair to A's members and then
    to B's membership rows, so no set is gathered into one row and a large
    set's members are spread over many tasks.
    """
    a, b = f"{set_col}_1", f"{set_col}_2"
    members = pairs.select(set_col, member_col).distinct()
    sizes = members.groupBy(set_col).agg(F.count(F.lit(1)).alias("_n"))
    shared = (
        cands.select(a, b)
        .join(members.select(F.col(set_col).alias(a), member_col), a)
        .join(members.select(F.col(set_col).alias(b), member_col), [b, member_col])
        .groupBy(a, b)
        .agg(F.count(F.lit(1)).alias("_shared"))
    )
    scored = (
        shared.join(sizes.select(F.col(set_col).alias(a), F.col("_n").alias("_n1")), a)
        .join(sizes.select(F.col(set_col).alias(b), F.col("_n").alias("_n2")), b)
        .select(a, b, (F.col("_shared") / (F.col("_n1") + F.col("_n2") - F.col("_shared"))).alias("similarity"))
    )
    return with_coefficients(scored, "similarity", cands)


def similar_items(pairs: DataFrame, threshold: float = 0.5, bands: int = 20, rows: int = 2, seed: int = 0,
                  set_col: str = "business_id", member_col: str = "user_id") -> DataFrame:
    """LSH candidates verified exactly: pairs with Jaccard >= ``threshold``."""
    sigs = minhash_signatures(pairs, set_col, member_col, bands * rows, seed)
    cands = lsh_candidates(lsh_bands(sigs, set_col, bands, rows), set_col)
    scored = jaccard(cands, pairs, set_col, member_col)
    return scored.where(F.col("similarity") >= F.lit(threshold))


def minhash_estimates(cands: DataFrame, signatures: DataFrame, set_col: str = "business_id") -> DataFrame:
    """Fraction of signature positions where the two sets agree."""
    left = signatures.select(F.col(set_col).alias(f"{set_col}_1"), F.col("signature").alias("_s1"))
    right = signatures.select(F.col(set_col).alias(f"{set_col}_2"), F.col("signature").alias("_s2"))
    agree = F.size(F.filter(F.zip_with("_s1", "_s2", lambda x, y: x == y), lambda e: e))
    estimated = cands.join(left, f"{set_col}_1").join(right, f"{set_col}_2").select(
        f"{set_col}_1", f"{set_col}_2", (agree / F.size("_s1")).alias("estimate")
    )
    return with_coefficients(estimated, "estimate", signatures)


def exact_similarity_join(pairs: DataFrame, threshold: float = 0.5, set_col: str = "business_id",
                          member_col: str = "user_id", cell_rows: int = CELL_ROWS) -> DataFrame:
    """Every pair of sets with Jaccard >= ``threshold``, exactly. Requires ``threshold > 0``.

    Such sets share a member. Blocks of sets are compared in one task each, which
    gives only the similar pairs, so what is moved grows with the members and not with
    the pairs that share one.
    """
    if not threshold > 0:
        raise ValueError("threshold must be positive")
    members = pairs.select(F.col(set_col).alias("user"), F.col(member_col).alias("item")).distinct()
    alike = users_sharing_items(members, 1, cell_rows, alike=threshold)
    sizes = members.groupBy("user").agg(F.count(F.lit(1)).alias("_n"))
    a, b = f"{set_col}_1", f"{set_col}_2"
    return (
        alike.join(sizes.select(F.col("user").alias("src"), F.col("_n").alias("_n1")), "src")
        .join(sizes.select(F.col("user").alias("dst"), F.col("_n").alias("_n2")), "dst")
        .select(F.col("src").alias(a), F.col("dst").alias(b), (F.col("shared") / (F.col("_n1") + F.col("_n2") - F.col("shared"))).alias("similarity"))
    )

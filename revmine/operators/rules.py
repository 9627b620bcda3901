"""Association rules: which item goes along with a set of others.

Every subset of a frequent itemset is frequent, so the supports that a rule needs
are all among the frequent itemsets. Rules therefore come from joins of that table
with itself, on whole itemsets; the baskets are read only to find the itemsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmine.operators.itemsets import frequent_itemsets_fpgrowth


def rules_from_itemsets(itemsets: DataFrame, n_baskets: int, min_confidence: float) -> DataFrame:
    """``antecedent, consequent, support, confidence, lift`` from ``items, support``.

    ``itemsets`` must hold all subsets of its itemsets, each with its items sorted. A rule
    has one item as its consequent and the rest of an itemset as its antecedent.
    """
    parts = itemsets.filter(F.size("items") > 1).select("items", "support", F.explode("items").alias("consequent"))
    split = parts.select(F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "support")
    antecedents = itemsets.select(F.col("items").alias("antecedent"), F.col("support").alias("_antecedent"))
    consequents = itemsets.filter(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("support").alias("_consequent"))
    confidence = F.col("support") / F.col("_antecedent")
    return (
        split.join(antecedents, "antecedent")
        .withColumn("confidence", confidence)
        .filter(F.col("confidence") >= min_confidence)
        .join(consequents, "consequent")
        .select("antecedent", "consequent", "support", "confidence", (F.col("confidence") * n_baskets / F.col("_consequent")).alias("lift"))
    )


def association_rules(baskets: DataFrame, min_support: int = 15, min_confidence: float = 0.5) -> DataFrame:
    """All rules over ``baskets`` (items) with at least that support (a number of baskets) and confidence.

    Both limits include equality. Without a frequent pair there are no rules.
    """
    found = frequent_itemsets_fpgrowth(baskets, min_support).checkpoint()
    return rules_from_itemsets(found, baskets.count(), min_confidence)

"""Market baskets, frequent item sets and association rules (FP-Growth).

FP-Growth is Spark's parallel implementation: item counts are aggregated
across the cluster, then conditional trees are grown per item group on
executors. Baskets find their rules by the item that the fewest rules ask for.
Lists are gathered in parts of bounded size, so the memory of a task does not follow the input.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth, FPGrowthModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .relational import parts_by_key

# Baskets whose suggestions are gathered in one task.
BASKETS = 50_000


def build_baskets(df: DataFrame, key: str, item: str, split_on: str = "/",
                  name: str = "items") -> DataFrame:
    """One set of distinct, trimmed, lower-cased items per ``key``, sorted.

    Combined items (``a/b``) become separate items; empty pieces are dropped.
    """
    import re
    pieces = F.split(F.col(item), re.escape(split_on), -1)
    lines = df.where(F.col(item).isNotNull()).select(key, item)
    exploded = (parts_by_key(lines, key)
                  .select(key, F.explode(pieces).alias("__piece"))
                  .select(key, F.lower(F.trim("__piece")).alias("__piece"))
                  .where(F.col("__piece") != ""))
    return exploded.groupBy(key).agg(F.array_sort(F.collect_set("__piece")).alias(name))


def fit_fpgrowth(baskets: DataFrame, items: str = "items", min_support: float = 0.1,
                 min_confidence: float = 0.2) -> FPGrowthModel:
    return FPGrowth(itemsCol=items, minSupport=min_support,
                    minConfidence=min_confidence).fit(baskets)


def frequent_itemsets(model: FPGrowthModel | DataFrame, min_support: float = 0.1,
                      items: str = "items") -> DataFrame:
    """Item sets with their basket counts; items sorted.

    Takes a fitted model, or a baskets table to fit at ``min_support``.
    """
    if isinstance(model, DataFrame):
        model = fit_fpgrowth(model, items, min_support=min_support)
    return model.freqItemsets.select(F.array_sort("items").alias("items"),
                                     F.col("freq").cast("bigint").alias("freq"))


def association_rules(model: FPGrowthModel, above: float = 0.4) -> DataFrame:
    """Rules with confidence strictly above ``above`` (mined at the model's minimum)."""
    rules = model.associationRules
    return rules.where(F.col("confidence") > above).select(
        F.array_sort("antecedent").alias("antecedent"),
        F.get(F.col("consequent"), 0).alias("consequent"),
        "confidence", "lift", "support")


def suggest_items(rules: DataFrame, baskets: DataFrame, key: str, items: str = "items") -> DataFrame:
    """Per basket, the consequents of all rules whose antecedent it holds, minus its own items.

    ``rules`` has antecedent (items) and consequent (one item). Each rule waits at its rarest item, the one in the
    fewest antecedents, so a basket meets only rules that it may well hold. Columns: ``key``, suggestions
    (sorted, empty if there are none). ``key`` tells the baskets apart.
    """
    asked = rules.select("antecedent", "consequent", F.explode("antecedent").alias("item"))
    often = asked.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    waiting = asked.join(often, "item").groupBy("antecedent", "consequent").agg(F.min_by("item", F.struct("n", "item")).alias("item"))
    met = baskets.select(key, F.col(items).alias("held"), F.explode(items).alias("item")).join(waiting, "item").where(
        (F.size(F.array_except("antecedent", "held")) == 0) & ~F.array_contains("held", F.col("consequent")))
    met = parts_by_key(met.select(key, "consequent"), key, rows=baskets.count(), most=BASKETS)
    found = met.groupBy(key).agg(F.array_sort(F.collect_set("consequent")).alias("suggestions"))
    return baskets.select(key).join(found, key, "left").select(
        key, F.coalesce("suggestions", F.array().cast("array<string>")).alias("suggestions"))


def complete_baskets(model: FPGrowthModel, baskets: DataFrame, key: str,
                     items: str = "items") -> DataFrame:
    """Per basket, consequents of every rule whose antecedent it holds, minus its items."""
    return suggest_items(association_rules(model, above=0.0), baskets, key, items)

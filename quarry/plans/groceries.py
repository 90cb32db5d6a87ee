"""Jobs over store purchase lines: member item lists, baskets and association rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowthModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import parse_day
from ..operators import aggregates as agg
from ..operators import baskets as bk
from ..operators.relational import number_by
from ..session import exists, job_path, stored
from ..sources import from_rows, read_table

MIN_SUPPORT = 0.1
MIN_CONFIDENCE = 0.2
REPORT_CONFIDENCE = 0.4


def groceries_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "groceries")


def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return groceries_table(spark, data_dir).select(
        "member_number", parse_day("visit_date").alias("visit"), "item_description")


def member_item_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase line per member, ordered by visit date then item, repeats kept."""
    return agg.collect_by(_purchases(spark, data_dir), "member_number", "item_description", order_by=["visit"])


def member_item_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The members' item lists with one row per item, for members of any size."""
    rows = _purchases(spark, data_dir).where(F.col("item_description").isNotNull())
    return number_by(rows, ["member_number"], [F.col("visit").asc(), F.col("item_description").asc()]) \
        .select("member_number", "position", "item_description")


def member_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sorted set of distinct cleaned items per member, slash-joined items split."""
    return bk.build_baskets(groceries_table(spark, data_dir), "member_number", "item_description")


def basket_model(spark: SparkSession, data_dir: str, refit: bool = False) -> FPGrowthModel:
    """FP-Growth over member baskets, fitted once per input and kept on storage."""
    path = job_path(spark, data_dir, "basket_fpgrowth")
    if refit or not exists(spark, path):
        model = bk.fit_fpgrowth(member_baskets(spark, data_dir), min_support=MIN_SUPPORT,
                                min_confidence=MIN_CONFIDENCE)
        model.write().overwrite().save(path)
    return FPGrowthModel.load(path)


def frequent_itemsets(spark: SparkSession, data_dir: str, refit: bool = False) -> DataFrame:
    """Item sets held by at least a tenth of member baskets, with their counts."""
    return bk.frequent_itemsets(basket_model(spark, data_dir, refit))


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-consequent rules with confidence above 0.4, with lift and support."""
    return bk.association_rules(basket_model(spark, data_dir), above=REPORT_CONFIDENCE)


def basket_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member, consequents of every rule (confidence >= 0.2) the basket lacks."""
    baskets = stored(member_baskets(spark, data_dir), "baskets")
    return bk.complete_baskets(basket_model(spark, data_dir), baskets, "member_number")


# What a shop assistant types in when nothing else is given.
EXAMPLE_BASKETS = (("vegetable juice", "frozen fruits", "packaged fruit"), ("mayonnaise", "butter", "buns"))


def new_basket_suggestions(spark: SparkSession, data_dir: str,
                           baskets: Sequence[Sequence[str]] = EXAMPLE_BASKETS) -> DataFrame:
    """Further items for baskets that are typed in, by the rules of all members; one row per basket, numbered from 1."""
    numbered = from_rows(spark, [(i, list(items)) for i, items in enumerate(baskets, 1)], "basket int, typed array<string>")
    held = bk.build_baskets(numbered.select("basket", F.explode("typed").alias("item")), "basket", "item")
    held = numbered.join(held, "basket", "left").select("basket", F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    return held.join(bk.complete_baskets(basket_model(spark, data_dir), held, "basket"), "basket")


def later_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which items members buy on a later day than a given one, to time offers.

    A member counts for a pair if their first day with item lies before their last with later_item.
    """
    pieces = F.explode(F.split("item_description", "/", -1))
    bought = (_purchases(spark, data_dir).where("visit is not null").select("member_number", "visit", pieces.alias("piece"))
              .select("member_number", "visit", F.lower(F.trim("piece")).alias("item")).where("item != ''")
              .groupBy("member_number", "item").agg(F.min("visit").alias("first"), F.max("visit").alias("last")))
    members = bought.agg(F.count_distinct("member_number")).first()[0]
    buyers = bought.groupBy("item").agg(F.count(F.lit(1)).alias("buyers"))
    later = bought.select("member_number", F.col("item").alias("later_item"), F.col("last").alias("later"))
    pairs = (bought.join(later, "member_number").where(F.col("first") < F.col("later"))
                   .groupBy("item", "later_item").agg(F.count(F.lit(1)).alias("members")))
    confidence = F.col("members") / F.col("buyers")
    return (pairs.join(buyers, "item").join(buyers.select(F.col("item").alias("later_item"), F.col("buyers").alias("later_buyers")), "later_item")
                 .select("item", "later_item", "members", confidence.alias("confidence"),
                         (confidence / (F.col("later_buyers") / F.lit(members))).alias("lift")))

"""Jobs built from the caller-function surface: a mapper, a flat-mapper and a reducer."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import custom
from ..sources import read_table


def _split_items(batch: pd.DataFrame) -> pd.DataFrame:
    """Mapper: one row per slash-separated piece of each purchase line, cleaned."""
    rows = batch.dropna(subset=["item_description"])
    pieces = rows.assign(item=rows["item_description"].str.split("/")).explode("item")
    pieces["item"] = pieces["item"].str.strip().str.lower()
    pieces = pieces[pieces["item"] != ""]
    return pieces[["member_number", "item"]]


def _basket_summary(group: pd.DataFrame) -> pd.DataFrame:
    """Reducer: lines, distinct items and the most bought item (ties to the smallest name)."""
    top = group.sort_values(["n", "item"], ascending=[False, True]).iloc[0]
    return pd.DataFrame([{"member_number": int(group["member_number"].iloc[0]),
                          "item_rows": int(group["n"].sum()),
                          "distinct_items": int(group["item"].nunique()),
                          "top_item": top["item"], "top_item_rows": int(top["n"])}])


def _label(values: pd.Series) -> pd.Series:
    """Per-row map: cleaned post type, capitalised, missing kept missing."""
    cleaned = values.str.strip().str.lower()
    return cleaned.where(cleaned != "").str.capitalize()


def user_defined_reducers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member purchase summaries from caller functions, plus post-type labels from a mapper.

    Groceries go through a pandas flat-mapper (split combined items) and a
    per-member pandas reducer after a native map-side count; post types go
    through a pandas per-row mapper and are counted. Both results share one
    table: ``kind`` says which part a row belongs to.
    """
    groceries = read_table(spark, data_dir, "groceries")
    pieces = custom.flat_map(groceries.select("member_number", "item_description"),
                             _split_items, "member_number bigint, item string")
    members = custom.combine_then_reduce(
        pieces, ["member_number"], ["item"], _basket_summary,
        "member_number bigint, item_rows bigint, distinct_items bigint, top_item string, "
        "top_item_rows bigint")
    posts = read_table(spark, data_dir, "posts").select("status_type")
    labels = custom.map_values(posts, "status_type", _label, "string", name="label") \
                   .groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    return (members.select(F.lit("member").alias("kind"), F.col("member_number").cast("string").alias("key"),
                           "item_rows", "distinct_items", "top_item", "top_item_rows")
            .unionByName(labels.select(F.lit("post_type").alias("kind"), F.col("label").alias("key"),
                                       F.col("n").alias("item_rows"),
                                       F.lit(None).cast("bigint").alias("distinct_items"),
                                       F.lit(None).cast("string").alias("top_item"),
                                       F.lit(None).cast("bigint").alias("top_item_rows"))))

"""Exact copies of whole texts by naming blocks, without trusting a hash.

Texts are cut into blocks of a fixed size, and each distinct block gets an
integer name. Then neighbouring names are named in pairs, again and again, until
one name stands for a whole text: equal names mean equal texts.

Blocks meet their names by a 64-bit hash, so that the texts are shuffled only
once. Where two different blocks have the same hash, which the distinct blocks
show, they are named by their content instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored

BLOCK = 16_384


def _names(df: DataFrame, *columns: str) -> DataFrame:
    """One integer for each distinct row, fixed by storing it."""
    return stored(df.select(*columns).distinct().withColumn("name", F.monotonically_increasing_id()), "names")


def exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", block: int = BLOCK,
                 hashed=F.xxhash64) -> DataFrame:
    """For every document, which one stays of those with the same text.

    Columns: ``doc_id``, keep_id (the largest id with that text), group_size, kept,
    text_sha256 (of the UTF-8 text). A null text counts as empty. Rows that repeat
    both id and text are all kept; other columns are ignored. ``hashed`` is the
    hash that leads blocks to their names; the result is the same for any.
    """
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    count = F.greatest(F.ceil(F.octet_length(data) / block).cast("int"), F.lit(1))
    blocks = F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.substring(data, i * block + 1, F.lit(block)))
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("id"),
                              F.sha2(data, 256).alias("sha256"),
                              F.transform(blocks, lambda b: hashed(b).cast("bigint")).alias("hashes")), "rows")

    contents = docs.select(F.explode(blocks).alias("block")).select(hashed("block").cast("bigint").alias("hash"), "block")
    names = stored(contents.distinct().select("hash", F.monotonically_increasing_id().alias("name")), "names")
    twins = stored(names.groupBy("hash").count().where("count > 1").select("hash"), "twins")
    cells = rows.select("row", F.size("hashes").alias("n"), F.posexplode("hashes").alias("at", "hash"))
    named = cells.join(names.join(twins, "hash", "left_anti"), "hash").drop("hash")
    if not twins.isEmpty():
        named = named.unionByName(_by_content(docs, rows, cells, twins, text, blocks, hashed))
    level = stored(named, "level")

    whole = level.where("n = 1").select("row", F.lit(0).alias("height"), "name")
    level, height = level.where("n > 1"), 0
    while not level.isEmpty():
        height += 1
        pairs = stored(level.groupBy("row", "n", F.shiftright("at", 1).alias("at")).agg(
            F.min_by("name", "at").alias("left"),
            F.when(F.count("*") == 2, F.max_by("name", "at")).otherwise(F.lit(None)).alias("right"))
            .withColumns({"n": F.expr("(n + 1) div 2").cast("int"), "pair": F.struct("left", "right")})
            .select("row", "n", "at", "pair"), "pairs")
        level = stored(pairs.join(_names(pairs, "pair"), "pair").drop("pair"), "level")
        whole = whole.unionByName(level.where("n = 1").select("row", F.lit(height).alias("height"), "name"))
        level = level.where("n > 1")

    texts = stored(rows.select("row", "id", "sha256").join(whole, "row"), "texts")
    groups = stored(texts.groupBy("height", "name").agg(
        F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "groups")
    return texts.join(groups, ["height", "name"]).select(
        F.col("id").alias(doc_id), "keep_id", "group_size",
        F.expr("id <=> keep_id").alias("kept"), F.col("sha256").alias("text_sha256"))


def _by_content(docs, rows, cells, twins, text, blocks, hashed) -> DataFrame:
    """Names for the few blocks whose hash another block has too, below zero to differ from all others."""
    data = F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)
    found = docs.select(data.alias("sha256"), F.posexplode(blocks).alias("at", "block")).withColumn(
        "hash", hashed("block").cast("bigint")).join(twins, "hash", "left_semi")
    found = stored(found.distinct(), "twins")
    names = _names(found, "block").withColumn("name", -F.col("name") - 1)
    places = found.join(names, "block").select("sha256", "at", "name")
    return (cells.join(twins, "hash", "left_semi").join(rows.select("row", "sha256"), "row")
                 .join(places, ["sha256", "at"]).select("row", "n", "at", "name"))


def drop_exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without those whose text another one with a larger id has too.

    Every column is kept; rows without an id stay.
    """
    dropped = exact_copies(docs, doc_id, text).where("not kept").select(doc_id).distinct()
    return docs.join(dropped, doc_id, "left_anti").select(*docs.columns)

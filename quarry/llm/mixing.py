"""Mixing sources to target weights by systematic sampling.

Documents of a source lie one after another on a line, each as long as the
copies that are expected of it, shifted by one random offset per source. A
document is taken once for every whole number that falls on it, so a source
gives its expected number of documents to within one, whatever its offset.
They lie in order of size, which spreads the choice evenly over short and long.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.relational import rank_rows

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """How many words each source should give: (source, source_size, target).

    Sources in code-point order, null last, have the ``weights`` in turn and split
    ``share`` times all words by them. None gives more than ``most`` times its own
    words; what is beyond goes to the others by weight. One row per source.
    """
    every = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(every.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.array(*[F.lit(float(w)) for w in weights])[(turn % len(weights)).cast("int")]
    # Sources reach their limits in order of limit by weight.
    before = every.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()) \
                  .rowsBetween(Window.unboundedPreceding, -1)
    free = F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    rest = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (sizes.withColumns({"weight": weight, "limit": F.lit(float(most)) * F.col("source_size"),
                               "total": F.lit(float(share)) * F.sum("source_size").over(every)})
                 .withColumn("full", F.col("limit") * rest <= free * F.col("weight"))
                 .withColumn("each", (F.col("total") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(every))
                             / F.sum(F.when(~F.col("full"), F.col("weight"))).over(every))
                 .select("source", "source_size",
                         F.when(F.col("full"), F.col("limit")).otherwise(F.col("each") * F.col("weight")).alias("target")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                seed: int = 0, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """How often the mix takes each document.

    Columns: ``doc_id``, source, size (words; a null text has none), source_size,
    target (of the source, see ``source_targets``), copies, taken (words, repeats
    counted). Equal input and seed give equal copies. Rows that repeat id and
    source are drawn as one document; other columns are ignored.
    """
    units = docs.select(F.col(doc_id).alias("id"), F.col(source).alias("source"),
                        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")) \
                .groupBy("id", "source").agg(F.sum("size").alias("size"))
    ranked = rank_rows(units, [F.col("source").asc_nulls_last(), F.col("size").desc(), F.col("id").asc()])
    per_source = ranked.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("rank").alias("first"))
    targets = source_targets(per_source.select("source", "source_size"), weights, share, most)
    starts = per_source.select(F.col("source").alias("s"), "first")
    sources = targets.join(starts, F.expr("source <=> s")).select(
        "s", "source_size", "target", "first",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate"),
        (F.pmod(F.xxhash64("s", F.lit(seed)), F.lit(65536)) / 65536).alias("offset"))
    place = F.col("rank") - F.col("first")
    copies = (F.floor(F.col("offset") + (place + 1) * F.col("rate"))
              - F.floor(F.col("offset") + place * F.col("rate")))
    return (ranked.join(sources, F.expr("source <=> s"))
                  .select(F.col("id").alias(doc_id), F.col("source").alias(source), "size", "source_size", "target",
                          copies.alias("copies"), (copies * F.col("size")).alias("taken")))


def draw_mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
             **options) -> DataFrame:
    """The mixed documents themselves, each as often as it is taken, with all columns."""
    copies = mix_sources(docs, doc_id=doc_id, text=text, source=source, **options).where("copies > 0").select(
        F.col(doc_id).alias("__id"), F.col(source).alias("__source"), "copies")
    drawn = docs.join(copies, F.col(doc_id).eqNullSafe(F.col("__id")) & F.col(source).eqNullSafe(F.col("__source")))
    return drawn.select(*docs.columns, F.explode(F.sequence(F.lit(1), "copies")).alias("__copy")).drop("__copy")

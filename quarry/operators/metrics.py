"""Evaluation metrics and chart tables over any prediction table.

Every metric is one or two aggregations over the (label, prediction) pairs,
so it scales with the table and works for model output and rule-based
predictions alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored


def regression_metrics(df: DataFrame, label: str = "label",
                       prediction: str = "prediction") -> DataFrame:
    """n, MSE, RMSE and R² = 1 - SSE / SST (SST about the label's mean)."""
    err = F.col(prediction) - F.col(label)
    stats = df.where(F.col(label).isNotNull() & F.col(prediction).isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"),
        F.var_pop(F.col(label)).alias("var"))
    return stats.select(
        "n", "mse", F.sqrt("mse").alias("rmse"),
        F.when(F.col("var") > 0, 1 - F.col("mse") / F.col("var")).alias("r2"))


def classification_metrics(df: DataFrame, label: str = "label",
                           prediction: str = "prediction") -> DataFrame:
    """Accuracy, error, and precision, recall and F1 weighted by true-class size.

    Works from the confusion counts (one row per label/prediction pair), so
    only a classes x classes table is ever joined.
    """
    pairs = df.groupBy(F.col(label).alias("y"), F.col(prediction).alias("p")) \
              .agg(F.count(F.lit(1)).alias("c"))
    actual = pairs.groupBy(F.col("y").alias("k")).agg(
        F.sum("c").alias("actual"), F.sum(F.when(F.col("y") == F.col("p"), F.col("c"))).alias("tp"))
    predicted = pairs.groupBy(F.col("p").alias("k")).agg(F.sum("c").alias("predicted"))
    per_class = actual.join(predicted, "k", "left").select(
        "actual", F.coalesce("tp", F.lit(0)).alias("tp"),
        F.coalesce("predicted", F.lit(0)).alias("predicted"))
    prec = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(F.lit(0.0))
    rec = F.col("tp") / F.col("actual")
    scored = per_class.select("actual", "tp", prec.alias("prec"), rec.alias("rec"))
    f1 = F.when(F.col("prec") + F.col("rec") > 0,
                2 * F.col("prec") * F.col("rec") / (F.col("prec") + F.col("rec"))).otherwise(0.0)
    total = F.sum("actual")
    return scored.agg(
        total.cast("bigint").alias("n"),
        (F.sum("tp") / total).alias("accuracy"),
        (1 - F.sum("tp") / total).alias("test_error"),
        (F.sum(F.col("prec") * F.col("actual")) / total).alias("precision"),
        (F.sum(F.col("rec") * F.col("actual")) / total).alias("recall"),
        (F.sum(f1 * F.col("actual")) / total).alias("f1"))


def actual_vs_predicted(df: DataFrame, label: str = "label",
                        prediction: str = "prediction") -> DataFrame:
    """Both truncated toward zero to integers, with a count per pair."""
    return (df.select(F.col(label).cast("double").cast("bigint").alias("actual"),
                      F.col(prediction).cast("double").cast("bigint").alias("predicted"))
              .groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("n")))


def trend_line(df: DataFrame, x: str, y: str) -> DataFrame:
    """Least-squares line of y on x and its R² (squared correlation); NULL when x is constant."""
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    return rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(ys, xs).alias("slope"),
        F.regr_intercept(ys, xs).alias("intercept"),
        F.when(F.var_pop(xs) > 0, F.pow(F.corr(xs, ys), 2)).alias("r2"))


def equal_width_bin(col: str, lo: float, hi: float, bins: int) -> F.Column:
    """Bin 1..bins of [lo, hi] in equal widths; hi falls in the last bin; constant -> 1."""
    if hi is None or lo is None or hi <= lo:
        return F.lit(1)
    width = (hi - lo) / bins
    b = F.floor((F.col(col).cast("double") - F.lit(float(lo))) / F.lit(width)) + 1
    return F.least(F.greatest(b, F.lit(1)), F.lit(bins)).cast("int")


def scatter_grid(df: DataFrame, x: str, y: str, group: str | None = None,
                 bins: int = 50) -> DataFrame:
    """A scatter plot as counts per (group, x bin, y bin)."""
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    r = rows.agg(F.min(x).alias("x0"), F.max(x).alias("x1"),
                 F.min(y).alias("y0"), F.max(y).alias("y1")).first()
    keys = [group] if group else []
    return (rows.select(*keys, equal_width_bin(x, r["x0"], r["x1"], bins).alias("x_bin"),
                        equal_width_bin(y, r["y0"], r["y1"], bins).alias("y_bin"))
                .groupBy(*keys, "x_bin", "y_bin").agg(F.count(F.lit(1)).alias("n")))


# Clusters whose summaries are joined to a row at once.
CLUSTERS = 500


def silhouette(df: DataFrame, features: list[str], cluster: str) -> DataFrame:
    """Mean silhouette under squared Euclidean distance, exactly.

    The mean squared distance from a point p to the rows of cluster C is
    |p|² - 2 p·mean(C) + mean(|q|² over C), so one summary per cluster
    (count, mean vector, mean squared norm) is all each row needs. The summaries are
    joined in blocks, so there may be any number of clusters.
    Own cluster excludes the row itself; a row alone in its cluster scores 0.
    """
    point = F.array(*[F.col(f).cast("double") for f in features])
    rows = df.where(F.col(cluster).isNotNull()).select(F.col(cluster).alias("cluster"), point.alias("p")).withColumn(
        "p2", F.aggregate("p", F.lit(0.0), lambda n, x: n + x * x))
    stats = stored(rows.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("count"), F.avg("p2").alias("q2"),
        F.array(*[F.avg(F.get("p", F.lit(i))) for i in range(len(features))]).alias("mean")), "clusters")
    clusters = stats.count()
    if not clusters:
        return rows.sparkSession.createDataFrame([], "n bigint, clusters bigint, silhouette double")

    def distance(q2: Column, mean: Column) -> Column:
        return F.col("p2") - 2 * F.aggregate(F.zip_with("p", mean, lambda x, y: x * y), F.lit(0.0), lambda n, x: n + x) + q2

    count = -(-clusters // CLUSTERS)
    blocks = stats.groupBy(F.pmod(F.xxhash64("cluster"), F.lit(count)).alias("block")).agg(
        F.collect_list(F.struct("cluster", "q2", "mean")).alias("others"))
    own = distance(F.col("q2"), F.col("mean")) * F.col("count") / F.nullif(F.col("count") - 1, F.lit(0))
    placed = rows.join(stats, "cluster").select("cluster", "p", "p2", own.alias("a"), F.monotonically_increasing_id().alias("row"))
    placed = placed.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1).cast("bigint"))))
    others = F.filter("others", lambda c: c["cluster"] != F.col("cluster"))
    near = F.array_min(F.transform(others, lambda c: distance(c["q2"], c["mean"])))
    found = placed.join(blocks, "block", "left").select("row", "a", near.alias("b"))
    if count > 1:
        found = found.groupBy("row").agg(F.first("a").alias("a"), F.min("b").alias("b"))
    most = F.greatest("a", "b")
    score = F.when(F.col("a").isNotNull() & F.col("b").isNotNull() & (most > 0), (F.col("b") - F.col("a")) / most).otherwise(F.lit(0.0))
    return found.agg(F.count(F.lit(1)).alias("n"), F.lit(clusters).cast("bigint").alias("clusters"), F.avg(score).alias("silhouette"))

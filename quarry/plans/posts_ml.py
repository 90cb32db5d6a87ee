"""Models, metrics and chart tables over cleaned posts.

Every model is fitted on a seeded 80% split and scored on the held-out
rows; labels are never features. Fitted models are saved below the session's
checkpoint folder so other tables can be scored with them later.
"""

from __future__ import annotations

from pyspark.ml.feature import IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import clean_label
from ..operators import features as fe
from ..operators import metrics
from ..operators import models
from ..session import exists, job_path
from .posts import posts_good, raw_posts

SPLIT_SEED = 42
MODEL_SEED = 42
ENGAGEMENT = ["num_comments", "num_shares", "num_likes", "num_loves", "num_wows",
              "num_hahas", "num_sads", "num_angrys"]


def _loves_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts_good(spark, data_dir).where(
        F.col("num_reactions").isNotNull() & F.col("num_loves").isNotNull())


def _rule_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return _loves_rows(spark, data_dir).select(
        F.col("num_loves").cast("double").alias("label"),
        (F.lit(0.1) * F.col("num_reactions")).alias("prediction"))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE, RMSE and R² of the rule 'loves = 0.1 x reactions' over good posts."""
    return metrics.regression_metrics(_rule_regression(spark, data_dir))


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per (actual, predicted) pair, both truncated to integers, for the same rule."""
    return metrics.actual_vs_predicted(_rule_regression(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and class-weighted precision, recall and F1 of a comment-count rule.

    The rule predicts 'video' for posts with more than 50 comments, else 'photo'.
    """
    rows = posts_good(spark, data_dir).select(
        F.col("status_type").alias("label"),
        F.when(F.col("num_comments") > 50, F.lit("video")).otherwise(F.lit("photo"))
         .alias("prediction"))
    return metrics.classification_metrics(rows)


def trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of loves on reactions, and its R²."""
    return metrics.trend_line(_loves_rows(spark, data_dir), "num_reactions", "num_loves")


def scatter_grid(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Loves against reactions as counts per 50 x 50 grid cell and post type."""
    return metrics.scatter_grid(_loves_rows(spark, data_dir), "num_reactions", "num_loves",
                                group="status_type", bins=bins)


# ---------------------------------------------------------------- scaling and clusters

def _scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = posts_good(spark, data_dir).where(
        F.col("num_sads").isNotNull() & F.col("num_reactions").isNotNull())
    scaled = fe.standardize(rows, ["num_sads", "num_reactions"])
    return scaled.withColumnsRenamed({"num_sads_scaled": "sads_scaled",
                                      "num_reactions_scaled": "reactions_scaled"})


def standardize_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sad counts and reactions divided by their sample standard deviations."""
    return _scaled(spark, data_dir).select("status_id", "feed", "sads_scaled", "reactions_scaled")


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette of the clustering 'post type' over the scaled features."""
    return metrics.silhouette(_scaled(spark, data_dir), ["sads_scaled", "reactions_scaled"],
                              "status_type")


def _cluster_input(spark: SparkSession, data_dir: str) -> DataFrame:
    scaled = _scaled(spark, data_dir)
    return fe.assemble(["sads_scaled", "reactions_scaled"]).transform(scaled)


def _cluster_choice(spark: SparkSession, data_dir: str):
    """The silhouette table for k = 2..4 and the chosen model, fitted once per input.

    Both are kept on storage, so the cluster report and the choice report
    always describe the same fit.
    """
    from pyspark.ml.clustering import KMeansModel
    base = job_path(spark, data_dir, "reaction_kmeans")
    if not exists(spark, f"{base}/choices"):
        choices = models.choose_k(_cluster_input(spark, data_dir),
                                  ["sads_scaled", "reactions_scaled"], seed=MODEL_SEED)
        best = models.best_k(choices)
        best.model.write().overwrite().save(f"{base}/model")
        table = spark.createDataFrame([(c.k, float(c.silhouette), c.k == best.k) for c in choices],
                                      "k int, silhouette double, chosen boolean")
        table.coalesce(1).write.mode("overwrite").parquet(f"{base}/choices")
    return spark.read.parquet(f"{base}/choices"), KMeansModel.load(f"{base}/model")


def choose_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette of seeded k-means for k = 2, 3, 4 and the chosen k."""
    return _cluster_choice(spark, data_dir)[0]


def reaction_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's k-means cluster, with k chosen by silhouette from 2 to 4."""
    model = _cluster_choice(spark, data_dir)[1]
    return model.transform(_cluster_input(spark, data_dir)).select(
        "status_id", "feed", F.col("prediction").cast("int").alias("cluster"))


# ---------------------------------------------------------------- encodings and splits

def _types(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_posts(spark, data_dir).select(clean_label("status_type").alias("status_type"))


def type_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post type with its row count and an index by falling count."""
    return fe.index_categories(_types(spark, data_dir), "status_type") \
             .select("status_type", "n", "index")


def type_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot list per post type (last category dropped)."""
    return fe.one_hot_table(fe.index_categories(_types(spark, data_dir), "status_type"),
                            "status_type")


def keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 80/20 split of good posts keyed on status id."""
    return fe.keyed_split(posts_good(spark, data_dir), "status_id").select(
        "status_id", "feed", "side")


# ---------------------------------------------------------------- supervised models

def _split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return fe.seeded_split(df, 0.8, SPLIT_SEED)


def loves_linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic-net regression of loves on reactions; held-out RMSE and R²."""
    rows = _loves_rows(spark, data_dir).select(
        "status_id", "feed", F.col("num_loves").cast("double").alias("label"), "num_reactions")
    train, test = _split(fe.assemble(["num_reactions"]).transform(rows))
    train = train.cache()
    model = models.linear_regression(train, max_iter=10, reg=0.3, l1_ratio=0.8)
    model.write().overwrite().save(job_path(spark, data_dir, "loves_linear_model"))
    scored = metrics.regression_metrics(model.transform(test)).first()
    n_train = train.count()
    train.unpersist()
    return spark.createDataFrame(
        [(n_train, scored["n"], float(model.intercept), float(model.coefficients[0]),
          scored["rmse"], scored["r2"])],
        "n_train bigint, n_test bigint, intercept double, coefficient double, rmse double, r2 double")


def _tree_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _loves_rows(spark, data_dir).select(
        "status_id", "feed", F.col("num_loves").cast("double").alias("label"), "status_type",
        "num_reactions")


def loves_tree_regression(spark: SparkSession, data_dir: str, max_depth: int = 5,
                          min_rows: int = 1) -> DataFrame:
    """Regression tree on one-hot post type and reactions; held-out RMSE and R²."""
    train, test = _split(_tree_rows(spark, data_dir))
    train = train.cache()
    prep = fe.feature_pipeline(train, ["status_type"], ["num_reactions"])
    model = models.tree_regression(prep.transform(train), max_depth=max_depth, min_rows=min_rows,
                                   seed=MODEL_SEED)
    scored = metrics.regression_metrics(model.transform(prep.transform(test))).first()
    n_train = train.count()
    train.unpersist()
    return spark.createDataFrame([(n_train, scored["n"], scored["rmse"], scored["r2"])],
                                 "n_train bigint, n_test bigint, rmse double, r2 double")


def _type_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    good = posts_good(spark, data_dir)
    return good.select("status_id", "feed", "status_type",
                       *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in ENGAGEMENT])


def _type_classifier(spark: SparkSession, data_dir: str, fit) -> DataFrame:
    train, test = _split(_type_rows(spark, data_dir))
    train = train.cache()
    label_index = fe.indexer("status_type", "label", keep_unseen=True).fit(train)
    assembler = fe.assemble(ENGAGEMENT)
    prepared = assembler.transform(label_index.transform(train))
    model = fit(prepared)
    back = IndexToString(inputCol="prediction", outputCol="predicted_type",
                         labels=label_index.labels)
    scored = back.transform(model.transform(assembler.transform(label_index.transform(test))))
    train.unpersist()
    return scored


def post_type_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out posts with the type predicted by multinomial elastic-net regression."""
    scored = _type_classifier(spark, data_dir, lambda d: models.logistic_regression(
        d, max_iter=10, reg=0.01, l1_ratio=0.5))
    return scored.select("status_id", "feed", "status_type", "predicted_type")


def post_type_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out posts with the type predicted by a depth-5 Gini tree, and its probability."""
    scored = _type_classifier(spark, data_dir, lambda d: models.tree_classification(
        d, max_depth=5, seed=MODEL_SEED))
    return scored.select("status_id", "feed", "status_type", "predicted_type",
                         F.array_max(vector_to_array("probability")).alias("probability"))

"""Text jobs over clothing reviews: validation, tokens, term weights and rating classifiers.

Tokenising, stop-word removal and hashing run as MLlib transformers inside
the JVM; term statistics (tf, df) are plain grouped aggregations, so every
step partitions by review or by word and never gathers a corpus in one place.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features as fe
from ..operators import models
from ..session import job_path, stored
from ..sources import read_table

SPLIT_SEED = 42
HASH_WIDTH = 2 ** 18


def reviews_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def _validated(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.clean_labeled_text(reviews_table(spark, data_dir), "review_text", "rating")


def labeled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable reviews: trimmed non-empty text and a whole-number rating."""
    return _validated(spark, data_dir).where(F.col("reason").isNull()) \
        .select("review_id", "review_text", "rating")


def clean_review_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated (review_id, text, rating); rejected rows are written aside with a reason."""
    raw = reviews_table(spark, data_dir)
    (raw.withColumn("reason", fe.labeled_text_reason("review_text", "rating"))
        .where(F.col("reason").isNotNull())
        .write.mode("overwrite").parquet(job_path(spark, data_dir, "reviews_rejected")))
    return labeled_reviews(spark, data_dir)


def _words(df: DataFrame) -> DataFrame:
    tokens = fe.tokenizer("review_text", "tokens").transform(df)
    return fe.stop_words("tokens", "words").transform(tokens)


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased whitespace tokens per review, and the same without English stop words."""
    return _words(labeled_reviews(spark, data_dir)).select("review_id", "tokens", "words")


def _term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    words = _words(labeled_reviews(spark, data_dir)).select(
        "review_id", F.explode("words").alias("word"))
    return words.groupBy("review_id", "word").agg(F.count(F.lit(1)).alias("tf"))


def review_hashed_tf(spark: SparkSession, data_dir: str,
                     num_features: int = HASH_WIDTH) -> DataFrame:
    """Hashed term counts per review in long form: one row per non-empty bucket.

    A word's bucket is its Murmur3 hash (seed 42) modulo 2^18, so the rows are
    the non-zero entries of each review's hashed count vector; counts of
    words sharing a bucket add up.
    """
    tf = _term_counts(spark, data_dir)
    return (tf.groupBy("review_id", fe.hashed_bucket("word", num_features).cast("int").alias("bucket"))
              .agg(F.sum("tf").cast("double").alias("count")))


def review_tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """tf x ln((N + 1) / (df + 1)) for every (review, distinct word).

    Both counts are kept on storage: texts are split into words once, and the join knows how long
    the word list is before it decides whether the term counts have to be shuffled by word.
    """
    tf = stored(_term_counts(spark, data_dir), "term_counts")
    n_docs = labeled_reviews(spark, data_dir).count()
    df = stored(tf.groupBy("word").agg(F.count(F.lit(1)).alias("df")), "document_counts")
    return tf.join(df, "word").select(
        "review_id", "word", "tf",
        (F.col("tf") * F.log(F.lit(float(n_docs + 1)) / (F.col("df") + 1))).alias("tfidf"))


def review_objections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department and word, how much likelier reviews against a garment hold it than those in favour.

    ratio above 1 speaks against. Shares are smoothed by one review of either kind.
    """
    text = F.trim("review_text")
    reviews = reviews_table(spark, data_dir).where((text != "") & F.col("recommended").isin(0, 1)).select(
        "department_name", (F.col("recommended") == 0).alias("against"), text.alias("review_text"))
    words = _words(reviews).select("department_name", "against", F.explode(F.array_distinct("words")).alias("word")).where("word != ''")

    def sides(rows: DataFrame, keys: list[str], against: str, in_favour: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.count_if("against").alias(against), F.count_if(~F.col("against")).alias(in_favour))

    totals = sides(reviews, ["department_name"], "all_against", "all_in_favour").withColumnRenamed("department_name", "department")
    found = sides(words, ["department_name", "word"], "against", "in_favour").join(
        totals, F.col("department_name").eqNullSafe(F.col("department")))
    share = [(F.col(c) + 1) / (F.col(f"all_{c}") + 2) for c in ("against", "in_favour")]
    return found.select("department_name", "word", "against", "in_favour", (share[0] / share[1]).alias("ratio"))


# ---------------------------------------------------------------- classifiers

def _split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = labeled_reviews(spark, data_dir).withColumn("label", F.col("rating").cast("double"))
    return fe.seeded_split(rows, 0.8, SPLIT_SEED, key=["review_id"])


def _predictions(scored: DataFrame) -> DataFrame:
    return scored.select("review_id", "rating", F.col("prediction").cast("int").alias("prediction"))


def review_text_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out reviews with the rating predicted from hashed word counts (default LR)."""
    train, test = _split(spark, data_dir)
    model = models.text_classifier(train, "review_text", num_features=HASH_WIDTH)
    model.write().overwrite().save(job_path(spark, data_dir, "review_text_model"))
    return _predictions(model.transform(test))


def fit_rating_model(reviews: DataFrame, path: str) -> str:
    """Fit the classifier of :func:`review_text_classifier` to all rated reviews and save it at ``path``."""
    rated = fe.clean_labeled_text(reviews, "review_text", "rating").where(F.col("reason").isNull())
    model = models.text_classifier(rated.withColumn("label", F.col("rating").cast("double")), "review_text", num_features=HASH_WIDTH)
    model.write().overwrite().save(path)
    return path


def review_tfidf_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out reviews rated from TF-IDF words with L2-regularised LR (200 iterations, 0.09)."""
    train, test = _split(spark, data_dir)
    model = models.tfidf_classifier(train, "review_text", max_iter=200, reg=0.09,
                                    num_features=HASH_WIDTH)
    model.write().overwrite().save(job_path(spark, data_dir, "review_tfidf_model"))
    return _predictions(model.transform(test))


# Grid searched by the tuning job, in report order: max iterations, regularisation, mixing.
TUNING_GRID = [(it, reg, mix) for it in (10, 20) for reg in (0.1, 0.01) for mix in (0.0, 0.5)]


def review_classifier_tuning(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """5-fold cross-validated accuracy over the grid; the best point refitted and tested.

    Text features are computed once and cached; folds come from a hash of the
    review id, so they are fixed whatever the partitioning.
    """
    train, test = _split(spark, data_dir)
    featurize = Pipeline(stages=fe.text_features("review_text", "features", False,
                                                 HASH_WIDTH)).fit(train)
    train_f = fe.right_sized(
        featurize.transform(train).withColumn("fold", fe.fold_column("review_id", folds))
                 .select("label", "features", "fold")).cache()
    lr = LogisticRegression()
    grid = [{lr.maxIter: it, lr.regParam: reg, lr.elasticNetParam: mix} for it, reg, mix in TUNING_GRID]
    evaluator = MulticlassClassificationEvaluator(metricName="accuracy")
    fitted = models.tune_classifier(train_f, lr, grid, evaluator, folds=folds, fold_col="fold",
                                    seed=SPLIT_SEED)
    means = list(fitted.avgMetrics)
    best = max(range(len(means)), key=lambda i: (means[i], -i))
    test_acc = evaluator.evaluate(fitted.bestModel.transform(featurize.transform(test)))
    train_f.unpersist()
    rows = [(it, reg, mix, float(means[i]), i == best, float(test_acc) if i == best else None)
            for i, (it, reg, mix) in enumerate(TUNING_GRID)]
    return spark.createDataFrame(rows, "max_iter int, reg_param double, elastic_net double, "
                                       "mean_accuracy double, best boolean, test_accuracy double")

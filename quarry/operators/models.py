"""Supervised models and clustering on MLlib estimators.

Each fit returns the fitted model; callers score held-out rows with it and
evaluate with :mod:`quarry.operators.metrics`. Training data is cached once
per fit so the optimiser's passes do not re-read and re-featurise the input.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import DataFrame

from .metrics import silhouette


def _check_label(features: Sequence[str], label: str) -> None:
    if label in features:
        raise ValueError(f"label {label!r} must not be one of the features")


def linear_regression(train: DataFrame, features: str = "features", label: str = "label",
                      max_iter: int = 10, reg: float = 0.3, l1_ratio: float = 0.8):
    return LinearRegression(featuresCol=features, labelCol=label, maxIter=max_iter,
                            regParam=reg, elasticNetParam=l1_ratio).fit(train)


def tree_regression(train: DataFrame, features: str = "features", label: str = "label",
                    max_depth: int = 5, min_rows: int = 1, seed: int = 42):
    return DecisionTreeRegressor(featuresCol=features, labelCol=label, maxDepth=max_depth,
                                 minInstancesPerNode=min_rows, seed=seed).fit(train)


def logistic_regression(train: DataFrame, features: str = "features", label: str = "label",
                        max_iter: int = 10, reg: float = 0.01, l1_ratio: float = 0.5):
    return LogisticRegression(featuresCol=features, labelCol=label, maxIter=max_iter,
                              regParam=reg, elasticNetParam=l1_ratio,
                              family="multinomial").fit(train)


def tree_classification(train: DataFrame, features: str = "features", label: str = "label",
                        max_depth: int = 5, seed: int = 42):
    return DecisionTreeClassifier(featuresCol=features, labelCol=label, maxDepth=max_depth,
                                  impurity="gini", seed=seed).fit(train)


def kmeans(df: DataFrame, k: int, features: str = "features", seed: int = 42,
           max_iter: int = 20) -> KMeansModel:
    return KMeans(featuresCol=features, k=k, seed=seed, maxIter=max_iter).fit(df)


@dataclass
class KChoice:
    k: int
    silhouette: float
    model: KMeansModel


def choose_k(df: DataFrame, feature_cols: Sequence[str], features: str = "features",
             ks: Sequence[int] = (2, 3, 4), seed: int = 42) -> list[KChoice]:
    """Fit k-means per k on one cached table and score each by exact silhouette."""
    cached = df.cache()
    out = []
    try:
        for k in ks:
            model = kmeans(cached, k, features, seed)
            scored = model.transform(cached)
            s = silhouette(scored, list(feature_cols), "prediction").first()["silhouette"]
            out.append(KChoice(k, s, model))
    finally:
        cached.unpersist()
    return out


def best_k(choices: Sequence[KChoice]) -> KChoice:
    """Greatest silhouette; ties go to the smaller k."""
    return sorted(choices, key=lambda c: (-(c.silhouette if c.silhouette is not None else -2), c.k))[0]


def _fit_cached(estimator, train: DataFrame):
    """Fit on a table that is cached for the fit alone."""
    cached = train.cache()
    try:
        return estimator.fit(cached)
    finally:
        cached.unpersist()


def text_classifier(train: DataFrame, text: str, label: str = "label",
                    num_features: int = 2 ** 18):
    """Tokens, stop words removed, hashed counts, then default logistic regression."""
    from pyspark.ml import Pipeline
    from .features import right_sized, text_features
    stages = [*text_features(text, "features", False, num_features),
              LogisticRegression(labelCol=label)]
    return _fit_cached(Pipeline(stages=stages), right_sized(train))


def tfidf_classifier(train: DataFrame, text: str, label: str = "label", max_iter: int = 200,
                     reg: float = 0.09, num_features: int = 2 ** 18):
    """As :func:`text_classifier` with IDF weights fitted on ``train`` and an L2 penalty."""
    from pyspark.ml import Pipeline
    from .features import right_sized, text_features
    stages = [*text_features(text, "features", True, num_features),
              LogisticRegression(labelCol=label, maxIter=max_iter, regParam=reg,
                                 elasticNetParam=0.0)]
    return _fit_cached(Pipeline(stages=stages), right_sized(train))


def tune_classifier(train: DataFrame, estimator, grid: list[dict], evaluator,
                    folds: int = 5, fold_col: str = "fold", parallelism: int = 2, seed: int = 42):
    """Cross-validate ``estimator`` over ``grid`` on fixed folds; returns the fitted search.

    ``train`` must already hold the features and a ``fold_col`` in 0..folds-1,
    so every grid point sees the same folds whatever the partitioning.
    """
    from pyspark.ml.tuning import CrossValidator
    cv = CrossValidator(estimator=estimator, estimatorParamMaps=grid, evaluator=evaluator,
                        numFolds=folds, foldCol=fold_col, parallelism=parallelism, seed=seed)
    return cv.fit(train)

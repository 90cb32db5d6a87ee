"""Feature engineering: indexing, one-hot, scaling, splits and text features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (IDF, HashingTF, OneHotEncoder, StopWordsRemover, StringIndexer,
                                Tokenizer, VectorAssembler)
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import parse_whole_number


def index_categories(df: DataFrame, col: str, name: str = "index") -> DataFrame:
    """One row per distinct non-NULL value: its row count and an index by falling count.

    Equal counts are ordered by the value's text. The window runs over the
    small per-value count table, never over the input rows.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.col("n").desc(), F.col(col).cast("string").asc())
    return counts.withColumn(name, (F.row_number().over(w) - 1).cast("int"))


def one_hot_table(indexed: DataFrame, col: str, index: str = "index",
                  name: str = "vector") -> DataFrame:
    """Per category a list of K - 1 doubles, 1.0 at its index; the last category is all zeros."""
    k = F.count(F.lit(1)).over(Window.partitionBy(F.lit(0)))
    with_k = indexed.withColumn("__k", k)
    vec = F.when(F.col("__k") > 1, F.transform(
        F.sequence(F.lit(0), F.col("__k") - 2),
        lambda i: F.when(i == F.col(index), F.lit(1.0)).otherwise(F.lit(0.0)))
    ).otherwise(F.array().cast("array<double>"))
    return with_k.select(col, vec.alias(name))


def indexer(col: str, out: str, keep_unseen: bool = True) -> StringIndexer:
    """Value -> index by falling frequency (ties alphabetical), fitted on training rows."""
    return StringIndexer(inputCol=col, outputCol=out, stringOrderType="frequencyDesc",
                         handleInvalid="keep" if keep_unseen else "error")


def one_hot(col: str, out: str) -> OneHotEncoder:
    """Index -> sparse vector with the last category dropped."""
    return OneHotEncoder(inputCols=[col], outputCols=[out], dropLast=True, handleInvalid="keep")


def assemble(cols: Sequence[str], out: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error")


def standardize(df: DataFrame, cols: Sequence[str], suffix: str = "_scaled") -> DataFrame:
    """Divide each column by its sample standard deviation, without centring.

    The deviations come from one aggregation (two scalars per column); a zero
    or undefined deviation scales the column to 0.
    """
    stats = df.agg(*[F.stddev_samp(c).alias(c) for c in cols]).first()
    out = {}
    for c in cols:
        sd = stats[c]
        out[f"{c}{suffix}"] = (F.col(c).cast("double") / F.lit(float(sd))) if sd else F.lit(0.0)
    return df.withColumns(out)


def keyed_split(df: DataFrame, key: str, train: float = 0.8, buckets: int = 10_000,
                name: str = "side") -> DataFrame:
    """Repeatable split: the side depends only on a hash of ``key``.

    Unlike a seeded random split it ignores partitioning, file order and
    re-runs, and every row sharing a key lands on the same side.
    """
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets))
    return df.withColumn(name, F.when(bucket < int(train * buckets), F.lit("train"))
                                .otherwise(F.lit("test")))


def fold_column(key: str, folds: int = 5) -> Column:
    """A fixed fold number 0..folds-1 from a hash of ``key``."""
    return F.pmod(F.xxhash64(F.col(key), F.lit("fold")), F.lit(folds)).cast("int")


RATING_UNREADABLE = "rating unreadable"


def labeled_text_reason(text: str, label: str) -> Column:
    """NULL when the trimmed text is non-empty and the label reads as a whole number, else why not."""
    trimmed = F.trim(F.col(text))
    return (F.when(trimmed.isNull() | (trimmed == ""), F.lit("text missing"))
             .when(parse_whole_number(label).isNull(), F.lit(RATING_UNREADABLE)))


def clean_labeled_text(df: DataFrame, text: str, label: str) -> DataFrame:
    """Trim the text (spaces only), read the label as a whole number, and add ``reason``.

    ``reason`` is NULL for a usable row, else why it is set aside.
    """
    return df.withColumns({"reason": labeled_text_reason(text, label),
                           text: F.trim(F.col(text)), label: parse_whole_number(label)})


def tokenizer(col: str, out: str = "tokens") -> Tokenizer:
    """Lower-case, split at each white-space character (trailing empty tokens dropped)."""
    return Tokenizer(inputCol=col, outputCol=out)


def stop_words(col: str, out: str = "words", words: Sequence[str] | None = None) -> StopWordsRemover:
    """Remove the standard English stop words (case-insensitive), keeping order and repeats."""
    remover = StopWordsRemover(inputCol=col, outputCol=out, caseSensitive=False)
    if words is not None:
        remover.setStopWords(list(words))
    else:
        remover.setStopWords(StopWordsRemover.loadDefaultStopWords("english"))
        remover.setLocale("en_US")
    return remover


def hashed_tf(col: str, out: str = "tf", num_features: int = 2 ** 18) -> HashingTF:
    return HashingTF(inputCol=col, outputCol=out, numFeatures=num_features)


def hashed_bucket(col: Column | str, num_features: int = 2 ** 18) -> Column:
    """The feature-hashing bucket of a term: Spark SQL's Murmur3 hash (seed 42), modulo the width.

    Computed natively in the JVM. MLlib's HashingTF uses a Murmur3 variant
    with different tail handling, so bucket numbers differ from its vectors;
    the hashing scheme (one bucket per term, collisions summed) is the same.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.pmod(F.hash(c), F.lit(num_features))


def idf(col: str, out: str = "features") -> IDF:
    """Weights counts by ln((N + 1) / (df + 1)), fitted on the rows it is fitted on."""
    return IDF(inputCol=col, outputCol=out)


def feature_pipeline(train: DataFrame, categorical: Sequence[str], numeric: Sequence[str],
                     out: str = "features") -> PipelineModel:
    """Index and one-hot the categorical columns, assemble with the numeric ones; fitted once."""
    stages = []
    encoded = []
    for c in categorical:
        stages += [indexer(c, f"{c}__idx"), one_hot(f"{c}__idx", f"{c}__vec")]
        encoded.append(f"{c}__vec")
    stages.append(assemble([*encoded, *numeric], out))
    return Pipeline(stages=stages).fit(train)


def right_sized(df: DataFrame, rows_per_partition: int = 50_000) -> DataFrame:
    """Repartition a training table so each task holds about ``rows_per_partition`` rows.

    Gradient-based fits return one dense gradient per partition per
    iteration; with wide hashed features, many near-empty partitions would
    multiply that traffic without adding parallel work.
    """
    return df.repartition(max(1, -(-df.count() // rows_per_partition)))


def compact_hashed_tf(col: str, out: str = "tf", num_features: int = 2 ** 18) -> list:
    """Hashed term counts (``num_features`` buckets) re-indexed onto the buckets seen in fitting.

    Terms are hashed with :func:`hashed_bucket`; only buckets that occur in
    the fitting rows get a column, so a linear model trains on a few thousand
    columns instead of 2^18. A bucket never seen in training carries no
    weight in a model fitted on the full-width counts either (its training
    variance is zero), so predictions equal those of the full-width model
    while each optimiser pass moves far smaller gradients.
    """
    from pyspark.ml.feature import CountVectorizer, SQLTransformer
    to_buckets = SQLTransformer(statement=(
        f"SELECT *, transform({col}, w -> CAST(pmod(hash(w), {num_features}) AS STRING)) "
        f"AS __{col}_buckets FROM __THIS__"))
    return [to_buckets, CountVectorizer(inputCol=f"__{col}_buckets", outputCol=out,
                                        vocabSize=num_features, minDF=1.0)]


def seeded_split(df: DataFrame, train: float = 0.8, seed: int = 42,
                 key: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """A seeded random split in which every row lands on exactly one side.

    The side comes from a seeded 64-bit hash of ``key`` (default: the whole
    row), not from a per-partition random stream, so the two sides stay
    complementary even when the input is recomputed with a different
    partitioning or order, and the split repeats exactly across runs.
    """
    cols = list(key) if key else df.columns
    u = (F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]).bitwiseAND(F.lit((1 << 53) - 1))
         / F.lit(float(1 << 53)))
    tagged = df.withColumn("__u", u)
    return (tagged.where(F.col("__u") < train).drop("__u"),
            tagged.where(F.col("__u") >= train).drop("__u"))


def tokenize(df: DataFrame, col: str, out: str = "tokens") -> DataFrame:
    """Add lower-cased white-space tokens of ``col``."""
    return tokenizer(col, out).transform(df)


def remove_stop_words(df: DataFrame, col: str, out: str = "words",
                      words: Sequence[str] | None = None) -> DataFrame:
    """Add ``col`` without the English stop words (or ``words``), order and repeats kept."""
    return stop_words(col, out, words).transform(df)


def tf_idf(df: DataFrame, col: str, out: str = "tfidf") -> DataFrame:
    """Add exact term counts weighted by ln((N + 1) / (df + 1)), fitted on ``df`` itself.

    Every distinct term has a column, and the model holds their list.
    """
    from pyspark.ml.feature import CountVectorizer
    counts = CountVectorizer(inputCol=col, outputCol=f"__{col}_tf", vocabSize=2 ** 31 - 1).fit(df).transform(df)
    return idf(f"__{col}_tf", out).fit(counts).transform(counts).drop(f"__{col}_tf")


def train_test_split(df: DataFrame, train: float = 0.8, seed: int = 42,
                     key: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Seeded split; with ``key``, rows sharing a key land on the same side."""
    return seeded_split(df, train, seed, key)


def text_features(text: str, out: str = "features", weighted: bool = False,
                  num_features: int = 2 ** 18) -> list:
    """Stages from raw text to hashed word counts (IDF-weighted when ``weighted``)."""
    stages = [tokenizer(text, "__tokens"), stop_words("__tokens", "__words"),
              *compact_hashed_tf("__words", "__tf" if weighted else out, num_features)]
    if weighted:
        stages.append(idf("__tf", out))
    return stages

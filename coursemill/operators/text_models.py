"""Text classification and clustering with MLlib.

Words are hashed into a fixed number of features, so model size does not grow with the data and
inference requires no shuffle.
"""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.functions.values import array_literal, words

NUM_FEATURES = 2**14
# Caps the size of a record's set of word hashes, regardless of how many rows it spans.
WORD_HASH_BUCKETS = 2**20
SMOOTHING = 0.05
KMEANS_MAX_ITER = 10
RECORDS_PER_PARTITION = 100_000
MIN_PARTITIONS = 8


def build_word_sets(
    df: DataFrame, key: str, text: Column, *aggregates: Column
) -> DataFrame:
    """Return one row per key with its distinct word hashes in ``words``, plus ``aggregates``."""
    tokens_df = df.withColumn("word", F.explode_outer(F.array_distinct(words(text))))
    word_hash = F.expr(f"nvl2(word, pmod(hash(word), {WORD_HASH_BUCKETS}), NULL)")
    return tokens_df.groupBy(key).agg(
        F.collect_set(word_hash).alias("words"), *aggregates
    )


def _add_binary_features(df: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="words", outputCol="presence", numFeatures=NUM_FEATURES, binary=True
    )
    return hashing_tf.transform(df)


def classify(
    df: DataFrame, train_filter: Column, label_col: str, output_col: str
) -> DataFrame:
    """Add the integer label naive Bayes predicts from ``words``, or null with no training rows.

    The model has one weight per label and feature, so labels must have low cardinality. It is
    fitted on integer counts, which makes it independent of partitioning.
    """
    train_df = df.filter(train_filter)
    labels = sorted(
        value for (value,) in train_df.select(label_col).distinct().collect()
    )
    label_array = array_literal(labels, "array<bigint>")
    if len(labels) < 2:
        return df.withColumn(output_col, F.get(label_array, 0))
    classifier = NaiveBayes(
        featuresCol="presence",
        labelCol="_class",
        predictionCol=output_col,
        probabilityCol="",
        rawPredictionCol="",
        smoothing=SMOOTHING,
    )
    indexed_df = train_df.withColumn(
        "_class", F.array_position(label_array, F.col(label_col)) - 1
    )
    predictions_df = classifier.fit(_add_binary_features(indexed_df)).transform(
        _add_binary_features(df)
    )
    return predictions_df.withColumn(
        output_col, F.get(label_array, F.col(output_col).cast("int"))
    ).drop("presence")


def cluster(
    df: DataFrame, key: str, num_clusters: int, output_col: str, seed: int
) -> DataFrame:
    """Add a cluster id from k-means on the TF-IDF vectors of ``words``, using cosine distance.

    K-means initialization depends on partitioning and row order. For deterministic results, rows
    are first repartitioned and sorted by key, with a partition count based only on the row count.
    """
    row_count = df.count()
    if row_count == 0:
        return df.withColumn(output_col, F.lit(0))
    num_partitions = MIN_PARTITIONS + row_count // RECORDS_PER_PARTITION
    # Cosine distance requires non-zero vectors. Append a sentinel token to every record, and fit
    # IDF with an extra empty document so that all weights stay positive.
    features_df = _add_binary_features(
        df.withColumn("words", F.array_append("words", WORD_HASH_BUCKETS))
    )
    empty_doc_df = df.sparkSession.range(1).selectExpr(
        "CAST(array() AS array<int>) AS words"
    )
    idf_model = IDF(inputCol="presence", outputCol="weights").fit(
        features_df.select("presence").union(
            _add_binary_features(empty_doc_df).select("presence")
        )
    )
    tfidf_df = idf_model.transform(features_df)
    kmeans = KMeans(
        featuresCol="weights",
        predictionCol=output_col,
        k=num_clusters,
        seed=seed,
        distanceMeasure="cosine",
        maxIter=KMEANS_MAX_ITER,
    )
    train_df = tfidf_df.repartition(num_partitions, key).sortWithinPartitions(key)
    return kmeans.fit(train_df).transform(tfidf_df).select(*df.columns, output_col)

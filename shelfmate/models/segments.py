"""User segmentation by k-means clustering on rating volume and behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    lit,
    log,
    stddev_pop,
    struct,
)

from shelfmate.limits import task_count
from shelfmate.sources.scratch import materialize

_FEATURE_COLUMNS = ["n_books", "mean_rating", "zero_share"]
_MAX_ITERATIONS = 60
# Fitting stops when no centroid moves by more than this many standard deviations.
_TOLERANCE = 0.01
# A feature that varies less than this is constant up to floating-point error.
_MIN_STDDEV = 1e-12


def build_reader_features(ratings: DataFrame, min_books: int = 3) -> DataFrame:
    """Compute ``n_books``, ``mean_rating`` and ``zero_share`` (fraction of zero ratings) per user.

    Users with fewer than ``min_books`` distinct books are dropped.
    """
    return (
        ratings.groupBy("user_id")
        .agg(
            count_distinct("item_id").alias("n_books"),
            avg("rating").alias("mean_rating"),
            avg((col("origin") == "zero").cast("double")).alias("zero_share"),
        )
        .where(col("n_books") >= min_books)
    )


def segment_readers(reader_features: DataFrame, k: int = 8, seed: int = 0) -> DataFrame:
    """Assign each user a ``segment`` by running k-means on the standardised features.

    Users with identical features are deduplicated into one weighted point for fitting.
    """
    features = array_to_vector(array(*_standardise_features(reader_features))).alias(
        "features"
    )
    points = materialize(
        reader_features.groupBy(_FEATURE_COLUMNS).agg(count("*").alias("weight"))
    )
    n_points = points.count()
    if n_points < 2:
        return reader_features.withColumn("segment", lit(0))
    training_data = (
        points.repartition(
            task_count(reader_features.sparkSession, n_points), *_FEATURE_COLUMNS
        )
        .sortWithinPartitions(_FEATURE_COLUMNS)
        .select(features, "weight")
    )
    kmeans = KMeans(
        k=k, seed=seed, weightCol="weight", maxIter=_MAX_ITERATIONS, tol=_TOLERANCE
    )
    model = kmeans.fit(training_data).setPredictionCol("segment")
    return model.transform(reader_features.select("*", features)).drop("features")


def _standardise_features(reader_features: DataFrame) -> list[Column]:
    features = [log("n_books"), col("mean_rating"), col("zero_share")]
    moments = reader_features.agg(
        *(struct(avg(x), stddev_pop(x)) for x in features)
    ).first()
    return [
        (feature - mean) / stddev if stddev and stddev > _MIN_STDDEV else lit(0.0)
        for feature, (mean, stddev) in zip(features, moments)
    ]

"""Queries for iteratively trained models: biases, latent factors, embeddings and segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from shelfmate.models import embeddings
from shelfmate.models.biases import fit_biases
from shelfmate.models.factors import (
    FactorModel,
    FactorTrainer,
    mean_explicit_ratings,
    tune,
)
from shelfmate.models.implicit import ImplicitFeedbackModel
from shelfmate.models.segments import build_reader_features, segment_readers
from shelfmate.operators.axis import ITEM, USER, union_both_axes
from shelfmate.operators.matrix import to_interactions
from shelfmate.operators.scoring import ENTRY_SCHEMA
from shelfmate.operators.splitting import Split, split_ratings
from shelfmate.plans.inputs import (
    load_cells,
    load_interactions,
    load_ratings,
    load_split,
)
from shelfmate.sources.scratch import materialize, scratch_path
from shelfmate.sources.sinks import write_table


def fit_rating_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate rating bias for each user and each book."""
    biases = fit_biases(load_cells(spark, data_dir))
    by_axis = {USER: biases.users, ITEM: biases.books}
    return union_both_axes(
        lambda axis: by_axis[axis].withColumnRenamed(axis.column, "node_id")
    )


def factor_rating_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a latent-factor model, then predict the held-out explicit ratings."""
    train, test = _split_explicit_ratings(spark, data_dir)
    model_path = scratch_path(spark, "factor-model")
    FactorTrainer(train).fit().save(model_path)
    return FactorModel.load(spark, model_path).transform(test)


def tune_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tuning trial's validation error and the saved best model's test RMSE."""
    train, test = _split_explicit_ratings(spark, data_dir)
    best_model, trials = tune(train)
    model_path = scratch_path(spark, "factor-model")
    best_model.save(model_path)
    test_rmse = lit(FactorModel.load(spark, model_path).rmse(test)).cast("double")
    return trials.withColumn("test_rmse", when(col("is_best"), test_rmse))


def factor_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return ten unseen books per training user from a saved implicit-feedback model."""
    interactions = materialize(to_interactions(load_split(spark, data_dir).train))
    output_dir = scratch_path(spark, "interest")
    ImplicitFeedbackModel.fit(interactions).save(f"{output_dir}/model")
    top_books = ImplicitFeedbackModel.load(spark, f"{output_dir}/model").recommend(
        interactions
    )
    return write_table(top_books, f"{output_dir}/lists", ENTRY_SCHEMA)


def book_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return book embeddings, in which books with shared readers have similar vectors."""
    vectors = embeddings.compute_book_embeddings(load_interactions(spark, data_dir))
    return write_table(
        vectors, scratch_path(spark, "embeddings"), embeddings.EMBEDDING_SCHEMA
    )


def reader_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into eight segments by rating volume and behavior."""
    return segment_readers(
        materialize(build_reader_features(load_ratings(spark, data_dir)))
    )


def _split_explicit_ratings(spark: SparkSession, data_dir: str) -> Split:
    return split_ratings(
        materialize(mean_explicit_ratings(load_ratings(spark, data_dir)))
    )

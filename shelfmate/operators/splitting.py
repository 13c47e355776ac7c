"""Train/test splitting of ratings for evaluation."""

from __future__ import annotations

from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, rand, when

from shelfmate.functions.ratings import SPLIT_SEED, TRAIN_PERCENT, split_bucket
from shelfmate.sources.scratch import materialize

SplitMethod = Literal["hash", "random"]


class Split(NamedTuple):
    """The disjoint training and test sets of a hold-out split."""

    train: DataFrame
    test: DataFrame


def with_split_side(
    ratings: DataFrame, train_percent: int = TRAIN_PERCENT, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add a ``side`` column, ``train`` or ``test``, based on a hash of the seed and both ids.

    The assignment doesn't depend on row order, partitioning or other rows. Duplicates of a
    user-book pair get the same side, so a test rating can't leak into training.
    """
    side = when(split_bucket(seed) < train_percent, "train").otherwise("test")
    return ratings.withColumn("side", side)


def split_ratings(
    ratings: DataFrame,
    train_percent: int = TRAIN_PERCENT,
    seed: int = SPLIT_SEED,
    method: SplitMethod = "hash",
) -> Split:
    """Split ratings into training and test rows.

    ``hash`` uses :func:`with_split_side`. ``random`` assigns each row independently; the result
    depends on the partitioning, so it is materialized once and both sets are read from that copy.
    """
    if method == "hash":
        assigned = with_split_side(ratings, train_percent, seed)
    elif method == "random":
        side = when(rand(seed) * 100 < train_percent, "train").otherwise("test")
        assigned = materialize(ratings.withColumn("side", side))
    else:
        raise ValueError(f"method must be 'hash' or 'random', not {method!r}")
    return Split(
        *(assigned.where(col("side") == side).drop("side") for side in Split._fields)
    )

"""End-to-end jobs that read raw rating files and write recommendations and their hold-out error.

Both jobs train on 80% of the ratings by default and write these tables under the output path:

* ``recommendations``: one record per user with a list of ``(score, item_id)``, highest score first
* ``rejects``: the invalid input lines
* ``error``: one record with the mean absolute error on the held-out 20%, if evaluation is enabled
* ``entries``: user-based only, one row per recommendation with its ``rank`` among the book's users
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfmate.concurrency import run_concurrently
from shelfmate.functions.ratings import SPLIT_SEED, TRAIN_PERCENT
from shelfmate.jobs.ingest import parse_files
from shelfmate.models.fitting import fit_recommender
from shelfmate.models.neighbors import PairMode
from shelfmate.operators.axis import CELL_KEYS, ITEM, USER, Axis
from shelfmate.operators.evaluation import ERROR_SCHEMA, evaluate_lists
from shelfmate.operators.lists import lists_by_user
from shelfmate.operators.matrix import filter_min_ratings
from shelfmate.operators.records import REJECT_SCHEMA, ratings_of, rejects_of
from shelfmate.operators.reshaping import unnest
from shelfmate.operators.scoring import ENTRY_SCHEMA, LIST_LENGTH
from shelfmate.operators.splitting import SplitMethod, split_ratings
from shelfmate.sources.filesystem import require_absent
from shelfmate.sources.scratch import scratch_scope
from shelfmate.sources.sinks import write_table


@dataclass(frozen=True)
class Options:
    """Configuration for a recommender run.

    Attributes:
        pairs: use ``all`` co-ratings, or only the ``first`` per group in input order.
        n: maximum number of recommendations per list.
        exclude_seen: exclude books that the user rated in the training set.
        min_ratings: minimum training ratings per user (item-based) or book (user-based).
        evaluate: also write the hold-out error.
        strict: fail on an invalid line instead of writing it to ``rejects``.
        train_percent: percentage of the ratings used for training.
        seed: seed for the train/test split.
        split: split by a ``hash`` of user and book, or at ``random`` per row.
        page_size: if set, longer lists are paginated into multiple records, numbered by ``page``.
        file_format: output file format.
        compression: output compression codec. JSON is uncompressed by default.
    """

    pairs: PairMode = "all"
    n: int = LIST_LENGTH
    exclude_seen: bool = False
    min_ratings: int = 1
    evaluate: bool = True
    strict: bool = False
    train_percent: int = TRAIN_PERCENT
    seed: int = SPLIT_SEED
    split: SplitMethod = "hash"
    page_size: int | None = None
    file_format: str = "parquet"
    compression: str | None = None

    def __post_init__(self) -> None:
        if self.n < 1 or (self.page_size is not None and self.page_size < 1):
            raise ValueError("a list, and a page of it, must hold at least one entry")
        if not 0 < self.train_percent <= 100:
            raise ValueError("train_percent must be from 1 to 100")


class Outputs(NamedTuple):
    """Output tables of a run. Field names match the output directories.

    For item-based runs, ``entries`` is derived from the recommendation lists, which are short and
    already sorted by rank.
    """

    recommendations: DataFrame
    rejects: DataFrame
    error: DataFrame | None
    entries: DataFrame


def run_item_based(
    spark: SparkSession,
    ratings_path: str,
    output_path: str,
    options: Options = Options(),
) -> Outputs:
    """Recommend the top-N books for each user in the training set, using item-item similarity.

    Users with no scorable books are written with an empty list.
    """
    return _run(spark, ratings_path, output_path, ITEM, options)


def run_user_based(
    spark: SparkSession,
    ratings_path: str,
    output_path: str,
    options: Options = Options(),
) -> Outputs:
    """Select the top-N users for each book using user-user similarity, then regroup by user.

    The limit applies per book, so a user's list can be longer. Users who are not in any book's
    top N are omitted.
    """
    return _run(spark, ratings_path, output_path, USER, options)


def _run(
    spark: SparkSession,
    ratings_path: str,
    output_path: str,
    axis: Axis,
    options: Options,
) -> Outputs:
    paths = Outputs(*(f"{output_path}/{name}" for name in Outputs._fields))
    require_absent(spark, *paths)
    write = partial(
        write_table, file_format=options.file_format, compression=options.compression
    )
    with scratch_scope(spark):
        parsed = parse_files(
            spark, ratings_path, options.strict, options.pairs == "first"
        )
        ratings = ratings_of(parsed)
        train, test = split_ratings(
            ratings, options.train_percent, options.seed, options.split
        )
        if options.min_ratings > 1:
            train = filter_min_ratings(
                train, USER if axis == ITEM else ITEM, options.min_ratings
            )
        model = fit_recommender(train, axis, options.pairs)
        ranked = model.recommend(options.n, options.exclude_seen)
        extent = model.extent(options.n)

        def write_lists() -> tuple[DataFrame, DataFrame]:
            if axis == ITEM:
                user_lists = lists_by_user(
                    ranked, model.cells, options.page_size, extent
                )
                recommendations = write(user_lists, paths.recommendations)
                return recommendations, _explode_recommendations(
                    recommendations, options.page_size
                )
            flat_entries = write(ranked, paths.entries, ENTRY_SCHEMA)
            user_lists = lists_by_user(flat_entries, None, options.page_size, extent)
            return write(user_lists, paths.recommendations), flat_entries

        write_rejects = partial(write, rejects_of(parsed), paths.rejects, REJECT_SCHEMA)
        (recommendations, entries), rejects = run_concurrently(
            spark, write_lists, write_rejects
        )
        error = None
        if options.evaluate:
            error = write(
                evaluate_lists(entries, test, extent), paths.error, ERROR_SCHEMA
            )
        return Outputs(recommendations, rejects, error, entries)


def _explode_recommendations(user_lists: DataFrame, page_size: int | None) -> DataFrame:
    page_offset = 0 if page_size is None else page_size * col("page")
    rank = (col("rank") + page_offset).alias("rank")
    return unnest(user_lists, "recommendations").select(*CELL_KEYS, "score", rank)

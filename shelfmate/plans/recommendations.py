"""Compute scores and recommendations from the full rating history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc, lit

from shelfmate.functions.numbers import rounded
from shelfmate.functions.ratings import cell_digest
from shelfmate.jobs.rebuild import RebuildJob
from shelfmate.models.fitting import fit_recommender
from shelfmate.models.hybrid import hybrid_lists, predict_both
from shelfmate.models.recommender import Recommender
from shelfmate.models.requested import score_requested_cells, get_requested_sources
from shelfmate.models.sampled import recommend_by_sampling
from shelfmate.operators import lists, scoring
from shelfmate.operators.allocation import allocate
from shelfmate.operators.axis import CELL_KEYS, ITEM, USER, Axis
from shelfmate.operators.closest import top_k_cosine_candidates
from shelfmate.operators.evaluation import ListSizeHint
from shelfmate.operators.matrix import to_interactions
from shelfmate.operators.pairs import to_bidirectional_edges
from shelfmate.operators.reshaping import PAGE_SIZE, unnest
from shelfmate.operators.similarity import filter_similarity, nearest_neighbors
from shelfmate.operators.skew import keep_keys
from shelfmate.plans.inputs import load_cells, load_ratings
from shelfmate.sources.scratch import materialize, scratch_path
from shelfmate.sources.sinks import write_table
from shelfmate.sources.tables import read_table

# Number of recommendations shown on one screen.
_SHORT_LIST = 10
# Neighbors per book in the pruned model.
_NEIGHBORS = 20
# Review copies available per book, and the maximum allocated to one user.
_COPIES = 5
_COPIES_PER_USER = 3


def item_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each viewed user-book pair, return the user's ratings of the book's neighbors."""
    return _get_viewed_candidates(spark, data_dir, ITEM)


def user_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each viewed user-book pair, return the book's ratings from the user's neighbors."""
    return _get_viewed_candidates(spark, data_dir, USER)


def item_based_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item-based scores for the viewed user-book pairs that can be scored."""
    return _score_viewed_pairs(spark, data_dir, ITEM)


def user_based_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user-based scores for the viewed user-book pairs that can be scored."""
    return _score_viewed_pairs(spark, data_dir, USER)


def top_items_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 50 books by item-based score, including books already rated."""
    return _load_and_fit_recommender(spark, data_dir, ITEM).recommend()


def top_users_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's top 50 users by user-based score, including existing raters."""
    return _load_and_fit_recommender(spark, data_dir, USER).recommend()


def regroup_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regroup the top users per book into a paginated list of books per user."""
    recs = materialize(top_users_per_item(spark, data_dir))
    return lists.lists_by_user(
        recs, None, PAGE_SIZE, ListSizeHint("item_id", recs.count())
    )


def flatten_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each book's top 50 new readers as an array, then explode it for mailings."""
    nested = lists.lists_by_book(
        _load_and_fit_recommender(spark, data_dir, USER).recommend(exclude_seen=True)
    )
    saved = write_table(
        nested, scratch_path(spark, "new-readers"), lists.BOOK_LISTS_SCHEMA
    )
    return unnest(saved, "readers").select(*CELL_KEYS, "score", "rank")


def recommend_unseen_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the resumable rebuild and return the published top 50 unrated books per user."""
    rebuild = RebuildJob(spark, scratch_path(spark, "rebuild"))
    rebuild.run(load_ratings(spark, data_dir), build=1)
    return rebuild.published_lists()


def recommend_by_similar_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 50 unrated books by user-based score."""
    return _load_and_fit_recommender(spark, data_dir, USER).recommend(
        exclude_seen=True, per="user_id"
    )


def recommend_nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend unrated books using only each book's 20 nearest neighbors with support >= 2."""
    cells = load_cells(spark, data_dir)
    pairs = top_k_cosine_candidates(cells, ITEM, _NEIGHBORS, by_support=True)
    eligible_pairs = filter_similarity(pairs).where(
        (col("support") >= 2) & (col("similarity") > 0)
    )
    edges = materialize(
        nearest_neighbors(to_bidirectional_edges(eligible_pairs), _NEIGHBORS)
    )
    return scoring.top_scores(cells, edges, ITEM, exclude_seen=True)


def recommend_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 50 unrated books by the mean of item- and user-based scores."""
    return hybrid_lists(load_cells(spark, data_dir))


def recommend_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 unrated books per account, backfilling personalized results by popularity."""
    model = _load_and_fit_recommender(spark, data_dir, ITEM)
    readers = read_table(spark, data_dir, "readers")
    personalized = materialize(
        model.recommend_for(readers, _SHORT_LIST, exclude_seen=True)
    )
    popular = lists.get_popular_backfill(
        personalized, readers, model.cells, _SHORT_LIST
    )
    return personalized.withColumn("source", lit("personal")).unionByName(
        popular.withColumn("source", lit("popular")), allowMissingColumns=True
    )


def recommend_for_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend unrated books, with title and author, to users who visited the home page."""
    visitors = read_table(spark, data_dir, "page_requests").where(
        col("item_id").isNull()
    )
    recs = _load_and_fit_recommender(spark, data_dir, ITEM).recommend_for(
        visitors, exclude_seen=True
    )
    return lists.with_book_details(
        materialize(recs), read_table(spark, data_dir, "books")
    )


def predict_requested_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item- and user-based scores for each book viewed by an identified user."""
    scores = predict_both(
        load_cells(spark, data_dir), _load_viewed_pairs(spark, data_dir)
    )
    return scores.withColumns(
        {name: rounded(col(name)) for name in ("item_score", "user_score")}
    )


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 unrated books and the rated book contributing most to each."""
    model = _load_and_fit_recommender(spark, data_dir, ITEM)
    recs = materialize(model.recommend(_SHORT_LIST, exclude_seen=True))
    return scoring.explain(model.sources(recs), ITEM)


def diversify_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank each user's top 50 unrated books for author diversity and keep the top 10."""
    recs = materialize(
        _load_and_fit_recommender(spark, data_dir, ITEM).recommend(exclude_seen=True)
    )
    return lists.diversify(recs, read_table(spark, data_dir, "books"), _SHORT_LIST)


def recommend_unrated_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend cold-start books (no ratings yet) to users who rate the author highly."""
    books = read_table(spark, data_dir, "books")
    return lists.recommend_cold_start_by_author(
        load_ratings(spark, data_dir), books, _SHORT_LIST
    )


def approx_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 unrated books per user from sampled candidates, with bounded quality loss."""
    return recommend_by_sampling(load_cells(spark, data_dir), _SHORT_LIST)


def allocate_review_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate five copies of each catalog book based on open accounts' recommendations.

    Each user gets at most three. Higher scores take priority, with ties broken by hash.
    """
    readers, books = (
        read_table(spark, data_dir, name) for name in ("readers", "books")
    )
    recs = materialize(
        _load_and_fit_recommender(spark, data_dir, ITEM).recommend_for(
            readers, exclude_seen=True
        )
    )
    candidates = keep_keys(recs, books.select("item_id")).withColumn(
        "lot", cell_digest()
    )
    allocations = allocate(
        candidates, [desc("score"), asc("lot")], _COPIES, _COPIES_PER_USER
    )
    return write_table(
        allocations.select(*CELL_KEYS, "score", "copy_number"),
        scratch_path(spark, "grants"),
    )


def _load_and_fit_recommender(
    spark: SparkSession, data_dir: str, axis: Axis
) -> Recommender:
    return fit_recommender(load_ratings(spark, data_dir), axis)


def _load_viewed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        to_interactions(
            read_table(spark, data_dir, "page_requests").dropna(subset=CELL_KEYS)
        )
    )


def _get_viewed_candidates(spark: SparkSession, data_dir: str, axis: Axis) -> DataFrame:
    cells = load_cells(spark, data_dir)
    return scoring.to_candidate_terms(
        get_requested_sources(_load_viewed_pairs(spark, data_dir), cells, axis)
    )


def _score_viewed_pairs(spark: SparkSession, data_dir: str, axis: Axis) -> DataFrame:
    scores = score_requested_cells(
        _load_viewed_pairs(spark, data_dir), load_cells(spark, data_dir), axis
    )
    return scores.withColumn("score", rounded(col("score")))

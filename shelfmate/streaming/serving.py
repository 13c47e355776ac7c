"""Serving similar-book recommendations for book page views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, equal_null, get, when

from shelfmate.operators.axis import ITEM
from shelfmate.operators.closest import top_k_cosine_candidates
from shelfmate.operators.pairs import rename_for_side, to_bidirectional_edges
from shelfmate.operators.product import sparse_product
from shelfmate.operators.ranking import top_per_group
from shelfmate.operators.similarity import (
    filter_similarity,
    moment_sums,
    neighbor_sort_order,
    nearest_neighbors,
    to_similarity,
)
from shelfmate.operators.skew import drop_keys, keep_keys, lookup, lookup_small
from shelfmate.operators.tiling import tiled_join
from shelfmate.sources.scratch import materialize
from shelfmate.streaming.job import StreamJob

_RESPONSE_SCHEMA = (
    "request_id bigint, item_id string, similarity double, support bigint, rank int"
)
# The user and the viewed book. Wrapping the user id in an array makes joins null-safe for
# anonymous visitors.
_REQUEST_KEYS = ["visitor", "src"]


class RequestServer(StreamJob):
    """Serves each request ``n`` books similar to the viewed one that its user hasn't rated.

    Each book's nearest neighbors are precomputed from the stored ``cells``, without generating all
    pairs for high-degree users. If a visitor has rated too many of them, all neighbors are computed
    for that book only, so results are exact. Requests in a batch with the same user and book are
    computed once.
    """

    inputs = ("page_requests",)
    row_id = "request_id"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        cells: DataFrame,
        n: int = 5,
        n_candidates: int = 16,
    ):
        super().__init__(spark, path)
        self._cells = cells
        self._n = n
        self._depth = max(n, n_candidates)
        pairs = top_k_cosine_candidates(cells, ITEM, self._depth, by_support=True).drop(
            "n_shared"
        )
        edges = to_bidirectional_edges(filter_similarity(pairs))
        self._shortlists = materialize(nearest_neighbors(edges, self._depth))
        self.answers = self._log("answers", _RESPONSE_SCHEMA)

    def result(self) -> DataFrame:
        return self.answers.read()

    def prepare(self, requests: DataFrame) -> DataFrame:
        return requests.where(col("item_id").isNotNull()).select(
            "request_id",
            array("user_id").alias("visitor"),
            col("item_id").alias("src"),
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        requests = batch.select(_REQUEST_KEYS).distinct()
        visitors = batch.select(get("visitor", 0).alias("user_id"))
        rated = keep_keys(self._cells, visitors).select(
            array("user_id").alias("visitor"), col("item_id").alias("dst")
        )

        def select_top_unrated(candidates: DataFrame) -> DataFrame:
            unrated = lookup(
                materialize(candidates), rated, ["visitor", "dst"], "left_anti"
            )
            return top_per_group(unrated, _REQUEST_KEYS, neighbor_sort_order(), self._n)

        recommendations = materialize(
            select_top_unrated(tiled_join(requests, self._shortlists, "src"))
        )
        truncated_lists = self._shortlists.where(col("rank") == self._depth).select(
            "src"
        )
        incomplete = requests.join(
            recommendations.where(col("rank") == self._n), _REQUEST_KEYS, "left_anti"
        )
        incomplete = materialize(
            incomplete.join(truncated_lists, "src", "left_semi").select(_REQUEST_KEYS)
        )
        if not incomplete.isEmpty():
            recomputed = select_top_unrated(
                tiled_join(incomplete, self._edges_for(incomplete), "src")
            )
            recommendations = drop_keys(recommendations, incomplete).unionByName(
                recomputed
            )
        responses = lookup(batch, recommendations, _REQUEST_KEYS).withColumnRenamed(
            "dst", "item_id"
        )
        self.answers.append(version, responses)

    def _edges_for(self, requests: DataFrame) -> DataFrame:
        """Compute the outgoing similarity edges of the requested books.

        Edges are only guaranteed exact for neighbors that a requester hasn't rated. This allows
        skipping the ratings of a book's sole requester, who may be a high-degree user.
        """
        sole_requester = when(count("*") == 1, F.max(get("visitor", 0))).alias("asker")
        books = materialize(
            requests.groupBy(col("src").alias("item_id")).agg(sole_requester)
        )
        book_ratings = lookup_small(self._cells, books, "item_id")
        other_user_ratings = materialize(
            book_ratings.where(~equal_null("user_id", "asker")).drop("asker")
        )
        moments = sparse_product(
            rename_for_side(other_user_ratings, ITEM, "a"),
            rename_for_side(self._cells, ITEM, "b"),
            "user_id",
            row="a",
            column="b",
            aggregates=moment_sums(),
            where=lambda right: right["b"] != col("a"),
        )
        edges = filter_similarity(to_similarity(moments))
        return materialize(edges.withColumnsRenamed({"a": "src", "b": "dst"}))

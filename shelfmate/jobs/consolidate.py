"""Consolidate history, feed and widget data into one validated rating per open account and work.

The job writes these tables under the output path:

* ``ledger``: every distinct input row, with its outcome in ``fate``
* ``ratings``: the retained ratings in the recommender input schema, with work ids as item ids
* ``quarantine``: rows that are invalid, come from a fraud ring or match no book in the catalog
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from shelfmate.concurrency import run_concurrently
from shelfmate.functions.ratings import replace_zero, impute_invalid, parse_number
from shelfmate.operators.axis import CELL_KEYS
from shelfmate.operators.catalog import map_raw_ids_to_works
from shelfmate.operators.feed import event_fault
from shelfmate.operators.ranking import rank_all
from shelfmate.operators.reshaping import union_with_label
from shelfmate.operators.rings import (
    find_push_ratings,
    find_ring_members,
    find_ring_pushes,
)
from shelfmate.operators.skew import HotKeys, lookup
from shelfmate.sources.filesystem import require_absent
from shelfmate.sources.scratch import materialize, scratch_scope
from shelfmate.sources.sinks import write_table
from shelfmate.sources.tables import read_table

_ROW_KEY = ["source", "row_id"]
_LEDGER_SCHEMA = "source string, row_id bigint, user_id string, work_id string, fate string, rating double"
_RATING_SCHEMA = "seq bigint, user_id string, item_id string, rating double"
_QUARANTINE_SCHEMA = (
    "source string, row_id bigint, reason string, user_id string, item_id string, kind string, "
    "rating_text string, rated_at timestamp"
)


class ConsolidationOutputs(NamedTuple):
    """Output tables of a run. Field names match the output directories."""

    ledger: DataFrame
    ratings: DataFrame
    quarantine: DataFrame


def consolidate(
    spark: SparkSession, data_dir: str, output_path: str
) -> ConsolidationOutputs:
    """Consolidate the source tables in ``data_dir``.

    A row's outcome is the first match among ``invalid``, ``ring``, ``closed`` (no open account) and
    ``unlisted`` (not in the catalog, even after id repair). Of the remaining rows per user and
    work, the latest is ``kept``, unless it is a ``removal``, and earlier ones are ``superseded``.
    History rows sort first; the order is then by ``rated_at``, source (widget before feed) and id.
    """
    paths = ConsolidationOutputs(
        *(f"{output_path}/{name}" for name in ConsolidationOutputs._fields)
    )
    require_absent(spark, *paths)
    load_table = partial(read_table, spark, data_dir)
    widget = load_table("widget_ratings")
    feed = load_table("rating_feed")

    def find_ring_rows() -> DataFrame:
        push_ratings = materialize(find_push_ratings(widget, feed))
        return materialize(
            find_ring_pushes(push_ratings, find_ring_members(push_ratings)).select(
                _ROW_KEY
            )
        )

    def load_events_and_work_lookup() -> tuple[DataFrame, DataFrame]:
        events = materialize(_union_sources(load_table("ratings"), widget, feed))
        return events, materialize(map_raw_ids_to_works(events, load_table("books")))

    with scratch_scope(spark):
        ring_rows, (events, work_lookup) = run_concurrently(
            spark, find_ring_rows, load_events_and_work_lookup
        )
        validated = materialize(
            _validate_rows(events, work_lookup, ring_rows, load_table("readers"))
        )
        ledger = materialize(_with_outcomes(validated))
        ratings = ledger.where(col("fate") == "kept").withColumn(
            "item_id", col("work_id")
        )
        quarantined = ledger.where(col("reason").isin("invalid", "ring", "unlisted"))
        outputs = run_concurrently(
            spark,
            lambda: write_table(ledger, paths.ledger, _LEDGER_SCHEMA),
            lambda: write_table(
                rank_all(ratings, ["turn"], "seq"), paths.ratings, _RATING_SCHEMA
            ),
            lambda: write_table(quarantined, paths.quarantine, _QUARANTINE_SCHEMA),
        )
        return ConsolidationOutputs(*outputs)


def _union_sources(history: DataFrame, widget: DataFrame, feed: DataFrame) -> DataFrame:
    """Union the three raw tables in the feed's schema, deduplicating widget and feed rows."""
    history_events = history.withColumns({"kind": lit("rate"), "rated_at": lit(None)})
    event_cols = [*CELL_KEYS, "kind", "rating_text", col("rated_at").cast("timestamp")]
    widget_events = widget.withColumn("kind", lit("rate"))
    sources = {
        "history": history_events.select(col("seq").alias("row_id"), *event_cols),
        "widget": widget_events.select(
            col("entry_id").alias("row_id"), *event_cols
        ).distinct(),
        "feed": feed.select(col("event_id").alias("row_id"), *event_cols).distinct(),
    }
    return union_with_label(sources, "source")


def _validate_rows(
    events: DataFrame, work_lookup: DataFrame, ring_rows: DataFrame, readers: DataFrame
) -> DataFrame:
    """Add ``work_id``, the chronological sort key ``turn`` and a rejection ``reason``, if any."""
    joined = HotKeys(events, "item_id").join(events, work_lookup, "left")
    open_accounts = readers.select("user_id", lit(True).alias("is_open"))
    joined = HotKeys(events, "user_id").join(joined, open_accounts, "left")
    joined = joined.join(
        ring_rows.withColumn("is_withheld", lit(True)), _ROW_KEY, "left"
    )
    is_timestamp_exempt = (col("source") == "history") & (
        event_fault() == "missing_time"
    )
    reason = (
        when(event_fault().isNotNull() & ~is_timestamp_exempt, "invalid")
        .when(col("is_withheld"), "ring")
        .when(isnull("is_open"), "closed")
        .when(isnull("work_id"), "unlisted")
    )
    sort_key = struct("rated_at", (col("source") == "feed").alias("is_feed"), "row_id")
    return joined.select(
        *events.columns, "work_id", sort_key.alias("turn"), reason.alias("reason")
    )


def _with_outcomes(events: DataFrame) -> DataFrame:
    """Add each row's outcome as ``fate``, and the cleaned ``rating`` for retained rows."""
    keys = ["user_id", "work_id"]
    latest = (
        events.where(isnull("reason"))
        .groupBy(keys)
        .agg(F.max("turn").alias("last_turn"))
    )
    outcome = (
        when(isnotnull("reason"), col("reason"))
        .when(col("turn") < col("last_turn"), "superseded")
        .when(col("kind") == "remove", "removal")
        .otherwise("kept")
    )
    rating = when(
        outcome == "kept",
        impute_invalid(replace_zero(parse_number(col("rating_text")))),
    )
    return lookup(events, latest, keys, "left").withColumns(
        {"fate": outcome, "rating": rating}
    )

"""Mix data sources using weights that vary over the course of training.

Training time runs from 0 to 1. The integral of a source's weight gives the cumulative number of
words required from it at each time. Its documents are concatenated in a seeded order, once per
epoch, and each is assigned the time at which that cumulative count reaches its midpoint. Sorting by
these times interleaves the sources according to their schedules.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    forall,
    greatest,
    least,
    lit,
    raise_error,
    shiftright,
    size,
    sqrt,
    struct,
    transform,
    when,
)

from shelfmate.limits import Limits
from shelfmate.llm.columns import document_key, word_count
from shelfmate.operators.ranking import explode_range, rank_all
from shelfmate.operators.skew import lookup_small
from shelfmate.sources.scratch import materialize

_MIN_BUCKET_BITS = 10


@dataclass(frozen=True)
class Mix:
    """A data mixture and its training order.

    Attributes:
        inventory: the distinct documents, each with its ``size``, number of ``rows``,
            ``source_size`` and ``target``.
        sequence: one row per sample, with a 1-based ``step``, the training time ``position``,
            ``doc_id``, ``source``, ``size`` and a 0-based ``epoch``.
    """

    inventory: DataFrame
    sequence: DataFrame
    seed: int

    def usage(self) -> DataFrame:
        """Return each input row's sampled word count (``taken``), ``copies`` and ``first_step``."""
        sample_stats = self.sequence.groupBy("key").agg(
            count("*").alias("copies"), F.min("step").alias("first_step")
        )
        doc_usage = self.inventory.join(sample_stats, "key", "left").fillna(
            {"copies": 0}
        )
        return explode_range(doc_usage, col("rows"), "row").select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            (col("copies") * col("size")).alias("taken"),
            "source",
            "copies",
            "first_step",
        )

    def arrange(self, documents: DataFrame) -> DataFrame:
        """Return the rows of ``documents``, once per sample, range-sorted into training order."""
        steps = materialize(
            self.sequence.groupBy("key").agg(collect_list("step").alias("steps"))
        )
        keyed_docs = documents.select(
            _seeded_document_key(self.seed), struct("*").alias("row")
        )
        sampled = lookup_small(keyed_docs, steps, "key").select(
            "row", explode("steps").alias("step")
        )
        return sampled.orderBy("step").select("row.*")


def mix_sources(
    documents: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> Mix:
    """Sample ``budget`` times the word count of ``documents`` (``doc_id``, ``source``, ``text``).

    ``schedules`` has one row per ``source`` with ``weights``: non-negative weights at evenly spaced
    times from start to end, linearly interpolated. The budget is allocated in proportion to mean
    weight. Each target is capped at ``max_epochs`` times the source's size, and the excess is
    redistributed. A source's sampled word count is within half a document of its target.

    Null is treated as a regular source. A source without a schedule has a target of 0, and a
    document without words, such as a null text, is never sampled. Rows with the same id, source and
    text are sampled together. Other columns are ignored, and empty input gives an empty mix. The
    result depends only on the rows and ``seed``, which also breaks ties.
    """
    distinct_docs = materialize(
        documents.groupBy(
            _seeded_document_key(seed), "source", word_count("text").alias("size")
        )
        .agg(count("*").alias("rows"))
        .withColumns({"source_key": _source_key(), "words": col("size") * col("rows")})
    )
    source_sizes = distinct_docs.groupBy("source_key").agg(
        F.sum("words").alias("source_size")
    )
    weighted_sources = source_sizes.join(
        _integrate_schedules(schedules), "source_key", "left"
    )
    sources = _with_targets(weighted_sources, budget, max_epochs)

    midpoint = (
        col("epoch") * col("source_size") + col("words_before") + col("words") / 2
    )
    samples = (
        lookup_small(
            _with_word_offsets(distinct_docs.where(col("size") > 0)),
            sources,
            "source_key",
        )
        .withColumn("epoch", explode(F.sequence(lit(0), lit(max_epochs - 1))))
        .where(midpoint < col("target"))
        .withColumn("position", _inverse_schedule_cdf(midpoint / col("target")))
        .select("position", "key", "key.doc_id", "source", "size", "epoch")
    )
    targets = sources.select("source_key", "source_size", "target")
    inventory = lookup_small(distinct_docs, targets, "source_key")
    return Mix(inventory, rank_all(samples, ["position", "key", "epoch"], "step"), seed)


def cycle_schedules(
    documents: DataFrame, cycle: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign the schedules in ``cycle`` round-robin to sources sorted by code point, nulls last."""
    sources = documents.select("source").distinct()
    schedules = array(
        *(lit([float(weight) for weight in weights]) for weights in cycle)
    )
    schedule_index = ((col("rank") - 1) % len(cycle)).cast("int")
    ranked = rank_all(sources, [asc_nulls_last("source")])
    return ranked.select("source", schedules[schedule_index].alias("weights"))


def _seeded_document_key(seed: int) -> Column:
    return document_key(_source_key(), "text", lit(seed)).alias("key")


def _source_key() -> Column:
    """Build a null-safe join key from ``source``."""
    return coalesce(concat(lit("="), "source"), lit(""))


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Compute each schedule's ``knots``, their cumulative ``areas`` and its mean ``weight``."""
    weights = col("weights").cast("array<double>")
    is_valid = (size(weights) > 0) & forall(
        weights, lambda w: (w >= 0) & (w < float("inf"))
    )
    validated_weights = (
        when(is_valid & (size(weights) == 1), concat(weights, weights))
        .when(is_valid, weights)
        .otherwise(raise_error("a schedule needs finite weights that aren't negative"))
    )
    knots = col("knots")

    def integrate_to_knot(knot: Column, index: Column) -> Column:
        total = aggregate(
            F.slice(knots, 1, index + 1), lit(0.0), lambda acc, w: acc + w
        )
        return total - (knots[0] + knot) / 2

    return (
        schedules.select(
            _source_key().alias("source_key"), validated_weights.alias("knots")
        )
        .withColumn("areas", transform(knots, integrate_to_knot))
        .withColumn("weight", element_at("areas", -1) / (size(knots) - 1))
    )


def _inverse_schedule_cdf(fraction: Column) -> Column:
    """Return the training time at which a schedule reaches ``fraction`` of its target words.

    The area under a linear segment is quadratic in time. This form of the quadratic formula also
    holds for a segment with zero slope.
    """
    knots, areas = col("knots"), col("areas")
    n_segments = size(knots) - 1
    target_area = fraction * element_at(areas, -1)
    segment = (
        size(F.filter(F.slice(areas, 1, n_segments), lambda area: area < target_area))
        - 1
    )
    remaining_area = target_area - areas[segment]
    height = knots[segment]
    slope = knots[segment + 1] - knots[segment]
    sqrt_discriminant = sqrt(
        greatest(height * height + 2 * slope * remaining_area, lit(0.0))
    )
    return (segment + 2 * remaining_area / (height + sqrt_discriminant)) / n_segments


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` word count using water-filling.

    The words per unit of weight increase until the budget is allocated or no source can take more.
    """
    sources = materialize(sources.fillna({"weight": 0.0}))
    weight = col("weight")
    cap = max_epochs * col("source_size")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > cap
        remaining_words, uncapped_weight = sources.agg(
            budget * F.sum("source_size") - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or remaining_words / uncapped_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(weight * words_per_weight, cap.cast("double"))
            )
        words_per_weight = remaining_words / uncapped_weight


def _with_word_offsets(documents: DataFrame) -> DataFrame:
    """Add ``words_before``: the total words of the source's preceding documents in hash order.

    The leading bits of the hash (``key.lot``) split each source into buckets that are summed
    separately, so no task processes a whole source. The bucket count doesn't affect the result.
    """
    n_tasks = 1 + documents.count() / Limits.of(documents.sparkSession).task_rows
    bucket_bits = max(_MIN_BUCKET_BITS, math.ceil(math.log2(n_tasks)))
    documents = documents.withColumn("stretch", shiftright("key.lot", 64 - bucket_bits))
    bucket_keys = ["source_key", "stretch"]
    source_window = Window.partitionBy("source_key").orderBy("stretch")
    bucket_offsets = materialize(
        documents.groupBy(bucket_keys)
        .agg(F.sum("words").alias("words"))
        .select(
            *bucket_keys,
            (F.sum("words").over(source_window) - col("words")).alias("start"),
        )
    )
    bucket_window = Window.partitionBy(bucket_keys).orderBy("key.lot", "key.doc_id")
    word_offset = col("start") + F.sum("words").over(bucket_window) - col("words")
    return documents.join(bucket_offsets, bucket_keys).withColumn(
        "words_before", word_offset
    )

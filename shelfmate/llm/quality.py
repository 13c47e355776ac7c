"""Document quality filtering using thresholds on length, symbol, stop-word and line ratios.

The thresholds compile to one expression of built-in functions, so evaluation is a single
projection with no shuffle and no Python on the executors. The rules are similar to the heuristics
in Rae et al. (2021).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    concat_ws,
    get,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from shelfmate.llm.columns import WORD_PATTERN, text_or_empty

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a and are as be by for from have in is it of on that the this to was with "
    "auf das dem den der die ein eine für ist mit nicht sich und von zu "
    "dans de des du en est et la le les pas pour que qui sur un une "
    "con del el es las los no para por se una y".split()
)

# Word n-gram size for repetition detection. An n-gram is repeated if it occurs more than once.
REPEAT_NGRAM_SIZE = 5

COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_letterless_words",
    "n_stop_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)

_SYMBOL = r"[#*$%&|<>]"
_LETTERLESS_WORD = r"(?<!\S)[^\s\p{L}]++(?!\S)"
_BULLET_LINE = r"\A\s*+[-*•‣◦▪]\s"
_ELLIPSIS_LINE = r"(?:\.\.\.|…)\s*+\z"


@dataclass(frozen=True)
class Threshold:
    """A quality rule that passes if ``count / per`` is between ``low`` and ``high``, inclusive.

    Attributes:
        count: the numerator, one of ``COUNT_FIELDS``.
        per: the denominator field, or None for the raw count. A zero denominator passes.
        from_words: minimum word count. Shorter texts pass because their ratios are unreliable.
    """

    name: str
    count: str
    per: str | None = None
    low: float = 0.0
    high: float = math.inf
    from_words: int = 0

    def __post_init__(self) -> None:
        if self.count not in COUNT_FIELDS or self.per not in (None, *COUNT_FIELDS):
            raise ValueError(
                f"{self.name} can only use the counts {', '.join(COUNT_FIELDS)}"
            )

    def is_broken(self, counts: Column) -> Column:
        """Return whether a ``COUNT_FIELDS`` struct fails the rule; null for an undefined ratio."""
        value = try_divide(counts[self.count], counts[self.per] if self.per else lit(1))
        return (counts["n_words"] >= self.from_words) & ~value.between(
            self.low, self.high
        )


def evaluate_quality(
    documents: DataFrame,
    thresholds: Sequence[Threshold],
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add a ``quality`` struct column with all ``COUNT_FIELDS``, ``failed_rules`` and ``kept``.

    Words are split on ASCII whitespace and lines on line feeds; blank lines are ignored. A line is
    a duplicate if it equals an earlier one. ``n_repeat_words`` counts the words covered by any
    repeated n-gram, including its first occurrence. Threshold bounds are inclusive.

    ``text`` is never truncated, and null is treated as empty. Rows are evaluated independently, so
    duplicate rows are preserved and empty input gives empty output. An existing ``quality`` column
    is replaced, and all other columns pass through unchanged.
    """
    return documents.withColumn(
        "quality", _build_quality_struct(thresholds, stop_words)
    )


def filter_by_quality(
    documents: DataFrame,
    thresholds: Sequence[Threshold],
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with their columns unchanged."""
    return documents.where(_build_quality_struct(thresholds, stop_words)["kept"])


def _build_quality_struct(
    thresholds: Sequence[Threshold], stop_words: Collection[str]
) -> Column:
    def apply_rules(counts: Column) -> Column:
        violations = (when(rule.is_broken(counts), rule.name) for rule in thresholds)
        failed_rules = array_compact(array(*violations).cast("array<string>"))
        count_columns = (counts[name].alias(name) for name in COUNT_FIELDS)
        passes_rules = (size(failed_rules) == 0).alias("kept")
        return struct(*count_columns, failed_rules.alias("failed_rules"), passes_rules)

    return _evaluate_once(
        _compute_counts(text_or_empty("text"), stop_words), apply_rules
    )


def _compute_counts(text: Column, stop_words: Collection[str]) -> Column:
    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_letterless_words": regexp_count(text, lit(_LETTERLESS_WORD)),
            "n_stop_words": _count_matching(
                words, lambda word: lower(word).isin(sorted(stop_words))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": _count_matching(
                lines, lambda line: line.rlike(_BULLET_LINE)
            ),
            "n_ellipsis_lines": _count_matching(
                lines, lambda line: line.rlike(_ELLIPSIS_LINE)
            ),
        }
        return struct(*(counts[name].cast("long").alias(name) for name in COUNT_FIELDS))

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return _evaluate_once(
        all_words,
        lambda words: _evaluate_once(
            all_lines, lambda lines: build_counts(words, lines)
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Most texts have none and skip the sort."""

    def build_ngram(start: Column) -> Column:
        return concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_NGRAM_SIZE))
        )

    def count_covered(ngrams: Column) -> Column:
        has_repeats = size(array_distinct(ngrams)) < size(ngrams)
        return when(
            has_repeats,
            _evaluate_once(_repeated_ngram_starts(ngrams), _count_covered_words),
        ).otherwise(0)

    ngrams = transform(sequence(lit(0), size(words) - REPEAT_NGRAM_SIZE), build_ngram)
    return when(
        size(words) > REPEAT_NGRAM_SIZE, _evaluate_once(ngrams, count_covered)
    ).otherwise(0)


def _repeated_ngram_starts(ngrams: Column) -> Column:
    """Return ascending start positions of repeated n-grams, found by comparing sorted neighbours."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, pos: Column) -> Column:
            return entry["run"].isin(
                *(get(sorted_ngrams, pos + offset)["run"] for offset in (-1, 1))
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    indexed = transform(
        ngrams, lambda ngram, pos: struct(ngram.alias("run"), pos.alias("start"))
    )
    return _evaluate_once(sort_array(indexed), find_duplicate_starts)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at sorted ``starts``, counting overlaps once."""

    def count_until_next(start: Column, pos: Column) -> Column:
        return least(get(starts, pos + 1) - start, lit(REPEAT_NGRAM_SIZE))

    return aggregate(
        transform(starts, count_until_next), lit(0), lambda acc, x: acc + x
    )


def _count_matching(values: Column, predicate: Callable[[Column], Column]) -> Column:
    return size(F.filter(values, predicate))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it for every element of an array whose lambda references it,
    making the runtime quadratic in the text length.
    """
    return transform(array(value), func)[0]

"""Two-stage language identification: predict the family, then the language within it.

Both stages use one-vs-one voting among linear support vector machines (SVMs). An SVM that only
has to separate two related languages can focus on the small differences between them.
The features are hashed character n-grams of the whole text.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import combinations, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    broadcast,
    coalesce,
    col,
    inline,
    struct,
    xxhash64,
)

from shelfmate.llm.columns import utf8
from shelfmate.llm.workers import map_values, prepare_workers

UNDETERMINED = "und"

# ISO 639 codes of closely related languages. Other labels are assigned to families by clustering.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
    "uralic": ("et", "fi", "hu"),
}

_FEATURE_BITS = 15
_CENTROID_BITS = 12
_CENTROID_TEXTS = 100
_MAX_NGRAM_LENGTH = 4
# 2**32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK_CHARS = 2**20
_MAX_MODEL_BYTES = 128 * 1024 * 1024
# A column with more distinct labels than ISO 639-3 has languages must hold something else.
_MAX_LABELS = 8192
_MAX_WAVES = 4
_MAX_EPOCHS = 50
_TOLERANCE = 0.05
# Oversample each quota by this factor plus this many texts, so that it is almost always filled
# even though the distinct count per language is approximate.
_OVERSAMPLE_FACTOR = 1.25
_OVERSAMPLE_MARGIN = 32

Features = tuple[np.ndarray, np.ndarray]


class OneVsOneClassifier(NamedTuple):
    """Pairwise SVMs over the classes in ``rivals``: one ``weights`` column per pair, in order."""

    rivals: Sequence
    weights: np.ndarray

    def winner(self, features: Features) -> tuple[int, float]:
        """Return the index and minimum margin of the class with the most votes.

        Ties are broken by the largest minimum margin.
        """
        indices, values = features
        margins = iter((values @ self.weights.take(indices, axis=0)).tolist())
        votes = [0] * len(self.rivals)
        min_margins = [math.inf] * len(self.rivals)
        for (i, j), margin in zip(combinations(range(len(votes)), 2), margins):
            votes[i if margin >= 0 else j] += 1
            min_margins[i], min_margins[j] = min(min_margins[i], margin), min(
                min_margins[j], -margin
            )
        best = max(
            range(len(votes)), key=lambda index: (votes[index], min_margins[index])
        )
        return best, min_margins[best]


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier plus one language classifier per family."""

    families: OneVsOneClassifier
    members: Sequence[OneVsOneClassifier]

    @property
    def languages(self) -> list[str]:
        """The sorted language labels seen in training."""
        return sorted(
            language for family in self.families.rivals for language in family
        )

    def predict(self, text: str) -> tuple[str, float]:
        """Return the language and a confidence score that falls to 0 with its smallest margin."""
        if not self.members or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        features = _extract_features(text, len(self.families.weights).bit_length() - 1)
        family_index, family_margin = self.families.winner(features)
        language_index, language_margin = self.members[family_index].winner(features)
        score = math.tanh(2 * max(0.0, min(family_margin, language_margin)))
        return self.members[family_index].rivals[language_index], score

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and a ``score`` from 0 to 1, predicted from the full ``text``.

        Texts that are null or have no letters get ``und`` and 0, as do all texts if the model is
        empty. Ties go to the label that sorts first. Rows are scored independently, without a
        shuffle, so duplicate rows are kept and empty input gives empty output. Existing
        ``lang_pred`` and ``score`` columns are replaced.
        """
        prediction = self._guess(documents)
        return documents.withColumns(
            {name: prediction[name] for name in ("lang_pred", "score")}
        )

    def keep_identified(self, documents: DataFrame, min_score: float) -> DataFrame:
        """Keep the rows for which :meth:`identify` finds a language scoring at least ``min_score``.

        Null ``lang`` values are filled with the prediction; nothing else changes. An empty model
        has no basis for rejecting a text, so it keeps every text that contains a letter.
        """
        if not self.members:
            return documents.where(_has_letter())
        prediction = inline(array(self._guess(documents)))
        scored = documents.select(struct("*").alias("row"), prediction)
        identified = scored.where(
            (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
        )
        row = col("row")
        if "lang" in documents.columns:
            row = row.withField("lang", coalesce(row["lang"], "lang_pred"))
        return identified.select(row.alias("row")).select("row.*")

    def _guess(self, documents: DataFrame) -> Column:
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)
        return map_values(
            utf8("text"),
            lambda text: broadcast_model.value.predict(text.decode(errors="replace")),
            "struct<lang_pred: string, score: double>",
        )


def fit_language_model(
    labelled: DataFrame,
    sample_rows: int = 2000,
    cost: float = 1.0,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, skipping rows with no label or no letters.

    Each SVM is fitted within a single task on at most about ``sample_rows`` distinct full texts per
    class, selected by lowest hash; a family's quota is split evenly among its languages. ``cost``
    is the SVM penalty parameter C, which trades training errors against margin width.

    Labels not listed in ``families`` are clustered into families by n-gram similarity. The model is
    broadcast to every executor, so with very many languages the n-grams are hashed into fewer
    features to keep it within 128 MiB. Raises ``ValueError`` if ``lang`` has more than 8192
    distinct values, which is more than there are languages.
    """
    prepare_workers(labelled.sparkSession)
    sample_hash = xxhash64("text") / 2.0**64 + 0.5
    texts = labelled.where(col("lang").isNotNull() & _has_letter()).select(
        "lang", sample_hash.alias("lot"), utf8("text").alias("text")
    )
    counts_df = texts.groupBy("lang").agg(approx_count_distinct("lot"))
    text_counts = dict(counts_df.take(_MAX_LABELS + 1))
    if len(text_counts) > _MAX_LABELS:
        raise ValueError(
            f"lang holds more than {_MAX_LABELS} values, which can't all be languages"
        )
    groups, unlisted = _group_by_known_family(list(text_counts), families)
    groups = sorted(groups + _learn_families(texts, text_counts, unlisted))
    class_sets = [groups, *([(language,) for language in group] for group in groups)]
    class_pairs = [
        pair for class_set in class_sets for pair in combinations(class_set, 2)
    ]
    bits = min(
        _FEATURE_BITS,
        (_MAX_MODEL_BYTES // (4 * len(class_pairs) or 1)).bit_length() - 1,
    )
    fit_fn = partial(fit_svm, cost=cost, bits=bits)
    weights_by_pair = _fit_per_sample(
        texts, text_counts, class_pairs, sample_rows, bits, fit_fn
    )

    def build_classifier(labels: Sequence, class_set: Sequence) -> OneVsOneClassifier:
        weights = np.array(
            [weights_by_pair[pair] for pair in combinations(class_set, 2)], np.float32
        )
        return OneVsOneClassifier(labels, weights.reshape(-1, 2**bits).T.copy())

    return LanguageModel(
        build_classifier(groups, groups),
        list(map(build_classifier, groups, class_sets[1:])),
    )


def fit_svm(
    examples: Sequence[Features],
    signs: Sequence[int],
    cost: float,
    bits: int = _FEATURE_BITS,
) -> np.ndarray:
    """Fit linear SVM weights by minimising the squared hinge loss with L2 regularisation.

    The solver is dual coordinate descent (Hsieh, Chang, Lin, Keerthi and Sundararajan, 2008) and
    assumes unit-norm examples.
    """
    weights = np.zeros(2**bits, np.float32)
    duals = [0.0] * len(examples)
    ridge = 0.5 / cost
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        largest_step = 0.0
        for row in rng.permutation(len(examples)).tolist():
            indices, values = examples[row]
            gradient = (
                signs[row] * float(weights.take(indices) @ values)
                - 1
                + ridge * duals[row]
            )
            if step := max(-duals[row], -gradient / (1 + ridge)):
                duals[row] += step
                weights[indices] += step * signs[row] * values
                largest_step = max(largest_step, abs(step))
        if largest_step * (1 + ridge) < _TOLERANCE:
            break
    return weights


def cluster_centroids(centroids: np.ndarray, max_size: int) -> list[list[int]]:
    """Cluster rows by single linkage on cosine similarity, with at most ``max_size`` per group."""
    unit_vectors = centroids / np.linalg.norm(centroids, axis=1, keepdims=True)
    left_indices, right_indices = np.triu_indices(len(unit_vectors), 1)
    order = np.argsort(
        -(unit_vectors @ unit_vectors.T)[left_indices, right_indices], kind="stable"
    )
    groups = [[row] for row in range(len(unit_vectors))]
    for i, j in zip(left_indices[order], right_indices[order]):
        if groups[i] is not groups[j] and len(groups[i]) + len(groups[j]) <= max_size:
            merged = sorted(groups[i] + groups[j])
            for row in merged:
                groups[row] = merged
    return [group for row, group in enumerate(groups) if group[0] == row]


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _group_by_known_family(
    labels: Sequence[str], families: Mapping[str, Sequence[str]]
) -> tuple[list[tuple[str, ...]], list[str]]:
    """Return the listed labels grouped by family, and the unlisted labels.

    A label with a suffix, such as ``pt-BR``, falls back to its base language code.
    """
    family_by_code = {
        code: family for family, codes in families.items() for code in codes
    }
    groups: dict[str | None, list[str]] = {}
    for label in sorted(labels):
        code = regex.split("[-_]", label.lower())[0]
        groups.setdefault(
            family_by_code.get(label, family_by_code.get(code)), []
        ).append(label)
    unlisted = groups.pop(None, [])
    return list(map(tuple, groups.values())), unlisted


def _learn_families(
    texts: DataFrame, text_counts: Mapping[str, int], labels: Sequence[str]
) -> list[tuple[str, ...]]:
    """Cluster labels by n-gram centroid into families sized to minimise the number of SVMs."""
    max_size = math.ceil((2 * len(labels)) ** (1 / 3))
    if len(labels) <= max_size:
        return [tuple(labels)] if labels else []
    subproblems = [((label,),) for label in labels]
    centroids = _fit_per_sample(
        texts, text_counts, subproblems, _CENTROID_TEXTS, _CENTROID_BITS, _centroid
    )
    groups = cluster_centroids(
        np.array([centroids[subproblem] for subproblem in subproblems]), max_size
    )
    return [tuple(labels[row] for row in group) for group in groups]


def _centroid(examples: Sequence[Features], signs: Sequence[int]) -> np.ndarray:
    indices, values = map(np.concatenate, zip(*examples))
    return (np.bincount(indices, values, 2**_CENTROID_BITS) / len(signs)).astype(
        np.float32
    )


def _sample_texts(
    texts: DataFrame,
    text_counts: Mapping[str, int],
    subproblems: Sequence[tuple],
    sample_rows: int,
) -> DataFrame:
    """Sample slightly more than each language's ``quota`` of distinct texts per subproblem.

    A subproblem holds one or two classes, each a tuple of languages; ``duel`` is its index. A text
    is sampled if ``lot``, its hash scaled to [0, 1], is within its language's sampling fraction.
    The filter is applied during the scan, so only sampled texts are shuffled.
    """
    quota_rows = [
        (
            language,
            subproblem_id,
            sign,
            math.ceil(sample_rows / len(languages)),
            text_counts[language],
        )
        for subproblem_id, subproblem in enumerate(subproblems)
        for sign, languages in zip((1, -1), subproblem)
        for language in languages
    ]
    quota_table = pa.table(
        list(map(list, zip(*quota_rows))), ["lang", "duel", "sign", "quota", "size"]
    )
    candidates = texts.join(
        broadcast(texts.sparkSession.createDataFrame(quota_table)), "lang"
    )
    sample_fraction = (_OVERSAMPLE_FACTOR * col("quota") + _OVERSAMPLE_MARGIN) / col(
        "size"
    )
    return candidates.where(col("lot") <= sample_fraction).drop("size").distinct()


def _fit_per_sample(
    texts: DataFrame,
    text_counts: Mapping[str, int],
    subproblems: Sequence[tuple],
    sample_rows: int,
    bits: int,
    fit_fn: Callable[[Sequence[Features], Sequence[int]], np.ndarray],
) -> dict[tuple, np.ndarray]:
    """Apply ``fit_fn`` to each subproblem's sample and return the results keyed by subproblem.

    Features are extracted as batches arrive, so task memory doesn't depend on text length.
    """
    if not subproblems:
        return {}

    def fit_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for row in (row for batch in batches for row in batch.to_pylist()):
            row["features"] = _extract_features(
                row.pop("text").decode(errors="replace"), bits
            )
            rows.append(row)
        rows.sort(key=itemgetter("lang", "lot"))
        by_language = groupby(rows, itemgetter("lang", "quota"))
        sample = [
            row for (_, quota), group in by_language for row in islice(group, quota)
        ]
        weights = fit_fn(*zip(*map(itemgetter("features", "sign"), sample)))
        yield pa.record_batch(
            {"duel": [sample[0]["duel"]], "weights": [weights.tobytes()]}
        )

    n_tasks = min(
        2 * len(subproblems),
        _MAX_WAVES * texts.sparkSession.sparkContext.defaultParallelism,
    )
    grouped = (
        _sample_texts(texts, text_counts, subproblems, sample_rows)
        .repartition(n_tasks, "duel")
        .groupBy("duel")
    )
    fitted = grouped.applyInArrow(fit_group, "duel long, weights binary").collect()
    return {
        subproblems[row.duel]: np.frombuffer(row.weights, np.float32) for row in fitted
    }


def _extract_features(text: str, bits: int) -> Features:
    """Return the square roots of the relative n-gram frequencies as a sparse unit-norm vector."""
    padded = f" {text.lower()} "
    counts = np.zeros(2**bits, np.intp)
    for start in range(0, len(padded), _CHUNK_CHARS):
        chunk = padded[start : start + _CHUNK_CHARS + _MAX_NGRAM_LENGTH - 1]
        counts += np.bincount(_ngram_hashes(chunk) >> (32 - bits), minlength=2**bits)
    # Discard bucket 0, which collects the n-grams that have no letters.
    counts[0] = 0
    indices = np.flatnonzero(counts > 0)
    nonzero_counts = counts[indices].astype(np.float32)
    return indices.astype(np.uint16), np.sqrt(nonzero_counts / nonzero_counts.sum())


def _ngram_hashes(chunk: str) -> np.ndarray:
    """Hash the n-grams that start within the first ``_CHUNK_CHARS`` characters of ``chunk``."""
    letters = _letter_codes().take(np.frombuffer(chunk.encode("utf-32-le"), "<u4"))
    hashes_by_length = [letters * _HASH_MULTIPLIER]
    for offset in range(1, _MAX_NGRAM_LENGTH):
        hashes_by_length.append(
            (hashes_by_length[-1][:-1] + letters[offset:]) * _HASH_MULTIPLIER
        )
    # An odd multiplier per length stops a word-initial n-gram from colliding with its own suffix.
    salted = [
        hashes[:_CHUNK_CHARS] * np.uint32(2 * n + 1)
        for n, hashes in enumerate(hashes_by_length)
    ]
    return np.concatenate(salted)


@cache
def _letter_codes() -> np.ndarray:
    """Build a lookup table mapping letters and combining marks to themselves and the rest to 0."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    lookup = np.zeros_like(code_points)
    all_chars = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    for match in regex.finditer(r"[\p{L}\p{M}]+", all_chars):
        lookup[match.start() : match.end()] = code_points[match.start() : match.end()]
    return lookup

"""Tests for language identification, evaluated by accuracy on held-out data."""

import math
import random
import zlib
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest

from shelfmate.llm.language import fit_language_model, fit_svm
from shelfmate.llm.queries import document_languages
from tests.helpers import make_df
from tests.llm.corpus import (
    run_corpus_sql,
    make_documents_df,
    random_text,
    with_clashing_columns,
)

LABELLED_SCHEMA = "text string, lang string"

# Synthetic languages. Languages in the same family differ by one syllable.
SYLLABLES = {
    "north-a": "ka lo mi tu ren sa vik",
    "north-b": "ka lo mi tu ren sa dor",
    "north-c": "ka lo mi tu ren sa pel",
    "south-a": "жа но ви ру сте да",
    "south-b": "жа но ви ру сте ки",
    "isolate": "qua xi zo wu",
}
FAMILIES = {"north": ["north-a", "north-b", "north-c"], "south": ["south-a", "south-b"]}


def samples(seeds):
    return [
        (random_text(seed, 60, parts), lang)
        for lang, parts in SYLLABLES.items()
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = (
        samples(range(40))
        + samples([0]) * 50
        + [(None, "x"), ("123", "x"), ("text", None)]
    )
    labelled = with_clashing_columns(
        make_df(spark, LABELLED_SCHEMA, rows), "duel", "sign"
    )
    return fit_language_model(labelled, sample_rows=30, families=FAMILIES)


def test_distinguishes_languages_within_family(model):
    assert model.languages == sorted(SYLLABLES)
    classifiers = (model.families, *model.members)
    assert [classifier.weights.shape[1] for classifier in classifiers] == [3, 0, 3, 1]
    held_out = samples(range(100, 130))
    assert (
        np.mean([model.predict(text)[0] == language for text, language in held_out])
        >= 0.97
    )


def reference_features(text):
    code_points = [
        ord(character) * character.isalpha() for character in f" {text.lower()} "
    ]
    counts = Counter()
    for start in range(len(code_points)):
        ngram_hash = 0
        for offset, code_point in enumerate(code_points[start : start + 4]):
            ngram_hash = (ngram_hash + code_point) * 0x9E3779B1
            counts[ngram_hash * (2 * offset + 1) % 2**32 >> 17] += 1
    del counts[0]
    return {
        feature: math.sqrt(count / counts.total()) for feature, count in counts.items()
    }


def reference_pairwise_vote(classifier, features):
    """Return the index and minimum margin of the class with the most one-vs-one votes."""
    margins = [[] for _ in classifier.rivals]
    for weights, (pos, neg) in zip(classifier.weights.T, combinations(margins, 2)):
        pos.append(
            sum(float(weights[feature]) * value for feature, value in features.items())
        )
        neg.append(-pos[-1])
    scores = [(sum(m > 0 for m in row), min(row, default=math.inf)) for row in margins]
    return scores.index(max(scores)), max(scores)[1]


def test_predict_votes_on_family_then_language(model):
    mixed_texts = [
        f"{left} {right}" for (left, _), (right, _) in combinations(samples([200]), 2)
    ]
    for text in mixed_texts + [text[:12] for text, _ in samples(range(5))]:
        features = reference_features(text)
        family, family_margin = reference_pairwise_vote(model.families, features)
        member, margin = reference_pairwise_vote(model.members[family], features)
        score = pytest.approx(
            math.tanh(2 * max(0, min(family_margin, margin))), abs=1e-5
        )
        assert model.predict(text) == (model.families.rivals[family][member], score)


def test_clusters_200_unlisted_languages_into_families_by_similarity(spark):
    rng, languages = random.Random(1), {}
    syllables = list(map("".join, product("bdgklmnrst", "aeiou", "nrs")))
    for family in range(25):
        common = rng.sample(syllables, 6)
        for member in range(8):
            languages[f"{member}x{family}"] = " ".join(
                common + rng.sample(syllables, 3)
            )
    rows = [
        (random_text(n, 60, parts), lang)
        for lang, parts in languages.items()
        for n in range(5)
    ]
    model = fit_language_model(make_df(spark, LABELLED_SCHEMA, rows))
    assert model.languages == sorted(languages)
    assert sum(clf.weights.nbytes for clf in (model.families, *model.members)) <= 2**27
    true_families = [
        {lang.partition("x")[2] for lang in family} for family in model.families.rivals
    ]
    assert sum(len(family_ids) == 1 for family_ids in true_families) >= 20
    is_correct = [
        model.predict(random_text(9, 60, parts))[0] == lang
        for lang, parts in languages.items()
    ]
    assert np.mean(is_correct) >= 0.95


def test_predict_uses_full_text(model):
    text = f"{random_text(1, 3000, SYLLABLES['isolate'])} {random_text(2, 300_000, SYLLABLES['south-b'])}"
    assert model.predict(text)[0] == "south-b"


def test_texts_without_letters_are_undetermined(spark, model):
    known = random_text(7, 60, SYLLABLES["north-c"]).upper()
    documents = make_documents_df(
        spark, [None, "", "12 !? \N{COMBINING ACUTE ACCENT}", known, known]
    )
    documents = with_clashing_columns(documents, "score", "lang_pred")
    rows = model.identify(documents).sort("doc_id").collect()
    assert [row.lang_pred for row in rows] == ["und"] * 3 + ["north-c"] * 2
    assert [row.score for row in rows[:3]] == [0.0] * 3 and 0.5 < rows[3].score <= 1
    assert model.keep_identified(documents, 0.1).collect() == documents.tail(2)


def test_training_sample_is_independent_of_duplicates_and_partitioning(spark, model):
    rows = samples(range(40)) + samples([5]) * 300
    retrained = fit_language_model(
        make_df(spark, LABELLED_SCHEMA, rows).repartition(5), 30, families=FAMILIES
    )
    assert np.array_equal(retrained.families.weights, model.families.weights)


def test_svm_solver_converges_to_optimum():
    examples = [(np.array([axis]), np.array([1.0], np.float32)) for axis in (1, 1, 2)]
    # Minimising w^2 / 2 + n (1 - w)^2 gives w = 2n / (2n + 1).
    assert fit_svm(examples, [1, 1, -1], cost=1.0)[1:3] == pytest.approx(
        [4 / 5, -2 / 3], abs=0.03
    )


def test_handles_single_language_and_empty_training_data(spark):
    assert fit_language_model(make_documents_df(spark, ["some text"])).predict(
        "other"
    ) == ("en", 1.0)
    empty_df = make_documents_df(spark, [])
    empty_model = fit_language_model(empty_df)
    assert (
        empty_model.predict("text") == ("und", 0.0)
        and empty_model.identify(empty_df).isEmpty()
    )


def test_document_languages_is_accurate_on_held_out_documents(spark, odd_corpus):
    documents = {
        row["doc_id"]: row
        for row in run_corpus_sql("FROM documents", odd_corpus).to_pylist()
    }
    rows = document_languages(spark, odd_corpus).collect()
    assert sorted(row.doc_id for row in rows) == sorted(documents)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert {row.doc_id for row in rows if row.lang_pred == "und"} == {
        5000,
        5001,
        5002,
        5003,
    }
    held_out = [
        (row.lang_pred, documents[row.doc_id]["lang"]) for row in rows if row.held_out
    ]
    assert (
        np.mean([prediction == label for prediction, label in held_out if label])
        >= 0.97
    )

"""Tests for the GRU byte tagger and language identification."""

from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from sectorflow.llm import jobs
from sectorflow.llm.gru import PAD, ByteTagger, train
from sectorflow.llm.language import (
    fit_language_model,
    identify_languages,
    keep_identified,
)
from tests.compare import collect_rows
from tests.llm import plain
from tests.llm.corpus import SYLLABLES, documents, prose, with_conflicting_columns

LANGUAGES = list(SYLLABLES)


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    rows = [
        (doc_id, prose(rng, 60, lang), lang)
        for doc_id, lang in enumerate(LANGUAGES * 10 + ["north"] * 60)
    ]
    invalid_rows = [(None, None, "void"), (0, "12", "digits"), (1, "abc")]
    return fit_language_model(documents(spark, rows + invalid_rows), steps=40)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteTagger(
        *(weights.astype(float) for weights in ByteTagger.untrained(3, 2, rng).weights)
    )
    windows = rng.integers(0, 4, (6, 3))
    labels = np.array([0, 1, 1])
    windows[4:, 1] = PAD

    def compute_loss():
        return -np.log(
            network.probabilities(windows)[:, labels, np.arange(3)][windows != PAD]
        ).mean()

    for weights, gradient in zip(network.weights, network.gradients(windows, labels)):
        for index in (index for index in np.ndindex(weights.shape) if max(index) < 5):
            base_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            weights[index] -= 1e-7


def test_tagger_uses_bidirectional_context_and_ignores_padding():
    # The two classes differ only in the middle byte.
    windows = np.array([list(b"aaaxaaa"), list(b"aaayaaa")]).T
    labels = np.array([0, 1])
    network = train(windows, labels, hidden=6, steps=150, seed=1)
    assert (network.probabilities(windows).argmax(axis=1) == labels).all()
    padded_probs = network.probabilities(np.vstack([windows, np.full((5, 2), PAD)]))
    assert (
        np.allclose(padded_probs[:7], network.probabilities(windows))
        and not padded_probs[7:].any()
    )


def test_language_shares_cover_entire_long_text(model):
    rng = Random(2)
    mixed_text = f"{prose(rng, 10_000, 'north')} {prose(rng, 30_000, 'south')}"
    (shares,) = model.shares(pa.array([mixed_text]))
    assert dict(zip(model.languages, shares)) == pytest.approx(
        {"east": 0, "north": 0.23, "south": 0.77}, abs=0.05
    )


def test_preserves_all_rows_and_labels_text_without_letters_as_undetermined(
    spark, model
):
    south_text = prose(Random(3), 30, "south")
    rows = [
        (1, None),
        (2, ""),
        (3, "12 !? 😀"),
        (4, south_text, "north"),
        (4, south_text),
        (None, south_text),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "score", "lang_pred")
    actual = collect_rows(
        identify_languages(docs, model).orderBy("doc_id"), "lang_pred", "round(score)"
    )
    assert actual == [
        ("south", 1),
        ("und", 0),
        ("und", 0),
        ("und", 0),
        ("south", 1),
        ("south", 1),
    ]
    assert (
        collect_rows(keep_identified(docs, model), "text", "score")
        == [(south_text, "mine")] * 3
    )
    assert keep_identified(docs, model, languages=["east"]).isEmpty()


def test_predictions_match_bytewise_reference(spark, model):
    rng = Random(5)
    texts = [
        prose(rng, n_words, lang) for n_words in (1, 25, 200) for lang in LANGUAGES
    ]
    texts += ["k" * 128, "k" * 129, f"{texts[3]} {texts[8]} 😀"]
    predictions_df = identify_languages(
        documents(spark, enumerate(texts)), model
    ).orderBy("doc_id")
    for text, (lang, score) in zip(
        texts, collect_rows(predictions_df, "lang_pred", "score"), strict=True
    ):
        probs = plain.predict_language_probs(model.network, text)
        assert (lang, score) == (
            model.languages[probs.argmax()],
            pytest.approx(probs.max(), abs=1e-4),
        )


def test_language_ties_are_broken_alphabetically(spark, model):
    uniform_network = replace(
        model.network, readout=0 * model.network.readout, bias=0 * model.network.bias
    )
    predictions_df = identify_languages(
        documents(spark, [(1, "word")]), replace(model, network=uniform_network)
    )
    assert collect_rows(predictions_df, "lang_pred", "score") == [
        ("east", pytest.approx(1 / 3))
    ]


def test_model_trained_without_labels_predicts_undetermined(spark):
    docs = documents(spark, [(1, "some words")])
    assert collect_rows(
        identify_languages(docs, fit_language_model(docs)), "lang_pred", "score"
    ) == [("und", 0)]


def test_holdout_documents_are_scored_but_excluded_from_training(spark, data_dir):
    rng = Random(4)
    docs = documents(
        spark,
        [
            (doc_id, prose(rng, 20, lang), lang)
            for doc_id, lang in enumerate(LANGUAGES * 40)
        ],
    )
    docs.selectExpr(
        "doc_id", "text", f"if({jobs.HOLDOUT_CONDITION}, 'leak', lang) AS lang"
    ).write.parquet(f"{data_dir}/documents.parquet")
    predictions = collect_rows(jobs.document_languages(spark, str(data_dir)))
    assert 15 < sum(held_out for _, held_out, _, _ in predictions) < 45
    assert all(
        lang == LANGUAGES[doc_id % 3] and 0.5 < score <= 1
        for doc_id, _, lang, score in predictions
    )

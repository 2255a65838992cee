"""Tests for temperature-based source mixing."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from sectorflow.llm import jobs
from sectorflow.llm.mixing import (
    Mixture,
    MixtureTarget,
    count_model_tokens,
    solve_exponent,
)
from sectorflow.llm.tokenizing import tokenizer_file
from sectorflow.operators import groups
from tests.compare import assert_same_rows, collect_rows
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns

SOURCE_SIZES = np.array([10.0, 100, 100, 5000])


def compute_mixture_metrics(target):
    exponent = solve_exponent(*np.unique(SOURCE_SIZES, return_counts=True), target)
    weights = SOURCE_SIZES**exponent / (SOURCE_SIZES**exponent).sum()
    return (
        exponent,
        -(weights @ np.log(weights)) / np.log(4),
        (weights * target.budget * SOURCE_SIZES.sum() / SOURCE_SIZES).max(),
    )


def test_exponent_meets_target_entropy_unless_limited_by_max_epochs():
    assert compute_mixture_metrics(MixtureTarget(entropy=0.8, max_epochs=1000))[
        1
    ] == pytest.approx(0.8)
    _, entropy, epochs = compute_mixture_metrics(
        MixtureTarget(entropy=0.8, max_epochs=4, budget=0.5)
    )
    assert entropy < 0.8 and epochs == pytest.approx(4)
    assert compute_mixture_metrics(MixtureTarget(entropy=0.05))[0] == 1
    assert compute_mixture_metrics(MixtureTarget(entropy=1, max_epochs=1000))[
        0
    ] == pytest.approx(0, abs=1e-5)
    assert solve_exponent(np.array([7.0]), np.array([1.0]), MixtureTarget()) == 1
    with pytest.raises(ValueError):
        MixtureTarget(max_epochs=2, budget=3)


def test_samples_each_source_in_blocks_up_to_its_token_budget(spark, monkeypatch):
    rng = Random(1)
    sources = ["web"] * 900 + ["books"] * 150 + [None] * 60 + [""] * 40
    rows = [
        (doc_id, prose(rng, rng.randint(0, 30)), None, source)
        for doc_id, source in enumerate(sources)
    ]
    token_counts = [len(plain.split_words(row[1])) + 1 for row in rows]
    mixture = Mixture(
        documents(spark, rows), MixtureTarget(entropy=0.85), block_tokens=200
    )
    schedule = collect_rows(
        mixture.schedule(), "progress", "doc_id", "source", "epoch", "block"
    )
    sample_counts = Counter(row[1] for row in schedule)
    report = collect_rows(mixture.report())
    assert -sum(row[3] * np.log(row[3]) for row in report) == pytest.approx(
        0.85 * np.log(4)
    )
    for source, available, _, weight, budget, reported in report:
        doc_ids = [i for i in range(len(rows)) if sources[i] == source]
        assert available == sum(token_counts[i] for i in doc_ids) and budget == round(
            weight * sum(token_counts)
        )
        assert (
            reported
            == sum(token_counts[i] * sample_counts[i] for i in doc_ids)
            == pytest.approx(budget, abs=16)
        )
        assert {sample_counts[i] for i in doc_ids} == {
            budget // available,
            budget // available + 1,
        }
    # Only the block that exhausts the budget is partially read, and block order is reshuffled each epoch.
    block_counts = defaultdict(Counter)
    for _, _, source, epoch, block in sorted(schedule, key=lambda row: row[0]):
        block_counts[source, epoch][block] += 1
    first_epoch, second_epoch, *_, last_epoch = (
        block_counts[key] for key in block_counts if key[0] == ""
    )
    assert first_epoch == second_epoch and list(first_epoch) != list(second_epoch)
    assert sum(last_epoch[block] != first_epoch[block] for block in last_epoch) <= 1
    assert all(0 <= row[0] <= 1 for row in schedule)
    monkeypatch.setattr(groups, "BROADCAST_BYTES", 0)
    rerun_df = Mixture(
        documents(spark, rows[::-1], partitions=1),
        MixtureTarget(entropy=0.85),
        block_tokens=200,
    ).schedule()
    assert_same_rows(
        rerun_df.select("progress", "doc_id", "source", "epoch", "block"), schedule
    )


def test_corpus_already_meeting_target_is_unchanged(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "a b"),
        (3, "twice"),
        (3, "twice"),
        (4, prose(Random(1), 30_000)),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows),
        "epoch",
        "weight",
        "tokens",
        "source_key",
        "last",
        "name",
    )
    mixed_df = Mixture(docs).rows()
    assert mixed_df.columns == docs.columns
    assert_same_rows(mixed_df, docs)


def test_model_token_counts_match_tokenizer(spark):
    rows = list(enumerate([*EDGE_CASE_TEXTS, prose(Random(1), 30_000)]))
    counts_df = documents(spark, rows).select(
        "doc_id", count_model_tokens(spark, tokenizer_file(jobs.TRAINING_TOKENIZER))
    )
    assert_same_rows(
        counts_df,
        [
            (doc_id, len(plain.encode_text(jobs.TRAINING_TOKENIZER, text, 0)))
            for doc_id, text in rows
        ],
    )


def test_source_mixture_job_matches_sequential_reference(spark, data_dir):
    rng = Random(2)
    lang_sources = (
        [("north", "web")] * 900 + [("east", "books")] * 150 + [("south", "news")] * 130
    )
    rows = [
        (doc_id, prose(rng, rng.randint(0, 160), lang), lang, source)
        for doc_id, (lang, source) in enumerate(lang_sources)
    ]
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    token_counts = {
        doc_id: len(plain.encode_text(jobs.TRAINING_TOKENIZER, text, 0))
        for doc_id, text, *_ in rows
    }
    expected = plain.sample_mixture(
        [(doc_id, text, source) for doc_id, text, _, source in rows], token_counts
    )
    assert (
        max(epoch for _, _, epoch, _, _ in expected) > 0
        and max(block for *_, block, _ in expected) > 0
    )
    assert_same_rows(
        jobs.source_mixture(spark, str(data_dir)).drop("progress"), expected
    )

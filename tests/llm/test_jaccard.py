"""Tests for the Jaccard similarity join and its building blocks, checked against brute-force comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from sectorflow.llm import cells
from sectorflow.llm.count_tree import CountTree, build_count_vectors
from sectorflow.llm.jaccard import JaccardJoin, drop_near_duplicates
from sectorflow.llm.shingles import build_shingle_sets
from tests.compare import assert_same_rows, collect_rows
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    prose,
    with_conflicting_columns,
)


def build_corpus() -> list[str | None]:
    """Build near-duplicate clusters of varying similarity, a chain of small edits, and texts sharing a long passage."""
    rng = Random(1)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "É", "é"]
    for n_words, n_copies in [(4, 6), (12, 12), (60, 90), (150, 20), (6000, 3)]:
        original = prose(rng, n_words)
        texts += [
            apply_random_edits(rng, original, rng.randrange(2 + n_words // 20))
            for _ in range(n_copies)
        ]
    texts.append(prose(rng, 80))
    for _ in range(30):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    passage = prose(rng, 100)
    texts += [f"{passage} {prose(rng, rng.randint(1, 40))}" for _ in range(40)]
    # Boundary cases exactly at the threshold: 9 of 10 three-word shingles shared, and 8 of 10 five-word shingles.
    texts += [" ".join(map(str, range(n_words))) for n_words in (11, 12, 14)]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("width", [1, 3, 5])
def test_encoded_shingles_preserve_set_sizes_and_overlaps(width):
    texts = [text or "" for text in build_corpus()[:120]]
    sets = build_shingle_sets(pa.array(["cut off", *texts])[1:], width)
    expected = [plain.build_shingles(t, width) for t in texts]
    assert sets.sizes.tolist() == list(map(len, expected))
    left, right = np.array(list(combinations(np.flatnonzero(sets.sizes), 2))).T
    assert sets.overlaps(left, right).tolist() == [
        len(expected[a] & expected[b]) for a, b in zip(left, right)
    ]


def test_count_tree_returns_exactly_the_pairs_meeting_weighted_jaccard_threshold():
    counts = build_count_vectors(
        build_shingle_sets(
            pa.array([text for text in build_corpus() if plain.split_words(text)]), 3
        )
    )
    cell = np.arange(len(counts)) % 2
    side = np.arange(len(counts)) % 3
    expected = [
        (a, b)
        for a, b in combinations(range(len(counts)), 2)
        if cell[a] == cell[b] and side[a] != side[b]
        if 5 * np.minimum(counts[a], counts[b]).sum()
        >= 4 * np.maximum(counts[a], counts[b]).sum()
    ]
    candidates = CountTree(counts, cell, side).candidates(Fraction(4, 5))
    assert sorted(tuple(sorted(pair)) for pair in zip(*candidates)) == expected
    assert 0 < len(expected) < len(counts) ** 2 / 20


@pytest.mark.parametrize(
    ("width", "threshold", "tile_bytes", "common"),
    [(3, "0.9", 2**22, 10**6), (5, "0.8", 60_000, 0), (2, "0.5", 90_000, 150)],
)
def test_join_finds_all_similar_pairs_regardless_of_sharding(
    spark, monkeypatch, width, threshold, tile_bytes, common
):
    monkeypatch.setattr(cells, "COMMON_SHINGLES", common)
    texts = {7 * i - 100: text for i, text in enumerate(build_corpus())}
    sets = {doc_id: plain.build_shingles(text, width) for doc_id, text in texts.items()}
    edges = plain.find_similar_pairs(sets, Fraction(threshold))
    join = JaccardJoin(
        documents(spark, texts.items()), width, float(threshold), tile_bytes
    )
    assert_same_rows(join.components(), plain.groups(sets, edges))
    assert_same_rows(join.groups(), [group[:3] for group in plain.groups(sets, edges)])
    duplicate_ids = {b for a, b in edges if sets[a] == sets[b]}
    expected_pairs = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in edges
        if not {a, b} & duplicate_ids
    ]
    assert_same_rows(join.pairs(), expected_pairs)


@pytest.fixture
def searched(monkeypatch) -> list[set]:
    """Record the set of tasks passed to each ``JaccardJoin._search`` call."""
    original_search, calls = JaccardJoin._search, []

    def search_spy(join, tiles, tasks, *args):
        calls.append(set(collect_rows(tasks, "first", "second")))
        return original_search(join, tiles, tasks, *args)

    monkeypatch.setattr(JaccardJoin, "_search", search_spy)
    return calls


def test_large_near_duplicate_cluster_needs_few_tasks_per_tile(
    spark, few_rows, searched
):
    text = prose(Random(3), 300)
    rows = [(i, f"{text} {i}") for i in range(400)] + [
        (400, f"{text} {'a ' * 5}" + " ".join(map(str, range(90))))
    ]
    groups = (
        JaccardJoin(documents(spark, rows), tile_bytes=60_000)
        .groups()
        .drop("n_shingles")
    )
    assert_same_rows(groups, [(i, 0) for i in range(400)] + [(400, 400)])
    n_tiles = len({first for first, _ in searched[0]})
    assert n_tiles >= 40 and sum(map(len, searched)) <= 4 * n_tiles


def test_multiple_large_clusters_in_one_cell_need_few_tasks_per_tile(
    spark, few_rows, searched
):
    """The second cluster narrowly misses the threshold against the others and separates them in set-size order."""
    prefix = " ".join(f"w{i}" for i in range(300))
    suffixes = [
        " ".join(f"{tag}{i}" for i in range(n_words))
        for tag, n_words in [("a", 50), ("b", 51), ("a", 52)]
    ]
    rows = [(i, f"{prefix} {suffixes[i // 200]} {i}") for i in range(600)]
    groups = (
        JaccardJoin(documents(spark, rows), tile_bytes=60_000)
        .groups()
        .drop("n_shingles")
    )
    assert_same_rows(groups, [(i, 200 if i // 200 == 1 else 0) for i in range(600)])
    n_tiles = len({first for first, _ in searched[0]})
    assert (
        n_tiles >= 50 and len(searched) > 1 and sum(map(len, searched)) <= 3 * n_tiles
    )


def test_finds_single_document_bridging_two_clusters(spark, few_rows):
    """The clusters are too dissimilar to match, except for one document that takes part of its suffix from each."""
    prefix = " ".join(f"w{i}" for i in range(300))
    suffix_a, suffix_b = (
        [f"{tag}{i}" for i in range(n_words)] for tag, n_words in [("a", 40), ("b", 41)]
    )
    texts = {
        i: f"{prefix} {' '.join(suffix_a if i < 60 else suffix_b)} {i}"
        for i in range(120)
    }
    texts[25] = f"{prefix} {' '.join(suffix_a[:20] + suffix_b[:20])} 25"
    sets = {doc_id: plain.build_shingles(text, 5) for doc_id, text in texts.items()}
    edges = plain.find_similar_pairs(sets, Fraction(4, 5))
    assert {a for a, b in edges if a < 60 <= b} == {25}
    groups = JaccardJoin(documents(spark, texts.items()), tile_bytes=60_000).groups()
    assert_same_rows(groups, [group[:3] for group in plain.groups(sets, edges)])


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rng = Random(2)
    text = prose(rng, 200)
    other_text = prose(rng, 200)
    rows = [
        (2, text),
        (2, text),
        (3, apply_random_edits(rng, text, 2)),
        (4, other_text),
        (5, None),
        (6, ""),
        (None, "nameless"),
    ]
    rows += [(7, "one text"), (7, "or another")]
    docs = with_conflicting_columns(
        documents(spark, rows), "place", "component_id", "version"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(collect_rows(deduped_df, "doc_id", "place")) == [
        (doc_id, "mine") for doc_id in (2, 4, 5, 6, 7)
    ]

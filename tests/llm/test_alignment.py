"""Tests for aligning two tokenizers and for the sparse bitmaps used to count alignment links."""

from collections import Counter
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from sectorflow.llm import alignment, tokenizer_pair
from sectorflow.llm.alignment import PairIndex, align_token_groups
from sectorflow.llm.bitmaps import BITMAP_BITS, SparseBitmaps
from sectorflow.llm.tokenizer_pair import BroadcastTokenizerPair, TokenizerPair
from sectorflow.llm.tokenizing import tokenizer_file
from sectorflow.operators import groups
from tests.compare import assert_same_rows, collect_rows
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    prose,
    with_conflicting_columns,
)

TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
TEXTS = [
    *EDGE_CASE_TEXTS,
    "a ▁ block is no space",
    "<s> </s> <unk> <0x41>",
    " ",
    "  lead",
    "x);\r\n\r\r y",
    "the " * 700,
]


@pytest.fixture(scope="module")
def tokenizers(spark):
    return BroadcastTokenizerPair(spark, *map(tokenizer_file, TOKENIZER_FILES))


def test_bitmaps_behave_like_sets():
    rng = np.random.default_rng(1)
    bitmap_ids = rng.choice([0, 2, 2, 2, 5], 3000)
    bits = rng.integers(0, BITMAP_BITS, 3000)
    bitmap_ids[:2], bits[:2] = 7, (0, BITMAP_BITS - 1)
    merged = SparseBitmaps.union(
        [
            SparseBitmaps.of(bitmap_ids[:2000], bits[:2000]),
            SparseBitmaps.of(bitmap_ids[1000:], bits[1000:]),
        ]
    )
    packed = merged.pack(np.arange(9))
    assert [len(packed[i].as_py()) for i in (1, 2, 7, 8)] == [8, 520, 24, 8]
    weights = 10 ** np.arange(9, 18)
    expected = np.zeros(BITMAP_BITS, np.int64)
    for bitmap_id, bit in set(zip(bitmap_ids, bits)):
        expected[bit] += weights[bitmap_id]
    assert (SparseBitmaps.unpack(packed).weigh(weights) == expected).all()
    assert (
        merged.renumbered(merged.numbers * 0).weigh(np.ones(1, int)) == (expected > 0)
    ).all()


def test_per_word_encoding_matches_full_text_encoding_when_cache_is_full(monkeypatch):
    monkeypatch.setattr(tokenizer_pair, "REMEMBERED_BYTES", 1000)
    path_a, path_b = (Path(tokenizer_file(name)) for name in TOKENIZER_FILES)
    pair = TokenizerPair(path_a.read_text(encoding="utf-8"), path_b.read_bytes())
    rng = Random(2)
    fragments = [
        *" \n\r\t\xa0 \x85\x1c.,;:'\"()-é日😀▁1",
        "  ",
        "the",
        "The",
        "'s",
        "ing",
        "<|endoftext|>",
    ]
    assert pair.by_words
    for _ in range(3):
        texts = pa.array(
            "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5000)
        )
        pair.by_words = True
        per_word = pair.encode(texts)
        cache_bytes = pair.known.nbytes
        pair.by_words = False
        for actual, expected in zip(per_word, pair.encode(texts)):
            assert all(
                map(np.array_equal, vars(actual).values(), vars(expected).values())
            )
    assert cache_bytes < 10**6


@pytest.mark.parametrize(
    ("broadcast_bytes", "block_words"),
    [(groups.BROADCAST_BYTES, alignment.BLOCK_WORDS), (0, 0)],
)
def test_pair_index_matches_reference_link_counts(
    spark, tokenizers, monkeypatch, broadcast_bytes, block_words
):
    monkeypatch.setattr(groups, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(alignment, "BLOCK_WORDS", block_words)
    rng = Random(3)
    short_texts = [prose(rng, 2, rng.choice(list(SYLLABLES))) for _ in range(9000)]
    rows = [
        *enumerate([*TEXTS, *short_texts, prose(rng, 50_000)]),
        (3, TEXTS[3]),
        (None, "no id"),
    ]
    index = PairIndex(
        with_conflicting_columns(
            documents(spark, rows, 2), "block", "slot", "groups", "a"
        ),
        tokenizers,
    )
    assert index.documents.select("block").distinct().count() >= 4
    assert_same_rows(index.scores(), plain.compute_alignment_scores(rows))
    doc_links = [plain.align_tokens(text)[1] for _, text in rows]
    link_counts, doc_counts = (
        Counter(link for links in doc_links for link in container(links))
        for container in (list, set)
    )
    assert_same_rows(
        index.pairs().drop("is_best"),
        [(*link, doc_counts[link], n) for link, n in link_counts.items()],
    )
    (_, b_id), _ = doc_counts.most_common(1)[0]
    expected = [
        (doc_id,)
        for (doc_id, _), links in zip(rows, doc_links)
        if b_id in {link[1] for link in links}
    ]
    assert_same_rows(index.documents_linking(f"b = {b_id}"), expected)


def test_token_groups_match_reference_byte_ranges_and_ids(spark, tokenizers):
    expected = [
        (doc_id, *group)
        for doc_id, text in enumerate(TEXTS)
        for group in plain.align_tokens(text)[0]
    ]
    assert_same_rows(
        align_token_groups(documents(spark, enumerate(TEXTS)), tokenizers), expected
    )


def test_texts_without_tokens_score_zero(spark, tokenizers):
    docs = documents(spark, [(1, None), (2, ""), (3, "▁")])
    assert sorted(collect_rows(PairIndex(docs, tokenizers).scores())) == [
        (i, 0, 0, 0, 0, 0, 0, "") for i in (1, 2, 3)
    ]
    assert collect_rows(align_token_groups(docs, tokenizers)) == []

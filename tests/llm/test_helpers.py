"""Tests for helpers shared across operators: running totals, Hilbert keys and token encoding."""

import json
from itertools import accumulate, product
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sectorflow.llm import tokenizing
from sectorflow.llm.hilbert import hilbert_keys
from sectorflow.llm.offsets import with_offsets
from sectorflow.llm.tokenizing import CachingEncoder, tokenizer_file
from tests.compare import assert_same_rows, get_executed_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table
from tests.llm.plain import encode_text


def test_offsets_handle_hot_key_without_partition_skew(spark):
    rng = Random(1)
    rows = [
        (rng.choice([None, -(2**63), 7, 7, 7, 2**63 - 1]), i, rng.randrange(5))
        for i in range(900)
    ]
    result = with_offsets(
        table(spark, "key long, at int, size long", rows),
        ["key", "at"],
        "size",
        "before",
    )
    rows.sort(key=lambda row: (row[0] is not None, row))
    offsets = accumulate((size for _, _, size in rows), initial=0)
    assert_same_rows(result, [(*row, offset) for row, offset in zip(rows, offsets)])
    assert "SinglePartition" not in get_executed_plan(
        result
    ) and "from_json" not in get_executed_plan(result)
    assert (
        max(
            size
            for _, size in result.selectExpr("spark_partition_id() AS p")
            .groupBy("p")
            .count()
            .collect()
        )
        < 200
    )


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_consecutive_hilbert_keys_map_to_adjacent_cells(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys((cells + 0.5) / 2**bits, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1) == 1).all()


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def named_encoder(request):
    return request.param, CachingEncoder(
        Path(tokenizer_file(request.param)).read_text("utf-8"), np.uint16
    )


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), 1)
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


FRAGMENTS = [
    *"aZs1é' \n\t\r.,!-|<\u00a0\u0085\u2003\u3000\u0301Σ😀",
    "'ll",
    "  ",
    "<|endoftext|>",
    "the",
]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(named_encoder, texts):
    name, encoder = named_encoder
    assert encoder.by_words
    assert encode_texts(encoder, texts) == [
        encode_text(name, text, 1) for text in texts
    ]


def test_encoder_cache_size_is_bounded(named_encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_PIECES", 50)
    name, encoder = named_encoder
    for seed in range(3):
        texts = [*EDGE_CASE_TEXTS[1:], prose(Random(seed), 500)]
        assert encode_texts(encoder, texts) == [
            encode_text(name, text, 1) for text in texts
        ]
        assert len(encoder.known) <= 50


def test_falls_back_to_full_text_encoding_when_word_splitting_is_unsupported():
    config = json.loads(Path(tokenizer_file("byte_bpe_50k.json")).read_text("utf-8"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    encoder = CachingEncoder(json.dumps(config), np.uint16)
    assert not encoder.by_words
    assert encode_texts(encoder, EDGE_CASE_TEXTS[1:]) == [
        [*encoder.tokenizer.encode(t).ids, 1] for t in EDGE_CASE_TEXTS[1:]
    ]

"""Tests for wavelet matrices, shard serialization and the sharded token store."""

from collections import Counter
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from sectorflow.llm.token_shards import TokenStore
from sectorflow.llm.tokenizing import tokenizer_file
from sectorflow.llm.wavelet import Shard, WaveletMatrix
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.llm.plain import token_ids_to_bytes, encode_text

TOKENIZER = "word_bpe_49k.json"


@pytest.mark.parametrize(
    ("length", "alphabet"),
    [(0, 1), (1, 1), (511, 2), (512, 7), (1025, 2**16), (70_000, 10**6)],
)
def test_deserialized_matrix_queries_match_source_array(length, alphabet):
    ids = (np.random.default_rng(1).zipf(1.2, length) % alphabet).astype(np.uint32)
    original = Shard(
        pa.array([None], pa.int64()), np.array([0, length]), WaveletMatrix.build(ids)
    )
    shard = Shard.from_bytes(original.to_bytes())
    matrix = shard.tokens
    assert shard.doc_ids.to_pylist() == [None]
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    for token_id in {0, 1, 3, alphabet - 1, 2**21, -1, *ids[:3].tolist()}:
        positions = np.flatnonzero(ids == token_id)
        assert (
            matrix.select(token_id, np.arange(len(positions))).tolist()
            == positions.tolist()
        )
        for end in (0, length // 3, length):
            assert matrix.rank(token_id, end) == (positions < end).sum()
        with pytest.raises(IndexError):
            matrix.select(token_id, [len(positions)])
    with pytest.raises(IndexError):
        matrix.access([length])


def test_shard_serialization_compresses_and_detects_corruption():
    ids = np.array(encode_text(TOKENIZER, prose(Random(1), 20_000), 1), np.uint16)
    content = bytearray(
        Shard(
            pa.array([1]), np.array([0, len(ids)]), WaveletMatrix.build(ids)
        ).to_bytes()
    )
    assert len(content) < 0.7 * ids.nbytes
    # Flip one bit to simulate corruption.
    content[len(content) // 2] ^= 1
    with pytest.raises(zstandard.ZstdError):
        Shard.from_bytes(bytes(content))


def test_multi_shard_store_is_read_and_queried_as_one_stream(spark, out_dir):
    rng = Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(rng, 20_000),
        *(prose(rng, 100) for _ in range(50)),
    ]
    rows = [
        (None, "nameless"),
        (-9, "twice"),
        (-9, "twice"),
        *((3 * i, text) for i, text in enumerate(texts)),
    ]
    store = TokenStore(spark, str(out_dir / "with blank"))
    docs = with_conflicting_columns(
        documents(spark, rng.sample(rows, len(rows))), "start", "tie", "ids"
    )
    assert (
        store.write(
            docs, tokenizer_file(TOKENIZER), end_id=1, shard_tokens=1000
        ).count()
        > 5
    )
    encoded_docs = [encode_text(TOKENIZER, text, 1) for _, text in rows]
    starts = list(accumulate(map(len, encoded_docs), initial=0))
    stream = [token for ids in encoded_docs for token in ids]
    expected = [
        (doc_id, start, len(ids), token_ids_to_bytes(ids))
        for (doc_id, _), start, ids in zip(rows, starts, encoded_docs)
    ]
    assert_same_rows(store.documents(), expected)
    assert_same_rows(
        store.tokens_between(len(stream) - 3000, len(stream) + 9),
        list(enumerate(stream))[-3000:],
    )
    (top_token, top_count), *_ = Counter(stream).most_common()
    assert_same_rows(
        store.counts([top_token, 1, 49_000]),
        [(top_token, top_count), (1, stream.count(1))],
    )
    expected_occurrences = [
        (start + offset, doc_id, offset)
        for (doc_id, _), start, ids in zip(rows, starts, encoded_docs)
        for offset, token in enumerate(ids)
        if token == top_token
    ]
    assert_same_rows(store.occurrences(top_token), expected_occurrences)


def test_reads_only_files_from_last_committed_write(spark, out_dir):
    store = TokenStore(spark, str(out_dir))
    with pytest.raises(FileNotFoundError):
        store.documents()
    for doc_id in (1, 2):
        store.write(
            documents(spark, [(doc_id, "a")]), tokenizer_file(TOKENIZER), end_id=1
        )
    (out_dir / "shards" / "000000-0000-lost.wvm").write_bytes(
        b"made-up remains of a lost executor"
    )
    assert collect_rows(store.documents(), "doc_id", "start", "n_tokens") == [(2, 0, 2)]

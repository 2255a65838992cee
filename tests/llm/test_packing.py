"""Tests for sequence packing in Hilbert curve order."""

import zlib
from collections import defaultdict
from itertools import accumulate, pairwise
from random import Random

from sectorflow.llm.jobs import pack_for_training
from sectorflow.llm.packing import assemble_sequences, pack_along_curve
from sectorflow.llm.tokenizing import tokenizer_file
from tests.compare import assert_same_rows, collect_rows, settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.llm.plain import token_ids_to_bytes, encode_text

TOKENIZER = "byte_bpe_50k.json"


def test_packs_each_token_once_and_fills_all_but_last_sequence(spark):
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(rng, 30_000),
        " a" * 1023,
        *(prose(rng, 200) for _ in range(40)),
    ]
    docs = with_conflicting_columns(
        documents(spark, enumerate(texts)), "ids", "lap", "position", "start", "_range"
    )
    by_doc = defaultdict(list)
    by_sequence = defaultdict(list)
    for doc_id, start, length, crc, doc_tokens, sequence, offset, _, ids in sorted(
        collect_rows(pack_for_training(docs))
    ):
        assert start == sum(map(len, by_doc[doc_id, doc_tokens])) // 4
        assert (4 * length, crc) == (len(ids), zlib.crc32(ids))
        by_doc[doc_id, doc_tokens].append(ids)
        by_sequence[sequence].append((offset, length))
    expected = [encode_text(TOKENIZER, text, 0) for text in texts]
    reassembled = {key: b"".join(parts) for key, parts in by_doc.items()}
    assert reassembled == {
        (doc_id, len(ids)): token_ids_to_bytes(ids)
        for doc_id, ids in enumerate(expected)
    }
    for sequence in range(len(by_sequence)):
        offsets, lengths = zip(*sorted(by_sequence[sequence]))
        assert offsets == (0, *accumulate(lengths[:-1]))
        assert sum(lengths) == min(1024, sum(map(len, expected)) - 1024 * sequence)


def test_similar_documents_are_adjacent_regardless_of_partitioning(spark):
    rng, languages = Random(2), list(SYLLABLES)
    rows = [(doc_id, prose(rng, 150, languages[doc_id % 3])) for doc_id in range(150)]
    segments = collect_rows(
        pack_for_training(documents(spark, rows)),
        "sequence_id",
        "offset",
        "doc_id",
        "start",
    )
    lang_order = [doc_id % 3 for _, _, doc_id, start in sorted(segments) if start == 0]
    assert sum(prev == curr for prev, curr in pairwise(lang_order)) > 0.9 * len(
        lang_order
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        rerun_df = pack_for_training(documents(spark, rows[::-1], partitions=1))
        assert_same_rows(
            rerun_df.select("sequence_id", "offset", "doc_id", "start"), segments
        )


def test_packs_duplicate_and_null_id_rows_and_pads_last_sequence(spark):
    docs = documents(spark, [(5, "a b"), (5, "a b"), (None, "a b")])
    segments_df = pack_along_curve(
        docs, tokenizer_file(TOKENIZER), end_id=0, capacity=4
    )
    stream = encode_text(TOKENIZER, "a b", 0) * 3 + [9] * 3
    assert sorted(
        collect_rows(assemble_sequences(segments_df, pad_id=9, capacity=4))
    ) == [
        (0, 4, [None, 5], [0, 3], token_ids_to_bytes(stream[:4])),
        (1, 4, [5, 5], [0, 2], token_ids_to_bytes(stream[4:8])),
        (2, 1, [5], [0], token_ids_to_bytes(stream[8:])),
    ]

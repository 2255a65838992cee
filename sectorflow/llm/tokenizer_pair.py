"""Encode the same texts with two tokenizers: A, a ``tokenizers`` byte-level BPE, and B, a ``sentencepiece`` model.

B prepends a space to each text, so A's input gets one too and both outputs decode to the same bytes. Special token
strings are treated as plain text. Texts are split into words at boundaries common to both tokenizers, and each worker
caches the tokenized words.
"""

import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sectorflow.functions.workers import register_pickle_by_value
from sectorflow.llm.batches import (
    to_binary_array,
    get_data_and_offsets,
    lengths_to_offsets,
)
from sectorflow.llm.tokenizing import PROBE_TEXT, find_word_ends

register_pickle_by_value(__name__)

REMEMBERED_BYTES = 48 * 2**20
_WORD_BATCH_SIZE = 4096
_WORD_CACHE_SCHEMA = pa.schema(
    {"word": pa.binary(), "a": pa.list_(pa.int32()), "b": pa.list_(pa.int32())}
)


@dataclass(frozen=True)
class Tokens:
    """Token ``ids`` for a batch of texts, with text offsets (``edges``) and each token's end byte offset (``ends``)."""

    ids: np.ndarray
    edges: np.ndarray
    ends: np.ndarray


def _decode_byte_level_vocab(tokenizer: Tokenizer) -> list[bytes]:
    """Return the raw bytes of each token in a byte-level vocabulary.

    Visible Latin-1 characters represent their own byte. The other bytes map to code points starting at U+0100.
    """
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    code_point_to_byte = dict(enumerate(remapped_bytes, 256))
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    return [
        (token or "").translate(code_point_to_byte).encode("latin-1", "replace")
        for token in tokens
    ]


def _decode_sentencepiece_vocab(model: SentencePieceProcessor) -> list[bytes]:
    pieces = [
        model.id_to_piece(piece_id).replace("▁", " ") for piece_id in range(len(model))
    ]
    return [
        bytes.fromhex(piece[3:-1]) if model.is_byte(piece_id) else piece.encode()
        for piece_id, piece in enumerate(pieces)
    ]


class TokenizerPair:
    """Both tokenizers with a bounded word cache. Texts are encoded whole if any token spans a word boundary."""

    def __init__(self, definition: str, model_proto: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.a = Tokenizer.from_str(definition)
        self.b = SentencePieceProcessor(model_proto=model_proto)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        vocabs = _decode_byte_level_vocab(self.a), _decode_sentencepiece_vocab(self.b)
        self.spellings = [pa.array(vocab, pa.binary()) for vocab in vocabs]
        self.known = _WORD_CACHE_SCHEMA.empty_table()
        self._lead = len(self.b.encode("\n"))
        no_cross_word_tokens = not len(
            find_word_ends(np.frombuffer(b"\0".join(vocabs[0] + vocabs[1]), np.uint8))
        )
        probe = pa.array([" " + PROBE_TEXT], pa.binary())
        by_text = self._whole_texts(probe)
        by_word = self._word_by_word(probe)
        self.by_words = no_cross_word_tokens and all(
            np.array_equal(expected[0], actual[0])
            for expected, actual in zip(by_text, by_word)
        )

    def _ids_of_a(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self.a.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def _whole_texts(
        self, prefixed_texts: pa.Array
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        texts = prefixed_texts.cast(pa.string()).to_pylist()
        encodings = self._ids_of_a(texts), self.b.encode(
            [text[1:] for text in texts], num_threads=1
        )
        id_arrays = [pa.array(ids, pa.list_(pa.int32())) for ids in encodings]
        return [
            (ids.flatten().to_numpy(), lengths_to_offsets(ids.value_lengths()))
            for ids in id_arrays
        ]

    def _tokenize(self, words: pa.Array) -> pa.Table:
        """Tokenize words with both tokenizers. For B, a temporary newline prefix absorbs the space that it prepends."""
        texts = words.cast(pa.string()).to_pylist()
        piece_ids = self.b.encode(["\n" + text for text in texts], num_threads=1)
        return pa.table(
            [words, self._ids_of_a(texts), [ids[self._lead :] for ids in piece_ids]],
            _WORD_CACHE_SCHEMA,
        )

    def _look_up(self, unique_words: pa.Array) -> pa.Table:
        """Return the token ids of each word in input order, tokenizing cache misses.

        Words are cached until the cache is full and never evicted, since frequent words tend to appear first.
        """
        cache_hits = self.known.filter(pc.is_in(self.known["word"], unique_words))
        cache_misses = unique_words.filter(
            pc.invert(pc.is_in(unique_words, cache_hits["word"]))
        )
        new_entries = [
            self._tokenize(cache_misses[i : i + _WORD_BATCH_SIZE])
            for i in range(0, len(cache_misses), _WORD_BATCH_SIZE)
        ]
        if self.known.nbytes < REMEMBERED_BYTES:
            self.known = pa.concat_tables([self.known, *new_entries]).combine_chunks()
        entries = pa.concat_tables([cache_hits, *new_entries])
        return entries.take(pc.index_in(unique_words, entries["word"]))

    def _word_by_word(
        self, prefixed_texts: pa.Array
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        data, text_offsets = get_data_and_offsets(prefixed_texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = is_boundary[find_word_ends(data)] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        entries = self._look_up(words.dictionary)
        first_word_idx = np.searchsorted(word_offsets, text_offsets)
        id_arrays = (
            entries[column].combine_chunks().take(words.indices) for column in "ab"
        )
        return [
            (
                ids.flatten().to_numpy(),
                lengths_to_offsets(ids.value_lengths())[first_word_idx],
            )
            for ids in id_arrays
        ]

    def encode(self, texts: pa.Array) -> list[Tokens]:
        """Return the tokens from A and B. A text gets none if it is empty or does not round-trip exactly in both."""
        prefixed_texts = pc.binary_replace_slice(texts.cast(pa.binary()), 0, 0, " ")
        encodings = (
            self._word_by_word(prefixed_texts)
            if self.by_words
            else self._whole_texts(prefixed_texts)
        )
        is_valid = np.diff(get_data_and_offsets(texts)[1]) > 0
        token_lengths = []
        for (ids, offsets), vocab in zip(encodings, self.spellings):
            decoded, token_offsets = get_data_and_offsets(vocab.take(ids))
            is_valid &= pc.equal(
                to_binary_array(decoded, token_offsets[offsets]), prefixed_texts
            ).to_numpy(zero_copy_only=False)
            token_lengths.append(np.diff(token_offsets))
        tokens = []
        for (ids, offsets), lengths in zip(encodings, token_lengths):
            valid_mask = np.repeat(is_valid, np.diff(offsets))
            tokens.append(
                Tokens(
                    ids[valid_mask],
                    lengths_to_offsets(np.diff(offsets) * is_valid),
                    np.cumsum(lengths[valid_mask]),
                )
            )
        return tokens


class BroadcastTokenizerPair:
    """Broadcast the contents of both tokenizer files, so the files do not need to exist on the executors."""

    def __init__(
        self, spark: SparkSession, byte_level_path: str, piece_model_path: str
    ):
        file_contents = (
            Path(byte_level_path).read_text(encoding="utf-8"),
            Path(piece_model_path).read_bytes(),
        )
        self._shared = spark.sparkContext.broadcast({"files": file_contents})

    def open(self) -> TokenizerPair:
        """Return the tokenizer pair within a task. It is cached in the broadcast value, which workers reuse across tasks."""
        state = self._shared.value
        if "pair" not in state:
            state["pair"] = TokenizerPair(*state["files"])
        return state["pair"]

"""Batch tokenization of texts with a ``tokenizers`` file.

Most words in a corpus are repeats, so texts are split at positions where the tokenizer would end a word anyway, and
only pieces missing from the worker's cache are passed to the library. The ids match those from encoding the full text.
"""

import json
import os
import re
import string
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from sectorflow.functions.workers import register_pickle_by_value
from sectorflow.llm.batches import to_binary_array, get_data_and_offsets

register_pickle_by_value(__name__)

REMEMBERED_PIECES = 1_200_000
MAX_CACHED_LENGTH = 32

_PUNCTUATION = '!"#$%&()*+,-./:;?'
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_WHITESPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]
# Latin, Greek and Cyrillic letters, which do not combine with each other under any Unicode normalization form.
_LETTERS = [chr(code) for code in range(0x500) if chr(code).isalpha()]
PROBE_TEXT = "It's  a Café's\n\n menu: 12 o'clock \u00a0 x\n" + " ".join(
    f"ab{mark}{mark}\nc{mark}d" for mark in _PUNCTUATION
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of spaces and newlines after a visible character, and of punctuation after a letter."""
    is_boundary_pair = np.zeros((256, 256), bool)
    is_boundary_pair[ord("!") :, list(b" \n")] = True
    is_boundary_pair[
        np.ix_(list(string.ascii_letters.encode()), list(_PUNCTUATION.encode()))
    ] = True
    candidates = np.flatnonzero(data[1:] < ord("A")) + 1
    prev_bytes = data[candidates - 1]
    is_end = is_boundary_pair[prev_bytes, data[candidates]]
    non_ascii = np.flatnonzero(prev_bytes >= 0x80)
    is_end[non_ascii] &= ~np.isin(
        data[candidates[non_ascii] - 2].astype(np.int32) << 8 | prev_bytes[non_ascii],
        _WHITESPACE_SUFFIXES,
    )
    return candidates[is_end]


class CachingEncoder:
    """A tokenizer with a bounded cache of encoded pieces. Special-token strings in a text are encoded as those tokens.

    Falls back to encoding whole texts if a probe text shows that the tokenizer's tokens span word boundaries.
    """

    def __init__(self, definition: str, dtype: np.dtype):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.dtype = np.dtype(dtype)
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.known: dict[bytes, bytes] = {}
        self.spelling = self._spell_letters()
        self.plain_word = re.compile(
            f"(\n?)((?:^ )?[{''.join(map(chr, self.spelling)).strip()}]+)"
        )
        self.line_feed = self._ids("\n").tobytes()
        self.by_words = True
        if (
            self.encode(pa.array([PROBE_TEXT]), 0)[0][:-1].tolist()
            != self._ids(PROBE_TEXT).tolist()
        ):
            self.by_words = False
            self.known.clear()

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, self.dtype)

    def _spell_letters(self) -> dict[int, str]:
        """Map a leading space, and each letter that does not split a word, to its normalized, pre-tokenized form."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        translation_table = {ord("a"): "a"}
        for character in [*_LETTERS, " "]:
            text = (
                normalizer.normalize_str(f"{character}a")
                if normalizer is not None
                else f"{character}a"
            )
            words = (
                [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
                if pre_tokenizer is not None
                else [text]
            )
            if len(words) == 1:
                translation_table[ord(character)] = words[0][:-1]
        return translation_table

    def _encode_piece(self, piece: str) -> bytes:
        """Encode one piece. Plain words go directly to the model, which takes a third of the time of a full call."""
        if self.by_words and (word_match := self.plain_word.fullmatch(piece)):
            ids = [
                token.id
                for token in self.model.tokenize(word_match[2].translate(self.spelling))
            ]
            return (
                self.line_feed * len(word_match[1])
                + array(self.dtype.char, ids).tobytes()
            )
        return self._ids(piece).tobytes()

    def _look_up(self, pieces: list[bytes]) -> list[bytes]:
        encoded = list(map(self.known.get, pieces))
        for i in [i for i, ids in enumerate(encoded) if ids is None]:
            encoded[i] = self._encode_piece(pieces[i].decode())
            if len(pieces[i]) <= MAX_CACHED_LENGTH:
                self.known[pieces[i]] = encoded[i]
        if len(self.known) > REMEMBERED_PIECES:
            # Evict the newest entries first, since they tend to be the rarest pieces.
            while len(self.known) > 0.8 * REMEMBERED_PIECES:
                self.known.popitem()
        return encoded

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` appended to each text, and the offsets of the texts."""
        data, text_offsets = get_data_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self.by_words:
            is_boundary[find_word_ends(data)] = True
        piece_offsets = np.flatnonzero(is_boundary)
        pieces = to_binary_array(data, piece_offsets).dictionary_encode()
        encoded_pieces = self._look_up(
            pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        first_pieces = np.searchsorted(piece_offsets, text_offsets)
        piece_indices = np.insert(
            pieces.indices.to_numpy(), first_pieces[1:], len(encoded_pieces)
        )
        lookup_table = pa.array(
            [*encoded_pieces, np.array(end_id, self.dtype).tobytes()], pa.large_binary()
        )
        ids, byte_offsets = get_data_and_offsets(lookup_table.take(piece_indices))
        return (
            ids.view(self.dtype),
            byte_offsets[first_pieces + np.arange(len(first_pieces))]
            // self.dtype.itemsize,
        )


class BroadcastTokenizer:
    """Broadcasts a tokenizer file so that it need not exist on the executors. ``dtype`` can hold every token id."""

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        max_id = max(
            end_id,
            len(config["model"]["vocab"]) - 1,
            *(token["id"] for token in config["added_tokens"]),
        )
        self.end_id = end_id
        self.dtype = np.dtype("<u2" if max_id < 2**16 else "<u4")
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Run ``CachingEncoder.encode`` in a task.

        The encoder is cached in the broadcast value, which a worker reuses across tasks.
        """
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = CachingEncoder(state["definition"], self.dtype)
        return state["encoder"].encode(texts, self.end_id)

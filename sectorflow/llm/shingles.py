"""Word shingle sets for texts, represented as sorted 64-bit codes."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from sectorflow.functions.workers import register_pickle_by_value
from sectorflow.llm.batches import lengths_to_offsets, concat_ranges

register_pickle_by_value(__name__)

# 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class RaggedSets:
    """Integer sets stored as a ragged array: flat values in ``items``, delimited by the offsets in ``edges``."""

    items: np.ndarray
    edges: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.edges)

    @property
    def owners(self) -> np.ndarray:
        """The index of the set that contains each item."""
        return np.repeat(np.arange(len(self.edges) - 1), self.sizes)

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the intersection size for each pair of non-empty sets. ``left`` must be sorted."""
        encoded = pa.array(self.items).dictionary_encode()
        item_ids = encoded.indices.to_numpy()
        in_left = np.zeros(len(encoded.dictionary), bool)
        sizes = self.sizes
        intersection_sizes = np.empty(len(left), np.int64)
        for start, end in pairwise(
            np.flatnonzero(np.diff(left, prepend=-1, append=-1))
        ):
            left_items = item_ids[self.edges[left[start]] : self.edges[left[start] + 1]]
            right_sets = right[start:end]
            in_left[left_items] = True
            matches = in_left[
                item_ids[concat_ranges(self.edges[right_sets], sizes[right_sets])]
            ]
            intersection_sizes[start:end] = np.add.reduceat(
                matches, lengths_to_offsets(sizes[right_sets])[:-1], dtype=np.int64
            )
            in_left[left_items] = False
        return intersection_sizes


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, byte length and text index of every word, after ASCII lowercasing."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().cast(pa.binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    lengths = pc.binary_length(words.dictionary).to_numpy()
    word_ids = words.indices.to_numpy()
    non_empty_idx = np.flatnonzero(lengths[word_ids] > 0)
    word_ids = word_ids[non_empty_idx]
    return (
        hashes[word_ids],
        lengths[word_ids],
        pc.list_parent_indices(word_lists).to_numpy()[non_empty_idx],
    )


def build_shingle_sets(texts: pa.Array, width: int) -> RaggedSets:
    """Return each text's distinct ``width``-word shingles. A shorter text has one shingle, or none if it has no words.

    The low 56 bits of a code are a hash. The high 8 bits sort longer shingles, which tend to be rarer, first.
    """
    hashes, lengths, text_idx = _hash_words(texts)
    word_counts = np.bincount(text_idx, minlength=len(texts))
    # Pad each text with empty words so that shingles do not cross into the next text.
    positions = np.arange(len(text_idx)) + (width - 1) * text_idx
    padded_size = len(text_idx) + (width - 1) * len(texts)
    padded_hashes = np.zeros(padded_size + width, np.uint64)
    padded_lengths = np.zeros(padded_size + width, np.int32)
    padded_hashes[positions], padded_lengths[positions] = hashes, lengths
    shingle_hashes = np.zeros(padded_size, np.uint64)
    shingle_lengths = np.zeros(padded_size, np.int32)
    for shift in range(width):
        shingle_hashes += padded_hashes[shift : shift + padded_size]
        shingle_hashes *= _HASH_MULTIPLIER
        shingle_hashes ^= shingle_hashes >> 29
        shingle_lengths += padded_lengths[shift : shift + padded_size]
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    codes = (
        np.maximum(255 - shingle_lengths, 0).astype(np.uint64) << 56
        | shingle_hashes >> 8
    )
    codes = codes[
        concat_ranges(lengths_to_offsets(word_counts + width - 1)[:-1], shingle_counts)
    ]
    offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets):
        codes[start:end].sort()
    is_first = np.ones(len(codes) + 1, bool)
    is_first[1:-1] = codes[1:] != codes[:-1]
    is_first[offsets] = True
    unique_idx = np.flatnonzero(is_first[:-1])
    return RaggedSets(
        codes[unique_idx].view(np.int64), np.searchsorted(unique_idx, offsets)
    )

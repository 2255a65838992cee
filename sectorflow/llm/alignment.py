"""Alignment of two tokenizations of a corpus, with an inverted index from token pairs to document bitmaps.

Token boundaries shared by tokenizers A and B split a text into *groups*. A *link* is an A token and a B token that
overlap by at least one byte. Link counts show which tokens of one vocabulary correspond to a token of the other, as
needed for transferring embeddings to a new tokenizer or for cross-tokenizer distillation.

Each task assigns its documents to slots in blocks. A pair's *posting* for a block holds a bitmap of the documents that
contain the link, plus a bit-sliced index of their link counts, with one *plane* per bit. Totals are sums of popcounts,
and document scores are computed from the same planes. Each text is therefore tokenized once, and no row is produced
per link or per (document, pair). Even the most frequent pair has at most one row per block.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from sectorflow.functions.expressions import named_exprs
from sectorflow.functions.workers import register_pickle_by_value
from sectorflow.llm.batches import (
    SLICE_BYTES,
    to_binary_array,
    get_data_and_offsets,
    lengths_to_offsets,
    valid_utf8_sql,
    slice_batches,
    concat_ranges,
)
from sectorflow.llm.bitmaps import BITMAP_BITS, SparseBitmaps, popcount_sql
from sectorflow.llm.tokenizer_pair import BroadcastTokenizerPair, Tokens
from sectorflow.operators.groups import GroupLookup
from sectorflow.sources.scratch import materialize

register_pickle_by_value(__name__)

# Flush a block of long documents early once its planes exceed this many bitmap words. This bounds per-block task size.
BLOCK_WORDS = 2**21
# A plane's key packs the A token id, the B token id and the bit position.
_ID_BITS, _DIGIT_BITS = 24, 5
# Separator after an id in serialized groups: within a side, between sides, between groups, and at the end of the text.
_ID_SEPARATORS = (",", "|", ";", "")
_SIZE_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
_DOCUMENT_FIELDS = {
    "slot": pa.int64(),
    "doc_id": pa.int64(),
    **dict.fromkeys(_SIZE_COLUMNS, pa.int64()),
    "groups": pa.string(),
}
_POSTING_FIELDS = {
    "a": pa.int64(),
    "b": pa.int64(),
    "documents": pa.binary(),
    "planes": pa.list_(pa.binary()),
}
# Documents and postings share a table, so that a single task attempt commits both.
_INDEX_SCHEMA = pa.schema({"block": pa.int64(), **_DOCUMENT_FIELDS, **_POSTING_FIELDS})


class Alignment:
    """Links and groups for a batch of texts whose tokenizations ``a`` and ``b`` decode to the same bytes."""

    def __init__(self, a: Tokens, b: Tokens):
        self.a, self.b = a, b
        end_flags = np.zeros(a.ends.max(initial=0) + 1, np.int8)
        end_flags[a.ends] = 1
        end_flags[b.ends] += 2
        # There is exactly one link between consecutive token boundaries.
        boundary_flags = end_flags[end_flags != 0]
        a_indices = lengths_to_offsets(boundary_flags & 1)
        b_indices = lengths_to_offsets(boundary_flags >> 1)
        self._links = a_indices[:-1], b_indices[:-1]
        group_boundaries = np.flatnonzero(np.append(True, boundary_flags == 3))
        self.a_groups = a_indices[group_boundaries]
        self.b_groups = b_indices[group_boundaries]
        self.text_groups = np.searchsorted(self.a_groups, a.edges)

    def sizes(self) -> dict[str, np.ndarray]:
        n_a, n_b, n_groups = map(
            np.diff, (self.a.edges, self.b.edges, self.text_groups)
        )
        return dict(zip(_SIZE_COLUMNS, (n_a, n_b, n_groups, n_a + n_b - n_groups)))

    def planes(self, slots: np.ndarray) -> list[SparseBitmaps]:
        """Return, for each bit position, per-pair bitmaps of the ``slots`` whose link count has that bit set."""
        pair_keys = (
            self.a.ids[self._links[0]].astype(np.int64) << _ID_BITS
            | self.b.ids[self._links[1]]
        )
        pair_slot_keys, counts = np.unique(
            pair_keys * BITMAP_BITS + np.repeat(slots, self.sizes()["n_links"]),
            return_counts=True,
        )
        keys_by_bit = (
            pair_slot_keys[counts >> bit & 1 == 1]
            for bit in range(int(counts.max(initial=0)).bit_length())
        )
        return [
            SparseBitmaps.of(
                keys // BITMAP_BITS << _DIGIT_BITS | bit, keys % BITMAP_BITS
            )
            for bit, keys in enumerate(keys_by_bit)
        ]

    def spell_groups(self, id_strings: pa.Array) -> pa.Array:
        """Serialize each text's groups, e.g. ``a1,a2|b1;a3|b2,b3``. ``id_strings`` has every id with each separator."""
        side_lengths = np.stack(
            [np.diff(self.a_groups), np.diff(self.b_groups)], axis=1
        )
        is_a = np.repeat(
            np.tile([True, False], len(side_lengths)), side_lengths.ravel()
        )
        codes = np.empty(len(is_a), np.int32)
        text_offsets = self.a.edges + self.b.edges
        codes[is_a], codes[~is_a] = self.a.ids, self.b.ids
        codes *= len(_ID_SEPARATORS)
        codes[self.a_groups[1:] + self.b_groups[:-1] - 1] += 1
        codes[self.a_groups[1:] + self.b_groups[1:] - 1] += 2
        codes[text_offsets[text_offsets > 0] - 1] |= 3
        data, byte_offsets = get_data_and_offsets(id_strings.take(codes))
        return to_binary_array(data, byte_offsets[text_offsets]).view(pa.string())


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        *named_exprs(doc_id="bigint(doc_id)", text=valid_utf8_sql("text"))
    )


def align_token_groups(
    docs: DataFrame, tokenizers: BroadcastTokenizerPair
) -> DataFrame:
    """Return one row per group: token ids ``a`` and ``b``, and byte offsets ``start`` and ``end`` in ``" " + text``."""

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", SLICE_BYTES // 2):
            alignment = Alignment(*tokenizers.open().encode(batch["text"]))
            doc_indices = np.repeat(
                np.arange(len(batch)), np.diff(alignment.text_groups)
            )
            group_offsets = np.append(0, alignment.a.ends)[alignment.a_groups]
            doc_starts = group_offsets[alignment.text_groups[doc_indices]]
            a = pa.ListArray.from_arrays(alignment.a_groups, alignment.a.ids)
            b = pa.ListArray.from_arrays(alignment.b_groups, alignment.b.ids)
            spans = {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": group_offsets[:-1] - doc_starts,
                "end": group_offsets[1:] - doc_starts,
            }
            yield pa.record_batch({**spans, "a": a, "b": b})

    return _texts(docs).mapInArrow(
        align_batches, "doc_id long, start long, end long, a array<int>, b array<int>"
    )


def _build_index_batch(block: int, **columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    num_rows = len(next(iter(columns.values())))
    null_columns = {
        field.name: pa.nulls(num_rows, field.type) for field in _INDEX_SCHEMA
    }
    return pa.record_batch(
        {**null_columns, "block": np.full(num_rows, block), **columns}, _INDEX_SCHEMA
    )


def _merge_postings(block: int, parts: list[SparseBitmaps]) -> Iterator[pa.RecordBatch]:
    """Merge the planes of a block's slices with bitwise OR. A pair's document bitmap is the OR of all its planes."""
    if not parts:
        return
    planes = SparseBitmaps.union(parts)
    plane_pair_keys, plane_bits = np.divmod(planes.numbers, 1 << _DIGIT_BITS)
    last_indices = np.flatnonzero(np.diff(plane_pair_keys, append=-1))
    pair_keys = plane_pair_keys[last_indices]
    plane_counts = plane_bits[last_indices] + 1
    a, b = np.divmod(pair_keys, 1 << _ID_BITS)
    plane_lists = pa.ListArray.from_arrays(
        lengths_to_offsets(plane_counts),
        planes.pack(concat_ranges(pair_keys << _DIGIT_BITS, plane_counts)),
    )
    yield _build_index_batch(
        block,
        a=a,
        b=b,
        documents=planes.renumbered(plane_pair_keys).pack(pair_keys),
        planes=plane_lists,
    )


def _build_index(
    batches: Iterator[pa.RecordBatch], tokenizers: BroadcastTokenizerPair
) -> Iterator[pa.RecordBatch]:
    tokenizer_pair = tokenizers.open()
    ids = pa.array(
        np.arange(max(map(len, tokenizer_pair.spellings))).repeat(len(_ID_SEPARATORS))
    ).cast(pa.string())
    id_strings = pc.binary_join_element_wise(
        ids, pa.array(_ID_SEPARATORS * (len(ids) // len(_ID_SEPARATORS))), ""
    )
    block, next_slot, parts = TaskContext.get().partitionId() << 32, 0, []
    for batch in slice_batches(batches, "text", SLICE_BYTES // 2):
        if (
            next_slot + len(batch) > BITMAP_BITS
            or sum(len(part.words) for part in parts) > BLOCK_WORDS
        ):
            yield from _merge_postings(block, parts)
            block, next_slot, parts = block + 1, 0, []
        alignment = Alignment(*tokenizer_pair.encode(batch["text"]))
        slots = np.arange(next_slot, next_slot + len(batch))
        next_slot, parts = next_slot + len(batch), parts + alignment.planes(slots)
        serialized_groups = alignment.spell_groups(id_strings)
        yield _build_index_batch(
            block,
            slot=slots,
            doc_id=batch["doc_id"],
            groups=serialized_groups,
            **alignment.sizes(),
        )
    yield from _merge_postings(block, parts)


def _score_block(postings: pa.Table) -> pa.Table:
    plane_lists = postings["planes"].combine_chunks()
    posting_indices = plane_lists.value_parent_indices().to_numpy()
    planes = SparseBitmaps.unpack(plane_lists.flatten())
    plane_bits = (
        np.arange(len(posting_indices))
        - lengths_to_offsets(plane_lists.value_lengths())[posting_indices]
    )
    n_best, count_sum = (
        planes.weigh(postings[name].to_numpy()[posting_indices] << plane_bits)
        for name in ("best", "links")
    )
    slots = np.flatnonzero(count_sum)
    block = np.full(len(slots), postings["block"][0].as_py())
    return pa.table(
        {
            "block": block,
            "slot": slots,
            "n_best": n_best[slots],
            "count_sum": count_sum[slots],
        }
    )


class PairIndex:
    """Inverted index of token pairs: ``postings``, plus ``documents`` with their sizes, ``groups``, block and slot.

    The serialized groups are several times as long as the document, so ``groups_as`` accepts a SQL expression over
    them to store instead.

    Every input row is indexed as a document, including duplicates and rows with a null id. A text has no tokens if it
    is null or empty, or does not round-trip byte for byte through both tokenizers. Long texts are aligned in full.
    Other columns are ignored, and empty input produces an empty index.
    """

    def __init__(
        self,
        docs: DataFrame,
        tokenizers: BroadcastTokenizerPair,
        groups_as: str = "groups",
    ):
        index_df = _texts(docs).mapInArrow(
            lambda batches: _build_index(batches, tokenizers),
            from_arrow_schema(_INDEX_SCHEMA),
        )
        materialized_df = materialize(index_df.withColumn("groups", expr(groups_as)))
        self.documents = materialized_df.where("slot IS NOT NULL").select(
            "block", *_DOCUMENT_FIELDS
        )
        self.postings = materialized_df.where("slot IS NULL").select(
            "block", *_POSTING_FIELDS
        )

    @cached_property
    def _counts(self) -> GroupLookup:
        plane_totals_sql = f"transform(planes, (plane, digit) -> shiftleft({popcount_sql('plane')}, digit))"
        link_count_sql = (
            f"sum(aggregate({plane_totals_sql}, 0L, (total, part) -> total + part))"
        )
        pairs_df = self.postings.groupBy("a", "b").agg(
            *named_exprs(
                n_documents=f"sum({popcount_sql('documents')})", links=link_count_sql
            )
        )
        # The window partition is bounded: each B id has at most one row per A id.
        return GroupLookup(
            pairs_df.select(
                "*", *named_exprs(is_best="links = max(links) OVER (PARTITION BY b)")
            ),
            ["a", "b"],
        )

    def pairs(self) -> DataFrame:
        """Return each linked ``(a, b)`` with ``n_documents``, ``links`` and ``is_best`` (most links for its ``b``)."""
        return self._counts.frame

    def scores(self) -> DataFrame:
        """Score each document: ``n_best`` counts its best-pair links; ``count_sum`` sums its links' corpus counts."""
        postings_df = self._counts.join_to(self.postings.drop("documents"), "block")
        by_block = postings_df.select(
            "block", "planes", "links", *named_exprs(best="bigint(is_best)")
        ).groupBy("block")
        scores_df = by_block.applyInArrow(
            _score_block, "block long, slot long, n_best long, count_sum long"
        )
        joined_df = self.documents.join(
            scores_df.hint("shuffle_hash"), ["block", "slot"], "left"
        )
        return joined_df.fillna(0, ["n_best", "count_sum"]).select(
            "doc_id", *_SIZE_COLUMNS, "n_best", "count_sum", "groups"
        )

    def documents_linking(self, condition: str) -> DataFrame:
        """Return the ``doc_id`` of each document with a link whose ``a`` and ``b`` satisfy the SQL condition."""

        def decode_slots(postings: pa.Table) -> pa.Table:
            bitmaps = SparseBitmaps.unpack(postings["documents"].combine_chunks())
            slots = np.flatnonzero(
                bitmaps.renumbered(bitmaps.numbers * 0).weigh(np.ones(1, np.int64))
            )
            return pa.table(
                {
                    "block": np.full(len(slots), postings["block"][0].as_py()),
                    "slot": slots,
                }
            )

        by_block = (
            self.postings.where(condition).select("block", "documents").groupBy("block")
        )
        matched_df = by_block.applyInArrow(decode_slots, "block long, slot long")
        return self.documents.join(matched_df, ["block", "slot"], "left_semi").select(
            "doc_id"
        )

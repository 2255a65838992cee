"""Store a corpus as token ids in ``doc_id`` order, using compressed, searchable wavelet matrices.

A store is a directory of ``shards/*.wvm`` files and a ``manifest`` table that lists them. Each task attempt writes
uniquely named files, and only those from the attempt Spark accepts are added to the manifest. Losing an executor
therefore leaves at most some orphaned files, and an interrupted write leaves the previous store intact.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from sectorflow.functions.expressions import named_exprs
from sectorflow.functions.workers import register_pickle_by_value
from sectorflow.llm.batches import (
    SLICE_BYTES,
    to_binary_array,
    lengths_to_offsets,
    resolve_filesystem,
    valid_utf8_sql,
    slice_batches,
)
from sectorflow.llm.offsets import with_offsets
from sectorflow.llm.tokenizing import BroadcastTokenizer
from sectorflow.llm.wavelet import Shard, WaveletMatrix
from sectorflow.operators.groups import get_shuffle_partitions
from sectorflow.sources.filesystem import Folder
from sectorflow.sources.scratch import materialize
from sectorflow.sources.store import SnapshotTable

register_pickle_by_value(__name__)

SHARD_TOKENS = 2**23
LOOKUPS_PER_BATCH = 2**16
_MANIFEST_SCHEMA = "file string, start long, n_tokens long, n_docs long, n_bytes long"


def _build_shards(
    batches: Iterable[pa.RecordBatch], tokenizer: BroadcastTokenizer, shard_tokens: int
) -> Iterator[Shard]:
    """Tokenize documents into shards, closing each shard after the document that reaches ``shard_tokens``."""
    pending: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []
    remaining = shard_tokens

    def flush_shard() -> Shard:
        doc_ids, lengths, ids = zip(*pending)
        pending.clear()
        ids = np.concatenate(ids)
        return Shard(
            pa.concat_arrays(doc_ids),
            lengths_to_offsets(np.concatenate(lengths)),
            WaveletMatrix.build(ids),
        )

    # Each distinct word is looked up once per slice, so larger slices mean fewer lookups.
    for batch in slice_batches(batches, "text", 2 * SLICE_BYTES):
        ids, offsets = tokenizer.encode(batch["text"])
        start = 0
        while start < len(batch):
            end = min(
                int(np.searchsorted(offsets, offsets[start] + remaining)), len(batch)
            )
            pending.append(
                (
                    batch["doc_id"][start:end],
                    np.diff(offsets[start : end + 1]),
                    ids[offsets[start] : offsets[end]],
                )
            )
            remaining = remaining - (offsets[end] - offsets[start])
            start = end
            if remaining <= 0:
                remaining = shard_tokens
                yield flush_shard()
    if pending:
        yield flush_shard()


class TokenStore:
    """A sharded token store at ``path``, which must be accessible to executors through ``pyarrow.fs``.

    Positions are zero-based token offsets into the whole corpus.
    """

    def __init__(self, spark: SparkSession, path: str):
        folder = Folder(spark, path)
        self.shards_uri = f"{folder.uri}/shards"
        self.manifest = SnapshotTable(spark, folder / "manifest", _MANIFEST_SCHEMA)

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int,
        shard_tokens: int = SHARD_TOKENS,
    ) -> DataFrame:
        """Overwrite the store with the tokenized documents, each followed by ``end_id``, and return the manifest.

        A null or empty text is stored as just ``end_id``, and documents are never split across shards. Every row is
        written: null ids sort first, and duplicate ids are ordered by text hash. Other columns are ignored, and empty
        input creates a store with no shards.
        """
        if not 0 < shard_tokens <= 2**31:
            raise ValueError("shard_tokens must be from 1 to 2 ** 31")
        tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_path, end_id)
        uri = self.shards_uri

        def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, shards_dir = resolve_filesystem(uri)
            fs.create_dir(shards_dir)
            partition_id = TaskContext.get().partitionId()
            attempt_id = uuid4().hex
            for shard_idx, shard in enumerate(
                _build_shards(batches, tokenizer, shard_tokens)
            ):
                filename = f"{partition_id:06d}-{shard_idx:04d}-{attempt_id}.wvm"
                content = shard.to_bytes()
                with fs.open_output_stream(f"{shards_dir}/{filename}") as stream:
                    stream.write(content)
                stats = {
                    "n_tokens": shard.tokens.length,
                    "n_docs": len(shard.doc_ids),
                    "n_bytes": len(content),
                }
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            "part": partition_id,
                            "number": shard_idx,
                            "file": filename,
                            **stats,
                        }
                    ]
                )

        texts = docs.select(*named_exprs(doc_id="bigint(doc_id)"), "text")
        sorted_docs = texts.orderBy(
            "doc_id", *named_exprs(tie="xxhash64(text)")
        ).select("doc_id", *named_exprs(text=valid_utf8_sql("text")))
        shard_entries = sorted_docs.mapInArrow(
            write_shards,
            "part long, number long, " + _MANIFEST_SCHEMA.replace("start long, ", ""),
        )
        return self.manifest.replace(
            with_offsets(
                materialize(shard_entries), ["part", "number"], "n_tokens", "start"
            )
        )

    def _scan(
        self,
        read_func: Callable[[Shard, int], Iterable[dict]],
        schema: str,
        predicate: str = "true",
    ) -> DataFrame:
        """Apply ``read_func`` to each shard that matches ``predicate``, passing the shard and its start position."""
        if not self.manifest.versions():
            raise FileNotFoundError(
                f"no finished manifest in {self.manifest.folder.path}"
            )
        uri = self.shards_uri

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, shards_dir = resolve_filesystem(uri)
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with fs.open_input_file(f"{shards_dir}/{entry['file']}") as stream:
                    shard = Shard.from_bytes(stream.read())
                yield from map(pa.record_batch, read_func(shard, entry["start"]))

        shard_entries = self.manifest.read().filter(predicate).select("file", "start")
        return shard_entries.repartition(
            get_shuffle_partitions(shard_entries)
        ).mapInArrow(read_shards, schema)

    def documents(self) -> DataFrame:
        """Return each document's ``start`` position, ``n_tokens``, and ``ids`` packed as little-endian uint32."""

        def read_documents(shard: Shard, shard_start: int) -> Iterator[dict]:
            ids = shard.tokens.decode()
            _, batch_starts = np.unique(
                shard.edges[:-1] * 4 // SLICE_BYTES, return_index=True
            )
            for start, end in zip(
                batch_starts, [*batch_starts[1:], len(shard.doc_ids)]
            ):
                offsets = shard.edges[start : end + 1]
                yield {
                    "doc_id": shard.doc_ids[start:end],
                    "start": shard_start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(
                        ids[offsets[0] : offsets[-1]].astype("<u4"),
                        offsets - offsets[0],
                    ),
                }

        return self._scan(
            read_documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return the ``token_id`` at each ``position`` in ``[start, end)``, reading only the overlapping shards."""

        def read_range(shard: Shard, shard_start: int) -> Iterator[dict]:
            stop = min(end, shard_start + shard.tokens.length)
            for batch_start in range(max(start, shard_start), stop, LOOKUPS_PER_BATCH):
                positions = np.arange(
                    batch_start, min(batch_start + LOOKUPS_PER_BATCH, stop)
                )
                yield {
                    "position": positions,
                    "token_id": shard.tokens.access(positions - shard_start),
                }

        return self._scan(
            read_range,
            "position long, token_id long",
            f"start < {end} AND start + n_tokens > {start}",
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return the number of ``occurrences`` of each of ``token_ids``, omitting tokens that never occur."""
        unique_ids = sorted(set(token_ids))

        def count_tokens(shard: Shard, _: int) -> Iterator[dict]:
            token_counts = [
                shard.tokens.rank(token_id, shard.tokens.length)
                for token_id in unique_ids
            ]
            yield {
                "token_id": np.array(unique_ids, np.int64),
                "found": np.array(token_counts, np.int64),
            }

        shard_counts = self._scan(count_tokens, "token_id long, found long").filter(
            "found > 0"
        )
        return shard_counts.groupBy("token_id").agg(
            *named_exprs(occurrences="sum(found)")
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return each ``position`` of the token, with its ``doc_id`` and its ``offset`` within that document."""

        def find_occurrences(shard: Shard, shard_start: int) -> Iterator[dict]:
            total = shard.tokens.rank(token_id, shard.tokens.length)
            for batch_start in range(0, total, LOOKUPS_PER_BATCH):
                positions = shard.tokens.select(
                    token_id,
                    np.arange(batch_start, min(batch_start + LOOKUPS_PER_BATCH, total)),
                )
                doc_idx = np.searchsorted(shard.edges, positions, "right") - 1
                yield {
                    "position": shard_start + positions,
                    "doc_id": shard.doc_ids.take(doc_idx),
                    "offset": positions - shard.edges[doc_idx],
                }

        return self._scan(find_occurrences, "position long, doc_id long, offset long")

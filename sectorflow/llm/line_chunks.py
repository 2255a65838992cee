"""Deduplicate runs of lines repeated across the corpus, such as licences, footers and quoted passages.

Texts are split by content-defined chunking: a rolling hash over the last few line hashes determines where a chunk ends.
Since boundaries depend only on those lines, a shared run is split identically in every document, regardless of its
offset. Chunks are counted by hash, candidate duplicates are compared byte for byte, and only the first occurrence is
kept. Lines at either end of a shared run are kept if their chunk also contains unique text.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from sectorflow.functions.expressions import named_exprs
from sectorflow.llm.batches import WORD_PATTERN
from sectorflow.llm.columns import PassthroughColumns, with_pushdown_barrier
from sectorflow.operators.groups import join_lookup
from sectorflow.sources.scratch import materialize

# This join key is never null, so rows with a null id still match.
_DOCUMENT_KEY_SQL = (
    "CAST(struct(doc_id, xxhash64(text)) AS STRUCT<doc_id BIGINT, version BIGINT>)"
)
_LINES_SQL = r"split(text, '\n')"


def split_line_chunks(
    docs: DataFrame, mean_lines: int = 3, window: int = 2
) -> DataFrame:
    """Split each ``document`` into chunks with a zero-based ``first`` line, ``lines`` count, ``weight`` and ``digest``.

    A chunk ends where the rolling hash of the last ``window`` lines is divisible by ``mean_lines``, or at the end of
    the text. Its weight is the number of its lines that contain a word.
    """
    hashed = docs.select(
        *named_exprs(document=_DOCUMENT_KEY_SQL, lines=_LINES_SQL)
    ).select(
        "document",
        *named_exprs(
            hashes="transform(lines, line -> xxhash64(line))",
            weights=f"transform(lines, line -> int(line RLIKE {WORD_PATTERN}))",
        ),
    )
    # Cyclic polynomial hash (buzhash): each line's hash is rotated by its distance from the current line.
    lagged_hashes = [f"coalesce(get(hashes, at - {lag}), 0L)" for lag in range(window)]
    rolling_hash = " ^ ".join(
        f"(shiftleft({line_hash}, {lag}) | shiftrightunsigned({line_hash}, {64 - lag}))"
        for lag, line_hash in enumerate(lagged_hashes)
    )
    chunk_ends = f"filter(sequence(0, size(hashes) - 1), at -> at = size(weights) - 1 OR pmod({rolling_hash}, {mean_lines}) = 0)"
    prev_end = "coalesce(get(lasts, at - 1), -1)"
    bounds = f"transform(lasts, (last, at) -> named_struct('first', {prev_end} + 1, 'lines', last - {prev_end}))"
    chunks = f"""transform({bounds}, chunk -> named_struct(
        'first', chunk.first,
        'lines', chunk.lines,
        'weight', aggregate(slice(weights, chunk.first + 1, chunk.lines), 0, (total, weight) -> total + weight),
        'digest', xxhash64(slice(hashes, chunk.first + 1, chunk.lines))))"""
    return hashed.withColumn("lasts", expr(chunk_ends)).selectExpr(
        "document", f"inline({chunks})"
    )


def _group_by_document(chunks: DataFrame) -> DataFrame:
    sorted_chunks_sql = "sort_array(collect_set(struct(first, lines, weight)))"
    # Use this narrow side as the build side of a hash join to avoid sorting the texts.
    return (
        chunks.groupBy("document")
        .agg(*named_exprs(chunks=sorted_chunks_sql))
        .hint("shuffle_hash")
    )


def find_repeated_chunks(docs: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return the chunks that exactly duplicate an earlier one, at a smaller ``doc_id`` or earlier in the same text."""
    duplicate_digests = (
        chunks.groupBy("digest").count().filter("count > 1").select("digest")
    )
    candidates = _group_by_document(join_lookup(chunks, duplicate_digests, ["digest"]))
    texts = docs.select("text", *named_exprs(document=_DOCUMENT_KEY_SQL))
    chunk_bodies_sql = r"""transform(chunks, chunk -> named_struct(
        'chunk', chunk, 'body', array_join(slice(all_lines, chunk.first + 1, chunk.lines), '\n')))"""
    # Not materialized, so that the removal step can reuse this join's shuffle of the texts.
    bodies = (
        join_lookup(texts, candidates, ["document"])
        .select("document", "chunks", *named_exprs(all_lines=_LINES_SQL))
        .selectExpr("document", f"inline({chunk_bodies_sql})")
        .select("body", *named_exprs(place="struct(document, chunk)"))
    )
    first_occurrences = bodies.groupBy("body").agg(*named_exprs(original="min(place)"))
    return (
        join_lookup(bodies, first_occurrences, ["body"])
        .filter("place > original")
        .select("place.document", "place.chunk.*")
    )


def remove_repeated_chunks(
    docs: DataFrame, mean_lines: int = 3, window: int = 2
) -> DataFrame:
    """Remove duplicate chunks from each row's ``text``, and add the counts ``removed_chunks`` and ``removed_lines``.

    A duplicate chunk is removed if its weight plus that of the adjacent duplicates is at least 2. Isolated lines of any
    length and blank lines are therefore kept, while an exact copy of a multi-line document becomes empty. Null and
    empty texts are unchanged, and long texts are processed in full. Rows with the same ``doc_id`` and ``text`` are
    treated as one document and get the same result; null ids sort first. Other columns are passed through unless their
    name collides with one of the two counts. Empty input produces empty output.
    """
    duplicates = find_repeated_chunks(
        docs, materialize(split_line_chunks(docs, mean_lines, window))
    )
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    keyed = passthrough.rows.withColumn("document", expr(_DOCUMENT_KEY_SQL)).drop(
        "doc_id"
    )
    with_duplicates = join_lookup(
        keyed, _group_by_document(duplicates), ["document"], "left"
    )
    prev_chunk = "get(chunks, at - 1)"
    next_chunk = "get(chunks, at + 1)"
    chunks_to_remove = f"""filter(coalesce(chunks, array()), (chunk, at) -> 2 <= chunk.weight
        + if({prev_chunk}.first + {prev_chunk}.lines = chunk.first, {prev_chunk}.weight, 0)
        + if(chunk.first + chunk.lines = {next_chunk}.first, {next_chunk}.weight, 0))"""
    segment_start = "coalesce(get(cuts, at - 1).first + get(cuts, at - 1).lines, 0)"
    segment_lines = f"slice(all_lines, {segment_start} + 1, coalesce(get(cuts, at).first, size(all_lines)) - {segment_start})"
    remaining_text = rf"array_join(flatten(transform(sequence(0, size(cuts)), at -> {segment_lines})), '\n')"
    deduplicated = with_duplicates.select(
        "*",
        *named_exprs(
            cuts=chunks_to_remove, all_lines=f"if(chunks IS NULL, NULL, {_LINES_SQL})"
        ),
    ).withColumns(
        {
            "text": expr(f"if(all_lines IS NULL, text, {remaining_text})"),
            "doc_id": col("document.doc_id"),
        }
    )
    removed_lines = "aggregate(cuts, 0L, (total, chunk) -> total + chunk.lines)"
    return with_pushdown_barrier(
        passthrough.restore(
            deduplicated,
            removed_chunks="bigint(size(cuts))",
            removed_lines=removed_lines,
        )
    )

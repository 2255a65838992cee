"""Tests for content-defined line chunking and chunk deduplication."""

import re
from collections import defaultdict
from random import Random

from sectorflow.llm.line_chunks import (
    split_line_chunks,
    remove_repeated_chunks,
    find_repeated_chunks,
)
from tests.compare import assert_same_rows, get_executed_plan, collect_rows, settings
from tests.llm import plain
from tests.llm.corpus import documents, prose, with_conflicting_columns


def lines(rng, count):
    return [prose(rng, 8) for _ in range(count)]


def collect_chunks(docs):
    texts = dict(collect_rows(docs, "doc_id", "text"))
    chunks_by_doc = defaultdict(list)
    for doc_id, start, count in sorted(
        collect_rows(split_line_chunks(docs), "document.doc_id", "first", "lines")
    ):
        chunks_by_doc[doc_id].append(
            tuple(texts[doc_id].split("\n")[start : start + count])
        )
    return chunks_by_doc


def test_prepending_lines_changes_only_leading_chunk_boundaries(spark):
    rng = Random(1)
    shared_lines = lines(rng, 600)
    chunks_by_doc = collect_chunks(
        documents(
            spark, [(i, "\n".join(lines(rng, i) + shared_lines)) for i in range(5)]
        )
    )
    assert [
        line for chunk in chunks_by_doc[0] for line in chunk
    ] == shared_lines and 160 < len(chunks_by_doc[0]) < 240
    assert all(
        chunks[-len(chunks_by_doc[0]) + 2 :] == chunks_by_doc[0][2:]
        for chunks in chunks_by_doc.values()
    )


def test_deduplication_matches_sequential_reference(spark):
    rng = Random(2)
    blocks = [
        *(lines(rng, rng.randint(1, 12)) for _ in range(12)),
        [""],
        ["", " ", ""],
        [prose(rng, 60)],
    ]
    texts = [
        sum((rng.choice(blocks) + lines(rng, rng.randrange(3)) for _ in range(4)), [])
        for _ in range(80)
    ]
    rows = list(enumerate("\n".join(text) for text in [*texts, lines(rng, 5000) * 2]))
    result = remove_repeated_chunks(documents(spark, rows))
    expected = plain.deduplicate_lines(rows)
    assert_same_rows(result.select("doc_id", "text", "removed_lines"), expected)
    assert sum(removed > 0 for _, _, removed in expected) > 60 and not re.search(
        "Python|Pandas|Arrow", get_executed_plan(result)
    )


def test_removes_duplicate_text_but_keeps_single_lines_of_any_length(spark):
    rng = Random(3)
    article = "\n".join(lines(rng, 9))
    passage = prose(rng, 51)
    shorter_passage = prose(rng, 50)
    cases = [
        (None, article, article),
        (1, article, ""),
        (2, f"a\n{passage}\nb", f"a\n{passage}\nb"),
        (2, f"a\n{passage}\nb", f"a\n{passage}\nb"),
        (3, f"c\n{passage}\nd\n", f"c\n{passage}\nd\n"),
        (4, shorter_passage, shorter_passage),
        (5, shorter_passage, shorter_passage),
        *(
            (6 + i, text, text)
            for i, text in enumerate([None, None, "", "", "\n\n\n", "\n\n\n"])
        ),
    ]
    docs = with_conflicting_columns(
        documents(spark, [case[:2] for case in cases]),
        "document",
        "chunks",
        "cuts",
        "removed_lines",
    )
    result = remove_repeated_chunks(docs)
    assert_same_rows(
        result.select("doc_id", "text", "cuts"),
        [(doc_id, text, "mine") for doc_id, _, text in cases],
    )
    assert dict(result.dtypes)["removed_lines"] == "bigint"


def test_chunk_hash_collisions_are_not_treated_as_duplicates(spark):
    docs = documents(spark, [(1, "one"), (2, "One"), (3, "one")])
    colliding_df = split_line_chunks(docs).selectExpr(
        "document", "first", "lines", "weight", "0L AS digest"
    )
    assert collect_rows(
        find_repeated_chunks(docs, colliding_df), "document.doc_id"
    ) == [(3,)]


def test_text_is_shuffled_only_once(spark, sample_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        result = remove_repeated_chunks(
            spark.read.parquet(f"{sample_dir}/documents.parquet").select(
                "doc_id", "text"
            )
        )
        result.toArrow()
    assert (
        len(
            re.findall(
                r"FileScan parquet \[doc_id",
                get_executed_plan(result).partition("Initial Plan")[0],
            )
        )
        == 1
    )

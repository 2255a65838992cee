"""Tests for the commands that query a stored quality ledger and stored token shards."""

from random import Random

import pyarrow.parquet as pq
import pytest

from sectorflow.llm import inspection, jobs
from sectorflow.llm.__main__ import main
from tests.compare import assert_same_rows, collect_rows
from tests.llm import plain
from tests.llm.corpus import documents, prose

ROWS = [(1, prose(Random(1), 80)), (2, "the cat and the dog"), (3, None)]


@pytest.fixture
def corpus_dir(spark, data_dir):
    documents(spark, ROWS).write.parquet(f"{data_dir}/documents.parquet")
    return str(data_dir)


def test_rule_ablation_and_policy_changes_use_stored_ledger(
    spark, corpus_dir, out_dir, tmp_path
):
    jobs.quality_ledger(spark, corpus_dir, out_dir)
    assert (
        main(
            [
                "rule_ablation",
                str(out_dir),
                "--policy",
                "base",
                "--save",
                str(tmp_path / "saved"),
            ]
        )
        == 0
    )
    regained_by_rule = {
        row["rule"]: row["regained_docs"]
        for row in pq.read_table(tmp_path / "saved").to_pylist()
    }
    assert regained_by_rule.pop("too_few_words") == 2 and not any(
        regained_by_rule.values()
    )
    changes = inspection.policy_changes(spark, out_dir, old="base", new="base")
    assert_same_rows(changes, [(True, True, 1, 80), (False, False, 2, 5)])
    with pytest.raises(ValueError, match="standard"):
        inspection.rule_ablation(spark, out_dir, "lenient")


def test_token_counts_and_occurrences_use_stored_shards(spark, corpus_dir, out_dir):
    jobs.token_shards(spark, corpus_dir, out_dir)
    token_id, _ = plain.encode_text("word_bpe_49k.json", "the", end_id=1)
    assert_same_rows(
        inspection.token_counts(spark, out_dir, f"1,{token_id}"),
        [(1, 3), (token_id, 2)],
    )
    assert sorted(
        collect_rows(
            inspection.token_occurrences(spark, out_dir, token_id), "doc_id", "offset"
        )
    ) == [(2, 0), (2, 3)]

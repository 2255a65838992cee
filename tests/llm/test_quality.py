"""Tests for the quality metrics ledger, filter policies and rule ablations."""

import re
from collections import Counter
from dataclasses import replace
from functools import reduce
from operator import and_, or_
from random import Random

from sectorflow.llm import quality
from tests.compare import assert_same_rows, get_executed_plan, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    table,
    with_conflicting_columns,
)
from tests.llm.plain import compute_quality_metrics


def test_quality_metrics_match_reference(spark):
    rng = Random(1)
    fragments = ["a ", "b ", "a\n", "A\t", "#", "\n", " \n", "é😀 "]
    texts = [*EDGE_CASE_TEXTS, "a " * 5, "a " * 6, prose(rng, 30_000) * 2]
    texts += [
        "".join(rng.choices(fragments[: rng.randint(2, 8)], k=rng.randrange(60)))
        for _ in range(300)
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3])]
    metrics_df = quality.build_ledger(
        with_conflicting_columns(
            documents(spark, rows), "words", "n_words", "failed_bits"
        )
    )
    actual = collect_rows(
        metrics_df,
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert_same_rows(
        actual, [(doc_id, *compute_quality_metrics(text)) for doc_id, text in rows]
    )


def test_ngram_hash_collisions_are_not_treated_as_duplicates(spark, monkeypatch):
    monkeypatch.setattr(quality, "PLACE_BITS", 62)
    text = prose(Random(4), 200)
    rows = list(enumerate([text, f"{text} {' '.join(text.split()[20:27])}"]))
    assert_same_rows(
        quality.build_ledger(documents(spark, rows)).select("doc_id", "n_repeat_words"),
        [(0, 0), (1, 14)],
    )


def test_each_quality_defect_fails_expected_rules(spark):
    # Each synthetic low-quality text has a single defect.
    words = prose(Random(2), 50).split()
    cases = {
        " ".join(words): ([], True),
        " ".join(words[:10]): ([], True),
        " ".join(words[:9]): (["too_few_words"], False),
        " ".join(words[:45] + words[:5]): ([], True),
        " ".join(words[:44] + words[:5]): (["repeated_windows"], False),
        "| ".join(words): (["symbols"], False),
        " ".join(words).upper(): (["capitals"], False),
        " ".join(f"{word} {word}" for word in words): (["stutter"], False),
        " ".join(words) + "\nend\nend\nend": (["repeated_lines"], True),
        " ".join(f"{word}{10**12}" for word in words): (
            ["word_length", "few_letters"],
            False,
        ),
        " ".join(words) + " Idiot!": (["insults"], True),
    }
    result = quality.apply_policy(
        quality.build_ledger(documents(spark, enumerate(cases)))
    ).orderBy("doc_id")
    assert collect_rows(result, "failed_rules", "kept") == list(cases.values())


def keeps(policy, failed_bits):
    failed_rules = {
        rule for bit, rule in enumerate(quality.RULES) if failed_bits >> bit & 1
    }
    return (
        not failed_rules & set(policy.fatal)
        and len(failed_rules & set(policy.minor)) <= policy.tolerated
    )


def test_ablations_match_policy_with_each_rule_removed(spark):
    rng, policy = Random(3), quality.STANDARD_POLICY
    masks = [rng.getrandbits(9) & rng.getrandbits(9) for _ in range(500)]
    metrics_df = table(
        spark, "failed_bits long, n_words long", [(mask, 2) for mask in masks]
    )
    expected = []
    for bit, rule in enumerate(quality.RULES):
        ablated_policy = replace(
            policy,
            fatal=tuple(set(policy.fatal) - {rule}),
            minor=tuple(set(policy.minor) - {rule}),
        )
        n_recovered = sum(
            keeps(ablated_policy, mask) - keeps(policy, mask) for mask in masks
        )
        other_failures = [mask ^ 1 << bit for mask in masks if mask >> bit & 1]
        counts = (
            len(other_failures),
            other_failures.count(0),
            n_recovered,
            2 * n_recovered,
        )
        expected.append(
            (
                rule,
                bit,
                *counts,
                reduce(and_, other_failures),
                reduce(or_, other_failures),
            )
        )
    assert_same_rows(quality.ablate_rules(metrics_df), expected)
    decision_counts = Counter(
        (keeps(policy, mask), keeps(quality.POLICIES[3], mask)) for mask in masks
    )
    comparison_df = quality.compare_policies(metrics_df, policy, quality.POLICIES[3])
    assert_same_rows(
        comparison_df,
        [
            (*decisions, n_docs, 2 * n_docs)
            for decisions, n_docs in decision_counts.items()
        ],
    )


def test_ledger_plan_splits_text_once_without_shuffles_or_python_udfs(
    spark, sample_dir
):
    metrics_df = quality.build_ledger(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    plan = get_executed_plan(quality.apply_policy(metrics_df).where("kept"))
    assert not re.search("Exchange|Python|Pandas|Arrow", plan)
    assert len(re.findall(r"regexp_extract_all\([^()]*\[\^\\x20", plan)) == 1

"""Rule-based quality filtering: text metrics are computed once, and policies are evaluated on a bitmask.

The ledger has one narrow row per document, with its metrics and one bit per failed rule. A policy defines which
failures reject a document. Applying a different policy, comparing two, or ablating rules never rescans the text.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from sectorflow.functions.expressions import array_literal_sql, named_exprs
from sectorflow.llm.batches import WORD_PATTERN
from sectorflow.llm.columns import with_pushdown_barrier

REPEAT_WINDOW = 5
# Enough bits to hold any array index.
PLACE_BITS = 31
# Common English terms of abuse.
INSULTS = (
    "idiot",
    "imbecile",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "stupid",
    "worthless",
)

# Failure condition for each rule. A rule's position is its bit index, so append new rules to keep stored ledgers valid.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "symbols": "100 * n_symbols > 25 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "capitals": "100 * n_capitals > 40 * word_chars",
    "stutter": "100 * n_stutters > 30 * n_words",
    "word_length": "word_chars NOT BETWEEN 2 * n_words AND 12 * n_words",
    "few_letters": "100 * n_non_letters > 40 * word_chars",
    "insults": "n_insults > 0",
}


def rules_to_mask(rules: Iterable[str]) -> int:
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class Policy:
    """Rejects a document that fails any ``fatal`` rule or more than ``tolerated`` of the ``minor`` rules."""

    version: int
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, mask_sql: str = "failed_bits") -> str:
        """Return a SQL predicate that is true if the policy keeps a document with the given failure bitmask."""
        fatal_bits, minor_bits = (
            f"({mask_sql}) & {rules_to_mask(rules)}L"
            for rules in (self.fatal, self.minor)
        )
        return f"(({fatal_bits}) = 0 AND bit_count({minor_bits}) <= {self.tolerated})"


BASE_POLICY = Policy(1, ("too_few_words", "repeated_windows"))
STANDARD_POLICY = Policy(
    2,
    (*BASE_POLICY.fatal, "symbols", "capitals", "stutter"),
    ("repeated_lines", "word_length", "few_letters"),
    tolerated=1,
)
STRICT_POLICY = Policy(3, tuple(RULES))
POLICIES = {
    policy.version: policy for policy in (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)
}


def _with_repeat_starts(split: DataFrame) -> DataFrame:
    """Add ``starts``: the ascending indices in ``words`` of the n-grams that occur more than once.

    Sorting makes equal n-grams adjacent. Each is sorted as a single long, with its hash in the high bits and its index
    in the low bits. Only the few with a duplicate hash are then built as strings and compared.
    """
    shifted_hashes_sql = " ^ ".join(
        f"shiftleft(hashes[at + {offset}], {7 * offset})"
        for offset in range(1, REPEAT_WINDOW)
    )
    column_exprs = {
        "hashes": "transform(words, word -> xxhash64(word))",
        # Spark only sorts numbers without boxing if the element type is non-nullable.
        "keys": f"""sort_array(transform(slice(hashes, 1, greatest(size(hashes) - {REPEAT_WINDOW - 1}, 0)),
            (first, at) -> coalesce(((first ^ {shifted_hashes_sql}) & {-(2**PLACE_BITS)}L) | at, 0L)))""",
        "suspects": f"""transform(
            filter(keys, (key, at) -> (key ^ get(keys, at - 1)) >>> {PLACE_BITS} = 0
                OR (key ^ get(keys, at + 1)) >>> {PLACE_BITS} = 0),
            key -> int(key & {2**PLACE_BITS - 1}L))""",
        "ranked": f"""sort_array(transform(suspects,
            at -> named_struct('phrase', concat_ws(' ', slice(words, at + 1, {REPEAT_WINDOW})), 'at', at)))""",
        "starts": """sort_array(filter(ranked, (one, at) ->
            one.phrase = get(ranked, at - 1).phrase OR one.phrase = get(ranked, at + 1).phrase).at)""",
    }
    for name, sql in column_exprs.items():
        split = split.withColumn(name, expr(sql))
    return split


def _compute_metrics(docs: DataFrame) -> DataFrame:
    # Every array read by a lambda is referenced at least twice, so Catalyst does not inline and recompute it there.
    tokenized = docs.select("doc_id", *named_exprs(text="coalesce(text, '')")).select(
        "*",
        *named_exprs(
            words=f"regexp_extract_all(text, {WORD_PATTERN}, 0)",
            lines=rf"filter(split(text, '\n'), line -> line RLIKE {WORD_PATTERN})",
        ),
    )
    metric_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"""aggregate(
            transform(starts, (start, at) -> least(start - get(starts, at - 1), {REPEAT_WINDOW})),
            0, (total, added) -> total + added)""",
        "n_lines": "size(lines)",
        "n_capitals": r"regexp_count(text, r'\p{Lu}')",
        "n_non_letters": r"regexp_count(text, r'[^\p{L}\p{M}\s]')",
        "n_stutters": "size(filter(words, (word, at) -> word = get(words, at - 1)))",
        "n_insults": f"size(filter(words, word -> lower(rtrim('.,;:!?', word)) IN {INSULTS}))",
    }
    metric_cols = named_exprs(
        **{name: f"bigint({sql})" for name, sql in metric_exprs.items()}
    )
    return _with_repeat_starts(tokenized).select("doc_id", *metric_cols)


def with_failed_bits(metrics: DataFrame) -> DataFrame:
    """Compute ``failed_bits`` from the metrics. This can also backfill a stored ledger after rules are added."""
    mask_sql = " | ".join(
        f"if({condition}, {rules_to_mask([rule])}L, 0L)"
        for rule, condition in RULES.items()
    )
    return metrics.withColumn("failed_bits", expr(mask_sql))


def build_ledger(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the metrics and ``failed_bits`` for every row, in a single scan with no shuffle.

    Words are split on ASCII whitespace. ``n_lines`` counts lines containing a word, ``n_dup_lines`` those that
    duplicate an earlier line, ``n_repeat_words`` the words covered by repeated 5-grams, and ``n_stutters`` the words
    equal to the previous word. Null text is treated as empty: all metrics are 0 and it fails ``too_few_words``. Rows are
    evaluated independently, even if their id is null or duplicated. Other columns are ignored.
    """
    return with_failed_bits(with_pushdown_barrier(_compute_metrics(docs)))


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add the ``kept`` flag, the ``policy_version`` and the names of the ``failed_rules`` to the ledger."""
    failed_rules_sql = f"filter({array_literal_sql(RULES)}, (rule, bit) -> bit_get(failed_bits, bit) = 1)"
    policy_cols = {
        "kept": expr(policy.keeps()),
        "policy_version": lit(policy.version),
        "failed_rules": expr(failed_rules_sql),
    }
    return ledger.withColumns(policy_cols)


def _aggregate_by_mask(ledger: DataFrame) -> DataFrame:
    """Count documents and words per combination of failed rules, so the output size is bounded for any corpus."""
    return ledger.groupBy("failed_bits").agg(
        *named_exprs(docs="count(1)", words="sum(n_words)")
    )


def ablate_rules(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Report the impact of each rule under a policy. An empty ledger produces no rows.

    ``failed_docs`` counts documents that fail the rule, and ``sole_docs`` those that fail no other. ``regained_docs``
    and ``regained_words`` count what the policy would additionally keep without it. ``implied_bits`` marks the other
    rules failed by all documents that fail this one, and ``shared_bits`` those failed by at least one.
    """
    per_rule = _aggregate_by_mask(ledger).selectExpr(
        "*", f"posexplode({array_literal_sql(RULES)}) AS (bit, rule)"
    )
    other_bits = "failed_bits & ~shiftleft(1L, bit)"
    fails_rule = "bit_get(failed_bits, bit) = 1"
    is_regained = f"{policy.keeps(other_bits)} AND NOT {policy.keeps()}"
    return per_rule.groupBy("rule", "bit").agg(
        *named_exprs(
            failed_docs=f"sum(if({fails_rule}, docs, 0))",
            sole_docs="sum(if(failed_bits = shiftleft(1L, bit), docs, 0))",
            regained_docs=f"sum(if({is_regained}, docs, 0))",
            regained_words=f"sum(if({is_regained}, words, 0))",
            implied_bits=f"coalesce(bit_and({other_bits}) FILTER (WHERE {fails_rule}), 0)",
            shared_bits=f"coalesce(bit_or({other_bits}) FILTER (WHERE {fails_rule}), 0)",
        )
    )


def compare_policies(ledger: DataFrame, old: Policy, new: Policy) -> DataFrame:
    """Count ``docs`` and ``words`` for each observed combination of ``kept_before`` and ``kept_after``."""
    kept_flags = named_exprs(kept_before=old.keeps(), kept_after=new.keeps())
    return (
        _aggregate_by_mask(ledger)
        .groupBy(*kept_flags)
        .agg(*named_exprs(docs="sum(docs)", words="sum(words)"))
    )

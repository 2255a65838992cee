"""Temperature-based resampling: each source is weighted by a power of its token share.

An exponent of 1 preserves the shares and an exponent of 0 makes them uniform. Bisection finds the largest exponent
whose weights reach the target entropy or, failing that, the smallest that keeps every source within the epoch limit.
A source's budget is its weight times the total number of tokens to sample. Its documents are hashed into blocks, and
each epoch reads the blocks in a new permutation. The final epoch stops at the document that exhausts the budget.

Only a few numeric columns per document are shuffled. The texts are filtered using per-source statistics derived from
those columns.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr, greatest, lit

from sectorflow.functions.expressions import named_exprs
from sectorflow.llm.batches import WORD_PATTERN, valid_utf8_sql, slice_batches
from sectorflow.llm.columns import PassthroughColumns
from sectorflow.llm.offsets import with_offsets
from sectorflow.llm.tokenizing import BroadcastTokenizer
from sectorflow.operators.groups import GroupLookup
from sectorflow.sources.scratch import materialize

# Word count plus one end-of-text token.
WORD_TOKEN_COUNT_SQL = f"regexp_count(coalesce(text, ''), {WORD_PATTERN}) + 1"
BISECTION_STEPS = 50


@dataclass(frozen=True)
class MixtureTarget:
    """Mixture constraints: ``entropy`` is relative to uniform weights, and ``budget`` to the corpus token count."""

    entropy: float = 0.95
    max_epochs: float = 4.0
    budget: float = 1.0

    def __post_init__(self):
        if not 0 <= self.entropy <= 1 or not 0 < self.budget <= self.max_epochs:
            raise ValueError(
                "the entropy must be from 0 to 1, and the budget above 0 and within max_epochs"
            )


def count_model_tokens(spark: SparkSession, tokenizer_path: str) -> Column:
    """Count the tokens in the full ``text``, plus one end-of-text token. Null text is treated as empty."""
    tokenizer = BroadcastTokenizer(spark, tokenizer_path, end_id=0)

    @arrow_udf("long")
    def count_tokens(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})], "text")
        counts = [np.diff(tokenizer.encode(batch["text"])[1]) for batch in batches]
        return pa.chunked_array(counts, pa.int64()).combine_chunks()

    return count_tokens(expr(valid_utf8_sql("text")))


def _bisect(
    predicate: Callable[[float], bool], feasible: float, target: float
) -> float:
    """Return the value closest to ``target`` that satisfies a monotonic predicate, which must hold at ``feasible``."""
    if predicate(target):
        return target
    for _ in range(BISECTION_STEPS):
        midpoint = (feasible + target) / 2
        feasible, target = (
            (midpoint, target) if predicate(midpoint) else (feasible, midpoint)
        )
    return feasible


def solve_exponent(
    sizes: np.ndarray, source_counts: np.ndarray, target: MixtureTarget
) -> float:
    """Solve for the sampling exponent, given that ``source_counts[i]`` sources have ``sizes[i]`` tokens each."""
    shares = sizes / (sizes @ source_counts)

    def compute_weights(exponent: float) -> np.ndarray:
        return shares**exponent / (shares**exponent @ source_counts)

    def meets_entropy_target(exponent: float) -> bool:
        entropy = (
            -(compute_weights(exponent) * np.log(compute_weights(exponent)))
            @ source_counts
        )
        return entropy >= target.entropy * np.log(source_counts.sum()) - 1e-12

    def is_within_max_epochs(exponent: float) -> bool:
        return (
            target.budget * (compute_weights(exponent) / shares).max()
            <= target.max_epochs
        )

    return max(
        _bisect(meets_entropy_target, 0.0, 1.0), _bisect(is_within_max_epochs, 1.0, 0.0)
    )


class Mixture:
    """Sampling plan for a corpus.

    ``tokens`` gives each row's token count, as SQL or from ``count_model_tokens``, and is clamped to at least 1.

    Rows with a null ``source`` form their own source. Null or empty texts are sampled like any other. Long texts are
    never truncated, so a source may miss its budget by half a document. Rows with the same ``source``, ``doc_id`` and
    ``text``, nulls included, are sampled together. Empty input produces empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        target: MixtureTarget = MixtureTarget(),
        tokens: str | Column = WORD_TOKEN_COUNT_SQL,
        block_tokens: int = 2**16,
        seed: int = 0,
    ):
        self.seed = seed
        self._carried = PassthroughColumns(docs, "doc_id", "text", "source")
        self._keys = named_exprs(
            source_key="xxhash64(source, source IS NULL)",
            doc_key=f"xxhash64(doc_id, text, {seed})",
        )
        token_count = greatest(
            expr(tokens) if isinstance(tokens, str) else tokens, lit(1)
        ).cast("long")
        doc_sizes = materialize(
            docs.select("source", *self._keys, token_count.alias("tokens"))
        )
        source_sizes = materialize(
            doc_sizes.groupBy("source_key", "source").agg(
                *named_exprs(available="sum(tokens)")
            )
        )
        budgets = GroupLookup(
            self._budgets(source_sizes, target, block_tokens), ["source_key"]
        )
        self._facts = GroupLookup(
            budgets.frame.join(self._stops(doc_sizes, budgets), "source_key", "left"),
            ["source_key"],
        )

    @staticmethod
    def _budgets(
        source_sizes: DataFrame, target: MixtureTarget, block_tokens: int
    ) -> DataFrame:
        # Safe to collect: n tokens allow fewer than sqrt(2 n) distinct sizes, regardless of the number of sources.
        histogram = (
            source_sizes.groupBy("available").count().toArrow().sort_by("available")
        )
        sizes, counts = (
            column.to_numpy().astype(float) for column in histogram.columns
        )
        exponent = solve_exponent(sizes, counts, target) if len(sizes) else 1.0
        normalizer = float(sizes**exponent @ counts)
        total_budget = target.budget * float(sizes @ counts)
        weighted = with_offsets(
            source_sizes, ["source_key"], "available", "source_start"
        ).select(
            "*",
            *named_exprs(
                exponent=f"{exponent!r}D",
                weight=f"pow(available, {exponent!r}D) / {normalizer!r}D",
            ),
        )
        budget_sql = f"least(bigint(round(weight * {total_budget!r}D)), floor(available * {float(target.max_epochs)!r}D))"
        budgets = weighted.select(
            "*",
            *named_exprs(
                budget=budget_sql, blocks=f"(available - 1) DIV {block_tokens} + 1"
            ),
        )
        return budgets.withColumn(
            "whole_epochs", expr("budget DIV available")
        ).withColumnRenamed("source", "name")

    def _block_rank(self, epoch_sql: str) -> str:
        """Return a SQL sort key that permutes a source's blocks differently in each epoch."""
        return f"xxhash64(source_key, {epoch_sql}, pmod(doc_key, blocks), {self.seed})"

    def _stops(self, doc_sizes: DataFrame, budgets: GroupLookup) -> DataFrame:
        """Find the ``last`` document in each source's partial epoch, and the token count up to and including it."""
        ranked = budgets.join_to(doc_sizes, "doc_key").select(
            "source_key",
            "doc_key",
            "tokens",
            *named_exprs(
                block_rank=self._block_rank("whole_epochs"),
                stop="source_start + budget % available",
            ),
        )
        doc_offsets = with_offsets(
            materialize(ranked),
            ["source_key", "block_rank", "doc_key"],
            "tokens",
            "before",
        )
        within_budget = doc_offsets.filter("2 * before + tokens <= 2 * stop").groupBy(
            "source_key"
        )
        return within_budget.agg(
            *named_exprs(last="max(array(block_rank, doc_key))", rest="sum(tokens)")
        )

    def report(self) -> DataFrame:
        """Summarize each ``source``: ``available`` tokens, ``exponent``, ``weight``, ``budget`` and tokens ``drawn``."""
        drawn_sql = "whole_epochs * available + coalesce(rest, 0) AS drawn"
        return self._facts.frame.selectExpr(
            "name AS source", "available", "exponent", "weight", "budget", drawn_sql
        )

    def _draws(self) -> DataFrame:
        joined = self._facts.join_to(
            self._carried.rows.select("*", *self._keys), "doc_key"
        )
        epochs_sql = f"whole_epochs + if(array({self._block_rank('whole_epochs')}, doc_key) <= last, 1, 0)"
        return joined.withColumn(
            "epoch",
            expr(f"explode(slice(sequence(0L, {epochs_sql}), 1, int({epochs_sql})))"),
        )

    def rows(self) -> DataFrame:
        """Return the input rows unchanged, each repeated as many times as it is sampled."""
        return self._carried.restore(self._draws())

    def schedule(self) -> DataFrame:
        """Return the sampled rows with ``epoch``, ``block``, ``source_weight`` and ``progress`` columns.

        These replace any input columns of the same name. ``progress`` runs from 0 to 1 across each source's blocks, so
        sorting by it interleaves the sources evenly.
        """
        fraction_template = "((double({}) / 9223372036854775808D + 1) / 2)"
        block_fraction = fraction_template.format(self._block_rank("epoch"))
        last_fraction = fraction_template.format("last[0]")
        return self._carried.restore(
            self._draws(),
            epoch="epoch",
            block="pmod(doc_key, blocks)",
            source_weight="weight",
            progress=f"(epoch + {block_fraction}) / (whole_epochs + coalesce({last_fraction}, 0))",
        )

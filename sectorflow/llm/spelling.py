"""Group spelling variants in a corpus by mapping each word to a much more frequent word at edit distance 1.

Near pairs are those accepted by the composition of an acceptor, a one-edit transducer and the same acceptor (see
``automata``). No single machine holds the acceptor for the full vocabulary. Before the edit, the composition advances
both acceptors in lockstep, so it can start from the state reached by a prefix (``head``), and each such initial state
forms its own partition. An edit within the prefix leaves the suffix (``tail``) unchanged and is found in that suffix's
partition. Oversized partitions are split recursively, and each task composes all its assigned partitions at once.
"""

import string
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sectorflow.functions.expressions import named_exprs
from sectorflow.functions.workers import register_pickle_by_value
from sectorflow.llm.automata import Acceptor, find_one_edit_pairs
from sectorflow.operators.groups import join_lookup, get_shuffle_partitions
from sectorflow.sources.scratch import materialize, materialize_and_measure

register_pickle_by_value(__name__)

# ASCII letters and the upper quarter of Latin-1.
LETTER_PATTERN = r"[A-Za-z\u00C0-\u00FF]"
MIN_LENGTH, MIN_COUNT = 5, 3
MAX_WORDS_PER_TASK = 40_000
_PARTITION_KEYS = ["head", "tail"]


def extract_words(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return a ``doc_id`` and ``word`` row for each maximal run of at least ``min_length`` letters, lowercasing A-Z.

    Null or empty texts produce no rows, long texts are not truncated, and duplicate rows are all processed. Other
    columns are ignored.
    """
    words = docs.selectExpr(
        "doc_id",
        f"explode(regexp_extract_all(text, r'{LETTER_PATTERN}{{{min_length},}}+', 0)) AS word",
    )
    # translate() is slow, so use it only where lower() could also change non-ASCII letters.
    lowercase_sql = f"""CASE WHEN octet_length(word) = length(word) THEN lower(word)
        WHEN word RLIKE '[A-Z]' THEN translate(word, '{string.ascii_uppercase}', '{string.ascii_lowercase}')
        ELSE word END"""
    return words.withColumn("word", expr(lowercase_sql))


def build_vocabulary(
    words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return each distinct ``word`` that meets ``min_length`` and ``min_count``, with its occurrence count ``n``."""
    # A single predicate on the count prevents pushdown below the aggregation, so each word's length is checked once.
    word_counts = words.groupBy("word").agg(*named_exprs(n="count(1)"))
    return word_counts.filter(
        f"if(n >= {min_count}, length(word), NULL) >= {min_length}"
    )


def _split_partitions(entries: DataFrame) -> DataFrame:
    """Assign each ``middle`` to the partitions that cover an edit after, or within, its first ``step`` letters.

    For an edit within them, it is emitted with ``step`` letters as the longer or equal-length word of a pair, and with
    one letter fewer as the shorter word.
    """
    is_long_enough = "length(middle) >= step"
    entry_sql = "named_struct('head', {}, 'middle', {}, 'tail', {})"
    prefix_entry = entry_sql.format(
        "head || left(middle, step)", "substr(middle, step + 1)", "tail"
    )
    longer_entry = entry_sql.format(
        "head", "left(middle, step)", "substr(middle, step + 1) || tail"
    )
    shorter_entry = entry_sql.format(
        "head", "left(middle, step - 1)", "substr(middle, step) || tail"
    )
    return entries.selectExpr(
        "n",
        f"inline(if({is_long_enough}, array({prefix_entry}, {longer_entry}, {shorter_entry}), array({longer_entry})))",
    )


def partition_words(
    words: DataFrame, max_words_per_task: int = MAX_WORDS_PER_TASK
) -> DataFrame:
    """Split words into ``head``, ``middle`` and ``tail`` so that every near pair shares a (head, tail) partition.

    A partition has at most ``max_words_per_task`` middles, unless they are single letters. The step doubles on each
    iteration, so even long common prefixes need few iterations.
    """
    oversized = words.select(
        "n", *named_exprs(head="''", middle="word", tail="''", step="2")
    )
    completed = []
    for exponent in count(2):
        entries = _split_partitions(oversized)
        partition_sizes = entries.groupBy(*_PARTITION_KEYS).agg(
            *named_exprs(size="count(1)", longest="max(length(middle))")
        )
        step_cols = named_exprs(
            step=f"if(size > {max_words_per_task}, int(least({2**exponent}, longest DIV 2)), 0)"
        )
        partition_steps = (
            partition_sizes.filter("size > 1")
            .select(*_PARTITION_KEYS, *step_cols)
            .hint("shuffle_hash")
        )
        entries, max_step = materialize_and_measure(
            join_lookup(entries, partition_steps, _PARTITION_KEYS), "max(step)"
        )
        oversized = entries.filter("step > 0")
        completed.append(entries.filter("step = 0").drop("step"))
        if not max_step:
            return reduce(DataFrame.union, completed)


def _changes(table: pa.Table, *columns: str) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any of ``columns``."""
    differences = (
        pc.not_equal(table[name][1:], table[name][:-1]).to_numpy() for name in columns
    )
    return np.append(True, reduce(np.logical_or, differences))[: len(table)].astype(
        bool
    )


def _find_pairs_in_partitions(entries: pa.Table) -> pa.Table:
    entries = entries.sort_by(
        [(name, "ascending") for name in (*_PARTITION_KEYS, "middle")]
    )
    entries = entries.filter(_changes(entries, *_PARTITION_KEYS, "middle"))
    # Each letter of the longest word adds a layer to traverse, so drop outliers too long to match any other word.
    lengths = pc.utf8_length(entries["middle"]).to_numpy()
    sorted_lengths = np.sort(lengths)
    entries = entries.filter(
        lengths
        <= sorted_lengths[1:][np.diff(sorted_lengths) <= 1].max(
            initial=sorted_lengths[0]
        )
    )
    acceptor = Acceptor(
        np.cumsum(_changes(entries, *_PARTITION_KEYS)) - 1,
        entries["middle"].to_pylist(),
    )
    left_idx, right_idx = find_one_edit_pairs(acceptor).T
    words = pc.binary_join_element_wise(
        entries["head"], entries["middle"], entries["tail"], ""
    )
    counts = entries["n"]
    return pa.table(
        {
            "word": words.take(left_idx),
            "n": counts.take(left_idx),
            "other": words.take(right_idx),
            "other_n": counts.take(right_idx),
        }
    )


def find_near_pairs(
    words: DataFrame, max_words_per_task: int = MAX_WORDS_PER_TASK
) -> DataFrame:
    """Return the distinct pairs of vocabulary words that differ by one inserted, deleted or substituted code point.

    The columns are ``word`` and ``other``, with their counts ``n`` and ``other_n``. A word has at most two neighbors
    per position and letter of the alphabet, regardless of vocabulary size.
    """
    entries = partition_words(words, max_words_per_task)
    num_tasks = max(
        entries.count() // max_words_per_task, get_shuffle_partitions(entries)
    )
    grouped = entries.select(
        "*", *named_exprs(task=f"pmod(xxhash64(head, tail), {num_tasks})")
    ).groupBy("task")
    return grouped.applyInArrow(
        _find_pairs_in_partitions, "word string, n long, other string, other_n long"
    ).distinct()


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve each word's chain of forms to its root by pointer jumping.

    Few iterations are needed: each doubles the distance covered, and counts change geometrically along a chain.
    """
    chains = forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    num_unresolved = True
    while num_unresolved:
        next_hops = chains.selectExpr("word AS root", "root AS further").hint(
            "shuffle_hash"
        )
        joined, num_unresolved = materialize_and_measure(
            chains.join(next_hops, "root", "left"), "count(further)"
        )
        chains = joined.selectExpr("word", "coalesce(further, root) AS root")
    return chains


def group_variants(
    words: DataFrame,
    min_count_ratio: int = 2,
    max_words_per_task: int = MAX_WORDS_PER_TASK,
) -> DataFrame:
    """Return each ``word`` from ``build_vocabulary`` with its ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    The form is the most frequent word at edit distance 1, with ties broken by code-point order, provided it occurs at
    least ``min_count_ratio`` times as often. Otherwise ``form`` and ``form_n`` are null. The root is the end of the
    chain of forms, or the word itself if it has no form. Empty input returns no rows.
    """
    if min_count_ratio <= 1:
        raise ValueError(
            "a form must be commoner than its variants, or the chains would not end"
        )
    words = materialize(words.select("word", "n").filter("word IS NOT NULL AND n > 0"))
    both_directions_sql = (
        "stack(2, word, other, other_n, other, word, n) AS (word, near, near_n)"
    )
    neighbors = (
        find_near_pairs(words, max_words_per_task)
        .selectExpr(both_directions_sql)
        .unionByName(words, allowMissingColumns=True)
    )
    best_neighbor_sql = (
        "min(if(near IS NULL, NULL, struct(-near_n, near AS form, near_n AS form_n)))"
    )
    word_stats = neighbors.groupBy("word").agg(
        *named_exprs(n="max(n)", n_near="count(near)", best=best_neighbor_sql)
    )
    thresholded = word_stats.withColumn(
        "best", expr(f"if(best.form_n >= {min_count_ratio} * n, best, NULL)")
    )
    forms = materialize(
        thresholded.select("word", "best.form", "n", "n_near", "best.form_n")
    )
    with_roots = forms.join(_resolve_roots(forms).hint("shuffle_hash"), "word", "left")
    return with_roots.select(
        "word",
        "form",
        *named_exprs(root="coalesce(root, word)"),
        "n",
        "n_near",
        "form_n",
    )

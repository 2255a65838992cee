"""Allow or block pages based only on their URL.

Hand-written rules take precedence. Other URLs are tokenized: names such as ``freecasinobets`` are segmented with the
Viterbi algorithm under a unigram model of the corpus, and multinomial naive Bayes scores the host and path words.

Both models are DataFrames, joined to the distinct names that need them. Neither is truncated to fit in a broadcast.
"""

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, expr, pandas_udf

from sectorflow.functions.expressions import (
    array_literal_sql,
    literal,
    named_exprs,
    in_list_sql,
)
from sectorflow.functions.workers import register_pickle_by_value
from sectorflow.operators.groups import join_lookup
from sectorflow.sources.scratch import materialize, materialize_and_measure

register_pickle_by_value(__name__)

# Words that indicate gambling, adult, pharmacy, advertising and spam sites.
SEED_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)
MAX_WORD_LENGTH = 24
# Seeds at least this long get a pseudocount of 1, so they can be found inside a name. Shorter seeds are substrings of
# many harmless words.
MIN_EMBEDDED_SEED_LENGTH = 5
# Shorter out-of-vocabulary words are most likely fragments of longer ones, so they get the unknown-word penalty twice.
MIN_UNKNOWN_WORD_LENGTH = 4
# Interpolation weight of the pooled word probabilities in each class's word probabilities.
SMOOTHING = 0.1
# Lower bound on the corpus size. Below it, an unknown word would be almost as probable as a known one.
MIN_CORPUS_WORDS = 10**6
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Rule:
    """An allow or block ``verdict`` for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


def _longest_match_sql(rules: Sequence[Rule]) -> str:
    """Return SQL for the name and verdict of the longest matching rule. Ties go to the rule listed first."""
    cases = [
        f"WHEN endswith('.' || host, {literal('.' + rule.host)}) AND startswith(path, {literal(rule.path)}) "
        f"THEN {array_literal_sql([str(rule), rule.verdict])}"
        for rule in sorted(rules, key=lambda rule: -len(str(rule)))
    ]
    return f"CASE {' '.join(cases)} END" if cases else array_literal_sql([None, None])


def with_host_and_path(df: DataFrame) -> DataFrame:
    """Parse ``url`` into an ASCII-lowercased ``host`` and a ``path``. Both are empty if it is null or lacks ``://``."""
    host, path = (
        f"regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', {group})"
        for group in (1, 2)
    )
    lowercase_host = (
        f"translate({host}, '{_ASCII_UPPERCASE}', '{_ASCII_UPPERCASE.lower()}')"
    )
    return df.withColumns({"host": expr(lowercase_host), "path": expr(path)})


def count_words(pages: DataFrame, max_word_length: int = MAX_WORD_LENGTH) -> DataFrame:
    """Count the occurrences (``uses``) of each ``word`` across all pages, excluding markup and names inside URLs."""
    text = "lower(regexp_replace(html, '<[^<>]*+>', ' '))"
    words = rf"regexp_extract_all({text}, r'(?<!\S)\p{{L}}{{1,{max_word_length}}}+(?=[.,;:!?]?(?!\S))', 0)"
    return (
        pages.selectExpr(f"explode({words}) AS word")
        .groupBy("word")
        .agg(*named_exprs(uses="count(1)"))
    )


@dataclass(frozen=True)
class LetterModel:
    """Character-level model for out-of-vocabulary words.

    A word's log probability is that of a word seen ``once`` plus the log probabilities of its ``letters``.
    """

    once: float
    letters: Mapping[str, float]

    def __call__(self, word: str) -> float:
        letters_log_prob = sum(self.letters.get(letter, self.once) for letter in word)
        return (
            self.once * (1 + (len(word) < MIN_UNKNOWN_WORD_LENGTH)) + letters_log_prob
        )


def segment(
    name: str,
    log_probs: Mapping[str, float],
    oov_model: LetterModel,
    max_word_length: int = MAX_WORD_LENGTH,
) -> list[str]:
    """Split a name into its most likely words, scoring those missing from ``log_probs`` with ``oov_model``."""
    best_scores, backpointers = [0.0], [0]
    for end in range(1, len(name) + 1):
        words = (
            (name[start:end], start)
            for start in range(max(0, end - max_word_length), end)
        )
        score, start = max(
            (
                best_scores[i]
                + (log_probs[word] if word in log_probs else oov_model(word)),
                i,
            )
            for word, i in words
        )
        best_scores.append(score)
        backpointers.append(start)
    words, end = [], len(name)
    while end:
        words.append(name[backpointers[end] : end])
        end = backpointers[end]
    return words[::-1]


def segment_names(
    names: DataFrame,
    word_counts: DataFrame,
    seeds: Collection[str] = SEED_WORDS,
    max_word_length: int = MAX_WORD_LENGTH,
) -> DataFrame:
    """Segment each distinct ``name`` into ``words``. A name is joined only to the model entries for its substrings."""
    embedded_seeds = array_literal_sql(
        seed for seed in seeds if len(seed) >= MIN_EMBEDDED_SEED_LENGTH
    )
    seed_counts = names.sparkSession.range(1).selectExpr(
        f"explode({embedded_seeds}) AS word", "1L AS uses"
    )
    counts, total = materialize_and_measure(
        word_counts.select("word", "uses").unionByName(seed_counts), "sum(uses)"
    )
    total = max(total, MIN_CORPUS_WORDS)
    unigram_model = counts.selectExpr("word", f"ln(uses / {total}L) AS log_share")
    # Safe to collect: at most one row per Unicode letter.
    letter_counts = dict(
        counts.selectExpr("explode(split(word, '')) AS letter")
        .groupBy("letter")
        .count()
        .collect()
    )
    total_letters = sum(letter_counts.values())
    oov_model = LetterModel(
        -math.log(total),
        {
            letter: math.log(count / total_letters)
            for letter, count in letter_counts.items()
        },
    )

    @pandas_udf("array<string>")
    def segment_udf(
        name_batch: pd.Series, words: pd.Series, log_probs: pd.Series
    ) -> pd.Series:
        rows = zip(name_batch, map(dict, map(zip, words, log_probs)))
        return pd.Series(
            [
                (
                    [name]
                    if name in seeds
                    else segment(name, vocab, oov_model, max_word_length)
                )
                for name, vocab in rows
            ]
        )

    keyed_names = materialize(
        names.select("name")
        .distinct()
        .select("name", *named_exprs(name_key="xxhash64(name)"))
    )
    substrings = keyed_names.selectExpr(
        "name_key",
        rf"explode(regexp_extract_all(name, r'(?=(.{{1,{max_word_length}}}))')) AS rest",
    )
    substrings = substrings.selectExpr(
        "name_key",
        "explode(transform(sequence(1, length(rest)), n -> left(rest, n))) AS word",
    )
    # Sort the entries so that, if a seed has two, the more probable one comes last and overwrites the other.
    entries = (
        substrings.join(unigram_model, "word")
        .groupBy("name_key")
        .agg(*named_exprs(known="collect_set(struct(word, log_share))"))
    )
    sorted_entries = expr("sort_array(coalesce(known, array()))")
    joined = keyed_names.join(entries, "name_key", "left")
    return joined.select(
        "name",
        segment_udf("name", sorted_entries["word"], sorted_entries["log_share"]).alias(
            "words"
        ),
    )


def _tokenize_urls(
    urls: DataFrame,
    word_counts: DataFrame,
    seeds: Collection[str],
    max_word_length: int,
) -> DataFrame:
    """Return the host and path ``words``, in order, and any standalone ``seed`` for each ``address`` with a letter."""
    url_text = "lower(host || ' ' || coalesce(try_url_decode(path), path))"
    names = urls.selectExpr(
        "address",
        rf"posexplode(regexp_extract_all({url_text}, r'\p{{L}}+', 0)) AS (at, name)",
    )
    segmented = join_lookup(
        names, segment_names(names, word_counts, seeds, max_word_length), ["name"]
    )
    words = "flatten(sort_array(collect_list(struct(at, words))).words)"
    return segmented.groupBy("address").agg(
        *named_exprs(
            words=words, seed=f"min(if({in_list_sql('name', seeds)}, name, NULL))"
        )
    )


def _label_by_seeds(bags_of_words: DataFrame, seeds: Collection[str]) -> DataFrame:
    """Build weakly labelled training examples from the seed words.

    A URL with a standalone seed is labelled blocked, with that seed removed from its words. Each seed is also added as
    a blocked example of its own. URLs in which a seed was found only by segmentation are ambiguous and are excluded.
    """
    unambiguous = bags_of_words.where(
        f"seed IS NOT NULL OR NOT arrays_overlap(words, {array_literal_sql(seeds)})"
    )
    masked = unambiguous.select(
        *named_exprs(
            words="array_except(words, array(seed))", blocked="seed IS NOT NULL"
        )
    )
    seed_examples = bags_of_words.sparkSession.range(1).selectExpr(
        f"explode({array_literal_sql(seeds)}) AS seed"
    )
    return masked.union(seed_examples.selectExpr("array(seed)", "true"))


def fit_naive_bayes(examples: DataFrame) -> tuple[float, DataFrame]:
    """Fit naive Bayes on ``words`` and ``blocked``.

    Returns the prior log odds of blocking and the log-likelihood ratio (``evidence``) of each ``word``.
    """
    total_exprs = [
        f"sum(if({condition}, {size}, 0))"
        for size in ("1", "size(words)")
        for condition in ("blocked", "NOT blocked")
    ]
    num_blocked, num_allowed, blocked_words, allowed_words = (
        total or 0 for total in examples.selectExpr(*total_exprs).first()
    )
    counts = (
        examples.selectExpr("explode(words) AS word", "blocked")
        .groupBy("word")
        .agg(*named_exprs(bad="count_if(blocked)", good="count_if(NOT blocked)"))
    )
    pooled_prob = f"(bad + good) / {blocked_words + allowed_words}L"
    blocked_log_prob, allowed_log_prob = (
        (
            f"ln({1 - SMOOTHING}D * {count_col} / {num_words}L + {SMOOTHING}D * {pooled_prob})"
            if num_words
            else f"ln({pooled_prob})"
        )
        for count_col, num_words in (("bad", blocked_words), ("good", allowed_words))
    )
    # Cast to decimal so that sums do not depend on the order of addition.
    evidence = counts.selectExpr(
        "word",
        f"CAST({blocked_log_prob} - {allowed_log_prob} AS DECIMAL(8, 5)) AS evidence",
    )
    return math.log((num_blocked + 1) / (num_allowed + 1)), evidence


def classify_urls(
    pages: DataFrame,
    word_counts: DataFrame,
    rules: Sequence[Rule] = (),
    examples: DataFrame | None = None,
    seeds: Collection[str] = SEED_WORDS,
    max_word_length: int = MAX_WORD_LENGTH,
) -> DataFrame:
    """Classify each page as allowed or blocked by its URL.

    Returns ``page_id``, ``host``, ``path``, the matched ``rule``, ``verdict``, ``words`` and ``block_probability``.

    The classifier is trained on ``examples`` with ``url`` and ``blocked`` columns. Without them it is trained on the
    pages' distinct URLs, labelling those that contain one of the ``seeds`` as a standalone word as blocked. Names of
    any length are segmented, into words of at most ``max_word_length`` letters.

    A URL that is null or has no letters gets the prior probability and is allowed unless a rule blocks it. A URL with
    even odds is likewise allowed. Every row is classified, including those with null or duplicate ids. Other columns
    are ignored, and empty input gives empty output.
    """

    def parse_urls(df: DataFrame, passthrough_col: str) -> DataFrame:
        parsed = with_host_and_path(df.select(passthrough_col, "url"))
        return parsed.select(
            passthrough_col,
            "host",
            "path",
            *named_exprs(address="xxhash64(host, path)"),
        )

    urls = parse_urls(pages, "page_id")
    training_urls = (
        None
        if examples is None
        else parse_urls(examples.where("blocked IS NOT NULL"), "blocked")
    )
    all_urls = (
        urls
        if training_urls is None
        else urls.unionByName(training_urls, allowMissingColumns=True)
    )
    tokenized = materialize(
        _tokenize_urls(
            all_urls.select("address", "host", "path").distinct(),
            word_counts,
            seeds,
            max_word_length,
        )
    )
    # Deduplicate words within each URL so that one very long path cannot outweigh entire sites.
    bags_of_words = tokenized.withColumn("words", array_distinct("words"))
    if training_urls is None:
        labelled = _label_by_seeds(bags_of_words, seeds)
    else:
        labelled = bags_of_words.join(
            training_urls.select("address", "blocked").distinct(), "address"
        )
    prior, evidence = fit_naive_bayes(labelled)
    word_scores = join_lookup(
        bags_of_words.selectExpr("address", "explode(words) AS word"),
        evidence,
        ["word"],
    )
    scored = tokenized.join(
        word_scores.groupBy("address").agg(*named_exprs(evidence="sum(evidence)")),
        "address",
        "left",
    )
    log_odds = f"({prior!r}D + coalesce(evidence, 0))"
    with_rules = join_lookup(urls, scored, ["address"], "left").withColumn(
        "ruling", expr(_longest_match_sql(rules))
    )
    return with_rules.select(
        "page_id",
        "host",
        "path",
        *named_exprs(
            rule="ruling[0]",
            verdict=f"coalesce(ruling[1], if(words IS NOT NULL AND {log_odds} > 0, 'block', 'allow'))",
            words="coalesce(words, array())",
            block_probability=f"1 / (1 + exp(-{log_odds}))",
        ),
    )

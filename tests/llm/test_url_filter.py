"""Tests for URL rules, word segmentation and naive Bayes classification. All URLs are synthetic."""

import math
from itertools import combinations, pairwise
from random import Random

import pytest

from sectorflow.llm.jobs import URL_RULES
from sectorflow.llm.url_filter import (
    LetterModel,
    count_words,
    fit_naive_bayes,
    classify_urls,
    segment,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import table, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string"
WORD_COUNTS = {
    "the": 9000,
    "free": 900,
    "best": 900,
    "lucky": 300,
    "spins": 100,
    "garden": 400,
    "tools": 400,
    "roads": 300,
}


@pytest.fixture(scope="module")
def word_counts(spark):
    return table(spark, "word string, uses long", WORD_COUNTS.items())


def test_viterbi_segmentation_matches_brute_force():
    rng = Random(1)

    def log_likelihood(words):
        return sum(
            log_probs.get(
                word, -3 * (1 + (len(word) < 4)) - len(word) - word.count("b")
            )
            for word in words
        )

    for _ in range(40):
        log_probs = {
            "".join(rng.choices("ab", k=rng.randint(1, 4))): -rng.uniform(1, 9)
            for _ in range(6)
        }
        text = "".join(rng.choices("ab", k=8))
        splits = [
            (0, *inner, 8)
            for size in range(8)
            for inner in combinations(range(1, 8), size)
        ]
        best_score = max(
            log_likelihood(text[start:end] for start, end in pairwise(bounds))
            for bounds in splits
        )
        words = segment(text, log_probs, LetterModel(-3, {"a": -1, "b": -2}))
        assert "".join(words) == text and log_likelihood(words) == pytest.approx(
            best_score
        )


def test_counts_words_in_page_text_only(spark):
    pages = table(
        spark,
        "html string",
        [("<p class='x'>The café, the <b>end</b>. my.site</p>",), (None,)],
    )
    assert dict(collect_rows(count_words(pages))) == {"the": 2, "café": 1, "end": 1}


def test_longest_matching_rule_takes_precedence(spark, word_counts):
    cases = [
        (
            "http://A.Example.NET/en/x?q=/de/#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        (
            "http://casino.example.net/en/",
            "casino.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("x://net/", "net", "/", "net/", "block"),
        (
            "http://example.com/de/a://b",
            "example.com",
            "/de/a://b",
            "example.com/de/",
            "block",
        ),
        ("http://a.org/fr/\nb", "a.org", "/fr/\nb", "org/fr/", "allow"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://planet/%zz", "planet", "/%zz", None, "allow"),
        ("http://ÉA.net:80/", "Éa.net:80", "/", None, "allow"),
        ("http://a.com/" + "b" * 3000, "a.com", "/" + "b" * 3000, None, "allow"),
        ("http://bestcasinobets.com/", "bestcasinobets.com", "/", None, "block"),
        ("example.net/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rows = [*enumerate(cases), (0, cases[0]), (None, cases[2])]
    pages = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, [(page_id, case[0]) for page_id, case in rows]),
        "host",
        "rule",
        "words",
        "address",
    )
    actual = collect_rows(
        classify_urls(pages, word_counts, URL_RULES),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert_same_rows(actual, [(page_id, *case[1:]) for page_id, case in rows])


def test_naive_bayes_weights_use_smoothed_word_frequencies(spark):
    rows = [(["a", "a", "b"], True), (["b"], False), (["c"], False)]
    prior, weights_df = fit_naive_bayes(
        table(spark, "words array<string>, blocked boolean", rows)
    )
    likelihood_ratios = {
        "a": (0.6 + 0.04) / 0.04,
        "b": (0.3 + 0.04) / (0.45 + 0.04),
        "c": 0.02 / (0.45 + 0.02),
    }
    assert prior == pytest.approx(math.log(2 / 3))
    assert dict(collect_rows(weights_df, "word", "exp(evidence)")) == pytest.approx(
        likelihood_ratios, rel=1e-4
    )


def test_classifies_unseen_urls_by_segmented_words(spark, word_counts):
    labels = {
        "freespins": True,
        "luckyfree": True,
        "bestlucky": True,
        "gardentools": False,
        "thebestroads": False,
    }
    train_df = table(
        spark,
        "url string, blocked boolean",
        [(f"http://{name}.test/", blocked) for name, blocked in labels.items()],
    )
    urls = [
        "http://luckyspins.test/",
        "http://thegarden.test/besttools",
        "http://zzq.test/freeluckyspins%21",
    ]
    classified_df = classify_urls(
        table(spark, PAGES_SCHEMA, enumerate(urls)), word_counts, examples=train_df
    ).orderBy("page_id")
    assert collect_rows(classified_df, "array_join(words, ' ')", "verdict") == [
        ("lucky spins test", "block"),
        ("the garden test best tools", "allow"),
        ("zzq test free lucky spins", "block"),
    ]


def test_learns_words_cooccurring_with_seeds_and_ignores_seeds_inside_benign_words(
    spark, sample_dir
):
    sample_df = spark.read.parquet(f"{sample_dir}/pages.parquet").select(
        "page_id", "url", "html"
    )
    training_urls = [
        f"http://casino-{name}.example.com/" for name in ("slots", "roulette")
    ]
    benign_urls = [
        f"http://{name}.example.com/{name}/"
        for name in ("downloads", "threads", "crossroads", "alphabets")
    ]
    blocked_urls = [
        "http://slots-roulette.example.com/",
        "http://thecasino.example.com/",
    ]
    pages = table(
        spark, PAGES_SCHEMA, enumerate(benign_urls + blocked_urls + training_urls, -8)
    ).union(sample_df.drop("html"))
    classified_df = (
        classify_urls(pages, count_words(sample_df))
        .filter("page_id < -2")
        .orderBy("page_id")
    )
    assert collect_rows(classified_df, "verdict") == [("allow",)] * 4 + [("block",)] * 2

"""Tests for URL rule precedence and tree-based classification of unseen hosts."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from payeelink.llm.queries import url_verdicts
from payeelink.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    UrlClassifier,
    extract_host,
    classify_urls,
    lexical_features,
    extract_path,
)
from tests.llm.corpora import CONFLICTING_COLUMNS, generate_text, write_corpus
from tests.support import get_physical_plan, collect_sorted_rows


def made_up_url(number):
    """Return a synthetic (url, blocked) pair from one of three benign or three suspicious patterns."""
    rng, (name, page) = (
        random.Random(number),
        generate_text(number, 2).lower()[:-1].split(),
    )
    return [
        (f"https://www.{name}.example/{page}/{rng.randrange(999)}.html", False),
        (f"http://{name}.test/{page}?page={rng.randrange(9)}", False),
        (f"https://{name}.example/", False),
        (f"http://{rng.getrandbits(48):x}.example/{page}", True),
        (
            f"http://{name}.test/go?"
            + "&".join(f"{k}={rng.randrange(99)}" for k in "abcde"),
            True,
        ),
        (f"https://www.{name}.invalid/{page}/{rng.randrange(999)}.html", True),
    ][number % 6]


def test_classifies_unseen_urls_without_python_udfs_or_shuffle(spark):
    train_df, test_df = (
        spark.createDataFrame(map(made_up_url, seeds), "url string, blocked boolean")
        for seeds in (range(600), range(600, 900))
    )
    test_df = test_df.withColumns(
        {name: lit(1) for name in [*CONFLICTING_COLUMNS, "chances", "prediction"]}
    )
    classified_df = classify_urls(test_df, UrlClassifier.fit(train_df, sample_rows=400))
    verdicts = collect_sorted_rows(classified_df, "blocked", "verdict")
    is_correct = [blocked == (verdict == BLOCK) for blocked, verdict in verdicts]
    assert len(is_correct) == 300 and sum(is_correct) >= 290
    assert classified_df.columns == [
        *test_df.columns,
        "host",
        "path",
        "block_score",
        "rule",
        "verdict",
    ]
    assert "EvalPython" not in get_physical_plan(
        classified_df
    ) and "hashpartitioning" not in get_physical_plan(classified_df)


def test_extracts_lexical_features(spark):
    text = "https://a-1.example/x/🙂/?p=1&q=2#r?s"
    url = lit(text)
    features = lexical_features(url, extract_host(url), extract_path(url))
    row = spark.range(1).withColumns(features).first()
    char_probabilities = [count / len(text) for count in Counter(text).values()]
    assert row.entropy == pytest.approx(
        -sum(p * math.log2(p) for p in char_probabilities)
    )
    assert (row.length, row.path_depth, row.host_depth, row.parameters) == (
        len(text),
        2,
        2,
        2,
    )
    assert row.digit_ratio == pytest.approx(3 / len(text))


def test_longest_matching_rule_takes_precedence(spark, tmp_path):
    expected = {
        "HTTP://WWW.Example.ORG/es/x?y": (
            "www.example.org",
            "/es/x",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/12#/es/": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", ALLOW),
        "x://com/de/\n://org/": ("com", "/de/\n://org/", "com/de/", BLOCK),
        "http://É.com/fr/"
        + "a" * 50_000: ("É.com", "/fr/" + "a" * 50_000, "com/fr/", ALLOW),
        "http://example.org?/es/": ("example.org", "", None),
        "http://example.org:80/es/": ("example.org:80", "/es/", None),
        "example.org/es/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    pages = [*enumerate(expected), (10, None), (None, "")]
    rows = collect_sorted_rows(url_verdicts(spark, write_corpus(tmp_path, pages=pages)))
    assert len(rows) == len(pages) and {row[4] for row in rows} <= {ALLOW, BLOCK}
    for row, expected_fields in zip(rows[1:], expected.values()):
        assert row[1 : 1 + len(expected_fields)] == expected_fields


@pytest.mark.parametrize(
    "labels, verdict", [([], ALLOW), ([("a", True), (None, False)], BLOCK)]
)
def test_classifier_predicts_constant_verdict_with_fewer_than_two_classes(
    spark, labels, verdict
):
    classifier = UrlClassifier.fit(
        spark.createDataFrame(labels, "url string, blocked boolean")
    )
    urls_df = spark.createDataFrame([("http://a.test/",), ("http://b.test/",)], ["url"])
    conflicting_rules = [Rule(ALLOW, "b.test"), Rule(BLOCK, "b.test")]
    actual = collect_sorted_rows(
        classify_urls(urls_df, classifier, conflicting_rules), "host", "verdict"
    )
    assert actual == [("a.test", verdict), ("b.test", BLOCK)]


def test_classifier_blocks_suspicious_hosts_in_sample_data(spark, sample_data):
    unmatched_urls = url_verdicts(spark, sample_data).where("rule IS NULL").toPandas()
    is_blocked = unmatched_urls["verdict"] == BLOCK
    assert is_blocked[unmatched_urls["host"].str.contains("casino|pills|spam")].all()
    assert 0 < is_blocked.mean() < 0.1

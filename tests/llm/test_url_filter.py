"""Tests for URL rule matching and the tree classifier's accuracy on unseen hosts. All URLs are synthetic."""

import random
import string

import pytest
from pyspark.sql.functions import lit

from careledger.llm import urls
from careledger.llm.queries import URL_RULES
from careledger.llm.url_filter import UrlClassifier, label_by_host_words
from tests.llm.corpus import add_clashing_columns

LABELLED_URL_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate (url, blocked) pairs where blocked URLs differ by host, query parameters or file extension alone."""
    rng = random.Random(seed)

    def generate_example() -> tuple[str, bool]:
        name = "".join(rng.choices("aeinrst", k=rng.randint(4, 10)))
        high_entropy_name = "".join(
            rng.choices(string.ascii_lowercase + string.digits, k=18)
        )
        allowed_urls = [
            f"https://{name}.test/news/{rng.randrange(999)}",
            f"http://www.{name}.example/a.pdf?page=2",
        ]
        blocked_urls = [
            f"https://{high_entropy_name}.test/news/1",
            f"https://{name}.test/r?a=1&b=2&c=3&d=4",
            f"http://www.{name}.example/a.exe?page=2",
        ]
        blocked = rng.random() < 0.3
        return rng.choice(blocked_urls if blocked else allowed_urls), blocked

    return [generate_example() for _ in range(count)]


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://WWW.Example.ORG/es/1?x=/y#z",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "https://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("https://example.org/ES/1", "example.org", "/ES/1", "org/", "allow"),
        ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://com/de/", "com", "/de/", "com/de/", "block"),
        (
            "http://a.com/fr/://b.com/de/",
            "a.com",
            "/fr/://b.com/de/",
            "com/fr/",
            "allow",
        ),
        ("http://telecom/de/", "telecom", "/de/", None, "allow"),
        ("http://example.org?to=/es/", "example.org", "", None, "allow"),
        ("http://Ä.com:80/de/\n", "Ä.com:80", "/de/\n", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    untrained_classifier = UrlClassifier.fit(
        spark.createDataFrame([], LABELLED_URL_SCHEMA)
    )
    pages_df = spark.createDataFrame(
        [(case[0], "stale") for case in cases], "url string, verdict string"
    )
    assert (
        untrained_classifier.judge(pages_df, URL_RULES).drop("block_score").collect()
        == cases
    )


def test_extracts_lexical_features(spark):
    url = lit("http://a-1.aab1/x/y.html?p=1&q=%20#f")
    features = urls.extract_lexical_features(
        url, urls.extract_host(url), urls.extract_path(url)
    )
    row = spark.range(1).withColumns(features).first()
    assert (
        row.host_length,
        row.host_depth,
        row.path_depth,
        row.parameters,
        row.escapes,
    ) == (8, 2, 2, 2, 1)
    assert (row.host_digit_ratio, row.host_entropy) == (0.25, pytest.approx(2.155639))


def test_classifies_unseen_and_edge_case_urls(spark, as_if_large):
    train_df = spark.createDataFrame(
        [*generate_labelled_urls(0, 1500), (None, True), ("http://x.test/", None)],
        LABELLED_URL_SCHEMA,
    )
    edge_case_rows = [
        (None, None),
        ("", None),
        ("", None),
        ("http://long.test/" + "é/" * 50_000, None),
    ]
    pages_df = add_clashing_columns(
        spark.createDataFrame(
            generate_labelled_urls(1, 500) + edge_case_rows, LABELLED_URL_SCHEMA
        )
    )
    verdicts_df = UrlClassifier.fit(train_df, max_examples=800, trees=4).judge(pages_df)
    assert verdicts_df.columns == [
        *pages_df.columns,
        "host",
        "path",
        "rule",
        "verdict",
        "block_score",
    ]
    rows = verdicts_df.collect()
    assert len(rows) == 504 and all(0 <= row.block_score <= 1 for row in rows)
    assert sum(row.blocked == (row.verdict == "block") for row in rows) >= 490


def test_unique_file_extensions_do_not_leak_labels(spark):
    def make_unique_extension_urls(ids: range) -> list[tuple[str, bool]]:
        """Build URLs with unique file extensions, labelled as blocked when they have many query parameters."""
        digits_to_letters = str.maketrans(string.digits, "klmnoquvwx")
        query_strings = ("a=1", "a=1&b=2&c=3&d=4")
        return [
            (
                f"http://a.test/f.{str(n).translate(digits_to_letters)}?{query_strings[n % 2]}",
                n % 2 == 1,
            )
            for n in ids
        ]

    rng = random.Random(0)
    noisy_rows = [
        (url, blocked != (rng.random() < 0.05))
        for url, blocked in make_unique_extension_urls(range(1000, 1600))
    ]
    classifier = UrlClassifier.fit(
        spark.createDataFrame(noisy_rows, LABELLED_URL_SCHEMA), trees=2
    )
    rows = classifier.judge(
        spark.createDataFrame(
            make_unique_extension_urls(range(1600, 1800)), LABELLED_URL_SCHEMA
        )
    ).collect()
    assert sum(row.blocked == (row.verdict == "block") for row in rows) >= 190


def test_weak_labels_match_only_whole_words_in_host(spark):
    pages = [("http://free-BETS.test/",), ("http://alphabets.test/casino",), (None,)]
    labels = label_by_host_words(spark.createDataFrame(pages, "url string")).collect()
    assert [row.blocked for row in labels] == [True, False, False]

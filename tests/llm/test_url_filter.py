"""Tests for URL rule matching, lexical features and the tree-based classifier's accuracy on unseen URLs."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from ridegap.llm import queries, sql, url_filter
from ridegap.llm.url_filter import Rule
from tests.builders import table
from tests.comparison import assert_matches_sql, assert_rows
from tests.llm.corpus import with_conflicting_columns, words

LABELLED_URLS_SCHEMA = "url string, blocked boolean"


def make_labelled_urls(seed: int, count: int) -> list[tuple]:
    """Generate labelled URLs. Blocked ones have digits in the host, many query parameters or a junk.example suffix."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        name, page = words(rng, 2)
        kind = rng.randrange(6)
        host = f"{name}{rng.getrandbits(20) if kind == 0 else ''}.{'junk' if kind == 1 else 'fine'}.example"
        query = "&".join(
            f"{key}=a"
            for key in words(rng, rng.randint(4, 7) if kind == 2 else rng.randint(0, 2))
        )
        rows.append((f"https://{host}/{page}?{query}", kind < 3))
    return rows


@pytest.fixture(scope="module")
def model(spark) -> url_filter.UrlClassifier:
    return url_filter.train_url_classifier(
        table(
            spark,
            LABELLED_URLS_SCHEMA,
            [*make_labelled_urls(1, 800), (None, True), ("x", None)],
        )
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.NET/en/a?b/c": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/#x": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?u=http://a.org/fr/": ("example.net", "", None, None),
        "ftp://É.inet/": ("É.inet", "/", None, None),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, None),
        "x\n://org/fr/\ny": ("org", "/fr/\ny", "org/fr/", "allow"),
        "example.net/": ("", "", None, None),
        None: ("", "", None, None),
    }
    urls = table(spark, "url string", [(url,) for url in cases])
    assert_rows(
        url_filter.apply_rules(urls, queries.URL_RULES),
        [(url, *expected) for url, expected in cases.items()],
    )
    tied_df = url_filter.apply_rules(urls, [Rule("allow", "org"), Rule("block", "org")])
    assert [row.verdict for row in tied_df.dropna().collect()] == ["allow"]


def test_lexical_features_match_hand_computed_values(spark):
    def entropy(text: str) -> float:
        return -sum(
            count / len(text) * math.log2(count / len(text))
            for count in Counter(text).values()
        )

    url = "http://a-1.bb/c/22.html?x=1&y=&z#f"
    expected = [
        34,
        4 / 34,
        1 / 34,
        entropy(url),
        6,
        1 / 6,
        1 / 6,
        entropy("a-1.bb"),
        10,
        0.2,
        0,
        entropy("/c/22.html"),
    ]
    features = table(spark, "url string", [(url,), (None,)]).select(
        url_filter.lexical_features()
    )
    assert_rows(features, [([*expected, 2, 2, 3, 1, 8, 4],), ([0] * 18,)])


def test_classifier_is_accurate_on_unseen_urls(spark, model):
    predictions = url_filter.classify_urls(
        table(spark, LABELLED_URLS_SCHEMA, make_labelled_urls(2, 400)), model
    ).collect()
    assert (
        sum((row.verdict == "block") == row.blocked for row in predictions)
        >= 0.97 * 400
    )


def test_edge_case_rows_get_verdicts_and_rules_override_classifier(spark, model):
    urls = [
        None,
        "",
        "://",
        "http://a.junk.example/x",
        "http://a.junk.example/x",
        "http://b/" + "é1" * 100_000,
    ]
    schema = "url string, features int, probability int"
    urls_df = with_conflicting_columns(
        table(spark, schema, [(url, 1, 2) for url in urls])
    )
    predictions = url_filter.classify_urls(
        urls_df, model, [Rule("allow", "junk.example")]
    ).collect()
    assert sorted(row.url or "" for row in predictions) == sorted(
        url or "" for url in urls
    )
    assert all(
        row.verdict in ("allow", "block") and 0 <= row.block_probability <= 1
        for row in predictions
    )
    assert [
        (row.verdict, row.block_probability > 0.5) for row in predictions if row.rule
    ] == [("allow", True)] * 2
    assert {(row.features, row.probability, row.key) for row in predictions} == {
        (1, 2, "extra")
    }
    assert url_filter.classify_urls(urls_df.limit(0), model).collect() == []


@pytest.mark.parametrize(
    ("labelled", "verdict"), [([], "allow"), ([("http://a/", True)], "block")]
)
def test_trains_with_no_labels_or_single_class(spark, labelled, verdict):
    model = url_filter.train_url_classifier(
        table(spark, LABELLED_URLS_SCHEMA, labelled), trees=2
    )
    assert (
        url_filter.classify_urls(table(spark, "url string", [("http://b/",)]), model)
        .first()
        .verdict
        == verdict
    )


def test_report_rule_verdicts_match_reference_sql(spark, city_dir):
    verdicts = queries.url_verdicts(spark, city_dir)
    rule_verdicts = verdicts.selectExpr(
        "page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_matches_sql(rule_verdicts, city_dir, sql.URL_RULE_VERDICTS)
    assert {row.verdict for row in verdicts.filter("rule IS NULL").collect()} == {
        "allow",
        "block",
    }

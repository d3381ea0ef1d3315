"""Test URL rules against hand-written cases and the model on held-out URLs. URLs are synthetic."""

import math
import random

import pytest

from landfall.llm.url_filter import (
    CRAWL_RULES,
    UrlModel,
    filter_urls,
    extract_lexical_features,
    run_filter_urls,
)
from tests.llm.prose import words
from tests.tables import make_dataframe

# Each case is (URL, expected host, expected path, expected matching rule).
URL_RULE_CASES = [
    ("http://a.com/", "a.com", "/", "com/"),
    ("http://a.com", "a.com", "", None),
    ("http://COM/x", "com", "/x", "com/"),
    ("http://telecom/", "telecom", "/", None),
    ("https://Example.com/en/1?q=/fr/#x", "example.com", "/en/1", "example.com/en/"),
    ("https://badexample.com/en/", "badexample.com", "/en/", "com/"),
    ("https://example.com/EN/", "example.com", "/EN/", "com/"),
    (
        "https://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
    ),
    ("ftp://É.NET/es/\nx", "É.net", "/es/\nx", "net/es/"),
    ("http://a.net/fr", "a.net", "/fr", None),
    ("http://a.net:80/fr/", "a.net:80", "/fr/", None),
    ("http://a.org?next=http://b.com/", "a.org", "", None),
    ("/go?to=://b.net/fr/#", "b.net", "/fr/", "net/fr/"),
    (f"http://a.com/{'x' * 100_000}", "a.com", f"/{'x' * 100_000}", "com/"),
    *((url, "", "", None) for url in ("a.com/", "", None, None)),
]


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, int]]:
    rng, urls = random.Random(seed), []
    for name, topic in zip(words(seed, count), words(-seed, count)):
        if rng.random() < 0.3:
            query = "&".join(
                f"p{n}={rng.getrandbits(30)}" for n in range(rng.randint(0, 4))
            )
            suffix = rng.choice(["xyz", "xyz", "top", "org"])
            urls.append(
                (f"http://{name}{rng.randint(0, 99)}.{suffix}/{topic}?{query}", 1)
            )
        else:
            page = rng.choice(["", "/2024/05", ".html", "?page=2"])
            urls.append(
                (f"http://{name}.{rng.choice(['org', 'edu'])}/{topic}{page}", 0)
            )
    return urls


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *generate_labelled_urls(1, 1500),
        (None, 0),
        ("http://unlabelled.org/", None),
    ]
    return UrlModel.train(
        make_dataframe(spark, "url string, blocked int", rows), 1000, trees=5
    )


def test_applies_longest_matching_rule_and_falls_back_to_model(spark, model):
    conflicting_schema = "page_id int, url string, features int, row int, host int, block_score int, size int"
    urls_df = make_dataframe(
        spark,
        conflicting_schema,
        [(i, url, 1, 2, 3, 4, 5) for i, (url, *_) in enumerate(URL_RULE_CASES)],
    )
    results = sorted(filter_urls(urls_df, CRAWL_RULES, model).collect())
    assert [
        (row.url, row.host, row.path, row.rule) for row in results
    ] == URL_RULE_CASES
    for row in results:
        model_verdict = "block" if row.block_score >= 0.5 else "allow"
        assert row.verdict == CRAWL_RULES.get(row.rule, model_verdict)
        assert (row.features, row.row, row.size) == (1, 2, 5)


def test_held_out_accuracy_is_at_least_95_percent(spark, model):
    held_out_df = make_dataframe(
        spark, "url string, blocked int", generate_labelled_urls(2, 500)
    )
    predictions = filter_urls(held_out_df, {}, model).collect()
    assert sum((row.verdict == "block") == row.blocked for row in predictions) >= 475


def test_lexical_features(spark):
    urls = [("http://a-b.c.de/x1/y.html?p=1&q=2#r&s",), ("aabc",), (None,)]
    full, short, missing = extract_lexical_features(
        make_dataframe(spark, "url string", urls)
    ).collect()
    assert (full.url_length, full.host_depth, full.path_depth, full.parameters) == (
        37,
        3,
        2,
        2,
    )
    assert (full.digit_ratio, full.suffix_length, full.extension_length) == (
        3 / 37,
        2,
        4,
    )
    assert math.isclose(short.entropy, 1.5) and set(missing[2:]) == {0}


@pytest.mark.parametrize(
    ("labels", "verdict"), [([], "allow"), ([0], "allow"), ([1], "block")]
)
def test_model_is_constant_with_fewer_than_two_classes(spark, labels, verdict):
    train_df = make_dataframe(
        spark, "url string, blocked int", [("http://a.org/", label) for label in labels]
    )
    model = UrlModel.train(train_df)
    assert (
        filter_urls(make_dataframe(spark, "url string", [("x",)]), {}, model)
        .first()
        .verdict
        == verdict
    )
    assert filter_urls(train_df, CRAWL_RULES, model).count() == len(labels)


def test_model_flags_spam_hosts_in_sample_crawl(spark, sample_dir):
    predictions = run_filter_urls(spark, sample_dir()).collect()
    flagged_sites = {
        row.host.split(".")[-3] for row in predictions if row.block_score >= 0.5
    }
    assert (
        len(predictions) == 250
        and flagged_sites
        and all("-" in site for site in flagged_sites)
    )

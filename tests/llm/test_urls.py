"""Tests for URL filtering. All URLs are synthetic."""

import statistics

import pytest

from jobloom.llm import queries, urls
from jobloom.llm.url_examples import generate_seed_urls
from tests.llm.support import (
    assert_jvm_only_plan,
    get_physical_plan,
    add_conflicting_columns,
)
from tests.support import to_dicts, read_input_rows, to_sorted_tuples


@pytest.fixture(scope="module")
def model(spark):
    return urls.fit_url_model(generate_seed_urls(spark))


def collect_url_verdicts(spark, model, input_urls, rules=()):
    urls_df = add_conflicting_columns(
        spark.createDataFrame(enumerate(input_urls), "n int, url string"),
        "host",
        "rule",
    )
    return [
        row[1:]
        for row in to_sorted_tuples(
            urls.classify_urls(urls_df, model, rules),
            "n",
            "host",
            "path",
            "rule",
            "verdict",
        )
    ]


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, model):
    cases = {
        "http://A.Example.NET/en/x?y=/de/#z": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://casino.example.net/en/": (
            "casino.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "x://example.com/de/a://b\nc": (
            "example.com",
            "/de/a://b\nc",
            "example.com/de/",
            "block",
        ),
        "http://org/fr/": ("org", "/fr/", "org/fr/", "allow"),
        "http://news.net?/": ("news.net", "", None, "allow"),
        "http://Énews.net:80/": ("Énews.net:80", "/", None, "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert collect_url_verdicts(spark, model, cases, queries.SITE_RULES) == list(
        cases.values()
    )


def test_block_rule_takes_precedence_over_equal_length_allow_rule(spark, model):
    rules = [urls.UrlRule("a.org", "/", "allow"), urls.UrlRule("org", "/x/", "block")]
    assert (
        collect_url_verdicts(spark, model, ["http://a.org/x/"] * 2, rules)
        == [("a.org", "/x/", "org/x/", "block")] * 2
    )


def test_classifies_unseen_urls(spark, model):
    rows = to_dicts(urls.classify_urls(generate_seed_urls(spark, 900, seed=1), model))
    assert (
        statistics.mean(row["blocked"] == (row["verdict"] == "block") for row in rows)
        >= 0.95
    )
    padded_urls = [
        f"http://{host}/{'garden/' * 20_000}"
        for host in ("poker-jackpot.io", "city-library.io")
    ]
    assert [
        verdict for *_, verdict in collect_url_verdicts(spark, model, padded_urls)
    ] == ["block", "allow"]


def test_fits_model_on_custom_or_empty_labels(spark):
    rows = [
        (f"http://{site}{n}.org/", site == "turnip")
        for site in ("turnip", "casino")
        for n in range(20)
    ]
    labelled_df = spark.createDataFrame(
        [*rows, rows[0], (None, False), ("http://x", None)],
        "url string, blocked boolean",
    )
    input_urls = ["http://turnip.com/", "http://casino.com/"]
    assert [
        row[-1]
        for row in collect_url_verdicts(
            spark, urls.fit_url_model(labelled_df), input_urls
        )
    ] == ["block", "allow"]
    untrained_model = urls.fit_url_model(labelled_df.limit(0))
    assert [
        row[-1] for row in collect_url_verdicts(spark, untrained_model, input_urls)
    ] == ["allow", "allow"]
    assert collect_url_verdicts(spark, untrained_model, []) == []


def test_classifies_stored_pages_in_jvm_without_shuffle(spark, data_dir):
    verdicts_df = queries.url_verdicts(spark, data_dir)
    assert_jvm_only_plan(verdicts_df)
    assert "Exchange" not in get_physical_plan(verdicts_df)
    expected = sorted(
        (page["page_id"], page["url"].split("/")[2])
        for page in read_input_rows(data_dir, "pages")
    )
    assert to_sorted_tuples(verdicts_df, "page_id", "host") == expected
    assert to_sorted_tuples(
        verdicts_df.filter("host LIKE '%casino%' AND rule IS NULL")
        .select("verdict")
        .distinct()
    ) == [("block",)]

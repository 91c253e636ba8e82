"""Tests for URL filtering. All URLs are synthetic."""

import pyarrow as pa
import pytest

from tallyhouse.llm.queries import URL_RULES
from tallyhouse.llm.url_filter import UrlRule, TemplateTree, classify_urls
from tests.builders import rows
from tests.llm.corpus import table

URL_SCHEMA = pa.schema({"page_id": pa.int64(), "url": pa.string(), "bad": pa.bool_()})


def run_url_filter(spark, labelled_urls, *columns, **options):
    pages_df = table(
        spark, URL_SCHEMA, ((i, *pair) for i, pair in enumerate(labelled_urls))
    )
    return [
        row[1:] for row in rows(classify_urls(pages_df, **options), "page_id", *columns)
    ]


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://A.Example.NET/en/x?q=/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "x://example.com/de/\n://y": (
            "example.com",
            "/de/\n://y",
            "example.com/de/",
            "block",
        ),
        "http://É.planet/": ("É.planet", "/", None, "allow"),
        "http://org/fr/"
        + "a/" * 50_000: ("org", "/fr/" + "a/" * 50_000, "org/fr/", "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    unlabelled_urls = [(url, None) for url in expected] * 2
    options = {"rules": URL_RULES, "tree": TemplateTree(depth=1)}

    actual = run_url_filter(
        spark, unlabelled_urls, "host", "path", "rule", "verdict", **options
    )

    assert actual == [*expected.values()] * 2


def test_templates_are_generalised_merged_and_blocked_based_on_labels(spark):
    def make_labelled_urls(pattern, n_bad, n_good):
        return [(pattern.format(i), i < n_bad) for i in range(n_bad + n_good)]

    labelled_urls = [
        *make_labelled_urls("http://a.test/tag/{}.html", 12, 0),
        *make_labelled_urls("http://a.test/search/{}.html", 9, 1),
        *make_labelled_urls("http://a.test/news/{}.html", 1, 9),
        *make_labelled_urls("http://b.test/tag/{}.html", 0, 9),
        *make_labelled_urls("http://c.test/{}", 3, 0),
        *((f"http://d.test/user/{name}", True) for name in "uvwxyz"),
    ]
    expected = {
        "http://a.test/tag/77.html": ("/{any}/{n}.html", 22, 23 / 26, "block"),
        "http://a.test/search/77.html": ("/{any}/{n}.html", 22, 23 / 26, "allow"),
        "http://a.test//news/77.html/": ("/news/{n}.html", 10, 3 / 14, "allow"),
        "http://b.test/tag/77.html": ("/tag/{n}.html", 9, 2 / 13, "allow"),
        "http://c.test/77": ("/{*}", 3, 5 / 7, "allow"),
        "http://d.test/user/newcomer": ("/user/{*}", 6, 8 / 10, "block"),
        "http://d.test/user/u/posts/1": ("/user/{*}/{**}", 0, 2 / 4, "allow"),
        **{f"http://e.test/5f3a9c0{i}": ("/{id}", 0, 2 / 4, "allow") for i in range(5)},
    }

    actual = run_url_filter(
        spark,
        [*((url, None) for url in expected), *labelled_urls],
        *("template", "labels", "purity", "verdict"),
        rules=[UrlRule("allow", "a.test", "/search/")],
        tree=TemplateTree(depth=2),
    )

    assert actual[: len(expected)] == list(expected.values())


def test_empty_input_returns_no_verdicts(spark):
    assert run_url_filter(spark, [], "verdict") == []


def test_rule_rejects_unknown_verdict():
    with pytest.raises(ValueError, match="verdict"):
        UrlRule("maybe", "org", "/")

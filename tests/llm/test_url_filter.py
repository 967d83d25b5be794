"""Tests for URL rule matching and for the tree classifier on held-out synthetic URLs."""

import random

from starkiln.llm.queries import URL_RULES, url_verdicts
from starkiln.llm.url_filter import filter_urls, fit_url_model
from tests.builders import create_dataframe
from tests.comparison import sort_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id bigint, url string"

# Maps each URL to its expected (host, path, matching rule).
EXPECTED_URL_PARTS = {
    "https://WWW.Example.ORG/es/1?x=/en/": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
    ),
    "http://example.org/en/12#top": ("example.org", "/en/12", "example.org/en/1"),
    "http://example.org/ES/1": ("example.org", "/ES/1", "org/"),
    "http://anexample.org/es/1": ("anexample.org", "/es/1", "org/"),
    "http://org/": ("org", "/", "org/"),
    "http://example.org": ("example.org", "", None),
    "http://example.org?/es/": ("example.org", "", None),
    "http://a.org:80/": ("a.org:80", "/", None),
    "x?y://É.com/de/\n://b.org/": ("É.com", "/de/\n://b.org/", "com/de/"),
    "://a.com/fr/" + "long/" * 40_000: ("a.com", "/fr/" + "long/" * 40_000, "com/fr/"),
    "a.com/fr/": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
}


def test_applies_longest_matching_rule_and_falls_back_to_model(spark, tmp_path):
    create_dataframe(
        spark, PAGES_SCHEMA, list(enumerate(EXPECTED_URL_PARTS)) * 2
    ).write.parquet(f"{tmp_path}/pages.parquet")
    classified_rows = url_verdicts(spark, str(tmp_path)).collect()
    expected = [
        (page_id, *parts) for page_id, parts in enumerate(EXPECTED_URL_PARTS.values())
    ]
    assert sort_rows(row[:4] for row in classified_rows) == sort_rows(expected * 2)
    for row in classified_rows:
        model_verdict = "block" if row.block_score >= 0.5 else "allow"
        assert row.verdict == URL_RULES.get(row.rule, model_verdict)


def test_model_detects_generated_hosts_in_held_out_urls(spread_spark):
    def generate_url(n: int) -> str:
        rng, (site, page) = random.Random(n), generate_text(n, 2).split()
        tld = rng.choice(["com", "net"])
        host_bits = rng.getrandbits(48)
        if n % 3:
            return f"https://{site}.{tld}/{page}/{n}" + rng.choice(["", "?page=2"])
        return f"https://{host_bits:x}.{tld}/{page}" + rng.choice(["", "?a=1&b=2&c=3"])

    training_rows = [(generate_url(n), n % 3 == 0) for n in range(300)] + [
        (None, True),
        (generate_url(1), None),
    ]
    model = fit_url_model(
        create_dataframe(spread_spark, "url string, blocked boolean", training_rows),
        trees=4,
    )
    held_out_df = create_dataframe(
        spread_spark, PAGES_SCHEMA, [(n, generate_url(n)) for n in range(300, 500)]
    )
    classified_rows = filter_urls(
        with_conflicting_columns(held_out_df), {}, model
    ).collect()
    assert (
        sum(
            (row.verdict == "block") == (row.page_id % 3 == 0)
            for row in classified_rows
        )
        >= 195
    )
    assert_conflicting_columns_preserved(classified_rows, replaced=["rule"])


def test_defaults_to_only_label_class_or_allows_without_labels(spark):
    pages_df = create_dataframe(
        spark, PAGES_SCHEMA, [(1, "http://a.com/"), (None, "http://a.net/")]
    )
    for rules, verdict in [({"com/": "block"}, "block"), ({}, "allow")]:
        assert [row.verdict for row in filter_urls(pages_df, rules).collect()] == [
            verdict
        ] * 2
    assert filter_urls(pages_df.limit(0), URL_RULES).collect() == []

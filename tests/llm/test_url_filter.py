"""Tests for URL classification against brute-force rule matching."""

import random

import pytest

from chirptally.llm.url_filter import classify_urls
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    assert_preserves_other_columns,
    frame,
    with_clashing_columns,
)

PAGES = "page_id LONG, url STRING"
RULES = "host STRING, path STRING, verdict STRING"


def _reference_rule_match(host, path, rules):
    matches = [
        (len(rule_host + path_prefix), len(rule_host), verdict, rule_host + path_prefix)
        for rule_host, path_prefix, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matches, default=("allow", None))
    return rule, verdict


@pytest.mark.parametrize(
    ("session", "bits"), [("spark", 64), ("spark", 3), ("shuffling_spark", 64)]
)
def test_random_rules_match_reference_including_hash_collisions_and_join_path(
    request, session, bits
):
    spark = request.getfixturevalue(session)
    rng = random.Random(0)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4)))
        return host, "".join(rng.choices(["/", "/x", "/é1"], k=rng.randint(0, 3)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(120)
    ]
    url_parts = [generate_host_and_path() for _ in range(500)]
    pages_df = frame(
        spark,
        [
            (page_id, "http://{}{}?q".format(*parts))
            for page_id, parts in enumerate(url_parts)
        ],
        PAGES,
    )
    classified_df = classify_urls(
        pages_df, frame(spark, rules, RULES), digest_bits=bits
    )
    expected = [
        (page_id, *parts, *_reference_rule_match(*parts, rules))
        for page_id, parts in enumerate(url_parts)
    ]
    assert collect_sorted_rows(classified_df.drop("url")) == expected


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_handles_edge_case_urls_and_rules(request, session):
    spark = request.getfixturevalue(session)
    long_segment = "a." * 200_000
    rules = [("Example.org", "/es/", "allow"), ("example.org", "/es/", "block")]
    rules += [
        ("net", None, "allow"),
        (None, "/", "allow"),
        ("", "", "allow"),
        ("org", "/", None),
    ]
    cases = {
        None: ("", "", None, "block"),
        "": ("", "", None, "block"),
        "example.net/es/": ("", "", None, "block"),
        "x://É.EXAMPLE.org/es/A#b?c": (
            "É.example.org",
            "/es/A",
            "example.org/es/",
            "block",
        ),
        "://notexample.org/es/": ("notexample.org", "/es/", None, "block"),
        "http://a.net?u=http://example.org/es/": ("a.net", "", "net", "allow"),
        "http://a.net:80/\n": ("a.net:80", "/\n", None, "block"),
        f"http://{long_segment}net/{long_segment}": (
            f"{long_segment}net",
            f"/{long_segment}",
            "net",
            "allow",
        ),
    }
    pages_df = with_clashing_columns(
        frame(spark, [(None, url) for url in cases] * 2, PAGES)
    )
    classified_df = classify_urls(pages_df, frame(spark, rules, RULES), default="block")
    actual = classified_df.select("url", "host", "path", "rule", "verdict").collect()
    assert len(actual) == 2 * len(cases) and all(
        row[1:] == cases[row.url] for row in actual
    )
    assert_preserves_other_columns(classified_df, "host", "path", "rule", "verdict")


def test_uses_default_verdict_without_rules(spark):
    classified_df = classify_urls(
        frame(spark, [(1, "http://example.org/")], PAGES), frame(spark, [], RULES)
    )
    assert collect_sorted_rows(classified_df.select("rule", "verdict")) == [
        (None, "allow")
    ]

"""Test the indexed URL filter against brute-force rule matching."""

from __future__ import annotations

import random
import re

from faultlens.llm.url_filter import RULE_SCHEMA, filter_urls, index_rules
from tests.llm.corpus import ascii_lower, sort_rows, table
from tests.rows import values

# Maps each rule pattern to its verdict, priority and an independently written reference regex.
RULES = {
    "||org/": ("allow", 1, r"^([^/?]*\.)?org/"),
    "||Site.org/en/1": ("block", 1, r"^([^/?]*\.)?site\.org/en/1"),
    "||net/*/Top|": ("block", 1, r"^([^/?]*\.)?net/.*/Top$"),
    "^bets^": ("block", 0, r"(?i)(?<![a-z0-9])bets(?![a-z0-9])"),
    "^site^": ("allow", 0, r"(?i)(?<![a-z0-9])site(?![a-z0-9])"),
    "et*en": ("block", None, r"(?i)et.*en"),
    "?q=(": ("block", 0, r"\?q=\("),
}
EDGE_CASE_URLS = [
    None,
    "",
    "site.org/en/1",
    "://",
    "http://site.org",
    "http://SITE.org?x=/en/1",
    "a://É.ORG/b://c#bets",
]


def brute_force_match_url(url: str | None) -> tuple:
    parts = re.search("://([^/?#]*)([^?#]*)([^#]*)", url or "")
    host, path, query = (
        (ascii_lower(parts[1]), parts[2], parts[3]) if parts else ("", "", "")
    )
    matches = [
        (-1 if priority is None else priority, len(pattern), verdict, pattern)
        for pattern, (verdict, priority, regex) in RULES.items()
        if re.search(regex, host + path + query)
    ]
    *_, verdict, pattern = max(matches, default=("allow", None))
    return host, path, pattern, verdict


def test_verdicts_match_brute_force(either_spark):
    rng = random.Random(0)
    hosts = [
        "site.org",
        "m.Site.org",
        "mysite.org",
        "site.org.net",
        "free-bets.site.com",
        "alphabets.com",
        "org",
    ]
    segments = [
        "/en",
        "/EN",
        "/1",
        "/12",
        "/",
        "/Top",
        "/top",
        "?q=(",
        "#",
        "/BETS",
        "/site.org",
    ]
    urls = [
        f"http://{rng.choice(hosts)}{''.join(rng.choices(segments, k=3))}"
        for _ in range(600)
    ]
    urls += [
        *EDGE_CASE_URLS,
        *EDGE_CASE_URLS,
        "http://long.com/" + "a/" * 50_000 + "bets",
    ]
    rules = [(pattern, *rest[:2]) for pattern, rest in RULES.items()] * 2 + [
        (None, "block", 9),
        ("*", None, 9),
    ]
    pages = table(
        either_spark,
        "url string, address string, verdict string",
        ((url, "mine", "mine") for url in urls),
    )

    verdicts = filter_urls(pages, table(either_spark, RULE_SCHEMA, rules))
    actual = values(verdicts, "url", "address", "host", "path", "pattern", "verdict")
    assert actual == sort_rows(
        (url, "mine", *brute_force_match_url(url)) for url in urls
    )
    assert {row[4] for row in actual} == {None, *RULES}


def test_rules_are_indexed_by_rarest_complete_token(spark):
    tokens = table(
        spark, "token string", zip([""] * 5 + ["org"] * 4 + ["site"] * 3 + ["en"] * 2)
    )
    patterns = ("||site.org/en/1", "||site.org/*x/", "ad")
    rules = table(spark, RULE_SCHEMA, ((pattern, "block", 0) for pattern in patterns))
    token_by_pattern = dict(values(index_rules(rules, tokens), "pattern", "token"))
    assert token_by_pattern == {
        "||site.org/en/1": "en",
        "||site.org/*x/": "site",
        "ad": "",
    }


def test_empty_tables(spark):
    rules = table(spark, RULE_SCHEMA, [])
    assert values(filter_urls(table(spark, "url string", []), rules)) == []
    assert values(
        filter_urls(table(spark, "url string", [("a://b",)]), rules, "block"), "verdict"
    ) == [("block",)]

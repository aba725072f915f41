"""Rule-based URL filtering, using an inverted index so each URL is only tested against a few candidate rules.

Each rule is indexed by the literal token of its pattern that occurs in the fewest URLs. URLs are joined to the index on
their tokens, and only the resulting candidates are evaluated as regular expressions. The rules table can be any size.

Patterns are matched against the URL from the host onwards, excluding any fragment:

- A leading ``||`` anchors the pattern at the host or one of its parent domains, and makes the path case-sensitive.
  Other patterns match anywhere and are case-insensitive.
- ``*`` matches any text. ``^`` matches any character other than an ASCII letter or digit, or either end of the URL.
- A trailing ``|`` anchors the pattern at the end of the URL.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.llm.frames import get_unused_column_name, store
from faultlens.operators.lookup import lookup_join

RULE_SCHEMA = "pattern string, verdict string, priority int"

# Keywords in the URLs of gambling, adult, drug-selling and piracy sites.
UNWANTED_WORDS = """
    bet bets betting bookmaker casino casinos gambling jackpot poker roulette slots
    camgirls escort escorts hentai nsfw nude nudes porn porno xxx
    cialis viagra pills payday keygen torrent torrents warez
""".split()
# Pages without prose: accounts, shopping carts, search results and downloads.
UNWANTED_PAGES = (
    "/wp-admin/",
    "/wp-login.php",
    "/login^",
    "/signin^",
    "/signup^",
    "/cart^",
    "/checkout^",
    "/search?",
)
UNWANTED_FILES = ("apk", "dmg", "exe", "iso", "rar", "zip")
BLOCK_PATTERNS = (
    *(f"^{word}^" for word in UNWANTED_WORDS),
    *UNWANTED_PAGES,
    *(f".{ext}|" for ext in UNWANTED_FILES),
)

_URL_PARTS_REGEX = "(?s)://([^/?#]*)([^?#]*)([^#]*)"
_PATTERN_PARTS_REGEX = r"(?s)^(?:(\|\|)([^/|]*))?(.*?)(\|?)\z"
# An alphanumeric run is a complete token in every matching URL only if the pattern delimits it on both sides.
_WHOLE_TOKEN_REGEX = "(?<=[^a-z0-9*])[a-z0-9]++(?=[^*])"
# Catch-all token added to every URL. Rules with no literal token are indexed under it.
_ANY_TOKEN = ""


def filter_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, ``pattern`` and ``verdict`` to ``pages``, overwriting any columns with those names.

    When several ``rules`` (see ``RULE_SCHEMA``) match a ``url``, precedence goes to the highest priority, then the
    longest pattern, then ``block`` over ``allow``. If none match, ``pattern`` is null and the verdict is ``default``.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends at ``?`` or ``#``. Both are empty if the
    URL is null or has no ``://``. Rules with a null pattern or verdict are ignored, and a null priority ranks lowest.
    Each distinct URL is evaluated once and its verdict is joined back to every row. Empty input returns an empty
    DataFrame.
    """
    host, path, query = (
        F.coalesce(F.regexp_extract("url", _URL_PARTS_REGEX, group), F.lit(""))
        for group in (1, 2, 3)
    )
    host = _lowercase_ascii(host)
    address_col = get_unused_column_name(pages, "address")
    url_parts = {"host": host, "path": path, address_col: F.concat(host, path, query)}
    parsed = pages.drop("pattern", "verdict").withColumns(url_parts)

    addresses = store(
        parsed.select(F.col(address_col).alias("address")).distinct(), "addresses"
    )
    token_array = F.array_distinct(
        F.regexp_extract_all(_lowercase_ascii(F.col("address")), F.lit("[a-z0-9]+"), 0)
    )
    url_tokens = addresses.withColumn(
        "token", F.explode(F.array_append(token_array, _ANY_TOKEN))
    )
    candidates = lookup_join(
        url_tokens, index_rules(rules, url_tokens), ["token"], "inner"
    )
    matches = candidates.filter(F.regexp_like("address", "regex")).groupBy("address")
    matches = matches.agg(
        F.max(F.struct("priority", F.length("pattern"), "verdict", "pattern")).alias(
            "rule"
        )
    )
    matches = matches.select(
        F.col("address").alias(address_col), "rule.pattern", "rule.verdict"
    )
    return (
        lookup_join(parsed, matches, [address_col])
        .drop(address_col)
        .fillna({"verdict": default})
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Deduplicate the rules, adding each pattern's ``regex`` and its ``token`` that occurs in the fewest URLs."""
    rules = rules.select("pattern", "verdict", "priority").dropna(
        subset=["pattern", "verdict"]
    )
    literal_tokens = F.regexp_extract_all(
        _lowercase_ascii(F.col("pattern")), F.lit(_WHOLE_TOKEN_REGEX), 0
    )
    rule_tokens = rules.withColumn(
        "token", F.explode(F.array_append(literal_tokens, _ANY_TOKEN))
    )
    token_counts = rule_tokens.join(
        url_tokens.groupBy("token").count(), "token", "left"
    ).fillna({"count": 0})
    rarest = F.min(F.struct("count", -F.length("token"), "token"))["token"]
    return (
        token_counts.groupBy(rules.columns)
        .agg(rarest.alias("token"))
        .withColumn("regex", _pattern_to_regex(F.col("pattern")))
    )


def _lowercase_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _pattern_to_regex(pattern: Column) -> Column:
    host_anchor, host, rest, end_anchor = (
        F.regexp_extract(pattern, _PATTERN_PARTS_REGEX, group) for group in range(1, 5)
    )
    body = F.regexp_replace(
        F.concat(_lowercase_ascii(host), rest), r"[\p{Punct}&&[^*^]]", r"\\$0"
    )
    body = F.replace(
        F.replace(body, F.lit("*"), F.lit(".*")),
        F.lit("^"),
        F.lit(r"(?:[^A-Za-z0-9]|\A|\z)"),
    )
    prefix = F.when(host_anchor == "", "(?si)").otherwise(r"(?s)\A(?:[^/?]*\.)?")
    return F.concat(prefix, body, F.when(end_anchor == "", "").otherwise(r"\z"))

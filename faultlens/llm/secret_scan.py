"""Finding credentials, and telling live ones from examples by who else has them. Built-in expressions only.

Patterns propose candidates. Their hashes are then counted over the whole corpus, by distinct repositories and
owners: a value that many owners have was copied from documentation, and one that few have is probably theirs.
Secrets themselves are never shuffled or stored.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultlens.llm.frames import get_unused_column_name, store
from faultlens.llm.spans import replace_spans
from faultlens.operators.lookup import lookup_join

EXAMPLE_OWNERS = 3
EXAMPLE_REPOSITORIES = 5
REDACTED = "[REDACTED]"


@dataclass(frozen=True)
class SecretKind:
    """Matches are leftmost and do not overlap. The secret is the ``group`` of a match, which must be its end.

    A secret that lacks ``requires`` is no candidate. One of a ``certain`` kind is reported whatever its verdict.
    Its span is its own, or with ``spans_match`` that of the whole match, such as an assignment from its name on.
    """

    name: str
    pattern: str
    group: int = 0
    requires: str = ""
    certain: bool = False
    spans_match: bool = False


SECRET_KINDS = (
    SecretKind(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        requires=".{8}",
        certain=True,
    ),
    SecretKind("access", "AKIA[A-Z0-9]{12,}", certain=True),
    SecretKind("hex", "[0-9a-f]{32,}", certain=True),
    # The published prefixes of common services' access tokens, and that of signed web tokens.
    SecretKind(
        "prefixed",
        r"(?<![\w.-])(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|npm_|hf_|AIza|eyJ)[\w.-]{19,}\w",
        requires="[0-9]",
    ),
    SecretKind("url_password", r"://[^\s/:@]++:([^\s/@]++)(?=@)", group=1),
    SecretKind(
        "private_key",
        "-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]++|-(?!-))*+-----END [A-Z ]*PRIVATE KEY-----",
    ),
    SecretKind(
        "random",
        "(?<![A-Za-z0-9])[A-Za-z0-9]{24,}",
        requires="^(?=(?:[^0-9]*+[0-9]++){2})(?=(?:[^A-Z]*+[A-Z]++){4})(?=(?:[^a-z]*+[a-z]++){4})",
    ),
)

_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|placeholder|changeme|your|password|xxxx|000000|123456|[<{$]"
# Longer values, such as whole keys, hold one of those words by chance.
_MAX_PLACEHOLDER_LENGTH = 200
_ALPHABET = string.ascii_letters + string.digits
_LEAST_DISTINCT = 6
_SECRETS_TYPE = "array<struct<start: int, end: int, kind: string, verdict: string, n_repositories: long, n_owners: long>>"


def scan_secrets(
    docs: DataFrame,
    repository: str = "doc_id",
    owner: str = "source",
    kinds: Sequence[SecretKind] = SECRET_KINDS,
    example_owners: int = EXAMPLE_OWNERS,
    example_repositories: int = EXAMPLE_REPOSITORIES,
    output: str = "secrets",
) -> DataFrame:
    """Add the column ``output``, replacing one of that name: the secrets in each whole text, by start and kind.

    A secret has its span in code points, its ``kind``, the ``n_repositories`` and ``n_owners`` that have the same
    value, and a ``verdict``. That is ``example`` if both counts reach their limits, else ``placeholder`` if the value
    looks made up, else ``live``. Kinds that are not certain are reported only when live.

    A null or empty text has no secrets. All null owners count as one, as do an owner's null repositories. Repeated
    rows get equal results and raise no count. No rows give no rows.
    """
    candidates = store(
        _find_candidates(docs, repository, owner, kinds), "secret-candidates"
    )
    verdict = (
        F.when(
            (F.col("n_owners") >= example_owners)
            & (F.col("n_repositories") >= example_repositories),
            "example",
        )
        .when(F.col("looks_live"), "live")
        .otherwise("placeholder")
    )
    judged = _with_spans(candidates).join(
        store(ownership(candidates), "ownership"), "value_hash"
    )
    certain = F.col("kind").isin([kind.name for kind in kinds if kind.certain])
    reported = judged.withColumn("verdict", verdict).filter(
        certain | (F.col("verdict") == "live")
    )

    secret = F.struct(
        "start", "rank", "end", "kind", "verdict", "n_repositories", "n_owners"
    )
    by_text = reported.groupBy("text_key").agg(
        F.to_json(F.sort_array(F.collect_list(secret)))
    )
    key = get_unused_column_name(docs, "text_key")
    found = get_unused_column_name(docs, "found")
    joined = lookup_join(
        docs.withColumn(key, _text_hash()), by_text.toDF(key, found), [key]
    )
    return joined.withColumn(
        output, F.from_json(F.coalesce(found, F.lit("[]")), _SECRETS_TYPE)
    ).drop(key, found)


def redact_secrets(
    docs: DataFrame,
    repository: str = "doc_id",
    owner: str = "source",
    only_live: bool = False,
) -> DataFrame:
    """``docs``, with the same rows and columns, and ``[REDACTED]`` in place of what ``scan_secrets`` reports.

    With ``only_live``, examples and placeholders of the certain kinds stay too. Other texts, and nulls, are unchanged.
    """
    name = get_unused_column_name(docs, "secrets")
    spans = (
        F.filter(name, lambda secret: secret["verdict"] == "live")
        if only_live
        else F.col(name)
    )
    scanned = scan_secrets(docs, repository, owner, output=name)
    return scanned.withColumn(
        "text", replace_spans(F.col("text"), spans, REDACTED)
    ).drop(name)


def ownership(candidates: DataFrame) -> DataFrame:
    """The distinct repositories and owners of each value, counted in steps that each combine before they shuffle."""
    holders = (
        candidates.filter("is_candidate")
        .select("value_hash", "owner", "repository")
        .distinct()
    )
    per_owner = holders.groupBy("value_hash", "owner").count()
    return per_owner.groupBy("value_hash").agg(
        F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners")
    )


def _text_hash() -> Column:
    return F.sha2("text", 256)


def _looks_live(value: Column) -> Column:
    unused = F.call_function("translate", F.lit(_ALPHABET), value, F.lit(""))
    is_placeholder = (F.length(value) <= _MAX_PLACEHOLDER_LENGTH) & value.rlike(
        _PLACEHOLDER_PATTERN
    )
    return (len(_ALPHABET) - F.length(unused) >= _LEAST_DISTINCT) & ~is_placeholder


def _find_candidates(
    docs: DataFrame, repository: str, owner: str, kinds: Sequence[SecretKind]
) -> DataFrame:
    """One row per match, with how far its end lies beyond that of the match before it."""

    def matches(rank: int, kind: SecretKind) -> Column:
        parts = F.arrays_zip(
            F.split("text", kind.pattern).alias("gap"),
            F.regexp_extract_all("text", F.lit(kind.pattern), 0).alias("whole"),
            F.regexp_extract_all("text", F.lit(kind.pattern), kind.group).alias(
                "value"
            ),
        )

        def describe(match: Column, number: Column) -> Column:
            value = match["value"]
            return F.struct(
                F.lit(rank).alias("rank"),
                F.lit(kind.name).alias("kind"),
                number.alias("number"),
                (F.length(match["gap"]) + F.length(match["whole"])).alias("advance"),
                F.length(match["whole"] if kind.spans_match else value).alias("length"),
                value.rlike(kind.requires).alias("is_candidate"),
                _looks_live(value).alias("looks_live"),
                F.unhex(F.sha2(value, 256)).alias("value_hash"),
            )

        described = F.transform(
            F.filter(parts, lambda match: match["whole"].isNotNull()), describe
        )
        return F.when(F.col("text").rlike(kind.pattern), described).otherwise(F.array())

    rows = docs.select(
        F.col(repository).alias("repository"), F.col(owner).alias("owner"), "text"
    )
    rows = rows.withColumn("text_key", _text_hash())
    every_match = F.concat(*(matches(rank, kind) for rank, kind in enumerate(kinds)))
    return rows.select("repository", "owner", "text_key", F.inline(every_match))


def _with_spans(candidates: DataFrame) -> DataFrame:
    """The candidates of each distinct text. A running sum over one text's matches gives their offsets."""
    earlier = Window.partitionBy("text_key", "rank").orderBy("number")
    matches = candidates.drop("repository", "owner").distinct()
    located = matches.withColumn("end", F.sum("advance").over(earlier)).filter(
        "is_candidate"
    )
    return located.withColumn("start", F.col("end") - F.col("length"))

"""Test the secret scanner against a Python regex reference. All credentials here are synthetic test data."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from faultlens.llm.secret_scan import redact_secrets, scan_secrets
from tests.llm.corpus import documents, sort_rows, table, with_edge_case_rows
from tests.rows import values

HIGH_CONFIDENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}
HEX = "9f3c" * 4 + "07be" * 4
RANDOM = "Zq7Lm2Xv9Rt4Kb8Nw3Hs6Yd5Pc"
FRAGMENTS = [
    "token",
    "API_key",
    "Secret",
    "=",
    " : ",
    '"',
    "AKIA",
    "QW7ERT",
    HEX[:16],
    HEX,
    "abc",
    " ",
    "\n",
    "😀é",
]
FILE_SCHEMA = "doc_id long, source string, text string"


def find_high_confidence_spans(text: str, whole_matches: bool = False) -> list[str]:
    spans = [
        (match.start(0 if whole_matches else group), rank, kind, match.end(group))
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            HIGH_CONFIDENCE_RULES.items()
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]


def test_high_confidence_spans_match_python_regex(either_spark):
    rng = random.Random(0)
    texts = [f"token={HEX}", "token=secret: swallowed", f"é {HEX}" * 3_000]
    rows = with_edge_case_rows(
        texts + ["".join(rng.choices(FRAGMENTS, k=25)) for _ in range(300)]
    )
    scanned = scan_secrets(
        documents(either_spark, rows, "source", "text_key", "found", "secrets")
    )
    high_confidence = F.filter(
        "secrets", lambda secret: secret["kind"].isin(*HIGH_CONFIDENCE_RULES)
    )
    spans = F.transform(
        high_confidence,
        lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
    )
    expected = sort_rows(
        (doc_id, find_high_confidence_spans(text or ""), "mine")
        for doc_id, text in rows
    )
    assert values(scanned, "doc_id", spans, "found") == expected


def test_owner_count_distinguishes_copied_examples_from_live_credentials(spark):
    multi_owner = [(n, f"owner{n % 3}", f"{n} {RANDOM} {HEX}") for n in range(5)]
    one_owner = [(n, None, f"{n} {RANDOM[::-1]}") for n in range(10, 30)] * 2
    others = [
        (40, "a", "password: changeme123"),
        (41, "a", "db://me:s3cr3tw0rd@host db://me:${PW}@host"),
    ]
    secrets = scan_secrets(
        table(spark, FILE_SCHEMA, multi_owner + one_owner + others)
    ).select("doc_id", F.inline("secrets"))
    assert values(secrets.where("doc_id in (0, 10, 40, 41)").distinct()) == [
        (0, 29, 61, "hex", "example", 5, 3),
        (10, 3, 29, "random", "live", 20, 1),
        (40, 10, 21, "assign", "placeholder", 1, 1),
        (41, 8, 18, "url_password", "live", 1, 1),
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_content(spark):
    key = "-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4\nbm90IGEga2V5\n-----END RSA PRIVATE KEY-----"
    cases = {
        f'😀 token = "{HEX}" é': '😀 token = "[REDACTED]" é',
        HEX: "[REDACTED]",
        f"{'😀' * 1_020} {HEX} " * 40: f"{'😀' * 1_020} [REDACTED] " * 40,
        f"a {key} ghp_{RANDOM}.": "a [REDACTED] [REDACTED].",
        "secret=example-value": "secret=[REDACTED]",
        "Donaudampfschifffahrtsgesellschaft": "Donaudampfschifffahrtsgesellschaft",
        "": "",
        None: None,
    }
    docs = documents(spark, enumerate(cases), "source", "secrets")
    assert values(redact_secrets(docs)) == [
        (n, text, "mine", "mine") for n, text in enumerate(cases.values())
    ]
    assert values(redact_secrets(docs, only_live=True).where("doc_id = 4"), "text") == [
        ("secret=example-value",)
    ]


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark, capsys):
    redacted = redact_secrets(table(spark, FILE_SCHEMA, []))
    redacted.explain(extended=True)
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
    assert values(redacted) == []

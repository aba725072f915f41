"""Test the built-in corpus queries on sample data, and the pipeline on a corpus with injected defects."""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from faultlens.llm import queries, queries_sql
from faultlens.llm.tables import is_holdout, read_corpus_table
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, table
from tests.llm.test_secret_scan import find_high_confidence_spans
from tests.llm.test_token_files import load_reference_tokenizer
from tests.rows import values


@pytest.mark.parametrize(
    ("query", "sql", "name"),
    [
        (queries.url_verdicts, queries_sql.SITE_RULE_MATCHES, "pages"),
        (queries.quality_rule_verdicts, queries_sql.TEXT_COUNTS, "documents"),
    ],
    ids=["site rules", "text counts"],
)
def test_exact_columns_match_reference_sql(spark, large_data, query, sql, name):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{large_data}/{name}.parquet')"
        )
        expected = connection.sql(sql).to_arrow_table()
    assert_same_rows(
        query(spark, large_data).select(expected.column_names).toArrow(), expected
    )


@pytest.mark.parametrize(
    ("query", "flagged", "wanted", "precision", "recall"),
    [
        (queries.toxicity_scores, "predicted = 1", "toxic = 1", 0.97, 0.88),
        (queries.quality_grades, "not kept", "quality = 0", 0.95, 0.9),
        (
            queries.quality_rule_verdicts,
            "n_words >= 50 and not kept",
            "n_words >= 50 and quality = 0",
            0.95,
            0.95,
        ),
    ],
    ids=["toxicity", "quality classifier", "quality rules"],
)
def test_holdout_precision_and_recall_meet_thresholds(
    spark, large_data, query, flagged, wanted, precision, recall
):
    labels = read_corpus_table(spark, large_data, "labels").filter(is_holdout())
    y_pred, y_true = np.array(
        values(
            query(spark, large_data).join(labels, "doc_id"),
            F.expr(flagged),
            F.expr(wanted),
        )
    ).T
    assert y_true[y_pred].mean() >= precision and y_pred[y_true].mean() >= recall


def test_checksums_match_values_recomputed_from_text(spark, small_data):
    doc_ids, texts = zip(
        *values(read_corpus_table(spark, small_data, "documents"), "doc_id", "text")
    )
    ids = [
        np.array([*tokens, 2], "<u4")
        for tokens in map(load_reference_tokenizer(), texts)
    ]
    expected = zip(
        doc_ids,
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(zlib.crc32, ids),
    )
    assert values(queries.token_files(spark, small_data)) == list(expected)

    spans = (
        ",".join(find_high_confidence_spans(text, whole_matches=True)) for text in texts
    )
    digests = (hashlib.sha256(doc_spans.encode()).hexdigest() for doc_spans in spans)
    assert values(
        queries.secret_findings(spark, small_data), "doc_id", "base_sha256"
    ) == list(zip(doc_ids, digests))


def test_extracts_article_text_from_sample_pages(spark, large_data):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "<[^>]+>", page[page.index("<article>") : page.index("</article>")]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = queries.page_texts(spark, large_data).join(
        read_corpus_table(spark, large_data, "pages"), "page_id"
    )
    assert (
        np.mean(
            [
                text == extract_article(page)
                for text, page in values(pages, "text", "html")
            ]
        )
        >= 0.99
    )


def write_data_folder(spark, data_dir, rows, labels, benchmark_items) -> str:
    docs = documents(spark, rows, "lang", "score", "found").withColumn(
        "source", (F.col("doc_id") % 7).cast("string")
    )
    docs.withColumn("n_chars", F.length("text").cast("long")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, "item_id long, text string", benchmark_items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_assignment_span_covers_name_and_value(spark, tmp_path):
    # These credentials are synthetic test data.
    cases = {
        f'😀 token = "{"9f3c07be" * 4}"': (1, 0, 1, "assign:2:43,hex:11:43"),
        "API_key:AKIAQW7ERTQW7ERT": (1, 1, 0, "assign:0:24,access:8:24"),
        "password = q8Zr41x secret=q8Zr41xw": (1, 0, 0, "assign:19:34"),
        None: (0, 0, 0, ""),
    }
    findings = queries.secret_findings(
        spark, write_data_folder(spark, tmp_path, enumerate(cases), [], [])
    )
    expected = [
        (n, *row, hashlib.sha256(row[-1].encode()).hexdigest())
        for n, row in enumerate(cases.values())
    ]
    assert (
        values(
            findings, "doc_id", "n_assign", "n_access", "n_hex", "spans", "base_sha256"
        )
        == expected
    )


def test_each_pipeline_stage_removes_only_its_target_defect(spark, tmp_path, target):
    # The toxic words and the credential are synthetic test data.
    toxic = [(n, f"{generate_text(n, 70)} grobnax zwarfish") for n in range(200, 240)]
    clean = list(
        enumerate(
            [
                *(generate_text(n, 80) for n in range(150)),
                *EDGE_CASE_TEXTS,
                generate_text(999, 20_000),
            ]
        )
    )
    duplicates = [
        clean[0],
        (300, clean[1][1]),
        (301, f"{clean[2][1]} more"),
        (None, clean[3][1]),
    ]
    leaks = [
        (400, f"{generate_text(400, 50)} {generate_text(500, 20)}"),
        (401, f"{generate_text(401, 50)} token=q8Zr41xw0"),
    ]
    labels = [*((n, 0) for n in range(150)), *((n, 1) for n, _ in toxic)]
    data_dir = write_data_folder(
        spark,
        tmp_path,
        clean + toxic + duplicates + leaks,
        labels,
        [(1, generate_text(500, 30))],
    )

    chunks = corpus_pipeline.run(spark, data_dir, target)
    expected = [
        *clean,
        (400, f"{generate_text(400, 50)} …"),
        (401, f"{generate_text(401, 50)} token=[REDACTED]"),
    ]
    redacted_docs = spark.read.parquet(f"{target}/secrets")
    assert (
        redacted_docs.schema == read_corpus_table(spark, data_dir, "documents").schema
    )
    assert values(redacted_docs, "doc_id", "text") == expected
    assert redacted_docs.filter("n_chars != length(text)").isEmpty()
    assert values(chunks.filter("token_start = 0"), "doc_id") == [
        (doc_id,) for doc_id, _ in expected
    ]
    assert (
        corpus_pipeline.run(spark, data_dir, target).inputFiles() == chunks.inputFiles()
    )

    contaminated = (
        queries.benchmark_contamination(spark, data_dir)
        .filter("contaminated")
        .drop("spans")
    )
    assert values(contaminated) == [
        (400, 70, 20, 1, hashlib.sha256(b"1").hexdigest(), True)
    ]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        values(
            corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, [], [], []))
        )
        == []
    )

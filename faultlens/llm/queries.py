"""Queries that run each corpus operator on a data directory with production settings. Each takes (spark, data_dir)."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.llm.decontamination import find_contamination
from faultlens.llm.frames import create_literal_df, store
from faultlens.llm.html_extraction import fit_default_extractor, extract_main_text
from faultlens.llm.jaccard_join import jaccard_join
from faultlens.llm.packing import pack_documents
from faultlens.llm.quality_classifier import fit_ordinal
from faultlens.llm.quality_rules import fit_label_model, with_text_signals
from faultlens.llm.secret_scan import SECRET_KINDS, scan_secrets
from faultlens.llm.tables import is_holdout, read_corpus_table, read_training_labels
from faultlens.llm.token_files import read_token_files, write_token_files
from faultlens.llm.tokenizing import TextEncoder
from faultlens.llm.toxicity import THRESHOLD, fit_toxicity
from faultlens.llm.url_filter import BLOCK_PATTERNS, RULE_SCHEMA, filter_urls
from faultlens.session import create_scratch_folder

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_PROBABILITY = 0.5
# Domain and path-prefix rules that override the generic block patterns.
SITE_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade (0 poor, 1 good but toxic, 2 good) and whether grade >= 1 is likely."""
    docs = _texts(spark, data_dir)
    grade = F.when(F.col("quality") == 0, 0).when(
        F.col("quality") == 1, 2 - F.col("toxic")
    )
    model = fit_ordinal(
        docs,
        read_training_labels(spark, data_dir).withColumn("grade", grade),
        n_grades=3,
    )
    return model.grade(docs, at_least=1).select(
        "doc_id",
        (F.col("tail_probability") >= MIN_PROBABILITY).alias("kept"),
        "expected_grade",
        "tail_probability",
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as range-coded token ids, read it back, and return each document's offset and checksum."""
    path = f"{create_scratch_folder(spark, 'token-files')}/shards"
    write_token_files(_texts(spark, data_dir), path, TextEncoder())
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise benchmark overlap per document: matched words, matched benchmark items and the spans to remove."""
    return find_contamination(
        _texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        _format_spans(F.col("spans"), "start", "end").alias("spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in packed 2,048-token sequences. No sequence repeats a source or a text."""
    return pack_documents(
        read_corpus_table(spark, data_dir, "documents"), TextEncoder()
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the secrets found in each document, with counts of likely live ones and widely copied examples.

    For high-confidence (``certain``) kinds the span covers the full match, so an assignment starts at the key name.
    """

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    certain_kinds = [kind.name for kind in SECRET_KINDS if kind.certain]
    kinds = [replace(kind, spans_match=kind.certain) for kind in SECRET_KINDS]
    docs = read_corpus_table(spark, data_dir, "documents")
    return scan_secrets(docs, repository="doc_id", owner="source", kinds=kinds).select(
        "doc_id",
        *(
            F.size(filter_secrets("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in certain_kinds
        ),
        F.sha2(
            _format_spans(
                filter_secrets("kind", *certain_kinds), "kind", "start", "end"
            ),
            256,
        ).alias("base_sha256"),
        _format_spans(F.col("secrets"), "kind", "start", "end").alias("spans"),
        *(
            F.size(filter_secrets("verdict", verdict))
            .cast("long")
            .alias(f"n_{verdict}")
            for verdict in ("live", "example")
        ),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate such as menus, ads and comments."""
    pages = extract_main_text(
        read_corpus_table(spark, data_dir, "pages"), fit_default_extractor(spark)
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, from a model trained without the one-third holdout set."""
    docs = _texts(spark, data_dir)
    model = fit_toxicity(docs, read_training_labels(spark, data_dir))
    scored = docs.select(
        "doc_id", is_holdout().alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page URL as allowed or blocked. Site rules take precedence over the generic patterns."""
    site_rules = [(f"||{site}", verdict, 1) for site, verdict in SITE_RULES.items()]
    rules = create_literal_df(
        spark,
        site_rules + [(pattern, "block", 0) for pattern in BLOCK_PATTERNS],
        RULE_SCHEMA,
    )
    classified = filter_urls(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url"), rules
    )
    matched_site = F.when(
        F.col("pattern").startswith("||"), F.substr("pattern", F.lit(3))
    )
    return classified.select(
        "page_id", "host", "path", matched_site.alias("rule"), "verdict", "pattern"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count (5-word shingles, Jaccard threshold 0.75)."""
    return jaccard_join(_texts(spark, data_dir))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents to keep: those that pass the length and repetition filters and the label model threshold."""
    signals = store(
        with_text_signals(_texts(spark, data_dir)).drop("text"), "text-signals"
    )
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    scored = fit_label_model(signals).judge(signals)
    return scored.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & (F.col("quality_probability") >= MIN_PROBABILITY)).alias(
            "kept"
        ),
        "quality_probability",
        F.array_join("objections", ",").alias("objections"),
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, with each span's fields joined by colons."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *(span[field] for field in fields))
        ),
        ",",
    )

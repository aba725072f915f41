"""Pipeline that turns raw documents into packed training sequences.

Every stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the labels
and the benchmark. All stages except the last preserve the input schema. Texts are never truncated. Null and empty
texts are scored like any other and then pass through unchanged. Nulls in other columns never cause a row to be
dropped, extra columns are preserved regardless of their names, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.llm.decontamination import remove_contamination
from faultlens.llm.frames import get_unused_column_name
from faultlens.llm.jaccard_join import drop_near_duplicates
from faultlens.llm.packing import pack_documents
from faultlens.llm.secret_scan import redact_secrets
from faultlens.llm.tables import read_corpus_table, read_training_labels
from faultlens.llm.tokenizing import TextEncoder
from faultlens.llm.toxicity import drop_toxic_documents, fit_toxicity
from faultlens.session import create_scratch_folder
from faultlens.sources.files import Folder


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``. Identical texts get the same result."""
    model = fit_toxicity(
        read_corpus_table(spark, sf_dir, "documents"),
        read_training_labels(spark, sf_dir),
    )
    return drop_toxic_documents(docs, model)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping exactly one row per group: the document with the smallest id."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages from the texts, and drop documents that contain nothing else."""
    return _transform_texts(
        docs,
        partial(
            remove_contamination,
            benchmark=read_corpus_table(spark, sf_dir, "benchmark"),
        ),
    )


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, treating each document as a repository and its source as the owner. No rows are dropped."""
    return _transform_texts(
        docs, partial(redact_secrets, repository="doc_id", owner="source")
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences and return one row per document chunk."""
    return pack_documents(docs, TextEncoder())


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage is written as Parquet to ``output/<name>`` and read back by the next, so ``output/secrets`` contains
    the texts that the packed chunks refer to. Rerunning with the same ``output`` resumes after the last completed
    stage. If ``output`` is omitted, stages are written to a scratch directory that lasts as long as the application.
    """
    output_dir = Folder(spark, output or create_scratch_folder(spark, "corpus"))
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = output_dir / name
        if not (stage_dir / "_SUCCESS").exists():
            if stage_dir.names():
                raise FileExistsError(
                    f"{stage_dir.path} holds files of an unfinished stage"
                )
            stage(spark, docs, sf_dir).write.mode("append").parquet(stage_dir.path)
        docs = spark.read.parquet(stage_dir.path)
    return docs


def _transform_texts(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` and update ``n_chars`` for rows whose text length changed."""
    original_length_col = get_unused_column_name(docs, "length_before")
    length = F.length("text")
    transformed = transform(docs.withColumn(original_length_col, length))
    n_chars = F.when(length != F.col(original_length_col), length).otherwise(
        F.col("n_chars")
    )
    return transformed.withColumn("n_chars", n_chars).drop(original_length_col)

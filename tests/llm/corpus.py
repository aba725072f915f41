"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ba de ki lo mu na pe ri so tu vé".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "É é 😀\xa0İ K",
    "a\x00b\x1cc\x85d",
    "one two\n\none two\n \n \none two\r",
]


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build a ``doc_id``/``text`` DataFrame, with ``extra_columns`` set to ``"mine"`` to test for name collisions."""
    return table(spark, "doc_id long, text string", rows).withColumns(
        dict.fromkeys(extra_columns, F.lit("mine"))
    )


def with_edge_case_rows(texts: list[str]) -> list[tuple]:
    """Number ``texts`` from 0 and append edge-case texts, a long text, a duplicate row, a duplicate ID and null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, generate_text(-1, 40_000)]))
    return [
        *rows,
        rows[0],
        (1, "another text of this id"),
        (None, texts[0]),
        (None, None),
    ]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order of ``tests.rows.values``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()

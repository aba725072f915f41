"""Tests for the size limit on Arrow batches passed to Python UDFs."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from faultlens.llm.batches import SLICE_BYTES, limit_arrow_batch_size
from tests.rows import values

BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_batches_of_long_texts_stay_within_byte_limit(spark):
    session = spark.newSession()
    limit_arrow_batch_size(session)
    batch_bytes = F.arrow_udf(
        lambda texts: pa.array([texts.nbytes] * len(texts)), "long"
    )
    long_text = F.repeat(F.col("id").cast("string"), 2_500).alias("text")
    texts = session.range(1_000, 3_000, numPartitions=1).select(long_text)
    sizes = [size for size, in values(texts.select(batch_bytes("text")))]
    assert len(sizes) == 2_000 and SLICE_BYTES / 2 < max(sizes) <= SLICE_BYTES


def test_preserves_explicitly_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_KEY, "32m")
    limit_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_KEY) == "32m"

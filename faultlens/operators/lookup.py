"""Join a large DataFrame to a lookup table whose size is not known in advance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.session import materialize

BROADCAST_SETTING = "spark.faultlens.maxBroadcastBytes"

_DEFAULT_MAX_BROADCAST_BYTES = 64 * 1024 * 1024
_BYTES_PER_FIELD = 16


class Lookup:
    """A lookup table that is materialized and sized once, then joined to any number of batches.

    If ``fits_broadcast`` is true, a broadcast join avoids shuffling the batches. Otherwise a sort-merge join
    shuffles both sides, and adaptive query execution handles skewed keys.
    """

    def __init__(self, lookup_df: DataFrame):
        df = materialize(lookup_df)
        self._rows = F.broadcast(df) if fits_broadcast(df) else df.hint("merge")

    def join(self, df: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
        return df.join(self._rows, list(keys), how)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` through a single-use ``Lookup``."""
    return Lookup(lookup_df).join(df, keys, how)


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the estimated size of ``df`` is within ``spark.faultlens.maxBroadcastBytes``.

    Assumes a flat schema of numeric and string columns.
    """
    return (df.agg(F.sum(row_bytes(df))).first()[0] or 0) <= max_broadcast_bytes(
        df.sparkSession
    )


def max_broadcast_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_SETTING, str(_DEFAULT_MAX_BROADCAST_BYTES)))


def row_bytes(df: DataFrame) -> Column:
    """Estimate each row's in-memory size in bytes, assuming a flat schema of numeric and string columns."""
    string_sizes = (
        F.coalesce(F.octet_length(name), F.lit(0))
        for name, dtype in df.dtypes
        if dtype == "string"
    )
    return sum(string_sizes, F.lit(_BYTES_PER_FIELD * len(df.columns)))

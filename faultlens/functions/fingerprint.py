"""Hash fingerprints that avoid shuffling full values when they are only compared for equality."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fingerprint(*columns: str) -> dict[str, Column]:
    """Return two named 64-bit hashes of the columns. The chance of any collision in 10^12 rows is about 10^-15.

    Spark's hash functions skip nulls, so each column's null indicator is hashed as well.
    """
    hash_inputs = [*columns, *map(F.isnull, columns)]
    return {
        f"_fingerprint_{seed}": F.xxhash64(F.lit(seed), *hash_inputs) for seed in (1, 2)
    }

"""Look up rows by a key that may be very common on one side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 64  # parts that rows with one key are spread over


def looked_up(rows: DataFrame, key: str, spread: str, table: DataFrame) -> DataFrame:
    """Left join ``table``, which has each ``key`` once, to ``rows``, where one key may be very common.

    Rows with one key are spread by the hash of column ``spread``; each part that exists gets its own
    copy of the key's row. ``rows`` are read twice.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(SALTS)))
    parts = salted.select(key, "_salt").distinct().join(table, key)
    return salted.join(parts, [key, "_salt"], "left").drop("_salt")

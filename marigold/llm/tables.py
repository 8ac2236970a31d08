"""Intermediate tables in the shared checkpoint folder, and their use in joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text bytes up to which a table is sent to every executor.
BROADCAST_BYTES = 32 << 20


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write a table and read it back: later steps start from the files, and a
    lost executor costs no more than its own tasks."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, text: str, limit: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` with a broadcast hint if its rows, measured by column ``text`` and
    32 bytes each, stay within ``limit``; otherwise joins shuffle as usual."""
    size = df.agg(F.sum(F.octet_length(text) + 32)).first()[0] or 0
    return F.broadcast(df) if size <= limit else df

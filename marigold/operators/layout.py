"""File layout: clustering and Z-ordering of rows before a write.

Both keep every row unchanged and only decide which rows share a file, so
Parquet min/max statistics let later scans skip files. Range partitioning
samples its bounds, so a hot value is spread over several tasks when the
trailing columns vary, and adaptive execution sizes the partitions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_Z = "__zorder"


def cluster_by(df: DataFrame, keys: Sequence[str], spread: Sequence[str] = ()) -> DataFrame:
    """Range-partition on ``keys`` (plus ``spread`` columns that split a hot
    key over several files) and sort each partition by them."""
    cols = [F.col(c).asc_nulls_last() for c in [*keys, *spread]]
    return df.repartitionByRange(*cols).sortWithinPartitions(*cols)


def with_buckets(df: DataFrame, columns: Mapping[str, str], buckets: int, rel_error: float = 0.01) -> DataFrame:
    """Add order-preserving bucket numbers in [0, buckets) for numeric columns;
    ``columns`` maps each to the name of its new one. Bounds are approximate quantiles,
    found for all columns in one pass (a handful of numbers reach the driver). Nulls go
    to bucket 0."""
    found = df.stat.approxQuantile(list(columns), [i / buckets for i in range(1, buckets)], rel_error)
    # Bounds are looked up by halving. Spelled out as conditions they would make
    # methods that the JVM never compiles.
    splits = [sorted({-math.inf, *(bounds or [0.0]), math.inf}) for bounds in found]
    bucketizer = Bucketizer(splitsArray=splits, inputCols=list(columns), outputCols=list(columns.values()), handleInvalid="keep")
    return bucketizer.transform(df).withColumns({c: F.coalesce(F.col(c).cast("int"), F.lit(0)) for c in columns.values()})


def interleave_bits(a: Column, b: Column, bits: int) -> Column:
    """Morton (Z-order) code of two non-negative bucket numbers below 2**bits."""
    z = F.lit(0).cast("long")
    for i in range(bits):
        z = z + F.shiftleft(F.bit_get(a.cast("long"), F.lit(i)).cast("long"), 2 * i + 1)
        z = z + F.shiftleft(F.bit_get(b.cast("long"), F.lit(i)).cast("long"), 2 * i)
    return z


def zorder_by(df: DataFrame, first: Column, second: Column, bits: int = 6, within: str | None = None) -> DataFrame:
    """Co-locate rows close in both ``first`` and ``second`` (numeric columns):
    bucket each by sampled quantiles, interleave the bucket bits, then range
    partition and sort on that code. The two columns follow the code in the
    range key, so a heavy cell of the grid is still split over several tasks
    instead of landing in one file. With ``within``, the column a table is partitioned
    by, that column leads: a task then writes into few partitions, not into all of
    them. Rows are unchanged."""
    n = 1 << bits
    # Values, buckets and code are columns of their own, so each is computed once a row.
    a, b = f"{_Z}_first", f"{_Z}_second"
    out = df.withColumns({a: first, b: second})
    buckets = {c: f"{c}_bucket" for c in (a, b)}
    code = interleave_bits(*[F.col(c) for c in buckets.values()], bits)
    out = with_buckets(out, buckets, n).withColumn(_Z, code).drop(*buckets.values())
    key = [F.col(_Z), F.col(a).asc_nulls_last(), F.col(b).asc_nulls_last()]
    lead = [F.col(within).asc_nulls_last()] if within else []
    return out.repartitionByRange(*lead, *key).sortWithinPartitions(*key).drop(_Z, a, b)

"""Repeatable deduplication: keep one row per key under a total order.

All winners are picked with ``row_number() = 1`` over a window partitioned by
the key. Spark plans this as a ``WindowGroupLimit`` on both sides of the
shuffle, so each map task forwards at most one row per key: a key that holds
a third of all rows costs no more shuffle than any other key.
Window partitioning groups nulls together, so null keys match null keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__rank_in_key"


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys`` value (nulls equal): the first under ``order``.

    ``order`` must be a total order over the rows that may differ, otherwise
    the survivor is arbitrary; callers end it with tie-breaking columns.
    """
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def tiebreak_order(
    first: Sequence[Column], rest: Sequence[str], exclude: Sequence[str] = ()
) -> list[Column]:
    """``first``, then every column of ``rest`` not in ``exclude`` ascending,
    nulls last: turns a partial order into a repeatable total one."""
    skip = set(exclude)
    return list(first) + [F.col(c).asc_nulls_last() for c in rest if c not in skip]


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Newest row per key by ``order_by``; ties broken on the other columns
    in schema order, ascending, nulls last."""
    order = tiebreak_order([F.col(order_by).desc_nulls_last()], df.columns, [*keys, order_by])
    return keep_first(df, keys, order)


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "n") -> DataFrame:
    """Key values occurring more than once, with their row count (nulls form a group)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def assert_unique(df: DataFrame, keys: Sequence[str], what: str = "rows") -> None:
    """Raise ``ValueError`` if any key value occurs twice (nulls compare equal)."""
    dup = duplicate_keys(df, keys).limit(1).collect()
    if dup:
        raise ValueError(f"{what}: duplicate key {dict(dup[0].asDict())} on {list(keys)}")

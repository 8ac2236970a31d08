"""Data checks and inspection reports over DataFrames.

Checks return failure counts as rows instead of raising, so a report can list
every failing check. Each check is one aggregation: null counts for many
columns share a single pass, and key checks aggregate before they shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marigold.operators.dedup import duplicate_keys


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, failures): rows where each column is null, in one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(f"stack({len(columns)}, {stack}) as (column_name, failures)")


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """One row: number of distinct non-null values occurring more than once."""
    dup = duplicate_keys(df.where(F.col(column).isNotNull()).select(column), [column])
    return dup.agg(F.count(F.lit(1)).alias("failures"))


def orphans(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-null ``column`` value is absent from ``parent``."""
    keys = parent.select(F.col(field).alias("__parent_key")).distinct()
    present = child.where(F.col(column).isNotNull())
    return present.join(keys, present[column] == keys["__parent_key"], "left_anti")


def orphan_count(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    return orphans(child, column, parent, field).agg(F.count(F.lit(1)).alias("failures"))


def distinct_with_null(c: str) -> Column:
    """Number of distinct values of ``c``, a null (if present) counting as one."""
    return F.count_distinct(F.col(c)) + F.max(F.col(c).isNull().cast("long")).cast("long")


def match_rate(total: Column, matched: Column) -> Column:
    """100 * matched / total rounded half away from zero to one decimal, in
    exact integer arithmetic; null when total is 0."""
    n = (F.lit(2000) * matched + total).cast("decimal(38,0)")
    d = (F.lit(2) * total).cast("decimal(38,0)")
    tenths = (n - n % d) / d
    return F.when(total > 0, tenths.cast("double") / F.lit(10.0))


def ranked_top(
    df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank"
) -> DataFrame:
    """The first ``k`` rows under ``order`` with their rank 1..k. The sort is a
    top-k (each task keeps k rows); numbering runs only over those k rows."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))

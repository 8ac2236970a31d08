"""Rows in ascending id order, spread over tasks.

A global order is needed in two places: to find each document's successor and
to lay out files by id. Neither may pass through one task, so ids are cut into
ranges of about equal row counts, every range becomes one partition, and only
one number per range visits the driver.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGE = "__range"


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_id_range(df: DataFrame, key: str, ranges: int) -> tuple[DataFrame, int]:
    """Add ``__range``: 0, 1, ... ascending with the numeric column ``key``.

    Returns the frame and the number of ranges. Equal keys share a range; null
    keys fall into the last one. Cut points are approximate quantiles, so
    ranges hold about equally many rows however the ids are spaced.
    """
    steps = [i / ranges for i in range(1, ranges)]
    cuts = sorted(set(df.approxQuantile(key, steps, 0.25 / ranges) or [])) if steps else []
    if not cuts:
        return df.withColumn(RANGE, F.lit(0)), 1
    splits = [float("-inf"), *cuts, float("inf")]
    cut = Bucketizer(splits=splits, inputCol="__key", outputCol="__cut", handleInvalid="keep")
    placed = cut.transform(df.withColumn("__key", F.col(key).cast("double")))
    last = len(splits) - 2
    placed = placed.withColumn(RANGE, F.least(F.col("__cut").cast("int"), F.lit(last)))
    return placed.drop("__key", "__cut"), last + 1

"""Mix sources to target weights by repeating or thinning out their documents.

Each source's words are summed, a target share follows from its weight, and the
ratio of the two is the source's repetition rate. A document is taken
floor(rate) times, and once more with a probability equal to the remaining
fraction, decided by a hash of its key: reruns agree, no source passes through
one task, and sources meet their targets up to chance.

Defined results: null texts have no words; rows without a source form a source
of their own; a source without words has target 0 and none of its rows is
taken; rows that share a key share the decision.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marigold.sources.raw import read_records

#: Weights by source in code-point order, repeating; rows without a source come last.
WEIGHTS = (5.0, 2.0, 1.0)
#: A source is taken at most this many times over.
MAX_REPEATS = 3
SEED = 17


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """(source, source_size, target) from rows of (source, size).

    All sizes together are shared out by weight; what exceeds ``max_repeats``
    times a source's size is reshared among the others. In order of size per
    weight, the sources that reach their limit come first, so one pass finds
    the level the others share. The windows see one row per source."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    sources = sources.withColumn("weight", F.element_at(cycle, (place - 1) % len(weights) + 1))
    sources = sources.withColumn("most", (F.col("source_size") * max_repeats).cast("double"))
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    sources = sources.withColumn("level", level).withColumn("place", F.row_number().over(by_limit))
    below = F.when(F.col("level") <= F.col("most") / F.col("weight"), F.struct("place", "level"))
    sources = sources.withColumn("shared", F.min(below).over(everything)["level"])
    target = F.least("most", F.col("shared") * F.col("weight"))
    return sources.select("source", "source_size", target.alias("target"))


def with_copies(docs: DataFrame, key: str, source: str, text: str, weights: Sequence[float], max_repeats: int, seed: int) -> DataFrame:
    """``docs`` with a struct column ``mix``: size, source_size, target and copies."""
    sized = docs.withColumn("__size", word_count(F.col(text)))
    targets = source_targets(sized.select(F.col(source).alias("source"), F.col("__size").alias("size")), weights, max_repeats)
    planned = sized.join(targets.select(F.col("source").alias("__source"), F.struct("source_size", "target").alias("__plan")), F.col(source).eqNullSafe(F.col("__source")))
    rate = F.least(F.col("__plan.target") / F.nullif(F.col("__plan.source_size"), F.lit(0)), F.lit(float(max_repeats)))
    rate = F.coalesce(rate, F.lit(0.0))
    chance = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 53)) / float(1 << 53)
    copies = F.floor(rate) + F.when(chance < rate - F.floor(rate), 1).otherwise(0)
    mix = F.struct(F.col("__size").alias("size"), "__plan.source_size", "__plan.target", copies.cast("int").alias("copies"))
    return planned.withColumn("mix", mix).select(*[c for c in docs.columns if c != "mix"], "mix")


def mix_sources(docs: DataFrame, key: str, source: str, text: str, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it."""
    planned = with_copies(docs, key, source, text, weights, max_repeats, seed)
    taken = planned.withColumn("mix", F.explode(F.array_repeat(F.lit(True), F.col("mix.copies"))))
    return taken.select(*docs.columns)


def document_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every document: doc_id, size, source_size, target
    (its source's) and taken (words, repeats counted)."""
    docs = read_records(spark, data_dir, "documents").select("doc_id", "source", "text")
    planned = with_copies(docs, "doc_id", "source", "text", WEIGHTS, MAX_REPEATS, SEED)
    return planned.select("doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"))

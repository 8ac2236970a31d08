"""Near-duplicate documents by SimHash, linked through popcount cells.

A fingerprint's bits are the majority votes of its shingle hashes, so texts
that share most shingles differ in few bits. To find all pairs within
``max_bits``, fingerprints are first embedded: each segment of two bits becomes
its number of set bits. The Manhattan distance of two embeddings never exceeds
the number of differing bits, so each fingerprint enters its own grid cell and
those within half the distance; fingerprints that share no cell cannot be a
pair and drop out. The others are verified exactly in the same way on the bits
themselves: two fingerprints are within ``2r`` bits just when some value lies
within ``r`` bits of both. Such a value's neighbours are linked to the smallest
of them, so work grows with the number of fingerprints, never with the number
of pairs, however large a group of copies is.

Defined results: null texts count as empty; a text without words has
fingerprint 0 and links like any other; a text of fewer words than a shingle is
one shingle; repeated texts share a fingerprint and so a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marigold.llm.components import smallest_reachable
from marigold.llm.tables import stored
from marigold.session import new_workspace
from marigold.sources.raw import read_records

HASH_SEED = 42
#: Words per shingle, and differing bits up to which documents are near-duplicates.
SHINGLE_WORDS = 3
MAX_BITS = 2
#: Hashes unpacked to bits at a time; bounds memory on very long texts.
VOTES_AT_ONCE = 1 << 16


def fingerprint_of(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash, unsigned, over lower-cased (A-Z) words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(s), HASH_SEED) for s in shingles), dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), VOTES_AT_ONCE):
        some = hashes[at : at + VOTES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    majority = np.packbits(votes * 2 > len(hashes), bitorder="little")
    return int(majority.view("<u8")[0])


def simhash(text: Column, shingle_words: int) -> Column:
    """Fingerprint column, as the signed long with the same 64 bits."""

    @F.pandas_udf("long")
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            bits = np.array([fingerprint_of(x, shingle_words) for x in batch], dtype=np.uint64)
            yield pd.Series(bits.view(np.int64))

    return sign(text)


LOW_BITS = 0x5555555555555555


def popcount_cell(bits: Column) -> Column:
    """The embedding: set bits (0 to 2) of each two-bit segment, packed in place."""
    upper = F.shiftrightunsigned(bits, 1)
    both = bits.bitwiseAND(upper).bitwiseAND(F.lit(LOW_BITS))
    one = bits.bitwiseXOR(upper).bitwiseAND(F.lit(LOW_BITS))
    return F.shiftleft(both, 1).bitwiseOR(one)


#: SQL for all values one step from ``x``: a segment's count one higher or lower
#: (0 and 1, or 1 and 2, swapped) ...
NEXT_CELLS = """concat(
    transform(filter(sequence(0, 31), i -> (shiftrightunsigned(x, 2 * i) & 3L) < 2), i -> x ^ shiftleft(1L, 2 * i)),
    transform(filter(sequence(0, 31), i -> (shiftrightunsigned(x, 2 * i) & 3L) > 0), i -> x ^ shiftleft(3L, 2 * i)))"""
#: ... or one bit flipped.
NEXT_BITS = "transform(sequence(0, 63), i -> x ^ shiftleft(1L, i))"


def spread_around(rows: DataFrame, value: str, next_values: str, steps: int) -> DataFrame:
    """One row for each value at most ``steps`` steps from column ``value``."""
    ball = f"array({value})"
    for _ in range(steps):
        ball = f"array_distinct(concat({ball}, flatten(transform({ball}, x -> {next_values}))))"
    return rows.withColumn(value, F.explode(F.expr(ball)))


def link_near(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between ids whose fingerprints differ in at most ``max_bits``.

    ``fingerprints`` has distinct ``bits``, each with an ``id``. The links
    connect the same groups as all pairs within the distance would. Each
    fingerprint is in as many links at most as there are values within half
    the distance."""
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    reach = max_bits // 2
    # A few bytes a row become many rows: spread by rows before, not by size.
    fingerprints = fingerprints.repartition(int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    cells = spread_around(fingerprints.withColumn("cell", popcount_cell(F.col("bits"))), "cell", NEXT_CELLS, reach)
    shared = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("cell")
    candidates = cells.join(shared, "cell", "left_semi").select("id", "bits").distinct()
    values = spread_around(candidates.withColumn("value", F.col("bits")), "value", NEXT_BITS, reach)
    # At most as many distinct fingerprints share a value as lie within ``reach`` bits of it.
    met = values.groupBy("value").agg(F.collect_list("id").alias("ids")).where(F.size("ids") > 1)
    links = met.select(F.explode("ids").alias("a"), F.array_min("ids").alias("b"))
    return links.where("a <> b").distinct()


def group_near_duplicates(docs: DataFrame, key: str, text: str, shingle_words: int, max_bits: int) -> DataFrame:
    """(key, bits, component) per row of ``docs``: its fingerprint, and the
    smallest key of its group of near-duplicates (itself if it has none)."""
    work = new_workspace(docs.sparkSession, "simhash")
    signed = stored(docs.select(key, simhash(F.col(text), shingle_words).alias("bits")), f"{work}/bits")
    distinct = signed.groupBy("bits").agg(F.min(key).alias("id"))
    members = smallest_reachable(link_near(distinct, max_bits))
    groups = distinct.join(members, F.col("id") == F.col("node"), "left")
    groups = groups.select("bits", F.coalesce("component", "id").alias("component"))
    return signed.join(groups, "bits").select(key, "bits", "component")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents.

    Returns doc_id, fingerprint (16 hex digits) and component_id (the smallest
    doc_id that can be reached over such links)."""
    docs = read_records(spark, data_dir, "documents")
    found = group_near_duplicates(docs, "doc_id", "text", SHINGLE_WORDS, MAX_BITS)
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id"))


def keep_one_per_group(docs: DataFrame, key: str, text: str, shingle_words: int, max_bits: int) -> DataFrame:
    """``docs`` without the rows whose group has a smaller key.

    Rows that share a key count as one document and stay or go together; rows
    without a key stay."""
    groups = group_near_duplicates(docs, key, text, shingle_words, max_bits)
    return docs.join(groups.where(F.col("component") < F.col(key)).select(key), key, "left_anti").select(*docs.columns)

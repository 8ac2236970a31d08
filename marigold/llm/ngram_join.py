"""Groups of documents that share most of their word n-grams.

Two documents are linked if the Jaccard similarity of their sets of n-grams
reaches a limit. All n-grams stand in one order, rare ones first, and a document
can only be linked with one that shares an n-gram of its prefix: so many of
its first n-grams that those left out cannot make up the similarity on their own.
Documents meet in a join on these prefix n-grams if their lengths allow a link (the
length filter) and enough n-grams follow on both sides (the positional filter).
Pairs must then have like numbers of n-grams in each hash range (the suffix
filter), and what remains is verified on the whole sets, once per pair.

Equal sets are one node. In large groups of near copies most pairs would say
nothing new, so documents are first compared with one leader per prefix n-gram: the
one with the fewest rarer n-grams, which is closest to what the copies share.
After that only pairs are compared that these links have not already brought into
the same group, all of them, so groups are exact.

Rarity is counted over all documents in a table of fixed size, by hash; n-grams
that share a cell count as one. That only affects how many pairs meet.

Defined results: a text with fewer words than an n-gram is one n-gram; null and
word-free texts have none and are linked with nothing, nor are rows without a
key, unless they equal a row that has one; rows that share a key are one
document; other columns do not matter.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marigold.llm.components import smallest_reachable
from marigold.llm.frames import to_frame
from marigold.llm.tables import broadcast_if_small, stored
from marigold.session import new_workspace
from marigold.sources.raw import read_records

#: Words per n-gram, and the similarity in percent from which documents are linked.
NGRAM_WORDS = 4
PERCENT = 85
#: Cells in which n-grams are counted, and the parts in which cells are added up.
CELLS = 1 << 22
PARTS = 64
#: How often documents are compared with other leaders before all other pairs are.
LEADERS = 2
#: Hash ranges of the suffix filter.
RANGES = 16


def ngram_hashes(text: str | None, ngram_words: int) -> np.ndarray:
    """Distinct 64-bit hashes of a text's n-grams, ascending; A-Z lower-cased."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    ngrams = zip(*(words[i:] for i in range(ngram_words))) if len(words) > ngram_words else [words]
    digest = xxhash.xxh64_intdigest
    return np.unique(np.fromiter((digest(b" ".join(n)) for n in ngrams), dtype=np.uint64))


def cell_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(CELLS)).astype(np.int64)


def rarity_table(docs: DataFrame, text: str, ngram_words: int) -> np.ndarray:
    """How often the n-grams of each cell occur in all documents, on a scale of
    0 to 255. Its size does not depend on the number of documents."""
    size = CELLS // PARTS

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(CELLS, dtype=np.uint32)
        for batch in batches:
            for value in batch[text]:
                counts[cell_of(ngram_hashes(value, ngram_words))] += 1
        parts = counts.reshape(PARTS, size)
        yield to_frame([(i, zlib.compress(parts[i].tobytes(), 1)) for i in range(PARTS) if parts[i].any()], "part int, counts binary")

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"], batch["counts"]):
                sums[part] = sums.get(part, 0) + np.frombuffer(zlib.decompress(counts), dtype=np.uint32).astype(np.int64)
        # Steps of a twelfth, so that 255 stands for two million.
        rows = [(part, np.minimum(12 * np.log2(1 + n), 255).astype(np.uint8).tobytes()) for part, n in sums.items()]
        yield to_frame(rows, "part int, counts binary")

    schema = "part int, counts binary"
    added = docs.select(text).mapInPandas(count, schema).repartition(PARTS, "part").mapInPandas(add, schema)
    table = np.zeros((PARTS, size), dtype=np.uint8)
    for row in added.collect():
        table[row["part"]] = np.frombuffer(row["counts"], dtype=np.uint8)
    return table.reshape(-1)


def prefix_size(n: int, percent: int) -> int:
    return n + 1 - -(-percent * n // 100) if n else 0


def summary(text: Column, ngram_words: int, percent: int, rarity: np.ndarray) -> Column:
    """Struct of a text's number of n-grams, a digest of them, the prefix (hashes,
    rarest first) and the number of n-grams in each hash range."""

    def one(value: str | None) -> dict:
        hashes = ngram_hashes(value, ngram_words)
        first = np.lexsort((hashes, rarity[cell_of(hashes)]))[: prefix_size(len(hashes), percent)]
        ranges = np.bincount((hashes >> np.uint64(60)).astype(np.int64), minlength=RANGES)
        digest = xxhash.xxh128_digest(hashes.tobytes())
        return {"n": len(hashes), "digest": digest, "prefix": hashes[first].view(np.int64), "ranges": ranges.astype(np.int32)}

    @F.pandas_udf("struct<n:int,digest:binary,prefix:array<long>,ranges:array<int>>")
    def summarize(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([one(value) for value in batch], columns=["n", "digest", "prefix", "ranges"])

    return summarize(text)


def whole_set(text: Column, ngram_words: int) -> Column:
    @F.pandas_udf("array<long>")
    def hashes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([ngram_hashes(value, ngram_words).view(np.int64) for value in batch], dtype=object)

    return hashes(text)


def needed_overlap(a: Column, b: Column, percent: int) -> Column:
    """N-grams that sets of ``a`` and ``b`` n-grams must share to be linked."""
    return F.ceil(percent * (a + b) / (100 + percent) - 1e-9)


def may_be_linked(x: Column, y: Column, percent: int) -> Column:
    """Length and positional filter on a meeting of two nodes (structs with n and
    the shared n-gram's place): so many n-grams must come from there on."""
    lengths = F.least(x["n"], y["n"]) * 100 >= F.greatest(x["n"], y["n"]) * percent
    return lengths & (F.least(x["n"] - x["at"], y["n"] - y["at"]) >= needed_overlap(x["n"], y["n"], percent))


def passing_pairs(met: DataFrame, ranges: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs (a, b), a below b, of the meetings (x, y) that pass the suffix filter."""
    pairs = met.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(ranges.select(F.col("id").alias(side), F.col("n").alias(f"{side}_n"), F.col("ranges").alias(f"{side}_ranges")), side)
    a, b = F.col("a_n"), F.col("b_n")
    unshared = F.aggregate(F.zip_with("a_ranges", "b_ranges", lambda a, b: F.abs(a - b)), F.lit(0), lambda total, x: total + x)
    return pairs.where(unshared <= a + b - 2 * needed_overlap(a, b, percent)).select("a", "b")


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar enough."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("id").alias(side), F.col("ngrams").alias(f"{side}_ngrams")), side)
    shared = F.size(F.array_intersect("a_ngrams", "b_ngrams"))
    union = F.size("a_ngrams") + F.size("b_ngrams") - shared
    return pairs.where(shared * 100 >= union * percent).select("a", "b").distinct()


def leader_meetings(placed: DataFrame, turn: int, percent: int) -> DataFrame:
    """Each node with the leader of each of its n-grams, if in another group.
    Of several nodes that could lead, each turn takes another."""
    leader = F.min(F.struct(F.col("node.at").alias("at"), F.xxhash64("node.id", F.lit(turn)), "node", "label")).alias("leader")
    leaders = placed.groupBy("ngram").agg(leader, F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    met = placed.join(leaders.select("ngram", "leader"), "ngram").where("label <> leader.label")
    return met.where(may_be_linked(F.col("node"), F.col("leader.node"), percent)).select(F.col("node.id").alias("x"), F.col("leader.node.id").alias("y"))


def other_meetings(placed: DataFrame, percent: int) -> DataFrame:
    """All nodes that share an n-gram but no group. The largest group of an n-gram
    only meets the others, never itself."""
    groups = placed.groupBy("ngram", "label").agg(F.count(F.lit(1)).alias("nodes"))
    largest = groups.groupBy("ngram").agg(F.max(F.struct("nodes", "label")).alias("most"), F.count(F.lit(1)).alias("groups"))
    split = placed.join(largest.where("groups > 1").select("ngram", F.col("most.label").alias("main")), "ngram")
    others = split.where("label <> main").select("ngram", F.col("node").alias("other"), F.col("label").alias("other_label"))
    new = (F.col("label") != F.col("other_label")) & ((F.col("label") == F.col("main")) | (F.col("node.id") < F.col("other.id")))
    met = others.join(split, (others["ngram"] == split["ngram"]) & new & may_be_linked(F.col("node"), F.col("other"), percent))
    return met.select(F.col("node.id").alias("x"), F.col("other.id").alias("y"))


def group_similar(docs: DataFrame, key: str, text: str, ngram_words: int = NGRAM_WORDS, percent: int = PERCENT) -> DataFrame:
    """(key, n, component) per row of ``docs``: its number of distinct n-grams and
    the smallest key that links lead to, its own included."""
    work = new_workspace(docs.sparkSession, "ngrams")
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    rarity = rarity_table(docs, "text", ngram_words)
    rows = stored(docs.select("key", summary(F.col("text"), ngram_words, percent, rarity).alias("s")).select("key", "s.*"), f"{work}/rows")

    # One node per set: the smallest key that has it.
    sets = stored(rows.where("n > 0 and key is not null").groupBy("digest").agg(F.min("key").alias("id")), f"{work}/sets")
    first = rows.join(sets, (rows["digest"] == sets["digest"]) & (F.col("key") == F.col("id")))
    placed = first.select("id", "n", F.posexplode("prefix").alias("at", "ngram")).repartition("ngram")
    common = placed.groupBy("ngram").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("ngram")
    placed = stored(placed.join(common, "ngram", "left_semi").select("ngram", F.struct("id", "n", "at").alias("node")), f"{work}/shared")
    ranges = rows.select(F.col("key").alias("id"), "n", "ranges")

    links = tried = labels = None
    for turn in range(LEADERS + 1):
        now = placed.withColumn("label", F.col("node.id"))
        if labels is not None:
            moved = labels.select(F.col("node").alias("__id"), "component")
            now = placed.join(moved, F.col("node.id") == F.col("__id"), "left").select("ngram", "node", F.coalesce("component", "node.id").alias("label"))
        pairs = passing_pairs(leader_meetings(now, turn, percent) if turn < LEADERS else other_meetings(now, percent), ranges, percent)
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        pairs = stored(pairs, f"{work}/pairs{turn}")
        tried = pairs if tried is None else tried.unionByName(pairs)
        asked = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("name", F.col("id").cast("string"))
        asked = broadcast_if_small(stored(asked, f"{work}/asked{turn}"), "name")
        whole = stored(docs.join(asked, F.col("key") == F.col("id")).select("id", whole_set(F.col("text"), ngram_words).alias("ngrams")), f"{work}/whole{turn}")
        found = stored(verified(pairs, whole, percent), f"{work}/links{turn}")
        links = found if links is None else links.unionByName(found)
        labels = smallest_reachable(links)
    groups = sets.join(labels, F.col("id") == F.col("node"), "left").select("digest", F.coalesce("component", "id").alias("component"))
    # Rows without n-grams are groups of their own.
    found = rows.join(groups, "digest", "left")
    return found.select(F.col("key").alias(key), "n", F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("key")).alias("component"))


def ngram_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with mostly the same four-word shingles: doc_id,
    n_shingles and component_id (the smallest doc_id that links lead to)."""
    found = group_similar(read_records(spark, data_dir, "documents"), "doc_id", "text")
    return found.select("doc_id", F.col("n").cast("long").alias("n_shingles"), F.col("component").alias("component_id"))

"""Benchmark passages inside documents, found by a prefix-filtered join.

Every benchmark item is cut into windows of consecutive words. A window can
only occur where its rarest word does, so documents are joined with windows on
that one word (rarity counted over all documents; windows with a word that no
document has are dropped at once). Each meeting fixes where the window would
start; it must lie within the document, and the words there are then compared
exactly. Common words never meet, and document texts are shuffled once, only
those with a meeting.

Words are runs of digits, a-z and characters outside ASCII, after lower-casing
A-Z. Items of fewer words than a window are one window.

Defined results: null and word-free texts have no words and match nothing;
repeated items count once; documents that share a key are judged together, with
hits counted in the one that has most; extra columns do not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marigold.llm.tables import broadcast_if_small, stored
from marigold.session import new_workspace
from marigold.sources.raw import read_records

WINDOW_WORDS = 10
NOT_IN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lowered, NOT_IN_WORDS), "")


def item_windows(items: DataFrame, key: str, text: str, window_words: int) -> DataFrame:
    """(item, window): each run of ``window_words`` words of each item, as text."""
    worded = items.select(F.col(key).cast("string").alias("item"), words_of(F.col(text)).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - window_words + 1, F.lit(1)))
    windows = worded.select("item", F.explode(F.transform(starts, lambda i: F.array_join(F.slice("w", i, window_words), " "))).alias("window"))
    return windows.distinct()


def rarest_words(windows: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """(window, key, before, length): each distinct window that may occur, its
    rarest word over all documents and the number of words before that."""
    placed = windows.select("window").distinct().select("window", F.posexplode(F.split("window", " ")).alias("before", "key"))
    vocabulary = broadcast_if_small(placed.select("key").distinct(), "key")
    seen = docs.select(F.explode(words_of(F.col(text))).alias("key")).join(vocabulary, "key")
    counts = seen.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    ranked = placed.join(counts, "key", "left").groupBy("window")
    rarest = ranked.agg(F.min(F.struct("n", "key", "before")).alias("r"), F.count(F.lit(1)).alias("length"), F.count("n").alias("known"))
    return rarest.where("known = length").select("window", "r.key", "r.before", F.col("length").cast("int").alias("length"))


def meetings(docs: DataFrame, key: str, text: str, rare: DataFrame, path: str) -> DataFrame:
    """(doc, n_words, meetings): where windows would start, judged by their
    rarest word alone, as structs of start, length and the window's hash."""
    index = rare.select("key", "before", "length", F.xxhash64("window").alias("hash"))
    # An empty word closes each document: its position is the number of words.
    close = docs.sparkSession.range(1).select(F.lit("").alias("key"), *[F.lit(None).alias(c) for c in index.columns[1:]])
    index = broadcast_if_small(stored(index.unionAll(close), path), "key")
    closed = F.array_append(words_of(F.coalesce(text, F.lit(""))), F.lit(""))
    placed = docs.select(F.col(key).alias("doc"), F.posexplode(closed).alias("at", "key"))
    start = F.col("at") - F.col("before")
    meeting = F.when(start >= 0, F.struct(start.alias("start"), "length", "hash"))
    met = placed.join(index, "key").select("doc", F.when(F.col("key") == "", F.col("at")).alias("end"), meeting.alias("m"))
    found = met.groupBy("doc").agg(F.max("end").alias("n_words"), F.collect_set("m").alias("m"))
    inside = F.filter("m", lambda m: m["start"] + m["length"] <= F.col("n_words"))
    return found.select("doc", F.col("n_words").cast("long").alias("n_words"), inside.alias("meetings"))


#: Words covered by the sorted spans (start, length) of one document.
COVERED = """aggregate(array_sort(spans), named_struct('upto', 0, 'n', 0L), (a, s) -> named_struct(
    'upto', greatest(a.upto, s.start + s.length),
    'n', a.n + greatest(s.start + s.length - greatest(a.upto, s.start), 0)), a -> a.n)"""


def identity(key: str, text: str) -> Column:
    """What tells documents apart: their key, or their text if they have none."""
    return F.struct(F.col(key).alias("key"), F.when(F.col(key).isNull(), F.sha2(text, 256)).alias("digest"))


def find_passages(docs: DataFrame, items: DataFrame, key: str, text: str, item_key: str, item_text: str, window_words: int = WINDOW_WORDS) -> DataFrame:
    """(key, n_words, n_hit, items) for each key of ``docs``, and for each
    distinct text without a key: its words, those inside any occurrence of a
    window, and the sorted ids of the items found."""
    named = docs.select(identity(key, text).alias("id"), F.col(text).alias("text"))
    found = passages_by_id(named, items, "id", "text", item_key, item_text, window_words)
    return found.select(F.col("id.key").alias(key), "n_words", "n_hit", "items")


def passages_by_id(docs: DataFrame, items: DataFrame, key: str, text: str, item_key: str, item_text: str, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``find_passages`` for documents whose key is never null."""
    work = new_workspace(docs.sparkSession, "passages")
    docs = docs.select(key, text)
    windows = stored(item_windows(items, item_key, item_text, window_words), f"{work}/windows")
    rare = stored(rarest_words(windows, docs, text), f"{work}/rare")
    met = stored(meetings(docs, key, text, rare, f"{work}/index"), f"{work}/met")

    worded = docs.join(met.where(F.size("meetings") > 0), F.col(key) == F.col("doc")).select("doc", "meetings", words_of(F.col(text)).alias("w"))
    passages = F.transform("meetings", lambda m: F.struct(m["start"].alias("start"), m["length"].alias("length"), m["hash"].alias("hash"), F.array_join(F.slice("w", m["start"] + 1, m["length"]), " ").alias("window")))
    alike = F.filter(passages, lambda p: F.xxhash64(p["window"]) == p["hash"])
    occurring = worded.select("doc", F.explode(alike).alias("p")).select("doc", "p.start", "p.length", "p.window")
    exact = occurring.join(broadcast_if_small(windows, "window"), "window")
    hits = exact.groupBy("doc").agg(F.collect_set(F.struct("start", "length")).alias("spans"), F.array_sort(F.collect_set("item")).alias("items"))
    hits = hits.select("doc", F.expr(COVERED).alias("n_hit"), "items")
    joined = met.select("doc", "n_words").join(hits, "doc", "left")
    return joined.select(
        F.col("doc").alias(key),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document: doc_id, n_words, n_hit, n_items,
    items_sha256 (of the item ids, sorted as text, comma-joined) and contaminated."""
    docs, items = (read_records(spark, data_dir, name) for name in ("documents", "benchmark"))
    found = find_passages(docs, items, "doc_id", "text", "item_id", "text")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def without_passages(docs: DataFrame, items: DataFrame, key: str, text: str, item_key: str, item_text: str) -> DataFrame:
    """``docs`` without the documents that contain a benchmark passage."""
    named = docs.withColumn("__id", identity(key, text))
    found = passages_by_id(named, items, "__id", text, item_key, item_text).where("n_hit > 0").select("__id")
    return named.join(found, "__id", "left_anti").select(*docs.columns)

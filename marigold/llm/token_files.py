"""Token ids of a corpus in compact files, in ascending document order.

File format: a folder of Parquet files. ``codes`` holds the bit length of every
id's canonical Huffman code, built from the counts of the whole corpus.
``documents`` holds a row per document with its id stream, padded to bytes, the
bit offsets of its blocks (checkpoints from which decoding can start) and
``start``, the number of ids before it. File after file and row after row, keys
ascend.

Defined results: null and empty texts have only the end id; rows without a key
come last; rows that share a key stay next to each other.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marigold.llm import huffman
from marigold.llm.frames import in_small_frames
from marigold.llm.ranges import RANGE, shuffle_partitions, with_id_range
from marigold.session import new_workspace
from marigold.sources.raw import read_records

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
#: Words a task remembers with their ids; longer pieces are encoded each time.
REMEMBERED_WORDS = 1_000_000
REMEMBERED_CHARS = 40
#: Texts split into words at a time; bounds memory.
TEXTS_AT_ONCE = 200
#: Keeps words apart while they are encoded together.
MARK = "|"


def id_type(ids: int) -> np.dtype:
    """The smallest integer type, little-endian, for ids below ``ids``."""
    return np.dtype("<u2" if ids <= 1 << 16 else "<u4")


class WordEncoder:
    """Encodes texts with a tokenizer, each distinct word only once where the
    tokenizer treats words between spaces independently. Words keep their
    punctuation, since adjacent signs can share an id."""

    def __init__(self, model: str) -> None:
        self.tokenizer = Tokenizer.from_str(model)
        self.dtype = id_type(self.tokenizer.get_vocab_size())
        joined, *apart = (self.tokenizer.encode(t, add_special_tokens=False).ids for t in ('one "two).,\n  3%.', "one", '"two).,', "3%."))
        mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.by_word = joined == sum(apart, []) and len(mark) == 1
        self.mark = mark[0]
        self.known: dict[str, bytes] = {"": b""}

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as packed integers of type ``dtype``."""
        if not self.by_word:
            found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            return [np.array(f.ids, dtype=self.dtype).tobytes() for f in found]
        out: list[bytes] = []
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            out += self.join([text.replace("\n", " ").split(" ") for text in texts[at : at + TEXTS_AT_ONCE]])
        return out

    def join(self, texts: list[list[str]]) -> list[bytes]:
        known = self.known
        new = list(set().union(*texts).difference(known))
        self.learn(new)
        out = [b"".join(map(known.__getitem__, words)) for words in texts]
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        for word in new:
            if len(word) > REMEMBERED_CHARS:
                known.pop(word, None)
        known[""] = b""
        return out

    def learn(self, words: list[str]) -> None:
        """Encode words in long texts, kept apart by a mark of one id."""
        marked = [w for w in words if MARK in w]
        for word, found in zip(marked, self.tokenizer.encode_batch_fast(marked, add_special_tokens=False)):
            self.known[word] = np.array(found.ids, dtype=self.dtype).tobytes()
        plain = [w for w in words if MARK not in w]
        groups = [plain[i : i + 300] for i in range(0, len(plain), 300)]
        texts = [f" {MARK} ".join(group) + f" {MARK}" for group in groups]
        for group, found in zip(groups, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(found.ids, dtype=self.dtype)
            ends = np.flatnonzero(ids == self.mark) * self.dtype.itemsize
            packed, start = ids.tobytes(), 0
            for word, end in zip(group, ends.tolist(), strict=True):
                self.known[word] = packed[start:end]
                start = end + self.dtype.itemsize


#: The encoder of this Python process; reused between tasks with what it has learnt.
ENCODERS: dict[str, WordEncoder] = {}


def encoder(model: str) -> WordEncoder:
    if model not in ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        ENCODERS.clear()
        ENCODERS[model] = WordEncoder(model)
    return ENCODERS[model]


def tokenize(docs: DataFrame, key: str, text: str, model: str, end_id: int) -> DataFrame:
    """(key, n_tokens, ids): packed ids of each text, ``end_id`` appended.

    ``model`` is the content of a tokenizer file, so that executors need no
    such file of their own."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = encoder(model)
        end = np.array([end_id], dtype=words.dtype).tobytes()
        for batch in batches:
            ids = [found + end for found in words(batch["text"].tolist())]
            yield pd.DataFrame({"key": batch["key"], "n_tokens": [len(i) // words.dtype.itemsize for i in ids], "ids": ids})

    kind = docs.schema[key].dataType.simpleString()
    asked = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    return asked.mapInPandas(encode, f"key {kind}, n_tokens long, ids binary")


def count_ids(tokens: DataFrame, ids: int) -> np.ndarray:
    """How often each id occurs in all documents. One number per id of the
    vocabulary reaches the driver."""
    dtype = id_type(ids)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(ids, dtype=np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["ids"]), dtype), minlength=ids)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"id": used, "n": total[used]})

    counts = np.zeros(ids, dtype=np.int64)
    for row in tokens.select("ids").mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row["id"]] = row["n"]
    return counts


def ids_before(placed: DataFrame, ranges: int) -> list[int]:
    """The number of ids before each range of keys: one total per partition."""
    totals = [0] * ranges
    for row in placed.groupBy(RANGE).agg(F.sum("n_tokens").alias("n")).collect():
        totals[row[RANGE]] = row["n"]
    return [0, *np.cumsum(totals).tolist()[:-1]]


def write_token_files(docs: DataFrame, key: str, text: str, path: str, model: str, end_id: int = END_ID) -> None:
    """Tokenize ``docs`` and write their ids to a new folder."""
    spark = docs.sparkSession
    vocabulary = Tokenizer.from_str(model).get_vocab_size()
    work = new_workspace(spark, "tokens")
    tokens = tokenize(docs, key, text, model, end_id)
    tokens.write.option("compression", "zstd").parquet(f"{work}/ids")
    tokens = spark.read.schema(tokens.schema).parquet(f"{work}/ids")

    lengths = huffman.code_lengths(count_ids(tokens, vocabulary))
    codes, dtype = huffman.canonical_codes(lengths), id_type(vocabulary)
    used = np.flatnonzero(lengths)
    table = pd.DataFrame({"id": used, "bits": lengths[used].astype(np.int64)})
    spark.createDataFrame(table, "id long, bits long").coalesce(1).write.parquet(f"{path}/codes")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_small_frames(batches):
            ids = np.frombuffer(b"".join(batch["ids"]), dtype)
            streams, offsets = huffman.encode(ids, batch["n_tokens"].to_numpy(), codes, lengths)
            packed = {"stream": streams, "checkpoints": [o.astype("<i8").tobytes() for o in offsets]}
            yield batch[["key", RANGE, "n_tokens"]].assign(**packed)

    placed, ranges = with_id_range(tokens, "key", shuffle_partitions(tokens))
    before = F.array(*[F.lit(n).cast("long") for n in ids_before(placed, ranges)])
    kind = tokens.schema["key"].dataType.simpleString()
    packed = placed.mapInPandas(pack, f"key {kind}, {RANGE} int, n_tokens long, stream binary, checkpoints binary")
    laid_out = packed.repartitionById(ranges, F.col(RANGE))
    so_far = Window.partitionBy(RANGE).orderBy(F.col("key").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    start = F.element_at(before, F.col(RANGE) + 1) + F.sum("n_tokens").over(so_far) - F.col("n_tokens")
    started = laid_out.withColumn("start", start).drop(RANGE)
    started.write.option("compression", "none").parquet(f"{path}/documents")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(key, start, n_tokens, ids) of every document in a folder of token files.
    ``ids`` are packed little-endian 32-bit integers."""
    codes = spark.read.parquet(f"{path}/codes").toPandas()  # at most one row per id of the vocabulary
    lengths = np.zeros(int(codes["id"].max()) + 1 if len(codes) else 1, dtype=np.uint8)
    lengths[codes["id"]] = codes["bits"]

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = huffman.decoding_table(lengths)
        for batch in in_small_frames(batches):
            sizes = batch["n_tokens"].to_numpy()
            offsets = [np.frombuffer(o, "<i8") for o in batch["checkpoints"]]
            ids = huffman.decode(batch["stream"].tolist(), offsets, sizes, table).astype("<u4").tobytes()
            ends = np.cumsum(sizes) * 4
            cut = [ids[end - 4 * size : end] for end, size in zip(ends.tolist(), sizes.tolist())]
            yield batch[["key", "start", "n_tokens"]].assign(ids=cut)

    documents = spark.read.parquet(f"{path}/documents")
    kind = documents.schema["key"].dataType.simpleString()
    return documents.mapInPandas(unpack, f"key {kind}, start long, n_tokens long, ids binary")


def tokenizer_model(folder: str | None = None, name: str = TOKENIZER) -> str:
    """Content of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def round_trip(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Write the token files of ``docs`` under the shared checkpoint folder, read
    them back, and return per document: key, start, n_tokens and ids_crc32 (of
    the ids as little-endian 32-bit integers)."""
    path = f"{new_workspace(docs.sparkSession, 'token-files')}/corpus"
    write_token_files(docs, key, text, path, tokenizer_model())
    found = read_token_files(docs.sparkSession, path)
    return found.select(F.col("key").alias(key), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the token files of all documents hold: doc_id, start, n_tokens and ids_crc32."""
    return round_trip(read_records(spark, data_dir, "documents"), "doc_id", "text")

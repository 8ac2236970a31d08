"""Lempel-Ziv phrase fingerprints of documents.

Two texts that compress well together share long repeated pieces. Parsing a
text into dictionary phrases (each phrase is the shortest piece not seen
before) gives a set of such pieces; the Jaccard likeness of two phrase sets
stands in for compressing the pair. Only the smallest hashes of each set are
kept, so any two fingerprints compare in constant time.

Defined results: null and empty texts have no phrases and an empty
fingerprint; two empty fingerprints have likeness 1, an empty and a non-empty
one 0. Equal texts always have equal fingerprints. Texts are parsed whole.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marigold.llm.frames import to_frame
from marigold.llm.ranges import RANGE, shuffle_partitions, with_id_range
from marigold.sources.raw import read_records

#: Hashes kept per fingerprint; the likeness has a standard error of at most 0.05.
SIGNATURE_SIZE = 128
COMPARED = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def phrases(text: str) -> list[str]:
    """The distinct dictionary phrases of a text, in order of appearance."""
    seen: set[str] = set()
    add = seen.add
    phrase = ""
    for char in text:
        phrase += char
        if phrase not in seen:
            add(phrase)
            phrase = ""
    return list(seen)


def signature(text: str | None, size: int = SIGNATURE_SIZE) -> str:
    """The ``size`` smallest 32-bit phrase hashes, ascending, as base64 text."""
    if not text:
        return ""
    hashes = pd.util.hash_array(np.array(phrases(text), dtype=object), categorize=False)
    smallest = np.unique((hashes >> np.uint64(32)).astype("<u4"))[:size]
    return base64.b64encode(smallest.tobytes()).decode()


def likeness(a: str, b: str, size: int = SIGNATURE_SIZE) -> float:
    """Estimated Jaccard likeness of the phrase sets behind two signatures."""
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    left, right = (set(np.frombuffer(base64.b64decode(x), "<u4").tolist()) for x in (a, b))
    union = sorted(left | right)[:size]
    return len(left & right & set(union)) / len(union)


def fingerprint(text: Column, size: int = SIGNATURE_SIZE) -> Column:
    """Fingerprint column of a text column."""

    @F.pandas_udf("string")
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda x: signature(x, size))

    return sign(text)


def near(a: Column, b: Column, size: int = SIGNATURE_SIZE) -> Column:
    """Likeness column (0 to 1) of two fingerprint columns."""

    @F.pandas_udf("double")
    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([likeness(x, y, size) for x, y in zip(left, right)], dtype="float64")

    return compare(a, b)


def with_next(docs: DataFrame, key: str) -> DataFrame:
    """Lay out ``docs`` so that every row is followed by its successor.

    Each partition holds a range of ascending ``key`` values and ends with a
    copy of the row that follows its last one (after the last row of all: the
    first). That copy has ``__borrowed`` set and belongs to another partition."""
    placed, ranges = with_id_range(docs, key, shuffle_partitions(docs))
    heads = placed.groupBy(RANGE).agg(F.min(key).alias("__head")).orderBy(RANGE).collect()
    before = {row["__head"]: heads[i - 1][RANGE] for i, row in enumerate(heads)}
    schema = f"__head {docs.schema[key].dataType.simpleString()}, __before int"
    borrowers = docs.sparkSession.createDataFrame(list(before.items()), schema)
    # One row per range: its size is set by the number of partitions, not by the data.
    at_head = placed.join(F.broadcast(borrowers), F.col(key).eqNullSafe(F.col("__head")), "left")
    own = F.struct(F.col(RANGE).alias("r"), F.lit(False).alias("borrowed"))
    lent = F.struct(F.col("__before").alias("r"), F.lit(True).alias("borrowed"))
    copies = F.when(F.col("__before").isNull(), F.array(own)).otherwise(F.array(own, lent))
    spread = at_head.select(*docs.columns, F.explode(copies).alias("__to"))
    spread = spread.select(*docs.columns, F.col("__to.r").alias(RANGE), F.col("__to.borrowed").alias("__borrowed"))
    laid_out = spread.repartitionById(ranges, F.col(RANGE))
    return laid_out.sortWithinPartitions("__borrowed", F.col(key).asc_nulls_last())


def edited_text(text: str, other: str) -> str:
    """``text`` with its last quarter replaced by as much of the start of ``other``."""
    quarter = len(text) // 4
    return text[: len(text) - quarter] + other[:quarter]


def compare_in_order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare each row of a partition laid out by ``with_next`` with its
    edited text and its successor; holds one earlier row at a time."""
    earlier = None
    for batch in batches:
        found = []
        for doc_id, text, borrowed in zip(batch["doc_id"], batch["text"], batch["__borrowed"]):
            sign = signature(text)
            if earlier:
                earlier_id, earlier_text, earlier_sign = earlier
                edited = edited_text(earlier_text, text)
                edited_sign = signature(edited)
                sha = hashlib.sha256(edited.encode()).hexdigest()
                near = likeness(earlier_sign, edited_sign), likeness(earlier_sign, sign)
                found.append((earlier_id, len(earlier_text), sha, earlier_sign, edited_sign, *near))
            # A second borrowed row only follows where the first row's id is repeated.
            earlier = None if borrowed else (doc_id, text, sign)
            if borrowed:
                break
        yield to_frame(found, COMPARED)


def compare_with_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well fingerprints see an edit: every document against a copy whose
    last quarter comes from the next document, and against the next document.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next. Null texts count as empty."""
    docs = read_records(spark, data_dir, "documents")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return with_next(docs, "doc_id").mapInPandas(compare_in_order, COMPARED)

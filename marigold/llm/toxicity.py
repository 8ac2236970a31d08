"""Toxicity by nearest labelled examples.

A bounded sample of labelled documents shows which words, and which
word beginnings, go with the label. Every document becomes a TF-IDF vector over
these terms, with term frequencies counted over all documents; all its words
together are one more term, so one chance hit in a long text weighs little. Its
nearest labelled examples by cosine are found exactly with an inverted index in
blocks: the largest weight of each term in a block bounds every similarity there,
and blocks are searched only while their bound beats the neighbours found so far.
Neighbours vote with the square of their similarity; a share of the overall
rate is mixed in, so few or distant neighbours give cautious scores. Examples with
the same words, as often each, are at no distance at all and decide alone.

Defined results: null and empty texts, and texts without any telling term, get
the rate of labelled examples without telling terms, unless an example has the
same words; without labels every score is 0; rows with a null label or key teach
nothing; repeated texts score alike.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marigold.llm.tables import stored
from marigold.session import new_workspace
from marigold.sources.raw import read_records

#: Labelled documents to learn from; more are thinned out evenly to about this many.
MAX_LABELLED = 20_000
#: From this score on a document is rejected.
REJECT_FROM = 0.7
#: Neighbours that vote, and the weight of the overall rate beside them.
NEIGHBOURS = 7
PRIOR_WEIGHT = 0.1
#: Weight of the term for all words. Others weigh their inverse document frequency
#: times how well they tell.
ALL_WORDS_WEIGHT = 3.0
#: A telling term occurs in so many labelled-toxic texts at least, in more of
#: them than of others, and by so many standard deviations more than by chance.
MIN_TEXTS = 3
MIN_DEVIATIONS = 5.0
BLOCK = 32
#: Lengths of the word beginnings that serve as terms beside whole words.
BEGINNINGS = (4, 5, 6, 7, 8)

WORD = re.compile(r"[^\W\d_]+")


def term_counts(text: str | None) -> Counter[str]:
    """Words of a text and, marked by ``*``, the beginnings of longer words."""
    found: Counter[str] = Counter()
    for word, n in Counter(WORD.findall((text or "").lower())).items():
        found[word] += n
        for size in BEGINNINGS:
            if len(word) > size:
                found[word[:size] + "*"] += n
    return found


def telling_terms(labelled: DataFrame, text: str, label: str) -> dict[str, float]:
    """Terms that go with label 1, and the logarithm of how much likelier they make
    it. A beginning stands for all that begins with it. Their number is bounded by
    the sample's size."""

    @F.pandas_udf("array<string>")
    def terms(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: list(term_counts(t)))

    once = labelled.dropDuplicates([text])
    texts, toxic = once.agg(F.count(F.lit(1)), F.sum(label)).first()
    if not toxic or toxic == texts:
        return {}
    rate = toxic / texts
    counted = once.select(F.explode(terms(text)).alias("term"), label).groupBy("term")
    counted = counted.agg(F.count(F.lit(1)).alias("n"), F.sum(label).alias("toxic")).where(F.col("toxic") >= MIN_TEXTS)
    deviations = (F.col("toxic") - F.col("n") * rate) / F.sqrt(F.col("n") * rate * (1 - rate))
    kept = counted.where((deviations >= MIN_DEVIATIONS) & (F.col("toxic") * 2 > F.col("n")))
    clean = texts - toxic
    with_term = (F.col("toxic") + 0.5) / (F.col("n") - F.col("toxic") + 0.5)
    without = (toxic - F.col("toxic") + 0.5) / (clean - F.col("n") + F.col("toxic") + 0.5)
    telling = {row["term"]: row["odds"] for row in kept.select("term", F.log(with_term / without).alias("odds")).collect()}
    longer = {t for t in telling if any(t[:size] + "*" in telling for size in BEGINNINGS if size < len(t.rstrip("*")))}
    return {t: telling[t] for t in sorted(telling.keys() - longer)}


def term_vector(text: Column, vocabulary: list[str]) -> Column:
    """(words, vector): a hash of the text's words and their counts, and an array of
    (term, n), positions in ``vocabulary``, ascending, and counts. The position after
    the last counts all words. Texts without a telling term have an empty vector."""
    places = {term: i for i, term in enumerate(vocabulary)}
    shortest = min(BEGINNINGS)
    starts = {term[:shortest] for term in vocabulary if term.endswith("*")}

    def vector(words: Counter[str]) -> list[tuple[int, int]]:
        found: Counter[int] = Counter()
        for word, n in words.items():
            if word in places:
                found[places[word]] += n
            if word[:shortest] in starts:
                for size in BEGINNINGS:
                    if len(word) > size and (start := word[:size] + "*") in places:
                        found[places[start]] += n
        return [*sorted(found.items()), (len(vocabulary), words.total())] if found else []

    def read(value: str | None) -> tuple[str, list[dict[str, int]]]:
        words = Counter(WORD.findall((value or "").lower()))
        digest = xxhash.xxh128()
        for word in sorted(words):
            digest.update(f"{word} {words[word]} ")
        return digest.hexdigest(), [{"term": t, "n": n} for t, n in vector(words)]

    @F.pandas_udf("struct<words:string,vector:array<struct<term:int,n:int>>>")
    def vectors(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # One text's words at a time are in memory.
            yield pd.DataFrame([read(value) for value in batch], columns=["words", "vector"])

    return vectors(text)


class BlockIndex:
    """Exact nearest neighbours by cosine among sparse example vectors."""

    def __init__(self, examples: list[tuple[list[tuple[int, int]], int, int]], idf: np.ndarray) -> None:
        """``examples``: (vector, texts, toxic texts) for each distinct vector."""
        self.idf = idf
        examples = sorted(examples)  # like next to like, so that blocks differ
        self.texts = np.array([n for _, n, _ in examples], dtype=float)
        self.toxic = np.array([t for _, _, t in examples], dtype=float)
        self.vectors = [self.weigh(v) for v, _, _ in examples]
        blocks = -(-len(examples) // BLOCK)
        self.highest = np.zeros((len(idf), blocks), dtype=np.float32)
        self.postings: list[dict[int, tuple[list[int], list[float]]]] = [{} for _ in range(blocks)]
        for i, (terms, weights) in enumerate(self.vectors):
            for term, weight in zip(terms.tolist(), weights.tolist()):
                rows, values = self.postings[i // BLOCK].setdefault(term, ([], []))
                rows.append(i % BLOCK)
                values.append(weight)
                self.highest[term, i // BLOCK] = max(self.highest[term, i // BLOCK], weight * (1 + 1e-6))

    def weigh(self, vector: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
        """TF-IDF weights of unit length."""
        terms = np.array([t for t, _ in vector], dtype=np.int64)
        weights = (1 + np.log([n for _, n in vector])) * self.idf[terms]
        return terms, weights / np.linalg.norm(weights)

    def nearest(self, vector: list[tuple[int, int]], k: int) -> list[tuple[float, int]]:
        """The ``k`` most similar examples as (cosine, example), best first;
        ties go to the earlier example, examples without a shared term are left out."""
        terms, weights = self.weigh(vector)
        bounds = weights.astype(np.float32) @ self.highest[terms] + 1e-6
        best: list[tuple[float, int]] = []
        for block in np.argsort(-bounds, kind="stable").tolist():
            if bounds[block] <= 2e-6 or len(best) == k and bounds[block] < -best[-1][0]:
                break
            scores = np.zeros(BLOCK)
            for term, weight in zip(terms.tolist(), weights.tolist()):
                if term in self.postings[block]:
                    rows, values = self.postings[block][term]
                    scores[rows] += weight * np.array(values)
            found = [(-scores[i], block * BLOCK + i) for i in np.flatnonzero(scores).tolist()]
            best = sorted(best + found)[:k]
        return [(-score, example) for score, example in best]

    def vote(self, neighbours: list[tuple[float, int]], rate: float) -> float:
        """Share of toxic votes among neighbours, drawn towards ``rate``."""
        toxic, total = PRIOR_WEIGHT * rate, PRIOR_WEIGHT
        for cosine, example in neighbours:
            weight = cosine * cosine * (1 + math.log(self.texts[example]))
            toxic += weight * self.toxic[example] / self.texts[example]
            total += weight
        return toxic / total


def score_documents(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str) -> DataFrame:
    """(key, score, evidence) per row of ``docs``.

    ``labels`` has ``key`` and ``label`` (1 toxic, 0 not) of the documents to
    learn from. ``evidence`` lists the telling terms of the nearest example
    that the document shares."""
    work = new_workspace(docs.sparkSession, "toxicity")
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(key, F.col(label).cast("int").alias("toxic"))
    share = MAX_LABELLED / max(MAX_LABELLED, known.count())
    # Thinned out to a bounded number of rows of two numbers each.
    sample = F.broadcast(known.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < share * (1 << 20)))
    docs = docs.select(key, F.coalesce(text, F.lit("")).alias("text"))
    telling = telling_terms(docs.join(sample, key).select("text", "toxic"), "text", "toxic")
    vocabulary = list(telling)

    read = docs.select(key, term_vector(F.col("text"), vocabulary).alias("read"))
    vectors = stored(read.select(key, "read.words", "read.vector"), f"{work}/vectors")
    texts = vectors.count()
    weights = np.array([*telling.values(), ALL_WORDS_WEIGHT])
    for row in vectors.select(F.explode("vector.term").alias("term")).where(F.col("term") < len(telling)).groupBy("term").count().collect():
        weights[row["term"]] *= math.log(1.0 + texts / row["count"])
    taught = stored(vectors.join(sample, key).select("words", "vector", "toxic"), f"{work}/examples")
    counts = F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic")
    examples = [([(t["term"], t["n"]) for t in row["vector"]], row["n"], row["toxic"]) for row in taught.groupBy("vector").agg(*counts).collect()]
    labelled, toxic = sum(n for _, n, _ in examples), sum(t for _, _, t in examples)
    rate = toxic / labelled if labelled else 0.0
    blank = next(((t + rate) / (n + 1) for v, n, t in examples if not v), rate)
    index = BlockIndex([(v or [(len(vocabulary), 1)], n, t) for v, n, t in examples], weights)

    @F.pandas_udf("struct<score:double,evidence:string>")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: dict[tuple, tuple[float, str]] = {(): (blank, "")}
            rows = [tuple((t["term"], t["n"]) for t in vector) for vector in batch]
            for vector in set(rows) - found.keys():
                near = index.nearest(list(vector), NEIGHBOURS)
                shared = set(index.vectors[near[0][1]][0].tolist()) & {t for t, _ in vector[:-1]} if near else ()
                found[vector] = index.vote(near, rate), " ".join(vocabulary[t] for t in sorted(shared))
            yield pd.DataFrame([found[row] for row in rows], columns=["score", "evidence"])

    # At most as many rows as the bounded sample.
    equal = F.broadcast(taught.groupBy("words").agg(*counts))
    decided = (F.col("toxic") + PRIOR_WEIGHT * rate) / (F.col("n") + PRIOR_WEIGHT)
    # Vectors are few bytes each: spread by rows, not by file size, before they are judged.
    spread = vectors.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    judged = spread.withColumn("found", judge("vector")).join(equal, "words", "left")
    return judged.select(key, F.coalesce(decided, "found.score").alias("score"), "found.evidence")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted (1 from
    ``REJECT_FROM``) and evidence. A third of the ids is held out from learning."""
    docs, labels = (read_records(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = score_documents(docs, labels.where(~held_out), "doc_id", "text", "toxic")
    predicted = (F.col("score") >= REJECT_FROM).cast("int")
    return found.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"), "evidence")


def without_toxic(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str) -> DataFrame:
    """``docs`` without the documents scored ``REJECT_FROM`` or higher."""
    rejected = score_documents(docs, labels, key, text, label).where(F.col("score") >= REJECT_FROM).select(key)
    return docs.join(rejected, key, "left_anti").select(*docs.columns)

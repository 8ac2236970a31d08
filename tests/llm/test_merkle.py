"""Merkle roots and proofs against a plain recursive tree."""

import hashlib

from pyspark.sql import functions as F

from marigold.llm import merkle

SCHEMA = "key long, lang string, digest string, root string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_root(digests):
    while len(digests) > 1:
        digests = [sha(*digests[i : i + 2]) for i in range(0, len(digests), 2)]
    return digests[0]


def proved(spark, rows):
    leaves = spark.createDataFrame(rows, SCHEMA).drop("root")
    found = merkle.prove(leaves, "lang", "key", "digest")
    return found.withColumn("folded", merkle.fold(F.col("digest"), F.col("proof"))).collect()


def test_proofs_lead_to_the_plain_root(spark):
    # One group over a block's size, others of one to five rows, null keys and groups, repeated rows.
    sizes = {None: 1, "": 2, "a": 5, "b": 1, "é": 1030}
    rows = [(None if i == 0 and lang == "a" else i // 2 if lang == "" else i, lang, sha(f"{lang}{i // 2}"), "") for lang, n in sizes.items() for i in range(n)]
    rows.append(rows[-1])
    order = sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    subroots = {g: plain_root([r[2] for r in sorted((r for r in rows if r[1] == g), key=lambda r: (r[0] is not None, r[0] or 0, r[2]))]) for g in order}
    root = plain_root([subroots[g] for g in order])
    got = proved(spark, rows)
    assert len(got) == len(rows)
    assert all(r["root"] == r["folded"] == root and r["subroot"] == subroots[r["lang"]] for r in got)


def test_small_and_empty_tables(spark):
    only = proved(spark, [(1, "a", sha("x"), "")])
    assert [(r["root"], r["subroot"], r["proof"]) for r in only] == [(sha("x"), sha("x"), [])]
    assert proved(spark, []) == []


def test_row_digest_tells_nulls_and_sizes(spark):
    row = spark.createDataFrame([(None, "é:", 12)], "a string, b string, c long")
    assert row.select(merkle.row_digest(["a", "b", "c"])).first()[0] == sha("-", "3:é:", "2:12")

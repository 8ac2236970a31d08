"""Fingerprints, near-duplicate groups and benchmark passages against brute force."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from marigold.llm import components, decontaminate, fingerprints, simhash


def test_edits_are_compared_with_the_next_document(spark, data_dir, texts):
    got = {r["doc_id"]: r for r in fingerprints.compare_with_edits(spark, data_dir).collect()}
    plain = [t or "" for t in texts]
    assert len(got) == len(plain)
    for i, text in enumerate(plain):
        other, row = plain[(i + 1) % len(plain)], got[i * 3]
        edited = text[: len(text) - len(text) // 4] + other[: len(text) // 4]
        assert row["n_chars"] == len(text)
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert row["fingerprint"] == fingerprints.signature(text)
        assert row["near_next"] == fingerprints.likeness(fingerprints.signature(text), fingerprints.signature(other))
    assert got[0]["near_next"] == 1.0 and got[0]["near_edited"] > 0.5
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert fingerprints.with_next(empty, "doc_id").count() == 0


def test_links_join_exactly_the_groups_within_two_bits(spark):
    rng = random.Random(3)
    bits = {rng.getrandbits(64) for _ in range(60)} | {0, 2**64 - 1}
    for start in list(bits)[:20]:  # chains of near fingerprints
        for _ in range(4):
            start ^= (1 << rng.randrange(64)) | (1 << rng.randrange(64))
            bits.add(start)
    bits = sorted(bits)
    group = list(range(len(bits)))
    for i, a in enumerate(bits):
        for j, b in enumerate(bits[:i]):
            if (a ^ b).bit_count() <= 2:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    signed = [(b - 2**64 if b >= 2**63 else b, i) for i, b in enumerate(bits)]
    links = simhash.link_near(spark.createDataFrame(signed, "bits long, id long"), 2)
    found = {r["node"]: r["component"] for r in components.smallest_reachable(links).collect()}
    assert [found.get(i, i) for i in range(len(bits))] == group


def test_copies_share_a_group_and_one_stays(spark, docs):
    groups = {r["doc_id"]: r for r in simhash.group_near_duplicates(docs, "doc_id", "text", 3, 2).collect()}
    assert groups[0]["component"] == groups[3]["component"] == groups[6]["component"] == 0
    assert groups[12]["bits"] == groups[15]["bits"] == groups[18]["bits"] == 0
    kept = simhash.keep_one_per_group(docs, "doc_id", "text", 3, 2)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {k for k, r in groups.items() if r["component"] == k}


def test_passages_match_brute_force(spark, docs, texts):
    items = [(1, texts[10]), (2, "quick BROWN fox"), (10, "quick BROWN fox"), (3, None), (4, "never seen words"), (5, texts[0][200:400])]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_passages(docs, table, "doc_id", "text", "item_id", "text")
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found.collect()}

    def words(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    for i, text in enumerate(texts):
        doc, hit, ids = words(text), set(), set()
        for item, passage in items:
            w = words(passage)
            for at in range(max(1, len(w) - 9) if w else 0):
                window = w[at : at + 10]
                for s in range(len(doc) - len(window) + 1):
                    if doc[s : s + len(window)] == window:
                        hit |= set(range(s, s + len(window)))
                        ids.add(str(item))
        assert got[i * 3] == (len(doc), len(hit), sorted(ids))
    clean = decontaminate.without_passages(docs, table, "doc_id", "text", "item_id", "text")
    assert {r["doc_id"] for r in clean.select("doc_id").collect()} == {k for k, v in got.items() if not v[1]}
    assert decontaminate.find_passages(docs.where(F.lit(False)), table, "doc_id", "text", "item_id", "text").count() == 0


def test_documents_without_a_key_are_judged_by_their_own_text(spark, texts):
    rows = [(None, texts[10]), (None, "nothing here"), (7, "nor here"), (None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, "quick BROWN fox")], "item_id long, text string")
    found = decontaminate.find_passages(table, items, "doc_id", "text", "item_id", "text").collect()
    assert sorted((r["doc_id"] or 0, r["n_words"], r["n_hit"]) for r in found) == [(0, 0, 0), (0, 2, 0), (0, 14, 3), (7, 2, 0)]
    clean = decontaminate.without_passages(table, items, "doc_id", "text", "item_id", "text")
    assert clean.columns == table.columns and {tuple(r) for r in clean.collect()} == set(rows[1:])

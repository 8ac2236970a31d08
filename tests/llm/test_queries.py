"""Whole-table results, column by column, against plain Python."""

import hashlib
import re

import corpus_pipeline
import pytest
import xxhash
from pyspark.sql import functions as F

from marigold.llm import decontaminate, fingerprints, html_text, mixing, ngram_join, secrets, simhash, token_files, url_rules, warc

SPACE = re.compile(r"[\x20\x09-\x0D]+")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def simhash_of(text):
    words = [w for w in SPACE.split(lower(text)) if w]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_components(spark, data_dir, texts):
    marks = {i * 3: simhash_of(t) for i, t in enumerate(texts)}
    component = {i: i for i in marks}
    for _ in marks:
        for a in marks:
            near = [component[b] for b in marks if (marks[a] ^ marks[b]).bit_count() <= 2]
            component[a] = min(near)
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicate_groups(spark, data_dir).collect()}
    assert got == {i: (f"{marks[i]:016x}", component[i]) for i in marks}


def base_spans(text):
    found = []
    assign = r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for order, (kind, pattern, least, flags) in enumerate((("assign", assign, 6, re.I | re.A), ("access", "(AKIA[A-Z0-9]+)", 20, 0), ("hex", "([0-9a-f]+)", 24, 0))):
        found += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text or "", flags) if len(m[m.lastindex]) >= least]
    return [span for *_, span in sorted(found)]


def test_secret_spans(spark, scratch):
    # Made-up credentials.
    texts = ["👍 Password: 'abcdef1' token=short api_key = " + "0a" * 14, "AKIA" + "Q7" * 9 + " AKIAQ", None, "", "secret:secret=abcdefg " * 3, "é " + "f" * 24]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    for row in secrets.document_secrets(spark, scratch).collect():
        spans = base_spans(texts[row["doc_id"]])
        counts = tuple(sum(s.startswith(kind) for s in spans) for kind in ("assign", "access", "hex"))
        assert (row["n_assign"], row["n_access"], row["n_hex"], row["base_sha256"]) == (*counts, sha(",".join(spans)))
        assert set(spans) <= set(row["spans"].split(",")) or not spans


def test_benchmark_hits(spark, data_dir, texts):
    items = [("b", texts[10]), ("a", "Lazy dog"), ("c", None), ("d", " ".join(texts[0].split()[40:60]))]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{data_dir}/benchmark.parquet")
    got = {r["doc_id"]: r for r in decontaminate.contaminated_documents(spark, data_dir).collect()}
    for i, text in enumerate(texts):
        words, hit, found = WORD.findall(lower(text)), set(), set()
        for item, passage in items:
            wanted = WORD.findall(lower(passage))
            size = min(10, len(wanted))
            windows = {tuple(wanted[k : k + size]) for k in range(len(wanted) - size + 1)} if wanted else set()
            for at in range(len(words) - size + 1):
                if tuple(words[at : at + size]) in windows:
                    hit |= set(range(at, at + size))
                    found.add(item)
        row = got[i * 3]
        assert (row["n_words"], row["n_hit"], row["n_items"], row["items_sha256"], row["contaminated"]) == (len(words), len(hit), len(found), sha(",".join(sorted(found))), bool(hit))


def test_shares_add_up(spark, data_dir, texts):
    rows = mixing.document_shares(spark, data_dir).collect()
    sizes = {i * 3: len([w for w in SPACE.split(t or "") if w]) for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["size"] for r in rows} == sizes
    assert all(r["taken"] <= 3 * r["size"] and (not r["size"] or r["taken"] % r["size"] == 0) for r in rows)
    assert sum({r["source_size"]: r["target"] for r in rows}.values()) == pytest.approx(sum(sizes.values()))


def test_empty_tables_give_empty_results(spark, docs, scratch):
    docs.limit(0).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    jobs = (
        fingerprints.compare_with_edits, warc.archive_pages, simhash.near_duplicate_groups, html_text.page_texts, url_rules.judge_pages, secrets.document_secrets,
        decontaminate.contaminated_documents, mixing.document_shares, token_files.token_file_contents, ngram_join.ngram_groups,
    )
    assert {job.__name__: job(spark, scratch).count() for job in jobs} == {job.__name__: 0 for job in jobs}


def test_pipeline_writes_what_its_stages_keep(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = corpus_pipeline.run(spark, folder).orderBy("start").collect()
    known = {r[0] for r in spark.read.parquet(f"{folder}/documents.parquet").select(F.col("doc_id")).collect()}
    assert rows and {r["doc_id"] for r in rows} <= known
    assert [r["start"] for r in rows] == [sum(r["n_tokens"] for r in rows[:i]) for i in range(len(rows))]

"""Page text, URL verdicts, secrets, toxicity and source mixing."""

import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from marigold.llm import html_text, mixing, secrets, toxicity, url_rules

PROSE = "It is the first of the many paragraphs that are here for you and for me to read."


@pytest.mark.parametrize(
    "html, text",
    [
        (None, ""),
        ("<p></p>", ""),
        (f"<nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>{PROSE}<p>Short.</article><footer>(c)</footer>", f"A & B {PROSE} Short."),
        (f"<div class='cookie-notice'>{PROSE}</div><main><p>{PROSE}<br>x</p></main><section id=comments><p>{PROSE}</section>", f"{PROSE} x"),
        (f"<script>var a='<p>'</script><p>{PROSE}</p><ul><li><a href=x>Elsewhere</a></ul><!-- {PROSE}", PROSE),
        (f"<article><p><b>{PROSE}<form>Mail <input></form><p>End", f"{PROSE} End"),
        (f"<div id=content><h1>Title</h1><p>{PROSE}</div><article><h3>Other story</h3></article>", f"Title {PROSE}"),
        (f"<div class='layout has-sidebar'><h1>Title</h1><p>{PROSE}<div class=sidebar>{PROSE[:75]}</div><p>{PROSE}</div>", f"Title {PROSE} {PROSE}"),
        (f"<form action=/><div class=ad-free><p>{PROSE}</div><nav>{PROSE}</nav><input></form>", PROSE),
        (f"<div class=ad>{PROSE}</div><article>{'<p>Lorem ipsum dolor.' * 9}</article>", " ".join(["Lorem ipsum dolor."] * 9)),
        (f"<div class=ad>{PROSE}</div><article><h1>Short news</h1><p>It rains today.</article>", "Short news It rains today."),
        (f"<div class=no-sidebar>{PROSE}</div><article><h3>Other story</h3></article>", PROSE),
        (f"<p>{PROSE}</p><div id=comments>{f'<p>{PROSE}' * 5}</div>", PROSE),
        (f"<p><svg class=i/>{PROSE}</p>", PROSE),
        (f"<div><svg><path d=x><p>{PROSE}</div><svg><title>t</title></svg>", PROSE),
        (f"<div><select></div><p>{PROSE}<iframe src=x><p>{PROSE}", f"{PROSE} {PROSE}"),
        (f"<object data=x><div>Old browser</div></object><p>{PROSE}<object data=y><p>{PROSE}", f"{PROSE} {PROSE}"),
        (f"<p>{PROSE}</p><article>{'<p>A short line.' * 9}</article>", PROSE + " A short line." * 9),
    ],
)
def test_main_text(html, text):
    assert html_text.main_text(html) == text


@pytest.mark.parametrize("part", ["<a '", "</div>", "<div class=ad>", "<!", "<script ", "<svg>", "<div><svg></div>"])
def test_long_broken_pages_take_linear_time(part):
    # Deliberately broken markup of one megabyte.
    started = time.monotonic()
    html_text.main_text("<b><i>" + part * (1_000_000 // len(part)) + f"<p>{PROSE}")
    assert time.monotonic() - started < 20


def test_deep_paths_are_mined_in_time(spark):
    # Made-up URLs that share 26 path segments.
    deep = "/".join(f"part{chr(97 + i)}" for i in range(26))
    urls = [f"http://h.{('com', 'net')[i % 3 == 0]}/{('de', 'fr')[i % 2]}/{deep}/{i}" for i in range(60)]
    table = spark.createDataFrame([(u,) for u in urls], "url string")
    got = {r["url"]: r["verdict"] for r in url_rules.judge_urls(table, "url", url_rules.SITE_RULES).collect()}
    assert all(verdict == ("allow" if "/fr/" in url else "block") for url, verdict in got.items())


def test_site_rules_then_mined_rules(spark):
    # Made-up URLs: in com, /de/ is blocked and /fr/ allowed; net has no rule.
    urls = [f"http://h{i}.com/{('de', 'fr')[i % 2]}/{i}" for i in range(60)]
    urls += ["https://Q.net/de/7?x#y", "https://q.net/fr/7", "x.org", None, "http://a.example.org/en/12", "http://notexample.org/en/12"]
    table = spark.createDataFrame([(u, "kept") for u in urls], "url string, extra string")
    found = url_rules.judge_urls(table, "url", url_rules.SITE_RULES)
    assert found.columns == ["url", "extra", "host", "path", "rule", "verdict"]
    got = {r["url"]: tuple(r)[2:] for r in found.collect()}
    assert got["https://Q.net/de/7?x#y"] == ("q.net", "/de/7", None, "block")
    assert got["https://q.net/fr/7"][3] == "allow"
    assert got["http://a.example.org/en/12"][2:] == ("example.org/en/1", "block")
    assert got["http://notexample.org/en/12"][2:] == ("org/", "allow")
    assert got[None][:3] == got["x.org"][:3] == ("", "", None)
    assert url_rules.judge_urls(table.limit(0), "url", url_rules.SITE_RULES).count() == 0


def test_secrets_match_their_patterns(spark):
    # Made-up credentials.
    texts = [
        "é password = 'hunter2x' and SECRET: abc token=api_key=zzzzzz",
        "AKIA" + "B" * 16 + " AKIA" + "C" * 15 + " " + "0f" * 12 + " " + "0f" * 11,
        "secret=token:abcdefgh",
        "-----BEGIN RSA PRIVATE KEY-----",
        None,
        "",
    ]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: [tuple(s) for s in r["secrets"]] for r in secrets.scan(table, "doc_id", "text").collect()}
    for i, text in enumerate(texts):
        want = []
        for order, rule in enumerate(secrets.RULES):
            found = re.finditer(rule.pattern, text or "")
            want += [(m.start(), order, m.end()) for m in found if len(m[rule.group]) >= rule.min_chars]
        assert got[i] == sorted(want)
    assert len(got[0]) == 2 and len(got[1]) == 2 and got[2] == [] and len(got[3]) == 1


def test_texts_without_a_key_are_searched_for_secrets(spark):
    # Made-up credentials.
    table = spark.createDataFrame([(None, "password = 'hunter2x'"), (None, "none"), (1, "AKIA" + "B" * 16)], "doc_id long, text string")
    got = {r["text"]: len(r["secrets"]) for r in secrets.scan(table, "doc_id", "text").collect()}
    assert list(got.values()).count(1) == 2 and got["none"] == 0


def test_nearest_examples_are_exact():
    rng = np.random.default_rng(2)

    def vector():
        return [(int(t), int(n)) for t, n in zip(sorted(rng.choice(30, 4, replace=False)), rng.integers(1, 5, 4))]

    index = toxicity.BlockIndex([(vector(), 1, 0) for _ in range(200)], rng.random(30) + 0.5)
    for _ in range(20):
        asked = vector()
        dense = np.zeros((201, 30))
        for row, (terms, weights) in zip(dense, [*index.vectors, index.weigh(asked)]):
            row[terms] = weights
        best = np.sort(dense[:200] @ dense[200])[::-1][:7]
        assert np.allclose([c for c, _ in index.nearest(asked, 7)], best[best > 0])


def test_insults_raise_the_score(spark):
    # Made-up labelled texts: "grumble..." words mark the toxic ones.
    rows = [(i, f"plain text number{i} here" + (f" grumble{i % 4}" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(100)]
    table = spark.createDataFrame([*rows, (200, "new grumblesome text", None), (201, None, None)], "doc_id long, text string, toxic int")
    got = {r["doc_id"]: r["score"] for r in toxicity.score_documents(table.drop("toxic"), table, "doc_id", "text", "toxic").collect()}
    assert got[200] >= toxicity.REJECT_FROM > 0.1 > got[201] and got[1] < 0.1
    unlabelled = toxicity.score_documents(table.drop("toxic"), table.limit(0), "doc_id", "text", "toxic")
    assert {r["score"] for r in unlabelled.collect()} == {0.0}


def test_same_words_as_an_example_decide(spark):
    # Made-up texts: the labelled toxic one has no word that tells.
    rows = [(i, f"plain text number{i}", 0) for i in range(50)] + [(50, "an odd remark", 1), (51, "An odd, odd remark", None), (52, "Remark: an ODD", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int").withColumn("score", F.lit("kept apart"))
    got = {r["doc_id"]: r["score"] for r in toxicity.score_documents(table, table, "doc_id", "text", "toxic").collect()}
    assert got[52] == got[50] >= toxicity.REJECT_FROM > 0.1 > got[51]
    assert {r["doc_id"] for r in toxicity.without_toxic(table, table, "doc_id", "text", "toxic").collect()} == {*range(50), 51}
    assert toxicity.score_documents(table.limit(0), table, "doc_id", "text", "toxic").count() == 0


def test_held_out_documents_are_judged_rightly(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    judged = toxicity.document_toxicity(spark, f"{data_root}/sf0.1").where("held_out").join(labels, "doc_id")
    rejected = {r["toxic"]: r["share"] for r in judged.groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()}
    assert rejected[1] >= 0.9 and rejected[0] <= 0.01


def test_targets_share_words_by_weight_up_to_the_limit(spark, docs):
    rows = [("a", 100), ("b", 1000), ("c", 1000), (None, 10), ("d", 0)]
    got = {r["source"]: r["target"] for r in mixing.source_targets(spark.createDataFrame(rows, "source string, size long"), (5.0, 2.0, 1.0), 3).collect()}
    # a: weight 5, b: 2, c: 1, d: 5, no source: 2; a, d and no source reach their limit.
    rest = 2110 - 300 - 30
    assert got == pytest.approx({"a": 300, "b": rest * 2 / 3, "c": rest / 3, "d": 0, None: 30})
    planned = mixing.with_copies(docs, "doc_id", "source", "text", (5.0, 2.0, 1.0), 3, 1)
    copies = {r["doc_id"]: r["mix"]["copies"] for r in planned.collect()}
    assert set(copies.values()) <= {0, 1, 2, 3} and len(copies) == docs.count()
    mixed = mixing.mix_sources(docs, "doc_id", "source", "text", seed=1)
    assert mixed.columns == docs.columns and mixed.count() == sum(copies.values())

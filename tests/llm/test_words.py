"""Spelling variants and n-gram groups against brute force."""

import random
from collections import Counter

from pyspark.sql import functions as F

from marigold.llm import ngram_join, spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_variants_match_brute_force(spark):
    rng = random.Random(5)
    # Made-up words: random stems of few letters, and misspellings of them.
    words = Counter({"".join(rng.choices("abcé", k=rng.randint(4, 8))): rng.choice([2, 5, 30, 200]) for _ in range(120)})
    for word in list(words)[:60]:
        at = rng.randrange(len(word))
        for changed in (word[:at] + word[at + 1 :], word[:at] + "x" + word[at:], word[:at] + "z" + word[at + 1 :]):
            words[changed] += rng.choice([1, 5, 6, 40])
    docs = spark.createDataFrame([(" ".join([w] * n).upper().replace("É", "é"), i) for i, (w, n) in enumerate(words.items())] + [(None, 0), ("12 -", 0)], "text string, n long")
    worded = docs.select(spelling.words_in(F.col("text")).alias("words"), "n")
    got = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(worded, "words", 5, 5, 5).collect()}
    known = {w: n for w, n in words.items() if len(w) >= 5 and n >= 5}
    near = {w: [x for x in known if one_edit(w, x)] for w in known}
    best = {w: min(near[w], key=lambda x: (-known[x], x), default=None) for w in known}
    form = {w: f if f and known[f] >= 5 * n else None for (w, n), f in zip(known.items(), best.values())}
    assert got.keys() == known.keys()
    for word in known:
        root = word
        while form[root]:
            root = form[root]
        assert got[word] == (form[word], root, known[word], len(near[word]), known.get(form[word]))
    assert spelling.spelling_variants(worded.limit(0), "words").count() == 0


def test_pivots_are_cheapest_and_apart():
    assert spelling.cheapest_apart([(0, 5), (1, 1), (2, 1), (3, 9)], 2) == [0, 2]
    assert spelling.cheapest_apart([(0, 1), (1, 1), (4, 2)], 2) == [0, 4]


def ngram_set(text):
    words = (text or "").lower().split()
    return frozenset(tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))) if words else frozenset()


def test_groups_match_brute_force(spark, texts):
    rng = random.Random(7)
    # Made-up texts: near copies of two originals, some of them far from each other, and a passage that many share.
    passage = " ".join(f"common{i}" for i in range(20))
    for start in (100, 500):
        original = [f"w{start + i}" for i in range(120)]
        for _ in range(40):
            copy = list(original)
            for at in rng.sample(range(120), rng.randint(0, 4)):
                copy[at] = f"new{rng.random()}"
            texts.append(" ".join(copy))
    texts += [f"{passage} own{i} text{i} of{i}" for i in range(30)]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, text, 1) for i, text in rows], "doc_id long, text string, n int")
    sets = [ngram_set(text) for text in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r["doc_id"]: (r["n"], r["component"]) for r in ngram_join.group_similar(docs, "doc_id", "text").collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_rows_without_a_key_and_empty_tables(spark):
    rows = [(None, "one two three four five"), (None, "alone in the world today"), (7, "One two three four five"), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(tuple(str(x) for x in r) for r in ngram_join.group_similar(docs, "doc_id", "text").collect())
    assert got == [("7", "2", "7"), ("8", "0", "8"), ("None", "2", "7"), ("None", "2", "None")]
    assert ngram_join.group_similar(docs.limit(0), "doc_id", "text").count() == 0

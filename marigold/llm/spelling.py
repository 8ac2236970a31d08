"""Spelling variants: each word's far more frequent neighbour, and its root.

Two words are near if one edit (a letter inserted, deleted or replaced) turns
one into the other. Comparing all words with all is out of the question, so
candidates come from their rarest letter pairs. In a fixed order of all letter
pairs, rare ones first, a word's prefix are its first three. One edit spoils at
most one of two letter pairs that don't overlap, so of two such pivots chosen
from the prefix (the cheapest two, by dynamic programming) at least one is in
the other word's prefix, or the other way round, and at most one place further
on or back. Each candidate pair is then verified, first by its letters alone: one
edit changes whether a letter's number is odd for two letters at most.

Words are taken from letters A-Z, a-z and U+00C0 to U+00FF, so there are at most
8100 letter pairs; their counts are all that visits the driver.

Defined results: null and letter-free texts have no words; words of one count are
near but nobody's variants; ties go to the smaller word in code-point order; an
empty table has no words; other columns do not matter.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marigold.llm.tables import stored
from marigold.session import new_workspace

NOT_IN_WORDS = "[^a-zÀ-ÿ]+"
#: Words looked at: so many letters and occurrences at least.
MIN_LETTERS = 6
MIN_COUNT = 5
#: How much more frequent a word's form is at least.
TIMES = 5
GRAM = 2
EDITS = 1


def words_in(text: Column) -> Column:
    """Array of a text's words, A-Z lower-cased."""
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lowered, NOT_IN_WORDS), "")


def cheapest_apart(grams: list[tuple[int, int]], wanted: int) -> list[int]:
    """Places of the ``wanted`` grams of least total cost that don't overlap.

    ``grams`` holds (place, cost) in ascending places."""
    # best[i][k]: cost and places of the best k grams among the first i.
    best: list[list[tuple[int, list[int]] | None]] = [[(0, [])] + [None] * wanted]
    for i, (place, cost) in enumerate(grams):
        free = next((j for j in range(i, 0, -1) if grams[j - 1][0] + GRAM <= place), 0)
        row = list(best[i])
        for k in range(1, wanted + 1):
            before = best[free][k - 1]
            if before and (row[k] is None or before[0] + cost < row[k][0]):
                row[k] = before[0] + cost, [*before[1], place]
        best.append(row)
    return best[-1][wanted][1]


def prefix_and_pivots(word: str, counts: dict[str, int]) -> tuple[list[tuple[str, int]], list[tuple[str, int]]]:
    """(letter pair, place) of a word's prefix and of its pivots. Repeats of the
    prefix's last letter pair belong to it, so that none is missed."""
    ranked = sorted((counts[word[i : i + GRAM]], word[i : i + GRAM], i) for i in range(len(word) - GRAM + 1))
    first = ranked[: GRAM * EDITS + 1]
    prefix = [(gram, i) for cost, gram, i in ranked if (cost, gram) <= first[-1][:2]]
    pivots = cheapest_apart(sorted((i, cost) for cost, _, i in first), EDITS + 1)
    return prefix, [(word[i : i + GRAM], i) for i in pivots]


def odd_letters(word: str) -> int:
    """One bit per letter (some share one), set if it occurs an odd number of times."""
    bits = 0
    for letter in word:
        bits ^= 1 << ord(letter) % 63
    return bits


GRAMS = "array<struct<gram:string,at:int>>"


def near_words(words: DataFrame, path: str) -> DataFrame:
    """(word, near) for all ordered pairs of words one edit apart.

    ``words`` has distinct words of four letters at least."""
    pairs = F.transform(F.sequence(F.lit(1), F.char_length("word") - GRAM + 1), lambda i: F.substring(F.col("word"), i, GRAM))
    counts = {row["gram"]: row["count"] for row in words.select(F.explode(pairs).alias("gram")).groupBy("gram").count().collect()}

    @F.pandas_udf(f"struct<prefix:{GRAMS},pivots:{GRAMS},odd:long>")
    def keys(batch: pd.Series) -> pd.DataFrame:
        named = [[*([{"gram": g, "at": i} for g, i in part] for part in prefix_and_pivots(word, counts)), odd_letters(word)] for word in batch]
        return pd.DataFrame(named, columns=["prefix", "pivots", "odd"])

    keyed = stored(words.select("word", F.char_length("word").alias("letters"), keys("word").alias("keys")), path)
    index = keyed.select("word", "letters", "keys.odd", F.explode("keys.prefix").alias("key")).select("word", "letters", "odd", "key.*")
    # Where a pivot can be in a word one edit away: (further letters, further places).
    moves = F.array(*[F.struct(F.lit(a).alias("letters"), F.lit(b).alias("at")) for a, b in ((0, 0), (1, 0), (1, 1), (-1, 0), (-1, -1))])
    asked = keyed.select("word", "letters", "keys.odd", F.explode("keys.pivots").alias("key")).withColumn("move", F.explode(moves))
    asked = asked.select(F.col("word").alias("near"), F.col("odd").alias("near_odd"), (F.col("letters") + F.col("move.letters")).alias("letters"), "key.gram", (F.col("key.at") + F.col("move.at")).alias("at"))
    alike = F.bit_count(F.col("odd").bitwiseXOR(F.col("near_odd"))) <= 2 * EDITS
    found = index.join(asked, ["gram", "at", "letters"]).where(alike & (F.levenshtein("word", "near", EDITS) == EDITS))
    both = found.select("word", "near").unionAll(found.select(F.col("near").alias("word"), F.col("word").alias("near")))
    return both.distinct()


def spelling_variants(docs: DataFrame, words: str, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, times: int = TIMES) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each word with ``min_letters``
    letters and ``min_count`` occurrences in the arrays of column ``words``.

    ``form`` is the most frequent near word, if it occurs at least ``times`` times
    as often, else null; ``root`` is where forms of forms end, and ``n_near``
    the number of near words."""
    if min_letters < GRAM * (EDITS + 1) or times < 2:
        raise ValueError("words need four letters at least, and forms twice the count")
    work = new_workspace(docs.sparkSession, "spelling")
    counted = docs.select(F.explode(words).alias("word")).where(F.char_length("word") >= min_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    known = stored(counted.where(F.col("n") >= min_count), f"{work}/words")
    near = near_words(known.select("word"), f"{work}/keys").join(known.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    # The largest count first, then the smallest word.
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    joined = known.join(best, "word", "left")
    is_form = -F.col("best.less") >= times * F.col("n")
    forms = stored(
        joined.select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n")),
        f"{work}/forms",
    )
    # Counts grow ``times``-fold from form to form, which bounds the steps; each
    # join doubles those taken.
    most = forms.agg(F.max("n")).first()[0] or 1
    steps = forms.where("form is not null").select("word", F.col("form").alias("root"))
    reached, doubled = 1, 0
    while times**reached * min_count <= most:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("__next"))
        doubled += 1
        steps = stored(steps.join(further, "root", "left").select("word", F.coalesce("__next", "root").alias("root")), f"{work}/roots{doubled}")
        reached *= 2
    return forms.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

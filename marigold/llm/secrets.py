"""Secrets in documents, found through a trigram index.

Each rule's pattern yields a Boolean query over trigrams: text that any match
must contain. The trigrams of all queries are posted with the documents that
have them (compared in lower case), a rule's postings are intersected, and only
the documents that remain are searched with its pattern. Rules whose pattern
guarantees no trigram search every document.

Matches are leftmost and do not overlap within a rule; positions count code
points. Defined results: null and empty texts have no secrets; documents that
share a key are all searched if one of them has the trigrams.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from re import _constants as kinds
from re import _parser as patterns

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marigold.llm.tables import broadcast_if_small, stored
from marigold.session import new_workspace
from marigold.sources.raw import read_records


@dataclass(frozen=True)
class Rule:
    """``group`` of a match must have at least ``min_chars`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 0


#: Assigned credentials, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Public formats of private keys and service tokens.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abeprs]-[A-Za-z0-9-]{10,}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
RULES = BASE_RULES + FORMAT_RULES
#: Alternative literal texts followed per pattern; beyond that a piece counts as unknown.
MAX_LITERALS = 32

Clause = frozenset[frozenset[str]]


def literals(node: tuple) -> set[str] | None:
    """All texts one element of a parsed pattern can match, or None if unknown."""
    kind, value = node
    if kind is kinds.LITERAL:
        return {chr(value).lower()}
    if kind is kinds.IN and all(k is kinds.LITERAL for k, _ in value) and len(value) <= 8:
        return {chr(v).lower() for _, v in value}
    if kind is kinds.SUBPATTERN:
        return sequence_literals(value[-1])
    if kind is kinds.BRANCH:
        found = [sequence_literals(branch) for branch in value[1]]
        return None if None in found else set().union(*found)
    if kind in (kinds.MAX_REPEAT, kinds.MIN_REPEAT) and value[:2] == (0, 1):
        once = sequence_literals(value[2])
        return None if once is None else once | {""}
    return None


def sequence_literals(nodes: list[tuple]) -> set[str] | None:
    texts = {""}
    for node in nodes:
        more = literals(node)
        if more is None or len(texts) * len(more) > MAX_LITERALS:
            return None
        texts = {a + b for a in texts for b in more}
    return texts


def trigram_query(pattern: str) -> list[Clause]:
    """Clauses that must all hold for a match; a clause holds if every trigram
    of one of its alternatives occurs. Empty if nothing is guaranteed."""
    clauses, texts = [], {""}

    def close() -> None:
        if min(map(len, texts)) >= 3:
            sets = {frozenset(t[i : i + 3] for i in range(len(t) - 2)) for t in texts}
            clauses.append(frozenset(s for s in sets if not any(o < s for o in sets)))

    for node in patterns.parse(pattern):
        more = literals(node)
        if more is None or len(texts) * len(more) > MAX_LITERALS:
            close()
            texts = more or {""}
        else:
            texts = {a + b for a in texts for b in more}
    close()
    return clauses


def post_trigrams(docs: DataFrame, key: str, text: str, trigrams: list[str]) -> DataFrame:
    """(trigram, doc): which documents have which of ``trigrams``, in lower case."""
    low = F.lower(F.col(text))
    present = F.array(*[F.when(F.contains(low, F.lit(t)), F.lit(t)) for t in trigrams])
    held = docs.select(F.col(key).alias("doc"), present.alias("trigrams"))
    return held.select("doc", F.explode("trigrams").alias("trigram")).where("trigram is not null")


def candidates(docs: DataFrame, key: str, text: str, rules: tuple[Rule, ...]) -> DataFrame:
    """(doc, kinds): the rules whose trigram query each document meets."""
    terms = [
        (rule.kind, clause, alternative, trigram, len(trigrams))
        for rule in rules
        for clause, alternatives in enumerate(trigram_query(rule.pattern))
        for alternative, trigrams in enumerate(sorted(alternatives, key=sorted))
        for trigram in sorted(trigrams)
    ]
    clauses = [(rule.kind, len(trigram_query(rule.pattern))) for rule in rules]
    spark = docs.sparkSession
    # Both tables are as long as the rules' patterns, whatever the documents.
    query = F.broadcast(spark.createDataFrame(terms, "kind string, clause int, alternative int, trigram string, needed long"))
    counts = F.broadcast(spark.createDataFrame(clauses, "kind string, clauses long"))
    postings = post_trigrams(docs, key, text, sorted({t[3] for t in terms})).distinct()
    whole = postings.join(query, "trigram").groupBy("doc", "kind", "clause", "alternative", "needed").count().where("count = needed")
    met = whole.select("doc", "kind", "clause").distinct().groupBy("doc", "kind").count()
    return met.join(counts, "kind").where("count = clauses").groupBy("doc").agg(F.collect_set("kind").alias("kinds"))


def matches(text: Column, rule: Rule, order: int) -> Column:
    """Array of (start, order, end) of a rule's matches in a text.

    The pieces between the matches and the matches themselves, laid end to end,
    give the positions."""
    pattern = F.lit(rule.pattern)
    pieces = F.arrays_zip(
        F.split(text, rule.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("all"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("part"),
    )
    none = F.array().cast("array<struct<start:int,order:int,end:int>>")

    def step(seen: Column, piece: Column) -> Column:
        start = seen["at"] + F.char_length(piece["gap"])
        end = start + F.coalesce(F.char_length(piece["all"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"))
        counts = F.char_length(piece["part"]) >= max(1, rule.min_chars)
        return F.struct(end.alias("at"), F.when(counts, F.array_append(seen["spans"], span)).otherwise(seen["spans"]).alias("spans"))

    walked = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda seen: seen["spans"])
    return F.when(F.rlike(text, pattern), walked).otherwise(none)


def scan(docs: DataFrame, key: str, text: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``secrets``: an array of (start, order, end) sorted by start,
    where ``order`` is the rule's position in ``rules``. Texts without a key
    can't be looked up among the candidates; all their rules are searched for."""
    asked = tuple(r for r in rules if trigram_query(r.pattern))
    found = candidates(docs, key, text, asked).select(F.col("doc").alias("__doc"), F.concat_ws(",", "kinds").alias("__kinds"))
    found = stored(found, f"{new_workspace(docs.sparkSession, 'secrets')}/candidates")
    joined = docs.join(broadcast_if_small(found, "__kinds"), F.col(key) == F.col("__doc"), "left")
    none = F.array().cast("array<struct<start:int,order:int,end:int>>")
    each = [
        matches(F.coalesce(text, F.lit("")), rule, i)
        if rule not in asked
        else F.when(F.col(key).isNull() | (F.find_in_set(F.lit(rule.kind), F.col("__kinds")) > 0), matches(F.coalesce(text, F.lit("")), rule, i)).otherwise(none)
        for i, rule in enumerate(rules)
    ]
    spans = F.array_sort(reduce(lambda a, b: F.concat(a, b), each))
    return joined.withColumn("secrets", spans).select(*[c for c in docs.columns if c != "secrets"], "secrets")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: doc_id, n_assign, n_access, n_hex, base_sha256
    (of these three rules' spans) and spans (of all rules), as kind:start:end."""
    docs = read_records(spark, data_dir, "documents").select("doc_id", "text")
    found = scan(docs, "doc_id", "text").select("doc_id", "secrets")
    names = F.array(*[F.lit(rule.kind) for rule in RULES])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["order"]], s["start"], s["end"])), ",")

    def count(order: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["order"] == order)).cast("long")

    base = F.filter("secrets", lambda s: s["order"] < len(BASE_RULES))
    return found.select(
        "doc_id",
        *[count(i).alias(f"n_{rule.kind}") for i, rule in enumerate(BASE_RULES)],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )

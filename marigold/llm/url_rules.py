"""URL filtering: hand-written rules first, mined token rules for the rest.

URLs that a hand-written rule decides serve as labels. FP-growth finds token
combinations that go with one verdict; those with enough support and
confidence become rules. They are matched through an inverted index: a rule is
posted under its rarest token, and only URLs with that token check the others.

Defined results: a null URL or one without ``://`` has empty host and path and
fits no rule; URLs that no mined rule matches get the verdict most labels have,
``allow`` if there are none or as many of each. Repeated URLs are judged alike.
"""

from __future__ import annotations

import json

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marigold.llm.tables import broadcast_if_small, stored
from marigold.session import new_workspace
from marigold.sources.raw import read_records

#: (verdict, host, path): fits the host and its subdomains, and paths that start so.
SITE_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
#: Labelled URLs that rules are mined from; more are thinned out evenly to about this many.
MAX_LABELLED = 200_000
MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.6


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``; A-Z lower-cased."""
    host = F.regexp_extract(url, r"^(?s).*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """Text from the host's end to the next ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s).*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def site_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...]) -> Column:
    """The longest fitting rule as struct (rule, verdict), or null."""
    ordered = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    fits = [((host == h) | host.endswith(f".{h}")) & path.startswith(p) for _, h, p in ordered]
    named = [F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")) for v, h, p in ordered]
    return F.coalesce(*[F.when(fit, name) for fit, name in zip(fits, named)])


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens of a URL: words of its host and path, marked by place.
    Of each number only the first digit is kept."""
    hosts = F.transform(F.split(host, "[^a-z0-9]+"), lambda t: F.concat(F.lit("host:"), t))
    places = F.transform(F.split(path, "/"), lambda t, i: F.concat(F.lit("path"), i.cast("string"), F.lit(":"), F.regexp_replace(t, r"(\d)\d+", "$1")))
    return F.array_distinct(F.filter(F.concat(hosts, places), lambda t: ~t.endswith(":")))


def merged_tokens(labelled: DataFrame) -> dict[str, str]:
    """Each frequent token's stand-in: the smallest token that occurs in exactly the
    same URLs. Without this, tokens that always come together would form a rule for
    each of their combinations. Support bounds the number of frequent tokens."""
    least = MIN_SUPPORT * labelled.count()
    row = F.xxhash64("tokens", "verdict")
    each = labelled.select(F.explode("tokens").alias("token"), F.shiftrightunsigned(row, 33).alias("high"), row.bitwiseAND(F.lit((1 << 31) - 1)).alias("low"))
    where = each.groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.sum("high").alias("high"), F.sum("low").alias("low")).where(F.col("n") >= least)
    alike = where.groupBy("n", "high", "low").agg(F.collect_list("token").alias("tokens"))
    return {token: min(row["tokens"]) for row in alike.collect() for token in row["tokens"]}


def stand_ins(tokens: Column, merged: dict[str, str]) -> Column:
    """The distinct stand-ins of an array's frequent tokens."""
    table = F.from_json(F.lit(json.dumps(merged)), "map<string,string>")
    return F.array_distinct(F.array_compact(F.transform(tokens, lambda t: F.try_element_at(table, t))))


def mine_rules(labelled: DataFrame) -> DataFrame:
    """Rules (tokens, verdict, confidence, support, key) from labelled token sets.

    ``labelled`` has tokens and verdict. ``key`` is the rule's rarest token."""
    baskets = labelled.select(F.concat("tokens", F.array(F.concat(F.lit("="), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=MIN_SUPPORT, minConfidence=MIN_CONFIDENCE).fit(baskets)
    rules = model.associationRules.where(F.element_at("consequent", 1).startswith("="))
    singles = model.freqItemsets.where(F.size("items") == 1).select(F.element_at("items", 1).alias("token"), "freq")
    posted = rules.withColumn("token", F.explode("antecedent")).join(singles, "token")
    return posted.groupBy(F.array_sort("antecedent").alias("tokens"), F.substring(F.element_at("consequent", 1), 2, 99).alias("verdict")).agg(
        F.max("confidence").alias("confidence"), F.max("support").alias("support"), F.min_by("token", F.struct("freq", "token")).alias("key")
    )


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(tokens, verdict) for each distinct token set of ``urls`` that a rule
    fits: the most confident, then best supported, then longest rule decides."""
    asked = urls.select("tokens").distinct()
    index = rules.withColumnRenamed("tokens", "needed")
    found = asked.withColumn("key", F.explode("tokens")).join(index, "key")
    found = found.where(F.size(F.array_except("needed", "tokens")) == 0)
    rank = F.struct("confidence", "support", F.size("needed"), "needed", "verdict")
    return found.groupBy("tokens").agg(F.max_by("verdict", rank).alias("verdict"))


def judge_urls(urls: DataFrame, url: str, rules: tuple[tuple[str, str, str], ...]) -> DataFrame:
    """Add host, path, rule and verdict to ``urls``; other columns stay unless
    they have one of these names."""
    spare = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    parsed = urls.select(*spare, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    known = parsed.select("*", site_rule(F.col("host"), F.col("path"), rules).alias("__known"), url_tokens(F.col("host"), F.col("path")).alias("__tokens"))
    labels = known.where("__known is not null").select("host", "path", F.col("__tokens").alias("tokens"), "__known.verdict")
    counts = {row["verdict"]: row["count"] for row in labels.groupBy("verdict").count().collect()}
    usual = "block" if counts.get("block", 0) > counts.get("allow", 0) else "allow"
    verdict = F.coalesce("__known.verdict", F.lit(usual))
    if counts:
        share = MAX_LABELLED / max(MAX_LABELLED, sum(counts.values()))
        some = labels.where(F.pmod(F.xxhash64("host", "path"), F.lit(1 << 20)) < share * (1 << 20))
        merged = merged_tokens(some)
        work = new_workspace(urls.sparkSession, "url-rules")
        mined = stored(mine_rules(some.select(stand_ins(F.col("tokens"), merged).alias("tokens"), "verdict")), f"{work}/rules")
        known = known.withColumn("__tokens", stand_ins(F.col("__tokens"), merged))
        open_sets = known.where("__known is null").select(F.col("__tokens").alias("tokens"))
        learned = match_rules(open_sets, mined).select(F.col("tokens").alias("__tokens"), F.col("verdict").alias("__learned"))
        learned = stored(learned.withColumn("__text", F.array_join("__tokens", " ")), f"{work}/learned")
        known = known.join(broadcast_if_small(learned, "__text"), "__tokens", "left")
        verdict = F.coalesce("__known.verdict", "__learned", F.lit(usual))
    return known.select(*spare, "host", "path", F.col("__known.rule").alias("rule"), verdict.alias("verdict"))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's URL: page_id, host, path, rule (null where the
    mined rules decide) and verdict."""
    pages = read_records(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, "url", SITE_RULES).select("page_id", "host", "path", "rule", "verdict")

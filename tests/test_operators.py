"""Deduplication, merge and layout operators on small hand-made rows."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from marigold.operators.dedup import assert_unique, keep_first, latest_per_key
from marigold.operators.layout import cluster_by, with_buckets, zorder_by
from marigold.operators.upsert import merge_rows, newest_wins
from marigold.sources import raw
from marigold.sources.tables import read_table, upsert_table


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_latest_row_wins(spark):
    df = spark.createDataFrame(
        [
            ("ORD123", "2026-08-01", "2026-08-01 10:00:00", "old_value"),
            ("ORD123", "2026-08-01", "2026-08-01 12:00:00", "latest_value"),
        ],
        "order_id string, order_placement_date string, ingested_timestamp string, val string",
    )
    out = latest_per_key(df, ["order_id", "order_placement_date"], "ingested_timestamp")
    assert [r.val for r in out.collect()] == ["latest_value"]


def test_keep_first_groups_null_keys(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), ("a", 3)], "k string, v int")
    out = keep_first(df, ["k"], [F.col("v").desc()])
    assert rows(out, "v") == [(None, 2), ("a", 3)]


def test_assert_unique(spark):
    df = spark.createDataFrame([(None, 1), (None, 2)], "k string, v int")
    with pytest.raises(ValueError):
        assert_unique(df, ["k"])
    assert_unique(df, ["v"])


SCHEMA = "k string, v string, n int"


def test_merge_takes_source_values_including_nulls(spark):
    target = spark.createDataFrame([("a", "x", 1), ("b", "y", 2)], SCHEMA)
    source = spark.createDataFrame([("a", None, 5), ("c", "z", 3)], SCHEMA)
    out = merge_rows(target, source, ["k"])
    assert rows(out, "k") == [("a", None, 5), ("b", "y", 2), ("c", "z", 3)]


def test_null_keys_match_only_when_null_safe(spark):
    source = spark.createDataFrame([(None, "x", 1)], SCHEMA)
    once = merge_rows(None, source, ["k"])
    assert merge_rows(once, source, ["k"]).count() == 1
    assert merge_rows(once, source, ["k"], null_safe=False).count() == 2


def test_schema_evolution(spark):
    target = spark.createDataFrame([("a", "x", 1), ("b", "y", 2)], SCHEMA)
    source = spark.createDataFrame([("a", 9, "new")], "k string, n int, extra string")
    out = merge_rows(target, source, ["k"])
    assert out.columns == ["k", "v", "n", "extra"]
    assert rows(out, "k") == [("a", "x", 9, "new"), ("b", "y", 2, None)]


def test_update_and_insert_columns(spark):
    target = spark.createDataFrame([("p1", "2024", "c0", 1.0)], "product_id string, year string, product_code string, price_inr double")
    source = spark.createDataFrame(
        [("p1", "2024", "c1", 2.0), ("p2", None, "c2", 3.0)],
        "product_id string, year string, product_code string, price_inr double",
    )
    cols = {c: c for c in source.columns}
    out = merge_rows(target, source, ["product_id", "year"], update_columns=["product_code", "price_inr"], insert_columns=cols)
    assert rows(out, "product_id") == [("p1", "2024", "c1", 2.0), ("p2", None, "c2", 3.0)]


def test_newest_wins_ignores_late_older_versions(spark):
    s = "k string, ts timestamp, q double"
    t0, t1 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    target = spark.createDataFrame([("a", t1, 5.0), ("b", t0, 1.0)], s)
    source = spark.createDataFrame([("a", t0, 7.0), ("b", t1, 2.0)], s)
    rule = newest_wins([("ts", "desc"), ("q", "asc")])
    out = merge_rows(target, source, ["k"], source_wins=rule)
    assert rows(out, "k") == [("a", t1, 5.0), ("b", t1, 2.0)]


def test_upsert_table_is_idempotent_and_partition_scoped(spark, scratch):
    s = "k string, d date, v string"
    d1, d2 = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    path = f"{scratch}/t"
    first = spark.createDataFrame([("a", d1, "x"), ("b", d2, "y"), (None, None, "n")], s)
    upsert_table(first, path, ["k", "d"], partition_by="d")
    upsert_table(first, path, ["k", "d"], partition_by="d")
    assert read_table(spark, path).count() == 3
    change = spark.createDataFrame([("a", d1, "x2"), ("c", d1, "z")], s)
    upsert_table(change, path, ["k", "d"], partition_by="d")
    got = rows(read_table(spark, path).select("k", "d", "v"), "k")
    assert got == [(None, None, "n"), ("a", d1, "x2"), ("b", d2, "y"), ("c", d1, "z")]


def test_upsert_rejects_duplicate_source_keys(spark, scratch):
    dup = spark.createDataFrame([("a", "x", 1), ("a", "y", 2)], SCHEMA)
    with pytest.raises(ValueError):
        upsert_table(dup, f"{scratch}/t", ["k"])


def test_layouts_keep_rows(spark):
    df = spark.range(0, 500).select(
        F.col("id").cast("string").alias("customer_id"),
        F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 90).cast("int")).alias("d"),
    )
    z = zorder_by(df, F.unix_date("d"), F.col("customer_id").cast("long"))
    c = cluster_by(df, ["d"], spread=["customer_id"])
    for out in (z, c):
        assert out.exceptAll(df).count() == 0 and df.exceptAll(out).count() == 0


def test_zorder_looks_buckets_up(spark, capsys):
    df = spark.range(0, 5000).select("id", (F.col("id") % 900).alias("day"))
    zorder_by(df, F.col("day"), F.col("id")).explain()
    assert capsys.readouterr().out.count("CASE WHEN") <= 2


def test_buckets_keep_the_order_of_values(spark):
    df = spark.range(0, 800).select("id", F.when(F.col("id") % 2 == 0, F.lit(None)).otherwise(-F.col("id")).alias("v"), F.lit(None).cast("long").alias("none"))
    got = with_buckets(df, {"id": "a", "v": "b", "none": "c"}, 8).orderBy("id").collect()
    assert [r["a"] for r in got] == sorted(r["a"] for r in got)
    assert {r["a"] for r in got} == set(range(8))
    assert [r["b"] for r in got if r["v"] is not None] == sorted((r["b"] for r in got if r["v"] is not None), reverse=True)
    assert {r["b"] for r in got if r["v"] is None} == {0}
    assert {r["c"] for r in got} == {0}


def test_recommended_settings_apply(spark):
    from marigold.session import RECOMMENDED_CONF, apply_recommended

    apply_recommended(spark)
    for key, value in RECOMMENDED_CONF.items():
        assert spark.conf.get(key) == value


def test_merge_joins_once(spark, capsys):
    target = spark.createDataFrame([("a", "x", 1)], SCHEMA)
    merge_rows(target, target.limit(1), ["k"]).explain()
    assert len(re.findall(r"\w+Join", capsys.readouterr().out)) == 1


def test_zorder_within_months_writes_few_files(spark, scratch):
    df = spark.range(0, 4000, 1, 4).select(
        (F.col("id") % 12).cast("int").alias("month"), (F.col("id") % 360).alias("day"), F.hash("id").cast("long").alias("customer")
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        zorder_by(df, F.col("customer"), F.col("day"), within="month").write.partitionBy("month").parquet(scratch + "/t")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    stored = read_table(spark, f"{scratch}/t")
    assert stored.count() == 4000
    assert len(stored.inputFiles()) <= 12 + 4


def test_order_records_are_read_in_small_parts(spark, scratch):
    size = "spark.sql.files.maxPartitionBytes"
    spark.range(1).write.parquet(raw.table_path(scratch, "order_records"))
    try:
        spark.conf.unset(size)
        raw.order_records(spark, scratch)
        assert spark.conf.get(size) == "32m"
        spark.conf.set(size, "64m")
        raw.order_records(spark, scratch)
        assert spark.conf.get(size) == "64m"
    finally:
        spark.conf.unset(size)

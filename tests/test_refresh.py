"""Incremental jobs: refreshed tables equal full runs, reruns change nothing."""

import os

from pyspark.sql import functions as F

from marigold.plans import baskets, change_log, history, marts, orders, repair
from marigold.sources import raw
from marigold.sources.tables import read_table
from tests.oracle import normalized, spark_rows


def test_history_closes_and_opens_versions(spark, scratch):
    # A made-up customer whose city changes and changes back.
    def files(*rows):
        table = spark.createDataFrame([("7", "corner shop", city, f"2024-01-{day:02d} 00:00:00", "f", 1) for day, city in rows], "customer_id string, customer_name string, city string, read_timestamp string, file_name string, file_size long")
        return table.withColumn("read_timestamp", F.col("read_timestamp").cast("timestamp"))

    def kept():
        return [(r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["city"]) for r in read_table(spark, scratch).orderBy("valid_from").collect()]

    history.update_history(files((1, "Hyderabad"), (2, "Hyderabad")), None, scratch)
    assert kept() == [(1, None, "Hyderabad")]
    later = files((3, "NewDelhi"), (4, "New Delhi"), (5, "Hyderabad"))
    for _ in range(2):
        history.update_history(later, None, scratch)
        assert kept() == [(1, 3, "Hyderabad"), (3, 5, "New Delhi"), (5, None, "Hyderabad")]


def test_large_orders_lose_no_pair(spark):
    rows = [("big", f"p{i:03d}") for i in range(60)] + [("small", "p000"), ("small", "p001"), ("one", "p002")]
    contents = spark.createDataFrame(rows, "order_id string, product_code string")
    found = {(r["a"], r["b"]): r["shared_orders"] for r in baskets.shared_orders(contents, per_task=7).collect()}
    assert len(found) == 60 * 59 // 2 and found.pop(("p000", "p001")) == 2 and set(found.values()) == {1}


def test_repair_readmits_once(spark, data_root):
    silver, quarantine = orders.write_silver(spark, os.path.join(data_root, "odd"))
    lines = orders.read_lines(spark, quarantine)
    before = normalized(spark_rows(lines))
    size = orders.read_lines(spark, silver).count()
    first = {r["outcome"]: r["count"] for r in repair.repair_quarantine(lines, silver).groupBy("outcome").count().collect()}
    assert sum(first.values()) == len(before) and first["readmitted"] > 0
    after = normalized(spark_rows(orders.read_lines(spark, silver)))
    assert size <= len(after) <= size + first["readmitted"]
    assert repair.repair_quarantine(lines, silver).where("outcome = 'readmitted'").isEmpty()
    assert normalized(spark_rows(orders.read_lines(spark, silver))) == after
    assert normalized(spark_rows(orders.read_lines(spark, quarantine))) == before


def test_marts_are_found_by_name_and_can_be_published_again(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    first = normalized(spark_rows(marts.published_column_profile(spark, data_dir)))
    assert normalized(spark_rows(marts.published_column_profile(spark, data_dir))) == first
    assert spark.table("marts.fact_orders").count() == spark.table("staging.stg_orders").count() > 0
    assert spark.catalog.getTable("staging.stg_orders").tableType == "VIEW"


def test_tables_take_columns_nobody_declared(spark, data_root, scratch):
    records = raw.order_records(spark, os.path.join(data_root, "odd"))
    early = F.col("read_timestamp") < F.lit("2025-01-01T00:00:00Z").cast("timestamp")
    widened = records.where(~early).withColumn("channel", F.lit("app"))
    for job in (orders.update_silver, orders.append_flow):
        paths = [f"{scratch}/{job.__name__}/{table}" for table in ("silver", "quarantine")]
        job(records.where(early), *paths)
        job(widened, *paths)
        for path in paths:
            table = read_table(spark, path)
            assert table.where(early.eqNullSafe(F.col("channel").isNotNull())).isEmpty()
            assert table.select("channel").distinct().count() == 2


def test_change_log_takes_batches_once_and_rebuilds_silver(spark, data_root, scratch):
    records = raw.order_records(spark, os.path.join(data_root, "odd"))
    stamps = sorted(r[0] for r in records.select("read_timestamp").distinct().collect())
    middle = stamps[len(stamps) // 2]
    change_log.log_changes(records.where(F.col("read_timestamp") <= F.lit(middle)), f"{scratch}/log")
    # A run over everything takes the early batches a second time; so does the last one.
    for _ in range(2):
        change_log.log_changes(records, f"{scratch}/log")
    log = read_table(spark, f"{scratch}/log")
    change_log.log_changes(records, f"{scratch}/at_once")
    at_once = read_table(spark, f"{scratch}/at_once")
    assert normalized(spark_rows(log.select(*change_log.LOG_COLUMNS))) == normalized(spark_rows(at_once.select(*change_log.LOG_COLUMNS)))
    for moment in (None, middle):
        until = records if moment is None else records.where(F.col("read_timestamp") <= F.lit(moment))
        assert normalized(spark_rows(change_log.silver_at(log, moment))) == normalized(spark_rows(orders.silver_lines(until)))
    moved = log.groupBy(*orders.SILVER_KEY).agg(F.sum("qty_change").alias("order_qty"))
    assert normalized(spark_rows(moved)) == normalized(spark_rows(orders.silver_lines(records).select(*orders.SILVER_KEY, "order_qty")))


def test_new_lines_are_shuffled_once_for_the_log(spark, data_root):
    lines = orders.route(orders.parse_order_lines(raw.order_records(spark, f"{data_root}/odd")), True)
    new = change_log.placed(lines.withColumn("logged", F.lit(False)))
    changes = change_log.compared_with_before(change_log.batch_versions(new))
    plan = changes._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1

"""Silver jobs on tables of many files, with new columns, and after failed writes."""

import pytest
from pyspark.sql import functions as F

from marigold.plans import orders
from marigold.sources import raw
from marigold.sources.tables import read_table, upsert_table


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_silver_is_the_same_for_one_file_and_for_a_folder(spark, data_root, scratch):
    small = f"{data_root}/sf0.001"
    records = raw.order_records(spark, small).repartition(3)
    records.write.parquet(f"{scratch}/order_records.parquet")
    for job in (orders.orders_to_silver, orders.orders_quarantine, orders.orders_append_flow):
        assert as_set(job(spark, scratch)) == as_set(job(spark, small))


def test_new_source_columns_widen_silver_and_quarantine(spark, data_root, scratch):
    records = raw.order_records(spark, f"{data_root}/sf0.001")
    old, new = records.where("promo_code is null"), records.where("promo_code is not null")
    silver, quarantine = f"{scratch}/silver", f"{scratch}/quarantine"
    orders.update_silver(old, silver, quarantine)
    orders.update_silver(new.withColumn("channel", F.lit("web")), silver, quarantine)
    for path in (silver, quarantine):
        lines = orders.read_lines(spark, path)
        assert lines.columns == [*orders.SILVER_COLUMNS, "channel"]
        assert {r["channel"] for r in lines.select("channel").distinct().collect()} == {None, "web"}


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_upsert_after_a_failed_write_loses_nothing(spark, scratch, partition_by):
    def rows(*values):
        return spark.createDataFrame(list(values), "part int, k int, v string")

    def failing(df):
        return df.withColumn("v", F.when(F.col("k") < 99, F.raise_error(F.lit("write stopped"))).otherwise(F.col("v")))

    path, keys = f"{scratch}/t", ["part", "k"]
    upsert_table(rows((1, 1, "a"), (1, 2, "b"), (2, 3, "c")), path, keys, partition_by=partition_by)
    change = rows((1, 2, "B"), (1, 4, "d"))
    with pytest.raises(Exception, match="write stopped"):
        upsert_table(change, path, keys, partition_by=partition_by, layout=failing)
    upsert_table(change, path, keys, partition_by=partition_by)
    got = {(r["part"], r["k"], r["v"]) for r in read_table(spark, path).collect()}
    assert got == {(1, 1, "a"), (1, 2, "B"), (1, 4, "d"), (2, 3, "c")}

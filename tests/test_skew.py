"""One customer holding a third of all order lines: results stay whole and
aggregations combine on each task before the shuffle. Rows are made up for
the tests."""

import contextlib
import datetime as dt
import io

from pyspark.sql import functions as F

from marigold.plans import orders

ORDER_SCHEMA = (
    "order_id string, order_placement_date string, customer_id string, product_id string, "
    "order_qty string, promo_code string, read_timestamp timestamp, file_name string, file_size bigint"
)


def skewed_orders(spark, n=3000):
    ts = dt.datetime(2025, 7, 2)
    rows = []
    for i in range(n):
        customer = "1000007" if i % 3 == 0 else str(2000000 + i % 97)
        rows.append((f"ORD{i}", "2025/07/01", customer, str(10 + i % 5), "2", None, ts, "f.csv", 1))
    return spark.createDataFrame(rows, ORDER_SCHEMA)


def test_aggregation_is_partial_before_shuffle(spark):
    lines = orders.silver_lines(skewed_orders(spark))
    report = lines.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders")
    )
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        report.explain("formatted")
    text = buf.getvalue()
    assert "partial_count" in text
    got = {r.customer_id: (r.lines, r.orders) for r in report.collect()}
    assert got["1000007"] == (1000, 1000)
    assert sum(v[0] for v in got.values()) == 3000

"""Cleaning, modelling and checking jobs on small hand-made records.

All records below are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from marigold.plans import  marts, orders, prices
from marigold.plans.dimensions import clean_customers, clean_products

ORDER_SCHEMA = (
    "order_id string, order_placement_date string, customer_id string, product_id string, "
    "order_qty string, promo_code string, read_timestamp timestamp, file_name string, file_size bigint"
)
T1, T2, T3 = (dt.datetime(2025, 7, d) for d in (2, 3, 4))


def order(oid, date, cust, prod, qty, ts=T1, f="f1.csv", promo=None):
    return (oid, date, cust, prod, qty, promo, ts, f, 100)


def test_newest_version_of_a_line_wins(spark):
    raw = spark.createDataFrame(
        [
            order("ORD1", "2025/07/01", "1", "10", "5", T1, "a.csv"),
            order("ORD1", "2025/07/01", "1", "10", "7", T2, "b.csv"),
            order("ORD1", "Tue. 01-07-2025", "1", "10", "5", T3, "c.csv"),
        ],
        ORDER_SCHEMA,
    )
    silver = orders.silver_lines(raw).collect()
    assert [(r.order_qty, r.file_name) for r in silver] == [(5.0, "c.csv")]
    cleaned = orders.clean_order_lines(raw)
    assert cleaned.count() == 2


def test_routing_of_customer_ids(spark):
    raw = spark.createDataFrame(
        [
            order("ORD1", "2025/07/01", "007", "10", "1"),
            order("ORD2", "2025/07/01", "ABC1", "10", "1"),
            order("ORD3", "2025/07/01", None, "10", "1"),
            order("ORD4", "2025/07/01", "1", "10", "0"),
        ],
        ORDER_SCHEMA,
    )
    assert [r.order_id for r in orders.silver_lines(raw).collect()] == ["ORD1"]
    assert [r.order_id for r in orders.quarantine_lines(raw).collect()] == ["ORD2"]


PRICE_SCHEMA = "product_id string, month string, gross_price string, read_timestamp timestamp, file_name string, file_size bigint"
PRODUCT_SCHEMA = "product_id string, product_name string, category string, read_timestamp timestamp, file_name string, file_size bigint"


def test_latest_non_zero_price_per_year(spark):
    products = clean_products(
        spark.createDataFrame(
            [("10", "Bar", "protien bars", T1, "p.csv", 1), ("20", "Mix", None, T1, "p.csv", 1)],
            PRODUCT_SCHEMA,
        )
    )
    recs = spark.createDataFrame(
        [
            ("10", "2024/01/01", "10", T1, "a", 1),
            ("10", "01/06/2024", "12", T1, "a", 1),
            ("10", "2024-11-01", "0", T1, "a", 1),
            ("20", "01-03-2024", "unknown", T1, "a", 1),
            ("20", "2024/05/01", "0.00", T1, "a", 1),
            ("99", "2024/05/01", "5", T1, "a", 1),
        ],
        PRICE_SCHEMA,
    )
    silver = prices.clean_prices(recs, products)
    assert silver.count() == 5
    yearly = {(r.product_id, r.year): r.price_inr for r in prices.latest_price_per_year(silver).collect()}
    assert yearly == {("10", "2024"): 12.0, ("20", "2024"): 0.0}


def test_revenue_keeps_unpriced_lines(spark):
    raw = spark.createDataFrame(
        [order("ORD1", "2025/07/01", "1", "10", "2"), order("ORD2", "2024/07/01", "1", "10", "3")],
        ORDER_SCHEMA,
    )
    yearly = spark.createDataFrame([("10", "c", "2024", 4.0)], "product_id string, product_code string, year string, price_inr double")
    fact = marts.build_revenue_fact(marts.staged_orders(orders.silver_lines(raw)), yearly)
    got = {r.order_id: (r.order_line_id, r.price_inr, r.revenue) for r in fact.collect()}
    assert got == {"ORD1": ("ORD1-10", None, None), "ORD2": ("ORD2-10", 4.0, 12.0)}


def test_quality_report_finds_planted_defects(spark):
    raw = spark.createDataFrame(
        [
            order("ORD1", "2025/07/01", "1", "88888888", "1"),
            order("ORD1", "2025/07/02", "1", "88888888", "1"),
            order("ORD2", "2025/07/01", "999999", "10", "1"),
        ],
        ORDER_SCHEMA,
    )
    fact = marts.build_revenue_fact(
        marts.staged_orders(orders.silver_lines(raw)),
        spark.createDataFrame([], "product_id string, product_code string, year string, price_inr double"),
    )
    customers = clean_customers(
        spark.createDataFrame([("1", "acme", "Pune", T1, "c", 1)], "customer_id string, customer_name string, city string, read_timestamp timestamp, file_name string, file_size bigint")
    )
    products = clean_products(spark.createDataFrame([("10", "Bar", "misc", T1, "p", 1)], PRODUCT_SCHEMA))
    report = marts.quality_checks(marts.dim_customer_rows(customers), marts.dim_product_rows(products), fact)
    got = {(r.model, r.column_name, r.check_type): (r.failures, r.status) for r in report.collect()}
    assert len(got) == 12
    assert got[("fact_orders", "product_id", "relationships")] == (2, "warn")
    assert got[("fact_orders", "customer_id", "relationships")] == (1, "fail")
    assert got[("fact_orders", "order_line_id", "unique")] == (1, "fail")
    assert got[("dim_customers", "customer_id", "unique")] == (0, "pass")


def test_match_rate(spark):
    empty = spark.createDataFrame([], "price_inr double")
    assert tuple(marts.price_match(empty).first()) == (0, 0, None)
    some = spark.createDataFrame([(1.0,), (None,), (None,), (2.0,), (3.0,), (None,), (None,), (None,)], "price_inr double")
    assert tuple(marts.price_match(some).first()) == (8, 3, 37.5)
    third = spark.createDataFrame([(1.0,), (None,), (None,)], "price_inr double")
    assert marts.price_match(third).first().match_rate_pct == 33.3


def test_customers_clean_and_fix(spark):
    recs = spark.createDataFrame(
        [
            ("1", "  o'neil mc-DONALD ", "Bengalore", T1, "a", 1),
            ("1", "old", "Hyderabad", dt.datetime(2020, 1, 1), "a", 1),
            ("2", None, "Mumbai", T1, "a", 1),
            ("3", "x", "Hyderabad", T1, "a", 1),
        ],
        "customer_id string, customer_name string, city string, read_timestamp timestamp, file_name string, file_size bigint",
    )
    fixes = spark.createDataFrame([("2", "Pune"), ("2", "Agra"), ("3", "Pune"), (None, "X")], "customer_id string, fixed_city string")
    got = {r.customer_id: (r.customer_name, r.city, r.customer, r.market) for r in clean_customers(recs, fixes).collect()}
    assert got == {
        "1": ("O'neil Mc-donald", "Bengaluru", "O'neil Mc-donald-Bengaluru", "India"),
        "2": (None, "Agra", "Agra", "India"),
        "3": ("X", "Hyderabad", "X-Hyderabad", "India"),
    }


def test_products_clean(spark):
    recs = spark.createDataFrame(
        [
            ("10000001", "Nitor PROTIEN Bar (40g) (x2)", "protien bars", T1, "a", 1),
            ("X10000002", None, None, T1, "a", 1),
        ],
        PRODUCT_SCHEMA,
    )
    got = {r.product_id: r for r in clean_products(recs).collect()}
    a = got["10000001"]
    assert (a.product, a.category, a.division, a.variant, a.is_valid_product_id) == (
        "Nitor Protein Bar (40g) (x2)", "Protein Bars", "Nutrition Bars", "40g", True
    )
    b = got["X10000002"]
    assert (b.product, b.division, b.variant, b.product_code, b.is_valid_product_id) == (None, "Other", None, None, False)


def test_quarantine_table_not_created_when_empty(spark, scratch):
    raw = spark.createDataFrame([order("ORD1", "2025/07/01", "1", "10", "5")], ORDER_SCHEMA)
    orders.update_silver(raw, f"{scratch}/s", f"{scratch}/q")
    assert orders.read_lines(spark, f"{scratch}/q") is None
    assert orders.read_lines(spark, f"{scratch}/s").count() == 1


def test_append_flow_appends_again(spark, scratch):
    raw = spark.createDataFrame(
        [order("ORD1", "2025/07/01", "1", "10", "5"), order("ORD2", "2025/07/01", "bad", "10", "5")], ORDER_SCHEMA
    )
    orders.append_flow(raw, f"{scratch}/s", f"{scratch}/q")
    orders.append_flow(raw, f"{scratch}/s", f"{scratch}/q")
    assert spark.read.parquet(f"{scratch}/s").count() == 2
    q = spark.read.parquet(f"{scratch}/q")
    assert q.count() == 2 and "is_valid_customer" in q.columns
    assert q.where(F.col("is_valid_customer")).count() == 0


def test_missing_customers_can_be_quarantined(spark):
    raw = spark.createDataFrame(
        [order("ORD1", "2025/07/01", None, "10", "1"), order("ORD2", "2025/07/01", "X", "10", "1")],
        ORDER_SCHEMA,
    )
    lines = orders.parse_order_lines(raw)
    assert orders.route(lines, False).count() == 1
    assert orders.route(lines, False, quarantine_missing=True).count() == 2


def test_prefix_then_all_equals_one_run(spark, data_root, scratch):
    import os

    from marigold.sources import raw

    data_dir = os.path.join(data_root, "odd")
    records = raw.order_records(spark, data_dir)
    cut = records.agg(F.percentile_approx("read_timestamp", 0.5)).first()[0]
    silver, quarantine = f"{scratch}/s", f"{scratch}/q"
    orders.update_silver(records.where(F.col("read_timestamp") <= cut), silver, quarantine)
    orders.update_silver(records, silver, quarantine)
    got = orders.read_lines(spark, silver)
    want = orders.silver_lines(records)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    bad = orders.read_lines(spark, quarantine)
    want_bad = orders.quarantine_lines(records)
    assert bad.exceptAll(want_bad).count() == 0 and want_bad.exceptAll(bad).count() == 0


def test_new_silver_table_takes_one_shuffle(spark, scratch):
    rows = [
        order("ORD1", "2025/07/01", "1", "10", "5", T1, "a.csv"),
        order("ORD1", "Tue. 01-07-2025", "1", "10", "7", T2, "b.csv"),
        order("ORD1", None, "1", "10", "7", T1, "a.csv"),
        order("ORD1", "someday", "1", "10", "8", T3, "c.csv"),
        order(None, "2025/08/01", "1", None, "1", T2, "b.csv"),
        order(None, "2025/08/01", "2", None, "1", T2, "b.csv"),
    ]
    raw = spark.createDataFrame(rows, ORDER_SCHEMA)
    lines = orders.route(orders.parse_order_lines(raw), True)
    plan = orders.newest_by_date(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    orders.upsert_newest(lines, f"{scratch}/silver")
    want = sorted(map(str, orders.silver_lines(raw).collect()))
    assert len(want) == 3
    for _ in range(2):  # the second run merges into the stored table
        assert sorted(map(str, orders.read_lines(spark, f"{scratch}/silver").collect())) == want
        orders.upsert_newest(lines, f"{scratch}/silver")

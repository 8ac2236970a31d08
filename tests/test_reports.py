"""Reports on a few made-up records, with answers worked out by hand."""

import datetime as dt

import pytest

from marigold.plans import follow_up, reports, sales

BAR, SHAKE = "10000010", "10000020"
# order, date, customer, product, quantity, day read, file
ORDERS = [
    ("O1", "2024/01/05", "1", BAR, "2", "2024-01-10", "f1"),
    ("O1", "2024/01/05", "1", BAR, "5", "2024-02-10", "f2"),  # corrected later
    ("O2", "2024/03/01", "1", SHAKE, "3", "2024-03-02", "f1"),
    ("O3", "2025/01/05", "2", BAR, "1", "2025-01-06", "f2"),
    ("O4", "soon", "2", BAR, "4", "2025-01-06", "f2"),
    ("O5", "2024/01/09", "BAD", BAR, "9", "2024-01-10", "f1"),
    ("O6", "2024/01/09", "1", BAR, "0", "2024-01-10", "f1"),
]
PRICES = [
    (BAR, "2024/02/01", "100"),
    (BAR, "2024/03/01", "0"),
    (BAR, "2026/01/01", "120"),
    (SHAKE, "2023/01/01", "50"),
    (SHAKE, "2025/05/01", "60"),
]
LINEAGE = "read_timestamp timestamp, file_name string, file_size long"


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("records"))
    read = dt.datetime(2024, 1, 1)
    tables = {
        "order_records": (
            [(*o[:5], None, dt.datetime.fromisoformat(o[5]), o[6], 1) for o in ORDERS],
            f"order_id string, order_placement_date string, customer_id string, product_id string, order_qty string, promo_code string, {LINEAGE}",
        ),
        "price_records": ([(*p, read, "p", 1) for p in PRICES], f"product_id string, month string, gross_price string, {LINEAGE}"),
        "product_records": (
            [(p, f"Made-up {p} (40g)", "misc", read, "c", 1) for p in (BAR, SHAKE)],
            f"product_id string, product_name string, category string, {LINEAGE}",
        ),
        "customer_records": ([("1", "Asha Store", "Hyderabad", read, "k", 1)], f"customer_id string, customer_name string, city string, {LINEAGE}"),
        "city_fixes": ([], "customer_id string, fixed_city string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def day(text):
    return dt.date.fromisoformat(text)


ANSWERS = {
    follow_up.revenue_by_customer_month: {
        ("1", day("2024-01-01"), 1, 5.0, 500.0),
        ("1", day("2024-03-01"), 0, 3.0, None),
        ("2", day("2025-01-01"), 0, 1.0, None),
    },
    follow_up.price_gaps_by_product: {(BAR, 2025, 2024, 2026), (SHAKE, 2024, 2023, 2025)},
    reports.revenue_by_city_month: {
        ("Hyderabad", day("2024-01-01"), 1, 1, 500.0),
        ("Hyderabad", day("2024-03-01"), 1, 0, None),
        ("Unknown", day("2025-01-01"), 1, 0, None),
    },
    reports.top_customers_by_revenue: {(1, "1", "Asha Store", 2, 500.0)},
    reports.unpriced_lines_report: {(SHAKE, 2024, 1, 3.0, 1), (BAR, 2025, 1, 1.0, 1)},
    reports.customer_activity: {
        ("1", "Asha Store", 2, 2, 8.0, day("2024-01-05"), day("2024-03-01")),
        ("2", None, 2, 2, 5.0, day("2025-01-05"), day("2025-01-05")),
    },
    reports.order_line_versions: {("O1", day("2024-01-05"), BAR, 2, 2, 2.0, 5.0, 5.0)},
    reports.quarantine_rate_by_file: {("f1", 4, 1, 0, 1, 0, 25.0), ("f2", 3, 0, 0, 0, 1, 0.0)},
    reports.daily_order_volume: {
        (day("2024-01-05"), 1, 1, 1, 5.0),
        (day("2024-03-01"), 1, 1, 1, 3.0),
        (day("2025-01-05"), 1, 1, 1, 1.0),
    },
}


@pytest.mark.parametrize("report", ANSWERS, ids=lambda f: f.__name__)
def test_report(spark, data_dir, report):
    assert {tuple(r) for r in report(spark, data_dir).collect()} == ANSWERS[report]


def test_partition_sizes_are_measured_on_the_stored_table(spark, data_dir):
    got = {r["month"]: (r["rows"], r["files"]) for r in follow_up.silver_partition_sizes(spark, data_dir).collect()}
    assert got == {m: (1, 1) for m in (day("2024-01-01"), day("2024-03-01"), day("2025-01-01"), None)}


def test_nightly_run_replaces_its_reports(spark, data_dir, scratch):
    runs = [sales.write_reports(sales.store_tables(spark, data_dir, scratch), f"{scratch}/reports").collect() for _ in range(2)]
    assert runs[0] == runs[1] and len(runs[0]) == len(sales.NIGHTLY)
    lines = {r["report"]: r["lines"] for r in runs[0]}
    silver = spark.read.parquet(f"{scratch}/silver/orders").count()
    assert lines["revenue_by_division_year"] == lines["customer_activity"] == silver == 4


def test_price_gaps_do_not_filter_by_unparsed_dates(spark, data_root):
    """Conditions on the date would parse each line's text several times."""
    plan = follow_up.price_gaps_by_product(spark, f"{data_root}/odd")._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_replace(order_placement_date" in plan
    assert not [line for line in plan.splitlines() if "Filter" in line and "regexp_replace(order_placement_date" in line]

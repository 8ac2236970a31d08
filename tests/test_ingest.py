"""Landing-file ingest and the streaming silver job, on CSV files written by
the tests. All file contents are made up for the tests."""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from marigold.plans import orders, prices
from marigold.streaming.ingest import ingest_drifting, ingest_landing, read_bronze

COLUMNS = ["order_id", "order_placement_date", "customer_id", "product_id", "order_qty", "promo_code"]


def write_csv(folder, name, header, lines):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(",".join(header) + "\n")
        for line in lines:
            f.write(",".join(line) + "\n")
    return path


def test_landing_ingest_is_exactly_once(spark, scratch):
    landing, bronze, ckpt = f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/ckpt"
    write_csv(landing, "a.csv", COLUMNS, [["ORD1", "2025/07/01", " 1", "10", "2", ""], ["ORD1", "2025/07/01", " 1", "10", "2", ""]])
    write_csv(landing, "b.csv", COLUMNS, [["ORD2", "Tue. 01-07-2025", "INVALID", "20", "1e2", "P1"]])
    ingest_landing(spark, landing, bronze, ckpt, COLUMNS)
    ingest_landing(spark, landing, bronze, ckpt, COLUMNS)
    df = read_bronze(spark, bronze)
    assert df.count() == 3
    assert df.where(F.col("customer_id") == " 1").count() == 2
    sizes = {r.file_name: r.file_size for r in df.select("file_name", "file_size").distinct().collect()}
    assert sizes == {n: os.path.getsize(os.path.join(landing, n)) for n in ("a.csv", "b.csv")}
    assert df.select("read_timestamp").distinct().count() == 1

    write_csv(landing, "c.csv", COLUMNS, [["ORD3", "2025/07/02", "2", "30", "1", ""]])
    ingest_landing(spark, landing, bronze, ckpt, COLUMNS)
    df = read_bronze(spark, bronze)
    assert df.count() == 4
    assert df.where(F.col("file_name") == "c.csv").count() == 1


def test_header_mismatch_fails(spark, scratch):
    landing = f"{scratch}/landing"
    shuffled = ["customer_id", "order_id", "order_placement_date", "product_id", "order_qty", "promo_code"]
    write_csv(landing, "bad.csv", shuffled, [["1", "ORD1", "2025/07/01", "10", "2", ""]])
    with pytest.raises(StreamingQueryException):
        ingest_landing(spark, landing, f"{scratch}/bronze", f"{scratch}/ckpt", COLUMNS)


def test_drifting_headers_bind_by_name(spark, scratch):
    landing, bronze, ckpt = f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/ckpt"
    old = [c for c in COLUMNS if c != "promo_code"]
    write_csv(landing, "2024.csv", old, [["ORD1", "2024/07/01", "1", "10", "2"]])
    new = ["promo_code", "order_qty", "order_id", "order_placement_date", "customer_id", "product_id"]
    write_csv(landing, "2025.csv", new, [["P1", "3", "ORD2", "2025/07/01", "2", "20"]])
    ingest_drifting(spark, landing, bronze, ckpt)
    ingest_drifting(spark, landing, bronze, ckpt)
    got = {r.order_id: (r.order_qty, r.customer_id, r.promo_code) for r in read_bronze(spark, bronze).collect()}
    assert got == {"ORD1": ("2", "1", None), "ORD2": ("3", "2", "P1")}

    wider = new + ["channel"]
    write_csv(landing, "2026.csv", wider, [["P2", "4", "ORD3", "2026/01/01", "3", "30", "web"]])
    ingest_drifting(spark, landing, bronze, ckpt)
    df = read_bronze(spark, bronze)
    assert df.count() == 3
    assert {r.order_id: r.channel for r in df.collect()} == {"ORD1": None, "ORD2": None, "ORD3": "web"}


def test_price_files_become_yearly_prices(spark, scratch):
    header = ["product_id", "month", "gross_price"]
    products = spark.createDataFrame([("10", "c10")], "product_id string, product_code string")
    write_csv(f"{scratch}/in", "1.csv", header, [["10", "2024/01/01", "5"], ["10", "2024/02/01", "7"], ["99", "2024/02/01", "1"]])
    for _ in range(2):
        paths = prices.run_price_files(spark, f"{scratch}/in/*.csv", products, scratch)
        write_csv(f"{scratch}/in", "2.csv", header, [["10", "2025/02/01", "8"], ["10", "2024/03/01", "6"]])
    assert {tuple(r) for r in spark.read.parquet(paths["yearly"]).collect()} == {("10", "c10", "2024", 6.0), ("10", "c10", "2025", 8.0)}


def test_two_landing_folders_feed_one_table(spark, scratch):
    for name in ("north", "south"):
        write_csv(f"{scratch}/{name}", "1.csv", ["order_id"], [[name]])
        ingest_drifting(spark, f"{scratch}/{name}", f"{scratch}/bronze", f"{scratch}/ckpt-{name}")
    assert {r.order_id for r in read_bronze(spark, f"{scratch}/bronze").collect()} == {"north", "south"}


def test_csv_snapshot_and_listing(spark, scratch):
    from marigold.sources.files import ingest_csv_snapshot, list_files

    landing = f"{scratch}/prices"
    cols = ["product_id", "month", "gross_price"]
    write_csv(landing, "gross_price_1.csv", cols, [["10", "2024/01/01", '"1,200"'], ["11", "n/a", '""']])
    write_csv(landing, "gross_price_2.csv", cols, [["10", "01/02/2024", "84.50"]])
    with open(f"{landing}/_SUCCESS", "w"):
        pass
    bronze = ingest_csv_snapshot(spark, f"{landing}/*.csv", f"{scratch}/bronze")
    rows = sorted((r.file_name, r.product_id, r.gross_price) for r in bronze.collect())
    assert rows == [
        ("gross_price_1.csv", "10", "1,200"),
        ("gross_price_1.csv", "11", ""),
        ("gross_price_2.csv", "10", "84.50"),
    ]
    assert dict(bronze.dtypes)["gross_price"] == "string"
    listed = {r.file_name: r.file_size for r in list_files(spark, landing, "*.csv").collect()}
    assert listed == {n: os.path.getsize(f"{landing}/{n}") for n in ("gross_price_1.csv", "gross_price_2.csv")}


def test_landed_null_spellings_stay_text(spark, scratch):
    # Made-up rows: the export's own spelling of null must not be lost.
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/a.csv", "w") as f:
        f.write('a,b\n\\N,1\n"\\N",2\n,3\n"",4\n')
    ingest_landing(spark, f"{scratch}/in", f"{scratch}/bronze", f"{scratch}/ckpt", ["a", "b"])
    got = {r["b"]: r["a"] for r in read_bronze(spark, f"{scratch}/bronze").collect()}
    assert got == {"1": "\\N", "2": "\\N", "3": None, "4": ""}

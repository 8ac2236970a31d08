"""Export and load by column name on hand-made rows."""

from pyspark.sql import types as T

from marigold.sources import warehouse as wh


def test_load_binds_by_name(spark, scratch):
    export = f"{scratch}/export"
    df = spark.createDataFrame(
        [("p1", "2024", 12.5, "x")], "PRODUCT_ID string, Year string, price_inr double, extra string"
    )
    wh.export_parquet(df, export)
    # A manifest next to the data files must not be read.
    with open(f"{export}/manifest.json", "w") as f:
        f.write("{}")
    wh.load_by_column_name(spark, export, f"{scratch}/raw", wh.RAW_SCHEMAS["pricing"])
    wh.load_by_column_name(spark, export, f"{scratch}/raw", wh.RAW_SCHEMAS["pricing"])
    out = spark.read.parquet(f"{scratch}/raw")
    assert out.schema == wh.RAW_SCHEMAS["pricing"]
    assert [tuple(r) for r in out.collect()] == [("p1", None, 12.5, "2024")]


def test_text_to_double_is_a_cast(spark):
    schema = T.StructType([T.StructField("order_qty", T.DoubleType())])
    df = spark.createDataFrame([("2",)], "order_qty string")
    assert wh.conform_to(df, schema).first()[0] == 2.0


def test_loads_that_share_a_step_number_are_counted_apart(spark, scratch):
    rows = spark.createDataFrame([("a.csv", 1), ("a.csv", 2), ("b.csv", 3)], "file_path string, n int")
    loads = [wh.load_staged_rows(rows, f"{scratch}/raw", mode, 1) for mode in ("full", "normal", "force")]
    assert loads == [2, 0, 2] and spark.read.parquet(f"{scratch}/raw").count() == 6

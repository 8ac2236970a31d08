"""Access to the raw record tables of a data folder.

A data folder holds one Parquet table per record type, each row carrying the
text exactly as the source file had it plus ingest lineage (``read_timestamp``,
``file_name``, ``file_size``). Readers select only the columns a job needs, so
Parquet column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marigold.session import tune_order_scans

ORDER_RECORD_COLUMNS = (
    "order_id",
    "order_placement_date",
    "customer_id",
    "product_id",
    "order_qty",
    "promo_code",
    "read_timestamp",
    "file_name",
    "file_size",
)
CUSTOMER_RECORD_COLUMNS = ("customer_id", "customer_name", "city", "read_timestamp", "file_name", "file_size")
PRODUCT_RECORD_COLUMNS = ("product_id", "product_name", "category", "read_timestamp", "file_name", "file_size")
PRICE_RECORD_COLUMNS = ("product_id", "month", "gross_price", "read_timestamp", "file_name", "file_size")
CITY_FIX_COLUMNS = ("customer_id", "fixed_city")
STAGED_FILE_COLUMNS = ("file_path", "dataset", "file_size", "modified_at")

RECORD_TABLES = {
    "orders": "order_records",
    "customers": "customer_records",
    "products": "product_records",
    "prices": "price_records",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_records(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table of the folder, e.g. ``order_records``."""
    return spark.read.parquet(table_path(data_dir, name))


def order_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed order lines: the largest table."""
    tune_order_scans(spark)
    return read_records(spark, data_dir, "order_records")


def customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_records(spark, data_dir, "customer_records")


def product_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_records(spark, data_dir, "product_records")


def price_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_records(spark, data_dir, "price_records")


def city_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_records(spark, data_dir, "city_fixes")


def staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_records(spark, data_dir, "staged_files")

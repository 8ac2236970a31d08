"""Standing sales reports over stored tables, and the nightly run that writes them.

Each report is a function of silver orders, customers, products and the revenue
fact, wherever these come from. The nightly run builds the four once, keeps them,
and writes every report as a table of its own from what is kept.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marigold.functions import columns as C
from marigold.functions import rules
from marigold.operators import checks
from marigold.plans import marts, orders, prices
from marigold.plans.dimensions import clean_customers, clean_products, silver_customers, silver_products
from marigold.session import new_workspace
from marigold.sources import raw
from marigold.sources.tables import overwrite_snapshot, read_table


@dataclass(frozen=True)
class SalesTables:
    """Silver orders, customers and products, and the revenue of each order line."""

    orders: DataFrame
    customers: DataFrame
    products: DataFrame
    fact: DataFrame


def tables_from_records(spark: SparkSession, data_dir: str) -> SalesTables:
    """The tables as transforms of the raw records; a report computes those it reads."""
    return SalesTables(
        orders.silver_lines(raw.order_records(spark, data_dir)),
        silver_customers(spark, data_dir),
        silver_products(spark, data_dir),
        marts.revenue_fact_frame(spark, data_dir),
    )


def store_tables(spark: SparkSession, data_dir: str, lake: str) -> SalesTables:
    """Build the tables and yearly prices once over all records, keep them under
    ``lake`` and read them back; each builds on those kept before it."""

    def store(df: DataFrame, name: str) -> DataFrame:
        overwrite_snapshot(df, f"{lake}/{name}")
        return read_table(spark, f"{lake}/{name}")

    lines = store(orders.silver_lines(raw.order_records(spark, data_dir)), "silver/orders")
    customers = store(clean_customers(raw.customer_records(spark, data_dir), raw.city_fixes(spark, data_dir)), "silver/customers")
    products = store(clean_products(raw.product_records(spark, data_dir)), "silver/products")
    yearly = store(prices.latest_price_per_year(prices.clean_prices(raw.price_records(spark, data_dir), products)), "gold/dim_gross_price")
    fact = store(marts.build_revenue_fact(marts.staged_orders(lines), yearly), "marts/fact_orders")
    return SalesTables(lines, customers, products, fact)


def revenue_by_division_year(tables: SalesTables) -> DataFrame:
    """Lines, priced lines, units and revenue per product division and order year."""
    fact = tables.fact
    prod = tables.products.select(F.col("product_id").alias("__pid"), "division")
    # Summed per product first: the join sees a row per product and year.
    per = fact.groupBy("product_id", F.year("order_placement_date").alias("year")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("price_inr").alias("priced_lines"),
        F.sum("order_qty").alias("total_qty"),
        F.sum("revenue").alias("revenue"),
    )
    df = per.join(prod, per["product_id"] == prod["__pid"], "left")
    sums = [F.sum(c).alias(c) for c in ("lines", "priced_lines", "total_qty", "revenue")]
    return df.groupBy(F.coalesce("division", F.lit(rules.UNASSIGNED_TEXT)).alias("division"), "year").agg(*sums)


def revenue_by_city_month(tables: SalesTables) -> DataFrame:
    """Lines, priced lines and revenue per customer city and order month."""
    fact = tables.fact.where(F.col("order_placement_date").isNotNull())
    cust = tables.customers.select(F.col("customer_id").alias("__cid"), "city")
    # Summed per customer first: a large distributor is one row per month in the join.
    per = fact.groupBy("customer_id", C.month_start("order_placement_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("price_inr").alias("priced_lines"),
        F.sum("revenue").alias("revenue"),
    )
    df = per.join(cust, per["customer_id"] == cust["__cid"], "left")
    sums = [F.sum(c).alias(c) for c in ("lines", "priced_lines", "revenue")]
    return df.groupBy(F.coalesce("city", F.lit(rules.UNKNOWN_TEXT)).alias("city"), "month").agg(*sums)


def top_customers_by_revenue(tables: SalesTables, k: int = 20) -> DataFrame:
    """The ``k`` customers with the highest revenue (ties: smaller id)."""
    fact = tables.fact
    per = (
        fact.groupBy("customer_id")
        .agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("lines"))
        .where(F.col("revenue").isNotNull())
    )
    top = checks.ranked_top(
        per, [F.col("revenue").desc(), F.col("customer_id").asc_nulls_last()], k
    )
    cust = tables.customers.select(F.col("customer_id").alias("__cid"), "customer_name")
    out = top.join(cust, top["customer_id"] == cust["__cid"], "left")
    return out.select("rank", "customer_id", "customer_name", "lines", "revenue")


def customer_activity(tables: SalesTables) -> DataFrame:
    """Orders, lines, units and first/last order date per ordering customer."""
    per = tables.orders.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("order_qty").alias("total_qty"),
        F.min("order_placement_date").alias("first_order"),
        F.max("order_placement_date").alias("last_order"),
    )
    cust = tables.customers.select(F.col("customer_id").alias("__cid"), "customer_name")
    out = per.join(cust, per["customer_id"] == cust["__cid"], "left")
    return out.select(
        "customer_id", "customer_name", "orders", "lines", "total_qty", "first_order", "last_order"
    )


def product_sales_by_month(tables: SalesTables) -> DataFrame:
    """Units, lines and buying customers per product and order month."""
    silver = tables.orders.where(F.col("order_placement_date").isNotNull())
    per = silver.groupBy("product_code", C.month_start("order_placement_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("order_qty").alias("total_qty"),
        F.count_distinct("customer_id").alias("customers"),
    )
    prod = tables.products.select(F.col("product_id").alias("__pid"), "product")
    out = per.join(prod, per["product_code"] == prod["__pid"], "left")
    return out.select("product_code", "month", "product", "lines", "total_qty", "customers")


def daily_order_volume(tables: SalesTables) -> DataFrame:
    """Orders, lines, customers and units per order date."""
    silver = tables.orders.where(F.col("order_placement_date").isNotNull())
    return silver.groupBy(F.col("order_placement_date").alias("order_date")).agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("order_qty").alias("total_qty"),
    )


def promo_usage_by_month(tables: SalesTables) -> DataFrame:
    """Orders, lines and units per promotion code and order month."""
    silver = tables.orders.where(
        F.col("promo_code").isNotNull() & F.col("order_placement_date").isNotNull()
    )
    return silver.groupBy("promo_code", C.month_start("order_placement_date").alias("month")).agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("order_qty").alias("total_qty"),
    )


def unpriced_lines_report(tables: SalesTables) -> DataFrame:
    """Products and years whose dated order lines found no yearly price."""
    fact = tables.fact.where(
        F.col("price_inr").isNull() & F.col("order_placement_date").isNotNull()
    )
    return fact.groupBy("product_id", F.year("order_placement_date").alias("year")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("order_qty").alias("total_qty"),
        F.count_distinct("customer_id").alias("customers"),
    )


#: Reports of the nightly run, by the name of the table each is written to.
NIGHTLY = (
    revenue_by_division_year,
    revenue_by_city_month,
    top_customers_by_revenue,
    customer_activity,
    product_sales_by_month,
    daily_order_volume,
    promo_usage_by_month,
    unpriced_lines_report,
)


def write_reports(tables: SalesTables, folder: str) -> DataFrame:
    """Write each report under its own name, replacing that of the run before.
    Returns rows and order lines per report, to compare with the source tables."""
    spark = tables.orders.sparkSession
    totals = []
    for report in NIGHTLY:
        name = report.__name__
        overwrite_snapshot(report(tables), f"{folder}/{name}")
        written = read_table(spark, f"{folder}/{name}")
        totals.append((name, *written.agg(F.count(F.lit(1)), F.coalesce(F.sum("lines"), F.lit(0))).first()))
    return spark.createDataFrame(totals, "report string, rows bigint, lines bigint")


def nightly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Control totals of all standing reports after one run over all records."""
    lake = new_workspace(spark, "nightly")
    return write_reports(store_tables(spark, data_dir, lake), f"{lake}/reports")

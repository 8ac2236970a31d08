"""Reports to follow up on: the revenue of single customers over time, years
whose yearly price is missing, and the layout of the stored silver orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marigold.functions import columns as C
from marigold.plans import marts, orders, prices
from marigold.sources import raw


def revenue_by_customer_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced lines, units and revenue per customer and order month. Revenue is
    null where no line of the month has a price; a price of 0 is a price."""
    fact = marts.revenue_fact_frame(spark, data_dir).where(F.col("order_placement_date").isNotNull())
    return fact.groupBy("customer_id", C.month_start("order_placement_date").alias("month")).agg(
        F.count("price_inr").alias("priced_lines"),
        F.sum("order_qty").alias("total_qty"),
        F.sum("revenue").alias("revenue"),
    )


def price_gaps_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products sold in a year without a yearly price, with the nearest priced
    years before and after. A price of 0 counts as a price."""
    silver = orders.silver_lines(raw.order_records(spark, data_dir))
    # Years are collected, which leaves out nulls. Filtering by date would be pushed down
    # to the landed text, and each line's date parsed several times.
    years = F.collect_set(F.year("order_placement_date"))
    sold = silver.where("product_code is not null").groupBy(F.col("product_code").alias("product_id")).agg(years.alias("years"))
    sold = sold.select("product_id", F.explode("years").alias("year"))
    # An array per product, no longer than the number of calendar years.
    priced = (
        prices.yearly_prices(spark, data_dir)
        .groupBy(F.col("product_id").alias("__pid"))
        .agg(F.collect_set(F.col("year").cast("int")).alias("__priced"))
    )
    df = sold.join(priced, sold["product_id"] == priced["__pid"], "left")
    years = F.coalesce("__priced", F.array().cast("array<int>"))
    return df.where(~F.array_contains(years, F.col("year"))).select(
        "product_id",
        "year",
        F.array_max(F.filter(years, lambda y: y < F.col("year"))).alias("prev_priced_year"),
        F.array_min(F.filter(years, lambda y: y > F.col("year"))).alias("next_priced_year"),
    )


def silver_partition_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and files per order month of the silver orders table, measured on
    the table as one full run stores it (null: lines without a date)."""
    stored = spark.read.parquet(orders.write_silver(spark, data_dir)[0])
    month = C.month_start("order_placement_date").alias("month")
    per_file = stored.groupBy(month, F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("rows"))
    return per_file.groupBy("month").agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"))


# ------------------------------------------ the results stated in SQL (DuckDB)

REVENUE_BY_CUSTOMER_MONTH_SQL = f"""
select customer_id, date_trunc('month', order_placement_date)::date as month,
       count(price_inr) as priced_lines, sum(order_qty) as total_qty, sum(revenue) as revenue
from ({marts.REVENUE_FACT_SQL}) where order_placement_date is not null group by 1, 2
"""

PRICE_GAPS_BY_PRODUCT_SQL = f"""
with sold as (
  select distinct product_code as product_id, year(order_placement_date)::int as year
  from ({orders.SILVER_ORDERS_SQL}) where product_code is not null and order_placement_date is not null
), priced as (
  select product_id, year::int as year from ({prices.YEARLY_PRICES_SQL}) where year is not null
)
select s.product_id, s.year, max(p.year) filter (p.year < s.year) as prev_priced_year,
       min(p.year) filter (p.year > s.year) as next_priced_year
from sold s left join priced p on s.product_id = p.product_id
group by 1, 2 having count(*) filter (p.year = s.year) = 0
"""

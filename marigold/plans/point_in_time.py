"""Order lines valued as of their own day, next to their yearly-price revenue.

A line takes the last list price set by its order date and the city its customer had
that day, so prices and moves of later months never change it. The prices of a
product and the versions of a customer are gathered into one sorted row each (a
few per month at most), so a line meets one row per join however often either changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marigold.plans import history, marts, orders, prices
from marigold.sources import raw

COLUMNS = (
    "order_id",
    "order_placement_date",
    "product_id",
    "customer_id",
    "city",
    "order_qty",
    "list_price",
    "revenue",
    "yearly_revenue",
)
UNKNOWN_CITY = "Unknown"


def list_prices(silver_prices: DataFrame) -> DataFrame:
    """Per product its positive prices by month; of equal months the highest is last."""
    usable = silver_prices.where("month is not null and gross_price > 0")
    monthly = usable.groupBy("product_id", "month").agg(F.max("gross_price").alias("price"))
    return monthly.groupBy("product_id").agg(F.collect_list(F.struct("month", "price")).alias("__prices"))


def city_versions(versions: DataFrame) -> DataFrame:
    """Per customer the cities by the time from which each was valid."""
    return versions.groupBy("customer_id").agg(F.collect_list(F.struct("valid_from", "city")).alias("__cities"))


def value_lines(fact: DataFrame, silver_prices: DataFrame, versions: DataFrame) -> DataFrame:
    """``fact`` (see ``marts.build_revenue_fact``) with the price and city of each
    line's order date. A line without a date or an earlier price has no price."""
    lines = fact.withColumnRenamed("revenue", "yearly_revenue")
    valued = lines.join(list_prices(silver_prices), "product_id", "left").join(city_versions(versions), "customer_id", "left")
    # Midnight UTC, whatever the session's time zone.
    midnight = F.timestamp_seconds(F.unix_date("order_placement_date").cast("long") * 86400)
    price = F.array_max(F.filter("__prices", lambda p: p["month"] <= F.col("order_placement_date")))["price"]
    city = F.array_max(F.filter("__cities", lambda v: v["valid_from"] <= midnight))["city"]
    return valued.select(
        "*", price.alias("list_price"), (F.col("order_qty") * price).alias("revenue"), F.coalesce(city, F.lit(UNKNOWN_CITY)).alias("city")
    ).select(*COLUMNS)


def point_in_time_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every silver order line at the list price and customer city of its day."""
    silver_prices = prices.silver_prices(spark, data_dir)
    lines = marts.staged_orders(orders.silver_lines(raw.order_records(spark, data_dir)))
    fact = marts.build_revenue_fact(lines, prices.latest_price_per_year(silver_prices))
    states = history.customer_states(raw.customer_records(spark, data_dir), raw.city_fixes(spark, data_dir))
    return value_lines(fact, silver_prices, history.versions(states))


# ------------------------------------------- the result stated in SQL (DuckDB)

POINT_IN_TIME_REVENUE_SQL = f"""
with f as ({marts.REVENUE_FACT_SQL}), h as ({history.CUSTOMER_HISTORY_SQL}),
p as (
  select product_id, month, max(gross_price) as price
  from ({prices.SILVER_PRICES_SQL}) where month is not null and gross_price > 0 group by all
),
priced as (select *, lead(month) over (partition by product_id order by month) as until from p)
select f.order_id, f.order_placement_date, f.product_id, f.customer_id, coalesce(h.city, 'Unknown') as city,
       f.order_qty, p.price as list_price, f.order_qty * p.price as revenue, f.revenue as yearly_revenue
from f
left join priced p on f.product_id = p.product_id and p.month <= f.order_placement_date
  and (p.until is null or f.order_placement_date < p.until)
left join h on f.customer_id = h.customer_id and h.valid_from <= cast(f.order_placement_date as timestamptz)
  and (h.valid_to is null or cast(f.order_placement_date as timestamptz) < h.valid_to)
"""

"""How closed order months change afterwards, and how customers come back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marigold.functions import columns as C
from marigold.plans import orders
from marigold.sources import raw

#: A month is closed so many days after its last.
CLOSE_AFTER_DAYS = 7


def newest_quantity(closes: Column | None = None) -> Column:
    """Quantity of a line's newest version (as silver picks it), among those read
    before ``closes`` if given; null if there are none."""
    rank = F.struct((-F.unix_micros("read_timestamp")).alias("newest"), "customer_id", "order_qty")
    return F.min(rank if closes is None else F.when(F.col("read_timestamp") < closes, rank))["order_qty"]


def restatement(raw_lines: DataFrame, days: int = CLOSE_AFTER_DAYS) -> DataFrame:
    """Each order month as silver stood at its close, next to silver now.

    The order date is part of a line's key, so all versions of a line share one
    closing time, and both states come from one grouping of the lines."""
    lines = orders.route(orders.parse_order_lines(raw_lines), True).where("order_placement_date is not null")
    month = C.month_start("order_placement_date")
    # Midnight UTC, whatever the session's time zone.
    closes = F.timestamp_seconds(F.unix_date(F.date_add(F.add_months(month, 1), days)).cast("long") * 86400)
    states = lines.groupBy(*orders.SILVER_KEY).agg(newest_quantity(closes).alias("closed"), newest_quantity().alias("final"))
    return states.groupBy(month.alias("month")).agg(
        F.count("closed").alias("closed_lines"),
        F.coalesce(F.sum("closed"), F.lit(0.0)).alias("closed_qty"),
        F.count("final").alias("final_lines"),
        F.sum("final").alias("final_qty"),
        F.count_if(F.col("closed") != F.col("final")).alias("changed_lines"),
    )


def month_close_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late and corrected lines restate months closed a week after their end."""
    return restatement(raw.order_records(spark, data_dir))


def retention(lines: DataFrame) -> DataFrame:
    """Per month of customers' first orders: how many of them order in each later month."""
    dated = lines.where("order_placement_date is not null")
    active = dated.select("customer_id", C.month_start("order_placement_date").alias("month")).distinct()
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_customers"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    counted = active.join(first, "customer_id").groupBy("cohort_month", since).agg(F.count(F.lit(1)).alias("active_customers"))
    return counted.join(sizes, "cohort_month").select("cohort_month", "months_since", "cohort_customers", "active_customers")


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by month of their first order, and those that order again later."""
    return retention(orders.silver_lines(raw.order_records(spark, data_dir)))


# ------------------------------------------ the results stated in SQL (DuckDB)

MONTH_CLOSE_RESTATEMENT_SQL = f"""
with lines as (
  select *, date_trunc('month', order_placement_date)::date as month,
         read_timestamp < ((date_trunc('month', order_placement_date) + interval 1 month + interval 7 day)::timestamp at time zone 'UTC') as in_time
  from ({orders.PARSED_ORDER_LINES_SQL}) where is_valid_customer and order_placement_date is not null
), final as (
  select * from lines qualify row_number() over (partition by order_id, order_placement_date, product_id
    order by read_timestamp desc, customer_id, order_qty) = 1
), closed as (
  select * from lines where in_time qualify row_number() over (partition by order_id, order_placement_date, product_id
    order by read_timestamp desc, customer_id, order_qty) = 1
)
select f.month, count(c.order_qty) as closed_lines, coalesce(sum(c.order_qty), 0) as closed_qty,
       count(*) as final_lines, sum(f.order_qty) as final_qty, count(*) filter (c.order_qty <> f.order_qty) as changed_lines
from final f left join closed c on f.order_id is not distinct from c.order_id
  and f.order_placement_date = c.order_placement_date and f.product_id is not distinct from c.product_id
group by f.month
"""

CUSTOMER_RETENTION_SQL = f"""
with active as (
  select distinct customer_id, date_trunc('month', order_placement_date)::date as month
  from ({orders.SILVER_ORDERS_SQL}) where order_placement_date is not null
), cohorts as (select customer_id, min(month) as cohort_month from active group by all)
select cohort_month, date_diff('month', cohort_month, month)::int as months_since,
       any_value(n) as cohort_customers, count(*) as active_customers
from active join cohorts using (customer_id)
join (select cohort_month, count(*) as n from cohorts group by all) using (cohort_month)
group by cohort_month, month
"""

"""Reports over the modelled tables: revenue, volumes, data-quality audits
and reconciliation counts.

All reports are aggregations that Spark computes partially on each task
before the shuffle, so the distributor holding a tenth of all order lines
adds one partial row per task, not a skewed partition. Distinct counts are
planned by Spark as a two-level aggregation keyed on (group, value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marigold.functions import columns as C
from marigold.operators import checks
from marigold.operators.dedup import duplicate_keys
from marigold.plans import gold, marts, orders, prices, sales
from marigold.plans.closing import newest_quantity
from marigold.plans.dimensions import (
    SILVER_CUSTOMERS_SQL,
    SILVER_PRODUCTS_SQL,
    chosen_city_fixes,
    clean_customers,
    clean_products,
    newest_record,
    silver_customers,
    silver_products,
)
from marigold.session import new_workspace
from marigold.sources import raw
from marigold.sources.tables import kept


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.silver_lines(raw.order_records(spark, data_dir))


# ------------------------------------------------------------ revenue


def revenue_by_division_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, priced lines, units and revenue per product division and order year."""
    return sales.revenue_by_division_year(sales.tables_from_records(spark, data_dir))


def revenue_by_city_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, priced lines and revenue per customer city and order month."""
    return sales.revenue_by_city_month(sales.tables_from_records(spark, data_dir))


def top_customers_by_revenue(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` customers with the highest revenue (ties: smaller id)."""
    return sales.top_customers_by_revenue(sales.tables_from_records(spark, data_dir), k)


def top_products_by_quantity(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` products with the most units (ties: smaller code)."""
    silver = _silver(spark, data_dir).where(F.col("product_code").isNotNull())
    per = silver.groupBy("product_code").agg(
        F.sum("order_qty").alias("total_qty"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
    )
    top = checks.ranked_top(per, [F.col("total_qty").desc(), F.col("product_code").asc()], k)
    prod = silver_products(spark, data_dir).select(F.col("product_id").alias("__pid"), "product")
    out = top.join(prod, top["product_code"] == prod["__pid"], "left")
    return out.select("rank", "product_code", "product", "total_qty", "lines", "orders")


def price_change_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change of each product's yearly list price, where both
    years have a positive price."""
    yearly = prices.yearly_prices(spark, data_dir).where(
        F.col("year").isNotNull() & (F.col("price_inr") > 0)
    ).select("product_id", F.col("year").cast("int").alias("year"), "price_inr")
    prev = yearly.select(
        F.col("product_id").alias("__pid"),
        (F.col("year") + 1).alias("__year"),
        F.col("price_inr").alias("prev_price"),
    )
    df = yearly.join(
        prev, (yearly["product_id"] == prev["__pid"]) & (yearly["year"] == prev["__year"]), "inner"
    )
    return df.select(
        "product_id",
        "year",
        "prev_price",
        "price_inr",
        (F.lit(100.0) * (F.col("price_inr") - F.col("prev_price")) / F.col("prev_price")).alias(
            "change_pct"
        ),
    )


def unpriced_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products and years whose dated order lines found no yearly price."""
    return sales.unpriced_lines_report(sales.tables_from_records(spark, data_dir))


# ------------------------------------------------------------ volumes


def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, lines, units and first/last order date per ordering customer."""
    return sales.customer_activity(sales.tables_from_records(spark, data_dir))


def product_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, lines and buying customers per product and order month."""
    return sales.product_sales_by_month(sales.tables_from_records(spark, data_dir))


def daily_order_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, lines, customers and units per order date."""
    return sales.daily_order_volume(sales.tables_from_records(spark, data_dir))


def promo_usage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, lines and units per promotion code and order month."""
    return sales.promo_usage_by_month(sales.tables_from_records(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order month: cleaned lines, lines read more than a week after
    their order date, their share, and the longest delay in whole days."""
    cleaned = orders.clean_orders(spark, data_dir).where(F.col("order_placement_date").isNotNull())
    delay = C.days_between_midnight("read_timestamp", "order_placement_date")
    week = 7 * 86_400_000_000
    per = cleaned.groupBy(C.month_start("order_placement_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(delay > F.lit(week)).alias("late_lines"),
        F.max(delay).alias("__max_delay"),
    )
    return per.select(
        "month",
        "lines",
        "late_lines",
        (F.lit(100.0) * F.col("late_lines") / F.col("lines")).alias("late_pct"),
        F.floor(F.col("__max_delay") / F.lit(86_400_000_000)).cast("int").alias("max_delay_days"),
    )


def quarantine_rate_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed order file: rows, rows dropped for quantity, kept rows
    missing a customer, quarantined, or with an unparsed date."""
    records = raw.order_records(spark, data_dir)
    qty = C.parse_quantity("order_qty")
    kept = C.is_positive_finite(qty)
    digits = C.is_digits("customer_id")
    parsed = C.parse_order_date("order_placement_date")
    per = records.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~kept).alias("bad_qty"),
        F.count_if(kept & F.col("customer_id").isNull()).alias("missing_customer"),
        F.count_if(kept & ~digits).alias("quarantined"),
        F.count_if(kept & parsed.isNull()).alias("unparsed_date"),
    )
    return per.withColumn("quarantine_pct", F.lit(100.0) * F.col("quarantined") / F.col("rows"))


def order_line_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that arrived with several quantities, with the range and the
    quantity silver kept."""
    lines = orders.route(orders.clean_orders(spark, data_dir), True)
    versions = lines.groupBy(*orders.SILVER_KEY).agg(
        F.count_distinct("order_qty").alias("versions"),
        F.count(F.lit(1)).alias("rows"),
        F.min("order_qty").alias("min_qty"),
        F.max("order_qty").alias("max_qty"),
        newest_quantity().alias("final_qty"),
    )
    return versions.where("versions >= 2").withColumnRenamed("product_code", "product_id")


def customer_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids whose landed records disagree on name or city."""
    recs = raw.customer_records(spark, data_dir)
    # A (name, city) pair with nulls as values of their own.
    pair = F.struct(
        F.col("customer_name").isNull(),
        F.coalesce("customer_name", F.lit("")),
        F.col("city").isNull(),
        F.coalesce("city", F.lit("")),
    )
    per = recs.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(pair).alias("variants"),
        F.count_distinct("city").alias("cities"),
        F.min("read_timestamp").alias("first_read"),
        F.max("read_timestamp").alias("last_read"),
    )
    return per.where(F.col("variants") > 1)


def conflicting_city_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with two or more manual city corrections, and the one used."""
    fixes = raw.city_fixes(spark, data_dir).where(F.col("customer_id").isNotNull())
    return (
        fixes.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("fixes"),
            F.count_distinct("fixed_city").alias("distinct_cities"),
            F.min("fixed_city").alias("chosen"),
        )
        .where(F.col("fixes") >= 2)
    )


def product_code_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name codes shared by several product ids (equal corrected names)."""
    prods = silver_products(spark, data_dir).where(F.col("product_code").isNotNull())
    return (
        prods.groupBy("product_code")
        .agg(
            F.min("product").alias("product"),
            F.count_distinct("product_id").alias("product_ids"),
            F.min("product_id").alias("min_product_id"),
            F.max("product_id").alias("max_product_id"),
        )
        .where(F.col("product_ids") >= 2)
    )


def orphan_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver lines whose customer or product is missing from the silver
    dimensions, flagged by side."""
    silver = _silver(spark, data_dir)
    cust = silver_customers(spark, data_dir).select(F.col("customer_id").alias("__cid"), F.lit(True).alias("__c"))
    prod = silver_products(spark, data_dir).select(F.col("product_id").alias("__pid"), F.lit(True).alias("__p"))
    df = silver.join(cust, silver["customer_id"] == cust["__cid"], "left")
    df = df.join(prod, df["product_code"] == prod["__pid"], "left")
    out = df.select(
        "order_id",
        "order_placement_date",
        "product_code",
        "customer_id",
        F.col("__c").isNull().alias("missing_customer"),
        F.col("__p").isNull().alias("missing_product"),
    )
    return out.where(F.col("missing_customer") | F.col("missing_product"))


def late_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordering customers whose first record arrived after their first order
    line was read, or never arrived."""
    per = _silver(spark, data_dir).groupBy("customer_id").agg(
        F.min("read_timestamp").alias("first_line_read"), F.count(F.lit(1)).alias("lines")
    )
    first = (
        raw.customer_records(spark, data_dir)
        .groupBy(F.col("customer_id").alias("__cid"))
        .agg(F.min("read_timestamp").alias("first_customer_read"))
    )
    out = per.join(first, per["customer_id"] == first["__cid"], "left")
    return out.where(
        F.col("first_customer_read").isNull() | (F.col("first_customer_read") > F.col("first_line_read"))
    ).select("customer_id", "first_line_read", "first_customer_read", "lines")


def stand_in_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each gold-fact attribute, how many silver order lines had to take
    its stand-in value because the member or the value was missing, and what
    share of all lines that is. One pass over the enriched lines."""
    lines = gold.attach_members(
        _silver(spark, data_dir), silver_customers(spark, data_dir), silver_products(spark, data_dir)
    )
    names = list(gold.STAND_INS)
    counts = lines.agg(
        F.count(F.lit(1)).alias("__total"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in names],
    )
    stack = ", ".join(f"'{c}', '{gold.STAND_INS[c]}', `{c}`" for c in names)
    long = counts.selectExpr("__total", f"stack({len(names)}, {stack}) as (column_name, stand_in, lines)")
    return long.select(
        "column_name",
        "stand_in",
        "lines",
        F.when(F.col("__total") > 0, F.lit(100.0) * F.col("lines") / F.col("__total")).alias("share_pct"),
    )


def city_source_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver customers by where their city came from: the customer record
    itself ('recorded'), a manual correction ('corrected'), or nowhere
    ('missing')."""
    records = raw.customer_records(spark, data_dir)
    newest = newest_record(records, "customer_id", ("customer_name", "city", "file_name"))
    fixes = chosen_city_fixes(raw.city_fixes(spark, data_dir)).select(
        F.col("customer_id").alias("__fid"), F.lit(True).alias("__fixed")
    )
    df = newest.select("customer_id", C.clean_city("city").alias("city"))
    df = df.join(fixes, df["customer_id"] == fixes["__fid"], "left")
    source = (
        F.when(F.col("city").isNotNull(), "recorded")
        .when(F.col("__fixed").isNotNull(), "corrected")
        .otherwise("missing")
    )
    return df.groupBy(source.alias("city_source")).agg(F.count(F.lit(1)).alias("customers"))


# ------------------------------------------------------------ keys and counts


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """(order, product) pairs occurring more than once in silver orders."""
    return duplicate_keys(_silver(spark, data_dir), ["order_id", "product_code"], "n")


def top_duplicate_keys(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most repeated (order, product) pairs, ranked."""
    report = duplicate_key_report(spark, data_dir)
    order = [
        F.col("n").desc(),
        F.col("order_id").asc_nulls_last(),
        F.col("product_code").asc_nulls_last(),
    ]
    return checks.ranked_top(report, order, k).select("rank", "order_id", "product_code", "n")


def distinct_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customer and product ids in bronze orders and in the silver
    dimensions, a null counting as one value."""
    bronze = raw.order_records(spark, data_dir).agg(
        checks.distinct_with_null("customer_id").alias("c"),
        checks.distinct_with_null("product_id").alias("p"),
    )
    rows = [
        bronze.select(F.lit("bronze.orders").alias("table_name"), F.lit("customer_id").alias("column_name"), F.col("c").alias("distinct_values")),
        bronze.select(F.lit("bronze.orders").alias("table_name"), F.lit("product_id").alias("column_name"), F.col("p").alias("distinct_values")),
        silver_customers(spark, data_dir).agg(checks.distinct_with_null("customer_id").alias("distinct_values")).select(
            F.lit("silver.customers").alias("table_name"), F.lit("customer_id").alias("column_name"), "distinct_values"
        ),
        silver_products(spark, data_dir).agg(checks.distinct_with_null("product_id").alias("distinct_values")).select(
            F.lit("silver.products").alias("table_name"), F.lit("product_id").alias("column_name"), "distinct_values"
        ),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def row_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of every layer table side by side. Tables that others build on
    are written once and read back."""
    work = new_workspace(spark, "reconciliation")
    order_recs = raw.order_records(spark, data_dir)
    silver = kept(orders.silver_lines(order_recs), f"{work}/orders")
    customers = kept(clean_customers(raw.customer_records(spark, data_dir), raw.city_fixes(spark, data_dir)), f"{work}/customers")
    products = kept(clean_products(raw.product_records(spark, data_dir)), f"{work}/products")
    silver_prices = kept(prices.clean_prices(raw.price_records(spark, data_dir), products), f"{work}/prices")
    yearly = prices.latest_price_per_year(silver_prices)
    tables = [
        ("bronze.orders", order_recs),
        ("bronze.gross_price", raw.price_records(spark, data_dir)),
        ("silver.orders", silver),
        ("silver.orders_quarantine", orders.quarantine_lines(order_recs)),
        ("silver.customers", customers),
        ("silver.products", products),
        ("silver.gross_price", silver_prices),
        ("gold.price_history", prices.price_history(silver_prices)),
        ("gold.dim_gross_price", yearly),
        ("gold.fact_orders", gold.order_fact(silver, customers, products)),
        ("marts.dim_customers", marts.dim_customer_rows(customers)),
        ("marts.dim_products", marts.dim_product_rows(products)),
        ("marts.fact_orders", marts.build_revenue_fact(marts.staged_orders(silver), yearly)),
    ]
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------ approximate


def approx_distinct_customers_by_month(
    spark: SparkSession, data_dir: str, rsd: float = 0.01
) -> DataFrame:
    """Exact line count and a HyperLogLog++ estimate of distinct customers per
    order month. Register merging is order-independent, so the estimate does
    not depend on how rows are split over tasks."""
    cleaned = orders.clean_orders(spark, data_dir).where(F.col("order_placement_date").isNotNull())
    return cleaned.groupBy(C.month_start("order_placement_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"),
    )


def approx_quantity_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Exact line count and approximate median and 90th percentile of units
    per product (rank error about 1/accuracy of the product's lines)."""
    silver = _silver(spark, data_dir).where(F.col("product_code").isNotNull())
    q = F.percentile_approx("order_qty", [0.5, 0.9], accuracy)
    per = silver.groupBy("product_code").agg(F.count(F.lit(1)).alias("lines"), q.alias("__q"))
    return per.select(
        "product_code",
        "lines",
        F.col("__q")[0].alias("p50"),
        F.col("__q")[1].alias("p90"),
    )


# ------------------------------------------ the results stated in SQL (DuckDB)

_SILVER = orders.SILVER_ORDERS_SQL
_FACT = marts.REVENUE_FACT_SQL
_CUSTOMERS = SILVER_CUSTOMERS_SQL
_PRODUCTS = SILVER_PRODUCTS_SQL

REVENUE_BY_DIVISION_YEAR_SQL = f"""
select coalesce(p.division, 'Unassigned') as division, year(f.order_placement_date)::int as year,
       count(*) as lines, count(f.price_inr) as priced_lines, sum(f.order_qty) as total_qty,
       sum(f.revenue) as revenue
from ({_FACT}) f left join ({_PRODUCTS}) p on f.product_id = p.product_id
group by 1, 2
"""

REVENUE_BY_CITY_MONTH_SQL = f"""
select coalesce(c.city, 'Unknown') as city, date_trunc('month', f.order_placement_date)::date as month,
       count(*) as lines, count(f.price_inr) as priced_lines, sum(f.revenue) as revenue
from ({_FACT}) f left join ({_CUSTOMERS}) c on f.customer_id = c.customer_id
where f.order_placement_date is not null
group by 1, 2
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = f"""
with per as (
  select customer_id, sum(revenue) as revenue, count(*) as lines from ({_FACT})
  group by customer_id having sum(revenue) is not null
), top as (
  select row_number() over (order by revenue desc, customer_id asc nulls last)::int as rank, *
  from per order by rank limit 20
)
select t.rank, t.customer_id, c.customer_name, t.lines, t.revenue
from top t left join ({_CUSTOMERS}) c on t.customer_id = c.customer_id
"""

TOP_PRODUCTS_BY_QUANTITY_SQL = f"""
with per as (
  select product_code, sum(order_qty) as total_qty, count(*) as lines,
         count(distinct order_id) as orders
  from ({_SILVER}) where product_code is not null group by product_code
), top as (
  select row_number() over (order by total_qty desc, product_code asc)::int as rank, *
  from per order by rank limit 20
)
select t.rank, t.product_code, p.product, t.total_qty, t.lines, t.orders
from top t left join ({_PRODUCTS}) p on t.product_code = p.product_id
"""

PRICE_CHANGE_BY_YEAR_SQL = f"""
with y as (
  select product_id, cast(year as int) as year, price_inr from ({prices.YEARLY_PRICES_SQL})
  where year is not null and price_inr > 0
)
select a.product_id, a.year, b.price_inr as prev_price, a.price_inr,
       100.0 * (a.price_inr - b.price_inr) / b.price_inr as change_pct
from y a join y b on a.product_id = b.product_id and a.year = b.year + 1
"""

QUARANTINE_RATE_BY_FILE_SQL = r"""
with t as (
  select file_name, customer_id,
         case when regexp_full_match(order_qty, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              then try_cast(regexp_replace(order_qty, '^\s+|\s+$', '', 'g') as double) end as q,
         regexp_replace(order_placement_date, '^\s*(Mon|Tue|Wed|Thu|Fri|Sat|Sun)[a-z]*\.?,?\s*', '') as d
  from order_records
), k as (
  select *, coalesce(q is not null and not isnan(q) and q > 0 and q < 'inf'::double, false) as kept,
         coalesce(
           case when regexp_full_match(d, '[0-9]{4}/[0-9]{2}/[0-9]{2}') then try_strptime(d, '%Y/%m/%d')::date end,
           case when regexp_full_match(d, '[0-9]{2}-[0-9]{2}-[0-9]{4}') then try_strptime(d, '%d-%m-%Y')::date end,
           case when regexp_full_match(d, '[0-9]{2}/[0-9]{2}/[0-9]{4}') then try_strptime(d, '%d/%m/%Y')::date end,
           case when regexp_full_match(d, '(January|February|March|April|May|June|July|August|September|October|November|December) [0-9]{2}, [0-9]{4}')
                then try_strptime(d, '%B %d, %Y')::date end) as parsed
  from t
)
select file_name, count(*) as rows, count(*) filter (where not kept) as bad_qty,
       count(*) filter (where kept and customer_id is null) as missing_customer,
       count(*) filter (where kept and not regexp_full_match(customer_id, '[0-9]+')) as quarantined,
       count(*) filter (where kept and parsed is null) as unparsed_date,
       100.0 * count(*) filter (where kept and not regexp_full_match(customer_id, '[0-9]+')) / count(*) as quarantine_pct
from k group by file_name
"""

UNPRICED_LINES_REPORT_SQL = f"""
select product_id, year(order_placement_date)::int as year, count(*) as lines,
       sum(order_qty) as total_qty, count(distinct customer_id) as customers
from ({_FACT}) where price_inr is null and order_placement_date is not null
group by 1, 2
"""

LATE_ARRIVAL_REPORT_SQL = f"""
with c as (
  select order_placement_date as d,
         epoch_us(read_timestamp) - (order_placement_date - date '1970-01-01')::bigint * 86400000000 as delay
  from ({orders.CLEAN_ORDERS_SQL}) where order_placement_date is not null
)
select date_trunc('month', d)::date as month, count(*) as lines,
       count(*) filter (where delay > 7 * 86400000000) as late_lines,
       100.0 * count(*) filter (where delay > 7 * 86400000000) / count(*) as late_pct,
       floor(max(delay) / 86400000000.0)::int as max_delay_days
from c group by 1
"""

CUSTOMER_ACTIVITY_SQL = f"""
with per as (
  select customer_id, count(distinct order_id) as orders, count(*) as lines,
         sum(order_qty) as total_qty, min(order_placement_date) as first_order,
         max(order_placement_date) as last_order
  from ({_SILVER}) group by customer_id
)
select per.customer_id, c.customer_name, orders, lines, total_qty, first_order, last_order
from per left join ({_CUSTOMERS}) c on per.customer_id = c.customer_id
"""

PRODUCT_SALES_BY_MONTH_SQL = f"""
with per as (
  select product_code, date_trunc('month', order_placement_date)::date as month, count(*) as lines,
         sum(order_qty) as total_qty, count(distinct customer_id) as customers
  from ({_SILVER}) where order_placement_date is not null group by 1, 2
)
select per.product_code, month, p.product, lines, total_qty, customers
from per left join ({_PRODUCTS}) p on per.product_code = p.product_id
"""

DAILY_ORDER_VOLUME_SQL = f"""
select order_placement_date as order_date, count(distinct order_id) as orders, count(*) as lines,
       count(distinct customer_id) as customers, sum(order_qty) as total_qty
from ({_SILVER}) where order_placement_date is not null group by 1
"""

PROMO_USAGE_BY_MONTH_SQL = f"""
select promo_code, date_trunc('month', order_placement_date)::date as month,
       count(distinct order_id) as orders, count(*) as lines, sum(order_qty) as total_qty
from ({_SILVER}) where promo_code is not null and order_placement_date is not null group by 1, 2
"""

ORDER_LINE_VERSIONS_SQL = f"""
with v as (
  select order_id, order_placement_date, product_id, count(distinct order_qty) as versions,
         count(*) as rows, min(order_qty) as min_qty, max(order_qty) as max_qty
  from ({orders.CLEAN_ORDERS_SQL}) where is_valid_customer
  group by 1, 2, 3 having count(distinct order_qty) >= 2
)
select v.*, s.order_qty as final_qty
from v left join ({_SILVER}) s
  on v.order_id is not distinct from s.order_id
 and v.order_placement_date is not distinct from s.order_placement_date
 and v.product_id is not distinct from s.product_code
"""

CUSTOMER_CONFLICTS_SQL = """
select customer_id, count(*) as records,
       count(distinct struct_pack(n := customer_name is null, a := coalesce(customer_name, ''),
                                  c := city is null, b := coalesce(city, ''))) as variants,
       count(distinct city) as cities, min(read_timestamp) as first_read, max(read_timestamp) as last_read
from customer_records group by customer_id
having count(distinct struct_pack(n := customer_name is null, a := coalesce(customer_name, ''),
                                  c := city is null, b := coalesce(city, ''))) > 1
"""

CONFLICTING_CITY_FIXES_SQL = """
select customer_id, count(*) as fixes, count(distinct fixed_city) as distinct_cities,
       min(fixed_city) as chosen
from city_fixes where customer_id is not null group by customer_id having count(*) >= 2
"""

PRODUCT_CODE_COLLISIONS_SQL = f"""
select product_code, min(product) as product, count(distinct product_id) as product_ids,
       min(product_id) as min_product_id, max(product_id) as max_product_id
from ({_PRODUCTS}) where product_code is not null group by 1 having count(distinct product_id) >= 2
"""

ORPHAN_ORDER_LINES_SQL = f"""
select s.order_id, s.order_placement_date, s.product_code, s.customer_id,
       c.customer_id is null as missing_customer, p.product_id is null as missing_product
from ({_SILVER}) s
left join ({_CUSTOMERS}) c on s.customer_id = c.customer_id
left join ({_PRODUCTS}) p on s.product_code = p.product_id
where c.customer_id is null or p.product_id is null
"""

LATE_DIMENSION_MEMBERS_SQL = f"""
with per as (
  select customer_id, min(read_timestamp) as first_line_read, count(*) as lines
  from ({_SILVER}) group by 1
), f as (select customer_id, min(read_timestamp) as first_customer_read from customer_records group by 1)
select per.customer_id, first_line_read, first_customer_read, lines
from per left join f on per.customer_id = f.customer_id
where first_customer_read is null or first_customer_read > first_line_read
"""

DUPLICATE_KEY_REPORT_SQL = f"""
select order_id, product_code, count(*) as n from ({_SILVER}) group by 1, 2 having count(*) > 1
"""

TOP_DUPLICATE_KEYS_SQL = f"""
select row_number() over (order by n desc, order_id asc nulls last, product_code asc nulls last)::int as rank,
       order_id, product_code, n
from ({DUPLICATE_KEY_REPORT_SQL}) order by rank limit 10
"""

DISTINCT_KEY_COUNT_SQL = f"""
select 'bronze.orders' as table_name, 'customer_id' as column_name,
       count(distinct customer_id) + max(case when customer_id is null then 1 else 0 end) as distinct_values
from order_records
union all
select 'bronze.orders', 'product_id',
       count(distinct product_id) + max(case when product_id is null then 1 else 0 end) from order_records
union all
select 'silver.customers', 'customer_id',
       count(distinct customer_id) + max(case when customer_id is null then 1 else 0 end) from ({_CUSTOMERS})
union all
select 'silver.products', 'product_id',
       count(distinct product_id) + max(case when product_id is null then 1 else 0 end) from ({_PRODUCTS})
"""

ROW_COUNT_RECONCILIATION_SQL = f"""
select 'bronze.orders' as table_name, (select count(*) from order_records) as row_count
union all select 'bronze.gross_price', (select count(*) from price_records)
union all select 'silver.orders', (select count(*) from ({_SILVER}))
union all select 'silver.orders_quarantine', (select count(*) from ({orders.QUARANTINE_ORDERS_SQL}))
union all select 'silver.customers', (select count(*) from ({_CUSTOMERS}))
union all select 'silver.products', (select count(*) from ({_PRODUCTS}))
union all select 'silver.gross_price', (select count(*) from ({prices.SILVER_PRICES_SQL}))
union all select 'gold.price_history', (select count(*) from ({prices.PRICE_HISTORY_SQL}))
union all select 'gold.dim_gross_price', (select count(*) from ({prices.YEARLY_PRICES_SQL}))
union all select 'gold.fact_orders', (select count(*) from ({gold.GOLD_ORDER_FACT_SQL}))
union all select 'marts.dim_customers', (select count(*) from ({marts.DIM_CUSTOMERS_SQL}))
union all select 'marts.dim_products', (select count(*) from ({marts.DIM_PRODUCTS_SQL}))
union all select 'marts.fact_orders', (select count(*) from ({_FACT}))
"""

STAND_IN_USAGE_SQL = f"""
with o as ({_SILVER}), c as ({_CUSTOMERS}), p as ({_PRODUCTS}),
l as (
  select o.customer_id, o.product_code as product_id, c.customer_name, c.city, c.market,
         p.product, p.category, p.division
  from o left join c on o.customer_id = c.customer_id left join p on o.product_code = p.product_id
), n as (select count(*) as total from l)
select column_name, stand_in, lines,
       case when (select total from n) > 0 then 100.0 * lines / (select total from n) end as share_pct
from (
  select 'customer_id' as column_name, '-1' as stand_in, count(*) filter (where customer_id is null) as lines, 1 as k from l
  union all select 'product_id', 'UNKNOWN', count(*) filter (where product_id is null), 2 from l
  union all select 'customer_name', 'Unassigned', count(*) filter (where customer_name is null), 3 from l
  union all select 'city', 'Unknown', count(*) filter (where city is null), 4 from l
  union all select 'market', 'Unknown', count(*) filter (where market is null), 5 from l
  union all select 'product', 'Unassigned', count(*) filter (where product is null), 6 from l
  union all select 'category', 'Unassigned', count(*) filter (where category is null), 7 from l
  union all select 'division', 'Unassigned', count(*) filter (where division is null), 8 from l
)
"""

CITY_SOURCE_REPORT_SQL = """
with newest as (
  select * from customer_records
  qualify row_number() over (partition by customer_id
    order by read_timestamp desc nulls last, customer_name asc nulls last, city asc nulls last,
             file_name asc nulls last) = 1
), fixes as (
  select customer_id from city_fixes where customer_id is not null
  group by customer_id having min(fixed_city) is not null
), c as (
  select n.customer_id,
         case when n.city in ('Bengaluru', 'Hyderabad', 'New Delhi', 'Bengaluruu', 'Bengalore',
                              'Hyderabadd', 'Hyderbad', 'NewDelhi', 'NewDheli', 'NewDelhee')
              then true else false end as recorded,
         f.customer_id is not null as fixed
  from newest n left join fixes f on n.customer_id = f.customer_id
)
select case when recorded then 'recorded' when fixed then 'corrected' else 'missing' end as city_source,
       count(*) as customers
from c group by 1
"""

#: Rows and lines of each report of the nightly run.
NIGHTLY_REPORTS_SQL = " union all ".join(
    f"select '{name}' as report, count(*) as rows, cast(coalesce(sum(lines), 0) as bigint) as lines from ({statement})"
    for name, statement in {
        "revenue_by_division_year": REVENUE_BY_DIVISION_YEAR_SQL,
        "revenue_by_city_month": REVENUE_BY_CITY_MONTH_SQL,
        "top_customers_by_revenue": TOP_CUSTOMERS_BY_REVENUE_SQL,
        "customer_activity": CUSTOMER_ACTIVITY_SQL,
        "product_sales_by_month": PRODUCT_SALES_BY_MONTH_SQL,
        "daily_order_volume": DAILY_ORDER_VOLUME_SQL,
        "promo_usage_by_month": PROMO_USAGE_BY_MONTH_SQL,
        "unpriced_lines_report": UNPRICED_LINES_REPORT_SQL,
    }.items()
)

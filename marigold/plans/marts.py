"""Marts: the revenue fact, the customer and product dimensions, their data
checks, and the publishing job that exports, loads and rebuilds them.

The revenue fact answers what each order line earned: every silver order line
with its product's list price for the calendar year of the order, and
quantity times that price. A year without a price leaves the line unpriced;
prices never carry over from other years.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marigold.functions import columns as C
from marigold.operators import checks
from marigold.plans import orders, prices
from marigold.plans.dimensions import (
    SILVER_CUSTOMERS_SQL,
    SILVER_PRODUCTS_SQL,
    silver_customers,
    silver_products,
)
from marigold.session import new_workspace
from marigold.sources import raw
from marigold.sources import warehouse as wh
from marigold.sources.tables import kept, read_table

FACT_COLUMNS = (
    "order_line_id",
    "order_id",
    "order_placement_date",
    "customer_id",
    "product_id",
    "order_qty",
    "price_inr",
    "revenue",
)
DIM_CUSTOMER_COLUMNS = ("customer_id", "customer_name", "city", "market")
DIM_PRODUCT_COLUMNS = ("product_id", "product_code", "product_name", "category", "division")
QUALITY_COLUMNS = ("model", "column_name", "check_type", "severity", "failures", "status")


def staged_orders(raw_orders: DataFrame) -> DataFrame:
    """Order lines as the marts see them: lineage dropped, the numeric
    product id under its own name again."""
    return raw_orders.select(
        "order_id",
        "order_placement_date",
        "customer_id",
        F.col("product_code").alias("product_id"),
        "order_qty",
    )


def staged_pricing(raw_pricing: DataFrame) -> DataFrame:
    return raw_pricing.select("product_id", "product_code", "year", "price_inr")


def staged_customers(raw_customers: DataFrame) -> DataFrame:
    return raw_customers.select(*DIM_CUSTOMER_COLUMNS)


def staged_products(raw_products: DataFrame) -> DataFrame:
    return raw_products.select(
        "product_id",
        "product_code",
        F.col("product").alias("product_name"),
        "category",
        "division",
    )


def build_revenue_fact(order_lines: DataFrame, pricing: DataFrame) -> DataFrame:
    """One row per order line with its yearly price and revenue.

    ``order_lines`` has the staged order columns, ``pricing`` one row per
    (product_id, year), so the left join never multiplies a line. The price
    table grows with products times years, not with orders; adaptive
    execution broadcasts it only when its measured size is small.
    """
    o = order_lines.withColumn("__year", C.year_text("order_placement_date"))
    p = pricing.select(
        F.col("product_id").alias("__pid"), F.col("year").alias("__pyear"), "price_inr"
    )
    joined = o.join(
        p, (o["product_id"] == p["__pid"]) & (o["__year"] == p["__pyear"]), "left"
    )
    return joined.select(
        C.line_id("order_id", "product_id").alias("order_line_id"),
        "order_id",
        "order_placement_date",
        "customer_id",
        "product_id",
        "order_qty",
        "price_inr",
        (F.col("order_qty") * F.col("price_inr")).alias("revenue"),
    )


def dim_customer_rows(customers: DataFrame) -> DataFrame:
    return staged_customers(customers).distinct()


def dim_product_rows(products: DataFrame) -> DataFrame:
    return staged_products(products).distinct()


def revenue_fact_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The revenue fact as a pure transform of the raw tables."""
    silver = orders.silver_lines(raw.order_records(spark, data_dir))
    return build_revenue_fact(staged_orders(silver), prices.yearly_prices(spark, data_dir))


def quality_checks(
    dim_customers: DataFrame, dim_products: DataFrame, fact: DataFrame
) -> DataFrame:
    """The twelve declared checks of the marts, one row each. The product
    relationship is a warning (order systems use placeholder product ids);
    every other check is an error. Failing checks are reported, not raised."""
    parts = []

    def add(model: str, column: str, kind: str, severity: str, counts: DataFrame) -> None:
        parts.append(
            counts.select(
                F.lit(model).alias("model"),
                F.lit(column).alias("column_name"),
                F.lit(kind).alias("check_type"),
                F.lit(severity).alias("severity"),
                F.col("failures").cast("long").alias("failures"),
            )
        )

    add("dim_customers", "customer_id", "unique", "error", checks.repeated_values(dim_customers, "customer_id"))
    add("dim_products", "product_id", "unique", "error", checks.repeated_values(dim_products, "product_id"))
    add("fact_orders", "order_line_id", "unique", "error", checks.repeated_values(fact, "order_line_id"))
    for model, df, cols in (
        ("dim_customers", dim_customers, ["customer_id"]),
        ("dim_products", dim_products, ["product_id"]),
        ("fact_orders", fact, ["order_line_id", "order_id", "customer_id", "product_id", "order_qty"]),
    ):
        nulls = checks.null_counts(df, cols)
        parts.append(
            nulls.select(
                F.lit(model).alias("model"),
                "column_name",
                F.lit("not_null").alias("check_type"),
                F.lit("error").alias("severity"),
                F.col("failures").cast("long").alias("failures"),
            )
        )
    add(
        "fact_orders",
        "customer_id",
        "relationships",
        "error",
        checks.orphan_count(fact, "customer_id", dim_customers, "customer_id"),
    )
    add(
        "fact_orders",
        "product_id",
        "relationships",
        "warn",
        checks.orphan_count(fact, "product_id", dim_products, "product_id"),
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    status = (
        F.when(F.col("failures") == 0, "pass")
        .when(F.col("severity") == "warn", "warn")
        .otherwise("fail")
    )
    return out.withColumn("status", status).select(*QUALITY_COLUMNS)


def price_match(fact: DataFrame) -> DataFrame:
    """Lines, lines with a price, and the match rate in percent (one decimal)."""
    counts = fact.agg(
        F.count(F.lit(1)).alias("total_orders"), F.count("price_inr").alias("orders_with_price")
    )
    return counts.select(
        "total_orders",
        "orders_with_price",
        checks.match_rate(F.col("total_orders"), F.col("orders_with_price")).alias("match_rate_pct"),
    )


#: Columns of the staging views, as SQL over the raw tables.
STAGING_COLUMNS = {
    "orders": ("order_id", "order_placement_date", "customer_id", "product_code as product_id", "order_qty"),
    "customers": DIM_CUSTOMER_COLUMNS,
    "products": ("product_id", "product_code", "product as product_name", "category", "division"),
    "pricing": ("product_id", "product_code", "year", "price_inr"),
}


def publish(spark: SparkSession, data_dir: str, workspace: str) -> dict[str, tuple[str, DataFrame]]:
    """Publish everything analysts query, by name.

    Silver and gold tables are exported and loaded into fixed-schema raw tables (full
    refresh, by column name). The staging views select from these, the marts are
    rebuilt from the views as tables, and the checks run on the marts; failures
    are reported, not raised. Returns the kind and rows of each object."""
    exports = {
        "orders": orders.silver_lines(raw.order_records(spark, data_dir)),
        "customers": silver_customers(spark, data_dir),
        "products": silver_products(spark, data_dir),
        "pricing": prices.yearly_prices(spark, data_dir),
    }
    for schema in ("staging", "marts"):
        wh.open_schema(spark, schema, f"{workspace}/{schema}")
    found, staging = {}, {}
    for name, df in exports.items():
        folder, target = f"{workspace}/export/{name}", f"{workspace}/raw/{name}"
        wh.export_parquet(df, folder)
        wh.load_by_column_name(spark, folder, target, wh.RAW_SCHEMAS[name])
        found[f"raw.{name}"] = "table", read_table(spark, target)
        view = f"staging.stg_{name}"
        staging[name] = wh.publish_view(spark, view, target, STAGING_COLUMNS[name])
        found[view] = "view", staging[name]

    marts = {
        "dim_customers": staging["customers"].distinct(),
        "dim_products": staging["products"].distinct(),
        "fact_orders": build_revenue_fact(staging["orders"], staging["pricing"]),
    }
    for name, df in marts.items():
        marts[name] = wh.publish_table(df, f"marts.{name}", f"{workspace}/marts/{name}")
        found[f"marts.{name}"] = "table", marts[name]
    report = quality_checks(marts["dim_customers"], marts["dim_products"], marts["fact_orders"])
    report.write.mode("overwrite").parquet(f"{workspace}/quality_report")
    return found


def column_profile(df: DataFrame, name: str) -> DataFrame:
    """Type, rows, nulls and exact number of distinct values of every column.

    Values of all columns are counted together, in one pass and one grouping."""
    columns = df.sparkSession.createDataFrame([(name, c, t) for c, t in df.dtypes], "object string, column_name string, data_type string")
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns]))
    counted = df.select(values.alias("v")).groupBy("v.column_name", "v.value").agg(F.count(F.lit(1)).alias("n"))
    totals = counted.groupBy("column_name").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"), F.count("value").alias("distinct_values")
    )
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("row_count", "nulls", "distinct_values")]
    return columns.join(totals, "column_name", "left").select("object", "column_name", "data_type", *counts)


# ---------------------------------------------------------------- queries


def revenue_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart fact, rebuilt in full into a fresh folder and read back."""
    path = f"{new_workspace(spark, 'marts')}/marts/fact_orders"
    revenue_fact_frame(spark, data_dir).write.mode("overwrite").parquet(path)
    return read_table(spark, path).select(*FACT_COLUMNS)


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{new_workspace(spark, 'marts')}/marts/dim_customers"
    dim_customer_rows(silver_customers(spark, data_dir)).write.mode("overwrite").parquet(path)
    return read_table(spark, path).select(*DIM_CUSTOMER_COLUMNS)


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{new_workspace(spark, 'marts')}/marts/dim_products"
    dim_product_rows(silver_products(spark, data_dir)).write.mode("overwrite").parquet(path)
    return read_table(spark, path).select(*DIM_PRODUCT_COLUMNS)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The checks over the marts, which are written once and read back for all."""
    work = new_workspace(spark, "quality")
    return quality_checks(
        kept(dim_customer_rows(silver_customers(spark, data_dir)), f"{work}/dim_customers"),
        kept(dim_product_rows(silver_products(spark, data_dir)), f"{work}/dim_products"),
        kept(revenue_fact_frame(spark, data_dir), f"{work}/fact_orders"),
    )


def price_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_match(revenue_fact_frame(spark, data_dir))


def publish_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every object after publishing."""
    published = publish(spark, data_dir, new_workspace(spark, "publish"))
    counts = [df.agg(F.lit(name).alias("object"), F.lit(kind).alias("kind"), F.count(F.lit(1)).alias("row_count")) for name, (kind, df) in published.items()]
    return reduce(DataFrame.unionByName, counts)


def published_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every column of the published views and marts, read by name."""
    published = publish(spark, data_dir, new_workspace(spark, "publish"))
    profiles = [column_profile(df, name) for name, (_, df) in published.items() if not name.startswith("raw.")]
    return reduce(DataFrame.unionByName, profiles)


def preview_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """A few unchanged rows of the revenue fact for a quick look."""
    return revenue_fact_frame(spark, data_dir).limit(n)


def price_join_probe(spark: SparkSession, data_dir: str, key: str = "product_id") -> DataFrame:
    """The first ten silver lines (by order, product, date) next to the yearly
    prices that match them on ``key`` and year, to debug a failing lookup."""
    if key not in ("product_id", "product_code"):
        raise ValueError("key must be product_id or product_code")
    silver = orders.silver_lines(raw.order_records(spark, data_dir))
    first = silver.orderBy(
        F.col("order_id").asc_nulls_last(),
        F.col("product_code").asc_nulls_last(),
        F.col("order_placement_date").asc_nulls_last(),
    ).limit(10)
    lines = first.select(
        "order_id",
        F.col("product_code").alias("order_product"),
        C.year_text("order_placement_date").alias("order_year"),
    )
    yearly = prices.yearly_prices(spark, data_dir).select(
        F.col(key).alias("price_key"), F.col("year").alias("price_year"), "price_inr"
    )
    joined = lines.join(
        yearly,
        (lines["order_product"] == yearly["price_key"]) & (lines["order_year"] == yearly["price_year"]),
        "left",
    )
    return joined.select("order_id", "order_product", "order_year", "price_key", "price_year", "price_inr")


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct price year (null included once) and the twenty smallest
    distinct product codes of the yearly price table."""
    yearly = prices.yearly_prices(spark, data_dir)
    years = yearly.select(F.lit("year").alias("column_name"), F.col("year").alias("value")).distinct()
    codes = (
        yearly.where(F.col("product_code").isNotNull())
        .select(F.col("product_code").alias("value"))
        .distinct()
        .orderBy("value")
        .limit(20)
        .select(F.lit("product_code").alias("column_name"), "value")
    )
    return years.unionByName(codes)


# ------------------------------------------ the results stated in SQL (DuckDB)

REVENUE_FACT_SQL = f"""
with o as ({orders.SILVER_ORDERS_SQL}), p as ({prices.YEARLY_PRICES_SQL})
select o.order_id || '-' || o.product_code as order_line_id, o.order_id, o.order_placement_date,
       o.customer_id, o.product_code as product_id, o.order_qty, p.price_inr,
       o.order_qty * p.price_inr as revenue
from o left join p
  on o.product_code = p.product_id and cast(year(o.order_placement_date) as varchar) = p.year
"""

DIM_CUSTOMERS_SQL = f"""
select distinct customer_id, customer_name, city, market from ({SILVER_CUSTOMERS_SQL})
"""

DIM_PRODUCTS_SQL = f"""
select distinct product_id, product_code, product as product_name, category, division
from ({SILVER_PRODUCTS_SQL})
"""

PRICE_MATCH_RATE_SQL = f"""
select count(*) as total_orders, count(price_inr) as orders_with_price,
       case when count(*) > 0
            then cast(round(cast(count(price_inr) as decimal(38, 10)) * 100 / count(*), 1) as double)
       end as match_rate_pct
from ({REVENUE_FACT_SQL})
"""

QUALITY_REPORT_SQL = f"""
with f as ({REVENUE_FACT_SQL}), c as ({DIM_CUSTOMERS_SQL}), p as ({DIM_PRODUCTS_SQL}),
checks as (
  select 'dim_customers' as model, 'customer_id' as column_name, 'unique' as check_type, 'error' as severity,
         (select count(*) from (select customer_id from c where customer_id is not null group by 1 having count(*) > 1)) as failures
  union all select 'dim_products', 'product_id', 'unique', 'error',
         (select count(*) from (select product_id from p where product_id is not null group by 1 having count(*) > 1))
  union all select 'fact_orders', 'order_line_id', 'unique', 'error',
         (select count(*) from (select order_line_id from f where order_line_id is not null group by 1 having count(*) > 1))
  union all select 'dim_customers', 'customer_id', 'not_null', 'error', (select count(*) from c where customer_id is null)
  union all select 'dim_products', 'product_id', 'not_null', 'error', (select count(*) from p where product_id is null)
  union all select 'fact_orders', 'order_line_id', 'not_null', 'error', (select count(*) from f where order_line_id is null)
  union all select 'fact_orders', 'order_id', 'not_null', 'error', (select count(*) from f where order_id is null)
  union all select 'fact_orders', 'customer_id', 'not_null', 'error', (select count(*) from f where customer_id is null)
  union all select 'fact_orders', 'product_id', 'not_null', 'error', (select count(*) from f where product_id is null)
  union all select 'fact_orders', 'order_qty', 'not_null', 'error', (select count(*) from f where order_qty is null)
  union all select 'fact_orders', 'customer_id', 'relationships', 'error',
         (select count(*) from f where customer_id is not null and customer_id not in (select customer_id from c where customer_id is not null))
  union all select 'fact_orders', 'product_id', 'relationships', 'warn',
         (select count(*) from f where product_id is not null and product_id not in (select product_id from p where product_id is not null))
)
select model, column_name, check_type, severity, cast(failures as bigint) as failures,
       case when failures = 0 then 'pass' when severity = 'warn' then 'warn' else 'fail' end as status
from checks
"""

DISTINCT_VALUES_SQL = f"""
with y as ({prices.YEARLY_PRICES_SQL})
select distinct 'year' as column_name, year as value from y
union all
select 'product_code', value from (
  select distinct product_code as value from y where product_code is not null order by value limit 20)
"""


def _profile_sql() -> str:
    tables = {
        "marts.dim_customers": (DIM_CUSTOMERS_SQL, DIM_CUSTOMER_COLUMNS),
        "marts.dim_products": (DIM_PRODUCTS_SQL, DIM_PRODUCT_COLUMNS),
        "marts.fact_orders": (REVENUE_FACT_SQL, FACT_COLUMNS),
        "staging.stg_customers": (SILVER_CUSTOMERS_SQL, DIM_CUSTOMER_COLUMNS),
        "staging.stg_products": (f"select *, product as product_name from ({SILVER_PRODUCTS_SQL})", DIM_PRODUCT_COLUMNS),
        "staging.stg_pricing": (prices.YEARLY_PRICES_SQL, prices.YEARLY_COLUMNS),
        "staging.stg_orders": (REVENUE_FACT_SQL, FACT_COLUMNS[1:6]),
    }
    types = {"order_placement_date": "date", "order_qty": "double", "price_inr": "double", "revenue": "double"}
    return " union all ".join(
        f"""select '{name}' as object, '{c}' as column_name, '{types.get(c, "string")}' as data_type, count(*) as row_count,
        count(*) - count({c}) as nulls, count(distinct {c}) as distinct_values from ({sql})"""
        for name, (sql, columns) in tables.items()
        for c in columns
    )


PUBLISHED_COLUMN_PROFILE_SQL = _profile_sql()

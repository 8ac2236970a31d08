"""Products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marigold.plans import orders
from marigold.session import new_workspace
from marigold.sources import raw
from marigold.sources.tables import kept

#: Companions listed per product.
COMPANIONS = 5
#: Products of an order that one task pairs with the others; larger orders are spread.
PRODUCTS_PER_TASK = 200


def shared_orders(contents: DataFrame, per_task: int = PRODUCTS_PER_TASK) -> DataFrame:
    """(a, b, shared_orders) for products a below b that share an order.

    ``contents`` has distinct (order_id, product_code). The products of a large
    order are dealt to several tasks, each of which pairs its share with all of
    the order's products, so no order is too large and none is left out."""
    sizes = contents.groupBy("order_id").agg(F.count(F.lit(1)).alias("products")).where("products > 1")
    baskets = contents.join(sizes, "order_id").withColumn("parts", F.ceil(F.col("products") / per_task).cast("int"))
    dealt = baskets.select("order_id", F.pmod(F.hash("product_code"), "parts").alias("part"), F.col("product_code").alias("a"))
    everywhere = baskets.select("order_id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("product_code").alias("b"))
    return dealt.join(everywhere, ["order_id", "part"]).where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared_orders"))


def companions(lines: DataFrame, work: str, most: int = COMPANIONS) -> DataFrame:
    """The products most often in the same order as each product of ``lines``."""
    known = lines.where("order_id is not null and product_code is not null")
    contents = kept(known.select("order_id", "product_code").distinct(), f"{work}/contents")
    pairs = kept(shared_orders(contents), f"{work}/pairs")
    either = pairs.select(F.col("a").alias("product_code"), F.col("b").alias("companion_code"), "shared_orders").unionByName(
        pairs.select(F.col("b").alias("product_code"), F.col("a").alias("companion_code"), "shared_orders")
    )
    best = Window.partitionBy("product_code").orderBy(F.col("shared_orders").desc(), "companion_code")
    ranked = either.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    totals = contents.groupBy("product_code").agg(F.count(F.lit(1)).alias("orders"))
    share = 100 * F.col("shared_orders") / F.col("orders")
    return ranked.join(totals, "product_code").select("product_code", "rank", "companion_code", "shared_orders", share.alias("share_pct"))


def product_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five products most often bought in the same order as each product."""
    silver = orders.silver_lines(raw.order_records(spark, data_dir))
    return companions(silver, new_workspace(spark, "companions"))


# ------------------------------------------- the result stated in SQL (DuckDB)

PRODUCT_COMPANIONS_SQL = f"""
with contents as (
  select distinct order_id, product_code from ({orders.SILVER_ORDERS_SQL})
  where order_id is not null and product_code is not null
), totals as (select product_code, count(*) as orders from contents group by all)
select x.product_code,
       row_number() over (partition by x.product_code order by count(*) desc, y.product_code)::int as rank,
       y.product_code as companion_code, count(*) as shared_orders, 100.0 * count(*) / any_value(orders) as share_pct
from contents x join contents y on x.order_id = y.order_id and x.product_code <> y.product_code
join totals t on t.product_code = x.product_code
group by x.product_code, y.product_code
qualify rank <= 5
"""

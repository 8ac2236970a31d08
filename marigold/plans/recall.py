"""Recall of an order file that should never have landed.

Silver, quarantine and gold are corrected first, and the file leaves bronze last: a
recall that stopped half-way still finds the file's rows and can be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marigold.operators.layout import cluster_by
from marigold.plans import gold, orders
from marigold.plans.correction import correct_lines, correct_table, replace_touched
from marigold.plans.dimensions import silver_customers, silver_products
from marigold.plans.refresh import TABLES, same_key
from marigold.session import new_workspace
from marigold.sources import raw
from marigold.sources.tables import append_evolving, kept, overwrite_snapshot, read_table

BRONZE = "bronze/orders"
BRONZE_PARTITION = "read_month"
REPORT = "table_name string, removed bigint, restored bigint, unchanged bigint"


def store_orders(spark: SparkSession, data_dir: str, lake: str) -> None:
    """Bronze, silver and gold orders under ``lake``, with the dimensions gold needs."""
    month = F.trunc("read_timestamp", "month").alias(BRONZE_PARTITION)
    append_evolving(raw.order_records(spark, data_dir).select("*", month), f"{lake}/{BRONZE}", [BRONZE_PARTITION])
    bronze = read_table(spark, f"{lake}/{BRONZE}").drop(BRONZE_PARTITION)
    silver = f"{lake}/{TABLES['silver.orders']}"
    orders.update_silver(bronze, silver, f"{lake}/{TABLES['silver.orders_quarantine']}")
    overwrite_snapshot(silver_customers(spark, data_dir), f"{lake}/{TABLES['silver.customers']}")
    overwrite_snapshot(silver_products(spark, data_dir), f"{lake}/{TABLES['silver.products']}")
    members = [read_table(spark, f"{lake}/{TABLES[name]}") for name in ("silver.customers", "silver.products")]
    fact = gold.order_fact(orders.read_lines(spark, silver), *members)
    gold.upsert_gold(fact, f"{lake}/{TABLES['gold.fact_orders']}", gold.ORDER_GRAIN_KEY, check_unique=False)


def recall_file(spark: SparkSession, lake: str, file_name: str) -> DataFrame:
    """Take the file's rows out of every table under ``lake``; lines that they had
    overwritten return to their newest remaining version. Returns per table the keys
    removed, restored and unchanged (for bronze: rows)."""
    work = new_workspace(spark, "recall")
    bronze = read_table(spark, f"{lake}/{BRONZE}")
    of_file = F.col("file_name") == file_name
    recalled = kept(bronze.where(of_file), f"{work}/recalled")
    rest = bronze.where(~of_file)
    lines = orders.parse_order_lines(recalled)
    paths = {name: f"{lake}/{path}" for name, path in TABLES.items()}
    found = {}
    for name, valid in (("silver.orders", True), ("silver.orders_quarantine", False)):
        found[name] = correct_lines(rest.drop(BRONZE_PARTITION), orders.route(lines, valid), paths[name], valid, f"{work}/{name}")

    reached = kept(lines.select(*gold.ORDER_GRAIN_KEY).distinct(), f"{work}/orders")
    silver = orders.read_lines(spark, paths["silver.orders"])
    of_orders = silver.join(reached, same_key(silver, reached, gold.ORDER_GRAIN_KEY), "left_semi")
    fact = gold.order_fact(of_orders, read_table(spark, paths["silver.customers"]), read_table(spark, paths["silver.products"]))
    found["gold.fact_orders"] = correct_table(paths["gold.fact_orders"], reached, fact, gold.ORDER_GRAIN_KEY, gold.gold_layout, f"{work}/gold")

    removed = recalled.count()
    if removed:
        touched = recalled.select(BRONZE_PARTITION).distinct()
        remaining = rest.join(touched, BRONZE_PARTITION, "left_semi")
        replace_touched(remaining, f"{lake}/{BRONZE}", BRONZE_PARTITION, touched, lambda rows: cluster_by(rows, ["read_timestamp"], spread=["order_id"]), work)
    report = [("bronze.orders", removed, 0, read_table(spark, f"{lake}/{BRONZE}").count())]
    for name, changes in found.items():
        counts = {row["change"]: row["count"] for row in changes.groupBy("change").count().collect()}
        table, restored = read_table(spark, paths[name]), counts.get("changed", 0)
        report.append((name, counts.get("removed", 0), restored, (table.count() if table else 0) - restored))
    return spark.createDataFrame(report, REPORT)


def order_file_recall(spark: SparkSession, data_dir: str, file_name: str | None = None) -> DataFrame:
    """What the recall of one file, by default the one with most rows, changes."""
    lake = new_workspace(spark, "lake")
    store_orders(spark, data_dir, lake)
    if file_name is None:
        sizes = raw.order_records(spark, data_dir).groupBy("file_name").count()
        largest = sizes.orderBy(F.desc("count"), "file_name").first()
        file_name = largest["file_name"] if largest else ""
    return recall_file(spark, lake, file_name)


# ------------------------------------------- the result stated in SQL (DuckDB)

_FILE_SQL = "(select file_name from order_records group by 1 order by count(*) desc, file_name limit 1)"


def _recalled_sql(name: str, sql: str, keys: tuple[str, ...]) -> str:
    rest = sql.replace("from order_records", f"from (select * from order_records where file_name <> {_FILE_SQL})")
    same = " and ".join(f"b.{k} is not distinct from a.{k}" for k in keys)
    return f"""
select '{name}' as table_name, count(*) filter (a.r is null) as removed,
       count(*) filter (a.r is not null and a.r is distinct from b.r) as restored,
       count(*) filter (a.r is not distinct from b.r) as unchanged
from (select *, t as r from ({sql}) t) b left join (select *, t as r from ({rest}) t) a on {same}
"""


ORDER_FILE_RECALL_SQL = f"""
select 'bronze.orders' as table_name, count(*) filter (file_name = {_FILE_SQL}) as removed, 0 as restored,
       count(*) filter (file_name <> {_FILE_SQL}) as unchanged
from order_records
union all {_recalled_sql("silver.orders", orders.SILVER_ORDERS_SQL, orders.SILVER_KEY)}
union all {_recalled_sql("silver.orders_quarantine", orders.QUARANTINE_ORDERS_SQL, orders.SILVER_KEY)}
union all {_recalled_sql("gold.fact_orders", gold.GOLD_ORDER_FACT_SQL, gold.ORDER_GRAIN_KEY)}
"""

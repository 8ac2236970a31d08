"""Quarantined order lines whose customer id is only badly formatted.

Lines whose id can be repaired go back to silver, unless silver holds a version
of the line that is as new. The quarantine table stays as it is, for audit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marigold.functions import columns as C
from marigold.plans import orders
from marigold.session import new_workspace
from marigold.sources.tables import kept

OUTCOME_COLUMNS = (*orders.SILVER_KEY, "customer_id", "repaired_customer_id", "outcome")


def repaired_id(customer_id: Column) -> Column:
    """The id without outer spaces and one final '.0'; null unless digits remain."""
    plain = F.regexp_replace(F.trim(customer_id), r"\.0$", "")
    return F.when(C.is_digits(plain), plain)


def repair_quarantine(quarantine: DataFrame, silver_path: str) -> DataFrame:
    """Return repairable lines to silver and give every quarantined line's outcome:
    rejected, superseded (silver holds a version as new) or readmitted."""
    spark = quarantine.sparkSession
    silver = orders.read_lines(spark, silver_path)
    held = silver.select(*[F.col(k).alias(f"__{k}") for k in orders.SILVER_KEY], F.col("read_timestamp").alias("__read"))
    same = F.lit(True)
    for key in orders.SILVER_KEY:
        same = same & F.col(key).eqNullSafe(F.col(f"__{key}"))
    judged = quarantine.withColumn("repaired_customer_id", repaired_id(F.col("customer_id"))).join(held, same, "left")
    outcome = (
        F.when(F.col("repaired_customer_id").isNull(), "rejected")
        .when(F.col("__read") >= F.col("read_timestamp"), "superseded")
        .otherwise("readmitted")
    )
    columns = [*quarantine.columns, "repaired_customer_id"]
    # Outcomes are kept before silver changes.
    outcomes = kept(judged.select(*columns, outcome.alias("outcome")), f"{new_workspace(spark, 'repair')}/outcomes")
    back = outcomes.where("outcome = 'readmitted'").withColumn("customer_id", F.col("repaired_customer_id"))
    if not back.isEmpty():
        orders.upsert_lines(back.select(*quarantine.columns), silver_path)
    return outcomes.select(*OUTCOME_COLUMNS)


def quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outcome of each quarantined line after one repair of the silver tables."""
    silver, quarantine = orders.write_silver(spark, data_dir)
    lines = orders.read_lines(spark, quarantine)
    if lines is None:  # nothing was quarantined
        lines = orders.read_lines(spark, silver).limit(0)
    return repair_quarantine(lines, silver)


# ------------------------------------------- the result stated in SQL (DuckDB)

QUARANTINE_REPAIR_SQL = f"""
select q.order_id, q.order_placement_date, q.product_code, q.customer_id, r as repaired_customer_id,
       case when r is null then 'rejected' when s.read_timestamp >= q.read_timestamp then 'superseded' else 'readmitted' end as outcome
from (
  select *, case when regexp_full_match(p, '[0-9]+') then p end as r
  from (select *, regexp_replace(trim(customer_id, ' '), '\\.0$', '') as p from ({orders.QUARANTINE_ORDERS_SQL}))
) q left join ({orders.SILVER_ORDERS_SQL}) s
  on q.order_id is not distinct from s.order_id and q.product_code is not distinct from s.product_code
  and q.order_placement_date is not distinct from s.order_placement_date
"""

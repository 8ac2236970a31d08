"""A log of what each ingest batch changes in silver orders.

The log is a table of its own and is only ever appended to. Consumers read the
changes since they last looked, and silver can be rebuilt for any past moment.
Batches are taken in the order in which they were read, one or many at a time; rows
that the log holds already are not logged again, so a run that stopped half-way can
simply be repeated.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marigold.functions import columns as C
from marigold.operators.dedup import keep_first
from marigold.plans import orders
from marigold.plans.refresh import months_of, same_key
from marigold.session import new_workspace
from marigold.sources import raw
from marigold.sources.tables import append_evolving, kept, read_table

LOG_KEY = (*orders.SILVER_KEY, "read_timestamp")
LOG_COLUMNS = (*orders.SILVER_COLUMNS, "change", "qty_change")
#: A line that comes again with one of these changed is an update.
COMPARED = ("customer_id", "order_qty", "promo_code")


def placed(lines: DataFrame) -> DataFrame:
    """``lines`` dealt out by order month and order, as the log is written. All rows of a
    line are then in one task, so no later step shuffles them again."""
    month = C.month_start("order_placement_date")
    return lines.withColumn(orders.SILVER_PARTITION, month).repartition(orders.SILVER_PARTITION, "order_id")


def batch_versions(lines: DataFrame) -> DataFrame:
    """What each batch alone brings to silver: one row per batch and line, the ``logged``
    one if there is any."""
    order = [F.col("logged").desc()] + [F.col(c).asc_nulls_last() for c in ("customer_id", "order_qty", "promo_code", "file_name")]
    return keep_first(lines, (orders.SILVER_PARTITION, *LOG_KEY), order)


def compared_with_before(rows: DataFrame) -> DataFrame:
    """``rows`` not yet ``logged``, each with its change against the line's row
    before: insert, update or resend, and by how much the quantity moved."""
    by_time = Window.partitionBy(orders.SILVER_PARTITION, *orders.SILVER_KEY).orderBy("read_timestamp")
    state = F.struct(*COMPARED)
    before = rows.withColumn("__before", F.lag(F.struct(F.lit(True), state.alias("state"))).over(by_time))
    change = F.when(F.col("__before").isNull(), "insert").when(F.col("__before.state").eqNullSafe(state), "resend").otherwise("update")
    moved = F.col("order_qty") - F.coalesce("__before.state.order_qty", F.lit(0.0))
    return before.where(~F.col("logged")).select(*orders.SILVER_COLUMNS, change.alias("change"), moved.alias("qty_change"), orders.SILVER_PARTITION)


def log_changes(raw_lines: DataFrame, path: str) -> None:
    """Append what the batches in ``raw_lines`` change to the log at ``path``.

    Of the log, only lines that come again are read, from their months alone."""
    spark = raw_lines.sparkSession
    new = orders.route(orders.parse_order_lines(raw_lines), True).select(*orders.SILVER_COLUMNS, F.lit(False).alias("logged"))
    log = read_table(spark, path)
    if log is not None:
        new = kept(new, f"{new_workspace(spark, 'change-log')}/new")
        earlier = log.where(months_of(new)).select(*orders.SILVER_COLUMNS)
        again = earlier.join(new, same_key(earlier, new, orders.SILVER_KEY), "left_semi")
        new = new.unionByName(again.withColumn("logged", F.lit(True)))
    append_evolving(compared_with_before(batch_versions(placed(new))), path, [orders.SILVER_PARTITION])


def silver_at(log: DataFrame, moment: datetime | None = None) -> DataFrame:
    """Silver orders as they stood at ``moment`` (now by default), from the log."""
    until = log if moment is None else log.where(F.col("read_timestamp") <= F.lit(moment))
    return orders.newest_versions(until.select(*orders.SILVER_COLUMNS))


def silver_change_log(spark: SparkSession, data_dir: str, cutoff: str = "2025-07-01T00:00:00Z") -> DataFrame:
    """The log after all batches read before ``cutoff``, and then all later ones."""
    records = raw.order_records(spark, data_dir)
    path = f"{new_workspace(spark, 'silver-log')}/silver/orders_log"
    early = F.col("read_timestamp") < F.lit(cutoff).cast("timestamp")
    log_changes(records.where(early), path)
    log_changes(records.where(~early), path)
    return read_table(spark, path).select(*LOG_COLUMNS)


# ------------------------------------------- the result stated in SQL (DuckDB)

SILVER_CHANGE_LOG_SQL = f"""
with versions as (
  select order_id, order_placement_date, customer_id, product_id as product_code, order_qty,
         promo_code, read_timestamp, file_name, file_size
  from ({orders.PARSED_ORDER_LINES_SQL})
  where is_valid_customer
  qualify row_number() over (
    partition by order_id, order_placement_date, product_id, read_timestamp
    order by customer_id asc nulls last, order_qty asc nulls last, promo_code asc nulls last, file_name asc nulls last) = 1
)
select *,
       case when row_number() over w = 1 then 'insert'
            when lag(customer_id) over w is distinct from customer_id or lag(order_qty) over w is distinct from order_qty
                 or lag(promo_code) over w is distinct from promo_code then 'update'
            else 'resend' end as change,
       order_qty - coalesce(lag(order_qty) over w, 0) as qty_change
from versions
window w as (partition by order_id, order_placement_date, product_code order by read_timestamp)
"""

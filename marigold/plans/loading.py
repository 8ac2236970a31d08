"""Loading staged landing files into raw tables, and auditing what was loaded.

A staged file's rows are the landed records whose ``file_name`` is the last
segment of its path. Loads run in three modes (full refresh, normal and
forced); a record of loaded files kept beside the target makes a normal load
skip what it has already taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marigold.session import new_workspace
from marigold.sources import raw
from marigold.sources import warehouse as wh
from marigold.sources.tables import read_table

RELOAD_STEPS = ("full", "normal", "force", "normal")


def staged_file_rows(staged: DataFrame, records: DataFrame, dataset: str, suffix: str) -> DataFrame:
    """Rows of every candidate staged file of ``dataset``, tagged with the
    file's path. Candidates without rows contribute nothing. Paths are unique,
    so each record joins at most one file per path."""
    cands = wh.staged_candidates(staged, dataset, suffix).select(
        "file_path", wh.file_base_name("file_path").alias("__name")
    )
    return records.join(cands, records["file_name"] == cands["__name"], "inner").drop("__name")


def run_reload_steps(
    spark: SparkSession, staged_rows: DataFrame, target: str, modes=RELOAD_STEPS
) -> DataFrame:
    """Run the load modes in order on ``target``; one row per step with the
    files that added rows and the target's row count afterwards."""
    results = []
    for step, mode in enumerate(modes, start=1):
        files = wh.load_staged_rows(staged_rows, target, mode, step)
        table = read_table(spark, target)
        rows_after = 0 if table is None else table.count()
        results.append((step, mode, files, rows_after))
    return spark.createDataFrame(
        results, "step int, mode string, files_loaded bigint, rows_after bigint"
    )


def reload_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full, normal, forced and normal loads of the staged order files into
    an empty raw table."""
    rows = staged_file_rows(
        raw.staged_files(spark, data_dir), raw.order_records(spark, data_dir), "orders", ".csv"
    )
    target = f"{new_workspace(spark, 'reload')}/raw/orders"
    return run_reload_steps(spark, rows, target)


def loaded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """(dataset, file_name, read_timestamp) of every loaded record."""
    parts = [
        raw.read_records(spark, data_dir, table).select(
            F.lit(dataset).alias("dataset"), "file_name", "read_timestamp"
        )
        for dataset, table in raw.RECORD_TABLES.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_audit(spark: SparkSession, data_dir: str, as_of=None, hours: int = 24) -> DataFrame:
    """Per staged file: rows loaded, whether and when, and whether within
    ``hours`` of ``as_of`` (default: the newest read time of any record)."""
    loaded = loaded_rows(spark, data_dir)
    if as_of is None:
        # A scalar subquery: computed once, then used as a constant.
        as_of_col = loaded.agg(F.max("read_timestamp")).scalar()
    else:
        as_of_col = F.lit(as_of).cast("timestamp")
    return wh.load_audit_report(raw.staged_files(spark, data_dir), loaded, as_of_col, hours)


# ------------------------------------------ the results stated in SQL (DuckDB)

LOAD_AUDIT_SQL = """
with loaded as (
  select 'orders' as dataset, file_name, read_timestamp from order_records
  union all select 'customers', file_name, read_timestamp from customer_records
  union all select 'products', file_name, read_timestamp from product_records
  union all select 'prices', file_name, read_timestamp from price_records
), per as (
  select dataset, file_name, count(*) as rows_loaded, max(read_timestamp) as last_read
  from loaded group by 1, 2
), as_of as (select max(read_timestamp) as t from loaded)
select s.file_path, s.dataset, s.file_size, s.modified_at as staged_at,
       coalesce(per.rows_loaded, 0) as rows_loaded, coalesce(per.rows_loaded, 0) > 0 as loaded,
       per.last_read,
       coalesce(per.last_read >= (select t from as_of) - interval 24 hours, false) as recent
from staged_files s
left join per on s.dataset = per.dataset
             and string_split(s.file_path, '/')[-1] = per.file_name
"""

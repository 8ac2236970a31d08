"""Publishing to fixed-schema tables: export, load by column name, reload
modes and load auditing.

Exports are Parquet folders. Loading binds columns by case-insensitive name
into a declared schema: extra columns are dropped and missing ones are null,
and only ``.parquet`` files are read. A record of loaded files is kept with
each target so a normal load skips files it has already taken.
"""

from __future__ import annotations

import uuid

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marigold.sources.tables import read_table

# Fixed schemas of the loaded raw tables (timestamps without a zone).
RAW_SCHEMAS = {
    "orders": T.StructType(
        [
            T.StructField("order_id", T.StringType()),
            T.StructField("order_placement_date", T.DateType()),
            T.StructField("customer_id", T.StringType()),
            T.StructField("product_code", T.StringType()),
            T.StructField("order_qty", T.DoubleType()),
            T.StructField("read_timestamp", T.TimestampNTZType()),
            T.StructField("file_name", T.StringType()),
            T.StructField("file_size", T.LongType()),
        ]
    ),
    "customers": T.StructType(
        [
            T.StructField("customer_id", T.StringType()),
            T.StructField("customer_name", T.StringType()),
            T.StructField("city", T.StringType()),
            T.StructField("read_timestamp", T.TimestampNTZType()),
            T.StructField("file_name", T.StringType()),
            T.StructField("file_size", T.LongType()),
            T.StructField("customer", T.StringType()),
            T.StructField("market", T.StringType()),
            T.StructField("platform", T.StringType()),
            T.StructField("channel", T.StringType()),
        ]
    ),
    "products": T.StructType(
        [
            T.StructField("product_code", T.StringType()),
            T.StructField("division", T.StringType()),
            T.StructField("category", T.StringType()),
            T.StructField("product", T.StringType()),
            T.StructField("variant", T.StringType()),
            T.StructField("product_id", T.StringType()),
            T.StructField("read_timestamp", T.TimestampNTZType()),
            T.StructField("file_name", T.StringType()),
            T.StructField("file_size", T.LongType()),
        ]
    ),
    "pricing": T.StructType(
        [
            T.StructField("product_id", T.StringType()),
            T.StructField("product_code", T.StringType()),
            T.StructField("price_inr", T.DoubleType()),
            T.StructField("year", T.StringType()),
        ]
    ),
}


def export_parquet(df: DataFrame, folder: str) -> None:
    """Overwrite one Parquet export folder."""
    df.write.mode("overwrite").parquet(folder)


def conform_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind columns by case-insensitive name into ``schema``: one cast (or a
    typed null) per target field; source columns not in the schema are dropped."""
    by_lower = {c.lower(): c for c in df.columns}
    exprs = []
    for f in schema:
        src = by_lower.get(f.name.lower())
        # An instant cast to a zone-less timestamp keeps the session's wall clock.
        value = F.col(src) if src is not None else F.lit(None)
        exprs.append(value.cast(f.dataType).alias(f.name))
    return df.select(*exprs)


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """All ``.parquet`` files of an export folder (markers and other files skipped)."""
    return spark.read.option("pathGlobFilter", "*.parquet").parquet(folder)


def load_by_column_name(
    spark: SparkSession, folder: str, target: str, schema: T.StructType, *, full_refresh: bool = True
) -> None:
    """Load an export folder into a fixed-schema table by column name. With
    ``full_refresh`` the target is emptied first (exports are full snapshots,
    so appending would duplicate rows)."""
    rows = conform_to(read_export(spark, folder), schema)
    rows.write.mode("overwrite" if full_refresh else "append").parquet(target)


# ------------------------------------------------------------ reload modes

def load_staged_rows(
    staged_rows: DataFrame, target: str, mode: str, step: int, *, file_column: str = "file_path"
) -> int:
    """Load rows of staged files into ``target`` and record the files taken.

    ``staged_rows`` holds the rows of every candidate file, tagged with its
    path in ``file_column``. Modes: ``full`` empties the target and its record
    and loads every file; ``normal`` loads only files never loaded into this
    target; ``force`` loads every file again. Returns the number of files that
    added rows. The record of loaded files lives beside the target.
    """
    spark = staged_rows.sparkSession
    record = f"{target}_loaded_files"
    load = uuid.uuid4().hex
    if mode not in ("full", "normal", "force"):
        raise ValueError(f"unknown load mode {mode!r}")
    rows = staged_rows
    if mode == "normal":
        loaded = read_table(spark, record)
        if loaded is not None:
            done = loaded.select(F.col("file_path").alias("__done")).distinct()
            rows = rows.join(done, rows[file_column] == done["__done"], "left_anti")
    per_file = rows.groupBy(F.col(file_column).alias("file_path")).agg(
        F.count(F.lit(1)).alias("rows"), F.lit(step).alias("step"), F.lit(load).alias("load")
    )
    write_mode = "overwrite" if mode == "full" else "append"
    rows.drop(file_column).write.mode(write_mode).parquet(target)
    per_file.write.mode(write_mode).parquet(record)
    taken = read_table(spark, record)
    if taken is None:
        return 0
    return taken.where((F.col("load") == load) & (F.col("rows") > 0)).count()


# ------------------------------------------------------------ load audit


def file_base_name(path_col: str) -> F.Column:
    """Last segment of a path."""
    return F.element_at(F.split(F.col(path_col), "/"), -1)


def load_audit_report(
    staged: DataFrame,
    loaded: DataFrame,
    as_of: F.Column,
    hours: int = 24,
) -> DataFrame:
    """Per staged file: rows loaded from it, whether and when it was last
    read, and whether that was within ``hours`` of ``as_of``.

    ``loaded`` holds (dataset, file_name, read_timestamp) of loaded rows; it
    is aggregated per file before the join, so the join sees one row per file.
    """
    per_file = loaded.groupBy("dataset", "file_name").agg(
        F.count(F.lit(1)).alias("rows_loaded"), F.max("read_timestamp").alias("last_read")
    )
    s = staged.withColumn("__name", file_base_name("file_path"))
    joined = s.join(
        per_file,
        (s["dataset"] == per_file["dataset"]) & (s["__name"] == per_file["file_name"]),
        "left",
    )
    rows_loaded = F.coalesce(F.col("rows_loaded"), F.lit(0)).cast("long")
    since = as_of - F.make_dt_interval(F.lit(0), F.lit(hours))
    return joined.select(
        s["file_path"],
        s["dataset"],
        s["file_size"],
        s["modified_at"].alias("staged_at"),
        rows_loaded.alias("rows_loaded"),
        (rows_loaded > 0).alias("loaded"),
        F.col("last_read"),
        F.coalesce(F.col("last_read") >= since, F.lit(False)).alias("recent"),
    )


def staged_candidates(staged: DataFrame, dataset: str, suffix: str) -> DataFrame:
    """Staged files of one dataset whose path ends in ``suffix``."""
    return staged.where((F.col("dataset") == dataset) & F.col("file_path").endswith(suffix))


def open_schema(spark: SparkSession, name: str, folder: str) -> None:
    """A schema of the session catalog; an existing one is kept."""
    spark.sql(f"create schema if not exists `{name}` location '{folder}'")


def publish_view(spark: SparkSession, name: str, path: str, columns: Sequence[str]) -> DataFrame:
    """Publish a view ('schema.name') that selects ``columns`` (SQL expressions) from
    the table stored at ``path``, so that it always shows the current rows."""
    spark.sql(f"create or replace view {name} as select {', '.join(columns)} from parquet.`{path}`")
    return spark.table(name)


def publish_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Publish rows as a table ('schema.name') with its files at ``path``, in place
    of the one published before. Tables that own their files are not replaced."""
    spark = df.sparkSession
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(f"{name} exists and was not published from here")
    df.write.mode("overwrite").option("path", path).saveAsTable(name)
    return spark.table(name)

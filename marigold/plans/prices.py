"""Prices: monthly list prices to silver prices, history and yearly prices.

Silver prices parse the month, sanitise the price (bad text becomes 0.0) and
keep only prices of catalogued products, with their name code. Gold keeps the
full monthly history and one price per product and calendar year: the latest
non-zero price of the year, or zero if every price that year was zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marigold.functions import columns as C
from marigold.operators.dedup import keep_first
from marigold.plans.dimensions import SILVER_PRODUCTS_SQL, clean_products
from marigold.session import new_workspace
from marigold.sources import raw
from marigold.sources.files import ingest_csv_snapshot
from marigold.sources.tables import overwrite_snapshot, read_table, upsert_table

SILVER_PRICE_COLUMNS = (
    "product_id",
    "product_code",
    "month",
    "gross_price",
    "read_timestamp",
    "file_name",
    "file_size",
)
HISTORY_COLUMNS = ("product_id", "product_code", "month", "gross_price")
YEARLY_COLUMNS = ("product_id", "product_code", "year", "price_inr")
YEARLY_KEY = ("product_id", "year")


def clean_prices(records: DataFrame, products: DataFrame) -> DataFrame:
    """Silver prices: parsed month (day kept), sanitised price, and only
    prices whose product id equals a silver product id, with its code.
    Silver products hold one row per id, so no price row is multiplied."""
    codes = products.select(
        F.col("product_id").alias("__pid"), F.col("product_code")
    )
    df = records.withColumns(
        {"month": C.parse_price_month("month"), "gross_price": C.sanitize_price("gross_price")}
    )
    return df.join(codes, df["product_id"] == codes["__pid"], "inner").select(
        *SILVER_PRICE_COLUMNS
    )


def price_history(silver_prices: DataFrame) -> DataFrame:
    """Every silver price row without lineage."""
    return silver_prices.select(*HISTORY_COLUMNS)


def latest_price_per_year(silver_prices: DataFrame) -> DataFrame:
    """One price per product and calendar year (a null month forms a null
    year): non-zero before zero, then latest month, higher price, newest
    read, smallest file name."""
    df = silver_prices.withColumn("year", C.year_text("month"))
    order = [
        (F.col("gross_price") == 0).asc_nulls_last(),
        F.col("month").desc_nulls_last(),
        F.col("gross_price").desc_nulls_last(),
        F.col("read_timestamp").desc_nulls_last(),
        F.col("file_name").asc_nulls_last(),
    ]
    picked = keep_first(df, ["product_id", "year"], order)
    return picked.select(
        "product_id", "product_code", "year", F.col("gross_price").alias("price_inr")
    )


def upsert_yearly_prices(yearly: DataFrame, path: str) -> None:
    """Upsert on (product, year), null-safe: matched rows update only the code
    and price; new keys insert the four columns; nothing is deleted."""
    upsert_table(
        yearly,
        path,
        YEARLY_KEY,
        update_columns=["product_code", "price_inr"],
        insert_columns={c: c for c in YEARLY_COLUMNS},
    )


def silver_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_prices(
        raw.price_records(spark, data_dir), clean_products(raw.product_records(spark, data_dir))
    )


def yearly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly prices as a pure transform (equal to the gold table built from
    an empty start, where every key is new)."""
    return latest_price_per_year(silver_prices(spark, data_dir))


def update_prices(bronze: DataFrame, products: DataFrame, workspace: str) -> dict[str, str]:
    """Silver prices and the history replaced as snapshots, then yearly prices
    upserted from the written silver table (read back, so the join runs once)."""
    spark = bronze.sparkSession
    paths = {
        "silver": f"{workspace}/silver/gross_price",
        "history": f"{workspace}/gold/price_history",
        "yearly": f"{workspace}/gold/dim_gross_price",
    }
    overwrite_snapshot(clean_prices(bronze, products), paths["silver"], "add")
    silver = read_table(spark, paths["silver"])
    overwrite_snapshot(price_history(silver), paths["history"], "replace")
    upsert_yearly_prices(latest_price_per_year(silver), paths["yearly"])
    return paths


def run_price_job(spark: SparkSession, data_dir: str, workspace: str) -> dict[str, str]:
    """The price job on price records that have been landed in a table."""
    bronze = f"{workspace}/bronze/gross_price"
    overwrite_snapshot(raw.price_records(spark, data_dir), bronze, "replace")
    products = clean_products(raw.product_records(spark, data_dir))
    return update_prices(read_table(spark, bronze), products, workspace)


def run_price_files(spark: SparkSession, files: str, products: DataFrame, workspace: str) -> dict[str, str]:
    """The price job on landed CSV files (``files`` may hold wildcards): bronze
    is rebuilt from all of them. ``products`` are the silver products."""
    bronze = ingest_csv_snapshot(spark, files, f"{workspace}/bronze/gross_price")
    return update_prices(bronze, products, workspace)


# ---------------------------------------------------------------- queries


def prices_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = run_price_job(spark, data_dir, new_workspace(spark, "prices"))
    return read_table(spark, paths["silver"]).select(*SILVER_PRICE_COLUMNS)


def price_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = run_price_job(spark, data_dir, new_workspace(spark, "prices"))
    return read_table(spark, paths["history"]).select(*HISTORY_COLUMNS)


def prices_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = run_price_job(spark, data_dir, new_workspace(spark, "prices"))
    return read_table(spark, paths["yearly"]).select(*YEARLY_COLUMNS)


# ------------------------------------------ the results stated in SQL (DuckDB)

SILVER_PRICES_SQL = f"""
with products as ({SILVER_PRODUCTS_SQL})
select r.product_id, p.product_code,
       coalesce(
         case when regexp_full_match(m, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') then try_strptime(m, '%Y/%m/%d')::date end,
         case when regexp_full_match(m, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') then try_strptime(m, '%d/%m/%Y')::date end,
         case when regexp_full_match(m, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') then try_strptime(m, '%Y-%m-%d')::date end,
         case when regexp_full_match(m, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') then try_strptime(m, '%d-%m-%Y')::date end
       ) as month,
       case when regexp_full_match(r.gross_price, '-?[0-9]+(\\.[0-9]+)?')
            then abs(cast(r.gross_price as double)) else 0.0 end as gross_price,
       r.read_timestamp, r.file_name, r.file_size
from (select *, month as m from price_records) r
join products p on r.product_id = p.product_id
"""

PRICE_HISTORY_SQL = f"""
select product_id, product_code, month, gross_price from ({SILVER_PRICES_SQL})
"""

YEARLY_PRICES_SQL = f"""
select product_id, product_code, cast(year(month) as varchar) as year, gross_price as price_inr
from ({SILVER_PRICES_SQL})
qualify row_number() over (partition by product_id, year(month)
  order by (gross_price = 0) asc, month desc nulls last, gross_price desc nulls last,
           read_timestamp desc nulls last, file_name asc nulls last) = 1
"""

"""Customers and products: raw catalogue records to silver dimensions.

Each dimension keeps the newest record per id (a repeatable tie-break on the
remaining columns), cleans its text with the business rules and is replaced
as a snapshot on every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marigold.functions import columns as C
from marigold.functions import rules
from marigold.operators.dedup import keep_first
from marigold.session import new_workspace
from marigold.sources import raw
from marigold.sources.tables import overwrite_snapshot, read_table

CUSTOMER_COLUMNS = (
    "customer_id",
    "customer_name",
    "city",
    "read_timestamp",
    "file_name",
    "file_size",
    "customer",
    "market",
    "platform",
    "channel",
)
PRODUCT_COLUMNS = (
    "product_id",
    "product",
    "category",
    "read_timestamp",
    "file_name",
    "file_size",
    "division",
    "variant",
    "product_code",
    "is_valid_product_id",
)


def newest_record(df: DataFrame, key: str, tiebreak: tuple[str, ...]) -> DataFrame:
    """Newest record per id (ids compared as text), then the smallest values
    of ``tiebreak`` columns, nulls last."""
    order = [F.col("read_timestamp").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in tiebreak
    ]
    return keep_first(df, [key], order)


def chosen_city_fixes(fixes: DataFrame) -> DataFrame:
    """One correction per customer: the smallest non-null corrected city.
    Corrections are few per id, so the partial aggregate is tiny."""
    return (
        fixes.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("fixed_city").alias("fixed_city"))
        .where(F.col("fixed_city").isNotNull())
    )


def correct_names_and_cities(df: DataFrame, fixes: DataFrame | None) -> DataFrame:
    """Customer records with their name normalised and their city corrected, or
    taken from the manual correction if missing."""
    df = df.withColumns(
        {"customer_name": C.normalize_name("customer_name"), "city": C.clean_city("city")}
    )
    if fixes is None:
        return df
    fix = chosen_city_fixes(fixes).withColumnRenamed("customer_id", "__fix_id")
    df = df.join(fix, df["customer_id"] == fix["__fix_id"], "left")
    return df.withColumn("city", F.coalesce("city", "fixed_city")).drop("__fix_id", "fixed_city")


def clean_customers(records: DataFrame, fixes: DataFrame | None = None) -> DataFrame:
    """Silver customers: newest record per id, name trimmed and title-cased,
    city corrected and limited to the served cities; a missing city takes
    the customer's manual correction as is; label and constant attributes."""
    df = newest_record(records, "customer_id", ("customer_name", "city", "file_name"))
    df = correct_names_and_cities(df, fixes)
    df = df.withColumn("customer", C.customer_label("customer_name", "city"))
    df = df.withColumns({k: F.lit(v) for k, v in rules.CUSTOMER_CONSTANTS.items()})
    return df.select(*CUSTOMER_COLUMNS)


def clean_products(records: DataFrame) -> DataFrame:
    """Silver products: newest record per id (ids kept as text, so 'X1...' is
    an id of its own), protein spelling fixed, division, pack variant, SHA-256
    name code and an id validity flag. Invalid ids are flagged, not dropped."""
    df = newest_record(records, "product_id", ("product_name", "category", "file_name"))
    df = df.withColumns(
        {
            "product": C.fix_protein("product_name"),
            "category": C.clean_category("category"),
        }
    )
    df = df.withColumns(
        {
            "division": C.map_division("category"),
            "variant": C.extract_variant("product"),
            "product_code": C.hash_code("product"),
            "is_valid_product_id": C.is_digits("product_id"),
        }
    )
    return df.select(*PRODUCT_COLUMNS)


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_customers(raw.customer_records(spark, data_dir), raw.city_fixes(spark, data_dir))


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_products(raw.product_records(spark, data_dir))


# ---------------------------------------------------------------- queries


def customers_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver customers written as a snapshot (schema replaced), read back."""
    path = f"{new_workspace(spark, 'customers')}/silver/customers"
    overwrite_snapshot(silver_customers(spark, data_dir), path, "replace")
    return read_table(spark, path).select(*CUSTOMER_COLUMNS)


def products_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver products written as a snapshot (schema replaced), read back."""
    path = f"{new_workspace(spark, 'products')}/silver/products"
    overwrite_snapshot(silver_products(spark, data_dir), path, "replace")
    return read_table(spark, path).select(*PRODUCT_COLUMNS)


# ------------------------------------------ the results stated in SQL (DuckDB)


def _title_case_sql(expr: str) -> str:
    """DuckDB has no title-case function: lower-case, split on spaces,
    upper-case each first letter, join again."""
    return (
        f"array_to_string(list_transform(string_split(lower({expr}), ' '), "
        f"lambda w: upper(w[1:1]) || w[2:]), ' ')"
    )


SILVER_CUSTOMERS_SQL = f"""
with newest as (
  select * from customer_records
  qualify row_number() over (partition by customer_id
    order by read_timestamp desc nulls last, customer_name asc nulls last, city asc nulls last,
             file_name asc nulls last) = 1
), fixes as (
  select customer_id, min(fixed_city) as fixed_city from city_fixes
  where customer_id is not null group by customer_id having min(fixed_city) is not null
), cleaned as (
  select customer_id,
         {_title_case_sql("trim(customer_name, ' ')")} as customer_name,
         case when c2 in ('Bengaluru', 'Hyderabad', 'New Delhi') then c2 end as city,
         read_timestamp, file_name, file_size
  from (select *, case city when 'Bengaluruu' then 'Bengaluru' when 'Bengalore' then 'Bengaluru'
                            when 'Hyderabadd' then 'Hyderabad' when 'Hyderbad' then 'Hyderabad'
                            when 'NewDelhi' then 'New Delhi' when 'NewDheli' then 'New Delhi'
                            when 'NewDelhee' then 'New Delhi' else city end as c2
        from newest)
), fixed as (
  select c.customer_id, c.customer_name, coalesce(c.city, f.fixed_city) as city,
         c.read_timestamp, c.file_name, c.file_size
  from cleaned c left join fixes f on c.customer_id = f.customer_id
)
select customer_id, customer_name, city, read_timestamp, file_name, file_size,
       concat_ws('-', customer_name, coalesce(city, 'Unknown')) as customer,
       'India' as market, 'Sports Bar' as platform, 'Acquisition' as channel
from fixed
"""

SILVER_PRODUCTS_SQL = f"""
with newest as (
  select * from product_records
  qualify row_number() over (partition by product_id
    order by read_timestamp desc nulls last, product_name asc nulls last, category asc nulls last,
             file_name asc nulls last) = 1
), cleaned as (
  select product_id,
         regexp_replace(product_name, '(?i)protien', 'Protein', 'g') as product,
         regexp_replace({_title_case_sql("category")}, '(?i)protien', 'Protein', 'g') as category,
         read_timestamp, file_name, file_size
  from newest
)
select product_id, product, category, read_timestamp, file_name, file_size,
       case when category in ('Energy Bars', 'Protein Bars') then 'Nutrition Bars'
            when category = 'Granola & Cereals' then 'Breakfast Foods'
            when category = 'Recovery Dairy' then 'Dairy & Recovery'
            when category = 'Healthy Snacks' then 'Healthy Snacks'
            when category = 'Electrolyte Mix' then 'Hydration & Electrolytes'
            else 'Other' end as division,
       regexp_extract(product, '\\(([^)]*)\\)', 1) as variant,
       sha256(product) as product_code,
       regexp_full_match(product_id, '[0-9]+') as is_valid_product_id
from cleaned
"""

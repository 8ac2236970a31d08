"""Orders: raw landed lines to cleaned lines, silver orders and quarantine.

Cleaning drops unusable quantities, flags malformed customer ids, parses the
mixed date layouts and collapses repeated lines. Silver keeps the newest
version of each (order, date, product) line with a valid customer; lines
whose customer id is present but malformed go to a quarantine table kept for
audit. Both tables are upserted with null-safe keys, partitioned by order
date, so a rerun changes nothing and an increment rewrites only its days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marigold.functions import columns as C
from marigold.functions import rules
from marigold.operators.dedup import keep_first
from marigold.operators.layout import cluster_by
from marigold.operators.upsert import newest_wins
from marigold.session import new_workspace
from marigold.sources import raw
from marigold.sources.tables import (
    append_evolving,
    append_if_nonempty,
    read_table,
    table_exists,
    upsert_table,
)
from marigold.streaming.ingest import ingest_landing, read_bronze

CLEAN_COLUMNS = (
    "order_id",
    "order_placement_date",
    "customer_id",
    "product_id",
    "order_qty",
    "promo_code",
    "is_valid_customer",
    "read_timestamp",
    "file_name",
    "file_size",
)
# Lines equal on these (the parsed date and quantity included) are one line.
LINE_COLUMNS = ("order_id", "order_placement_date", "customer_id", "product_id", "order_qty")
SILVER_KEY = ("order_id", "order_placement_date", "product_code")
SILVER_COLUMNS = (
    "order_id",
    "order_placement_date",
    "customer_id",
    "product_code",
    "order_qty",
    "promo_code",
    "read_timestamp",
    "file_name",
    "file_size",
)
# Which version of a line wins: newest read first, then a fixed tie-break.
NEWEST_FIRST = (
    ("read_timestamp", "desc"),
    ("customer_id", "asc"),
    ("order_qty", "asc"),
    ("promo_code", "asc"),
    ("file_name", "asc"),
)
# Silver and quarantine are partitioned by order month (derived from the
# date, which is part of the key, so a key never spans partitions): an
# increment rewrites only the months it touches.
SILVER_PARTITION = "order_month"
WEEK_SLICES = 8
_PLACE = "__place"


def _order(spec: Sequence[tuple[str, str]]) -> list[Column]:
    return [
        F.col(c).desc_nulls_last() if d == "desc" else F.col(c).asc_nulls_last() for c, d in spec
    ]


def _with_promo(df: DataFrame) -> DataFrame:
    # Files landed before promotions existed have no promo_code column.
    return df if "promo_code" in df.columns else df.withColumn("promo_code", F.lit(None).cast("string"))


def parse_order_lines(raw_lines: DataFrame, date_formats: Sequence[tuple[str, str]] = rules.ORDER_DATE_FORMATS) -> DataFrame:
    """Typed order lines: bad quantities dropped, customer ids flagged, dates
    parsed (unparsable dates become null and the line is kept). Columns that
    the files gained later follow unchanged. Repeated lines are not collapsed yet."""
    df = _with_promo(raw_lines)
    return (
        df.where(C.is_positive_finite(C.parse_quantity("order_qty")))
        # Only numbers are left, so their form isn't checked a second time.
        .withColumn("order_qty", F.col("order_qty").try_cast("double"))
        .withColumn("is_valid_customer", C.is_digits("customer_id"))
        .withColumn("order_placement_date", C.parse_order_date("order_placement_date", date_formats))
        .select(*CLEAN_COLUMNS, *[c for c in df.columns if c not in CLEAN_COLUMNS])
    )


def clean_order_lines(raw_lines: DataFrame) -> DataFrame:
    """Cleaned order lines: lines equal on order, parsed date, customer,
    product and quantity collapse to the newest (then smallest promo code and
    file name)."""
    order = _order((("read_timestamp", "desc"), ("promo_code", "asc"), ("file_name", "asc")))
    return keep_first(parse_order_lines(raw_lines), LINE_COLUMNS, order)


def route(lines: DataFrame, valid: bool, *, quarantine_missing: bool = False) -> DataFrame:
    """The silver (valid customer id) or quarantine (present but malformed id)
    branch; lines without a customer id go to neither, unless
    ``quarantine_missing`` sends them to quarantine too. ``product_id``
    becomes ``product_code`` and the flag is dropped."""
    flag = F.col("is_valid_customer")
    if valid:
        keep = flag
    elif quarantine_missing:
        keep = ~F.coalesce(flag, F.lit(False))
    else:
        keep = ~flag
    gained = [c for c in lines.columns if c not in CLEAN_COLUMNS]
    routed = lines.where(keep).withColumnRenamed("product_id", "product_code")
    return routed.select(*SILVER_COLUMNS, *gained)


def newest_versions(lines: DataFrame) -> DataFrame:
    """One row per (order, date, product), nulls matching nulls: the newest
    version, ties broken by customer, quantity, promo code and file name.

    Lines rarely have many versions, so they are shuffled first: sorting them before
    that too, to drop a few early, costs more than it saves."""
    return keep_first(lines.repartition(*SILVER_KEY), SILVER_KEY, _order(NEWEST_FIRST))


def newest_by_date(lines: DataFrame) -> DataFrame:
    """``newest_versions`` with their order month, laid out by order date for a table.

    Lines are dealt out by order week, each week in ``WEEK_SLICES`` by order. Versions of
    a line then meet in one task, in the order in which they are written, so that one
    shuffle serves both. A task holds a few weeks or, in large tables, part of one."""
    week = F.trunc("order_placement_date", "week")
    slices = F.pmod(F.xxhash64("order_id"), F.lit(WEEK_SLICES))
    month = C.month_start("order_placement_date")
    placed = lines.withColumns({SILVER_PARTITION: month, _PLACE: F.hash(week, slices)}).repartition(_PLACE)
    # Month and place follow from date and order, so the key stays the same.
    key = (SILVER_PARTITION, "order_placement_date", "order_id", "product_code", _PLACE)
    return keep_first(placed, key, _order(NEWEST_FIRST)).drop(_PLACE)


def silver_lines(raw_lines: DataFrame) -> DataFrame:
    """Silver orders as a pure transform of bronze.

    Collapsing equal lines first is not needed here: the newest version per
    (order, date, product) under ``NEWEST_FIRST`` is also the newest of its
    group of equal lines, so one shuffle does the work of two."""
    return newest_versions(route(parse_order_lines(raw_lines), True))


def quarantine_lines(raw_lines: DataFrame) -> DataFrame:
    """Quarantined lines as a pure transform of bronze (see ``silver_lines``)."""
    return newest_versions(route(parse_order_lines(raw_lines), False))


def silver_layout(df: DataFrame) -> DataFrame:
    """Silver files clustered by order date, a hot day spread by customer."""
    return cluster_by(df, ["order_placement_date"], spread=["customer_id", "order_id"])


def upsert_lines(source: DataFrame, path: str, *, keep_newest: bool = False, check_unique: bool = True, laid_out: bool = False) -> None:
    """Null-safe upsert of keyed order lines into a month-partitioned table.
    With ``keep_newest`` a matched row is replaced only by a newer version.
    ``check_unique`` may be off for the result of ``newest_versions``."""
    if not laid_out:
        source = source.withColumn(SILVER_PARTITION, C.month_start("order_placement_date"))
    upsert_table(
        source,
        path,
        SILVER_KEY,
        partition_by=SILVER_PARTITION,
        layout=silver_layout,
        source_wins=newest_wins(NEWEST_FIRST) if keep_newest else None,
        check_unique=check_unique,
        laid_out=laid_out,
    )


def upsert_newest(lines: DataFrame, path: str, *, keep_newest: bool = False) -> None:
    """``upsert_lines`` of the newest version of each of ``lines``."""
    upsert_lines(newest_by_date(lines), path, keep_newest=keep_newest, check_unique=False, laid_out=True)


def read_lines(spark: SparkSession, path: str) -> DataFrame | None:
    """A silver or quarantine table in its column order (new columns last)."""
    df = read_table(spark, path)
    if df is None:
        return None
    extra = [c for c in df.columns if c not in SILVER_COLUMNS and c != SILVER_PARTITION]
    return df.select(*SILVER_COLUMNS, *extra)


def update_silver(
    bronze: DataFrame,
    silver_path: str,
    quarantine_path: str,
    *,
    keep_newest: bool = False,
    quarantine_missing: bool = False,
) -> None:
    """Clean bronze rows and upsert them into silver and quarantine.

    The quarantine table is only created once there is a row for it. Each branch
    reads bronze by itself: rows are routed before their dates are parsed, so that
    costs less than holding all parsed rows."""
    lines = parse_order_lines(bronze)
    upsert_newest(route(lines, True), silver_path, keep_newest=keep_newest)
    bad = route(lines, False, quarantine_missing=quarantine_missing)
    if table_exists(bronze.sparkSession, quarantine_path) or not bad.isEmpty():
        upsert_newest(bad, quarantine_path, keep_newest=keep_newest)


def ingest_bronze_orders(spark: SparkSession, data_dir: str, workspace: str) -> DataFrame:
    """Bronze orders: the landed order records appended once through a
    checkpointed file stream, then read back."""
    bronze = f"{workspace}/bronze/orders"
    ingest_landing(
        spark,
        # A pattern, since the table may be one file or a folder of many.
        f"{raw.table_path(data_dir, 'order_records')}*",
        bronze,
        f"{workspace}/_checkpoints/bronze_orders",
        raw.order_records(spark, data_dir).columns,
        fmt="parquet",
        carried_lineage=True,
        path_glob="*.parquet",
    )
    return read_bronze(spark, bronze)


def write_silver(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    ws = new_workspace(spark, "orders-silver")
    bronze = ingest_bronze_orders(spark, data_dir, ws)
    silver, quarantine = f"{ws}/silver/orders", f"{ws}/silver/orders_quarantine"
    update_silver(bronze, silver, quarantine)
    return silver, quarantine


# ---------------------------------------------------------------- queries


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned order lines over all landed order records."""
    return clean_order_lines(raw.order_records(spark, data_dir))


def orders_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver orders after one full run into an empty table, read back."""
    silver, _ = write_silver(spark, data_dir)
    return read_lines(spark, silver)


def orders_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine table after one full run, read back (empty if the run
    quarantined nothing)."""
    _, quarantine = write_silver(spark, data_dir)
    df = read_lines(spark, quarantine)
    if df is None:
        return quarantine_lines(raw.order_records(spark, data_dir)).limit(0)
    return df


def append_flow(bronze: DataFrame, silver_path: str, quarantine_path: str) -> None:
    """Append-only form of the silver job: cleaned valid lines are appended
    to silver (``product_id`` kept, no newest-version step) and malformed ones,
    flag kept, to quarantine when there are any. Reruns append again."""
    lines = clean_order_lines(bronze).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        append_evolving(lines.where(F.col("is_valid_customer")).drop("is_valid_customer"), silver_path)
        append_if_nonempty(lines.where(~F.col("is_valid_customer")), quarantine_path)
    finally:
        lines.unpersist()


def orders_append_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver after one append-only run into an empty table."""
    ws = new_workspace(spark, "orders-append")
    bronze = ingest_bronze_orders(spark, data_dir, ws)
    silver = f"{ws}/silver/orders"
    append_flow(bronze, silver, f"{ws}/silver/orders_quarantine")
    df = read_table(spark, silver)
    cols = [c for c in CLEAN_COLUMNS if c != "is_valid_customer"]
    return df.select(*cols, *[c for c in df.columns if c not in cols])


# ------------------------------------------ the results stated in SQL (DuckDB)
# Independent statements of what the order queries return, over the raw
# tables registered as views under their own names.

PARSED_ORDER_LINES_SQL = r"""
select order_id, order_placement_date, customer_id, product_id, order_qty, promo_code,
       is_valid_customer, read_timestamp, file_name, file_size
from (
  select order_id,
         coalesce(
           case when regexp_full_match(d, '[0-9]{4}/[0-9]{2}/[0-9]{2}') then try_strptime(d, '%Y/%m/%d')::date end,
           case when regexp_full_match(d, '[0-9]{2}-[0-9]{2}-[0-9]{4}') then try_strptime(d, '%d-%m-%Y')::date end,
           case when regexp_full_match(d, '[0-9]{2}/[0-9]{2}/[0-9]{4}') then try_strptime(d, '%d/%m/%Y')::date end,
           case when regexp_full_match(d, '(January|February|March|April|May|June|July|August|September|October|November|December) [0-9]{2}, [0-9]{4}')
                then try_strptime(d, '%B %d, %Y')::date end
         ) as order_placement_date,
         customer_id, product_id, q as order_qty, promo_code,
         regexp_full_match(customer_id, '[0-9]+') as is_valid_customer,
         read_timestamp, file_name, file_size
  from (
    select *,
           regexp_replace(order_placement_date, '^\s*(Mon|Tue|Wed|Thu|Fri|Sat|Sun)[a-z]*\.?,?\s*', '') as d,
           case when regexp_full_match(order_qty, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                then try_cast(regexp_replace(order_qty, '^\s+|\s+$', '', 'g') as double) end as q
    from order_records
  )
  where q is not null and not isnan(q) and q > 0 and q < 'inf'::double
)
"""

CLEAN_ORDERS_SQL = f"""
select * from ({PARSED_ORDER_LINES_SQL})
qualify row_number() over (
  partition by order_id, order_placement_date, customer_id, product_id, order_qty
  order by read_timestamp desc nulls last, promo_code asc nulls last, file_name asc nulls last) = 1
"""


def _newest_versions_sql(valid: bool) -> str:
    flag = "is_valid_customer" if valid else "not is_valid_customer"
    return f"""
select order_id, order_placement_date, customer_id, product_id as product_code, order_qty,
       promo_code, read_timestamp, file_name, file_size
from ({CLEAN_ORDERS_SQL})
where {flag}
qualify row_number() over (
  partition by order_id, order_placement_date, product_id
  order by read_timestamp desc nulls last, customer_id asc nulls last, order_qty asc nulls last,
           promo_code asc nulls last, file_name asc nulls last) = 1
"""


SILVER_ORDERS_SQL = _newest_versions_sql(True)
QUARANTINE_ORDERS_SQL = _newest_versions_sql(False)
APPEND_FLOW_SILVER_SQL = f"""
select order_id, order_placement_date, customer_id, product_id, order_qty, promo_code,
       read_timestamp, file_name, file_size
from ({CLEAN_ORDERS_SQL}) where is_valid_customer
"""

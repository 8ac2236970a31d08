"""Customer history: every version of a name and city, with the time it was valid.

The history is a table of its own. Each run takes newly landed customer records,
closes the versions they end and opens the next ones. Taking records again changes
nothing; files are taken in the order in which they were read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marigold.operators.dedup import keep_first
from marigold.plans.dimensions import SILVER_CUSTOMERS_SQL, correct_names_and_cities
from marigold.session import new_workspace
from marigold.sources import raw
from marigold.sources.tables import read_table, upsert_table

HISTORY_COLUMNS = ("customer_id", "valid_from", "valid_to", "customer_name", "city")
HISTORY_KEY = ("customer_id", "valid_from")


def customer_states(records: DataFrame, fixes: DataFrame | None) -> DataFrame:
    """A customer's cleaned name and city at each time it was read. Of records
    read together the first by name, city and file (as landed, nulls last) counts."""
    known = records.where("customer_id is not null")
    order = [F.col(c).asc_nulls_last() for c in ("customer_name", "city", "file_name")]
    once = keep_first(known, ("customer_id", "read_timestamp"), order)
    states = correct_names_and_cities(once, fixes)
    return states.select("customer_id", F.col("read_timestamp").alias("valid_from"), "customer_name", "city")


def versions(states: DataFrame) -> DataFrame:
    """States that differ from the one before, each valid until the next."""
    by_time = Window.partitionBy("customer_id").orderBy("valid_from")
    state = F.struct("customer_name", "city")
    changed = states.withColumn("__before", F.lag(state).over(by_time)).where(F.col("__before").isNull() | ~F.col("__before").eqNullSafe(state))
    return changed.withColumn("valid_to", F.lead("valid_from").over(by_time)).select(*HISTORY_COLUMNS)


def update_history(records: DataFrame, fixes: DataFrame | None, path: str) -> None:
    """Take newly landed records into the history at ``path``. Only customers with
    new records are looked at."""
    states = customer_states(records, fixes)
    table = read_table(records.sparkSession, path)
    if table is not None:
        stored = table.select(*states.columns)
        new = states.join(stored, list(HISTORY_KEY), "left_anti")
        states = new.unionByName(stored.join(states.select("customer_id").distinct(), "customer_id", "left_semi"))
    upsert_table(versions(states), path, HISTORY_KEY)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history after the opening extract and then all later files."""
    records, fixes = raw.customer_records(spark, data_dir), raw.city_fixes(spark, data_dir)
    path = f"{new_workspace(spark, 'history')}/silver/customer_history"
    opening = F.col("read_timestamp") == F.lit(records.agg(F.min("read_timestamp")).first()[0])
    update_history(records.where(opening), fixes, path)
    update_history(records.where(~opening), fixes, path)
    return read_table(spark, path).select(*HISTORY_COLUMNS)


# ------------------------------------------- the result stated in SQL (DuckDB)

#: Cleaned like silver customers, but one row per id and time instead of per id.
CUSTOMER_STATES_SQL = SILVER_CUSTOMERS_SQL.replace("partition by customer_id", "partition by customer_id, read_timestamp")
CUSTOMER_HISTORY_SQL = f"""
select customer_id, read_timestamp as valid_from,
       lead(read_timestamp) over (partition by customer_id order by read_timestamp) as valid_to,
       customer_name, city
from (
  select *, lag(customer_name) over w as name_before, lag(city) over w as city_before, row_number() over w as nth
  from ({CUSTOMER_STATES_SQL}) where customer_id is not null
  window w as (partition by customer_id order by read_timestamp)
)
where nth = 1 or customer_name is distinct from name_before or city is distinct from city_before
"""

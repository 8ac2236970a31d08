"""Properties over generated rows: merges are idempotent, silver does not
depend on partitioning or row order, and routing loses no row.
Generated values are made up for the tests."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marigold.operators.upsert import merge_rows
from marigold.plans import orders

ORDER_SCHEMA = (
    "order_id string, order_placement_date string, customer_id string, product_id string, "
    "order_qty string, promo_code string, read_timestamp timestamp, file_name string, file_size bigint"
)

order_rows = st.lists(
    st.tuples(
        st.sampled_from(["ORD1", "ORD2", None]),
        st.sampled_from(["2025/07/01", "01-07-2025", "Tue. 02/07/2025", "TBD", None]),
        st.sampled_from(["1", "2", "X", "", None]),
        st.sampled_from(["10", "20", None]),
        st.sampled_from(["1", "2", "2.0", "0", "-1", "abc", None]),
        st.sampled_from(["P", None]),
        st.sampled_from([dt.datetime(2025, 7, d) for d in (2, 3, 4)]),
        st.sampled_from(["a.csv", "b.csv"]),
        st.just(10),
    ),
    max_size=25,
)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def as_set(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


@SETTINGS
@given(rows=order_rows)
def test_silver_ignores_partitioning_and_order(spark, rows):
    df = spark.createDataFrame(rows, ORDER_SCHEMA)
    base = as_set(orders.silver_lines(df))
    shuffled = df.repartition(3).orderBy(F.rand(seed=7))
    assert as_set(orders.silver_lines(shuffled)) == base


@SETTINGS
@given(rows=order_rows)
def test_routing_accounts_for_every_cleaned_line(spark, rows):
    lines = orders.parse_order_lines(spark.createDataFrame(rows, ORDER_SCHEMA))
    valid = orders.route(lines, True).count()
    bad = orders.route(lines, False).count()
    missing = lines.where(F.col("customer_id").isNull()).count()
    assert valid + bad + missing == lines.count()


@SETTINGS
@given(
    target=st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 9)), max_size=6, unique_by=lambda t: t[0]),
    source=st.lists(st.tuples(st.sampled_from(["a", "c", None]), st.one_of(st.none(), st.integers(0, 9))), max_size=6, unique_by=lambda t: t[0]),
)
def test_merge_twice_equals_once(spark, target, source):
    t = spark.createDataFrame(target, "k string, v int")
    s = spark.createDataFrame(source, "k string, v int")
    once = merge_rows(t, s, ["k"])
    twice = merge_rows(once, s, ["k"])
    assert as_set(once) == as_set(twice)
    assert once.count() == len({k for k, _ in target} | {k for k, _ in source})

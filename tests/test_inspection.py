"""Queries whose result is not stated by SQL: approximate statistics, samples,
probes, load modes and publishing, checked against brute-force versions."""

import os

import pytest
from pyspark.sql import functions as F

from marigold.functions import columns as C
from marigold.plans import loading, marts, orders, prices, reports
from marigold.sources import raw

FOLDERS = ("sf0.01", "odd")


@pytest.fixture(params=FOLDERS)
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_approx_distinct_customers_within_five_percent(spark, data_dir):
    got = reports.approx_distinct_customers_by_month(spark, data_dir)
    cleaned = orders.clean_orders(spark, data_dir).where(F.col("order_placement_date").isNotNull())
    exact = cleaned.groupBy(C.month_start("order_placement_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines_exact"), F.count_distinct("customer_id").alias("exact")
    )
    rows = got.join(exact, "month", "full").collect()
    assert rows
    for r in rows:
        assert r.lines == r.lines_exact
        assert abs(r.approx_customers - r.exact) <= 0.05 * r.exact


def test_approx_quantiles_within_rank_error(spark, data_dir):
    got = {r.product_code: r for r in reports.approx_quantity_quantiles(spark, data_dir).collect()}
    silver = orders.silver_lines(raw.order_records(spark, data_dir)).where(F.col("product_code").isNotNull())
    values = {}
    for r in silver.select("product_code", "order_qty").collect():
        values.setdefault(r.product_code, []).append(r.order_qty)
    assert set(got) == set(values)
    for code, qs in values.items():
        qs.sort()
        n = len(qs)
        slack = max(1, int(0.01 * n))
        row = got[code]
        assert row.lines == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            lo = max(1, int(q * n) - slack)
            hi = min(n, int(q * n) + slack + 1)
            assert v in qs[lo - 1 : hi], (code, q, v)


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def test_price_join_probe_matches_brute_force(spark, data_dir):
    for key in ("product_id", "product_code"):
        got = [tuple(r) for r in marts.price_join_probe(spark, data_dir, key).collect()]
        silver = orders.silver_lines(raw.order_records(spark, data_dir)).collect()
        first = sorted(
            silver,
            key=lambda r: (
                r.order_id is None, r.order_id or "",
                r.product_code is None, r.product_code or "",
                r.order_placement_date is None, r.order_placement_date or "",
            ),
        )[:10]
        yearly = prices.yearly_prices(spark, data_dir).collect()
        want = []
        for line in first:
            year = str(line.order_placement_date.year) if line.order_placement_date else None
            hits = [
                p for p in yearly
                if p[key] is not None and p[key] == line.product_code and p.year is not None and p.year == year
            ]
            if hits:
                want += [(line.order_id, line.product_code, year, p[key], p.year, p.price_inr) for p in hits]
            else:
                want.append((line.order_id, line.product_code, year, None, None, None))
        assert sorted(got, key=_key) == sorted(want, key=_key)


def test_preview_rows_are_fact_rows(spark, data_dir):
    fact = marts.revenue_fact_frame(spark, data_dir)
    for n in (10, 3):
        sample = marts.preview_rows(spark, data_dir, n)
        assert sample.count() == min(n, fact.count())
        assert sample.exceptAll(fact).count() == 0


def test_reload_modes_follow_the_rules(spark, data_dir):
    out = [tuple(r) for r in loading.reload_modes(spark, data_dir).orderBy("step").collect()]
    records = raw.order_records(spark, data_dir)
    staged = raw.staged_files(spark, data_dir).where(
        (F.col("dataset") == "orders") & F.col("file_path").endswith(".csv")
    )
    names = {r.file_path.rsplit("/", 1)[-1] for r in staged.collect()}
    counts = {r.file_name: r.n for r in records.groupBy("file_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    paths_per_name = {}
    for r in staged.collect():
        paths_per_name.setdefault(r.file_path.rsplit("/", 1)[-1], 0)
        paths_per_name[r.file_path.rsplit("/", 1)[-1]] += 1
    files = sum(paths_per_name[n] for n in names if n in counts)
    rows = sum(counts[n] * paths_per_name[n] for n in names if n in counts)
    assert out == [(1, "full", files, rows), (2, "normal", 0, rows), (3, "force", files, 2 * rows), (4, "normal", 0, 2 * rows)]


def test_publish_marts_counts(spark, data_dir):
    got = {r.object: (r.kind, r.row_count) for r in marts.publish_marts(spark, data_dir).collect()}
    silver = orders.silver_lines(raw.order_records(spark, data_dir)).count()
    assert got["raw.orders"] == ("table", silver)
    assert got["staging.stg_orders"] == ("view", silver)
    assert got["marts.fact_orders"] == ("table", silver)
    assert got["raw.pricing"][1] == prices.yearly_prices(spark, data_dir).count()
    assert len(got) == 11
    assert got["marts.dim_customers"][1] == got["raw.customers"][1]

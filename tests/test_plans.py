"""Physical plans: no Python evaluation, no cartesian products, windows only
over a key (or over an already limited top-k), and pruned, filtered scans."""

import contextlib
import io
import os
import re

import pytest

from marigold.plans import marts, orders, reports
from marigold.sources import raw


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


QUERIES = {
    "revenue_fact": marts.revenue_fact_frame,
    "quality_report": marts.quality_report,
    "customer_activity": reports.customer_activity,
    "revenue_by_city_month": reports.revenue_by_city_month,
    "order_line_versions": reports.order_line_versions,
    "top_customers_by_revenue": reports.top_customers_by_revenue,
    "late_dimension_members": reports.late_dimension_members,
    "approx_quantity_quantiles": reports.approx_quantity_quantiles,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_shape(spark, data_root, name):
    text = plan_text(QUERIES[name](spark, os.path.join(data_root, "sf0.01")))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in text, banned
    # A window whose spec starts with an ordering has no partition key and
    # runs in one task; that is only allowed over the k rows of a top-k.
    firsts = re.findall(r"windowspecdefinition\(([^,]+),", text)
    unpartitioned = [f for f in firsts if " ASC" in f or " DESC" in f]
    if unpartitioned:
        assert "TakeOrderedAndProject" in text, unpartitioned


def test_window_check_sees_both_kinds(spark, data_root):
    text = plan_text(reports.top_customers_by_revenue(spark, os.path.join(data_root, "sf0.01")))
    firsts = re.findall(r"windowspecdefinition\(([^,]+),", text)
    assert any(" DESC" in f for f in firsts)
    assert any(" ASC" not in f and " DESC" not in f for f in firsts)


def test_silver_reads_only_needed_columns(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    lines = orders.silver_lines(raw.order_records(spark, data_dir)).select("order_id", "order_qty")
    text = plan_text(lines)
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert "file_size" not in schema
    assert "PushedFilters: [IsNotNull(customer_id)]" in text

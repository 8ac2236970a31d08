"""Column rules on small hand-made rows, including awkward values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marigold.functions import columns as C
from marigold.functions import rules


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_order_dates(spark):
    good = ["Tuesday, July 01, 2025", "Tue. 01-07-2025", "2025/07/01", "01/07/2025", "Tue, 01/07/2025"]
    assert one_col(spark, good, C.parse_order_date) == [dt.date(2025, 7, 1)] * len(good)
    bad = [
        "2025-07-01",  # ISO is not an order layout
        "July 1, 2025",  # unpadded day
        "Jul 01, 2025",  # abbreviated month
        "tuesday, July 01, 2025",  # lower-case weekday is not stripped
        "31/02/2025",  # no such day
        " 2025/07/01",
        "2025/07/01 ",
        "1/7/2025",
        "12025/07/01",
        "+2025/07/01",
        "-2025/07/01",
        "JULY 01, 2025",
        "july 01, 2025",
        "2025/07/01\n",
        "TBD",
        None,
    ]
    assert one_col(spark, bad, C.parse_order_date) == [None] * len(bad)


def test_dates_that_differ_between_formats(spark):
    text = ["2025-07-01", "Tue, 2025-07-01", "2025-02-31", "2025/07/01", "01-07-2025", "July 01, 2025", "TBD", None]
    plain = rules.ORDER_DATE_FORMATS
    wider = (*plain, ("yyyy-MM-dd", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"))
    gained = [True, True, False, False, False, False, False, False]
    assert one_col(spark, text, lambda c: C.order_date_differs(c, plain, wider)) == gained
    assert one_col(spark, text, lambda c: C.order_date_differs(c, wider, plain)) == gained
    assert not any(one_col(spark, text, lambda c: C.order_date_differs(c, plain, plain)))
    other = (("MM-dd-yyyy", plain[1][1]), *plain)
    assert one_col(spark, text, lambda c: C.order_date_differs(c, plain, other)) == [False] * 4 + [True] + [False] * 3


def test_price_months(spark):
    vals = ["2025-07-15", "2025/07/15", "15/07/2025", "15-07-2025", "n/a", "2024/13/01", "Mar 2024", "20240301", None]
    got = one_col(spark, vals, C.parse_price_month)
    assert got[:4] == [dt.date(2025, 7, 15)] * 4
    assert got[4:] == [None] * 5


def test_prices_sanitised(spark):
    vals = ["84", "-84", "84.50", "unknown", "+5", ".5", "1e3", "1,200", None, "", "84."]
    assert one_col(spark, vals, C.sanitize_price) == [84.0, 84.0, 84.5] + [0.0] * 8


def test_quantities(spark):
    vals = ["2", "2.0", " 3", "3\t", "1e2", "2.5", "+4", "0", "-1", "abc", "NaN", None, "", "NULL",
            "Infinity", "1e999", "1d", "0x10", "0.0", "-0"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    q = C.parse_quantity("v")
    kept = [r[0] for r in df.select(F.when(C.is_positive_finite(q), q)).collect()]
    assert kept == [2.0, 2.0, 3.0, 3.0, 100.0, 2.5, 4.0] + [None] * 13


def test_numeric_flag(spark):
    vals = ["007", "1004211", "ABC1", " 1004211", "1004211.0", "", "C-10042", None, "12\n"]
    assert one_col(spark, vals, C.is_digits) == [True, True, False, False, False, False, False, None, False]


def test_names(spark):
    vals = ["  o'neil mc-DONALD ", "\tabc DEF", "a  b", "ÉCOLE du SPORT", None, ""]
    assert one_col(spark, vals, C.normalize_name) == [
        "O'neil Mc-donald",
        "\tabc Def",
        "A  B",
        "École Du Sport",
        None,
        "",
    ]


def test_cities(spark):
    vals = ["Bengalore", "bengaluru", "Mumbai", "NewDheli", "Hyderabad", "Hyderabad ", None]
    assert one_col(spark, vals, C.clean_city) == ["Bengaluru", None, None, "New Delhi", "Hyderabad", None, None]


def test_customer_label(spark):
    df = spark.createDataFrame([("Acme", None), (None, "Hyderabad"), ("", "Pune")], "n string, c string")
    got = [r[0] for r in df.select(C.customer_label("n", "c")).collect()]
    assert got == ["Acme-Unknown", "Hyderabad", "-Pune"]


def test_category_and_division(spark):
    df = spark.createDataFrame(
        [("protien bars",), ("RECOVERY DAIRY",), ("energy bars ",), ("misc",), (None,), ("granola & cereals",)],
        "c string",
    )
    rows = df.select(C.clean_category("c").alias("c")).select("c", C.map_division("c")).collect()
    assert [tuple(r) for r in rows] == [
        ("Protein Bars", "Nutrition Bars"),
        ("Recovery Dairy", "Dairy & Recovery"),
        ("Energy Bars ", "Other"),
        ("Misc", "Other"),
        (None, "Other"),
        ("Granola & Cereals", "Breakfast Foods"),
    ]


def test_variant(spark):
    vals = ["Bar (60g) (x2)", "Bar", None, "Bar (60g", "Bar (a (b) c)"]
    assert one_col(spark, vals, C.extract_variant) == ["60g", "", None, "", "a (b"]


def test_protein_fix_keeps_the_rest(spark):
    vals = ["Nitor PROTIEN bar ", "protien Mix", None]
    assert one_col(spark, vals, C.fix_protein) == ["Nitor Protein bar ", "Protein Mix", None]


def test_hash_code(spark):
    import hashlib

    vals = ["Nitor Protein Bar (40g)", None]
    want = [hashlib.sha256(vals[0].encode("utf-8")).hexdigest(), None]
    assert one_col(spark, vals, C.hash_code) == want


def test_line_id(spark):
    df = spark.createDataFrame([("ORD1", "10"), ("ORD1", None), (None, "10")], "o string, p string")
    assert [r[0] for r in df.select(C.line_id("o", "p")).collect()] == ["ORD1-10", None, None]


@pytest.mark.parametrize(
    "ts,day,want",
    [
        ("2025-07-09 00:00:00", "2025-07-01", 8),
        ("2025-06-30 12:00:00", "2025-07-01", -1),
    ],
)
def test_delay_in_days(spark, ts, day, want):
    df = spark.createDataFrame([(ts, day)], "t string, d string").select(
        F.to_timestamp("t").alias("t"), F.to_date("d").alias("d")
    )
    micros = df.select(C.days_between_midnight("t", "d")).first()[0]
    assert micros // 86_400_000_000 == want

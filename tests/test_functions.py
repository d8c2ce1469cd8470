"""Edge cases of the column functions: JSON parts, rates, money, durations."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from viewfunnel.functions import formatting as fmt
from viewfunnel.functions.json_parts import json_parts
from viewfunnel.functions.segments import segment_flags

JSON_CASES = [
    ('{"parts": 2}', 2.0),
    ('{"parts": "3"}', 3.0),
    ('{"parts": 1.5}', 1.5),
    ('{"parts": "4 sms"}', 4.0),
    ('{"parts": "  8x"}', 8.0),
    ('{"parts": "abc"}', 0.0),
    ('{"parts": null}', 0.0),
    ('{"parts": true}', 0.0),
    ('{"parts": [1]}', 0.0),
    ('{"parts": {"a": 1}}', 0.0),
    ('{"other": 1}', 0.0),
    ("{'parts': 5}", 0.0),
    ('{"parts": 6} x', 0.0),
    ('{"parts":1,"parts":7}', 7.0),
    ('{"parts": 2},{"parts": 3}', 0.0),
    ('[1, 2]', 0.0),
    ('not json', 0.0),
    ('', 0.0),
    ('   ', 0.0),
    (None, 0.0),
    ('{"parts": NaN}', 0.0),
    ('{"parts": 3, "meta": "' + "y" * 5000 + '"}', 3.0),
]


def test_json_parts(spark):
    df = spark.createDataFrame([(t,) for t, _ in JSON_CASES], "t string")
    got = [r.v for r in df.select(json_parts(F.col("t")).alias("v")).collect()]
    assert got == [want for _, want in JSON_CASES]


@pytest.mark.parametrize(
    "num,den,zero,want",
    [(23, 160, "0%", "14.38%"), (2, 4, "0%", "50.00%"), (1, 8, "0.00%", "12.50%"), (0, 3, "0.00%", "0.00%"),
     (5, 0, "0%", "0%"), (5, 0, "0.00%", "0.00%"), (1, 3, "0%", "33.33%"), (2, 3, "0%", "66.67%"),
     (1, 1, "0%", "100.00%"), (3, 2, "0%", "150.00%"), (1, 200000, "0%", "0.00%"), (1, 20000, "0%", "0.01%")],
)
def test_percent_text(spark, num, den, zero, want):
    df = spark.createDataFrame([(num, den)], "n bigint, d bigint")
    assert df.select(fmt.percent_text(F.col("n"), F.col("d"), zero)).first()[0] == want


@pytest.mark.parametrize(
    "money,payers,text,avg",
    [("350.50", 4, "350.50", "87.63"), ("200.00", 1, "200.00", "200.00"), ("0.00", 0, "0.00", "0"),
     ("25.00", 3, "25.00", "8.33"), ("0.05", 2, "0.05", "0.03"), ("1234567.89", 7, "1234567.89", "176366.84")],
)
def test_money_and_average(spark, money, payers, text, avg):
    df = spark.createDataFrame([(Decimal(money), payers)], "m decimal(22,2), p bigint")
    row = df.select(fmt.money_text(F.col("m")), fmt.average_payment_text(F.col("m"), F.col("p"))).first()
    assert tuple(row) == (text, avg)


@pytest.mark.parametrize(
    "seconds,want",
    [("0", "00:00:00"), ("50.5", "00:00:50.5"), ("50.3333", "00:00:50.3333"), ("90000", "25:00:00"),
     ("4000000", "838:59:59"), ("3020399", "838:59:59"), ("59.9999", "00:00:59.9999"), ("3600.25", "01:00:00.25"),
     (None, "0s")],
)
def test_engagement_text(spark, seconds, want):
    value = Decimal(seconds) if seconds is not None else None
    df = spark.createDataFrame([(value,)], "s decimal(18,4)")
    assert df.select(fmt.engagement_text(F.col("s"))).first()[0] == want


@pytest.mark.parametrize("seconds,want", [(None, "00:00:00"), (0, "00:00:00"), (3720, "01:02:00"), (86399, "23:59:59")])
def test_total_engagement_text(spark, seconds, want):
    df = spark.createDataFrame([(seconds,)], "s bigint")
    assert df.select(fmt.total_engagement_text(F.col("s"))).first()[0] == want


def test_rounded_ratio_half_up(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (100001, 20000), (0, 5)], "n bigint, d bigint")
    got = [r[0] for r in df.select(fmt.rounded_ratio(F.col("n"), F.col("d"), 4)).collect()]
    assert got == [Decimal("0.1250"), Decimal("0.3333"), Decimal("0.6667"), Decimal("5.0001"), Decimal("0.0000")]


def test_segment_flags_are_exact_and_never_null(spark):
    # Made-up participants: padded and lower-case statuses must not count.
    rows = [
        ("t", 1, "", None, None, "PAID", "ACTIVE", None, None, None, None, None, None),
        ("t", 2, None, None, None, "paid", "active", None, None, None, None, None, ""),
        ("t", 3, None, None, "0701", "PAID ", "ACTIVE", None, None, 1, Decimal("1.00"), 5, "0"),
        ("t", 4, None, None, None, None, None, "x", None, 2, None, None, " 7"),
    ]
    schema = (
        "tenant string, id bigint, name string, email string, telephone string, status string, custom_text4 string,"
        " report_download_email string, sms_parts int, coupon_send int, amount decimal(12,2), time_spent int,"
        " points_scored string"
    )
    df = spark.createDataFrame(rows, schema)
    flags = df.select("id", *[v.alias(k) for k, v in segment_flags().items()]).orderBy("id").collect()
    assert all(v is not None for r in flags for v in r)
    assert [r.is_lead for r in flags] == [True, False, True, False]
    assert [r.is_paid for r in flags] == [True, False, False, False]
    assert [r.is_recurring for r in flags] == [False, False, True, False]
    assert [r.has_sms for r in flags] == [False, False, False, True]
    assert [r.has_coupon for r in flags] == [False, False, True, False]
    assert [r.has_score for r in flags] == [False, False, True, True]

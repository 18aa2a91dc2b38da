"""Dates in free text: every written form for many days, and texts whose reading is easy to get wrong."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from notice_lake.functions.dates import label_status, normalize_date, split_period

D = dt.date

# How a day may be written, with the place of its parts.
FORMS = ["{y}-{m}-{d}", "{y}.{m:02}.{d:02}", "{y}/{m}/{d:02}", "{y}{m:02}{d:02}", "{y}{m:02}{d:02}0945", "{s:02}.{m:02}.{d:02}", "{y}년 {m}월 {d}일",
         "{y}년{m:02}월{d:02}일", "등록 {y}.{m}.{d} (월)", "{y}-{m:02}-{d:02} ~ 2031-01-01", "1999.1.1, {y}.{m}.{d} ~ 2031.1.1"]

ODD = [
    (None, None), ("", None), (" \t ", None), ("추후 공지", None), ("2025-04-31", None), ("2025.00.10", None), ("20250101093000", None),
    ("2025. 7. 4.", None), ("17/11/2025", D(2017, 11, 20)), ("00.02.29", D(2000, 2, 29)), ("2100-02-29", D(2000, 2, 29)),
]


def _written():
    rng = random.Random(4)
    for form in FORMS:
        for _ in range(20):
            day = D(2001, 1, 1) + dt.timedelta(days=rng.randrange(9000))
            yield form.format(y=day.year, s=day.year % 100, m=day.month, d=day.day), day


CASES = [*_written(), *ODD]


def test_normalize_date(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "i int, t string")
    got = {r.i: r.d for r in df.select("i", normalize_date(F.col("t")).alias("d")).collect()}
    for i, (text, want) in enumerate(CASES):
        assert got[i] == want, text


@pytest.mark.parametrize(
    "text,start,end",
    [
        ("2026-04-01 ~ 2026-04-30", D(2026, 4, 1), D(2026, 4, 30)),
        ("~ 2026-04-30", D(2026, 4, 30), D(2026, 4, 30)),
        ("2026-04-01", D(2026, 4, 1), None),
        ("2026-04-01 ~ 2026-04-10 ~ 2026-04-30", D(2026, 4, 1), None),
        ("상시 접수", None, None),
    ],
)
def test_split_period(spark, text, start, end):
    s, e = split_period(F.col("t"))
    row = spark.createDataFrame([(text,)], "t string").select(s.alias("s"), e.alias("e")).first()
    assert (row.s, row.e) == (start, end)


def test_label_status_boundary(spark):
    today = D(2026, 5, 1)
    rows = [(D(2026, 5, 1),), (D(2026, 4, 30),), (None,), (D(2026, 6, 1),)]
    df = spark.createDataFrame(rows, "d date").withColumn("today", F.lit(today))
    got = [r.s for r in df.select(label_status(F.col("d"), F.col("today")).alias("s")).collect()]
    assert got == ["ongoing", "closed", "ongoing", "ongoing"]

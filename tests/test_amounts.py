from pyspark.sql import functions as F

from notice_lake.functions.amounts import amount_ok, first_number, won


def test_won_and_ok(spark):
    cases = [
        ("0", 0, True),
        ("1.9", 1, True),
        ("-1.9", -1, True),
        (" 1500000 ", 1500000, True),
        (".5", 0, True),
        ("", None, True),
        ("   ", None, True),
        (None, None, True),
        ("1,000", None, False),
        ("미정", None, False),
        ("1d", None, False),
        ("1_000", None, False),
        ("12345678901234567890.5", None, True),
    ]
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(cases)], "i int, t string")
    got = {r.i: (r.w, r.ok) for r in df.select("i", won(F.col("t")).alias("w"), amount_ok(F.col("t")).alias("ok")).collect()}
    for i, (text, w, ok) in enumerate(cases):
        assert got[i] == (w, ok), text


def test_first_number(spark):
    cases = [("최대 5억원", 5), ("2026년 100억", 2026), ("1,500만원", 1500), ("미정", None), (",,", None), (None, None)]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "i int, t string")
    got = {r.i: r.b for r in df.select("i", first_number(F.col("t")).alias("b")).collect()}
    assert [got[i] for i in range(len(cases))] == [b for _, b in cases]

from pyspark.sql import functions as F

from notice_lake.operators.chains import chain_limits, kept_pages

STATS = "run_id string, feed string, bid_type string, window_start date, page_no int, outcome string, total_count long, message string, cap int"


def _kept(spark, rows):
    stats = spark.createDataFrame(rows, STATS)
    kept = kept_pages(stats, chain_limits(stats))
    return sorted((r.run_id, r.page_no) for r in kept.collect())


def test_total_reached_stops_chain(spark):
    rows = [("a", "tender", "용역", None, p, "ok", 250, None, None) for p in (1, 2, 3, 4)]
    assert _kept(spark, rows) == [("a", 1), ("a", 2), ("a", 3)]


def test_failure_and_gap_end_chain(spark):
    rows = [
        ("a", "tender", "용역", None, 1, "ok", 1000, None, None),
        ("a", "tender", "용역", None, 2, "http_error", None, "HTTP 500", None),
        ("a", "tender", "용역", None, 3, "ok", 1000, None, None),
        ("b", "tender", "물품", None, 1, "ok", 1000, None, None),
        ("b", "tender", "물품", None, 3, "ok", 1000, None, None),
        ("c", "tender", "공사", None, 2, "ok", 1000, None, None),
    ]
    assert _kept(spark, rows) == [("a", 1), ("b", 1)]


def test_empty_page_rules(spark):
    rows = [
        ("p", "tender", "용역", None, 1, "empty", 300, None, None),
        ("p", "tender", "용역", None, 2, "ok", 300, None, None),
        ("s", "startup", None, None, 1, "ok", 300, None, 50),
        ("s", "startup", None, None, 2, "empty", 300, None, 50),
        ("s", "startup", None, None, 3, "ok", 300, None, 50),
    ]
    # Procurement keeps an empty page and walks on; other feeds end at it.
    assert _kept(spark, rows) == [("p", 1), ("p", 2), ("s", 1)]


def test_cap_and_null_chain_keys(spark):
    rows = [("s", "program", None, None, p, "ok", 10000, None, 2) for p in (1, 2, 3)]
    assert _kept(spark, rows) == [("s", 1), ("s", 2)]


def test_failure_message(spark):
    rows = [
        ("a", "award", "용역", None, 1, "ok", 1000, None, None),
        ("a", "award", "용역", None, 2, "api_error", None, "SERVICE ERROR", None),
        ("b", "award", "물품", None, 2, "ok", 1000, None, None),
    ]
    stats = spark.createDataFrame(rows, STATS)
    got = {r.run_id: (r.fail_at, r.fail_message) for r in chain_limits(stats).collect()}
    assert got == {"a": (2, "SERVICE ERROR"), "b": (1, "missing page")}

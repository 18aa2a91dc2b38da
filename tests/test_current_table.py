"""The current table's views: latest tenders, expired notices, winners; and the check of board configurations."""

import datetime as dt

from builders import RUNS, run
from notice_lake.operators.awards import winners_by_org
from notice_lake.operators.tenders import current_tenders

MERGED = ("source string, bid_no string, title string, organization string, start_date date, end_date date, status string, url string, "
          "budget long, category string, run_id string, updated_at timestamp, change string")


def notice(bid_no, source="나라장터", end=None, status="ongoing", hour=0):
    return (source, bid_no, f"title of {bid_no}", "o", None, end, status, "u", None, "", "r", dt.datetime(2026, 5, 1, hour), "kept")


def test_latest_version_of_each_tender(spark):
    keys = ["용역-A-9", "용역-A-10", "용역-A", "용역-A-x", "물품-A-01", "공사-B-2", "공사-B-00", "공사-C", "공사-C-", "낙찰-용역-A-99", "용역--7",
            "용역-D-99999999999999999999999999999999999999999", "용역-D-100000000000000000000000000000000000000000"]
    rows = [notice(k) for k in keys] + [notice("물품-A-1", hour=5), notice("용역-A-11", source="기업마당")]
    got = {(r.bid_type, r.tender_no): (r.bid_no, r.replaced) for r in current_tenders(spark.createDataFrame(rows, MERGED)).collect()}
    assert got == {
        ("용역", "A"): ("용역-A-10", ["용역-A", "용역-A-9", "용역-A-x"]), ("물품", "A"): ("물품-A-1", ["물품-A-01"]),
        ("공사", "B"): ("공사-B-2", ["공사-B-00"]), ("공사", "C"): ("공사-C-", ["공사-C"]), ("용역", "D"): (keys[-1], [keys[-2]])}


def test_winners_of_each_organization(spark):
    runs = spark.createDataFrame([run("old", "award", as_of=dt.datetime(2026, 1, 1)), run("new", "award", as_of=dt.datetime(2026, 2, 1))], RUNS)
    first, second = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    rows = [("old", "1", "o", first, 5, {"winner_bizno": "x", "winner_name": "before"}), ("new", "1", "o", None, 10, {"winner_bizno": "x", "winner_name": "early"}),
            ("new", "2", "o", second, None, {"winner_bizno": "x"}), ("new", "3", "o", first, 0, {"winner_bizno": "x", "winner_name": "late"}),
            ("new", "4", "o", first, 7, None), ("new", "5", "", first, None, {"winner_bizno": "x"}), ("new", "6", None, first, 3, {"winner_bizno": "y"})]
    awards = spark.createDataFrame([(r, "나라장터", *rest) for r, *rest in rows], "run_id string, source string, bid_no string, organization string, start_date date, budget long, extra map<string,string>")
    got = {tuple(r) for r in winners_by_org(awards, runs).collect()}
    assert got == {("o", "x", "late", 3, 10, 0.75), ("", "x", None, 1, None, 1.0), (None, "y", None, 1, 3, 1.0)}

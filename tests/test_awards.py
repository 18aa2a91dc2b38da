import datetime as dt

from notice_lake.operators.awards import award_price_ratio

NOTICES = "run_id string, source string, bid_no string, budget long, extra map<string,string>"


def test_award_ratio_uses_the_latest_rows(spark):
    runs = spark.createDataFrame([("old", dt.datetime(2026, 1, 1)), ("new", dt.datetime(2026, 2, 1))], "run_id string, as_of timestamp_ntz")
    works = {"est_price": "200", "bid_type": "공사", "award_method": "lowest"}
    tenders = spark.createDataFrame(
        [("old", "t", "A", None, works | {"est_price": "999"}), ("new", "t", "A", None, works), ("new", "t", "B", None, works),
         ("new", "t", "C", None, {"est_price": "0"}), ("new", "t", "D", None, {"est_price": "10"})], NOTICES)
    awards = spark.createDataFrame(
        [("new", "w", "낙찰-A", 100, {"participant_count": "4"}), ("old", "w", "낙찰-A", 1, {}), ("new", "w", "낙찰-B", 0, {"participant_count": "many"}),
         ("new", "w", "낙찰-C", 5, {}), ("new", "w", "낙찰-D", 5, {}), ("new", "w", "낙찰-E", 5, {}), ("new", "w", "D", 7, {})], NOTICES)
    got = {tuple(r) for r in award_price_ratio(tenders, awards, runs).collect()}
    assert got == {("공사", "lowest", 2, 0.25, 4.0), ("", "", 1, 0.5, None)}

"""JSON pages are valid as a whole or not at all; boards of one page are complete with it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from notice_lake.operators.boards import cut_board_chains
from notice_lake.sources.json_parse import parse_json_page
from notice_lake.schemas import PAGE_KEY
from notice_lake.sources.pages import META, latest_copies, parse_json_pages, without_older_copies

BODIES = {
    '{"jsonArray": [{"pblancId": "1", "totCnt": 1}]}': (True, 1),
    '{"jsonArray": [{"pblancId": "1"}]} <!-- cached -->': (False, None),
    '{"jsonArray": []}{"jsonArray": []}': (False, None),
    '{"jsonArray": []}]': (False, None),
    '{"jsonArray": [': (False, None),
    '[{"pblancId": "1"}]': (True, 0),
    "": (False, None),
}


def test_json_bodies(spark):
    rows = [("r", "program", "program", None, None, n, "u", 200, "application/json", None, dt.datetime(2026, 1, 1), 5, bytearray(body.encode()))
            for n, body in enumerate(BODIES)]
    kinds = ["string"] * 4 + ["date", "int", "string", "int", "string", "string", "timestamp", "long", "binary"]
    pages = spark.createDataFrame(rows, ", ".join(f"{c} {k}" for c, k in zip([*META, "body"], kinds, strict=True)))
    got = [(r.parsed, len(r["items"]) if r.parsed else None) for r in parse_json_pages(pages).orderBy("page_no").collect()]
    assert got == list(BODIES.values())


def test_values_as_text():
    body = b'{"data": [{"a": 10000000000.0, "b": 0.00001, "c": 12.50, "d": 123456789012345678901234567890, "e": 1, "e": "last", "f": null, "g": true, "h": {"x": [1.0, "\xea\xb0\x80"]}, "i": " kept "}], "totalCount": 7}'
    parsed, _, _, total, items = parse_json_page("startup", body)
    assert parsed and total == 7
    assert dict(items[0]["fields"]) == {
        "a": "10000000000", "b": "0.00001", "c": "12.5", "d": "123456789012345678901234567890", "e": "last", "f": None, "g": "true",
        "h": '{"x":[1,"가"]}', "i": " kept "}


def test_odd_documents():
    assert parse_json_page("subsidy", b'{"code": -4, "msg": "no key", "data": []}')[:4] == (True, "-4", "no key", 0)
    assert parse_json_page("program", b'{"jsonArray": {"a": 1}}') == (True, None, None, 0, [])
    assert parse_json_page("program", b'{"jsonArray": [NaN]}')[0] is False
    assert parse_json_page("program", b"[" * 100_000)[0] is False
    assert parse_json_page("startup", None)[0] is False


def test_board_without_pagination_needs_one_page(spark):
    status = spark.createDataFrame(
        [("one", "s", 1, "ok", None, 3, True), ("many", "t", 1, "ok", None, 3, False)],
        "run_id string, source_key string, page_no int, outcome string, message string, cap int, single boolean")
    flagged = spark.createDataFrame([("one", 1, True), ("many", 1, True)], "run_id string, page_no int, kept boolean")
    got = {r.run_id: (r.counted, r.fail_at, r.fail_message) for r in cut_board_chains(status, flagged).collect()}
    assert got == {"one": (True, None, None), "many": (True, 2, "missing page")}


def test_both_ways_to_choose_copies_agree(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/raw_pages.parquet").where("feed <> 'board'")
    again = raw.where("page_no = 1").withColumn("fetched_at", F.col("fetched_at") + F.expr("interval 1 hour")).withColumn("body", F.lit(b""))
    pages = raw.unionByName(again)
    shown = ["run_id", "bid_type", "window_start", "page_no", "fetched_at", F.md5("body")]
    one, other = (sorted(map(repr, choose(pages, PAGE_KEY).select(*shown).collect())) for choose in (latest_copies, without_older_copies))
    assert one == other and len(one) == pages.select(*PAGE_KEY).distinct().count()

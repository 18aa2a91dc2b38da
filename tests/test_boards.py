import datetime as dt
import hashlib

from pyspark.sql import functions as F

from builders import RAW_PAGES, RUNS, SITES, board_page, page, run, site
from notice_lake.operators.boards import board_page_coverage
from notice_lake.plans.boards import collect_boards

AS_OF = dt.datetime(2026, 5, 10, 9, 0)


def _key(source_key, title, link):
    return f"SCR-{source_key}-" + hashlib.md5(f"{title.strip()}{link.strip()}".encode()).hexdigest()[:10]


def _tables(spark, pages, runs, sites):
    return (
        spark.createDataFrame(pages, RAW_PAGES),
        spark.createDataFrame(runs, RUNS),
        spark.createDataFrame(sites, SITES),
    )


def test_board_run_cuts_at_first_page_without_rows(spark):
    p1 = board_page([("가 공고", "2026.05.09", "view.do?id=1"), ("나 공고", "2026-05-08", "/v?id=2"),
                     ("다 공고", "", "view.do?id=3"), ("오래된 공고", "2026.01.01", "view.do?id=4")])
    p2 = board_page([("라 공고", "2026.05.01", "view.do?id=5"), ("가 공고", "2026.05.09", "view.do?id=1")])
    p3 = board_page([("마 공고", "2025.12.31", "view.do?id=6")])
    p4 = board_page([("바 공고", "2026.05.09", "view.do?id=7")])
    pages = [
        page("r1", "board", n, body, source_key="test_board", content_type="text/html; charset=UTF-8", minute=n)
        for n, body in [(1, p1), (2, p2), (3, p3), (4, p4)]
    ]
    runs = [run("r1", "board", source_key="test_board", as_of=AS_OF, days=30, max_pages=5)]
    raw, runs_df, sites = _tables(spark, pages, runs, [site()])
    out = collect_boards(raw, runs_df, sites)
    notices = {r.title: r for r in out.notices.collect()}
    # Page 3 has no surviving row: it is counted and ends the chain, so page 4 is never read.
    assert set(notices) == {"가 공고", "나 공고", "라 공고"}
    first = notices["가 공고"]
    assert first.bid_no == _key("test_board", "가 공고", "https://board.example/news/view.do?id=1")
    assert first.url == "https://board.example/news/view.do?id=1"
    assert first.source == first.organization == "테스트 게시판"
    assert first.start_date == dt.date(2026, 5, 9)
    assert first.status == "closed"  # posted before the as-of day
    summary = out.summary.first()
    assert (summary.total_fetched, summary.total_after_dedup, summary.pages_processed) == (4, 3, 3)
    assert summary.errors == [] and summary.is_partial is False


def test_failed_page_is_reported_and_not_counted(spark):
    p1 = board_page([("가 공고", "2026.05.09", "view.do?id=1")])
    pages = [
        page("r1", "board", 1, p1, source_key="test_board", content_type="text/html"),
        page("r1", "board", 2, None, source_key="test_board", status=None, error="ReadTimeout", minute=1),
    ]
    runs = [run("r1", "board", source_key="test_board", as_of=AS_OF, days=30)]
    raw, runs_df, sites = _tables(spark, pages, runs, [site()])
    s = collect_boards(raw, runs_df, sites).summary.first()
    assert s.pages_processed == 1 and s.is_partial and s.errors == ["page 2: ReadTimeout"]


def test_euc_kr_site_and_invalid_site(spark):
    html = board_page([("한글 공고", "2026.05.09", "view.do?id=1")])
    pages = [
        page("r1", "board", 1, html.encode("euc-kr"), source_key="euc_board", content_type="text/html"),
        page("r2", "board", 1, html, source_key="Bad-Key", content_type="text/html"),
    ]
    runs = [
        run("r1", "board", source_key="euc_board", as_of=AS_OF, days=30),
        run("r2", "board", source_key="Bad-Key", as_of=AS_OF, days=30),
    ]
    sites = [site(source_key="euc_board", encoding="euc-kr"), site(source_key="Bad-Key", name="잘못된 설정")]
    raw, runs_df, sites_df = _tables(spark, pages, runs, sites)
    out = collect_boards(raw, runs_df, sites_df)
    assert [r.title for r in out.notices.collect()] == ["한글 공고"]
    assert {r.run_id: r.source for r in out.summary.collect()} == {"r1": "테스트 게시판", "r2": None}


def test_board_page_coverage(spark):
    sites = [
        site(source_key="get_board", pagination="&offset={offset}", offset_size=10, max_pages=3),
        site(source_key="post_board", post_data={"bbsId": "B1"}, page_param_key="pageIndex", post_json=True),
        site(source_key="single", pagination="", offset_size=0),
    ]
    runs = [
        run("g", "board", source_key="get_board"),
        run("p", "board", source_key="post_board", max_pages=2),
        run("s", "board", source_key="single"),
    ]
    pages = [page("g", "board", 2, "<html></html>", source_key="get_board", content_type="text/html")]
    raw, runs_df, sites_df = _tables(spark, pages, runs, sites)
    got = {(r.run_id, r.page_no): r for r in board_page_coverage(runs_df, sites_df, raw).collect()}
    assert sorted(got) == [("g", 1), ("g", 2), ("g", 3), ("p", 1), ("p", 2), ("s", 1)]
    assert got[("g", 3)].request_url == "https://board.example/news/&offset=20"
    assert got[("g", 1)].request_url == "https://board.example/news/" and got[("g", 1)].form is None
    assert got[("g", 2)].landed and not got[("g", 1)].landed
    assert got[("p", 2)].method == "POST" and got[("p", 2)].form == {"bbsId": "B1", "pageIndex": "2"}
    assert got[("p", 2)].json is True


def test_summary_tells_of_every_board_run(spark):
    good = board_page([("가 공고", "2026.05.09", "1"), ("가 공고", "2026.05.09", "1"), ("나 공고", "2026.05.08", "2")])
    pages = [
        page("late", "board", 1, good, source_key="test_board"),
        page("late", "board", 1, None, source_key="test_board", status=None, error="ReadTimeout", minute=9),
        page("late", "board", 2, board_page([("옛 공고", "2020.01.01", "9")]), source_key="test_board", minute=2),
        page("twin", "board", 1, good, source_key="twin"),
        page("lone", "board", 1, good, source_key="lone"),
        page("lone", "board", 2, b"busy", source_key="lone", status=503),
    ]
    runs = [run(name, "board", source_key=key, as_of=AS_OF, days=30) for name, key in
            [("late", "test_board"), ("twin", "twin"), ("lone", "lone"), ("none", "test_board"), ("gone", "unknown")]]
    sites = [site(), site(source_key="twin"), site(source_key="twin", name="또 다른 게시판"), site(source_key="lone", pagination="", offset_size=0)]
    out = collect_boards(*_tables(spark, pages, runs, sites))
    got = {r.run_id: (r.source is not None, r.total_fetched, r.total_after_dedup, r.pages_processed, r.errors, r.is_partial) for r in out.summary.collect()}
    assert got == {
        # An answered copy counts although a later attempt failed; the page without recent rows counts and ends the walk.
        "late": (True, 3, 2, 2, [], False),
        "twin": (False, 0, 0, 0, ["not exactly one valid site for twin"], True),
        # A board without further pages needs only its first one.
        "lone": (True, 3, 2, 1, [], False),
        "none": (True, 0, 0, 0, ["page 1: missing page"], True),
        "gone": (False, 0, 0, 0, ["not exactly one valid site for unknown"], True),
    }
    assert out.summary.where("run_id = 'late'").first().collected_at == dt.datetime(2026, 5, 1, 0, 9)

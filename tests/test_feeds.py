import datetime as dt

from builders import RAW_PAGES, RUNS, page, run, xml_page
from notice_lake.plans.collect import collect_feed
from notice_lake.sources.pages import api_pages, page_items

W1 = dt.date(2026, 4, 24)


def _tender(no, name, amount="1000", close="2026-05-20", **extra):
    fields = [("bidNtceNo", no), ("bidNtceOrd", "00"), ("bidNtceNm", name), ("ntceInsttNm", "기관"),
              ("dminsttNm", "수요기관"), ("bidNtceDt", "2026-04-25 10:00"), ("bidClseDt", close),
              ("asignBdgtAmt", amount), ("presmptPrce", "5")]
    return fields + list(extra.items())


def test_tender_run_maps_dedups_and_rejects(spark):
    p1 = xml_page([
        _tender("T1", "첫 공고", pubPrcrmntLrgClsfcNm="대분류", pubPrcrmntMidClsfcNm="중분류",
                bidNtceFlNm1="a.hwp", bidNtceFlUrl1="http://f/a"),
        _tender("T2", "금액 오류", amount="1,000"),
        _tender("T3", "&lt;b&gt;  공백  ", amount="0", close="2026-04-30"),
    ], total=150)
    # The second page repeats T1 (boundary-day overlap) and is landed twice; the later copy wins.
    p2_old = xml_page([_tender("T9", "old copy")], total=150)
    p2 = xml_page([_tender("T1", "repeat"), _tender("T4", "넷째", amount="")], total=150)
    pages = [
        page("r", "tender", 1, p1, bid_type="용역", window_start=W1),
        page("r", "tender", 2, p2_old, bid_type="용역", window_start=W1, minute=1),
        page("r", "tender", 2, p2, bid_type="용역", window_start=W1, minute=5),
        page("r", "tender", 3, xml_page([_tender("T5", "past total")], total=150), bid_type="용역", window_start=W1),
        page("r", "tender", 1, xml_page([_tender("G1", "goods")], total=1), bid_type="물품", window_start=W1),
    ]
    runs = [run("r", "tender", as_of=dt.datetime(2026, 5, 1, 9), days=7, bid_types=["용역"])]
    out = collect_feed(spark.createDataFrame(pages, RAW_PAGES), spark.createDataFrame(runs, RUNS), "tender")
    notices = {r.bid_no: r for r in out.notices.collect()}
    assert set(notices) == {"용역-T1-00", "용역-T3-00", "용역-T4-00"}
    t1 = notices["용역-T1-00"]
    assert t1.title == "첫 공고" and t1.source == "나라장터"
    assert t1.category == "대분류 > 중분류"
    assert t1.budget == 1000 and t1.extra["est_price"] == "5" and t1.extra["bid_type"] == "용역"
    assert [(a.name, a.url) for a in t1.attachments] == [("a.hwp", "http://f/a")]
    assert t1.start_date == dt.date(2026, 4, 25) and t1.status == "ongoing"
    t3 = notices["용역-T3-00"]
    assert t3.budget == 0 and t3.status == "closed" and t3.title == "<b>  공백"
    assert notices["용역-T4-00"].budget == 5
    rejects = out.rejects.collect()
    assert [(r.page_no, r.item_pos, r.reasons) for r in rejects] == [(1, 1, ["asignBdgtAmt"])]
    s = out.summary.first()
    assert (s.total_fetched, s.total_after_dedup, s.pages_processed, s.is_partial) == (4, 3, 2, False)


def test_api_error_and_malformed_pages(spark):
    pages = [
        page("m", "ministry", 1, xml_page([], total=0, code="99", msg="LIMITED NUMBER OF SERVICE REQUESTS")),
        page("m", "ministry", 2, "<response><body><items><item>"),
        page("t", "tender", 1, "not xml", bid_type="공사", window_start=W1),
    ]
    raw = spark.createDataFrame(pages, RAW_PAGES)
    got = {(r.run_id, r.page_no): (r.outcome, r.message) for r in api_pages(raw).collect()}
    assert got[("m", 1)] == ("api_error", "LIMITED NUMBER OF SERVICE REQUESTS")
    assert got[("m", 2)][0] == "malformed"
    assert got[("t", 1)][0] == "malformed"
    assert page_items(api_pages(raw)).count() == 0


def test_unknown_bid_types_drop_the_run_and_are_reported(spark, tmp_path):
    from notice_lake.plans import jobs

    pages = [
        page("ok", "tender", 1, xml_page([_tender("A1", "가")], total=1), bid_type="용역", window_start=W1),
        page("ok", "tender", 1, xml_page([_tender("B1", "나")], total=1), bid_type="물품", window_start=W1),
        page("bad", "tender", 1, xml_page([_tender("C1", "다")], total=1), bid_type="용역", window_start=W1),
        page("all", "award", 1, xml_page([], total=0), bid_type="공사", window_start=W1),
    ]
    runs = [
        run("ok", "tender", bid_types=["용역"]),
        run("bad", "tender", bid_types=["용역", "기타"]),
        run("all", "award"),
    ]
    folder = str(tmp_path)
    spark.createDataFrame(pages, RAW_PAGES).write.parquet(f"{folder}/raw_pages.parquet")
    spark.createDataFrame(runs, RUNS).write.parquet(f"{folder}/runs.parquet")
    kept = sorted((r.run_id, r.bid_type) for r in jobs.bid_types_only_job(spark, folder).collect())
    assert kept == [("all", "공사"), ("ok", "용역")]
    reported = [(r.run_id, r.unknown) for r in jobs.invalid_bid_type_runs(spark, folder).collect()]
    assert reported == [("bad", ["기타"])]


def test_program_chain_ends_after_first_stale_page(spark, tmp_path):
    import json as _json

    from notice_lake.plans import jobs

    def program_page(dates):
        items = [{"pblancId": f"P{i}{d}", "pblancNm": "사업", "creatPnttm": f"{d} 09:00:00", "totCnt": 500}
                 for i, d in enumerate(dates)]
        return _json.dumps({"jsonArray": items}, ensure_ascii=False)

    recent, old = "2026-04-30", "2026-01-02"
    pages = [
        # Page 1: one old item, but the last three are not all old.
        page("p", "program", 1, program_page([old, recent, old, old]), content_type="application/json"),
        # Page 2: its last three items are old: it is kept and ends the chain.
        page("p", "program", 2, program_page([recent, old, old, old]), content_type="application/json"),
        page("p", "program", 3, program_page([recent, recent]), content_type="application/json"),
    ]
    runs = [run("p", "program", as_of=dt.datetime(2026, 5, 1, 9), days=7)]
    folder = str(tmp_path)
    spark.createDataFrame(pages, RAW_PAGES).write.parquet(f"{folder}/raw_pages.parquet")
    spark.createDataFrame(runs, RUNS).write.parquet(f"{folder}/runs.parquet")
    got = sorted((r.page_no, r.stale) for r in jobs.cut_stale_tail_job(spark, folder).collect())
    assert got == [(1, False), (2, True)]
    # The stale page's recent item stays; old items drop by the cutoff.
    kept = sorted(r.bid_no for r in jobs.collect_programs_job(spark, folder).collect())
    assert kept == sorted([f"BIZINFO-P1{recent}", f"BIZINFO-P0{recent}"])


def test_subsidy_filters(spark, tmp_path):
    import json as _json

    from notice_lake.plans import jobs

    rows = [
        {"서비스ID": "S1", "서비스명": "소상공인 지원", "수정일시": "20260424090000"},
        {"서비스ID": "S2", "서비스명": "어르신 돌봄", "지원대상": "65세 이상", "수정일시": "20260424085959"},
        {"서비스ID": "S3", "서비스명": " ", "사용자구분": "법인", "수정일시": "20260430120000"},
        {"서비스ID": "", "서비스명": "이름만", "수정일시": "2026-04-30"},
        {"서비스ID": "S5", "서비스명": None, "서비스분야": "창업"},
    ]
    body = _json.dumps({"page": 1, "perPage": 100, "totalCount": 5, "currentCount": 5, "matchCount": 5, "data": rows},
                       ensure_ascii=False)
    pages = [
        page("all", "subsidy", 1, body, content_type="application/json"),
        page("biz", "subsidy", 1, body, content_type="application/json"),
    ]
    as_of = dt.datetime(2026, 5, 1, 9, 0, 0)
    runs = [run("all", "subsidy", as_of=as_of, days=7), run("biz", "subsidy", as_of=as_of, days=7, only_business=True)]
    folder = str(tmp_path)
    spark.createDataFrame(pages, RAW_PAGES).write.parquet(f"{folder}/raw_pages.parquet")
    spark.createDataFrame(runs, RUNS).write.parquet(f"{folder}/runs.parquet")
    modified = sorted(r.service_id for r in jobs.modified_since_job(spark, folder).filter("run_id = 'all'").collect())
    # as_of minus 7 days is 2026-04-24 09:00:00, exact to the second.
    assert modified == ["S1", "S3"]
    business = {r.service_id: r.is_business for r in jobs.business_only_job(spark, folder).filter("run_id = 'biz'").collect()}
    assert business == {"S1": True, "S3": True, "S5": True}
    complete = sorted(r.service_id for r in jobs.complete_only_job(spark, folder).filter("run_id = 'all'").collect())
    assert complete == ["S1", "S2", "S3"]

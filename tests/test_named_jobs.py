"""Named jobs over a small folder of made-up pages, with the values that each should return."""

import datetime as dt
import json

import pytest

from builders import RAW_PAGES, RUNS, page, run, xml_page
from notice_lake.plans import jobs

W = dt.date(2026, 4, 24)
D = dt.date


def tender(no, org, close, budget, **more):
    return [("bidNtceNo", no), ("bidNtceNm", f"공고 {no}"), ("ntceInsttNm", org), ("bidNtceDt", "2026-04-24"), ("bidClseDt", close), ("asignBdgtAmt", budget), *more.items()]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    tenders = xml_page([tender("1", "가시", "2026-05-02", "100", pubPrcrmntMidClsfcNm="토목", ntceInsttOfclTelNo="02"), tender("2", "가시", "2026-05-01", "", pubPrcrmntMidClsfcNm="토목"),
                        tender("3", "가시", "2026-04-30", "7"), tender("4", "나시", "", "")], 4)
    startups = {"totalCount": 3, "data": [
        {"pbanc_sn": 1, "biz_pbanc_nm": "하나", "pbanc_ctnt": "<p>" + "글" * 600, "rcrt_prgs_yn": "Y", "pbanc_rcpt_bgng_dt": "20260430", "detl_pg_url": "", "biz_aply_url": "http://a", "sprv_inst": " "},
        {"pbanc_sn": 2, "biz_pbanc_nm": "둘", "pbanc_ctnt": None, "rcrt_prgs_yn": "N", "pbanc_rcpt_bgng_dt": "20260430", "detl_pg_url": "http://d"},
        {"pbanc_sn": 3, "biz_pbanc_nm": "셋", "pbanc_ctnt": "", "rcrt_prgs_yn": None, "pbanc_rcpt_bgng_dt": None}]}
    files = [("itemId", "9"), ("title", "t"), ("dataContents", "&lt;p&gt;가&lt;/p&gt;나"), ("fileName", "서류"), ("fileUrl", "http://f/1"), ("fileName", ""), ("fileUrl", "http://f/2")]
    pages = [page("t", "tender", 1, tenders, bid_type="용역", window_start=W), page("s", "startup", 1, json.dumps(startups), content_type="application/json"), page("m", "ministry", 1, xml_page([files], 1))]
    runs = [run("t", "tender", as_of=dt.datetime(2026, 5, 1, 9), bid_types=["용역"]), run("s", "startup", as_of=dt.datetime(2026, 5, 1, 9)), run("m", "ministry")]
    root = tmp_path_factory.mktemp("tables")
    spark.createDataFrame(pages, RAW_PAGES).write.parquet(f"{root}/raw_pages.parquet")
    spark.createDataFrame(runs, RUNS).write.parquet(f"{root}/runs.parquet")
    return str(root)


def values(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_open_tenders(spark, folder):
    got = values(jobs.open_tenders_by_org_job(spark, folder), "run_id", "organization", "category", "open_count", "total_budget", "no_budget_count")
    assert got == [("t", "가시", "토목", 2, 100, 1), ("t", "나시", "", 1, None, 1)]


def test_keys_labels_and_content(spark, folder):
    assert values(jobs.assign_keys_job(spark, folder), "feed", "bid_no") == [
        ("ministry", "MSS-9"), ("startup", "KSTARTUP-1"), ("startup", "KSTARTUP-2"), ("startup", "KSTARTUP-3"), *[("tender", f"용역-{n}") for n in range(1, 5)]]
    assert values(jobs.compose_labels_job(spark, folder), "item_pos", "category", "contact") == [(0, "토목", "02"), (1, "토목", None), (2, "", None), (3, "", None)]
    assert values(jobs.compose_content_job(spark, folder), "feed", "item_pos", "content") == [("ministry", 0, "가\n나"), ("startup", 0, "글" * 500), ("startup", 1, ""), ("startup", 2, "")]


def test_startup_jobs(spark, folder):
    assert values(jobs.fill_fallbacks_job(spark, folder), "item_pos", "url", "detail_url", "organization") == [
        (0, "http://a", "", " "), (1, "http://d", "http://d", "창업진흥원"), (2, "", "", "창업진흥원")]
    assert values(jobs.recruiting_only_job(spark, folder), "pbanc_sn", "rcrt_prgs_yn") == [("1", "Y")]
    details = {r.bid_no: r.details for r in jobs.attach_details_job(spark, folder).collect()}
    assert set(details) == {"KSTARTUP-1"} and "글" * 600 in details["KSTARTUP-1"].values()
    assert len(jobs.startup_details_job(spark, folder).collect()) == 3


def test_files_are_paired_by_position(spark, folder):
    (row,) = jobs.zip_attachments_job(spark, folder).collect()
    assert [tuple(a) for a in row.attachments] == [("서류", "http://f/1"), ("첨부파일2", "http://f/2")]


def test_boundary_days_lie_in_two_windows(spark, folder):
    got = values(jobs.within_windows_job(spark, folder), "bid_no", "window_pos")
    assert {key for key, _ in got} == {f"용역-{n}" for n in range(1, 5)}
    assert all(0 <= position < 2 for _, position in got)


def test_coverage_counts_filled_fields(spark, folder):
    got = {(r[0], r[1]): tuple(r)[2:] for r in jobs.field_coverage_job(spark, folder).collect()}
    assert got[("나라장터", "budget")][-1] == 0.5 and got[("나라장터", "title")][-1] == 1.0

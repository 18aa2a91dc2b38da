"""Every field of the notices that each feed's items become. All items are made up for the tests."""

import datetime as dt

import pytest

from notice_lake.operators.feeds import map_items
from notice_lake.schemas import NOTICE_COLUMNS

D = dt.date
ITEMS = ("run_id string, feed string, bid_type string, window_start date, page_no int, item_pos int, as_of timestamp_ntz, "
         "fields map<string,string>, lists map<string,array<string>>")

CASES = {
    "award": (
        {"bidNtceNo": "N7", "bidNtceOrd": "02", "bidNtceNm": "다리 보수", "dminsttNm": "나루시", "rlOpengDt": "2026-04-03 11:00", "fnlSucsfDate": "", "bidwinnrNm": "한빛", "bidwinnrBizno": "123",
         "sucsfbidAmt": "9900.7", "sucsfbidRate": "88.1", "prtcptCnum": "0", "bidwinnrAdrs": ""}, {},
        ("나라장터", "낙찰-공사-N7-02", "다리 보수", "나루시", D(2026, 4, 3), None, "closed", "*bidno=N7&bidseq=02", "*bidno=N7&bidseq=02", "", 9900, "", "", None,
         {"bid_type": "공사", "data_type": "낙찰", "winner_name": "한빛", "winner_bizno": "123", "sucsf_amt": "9900", "sucsf_rate": "88.1", "open_date": "2026-04-03 11:00", "participant_count": "0"})),
    "contract": (
        {"untyCntrctNo": "U1", "dcsnCntrctNo": "", "cntrctNm": "청소", "cntrctInsttNm": "나루시", "cntrctCnclsDate": "20260401", "cntrctPrd": "2026.04.30", "thtmCntrctAmt": "", "totCntrctAmt": "500",
         "cntrctInsttJrsdctnDivNm": "지방", "ntceNo": "N7", "cntrctInsttOfclNm": "김", "cntrctInsttOfclTelNo": "02"}, {},
        ("나라장터", "계약-공사-U1", "청소", "나루시", D(2026, 4, 1), D(2026, 4, 30), "closed", "*g2b", "*g2b", "", 500, "지방", "", None,
         {"bid_type": "공사", "data_type": "계약", "bid_no_ref": "N7", "contact": "김 02"})),
    "prespec": (
        {"refNo": "P3", "orderInsttNm": "나루시", "rcptDt": "2026-04-29", "opninRgstClseDt": "2026-05-01", "asignBdgtAmt": "0", "specDocFileUrl2": "http://f/2", "bidNtceNoList": "N7,N8"}, {},
        ("나라장터", "사전규격-공사-P3", "사전규격 P3", "나루시", D(2026, 4, 29), D(2026, 5, 1), "ongoing", "*g2b", "", "", 0, "", "", [("규격서2", "http://f/2")],
         {"bid_type": "공사", "data_type": "사전규격", "bid_ntce_list": "N7,N8"})),
    "subsidy": (
        {"서비스ID": "S1", "서비스명": "창업 돕기", "소관기관명": "나루시", "신청기한": "2026년 4월 30일까지", "서비스목적요약": "돕는다", "지원내용": "<p>첫째</p>둘째&amp;", "서비스분야": "고용", "조회수": "12", "상세조회URL": None}, {},
        ("보조금24", "GOV24-S1", "창업 돕기", "나루시", None, D(2026, 4, 30), "closed", "*S1", "", "돕는다\n첫째\n둘째&", None, "", "고용", None,
         {"deadline_raw": "2026년 4월 30일까지", "view_count": "12"})),
    "startup": (
        {"pbanc_sn": "77", "biz_pbanc_nm": "모집&lt;br/&gt;공고", "sprv_inst": "진흥원", "pbanc_rcpt_bgng_dt": "20260401", "pbanc_rcpt_end_dt": "20260402", "rcrt_prgs_yn": "Y", "biz_gdnc_url": "http://g", "pbanc_ctnt": "<p>" + "가" * 600,
         "supt_regin": "전국", "supt_biz_clsfc": "시설", "aply_mthd_vst_rcpt_istc": "방문"}, {},
        ("K-Startup", "KSTARTUP-77", "모집\n공고", "진흥원", D(2026, 4, 1), D(2026, 4, 2), "ongoing", "http://g", "", "가" * 500, None, "전국", "시설", None, {"apply_method": "방문"})),
    "ministry": (
        {"itemId": "5", "title": "<b>수출</b> 지원", "applicationStartDate": "2026-05-01", "applicationEndDate": "미정", "viewUrl": "http://v", "dataContents": "본문<br>끝", "suptScale": "최대 1,200만원", "writerPosition": "수출과", "writer": "이"},
        {"fileName": ["", "안내"], "fileUrl": ["http://f/1", "http://f/2"]},
        ("중소벤처기업부", "MSS-5", "수출 지원", "중소벤처기업부", D(2026, 5, 1), None, "ongoing", "http://v", "http://v", "본문\n끝", 1200, "", "수출과", [("안내", "http://f/1"), ("첨부파일2", "http://f/2")],
         {"budget_raw": "최대 1,200만원", "writer": "이"})),
}


@pytest.mark.parametrize("feed", CASES)
def test_every_field(spark, feed):
    fields, lists, want = CASES[feed]
    bid_type = "공사" if feed in ("award", "contract", "prespec") else None
    items = spark.createDataFrame([("r", feed, bid_type, None, 1, 0, dt.datetime(2026, 5, 1, 9), fields, lists)], ITEMS)
    row = map_items(items, feed).first()
    assert row.reasons == []
    for name, expected in zip(NOTICE_COLUMNS, want, strict=True):
        value = [tuple(a) for a in row[name]] if name == "attachments" and row[name] else row[name]
        # A star stands for the fixed part of an address.
        assert value.find(expected[1:]) > 0 if isinstance(expected, str) and expected.startswith("*") else value == expected, name

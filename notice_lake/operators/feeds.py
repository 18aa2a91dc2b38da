"""Feed items to notices: one ``select`` of built-in expressions per feed.

Input rows are unpacked items with their page identity, ``fields`` (tag or key to value),
``lists`` (XML tags to all values) and the run's ``as_of``. XML values arrive stripped; JSON
values are used as given, and a JSON null counts as missing. Every mapping also returns
``reasons``: the amount fields whose non-empty text is not a number. Such rows are set aside
by the jobs instead of failing a run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.amounts import amount_ok, first_number, won
from ..functions.compose import attachment, empty_to_null, fallback, gather, label, or_empty, pack, paired, zip_files
from ..functions.dates import label_status, normalize_date, split_period
from ..functions.markup import plain, tidy
from ..functions.strings import first_non_empty
from ..schemas import FEED_SOURCE, ITEM_KEY, NOTICE_COLUMNS, NOTICE_SCHEMA

# Detail page of a procurement notice, used when the feed gives no link.
TENDER_DETAIL_URL = "https://www.g2b.go.kr:8081/ep/invitation/publish/bidInfoDtl.do?bidno={no}&bidseq={ord}"
# Fixed links of the contract and prespec feeds and the subsidy detail page template.
CONTRACT_HOME_URL = "http://www.g2b.go.kr"
PRESPEC_HOME_URL = "https://www.g2b.go.kr"
SUBSIDY_DETAIL_URL = "https://www.gov.kr/portal/rcvfvrSvc/dtlEx/"
# Organisation of start-up notices that name none, and of every ministry notice.
STARTUP_DEFAULT_ORG = "창업진흥원"
MINISTRY_ORG = "중소벤처기업부"

# Output of every mapping: the item's identity, then the notice record.
KEYED_COLUMNS = ["bid_type", "window_start", "page_no", "item_pos", "run_id"] + NOTICE_COLUMNS


def v(tag: str) -> Column:
    """A field's value, ``""`` when the tag or key is missing or null."""
    return or_empty(F.col("fields").getItem(tag))


def raw(tag: str) -> Column:
    """A field's value as given (null when missing)."""
    return F.col("fields").getItem(tag)


def _as_of_date() -> Column:
    return F.to_date(F.col("as_of"))


def _bid_type() -> Column:
    return or_empty(F.col("bid_type"))


# Date and amount fields the mappings read. Each is parsed once, in its own projection
# before the mapping (see :func:`with_values`), so the mapping refers to plain columns:
# the date patterns and amount checks are not repeated inside every expression that uses
# them, and each generated projection stays small.
DATE_TAGS = [
    "bidNtceDt", "bidClseDt", "fnlSucsfDate", "rlOpengDt", "cntrctCnclsDate", "cntrctPrd", "rcptDt",
    "opninRgstClseDt", "신청기한", "pbanc_rcpt_bgng_dt", "pbanc_rcpt_end_dt", "applicationStartDate",
    "applicationEndDate",
]
AMOUNT_TAGS = ["presmptPrce", "asignBdgtAmt", "sucsfbidAmt", "thtmCntrctAmt", "totCntrctAmt"]


def date_of(tag: str) -> Column:
    """The field's date by the six date patterns (prepared by :func:`with_values`)."""
    return F.col("_dates").getItem(DATE_TAGS.index(tag))


def won_of(tag: str) -> Column:
    """The field's amount in whole won (prepared by :func:`with_values`)."""
    return F.col(f"_won_{tag}")


def ok_of(tag: str) -> Column:
    """Whether the field's amount text converts (prepared by :func:`with_values`)."""
    return F.col(f"_ok_{tag}")


def with_values(items: DataFrame) -> DataFrame:
    """Items with every mapped date, amount and period parsed once into its own column."""
    if "_period_start" in items.columns:
        return items
    key = ("values", items.sparkSession.sparkContext.applicationId)
    if key not in _BUILT:
        start, end = split_period(v("reqstBeginEndDe"))
        # One array pass over the item's date texts keeps the generated code small; a
        # column per date field would repeat the six patterns thirteen times in one
        # projection.
        _BUILT[key] = [
            F.transform(F.array(*[v(t) for t in DATE_TAGS]), normalize_date).alias("_dates"),
            *[won(v(t)).alias(f"_won_{t}") for t in AMOUNT_TAGS],
            *[amount_ok(v(t)).alias(f"_ok_{t}") for t in AMOUNT_TAGS],
            start.alias("_period_start"),
            end.alias("_period_end"),
        ]
    return items.select("*", *_BUILT[key])


def _reasons(checks: list[tuple[str, Column]]) -> Column:
    flags = [F.when(~ok_of(name), F.lit(name)) for name, _ in checks]
    if not flags:
        return F.array().cast("array<string>")
    return F.array_sort(F.array_compact(F.array(*flags)))


def _tender_no() -> tuple[Column, Column, Column]:
    no, ord_ = v("bidNtceNo"), v("bidNtceOrd")
    full = F.when(ord_ != "", F.concat(no, F.lit("-"), ord_)).otherwise(no)
    return no, ord_, full


def _tender_url(no: Column, ord_: Column) -> Column:
    head, tail = TENDER_DETAIL_URL.split("{no}")
    mid, end = tail.split("{ord}")
    return F.concat(F.lit(head), no, F.lit(mid), ord_, F.lit(end))


def tender_contact() -> Column:
    """Name and phone of a tender's contact person."""
    return label(" ", v("ntceInsttOfclNm"), v("ntceInsttOfclTelNo"))


def tender_columns() -> tuple[dict[str, Column], Column]:
    no, ord_, full = _tender_no()
    start, end = date_of("bidNtceDt"), date_of("bidClseDt")
    url = fallback(v("bidNtceDtlUrl"), default=_tender_url(no, ord_))
    budget = F.coalesce(won_of("asignBdgtAmt"), won_of("presmptPrce"))
    large = first_non_empty(v("pubPrcrmntLrgClsfcNm"), v("prdctClsfcNoNm"))
    medium = first_non_empty(v("pubPrcrmntMidClsfcNm"), v("mtrlClsfcNoNm"), v("dtlPrdctClsfcNoNm"))
    files = [paired(v(f"bidNtceFlNm{i}"), v(f"bidNtceFlUrl{i}")) for i in range(1, 11)]
    specs = [
        F.when(
            v(f"ntceSpecDocUrl{i}") != "",
            attachment(fallback(v(f"ntceSpecFileNm{i}"), default=f"규격서{i}"), v(f"ntceSpecDocUrl{i}")),
        )
        for i in range(1, 11)
    ]
    extra = pack(
        [
            ("bid_type", F.col("bid_type")),
            ("est_price", won_of("presmptPrce").cast("string")),
            ("budget", won_of("asignBdgtAmt").cast("string")),
            ("bid_method", v("bidMethdNm")),
            ("contract_method", v("cntrctMthdNm")),
            ("award_method", v("sucsfbidMthdNm")),
            ("contact", tender_contact()),
            ("contact_email", first_non_empty(v("ntceInsttOfclEmailAdrs"), v("dminsttOfclEmailAdrs"))),
            ("tech_eval_ratio", v("techAbltEvlRt")),
            ("price_eval_ratio", v("bidPrceEvlRt")),
            ("bid_qual", v("bidQlftcRgstDt")),
            ("open_date", v("opengDt")),
        ],
        keep_empty=True,
    )
    cols = {
        "bid_no": F.concat(_bid_type(), F.lit("-"), full),
        "title": v("bidNtceNm"),
        "organization": v("ntceInsttNm"),
        "start_date": start,
        "end_date": end,
        "status": label_status(end, _as_of_date()),
        "url": url,
        "detail_url": url,
        "content": F.lit(""),
        "budget": budget,
        "region": v("dminsttNm"),
        "category": label(" > ", large, medium),
        "attachments": gather(files + specs, keep_empty=True),
        "extra": extra,
    }
    return cols, _reasons([("asignBdgtAmt", v("asignBdgtAmt")), ("presmptPrce", v("presmptPrce"))])


def award_columns() -> tuple[dict[str, Column], Column]:
    no, ord_, full = _tender_no()
    url = _tender_url(no, ord_)
    extra = pack(
        [
            ("bid_type", F.col("bid_type")),
            ("data_type", F.lit("낙찰")),
            ("winner_name", v("bidwinnrNm")),
            ("winner_bizno", v("bidwinnrBizno")),
            ("winner_ceo", v("bidwinnrCeoNm")),
            ("winner_addr", v("bidwinnrAdrs")),
            ("winner_tel", v("bidwinnrTelNo")),
            ("sucsf_amt", won_of("sucsfbidAmt").cast("string")),
            ("sucsf_rate", v("sucsfbidRate")),
            ("open_date", v("rlOpengDt")),
            ("participant_count", v("prtcptCnum")),
        ],
        keep_empty=True,
    )
    cols = {
        "bid_no": F.concat(F.lit("낙찰-"), _bid_type(), F.lit("-"), full),
        "title": v("bidNtceNm"),
        "organization": v("dminsttNm"),
        "start_date": F.coalesce(date_of("fnlSucsfDate"), date_of("rlOpengDt")),
        "end_date": F.lit(None).cast("date"),
        "status": F.lit("closed"),
        "url": url,
        "detail_url": url,
        "content": F.lit(""),
        "budget": won_of("sucsfbidAmt"),
        "region": F.lit(""),
        "category": F.lit(""),
        "attachments": F.lit(None),
        "extra": extra,
    }
    return cols, _reasons([("sucsfbidAmt", v("sucsfbidAmt"))])


def contract_columns() -> tuple[dict[str, Column], Column]:
    end = date_of("cntrctPrd")
    url = fallback(v("cntrctDtlInfoUrl"), default=CONTRACT_HOME_URL)
    first_amount = v("thtmCntrctAmt") != ""
    amount_field = F.when(first_amount, F.lit("thtmCntrctAmt")).otherwise(F.lit("totCntrctAmt"))
    amount_won = F.when(first_amount, won_of("thtmCntrctAmt")).otherwise(won_of("totCntrctAmt"))
    amount_ok_ = F.when(first_amount, ok_of("thtmCntrctAmt")).otherwise(ok_of("totCntrctAmt"))
    extra = pack(
        [
            ("bid_type", F.col("bid_type")),
            ("data_type", F.lit("계약")),
            ("bid_no_ref", v("ntceNo")),
            ("bsns_div", v("bsnsDivNm")),
            ("contract_method", v("cntrctCnclsMthdNm")),
            ("contact", label(" ", v("cntrctInsttOfclNm"), v("cntrctInsttOfclTelNo"))),
            ("guarantee_rate", v("grntymnyRate")),
            ("base_law", v("baseLawNm")),
        ],
        keep_empty=True,
    )
    cols = {
        "bid_no": F.concat(F.lit("계약-"), _bid_type(), F.lit("-"), fallback(v("dcsnCntrctNo"), v("untyCntrctNo"))),
        "title": v("cntrctNm"),
        "organization": v("cntrctInsttNm"),
        "start_date": date_of("cntrctCnclsDate"),
        "end_date": end,
        "status": label_status(end, _as_of_date()),
        "url": url,
        "detail_url": url,
        "content": F.lit(""),
        "budget": amount_won,
        "region": v("cntrctInsttJrsdctnDivNm"),
        "category": F.lit(""),
        "attachments": F.lit(None),
        "extra": extra,
    }
    reasons = F.when(~amount_ok_, F.array(amount_field)).otherwise(F.array().cast("array<string>"))
    return cols, reasons


def prespec_columns() -> tuple[dict[str, Column], Column]:
    ref = fallback(v("bfSpecRgstNo"), v("refNo"))
    end = date_of("opninRgstClseDt")
    specs = [
        F.when(v(f"specDocFileUrl{i}") != "", attachment(F.lit(f"규격서{i}"), v(f"specDocFileUrl{i}")))
        for i in range(1, 6)
    ]
    extra = pack(
        [
            ("bid_type", F.col("bid_type")),
            ("data_type", F.lit("사전규격")),
            ("rl_dminstt", v("rlDminsttNm")),
            ("contact", label(" ", v("ofclNm"), v("ofclTelNo"))),
            ("sw_biz", v("swBizObjYn")),
            ("delivery_date", v("dlvrTmlmtDt")),
            ("delivery_days", v("dlvrDaynum")),
            ("bid_ntce_list", v("bidNtceNoList")),
        ],
        keep_empty=True,
    )
    cols = {
        "bid_no": F.concat(F.lit("사전규격-"), _bid_type(), F.lit("-"), ref),
        "title": fallback(v("prdctClsfcNoNm"), default=F.concat(F.lit("사전규격 "), ref)),
        "organization": v("orderInsttNm"),
        "start_date": date_of("rcptDt"),
        "end_date": end,
        "status": label_status(end, _as_of_date()),
        "url": F.lit(PRESPEC_HOME_URL),
        "detail_url": F.lit(""),
        "content": F.lit(""),
        "budget": won_of("asignBdgtAmt"),
        "region": F.lit(""),
        "category": v("prdctClsfcNoNm"),
        "attachments": gather(specs, keep_empty=True),
        "extra": extra,
    }
    return cols, _reasons([("asignBdgtAmt", v("asignBdgtAmt"))])


def program_columns() -> tuple[dict[str, Column], Column]:
    start, end = F.col("_period_start"), F.col("_period_end")
    extra = pack(
        [
            ("sub_category", v("pldirSportRealmMlsfcCodeNm")),
            ("target", v("trgetNm")),
            ("hashtags", v("hashtags")),
            ("reference", v("refrncNm")),
            ("req_method", v("reqstMthPapersCn")),
            ("view_count", raw("inqireCo")),
        ],
        keep_empty=True,
    )
    cols = {
        "bid_no": F.concat(F.lit("BIZINFO-"), v("pblancId")),
        "title": v("pblancNm"),
        "organization": v("excInsttNm"),
        "start_date": start,
        "end_date": end,
        "status": label_status(end, _as_of_date()),
        "url": v("pblancUrl"),
        "detail_url": v("pblancUrl"),
        "content": plain(raw("bsnsSumryCn")),
        "budget": F.lit(None).cast("long"),
        "region": v("jrsdInsttNm"),
        "category": v("pldirSportRealmLclasCodeNm"),
        "attachments": gather(
            [paired(v("printFileNm"), v("printFlpthNm")), paired(v("fileNm"), v("flpthNm"))], keep_empty=True
        ),
        "extra": extra,
    }
    return cols, _reasons([])


def subsidy_columns() -> tuple[dict[str, Column], Column]:
    end = date_of("신청기한")
    body = raw("지원내용")
    content = F.concat_ws(
        "\n",
        F.when(v("서비스목적요약") != "", v("서비스목적요약")),
        F.when(or_empty(body) != "", plain(body)),
    )
    extra = pack(
        [
            ("support_type", v("지원유형")),
            ("target", v("지원대상")),
            ("selection_criteria", v("선정기준")),
            ("apply_method", v("신청방법")),
            ("deadline_raw", v("신청기한")),
            ("department", v("부서명")),
            ("agency_type", v("소관기관유형")),
            ("user_type", v("사용자구분")),
            ("reception_agency", v("접수기관")),
            ("phone", v("전화문의")),
            ("view_count", raw("조회수")),
        ],
        keep_empty=True,
    )
    cols = {
        "bid_no": F.concat(F.lit("GOV24-"), v("서비스ID")),
        "title": v("서비스명"),
        "organization": v("소관기관명"),
        "start_date": F.lit(None).cast("date"),
        "end_date": end,
        "status": label_status(end, _as_of_date()),
        "url": fallback(v("상세조회URL"), default=F.concat(F.lit(SUBSIDY_DETAIL_URL), v("서비스ID"))),
        "detail_url": v("상세조회URL"),
        "content": content,
        "budget": F.lit(None).cast("long"),
        "region": F.lit(""),
        "category": v("서비스분야"),
        "attachments": F.lit(None),
        "extra": extra,
    }
    return cols, _reasons([])


def startup_apply_method() -> Column:
    return fallback(v("aply_mthd_onli_rcpt_istc"), v("aply_mthd_vst_rcpt_istc"), v("aply_mthd_etc_istc"))


def startup_columns() -> tuple[dict[str, Column], Column]:
    extra = pack(
        [
            ("target", tidy(raw("aply_trgt_ctnt"))),
            ("apply_url", v("biz_aply_url")),
            ("contact", v("prch_cnpl_no")),
            ("apply_method", tidy(startup_apply_method())),
            ("biz_year", v("biz_enyy")),
            ("target_age", v("biz_trgt_age")),
            ("department", tidy(raw("biz_prch_dprt_nm"))),
            ("excl_target", tidy(raw("aply_excl_trgt_ctnt"))),
            ("biz_name", tidy(raw("intg_pbanc_biz_nm"))),
        ],
        keep_empty=True,
    )
    cols = {
        "bid_no": F.concat(F.lit("KSTARTUP-"), v("pbanc_sn")),
        "title": tidy(raw("biz_pbanc_nm")),
        "organization": fallback(v("pbanc_ntrp_nm"), v("sprv_inst"), default=STARTUP_DEFAULT_ORG),
        "start_date": date_of("pbanc_rcpt_bgng_dt"),
        "end_date": date_of("pbanc_rcpt_end_dt"),
        "status": F.when(raw("rcrt_prgs_yn") == "Y", F.lit("ongoing")).otherwise(F.lit("closed")),
        "url": fallback(v("detl_pg_url"), v("biz_aply_url"), v("biz_gdnc_url")),
        "detail_url": v("detl_pg_url"),
        "content": F.substring(plain(raw("pbanc_ctnt")), 1, 500),
        "budget": F.lit(None).cast("long"),
        "region": v("supt_regin"),
        "category": v("supt_biz_clsfc"),
        "attachments": F.lit(None),
        "extra": extra,
    }
    return cols, _reasons([])


def ministry_budget_text() -> Column:
    return fallback(v("suptScale"), v("supt_scale"))


def ministry_columns() -> tuple[dict[str, Column], Column]:
    end = date_of("applicationEndDate")
    budget_raw = ministry_budget_text()
    cols = {
        "bid_no": F.concat(F.lit("MSS-"), v("itemId")),
        "title": plain(raw("title")),
        "organization": F.lit(MINISTRY_ORG),
        "start_date": date_of("applicationStartDate"),
        "end_date": end,
        "status": label_status(end, _as_of_date()),
        "url": v("viewUrl"),
        "detail_url": v("viewUrl"),
        "content": F.substring(plain(raw("dataContents")), 1, 500),
        "budget": first_number(budget_raw),
        "region": F.lit(""),
        "category": v("writerPosition"),
        "attachments": zip_files(F.col("lists").getItem("fileName"), F.col("lists").getItem("fileUrl"), keep_empty=True),
        "extra": pack([("budget_raw", budget_raw), ("writer", v("writer"))], keep_empty=True),
    }
    return cols, _reasons([])


MAPPINGS: dict[str, Callable[[], tuple[dict[str, Column], Column]]] = {
    "tender": tender_columns,
    "award": award_columns,
    "contract": contract_columns,
    "prespec": prespec_columns,
    "program": program_columns,
    "subsidy": subsidy_columns,
    "startup": startup_columns,
    "ministry": ministry_columns,
}


def by_feed(feeds: list[str], name: str) -> Column:
    """One notice column over items of several feeds, by each item's own mapping.

    For columns that need no date or amount, which :func:`with_values` would have to prepare.
    """
    return F.coalesce(*[F.when(F.col("feed") == feed, MAPPINGS[feed]()[0][name]) for feed in feeds])


_BUILT: dict[tuple, object] = {}


def mapping_columns(items: DataFrame, feed: str) -> tuple[list[Column], Column]:
    """The feed's typed notice columns and reasons, built once per application.

    Expression trees are built on the driver; reusing them keeps repeated jobs in one
    session from paying for their construction again.
    """
    key = (feed, items.sparkSession.sparkContext.applicationId)
    if key not in _BUILT:
        cols, reasons = MAPPINGS[feed]()
        cols = {"source": F.lit(FEED_SOURCE[feed]), **cols}
        typed = [cols[name].cast(NOTICE_SCHEMA[name].dataType).alias(name) for name in NOTICE_COLUMNS]
        _BUILT[key] = (typed, reasons.alias("reasons"))
    return _BUILT[key]


def finish(mapped: DataFrame) -> DataFrame:
    """Empty attachment lists and extra maps become null. The mappings build each list and
    map once; this separate projection keeps them from being built twice."""
    return mapped.withColumns(
        {"attachments": empty_to_null(F.col("attachments")), "extra": empty_to_null(F.col("extra"))}
    )


def map_items(items: DataFrame, feed: str, carry: list[str] | None = None) -> DataFrame:
    """Map one feed's items to notices, keeping every row and a ``reasons`` column.

    The result has the item identity, any ``carry`` columns, the notice record and
    ``reasons`` (amount fields that failed conversion, sorted). Rows with reasons belong in
    ``rejects``.
    """
    typed, reasons = mapping_columns(items, feed)
    keep = [c for c in ITEM_KEY if c in items.columns] + (carry or [])
    return finish(with_values(items).select(*keep, *typed, reasons))


def map_all(items: DataFrame, feeds: list[str], carry: list[str] | None = None) -> DataFrame:
    """Map items of several feeds in one projection: every notice column is a ``CASE``
    over the row's feed, so the plan stays one narrow stage instead of a union of one
    branch per feed."""
    if len(feeds) == 1:
        return map_items(items, feeds[0], carry)
    key = ("all", tuple(feeds), items.sparkSession.sparkContext.applicationId)
    if key not in _BUILT:
        feed = F.col("feed")
        per_feed = {f: mapping_columns(items, f) for f in feeds}
        typed = []
        for pos, name in enumerate(NOTICE_COLUMNS):
            expr = None
            for f in feeds:
                c = per_feed[f][0][pos]
                expr = F.when(feed == f, c) if expr is None else expr.when(feed == f, c)
            typed.append(expr.alias(name))
        reasons = None
        for f in feeds:
            r = per_feed[f][1]
            reasons = F.when(feed == f, r) if reasons is None else reasons.when(feed == f, r)
        _BUILT[key] = (typed, F.coalesce(reasons, F.array().cast("array<string>")).alias("reasons"))
    typed, reasons = _BUILT[key]
    keep = [c for c in ITEM_KEY if c in items.columns] + [c for c in (carry or []) if c not in ITEM_KEY]
    return finish(with_values(items).select(*keep, *typed, reasons))


def feed_notices(items: DataFrame, feed: str) -> DataFrame:
    """The mapping of every convertible item (rows with failing amounts left out)."""
    mapped = map_items(items, feed)
    return mapped.filter(F.size("reasons") == 0).drop("reasons")

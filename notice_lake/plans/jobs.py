"""Named jobs over a folder of input tables.

Every function here takes a session and the folder holding ``raw_pages``, ``runs``,
``sites``, ``notice_snapshot`` and ``keywords`` (Parquet), and returns the job's result as
a lazy DataFrame. They are the entry points a scheduler or a notebook calls; the
operators they compose live in :mod:`notice_lake.operators` and
:mod:`notice_lake.sources`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.amounts import amount_ok, first_number, won
from ..functions.compose import empty_to_null, zip_files
from ..functions.dates import label_status, normalize_date, split_period
from ..functions.markup import plain, tidy
from ..operators.chains import chain_limits, kept_pages
from ..operators.dedup import arrival_order, dedup_first
from ..operators.feeds import by_feed, map_all, map_items, tender_columns, tender_contact
from ..operators.filters import (
    bid_type_kept,
    bid_type_position,
    cutoff_day,
    is_business,
    is_complete_subsidy,
    modified_at,
    program_item_date,
    recruiting,
    stale_page,
    startup_item_date,
    unknown_bid_types,
)
from ..schemas import API_FEEDS, NOTICE_COLUMNS, PROCUREMENT_FEEDS, XML_FEEDS
from ..session import durable
from ..sources.pages import api_pages, page_items
from ..sources.tables import read_table
from .collect import FeedRuns, collect_feed, collect_feeds, notice_table

# --------------------------------------------------------------------------- unpacking


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_pages")


def _runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "runs")


def unpacked_items(spark: SparkSession, folder: str, feeds: list[str]) -> DataFrame:
    """Items of every answered page (latest answered copy) of the given feeds."""
    return page_items(api_pages(_raw(spark, folder), feeds, answered_only=True))


def xml_page_items_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per ``item`` of every landed XML page, with the page's reported total."""
    items = unpacked_items(spark, folder, XML_FEEDS)
    return items.select(
        "run_id", "feed", "bid_type", "window_start", "page_no", "item_pos", "total_count", "fields", "lists"
    )


def json_array_page_items_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per ``jsonArray`` element of the program feed's pages, with the page total."""
    items = unpacked_items(spark, folder, ["program"])
    return items.select("run_id", "page_no", "item_pos", "total_count", F.col("fields").alias("item"))


def json_data_page_items_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per ``data`` element of subsidy and start-up pages, with the page total."""
    items = unpacked_items(spark, folder, ["subsidy", "startup"])
    return items.select("run_id", "feed", "page_no", "item_pos", "total_count", F.col("fields").alias("item"))


def page_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """One status row per landed API page (latest copy), including failed and empty ones."""
    pages = api_pages(_raw(spark, folder), API_FEEDS)
    return pages.select(
        "run_id", "feed", "bid_type", "window_start", "page_no", "outcome", "n_items", "total_count", "message"
    )


def _items_with_runs(spark: SparkSession, folder: str, feeds: list[str]) -> DataFrame:
    runs = _runs(spark, folder).select(
        "run_id", "as_of", "days", "max_pages", "bid_types", "only_ongoing", "only_business"
    )
    return unpacked_items(spark, folder, feeds).join(runs, "run_id", "left")


# --------------------------------------------------------------------------- mappings


def _feed_notices(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    mapped = map_items(_items_with_runs(spark, folder, [feed]), feed)
    good = mapped.filter(F.size("reasons") == 0).drop("reasons")
    keys = ["bid_type", "window_start", "page_no", "item_pos", "run_id"] if feed in XML_FEEDS[:4] else [
        "page_no",
        "item_pos",
        "run_id",
    ]
    return good.select(*keys, *NOTICE_COLUMNS)


def tender_notices_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every unpacked tender item as a notice (no chain cut, filter or dedup)."""
    return _feed_notices(spark, folder, "tender")


def award_notices_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every unpacked award item as a closed notice with the winner's details."""
    return _feed_notices(spark, folder, "award")


def contract_notices_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every unpacked contract item as a notice."""
    return _feed_notices(spark, folder, "contract")


def prespec_notices_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every unpacked draft specification as a notice."""
    return _feed_notices(spark, folder, "prespec")


def program_notices_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every unpacked support programme as a notice."""
    return _feed_notices(spark, folder, "program")


def subsidy_notices_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every unpacked public benefit as a notice."""
    return _feed_notices(spark, folder, "subsidy")


def startup_notices_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every unpacked start-up call as a notice."""
    return _feed_notices(spark, folder, "startup")


def ministry_notices_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every unpacked ministry item as a notice."""
    return _feed_notices(spark, folder, "ministry")


# --------------------------------------------------------------------------- run jobs


def run_notices(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """One feed's deduplicated notices as input to another job; nothing is published."""
    return notice_table(collect_feed(_raw(spark, folder), _runs(spark, folder), feed))


def _collect(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Publish notices, rejects and run summaries of one feed's runs; returns the notices as published."""
    from .outputs import fresh_folder, publish_runs, published

    runs = _runs(spark, folder)
    out = fresh_folder(spark, f"{feed}-runs")
    publish_runs(out, runs.where(F.col("feed") == feed), collect_feed(_raw(spark, folder), runs, feed))
    return published(spark, out, "notices")


def collect_tenders_job(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated tender notices of every tender run."""
    return _collect(spark, folder, "tender")


def collect_awards_job(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated award notices of every award run."""
    return _collect(spark, folder, "award")


def collect_contracts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated contract notices of every contract run."""
    return _collect(spark, folder, "contract")


def collect_prespecs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated draft-specification notices of every prespec run."""
    return _collect(spark, folder, "prespec")


def collect_programs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated programme notices of every program run."""
    return _collect(spark, folder, "program")


def collect_subsidies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated benefit notices of every subsidy run."""
    return _collect(spark, folder, "subsidy")


def collect_startups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated start-up notices of every startup run."""
    return _collect(spark, folder, "startup")


def collect_ministry_notices_job(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated ministry notices of every ministry run."""
    return _collect(spark, folder, "ministry")


def api_collection(spark: SparkSession, folder: str, feeds: list[str] | None = None) -> FeedRuns:
    """The run job of all (or the given) API feeds in one pass."""
    return collect_feeds(_raw(spark, folder), _runs(spark, folder), feeds or API_FEEDS)


def union_notices_job(spark: SparkSession, folder: str) -> DataFrame:
    """The eight API feeds' deduplicated notices in one table."""
    return notice_table(api_collection(spark, folder))


def _union_with_order(spark: SparkSession, folder: str) -> DataFrame:
    return api_collection(spark, folder).notices.select(
        "run_id", *NOTICE_COLUMNS, "type_pos", "bid_type", "window_start", "page_no", "item_pos"
    )


def open_tenders_by_org_job(spark: SparkSession, folder: str) -> DataFrame:
    """As of each run: open tenders per organisation and category, with their total budget.

    The group key is the run, so every group's aggregate is partial-aggregated before the
    shuffle; a run holding many tenders still moves one row per (task, group).
    """
    notices = run_notices(spark, folder, "tender")
    return (
        notices.filter(F.col("status") == "ongoing")
        .groupBy("run_id", "organization", "category")
        .agg(
            F.count(F.lit(1)).alias("open_count"),
            F.sum("budget").cast("long").alias("total_budget"),
            F.count_if(F.col("budget").isNull()).alias("no_budget_count"),
        )
    )


def dedup_first_job(spark: SparkSession, folder: str) -> DataFrame:
    """First-seen row per (run, source, key) over all mapped API items, in arrival order."""
    runs = _runs(spark, folder).select(
        "run_id", "as_of", "days", "bid_types", "only_ongoing", "only_business"
    )
    items = unpacked_items(spark, folder, API_FEEDS).join(runs, "run_id", "left")
    items = items.withColumn("type_pos", bid_type_position(F.col("bid_types"), F.col("bid_type")))
    mapped = map_all(items, API_FEEDS, carry=["type_pos"]).filter(F.size("reasons") == 0)
    out = mapped.select(
        "run_id", "source", "bid_no", "bid_type", "window_start", "page_no", "item_pos", "title",
        "organization", "budget", "status", "type_pos",
    )
    return dedup_first(out).drop("type_pos")


def arrival_order_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's notices numbered in first-seen order."""
    return arrival_order(_union_with_order(spark, folder)).select("run_id", "bid_no", "arrival")


def run_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per API run: items fetched, notices kept, pages counted, errors and partial flag."""
    return api_collection(spark, folder).summary


def quarantine_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish procurement items whose amounts do not convert as rejects, with reasons and the item as JSON; returns them."""
    from ..operators.rejects import amount_rejects
    from .outputs import fresh_folder, publish, published

    found = amount_rejects(_raw(spark, folder)).select(
        "run_id", "feed", "bid_type", "window_start", "page_no", "item_pos", F.lit("convert").alias("stage"), "reasons", "payload"
    )
    out = fresh_folder(spark, "quarantine")
    publish(out, _runs(spark, folder).where(F.col("feed").isin(*PROCUREMENT_FEEDS)), {"rejects": found}, folders=False)
    return published(spark, out, "rejects")


# --------------------------------------------------------------------------- chains


def cut_api_chains_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pages of each API chain up to the one reaching the total, ending early at a failure
    (or, outside procurement, an empty page). Page caps are not applied."""
    pages = api_pages(_raw(spark, folder), API_FEEDS)
    stats = pages.select(
        "run_id", "feed", "bid_type", "window_start", "page_no", "outcome", "total_count", "message", "n_items"
    )
    limits = chain_limits(stats.drop("n_items"))
    kept = kept_pages(stats, limits)
    return kept.select("run_id", "feed", "bid_type", "window_start", "page_no", "n_items")


def cut_stale_tail_job(spark: SparkSession, folder: str) -> DataFrame:
    """Program pages kept after the stale-tail rule, with the page that ended its chain."""
    raw, runs = _raw(spark, folder), _runs(spark, folder)
    pages = api_pages(raw, ["program"]).join(runs.select("run_id", "as_of", "days"), "run_id", "inner")
    pages = pages.withColumn("stale", stale_page())
    stats = pages.select("run_id", "feed", "bid_type", "window_start", "page_no", "outcome", "total_count", "message")
    w1 = kept_pages(stats, chain_limits(stats))
    on_w1 = pages.join(w1.select("run_id", "page_no"), ["run_id", "page_no"], "inner")
    limits = chain_limits(on_w1.select(*stats.columns, "stale"))
    kept = kept_pages(on_w1, limits)
    return kept.select("run_id", "page_no", F.col("stale").alias("stale"))


def cap_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Landed pages within each chain's page cap (repeats kept)."""
    from ..operators.chains import page_caps

    raw, runs = _raw(spark, folder), _runs(spark, folder)
    sites = read_table(spark, folder, "sites")
    pages = raw.select("run_id", "feed", "source_key", "bid_type", "window_start", "page_no", "fetched_at")
    capped = page_caps(pages, runs, sites, how="inner")
    return capped.filter(F.col("cap").isNull() | (F.col("page_no") <= F.col("cap"))).select(
        "run_id", "feed", "bid_type", "window_start", "page_no", "fetched_at", "cap"
    )


def bid_types_only_job(spark: SparkSession, folder: str) -> DataFrame:
    """Procurement pages of the bid types their run asked for (runs naming an unknown
    type keep none)."""
    raw, runs = _raw(spark, folder), _runs(spark, folder)
    pages = raw.filter(F.col("feed").isin(*PROCUREMENT_FEEDS)).select(
        "run_id", "bid_type", "window_start", "page_no", "fetched_at"
    )
    pages = pages.join(runs.select("run_id", "bid_types"), "run_id", "inner")
    return pages.filter(bid_type_kept(F.col("bid_types"), F.col("bid_type"))).drop("bid_types")


def invalid_bid_type_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Procurement runs whose bid-type list names an unknown type, with those values."""
    runs = _runs(spark, folder).filter(F.col("feed").isin(*PROCUREMENT_FEEDS))
    bad = runs.select("run_id", "feed", unknown_bid_types(F.col("bid_types")).alias("unknown"))
    return bad.filter(F.size("unknown") > 0)


# --------------------------------------------------------------------------- value columns

DATE_FIELDS = [
    "bidNtceDt", "bidClseDt", "fnlSucsfDate", "rlOpengDt", "cntrctCnclsDate", "cntrctPrd", "rcptDt",
    "opninRgstClseDt", "applicationStartDate", "applicationEndDate", "pbanc_rcpt_bgng_dt", "pbanc_rcpt_end_dt",
    "신청기한",
]
AMOUNT_FIELDS = ["presmptPrce", "asignBdgtAmt", "sucsfbidAmt", "thtmCntrctAmt", "totCntrctAmt"]


def _distinct_values(items: DataFrame, keys: list[str], keep_null: bool = False) -> DataFrame:
    """Distinct values of the given item fields (one shuffle of distinct texts only)."""
    values = items.select(F.explode(F.array(*[F.col("fields").getItem(k) for k in keys])).alias("text"))
    if not keep_null:
        values = values.filter(F.col("text").isNotNull())
    return values.distinct()


def normalize_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct date text of the unpacked items, parsed by the six patterns."""
    texts = _distinct_values(unpacked_items(spark, folder, API_FEEDS), DATE_FIELDS)
    return texts.select("text", normalize_date(F.col("text")).alias("date"))


def split_periods_job(spark: SparkSession, folder: str) -> DataFrame:
    """Program application periods split into start and end dates."""
    texts = _distinct_values(unpacked_items(spark, folder, ["program"]), ["reqstBeginEndDe"])
    start, end = split_period(F.col("text"))
    return texts.select("text", start.alias("start_date"), end.alias("end_date"))


def label_status_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tender closing-date texts labelled against each run's as-of day."""
    items = _items_with_runs(spark, folder, ["tender"])
    pairs = items.select(
        F.col("fields").getItem("bidClseDt").alias("text"), F.to_date("as_of").alias("as_of_date")
    ).distinct()
    return pairs.select("text", "as_of_date", label_status(normalize_date(F.col("text")), F.col("as_of_date")).alias("status"))


def tidy_markup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Short start-up text fields with entities decoded and line breaks as newlines."""
    texts = _distinct_values(unpacked_items(spark, folder, ["startup"]), ["biz_pbanc_nm", "aply_trgt_ctnt"], True)
    return texts.select("text", tidy(F.col("text")).alias("tidy"))


def markup_to_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """HTML bodies of programme, benefit, start-up and ministry items as plain text."""
    items = unpacked_items(spark, folder, ["program", "subsidy", "startup", "ministry"])
    texts = _distinct_values(items, ["bsnsSumryCn", "지원내용", "pbanc_ctnt", "dataContents"])
    return texts.select("text", plain(F.col("text")).alias("plain"))


def normalize_amounts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct amount text in whole won, or marked unconvertible."""
    texts = _distinct_values(unpacked_items(spark, folder, PROCUREMENT_FEEDS), AMOUNT_FIELDS)
    return texts.select("text", won(F.col("text")).alias("won"), amount_ok(F.col("text")).alias("ok"))


def extract_budgets_job(spark: SparkSession, folder: str) -> DataFrame:
    """The first number of every ministry support-scale text."""
    texts = _distinct_values(unpacked_items(spark, folder, ["ministry"]), ["suptScale"])
    return texts.select("text", first_number(F.col("text")).alias("budget"))


def assign_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each API item's prefixed natural key, as its feed defines it."""
    items = unpacked_items(spark, folder, API_FEEDS)
    return items.select("run_id", "bid_type", "window_start", "page_no", "item_pos", "feed", by_feed(API_FEEDS, "bid_no").alias("bid_no"))


def fill_fallbacks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Start-up links and organisation from the first non-empty of several fields."""
    items = unpacked_items(spark, folder, ["startup"])
    return items.select("run_id", "page_no", "item_pos", *[by_feed(["startup"], name).alias(name) for name in ("url", "detail_url", "organization")])


def compose_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tender categories as 'large > medium' and contacts as 'name phone'."""
    items = unpacked_items(spark, folder, ["tender"])
    return items.select(
        "run_id", "bid_type", "window_start", "page_no", "item_pos", by_feed(["tender"], "category").alias("category"), F.nullif(tender_contact(), F.lit("")).alias("contact")
    )


def compose_content_job(spark: SparkSession, folder: str) -> DataFrame:
    """Notice content of subsidy, start-up and ministry items."""
    feeds = ["subsidy", "startup", "ministry"]
    items = unpacked_items(spark, folder, feeds)
    return items.select("run_id", "feed", "page_no", "item_pos", by_feed(feeds, "content").alias("content"))


def gather_attachments_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tender file slots folded into an ordered attachment list."""
    items = unpacked_items(spark, folder, ["tender"])
    cols, _ = tender_columns()
    gathered = items.select(
        "run_id", "bid_type", "window_start", "page_no", "item_pos", cols["attachments"].alias("attachments")
    )
    return gathered.withColumn("attachments", empty_to_null(F.col("attachments")))


def zip_attachments_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ministry file names and URLs paired by position."""
    items = unpacked_items(spark, folder, ["ministry"])
    files = zip_files(F.col("lists").getItem("fileName"), F.col("lists").getItem("fileUrl"))
    return items.select("run_id", "page_no", "item_pos", files.alias("attachments"))


def pack_extras_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each convertible tender's secondary fields packed into a map."""
    items = unpacked_items(spark, folder, ["tender"]).withColumn("as_of", F.lit(None).cast("timestamp_ntz"))
    mapped = map_items(items, "tender").filter(F.size("reasons") == 0)
    return mapped.select("run_id", "bid_type", "window_start", "page_no", "item_pos", "extra")


# --------------------------------------------------------------------------- filters


def recent_only_job(spark: SparkSession, folder: str) -> DataFrame:
    """Program and start-up items dated on or after their run's cutoff day."""
    items = _items_with_runs(spark, folder, ["program", "startup"])
    date = F.when(F.col("feed") == "program", program_item_date()).otherwise(startup_item_date())
    out = items.select("run_id", "page_no", "item_pos", "feed", date.alias("item_date"), cutoff_day().alias("cutoff"))
    return out.filter(F.col("item_date").isNull() | (F.col("item_date") >= F.col("cutoff")))


def modified_since_job(spark: SparkSession, folder: str) -> DataFrame:
    """Subsidy items modified at or after as_of minus the look-back, to the second."""
    items = _items_with_runs(spark, folder, ["subsidy"])
    since = F.col("as_of") - F.make_dt_interval(F.col("days"))
    out = items.select(
        "run_id", "page_no", "item_pos", F.col("fields").getItem("서비스ID").alias("service_id"),
        modified_at().alias("modified"), since.alias("_since"),
    )
    return out.filter(F.col("modified") >= F.col("_since")).drop("_since")


def recruiting_only_job(spark: SparkSession, folder: str) -> DataFrame:
    """Start-up items still recruiting, unless their run turned the filter off."""
    items = _items_with_runs(spark, folder, ["startup"]).filter(recruiting(F.col("only_ongoing")))
    return items.select(
        "run_id", "page_no", "item_pos",
        F.col("fields").getItem("pbanc_sn").alias("pbanc_sn"),
        F.col("fields").getItem("rcrt_prgs_yn").alias("rcrt_prgs_yn"),
    )


def business_only_job(spark: SparkSession, folder: str) -> DataFrame:
    """Subsidy items marked as business targets, kept where the run asks for those only."""
    items = _items_with_runs(spark, folder, ["subsidy"])
    out = items.select(
        "run_id", "page_no", "item_pos",
        F.col("fields").getItem("서비스ID").alias("service_id"),
        is_business().alias("is_business"), "only_business",
    )
    return out.filter(~F.coalesce(F.col("only_business"), F.lit(False)) | F.col("is_business")).drop("only_business")


def complete_only_job(spark: SparkSession, folder: str) -> DataFrame:
    """Subsidy items with both an id and a name."""
    items = unpacked_items(spark, folder, ["subsidy"]).filter(is_complete_subsidy())
    return items.select(
        "run_id", "page_no", "item_pos",
        F.col("fields").getItem("서비스ID").alias("service_id"),
        F.col("fields").getItem("서비스명").alias("service_name"),
    )


# --------------------------------------------------------------------------- runs, sites, health


def date_windows_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 7-day request windows of every procurement run."""
    from ..sources.coverage import date_windows

    return date_windows(_runs(spark, folder))


def api_page_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pages each API run should hold, marked landed or missing."""
    from ..sources.coverage import api_page_coverage

    raw, runs = _raw(spark, folder), _runs(spark, folder)
    firsts = api_pages(raw.filter(F.col("page_no") == 1), API_FEEDS, answered_only=True)
    totals = firsts.filter(F.col("outcome").isin("ok", "empty")).select(
        "run_id", "bid_type", "window_start", "total_count"
    )
    return api_page_coverage(runs, raw.filter(F.col("feed") != "board"), totals)


def validate_sites_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every board configuration with the rules it breaks."""
    from ..operators.sites import validate_sites

    return validate_sites(read_table(spark, folder, "sites")).select("name", "source_key", "valid", "violations")


def feed_health_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed or board as ok or error, from its latest landed first page."""
    from ..operators.health import feed_health

    return feed_health(_raw(spark, folder))


# --------------------------------------------------------------------------- caller tables


def conform_notices_job(spark: SparkSession, folder: str) -> DataFrame:
    """The current notice table fitted to the notice schema, with ok flags and reasons; failing rows are published as rejects."""
    from ..operators.conform import conform_notices, conformed_split
    from .outputs import fresh_folder, publish

    given = read_table(spark, folder, "notice_snapshot")
    _good, rejects = conformed_split(given)
    publish(fresh_folder(spark, "conform-notices"), given.select("run_id"), {"rejects": rejects}, folders=False)
    return conform_notices(given).drop("run_id")


def custom_feed_job(spark: SparkSession, folder: str) -> DataFrame:
    """The current notice table treated as a caller's own feed: its notices, rejects and run summaries are published.

    Returns the notices, one row per (run, source, key).
    """
    from ..operators.conform import custom_feed
    from .outputs import fresh_folder, publish, published

    given = read_table(spark, folder, "notice_snapshot")
    notices, rejects, summary = custom_feed(given)
    out = fresh_folder(spark, "custom-feed")
    publish(out, given.select("run_id"), {"notices": notices, "rejects": rejects, "run_summary": summary}, folders=False)
    return published(spark, out, "notices")


def merged_notices(spark: SparkSession, folder: str) -> DataFrame:
    """This batch's API notices merged into the current table; latest run wins per key. Nothing is saved."""
    from ..operators.upsert import upsert_notices

    batch = union_notices_job(spark, folder)
    return upsert_notices(read_table(spark, folder, "notice_snapshot"), batch, _runs(spark, folder))


def upsert_notices_job(spark: SparkSession, folder: str) -> DataFrame:
    """Save the merged notice table as a new snapshot, with its counts; returns the merged table."""
    from ..operators.upsert import record_snapshot
    from ..session import checkpoint_dir

    merged = durable(merged_notices(spark, folder))
    record_snapshot(merged, f"{checkpoint_dir(spark)}/snapshots")
    return merged


# --------------------------------------------------------------------------- enrichment


def startup_details_job(spark: SparkSession, folder: str) -> DataFrame:
    """The untruncated plain-text detail map of every start-up item."""
    from ..operators.enrich import startup_details

    return startup_details(unpacked_items(spark, folder, ["startup"]))


def attach_details_job(spark: SparkSession, folder: str) -> DataFrame:
    """Start-up notices with their full detail maps."""
    from ..operators.enrich import attach_details, startup_details

    notices = run_notices(spark, folder, "startup")
    return attach_details(notices, startup_details(unpacked_items(spark, folder, ["startup"])))


def tag_keywords_job(spark: SparkSession, folder: str) -> DataFrame:
    """Common and per-feed keywords found in each notice's title and content."""
    from ..operators.enrich import tag_keywords

    notices = api_collection(spark, folder).notices
    return tag_keywords(notices, read_table(spark, folder, "keywords"))


def field_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Share of notices with each field or extra key filled, per source."""
    from ..operators.enrich import field_coverage

    return field_coverage(union_notices_job(spark, folder))


def within_windows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tender notices assigned to every request window of their run containing their date."""
    from ..operators.enrich import within_windows

    notices = tender_notices_job(spark, folder).withColumnRenamed("window_start", "item_window_start")
    out = within_windows(notices, _runs(spark, folder))
    return out.select("run_id", "bid_type", "item_window_start", "page_no", "item_pos", "window_pos", "bid_no", "start_date")


def link_lifecycle_job(spark: SparkSession, folder: str) -> DataFrame:
    """Draft specifications with the tender, award and contract that they led to."""
    from ..operators.enrich import link_lifecycle

    return link_lifecycle(api_collection(spark, folder, PROCUREMENT_FEEDS).notices)


# --------------------------------------------------------------------------- boards


def _sites(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sites")


def _landed_boards(spark: SparkSession, folder: str) -> DataFrame:
    """Board pages alone, apart from the far more pages of other feeds."""
    return durable(_raw(spark, folder).where(F.col("feed") == "board"))


def decode_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Landed board pages transcoded to text by the site's or the response's charset."""
    from ..operators.boards import decode_pages

    sites = _sites(spark, folder)
    return decode_pages(_landed_boards(spark, folder), sites).select("run_id", "source_key", "page_no", "charset", "text")


def _board_rows(spark: SparkSession, folder: str) -> DataFrame:
    from ..operators.boards import board_rows, decode_pages, valid_sites

    sites = valid_sites(_sites(spark, folder))
    return board_rows(decode_pages(_landed_boards(spark, folder), sites), sites)


def board_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Title, date text and raw link of every list row of landed board pages."""
    return _board_rows(spark, folder)


def resolve_links_job(spark: SparkSession, folder: str) -> DataFrame:
    """Board list links rewritten by each site's pattern and made absolute."""
    from ..operators.boards import resolve_links, valid_sites

    sites = valid_sites(_sites(spark, folder))
    return resolve_links(_board_rows(spark, folder), sites).select(
        "run_id", "source_key", "page_no", "row_pos", "raw_link", "link", "link_ok"
    )


def fingerprint_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """Board fingerprint keys of the current notice table's titles and URLs."""
    from ..operators.boards import fingerprint_keys

    return fingerprint_keys(read_table(spark, folder, "notice_snapshot"), "snapshot")


def board_collection(spark: SparkSession, folder: str):
    from .boards import collect_boards

    return collect_boards(_raw(spark, folder), _runs(spark, folder), _sites(spark, folder))


def board_notices_job(spark: SparkSession, folder: str) -> DataFrame:
    """Surviving board rows of every run as notices (before chain cutting and dedup)."""
    from ..operators.boards import board_notices, resolve_links, row_flags, valid_sites

    sites = valid_sites(_sites(spark, folder))
    rows = resolve_links(_board_rows(spark, folder), sites)
    return board_notices(row_flags(rows, _runs(spark, folder), sites))


def cut_board_chains_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed page of a board run: surviving rows, whether it counts and whether it
    ended the chain."""
    return board_collection(spark, folder).chains.select(
        "run_id", "source_key", "page_no", "outcome", "surviving", "counted", "ends_chain", "fail_at", "fail_message"
    )


def board_page_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Requests each board run should have made, with method, URL and form, marked landed."""
    from ..operators.boards import board_page_coverage

    return board_page_coverage(_runs(spark, folder), _sites(spark, folder), _raw(spark, folder))


def collect_boards_job(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated notices of every board run of a valid site."""
    from .boards import board_notice_table

    return board_notice_table(board_collection(spark, folder))


def board_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per board run: rows fetched, notices kept, pages counted, errors and partial flag."""
    return board_collection(spark, folder).summary


# --------------------------------------------------------------------------- pipelines


def build_notices_job(spark: SparkSession, folder: str) -> DataFrame:
    """The notices table of the whole batch job over all nine feeds."""
    from .pipeline import build_notices

    return build_notices(_raw(spark, folder), _runs(spark, folder), _sites(spark, folder)).notices


def stream_notices_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the incremental job over ``raw_pages`` read as a stream until every landed file
    is processed, then read back the notices it wrote.

    Output and checkpoint go to a fresh folder under the session's checkpoint directory.
    """
    import os
    import uuid

    from ..session import checkpoint_dir
    from .outputs import published
    from .pipeline import stream_notices

    base = os.path.join(checkpoint_dir(spark), f"stream-notices-{uuid.uuid4().hex}")
    out = os.path.join(base, "out")
    query = stream_notices(
        spark, folder, folder, _sites(spark, folder), out, os.path.join(base, "checkpoint"),
        pages_glob="raw_pages*.parquet", runs_glob="runs*.parquet",
    )
    query.awaitTermination()
    return published(spark, out, "notices").select("run_id", "feed", *NOTICE_COLUMNS)


def save_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    """Save the merged notice table as a new snapshot under the shared checkpoint folder; counts per source."""
    from ..operators.upsert import save_snapshot
    from ..session import checkpoint_dir

    return save_snapshot(merged_notices(spark, folder), f"{checkpoint_dir(spark)}/snapshots")


def award_price_ratio_job(spark: SparkSession, folder: str) -> DataFrame:
    """How far below the estimated price tenders are won, per bid type and award method."""
    from ..operators.awards import award_price_ratio

    return award_price_ratio(run_notices(spark, folder, "tender"), run_notices(spark, folder, "award"), _runs(spark, folder))


def notice_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Titles, deadlines, budgets and statuses that changed between the runs that delivered a notice."""
    from ..operators.changes import notice_changes

    return notice_changes(union_notices_job(spark, folder), _runs(spark, folder))


def keyword_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    """For every keyword, the open notices that the current table did not hold before this batch."""
    from ..operators.changes import keyword_alerts
    from ..operators.upsert import upsert_notices

    collected = api_collection(spark, folder)
    runs, current = _runs(spark, folder), read_table(spark, folder, "notice_snapshot")
    return keyword_alerts(upsert_notices(current, notice_table(collected), runs), collected.notices, read_table(spark, folder, "keywords"))


def current_tenders_job(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of every tender in the merged table."""
    from ..operators.tenders import current_tenders

    return current_tenders(merged_notices(spark, folder))


def close_expired_job(spark: SparkSession, folder: str) -> DataFrame:
    """Close notices past their deadline in a new snapshot under the shared checkpoint folder; returns them."""
    from ..operators.upsert import close_expired
    from ..session import checkpoint_dir

    return close_expired(merged_notices(spark, folder), _runs(spark, folder), f"{checkpoint_dir(spark)}/snapshots")


def winners_by_org_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which companies win each organization's tenders."""
    from ..operators.awards import winners_by_org

    return winners_by_org(run_notices(spark, folder, "award"), _runs(spark, folder))


def check_site_configs_job(spark: SparkSession, folder: str) -> DataFrame:
    """What every board configuration finds on the pages of its latest run."""
    from ..operators.site_check import check_site_configs

    return check_site_configs(_sites(spark, folder), _runs(spark, folder), _raw(spark, folder))

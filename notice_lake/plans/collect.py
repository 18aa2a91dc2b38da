"""Whole-run jobs of the API feeds: landed pages of each run to notices, rejects and a run
summary.

The plan for one feed:

1. Scan ``raw_pages`` for the feed (the filter reaches Parquet), parse bodies narrowly and
   keep the copy of each page fetched last (one shuffle of parsed page rows).
2. Attach each page's run (as-of time, look-back, caps, bid types and flags) and drop pages
   of bid types the run did not ask for.
3. Cut chains from small page-status rows (first failure, reached total, cap, stale tail)
   and keep the pages before each chain's stop.
4. Explode the kept pages' items, apply the feed's row filters, map them to notices, set
   aside rows whose amounts do not convert, and keep the first row per key in arrival order.
5. Summarise per run with partial aggregates joined back to ``runs``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.chains import chain_limits, kept_pages
from ..operators.dedup import dedup_first
from ..operators.feeds import map_all
from ..operators.filters import (
    bid_type_kept,
    bid_type_position,
    business_kept,
    is_complete_subsidy,
    is_recent,
    program_item_date,
    recruiting,
    stale_page,
    startup_item_date,
)
from ..schemas import (
    DEFAULT_API_PAGE_CAP,
    FEED_SOURCE,
    NOTICE_COLUMNS,
    PROCUREMENT_FEEDS,
)
from ..sources.pages import api_pages

RUN_COLUMNS = ["as_of", "days", "max_pages", "bid_types", "only_ongoing", "only_business"]


@dataclass
class FeedRuns:
    """Outputs of one feed's run job."""

    pages: DataFrame  # latest copy of every page of the feed's runs, with outcome and cap
    limits: DataFrame  # one row per chain: stop page, failing page and its message
    mapped: DataFrame  # every item of kept pages that passed the feed filters, mapped
    notices: DataFrame  # first row per (run, key): run_id + notice record + order columns
    rejects: DataFrame  # items set aside by value conversion
    summary: DataFrame  # one row per run of the feed


def run_pages(raw_pages: DataFrame, runs: DataFrame, feeds: list[str]) -> DataFrame:
    """Latest-copy parsed pages of the feeds' runs, with each run's settings and page cap.

    Pages of runs not in ``runs`` are dropped; so are procurement pages whose bid type the
    run did not ask for, and every page of a run naming an unknown bid type. All feeds are
    parsed and deduplicated in one pass, so a job over several feeds shuffles once.
    """
    pages = api_pages(raw_pages, feeds)
    r = runs.filter(F.col("feed").isin(*feeds)).select("run_id", F.col("feed").alias("_run_feed"), *RUN_COLUMNS)
    pages = pages.join(r, "run_id", "inner").filter(F.col("feed") == F.col("_run_feed")).drop("_run_feed")
    procurement = F.col("feed").isin(*PROCUREMENT_FEEDS)
    if any(f in PROCUREMENT_FEEDS for f in feeds):
        pages = pages.filter(~procurement | bid_type_kept(F.col("bid_types"), F.col("bid_type")))
    cap = F.when(procurement, F.lit(None).cast("int")).otherwise(
        F.coalesce(F.col("max_pages"), F.lit(DEFAULT_API_PAGE_CAP))
    )
    pages = pages.withColumn("cap", cap)
    if "program" in feeds:
        pages = pages.withColumn("stale", F.when(F.col("feed") == "program", stale_page()))
    return pages.withColumn("type_pos", bid_type_position(F.col("bid_types"), F.col("bid_type")))


def page_status(pages: DataFrame) -> DataFrame:
    """The small per-page rows that chain rules read (no items)."""
    cols = ["run_id", "feed", "bid_type", "window_start", "page_no", "outcome", "total_count", "message", "cap"]
    if "stale" in pages.columns:
        cols.append("stale")
    return pages.select(*cols)


def items_of(pages: DataFrame) -> DataFrame:
    """One row per item of usable pages, with page identity and run settings."""
    carried = [c for c in ["source_key", "type_pos", *RUN_COLUMNS] if c in pages.columns]
    return pages.filter(F.col("outcome") == "ok").select(
        "run_id",
        "feed",
        "bid_type",
        "window_start",
        "page_no",
        "total_count",
        *carried,
        F.posexplode("items").alias("item_pos", "item"),
    ).select(
        "*", F.col("item.fields").alias("fields"), F.col("item.lists").alias("lists")
    ).drop("item").withColumn("item_pos", F.col("item_pos").cast("int"))


def feed_filter(feed: str) -> Column | None:
    """The feed's row filters, as one predicate over items with run settings."""
    if feed == "program":
        return is_recent(program_item_date())
    if feed == "startup":
        return recruiting(F.col("only_ongoing")) & is_recent(startup_item_date())
    if feed == "subsidy":
        return is_complete_subsidy() & business_kept(F.col("only_business"))
    return None


def feeds_filter(feeds: list[str]) -> Column | None:
    """Every feed's row filters as one predicate, chosen by the row's feed."""
    expr = None
    for feed in feeds:
        keep = feed_filter(feed)
        if keep is None:
            continue
        expr = F.when(F.col("feed") == feed, keep) if expr is None else expr.when(F.col("feed") == feed, keep)
    return None if expr is None else F.coalesce(expr.otherwise(F.lit(True)), F.lit(False))


def map_feeds(items: DataFrame, feeds: list[str], carry: list[str]) -> DataFrame:
    """Filter and map the items of all feeds with each feed's own rules, in one pass."""
    keep = feeds_filter(feeds)
    if keep is not None:
        items = items.filter(keep)
    return map_all(items, feeds, carry=carry)


def rejects_of(mapped: DataFrame) -> DataFrame:
    """Rows set aside by value conversion, in the shape of the ``rejects`` table."""
    bad = mapped.filter(F.size("reasons") > 0)
    payload = F.to_json(F.map_from_entries(F.array_sort(F.map_entries(F.col("fields")))))
    return bad.select(
        "run_id",
        "feed",
        "bid_type",
        "window_start",
        "page_no",
        "item_pos",
        F.lit("convert").alias("stage"),
        "reasons",
        payload.alias("payload"),
    )


def collect_feeds(raw_pages: DataFrame, runs: DataFrame, feeds: list[str]) -> FeedRuns:
    """The run job of one or more API feeds, sharing one parse and one dedup shuffle."""
    pages = run_pages(raw_pages, runs, feeds)
    limits = chain_limits(page_status(pages))
    kept = kept_pages(pages, limits)
    items = items_of(kept)
    mapped = map_feeds(items, feeds, carry=["feed", "type_pos", "fields"])
    good = mapped.filter(F.size("reasons") == 0).drop("reasons")
    notices = dedup_first(good)
    feed_runs = runs.filter(F.col("feed").isin(*feeds))
    summary = run_summary(feed_runs, pages, limits, kept, good, notices)
    return FeedRuns(pages, limits, mapped, notices, rejects_of(mapped), summary)


def collect_feed(raw_pages: DataFrame, runs: DataFrame, feed: str) -> FeedRuns:
    """The whole run job of one API feed."""
    return collect_feeds(raw_pages, runs, [feed])


def run_summary(
    feed_runs: DataFrame,
    pages: DataFrame,
    limits: DataFrame,
    kept: DataFrame,
    fetched: DataFrame,
    notices: DataFrame,
) -> DataFrame:
    """One row per run: items fetched after filters and conversion, notices after dedup,
    pages kept by the chain rules, sorted chain-ending errors and the partial flag.

    ``collected_at`` is the run's last ``fetched_at``; ``duration_seconds`` spans from the
    first request's start to the last page's arrival, to two decimals.
    """
    times = pages.groupBy("run_id").agg(
        F.max("fetched_at").alias("collected_at"),
        F.min(F.col("fetched_at") - F.make_dt_interval(secs=F.col("elapsed_ms") / 1000.0)).alias("_start"),
        F.count(F.lit(1)).alias("_landed"),
    )
    page_counts = kept.groupBy("run_id").agg(F.count(F.lit(1)).alias("pages_processed"))
    errors = limits.filter(F.col("fail_at").isNotNull()).groupBy("run_id").agg(
        F.sort_array(
            F.collect_list(
                F.concat_ws(
                    " ",
                    F.col("bid_type"),
                    F.col("window_start").cast("string"),
                    F.concat(F.lit("page "), F.col("fail_at").cast("string"), F.lit(":")),
                    F.col("fail_message"),
                )
            )
        ).alias("errors")
    )
    fetched_counts = fetched.groupBy("run_id").agg(F.count(F.lit(1)).alias("total_fetched"))
    kept_counts = notices.groupBy("run_id").agg(F.count(F.lit(1)).alias("total_after_dedup"))
    out = feed_runs.select("run_id", "feed")
    for part in (times, page_counts, errors, fetched_counts, kept_counts):
        out = out.join(part, "run_id", "left")
    duration = F.greatest(
        F.lit(0.0),
        F.round(F.unix_micros(F.col("collected_at")) / 1e6 - F.unix_micros(F.col("_start")) / 1e6, 2),
    )
    errs = F.coalesce(F.col("errors"), F.array().cast("array<string>"))
    return out.select(
        "run_id",
        _source_of(F.col("feed")).alias("source"),
        "collected_at",
        F.coalesce(duration, F.lit(0.0)).alias("duration_seconds"),
        F.coalesce("total_fetched", F.lit(0)).cast("long").alias("total_fetched"),
        F.coalesce("total_after_dedup", F.lit(0)).cast("long").alias("total_after_dedup"),
        F.coalesce("pages_processed", F.lit(0)).cast("long").alias("pages_processed"),
        errs.alias("errors"),
        ((F.size(errs) > 0) | F.col("_landed").isNull()).alias("is_partial"),
    )


def notice_table(collected: FeedRuns) -> DataFrame:
    """The run's notices in the published shape: ``run_id`` then the notice record."""
    return collected.notices.select("run_id", *NOTICE_COLUMNS)


def _source_of(feed: Column) -> Column:
    expr = None
    for f, src in FEED_SOURCE.items():
        expr = F.when(feed == f, F.lit(src)) if expr is None else expr.when(feed == f, F.lit(src))
    return expr.otherwise(feed)

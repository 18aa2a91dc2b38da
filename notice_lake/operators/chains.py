"""Page chains: which landed pages of a pagination sequence count.

A collector walks a chain page by page and stops at the first failure, at the page that
reaches the reported total, at a page cap, or (program feed) after a page of stale items.
Every one of those rules is a "first page where ..." condition, so the cut is computed as a
per-chain ``min`` aggregate over small page-status rows, never as a window over a chain:
one chain may hold a large share of all pages, and a partial aggregate handles that
without funnelling it into one task. A missing page number is found with an anti join on
(chain, page_no + 1), which spreads even the largest chain across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import CHAIN_KEY, DEFAULT_API_PAGE_CAP, PAGE_SIZE, PROCUREMENT_FEEDS

BAD_OUTCOMES = ["transport_error", "http_error", "api_error", "malformed"]


def chain_join(left: DataFrame, right: DataFrame, how: str = "inner", keys: list[str] = CHAIN_KEY) -> DataFrame:
    """Join on chain columns, treating the null bid type and window of non-procurement
    feeds as equal. The left side's key columns are kept."""
    renamed = right.select(
        *[F.col(k).alias(f"_r_{k}") for k in keys], *[F.col(c) for c in right.columns if c not in keys]
    )
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    return joined.drop(*[f"_r_{k}" for k in keys])


def first_gaps(page_stats: DataFrame) -> DataFrame:
    """Per chain, the smallest page number from 1 upward that did not land."""
    present = page_stats.select(*CHAIN_KEY, "page_no").distinct()
    starts = present.groupBy(*CHAIN_KEY).agg(F.min("page_no").alias("_min"))
    gap_after = _anti_next(present).groupBy(*CHAIN_KEY).agg(F.min("page_no").alias("_gap"))
    g = chain_join(starts, gap_after, "left")
    return g.select(
        *CHAIN_KEY, F.when(F.col("_min") > 1, F.lit(1)).otherwise(F.col("_gap")).alias("first_gap")
    )


def _anti_next(present: DataFrame) -> DataFrame:
    nxt = present.select(*CHAIN_KEY, (F.col("page_no") + 1).alias("page_no")).alias("n")
    have = present.alias("h")
    cond = [F.col(f"n.{k}").eqNullSafe(F.col(f"h.{k}")) for k in CHAIN_KEY + ["page_no"]]
    return nxt.join(have, cond, "left_anti")


def chain_limits(page_stats: DataFrame) -> DataFrame:
    """Per chain: ``stop_before`` (first page not kept) and ``fail_at`` (the failing or
    missing page that ended the chain early, else null), with ``fail_message``.

    ``page_stats`` needs the chain key, ``page_no``, ``feed``, ``outcome``, ``total_count``
    and ``message``, plus optional ``stale`` (program pages) and ``cap`` columns.
    """
    procurement = F.col("feed").isin(*PROCUREMENT_FEEDS)
    bad = F.col("outcome").isin(*BAD_OUTCOMES)
    ends_empty = (F.col("outcome") == "empty") & ~procurement
    usable = F.col("outcome").isin("ok", "empty") & ~ends_empty
    reached = usable & (F.col("page_no") * PAGE_SIZE >= F.coalesce(F.col("total_count"), F.lit(0)))
    stale = F.coalesce(F.col("stale"), F.lit(False)) if "stale" in page_stats.columns else F.lit(False)
    cap = F.col("cap") if "cap" in page_stats.columns else F.lit(None).cast("int")
    failed = F.struct(F.col("page_no"), F.coalesce(F.col("message"), F.col("outcome")).alias("msg"))
    agg = page_stats.groupBy(*CHAIN_KEY).agg(
        F.first("feed").alias("feed"),
        F.min(F.when(bad, failed)).alias("_bad"),
        F.min(F.when(reached, F.col("page_no") + 1)).alias("_reach"),
        F.min(F.when(usable & stale, F.col("page_no") + 1)).alias("_stale"),
        F.min(F.when(ends_empty, F.col("page_no"))).alias("_empty"),
        F.min(cap + 1).alias("_cap"),
    )
    limits = chain_join(agg, first_gaps(page_stats), "left")
    stop = F.least(F.col("_reach"), F.col("_stale"), F.col("_empty"), F.col("_cap"))
    fail = F.least(F.col("_bad.page_no"), F.col("first_gap"))
    fails_first = fail.isNotNull() & (stop.isNull() | (fail < stop))
    fail_message = F.when(
        F.col("first_gap").isNotNull() & ((F.col("_bad").isNull()) | (F.col("first_gap") < F.col("_bad.page_no"))),
        F.lit("missing page"),
    ).otherwise(F.col("_bad.msg"))
    return limits.select(
        *CHAIN_KEY,
        "feed",
        F.least(stop, fail).alias("stop_before"),
        F.when(fails_first, fail).alias("fail_at"),
        F.when(fails_first, fail_message).alias("fail_message"),
    )


def kept_pages(pages: DataFrame, limits: DataFrame) -> DataFrame:
    """Pages of each chain before its ``stop_before`` page."""
    joined = chain_join(pages, limits.drop("feed"), "inner")
    return joined.filter(F.col("stop_before").isNull() | (F.col("page_no") < F.col("stop_before")))


# cap_pages stated as plain SQL for DuckDB over the base tables; tests compare the job with it.
CAP_PAGES_SQL = """
WITH c AS (
  SELECT p.run_id, p.feed, p.bid_type, p.window_start, p.page_no, p.fetched_at,
         CAST(CASE
           WHEN p.feed IN ('tender', 'award', 'contract', 'prespec') THEN NULL
           WHEN p.feed = 'board' THEN coalesce(r.max_pages, s.max_pages, 3)
           ELSE coalesce(r.max_pages, 50)
         END AS INTEGER) AS cap
  FROM raw_pages p
  JOIN runs r ON r.run_id = p.run_id
  LEFT JOIN sites s ON s.source_key = p.source_key
)
SELECT * FROM c WHERE cap IS NULL OR page_no <= cap
"""


def page_caps(pages: DataFrame, runs: DataFrame, sites: DataFrame | None = None, how: str = "left") -> DataFrame:
    """Add ``cap``: none for procurement feeds; the run's ``max_pages`` else 50 for the
    other API feeds; the run's, else the site's, else 3 for boards. With ``how="inner"``
    pages of runs not in ``runs`` are dropped."""
    r = runs.select("run_id", F.col("max_pages").alias("_run_cap"))
    df = pages.join(r, "run_id", how)
    board_cap = F.col("_run_cap")
    if sites is not None:
        s = sites.select(F.col("source_key").alias("_sk"), F.col("max_pages").alias("_site_cap"))
        df = df.join(s, df["source_key"] == s["_sk"], "left").drop("_sk")
        board_cap = F.coalesce(F.col("_run_cap"), F.col("_site_cap"), F.lit(3))
    cap = (
        F.when(F.col("feed").isin(*PROCUREMENT_FEEDS), F.lit(None).cast("int"))
        .when(F.col("feed") == "board", board_cap)
        .otherwise(F.coalesce(F.col("_run_cap"), F.lit(DEFAULT_API_PAGE_CAP)))
    )
    out = df.withColumn("cap", cap.cast("int")).drop("_run_cap")
    return out.drop("_site_cap") if "_site_cap" in out.columns else out

"""Whole-run job of the HTML boards: landed list pages of every configured site to
notices, rejected rows and run summaries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.boards import (
    BOARD,
    board_notices,
    board_page_status,
    board_pages,
    board_rows,
    cut_board_chains,
    decode_pages,
    resolve_links,
    row_flags,
    only_valid_sites,
)
from ..operators.dedup import dedup_first
from ..operators.listings import answered
from ..schemas import NOTICE_COLUMNS
from ..session import durable


@dataclass
class BoardRuns:
    """Outputs of the board job."""

    chains: DataFrame  # one row per landed page of a valid site's run, counted or not
    flagged: DataFrame  # every extracted row with its survival flag and reason
    notices: DataFrame  # first row per (run, key): run_id + notice record + order columns
    rejects: DataFrame  # rows dropped because their link could not be resolved
    summary: DataFrame  # one row per board run


def collect_boards(raw_pages: DataFrame, runs: DataFrame, sites: DataFrame) -> BoardRuns:
    """The board job over all sites and runs at once.

    Pages of sites that fail validation, of a ``source_key`` that several valid sites share, or of runs not in
    ``runs`` give nothing; the remaining sites run as usual. A page counts by its last answered copy, even if a
    later attempt failed.
    """
    good_sites = only_valid_sites(sites)
    board_runs = runs.filter(F.col("feed") == BOARD)
    # Board pages lie among far more pages of other feeds, which no later branch should read again.
    landed = durable(raw_pages.filter(F.col("feed") == BOARD).join(board_runs.select("run_id", "source_key"), ["run_id", "source_key"], "left_semi"))
    usable = answered(landed)
    failed = landed.join(usable.select("run_id", "page_no"), ["run_id", "page_no"], "left_anti")
    # Every branch below reads the extracted rows, so pages are parsed once.
    extracted = durable(board_rows(decode_pages(usable, good_sites), good_sites))
    rows = resolve_links(extracted, good_sites)
    flagged = row_flags(rows, board_runs, good_sites)
    status = board_page_status(board_pages(usable.unionByName(failed)), board_runs, good_sites)
    # A board without further pages needs only its first one.
    status = status.filter(~F.col("single") | (F.col("page_no") == 1) | (F.col("outcome") == "ok"))
    chains = cut_board_chains(status, flagged)
    counted = chains.filter("counted").select("run_id", "page_no")
    kept_rows = flagged.join(counted, ["run_id", "page_no"], "left_semi")
    mapped = board_notices(kept_rows).withColumns(
        {
            "type_pos": F.lit(None).cast("int"),
            "window_start": F.lit(None).cast("date"),
            "item_pos": F.col("row_pos"),
        }
    )
    notices = dedup_first(mapped)
    rejects = kept_rows.filter(F.col("drop_reason") == "link").select(
        "run_id",
        F.lit(BOARD).alias("feed"),
        "page_no",
        F.col("row_pos").alias("item_pos"),
        F.lit("link").alias("stage"),
        F.array(F.lit("link")).alias("reasons"),
        F.to_json(F.struct("title", "date_text", "raw_link")).alias("payload"),
    )
    summary = board_summary(board_runs, good_sites, landed, chains, mapped, notices)
    return BoardRuns(chains, flagged, notices, rejects, summary)


def board_summary(
    board_runs: DataFrame, sites: DataFrame, landed: DataFrame, chains: DataFrame, fetched: DataFrame, notices: DataFrame
) -> DataFrame:
    """One row per board run, in the shape of the API runs' summary.

    A run whose ``source_key`` has no valid site, or several, counts nothing and says so in ``errors``.
    """
    times = landed.groupBy("run_id").agg(
        F.max("fetched_at").alias("collected_at"),
        F.min(F.col("fetched_at") - F.make_dt_interval(secs=F.col("elapsed_ms") / 1000.0)).alias("_start"),
    )
    pages = chains.groupBy("run_id").agg(
        F.count_if("counted").alias("pages_processed"),
        F.max("fail_message").alias("_fail"),
        F.max("fail_at").alias("_fail_at"),
        F.lit(True).alias("_landed"),
    )
    fetched_counts = fetched.groupBy("run_id").agg(F.count(F.lit(1)).alias("total_fetched"))
    kept_counts = notices.groupBy("run_id").agg(F.count(F.lit(1)).alias("total_after_dedup"))
    names = sites.select("source_key", F.col("name").alias("source"))
    out = board_runs.select("run_id", "source_key").join(names, "source_key", "left")
    for part in (times, pages, fetched_counts, kept_counts):
        out = out.join(part, "run_id", "left")
    duration = F.greatest(
        F.lit(0.0), F.round(F.unix_micros("collected_at") / 1e6 - F.unix_micros("_start") / 1e6, 2)
    )
    error = (
        F.when(F.col("source").isNull(), F.concat(F.lit("not exactly one valid site for "), F.coalesce("source_key", F.lit("this run"))))
        .when(F.col("_landed").isNull(), "page 1: missing page")
        .when(F.col("_fail").isNotNull(), F.concat(F.lit("page "), F.col("_fail_at").cast("string"), F.lit(": "), F.col("_fail")))
    )
    errors = F.array_compact(F.array(error))
    return out.select(
        "run_id",
        "source",
        "collected_at",
        F.coalesce(duration, F.lit(0.0)).alias("duration_seconds"),
        F.coalesce("total_fetched", F.lit(0)).cast("long").alias("total_fetched"),
        F.coalesce("total_after_dedup", F.lit(0)).cast("long").alias("total_after_dedup"),
        F.coalesce("pages_processed", F.lit(0)).cast("long").alias("pages_processed"),
        errors.alias("errors"),
        (F.size(errors) > 0).alias("is_partial"),
    )


def board_notice_table(collected: BoardRuns) -> DataFrame:
    return collected.notices.select("run_id", *NOTICE_COLUMNS)

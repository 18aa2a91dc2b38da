"""HTML bulletin boards: landed list pages of configured sites to notices.

The plan:

1. Validate the sites (small, fixed configuration table) and keep the valid ones; Spark
   broadcasts them by its own size estimate.
2. Keep the copy of each landed board page fetched last, transcode it by the site's or
   the response's charset, and extract list rows with the site's selectors in one
   Arrow-batched Python pass (``mapInArrow``), one page at a time.
3. Parse posting dates on the JVM, drop undated rows where the site says so and rows
   older than the run's cutoff, resolve links (Python's ``re`` dialect and ``urljoin``)
   and key rows by a fingerprint of title and link.
4. Cut each run's chain at its first page without a surviving row (that page still
   counts), a failed or missing page, or the page cap; keep the first row per key.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import label_status, normalize_date
from ..functions.strings import PY_WHITESPACE, strip
from ..functions.web import decode_text, resolved
from ..session import ship_package
from ..sources.html_rows import ROW_TYPE, extract_batches
from .sites import validate_sites

BOARD = "board"
PAGE = ["run_id", "page_no"]
DEFAULT_BOARD_PAGE_CAP = 3


def valid_sites(sites: DataFrame) -> DataFrame:
    """Valid site configurations with defaults filled, one per ``source_key`` (the first
    by name when a key repeats)."""
    checked = validate_sites(sites).filter("valid")
    first = Window.partitionBy("source_key").orderBy("name", "list_url")
    return checked.withColumn("_n", F.row_number().over(first)).filter("_n = 1").drop("_n", "valid", "violations")


def only_valid_sites(sites: DataFrame) -> DataFrame:
    """Valid site configurations whose ``source_key`` no other valid one shares, so that pages have one reading."""
    checked = validate_sites(sites).filter("valid")
    same = Window.partitionBy("source_key")
    return checked.withColumn("_n", F.count("*").over(same)).filter("_n = 1").drop("_n", "valid", "violations")


def board_pages(raw_pages: DataFrame) -> DataFrame:
    """The copy of every landed board page fetched last (ties: longer response time,
    higher status, then the body's hash, so the choice never depends on partitioning)."""
    pages = raw_pages.filter(F.col("feed") == BOARD)
    order = Window.partitionBy(*PAGE).orderBy(
        F.col("fetched_at").desc(),
        F.col("elapsed_ms").desc(),
        F.col("http_status").desc_nulls_last(),
        F.xxhash64("body").desc(),
    )
    return pages.withColumn("_copy", F.row_number().over(order)).filter("_copy = 1").drop("_copy")


_CHARSET = r"(?i)charset\s*=\s*[\"']?([^\s;\"']+)"


def page_charset(site_encoding: Column, content_type: Column) -> Column:
    """The site's encoding when that is not UTF-8, else the response's charset, else utf-8."""
    declared = F.regexp_extract(F.coalesce(content_type, F.lit("")), _CHARSET, 1)
    site = F.lower(F.trim(site_encoding))
    by_site = F.when(site.isNotNull() & ~site.isin("utf-8", "utf8", ""), site)
    return F.lower(F.coalesce(by_site, F.when(declared != "", declared), F.lit("utf-8")))


def decode_pages(raw_pages: DataFrame, sites: DataFrame) -> DataFrame:
    """Landed board pages transcoded to text: of each page the copy with a body fetched last.

    Pages of sites not configured use the response's charset.
    """
    s = sites.select("source_key", F.col("encoding").alias("_site_encoding")).dropDuplicates(["source_key"])
    pages = board_pages(raw_pages.filter(F.col("body").isNotNull())).join(s, "source_key", "left")
    charset = page_charset(F.col("_site_encoding"), F.col("content_type"))
    return pages.withColumn("charset", charset).withColumn("text", decode_text("body", "charset")).drop(
        "_site_encoding"
    )


SELECTORS = ["list_selector", "title_selector", "date_selector", "grid_selector", "link_attr"]


def board_rows(decoded: DataFrame, sites: DataFrame, untitled: bool = False) -> DataFrame:
    """One row per list row of every decoded page of a valid site: ``row_pos`` (position
    among the page's list rows, from 0), title text, date text and the raw link value.

    ``sites`` must be validated (see :func:`valid_sites`). Rows without a title come along, empty, if
    ``untitled`` asks for them.
    """
    ship_package(decoded.sparkSession)
    cfg = sites.select("source_key", *SELECTORS)
    pages = decoded.select("run_id", "source_key", "page_no", "text").join(cfg, "source_key", "inner")
    schema = T.StructType(
        [pages.schema[c] for c in ("source_key", "run_id", "page_no")]
        + [T.StructField("rows", T.ArrayType(_row_struct()))]
    )
    extracted = pages.select("source_key", "run_id", "page_no", "text", *SELECTORS).mapInArrow(partial(extract_batches, untitled=untitled), schema)
    return extracted.select("run_id", "source_key", "page_no", F.explode("rows").alias("r")).select(
        "run_id", "source_key", "page_no", "r.row_pos", "r.title", "r.date_text", "r.raw_link"
    )


def _row_struct() -> T.StructType:
    names = [ROW_TYPE.field(i).name for i in range(ROW_TYPE.num_fields)]
    types = {"row_pos": T.IntegerType()}
    return T.StructType([T.StructField(n, types.get(n, T.StringType())) for n in names])


def resolve_links(rows: DataFrame, sites: DataFrame) -> DataFrame:
    """Add ``link`` (absolute, JavaScript links rewritten by the site's pattern) and
    ``link_ok`` (false when the pattern matched without usable groups: the row drops)."""
    cfg = sites.select("source_key", "link_js_regex", "link_template", "link_base", "list_url")
    joined = rows.join(cfg, "source_key", "left")
    r = resolved(F.col("raw_link"), F.col("link_js_regex"), F.col("link_template"), F.col("link_base"), F.col("list_url"))
    return joined.withColumn("_r", r).select(
        *rows.columns, F.col("_r.link").alias("link"), F.col("_r.link_ok").alias("link_ok")
    )


def fingerprint(title: Column, link: Column) -> Column:
    """First 10 hex digits of the MD5 of stripped title followed by stripped link."""
    def stripped(c: Column) -> Column:
        return strip(F.coalesce(c, F.lit("")))

    return F.substring(F.md5(F.encode(F.concat(stripped(title), stripped(link)), "UTF-8")), 1, 10)


def fingerprint_key(source_key: Column, title: Column, link: Column) -> Column:
    """``SCR-{source_key}-{fingerprint}``."""
    return F.concat(F.lit("SCR-"), source_key, F.lit("-"), fingerprint(title, link))


# fingerprint_keys stated as plain SQL for DuckDB over the current notice table; tests
# compare the job with it.
FINGERPRINT_KEYS_SQL = f"""
SELECT source,
       'SCR-snapshot-' || substr(md5(trim(title, '{PY_WHITESPACE}') || trim(url, '{PY_WHITESPACE}')), 1, 10) AS bid_no,
       substr(md5(trim(title, '{PY_WHITESPACE}') || trim(url, '{PY_WHITESPACE}')), 1, 10) AS fingerprint
FROM notice_snapshot
"""


def fingerprint_keys(notices: DataFrame, source_key: str) -> DataFrame:
    """Fingerprint keys of notice-shaped rows (title and url), as a board of the given key
    would assign them."""
    return notices.select(
        "source",
        fingerprint_key(F.lit(source_key), F.col("title"), F.col("url")).alias("bid_no"),
        fingerprint(F.col("title"), F.col("url")).alias("fingerprint"),
    )


def row_flags(rows: DataFrame, runs: DataFrame, sites: DataFrame) -> DataFrame:
    """Rows with their run's settings, posting date and why they do or do not survive:
    ``kept`` is false for undated rows of sites that skip them, rows older than the run's
    cutoff day, and rows whose link could not be resolved."""
    r = runs.filter(F.col("feed") == BOARD).select(
        "run_id", "as_of", "days", F.col("max_pages").alias("run_max_pages")
    )
    s = sites.select("source_key", "name", "skip_no_date", F.col("max_pages").alias("site_max_pages"))
    df = rows.join(r, "run_id", "inner").join(s, "source_key", "inner")
    posted = normalize_date(F.col("date_text"))
    cutoff = F.date_sub(F.to_date("as_of"), F.col("days"))
    df = df.withColumn("posted", posted)
    reason = (
        F.when(F.col("posted").isNull() & F.col("skip_no_date"), "undated")
        .when(F.col("posted") < cutoff, "old")
        .when(~F.col("link_ok"), "link")
    )
    return df.withColumn("drop_reason", reason).withColumn("kept", F.col("drop_reason").isNull())


def board_notices(flagged: DataFrame) -> DataFrame:
    """Surviving rows mapped to the notice record: the site's name as source and
    organisation, fingerprint key, posting date as start, status from the posting date
    against the run's as-of day, and the resolved link as both URLs."""
    ok = flagged.filter("kept")
    return ok.select(
        "run_id",
        "source_key",
        "page_no",
        "row_pos",
        F.col("name").alias("source"),
        fingerprint_key(F.col("source_key"), F.col("title"), F.col("link")).alias("bid_no"),
        "title",
        F.col("name").alias("organization"),
        F.col("posted").alias("start_date"),
        F.lit(None).cast("date").alias("end_date"),
        label_status(F.col("posted"), F.to_date("as_of")).alias("status"),
        F.col("link").alias("url"),
        F.col("link").alias("detail_url"),
        F.lit("").alias("content"),
        F.lit(None).cast("long").alias("budget"),
        F.lit("").alias("region"),
        F.lit("").alias("category"),
        F.lit(None).cast("array<struct<name:string,url:string>>").alias("attachments"),
        F.lit(None).cast("map<string,string>").alias("extra"),
    )


def board_page_status(pages: DataFrame, runs: DataFrame, sites: DataFrame) -> DataFrame:
    """One small row per landed page of a board run of a valid site: outcome and cap."""
    r = runs.filter(F.col("feed") == BOARD).select("run_id", F.col("max_pages").alias("_run_cap"))
    # A site that is fetched by GET without pagination has one page; it may land under further numbers.
    single = F.col("post_data").isNull() & (F.coalesce("pagination", F.lit("")) == "")
    s = sites.select("source_key", F.col("max_pages").alias("_site_cap"), single.alias("single"))
    outcome = (
        F.when(F.col("http_status").isNull() | F.col("body").isNull(), "transport_error")
        .when(F.col("http_status") != 200, "http_error")
        .otherwise("ok")
    )
    return (
        pages.join(r, "run_id", "inner")
        .join(s, "source_key", "inner")
        .select(
            "run_id",
            "source_key",
            "page_no",
            outcome.alias("outcome"),
            F.coalesce(F.col("error"), F.concat(F.lit("HTTP "), F.col("http_status").cast("string"))).alias("message"),
            F.coalesce("_run_cap", "_site_cap", F.lit(DEFAULT_BOARD_PAGE_CAP)).cast("int").alias("cap"),
            "single",
            "fetched_at",
            "elapsed_ms",
        )
    )


def cut_board_chains(status: DataFrame, flagged: DataFrame) -> DataFrame:
    """Pages each board run counts, walking from page 1 within the cap.

    A failed or missing page ends the chain and is not counted. A page without a
    surviving row is counted and ends the chain. Returns one row per landed page with
    ``counted``, ``surviving`` rows, ``ends_chain`` and, per run, the failure that ended it.
    """
    surviving = flagged.groupBy(*PAGE).agg(F.count_if("kept").alias("surviving"))
    pages = status.join(surviving, PAGE, "left").withColumn("surviving", F.coalesce("surviving", F.lit(0)))
    present = pages.select(*PAGE)
    nxt = present.select("run_id", (F.col("page_no") + 1).alias("page_no"))
    gaps = nxt.join(present, PAGE, "left_anti").groupBy("run_id").agg(F.min("page_no").alias("_gap_after"))
    agg = pages.groupBy("run_id").agg(
        F.min("page_no").alias("_min"),
        F.min(F.when(F.col("outcome") != "ok", F.struct("page_no", "message"))).alias("_bad"),
        F.min(F.when((F.col("outcome") == "ok") & (F.col("surviving") == 0), F.col("page_no"))).alias("_empty"),
        F.min("cap").alias("_cap"),
        F.bool_or("single").alias("_single"),
    )
    limits = agg.join(gaps, "run_id", "left")
    gap = F.when(F.col("_min") > 1, F.lit(1)).when(~F.col("_single"), F.col("_gap_after"))
    fail = F.least(F.col("_bad.page_no"), gap)
    last = F.least(F.col("_empty"), F.col("_cap"))
    fails_first = fail.isNotNull() & (last.isNull() | (fail <= last))
    message = F.when(
        gap.isNotNull() & (F.col("_bad").isNull() | (gap < F.col("_bad.page_no"))), F.lit("missing page")
    ).otherwise(F.col("_bad.message"))
    limits = limits.select(
        "run_id",
        F.when(fails_first, fail - 1).otherwise(last).alias("last_counted"),
        F.when(fails_first, fail).alias("fail_at"),
        F.when(fails_first, message).alias("fail_message"),
    )
    out = pages.join(limits, "run_id", "inner")
    counted = F.col("last_counted").isNull() | (F.col("page_no") <= F.col("last_counted"))
    return out.withColumn("counted", counted).withColumn(
        "ends_chain", F.col("last_counted").isNotNull() & (F.col("page_no") == F.col("last_counted"))
    )


def board_page_coverage(runs: DataFrame, sites: DataFrame, raw_pages: DataFrame) -> DataFrame:
    """The requests each board run of a valid site should have made, and whether each landed.

    GET page 1 is the list URL; later pages append the pagination with ``{page}`` or
    ``{offset}`` = (page - 1) * offset size, and without pagination only page 1 is
    expected. A site with form data (even empty) posts every page to the list URL, with
    the page number under its page key when it has one.
    """
    s = valid_sites(sites)
    r = runs.filter(F.col("feed") == BOARD).select("run_id", "source_key", F.col("max_pages").alias("_run_cap"))
    df = r.join(s, "source_key", "inner")
    cap = F.coalesce(F.col("_run_cap"), F.col("max_pages"), F.lit(DEFAULT_BOARD_PAGE_CAP))
    is_get = F.col("post_data").isNull()
    pages_wanted = F.when(is_get & (F.col("pagination") == ""), F.least(cap, F.lit(1))).otherwise(cap)
    df = df.withColumn("_n", pages_wanted).filter(F.col("_n") >= 1)
    df = df.withColumn("page_no", F.explode(F.sequence(F.lit(1), F.col("_n"))))
    offset = ((F.col("page_no") - 1) * F.col("offset_size")).cast("string")
    suffix = F.when(
        (F.col("offset_size") > 0) & F.col("pagination").contains("{offset}"),
        F.replace(F.col("pagination"), F.lit("{offset}"), offset),
    ).otherwise(F.replace(F.col("pagination"), F.lit("{page}"), F.col("page_no").cast("string")))
    url = F.when(~is_get | (F.col("page_no") == 1), F.col("list_url")).otherwise(F.concat(F.col("list_url"), suffix))
    form = F.when(
        ~is_get,
        F.when(
            F.col("page_param_key") != "",
            F.map_concat(
                F.map_filter(F.col("post_data"), lambda k, v: k != F.col("page_param_key")),
                F.create_map(F.col("page_param_key"), F.col("page_no").cast("string")),
            ),
        ).otherwise(F.col("post_data")),
    )
    landed = raw_pages.filter(F.col("feed") == BOARD).select("run_id", "page_no").distinct().withColumn(
        "landed", F.lit(True)
    )
    out = df.select(
        "run_id",
        F.col("page_no").cast("int").alias("page_no"),
        F.when(is_get, "GET").otherwise("POST").alias("method"),
        url.alias("request_url"),
        form.alias("form"),
        (~is_get & F.col("post_json")).alias("json"),
    )
    return out.join(landed, ["run_id", "page_no"], "left").withColumn("landed", F.coalesce("landed", F.lit(False)))

"""Landed API response pages: unpacking, copy selection and page status.

``raw_pages`` holds one row per landed response, and a page may land several times. Every
job here works on *parsed page rows*: the page's identity and fetch metadata, whether the
body parsed, the API's own error code, the reported total and the page's items as a nested
array. Only the copy of a page fetched last is parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import JSON_FEEDS, PAGE_KEY, PROCUREMENT_FEEDS, XML_FEEDS
from ..session import durable, ship_package
from .json_parse import parse_json_batches
from .xml_parse import parse_xml_batches

ITEM = T.StructType(
    [
        T.StructField("fields", T.MapType(T.StringType(), T.StringType())),
        T.StructField("lists", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
    ]
)
ITEMS = T.ArrayType(ITEM)

# Page metadata carried through parsing.
META = [
    "run_id",
    "feed",
    "source_key",
    "bid_type",
    "window_start",
    "page_no",
    "request_url",
    "http_status",
    "content_type",
    "error",
    "fetched_at",
    "elapsed_ms",
]

PARSED_FIELDS = [
    T.StructField("parsed", T.BooleanType()),
    T.StructField("api_code", T.StringType()),
    T.StructField("api_message", T.StringType()),
    T.StructField("total_count", T.LongType()),
    T.StructField("items", ITEMS),
]


def _meta(pages: DataFrame) -> list[Column]:
    return [F.col(c) for c in META]


def parse_xml_pages(pages: DataFrame) -> DataFrame:
    """Parse XML bodies (tender, award, contract, prespec, ministry) into page rows."""
    ship_package(pages.sparkSession)
    selected = pages.select(*_meta(pages), "body")
    schema = T.StructType([f for f in selected.schema.fields if f.name != "body"] + PARSED_FIELDS)
    return selected.mapInArrow(parse_xml_batches, schema)


def parse_json_pages(pages: DataFrame) -> DataFrame:
    """Parse JSON bodies (program, subsidy, startup) into page rows.

    Program pages carry ``jsonArray``; subsidy and startup pages carry ``data`` with
    ``matchCount`` or ``totalCount``, and a subsidy ``code`` below 0 is an API error. Every
    item becomes a map of its keys to their values as text (see :mod:`.json_parse`).
    """
    ship_package(pages.sparkSession)
    selected = pages.select(*_meta(pages), "body")
    schema = T.StructType([f for f in selected.schema.fields if f.name != "body"] + PARSED_FIELDS)
    return selected.mapInArrow(parse_json_batches, schema)


def with_outcome(pages: DataFrame) -> DataFrame:
    """Add ``outcome``, ``n_items`` and ``message`` to parsed page rows.

    outcome is ``transport_error`` (no status), ``http_error`` (not 200), ``malformed``
    (the body does not parse), ``api_error`` (a non-``00`` result code, or a subsidy code
    below 0), ``empty`` (no items) or ``ok``.
    """
    xml_feed = F.col("feed").isin(*XML_FEEDS)
    api_error = F.when(
        xml_feed, F.col("api_code").isNotNull() & (F.col("api_code") != "") & (F.col("api_code") != "00")
    ).otherwise(F.col("api_code").isNotNull())
    n = F.coalesce(F.size("items"), F.lit(0))
    outcome = (
        F.when(F.col("http_status").isNull(), "transport_error")
        .when(F.col("http_status") != 200, "http_error")
        .when(~F.coalesce(F.col("parsed"), F.lit(False)), "malformed")
        .when(api_error, "api_error")
        .when(n == 0, "empty")
        .otherwise("ok")
    )
    message = (
        F.when(F.col("outcome").isin("transport_error", "http_error", "malformed"), F.col("error"))
        .when(F.col("outcome") == "api_error", F.coalesce(F.col("api_message"), F.lit("Unknown error")))
    )
    return (
        pages.withColumn("outcome", outcome)
        .withColumn("n_items", F.when(F.col("outcome").isin("ok", "empty"), n.cast("int")).otherwise(F.lit(0)))
        .withColumn("message", message)
        .withColumn(
            "total_count",
            F.when(F.col("outcome").isin("ok", "empty", "api_error"), F.col("total_count")),
        )
    )


def latest_copies(pages: DataFrame, key: list[str]) -> DataFrame:
    """The copy of every page fetched last, where ``key`` names a page.

    An archive in fewer files than there are cores has to be dealt out anyway before its bodies are parsed, so
    copies are compared after that one shuffle. Otherwise bodies stay where they are read: see
    :func:`without_older_copies`. Ties on ``fetched_at`` fall to the longer response time, then the higher status,
    then a hash of the body, so the choice never depends on partitioning.
    """
    spark = pages.sparkSession
    if len(pages.inputFiles()) >= spark.sparkContext.defaultParallelism:
        return without_older_copies(pages, key)
    # The explicit count keeps adaptive execution from folding the pages into a handful of tasks.
    return _first_copies(pages.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *key), key)


def without_older_copies(pages: DataFrame, key: list[str]) -> DataFrame:
    """:func:`latest_copies`, moving only pages that landed more than once.

    Repeated pages are found from their key columns alone, and their list is written first: Spark then knows how
    short it is and broadcasts it, and all other pages are passed on within their task. Of a list that is only
    planned, Spark expects a size in proportion to the pages, and would shuffle and sort every body to join it.
    """
    # Two pages with one hash would merely be compared in vain.
    page = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("-")) for c in key]).alias("_page")
    repeated = durable(pages.groupBy(page).count().where("count > 1").select("_page"))
    keyed = pages.select("*", page)
    once = keyed.join(repeated, "_page", "left_anti").select(*pages.columns)
    return once.unionByName(_first_copies(keyed.join(repeated, "_page", "left_semi").select(*pages.columns), key))


def _first_copies(pages: DataFrame, key: list[str]) -> DataFrame:
    order = Window.partitionBy(*key).orderBy(
        F.col("fetched_at").desc(),
        F.col("elapsed_ms").desc(),
        F.col("http_status").desc_nulls_last(),
        F.xxhash64("body").desc(),
    )
    return pages.withColumn("_copy", F.row_number().over(order)).filter("_copy = 1").drop("_copy")


def api_pages(raw_pages: DataFrame, feeds: list[str] | None = None, answered_only: bool = False) -> DataFrame:
    """Latest copy of every landed API page, parsed, with its outcome.

    ``feeds`` narrows the scan; the filter reaches the Parquet reader. With
    ``answered_only`` only responses with status 200 and a body are considered, so the
    latest *answered* copy of a page is used.

    The parsed pages feed many branches of a job (chain rules, items, summaries), so they
    are written once to the session's checkpoint folder, and each branch reads back only the
    columns it needs.
    """
    feeds = feeds or (XML_FEEDS + JSON_FEEDS)
    pages = raw_pages.filter(F.col("feed").isin(*feeds))
    if answered_only:
        pages = pages.filter((F.col("http_status") == 200) & F.col("body").isNotNull())
    latest = latest_copies(pages, PAGE_KEY)
    xml = [f for f in feeds if f in XML_FEEDS]
    js = [f for f in feeds if f in JSON_FEEDS]
    parts = []
    if xml:
        parts.append(parse_xml_pages(latest.filter(F.col("feed").isin(*xml))))
    if js:
        parts.append(parse_json_pages(latest.filter(F.col("feed").isin(*js))))
    parsed = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return durable(with_outcome(parsed))


def page_items(pages: DataFrame) -> DataFrame:
    """One row per item of the usable (``ok``) pages: page identity, ``item_pos`` from 0
    in document order, the page total and the item's ``fields`` and ``lists`` maps."""
    usable = pages.filter(F.col("outcome") == "ok")
    return usable.select(
        "run_id",
        "feed",
        "source_key",
        "bid_type",
        "window_start",
        "page_no",
        "total_count",
        F.posexplode("items").alias("item_pos", "item"),
    ).select(
        "run_id",
        "feed",
        "source_key",
        "bid_type",
        "window_start",
        "page_no",
        F.col("item_pos").cast("int").alias("item_pos"),
        "total_count",
        F.col("item.fields").alias("fields"),
        F.col("item.lists").alias("lists"),
    )


def is_procurement(feed: Column) -> Column:
    return feed.isin(*PROCUREMENT_FEEDS)

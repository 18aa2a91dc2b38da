"""Shared column lists and types of the notice model."""

from __future__ import annotations

from pyspark.sql import types as T

ATTACHMENT = T.StructType([T.StructField("name", T.StringType()), T.StructField("url", T.StringType())])
ATTACHMENTS = T.ArrayType(ATTACHMENT)
EXTRA = T.MapType(T.StringType(), T.StringType())

# The common notice record, in schema order.
NOTICE_FIELDS: list[tuple[str, T.DataType]] = [
    ("source", T.StringType()),
    ("bid_no", T.StringType()),
    ("title", T.StringType()),
    ("organization", T.StringType()),
    ("start_date", T.DateType()),
    ("end_date", T.DateType()),
    ("status", T.StringType()),
    ("url", T.StringType()),
    ("detail_url", T.StringType()),
    ("content", T.StringType()),
    ("budget", T.LongType()),
    ("region", T.StringType()),
    ("category", T.StringType()),
    ("attachments", ATTACHMENTS),
    ("extra", EXTRA),
]
NOTICE_COLUMNS = [name for name, _ in NOTICE_FIELDS]
NOTICE_SCHEMA = T.StructType([T.StructField(n, t) for n, t in NOTICE_FIELDS])

# Page and chain identity. A chain is one pagination sequence of a run; bid_type and
# window_start are null outside the four procurement feeds.
CHAIN_KEY = ["run_id", "bid_type", "window_start"]
PAGE_KEY = CHAIN_KEY + ["page_no"]
ITEM_KEY = PAGE_KEY + ["item_pos"]

PROCUREMENT_FEEDS = ["tender", "award", "contract", "prespec"]
XML_FEEDS = PROCUREMENT_FEEDS + ["ministry"]
JSON_FEEDS = ["program", "subsidy", "startup"]
API_FEEDS = XML_FEEDS[:4] + JSON_FEEDS + ["ministry"]

# The three procurement bid types (services, goods, construction) in their default order.
BID_TYPES = ["용역", "물품", "공사"]

# The `source` value each feed writes into its notices.
FEED_SOURCE = {
    "tender": "나라장터",
    "award": "나라장터",
    "contract": "나라장터",
    "prespec": "나라장터",
    "program": "기업마당",
    "subsidy": "보조금24",
    "startup": "K-Startup",
    "ministry": "중소벤처기업부",
}

# Items per page requested from every API feed.
PAGE_SIZE = 100
# Default page cap of the program, subsidy, startup and ministry feeds.
DEFAULT_API_PAGE_CAP = 50

"""Tenders as they stand: the latest version of each, without those that it replaces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import BID_TYPES, FEED_SOURCE

#: Bid type, number and, after a second dash, version of a tender's key.
TENDER_KEY = rf"(?s)^({'|'.join(BID_TYPES)})-([^-]+)(?:-(.*))?$"
SHOWN = ["bid_no", "title", "organization", "end_date", "status", "url", "budget", "updated_at"]


def current_tenders(notices: DataFrame) -> DataFrame:
    """Per bid type and tender number, the notice with the highest version and the keys of those that it ``replaced``.

    Versions compare as whole numbers of any length; a notice without one ranks lowest. Ties go to the later
    update, then to the larger key. Awards, contracts and draft specifications have keys of another form.
    """
    part = lambda n: F.regexp_extract("bid_no", TENDER_KEY, n)
    tenders = notices.where((F.col("source") == FEED_SOURCE["tender"]) & F.col("bid_no").rlike(TENDER_KEY))
    digits = F.regexp_replace(part(3), "^0+", "")
    # A longer number without leading zeros is larger; numbers of one length compare as text.
    version = F.struct(part(3).rlike(r"^[0-9]+\z").alias("given"), F.when(part(3).rlike(r"^[0-9]+\z"), F.struct(F.length(digits), digits)).alias("number"))
    keyed = tenders.select(part(1).alias("bid_type"), part(2).alias("tender_no"), F.struct(*SHOWN).alias("row"), F.struct(version, "updated_at", "bid_no").alias("rank"))
    found = keyed.groupBy("bid_type", "tender_no").agg(F.max_by("row", "rank").alias("row"), F.sort_array(F.collect_list("row.bid_no")).alias("every"))
    return found.select("bid_type", "tender_no", "row.*", F.array_remove("every", F.col("row.bid_no")).alias("replaced"))

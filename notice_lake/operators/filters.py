"""Row filters of the feeds, as column predicates over items joined to their run.

Each filter is also exposed as a flag so pipelines can mark rows first and drop them
later: chain rules such as the program feed's stale tail depend on rows that the recency
filter removes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import normalize_date
from ..functions.strings import non_empty
from ..schemas import BID_TYPES

# Subsidy items aimed at businesses mention one of these words (company, business owner,
# small merchant, start-up, SME, venture, start-up, corporation, self-employed, mid-sized
# firm, export) in their name, audience, user type or field.
BUSINESS_KEYWORDS = ["기업", "사업자", "소상공인", "창업", "중소", "벤처", "스타트업", "법인", "자영업", "중견", "수출"]
BUSINESS_FIELDS = ["서비스명", "지원대상", "사용자구분", "서비스분야"]


def _field(name: str, fields: Column | None = None) -> Column:
    return (F.col("fields") if fields is None else fields).getItem(name)


def cutoff_day() -> Column:
    """The run's cutoff day: the as-of date minus the look-back in days."""
    return F.date_sub(F.to_date(F.col("as_of")), F.col("days"))


def program_item_date(fields: Column | None = None) -> Column:
    """Program items are dated by the first 10 characters of ``creatPnttm`` (yyyy-MM-dd)."""
    head = F.substring(_field("creatPnttm", fields), 1, 10)
    return F.when(head.rlike(r"^\d{4}-"), F.try_to_date(head, "yyyy-M-d"))


def startup_item_date(fields: Column | None = None) -> Column:
    """Start-up items are dated by their reception start date."""
    return normalize_date(_field("pbanc_rcpt_bgng_dt", fields))


def item_date(feed: str) -> Column:
    return program_item_date() if feed == "program" else startup_item_date()


def is_recent(date: Column) -> Column:
    """Undated items pass; dated ones pass from the cutoff day on."""
    return date.isNull() | (date >= cutoff_day())


def stale_page() -> Column:
    """A program page is stale when its last three items (all, if fewer) are dated before
    the cutoff; an empty page, or one with an undated item among them, is not."""
    n = F.size(F.coalesce(F.col("items"), F.array()))
    last = F.slice(F.col("items"), F.greatest(n - 2, F.lit(1)), F.least(n, F.lit(3)))
    old = F.forall(
        last,
        lambda i: program_item_date(i.getField("fields")).isNotNull()
        & (program_item_date(i.getField("fields")) < cutoff_day()),
    )
    return (n > 0) & F.coalesce(old, F.lit(False))


def recent_only(items: DataFrame, feed: str) -> DataFrame:
    """Program or start-up items dated on or after their run's cutoff day (undated pass)."""
    d = item_date(feed)
    return items.withColumn("item_date", d).withColumn("cutoff", cutoff_day()).filter(is_recent(F.col("item_date")))


def modified_at() -> Column:
    """Subsidy ``수정일시`` (yyyyMMddHHmmss) in the run's local clock."""
    text = _field("수정일시")
    parsed = F.when(text.rlike(r"^\d{14}$"), F.try_to_timestamp(text, F.lit("yyyyMMddHHmmss")))
    return parsed.cast("timestamp_ntz")


def modified_since(items: DataFrame) -> DataFrame:
    """Subsidy items modified at or after ``as_of`` minus the look-back, to the second."""
    since = F.col("as_of") - F.make_dt_interval(F.col("days"))
    return items.withColumn("modified", modified_at()).filter(F.col("modified") >= since)


def recruiting(only_ongoing: Column) -> Column:
    """Start-up items still recruiting (flag exactly ``Y``), unless the run turned the
    filter off; a null setting means on."""
    return ~F.coalesce(only_ongoing, F.lit(True)) | F.coalesce(_field("rcrt_prgs_yn") == "Y", F.lit(False))


def business_text() -> Column:
    return F.concat_ws(" ", *[F.coalesce(_field(n), F.lit("")) for n in BUSINESS_FIELDS])


def is_business() -> Column:
    """True when the subsidy item's text contains any business keyword."""
    return business_text().rlike("|".join(BUSINESS_KEYWORDS))


def business_kept(only_business: Column) -> Column:
    """Keep every item, or only business ones when the run asks for that (null means no)."""
    return ~F.coalesce(only_business, F.lit(False)) | is_business()


def is_complete_subsidy() -> Column:
    """Subsidy items need a non-empty id and name (white space alone counts as present)."""
    return non_empty(_field("서비스ID")).isNotNull() & non_empty(_field("서비스명")).isNotNull()


# bid_types_only stated as plain SQL for DuckDB over the base tables; tests compare the job with it.
BID_TYPES_ONLY_SQL = """
WITH r AS (
  SELECT run_id, coalesce(bid_types, ['용역', '물품', '공사']) AS types FROM runs
)
SELECT p.run_id, p.bid_type, p.window_start, p.page_no, p.fetched_at
FROM raw_pages p JOIN r ON r.run_id = p.run_id
WHERE p.feed IN ('tender', 'award', 'contract', 'prespec')
  AND list_contains(r.types, p.bid_type)
  AND len(list_filter(r.types, lambda t: t IS NULL OR t NOT IN ('용역', '물품', '공사'))) = 0
"""


def run_bid_types(bid_types: Column) -> Column:
    """The run's bid types, all three when not given."""
    return F.coalesce(bid_types, F.array(*[F.lit(t) for t in BID_TYPES]))


def unknown_bid_types(bid_types: Column) -> Column:
    """The values of the run's list that are not a known bid type."""
    known = F.array(*[F.lit(t) for t in BID_TYPES])
    return F.filter(run_bid_types(bid_types), lambda t: ~F.coalesce(F.array_contains(known, t), F.lit(False)))


def bid_type_kept(bid_types: Column, bid_type: Column) -> Column:
    """A procurement page counts when its run names only known types and lists its type."""
    valid = F.size(unknown_bid_types(bid_types)) == 0
    return valid & F.coalesce(F.array_contains(run_bid_types(bid_types), bid_type), F.lit(False))


def bid_type_position(bid_types: Column, bid_type: Column) -> Column:
    """1-based position of the page's bid type in the run's list; null when absent."""
    pos = F.array_position(run_bid_types(bid_types), bid_type)
    return F.when(pos > 0, pos)

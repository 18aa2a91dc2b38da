"""First-seen deduplication and arrival numbering.

Order within a run follows the collector's loops: bid type (its position in the run's list,
none last), request window, page number, item position. ``dedup_first`` keeps the first row
per (run, source, key) with ``row_number() == 1`` over that order; Spark plans this as a
window group limit on both sides of the shuffle, so a hot key (say, many items without an
id) is cut to one row per task before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ARRIVAL_ORDER = ["type_pos", "window_start", "page_no", "item_pos"]


def arrival_columns() -> list[Column]:
    return [
        F.col("type_pos").asc_nulls_last(),
        F.col("window_start").asc_nulls_last(),
        F.col("page_no").asc(),
        F.col("item_pos").asc(),
    ]


def dedup_first(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Keep the first row per key in arrival order (``type_pos`` must be present)."""
    keys = keys or ["run_id", "source", "bid_no"]
    w = Window.partitionBy(*keys).orderBy(*arrival_columns())
    return df.withColumn("_first", F.row_number().over(w)).filter(F.col("_first") == 1).drop("_first")


def _keys_equal(left: list[str], prefix: str) -> Column:
    cond = None
    for c in left:
        e = F.col(c).eqNullSafe(F.col(f"{prefix}{c}"))
        cond = e if cond is None else cond & e
    return cond


def arrival_order(df: DataFrame) -> DataFrame:
    """Number each run's rows 1, 2, ... in arrival order, densely.

    Numbering is sequential within a run, and one run may hold a large share of all rows.
    Rows are counted per page (a partial aggregate) and pages per chain; chain offsets are
    a running sum over the few chain rows of each run, page offsets a running sum over the
    page rows of each chain, and each row adds its rank within its own page. No task
    sorts a whole run, only one chain's page counts at most.
    """
    chain = ["run_id", "type_pos", "window_start"]
    page = chain + ["page_no"]
    pages = df.groupBy(*page).agg(F.count(F.lit(1)).alias("_n"))
    chains = pages.groupBy(*chain).agg(F.sum("_n").alias("_chain_n"))
    chain_order = (
        Window.partitionBy("run_id")
        .orderBy(F.col("type_pos").asc_nulls_last(), F.col("window_start").asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chain_offsets = chains.select(
        *[F.col(c).alias(f"_c_{c}") for c in chain],
        F.coalesce(F.sum("_chain_n").over(chain_order), F.lit(0)).alias("_chain_offset"),
    )
    page_order = Window.partitionBy(*chain).orderBy("page_no").rowsBetween(Window.unboundedPreceding, -1)
    page_offsets = pages.select(*page, F.coalesce(F.sum("_n").over(page_order), F.lit(0)).alias("_page_offset"))
    offsets = page_offsets.join(chain_offsets, _keys_equal(chain, "_c_"), "inner").select(
        *[F.col(c).alias(f"_o_{c}") for c in page], (F.col("_chain_offset") + F.col("_page_offset")).alias("_offset")
    )
    within = Window.partitionBy(*page).orderBy(F.col("item_pos").asc(), F.col("bid_no").asc())
    ranked = df.withColumn("_rank", F.row_number().over(within))
    joined = ranked.join(offsets, _keys_equal(page, "_o_"), "inner")
    return joined.withColumn("arrival", (F.col("_offset") + F.col("_rank")).cast("long")).drop(
        "_rank", "_offset", *[f"_o_{c}" for c in page]
    )

"""How awards compare with the tenders they belong to, and who wins them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .upsert import latest_per_key

AWARD_PREFIX = "낙찰-"


def award_price_ratio(tenders: DataFrame, awards: DataFrame, runs: DataFrame) -> DataFrame:
    """Per bid type and award method: awards, their mean share of the estimated price, and mean bidders.

    Of a notice that several runs delivered, the latest run's row counts. Tenders without a positive
    estimate and awards without an amount are left out; a missing type or method is ``""``.
    """
    extra = lambda name: F.col("extra").getItem(name)
    price = extra("est_price").try_cast("double")
    tender = latest_per_key(tenders, runs).where(price > 0).select(
        "bid_no", price.alias("price"),
        *[F.coalesce(extra(name), F.lit("")).alias(name) for name in ("bid_type", "award_method")],
    )
    bidders = F.when(extra("participant_count").rlike("^[0-9]+$"), extra("participant_count").try_cast("double"))
    award = latest_per_key(awards, runs).where(F.col("budget").isNotNull() & F.col("bid_no").startswith(AWARD_PREFIX)).select(
        F.substring("bid_no", len(AWARD_PREFIX) + 1, 1 << 30).alias("bid_no"), "budget", bidders.alias("bidders")
    )
    return award.join(tender, "bid_no").groupBy("bid_type", "award_method").agg(
        F.count(F.lit(1)).alias("awards"),
        F.avg(F.col("budget") / F.col("price")).alias("mean_ratio"),
        F.avg("bidders").alias("mean_participants"),
    )


def winners_by_org(awards: DataFrame, runs: DataFrame) -> DataFrame:
    """Per organization and winning company: awards, their total amount, and their share of the organization's awards.

    Of an award that several runs delivered, the latest run's row counts. Awards that name no company give no row
    but count in the organization's total. The company's name is that of its latest award which has one.
    """
    extra = lambda name: F.col("extra").getItem(name)
    found = latest_per_key(awards, runs).select("organization", "bid_no", "start_date", "budget", extra("winner_bizno").alias("winner_bizno"), extra("winner_name").alias("name"))
    latest = F.max_by("name", F.when(F.col("name").isNotNull(), F.struct("start_date", "bid_no")))
    companies = found.groupBy("organization", "winner_bizno").agg(latest.alias("winner_name"), F.count(F.lit(1)).alias("awards"), F.sum("budget").alias("total_amount"))
    totals = companies.groupBy(F.col("organization").alias("_org")).agg(F.sum("awards").alias("_all"))
    named = companies.where(F.col("winner_bizno").isNotNull()).join(totals, F.col("organization").eqNullSafe(F.col("_org")))
    return named.select("organization", "winner_bizno", "winner_name", "awards", "total_amount", (F.col("awards") / F.col("_all")).alias("share"))

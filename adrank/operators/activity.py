"""Activity reports per advertiser, product and day.

Each report folds every source to its grain first (partial aggregation
before the shuffle), then combines sources by a union of aligned columns
and one more aggregate, which needs no join and never multiplies rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.functions.days import to_day
from adrank.functions.metrics import ratio
from adrank.operators.counts import ad_counts, countable, views_by_product

KEY = ["date", "advertiser_id", "product_id"]


def _zero(name: str):
    return F.lit(0).cast("bigint").alias(name)


def product_day_activity(ads_views: DataFrame, product_views: DataFrame,
                         advertiser_ids: DataFrame) -> DataFrame:
    """(date, advertiser_id, product_id, impressions, clicks, views), any count >= 1."""
    ads = ad_counts(ads_views, advertiser_ids).select(*KEY, "impressions", "clicks",
                                                      _zero("views"))
    views = views_by_product(product_views, advertiser_ids).select(
        *KEY, _zero("impressions"), _zero("clicks"), "views")
    return (ads.unionByName(views).groupBy(*KEY)
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("impressions", "clicks", "views")]))


def ad_to_view_funnel(ads_views: DataFrame, product_views: DataFrame,
                      advertiser_ids: DataFrame) -> DataFrame:
    """Impressions, clicks and views per product-day, with views per click."""
    a = product_day_activity(ads_views, product_views, advertiser_ids)
    return a.withColumn("views_per_click", ratio("views", "clicks"))


def daily_advertiser_summary(ads_views: DataFrame, product_views: DataFrame,
                             advertiser_ids: DataFrame,
                             with_products_shown: bool = True) -> DataFrame:
    """Per advertiser-day: impressions, clicks, views, products shown, overall CTR."""
    a = product_day_activity(ads_views, product_views, advertiser_ids)
    aggs = [F.sum(c).cast("bigint").alias(c) for c in ("impressions", "clicks", "views")]
    if with_products_shown:
        aggs.append(F.count_if(F.col("impressions") > 0).alias("products_shown"))
    out = a.groupBy("date", "advertiser_id").agg(*aggs)
    return out.withColumn("ctr", ratio("clicks", "impressions"))


def rolling_ctr(ads_views: DataFrame, advertiser_ids: DataFrame, start: dt.date | str,
                end: dt.date | str, days: int = 7) -> DataFrame:
    """Trailing ``days``-day impressions, clicks and CTR per product, for each day in [start, end].

    Each daily count is spread to the ``days`` days whose window contains
    it (a fixed fan-out), so a day with no event of its own still gets its
    trailing totals; one aggregate sums them.
    """
    s, e = F.lit(to_day(start)), F.lit(to_day(end))
    daily = ad_counts(ads_views, advertiser_ids)
    spread = daily.select(
        F.explode(F.sequence(F.col("date"), F.date_add("date", days - 1))).alias("day"),
        "advertiser_id", "product_id", "impressions", "clicks").where(F.col("day").between(s, e))
    out = (spread.groupBy(F.col("day").alias("date"), "advertiser_id", "product_id")
           .agg(F.sum("impressions").cast("bigint").alias(f"impressions_{days}d"),
                F.sum("clicks").cast("bigint").alias(f"clicks_{days}d"))
           .where(F.col(f"impressions_{days}d") >= 1))
    return out.withColumn("rolling_ctr", F.col(f"clicks_{days}d").cast("double")
                          / F.col(f"impressions_{days}d"))


def first_seen(ads_views: DataFrame, product_views: DataFrame,
               advertiser_ids: DataFrame) -> DataFrame:
    """First day of each active advertiser's product in each log, and overall."""
    k = ["advertiser_id", "product_id"]
    ads = (countable(ads_views, advertiser_ids).groupBy(*k)
           .agg(F.min("date").alias("first_ad_date"))
           .select(*k, "first_ad_date", F.lit(None).cast("date").alias("first_view_date")))
    views = (countable(product_views, advertiser_ids).groupBy(*k)
             .agg(F.min("date").alias("first_view_date"))
             .select(*k, F.lit(None).cast("date").alias("first_ad_date"), "first_view_date"))
    out = ads.unionByName(views).groupBy(*k).agg(F.min("first_ad_date").alias("first_ad_date"),
                                                 F.min("first_view_date").alias("first_view_date"))
    return out.select(*k, F.least("first_ad_date", "first_view_date").alias("first_date"),
                      "first_ad_date", "first_view_date")


def event_share(log: DataFrame) -> DataFrame:
    """(advertiser_id, rows, share) of all log rows, nulls in the total.

    The total is one count, which a Parquet log answers from its footers.
    """
    counts = log.groupBy("advertiser_id").agg(F.count(F.lit(1)).alias("rows"))
    total = log.count()
    return (counts.where(F.col("advertiser_id").isNotNull())
            .withColumn("share", F.col("rows") / F.lit(float(total) if total else None)))


def latest_published_day(advertiser_ids: DataFrame, top_ctr: DataFrame,
                         top_views: DataFrame) -> DataFrame:
    """Per listed advertiser, the latest published day of each model (null if none)."""
    ids = advertiser_ids.select("advertiser_id").where(F.col("advertiser_id").isNotNull()).distinct()
    c = top_ctr.groupBy("advertiser_id").agg(F.max("date").alias("last_ctr_day"))
    v = top_views.groupBy("advertiser_id").agg(F.max("date").alias("last_views_day"))
    return (ids.join(c, "advertiser_id", "left").join(v, "advertiser_id", "left")
            .select("advertiser_id", "last_ctr_day", "last_views_day"))


def new_products_per_day(ads_views: DataFrame, product_views: DataFrame,
                         advertiser_ids: DataFrame) -> DataFrame:
    """Per active advertiser and day: products seen, and products seen for the first time.

    A product is seen on a day when it has a counted row of either log that
    day.  The distinct product-days are checkpointed once, then folded twice:
    per advertiser-day, and per product to its first day.
    """
    k = ["date", "advertiser_id", "product_id"]
    seen = (countable(ads_views, advertiser_ids).select(*k)
            .unionByName(countable(product_views, advertiser_ids).select(*k))
            .distinct().checkpoint())
    per_day = seen.groupBy("date", "advertiser_id").agg(F.count(F.lit(1)).alias("products_seen"))
    first = (seen.groupBy("advertiser_id", "product_id").agg(F.min("date").alias("date"))
             .groupBy("date", "advertiser_id").agg(F.count(F.lit(1)).alias("new_products")))
    return (per_day.join(first, ["date", "advertiser_id"], "left")
            .select("date", "advertiser_id", "products_seen",
                    F.coalesce("new_products", F.lit(0)).cast("bigint").alias("new_products")))


def ctr_drop_alerts(ads_views: DataFrame, advertiser_ids: DataFrame, days: int = 7,
                    ratio_below: float = 0.5, min_impressions: int = 20,
                    min_trailing_impressions: int = 50) -> DataFrame:
    """Product-days whose CTR fell below ``ratio_below`` times the trailing CTR.

    The trailing CTR covers the ``days`` days before the day (not the day
    itself).  Both sides need enough impressions to matter.  Each daily count
    is emitted once for its own day and once for each of the following
    ``days`` days (a fixed fan-out, one pass over the logs) and one aggregate
    sums them, so no join is needed.
    """
    daily = ad_counts(ads_views, advertiser_ids)
    offset = F.explode(F.sequence(F.lit(0), F.lit(days))).alias("offset")
    spread = daily.select("date", "advertiser_id", "product_id", "impressions", "clicks", offset)
    own = F.col("offset") == 0
    rows = spread.select(
        F.date_add("date", F.col("offset")).alias("date"), "advertiser_id", "product_id",
        F.when(own, F.col("impressions")).otherwise(0).alias("impressions"),
        F.when(own, F.col("clicks")).otherwise(0).alias("clicks"),
        F.when(own, 0).otherwise(F.col("impressions")).alias("trailing_impressions"),
        F.when(own, 0).otherwise(F.col("clicks")).alias("trailing_clicks"))
    sums = rows.groupBy(*KEY).agg(
        *[F.sum(c).cast("bigint").alias(c)
          for c in ("impressions", "clicks", "trailing_impressions", "trailing_clicks")])
    out = sums.where((F.col("impressions") >= min_impressions)
                     & (F.col("trailing_impressions") >= min_trailing_impressions)
                     & (F.col("trailing_clicks") > 0))
    out = out.withColumn("ctr", F.col("clicks").cast("double") / F.col("impressions")).withColumn(
        "trailing_ctr", F.col("trailing_clicks").cast("double") / F.col("trailing_impressions"))
    return (out.where(F.col("ctr") < F.lit(ratio_below) * F.col("trailing_ctr"))
            .select(*KEY, "impressions", "clicks", "ctr", "trailing_impressions",
                    "trailing_clicks", "trailing_ctr"))

"""Per product and day counts: impressions, clicks, views.

Counted rows have a day, a non-null advertiser and product, and an
advertiser on the allow-list; repeated rows all count.  Only a type of
exactly ``impression`` or ``click`` counts.  Both counts come out of one
aggregate (one shuffle, map-side partial counts), so a hot product is
reduced to one row per map task before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.functions.metrics import ctr
from adrank.operators.active import keep_active

KEY = ["date", "advertiser_id", "product_id"]
IMPRESSION = "impression"
CLICK = "click"


def countable(log: DataFrame, advertiser_ids: DataFrame | None = None) -> DataFrame:
    """Rows that can be counted: a day, non-null ids, an active advertiser."""
    rows = log.where(F.col("date").isNotNull() & F.col("advertiser_id").isNotNull()
                     & F.col("product_id").isNotNull())
    return keep_active(rows, advertiser_ids) if advertiser_ids is not None else rows


def ad_counts(ads_views: DataFrame, advertiser_ids: DataFrame | None = None,
              key: list[str] | None = None) -> DataFrame:
    """(key..., impressions, clicks) for every key with an impression or a click."""
    key = key or KEY
    rows = countable(ads_views, advertiser_ids).where(F.col("type").isin(IMPRESSION, CLICK))
    return rows.groupBy(*key).agg(
        F.count_if(F.col("type") == IMPRESSION).alias("impressions"),
        F.count_if(F.col("type") == CLICK).alias("clicks"))


def ctr_by_product(ads_views: DataFrame, advertiser_ids: DataFrame | None = None,
                   key: list[str] | None = None) -> DataFrame:
    """(date, advertiser_id, product_id, impressions, clicks, ctr), impressions >= 1.

    A product clicked but never shown that day has no CTR and is absent.
    """
    key = key or KEY
    counts = ad_counts(ads_views, advertiser_ids, key).where(F.col("impressions") > 0)
    return counts.select(*key, "impressions", "clicks", ctr().alias("ctr"))


def views_by_product(product_views: DataFrame, advertiser_ids: DataFrame | None = None,
                     key: list[str] | None = None) -> DataFrame:
    """(date, advertiser_id, product_id, views) for every viewed product."""
    key = key or KEY
    return (countable(product_views, advertiser_ids).groupBy(*key)
            .agg(F.count(F.lit(1)).alias("views")))

"""The two recommendation models: top products by CTR and by views.

Each ranking keeps, per advertiser and day, the first ``k`` products by
metric descending and then product_id ascending in binary order.  One plan
handles any number of days because ``date`` is part of every key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.operators.counts import ctr_by_product, views_by_product
from adrank.operators.topk import top_k_per_group
from adrank.functions.days import week_start
from adrank.schemas import MODEL_CTR, MODEL_VIEWS

K = 20


def rank_by_ctr(candidates: DataFrame, k: int = K, group: str = "date",
                rank_col: str | None = None) -> DataFrame:
    return top_k_per_group(candidates, [group, "advertiser_id"],
                           [F.desc("ctr"), F.asc("product_id")], k, rank_col)


def rank_by_views(candidates: DataFrame, k: int = K, group: str = "date",
                  rank_col: str | None = None) -> DataFrame:
    return top_k_per_group(candidates, [group, "advertiser_id"],
                           [F.desc("views"), F.asc("product_id")], k, rank_col)


def top_ctr(ads_views: DataFrame, advertiser_ids: DataFrame, k: int = K) -> DataFrame:
    """(date, advertiser_id, product_id, ctr): the CTR model for every day."""
    return rank_by_ctr(ctr_by_product(ads_views, advertiser_ids), k).select(
        "date", "advertiser_id", "product_id", "ctr")


def top_views(product_views: DataFrame, advertiser_ids: DataFrame, k: int = K) -> DataFrame:
    """(date, advertiser_id, product_id, views): the views model for every day."""
    return rank_by_views(views_by_product(product_views, advertiser_ids), k).select(
        "date", "advertiser_id", "product_id", "views")


def as_rankings(top_ctr_df: DataFrame | None = None,
                top_views_df: DataFrame | None = None) -> DataFrame:
    """Both models in one table: (model, date, advertiser_id, product_id, ctr, views)."""
    parts = []
    if top_ctr_df is not None:
        parts.append(top_ctr_df.select(F.lit(MODEL_CTR).alias("model"), "date", "advertiser_id",
                                       "product_id", F.col("ctr").cast("double").alias("ctr"),
                                       F.lit(None).cast("bigint").alias("views")))
    if top_views_df is not None:
        parts.append(top_views_df.select(F.lit(MODEL_VIEWS).alias("model"), "date",
                                         "advertiser_id", "product_id",
                                         F.lit(None).cast("double").alias("ctr"),
                                         F.col("views").cast("bigint").alias("views")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def weekly_top_ctr(ads_views: DataFrame, advertiser_ids: DataFrame, k: int = K) -> DataFrame:
    """Top ``k`` by CTR per advertiser and Monday-based calendar week."""
    weekly = ads_views.withColumn("week_start", week_start("date"))
    cands = ctr_by_product(weekly, advertiser_ids, ["week_start", "advertiser_id", "product_id"])
    return rank_by_ctr(cands, k, group="week_start").select(
        "week_start", "advertiser_id", "product_id", "impressions", "clicks", "ctr")


def weekly_top_views(product_views: DataFrame, advertiser_ids: DataFrame, k: int = K) -> DataFrame:
    """Top ``k`` by views per advertiser and Monday-based calendar week."""
    weekly = product_views.withColumn("week_start", week_start("date"))
    cands = views_by_product(weekly, advertiser_ids, ["week_start", "advertiser_id", "product_id"])
    return rank_by_views(cands, k, group="week_start").select(
        "week_start", "advertiser_id", "product_id", "views")

"""CTR rankings that account for how much evidence a product has.

The plain CTR ranking puts a product seen once and clicked once at the top.
These variants rank by a CTR that is pulled toward a prior (empirical Bayes)
or by the lower end of its confidence interval (Wilson bound).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.functions.metrics import wilson_lower_bound
from adrank.operators.active import broadcast_per_advertiser
from adrank.operators.counts import KEY, ctr_by_product
from adrank.operators.topk import top_k_per_group

K = 20


def top_ctr_wilson(ads_views: DataFrame, advertiser_ids: DataFrame, k: int = K,
                   z: float = 1.96) -> DataFrame:
    """Top ``k`` per advertiser-day by the lower Wilson bound of CTR.

    The order uses the score rounded to 12 decimals: the bound of a product
    without clicks is exactly 0 in exact arithmetic but floating-point
    leaves noise of about 1e-17, which must not decide ties; equal scores
    then go to the smallest product_id.
    """
    c = ctr_by_product(ads_views, advertiser_ids).withColumn(
        "score", wilson_lower_bound("clicks", "impressions", z))
    order = [F.desc(F.round("score", 12)), F.asc("product_id")]
    return top_k_per_group(c, ["date", "advertiser_id"], order, k).select(
        *KEY, "impressions", "clicks", "score")


def advertiser_priors(ctr_rows: DataFrame) -> DataFrame:
    """Beta(alpha, beta) prior per advertiser, fitted by moments over its product-days.

    With mean m and variance v of the per product-day rate (capped at 1),
    alpha + beta = m (1 - m) / v - 1.  Without spread (v = 0 or too large)
    the prior carries no weight.
    """
    rate = F.least(F.col("ctr"), F.lit(1.0))
    stats = ctr_rows.groupBy("advertiser_id").agg(F.avg(rate).alias("m"),
                                                  F.var_pop(rate).alias("v"))
    strength = F.when((F.col("v") > 0) & (F.col("v") < F.col("m") * (1 - F.col("m"))),
                      F.col("m") * (1 - F.col("m")) / F.col("v") - 1).otherwise(F.lit(0.0))
    return stats.select("advertiser_id", (F.col("m") * strength).alias("prior_alpha"),
                        ((1 - F.col("m")) * strength).alias("prior_beta"))


def top_ctr_smoothed(ads_views: DataFrame, advertiser_ids: DataFrame, k: int = K) -> DataFrame:
    """Top ``k`` per advertiser-day by CTR shrunk toward the advertiser's prior.

    smoothed = (clicks + alpha) / (impressions + alpha + beta).  The prior
    table has one row per active advertiser and is broadcast when the allow-list
    is within the broadcast bound.  The product-day counts feed both the
    priors and the ranking, so they are checkpointed once and the logs are
    scanned once.
    """
    c = ctr_by_product(ads_views, advertiser_ids).checkpoint()
    priors = broadcast_per_advertiser(advertiser_priors(c), advertiser_ids)
    s = c.join(priors, "advertiser_id").withColumn(
        "smoothed_ctr", (F.col("clicks") + F.col("prior_alpha"))
        / (F.col("impressions") + F.col("prior_alpha") + F.col("prior_beta")))
    return top_k_per_group(s, ["date", "advertiser_id"],
                           [F.desc("smoothed_ctr"), F.asc("product_id")], k, "rank").select(
        *KEY, "impressions", "clicks", "ctr", "smoothed_ctr", "rank")

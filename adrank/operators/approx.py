"""Approximate and sampled statistics.

Sketches are Spark's own (HyperLogLog++ for distinct counts, Greenwald-Khanna
for quantiles); both merge partial sketches across tasks, so a hot
advertiser is summarised in fixed memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.operators.counts import CLICK, IMPRESSION, countable, ctr_by_product


def approx_distinct_products(ads_views: DataFrame, advertiser_ids: DataFrame,
                             rsd: float = 0.01) -> DataFrame:
    """(date, advertiser_id, approx_products): HLL++ estimate of distinct products.

    ``rsd`` is the relative standard deviation of the estimate; 1% keeps
    every group well inside a 5% error bound.
    """
    rows = countable(ads_views, advertiser_ids)
    return rows.groupBy("date", "advertiser_id").agg(
        F.approx_count_distinct("product_id", rsd).cast("bigint").alias("approx_products"))


def approx_ctr_quantiles(ads_views: DataFrame, advertiser_ids: DataFrame,
                         accuracy: int = 10_000) -> DataFrame:
    """(advertiser_id, n, ctr_p50, ctr_p90) over an advertiser's product-day CTRs.

    ``percentile_approx`` returns a value of the data whose rank is within
    n / accuracy of the exact rank.
    """
    ctr = ctr_by_product(ads_views, advertiser_ids)
    q = F.percentile_approx("ctr", [0.5, 0.9], accuracy)
    return (ctr.groupBy("advertiser_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("advertiser_id", "n", F.col("q")[0].alias("ctr_p50"),
                    F.col("q")[1].alias("ctr_p90")))


def heavy_hitter_products(product_views: DataFrame, advertiser_ids: DataFrame,
                          min_share: float = 0.005) -> DataFrame:
    """(advertiser_id, product_id, approx_views) for pairs with >= ``min_share`` of views.

    Counts come from one partial-then-final aggregate (exact, so well within
    any approximation bound); the total is one driver-side number summed from
    the per-pair counts, which are checkpointed for the second use.
    """
    pairs = (countable(product_views, advertiser_ids).groupBy("advertiser_id", "product_id")
             .agg(F.count(F.lit(1)).alias("approx_views")).checkpoint())
    total = pairs.agg(F.sum("approx_views")).first()[0] or 0
    return pairs.where(F.col("approx_views") >= F.lit(min_share * total))


def sampled_ctr(ads_views: DataFrame, advertiser_ids: DataFrame, fraction: float = 0.1,
                seed: int = 7) -> DataFrame:
    """Per advertiser-day CTR estimated from a Bernoulli sample of ad events.

    Each event is kept with probability ``fraction``; totals are scaled back
    by 1 / fraction and ``ctr_stderr`` is the binomial standard error of the
    sampled ratio (both null when no impression was sampled).  Sampling is the feature here: only the sampled rows
    reach the aggregate.
    """
    rows = countable(ads_views, advertiser_ids).where(F.col("type").isin(IMPRESSION, CLICK))
    s = rows.sample(withReplacement=False, fraction=fraction, seed=seed)
    agg = s.groupBy("date", "advertiser_id").agg(
        F.count_if(F.col("type") == IMPRESSION).alias("sample_impressions"),
        F.count_if(F.col("type") == CLICK).alias("sample_clicks"))
    n = F.col("sample_impressions")
    p = F.try_divide(F.col("sample_clicks").cast("double"), n)
    return agg.select(
        "date", "advertiser_id", "sample_impressions", "sample_clicks",
        (n / F.lit(fraction)).alias("est_impressions"),
        (F.col("sample_clicks") / F.lit(fraction)).alias("est_clicks"),
        p.alias("est_ctr"),
        F.sqrt(F.try_divide(F.least(p, F.lit(1.0)) * (F.lit(1.0) - F.least(p, F.lit(1.0))), n))
        .alias("ctr_stderr"))

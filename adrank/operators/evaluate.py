"""How well rankings serve: against the next day's clicks, across the catalog, and over time.

A ranking of day D is shown on day D+1, so it is judged by the clicks of D+1.  Rankings and clicks are
stacked and folded by product in one aggregate; nothing is joined, so no key can multiply rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adrank.functions.days import days_before, to_day
from adrank.functions.metrics import ctr
from adrank.operators.counts import IMPRESSION, KEY, ad_counts, countable
from adrank.operators.rankings import K, as_rankings, rank_by_ctr, top_ctr, top_views
from adrank.schemas import MODEL_CTR, MODEL_VIEWS


def _covered(places: DataFrame, clicks: DataFrame, model: str) -> DataFrame:
    """Per ``model``, day and advertiser: what is recommended and which clicks of the next day it covers.

    ``places`` and ``clicks`` have the columns model, date (the ranking's day), advertiser_id and product_id.
    """
    stacked = places.select(model, *KEY, F.lit(1).alias("place"), F.lit(0).cast("bigint").alias("clicks")).unionByName(
        clicks.select(model, *KEY, F.lit(0).alias("place"), "clicks"))
    by_product = stacked.groupBy(model, *KEY).agg(F.max("place").alias("place"), F.sum("clicks").alias("clicks"))
    held = F.col("place") == 1
    return by_product.groupBy(model, "date", "advertiser_id").agg(
        F.count_if(held).alias("recommended"), F.count_if(held & (F.col("clicks") > 0)).alias("clicked"),
        F.sum("clicks").alias("next_day_clicks"), F.sum(F.when(held, F.col("clicks")).otherwise(0)).alias("covered_clicks"))


def _next_day_clicks(counts: DataFrame) -> DataFrame:
    """Clicks per product, under the day whose ranking was shown when they happened."""
    return counts.where(F.col("clicks") > 0).select(
        F.date_sub("date", 1).alias("date"), "advertiser_id", "product_id", "clicks")


def backtest(ads_views: DataFrame, product_views: DataFrame, advertiser_ids: DataFrame, k: int = K) -> DataFrame:
    """Share of the next day's clicks that each model's ranking covers, per day and advertiser.

    Days without a ranking or without clicks on the next day are left out.
    """
    places = as_rankings(top_ctr(ads_views, advertiser_ids, k), top_views(product_views, advertiser_ids, k))
    models = F.explode(F.array(F.lit(MODEL_CTR), F.lit(MODEL_VIEWS))).alias("model")
    clicks = _next_day_clicks(ad_counts(ads_views, advertiser_ids)).select("*", models)
    return (_covered(places, clicks, "model").where((F.col("recommended") > 0) & (F.col("next_day_clicks") > 0))
            .withColumn("covered_share", F.col("covered_clicks") / F.col("next_day_clicks")))


def compare_windows(ads_views: DataFrame, advertiser_ids: DataFrame, first: dt.date | str, last: dt.date | str,
                    windows: tuple[int, ...] = (1, 3, 7, 14), k: int = K) -> DataFrame:
    """Replay CTR rankings over the last 1, 3, ... days for each day from ``first`` to ``last``.

    Per advertiser and window: the next days' clicks, those on recommended products, and whether the
    window is the advertiser's best (the shortest if tied).
    """
    first, last = to_day(first), to_day(last)
    counts = ad_counts(ads_views.where(F.col("date").between(days_before(first, max(windows) - 1),
                                                             days_before(last, -1))), advertiser_ids)
    # A day's counts enter the rankings of that day and of the days after it, by their age.
    ages = F.explode(F.sequence(F.lit(0), F.lit(max(windows) - 1))).alias("age")
    aged = counts.select("*", ages).withColumn("date", F.date_add("date", F.col("age"))).where(
        F.col("date").between(first, last))
    within = lambda name, w: F.sum(F.when(F.col("age") < w, F.col(name)).otherwise(0))
    sums = aged.groupBy(*KEY).agg(F.array(*[
        F.struct(F.lit(w).alias("window_days"), within("impressions", w).alias("impressions"),
                 within("clicks", w).alias("clicks")) for w in windows]).alias("sums"))
    candidates = (sums.select(*KEY, F.inline("sums")).where(F.col("impressions") > 0)
                  .withColumn("ctr", ctr())
                  .withColumn("day_window", F.struct("date", "window_days")))
    places = rank_by_ctr(candidates, k, group="day_window")
    clicks = _next_day_clicks(counts).where(F.col("date").between(first, last)).select(
        "*", F.explode(F.array(*map(F.lit, windows))).alias("window_days"))
    best = Window.partitionBy("advertiser_id").orderBy(F.desc("covered_clicks"), "window_days")
    return (_covered(places, clicks, "window_days").groupBy("advertiser_id", "window_days")
            .agg(F.sum("next_day_clicks").alias("next_day_clicks"), F.sum("covered_clicks").alias("covered_clicks"))
            .where(F.col("next_day_clicks") > 0)
            .withColumn("covered_share", F.col("covered_clicks") / F.col("next_day_clicks"))
            .withColumn("best", F.row_number().over(best) == 1))


def breadth(ads_views: DataFrame, product_views: DataFrame, advertiser_ids: DataFrame, k: int = K) -> DataFrame:
    """How much of each advertiser's catalog a model ever recommends, and how evenly.

    ``gini`` is that of the places per catalog product: 0 if all have equally many, null without any.
    """
    product = ["advertiser_id", "product_id"]
    catalog = (countable(ads_views, advertiser_ids).select(*product)
               .union(countable(product_views, advertiser_ids).select(*product)).distinct()
               .groupBy("advertiser_id").agg(F.count("*").alias("catalog_products")))
    places = as_rankings(top_ctr(ads_views, advertiser_ids, k), top_views(product_views, advertiser_ids, k))
    held = places.groupBy("model", *product).agg(F.count("*").alias("places"))
    # Products without a place come first and add nothing, so ranks count down from the largest.
    down = F.row_number().over(Window.partitionBy("model", "advertiser_id").orderBy(F.desc("places")))
    sums = held.withColumn("down", down).groupBy("model", "advertiser_id").agg(
        F.count("*").alias("recommended_products"), F.sum("places").alias("places"),
        F.sum(F.col("down") * F.col("places")).alias("ranked"))
    both = catalog.select("*", F.explode(F.array(F.lit(MODEL_CTR), F.lit(MODEL_VIEWS))).alias("model"))
    n, total = F.col("catalog_products"), F.coalesce("places", F.lit(0))
    # sum of (2i - n - 1) x_i with i = n + 1 - down
    gini = ((n + 1) * F.col("places") - 2 * F.col("ranked")) / (n * F.col("places"))
    recommended = F.coalesce("recommended_products", F.lit(0))
    return both.join(sums, ["model", "advertiser_id"], "left").select(
        "model", "advertiser_id", "catalog_products", recommended.alias("recommended_products"), total.alias("places"),
        (recommended / n).alias("coverage"), gini.alias("gini"))


def lagged_correlation(ads_views: DataFrame, product_views: DataFrame, advertiser_ids: DataFrame,
                       first: dt.date | str, last: dt.date | str, max_lag: int = 7) -> DataFrame:
    """Correlate week-on-week changes in impressions with those in views up to ``max_lag`` days later.

    Days without events count as 0.  The correlation is null where one of the two never varies.
    """
    first, last = to_day(first), to_day(last)
    days = (last - first).days + 1
    shown = countable(ads_views, advertiser_ids).where(F.col("type") == IMPRESSION)
    one, none = F.lit(1), F.lit(0)
    events = shown.select("advertiser_id", "date", one.alias("ads"), none.alias("views")).union(
        countable(product_views, advertiser_ids).select("advertiser_id", "date", none, one))
    daily = (events.where(F.col("date").between(first, last)).groupBy("advertiser_id", "date")
             .agg(F.sum("ads").alias("ads"), F.sum("views").alias("views"))
             .withColumn("day", F.date_diff("date", F.lit(first))))
    # One map entry per day of the range.
    series = daily.groupBy("advertiser_id").agg(*[
        F.map_from_entries(F.collect_list(F.struct("day", name))).alias(name) for name in ("ads", "views")])
    at = lambda name, day: F.coalesce(F.try_element_at(name, day), F.lit(0))
    change = lambda name, day: (at(name, day) - at(name, day - 7)).cast("double")
    pairs = (series.select("*", F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag_days"))
             .select("*", F.explode(F.sequence(F.lit(7), F.lit(days - 1) - F.col("lag_days"))).alias("day"))
             .select("advertiser_id", "lag_days", change("ads", F.col("day")).alias("x"),
                     change("views", F.col("day") + F.col("lag_days")).alias("y")))
    varies = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    pearson = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    return pairs.groupBy("advertiser_id", "lag_days").agg(F.count("*").alias("pairs"), F.when(
        varies, F.greatest(F.least(pearson, F.lit(1.0)), F.lit(-1.0))).alias("correlation"))

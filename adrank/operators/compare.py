"""Comparisons between rankings: across models, days, and systems.

All of them work on rankings, which hold at most k rows per advertiser-day,
so their shuffles are small.  Set comparisons are written as a union of
flagged rows and one aggregate rather than outer joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adrank.functions.days import to_day
from adrank.operators.active import bounded_broadcast

KEY = ["date", "advertiser_id", "product_id"]


def _flagged(df: DataFrame, a: int, b: int, date_col=None) -> DataFrame:
    d = F.col("date") if date_col is None else date_col
    return df.select(d.alias("date"), "advertiser_id", "product_id", F.lit(a).alias("a"),
                     F.lit(b).alias("b"))


def ranking_overlap(top_ctr: DataFrame, top_views: DataFrame) -> DataFrame:
    """(date, advertiser_id, ctr_products, views_products, common, jaccard)."""
    both = _flagged(top_ctr, 1, 0).unionByName(_flagged(top_views, 0, 1))
    per_product = both.groupBy(*KEY).agg(F.max("a").alias("a"), F.max("b").alias("b"))
    out = per_product.groupBy("date", "advertiser_id").agg(
        F.sum("a").cast("bigint").alias("ctr_products"),
        F.sum("b").cast("bigint").alias("views_products"),
        F.count_if((F.col("a") == 1) & (F.col("b") == 1)).alias("common"))
    union = F.col("ctr_products") + F.col("views_products") - F.col("common")
    return out.withColumn("jaccard", F.col("common").cast("double") / union)


def rank_movers(top_ctr: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Products entering or leaving an advertiser's ranking from D-1 to D, D in [start, end].

    Each day's set is compared with the set of the previous calendar day
    (empty when missing).  Every ranking row is emitted twice in one pass,
    flagged as "now" on its own day and as "before" on the next day; one
    aggregate per key then tells which side holds it.
    """
    s, e = F.lit(to_day(start)), F.lit(to_day(end))
    sides = F.array(
        F.struct(F.col("date").alias("day"), F.lit(1).alias("now"), F.lit(0).alias("before")),
        F.struct(F.date_add("date", 1).alias("day"), F.lit(0).alias("now"),
                 F.lit(1).alias("before")))
    rows = (top_ctr.select("advertiser_id", "product_id", F.explode(sides).alias("s"))
            .select(F.col("s.day").alias("date"), "advertiser_id", "product_id", "s.now",
                    "s.before")
            .where(F.col("date").between(s, e)))
    per_key = rows.groupBy(*KEY).agg(F.max("now").alias("now"), F.max("before").alias("before"))
    change = (F.when((F.col("now") == 1) & (F.col("before") == 0), F.lit("entered"))
              .when((F.col("now") == 0) & (F.col("before") == 1), F.lit("left")))
    return per_key.select(*KEY, change.alias("change")).where(F.col("change").isNotNull())


def streaks(top_ctr: DataFrame) -> DataFrame:
    """Maximal runs of consecutive days a product stayed in its advertiser's ranking.

    Gaps and islands: within a product, date minus its row number is
    constant along a run of consecutive days.
    """
    w = Window.partitionBy("advertiser_id", "product_id").orderBy("date")
    days = top_ctr.select("advertiser_id", "product_id", "date").distinct()
    runs = days.withColumn("run", F.date_sub("date", F.row_number().over(w).cast("int")))
    return (runs.groupBy("advertiser_id", "product_id", "run")
            .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"))
            .select("advertiser_id", "product_id", "start_date", "end_date",
                    (F.datediff("end_date", "start_date") + 1).cast("int").alias("days")))


def side_by_side(top_ctr_ranked: DataFrame, top_views_ranked: DataFrame) -> DataFrame:
    """Products in both daily rankings with both metrics and both 1-based positions.

    Inputs carry ``ctr_rank`` / ``views_rank``; each side has one row per key,
    so the inner join cannot multiply rows.
    """
    c = top_ctr_ranked.select(*KEY, "ctr", F.col("ctr_rank").cast("int").alias("ctr_rank"))
    v = top_views_ranked.select(*KEY, "views", F.col("views_rank").cast("int").alias("views_rank"))
    return c.join(v, KEY, "inner").select(*KEY, "ctr", "views", "ctr_rank", "views_rank")


def reconcile(published_top_ctr: DataFrame, computed_top_ctr: DataFrame,
              tolerance: float = 1e-9) -> DataFrame:
    """Differences between published and recomputed CTR rankings on shared days.

    Statuses: 'different' (same key, other ctr), 'published_only',
    'computed_only'.  The computed side has one row per key, so the full
    outer join on the key cannot multiply rows; both sides are first cut to
    the days they share (a day list, bounded by the calendar).  The computed
    ranking is used three times, so it is checkpointed once (a small table:
    at most k rows per advertiser-day) instead of being recomputed from the
    logs for each use.
    """
    pub = published_top_ctr.select(*KEY, F.col("ctr").alias("published_ctr")).distinct()
    comp = computed_top_ctr.select(*KEY, F.col("ctr").alias("computed_ctr")).checkpoint()
    shared = (pub.select("date").distinct()
              .join(comp.select("date").distinct(), "date", "inner"))
    shared = bounded_broadcast(shared, 100_000)
    pub = pub.join(shared, "date", "left_semi")
    comp = comp.join(shared, "date", "left_semi")
    j = pub.join(comp, KEY, "full_outer")
    status = (F.when(F.col("published_ctr").isNull(), F.lit("computed_only"))
              .when(F.col("computed_ctr").isNull(), F.lit("published_only"))
              .when(F.abs(F.col("published_ctr") - F.col("computed_ctr")) > tolerance,
                    F.lit("different")))
    return (j.select(*KEY, "published_ctr", "computed_ctr", status.alias("status"))
            .where(F.col("status").isNotNull()))


def missing_publications(computed: DataFrame, published: DataFrame, model: str) -> DataFrame:
    """(model, date, advertiser_id, ranked_products) with no published row that day."""
    groups = computed.groupBy("date", "advertiser_id").agg(
        F.count(F.lit(1)).alias("ranked_products"))
    held = published.select("date", "advertiser_id").where(F.col("date").isNotNull()).distinct()
    return (groups.join(held, ["date", "advertiser_id"], "left_anti")
            .select(F.lit(model).alias("model"), "date", "advertiser_id", "ranked_products"))

"""Global statistics of the published rankings.

They cover the published top-k rows only, over all days and advertisers,
every stored row counted; rows without a readable day only miss from the
per-day statistics.  Means are plain means of ratios.  Ties go to the
smallest product_id or the earliest day.  Each statistic is a hash
aggregate; the three "top 1" answers end in a global ordered limit of one
row, which Spark runs as a per-task top-1 and a single merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.functions.days import day_text


def most_viewed_product(top_views: DataFrame) -> DataFrame:
    """(product_id, max_views): the largest single advertiser-day view count."""
    return (top_views.groupBy("product_id").agg(F.max("views").cast("bigint").alias("max_views"))
            .orderBy(F.desc("max_views"), F.asc("product_id")).limit(1))


def highest_avg_ctr_product(top_ctr: DataFrame) -> DataFrame:
    """(product_id, avg_ctr): the product with the highest mean CTR.

    Means are compared to 12 decimals, so rounding noise never breaks a tie.
    """
    return (top_ctr.groupBy("product_id").agg(F.avg("ctr").alias("avg_ctr"))
            .orderBy(F.desc(F.round("avg_ctr", 12)), F.asc("product_id")).limit(1))


def highest_views_day(top_views: DataFrame) -> DataFrame:
    """(date, total_views): the day with the most published views."""
    return (top_views.where("date is not null").groupBy("date").agg(F.sum("views").cast("bigint").alias("total_views"))
            .orderBy(F.desc("total_views"), F.asc_nulls_last("date")).limit(1))


def avg_ctr_by_day(top_ctr: DataFrame) -> DataFrame:
    """(date, avg_ctr) per day, newest first."""
    return (top_ctr.where("date is not null").groupBy("date").agg(F.avg("ctr").alias("avg_ctr"))
            .orderBy(F.desc_nulls_last("date")))


def stats_summary(top_ctr: DataFrame, top_views: DataFrame) -> DataFrame:
    """The four statistics as one row of maps.

    Each part is a one-row (or empty) frame with one map column; a union and
    a global ``first(ignorenulls)`` put them on one row without a join.  On
    empty tables the first three are null and ``avg_ctr_day`` is an empty
    map.  ``avg_ctr_day`` collects one entry per published day, a bounded
    number.
    """
    mv = most_viewed_product(top_views).select(
        F.create_map("product_id", "max_views").alias("most_viewed_product"))
    hc = highest_avg_ctr_product(top_ctr).select(
        F.create_map("product_id", "avg_ctr").alias("highest_avg_ctr_product"))
    hd = highest_views_day(top_views).select(
        F.create_map(day_text("date"), F.col("total_views")).alias("highest_views_day"))
    days = (top_ctr.where("date is not null").groupBy("date").agg(F.avg("ctr").alias("avg_ctr"))
            .agg(F.map_from_entries(F.sort_array(F.collect_list(
                F.struct(day_text("date").alias("k"), F.col("avg_ctr").alias("v"))),
                asc=False)).alias("avg_ctr_day")))
    parts = mv.unionByName(hc, allowMissingColumns=True).unionByName(
        hd, allowMissingColumns=True).unionByName(days, allowMissingColumns=True)
    return parts.agg(
        F.first("most_viewed_product", ignorenulls=True).alias("most_viewed_product"),
        F.first("highest_avg_ctr_product", ignorenulls=True).alias("highest_avg_ctr_product"),
        F.first("highest_views_day", ignorenulls=True).alias("highest_views_day"),
        F.coalesce(F.first("avg_ctr_day", ignorenulls=True),
                   F.create_map().cast("map<string,double>")).alias("avg_ctr_day"))


def stats_json(top_ctr: DataFrame, top_views: DataFrame) -> DataFrame:
    """The statistics document as one JSON text column, nulls written as null."""
    s = stats_summary(top_ctr, top_views)
    return s.select(F.to_json(F.struct(*s.columns), {"ignoreNullFields": "false"}).alias("stats"))

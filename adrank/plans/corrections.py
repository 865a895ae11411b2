"""Changes to published rankings after their daily run: late events, new advertisers, gaps.

Each change replaces or adds whole advertiser-days and leaves all others as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adrank import schemas
from adrank.functions.days import to_day, utc_instant
from adrank.operators.active import bounded_broadcast
from adrank.operators.rankings import K, as_rankings, top_ctr, top_views
from adrank.plans.publish import RankingTargets, ctr_table_rows, upsert_advertiser_days, views_table_rows
from adrank.sources import lake
from adrank.tables import Tables

#: The daily run of a day starts at this hour (UTC) of the day after.
RUN_HOUR = 6


def landed_before_run(log: DataFrame) -> DataFrame:
    """The rows that the daily run of their day could see."""
    return log.where(F.col("ingested_at") < utc_instant("date", 1, RUN_HOUR))


def publish_first_rankings(sources: Tables, targets: RankingTargets, k: int = K) -> None:
    """Publish each day's rankings as its daily run made them, without later rows."""
    active = sources.advertiser_ids()
    lake.write_partitioned(ctr_table_rows(top_ctr(landed_before_run(sources.ads_views()), active, k)),
                           targets.top_ctr, fmt=targets.fmt)
    lake.write_partitioned(views_table_rows(top_views(landed_before_run(sources.product_views()), active, k)),
                           targets.top_views, fmt=targets.fmt)


def changed_advertiser_days(old: DataFrame, new: DataFrame) -> DataFrame:
    """(date, advertiser_id) for which two tables of the same columns hold different rows."""
    tagged = old.select("*", F.lit(-1).alias("_side")).unionByName(new.select("*", F.lit(1).alias("_side")))
    return (tagged.groupBy(*new.columns).agg(F.sum("_side").alias("_more")).where("_more <> 0")
            .select("date", "advertiser_id").distinct())


def republish_changed(sources: Tables, targets: RankingTargets, staging: str, k: int = K) -> DataFrame:
    """Rank all events again and replace the published advertiser-days whose ranking has changed.

    Returns the new rows of both models.  Without changes nothing is written.  ``staging`` is a
    new folder for each correction; a correction that failed is finished by running it with the same one.
    """
    spark, active = sources.spark, sources.advertiser_ids()
    corrected = []
    for name, schema, target, ranking in (
            ("top_ctr", schemas.TOP_CTR_TABLE, targets.top_ctr, ctr_table_rows(top_ctr(sources.ads_views(), active, k))),
            ("top_views", schemas.TOP_VIEWS_TABLE, targets.top_views,
             views_table_rows(top_views(sources.product_views(), active, k)))):
        ranking.write.mode("overwrite").parquet(f"{staging}/{name}/final")
        final = spark.read.schema(schema).parquet(f"{staging}/{name}/final")
        changed = changed_advertiser_days(lake.read_partitioned_or_empty(spark, target, schema, targets.fmt), final)
        lake.write_partitioned(final.join(changed, ["date", "advertiser_id"], "left_semi"), f"{staging}/{name}/changed")
        rows = lake.read_partitioned_or_empty(spark, f"{staging}/{name}/changed", schema)
        upsert_advertiser_days(rows, target, f"{staging}/{name}", schema, targets.fmt)
        corrected.append(rows)
    return as_rankings(*corrected)


def onboard_advertisers(sources: Tables, targets: RankingTargets, staging: str, k: int = K) -> None:
    """Publish all past days of the advertisers that are on the allow-list but in no published row.

    Each model looks for its own new advertisers.  Days that hold other advertisers keep their rows.
    Running it again adds nothing; ``staging`` is used as in :func:`republish_changed`.
    """
    spark = sources.spark
    for name, schema, target, rank in (
            ("top_ctr", schemas.TOP_CTR_TABLE, targets.top_ctr,
             lambda new: ctr_table_rows(top_ctr(sources.ads_views(), new, k))),
            ("top_views", schemas.TOP_VIEWS_TABLE, targets.top_views,
             lambda new: views_table_rows(top_views(sources.product_views(), new, k)))):
        # Creates the table if it is absent, and replaces no day.
        lake.write_partitioned(spark.createDataFrame([], schema), target, fmt=targets.fmt)
        known = lake.read_partitioned(spark, target, schema, targets.fmt).select("advertiser_id").distinct()
        newcomers = sources.advertiser_ids().join(known, "advertiser_id", "left_anti").distinct()
        path = f"{staging}/{name}/new"
        lake.write_partitioned(rank(newcomers), path)
        upsert_advertiser_days(lake.read_partitioned_or_empty(spark, path, schema), target, f"{staging}/{name}",
                               schema, targets.fmt)


def latest_answers(top_ctr_rows: DataFrame, top_views_rows: DataFrame, advertiser_ids: DataFrame,
                   first: dt.date | str, last: dt.date | str) -> DataFrame:
    """What clients are answered on each day from ``first`` to ``last``.

    That is, per advertiser and model, the different rows of the latest ranking before the served day,
    however old.  A ranking is served from the day after its own until the next one's day.
    """
    first, last = F.lit(to_day(first)), F.lit(to_day(last))
    listed = bounded_broadcast(advertiser_ids.select("advertiser_id").distinct())
    rows = (as_rankings(top_ctr_rows, top_views_rows).where(F.col("date").isNotNull() & (F.col("date") < last))
            .join(listed, "advertiser_id", "left_semi").distinct())
    by_day = Window.partitionBy("model", "advertiser_id").orderBy("date")
    served = (rows.select("model", "advertiser_id", "date").distinct()
              .withColumn("from", F.greatest(F.date_add("date", 1), first))
              .withColumn("until", F.least(F.coalesce(F.lead("date").over(by_day), last), last))
              .where(F.col("from") <= F.col("until"))
              .select("model", "advertiser_id", "date", F.explode(F.sequence("from", "until")).alias("served_on")))
    return rows.join(served, ["model", "advertiser_id", "date"]).select(
        "served_on", "advertiser_id", "model", "product_id", "ctr", "views", F.col("date").alias("ranked_on"))

"""Publishing rankings into date-partitioned lake tables.

The CTR and views tables are written independently (Spark cannot commit two
tables together); each write replaces only the days it publishes, so a
failed run is repaired by running it again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from adrank import schemas
from adrank.functions.days import to_day
from adrank.operators.rankings import as_rankings
from adrank.sources import lake


@dataclass(frozen=True)
class RankingTargets:
    """Where the two published ranking tables live."""

    top_ctr: str
    top_views: str
    fmt: str = "parquet"


def ctr_table_rows(ranking: DataFrame) -> DataFrame:
    return ranking.select("advertiser_id", "product_id", F.col("ctr").cast("double").alias("ctr"),
                          "date")


def views_table_rows(ranking: DataFrame) -> DataFrame:
    return ranking.select("advertiser_id", "product_id",
                          F.col("views").cast("bigint").alias("views"), "date")


def publish(top_ctr: DataFrame | None, top_views: DataFrame | None, targets: RankingTargets,
            days: Iterable[dt.date | str]) -> dict[str, list[dt.date]]:
    """Make ``days`` of each target hold exactly the given ranking.

    Returns, per model, the days that came out empty (and were cleared).
    """
    days = [to_day(d) for d in days]
    cleared = {}
    if top_ctr is not None:
        cleared[schemas.MODEL_CTR] = lake.replace_days(ctr_table_rows(top_ctr), targets.top_ctr,
                                                       days, targets.fmt)
    if top_views is not None:
        cleared[schemas.MODEL_VIEWS] = lake.replace_days(views_table_rows(top_views),
                                                         targets.top_views, days, targets.fmt)
    return cleared


def read_top_ctr(spark: SparkSession, targets: RankingTargets, start=None, end=None) -> DataFrame:
    return lake.read_partitioned(spark, targets.top_ctr, schemas.TOP_CTR_TABLE, targets.fmt,
                                 start, end)


def read_top_views(spark: SparkSession, targets: RankingTargets, start=None,
                   end=None) -> DataFrame:
    return lake.read_partitioned(spark, targets.top_views, schemas.TOP_VIEWS_TABLE, targets.fmt,
                                 start, end)


def read_rankings(spark: SparkSession, targets: RankingTargets, start=None,
                  end=None) -> DataFrame:
    """Both targets as one (model, date, advertiser_id, product_id, ctr, views) table."""
    return as_rankings(read_top_ctr(spark, targets, start, end),
                       read_top_views(spark, targets, start, end))


def seed_targets(published_top_ctr: DataFrame | None, published_top_views: DataFrame | None,
                 targets: RankingTargets) -> None:
    """Load rankings of the old system into the lake tables, every row as stored.

    Existing days of the targets are replaced by the imported rows.
    """
    if published_top_ctr is not None:
        lake.write_partitioned(ctr_table_rows(published_top_ctr), targets.top_ctr,
                               fmt=targets.fmt)
    if published_top_views is not None:
        lake.write_partitioned(views_table_rows(published_top_views), targets.top_views,
                               fmt=targets.fmt)


def upsert_advertiser_days(new_rows: DataFrame, target: str, staging: str,
                           schema=schemas.TOP_CTR_TABLE, fmt: str = "parquet") -> list[dt.date]:
    """Merge ``new_rows`` into ``target`` keyed by (date, advertiser_id).

    Every stored row of a (date, advertiser_id) pair that has new rows is
    replaced by the new rows; other pairs keep all stored rows, repeats
    included, even on merged days.  The merged days are first written to
    ``staging`` (a new folder for each merge), which cuts the lineage between
    reading and overwriting the target.  Their list of days is written last:
    where a rerun finds it, the staged copy is complete and goes into the target as it is,
    since the target may be half replaced by then.
    """
    spark = new_rows.sparkSession
    day_list = StructType([StructField("date", DateType())])
    done = lake.read_partitioned_or_empty(spark, f"{staging}/days", day_list)
    if days := sorted(r[0] for r in done.collect()):
        staged = lake.read_partitioned(spark, f"{staging}/rows", schema, fmt)
        lake.replace_days(staged, target, days, fmt)
        return days
    new_rows = new_rows.select(schema.fieldNames())
    days = sorted(r[0] for r in new_rows.select("date").distinct().collect())
    if not days:
        return []
    old = lake.read_partitioned_or_empty(spark, target, schema, fmt).where(F.col("date").isin(days))
    keys = new_rows.select("date", "advertiser_id").distinct()
    merged = old.join(keys, ["date", "advertiser_id"], "left_anti").unionByName(new_rows)
    lake.write_partitioned(merged, f"{staging}/rows", fmt=fmt)
    spark.createDataFrame([(d,) for d in days], day_list).coalesce(1).write.mode("overwrite").parquet(
        f"{staging}/days")
    staged = lake.read_partitioned(spark, f"{staging}/rows", schema, fmt)
    lake.replace_days(staged, target, days, fmt)
    return days

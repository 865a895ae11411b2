"""The daily ranking job, its backfill and its catch-up.

A run for run date T ranks data day T-1.  The run keeps that day's rows of
active advertisers, writes them as the day's snapshot of each log, ranks
products from the snapshot (so the raw logs are scanned once and the
ranking's lineage starts at a written table), and publishes both rankings
into date-partitioned tables.  A backfill does the same for a whole range of
days in one job: ``date`` is part of every key, so no loop over days is
needed and days never mix.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank import schemas
from adrank.functions.days import days_before, to_day
from adrank.operators.active import keep_active
from adrank.operators.rankings import K, top_ctr, top_views
from adrank.plans.publish import RankingTargets, publish
from adrank.sources import lake
from adrank.tables import Tables


@dataclass(frozen=True)
class SnapshotTargets:
    """Where the dated snapshots of the filtered logs are written."""

    ads_views: str
    product_views: str
    fmt: str = "parquet"


def data_day(run_date: dt.date | str) -> dt.date:
    """The day a run processes: the day before its run date."""
    return days_before(run_date, 1)


def day_span(start: dt.date | str, end: dt.date | str) -> list[dt.date]:
    s, e = to_day(start), to_day(end)
    return [s + dt.timedelta(days=i) for i in range((e - s).days + 1)]


def filter_events(log: DataFrame, advertiser_ids: DataFrame, start: dt.date | str,
                  end: dt.date | str | None = None) -> DataFrame:
    """Rows of a typed log whose day is in [start, end] and whose advertiser is active.

    Null products and every type value stay: they are dropped only when
    counting.
    """
    end = start if end is None else end
    rows = log.where(F.col("date").between(F.lit(to_day(start)), F.lit(to_day(end))))
    return keep_active(rows, advertiser_ids)


def write_snapshots(sources: Tables, snapshots: SnapshotTargets, start: dt.date | str,
                    end: dt.date | str, models: tuple[str, ...]) -> tuple[DataFrame | None,
                                                                           DataFrame | None]:
    """Write the filtered logs of [start, end] as dated snapshots; return them re-read."""
    spark = sources.spark
    days = day_span(start, end)
    ads = pv = None
    active = sources.advertiser_ids()
    if schemas.MODEL_CTR in models:
        lake.replace_days(filter_events(sources.ads_views(start, end), active, start, end),
                          snapshots.ads_views, days, snapshots.fmt, cache=False)
        ads = lake.read_partitioned(spark, snapshots.ads_views, schemas.ADS_VIEWS_PART,
                                    snapshots.fmt, start, end)
    if schemas.MODEL_VIEWS in models:
        lake.replace_days(filter_events(sources.product_views(start, end), active, start, end),
                          snapshots.product_views, days, snapshots.fmt, cache=False)
        pv = lake.read_partitioned(spark, snapshots.product_views, schemas.PRODUCT_VIEWS_PART,
                                   snapshots.fmt, start, end)
    return ads, pv


def rank_days(sources: Tables, targets: RankingTargets, start: dt.date | str,
              end: dt.date | str, k: int = K, snapshots: SnapshotTargets | None = None,
              models: tuple[str, ...] = (schemas.MODEL_CTR, schemas.MODEL_VIEWS)) -> dict:
    """Rank and publish every data day in [start, end] in one pass per model."""
    active = sources.advertiser_ids()
    if snapshots is not None:
        ads, pv = write_snapshots(sources, snapshots, start, end, models)
        # snapshot rows are already filtered to active advertisers
        rank_ctr = top_ctr(ads, None, k) if ads is not None else None
        rank_views = top_views(pv, None, k) if pv is not None else None
    else:
        rank_ctr = (top_ctr(sources.ads_views(start, end), active, k)
                    if schemas.MODEL_CTR in models else None)
        rank_views = (top_views(sources.product_views(start, end), active, k)
                      if schemas.MODEL_VIEWS in models else None)
    return publish(rank_ctr, rank_views, targets, day_span(start, end))


def run_day(sources: Tables, targets: RankingTargets, run_date: dt.date | str, k: int = K,
            snapshots: SnapshotTargets | None = None,
            models: tuple[str, ...] = (schemas.MODEL_CTR, schemas.MODEL_VIEWS)) -> dict:
    """The daily job for ``run_date``: rank and publish day ``run_date - 1``."""
    day = data_day(run_date)
    return rank_days(sources, targets, day, day, k, snapshots, models)


def backfill(sources: Tables, targets: RankingTargets, first_run: dt.date | str,
             last_run: dt.date | str, k: int = K, snapshots: SnapshotTargets | None = None,
             models: tuple[str, ...] = (schemas.MODEL_CTR, schemas.MODEL_VIEWS)) -> dict:
    """Every daily run from ``first_run`` to ``last_run`` as one job."""
    return rank_days(sources, targets, data_day(first_run), data_day(last_run), k, snapshots,
                     models)


def missing_days(spark: SparkSession, target: str, schema, start: dt.date | str,
                 end: dt.date | str, fmt: str = "parquet") -> list[dt.date]:
    """Days of [start, end] for which ``target`` holds no row."""
    held = {r[0] for r in lake.days_present(spark, target, schema, fmt).collect()}
    return [d for d in day_span(start, end) if d not in held]


def catch_up(sources: Tables, targets: RankingTargets, start: dt.date | str,
             end: dt.date | str, k: int = K) -> dict[str, list[dt.date]]:
    """Publish only the days of [start, end] that each target does not hold yet.

    Present days are neither recomputed nor touched; running it again adds
    nothing.  Returns the days published per model.
    """
    spark = sources.spark
    todo = {
        schemas.MODEL_CTR: missing_days(spark, targets.top_ctr, schemas.TOP_CTR_TABLE, start, end,
                                        targets.fmt),
        schemas.MODEL_VIEWS: missing_days(spark, targets.top_views, schemas.TOP_VIEWS_TABLE,
                                          start, end, targets.fmt),
    }
    active = sources.advertiser_ids()
    if todo[schemas.MODEL_CTR]:
        days = todo[schemas.MODEL_CTR]
        ads = sources.ads_views(days[0], days[-1]).where(F.col("date").isin(days))
        publish(top_ctr(ads, active, k), None, targets, days)
    if todo[schemas.MODEL_VIEWS]:
        days = todo[schemas.MODEL_VIEWS]
        pv = sources.product_views(days[0], days[-1]).where(F.col("date").isin(days))
        publish(None, top_views(pv, active, k), targets, days)
    return todo

"""Ready-made jobs over one deployment's input tables.

Each function takes a session and the folder holding the input tables
(``ads_views``, ``product_views``, ``advertiser_ids``, ``published_top_ctr``,
``published_top_views``) and returns the job's result as a DataFrame.  Jobs
that publish write into a fresh folder under ``spark.checkpoint.dir`` and
return what they wrote, read back.  The days and run dates below are those of
the May 2024 log these jobs were written for; the functions they call take
them as arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank import schemas
from adrank.operators import (activity, approx, compare, counts, evaluate, lookups, models, quality,
                              rankings, repair, scoring, stats)
from adrank.plans import corrections, daily
from adrank.plans.publish import RankingTargets, read_rankings
from adrank.session import work_dir
from adrank.sources import lake
from adrank.tables import Tables

LOG_START = dt.date(2024, 5, 1)
LOG_END = dt.date(2024, 5, 31)
LOOKUP_TODAY = dt.date(2024, 5, 1)


def _targets(spark: SparkSession, name: str) -> RankingTargets:
    root = work_dir(spark, name)
    return RankingTargets(f"{root}/top_ctr", f"{root}/top_views")


def _snapshots(spark: SparkSession, name: str) -> daily.SnapshotTargets:
    root = work_dir(spark, name)
    return daily.SnapshotTargets(f"{root}/ads_views", f"{root}/product_views")


# --- loading -----------------------------------------------------------------

def load_ads_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw ad-event log, typed by a declared schema, day parsed strictly."""
    return Tables(spark, tables_dir).ads_views()


def load_product_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw product-view log, typed by a declared schema, day parsed strictly."""
    return Tables(spark, tables_dir).product_views()


# --- filtering and snapshots ---------------------------------------------------

def _snapshot_ads(spark: SparkSession, t: Tables, start: dt.date, end: dt.date,
                  name: str) -> DataFrame:
    snaps = _snapshots(spark, name)
    rows = daily.filter_events(t.ads_views(start, end), t.advertiser_ids(), start, end)
    lake.replace_days(rows, snaps.ads_views, daily.day_span(start, end), cache=False)
    return lake.read_partitioned(spark, snaps.ads_views, schemas.ADS_VIEWS_PART, start=start,
                                 end=end).select(schemas.ADS_VIEWS.fieldNames())


def filter_ads_views_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad events of active advertisers on 2024-05-30, written as that day's snapshot."""
    day = dt.date(2024, 5, 30)
    return _snapshot_ads(spark, Tables(spark, tables_dir), day, day, "filter_ads_views_day")


def filter_product_views_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product views of active advertisers on 2024-05-30, written as that day's snapshot."""
    day = dt.date(2024, 5, 30)
    t = Tables(spark, tables_dir)
    snaps = _snapshots(spark, "filter_product_views_day")
    rows = daily.filter_events(t.product_views(day, day), t.advertiser_ids(), day)
    lake.replace_days(rows, snaps.product_views, [day], cache=False)
    return lake.read_partitioned(spark, snaps.product_views, schemas.PRODUCT_VIEWS_PART,
                                 start=day, end=day).select(schemas.PRODUCT_VIEWS.fieldNames())


def filter_events_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad events of active advertisers for 2024-05-10 to 2024-05-16, one snapshot per day."""
    return _snapshot_ads(spark, Tables(spark, tables_dir), dt.date(2024, 5, 10),
                         dt.date(2024, 5, 16), "filter_events_range")


def read_dated_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot every log day of active advertisers' ad events; read back 2024-05-20 only."""
    t = Tables(spark, tables_dir)
    snaps = _snapshots(spark, "read_dated_snapshot")
    rows = counts.keep_active(t.ads_views().where(F.col("date").isNotNull()), t.advertiser_ids())
    lake.write_partitioned(rows, snaps.ads_views)
    day = dt.date(2024, 5, 20)
    return lake.read_partitioned(spark, snaps.ads_views, schemas.ADS_VIEWS_PART, start=day,
                                 end=day).select(schemas.ADS_VIEWS.fieldNames())


# --- counts and rankings ------------------------------------------------------

def ctr_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impressions, clicks and CTR per active advertiser's product and day, uncut."""
    t = Tables(spark, tables_dir)
    return counts.ctr_by_product(t.ads_views(), t.advertiser_ids())


def views_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per active advertiser's product and day, uncut."""
    t = Tables(spark, tables_dir)
    return counts.views_by_product(t.product_views(), t.advertiser_ids())


def _ranking_snapshot(spark: SparkSession, ranking: DataFrame, name: str,
                      schema) -> DataFrame:
    path = work_dir(spark, name)
    lake.write_partitioned(ranking, path)
    return lake.read_partitioned(spark, path, schema)


def top_ctr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 20 products by CTR per active advertiser and day, written as dated snapshots."""
    t = Tables(spark, tables_dir)
    out = _ranking_snapshot(spark, rankings.top_ctr(t.ads_views(), t.advertiser_ids()),
                            "top_ctr", schemas.TOP_CTR_TABLE)
    return out.select("date", "advertiser_id", "product_id", "ctr")


def top_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 20 products by views per active advertiser and day, written as dated snapshots."""
    t = Tables(spark, tables_dir)
    out = _ranking_snapshot(spark, rankings.top_views(t.product_views(), t.advertiser_ids()),
                            "top_views", schemas.TOP_VIEWS_TABLE)
    return out.select("date", "advertiser_id", "product_id", "views")


def top_ctr_one_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best-CTR products of each active advertiser on 2024-05-31."""
    t = Tables(spark, tables_dir)
    day = dt.date(2024, 5, 31)
    return rankings.top_ctr(t.ads_views(day, day), t.advertiser_ids())


def weekly_top_ctr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 20 products by CTR per active advertiser and Monday-based week."""
    t = Tables(spark, tables_dir)
    return rankings.weekly_top_ctr(t.ads_views(), t.advertiser_ids())


def weekly_top_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 20 products by views per active advertiser and Monday-based week."""
    t = Tables(spark, tables_dir)
    return rankings.weekly_top_views(t.product_views(), t.advertiser_ids())


# --- the daily job and its variants -------------------------------------------

def run_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily job for run date 2024-05-31: snapshot, rank and publish day 2024-05-30."""
    t = Tables(spark, tables_dir)
    targets = _targets(spark, "run_day")
    daily.run_day(t, targets, dt.date(2024, 5, 31), snapshots=_snapshots(spark, "run_day"))
    return read_rankings(spark, targets)


def backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every daily run from 2024-05-02 to 2024-06-01 as one job."""
    t = Tables(spark, tables_dir)
    targets = _targets(spark, "backfill")
    daily.backfill(t, targets, dt.date(2024, 5, 2), dt.date(2024, 6, 1))
    return read_rankings(spark, targets)


def migrate_published_to_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both published tables as one typed table partitioned by date and model, deduplicated."""
    t = Tables(spark, tables_dir)
    rows = rankings.as_rankings(t.published_top_ctr(), t.published_top_views()).distinct()
    path = work_dir(spark, "migrate_published_to_lake")
    lake.write_partitioned(rows, path, partition_by=("date", "model"))
    schema = schemas.struct_of(*[(f.name, f.dataType) for f in schemas.RANKINGS.fields
                               if f.name not in ("date", "model")],
                             ("date", schemas.DateType()), ("model", schemas.StringType()))
    return lake.read_partitioned(spark, path, schema).select(schemas.RANKINGS.fieldNames())


def republish_after_late_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advertiser-days whose ranking changed after their daily run, replaced in the published tables."""
    t = Tables(spark, tables_dir)
    targets = _targets(spark, "republish")
    corrections.publish_first_rankings(t, targets)
    return corrections.republish_changed(t, targets, work_dir(spark, "republish_staging"))


def serve_latest_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers for each day from 2024-04-02 to 2024-05-11, from the latest earlier ranking."""
    t = Tables(spark, tables_dir)
    rows = corrections.latest_answers(t.published_top_ctr(), t.published_top_views(), t.advertiser_ids(),
                                      dt.date(2024, 4, 2), dt.date(2024, 5, 11))
    path = work_dir(spark, "serve_latest_rankings")
    lake.write_partitioned(rows, path, partition_by=("served_on",))
    return lake.read_partitioned(spark, path, rows.schema)


# --- lookups and statistics ---------------------------------------------------

def _recommendations(t: Tables, model: str) -> DataFrame:
    day = daily.data_day(LOOKUP_TODAY)
    return lookups.recommendations(t.published_top_ctr(day, day), t.published_top_views(day, day),
                                   t.advertiser_ids(), model, LOOKUP_TODAY)


def recommendations_ctr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yesterday's CTR recommendations of every listed advertiser (model 'TopCTR')."""
    return _recommendations(Tables(spark, tables_dir), "TopCTR")


def recommendations_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yesterday's views recommendations of every listed advertiser (model 'topViews')."""
    return _recommendations(Tables(spark, tables_dir), "topViews")


def recommendations_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yesterday's CTR recommendations per listed advertiser, as a client's JSON list."""
    return lookups.recommendations_json(recommendations_ctr(spark, tables_dir))


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both models' rows of the last eight days and later, per listed advertiser."""
    t = Tables(spark, tables_dir)
    since = LOOKUP_TODAY - dt.timedelta(days=lookups.HISTORY_DAYS)
    return lookups.history(t.published_top_ctr(since), t.published_top_views(since),
                           t.advertiser_ids(), LOOKUP_TODAY)


def most_viewed_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product with the largest single published advertiser-day view count."""
    return stats.most_viewed_product(Tables(spark, tables_dir).published_top_views())


def highest_avg_ctr_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product with the highest plain mean of its published CTRs."""
    return stats.highest_avg_ctr_product(Tables(spark, tables_dir).published_top_ctr())


def highest_views_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day with the most published views in total."""
    return stats.highest_views_day(Tables(spark, tables_dir).published_top_views())


def avg_ctr_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain mean of published CTR per day, newest first."""
    return stats.avg_ctr_by_day(Tables(spark, tables_dir).published_top_ctr())


def stats_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four global statistics of the published rankings as one row of maps."""
    t = Tables(spark, tables_dir)
    return stats.stats_summary(t.published_top_ctr(), t.published_top_views())


def stats_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four global statistics as one JSON document, nulls kept."""
    t = Tables(spark, tables_dir)
    return stats.stats_json(t.published_top_ctr(), t.published_top_views())


# --- data quality ---------------------------------------------------------------

def _validate(spark: SparkSession, raw: DataFrame, has_type: bool, name: str) -> DataFrame:
    path = work_dir(spark, name)
    split = quality.validation_split_rows(raw, has_type)
    quality.write_split(split, path)
    cols = ["advertiser_id", "product_id"] + (["type"] if has_type else [])
    bad = spark.read.schema(split.schema).parquet(path).where("outcome = 'quarantine'")
    return bad.select(*cols, F.col("date_text").alias("date"), "ingested_at", "reason")


def validate_ads_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the ad-event log into clean (typed) and quarantined rows with a reason."""
    return _validate(spark, Tables(spark, tables_dir).ads_views_raw(), True, "validate_ads_views")


def validate_product_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the product-view log into clean (typed) and quarantined rows with a reason."""
    return _validate(spark, Tables(spark, tables_dir).product_views_raw(), False,
                     "validate_product_views")


def repair_event_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of both logs with day, type and advertiser spelling mended; what stays unusable is set aside."""
    t = Tables(spark, tables_dir)
    active = t.advertiser_ids()
    rows = repair.mend(t.ads_views_raw(), active, "ads_views").unionByName(
        repair.mend(t.product_views_raw(), active, "product_views"))
    path = work_dir(spark, "repair_event_logs")
    outcome = F.when(F.col("reason").isNull(), "mended").otherwise("quarantine")
    lake.write_partitioned(rows.withColumn("outcome", outcome), path, partition_by=("outcome", "date"))
    mended = lake.read_partitioned(spark, f"{path}/outcome=mended", rows.schema)
    return mended.select("source", "advertiser_id", "product_id", "type", "date", "ingested_at")


def dirty_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls and unusable values per column of both logs."""
    t = Tables(spark, tables_dir)
    return quality.dirty_value_profile(t.ads_views_raw(), "ads_views").unionByName(
        quality.dirty_value_profile(t.product_views_raw(), "product_views"))


def duplicate_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad events stored more than once with the same landing time, with copy counts."""
    return quality.duplicate_events(Tables(spark, tables_dir).ads_views_raw())


def advertiser_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every advertiser id seen anywhere: listed or not, and its events per log."""
    t = Tables(spark, tables_dir)
    return quality.advertiser_coverage(t.advertiser_ids(), t.ads_views_raw(),
                                       t.product_views_raw())


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log and day, rows landed after the day's 06:00 UTC run had started."""
    t = Tables(spark, tables_dir)
    return quality.late_arrivals(t.ads_views_raw(), "ads_views").unionByName(
        quality.late_arrivals(t.product_views_raw(), "product_views"))


def ranking_invariants_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published advertiser-days with too many rows, repeated products or conflicting values."""
    t = Tables(spark, tables_dir)
    return quality.ranking_violations(rankings.as_rankings(t.published_top_ctr(),
                                                           t.published_top_views()))


# --- comparisons and activity -------------------------------------------------

def reconcile_published_vs_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Old CTR rankings against rankings recomputed from the logs, on shared days."""
    t = Tables(spark, tables_dir)
    published = t.published_top_ctr()
    start, end = published.agg(F.min("date"), F.max("date")).first()
    return compare.reconcile(published, rankings.top_ctr(t.ads_views(start, end), t.advertiser_ids()))


def missing_publication_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advertiser-days of May 2024 ranked from the logs but absent from the published tables."""
    t = Tables(spark, tables_dir)
    active = t.advertiser_ids()
    ctr = rankings.top_ctr(t.ads_views(LOG_START, LOG_END), active)
    views = rankings.top_views(t.product_views(LOG_START, LOG_END), active)
    return compare.missing_publications(ctr, t.published_top_ctr(), schemas.MODEL_CTR).unionByName(
        compare.missing_publications(views, t.published_top_views(), schemas.MODEL_VIEWS))


def daily_advertiser_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per active advertiser and day: impressions, clicks, views, products shown, CTR."""
    t = Tables(spark, tables_dir)
    return activity.daily_advertiser_summary(t.ads_views(), t.product_views(), t.advertiser_ids())


def ranking_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agreement of the CTR and views rankings per advertiser and day."""
    t = Tables(spark, tables_dir)
    active = t.advertiser_ids()
    return compare.ranking_overlap(rankings.top_ctr(t.ads_views(), active),
                                   rankings.top_views(t.product_views(), active))


def rank_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products entering or leaving each advertiser's CTR top 20, 2024-05-02..31."""
    t = Tables(spark, tables_dir)
    start, end = dt.date(2024, 5, 2), LOG_END
    ranked = rankings.top_ctr(t.ads_views(daily.data_day(start), end), t.advertiser_ids())
    return compare.rank_movers(ranked, start, end)


def top_product_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive days a product stayed in its advertiser's CTR top 20."""
    t = Tables(spark, tables_dir)
    return compare.streaks(rankings.top_ctr(t.ads_views(), t.advertiser_ids()))


def rolling_7day_ctr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing seven-day impressions, clicks and CTR per product, each May 2024 day."""
    t = Tables(spark, tables_dir)
    ads = t.ads_views(LOG_START - dt.timedelta(days=6), LOG_END)
    return activity.rolling_ctr(ads, t.advertiser_ids(), LOG_START, LOG_END)


def ctr_views_side_by_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products in both daily rankings, with both metrics and positions."""
    t = Tables(spark, tables_dir)
    active = t.advertiser_ids()
    c = rankings.rank_by_ctr(counts.ctr_by_product(t.ads_views(), active), rank_col="ctr_rank")
    v = rankings.rank_by_views(counts.views_by_product(t.product_views(), active),
                               rank_col="views_rank")
    return compare.side_by_side(c, v)


def ad_to_view_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impressions, clicks and product views side by side per product and day."""
    t = Tables(spark, tables_dir)
    return activity.ad_to_view_funnel(t.ads_views(), t.product_views(), t.advertiser_ids())


def product_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First day each active advertiser's product appears in each log."""
    t = Tables(spark, tables_dir)
    return activity.first_seen(t.ads_views(), t.product_views(), t.advertiser_ids())


def advertiser_event_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of all ad events held by each advertiser id."""
    return activity.event_share(Tables(spark, tables_dir).ads_views_raw())


def latest_published_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest published day per listed advertiser and model."""
    t = Tables(spark, tables_dir)
    return activity.latest_published_day(t.advertiser_ids(), t.published_top_ctr(),
                                         t.published_top_views())


# --- streaming ----------------------------------------------------------------------

def _streams(spark: SparkSession, tables_dir: str, name: str):
    from adrank.streaming import sources as ss
    root = work_dir(spark, name)
    t = Tables(spark, tables_dir)
    return (root, ss.ads_views_stream(spark, *ss.landing(t.path("ads_views"), t.ads_views_raw())),
            ss.product_views_stream(spark, *ss.landing(t.path("product_views"), t.product_views_raw())))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_ingest_ads_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land active advertisers' ad events continuously into a day-partitioned table."""
    from adrank.streaming import jobs as sj
    root, ads, _ = _streams(spark, tables_dir, "stream_ingest_ads_views")
    with sj.unsorted_landing(spark):
        _run(sj.ingest(ads, Tables(spark, tables_dir).advertiser_ids(), f"{root}/table",
                       f"{root}/checkpoint"))
    return lake.read_partitioned(spark, f"{root}/table", schemas.ADS_VIEWS_PART).select(
        schemas.ADS_VIEWS.fieldNames())


def stream_ingest_product_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land active advertisers' product views continuously into a day-partitioned table."""
    from adrank.streaming import jobs as sj
    root, _, pv = _streams(spark, tables_dir, "stream_ingest_product_views")
    with sj.unsorted_landing(spark):
        _run(sj.ingest(pv, Tables(spark, tables_dir).advertiser_ids(), f"{root}/table",
                       f"{root}/checkpoint"))
    return lake.read_partitioned(spark, f"{root}/table", schemas.PRODUCT_VIEWS_PART).select(
        schemas.PRODUCT_VIEWS.fieldNames())


def stream_ctr_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-time impressions, clicks and CTR per product-day so far; a row counts if at most three days late."""
    from adrank.streaming import jobs as sj
    root, ads, _ = _streams(spark, tables_dir, "stream_ctr_counts")
    _run(sj.count_on_time(ads, Tables(spark, tables_dir).advertiser_ids(), f"{root}/table",
                          f"{root}/checkpoint"))
    return sj.read_ctr_counts(spark, f"{root}/table")


def stream_view_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-time views per product-day so far; a row counts if at most three days late."""
    from adrank.streaming import jobs as sj
    root, _, pv = _streams(spark, tables_dir, "stream_view_counts")
    _run(sj.count_on_time(pv, Tables(spark, tables_dir).advertiser_ids(), f"{root}/table",
                          f"{root}/checkpoint"))
    return sj.read_view_counts(spark, f"{root}/table")


def stream_top_ctr_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's CTR top 20 per active advertiser, written once the day has closed."""
    from adrank.streaming import jobs as sj
    root, ads, _ = _streams(spark, tables_dir, "stream_top_ctr_daily")
    _run(sj.rank_closed_days(ads, Tables(spark, tables_dir).advertiser_ids(), f"{root}/table",
                             f"{root}/checkpoint"))
    return lake.read_partitioned_or_empty(spark, f"{root}/table", schemas.TOP_CTR_TABLE).select(
        "date", "advertiser_id", "product_id", "ctr")


def stream_top_views_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's views top 20 per active advertiser, written once the day has closed."""
    from adrank.streaming import jobs as sj
    root, _, pv = _streams(spark, tables_dir, "stream_top_views_daily")
    _run(sj.rank_closed_days(pv, Tables(spark, tables_dir).advertiser_ids(), f"{root}/table",
                             f"{root}/checkpoint"))
    return lake.read_partitioned_or_empty(spark, f"{root}/table", schemas.TOP_VIEWS_TABLE).select(
        "date", "advertiser_id", "product_id", "views")


def stream_late_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of both logs landing after their day's lateness allowance, set aside."""
    from adrank.streaming import jobs as sj
    root, ads, pv = _streams(spark, tables_dir, "stream_late_quarantine")
    with sj.unsorted_landing(spark):
        _run(sj.quarantine_late([sj.late_rows(ads, "ads_views"), sj.late_rows(pv, "product_views")],
                                f"{root}/table", f"{root}/checkpoint"))
    return lake.read_partitioned_or_empty(spark, f"{root}/table", sj.LATE).select(
        "source", "advertiser_id", "product_id", "type", "date", "ingested_at")


def stream_validate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate ad events as they land; return the quarantined rows with reasons."""
    from adrank.streaming import jobs as sj
    root, ads, _ = _streams(spark, tables_dir, "stream_validate_events")
    _run(sj.validate(ads, f"{root}/table", f"{root}/checkpoint"))
    schema = quality.validation_split_rows(ads, True).schema
    bad = lake.read_partitioned_or_empty(spark, f"{root}/table", schema).where(
        F.col("outcome") == "quarantine")
    return bad.select("advertiser_id", "product_id", "type", F.col("date_text").alias("date"),
                      "ingested_at", "reason")


def stream_daily_summary_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A per advertiser-day summary table kept current as both logs land."""
    from adrank.streaming import jobs as sj
    root, ads, pv = _streams(spark, tables_dir, "stream_daily_summary_upsert")
    _run(sj.upsert_summary(ads, pv, Tables(spark, tables_dir).advertiser_ids(), f"{root}/table",
                           f"{root}/staging", f"{root}/checkpoint"))
    table_schema = schemas.struct_of(("advertiser_id", schemas.StringType()),
                                   ("impressions", schemas.LongType()),
                                   ("clicks", schemas.LongType()), ("views", schemas.LongType()),
                                   ("date", schemas.DateType()))
    t = lake.read_partitioned(spark, f"{root}/table", table_schema)
    return t.select("date", "advertiser_id", "impressions", "clicks", "views",
                    F.try_divide(F.col("clicks").cast("double"), F.col("impressions")).alias("ctr"))


# --- approximate, scored and learned ----------------------------------------------

def approx_distinct_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct products advertised per active advertiser and day (HLL++)."""
    t = Tables(spark, tables_dir)
    return approx.approx_distinct_products(t.ads_views(), t.advertiser_ids())


def approx_ctr_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of daily product CTR per active advertiser."""
    t = Tables(spark, tables_dir)
    return approx.approx_ctr_quantiles(t.ads_views(), t.advertiser_ids())


def approx_heavy_hitter_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products drawing at least 0.5% of all counted product views."""
    t = Tables(spark, tables_dir)
    return approx.heavy_hitter_products(t.product_views(), t.advertiser_ids())


def sampled_ctr_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per advertiser-day CTR estimated from a 10% sample of ad events."""
    t = Tables(spark, tables_dir)
    return approx.sampled_ctr(t.ads_views(), t.advertiser_ids())


def top_ctr_smoothed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 20 per advertiser-day by CTR shrunk toward the advertiser's Beta prior."""
    t = Tables(spark, tables_dir)
    return scoring.top_ctr_smoothed(t.ads_views(), t.advertiser_ids())


def top_ctr_wilson(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 20 per advertiser-day by the lower Wilson bound of CTR."""
    t = Tables(spark, tables_dir)
    return scoring.top_ctr_wilson(t.ads_views(), t.advertiser_ids())


def ctr_click_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click model on advertiser, product and weekday; products scored by predicted CTR."""
    t = Tables(spark, tables_dir)
    active = t.advertiser_ids()
    model, auc = models.train_click_model(t.ads_views(), active)
    return models.score_products(model, t.ads_views(), active).withColumn(
        "heldout_auc", F.lit(auc))


def _log_days(log: DataFrame) -> tuple[dt.date, dt.date]:
    """First and last day of a log; a log without days counts as that of LOG_END."""
    start, end = log.agg(F.min("date"), F.max("date")).first()
    return start or LOG_END, end or LOG_END


def views_forecast_next_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast of each active advertiser's product views for the day after the log ends."""
    t = Tables(spark, tables_dir)
    start, end = _log_days(t.product_views())
    return models.forecast_next_day_views(t.product_views(start, end), t.advertiser_ids(), start, end)


def product_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four k-means segments of products by impressions, CTR and views per day."""
    t = Tables(spark, tables_dir)
    start, end = _log_days(t.ads_views().select("date").union(t.product_views().select("date")))
    profiles = models.product_profiles(t.ads_views(start, end), t.product_views(start, end),
                                       t.advertiser_ids(), (end - start).days + 1)
    return models.segment_products(profiles)


def new_products_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products seen and products seen for the first time, per active advertiser and day."""
    t = Tables(spark, tables_dir)
    return activity.new_products_per_day(t.ads_views(), t.product_views(), t.advertiser_ids())


def ctr_drop_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product-days whose CTR fell below half of the previous seven days' CTR."""
    t = Tables(spark, tables_dir)
    return activity.ctr_drop_alerts(t.ads_views(), t.advertiser_ids())


# --- how well rankings serve ------------------------------------------------------

def backtest_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the next day's clicks each model's ranking covers, per advertiser and day."""
    t = Tables(spark, tables_dir)
    return evaluate.backtest(t.ads_views(), t.product_views(), t.advertiser_ids())


def choose_ctr_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per advertiser, the clicks covered by CTR rankings over the last 1, 3, 7 and 14 days."""
    t = Tables(spark, tables_dir)
    return evaluate.compare_windows(t.ads_views(), t.advertiser_ids(), dt.date(2024, 5, 14), dt.date(2024, 5, 30))


def recommendation_breadth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each advertiser's catalog that a model ever recommends, and how evenly."""
    t = Tables(spark, tables_dir)
    return evaluate.breadth(t.ads_views(), t.product_views(), t.advertiser_ids())


def ads_to_views_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of week-on-week changes in impressions with those in views 0 to 7 days later."""
    t = Tables(spark, tables_dir)
    return evaluate.lagged_correlation(t.ads_views(LOG_START, LOG_END), t.product_views(LOG_START, LOG_END),
                                       t.advertiser_ids(), LOG_START, LOG_END)

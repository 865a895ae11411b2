import datetime as dt

import pytest
from pyspark.sql import functions as F

import golden
from adrank import schemas
from adrank.operators import counts, rankings, stats
from adrank.plans import daily
from adrank.plans.publish import RankingTargets, read_top_ctr, read_top_views, seed_targets
from adrank.sources import logs
from adrank.tables import Tables


@pytest.fixture()
def typed(spark):
    ads, views, ids = golden.raw_frames(spark)
    day = F.col("date")
    from adrank.functions.days import parse_day
    return (ads.withColumn("date", parse_day(day)), views.withColumn("date", parse_day(day)), ids)


def as_set(df, cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def test_top_ctr_rules(typed):
    ads, _, ids = typed
    got = rankings.top_ctr(ads, ids, k=2)
    assert as_set(got, ["date", "advertiser_id", "product_id", "ctr"]) == golden.EXPECTED_TOP_CTR
    assert got.count() == len(golden.EXPECTED_TOP_CTR)


def test_top_views_rules(typed):
    _, views, ids = typed
    got = rankings.top_views(views, ids, k=2)
    assert as_set(got, ["date", "advertiser_id", "product_id", "views"]) == golden.EXPECTED_TOP_VIEWS


def test_ctr_candidates_need_an_impression(typed):
    ads, _, ids = typed
    c = counts.ctr_by_product(ads, ids)
    keys = as_set(c, ["date", "advertiser_id", "product_id"])
    assert (dt.date(2024, 5, 1), "A", "p4") not in keys  # clicks only
    assert all(r.impressions >= 1 for r in c.collect())
    assert not any(r.advertiser_id in ("X", "Z") for r in c.collect())


def test_stats_over_published(typed):
    ads, views, ids = typed
    top_ctr = rankings.top_ctr(ads, ids, k=2)
    top_views = rankings.top_views(views, ids, k=2)
    assert stats.most_viewed_product(top_views).first().asDict() == {"product_id": "p2",
                                                                     "max_views": 4}
    assert stats.highest_avg_ctr_product(top_ctr).first().asDict() == {"product_id": "p2",
                                                                       "avg_ctr": 2.0}
    assert stats.highest_views_day(top_views).first().asDict() == {
        "date": dt.date(2024, 5, 2), "total_views": 7}
    by_day = [(r.date, r.avg_ctr) for r in stats.avg_ctr_by_day(top_ctr).collect()]
    assert by_day == [(dt.date(2024, 5, 2), 1.0), (dt.date(2024, 5, 1), 0.75)]
    s = stats.stats_summary(top_ctr, top_views).collect()
    assert len(s) == 1
    assert s[0].most_viewed_product == {"p2": 4}
    assert s[0].highest_views_day == {"2024-05-02": 7}
    assert s[0].avg_ctr_day == {"2024-05-02": 1.0, "2024-05-01": 0.75}


def test_stats_on_empty_tables(spark):
    empty_ctr = spark.createDataFrame([], schemas.TOP_CTR_TABLE)
    empty_views = spark.createDataFrame([], schemas.TOP_VIEWS_TABLE)
    rows = stats.stats_summary(empty_ctr, empty_views).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.most_viewed_product is None and r.highest_avg_ctr_product is None
    assert r.highest_views_day is None and r.avg_ctr_day == {}
    import json
    doc = json.loads(stats.stats_json(empty_ctr, empty_views).first().stats)
    assert doc == {"most_viewed_product": None, "highest_avg_ctr_product": None,
                   "highest_views_day": None, "avg_ctr_day": {}}


def test_run_day_processes_previous_day_only(spark, scratch):
    root = golden.write_tables(spark, scratch + "/in")
    targets = RankingTargets(scratch + "/ctr", scratch + "/views")
    snaps = daily.SnapshotTargets(scratch + "/snap_ads", scratch + "/snap_views")
    daily.run_day(Tables(spark, root), targets, "2024-05-02", k=2, snapshots=snaps)
    got = as_set(read_top_ctr(spark, targets), ["date", "advertiser_id", "product_id", "ctr"])
    assert got == {r for r in golden.EXPECTED_TOP_CTR if r[0] == dt.date(2024, 5, 1)}
    snap = spark.read.parquet(snaps.ads_views)
    assert snap.where(F.col("product_id").isNull()).count() == 6  # kept until counting
    assert snap.where(F.col("advertiser_id") == "X").count() == 0


def test_publish_twice_and_rerun_empty_day(spark, scratch):
    root = golden.write_tables(spark, scratch + "/in",
                               published_views=[("A", "old", 9, "2024-04-30"),
                                                ("A", "old", 9, "2024-04-30"),
                                                ("Q", "gone", 5, "2024-05-03")])
    t = Tables(spark, root)
    targets = RankingTargets(scratch + "/ctr", scratch + "/views")
    seed_targets(None, t.published_top_views(), targets)
    for _ in range(2):
        daily.backfill(t, targets, "2024-05-02", "2024-05-03", k=2,
                       models=(schemas.MODEL_VIEWS,))
    got = sorted((r.date, r.advertiser_id, r.product_id, r.views)
                 for r in read_top_views(spark, targets).collect())
    expected = sorted(golden.EXPECTED_TOP_VIEWS | {(dt.date(2024, 5, 3), "Q", "gone", 5)})
    expected += [(dt.date(2024, 4, 30), "A", "old", 9)] * 2
    assert got == sorted(expected)
    # run date 2024-05-04 ranks 2024-05-03, which has no events: its old rows go
    daily.run_day(t, targets, "2024-05-04", k=2, models=(schemas.MODEL_VIEWS,))
    days = {r.date for r in read_top_views(spark, targets).collect()}
    assert dt.date(2024, 5, 3) not in days and dt.date(2024, 4, 30) in days


def test_csv_binds_by_name_and_keeps_ids(spark, scratch):
    path = scratch + "/ads.csv"
    # made-up log with reordered and extra columns and malformed dates
    with open(path, "w") as f:
        f.write("extra,type,date,product_id,advertiser_id,ingested_at\n")
        f.write("x,impression,2024-05-01,007,A,2024-05-01T01:00:00Z\n")
        f.write("x,click,2024-05-01,007,A,2024-05-01T01:00:00Z\n")
        f.write("x,impression,2024-05-01,NA,A,2024-05-01T01:00:00Z\n")
        f.write("x,impression,2024-5-1,NA,A,2024-05-01T01:00:00Z\n")
        f.write("x,impression,2024-02-30,NA,A,2024-05-01T01:00:00Z\n")
    ads = logs.read_ads_views(spark, path, fmt="csv")
    rows = ads.collect()
    assert {r.product_id for r in rows} == {"007", "NA"}
    assert sum(r.date is None for r in rows) == 2
    ids = spark.createDataFrame([("A",)], schemas.ADVERTISER_IDS)
    got = as_set(rankings.top_ctr(ads, ids), ["product_id", "ctr"])
    assert got == {("007", 1.0), ("NA", 0.0)}

import datetime as dt

from pyspark.sql import functions as F

import golden
from adrank import schemas
from adrank.functions.days import parse_day
from adrank.operators import rankings
from adrank.plans import daily
from adrank.plans.publish import RankingTargets
from adrank.sources import catalog, lake
from adrank.tables import Tables


def test_catalog_tables_replace_days(spark, scratch):
    ads, views, ids = golden.raw_frames(spark)
    ads = ads.withColumn("date", parse_day("date"))
    catalog.create_ranking_tables(spark, "t_top_ctr", "t_top_views",
                                  scratch + "/t_top_ctr", scratch + "/t_top_views")
    catalog.create_ranking_tables(spark, "t_top_ctr", "t_top_views")  # already there: no-op
    old = spark.createDataFrame([("Q", "old", 0.5, dt.date(2024, 5, 1)),
                                 ("Q", "keep", 0.5, dt.date(2024, 4, 30))], schemas.TOP_CTR_TABLE)
    catalog.replace_days_in_table(old, "t_top_ctr", [dt.date(2024, 5, 1), dt.date(2024, 4, 30)])
    ranking = rankings.top_ctr(ads, ids, k=2).select("advertiser_id", "product_id", "ctr", "date")
    days = [dt.date(2024, 5, 1), dt.date(2024, 5, 2), dt.date(2024, 5, 3)]
    for _ in range(2):
        empty = catalog.replace_days_in_table(ranking, "t_top_ctr", days)
    assert empty == [dt.date(2024, 5, 3)]
    got = {(r.date, r.advertiser_id, r.product_id, r.ctr)
           for r in spark.table("t_top_ctr").collect()}
    assert got == golden.EXPECTED_TOP_CTR | {(dt.date(2024, 4, 30), "Q", "keep", 0.5)}
    # a day that now has nothing is emptied
    catalog.replace_days_in_table(ranking.where(F.lit(False)), "t_top_ctr", [dt.date(2024, 5, 2)])
    assert {r.date for r in spark.table("t_top_ctr").collect()} == {dt.date(2024, 5, 1),
                                                                   dt.date(2024, 4, 30)}


def test_csv_snapshots_and_rankings_round_trip(spark, scratch):
    root = golden.write_tables(spark, scratch + "/in")
    snaps = daily.SnapshotTargets(scratch + "/snap_ads", scratch + "/snap_views", fmt="csv")
    targets = RankingTargets(scratch + "/ctr", scratch + "/views", fmt="csv")
    daily.backfill(Tables(spark, root), targets, "2024-05-02", "2024-05-03", k=2,
                   snapshots=snaps)
    day1 = lake.read_partitioned(spark, snaps.ads_views, schemas.ADS_VIEWS_PART, "csv",
                                 "2024-05-01", "2024-05-01")
    assert day1.count() == sum(n for a, p, t, d, n in golden.ADS
                               if d == "2024-05-01" and a in ("A", "B"))
    got = {(r.date, r.advertiser_id, r.product_id, r.views)
           for r in lake.read_partitioned(spark, targets.top_views, schemas.TOP_VIEWS_TABLE,
                                          "csv").collect()}
    assert got == golden.EXPECTED_TOP_VIEWS

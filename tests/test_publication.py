import datetime as dt

import golden
from adrank import schemas
from adrank.plans import daily
from adrank.plans.publish import (RankingTargets, read_top_ctr, seed_targets,
                                  upsert_advertiser_days)
from adrank.tables import Tables

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_catch_up_publishes_only_missing_days(spark, scratch):
    old = [("Q", "old", 0.25, "2024-05-01"), ("Q", "old", 0.25, "2024-05-01")]
    root = golden.write_tables(spark, scratch + "/in", published_ctr=old)
    t = Tables(spark, root)
    targets = RankingTargets(scratch + "/ctr", scratch + "/views")
    seed_targets(t.published_top_ctr(), t.published_top_views(), targets)
    done = daily.catch_up(t, targets, "2024-05-01", "2024-05-03", k=2)
    assert done[schemas.MODEL_CTR] == [dt.date(2024, 5, 2), dt.date(2024, 5, 3)]
    assert done[schemas.MODEL_VIEWS] == [dt.date(2024, 5, 1), dt.date(2024, 5, 2),
                                         dt.date(2024, 5, 3)]
    got = sorted((r.date, r.advertiser_id, r.product_id, r.ctr)
                 for r in read_top_ctr(spark, targets).collect())
    assert got == sorted([(dt.date(2024, 5, 1), "Q", "old", 0.25)] * 2
                         + [(dt.date(2024, 5, 2), "A", "p1", 1.0)])
    again = daily.catch_up(t, targets, "2024-05-01", "2024-05-03", k=2)
    assert again[schemas.MODEL_CTR] == [dt.date(2024, 5, 3)]  # still empty, still missing
    assert sorted((r.date, r.advertiser_id, r.product_id, r.ctr)
                  for r in read_top_ctr(spark, targets).collect()) == got


def test_upsert_replaces_only_advertiser_days_with_new_rows(spark, scratch):
    stored = [("A", "x", 0.1, dt.date(2024, 5, 1)), ("A", "x", 0.1, dt.date(2024, 5, 1)),
              ("B", "y", 0.2, dt.date(2024, 5, 1)), ("A", "z", 0.3, dt.date(2024, 5, 2))]
    target = scratch + "/ctr"
    seed_targets(spark.createDataFrame(stored, schemas.TOP_CTR_TABLE), None,
                 RankingTargets(target, scratch + "/views"))
    new = spark.createDataFrame([("A", "p1", 0.25, dt.date(2024, 5, 1))], schemas.TOP_CTR_TABLE)
    for i in range(2):
        upsert_advertiser_days(new, target, f"{scratch}/stage{i}")
    got = sorted((r.advertiser_id, r.product_id, r.ctr, r.date)
                 for r in spark.read.schema(schemas.TOP_CTR_TABLE).parquet(target).collect())
    assert got == sorted([("A", "p1", 0.25, dt.date(2024, 5, 1)),
                          ("B", "y", 0.2, dt.date(2024, 5, 1)),
                          ("A", "z", 0.3, dt.date(2024, 5, 2))])

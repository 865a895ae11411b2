"""Properties the rankings must keep whatever the data layout."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adrank import schemas
from adrank.functions.days import parse_day
from adrank.operators import rankings
from adrank.plans import daily
from adrank.plans.publish import RankingTargets, read_rankings
from adrank.tables import Tables
from conftest import data_dir


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_layout_does_not_change_rankings(spark):
    t = Tables(spark, data_dir("sf0.001"))
    ads, ids = t.ads_views(), t.advertiser_ids()
    base = rows(rankings.top_ctr(ads, ids))
    shuffled = ads.repartition(7).orderBy(F.rand(3))
    assert rows(rankings.top_ctr(shuffled, ids.repartition(3))) == base


def test_no_group_exceeds_k(spark):
    t = Tables(spark, data_dir("sf0.01"))
    for k in (1, 5, 20):
        r = rankings.top_views(t.product_views(), t.advertiser_ids(), k)
        biggest = r.groupBy("date", "advertiser_id").count().agg(F.max("count")).first()[0]
        assert biggest <= k


def test_backfill_equals_union_of_daily_runs(spark, scratch):
    t = Tables(spark, data_dir("sf0.001"))
    one = RankingTargets(scratch + "/one/ctr", scratch + "/one/views")
    daily.backfill(t, one, "2024-05-10", "2024-05-13")
    each = RankingTargets(scratch + "/each/ctr", scratch + "/each/views")
    for run in ("2024-05-10", "2024-05-11", "2024-05-12", "2024-05-13"):
        daily.run_day(t, each, run)
    assert rows(read_rankings(spark, one)) == rows(read_rankings(spark, each))
    days = {r.date for r in read_rankings(spark, one).collect()}
    assert days == {dt.date(2024, 5, 9), dt.date(2024, 5, 10), dt.date(2024, 5, 11),
                    dt.date(2024, 5, 12)}


# made-up events: a few advertisers, products and types, some dirty
EVENT = st.tuples(st.sampled_from(["A", "B", "C", None]),
                  st.sampled_from(["p1", "p2", "P1", "p1 ", "007", None]),
                  st.sampled_from(["impression", "click", "Click", "view", None]),
                  st.sampled_from(["2024-05-01", "2024-05-02", "2024-5-2", None]))


@settings(max_examples=15, deadline=None)
@given(st.lists(EVENT, min_size=0, max_size=60))
def test_ctr_ranking_matches_brute_force(spark, events):
    df = spark.createDataFrame([e + (dt.datetime(2024, 5, 3),) for e in events],
                               schemas.ADS_VIEWS_RAW).withColumn("date", parse_day("date"))
    ids = spark.createDataFrame([("A",), ("B",), ("B",)], schemas.ADVERTISER_IDS)
    got = rows(rankings.top_ctr(df, ids, k=2))
    counts: dict = {}
    for adv, prod, typ, day in events:
        if adv in ("A", "B") and prod is not None and day in ("2024-05-01", "2024-05-02"):
            c = counts.setdefault((dt.date.fromisoformat(day), adv, prod), [0, 0])
            c[0] += typ == "impression"
            c[1] += typ == "click"
    cands = [(d, a, p, k / i) for (d, a, p), (i, k) in counts.items() if i > 0]
    cands.sort(key=lambda r: (r[0], r[1], -r[3], r[2]))
    expected, seen = [], {}
    for r in cands:
        n = seen.get(r[:2], 0)
        if n < 2:
            expected.append(r)
        seen[r[:2]] = n + 1
    assert got == sorted(expected)

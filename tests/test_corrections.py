"""Corrections of published rankings on small made-up logs."""

import datetime as dt

import pytest

from adrank import schemas
from adrank.operators.repair import mend
from adrank.plans import corrections
from adrank.plans.publish import RankingTargets, read_rankings

D1, D2 = dt.date(2024, 5, 1), dt.date(2024, 5, 2)
ON_TIME, LATE = dt.datetime(2024, 5, 2, 5, 59, 59), dt.datetime(2024, 5, 2, 6, 0, 0)
DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


class Logs:
    """Typed logs held in memory."""

    def __init__(self, spark, ads, views, active):
        self.spark = spark
        self.ads_views = lambda *_: spark.createDataFrame(ads, schemas.ADS_VIEWS)
        self.product_views = lambda *_: spark.createDataFrame(views, schemas.PRODUCT_VIEWS)
        self.advertiser_ids = lambda: spark.createDataFrame([(a,) for a in active], schemas.ADVERTISER_IDS)


def ad(advertiser, product, kind, landed=ON_TIME):
    return advertiser, product, kind, D1, landed


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_only_changed_rankings_are_republished(spark, scratch):
    ads = [ad("A", "p", "impression"), ad("A", "q", "impression"), ad("B", "p", "impression"), ad("C", "p", "impression"),
           ad("A", "p", "click", LATE),  # changes A's ranking
           ad("B", "p", "view", LATE),  # counts for nothing
           ad("D", "p", "impression", LATE)]  # D had no ranking
    views = [("A", "p", D1, ON_TIME)] * 2 + [("B", "p", D1, LATE)]
    logs = Logs(spark, ads, views, "AABCD")
    targets = RankingTargets(f"{scratch}/ctr", f"{scratch}/views")
    corrections.publish_first_rankings(logs, targets)
    changed = rows_of(corrections.republish_changed(logs, targets, f"{scratch}/first"))
    assert changed == [("top_ctr", D1, "A", "p", 1.0, None), ("top_ctr", D1, "A", "q", 0.0, None),
                       ("top_ctr", D1, "D", "p", 0.0, None), ("top_views", D1, "B", "p", None, 1)]
    published = rows_of(read_rankings(spark, targets))
    assert published == sorted(changed + [("top_ctr", D1, "B", "p", 0.0, None), ("top_ctr", D1, "C", "p", 0.0, None),
                                          ("top_views", D1, "A", "p", None, 2)], key=str)
    assert rows_of(corrections.republish_changed(logs, targets, f"{scratch}/second")) == []
    assert rows_of(read_rankings(spark, targets)) == published


def test_new_advertisers_join_published_days(spark, scratch):
    ads = [ad("A", "p", "impression"), ad("B", "p", "impression"), ("B", "q", "impression", D2, LATE)]
    targets = RankingTargets(f"{scratch}/ctr", f"{scratch}/views")
    corrections.onboard_advertisers(Logs(spark, ads, [], "A"), targets, f"{scratch}/one")
    assert rows_of(read_rankings(spark, targets)) == [("top_ctr", D1, "A", "p", 0.0, None)]
    later = Logs(spark, ads + [ad("A", "new", "impression")], [("A", "p", D1, LATE)], "AB")
    for staging in ("two", "three"):  # the second time adds nothing
        corrections.onboard_advertisers(later, targets, f"{scratch}/{staging}")
        assert rows_of(read_rankings(spark, targets)) == [
            ("top_ctr", D1, "A", "p", 0.0, None), ("top_ctr", D1, "B", "p", 0.0, None),
            ("top_ctr", D2, "B", "q", 0.0, None), ("top_views", D1, "A", "p", None, 1)]


def test_mending_sets_aside_what_it_cannot_mend(spark):
    rows = [("a1 ", "p", " Click", "2024/5/7", ON_TIME), ("A1", "p", "click", "07/05/2024 00:00:00", ON_TIME),
            ("x", "p", "impression", " 2024-5-07", ON_TIME), ("A1", "p", "view", "2024-05-07", ON_TIME),
            ("A1", "p", "click", "2024-05-32", ON_TIME), ("A1", "p", "click", "2024/05-07", ON_TIME),
            ("A1", None, "click", "2024-05-07", ON_TIME), (None, "p", "click", "2024-05-07", ON_TIME),
            ("A1", "p", "clicK", "2024-05-07", ON_TIME)]
    active = spark.createDataFrame([("A1",), ("A1 ",), ("A1",), (None,)], schemas.ADVERTISER_IDS)
    found = mend(spark.createDataFrame(rows, schemas.ADS_VIEWS_RAW), active, "ads_views").collect()
    mended = sorted((r.advertiser_id, r.type, r.date) for r in found if r.reason is None)
    day = dt.date(2024, 5, 7)
    assert mended == [("A1", "click", day), ("A1", "click", day), ("x", "impression", day)]
    assert sorted(r.reason for r in found if r.reason) == [
        "bad_date", "bad_date", "bad_type", "bad_type", "null_advertiser", "null_product"]

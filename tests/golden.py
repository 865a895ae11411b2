"""A hand-sized fixture covering the ranking rules, with k = 2.

All ids, events and dirty values here are made up for the test.  Rows are
repeated ``n`` times.  The allow-list is A, A, B, Z: one repeat and
one advertiser without events.
"""

import datetime as dt

from adrank import schemas

D1, D2 = "2024-05-01", "2024-05-02"

ADS = [  # advertiser, product, type, date, n
    ("A", "p1", "impression", D1, 4), ("A", "p1", "click", D1, 1),
    ("A", "p1", "Click", D1, 5),  # not exactly 'click': ignored
    ("A", "p2", "impression", D1, 1), ("A", "p2", "click", D1, 2),  # CTR above 1
    ("A", "p3", "impression", D1, 8), ("A", "p3", "click", D1, 2),  # ties p1, loses on id
    ("A", "p4", "click", D1, 3),  # clicks without impressions: no CTR
    ("A", None, "impression", D1, 1), ("A", None, "click", D1, 5),  # null product
    ("B", "p1", "impression", D1, 2),  # no click: CTR 0
    ("X", "p1", "impression", D1, 1), ("X", "p1", "click", D1, 1),  # not listed
    ("A", "p1", "impression", D2, 1), ("A", "p1", "click", D2, 1),
    ("A", "p9", "impression", "2024-5-2", 3),  # not a strict day
    ("A", "p9", "impression", "2024-05-02 00:00:00", 3),
]
VIEWS = [
    ("A", "p1", D1, 3), ("A", "p10", D1, 2), ("A", "p2", D1, 2),  # p10 sorts before p2
    ("A", None, D1, 7), ("B", "p1", D1, 1), ("X", "p9", D1, 9),
    ("A", "p2", D2, 4), ("B", "p1", D2, 3),
]
ADVERTISERS = ["A", "A", "B", "Z"]
LANDED = dt.datetime(2024, 5, 2, 1, 0, 0)

EXPECTED_TOP_CTR = {(dt.date(2024, 5, 1), "A", "p2", 2.0), (dt.date(2024, 5, 1), "A", "p1", 0.25),
                    (dt.date(2024, 5, 1), "B", "p1", 0.0), (dt.date(2024, 5, 2), "A", "p1", 1.0)}
EXPECTED_TOP_VIEWS = {(dt.date(2024, 5, 1), "A", "p1", 3), (dt.date(2024, 5, 1), "A", "p10", 2),
                      (dt.date(2024, 5, 1), "B", "p1", 1), (dt.date(2024, 5, 2), "A", "p2", 4),
                      (dt.date(2024, 5, 2), "B", "p1", 3)}


def raw_frames(spark):
    ads = [(a, p, t, d, LANDED) for a, p, t, d, n in ADS for _ in range(n)]
    views = [(a, p, d, LANDED) for a, p, d, n in VIEWS for _ in range(n)]
    return (spark.createDataFrame(ads, schemas.ADS_VIEWS_RAW),
            spark.createDataFrame(views, schemas.PRODUCT_VIEWS_RAW),
            spark.createDataFrame([(a,) for a in ADVERTISERS], schemas.ADVERTISER_IDS))


def write_tables(spark, root, published_ctr=(), published_views=()):
    """Write the fixture as <root>/<table>.parquet, with optional published rows."""
    ads, views, ids = raw_frames(spark)
    ads.write.parquet(f"{root}/ads_views.parquet")
    views.write.parquet(f"{root}/product_views.parquet")
    ids.write.parquet(f"{root}/advertiser_ids.parquet")
    spark.createDataFrame(list(published_ctr), schemas.PUBLISHED_TOP_CTR_RAW).write.parquet(
        f"{root}/published_top_ctr.parquet")
    spark.createDataFrame(list(published_views), schemas.PUBLISHED_TOP_VIEWS_RAW).write.parquet(
        f"{root}/published_top_views.parquet")
    return root

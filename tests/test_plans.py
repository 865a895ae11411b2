"""The physical plans have the shape the jobs rely on at scale."""

import contextlib
import datetime as dt
import io

from adrank import jobs
from adrank.operators import counts, rankings
from adrank.tables import Tables
from conftest import data_dir


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_top_k_is_limited_before_the_shuffle(spark):
    t = Tables(spark, data_dir("sf0.001"))
    p = plan(rankings.top_ctr(t.ads_views(), t.advertiser_ids()))
    assert "WindowGroupLimit" in p
    assert "BroadcastHashJoin" in p and "LeftSemi" in p
    assert "PythonUDF" not in p and "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_day_range_is_pushed_to_the_scan(spark):
    t = Tables(spark, data_dir("sf0.001"))
    df = t.ads_views(dt.date(2024, 5, 10), dt.date(2024, 5, 16))
    p = plan(df)
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2024-05-10)" in p
    assert "LessThanOrEqual(date,2024-05-16)" in p


def test_published_lookups_push_their_days_to_the_scan(spark):
    t = Tables(spark, data_dir("sf0.001"))
    one = plan(t.published_top_ctr("2024-04-30", "2024-04-30"))
    assert "GreaterThanOrEqual(date,2024-04-30)" in one and "LessThanOrEqual(date,2024-04-30)" in one
    for job in (jobs.recommendations_ctr, jobs.recommendations_views, jobs.history):
        assert "GreaterThanOrEqual(date,2024-04-" in plan(job(spark, data_dir("sf0.001")))


def test_counts_read_only_needed_columns(spark):
    t = Tables(spark, data_dir("sf0.001"))
    p = plan(counts.views_by_product(t.product_views(), t.advertiser_ids()))
    assert "ingested_at" not in p.split("ReadSchema")[1].split("\n")[0]


def test_both_counts_come_from_one_aggregate(spark):
    t = Tables(spark, data_dir("sf0.001"))
    p = plan(counts.ctr_by_product(t.ads_views(), t.advertiser_ids()))
    assert p.count("Exchange hashpartitioning") == 1


def test_broadcast_only_within_bounds(spark):
    from adrank.operators.active import bounded_broadcast
    ids = spark.createDataFrame([("A",), ("B",), ("C",)], "advertiser_id string")
    log = spark.range(100).selectExpr("CASE WHEN id % 2 = 0 THEN 'A' ELSE 'Z' END AS advertiser_id")
    small = plan(log.join(bounded_broadcast(ids), "advertiser_id", "left_semi"))
    assert "BroadcastHashJoin" in small
    too_many = bounded_broadcast(ids, max_rows=2)
    too_big = bounded_broadcast(ids, max_bytes=2)
    for side in (too_many, too_big):
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            side.explain(True)
        assert "strategy=broadcast" not in out.getvalue()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        bounded_broadcast(ids).explain(True)
    assert "strategy=broadcast" in out.getvalue()
    assert log.join(too_many, "advertiser_id", "left_semi").count() == 50

"""Streams over folder tables, rows out of order and days still open, on hand-built events."""

import datetime as dt
import re

import pytest

from adrank import jobs, schemas
from adrank.plans.publish import upsert_advertiser_days
from adrank.sources import lake, logs
from adrank.streaming import jobs as sj
from adrank.streaming import sources as ss

DAY = dt.date(2024, 5, 7)


def view(product, day, landed):
    return ("a", product, day, dt.datetime.fromisoformat(landed))


def land(spark, rows, folder):
    for row in rows:  # one file for each row
        spark.createDataFrame([row], schemas.PRODUCT_VIEWS_RAW).coalesce(1).write.mode("append").parquet(folder)


def test_on_time_rows_count_in_any_order_and_open_days_show(spark, scratch):
    ids = spark.createDataFrame([("a",)], "advertiser_id string")
    land(spark, [view("p", "2024-05-07", "2024-05-07T20:00:00"), view("p", "2024-05-07", "2024-05-07T09:00:00"),
                 view("q", "2024-05-12", "2024-05-12T09:00:00"), view("p", "2024-05-07", "2024-05-10T23:59:59"),
                 view("p", "2024-05-07", "2024-05-11T00:00:00")], f"{scratch}/landing")
    stream = lambda: ss.product_views_stream(spark, f"{scratch}/landing", max_files_per_trigger=1)
    sj.count_on_time(stream(), ids, f"{scratch}/counts", f"{scratch}/c1").awaitTermination()
    assert sorted(map(tuple, sj.read_view_counts(spark, f"{scratch}/counts").collect())) == [
        (DAY, "a", "p", 3), (dt.date(2024, 5, 12), "a", "q", 1)]
    sj.rank_closed_days(stream(), ids, f"{scratch}/top", f"{scratch}/c2").awaitTermination()
    ranked = lake.read_partitioned(spark, f"{scratch}/top", schemas.TOP_VIEWS_TABLE)
    assert [(r.date, r.product_id, r.views) for r in ranked.collect()] == [(DAY, "p", 3)]


def test_a_folder_table_streams_like_a_single_file(spark, scratch):
    ads = spark.createDataFrame(
        [("a", "p", "impression", "2024-05-07", dt.datetime(2024, 5, 7, 9))] * 4
        + [("a", "p", "click", "2024-05-07", dt.datetime(2024, 5, 7, 9)),
           ("a", "p", "Click", "2024-05-08", dt.datetime(2024, 5, 8, 9))], schemas.ADS_VIEWS_RAW)
    ads.repartition(3).write.parquet(f"{scratch}/ads_views.parquet")
    land(spark, [view("p", "2024-05-07", "2024-05-07T20:00:00")], f"{scratch}/product_views.parquet")
    spark.createDataFrame([("a",)], "advertiser_id string").write.parquet(f"{scratch}/advertiser_ids.parquet")
    assert [tuple(r) for r in jobs.stream_ctr_counts(spark, scratch).collect()] == [(DAY, "a", "p", 4, 1, 0.25)]
    # The day with only an unknown event type has no row.
    assert [tuple(r) for r in jobs.stream_daily_summary_upsert(spark, scratch).collect()] == [(DAY, "a", 4, 1, 1, 0.25)]
    assert jobs.stream_late_quarantine(spark, scratch).collect() == []
    assert jobs.validate_product_views(spark, scratch).collect() == []


def test_an_upsert_finishes_from_its_staged_copy(spark, scratch):
    rows = lambda *values: spark.createDataFrame([(a, "p", ctr, DAY) for a, ctr in values], schemas.TOP_CTR_TABLE)
    target = f"{scratch}/table"
    upsert_advertiser_days(rows(("a", 0.1), ("b", 0.2)), target, f"{scratch}/one")
    upsert_advertiser_days(rows(("a", 0.3)), target, f"{scratch}/two")
    lake.clear_days(spark, target, [DAY], rows().drop("date").schema)  # as if a run had died while replacing the day
    upsert_advertiser_days(rows(("a", 0.3)), target, f"{scratch}/two")
    table = lake.read_partitioned(spark, target, schemas.TOP_CTR_TABLE)
    assert sorted((r.advertiser_id, r.ctr) for r in table.collect()) == [("a", 0.3), ("b", 0.2)]


def test_one_bound_leaves_a_day_range_open(spark, scratch):
    land(spark, [view("p", day, "2024-05-07T20:00:00") for day in ("2024-05-06", "2024-05-07", "2024-05-08", "2024-05-07\n")],
         f"{scratch}/log")
    days = lambda **bounds: sorted(r.date.day for r in logs.read_product_views(spark, f"{scratch}/log", **bounds).collect())
    assert days(start="2024-05-07") == [7, 8] and days(end=DAY) == [6, 7]


def test_csv_keeps_padding_empty_text_and_microseconds(spark, scratch):
    landed = dt.datetime(2024, 5, 7, 9, 0, 0, 123456)
    rows = [("a", value, landed, DAY) for value in ("p1", "p1 ", " p1", "", None, 'say "x", y')]
    table = spark.createDataFrame(rows, schemas.PRODUCT_VIEWS_PART)
    lake.write_partitioned(table, f"{scratch}/csv", fmt="csv")
    back = lake.read_partitioned(spark, f"{scratch}/csv", schemas.PRODUCT_VIEWS_PART, "csv")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, table.collect()), key=str)


@pytest.mark.parametrize("job", [jobs.stream_ingest_ads_views, jobs.stream_ingest_product_views])
def test_landing_opens_day_files_in_order_of_arrival(spark, scratch, job):
    """A task that sorted its rows by day would open the earlier day's file first."""
    days = ["2024-05-08", "2024-05-07", "2024-05-08"]
    landed = dt.datetime(2024, 5, 8, 9)
    for name, rows, schema in (("ads_views", [("a", "p", "click", d, landed) for d in days], schemas.ADS_VIEWS_RAW),
                               ("product_views", [("a", "p", d, landed) for d in days], schemas.PRODUCT_VIEWS_RAW),
                               ("advertiser_ids", [("a",)], "advertiser_id string")):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/{name}.parquet")
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    out = job(spark, scratch)
    assert sorted(str(r.date) for r in out.collect()) == sorted(days)
    table = out.inputFiles()[0].split("/date=")[0].removeprefix("file://")
    with open(f"{table}/_spark_metadata/0") as log:
        assert re.findall(r"/date=([^/]+)/", log.read()) == ["2024-05-08", "2024-05-07"]
    assert spark.conf.get(setting) == before

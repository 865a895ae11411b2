"""Streaming jobs stopped and restarted over landing files give the batch answer."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adrank import schemas, sqlspec
from adrank.sources import lake
from adrank.streaming import jobs as sj
from adrank.streaming import sources as ss
from compare import canonical, duckdb_rows
from conftest import TABLES, data_dir

CUTS = [dt.datetime(2024, 5, 10), dt.datetime(2024, 5, 20), dt.datetime(2024, 5, 28)]


def land(spark, tables, name, landing, first, last):
    """Append slices ``first..last`` of a table, in landing order, as new files."""
    df = spark.read.parquet(f"{tables}/{name}.parquet")
    bounds = [None] + CUTS + [None]
    for i in range(first, last + 1):
        lo, hi = bounds[i], bounds[i + 1]
        part = df
        if lo is not None:
            part = part.where(F.col("ingested_at") >= F.lit(lo))
        if hi is not None:
            part = part.where(F.col("ingested_at") < F.lit(hi))
        part.coalesce(1).write.mode("append").parquet(landing)


def run_twice(spark, tables, names, scratch, start_query):
    """Land half the files, run to completion, land the rest, restart from the checkpoint."""
    for name in names:
        land(spark, tables, name, f"{scratch}/landing_{name}", 0, 1)
    for attempt in range(2):
        streams = [ss.read_stream(spark, f"{scratch}/landing_{n}",
                                  schemas.ADS_VIEWS_RAW if n == "ads_views"
                                  else schemas.PRODUCT_VIEWS_RAW, max_files_per_trigger=1)
                   for n in names]
        q = start_query(*streams)
        q.awaitTermination()
        assert q.exception() is None
        if attempt == 0:
            for name in names:
                land(spark, tables, name, f"{scratch}/landing_{name}", 2, 3)


@pytest.fixture()
def tables():
    return data_dir("sf0.001")


def expected(tables, name):
    return canonical(duckdb_rows(tables, TABLES, sqlspec.statement(name)))


def test_ingest_lands_each_row_once(spark, tables, scratch):
    ids = spark.read.parquet(f"{tables}/advertiser_ids.parquet")
    run_twice(spark, tables, ["ads_views"], scratch,
              lambda s: sj.ingest(s, ids, f"{scratch}/out", f"{scratch}/cp"))
    got = lake.read_partitioned(spark, f"{scratch}/out", schemas.ADS_VIEWS_PART).select(
        schemas.ADS_VIEWS.fieldNames()).collect()
    assert canonical(got) == expected(tables, "stream_ingest_ads_views")


def test_closed_day_counts_survive_restart(spark, tables, scratch):
    ids = spark.read.parquet(f"{tables}/advertiser_ids.parquet")
    run_twice(spark, tables, ["ads_views"], scratch,
              lambda s: sj.count_on_time(s, ids, f"{scratch}/out", f"{scratch}/cp"))
    got = sj.read_ctr_counts(spark, f"{scratch}/out").collect()
    assert canonical(got) == expected(tables, "stream_ctr_counts")


def test_closed_day_ranking_survives_restart(spark, tables, scratch):
    ids = spark.read.parquet(f"{tables}/advertiser_ids.parquet")
    run_twice(spark, tables, ["product_views"], scratch,
              lambda s: sj.rank_closed_days(s, ids, f"{scratch}/out", f"{scratch}/cp"))
    got = lake.read_partitioned(spark, f"{scratch}/out", schemas.TOP_VIEWS_TABLE).select(
        "date", "advertiser_id", "product_id", "views").collect()
    assert canonical(got) == expected(tables, "stream_top_views_daily")


def test_summary_upsert_survives_restart(spark, tables, scratch):
    ids = spark.read.parquet(f"{tables}/advertiser_ids.parquet")
    run_twice(spark, tables, ["ads_views", "product_views"], scratch,
              lambda a, v: sj.upsert_summary(a, v, ids, f"{scratch}/out", f"{scratch}/stage",
                                             f"{scratch}/cp"))
    schema = schemas.struct_of(("advertiser_id", schemas.StringType()),
                             ("impressions", schemas.LongType()), ("clicks", schemas.LongType()),
                             ("views", schemas.LongType()), ("date", schemas.DateType()))
    t = lake.read_partitioned(spark, f"{scratch}/out", schema)
    got = t.select("date", "advertiser_id", "impressions", "clicks", "views",
                   F.try_divide(F.col("clicks").cast("double"), F.col("impressions"))).collect()
    assert canonical(got) == expected(tables, "stream_daily_summary_upsert")


def test_late_quarantine_survives_restart(spark, tables, scratch):
    run_twice(spark, tables, ["ads_views", "product_views"], scratch,
              lambda a, v: sj.quarantine_late([sj.late_rows(a, "ads_views"),
                                               sj.late_rows(v, "product_views")],
                                              f"{scratch}/out", f"{scratch}/cp"))
    got = spark.read.parquet(f"{scratch}/out").select(
        "source", "advertiser_id", "product_id", "type", "date", "ingested_at").collect()
    assert canonical(got) == expected(tables, "stream_late_quarantine")


def test_summary_retention_bounds_state(spark, tables, scratch):
    ids = spark.read.parquet(f"{tables}/advertiser_ids.parquet")
    run_twice(spark, tables, ["ads_views", "product_views"], scratch,
              lambda a, v: sj.upsert_summary(a, v, ids, f"{scratch}/out", f"{scratch}/stage",
                                             f"{scratch}/cp", retention="40 days"))
    schema = schemas.struct_of(("advertiser_id", schemas.StringType()),
                             ("impressions", schemas.LongType()), ("clicks", schemas.LongType()),
                             ("views", schemas.LongType()), ("date", schemas.DateType()))
    got = lake.read_partitioned(spark, f"{scratch}/out", schema).select(
        "date", "advertiser_id", "impressions", "clicks", "views",
        F.try_divide(F.col("clicks").cast("double"), F.col("impressions"))).collect()
    # a retention longer than the log keeps every day
    assert canonical(got) == expected(tables, "stream_daily_summary_upsert")

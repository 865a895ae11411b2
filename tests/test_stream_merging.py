"""Stored increments of a stream are merged, so that few folders are read."""

import datetime as dt

from adrank import schemas
from adrank.streaming import jobs


def test_merged_increments_hold_every_batch_once(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "MERGE", 2)
    landed = dt.datetime(2024, 5, 1, 12)
    active = spark.createDataFrame([("A",)], schemas.ADVERTISER_IDS)
    for batch_id in range(7):
        rows = [("A", f"p{batch_id % 2}", "impression", "2024-05-01", landed)] * (batch_id % 4)  # the first is empty
        for _ in range(1 + (batch_id == 3)):  # a batch that is replayed counts once
            jobs._store_increments(spark.createDataFrame(rows, schemas.ADS_VIEWS_RAW), batch_id, active, scratch, 3)
    found = {r.product_id: r.impressions for r in jobs.read_ctr_counts(spark, scratch).collect()}
    assert found == {"p0": 0 + 2 + 0 + 2, "p1": 1 + 3 + 1}
    assert jobs._folders(scratch, 6) == [f"{scratch}/{f}" for f in ("level=0/part=6", "level=1/part=2", "level=2/part=0")]


def test_few_folders_are_read_after_a_million_batches():
    assert len(jobs._folders("sink", 1_000_000)) <= 15 * 5

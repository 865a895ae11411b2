"""Checks of raw ad events on small made-up rows."""

import datetime as dt

from adrank import schemas
from adrank.operators import quality

LANDED = dt.datetime(2024, 5, 2, 3)
ROWS = [("a", "p", "click", "2024-05-01", LANDED), ("a", "p", "click", "2024-05-01", LANDED),
        (None, "p", "click", "2024-05-01", LANDED), (None, "p", "click", "2024-05-01", LANDED),
        ("a", "q", "Click", "2024-05-01", LANDED), ("a", "q", "click", "2024-5-1", LANDED)]


def plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_split_writes_both_tables_and_replaces_a_part(spark, tmp_path):
    split = quality.validation_split_rows(spark.createDataFrame(ROWS, schemas.ADS_VIEWS_RAW))
    for _ in range(2):
        quality.write_split(split, str(tmp_path), "batch=0")
    quality.write_split(split, str(tmp_path), "batch=1")
    stored = spark.read.parquet(str(tmp_path)).groupBy("outcome", "batch").count().collect()
    assert sorted(map(tuple, stored)) == [("clean", 0, 2), ("clean", 1, 2), ("quarantine", 0, 4), ("quarantine", 1, 4)]


def test_repeated_events_are_counted_after_the_shuffle_only(spark, capsys):
    found = quality.duplicate_events(spark.createDataFrame(ROWS, schemas.ADS_VIEWS_RAW))
    steps = plan(found, capsys)
    assert steps.count("Exchange") == 1 and steps.rindex("Aggregate") < steps.index("Exchange")
    assert sorted((r.advertiser_id or "", r.copies) for r in found.collect()) == [("", 2), ("a", 2)]

"""Readers of rankings published by the old system (date stored as text)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank import schemas
from adrank.functions.days import parse_day, raw_day_between
from adrank.sources.logs import read_raw


def typed_top_ctr(raw: DataFrame) -> DataFrame:
    """Old CTR rows -> (advertiser_id, product_id, ctr, date DATE)."""
    return raw.select("advertiser_id", "product_id", F.col("ctr").cast("double").alias("ctr"),
                      parse_day("date").alias("date"))


def typed_top_views(raw: DataFrame) -> DataFrame:
    """Old views rows -> (advertiser_id, product_id, views BIGINT, date DATE)."""
    return raw.select("advertiser_id", "product_id", F.col("views").cast("bigint").alias("views"),
                      parse_day("date").alias("date"))


def read_published_top_ctr(spark: SparkSession, path: str, fmt: str = "parquet",
                           start: dt.date | str | None = None, end: dt.date | str | None = None,
                           options: dict | None = None) -> DataFrame:
    """Published CTR rankings; a day range is pushed to the scan, a bound of None is open."""
    raw = read_raw(spark, path, schemas.PUBLISHED_TOP_CTR_RAW, fmt, options)
    return _in_days(typed_top_ctr, raw, start, end)


def read_published_top_views(spark: SparkSession, path: str, fmt: str = "parquet",
                             start: dt.date | str | None = None, end: dt.date | str | None = None,
                             options: dict | None = None) -> DataFrame:
    """Published views rankings, like :func:`read_published_top_ctr`."""
    raw = read_raw(spark, path, schemas.PUBLISHED_TOP_VIEWS_RAW, fmt, options)
    return _in_days(typed_top_views, raw, start, end)


def _in_days(typed: Callable[[DataFrame], DataFrame], raw: DataFrame, start: dt.date | str | None,
             end: dt.date | str | None) -> DataFrame:
    if start is None and end is None:
        return typed(raw)
    return typed(raw.where(raw_day_between("date", start, end))).where(F.col("date").isNotNull())

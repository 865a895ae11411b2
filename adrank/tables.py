"""Locating the input tables of one deployment.

A deployment keeps each input as ``<root>/<name>.<ext>`` (a file or a
folder of part files).  ``Tables`` reads them with the declared schemas, so
every job starts from the same typed inputs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from adrank import schemas
from adrank.session import checkpoint_root
from adrank.sources import logs, published


class Tables:
    """Typed access to the five inputs under one root folder."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet",
                 ext: str | None = None):
        self.spark = spark
        checkpoint_root(spark)  # jobs checkpoint and write under it
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.ext = fmt if ext is None else ext

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.{self.ext}" if self.ext else f"{self.root}/{name}"

    def ads_views(self, start: dt.date | str | None = None,
                  end: dt.date | str | None = None) -> DataFrame:
        return logs.read_ads_views(self.spark, self.path("ads_views"), self.fmt, start, end)

    def product_views(self, start: dt.date | str | None = None,
                      end: dt.date | str | None = None) -> DataFrame:
        return logs.read_product_views(self.spark, self.path("product_views"), self.fmt, start, end)

    def ads_views_raw(self) -> DataFrame:
        return logs.read_raw(self.spark, self.path("ads_views"), schemas.ADS_VIEWS_RAW, self.fmt)

    def product_views_raw(self) -> DataFrame:
        return logs.read_raw(self.spark, self.path("product_views"), schemas.PRODUCT_VIEWS_RAW,
                             self.fmt)

    def advertiser_ids(self) -> DataFrame:
        return logs.read_advertiser_ids(self.spark, self.path("advertiser_ids"), self.fmt)

    def published_top_ctr(self, start: dt.date | str | None = None,
                          end: dt.date | str | None = None) -> DataFrame:
        return published.read_published_top_ctr(self.spark, self.path("published_top_ctr"),
                                                self.fmt, start, end)

    def published_top_views(self, start: dt.date | str | None = None,
                            end: dt.date | str | None = None) -> DataFrame:
        return published.read_published_top_views(self.spark, self.path("published_top_views"),
                                                  self.fmt, start, end)

    def published_top_ctr_raw(self) -> DataFrame:
        return logs.read_raw(self.spark, self.path("published_top_ctr"),
                             schemas.PUBLISHED_TOP_CTR_RAW, self.fmt)

    def published_top_views_raw(self) -> DataFrame:
        return logs.read_raw(self.spark, self.path("published_top_views"),
                             schemas.PUBLISHED_TOP_VIEWS_RAW, self.fmt)

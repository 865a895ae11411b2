"""Readers of the raw inputs: the two event logs and the advertiser allow-list.

Columns are always bound by name and typed by a declared schema; nothing is
inferred.  Parquet (and ORC) resolve columns by name natively.  For headered
CSV every column is read as text and selected by header name, because a
declared CSV schema binds by position and would silently swap columns whose
order differs.  Ids stay text: ``007`` and ``NA`` are kept as written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adrank import schemas
from adrank.functions.days import days_between, parse_day, raw_day_between, to_day


def read_raw(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
             options: dict | None = None) -> DataFrame:
    """Read ``path`` and return exactly the columns of ``schema``, by name."""
    opts = dict(options or {})
    if fmt == "csv":
        opts.setdefault("header", "true")
        df = spark.read.options(**opts).csv(path)  # all text, header names
        return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return (spark.read.format(fmt).options(**opts).schema(schema).load(path)
            .select([f.name for f in schema.fields]))


def _typed(raw: DataFrame, start: dt.date | str | None, end: dt.date | str | None,
           columns: list[str]) -> DataFrame:
    if start is not None or end is not None:
        raw = raw.where(raw_day_between("date", start, end))
    out = raw.select([parse_day("date").alias("date") if c == "date" else F.col(c)
                      for c in columns])
    if start is not None or end is not None:
        out = out.where(F.col("date").isNotNull() & days_between(
            F.col("date"), start and to_day(start), end and to_day(end)))
    return out


def read_ads_views(spark: SparkSession, path: str, fmt: str = "parquet",
                   start: dt.date | str | None = None, end: dt.date | str | None = None,
                   options: dict | None = None) -> DataFrame:
    """The ad-event log, typed: ``date`` parsed strictly (null when unusable).

    With ``start``/``end`` only rows whose day lies in that inclusive range
    are returned, and the range is pushed to the scan; one bound alone leaves
    the other side open.
    """
    raw = read_raw(spark, path, schemas.ADS_VIEWS_RAW, fmt, options)
    return _typed(raw, start, end, schemas.ADS_VIEWS.fieldNames())


def read_product_views(spark: SparkSession, path: str, fmt: str = "parquet",
                       start: dt.date | str | None = None, end: dt.date | str | None = None,
                       options: dict | None = None) -> DataFrame:
    """The product-view log, typed like :func:`read_ads_views`."""
    raw = read_raw(spark, path, schemas.PRODUCT_VIEWS_RAW, fmt, options)
    return _typed(raw, start, end, schemas.PRODUCT_VIEWS.fieldNames())


def read_advertiser_ids(spark: SparkSession, path: str, fmt: str = "parquet",
                        options: dict | None = None) -> DataFrame:
    """The allow-list of active advertisers, ids as stored (repeats kept)."""
    return read_raw(spark, path, schemas.ADVERTISER_IDS, fmt, options)

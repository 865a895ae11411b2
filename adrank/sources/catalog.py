"""Published rankings as tables of the session catalog.

The same day-replacing publication as :mod:`adrank.sources.lake`, for teams
that address tables by name.  Inserting into a catalog table honours only the
session's partition-overwrite mode, so the write switches the session to
dynamic mode and restores the previous value afterwards; a requested day
that produced no rows is emptied with a static-partition overwrite.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from adrank.functions.days import to_day

# Column definitions of the two ranking tables, partitioned by date.
TOP_CTR_COLUMNS = "advertiser_id STRING, product_id STRING, ctr DOUBLE, date DATE"
TOP_VIEWS_COLUMNS = "advertiser_id STRING, product_id STRING, views BIGINT, date DATE"

_MODE = "spark.sql.sources.partitionOverwriteMode"


def create_table_if_absent(spark: SparkSession, table: str, columns: str,
                           location: str | None = None) -> None:
    """``CREATE TABLE IF NOT EXISTS`` a Parquet table partitioned by date."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
              f"PARTITIONED BY (date){where}")


def create_ranking_tables(spark: SparkSession, top_ctr: str, top_views: str,
                          top_ctr_location: str | None = None,
                          top_views_location: str | None = None) -> None:
    create_table_if_absent(spark, top_ctr, TOP_CTR_COLUMNS, top_ctr_location)
    create_table_if_absent(spark, top_views, TOP_VIEWS_COLUMNS, top_views_location)


def replace_days_in_table(df: DataFrame, table: str,
                          days: Iterable[dt.date | str]) -> list[dt.date]:
    """Make the ``days`` partitions of ``table`` hold exactly ``df``; returns the empty days."""
    spark = df.sparkSession
    wanted = sorted({to_day(d) for d in days})
    fields = spark.table(table).schema.fields
    cols = [f.name for f in fields]
    cached = df.select(cols).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        present = {r[0] for r in cached.select("date").distinct().collect()}
        if present - set(wanted):
            raise ValueError("rows outside the requested days")
        if present:
            before = spark.conf.get(_MODE)
            spark.conf.set(_MODE, "dynamic")
            try:
                cached.write.insertInto(table, overwrite=True)
            finally:
                spark.conf.set(_MODE, before)
        empty = [d for d in wanted if d not in present]
        no_rows = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
                            for f in fields if f.name != "date")
        for d in empty:
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (date = DATE'{d.isoformat()}') "
                      f"SELECT {no_rows} WHERE false")
        return empty
    finally:
        cached.unpersist()

"""Date-partitioned datasets: dated snapshots and published ranking tables.

Every write is partition-scoped.  ``replace_days`` overwrites exactly the
days a run is responsible for: days with rows through Spark's dynamic
partition overwrite, and days that produced no rows by overwriting their
partition folder with an empty result, so a rerun of a day whose events are
gone still clears it.  Days outside the run are never touched, so rerunning
after a partial failure simply repairs the affected days.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from adrank.functions.days import to_day


#: Settings with which CSV keeps padded text, empty text apart from null, and microseconds.
#: A text that is exactly ``\\N`` stands for null.
CSV_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "nullValue": "\\N",
               "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def _writer(df: DataFrame, fmt: str):
    return df.write.format(fmt).options(**(CSV_OPTIONS if fmt == "csv" else {}))


def write_partitioned(df: DataFrame, path: str, partition_by: Iterable[str] = ("date",),
                      fmt: str = "parquet", sort_by: Iterable[str] = ("advertiser_id",)) -> None:
    """Write ``df`` partitioned by ``partition_by`` with dynamic overwrite.

    Only partitions present in ``df`` are replaced.  The rebalance hint lets
    adaptive execution split a big partition and merge small ones, so each
    day gets a few well-sized files instead of one file per shuffle task;
    sorting by advertiser inside files makes advertiser lookups skip row
    groups.
    """
    cols = list(partition_by)
    out = df.hint("rebalance", *cols).sortWithinPartitions(*cols, *sort_by)
    (_writer(out, fmt).mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*cols).save(path))


def day_partition(path: str, day: dt.date | str) -> str:
    return f"{path.rstrip('/')}/date={to_day(day).isoformat()}"


def replace_days(df: DataFrame, path: str, days: Iterable[dt.date | str], fmt: str = "parquet",
                 sort_by: Iterable[str] = ("advertiser_id",), cache: bool = True) -> list[dt.date]:
    """Make the ``date`` partitions of ``days`` in ``path`` hold exactly ``df``.

    ``df`` must only contain rows of ``days``.  The days that came out empty
    have their partitions overwritten with no rows.  With ``cache`` (for small
    results that are costly to compute, such as rankings) ``df`` is persisted and its
    days are found before the write.  Without it (for large row sets such as
    snapshots of raw events) ``df`` is computed once, by the write itself; the
    days that it filled are those with new files.  Returns the empty days.
    """
    wanted = sorted({to_day(d) for d in days})
    spark = df.sparkSession
    if cache:
        data = df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            present = {r[0] for r in data.select("date").distinct().collect()}
            stray = present - set(wanted)
            if stray:
                raise ValueError(f"rows outside the requested days: {sorted(stray)[:5]}")
            if present:
                write_partitioned(data, path, ("date",), fmt, sort_by)
        finally:
            data.unpersist()
    else:
        held = _files(spark, path, fmt)
        inside = F.when(F.col("date").isin(wanted), F.col("date")).otherwise(
            F.raise_error(F.lit("rows outside the requested days")))
        write_partitioned(df.withColumn("date", inside), path, ("date",), fmt, sort_by)
        written = {re.search(r"/date=([^/]+)/", file) for file in _files(spark, path, fmt) - held}
        present = {to_day(day[1]) for day in written}
    empty = [d for d in wanted if d not in present]
    if empty:
        clear_days(spark, path, empty, df.drop("date").schema, fmt)
    return empty


def _files(spark: SparkSession, path: str, fmt: str) -> set[str]:
    """The data files of a dataset, from a listing; none if it is absent."""
    return set(read_partitioned_or_empty(spark, path, StructType([StructField("date", DateType())]), fmt).inputFiles())


def clear_days(spark: SparkSession, path: str, days: Iterable[dt.date | str],
               schema: StructType, fmt: str = "parquet") -> None:
    """Replace each day's partition folder with an empty one (schema only)."""
    empty = spark.createDataFrame([], schema)
    for day in days:
        _writer(empty.coalesce(1), fmt).mode("overwrite").save(day_partition(path, day))


def read_partitioned(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                     start: dt.date | str | None = None,
                     end: dt.date | str | None = None) -> DataFrame:
    """Read a date-partitioned dataset with a declared schema.

    ``schema`` includes the partition columns; a day range prunes
    partitions, so only the requested folders are listed and read.
    """
    reader = spark.read.format(fmt).schema(schema)
    df = reader.options(**(CSV_OPTIONS if fmt == "csv" else {})).load(path)
    if start is not None:
        df = df.where(F.col("date") >= F.lit(to_day(start)))
    if end is not None:
        df = df.where(F.col("date") <= F.lit(to_day(end)))
    return df.select([f.name for f in schema.fields])


def read_partitioned_or_empty(spark: SparkSession, path: str, schema: StructType,
                              fmt: str = "parquet") -> DataFrame:
    """Like :func:`read_partitioned`, but an absent dataset reads as no rows."""
    try:
        return read_partitioned(spark, path, schema, fmt)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def days_present(spark: SparkSession, path: str, schema: StructType,
                 fmt: str = "parquet") -> DataFrame:
    """Distinct ``date`` values held by a partitioned dataset (empty if absent)."""
    return read_partitioned_or_empty(spark, path, schema, fmt).select("date").distinct()

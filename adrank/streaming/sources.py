"""Streaming readers of the raw logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adrank import schemas
from adrank.functions.days import parse_day, utc_instant


def read_stream(spark: SparkSession, folder: str, schema, glob: str | None = None,
                max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """A file stream over ``folder`` (optionally only files matching ``glob``).

    New files landing in the folder are picked up in order of arrival;
    ``max_files_per_trigger`` bounds the size of one micro-batch.
    """
    reader = spark.readStream.format(fmt).schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(folder).select(schema.fieldNames())


def landing(path: str, table: DataFrame) -> tuple[str, str | None]:
    """The folder to stream a table from, and the file name to keep if it is a single file."""
    folder, _, name = path.rpartition("/")
    single = any(file.endswith(f"/{name}") for file in table.inputFiles())
    return (folder, name) if single else (path, None)


def ads_views_stream(spark: SparkSession, folder: str, glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw ad events as a stream: stored columns, day text as is."""
    return read_stream(spark, folder, schemas.ADS_VIEWS_RAW, glob, max_files_per_trigger)


def product_views_stream(spark: SparkSession, folder: str, glob: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw product views as a stream."""
    return read_stream(spark, folder, schemas.PRODUCT_VIEWS_RAW, glob, max_files_per_trigger)


def typed(raw_stream: DataFrame) -> DataFrame:
    """The stream with ``date`` parsed strictly."""
    return raw_stream.withColumn("date", parse_day("date"))


def with_close(df: DataFrame, allowance_days: int) -> DataFrame:
    """Add ``close_at``: 00:00 UTC of the row's day plus ``allowance_days`` + 1 days.

    A row is on time when it lands before ``close_at`` of its day.
    """
    return df.withColumn("close_at", utc_instant("date", days=allowance_days + 1))

"""Mend event-log rows whose text is damaged, so that rankings can count them."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrank.operators.active import bounded_broadcast
from adrank.operators.counts import CLICK, IMPRESSION
from adrank.operators.quality import BAD_DATE, BAD_TYPE, NULL_ADVERTISER, NULL_PRODUCT

#: Year first or last, with one- or two-digit months and days, and midnight at most.
_YEAR_FIRST = r"^([0-9]{4})([-/])([0-9]{1,2})\2([0-9]{1,2})(?: 00:00:00)?\z"
_YEAR_LAST = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?: 00:00:00)?\z"


def fold(text: Column) -> Column:
    """Text without outer spaces and with A-Z in lower case; other letters keep their case."""
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)


def mend_day(text: Column) -> Column:
    """The day a text names in one of the known spellings, else null."""
    text = F.trim(text)

    def day(pattern: str, year: int, month: int, number: int) -> Column:
        part = lambda k, width: F.lpad(F.regexp_extract(text, pattern, k), width, "0")
        return F.when(text.rlike(pattern), F.concat_ws("-", part(year, 4), part(month, 2), part(number, 2)).try_cast("date"))

    return F.coalesce(day(_YEAR_FIRST, 1, 3, 4), day(_YEAR_LAST, 3, 2, 1))


def mend(log: DataFrame, advertiser_ids: DataFrame, source: str) -> DataFrame:
    """Every row of a raw log with mended columns, beside its stored text and the reason if it stays unusable.

    An advertiser that is not on the allow-list takes the entry that equals it but for case and outer
    spaces, the first in binary order if there are several; without one it stays as it is.
    """
    entries = bounded_broadcast(advertiser_ids.where("advertiser_id is not null").distinct().groupBy(
        fold(F.col("advertiser_id")).alias("_folded")).agg(F.sort_array(F.collect_list("advertiser_id")).alias("_entries")))
    stored = F.col("advertiser_id")
    kind = fold(F.col("type")) if "type" in log.columns else F.lit(None).cast("string")
    mended = (log.join(entries, fold(stored) == F.col("_folded"), "left").select(
        F.lit(source).alias("source"),
        F.when(F.col("_entries").isNull() | F.array_contains("_entries", stored), stored)
        .otherwise(F.get("_entries", F.lit(0))).alias("advertiser_id"),
        "product_id", F.when(kind.isin(IMPRESSION, CLICK), kind).alias("type"), "ingested_at",
        stored.alias("stored_advertiser_id"),
        (F.col("type") if "type" in log.columns else kind).alias("stored_type"), F.col("date").alias("stored_date"),
        mend_day(F.col("date")).alias("date")))
    reason = (F.when(F.col("advertiser_id").isNull(), NULL_ADVERTISER).when(F.col("product_id").isNull(), NULL_PRODUCT))
    if "type" in log.columns:
        reason = reason.when(F.col("type").isNull(), BAD_TYPE)
    return mended.withColumn("reason", reason.when(F.col("date").isNull(), BAD_DATE))

"""Data-quality checks over the raw logs and the published rankings.

Every check is a single scan with built-in expressions; reports come from
one aggregate each (partial aggregation first, so skewed keys are folded
before the shuffle).  Nothing ever fails a job on a bad row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrank.functions.days import parse_day, utc_instant
from adrank.operators.counts import CLICK, IMPRESSION

# Reasons, in the order they are checked; a row gets the first that applies.
NULL_ADVERTISER = "null_advertiser"
NULL_PRODUCT = "null_product"
BAD_TYPE = "bad_type"
BAD_DATE = "bad_date"


def failure_reason(has_type: bool = True) -> Column:
    """The first check a raw log row fails, or null when it can be counted."""
    reason = (F.when(F.col("advertiser_id").isNull(), F.lit(NULL_ADVERTISER))
              .when(F.col("product_id").isNull(), F.lit(NULL_PRODUCT)))
    if has_type:
        reason = reason.when(F.col("type").isNull() | ~F.col("type").isin(IMPRESSION, CLICK),
                             F.lit(BAD_TYPE))
    return reason.when(parse_day("date").isNull(), F.lit(BAD_DATE))


def with_outcome(raw: DataFrame, has_type: bool = True) -> DataFrame:
    """Raw rows with ``reason`` (null when clean), the typed ``day`` and ``outcome``."""
    return (raw.withColumn("reason", failure_reason(has_type))
            .withColumn("day", parse_day("date"))
            .withColumn("outcome", F.when(F.col("reason").isNull(), F.lit("clean"))
                        .otherwise(F.lit("quarantine"))))


def quarantined(raw: DataFrame, has_type: bool = True) -> DataFrame:
    """Failing rows, stored columns unchanged, plus ``reason``."""
    return (raw.withColumn("reason", failure_reason(has_type))
            .where(F.col("reason").isNotNull()))


def validation_split_rows(raw: DataFrame, has_type: bool = True) -> DataFrame:
    """One table for a split write, a folder for each ``outcome``.

    Clean rows carry the typed ``date``; quarantined rows keep the stored
    text in ``date_text`` and their ``reason``.
    """
    v = with_outcome(raw, has_type)
    clean = F.col("outcome") == "clean"
    keep = [c for c in ("advertiser_id", "product_id", "type") if c in raw.columns]
    return v.select(*keep, F.when(clean, F.col("day")).alias("date"),
                    F.when(~clean, F.col("date")).alias("date_text"), "ingested_at", "reason",
                    "outcome")


def write_split(split: DataFrame, path: str, part: str = "") -> None:
    """Write ``validation_split_rows`` as the tables ``outcome=clean`` and ``outcome=quarantine`` of ``path``.

    Each is written by a filtered pass of its own, so that no task has to sort its rows by outcome.
    ``part`` names a folder inside both that the rows replace.
    """
    for outcome in ("clean", "quarantine"):
        (split.where(F.col("outcome") == outcome).drop("outcome")
         .write.mode("overwrite").parquet("/".join(filter(None, [path, f"outcome={outcome}", part]))))


def dirty_value_profile(raw: DataFrame, source: str) -> DataFrame:
    """(source, column_name, problem, rows) for every count of at least one.

    'null' counts nulls per column; 'bad_value' counts non-null type values
    other than exactly impression/click and non-null day text that is not a
    real YYYY-MM-DD day.  One global aggregate, then an unpivot.
    """
    has_type = "type" in raw.columns
    cols = ["advertiser_id", "product_id"] + (["type"] if has_type else []) + ["date"]
    aggs = [F.count_if(F.col(c).isNull()).alias(f"{c}|null") for c in cols]
    if has_type:
        aggs.append(F.count_if(F.col("type").isNotNull()
                               & ~F.col("type").isin(IMPRESSION, CLICK)).alias("type|bad_value"))
    aggs.append(F.count_if(F.col("date").isNotNull() & parse_day("date").isNull())
                .alias("date|bad_value"))
    wide = raw.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(n.split("|")[0]).alias("column_name"),
                                 F.lit(n.split("|")[1]).alias("problem"),
                                 F.col(f"`{n}`").alias("rows")) for n in wide.columns])
    return (wide.select(F.explode(entries).alias("e"))
            .select(F.lit(source).alias("source"), "e.column_name", "e.problem", "e.rows")
            .where(F.col("rows") >= 1))


def duplicate_events(raw: DataFrame) -> DataFrame:
    """Rows stored more than once (all columns equal, null equal to null) with copies.

    Nearly all rows differ, so counting before the shuffle would only fill each task's memory.
    """
    cols = raw.columns
    return (raw.repartition(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def advertiser_coverage(advertiser_ids: DataFrame, ads_views: DataFrame,
                        product_views: DataFrame) -> DataFrame:
    """Per advertiser id seen anywhere: listed?, ad events, product views.

    Each source is folded to one row per id before the union, so the hot
    advertiser is a handful of partial counts, not a third of the log.
    """
    listed = advertiser_ids.where(F.col("advertiser_id").isNotNull()).select(
        "advertiser_id", F.lit(1).alias("listed"), F.lit(0).cast("bigint").alias("ad_events"),
        F.lit(0).cast("bigint").alias("product_views"))
    ads = (ads_views.where(F.col("advertiser_id").isNotNull()).groupBy("advertiser_id")
           .agg(F.count(F.lit(1)).alias("ad_events"))
           .select("advertiser_id", F.lit(0).alias("listed"), "ad_events",
                   F.lit(0).cast("bigint").alias("product_views")))
    views = (product_views.where(F.col("advertiser_id").isNotNull()).groupBy("advertiser_id")
             .agg(F.count(F.lit(1)).alias("product_views"))
             .select("advertiser_id", F.lit(0).alias("listed"),
                     F.lit(0).cast("bigint").alias("ad_events"), "product_views"))
    return (listed.unionByName(ads).unionByName(views).groupBy("advertiser_id")
            .agg((F.max("listed") == 1).alias("listed"),
                 F.sum("ad_events").cast("bigint").alias("ad_events"),
                 F.sum("product_views").cast("bigint").alias("product_views")))


def late_arrivals(raw: DataFrame, source: str, run_hour: int = 6) -> DataFrame:
    """Per day: rows and rows landed at/after ``run_hour``:00 UTC of the next day."""
    day = parse_day("date")
    cutoff = utc_instant(day, days=1, hours=run_hour)
    return (raw.select(day.alias("date"), (F.col("ingested_at") >= cutoff).alias("late"))
            .where(F.col("date").isNotNull()).groupBy("date")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if("late").alias("late_rows"))
            .select(F.lit(source).alias("source"), "date", "rows", "late_rows"))


def ranking_violations(rankings: DataFrame, k: int = 20) -> DataFrame:
    """Published advertiser-days breaking the ranking's promises.

    ``rankings`` has (model, date, advertiser_id, product_id, ctr, views).
    Per product first (rows, distinct metric values, any bad value), then
    per advertiser-day; one row per group and violation found.
    """
    metric = F.coalesce(F.col("ctr"), F.col("views").cast("double"))
    bad = ((F.col("model") == "top_ctr") & (F.col("ctr") < 0)) | (
        (F.col("model") == "top_views") & (F.col("views") < 1))
    per_product = (rankings.groupBy("model", "date", "advertiser_id", "product_id")
                   .agg(F.count(F.lit(1)).alias("n"),
                        F.count_distinct(metric).alias("values"),
                        F.max(bad.cast("int")).alias("bad")))
    groups = (per_product.groupBy("model", "date", "advertiser_id")
              .agg(F.sum("n").cast("bigint").alias("rows"), F.max("n").alias("max_n"),
                   F.max("values").alias("max_values"), F.max("bad").alias("bad")))
    found = F.array_compact(F.array(
        F.when(F.col("rows") > k, F.lit("over_20_rows" if k == 20 else f"over_{k}_rows")),
        F.when(F.col("max_n") > 1, F.lit("repeated_product")),
        F.when(F.col("max_values") > 1, F.lit("conflicting_metric")),
        F.when(F.col("bad") == 1, F.lit("bad_metric"))))
    return (groups.select("model", "date", "advertiser_id", F.explode(found).alias("violation"),
                          "rows"))

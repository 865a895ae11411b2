"""Declared schemas of every input and output table; nothing is inferred."""

from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampType)


def struct_of(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw logs as they land: every text column is kept verbatim.
ADS_VIEWS_RAW = struct_of(("advertiser_id", StringType()), ("product_id", StringType()),
                        ("type", StringType()), ("date", StringType()),
                        ("ingested_at", TimestampType()))
PRODUCT_VIEWS_RAW = struct_of(("advertiser_id", StringType()), ("product_id", StringType()),
                            ("date", StringType()), ("ingested_at", TimestampType()))
ADVERTISER_IDS = struct_of(("advertiser_id", StringType()))

# Typed logs: the day text parsed strictly into a date (null when unusable).
ADS_VIEWS = struct_of(("advertiser_id", StringType()), ("product_id", StringType()),
                    ("type", StringType()), ("date", DateType()),
                    ("ingested_at", TimestampType()))
PRODUCT_VIEWS = struct_of(("advertiser_id", StringType()), ("product_id", StringType()),
                        ("date", DateType()), ("ingested_at", TimestampType()))

# Published rankings as the old system stores them (date as text, views int).
PUBLISHED_TOP_CTR_RAW = struct_of(("advertiser_id", StringType()), ("product_id", StringType()),
                                ("ctr", DoubleType()), ("date", StringType()))
PUBLISHED_TOP_VIEWS_RAW = struct_of(("advertiser_id", StringType()), ("product_id", StringType()),
                                  ("views", IntegerType()), ("date", StringType()))

# Published rankings in the lake: typed, partitioned by date.
TOP_CTR_TABLE = struct_of(("advertiser_id", StringType()), ("product_id", StringType()),
                        ("ctr", DoubleType()), ("date", DateType()))
TOP_VIEWS_TABLE = struct_of(("advertiser_id", StringType()), ("product_id", StringType()),
                          ("views", LongType()), ("date", DateType()))

# Rankings computed from the logs.
TOP_CTR = struct_of(("date", DateType()), ("advertiser_id", StringType()),
                  ("product_id", StringType()), ("ctr", DoubleType()))
TOP_VIEWS = struct_of(("date", DateType()), ("advertiser_id", StringType()),
                    ("product_id", StringType()), ("views", LongType()))

# Both models in one table, the other model's metric null.
RANKINGS = struct_of(("model", StringType()), ("date", DateType()),
                   ("advertiser_id", StringType()), ("product_id", StringType()),
                   ("ctr", DoubleType()), ("views", LongType()))

RECOMMENDATIONS = struct_of(("advertiser_id", StringType()), ("model", StringType()),
                          ("product_id", StringType()), ("ctr", DoubleType()),
                          ("views", LongType()), ("date", DateType()))
HISTORY = struct_of(("advertiser_id", StringType()), ("product_id", StringType()),
                  ("ctr", DoubleType()), ("views", LongType()), ("date", DateType()))

COVERAGE = struct_of(("advertiser_id", StringType()), ("listed", BooleanType()),
                   ("ad_events", LongType()), ("product_views", LongType()))

# Model labels used in combined tables.
MODEL_CTR = "top_ctr"
MODEL_VIEWS = "top_views"

# Dated snapshots of the filtered logs (date is the partition column, last).
ADS_VIEWS_PART = struct_of(("advertiser_id", StringType()), ("product_id", StringType()),
                         ("type", StringType()), ("ingested_at", TimestampType()),
                         ("date", DateType()))
PRODUCT_VIEWS_PART = struct_of(("advertiser_id", StringType()), ("product_id", StringType()),
                             ("ingested_at", TimestampType()), ("date", DateType()))

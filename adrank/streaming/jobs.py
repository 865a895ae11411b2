"""Streaming jobs over landing logs.

Lateness: a row of day D is on time when it lands before 00:00 UTC of
D + allowance + 1 days (three days late at most by default).  Each row tells
this by itself, so rows may arrive in any order.  A micro-batch is counted with a
plain aggregate and its increments are stored under the batch's number; readers
add them up.  A replayed batch rewrites its own increments.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (DateType, LongType, StringType, StructField, StructType,
                               TimestampType)

from adrank.functions.days import utc_instant
from adrank.functions.metrics import ctr
from adrank.operators.active import active_ids
from adrank.operators.counts import CLICK, IMPRESSION
from adrank.operators.quality import validation_split_rows, write_split
from adrank.operators.rankings import K, rank_by_ctr, rank_by_views
from adrank.sources import lake
from adrank.streaming.sources import typed, with_close

ALLOWANCE_DAYS = 3
KEY = ["date", "advertiser_id", "product_id"]

CTR_COUNTS = StructType([StructField("date", DateType()), StructField("advertiser_id", StringType()),
                         StructField("product_id", StringType()),
                         StructField("impressions", LongType()), StructField("clicks", LongType())])
VIEW_COUNTS = StructType([StructField("date", DateType()), StructField("advertiser_id", StringType()),
                          StructField("product_id", StringType()),
                          StructField("views", LongType())])

LATE = StructType([StructField(c, StringType())
                   for c in ("source", "advertiser_id", "product_id", "type")]
                  + [StructField("date", DateType()), StructField("ingested_at", TimestampType())])


def _start(writer, trigger: dict | None) -> StreamingQuery:
    return writer.trigger(**(trigger or {"availableNow": True})).start()


# --- landing ---------------------------------------------------------------------

_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def unsorted_landing(spark: SparkSession, open_files: int = 400) -> Iterator[None]:
    """Let the tasks of ``ingest`` and ``quarantine_late`` write rows as they come.

    A task then keeps a file open for each day or source instead of sorting all its
    rows in memory; only past ``open_files`` of them it sorts what is left.  The file
    sink reads this setting from the session at each micro-batch, so stay inside until
    the stream has ended.
    """
    before = spark.conf.get(_OPEN_FILES)
    spark.conf.set(_OPEN_FILES, open_files)
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES, before)


def active_typed_rows(raw_stream: DataFrame, advertiser_ids: DataFrame) -> DataFrame:
    """Rows with a day and an active advertiser (null products and any type kept)."""
    rows = typed(raw_stream).where(F.col("date").isNotNull())
    return rows.join(active_ids(advertiser_ids), "advertiser_id", "left_semi")


def ingest(raw_stream: DataFrame, advertiser_ids: DataFrame, sink: str, checkpoint: str,
           trigger: dict | None = None) -> StreamingQuery:
    """Land active advertisers' rows into a typed table partitioned by day.

    Spark's file sink commits each micro-batch in its own log, so every
    input row lands exactly once across restarts.
    """
    rows = active_typed_rows(raw_stream, advertiser_ids).select(raw_stream.columns)
    w = (rows.writeStream.format("parquet").outputMode("append").partitionBy("date")
         .option("checkpointLocation", checkpoint).option("path", sink))
    return _start(w, trigger)


def validate(raw_stream: DataFrame, sink: str, checkpoint: str, has_type: bool = True,
             trigger: dict | None = None) -> StreamingQuery:
    """Split landing rows into clean (``outcome=clean``) and quarantined rows.

    Each micro-batch has folders of its own, which a replayed batch writes again.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_split(validation_split_rows(batch, has_type), sink, f"batch={batch_id}")

    w = raw_stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _start(w, trigger)


def late_rows(raw_stream: DataFrame, source: str, allowance_days: int = ALLOWANCE_DAYS) -> DataFrame:
    """Rows with a day that land at or after the day's deadline, tagged by source."""
    rows = with_close(typed(raw_stream).where(F.col("date").isNotNull()), allowance_days)
    rows = rows.where(F.col("ingested_at") >= F.col("close_at"))
    type_col = F.col("type") if "type" in raw_stream.columns else F.lit(None).cast("string")
    return rows.select(F.lit(source).alias("source"), "advertiser_id", "product_id",
                       type_col.alias("type"), "date", "ingested_at")


def quarantine_late(streams: list[DataFrame], sink: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Write too-late rows of several tagged streams to one side table."""
    rows = streams[0]
    for s in streams[1:]:
        rows = rows.unionByName(s)
    w = (rows.writeStream.format("parquet").outputMode("append").partitionBy("source")
         .option("checkpointLocation", checkpoint).option("path", sink))
    return _start(w, trigger)


# --- on-time counts -------------------------------------------------------------

def on_time_counts(raw: DataFrame, advertiser_ids: DataFrame,
                   allowance_days: int = ALLOWANCE_DAYS) -> DataFrame:
    """Count a batch's rows that landed before their day's deadline, per product-day.

    Only active advertisers' rows with a day and a product count; of ad events
    only impressions and clicks.
    """
    rows = with_close(typed(raw), allowance_days).where(
        (F.col("ingested_at") < F.col("close_at")) & F.col("product_id").isNotNull())
    rows = rows.join(active_ids(advertiser_ids), "advertiser_id", "left_semi")
    if "type" not in raw.columns:
        return rows.groupBy(KEY).agg(F.count("*").alias("views"))
    return rows.where(F.col("type").isin(IMPRESSION, CLICK)).groupBy(KEY).agg(
        F.count_if(F.col("type") == IMPRESSION).alias("impressions"),
        F.count_if(F.col("type") == CLICK).alias("clicks"))


#: So many stored increments are merged into one, and so many of these into one of the next level.
MERGE = 16


def _folder(sink: str, level: int, number: int) -> str:
    """Where batches ``number * MERGE ** level`` and following, ``MERGE ** level`` of them, are stored."""
    return f"{sink}/level={level}/part={number}"


def _folders(sink: str, last_batch: int) -> list[str]:
    """The fewest folders that hold all batches up to ``last_batch``: below MERGE for each level."""
    folders, level, left = [], 0, last_batch + 1
    while left:
        left, single = divmod(left, MERGE)
        folders += [_folder(sink, level, left * MERGE + k) for k in range(single)]
        level += 1
    return folders


def _read_folders(spark: SparkSession, sink: str, folders: list[str], counts: StructType) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], counts)
    return spark.read.schema(counts).option("basePath", sink).parquet(*folders).select(counts.fieldNames())


def _store_increments(batch: DataFrame, batch_id: int, advertiser_ids: DataFrame, sink: str,
                      allowance_days: int) -> None:
    """Store a batch's counts, and merge the increments of each level that it completes.

    A replayed batch writes the same folders again.
    """
    counted = on_time_counts(batch, advertiser_ids, allowance_days)
    counted.write.mode("overwrite").partitionBy("date").parquet(_folder(sink, 0, batch_id))
    level, number = 1, batch_id + 1
    while number % MERGE == 0:
        number //= MERGE
        parts = [_folder(sink, level - 1, number * MERGE - k) for k in range(MERGE, 0, -1)]
        merged = _sum_counts(_read_folders(batch.sparkSession, sink, parts, counted.schema))
        merged.write.mode("overwrite").partitionBy("date").parquet(_folder(sink, level, number - 1))
        level += 1


def _sum_counts(increments: DataFrame) -> DataFrame:
    metrics = [c for c in increments.columns if c not in KEY]
    return increments.groupBy(KEY).agg(*[F.sum(m).alias(m) for m in metrics])


def count_on_time(raw_stream: DataFrame, advertiser_ids: DataFrame, sink: str, checkpoint: str,
                  trigger: dict | None = None, allowance_days: int = ALLOWANCE_DAYS) -> StreamingQuery:
    """Store each micro-batch's on-time counts; open days are counted as they come."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _store_increments(batch, batch_id, advertiser_ids, sink, allowance_days)

    w = raw_stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _start(w, trigger)


def _last_batch(spark: SparkSession, sink: str) -> int:
    """The last stored batch, from the names of the folders; -1 without any."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{sink}/level=0")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    stored = files.listStatus(path) if files.exists(path) else []
    return max((int(s.getPath().getName().removeprefix("part=")) for s in stored), default=-1)


def _all_counts(spark: SparkSession, sink: str, counts: StructType) -> DataFrame:
    """Counts per product-day over all stored batches."""
    return _sum_counts(_read_folders(spark, sink, _folders(sink, _last_batch(spark, sink)), counts))


def read_ctr_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Counted CTR table: products with an on-time impression, with their CTR."""
    return _all_counts(spark, sink, CTR_COUNTS).where("impressions >= 1").select(
        *KEY, "impressions", "clicks", ctr().alias("ctr"))


def read_view_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Counted views table."""
    return _all_counts(spark, sink, VIEW_COUNTS)


# --- daily rankings of closed days -----------------------------------------------

PROGRESS = StructType([StructField("landed", LongType())])


def rank_closed_days(raw_stream: DataFrame, advertiser_ids: DataFrame, target: str,
                     checkpoint: str, k: int = K, trigger: dict | None = None,
                     allowance_days: int = ALLOWANCE_DAYS) -> StreamingQuery:
    """Rank each day once a row has landed after its deadline, and write its partition.

    A day is ranked again only if on-time rows of it arrive after that, out of
    order.  Increments and the latest landing time up to each batch are stored
    beside ``target``, so a replayed batch ranks the same days alike.
    """
    counts, progress = f"{target.rstrip('/')}-counts", f"{target.rstrip('/')}-progress"
    is_ctr = "type" in raw_stream.columns
    schema = CTR_COUNTS if is_ctr else VIEW_COUNTS

    def rank(rows: DataFrame) -> DataFrame:
        if is_ctr:
            rows = rows.where("impressions >= 1").select(*KEY, ctr().alias("ctr"))
            return rank_by_ctr(rows, k).select("advertiser_id", "product_id", "ctr", "date")
        return rank_by_views(rows, k).select("advertiser_id", "product_id", "views", "date")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _store_increments(batch, batch_id, advertiser_ids, counts, allowance_days)
        earlier = [f"{progress}/batch={batch_id - 1}"] if batch_id else []
        before = spark.read.schema(PROGRESS).parquet(*earlier).first()[0] if earlier else None
        (batch.agg(F.greatest(F.unix_seconds(F.max("ingested_at")), F.lit(before).cast("long")).alias("landed"))
         .write.mode("overwrite").parquet(f"{progress}/batch={batch_id}"))
        now = spark.read.schema(PROGRESS).parquet(f"{progress}/batch={batch_id}").first()[0]
        stored = _read_folders(spark, counts, _folders(counts, batch_id), schema)
        own = _read_folders(spark, counts, [_folder(counts, 0, batch_id)], schema)
        deadline = (F.unix_date("date") + allowance_days + 1) * 86400
        newly = stored.where((deadline > F.lit(before)) | F.lit(before is None))
        days = newly.select("date").union(own.select("date")).where(deadline <= F.lit(now)).distinct()
        closed = [r[0] for r in days.collect()]
        if closed:
            lake.replace_days(rank(_sum_counts(stored.where(F.col("date").isin(closed)))), target, closed)

    w = raw_stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _start(w, trigger)


# --- summary upsert ------------------------------------------------------------------

SUMMARY = StructType([StructField("date", DateType()), StructField("advertiser_id", StringType()),
                      StructField("impressions", LongType()), StructField("clicks", LongType()),
                      StructField("views", LongType())])


def summary_updates(ads_stream: DataFrame, views_stream: DataFrame,
                    advertiser_ids: DataFrame, retention: str | None = None) -> DataFrame:
    """Running per advertiser-day totals of both logs, every landed row counted.

    Without ``retention`` the state keeps every advertiser-day, so a row is
    counted however late it lands (state grows with days x advertisers; use
    the RocksDB state store for long histories).  With ``retention`` (for
    example ``"30 days"``) a watermark on the day drops the state, and rows,
    of days that many days older than the newest day seen.
    """
    def countable(raw):
        rows = typed(raw).where(F.col("date").isNotNull() & F.col("advertiser_id").isNotNull()
                                & F.col("product_id").isNotNull())
        rows = rows.join(active_ids(advertiser_ids), "advertiser_id", "left_semi")
        rows = rows.withColumn("day_start", utc_instant("date"))
        return rows.withWatermark("day_start", retention) if retention else rows

    ads = countable(ads_stream).where(F.col("type").isin(IMPRESSION, CLICK)).select(
        "day_start", "date", "advertiser_id",
        (F.col("type") == IMPRESSION).cast("long").alias("impressions"),
        (F.col("type") == CLICK).cast("long").alias("clicks"), F.lit(0).cast("long").alias("views"))
    views = countable(views_stream).select(
        "day_start", "date", "advertiser_id", F.lit(0).cast("long").alias("impressions"),
        F.lit(0).cast("long").alias("clicks"), F.lit(1).cast("long").alias("views"))
    return (ads.unionByName(views).groupBy("day_start", "date", "advertiser_id")
            .agg(*[F.sum(c).cast("long").alias(c) for c in ("impressions", "clicks", "views")])
            .drop("day_start"))


def upsert_summary(ads_stream: DataFrame, views_stream: DataFrame, advertiser_ids: DataFrame,
                   target: str, staging: str, checkpoint: str, trigger: dict | None = None,
                   retention: str | None = None) -> StreamingQuery:
    """Keep a per advertiser-day summary table current, updating changed rows in place.

    Update mode hands each micro-batch the rows whose totals changed; they
    replace the stored rows of the same (date, advertiser) and every other
    stored row of those days is kept.  The merged days are staged under the ids of the
    query and the batch first, so replaying a batch gives the same table.
    """
    from adrank.plans.publish import upsert_advertiser_days

    updates = summary_updates(ads_stream, views_stream, advertiser_ids, retention)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        rows = batch.select(SUMMARY.fieldNames()).persist()
        table_schema = StructType([f for f in SUMMARY.fields if f.name != "date"]
                                  + [StructField("date", DateType())])
        upsert_advertiser_days(rows.select(table_schema.fieldNames()), target,
                               f"{staging}/{query_id}/batch={batch_id}", table_schema)
        rows.unpersist()

    w = (updates.writeStream.outputMode("update").foreachBatch(write_batch)
         .option("checkpointLocation", checkpoint))
    return _start(w, trigger)

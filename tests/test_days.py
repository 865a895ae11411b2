import datetime as dt

from pyspark.sql import functions as F

from adrank.functions.days import days_before, parse_day, week_start


def test_parse_day_is_strict(spark):
    # made-up day texts, malformed on purpose
    cases = {"2024-05-07": dt.date(2024, 5, 7), "2024-02-29": dt.date(2024, 2, 29),
             "2024-5-7": None, "2024-05-07 00:00:00": None, "2024-02-30": None,
             "2024-05-32": None, "": None, "unknown": None, "07/05/2024": None,
             "2024/05/07": None, " 2024-05-07": None, "2024-05-07 ": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "d string")
    got = {r.d: r.day for r in df.select("d", parse_day("d").alias("day")).collect()}
    assert got == cases


def test_week_start_is_monday(spark):
    df = spark.createDataFrame([(dt.date(2024, 5, 1),), (dt.date(2024, 5, 5),),
                                (dt.date(2024, 5, 6),)], "d date")
    got = [r.w for r in df.select(week_start("d").alias("w")).collect()]
    assert got == [dt.date(2024, 4, 29), dt.date(2024, 4, 29), dt.date(2024, 5, 6)]


def test_days_before():
    assert days_before("2024-05-01", 8) == dt.date(2024, 4, 23)
    assert days_before(dt.date(2024, 3, 1), 1) == dt.date(2024, 2, 29)


def test_lit_dates_compare(spark):
    df = spark.createDataFrame([(dt.date(2024, 5, 1),)], "d date")
    assert df.where(F.col("d") == F.lit(dt.date(2024, 5, 1))).count() == 1


def test_utc_instant_ignores_session_time_zone(spark):
    from adrank.functions.days import utc_instant
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(dt.date(2024, 5, 1),)], "d date")
        got = df.select(F.unix_timestamp(utc_instant("d", days=1, hours=6)).alias("s")).first().s
        assert got == int(dt.datetime(2024, 5, 2, 6, tzinfo=dt.timezone.utc).timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)

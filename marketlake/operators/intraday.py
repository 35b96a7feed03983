"""Hourly bars: roll-up to daily bars and reconciliation with the daily history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.timefmt import start_of_day
from marketlake.schemas import BAR_COLUMNS

# Hours of day at which the hourly feed publishes a bar (sessions 09:00-11:30 and 13:00-14:45).
SESSION_BAR_HOURS = [9, 10, 11, 13, 14]


def resample_to_daily(bars: DataFrame) -> DataFrame:
    """Daily OHLCV per ticker, type and date from distinct finer bars.

    Open is the open of the day's earliest bar and close the close of its
    latest (the largest when several distinct bars share that time); high and
    low are the extremes, volume the sum of non-null volumes, ``n_bars`` the
    number of distinct bars.  Time is 00:00 of the date.
    """
    distinct = bars.select(*BAR_COLUMNS).distinct()
    per_time = distinct.groupBy("ticker", "type", F.to_date("time").alias("trade_date"), "time").agg(
        F.max("open").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max("close").alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("n"),
    )
    daily = per_time.groupBy("ticker", "type", "trade_date").agg(
        F.min_by("open", "time").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "time").alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("n").cast("bigint").alias("n_bars"),
    )
    return daily.select(start_of_day(F.col("trade_date")).alias("time"), *BAR_COLUMNS[1:], "n_bars")


def reconcile_with_daily(intraday_daily: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Per ticker and date with any intraday bar that day: both sides' open,
    close and volume and a status (match, mismatch, ambiguous, intraday_only,
    daily_only).  The daily side is the distinct bars timed exactly 00:00."""
    intra = intraday_daily.select(
        "ticker",
        F.to_date("time").alias("trade_date"),
        F.col("open").alias("intraday_open"),
        F.col("close").alias("intraday_close"),
        F.col("volume").alias("intraday_volume"),
    )
    dates = intra.select("trade_date").distinct()
    midnight = (F.hour("time") == 0) & (F.minute("time") == 0) & (F.second("time") == 0)
    day_rows = (
        daily_bars.where(midnight)
        .select(*BAR_COLUMNS)
        .distinct()
        .withColumn("trade_date", F.to_date("time"))
        .join(dates, "trade_date", "left_semi")
    )
    daily = day_rows.groupBy("ticker", "trade_date").agg(
        F.count(F.lit(1)).alias("_variants"),
        F.first("open").alias("_open"),
        F.first("close").alias("_close"),
        F.first("volume").alias("_volume"),
    )
    single = F.col("_variants") == 1
    daily = daily.select(
        "ticker",
        "trade_date",
        "_variants",
        F.when(single, F.col("_open")).alias("daily_open"),
        F.when(single, F.col("_close")).alias("daily_close"),
        F.when(single, F.col("_volume")).alias("daily_volume"),
    )
    io, ic, do, dc = (F.col(c) for c in ("intraday_open", "intraday_close", "daily_open", "daily_close"))
    agree = io.isNotNull() & ic.isNotNull() & do.isNotNull() & dc.isNotNull() & (io == do) & (ic == dc)
    status = (
        F.when(F.col("_variants").isNull(), "intraday_only")
        .when(F.col("intraday_present").isNull(), "daily_only")
        .when(F.col("_variants") > 1, "ambiguous")
        .when(agree, "match")
        .otherwise("mismatch")
    )
    both = intra.withColumn("intraday_present", F.lit(True)).join(daily, ["ticker", "trade_date"], "full_outer")
    return both.select(
        "ticker",
        "trade_date",
        "intraday_open",
        "daily_open",
        "intraday_close",
        "daily_close",
        "intraday_volume",
        "daily_volume",
        status.alias("status"),
    )


def intraday_gaps(bars: DataFrame, hours=SESSION_BAR_HOURS) -> DataFrame:
    """Per ticker and date with hourly bars: how many session hours carry a
    bar and which are missing (sorted), for tickers missing at least one.
    Each group collects at most ``len(hours)`` distinct hours."""
    expected = F.array(*[F.lit(h) for h in hours])
    per_day = bars.groupBy("ticker", F.to_date("time").alias("trade_date")).agg(
        F.collect_set(F.hour("time")).alias("_hours")
    )
    present = F.array_intersect(expected, F.col("_hours"))
    return (
        per_day.select(
            "trade_date",
            "ticker",
            F.size(present).cast("bigint").alias("hours_with_bars"),
            F.array_sort(F.array_except(expected, F.col("_hours"))).alias("missing_hours"),
        )
        .where(F.size("missing_hours") > 0)
    )

"""Operators on daily bars: the anchor, the daily close, the trailing window
and the per-ticker indicators (ordinal, previous close, moving average and
deviation, percent change).

Windows are always partitioned by ticker (plus any extra key), ordered by
time; a ticker's daily history is bounded by the calendar, so window
partitions stay small however many tickers are added.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.numeric import pct_change, round2
from marketlake.functions.timefmt import floor_to_hour, start_of_day


def latest_time(bars: DataFrame) -> DataFrame:
    """One row: the greatest bar time over every ticker and type, and its date."""
    return bars.agg(F.max("time").alias("latest_time")).select(
        "latest_time", F.to_date("latest_time").alias("anchor_date")
    )


def bar_date(bars: DataFrame) -> Column:
    """The date of a bar: the table's own ``trade_date`` if it has one, by
    which scans skip other dates, else the date of its time."""
    return F.col("trade_date") if "trade_date" in bars.columns else F.to_date("time")


def in_date_order(bars: DataFrame) -> DataFrame:
    """Bars with their ``trade_date``, in its order.  In a table written from
    them, filters on that date skip the files and row groups of other dates.
    Ranges are cut by ticker too, so a crowded date spreads over tasks."""
    dated = bars.withColumn("trade_date", bar_date(bars))
    return dated.repartitionByRange("trade_date", "ticker").sortWithinPartitions("trade_date", "ticker")


def trailing_window(bars: DataFrame, days: int = 90, anchor: Column | None = None) -> DataFrame:
    """Rows dated from ``anchor - days`` to ``anchor``, both included, where the
    anchor defaults to the date of the table's latest time.  The first date is
    a finished subquery or constant, by which the scan can skip earlier ones."""
    day = bar_date(bars)
    if anchor is None:
        return bars.where(day >= bars.select(F.date_sub(F.max(day), days)).scalar())
    return bars.where((day >= F.date_sub(anchor, days)) & (day <= anchor))


def daily_close(bars: DataFrame, keys=("ticker",)) -> DataFrame:
    """One row per key and time: the sum of the non-null closes (null if none),
    the number of rows, and the trade date.  Two times on one date stay two rows,
    and an exact repeat doubles the close."""
    return bars.groupBy(*keys, "time").agg(
        F.sum("close").alias("close"), F.count(F.lit(1)).alias("n_rows")
    ).withColumn("trade_date", F.to_date("time"))


def _ordered(keys) -> Window:
    return Window.partitionBy(*keys).orderBy("time")


def bar_ordinal(bars: DataFrame, keys=("ticker",)) -> DataFrame:
    """``bar_no``: a key's rows numbered from 1 in time order."""
    return bars.withColumn("bar_no", F.row_number().over(_ordered(keys)))


def previous_close(bars: DataFrame, keys=("ticker",)) -> DataFrame:
    """``prev_close``: the close of the key's previous row, whatever the
    calendar gap; null on its first row."""
    return bars.withColumn("prev_close", F.lag("close").over(_ordered(keys)))


def moving_average(bars: DataFrame, lookback: int = 10, keys=("ticker",)) -> DataFrame:
    """``moving_avg``: mean of the non-null closes of the current and
    ``lookback`` earlier rows, rounded to two places, from row ``lookback + 1``
    on (so ``lookback=10`` averages eleven rows).  Needs ``bar_no``."""
    avg = F.avg("close").over(_ordered(keys).rowsBetween(-lookback, Window.currentRow))
    return bars.withColumn("moving_avg", F.when(F.col("bar_no") > lookback, round2(avg)))


def ma_deviation(bars: DataFrame) -> DataFrame:
    """``ma_deviation``: percent distance of the close from the rounded average."""
    return bars.withColumn("ma_deviation", pct_change(F.col("close"), F.col("moving_avg")))


def close_change(bars: DataFrame) -> DataFrame:
    """``pct_change``: percent change of the close from ``prev_close``."""
    return bars.withColumn("pct_change", pct_change(F.col("close"), F.col("prev_close")))


def with_indicators(daily: DataFrame, keys=("ticker",), lookback: int = 10) -> DataFrame:
    """Per key in time order: ``bar_no``, ``prev_close``, ``moving_avg``,
    ``ma_deviation`` and ``pct_change``.  All windows share one partitioning
    and ordering, so they plan as one sort."""
    out = previous_close(bar_ordinal(daily, keys), keys)
    return close_change(ma_deviation(moving_average(out, lookback, keys)))


def date_range(bars: DataFrame, as_of: str, days: int) -> DataFrame:
    """Bars dated from ``as_of - days`` to ``as_of`` (``YYYY-MM-DD``), both included."""
    end = dt.date.fromisoformat(as_of)
    return bars.where(bar_date(bars).between(end - dt.timedelta(days=days), end))


def resample_bars(bars: DataFrame, resolution: str = "1D") -> DataFrame:
    """OHLCV bars at ``1H`` or ``1D`` from finer bars of each ticker and type:
    first open, highest high, lowest low, last close, summed volume."""
    if resolution == "1H":
        bucket = floor_to_hour(F.col("time"))
    elif resolution == "1D":
        bucket = start_of_day(F.to_date("time"))
    else:
        raise ValueError(f"unsupported resolution {resolution!r}; use 1H or 1D")
    order = F.struct("time", "open", "close")
    return (
        bars.withColumn("_bucket", bucket)
        .groupBy("ticker", "type", "_bucket")
        .agg(
            F.min_by("open", order).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", order).alias("close"),
            F.sum("volume").alias("volume"),
        )
        .select(F.col("_bucket").alias("time"), "open", "high", "low", "close", "volume", "ticker", "type")
    )


def moving_average_history(bars: DataFrame, lookback: int = 10) -> DataFrame:
    """The moving average and deviation over each ticker's whole history."""
    daily = daily_close(bars)
    return with_indicators(daily, lookback=lookback).select(
        "ticker", "time", "close", F.col("bar_no").cast("bigint"), "moving_avg", "ma_deviation"
    )

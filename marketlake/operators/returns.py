"""Percent change of each bar from the same ticker's previous bar."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.numeric import pct_change
from marketlake.operators.skew import explode_copies
from marketlake.schemas import BAR_COLUMNS

RETURNS_COLUMNS = ["time", "ticker", "type", "close", "open", "high", "low", "volume", "pct_change"]


def bar_order_window(partition=("ticker",)) -> Window:
    """Time order within a ticker; equal times are ordered by close, open,
    high, low and volume (nulls first), then type, so that only identical
    rows remain tied and the result is fixed."""
    return Window.partitionBy(*partition).orderBy(
        F.col("time"),
        F.col("close").asc_nulls_first(),
        F.col("open").asc_nulls_first(),
        F.col("high").asc_nulls_first(),
        F.col("low").asc_nulls_first(),
        F.col("volume").asc_nulls_first(),
        F.col("type").asc_nulls_first(),
    )


def _tie_order():
    return [
        F.col("close").asc_nulls_first(),
        F.col("open").asc_nulls_first(),
        F.col("high").asc_nulls_first(),
        F.col("low").asc_nulls_first(),
        F.col("volume").asc_nulls_first(),
        F.col("type").asc_nulls_first(),
    ]


def daily_returns(bars: DataFrame) -> DataFrame:
    """Every bar with ``pct_change`` from the previous bar of its ticker
    (order of :func:`bar_order_window`), whatever the calendar gap; the type is
    not part of the partition.

    Built so that no task holds a hot key: identical rows are first combined
    into copy groups (map-side), the few distinct rows sharing a ticker and
    time are ordered among themselves, the last close of each (ticker, time)
    is carried to the next time with a window over one row per ticker and
    time, and copy groups are expanded back in chunks.  Identical rows are
    adjacent in the order, so a copy's previous close is its own close.
    """
    groups = bars.select(*BAR_COLUMNS).groupBy(*BAR_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    within = Window.partitionBy("ticker", "time").orderBy(*_tie_order())
    variants = groups.select(
        "*",
        F.lag("close").over(within).alias("_prev_variant"),
        (F.row_number().over(within) == 1).alias("_first_variant"),
    )
    last_of_time = groups.groupBy("ticker", "time").agg(
        F.max(F.struct("close", "open", "high", "low", "volume", "type")).alias("_last")
    )
    carried = last_of_time.select(
        "ticker",
        "time",
        F.lag(F.col("_last.close")).over(Window.partitionBy("ticker").orderBy("time")).alias("_prev_time_close"),
    )
    first_prev = F.when(F.col("_first_variant"), F.col("_prev_time_close")).otherwise(F.col("_prev_variant"))
    same = F.col("ticker").eqNullSafe(F.col("_ticker")) & F.col("time").eqNullSafe(F.col("_time"))
    carried = carried.withColumnsRenamed({"ticker": "_ticker", "time": "_time"})
    joined = variants.join(carried, same).drop("_ticker", "_time").withColumn("_first_prev", first_prev)
    rows = explode_copies(joined, "_copies", out="_copy")
    prev = F.when(F.col("_copy") == 1, F.col("_first_prev")).otherwise(F.col("close"))
    return rows.select(
        "time", "ticker", "type", "close", "open", "high", "low", "volume",
        pct_change(F.col("close"), prev).alias("pct_change"),
    )


def daily_returns_by_window(bars: DataFrame) -> DataFrame:
    """The same result with one window per ticker: simpler, but a ticker's
    rows all meet in one task."""
    with_prev = bars.withColumn("_prev", F.lag("close").over(bar_order_window()))
    return with_prev.select(
        "time", "ticker", "type", "close", "open", "high", "low", "volume",
        pct_change(F.col("close"), F.col("_prev")).alias("pct_change"),
    )

"""The steady-growth screen.

Over a window of daily closes, keep the rows past the warm-up of tickers whose
largest deviation from the moving average lies in ``[low, high]`` and whose
summed percent change over those rows is positive.  Growth is a plain sum of
rounded percentages, and the band tests only the signed maximum deviation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.numeric import round2
from marketlake.operators.bars import bar_date, bar_ordinal, daily_close, trailing_window, with_indicators

MART_COLUMNS = [
    "trade_date",
    "ticker",
    "close",
    "prev_close",
    "pct_change",
    "moving_avg",
    "ma_deviation",
    "total_pct_change",
    "total_ma_deviation",
]


def screen_indicators(bars: DataFrame, days: int = 90, lookback: int = 10) -> DataFrame:
    """Daily closes of the trailing window with their indicators and each
    ticker's peak deviation.  Closes are summed per ticker and time first
    (combined inside each task, so repeated rows never pile up); the windows
    then see one row per ticker and time, at most the window's dates."""
    window = trailing_window(bars, days).select("ticker", "time", "close")
    daily = daily_close(window)
    return peak_deviation(with_indicators(daily, lookback=lookback))


def peak_deviation(ind: DataFrame, keys=("ticker",)) -> DataFrame:
    """``peak_deviation``: the key's largest non-null deviation, on every row."""
    return ind.withColumn("peak_deviation", F.max("ma_deviation").over(Window.partitionBy(*keys)))


def band_filter(df: DataFrame, low: float = 8.0, high: float = 10.0, warmup: int = 10) -> DataFrame:
    """Rows past the warm-up whose key's peak deviation lies in ``[low, high]``."""
    return df.where((F.col("bar_no") > warmup) & F.col("peak_deviation").between(low, high))


def series_totals(df: DataFrame, keys=("ticker",)) -> DataFrame:
    """Per-key sums of percent change and of deviation, rounded to two places."""
    whole = Window.partitionBy(*keys)
    return df.withColumn("total_pct_change", round2(F.sum("pct_change").over(whole))).withColumn(
        "total_ma_deviation", round2(F.sum("ma_deviation").over(whole))
    )


def positive_growth_filter(df: DataFrame) -> DataFrame:
    """Keys whose rounded total percent change is strictly positive."""
    return df.where(F.col("total_pct_change") > 0)


def band_candidates(
    ind: DataFrame, keys=("ticker",), warmup: int = 10, low: float = 8.0, high: float = 10.0
) -> DataFrame:
    """Rows past the warm-up of tickers whose peak lies in the band, with the
    totals of percent change and deviation over those rows."""
    return series_totals(band_filter(ind, low, high, warmup), keys)


def growth_candidates(
    bars: DataFrame, days: int = 90, lookback: int = 10, warmup: int = 10, low: float = 8.0, high: float = 10.0
) -> DataFrame:
    """The screen's rows and totals before the positive-growth test."""
    ind = screen_indicators(bars, days, lookback)
    return band_candidates(ind, warmup=warmup, low=low, high=high).select(*MART_COLUMNS)


def steady_growth(
    bars: DataFrame, days: int = 90, lookback: int = 10, warmup: int = 10, low: float = 8.0, high: float = 10.0
) -> DataFrame:
    """The growth mart rows: candidates whose total percent change is positive."""
    return positive_growth_filter(growth_candidates(bars, days, lookback, warmup, low, high))


def growth_series(mart: DataFrame) -> DataFrame:
    """Date, close and moving average of the screened rows, for charting."""
    return mart.select("trade_date", "ticker", "close", "moving_avg")


def screen_diagnostics(
    bars: DataFrame, days: int = 90, lookback: int = 10, warmup: int = 10, low: float = 8.0, high: float = 10.0
) -> DataFrame:
    """One row per ticker in the window: bars, peak deviation, total change
    and why the screen keeps or drops it."""
    ind = screen_indicators(bars, days, lookback)
    per = ind.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("bars"),
        F.max("ma_deviation").alias("peak_deviation"),
        F.sum(F.when(F.col("bar_no") > warmup, F.col("pct_change"))).alias("_sum_change"),
    )
    in_band = F.col("peak_deviation").between(low, high)
    total = F.when(in_band, round2(F.col("_sum_change")))
    outcome = (
        F.when(F.col("bars") <= warmup, "warming_up")
        .when(F.col("peak_deviation").isNull() | (F.col("peak_deviation") < low), "below_band")
        .when(F.col("peak_deviation") > high, "above_band")
        .when(F.coalesce(F.col("total_pct_change") <= 0, F.lit(True)), "not_growing")
        .otherwise("selected")
    )
    return per.select(
        "ticker", F.col("bars").cast("bigint"), "peak_deviation", total.alias("total_pct_change")
    ).withColumn("outcome", outcome)


def in_band_closes(
    daily: DataFrame, anchor_days: DataFrame, days: int, lookback: int, warmup: int, low: float, high: float
) -> DataFrame:
    """The closes of each window that ends on an anchor date with its peak
    deviation in the band, numbered and with their indicators.

    A close has the same deviation in every window that also holds the
    ``lookback`` closes before it, so indicators are computed once per close and
    not once per window.  Whether a window holds a deviation of some size shows
    at each of its closes: either the ticker's last such deviation so far is
    still in the window, or the next one already is.  Windows outside the band
    are thus left out before closes are sorted by window.  Closes that neither
    have an average in a window nor count there are left out as well.
    """
    so_far = Window.partitionBy("ticker").orderBy("time")
    from_here = Window.partitionBy("ticker").orderBy(F.desc("time"))
    deviation, anchor = F.col("ma_deviation"), F.col("anchor_date")
    skipped = min(lookback, warmup)

    def last_anchor(earlier: int) -> Column:
        """The last date whose window still holds ``earlier`` closes before this one."""
        return F.date_add(F.lag("trade_date", earlier).over(so_far), days)

    def nearest(found: Column, name: str) -> dict[str, Column]:
        """Up to which date windows hold the last close with ``found`` and its average, and from which the next one."""
        return {
            name + "_until": F.max(F.when(found, F.col("_averaged_until"))).over(so_far),
            name + "_from": F.min(F.when(found, F.col("trade_date"))).over(from_here),
        }

    def held(name: str) -> Column:
        return F.coalesce((anchor <= F.col(name + "_until")) | (anchor >= F.col(name + "_from")), F.lit(False))

    ind = with_indicators(daily, lookback=lookback)
    ind = ind.withColumns({"_until": last_anchor(skipped), "_averaged_until": last_anchor(lookback)})
    ind = ind.withColumns(nearest(deviation >= low, "_reached") | nearest(deviation > high, "_exceeded"))
    fanned = ind.where(F.col("trade_date") <= F.col("_until")).withColumn(
        "anchor_date", F.explode(F.sequence("trade_date", "_until"))
    )
    averaged = F.coalesce(anchor <= F.col("_averaged_until"), F.lit(False))
    in_band = fanned.where(~averaged | (held("_reached") & ~held("_exceeded"))).join(F.broadcast(anchor_days), "anchor_date")
    closes = in_band.select("ticker", "anchor_date", "time", "pct_change", F.when(averaged, deviation).alias("ma_deviation"))
    numbered = bar_ordinal(closes, ("ticker", "anchor_date")).withColumn("bar_no", F.col("bar_no") + skipped)
    # The first close of a window has no previous one there.
    return numbered.withColumn("pct_change", F.when(F.col("bar_no") > 1, F.col("pct_change")))


def growth_backtest(
    bars: DataFrame,
    anchors: int | None = 60,
    days: int = 90,
    lookback: int = 10,
    warmup: int = 10,
    low: float = 8.0,
    high: float = 10.0,
) -> DataFrame:
    """The screen as of each of the ``anchors`` latest dates of the table, or of all dates.

    For anchor ``a`` the screen sees only rows dated ``a - days`` to ``a``.
    Daily closes (one row per ticker and time) are shuffled once by ticker;
    each close is then fanned out locally to the anchor dates (one row per
    date, so broadcast) whose window holds it and may pass the band, and the
    windows partitioned by (ticker, anchor) reuse the ticker shuffle.
    """
    dates = bars.select(bar_date(bars).alias("anchor_date")).distinct()
    anchor_days, recent = dates, bars
    if anchors is not None:
        anchor_days = dates.orderBy(F.col("anchor_date").desc()).limit(anchors)
        earliest = anchor_days.select(F.date_sub(F.min("anchor_date"), days)).scalar()
        recent = bars.where(bar_date(bars) >= earliest)
    daily = daily_close(recent.select("ticker", "time", "close")).repartition("ticker")
    keys = ("ticker", "anchor_date")
    ind = peak_deviation(in_band_closes(daily, anchor_days, days, lookback, warmup, low, high), keys=keys)
    cand = band_candidates(ind, keys=keys, warmup=warmup, low=low, high=high)
    return (
        positive_growth_filter(cand)
        .groupBy("anchor_date", "ticker")
        .agg(
            F.first("total_pct_change").alias("total_pct_change"),
            F.first("total_ma_deviation").alias("total_ma_deviation"),
            F.count(F.lit(1)).alias("kept_rows"),
        )
    )

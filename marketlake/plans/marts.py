"""The nightly marts: daily returns and the steady-growth screen, plus the
screen's diagnostics, chart series and backtest.

Each job takes the Spark session and the folder of landed tables; marts are
replaced, never appended to.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import bars as bar_ops
from marketlake.operators import screen
from marketlake.operators import market
from marketlake.operators.outcome import screen_outcome
from marketlake.operators.returns import daily_returns
from marketlake.plans.locations import dataset_output
from marketlake.sources.sinks import overwrite_table, publish_table, read_back
from marketlake.sources.tables import read_daily_bars, read_index_list, read_listing


def refresh_returns_mart(bars: DataFrame, target: str) -> DataFrame:
    """Replace the returns mart at ``target`` and return it read back.  The
    stored mart also has each bar's ``trade_date`` and lies in its order."""
    overwrite_table(bar_ops.in_date_order(daily_returns(bars)), target)
    return read_back(bars.sparkSession, target).drop("trade_date")


def refresh_growth_mart(bars: DataFrame, target: str, **params) -> DataFrame:
    """Replace the growth mart at ``target`` and return it read back."""
    overwrite_table(screen.steady_growth(bars, **params), target)
    return read_back(bars.sparkSession, target)


def returns_mart_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every daily bar with its percent change from the ticker's previous bar;
    replaces the returns mart."""
    target = out_dir or dataset_output(spark, tables_dir, "marts", "returns")
    return refresh_returns_mart(read_daily_bars(spark, tables_dir), target)


def growth_mart_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The steady-growth screen over the last 91 dates; replaces the growth mart."""
    target = out_dir or dataset_output(spark, tables_dir, "marts", "growth")
    return refresh_growth_mart(read_daily_bars(spark, tables_dir), target)


def growth_screen_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The screen stopped before its positive-growth test."""
    return screen.growth_candidates(read_daily_bars(spark, tables_dir))


def growth_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date, close and moving average of the screened rows, for the chart."""
    return screen.growth_series(screen.steady_growth(read_daily_bars(spark, tables_dir)))


def screen_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker in the window, why the screen keeps or drops it."""
    return screen.screen_diagnostics(read_daily_bars(spark, tables_dir))


def growth_screen_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The screen as of each of the 60 latest dates."""
    return screen.growth_backtest(read_daily_bars(spark, tables_dir))


def growth_screen_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the screen's picks of every date went on over the next twenty trading dates, beside all stocks."""
    return screen_outcome(read_daily_bars(spark, tables_dir), read_index_list(spark, tables_dir))


def market_breadth_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rising, falling and unchanged stocks and the value traded, per date, by industry, exchange and market."""
    return market.market_breadth(read_daily_bars(spark, tables_dir), read_listing(spark, tables_dir))


def price_drawdowns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fall of a ticker from its highest close so far: its depth, its length and when the price recovered."""
    return market.price_drawdowns(read_daily_bars(spark, tables_dir))


def stock_index_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Beta and correlation of every stock with every index."""
    bars, listing = read_daily_bars(spark, tables_dir), read_listing(spark, tables_dir)
    return market.stock_index_fit(bars, listing, read_index_list(spark, tables_dir))


def named_marts_report(
    spark: SparkSession, tables_dir: str, returns_name: str = "returns_mart", growth_name: str = "growth_mart"
) -> DataFrame:
    """Publish both marts as catalogue tables, replacing the previous ones, and
    profile the daily changes of each screened ticker from them."""
    bars = read_daily_bars(spark, tables_dir)
    location = lambda name: dataset_output(spark, tables_dir, "named_marts", name)
    returns = publish_table(bar_ops.in_date_order(daily_returns(bars)), returns_name, location(returns_name))
    growth = publish_table(screen.steady_growth(bars), growth_name, location(growth_name))
    picked = growth.groupBy("ticker").agg(F.first("total_pct_change").alias("total_pct_change"), F.count(F.lit(1)).alias("screen_rows"))
    change = F.col("pct_change")
    profile = returns.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count(F.when(change > 0, True)).alias("up_bars"),
        F.count(F.when(change < 0, True)).alias("down_bars"),
        F.max(change).alias("best_pct_change"),
        F.min(change).alias("worst_pct_change"),
    )
    return picked.join(profile, "ticker")


def latest_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The anchor of the three-month screen."""
    return bar_ops.latest_time(read_daily_bars(spark, tables_dir).select("time"))


def daily_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The screen's daily close per ticker and timestamp over the whole table."""
    bars = read_daily_bars(spark, tables_dir).select("ticker", "time", "close")
    return bar_ops.daily_close(bars).select("ticker", "time", "trade_date", "close", F.col("n_rows").cast("bigint"))


def trailing_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bars of the screen's 91-date input window."""
    return bar_ops.trailing_window(read_daily_bars(spark, tables_dir))


def moving_average_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eleven-row moving average over each ticker's whole history."""
    return bar_ops.moving_average_history(read_daily_bars(spark, tables_dir).select("ticker", "time", "close"))

"""Jobs on the quote message log: decoding, rejects, re-encoding and the
quote reports (hourly series and bars, copies, latency, distinct tickers)."""

from pyspark.sql import DataFrame, SparkSession

from marketlake.functions import messages as msg
from marketlake.operators import quotes as q
from marketlake.plans.locations import dataset_output, new_run_id
from marketlake.sources.sinks import append_run
from marketlake.sources.tables import read_board, read_quote_messages, read_watchlist


def classified_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message log with each message's reason (null when accepted) and decoded columns."""
    return msg.classify_messages(read_quote_messages(spark, tables_dir))


def accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed quotes of the accepted messages."""
    return msg.accepted_quotes(classified_messages(spark, tables_dir))


def decode_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed quotes of every message that decodes and carries a ticker and a time."""
    return accepted(spark, tables_dir)


def rejected_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message that does not decode, with the first failing stage."""
    return msg.rejected(classified_messages(spark, tables_dir))


def encode_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted quotes written back as JSON messages, base64-wrapped."""
    return msg.encode_quotes(accepted(spark, tables_dir))


def session_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted quotes taken 08:00 to the end of hour 16, local time."""
    return q.session_hours(accepted(spark, tables_dir))


def quote_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted quotes without republished copies, first delivery kept."""
    return q.quote_dedup(accepted(spark, tables_dir))


def quote_bars_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly OHLC bars of matched prices per ticker."""
    return q.quote_bars_hourly(accepted(spark, tables_dir))


def quote_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery delay of accepted messages per local quote date."""
    return q.quote_latency_report(accepted(spark, tables_dir))


def hourly_quote_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last price and volume of each watched ticker per monitored hour."""
    return q.hourly_quote_series(accepted(spark, tables_dir), read_watchlist(spark, tables_dir))


def approx_distinct_quoting_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct tickers quoted per local hour."""
    return q.approx_distinct_tickers(accepted(spark, tables_dir))


def distinct_tickers_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct tickers quoted per day and week.  Each hour's
    sketch is stored; the periods are answered from these."""
    sketches = q.hourly_ticker_sketches(accepted(spark, tables_dir))
    return q.distinct_tickers_by_period(append_run(sketches, dataset_output(spark, tables_dir, "ticker_sketches"), new_run_id()))


def quote_feed_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When a ticker's quotes stopped arriving during monitored hours, and how
    many turned up later.  The decoded log is stored first, as it is read several times."""
    decoded = append_run(accepted(spark, tables_dir), dataset_output(spark, tables_dir, "outages", "quotes"), new_run_id())
    return q.feed_outages(decoded)


def quote_board_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker and five-minute window, does the quote feed's last price
    agree with the price board's?"""
    target, run = dataset_output(spark, tables_dir, "reconcile"), new_run_id()
    quotes = append_run(q.quote_windows(accepted(spark, tables_dir)), target + "/quote_windows", run)
    board = append_run(q.board_windows(read_board(spark, tables_dir)), target + "/board_windows", run)
    return q.reconcile_windows(quotes, board)

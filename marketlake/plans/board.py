"""Jobs on price-board snapshots: typed quotes, watched quotes, published
messages, alerts and limit hits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.messages import decode_quotes
from marketlake.functions.timefmt import exchange_to_utc
from marketlake.operators import alerts as al
from marketlake.operators import quotes as q
from marketlake.plans.locations import dataset_output, new_run_id
from marketlake.sources.sinks import append_run
from marketlake.sources.tables import read_board, read_watchlist


def normalize_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Board rows as typed quotes stamped with local snapshot time."""
    return q.normalize_quotes(read_board(spark, tables_dir))


def watchlist_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Board quotes of watched tickers with the expected price attached."""
    return q.watchlist_quotes(q.normalize_quotes(read_board(spark, tables_dir)), read_watchlist(spark, tables_dir))


def quote_publish(
    spark: SparkSession, tables_dir: str, topic_dir: str | None = None, run_id: str | None = None
) -> DataFrame:
    """Publish watched board rows as quote messages to the quote topic folder
    (one partition per run; a rerun with the same ``run_id`` replaces its own
    partition) and return the published messages."""
    target = topic_dir or dataset_output(spark, tables_dir, "topics", "quotes")
    messages = q.publish_messages(read_board(spark, tables_dir), read_watchlist(spark, tables_dir))
    return append_run(messages, target, run_id or new_run_id()).drop("run_id")


def hourly_feed_run(
    spark: SparkSession, tables_dir: str, topic_dir: str | None = None, quotes_dir: str | None = None, run_id: str | None = None
) -> DataFrame:
    """The hourly flow: publish the watched rows of each hour's first snapshot
    as messages, then load these messages into the quote table.

    Both go to one partition per run; a rerun with the same ``run_id`` replaces
    its own.  Returns the quotes loaded.
    """
    run = run_id or new_run_id()
    snapshots = q.hourly_snapshots(read_board(spark, tables_dir))
    messages = q.publish_messages(snapshots, read_watchlist(spark, tables_dir))
    sent = append_run(messages, topic_dir or dataset_output(spark, tables_dir, "topics", "hourly_quotes"), run)
    delivered = sent.select(F.sha2("data", 256).alias("message_id"), exchange_to_utc(F.col("quote_time")).alias("publish_time"), "data")
    quotes = decode_quotes(delivered).drop("message_id", "publish_time")
    return append_run(quotes, quotes_dir or dataset_output(spark, tables_dir, "quotes", "hourly"), run).select(
        "quote_time", "ticker", "ref_price", "ceiling_price", "floor_price", "matched_price", "volume"
    )


def price_alert_check(
    spark: SparkSession,
    tables_dir: str,
    drop_pct: float = 10.0,
    alerts_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Price-drop alerts numbered within each snapshot, written to the
    alerts table (one partition per check run; a rerun with the same
    ``run_id`` replaces its own partition)."""
    target = alerts_dir or dataset_output(spark, tables_dir, "alerts", "expected_drop")
    alerts = al.price_alerts(read_board(spark, tables_dir), read_watchlist(spark, tables_dir), drop_pct)
    return append_run(alerts, target, run_id or new_run_id()).drop("run_id")


def price_alert_check_as_coded(
    spark: SparkSession, tables_dir: str, alerts_dir: str | None = None, run_id: str | None = None
) -> DataFrame:
    """The 110%-of-own-price alert, written to its alerts table."""
    target = alerts_dir or dataset_output(spark, tables_dir, "alerts", "as_coded")
    alerts = al.price_alerts(read_board(spark, tables_dir), read_watchlist(spark, tables_dir), rule="as_coded")
    return append_run(alerts, target, run_id or new_run_id()).drop("run_id")


def alert_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per local day and ticker: alerts, watches, first time, lowest price."""
    prices = al.snapshot_prices(read_board(spark, tables_dir))
    return al.alert_daily_summary(al.expected_drop_alerts(prices, read_watchlist(spark, tables_dir)))


def ceiling_floor_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots at the daily ceiling or floor per local day and ticker."""
    return q.ceiling_floor_hits(read_board(spark, tables_dir))


def board_staleness_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per local date and ticker, session snapshots whose price and volume
    did not move since the previous snapshot: a stuck or stale board feed."""
    return q.board_staleness(read_board(spark, tables_dir))

"""The streaming jobs.

* :func:`stream_load_bars` appends each newly landed intraday file's valid
  bars to the intraday table and keeps its rejected lines (stateless).
* :func:`stream_upsert_bars` keeps one current bar per ticker and time, so that
  files landing again correct bars; :func:`current_bars` reads them.
* :func:`stream_ingest_quotes` decodes the quote message stream, appending accepted
  quotes however late and setting rejected messages aside with a reason.
* :func:`stream_quote_snapshots` keeps the last accepted quote per ticker and clock
  window (hourly or five-minute), appending each window once the watermark
  closes it; :func:`quote_snapshots` reads them.
* :func:`stream_latest_quotes` keeps one row per ticker with its latest quote.
* :func:`stream_publish_quotes` turns arriving board rows of watched tickers
  into JSON quote messages, each distinct row once.
* :func:`stream_price_alerts` applies the price-drop rule to each board snapshot
  against a static watchlist, in the micro-batch that carries the snapshot.
* :func:`stream_alert_changes` reports a watch only when its state changes.

Board streams drop no late row.  To publish or alert once per distinct row they
remember the watched rows seen; for long-running feeds use the RocksDB state store.

The watermark of the quote streams follows every message that carries a
valid ``Datetime``, including messages rejected for a missing ticker, so that
heartbeat messages from the feed close windows during quiet periods.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake.functions.messages import accepted_quotes, classify_messages, rejected
from marketlake.functions.numeric import nan_to_null
from marketlake.functions.timefmt import instant_wall_clock, wall_clock_instant
from marketlake.operators import alerts as al
from marketlake.operators.quotes import board_messages, watched_board_rows
from marketlake.operators.universe import strip_blanks
from marketlake.sources import lines as L
from marketlake.streaming.sinks import read_batches, version_path, write_batch

SNAPSHOT_COLUMNS = ["window_start", "window_end", "ticker", "quote_time", "matched_price", "volume", "ref_price"]
ALERT_COLUMNS = ["quote_time", "ticker", "watch_id", "matched_price", "limit_price", "message"]
WATCH_STATE = "watch_id long, captured_at timestamp_ntz, dropped boolean"
STATE_COLUMNS = [
    "ticker",
    "quote_time",
    "message_id",
    "ref_price",
    "ceiling_price",
    "floor_price",
    "matched_price",
    "volume",
]


def _trigger(writer, available_now: bool, every: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=every or "1 minute")


def stream_load_bars(
    lines: DataFrame,
    bars_table: str,
    rejects_table: str,
    checkpoint: str,
    available_now: bool = True,
    every: str | None = None,
) -> StreamingQuery:
    """Parse each micro-batch of landed lines; valid bars (with file name and
    line number) go to ``bars_table``, rejected lines to ``rejects_table``."""
    parsed = L.parse_lines(lines)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(L.loaded_bars(batch), bars_table, batch_id)
        write_batch(L.rejected_lines(batch), rejects_table, batch_id)
        batch.unpersist()

    writer = parsed.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, every).start()


def stream_upsert_bars(
    lines: DataFrame,
    bars_table: str,
    rejects_table: str,
    checkpoint: str,
    available_now: bool = True,
    every: str | None = None,
) -> StreamingQuery:
    """Bring a table of current bars up to date with each micro-batch of landed lines.

    A batch adds the newest version of every bar it holds; ``current_bars``
    chooses among the batches.  Files may thus arrive in any order, and a
    replayed batch changes nothing.  Rejected lines go to ``rejects_table``.
    """
    parsed = L.parse_lines(lines)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(L.newest_bars(batch.where("valid")), bars_table, batch_id)
        write_batch(L.rejected_lines(batch), rejects_table, batch_id)
        batch.unpersist()

    writer = parsed.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, every).start()


def current_bars(spark: SparkSession, bars_table: str) -> DataFrame:
    """The current bar of each ticker and time.  Filters on these two reach the scan."""
    return L.newest_bars(read_batches(spark, bars_table)).drop("landed_at")


def ingested_messages(messages: DataFrame) -> DataFrame:
    """Classified messages with the raw ``data`` of rejected ones only, so that a
    batch held for both tables takes little room."""
    return classify_messages(messages).withColumn("data", F.when(F.col("reason").isNotNull(), F.col("data")))


def stream_ingest_quotes(
    messages: DataFrame,
    quotes_table: str,
    rejects_table: str,
    checkpoint: str,
    available_now: bool = True,
    every: str | None = None,
) -> StreamingQuery:
    """Append accepted quotes to ``quotes_table`` and rejected messages (id,
    publish time, data, reason) to ``rejects_table``; no watermark, so a late
    message is appended whenever it arrives."""
    classified = ingested_messages(messages)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(accepted_quotes(batch), quotes_table, batch_id)
        write_batch(rejected(batch), rejects_table, batch_id)
        batch.unpersist()

    writer = classified.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, every).start()


def timed_messages(messages: DataFrame, lateness: str) -> DataFrame:
    """Classified messages with a valid quote time, under a watermark on the
    earlier of that time and the arrival, so that a message from the future
    closes no window before its time."""
    classified = classify_messages(messages).where(F.col("quote_time").isNotNull())
    arrival = F.col("publish_time") + F.expr("INTERVAL 7 HOURS")  # exchange-local
    event = wall_clock_instant(F.least("quote_time", arrival))
    return classified.withColumn("_event", event).withWatermark("_event", lateness)


def stream_quote_snapshots(
    messages: DataFrame,
    target: str,
    checkpoint: str,
    every: str = "1 hour",
    lateness: str = "72 hours",
    available_now: bool = True,
    trigger_every: str | None = None,
) -> StreamingQuery:
    """Last accepted quote per ticker and tumbling clock window of ``every``
    (last by quote time, then volume, then message id); windows are appended
    to ``target`` once closed.  Empty windows give no row.

    A quote that arrives before its own window begins is appended with the
    window of its arrival; :func:`quote_snapshots` puts both together."""
    timed = timed_messages(messages, lateness)
    # Rejected messages stay in the aggregate input (they carry the watermark
    # forward) but never contribute a quote; a filter placed before the
    # aggregate would be pushed below the watermark by the optimizer.
    quote = F.struct("quote_time", "volume", "message_id", "matched_price", "ref_price")
    last = F.max(F.when(F.col("reason").isNull(), quote)).alias("_last")
    own = F.window(wall_clock_instant(F.col("quote_time")), every).alias("_own")
    timed = timed.select("*", F.window("_event", every).alias("_closing")).select("*", own)
    snaps = timed.groupBy("_closing", F.col("_own").alias("_w"), "ticker").agg(last).where(F.col("_last").isNotNull())
    out = snaps.select(
        instant_wall_clock(F.col("_w.start")).alias("window_start"),
        instant_wall_clock(F.col("_w.end")).alias("window_end"),
        "ticker",
        F.col("_last.quote_time").alias("quote_time"),
        F.col("_last.matched_price").alias("matched_price"),
        F.col("_last.volume").alias("volume"),
        F.col("_last.ref_price").alias("ref_price"),
        F.col("_last.message_id").alias("message_id"),
    )
    writer = (
        out.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, available_now, trigger_every).start()


def quote_snapshots(spark: SparkSession, target: str) -> DataFrame:
    """The snapshots of all closed windows, one row per ticker and window.
    Filters on these two reach the scan."""
    window = ["window_start", "window_end", "ticker"]
    values = ["quote_time", "volume", "message_id", "matched_price", "ref_price"]
    last = spark.read.parquet(target).groupBy(*window).agg(F.max(F.struct(*values)).alias("_last"))
    return last.select(*window, "_last.*").select(*SNAPSHOT_COLUMNS)


def newest_quotes(quotes: DataFrame) -> DataFrame:
    """Each ticker's latest quote: by quote time, then volume, then message id."""
    latest = F.max(
        F.struct("quote_time", "volume", "message_id", "ref_price", "ceiling_price", "floor_price", "matched_price")
    ).alias("_q")
    return quotes.groupBy("ticker").agg(latest).select(
        "ticker", *[F.col("_q." + c).alias(c) for c in STATE_COLUMNS if c != "ticker"]
    )


def latest_board(spark: SparkSession, target: str) -> DataFrame:
    """The live board.  A version that is being replaced while this reads is
    left out; the one beside it is whole."""
    return newest_quotes(spark.read.option("ignoreMissingFiles", "true").parquet(target))


def stream_latest_quotes(
    messages: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    every: str | None = None,
) -> StreamingQuery:
    """One row per ticker holding its latest accepted quote (by quote time,
    then volume, then message id); a late message with an older quote never
    replaces a newer one.  Each micro-batch writes a new version of the board
    next to the one before; :func:`latest_board` reads it at any time."""
    quotes = accepted_quotes(classify_messages(messages))
    board = newest_quotes(quotes)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(version_path(batch, target, batch_id))

    writer = board.writeStream.foreachBatch(sink).outputMode("complete").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, every).start()


def _distinct_prices(board: DataFrame, watchlist: DataFrame) -> DataFrame:
    """The watched prices of a board stream, each distinct one once."""
    return watched_board_rows(board, watchlist).select("captured_at", "stock_code", nan_to_null(F.col("match_px")).alias("match_px")).dropDuplicates()


def stream_price_alerts(
    board: DataFrame,
    watchlist: DataFrame,
    target: str,
    checkpoint: str,
    drop_pct: float = 10.0,
    available_now: bool = True,
    every: str | None = None,
) -> StreamingQuery:
    """Price-drop alerts in the micro-batch that carries the snapshot: per
    snapshot and ticker the largest non-null matched price, joined to the
    static watchlist.  A snapshot's rows arrive together, however late.  A
    ticker alerts again on every snapshot while the rule holds; repeated board
    rows alert once."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        alerts = al.expected_drop_alerts(al.snapshot_prices(batch), watchlist, drop_pct)
        text = al.stream_alert_text(F.col("limit_price"), F.col("quote_time"), F.col("ticker"), F.col("matched_price"))
        write_batch(alerts.select(*ALERT_COLUMNS[:-1], text.alias("message")), target, batch_id)

    writer = _distinct_prices(board, watchlist).writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, every).start()


def stream_alert_changes(
    board: DataFrame,
    watchlist: DataFrame,
    target: str,
    states_table: str,
    checkpoint: str,
    drop_pct: float = 10.0,
    available_now: bool = True,
    every: str | None = None,
) -> StreamingQuery:
    """One row when a watched price falls through the limit and one when it
    recovers, in the micro-batch that carries the snapshot.  ``states_table``
    holds one row per watch.  Snapshots arrive whole and in time order; rows
    of a snapshot that is done change nothing."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id == 0:
            states = spark.createDataFrame([], WATCH_STATE)
        else:
            states = spark.read.schema(WATCH_STATE).parquet(version_path(batch, states_table, batch_id - 1))
        tested = al.tested_watches(al.snapshot_prices(batch), watchlist, drop_pct)
        write_batch(al.alert_changes(tested, states), target, batch_id)
        al.watch_states(tested, states).write.mode("overwrite").parquet(version_path(batch, states_table, batch_id))

    writer = board.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, every).start()


def stream_publish_quotes(
    board: DataFrame,
    watchlist: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    every: str | None = None,
) -> StreamingQuery:
    """Append one quote message (``quote_time``, ``ticker``, ``value``,
    ``data``) per distinct board row of a watched ticker, however late it
    arrives.  A repeated row is published once."""
    out = board_messages(watched_board_rows(board, watchlist).dropDuplicates())
    writer = (
        out.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint).outputMode("append")
    )
    return _trigger(writer, available_now, every).start()

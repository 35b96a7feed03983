"""Operators on typed quotes and price-board snapshots.

Quotes are keyed by ticker and local quote time.  Per-group "last" and
"first" quotes are taken with ``max_by``/``min_by`` over an ordering struct,
which Spark aggregates partially inside each task before shuffling, so a hot
ticker is reduced before it reaches the exchange.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.messages import base64_utf8, quote_json
from marketlake.functions.numeric import nan_to_null
from marketlake.functions.timefmt import (
    exchange_to_utc,
    floor_to_hour,
    floor_to_minutes,
    floor_to_second,
    seconds_between,
    utc_to_exchange,
)
from marketlake.operators.universe import strip_blanks, watch_ticker
from marketlake.schemas import BOARD_COLUMNS, QUOTE_TABLE_COLUMNS

COPY_COLUMNS = ["ticker", "quote_time", "ref_price", "ceiling_price", "floor_price", "matched_price", "volume"]


def snapshot_time(captured_at: Column, tz: str | None = None) -> Column:
    """Exchange-local snapshot time of a UTC fetch time, to the second."""
    return floor_to_second(utc_to_exchange(captured_at, tz))


def stamp_snapshot(board: DataFrame, at_utc: Column | None = None, tz: str | None = None) -> DataFrame:
    """Stamp every board row with one local snapshot time, to the second,
    from ``at_utc`` (a literal or a column; the fetch time by default)."""
    at = F.col("captured_at") if at_utc is None else at_utc
    return board.withColumn("quote_time", snapshot_time(at, tz))


def normalize_quotes(board: DataFrame, keep_snapshot: bool = False) -> DataFrame:
    """Board rows as typed quotes: local snapshot time, trimmed ticker (case
    kept) and the five board prices renamed, NaN as null.  One row per board
    row; with ``keep_snapshot`` the raw ``captured_at`` is kept as well."""
    cols = [
        snapshot_time(F.col("captured_at")).alias("quote_time"),
        strip_blanks(F.col("stock_code")).alias("ticker"),
        *[nan_to_null(F.col(src)).alias(dst) for src, dst in BOARD_COLUMNS.items()],
    ]
    if keep_snapshot:
        cols.append(F.col("captured_at"))
    return board.select(*cols)


def watches(watchlist: DataFrame) -> DataFrame:
    """Watch rows with the normalised ticker."""
    return watchlist.select(
        F.col("watch_id").cast("bigint"), watch_ticker(F.col("ticker")).alias("ticker"), "expected_price"
    )


def watched_tickers(watchlist: DataFrame) -> DataFrame:
    """Distinct normalised tickers of the watchlist."""
    return watches(watchlist).select("ticker").distinct()


def watchlist_quotes(quotes: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Each quote paired with every watch of exactly its ticker (no substring
    matching), with the watch's expected price."""
    return quotes.join(watches(watchlist), "ticker").select(
        "quote_time", "ticker", "matched_price", "ref_price", "volume", "watch_id", "expected_price"
    )


def session_hours(quotes: DataFrame, first: int = 8, last: int = 16) -> DataFrame:
    """Quotes whose local hour of day lies in ``[first, last]``."""
    return quotes.where(F.hour("quote_time").between(first, last))


def quote_dedup(quotes: DataFrame) -> DataFrame:
    """One row per group of republished copies (equal ticker, time, prices
    and volume, nulls equal): the earliest delivery, then the smallest id."""
    first = F.min(F.struct("publish_time", "message_id")).alias("_first")
    return quotes.groupBy(*COPY_COLUMNS).agg(first).select(
        F.col("_first.message_id").alias("message_id"),
        F.col("_first.publish_time").alias("publish_time"),
        *COPY_COLUMNS,
    ).select(*QUOTE_TABLE_COLUMNS)


def _quote_order() -> Column:
    return F.struct("quote_time", "volume", "message_id")


def quote_bars_hourly(quotes: DataFrame) -> DataFrame:
    """Hourly OHLC of matched prices per ticker; day volume is the hour's
    largest (cumulative) volume."""
    priced = quotes.where(F.col("matched_price").isNotNull()).withColumn(
        "hour_start", floor_to_hour(F.col("quote_time"))
    )
    return priced.groupBy("ticker", "hour_start").agg(
        F.min_by("matched_price", _quote_order()).alias("open"),
        F.max("matched_price").alias("high"),
        F.min("matched_price").alias("low"),
        F.max_by("matched_price", _quote_order()).alias("close"),
        F.max("volume").alias("day_volume"),
        F.count(F.lit(1)).cast("bigint").alias("n_quotes"),
    )


def quote_latency_report(quotes: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per local quote date: messages, messages more than an hour late, and
    the worst delay in whole seconds (publish time is UTC, quote time local)."""
    delay = seconds_between(F.col("publish_time"), exchange_to_utc(F.col("quote_time")))
    return (
        quotes.select(F.to_date("quote_time").alias("quote_date"), delay.alias("_delay"))
        .groupBy("quote_date")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("messages"),
            F.count(F.when(F.col("_delay") > late_after_seconds, True)).cast("bigint").alias("late_messages"),
            F.floor(F.max("_delay")).cast("bigint").alias("max_delay_seconds"),
        )
    )


def hourly_quote_series(quotes: DataFrame, watchlist: DataFrame, first: int = 8, last: int = 16) -> DataFrame:
    """Last matched price and volume of each watched ticker in each monitored
    local hour; last by quote time, then volume, then message id."""
    kept = session_hours(quotes, first, last).join(watched_tickers(watchlist), "ticker", "left_semi")
    last_quote = F.max_by(F.struct("matched_price", "volume"), _quote_order())
    return (
        kept.withColumn("hour_start", floor_to_hour(F.col("quote_time")))
        .groupBy("ticker", "hour_start")
        .agg(last_quote.alias("_last"))
        .select("ticker", "hour_start", "_last.matched_price", "_last.volume")
    )


#: Base-2 logarithm of the slots of a sketch: estimates are then mostly within one per cent.
SKETCH_SLOTS = 14


def hourly_ticker_sketches(quotes: DataFrame) -> DataFrame:
    """Per local hour, the number of quotes and a sketch of their distinct tickers, of 16 KB at most."""
    return (
        quotes.groupBy(floor_to_hour(F.col("quote_time")).alias("hour_start"))
        # An empty ticker would not count without a sign before it.
        .agg(F.count(F.lit(1)).alias("messages"), F.hll_sketch_agg(F.concat(F.lit("="), "ticker"), SKETCH_SLOTS).alias("tickers"))
    )


def distinct_tickers_by_period(sketches: DataFrame) -> DataFrame:
    """Quotes and approximate distinct tickers of every day and week (from Monday), from hourly sketches alone."""
    day = F.to_date("hour_start")
    period = lambda name, start: F.struct(F.lit(name).alias("period"), start.alias("period_start"))
    periods = F.array(period("day", day), period("week", F.date_sub(F.next_day(day, "Mon"), 7)))
    return (
        sketches.select("messages", "tickers", F.explode(periods).alias("p"))
        .groupBy("p.period", "p.period_start")
        .agg(F.sum("messages").alias("messages"), F.hll_sketch_estimate(F.hll_union_agg("tickers")).alias("approx_tickers"))
    )


def approx_distinct_tickers(quotes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per local hour: exact message count and a HyperLogLog estimate of the
    distinct tickers (case and spacing significant)."""
    return (
        quotes.withColumn("hour_start", floor_to_hour(F.col("quote_time")))
        .groupBy("hour_start")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("exact_messages"),
            F.approx_count_distinct("ticker", rsd).cast("bigint").alias("approx_tickers"),
        )
    )


def ceiling_floor_hits(board: DataFrame) -> DataFrame:
    """Per local date and ticker, the snapshots in which the matched price
    reached the ceiling or the floor."""
    q = normalize_quotes(board, keep_snapshot=True)
    m, c, f = F.col("matched_price"), F.col("ceiling_price"), F.col("floor_price")
    at_ceiling = F.coalesce(m >= c, F.lit(False))
    at_floor = F.coalesce(m <= f, F.lit(False))
    snaps = q.groupBy("captured_at", "ticker").agg(
        F.min("quote_time").alias("quote_time"),
        F.max(at_ceiling).alias("at_ceiling"),
        F.max(at_floor).alias("at_floor"),
    )
    return (
        snaps.where(F.col("at_ceiling") | F.col("at_floor"))
        .groupBy(F.to_date("quote_time").alias("trade_date"), "ticker")
        .agg(
            F.count(F.when(F.col("at_ceiling"), True)).cast("bigint").alias("ceiling_snapshots"),
            F.count(F.when(F.col("at_floor"), True)).cast("bigint").alias("floor_snapshots"),
        )
    )



def watched_board_rows(board: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Board rows whose trimmed code is a watched ticker, with ``ticker``."""
    rows = board.withColumn("ticker", strip_blanks(F.col("stock_code")))
    return rows.join(watched_tickers(watchlist), "ticker", "left_semi")


def board_messages(rows: DataFrame) -> DataFrame:
    """One JSON quote message per board row: ``quote_time``, ``ticker``,
    ``value`` (every key written, NaN and null as null) and ``data`` (base64)."""
    quote_time = snapshot_time(F.col("captured_at"))
    value = quote_json(
        F.col("ticker"),
        nan_to_null(F.col("ref_px")),
        nan_to_null(F.col("ceil_px")),
        nan_to_null(F.col("floor_px")),
        nan_to_null(F.col("match_px")),
        nan_to_null(F.col("total_vol")),
        quote_time,
    )
    return rows.select(quote_time.alias("quote_time"), "ticker", value.alias("value")).withColumn(
        "data", base64_utf8(F.col("value"))
    )


def feed_outages(quotes: DataFrame, first: int = 8, last: int = 16, longest_minutes: int = 100) -> DataFrame:
    """Silences of each ticker of more than ``longest_minutes`` (60 at least) between two local hours of a feed date.

    A feed date is one on which a quote of the same date arrives.  ``late_quotes``
    counts the quotes taken during the silence that arrived after it.  Of each
    hour's arrivals only the first and last one matter, so a busy ticker is
    reduced before the shuffle.  ``quotes`` is read several times.
    """
    arrival = utc_to_exchange(F.col("publish_time"))
    arrived = quotes.select("ticker", "quote_time", arrival.alias("at"), F.to_date(arrival).alias("feed_date"))
    dates = arrived.where(F.to_date("quote_time") == F.col("feed_date")).agg(F.array_sort(F.collect_set("feed_date"))).scalar()
    clock = lambda hour: F.col("feed_date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(hour))
    watched = arrived.where(F.array_contains(dates, F.col("feed_date")) & F.col("at").between(clock(first), clock(last)))
    heard = watched.groupBy("ticker", "feed_date", F.hour("at").alias("hour")).agg(F.min("at").alias("begin"), F.max("at").alias("end"))
    days = quotes.select("ticker").distinct().select("ticker", F.explode(dates).alias("feed_date"))
    edges = days.select("ticker", "feed_date", F.explode(F.array(clock(first), clock(last))).alias("begin")).withColumn("end", F.col("begin"))
    in_order = Window.partitionBy("ticker", "feed_date").orderBy("begin", "end")
    silences = (
        heard.drop("hour").unionByName(edges)
        .select("ticker", "feed_date", F.col("end").alias("silence_start"), F.lead("begin").over(in_order).alias("silence_end"))
        .where(F.col("silence_end") > F.col("silence_start") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(longest_minutes)))
    )
    taken = quote_dedup(quotes).select("ticker", F.to_date("quote_time").alias("feed_date"), "quote_time", arrival.alias("at"))
    late = F.col("quote_time").between(F.col("silence_start"), F.col("silence_end")) & (F.col("at") > F.col("silence_end"))
    found = silences.join(taken, ["ticker", "feed_date"], "left")
    return found.groupBy("ticker", "silence_start", "silence_end").agg(F.count(F.when(late, True)).alias("late_quotes"))


def hourly_snapshots(board: DataFrame, first: int = 8, last: int = 16) -> DataFrame:
    """The rows of one snapshot per local date and hour from ``first`` to ``last``: the hour's earliest, of any ticker."""
    hour = floor_to_hour(utc_to_exchange(F.col("captured_at")))
    in_hours = board.where(F.hour(hour).between(first, last))
    taken = in_hours.groupBy(hour.alias("_hour")).agg(F.min("captured_at").alias("captured_at")).select("captured_at")
    return in_hours.join(taken, "captured_at", "left_semi")


def publish_messages(board: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Messages for the distinct board rows of watched tickers; rows are
    filtered to watched tickers before the de-duplicating shuffle."""
    return board_messages(watched_board_rows(board, watchlist).dropDuplicates())


def in_session(ts: Column) -> Column:
    """Local wall clock inside a trading session (09:00-11:30, 13:00-14:45)."""
    minute_of_day = F.hour(ts) * 60 + F.minute(ts)
    return minute_of_day.between(9 * 60, 11 * 60 + 30) | minute_of_day.between(13 * 60, 14 * 60 + 45)


def board_staleness(board: DataFrame) -> DataFrame:
    """Per local date and ticker, over the snapshots taken during the
    sessions: how many there were, how many showed the same non-null matched
    price and cumulative volume as the ticker's previous snapshot that day,
    and when that first happened.  Repeated board rows count once (largest
    values per snapshot); windows are per ticker and day."""
    snaps = (
        normalize_quotes(board, keep_snapshot=True)
        .groupBy("captured_at", "ticker")
        .agg(
            F.min("quote_time").alias("quote_time"),
            F.max("matched_price").alias("price"),
            F.max("volume").alias("volume"),
        )
        .where(in_session(F.col("quote_time")))
        .withColumn("trade_date", F.to_date("quote_time"))
    )
    w = Window.partitionBy("ticker", "trade_date").orderBy("captured_at")
    flagged = snaps.withColumn("_prev_price", F.lag("price").over(w)).withColumn("_prev_volume", F.lag("volume").over(w))
    stale = (F.col("price") == F.col("_prev_price")) & (F.col("volume") == F.col("_prev_volume"))
    stale = F.coalesce(stale, F.lit(False))
    return flagged.groupBy("trade_date", "ticker").agg(
        F.count(F.lit(1)).cast("bigint").alias("session_snapshots"),
        F.count(F.when(stale, True)).cast("bigint").alias("stale_snapshots"),
        F.min(F.when(stale, F.col("quote_time"))).alias("first_stale_time"),
    )


def quote_windows(quotes: DataFrame, minutes: int = 5) -> DataFrame:
    """Per ticker and ``minutes``-long clock window, the last quote's matched
    price (by quote time, volume, message id)."""
    return (
        quotes.withColumn("window_start", floor_to_minutes(F.col("quote_time"), minutes))
        .groupBy("ticker", "window_start")
        .agg(F.max_by("matched_price", _quote_order()).alias("quote_price"))
    )


def board_windows(board: DataFrame, minutes: int = 5) -> DataFrame:
    """Per ticker and ``minutes``-long clock window, the last snapshot's price
    (by fetch time; the largest non-null price of a snapshot's rows)."""
    snaps = board.groupBy("captured_at", strip_blanks(F.col("stock_code")).alias("ticker")).agg(
        F.max(nan_to_null(F.col("match_px"))).alias("_price")
    )
    return (
        snaps.withColumn("window_start", floor_to_minutes(snapshot_time(F.col("captured_at")), minutes))
        .groupBy("ticker", "window_start")
        .agg(F.max_by("_price", "captured_at").alias("board_price"))
    )


def reconcile_windows(q: DataFrame, b: DataFrame) -> DataFrame:
    """``quote_windows`` against ``board_windows`` on the dates both cover,
    with a status: ``match``, ``mismatch``, ``no_price`` (a side's price is
    null), ``quote_only`` or ``board_only``.  Both sides are read twice, once
    for their dates, so store them first."""
    common = q.select(F.to_date("window_start").alias("_d")).distinct().join(
        b.select(F.to_date("window_start").alias("_d")).distinct(), "_d"
    )
    qp, bp = F.col("quote_price"), F.col("board_price")
    status = (
        F.when(F.col("_q").isNull(), "board_only")
        .when(F.col("_b").isNull(), "quote_only")
        .when(qp.isNull() | bp.isNull(), "no_price")
        .when(qp == bp, "match")
        .otherwise("mismatch")
    )
    both = q.withColumn("_q", F.lit(True)).join(
        b.withColumn("_b", F.lit(True)), ["ticker", "window_start"], "full_outer"
    ).withColumn("_d", F.to_date("window_start"))
    # The common dates come out of an aggregation; adaptive execution sees
    # their real size and broadcasts them, without a separate counting pass.
    both = both.join(common, "_d", "left_semi")
    return both.select("ticker", "window_start", "quote_price", "board_price", status.alias("status"))

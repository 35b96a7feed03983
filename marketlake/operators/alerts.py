"""Price-drop alerts on board snapshots.

A snapshot is the set of board rows sharing one fetch time.  Per snapshot
and ticker the price is the largest non-null matched price of its rows (board
rows are pre-aggregated to that before any join).  Alerts are numbered within
a snapshot in blocks of one ticker's watches, so no numbering window grows
with the watchlist however hot one ticker is.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.numeric import nan_to_null
from marketlake.operators.skew import ordinal_in_blocks
from marketlake.operators.quotes import snapshot_time, watched_tickers, watches
from marketlake.operators.universe import strip_blanks

ALERT_COLUMNS = [
    "quote_time",
    "ticker",
    "watch_id",
    "matched_price",
    "limit_price",
    "alert_no",
    "snapshot_size",
    "message",
]


def snapshot_prices(board: DataFrame) -> DataFrame:
    """One row per (snapshot, ticker): ``captured_at``, ``quote_time``,
    ``ticker`` and ``price`` (largest non-null matched price, NaN as null)."""
    return board.groupBy("captured_at", strip_blanks(F.col("stock_code")).alias("ticker")).agg(
        F.max(nan_to_null(F.col("match_px"))).alias("price")
    ).withColumn("quote_time", snapshot_time(F.col("captured_at")))


def snapshot_sizes(prices: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per snapshot, how many of its tickers some watch names."""
    return (
        prices.join(watched_tickers(watchlist), "ticker", "left_semi")
        .groupBy("captured_at")
        .agg(F.count(F.lit(1)).cast("bigint").alias("snapshot_size"))
    )


def alert_text(alert_no: Column, size: Column, limit: Column, quote_time: Column, ticker: Column, price: Column) -> Column:
    """The alert message: ordinal, snapshot size, ticker, price, time and limit."""
    return F.format_string(
        "Alert %d of %d: %s traded at %s at %s, at or under the limit of %s",
        alert_no,
        size,
        ticker,
        price.cast("string"),
        quote_time.cast("string"),
        limit.cast("string"),
    )


def drop_rule(price: Column, expected: Column, drop_pct: float) -> Column:
    """Price at least ``drop_pct`` percent under the expected price."""
    return price * 100 <= expected * (100 - drop_pct)


def expected_drop_alerts(prices: DataFrame, watchlist: DataFrame, drop_pct: float = 10.0) -> DataFrame:
    """Unnumbered alerts, one per (watch, snapshot) meeting the drop rule."""
    w = watches(watchlist).where(F.col("expected_price").isNotNull())
    hits = (
        prices.where(F.col("price").isNotNull())
        .join(w, "ticker")
        .where(drop_rule(F.col("price"), F.col("expected_price"), drop_pct))
    )
    return hits.select(
        "captured_at",
        "quote_time",
        "ticker",
        "watch_id",
        F.col("price").alias("matched_price"),
        (F.col("expected_price") * (100 - drop_pct) / 100).alias("limit_price"),
    )


# Watches numbered together in one task at most (alerts of one snapshot and ticker).
ALERT_BLOCK_WATCHES = 100_000


def alert_ordinal(alerts: DataFrame, prices: DataFrame, watchlist: DataFrame, order) -> DataFrame:
    """Number alerts within each snapshot as "k of n", where n counts the
    snapshot's watched tickers (before the alert rule), and add the text.
    Numbering runs in blocks of a ticker's watches, so a ticker watched by a
    large share of subscribers never lands whole in one task; the block
    offsets of a snapshot take one row per alerting ticker, bounded by the
    listed universe."""
    sizes = snapshot_sizes(prices, watchlist)
    blocks = [F.col("ticker")]
    if "watch_id" in order:
        blocks.append(F.floor(F.col("watch_id") / ALERT_BLOCK_WATCHES))
    numbered = ordinal_in_blocks(alerts, ["captured_at"], order, blocks, "alert_no").join(sizes, "captured_at")
    return numbered.withColumn(
        "message",
        alert_text(
            F.col("alert_no"), F.col("snapshot_size"), F.col("limit_price"), F.col("quote_time"),
            F.col("ticker"), F.col("matched_price"),
        ),
    )


def price_alerts(board: DataFrame, watchlist: DataFrame, drop_pct: float = 10.0, rule: str = "expected") -> DataFrame:
    """Watches whose ticker trades ``drop_pct`` percent or more under the
    expected price, numbered within each snapshot by ticker then watch.
    ``rule="as_coded"`` gives :func:`price_alerts_as_coded` instead."""
    if rule == "as_coded":
        return price_alerts_as_coded(board, watchlist)
    if rule != "expected":
        raise ValueError(f"unknown alert rule {rule!r}; use 'expected' or 'as_coded'")
    prices = snapshot_prices(board)
    alerts = expected_drop_alerts(prices, watchlist, drop_pct)
    return alert_ordinal(alerts, prices, watchlist, ["ticker", "watch_id"]).select(*ALERT_COLUMNS)


def price_alerts_as_coded(board: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Every watched ticker with a positive finite price alerts once per
    snapshot, against a limit of 110% of its own price."""
    prices = snapshot_prices(board)
    p = F.col("price")
    positive = p.isNotNull() & (p > 0) & (p < F.lit(float("inf")))
    alerts = (
        prices.where(positive)
        .join(watched_tickers(watchlist), "ticker", "left_semi")
        .select("captured_at", "quote_time", "ticker", p.alias("matched_price"), (p * 0.1 + p).alias("limit_price"))
    )
    cols = [c for c in ALERT_COLUMNS if c != "watch_id"]
    return alert_ordinal(alerts, prices, watchlist, ["ticker"]).select(*cols)


def alert_daily_summary(alerts: DataFrame) -> DataFrame:
    """Per local date and ticker: alerts fired, distinct watches, first alert
    time and lowest alerting price."""
    return alerts.groupBy(F.to_date("quote_time").alias("alert_date"), "ticker").agg(
        F.count(F.lit(1)).cast("bigint").alias("alerts"),
        F.countDistinct("watch_id").cast("bigint").alias("watches"),
        F.min("quote_time").alias("first_alert_time"),
        F.min("matched_price").alias("lowest_price"),
    )


def stream_alert_text(limit: Column, quote_time: Column, ticker: Column, price: Column) -> Column:
    """Alert text for streams, where snapshots are not numbered."""
    return F.format_string(
        "Alert: %s traded at %s at %s, at or under the limit of %s",
        ticker,
        price.cast("string"),
        quote_time.cast("string"),
        limit.cast("string"),
    )


def tested_watches(prices: DataFrame, watchlist: DataFrame, drop_pct: float = 10.0) -> DataFrame:
    """Every watch at every snapshot with a price for its ticker; ``dropped``
    tells whether the drop rule holds."""
    w = watches(watchlist).where(F.col("expected_price").isNotNull()).distinct()
    return prices.where(F.col("price").isNotNull()).join(w, "ticker").select(
        "watch_id",
        "captured_at",
        "quote_time",
        "ticker",
        F.col("price").alias("matched_price"),
        (F.col("expected_price") * (100 - drop_pct) / 100).alias("limit_price"),
        drop_rule(F.col("price"), F.col("expected_price"), drop_pct).alias("dropped"),
    )


def alert_changes(tested: DataFrame, states: DataFrame) -> DataFrame:
    """The snapshots at which a watch falls through its limit (``drop``) or
    comes back (``recover``).  ``states`` has each known watch's last
    ``captured_at`` and ``dropped``; snapshots up to that time are done."""
    known = states.select("watch_id", F.col("captured_at").alias("_done"), F.col("dropped").alias("_was"))
    new = tested.join(known, "watch_id", "left").where(F.col("_done").isNull() | (F.col("captured_at") > F.col("_done")))
    before = F.lag("dropped").over(Window.partitionBy("watch_id").orderBy("captured_at"))
    changed = new.withColumn("_before", F.coalesce(before, "_was", F.lit(False))).where("dropped != _before")
    event = F.when(F.col("dropped"), "drop").otherwise("recover").alias("event")
    return changed.select("watch_id", "captured_at", "quote_time", "ticker", event, "matched_price", "limit_price")


def watch_states(tested: DataFrame, states: DataFrame) -> DataFrame:
    """Each watch's latest state after the snapshots in ``tested``."""
    both = states.unionByName(tested.select(*states.columns))
    last = F.max(F.struct("captured_at", "dropped")).alias("_last")
    return both.groupBy("watch_id").agg(last).select("watch_id", "_last.captured_at", "_last.dropped")

"""The instrument universe (listed stocks and index symbols) and the
watchlist, and the joins that keep bars and quotes of known instruments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.schemas import BAR_COLUMNS


def strip_blanks(text: Column) -> Column:
    """Remove leading and trailing white space, keeping case."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def watch_ticker(text: Column) -> Column:
    """A watchlist ticker as typed, trimmed and upper-cased."""
    return F.upper(strip_blanks(text))


def tag_instrument_type(bars: DataFrame, kind: str) -> DataFrame:
    """Set ``type`` to ``kind`` (``stock`` or ``index``) on every bar."""
    return bars.withColumn("type", F.lit(kind))


def union_bars(*frames: DataFrame) -> DataFrame:
    """Stack bar frames by column name, duplicates kept."""
    out = frames[0].select(*BAR_COLUMNS)
    for f in frames[1:]:
        out = out.unionByName(f.select(*BAR_COLUMNS))
    return out


def instrument_universe(listing: DataFrame, indices: DataFrame) -> DataFrame:
    """Listed tickers tagged ``stock`` with their listing number, plus index
    codes tagged ``index``; nothing trimmed, re-cased or removed."""
    stocks = listing.select("ticker", F.lit("stock").alias("type"), F.col("listing_no").cast("bigint"))
    idx = indices.select(
        F.col("index_code").alias("ticker"), F.lit("index").alias("type"), F.lit(None).cast("bigint").alias("listing_no")
    )
    return stocks.unionByName(idx)


def limit_universe(listing: DataFrame, n: int | None = 50) -> DataFrame:
    """The first ``n`` listing rows by listing number (all rows when ``n`` is None)."""
    rows = listing.select(F.col("listing_no").cast("bigint"), "ticker")
    return rows if n is None else rows.orderBy("listing_no").limit(n)


def universe_tags(listing: DataFrame, indices: DataFrame, limit: int | None = None) -> DataFrame:
    """One row per universe code with its tag; a code that is both a listing
    ticker and an index code counts as a stock.  With ``limit``, only the
    first ``limit`` listing tickers stay; indices always stay."""
    stocks = limit_universe(listing, limit).select("ticker", F.lit("stock").alias("type"))
    idx = indices.select(F.col("index_code").alias("ticker"), F.lit("index").alias("type"))
    return stocks.unionByName(idx).groupBy("ticker").agg(F.max("type").alias("type"))


def universe_codes(listing: DataFrame, indices: DataFrame) -> DataFrame:
    """Distinct listing tickers and index codes."""
    return (
        listing.select("ticker")
        .unionByName(indices.select(F.col("index_code").alias("ticker")))
        .where(F.col("ticker").isNotNull())
        .distinct()
    )


def bars_in_universe(bars: DataFrame, listing: DataFrame, indices: DataFrame) -> DataFrame:
    """Bars whose ticker is a listing ticker or an index code (exact match),
    each kept once and unchanged."""
    return bars.join(universe_codes(listing, indices), "ticker", "left_semi").select(*BAR_COLUMNS)


def tag_bars(bars: DataFrame, tags: DataFrame) -> DataFrame:
    """Keep bars of tagged codes and replace their type by the tag."""
    return bars.drop("type").join(tags, "ticker").select(*BAR_COLUMNS)


def missing_symbols(universe: DataFrame, bars: DataFrame) -> DataFrame:
    """Distinct (ticker, type) of the universe with no bar at all in ``bars``."""
    seen = bars.select("ticker").distinct()
    return universe.select("ticker", "type").distinct().join(seen, "ticker", "left_anti")


def watchlist_normalize(watchlist: DataFrame, listing: DataFrame, indices: DataFrame) -> DataFrame:
    """One row per watch: the ticker as typed, normalised, and whether the
    normalised ticker is a known universe code."""
    codes = universe_codes(listing, indices).select("ticker", F.lit(True).alias("known"))
    watches = watchlist.select(
        F.col("watch_id").cast("bigint"),
        F.col("ticker").alias("ticker_raw"),
        watch_ticker(F.col("ticker")).alias("ticker"),
        "expected_price",
    )
    return watches.join(codes, "ticker", "left").select(
        "watch_id", "ticker_raw", "ticker", F.coalesce("known", F.lit(False)).alias("known"), "expected_price"
    )

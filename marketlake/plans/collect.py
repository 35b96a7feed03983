"""Collection flows: a year of tagged daily bars, one day of tagged hourly
bars from the landed intraday files, and the nightly run that rebuilds the
marts from the collected history.

Exports are headered CSV, one location per resolution (``1D``, ``1H``), each
replacing the previous export of that resolution only.
"""

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import universe as uni
from marketlake.operators.bars import date_range, in_date_order
from marketlake.plans.locations import dataset_output
from marketlake.plans.marts import refresh_growth_mart, refresh_returns_mart
from marketlake.schemas import BAR_COLUMNS
from marketlake.sources.files import scan_bars_csv, write_bars_csv
from marketlake.sources.lines import loaded_bars, parse_lines
from marketlake.sources.sinks import overwrite_table, read_back
from marketlake.sources.tables import (
    read_daily_bars,
    read_index_list,
    read_intraday_lines,
    read_listing,
)

DEFAULT_AS_OF = "2024-12-31"
HISTORY_DAYS = 365


def collect_daily_history(
    bars: DataFrame, listing: DataFrame, indices: DataFrame, as_of: str = DEFAULT_AS_OF, limit: int | None = None
) -> DataFrame:
    """Bars of the universe dated from ``as_of - 365`` days to ``as_of``,
    tagged ``stock`` or ``index``; repeats and restatements kept."""
    recent = date_range(bars, as_of, HISTORY_DAYS)
    return uni.tag_bars(recent, uni.universe_tags(listing, indices, limit))


def collect_intraday(
    lines: DataFrame, listing: DataFrame, indices: DataFrame, as_of: str = DEFAULT_AS_OF, limit: int | None = None
) -> DataFrame:
    """Valid hourly bars dated ``as_of`` from the landed files, tagged by the
    universe; identical bars from re-landed copies appear once."""
    bars = loaded_bars(parse_lines(lines)).select(*BAR_COLUMNS)
    day = date_range(bars, as_of, 0)
    return uni.tag_bars(day, uni.universe_tags(listing, indices, limit)).distinct()


def history_collect(
    spark: SparkSession,
    tables_dir: str,
    as_of: str = DEFAULT_AS_OF,
    limit: int | None = None,
    export_root: str | None = None,
) -> DataFrame:
    """A year of tagged daily bars, landed as the daily-resolution CSV export
    and returned as read back from it."""
    root = export_root or dataset_output(spark, tables_dir, "exports")
    bars = collect_daily_history(
        read_daily_bars(spark, tables_dir), read_listing(spark, tables_dir), read_index_list(spark, tables_dir), as_of, limit
    )
    return scan_bars_csv(spark, write_bars_csv(bars, root, "1D"))


def intraday_collect(
    spark: SparkSession,
    tables_dir: str,
    as_of: str = DEFAULT_AS_OF,
    limit: int | None = None,
    export_root: str | None = None,
) -> DataFrame:
    """One trading day of tagged hourly bars, landed as the hourly-resolution
    CSV export and returned as read back from it."""
    root = export_root or dataset_output(spark, tables_dir, "exports")
    bars = collect_intraday(
        read_intraday_lines(spark, tables_dir),
        read_listing(spark, tables_dir),
        read_index_list(spark, tables_dir),
        as_of,
        limit,
    )
    return scan_bars_csv(spark, write_bars_csv(bars, root, "1H"))


def nightly_marts_run(
    spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """The evening flow in one application: land a year of tagged daily bars
    as a table in date order and as the daily CSV export, then replace the
    returns and growth marts built from that table.  Returns the growth mart;
    nothing is collected to the driver."""
    root = out_dir or dataset_output(spark, tables_dir)
    bars = collect_daily_history(
        read_daily_bars(spark, tables_dir), read_listing(spark, tables_dir), read_index_list(spark, tables_dir), as_of
    )
    history = read_back(spark, overwrite_table(in_date_order(bars), root + "/history"))
    write_bars_csv(history, root + "/exports", "1D")
    refresh_returns_mart(history, root + "/marts/returns")
    return refresh_growth_mart(history, root + "/marts/growth")

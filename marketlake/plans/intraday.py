"""Jobs on the landed intraday files: scans of each layout, the loader with
its report and rejects, time normalisation, returns, daily roll-up and the
reconciliation with the daily history, plus the CSV export and ad-hoc SQL
over the bar table."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.timefmt import parse_wall_clock
from marketlake.operators.bars import in_date_order
from marketlake.operators.intraday import intraday_gaps, reconcile_with_daily, resample_to_daily
from marketlake.operators.returns import daily_returns
from marketlake.plans.locations import dataset_output, new_run_id
from marketlake.schemas import BAR_COLUMNS
from marketlake.sources import lines as L
from marketlake.sources.files import scan_bars_csv, write_bars_csv
from marketlake.sources.sinks import append_run, overwrite_table
from marketlake.sources.tables import read_daily_bars, read_intraday_lines


def parsed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines of every landed file, parsed both ways."""
    return L.parse_lines(read_intraday_lines(spark, tables_dir))


def scan_bars_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time-first files bound by position into the bar schema."""
    return L.positional_bars(parsed_lines(spark, tables_dir), L.OFFSET_LAYOUT_DIR)


def scan_bars_time_last_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy time-last files bound by position and returned in bar order."""
    return L.positional_bars(parsed_lines(spark, tables_dir), L.LEGACY_LAYOUT_DIR)


def load_report(lines: DataFrame) -> DataFrame:
    """Per file: all lines, data lines, loaded, rejected, first rejected line
    and landing time."""
    return report_from_parsed(L.parse_lines(lines, data_only=False))


def report_from_parsed(parsed: DataFrame) -> DataFrame:
    """The per-file load report from lines parsed with header and empty lines kept."""
    data = F.col("is_data")
    bad = data & ~F.col("valid")
    return parsed.groupBy("file_name").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).cast("bigint").alias("total_lines"),
        F.count(F.when(data, True)).cast("bigint").alias("data_lines"),
        F.count(F.when(data & F.col("valid"), True)).cast("bigint").alias("loaded"),
        F.count(F.when(bad, True)).cast("bigint").alias("rejected"),
        F.min(F.when(bad, F.col("line_no"))).cast("bigint").alias("first_rejected_line"),
    )


def load_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines of each landed file loaded and how many were rejected."""
    return load_report(read_intraday_lines(spark, tables_dir))


def intraday_file_load(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, run_id: str | None = None
) -> DataFrame:
    """Load every landed file: append its valid bars to the intraday table,
    keep rejected lines, and write the per-file load report.  Returns the
    bars this load appended; a rerun with the same ``run_id`` replaces that
    load's partitions instead of adding to them.  Lines are parsed once, into
    a table that the other three are written from."""
    root = out_dir or dataset_output(spark, tables_dir, "intraday")
    run = run_id or new_run_id()
    parsed = append_run(L.parse_lines(read_intraday_lines(spark, tables_dir), data_only=False), root + "/parsed_lines", run)
    data = parsed.where(F.col("is_data"))
    loaded = append_run(in_date_order(L.loaded_bars(data)), root + "/bars", run)
    append_run(L.rejected_lines(data), root + "/rejected_lines", run)
    overwrite_table(report_from_parsed(parsed), root + "/load_report/run_id=" + run)
    return loaded.drop("trade_date")


def distinct_intraday_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct valid hourly bars over all landed files (re-landed copies add nothing)."""
    return L.loaded_bars(parsed_lines(spark, tables_dir)).select(*BAR_COLUMNS).distinct()


def intraday_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The returns query over distinct hourly bars."""
    return daily_returns(distinct_intraday_bars(spark, tables_dir))


def resample_hourly_to_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily OHLCV rolled up from the hourly bars."""
    return resample_to_daily(distinct_intraday_bars(spark, tables_dir))


def intraday_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker and date of the hourly feed, the session hours with no bar:
    partial deliveries show up before the daily reconciliation does."""
    return intraday_gaps(distinct_intraday_bars(spark, tables_dir))


def intraday_daily_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker and day: do the hourly feed's open and close agree with the
    daily history?  The roll-up is stored first, as its dates are read as well."""
    rolled = resample_to_daily(distinct_intraday_bars(spark, tables_dir))
    stored = append_run(rolled, dataset_output(spark, tables_dir, "intraday", "daily"), new_run_id())
    return reconcile_with_daily(stored, read_daily_bars(spark, tables_dir))


def normalize_bar_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Times of time-first files with their UTC offset dropped."""
    lines = read_intraday_lines(spark, tables_dir).where(
        F.col("file_name").contains(L.OFFSET_LAYOUT_DIR) & L.is_data_line(F.col("line_no"), F.col("line"))
    )
    text = F.split(F.col("line"), ",", -1)[0]
    return lines.select("file_name", "line_no", text.alias("time_text"), parse_wall_clock(text).alias("time"))


def bar_csv_export(spark: SparkSession, tables_dir: str, export_root: str | None = None) -> DataFrame:
    """Land the daily history as the daily-resolution CSV export, replacing
    the previous one, and return it read back."""
    root = export_root or dataset_output(spark, tables_dir, "exports")
    return scan_bars_csv(spark, write_bars_csv(read_daily_bars(spark, tables_dir), root, "1D"))


BARS_VIEW = "bars"

# Default parameterised query over the bar view: activity per instrument in a date range, by default all.
DEFAULT_BARS_SQL = """
SELECT ticker, type, count(*) AS bars, min(time) AS first_time, max(time) AS last_time,
       avg(close) AS avg_close, sum(volume) AS total_volume
FROM bars
WHERE time >= :start AND time < :end
GROUP BY ticker, type
"""


def sql_over_bars(bars: DataFrame, sql: str, args: dict | None = None, view: str = BARS_VIEW) -> DataFrame:
    """Expose bars as a temporary view and run parameterised SQL over it."""
    bars.createOrReplaceTempView(view)
    return bars.sparkSession.sql(sql, args=args or {})


def sql_over_bars_job(
    spark: SparkSession, tables_dir: str, sql: str = DEFAULT_BARS_SQL, args: dict | None = None
) -> DataFrame:
    """Run caller-supplied parameterised SQL over the daily bar table."""
    params = args or {"start": dt.date(1900, 1, 1), "end": dt.date(9999, 12, 31)}
    return sql_over_bars(read_daily_bars(spark, tables_dir), sql, params)

"""Command line: run one batch job over a folder of landed tables.

    spark-submit --py-files marketlake.zip marketlake/__main__.py growth_mart_refresh s3a://bucket/landed --output-dir s3a://bucket/marts
    python -m marketlake latest_time /data/landed --save /data/out/latest_time

Jobs that land marts or exports write them under the output folder; the
result is then shown, or saved as Parquet with ``--save``.
"""

import argparse

from pyspark.sql import SparkSession

from marketlake.plans import board, collect, intraday, marts, quotes, reference_data
from marketlake.plans.locations import OUTPUT_DIR_CONF

JOBS = {
    "returns_mart_refresh": marts.returns_mart_refresh,
    "growth_mart_refresh": marts.growth_mart_refresh,
    "growth_screen_candidates": marts.growth_screen_candidates,
    "growth_series": marts.growth_series,
    "screen_diagnostics": marts.screen_diagnostics,
    "growth_screen_backtest": marts.growth_screen_backtest,
    "growth_screen_outcome": marts.growth_screen_outcome,
    "market_breadth_daily": marts.market_breadth_daily,
    "price_drawdowns": marts.price_drawdowns,
    "quote_feed_outages": quotes.quote_feed_outages,
    "distinct_tickers_by_period": quotes.distinct_tickers_by_period,
    "stock_index_fit": marts.stock_index_fit,
    "named_marts_report": marts.named_marts_report,
    "latest_time": marts.latest_time,
    "daily_close": marts.daily_close,
    "trailing_window": marts.trailing_window,
    "moving_average_history": marts.moving_average_history,
    "history_collect": collect.history_collect,
    "intraday_collect": collect.intraday_collect,
    "nightly_marts_run": collect.nightly_marts_run,
    "instrument_universe": reference_data.instrument_universe,
    "limit_universe": reference_data.limit_universe,
    "bars_in_universe": reference_data.bars_in_universe,
    "missing_symbols": reference_data.missing_symbols,
    "watchlist_normalize": reference_data.watchlist_normalize,
    "bar_quality_report": reference_data.bar_quality_report,
    "daily_bars_dedup": reference_data.daily_bars_dedup,
    "quarantine_bad_bars": reference_data.quarantine_bad_bars,
    "missing_bar_days": reference_data.missing_bar_days,
    "top_movers_daily": reference_data.top_movers_daily,
    "approx_return_quantiles": reference_data.approx_return_quantiles,
    "decode_quotes": quotes.decode_quotes,
    "rejected_messages": quotes.rejected_messages,
    "encode_quotes": quotes.encode_quotes,
    "session_hours": quotes.session_hours,
    "quote_dedup": quotes.quote_dedup,
    "quote_bars_hourly": quotes.quote_bars_hourly,
    "quote_latency_report": quotes.quote_latency_report,
    "hourly_quote_series": quotes.hourly_quote_series,
    "approx_distinct_quoting_tickers": quotes.approx_distinct_quoting_tickers,
    "quote_board_reconcile": quotes.quote_board_reconcile,
    "normalize_quotes": board.normalize_quotes,
    "watchlist_quotes": board.watchlist_quotes,
    "quote_publish": board.quote_publish,
    "hourly_feed_run": board.hourly_feed_run,
    "price_alert_check": board.price_alert_check,
    "price_alert_check_as_coded": board.price_alert_check_as_coded,
    "alert_daily_summary": board.alert_daily_summary,
    "ceiling_floor_hits": board.ceiling_floor_hits,
    "board_staleness_report": board.board_staleness_report,
    "scan_bars_csv": intraday.scan_bars_csv_lines,
    "scan_bars_time_last": intraday.scan_bars_time_last_lines,
    "load_report": intraday.load_report_job,
    "intraday_file_load": intraday.intraday_file_load,
    "intraday_returns": intraday.intraday_returns,
    "resample_hourly_to_daily": intraday.resample_hourly_to_daily,
    "intraday_daily_reconcile": intraday.intraday_daily_reconcile,
    "intraday_gap_report": intraday.intraday_gap_report,
    "normalize_bar_time": intraday.normalize_bar_time,
    "bar_csv_export": intraday.bar_csv_export,
    "sql_over_bars": intraday.sql_over_bars_job,
}


def main(argv=None) -> int:
    """Parse the command line, run the job and show or save its result."""
    parser = argparse.ArgumentParser(prog="python -m marketlake", description="Run one marketlake batch job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir", help="folder holding <table>.parquet")
    parser.add_argument("--output-dir", help="where marts, exports and appended tables go")
    parser.add_argument("--save", help="write the job's result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not saving")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"marketlake {args.job}").getOrCreate()
    if args.output_dir:
        spark.conf.set(OUTPUT_DIR_CONF, args.output_dir)
    result = JOBS[args.job](spark, args.tables_dir)
    if args.save:
        result.write.mode("overwrite").parquet(args.save)
    else:
        result.show(args.show, truncate=False)
    return 0

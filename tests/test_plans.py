"""Physical plan properties the jobs rely on at scale."""

import contextlib
import io
import re

import pytest

from marketlake.operators import bars, screen
from marketlake.plans import quotes
from marketlake.sources.sinks import overwrite_table, read_back
from marketlake.sources.tables import read_daily_bars
from tests.conftest import tables


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.fixture()
def no_aqe(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_screen_combines_before_the_ticker_shuffle(no_aqe):
    plan = plan_of(screen.growth_candidates(read_daily_bars(no_aqe, tables("sf0.01"))))
    plan = re.sub(r"#\d+L?", "", plan)
    keys = re.findall(r"Exchange hashpartitioning\(([^)]*?), \d+\)", plan)
    assert [k.split(", ") for k in keys] == [["ticker"], ["ticker", "time"]]
    below = plan[plan.index("Exchange hashpartitioning(ticker, time"):]
    assert "partial_sum" in below


def test_backtest_fans_out_after_the_ticker_shuffle(no_aqe):
    plan = re.sub(r"#\d+L?", "", plan_of(screen.growth_backtest(read_daily_bars(no_aqe, tables("sf0.01")))))
    ticker_only = re.search(r"Exchange hashpartitioning\(ticker, \d+\)", plan)
    assert ticker_only and plan.index("Generate explode") < ticker_only.start()
    between = plan[plan.index("Generate explode"):ticker_only.start()]
    assert "Exchange" not in between


def test_backtest_averages_each_close_once_for_all_anchors(no_aqe):
    plan = re.sub(r"#\d+L?", "", plan_of(screen.growth_backtest(read_daily_bars(no_aqe, tables("sf0.01")), anchors=None)))
    averages = [line for line in plan.splitlines() if "Window [" in line and "avg(close)" in line]
    assert len(averages) == 1 and "], [ticker], [time" in averages[0]


def test_returns_window_over_a_ticker_only_on_one_row_per_time(no_aqe):
    from marketlake.operators.returns import daily_returns

    plan = re.sub(r"#\d+L?", "", plan_of(daily_returns(read_daily_bars(no_aqe, tables("sf0.01")))))
    ticker_windows = [line for line in plan.splitlines() if re.search(r"Window \[.*\], \[ticker\], \[", line)]
    assert len(ticker_windows) == 1 and "_prev_time_close" in ticker_windows[0]


def scanned_rows(df) -> int:
    """Rows that the table scans of ``df`` give out when it runs without adaptive execution."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(scans.apply(i).metrics().apply("numOutputRows").value() for i in range(scans.size()))


def test_date_filters_skip_the_other_dates_of_landed_bars(no_aqe, scratch_dir):
    raw = read_daily_bars(no_aqe, tables("sf0.01"))
    landed = read_back(no_aqe, overwrite_table(bars.in_date_order(raw), scratch_dir + "/bars"))
    assert landed.drop("trade_date").exceptAll(raw).count() == 0 and landed.count() == raw.count()
    for days in (bars.date_range, lambda df, _, n: bars.trailing_window(df, n)):
        assert sorted(map(tuple, days(landed, "2024-12-31", 30).select("ticker", "time").collect())) == sorted(
            map(tuple, days(raw, "2024-12-31", 30).select("ticker", "time").collect())
        )
        assert 0 < scanned_rows(days(landed, "2024-12-31", 30)) < raw.count() / 4


def test_decoding_parses_each_message_once(spark):
    plan = plan_of(quotes.decode_quotes(spark, tables("sf0.01")))
    assert plan.count("parseJson(") == 1


def test_ordinary_messages_are_read_straight_into_typed_fields(spark):
    plan = plan_of(quotes.decode_quotes(spark, tables("sf0.01")))
    assert plan.count("from_json(") == 1
    assert re.search(r"CASE WHEN NOT _alone#\d+ THEN [^\n]*parseJson\(", plan)


def test_ordinary_messages_are_checked_without_counting_characters(spark):
    plan = plan_of(quotes.decode_quotes(spark, tables("sf0.01")))
    assert "octet_length(_text#" in plan and not re.search(r"\b(length|instr)\(_text#", plan)


def test_quote_aggregates_combine_before_the_shuffle(spark):
    root = tables("sf0.01")
    for df in (quotes.quote_dedup(spark, root), quotes.quote_bars_hourly(spark, root)):
        plan = plan_of(df)
        exchange = plan.rindex("Exchange hashpartitioning")
        assert "partial_" in plan[exchange:]


def test_scans_read_only_the_columns_used(spark):
    root = tables("sf0.01")
    plan = plan_of(screen.growth_candidates(read_daily_bars(spark, root)))
    schemas = set(re.findall(r"ReadSchema: (struct<[^>]*>)", plan))
    assert schemas <= {"struct<time:timestamp_ntz,close:double,ticker:string>", "struct<time:timestamp_ntz>"}
    plan = plan_of(quotes.quote_latency_report(spark, root))
    assert set(re.findall(r"ReadSchema: (struct<[^>]*>)", plan)) == {"struct<publish_time:timestamp_ntz,data:string>"}

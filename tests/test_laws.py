"""Laws the jobs must satisfy on real tables: round trips, partitions of
the input, idempotence, order independence and approximation bounds."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlake.functions import messages as msg
from marketlake.operators.returns import daily_returns
from marketlake.plans import board, intraday, marts, quotes
from marketlake.sources.tables import read_daily_bars, read_quote_messages
from tests.conftest import tables

SF = "sf0.01"


def test_decode_and_reject_partition_the_log(spark):
    root = tables(SF)
    everything = read_quote_messages(spark, root).select("message_id")
    ok = quotes.decode_quotes(spark, root).select("message_id")
    bad = quotes.rejected_messages(spark, root)
    assert ok.join(bad, "message_id").count() == 0
    assert ok.unionByName(bad.select("message_id")).exceptAll(everything).count() == 0
    assert everything.count() == ok.count() + bad.count()
    assert {r.reason for r in bad.select("reason").distinct().collect()} <= set(msg.REJECT_REASONS)


def test_encode_then_decode_gives_back_the_quotes(spark):
    root = tables(SF)
    accepted = quotes.decode_quotes(spark, root)
    encoded = quotes.encode_quotes(spark, root).join(accepted.select("message_id", "publish_time"), "message_id")
    back = msg.accepted_quotes(msg.classify_messages(encoded.select("message_id", "publish_time", "data")))
    assert back.count() == accepted.count()
    assert back.exceptAll(accepted).count() == 0
    assert encoded.where(~F.col("value").contains('"Matched":')).count() == 0


def test_published_messages_decode_to_the_board(spark):
    from marketlake.operators.quotes import normalize_quotes, watched_tickers
    from marketlake.sources.tables import read_board, read_watchlist

    root = tables(SF)
    published = board.quote_publish(spark, root)
    decoded = msg.accepted_quotes(
        msg.classify_messages(published.select(F.lit("m").alias("message_id"), F.col("quote_time").alias("publish_time"), "data"))
    )
    cols = ["quote_time", "ticker", "ref_price", "ceiling_price", "floor_price", "matched_price", "volume"]
    expected = normalize_quotes(read_board(spark, root).dropDuplicates()).join(
        watched_tickers(read_watchlist(spark, root)), "ticker", "left_semi"
    ).select(*cols)
    got = decoded.select(*cols)
    assert got.count() == published.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_candidates_filtered_give_the_mart(spark):
    root = tables(SF)
    candidates = marts.growth_screen_candidates(spark, root).where(F.col("total_pct_change") > 0)
    mart = marts.growth_mart_refresh(spark, root)
    assert candidates.exceptAll(mart).count() == 0 and mart.exceptAll(candidates).count() == 0


def test_latest_backtest_anchor_equals_the_mart(spark):
    root = tables(SF)
    back = marts.growth_screen_backtest(spark, root)
    latest = back.agg(F.max("anchor_date")).first()[0]
    mart = marts.growth_mart_refresh(spark, root)
    expected = mart.groupBy("ticker", "total_pct_change", "total_ma_deviation").agg(F.count(F.lit(1)).alias("kept_rows"))
    got = back.where(F.col("anchor_date") == latest).drop("anchor_date")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_diagnostics_select_exactly_the_mart_tickers(spark):
    root = tables(SF)
    selected = {r.ticker for r in marts.screen_diagnostics(spark, root).where(F.col("outcome") == "selected").collect()}
    assert selected == {r.ticker for r in marts.growth_mart_refresh(spark, root).select("ticker").distinct().collect()}


def test_returns_do_not_depend_on_row_order(spark):
    bars = read_daily_bars(spark, tables("odd"))
    a = daily_returns(bars)
    b = daily_returns(bars.repartition(7).orderBy(F.rand(3)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_export_replaces_the_previous_one(spark, scratch_dir):
    root = tables(SF)
    first = intraday.bar_csv_export(spark, root, export_root=scratch_dir).count()
    second = intraday.bar_csv_export(spark, root, export_root=scratch_dir).count()
    assert first == second == read_daily_bars(spark, root).count()


def test_approx_distinct_tickers_within_bound(spark):
    root = tables(SF)
    est = quotes.approx_distinct_quoting_tickers(spark, root).toPandas()
    exact = (
        quotes.decode_quotes(spark, root)
        .withColumn("hour_start", F.date_trunc("hour", "quote_time").cast("timestamp_ntz"))
        .groupBy("hour_start")
        .agg(F.countDistinct("ticker").alias("exact"), F.count(F.lit(1)).alias("n"))
        .toPandas()
    )
    both = pd.merge(est, exact, on="hour_start")
    assert len(both) == len(est) == len(exact)
    assert (both.exact_messages == both.n).all()
    assert ((both.approx_tickers - both.exact).abs() <= 0.05 * both.exact + 1).all()


def test_sql_over_bars_equals_the_dataframe_computation(spark):
    from marketlake.plans import intraday

    root = tables(SF)
    got = intraday.sql_over_bars_job(spark, root)
    bars = read_daily_bars(spark, root)
    want = (
        bars.groupBy("ticker", "type")
        .agg(
            F.count(F.lit(1)).alias("bars"), F.min("time").alias("first_time"), F.max("time").alias("last_time"),
            F.avg("close").alias("avg_close"), F.sum("volume").alias("total_volume"),
        )
    )
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_tickers_by_period_are_near_the_exact_number(spark, sf):
    got = quotes.distinct_tickers_by_period(spark, tables(sf)).collect()
    day = quotes.decode_quotes(spark, tables(sf)).select("ticker", F.to_date("quote_time").alias("day"))
    exact = {}
    for period, start in (("day", F.col("day")), ("week", F.to_date(F.date_trunc("week", "day")))):
        counts = day.groupBy(start.alias("start")).agg(F.count(F.lit(1)), F.countDistinct("ticker")).collect()
        exact |= {(period, r[0]): (r[1], r[2]) for r in counts}
    assert {(r.period, r.period_start) for r in got} == set(exact) and len(got) == len(exact)
    for r in got:
        messages, tickers = exact[r.period, r.period_start]
        assert r.messages == messages and abs(r.approx_tickers - tickers) <= 0.05 * tickers + 1

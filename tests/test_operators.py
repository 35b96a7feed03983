"""Smaller operators: hot-group expansion, resampling, tagging, union,
time-zone stamping and the size-checked broadcast.  Rows are made up."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from marketlake.operators import bars, screen, universe
from marketlake.operators.quotes import stamp_snapshot
from marketlake.operators.skew import explode_copies
from marketlake.schemas import BAR_SCHEMA


def test_explode_copies_splits_large_groups(spark):
    groups = spark.createDataFrame([("hot", 10), ("cold", 2)], "k string, copies long")
    rows = explode_copies(groups, "copies", chunk=3)
    got = sorted((r.k, r.copy_no) for r in rows.collect())
    assert got == sorted([("hot", i) for i in range(1, 11)] + [("cold", 1), ("cold", 2)])


def bar(t, o, h, lo, c, v, ticker="AAA", kind="stock"):
    return (t, o, h, lo, c, v, ticker, kind)


def test_resample_hourly_and_daily(spark):
    day = dt.datetime(2024, 3, 4)
    df = spark.createDataFrame(
        [
            bar(day.replace(hour=9, minute=0), 10.0, 12.0, 9.0, 11.0, 100.0),
            bar(day.replace(hour=9, minute=30), 11.0, 13.0, 10.0, 12.0, 50.0),
            bar(day.replace(hour=13, minute=0), 12.0, 12.5, 8.0, 9.0, None),
        ],
        BAR_SCHEMA,
    )
    hourly = sorted(tuple(r) for r in bars.resample_bars(df, "1H").collect())
    assert hourly == [
        (day.replace(hour=9), 10.0, 13.0, 9.0, 12.0, 150.0, "AAA", "stock"),
        (day.replace(hour=13), 12.0, 12.5, 8.0, 9.0, None, "AAA", "stock"),
    ]
    daily = bars.resample_bars(df, "1D").first()
    assert tuple(daily) == (day, 10.0, 13.0, 8.0, 9.0, 150.0, "AAA", "stock")


def wandering_bars(spark):
    """Prices with gaps, repeated rows, two times on a date, and missing prices and tickers."""
    chance, rows = random.Random(1), []
    for k in range(40):
        price, step, kept = 50.0, chance.choice([0.01, 0.02, 0.03]), chance.choice([1.0, 0.9, 0.3])
        for d in range(150):
            price *= 1 + chance.gauss(0.002, step)
            if chance.random() < kept:
                close = chance.choice([None, float("nan"), 0.0]) if chance.random() < 0.002 else round(price, 2)
                row = (None if k % 10 == 0 else f"T{k}", dt.datetime(2024, 1, 1) + dt.timedelta(days=d), close)
                rows += [row] * (2 if chance.random() < 0.002 else 1)
                rows += [(row[0], row[1].replace(hour=9), close)] * (chance.random() < 0.03)
    return spark.createDataFrame(rows, "ticker string, time timestamp_ntz, close double")


@pytest.mark.parametrize("params", [{}, {"warmup": 3}, {"lookback": 4, "warmup": 12, "days": 50}, {"low": -2.0, "high": 4.0}])
def test_backtest_equals_the_screen_run_on_each_date(spark, params):
    df = wandering_bars(spark)
    columns = ["ticker", "total_pct_change", "total_ma_deviation", "kept_rows"]
    back = screen.growth_backtest(df, anchors=None, **params).collect()
    for day in (dt.date(2024, 2, 20), dt.date(2024, 5, 1)):
        mart = screen.steady_growth(df.where(F.to_date("time") <= day), **params)
        expected = mart.groupBy(*columns[:3]).agg(F.count(F.lit(1)).alias("kept_rows")).collect()
        got = [tuple(r[c] for c in columns) for r in back if r.anchor_date == day]
        assert got and sorted(got, key=str) == sorted(map(tuple, expected), key=str)


def test_tag_union_and_date_range(spark):
    t = dt.datetime(2024, 12, 31)
    stocks = spark.createDataFrame([bar(t, 1.0, 1.0, 1.0, 1.0, 1.0, "AAA", None)], BAR_SCHEMA)
    idx = spark.createDataFrame([bar(t - dt.timedelta(days=366), 1.0, 1.0, 1.0, 1.0, 1.0, "MKT", None)], BAR_SCHEMA)
    both = universe.union_bars(universe.tag_instrument_type(stocks, "stock"), universe.tag_instrument_type(idx, "index"))
    assert sorted((r.ticker, r.type) for r in both.collect()) == [("AAA", "stock"), ("MKT", "index")]
    assert [r.ticker for r in bars.date_range(both, "2024-12-31", 365).collect()] == ["AAA"]


def test_stamp_snapshot_with_a_named_zone(spark):
    board = spark.createDataFrame([(dt.datetime(2024, 3, 4, 18, 0, 0, 600000),)], "captured_at timestamp_ntz")
    fixed = stamp_snapshot(board).first().quote_time
    zoned = stamp_snapshot(board, tz="Asia/Ho_Chi_Minh").first().quote_time
    assert fixed == zoned == dt.datetime(2024, 3, 5, 1, 0, 0)


def test_overwrite_replaces_and_append_adds(spark, scratch_dir):
    from marketlake.sources.sinks import append_table, overwrite_table, read_back

    df = spark.range(3)
    target = scratch_dir + "/t"
    overwrite_table(df, target)
    overwrite_table(df, target)
    assert read_back(spark, target).count() == 3
    append_table(df, target)
    assert read_back(spark, target).count() == 6


def test_board_staleness_flags_repeated_snapshots(spark):
    from marketlake.operators.quotes import board_staleness

    # Made-up board: 02:00, 02:05 and 02:10 UTC fetches (09:00-09:10 local); the
    # last repeats the price and volume of the one before; 05:00 UTC (lunch) is out of session.
    def row(minute, price, volume, hour=2):
        return (dt.datetime(2024, 3, 4, hour, minute, 1), "AAA", 100.0, 107.0, 93.0, price, volume, None, None, None)

    board = spark.createDataFrame(
        [row(0, 100.0, 10.0), row(5, 101.0, 20.0), row(10, 101.0, 20.0), row(0, 101.0, 20.0, hour=5)],
        "captured_at timestamp_ntz, stock_code string, ref_px double, ceil_px double, floor_px double, "
        "match_px double, total_vol double, high_px double, low_px double, foreign_buy double",
    )
    got = board_staleness(board).first()
    assert (got.session_snapshots, got.stale_snapshots) == (3, 1)
    assert got.first_stale_time == dt.datetime(2024, 3, 4, 9, 10, 1)


def test_ordinal_in_blocks_equals_row_number(spark):
    from pyspark.sql import Window

    from marketlake.operators.skew import ordinal_in_blocks

    df = spark.range(200).select(
        (F.col("id") % 3).alias("snap"), F.when(F.col("id") % 5 == 0, "HOT").otherwise(F.concat(F.lit("T"), (F.col("id") % 4).cast("string"))).alias("ticker"),
        F.col("id").alias("watch_id"),
    )
    plain = df.withColumn("n", F.row_number().over(Window.partitionBy("snap").orderBy("ticker", "watch_id")).cast("bigint"))
    blocked = ordinal_in_blocks(df, ["snap"], ["ticker", "watch_id"], [F.col("ticker"), F.floor(F.col("watch_id") / 7)], "n")
    assert blocked.exceptAll(plain.select(blocked.columns)).count() == 0
    assert blocked.count() == 200


def test_skew_safe_returns_equal_the_plain_window(spark):
    import random

    from marketlake.operators.returns import daily_returns, daily_returns_by_window

    # Made-up bars: one hot ticker with many exact copies, restated closes, nulls and zeros.
    rnd = random.Random(7)
    rows = []
    for ticker, n in [("HOT", 60), ("A", 12), ("B", 5)]:
        for i in range(n):
            t = dt.datetime(2024, 1, 1) + dt.timedelta(days=i % 20)
            close = rnd.choice([None, 0.0, 10.0, 10.5, 11.0, 12.0])
            row = bar(t, rnd.choice([None, 10.0]), 12.0, 9.0, close, rnd.choice([None, 100.0]), ticker)
            rows += [row] * rnd.choice([1, 1, 2, 40 if ticker == "HOT" else 1])
    df = spark.createDataFrame(rows, BAR_SCHEMA)
    a, b = daily_returns(df), daily_returns_by_window(df)
    assert a.count() == b.count() == len(rows)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_returns_keep_bars_without_a_ticker(spark):
    from marketlake.operators.returns import daily_returns

    # Made-up bars, one of them without a ticker.
    rows = [bar(dt.datetime(2024, 1, 1), 1.0, 1.0, 1.0, 1.0, 1.0, t) for t in ("A", None)]
    assert {r.ticker for r in daily_returns(spark.createDataFrame(rows, BAR_SCHEMA)).collect()} == {"A", None}

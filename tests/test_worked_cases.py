"""Small hand-built series that pin the semantics of returns, the growth
screen, alerts, file layouts, time parsing and message decoding.  All rows
are made up for the tests."""

import base64
import datetime as dt

from pyspark.sql import functions as F

from marketlake.functions.messages import accepted_quotes, classify_messages
from marketlake.functions.numeric import round2
from marketlake.functions.timefmt import parse_wall_clock
from marketlake.operators import alerts, bars, screen
from marketlake.operators.quotes import snapshot_time
from marketlake.operators.returns import daily_returns
from marketlake.schemas import BAR_SCHEMA

DAY0 = dt.datetime(2024, 3, 1)


def series(spark, closes_by_ticker):
    rows = []
    for ticker, closes in closes_by_ticker.items():
        for i, c in enumerate(closes):
            t = DAY0 + dt.timedelta(days=i)
            rows.append((t, c, c, c, c, 1000.0, ticker, "stock"))
    return spark.createDataFrame(rows, BAR_SCHEMA)


def test_round_half_away_from_zero(spark):
    got = spark.range(1).select(
        round2(F.lit(1.005)).alias("a"), round2(F.lit(0.285)).alias("b"), round2(F.lit(-0.001)).alias("c")
    ).first()
    assert (got.a, got.b, got.c) == (1.01, 0.29, 0.0)


def test_returns_lag_zero_divisor_and_nulls(spark):
    df = series(spark, {"UP": [100.0, 110.0, 99.0], "ZERO": [100.0, 0.0, 50.0], "GAP": [100.0, None, 120.0]})
    got = {
        (r.ticker, r.time): r.pct_change for r in daily_returns(df).collect()
    }

    def day(i):
        return DAY0 + dt.timedelta(days=i)

    assert [got[("UP", day(i))] for i in range(3)] == [None, 10.0, -10.0]
    assert [got[("ZERO", day(i))] for i in range(3)] == [None, -100.0, None]
    assert [got[("GAP", day(i))] for i in range(3)] == [None, None, None]


def test_returns_previous_row_whatever_the_gap(spark):
    rows = [
        (dt.datetime(2024, 1, 2), 100.0, "A"),
        (dt.datetime(2024, 2, 20), 110.0, "A"),
        (dt.datetime(2024, 2, 21), 99.0, "A"),
    ]
    df = spark.createDataFrame(
        [(t, None, None, None, c, None, k, "stock") for t, c, k in rows], BAR_SCHEMA
    )
    assert [r.pct_change for r in daily_returns(df).orderBy("time").collect()] == [None, 10.0, -10.0]


GROWTH_SERIES = {
    "PASS": [100.0] * 10 + [110.0],
    "EDGE8": [992.0] * 10 + [1080.0],
    "EDGE10": [990.0] * 10 + [1100.0],
    "CALM": [100.0] * 10 + [105.0],
    "SPIKE": [100.0] * 10 + [120.0],
    "SHORT": [100.0] * 10,
    "FALL": [100.0] * 10 + [110.0, 88.0],
    "FLAT": [100.0] * 10 + [110.0, 99.0],
    "WHIP": [100.0] * 10 + [110.0, 55.0, 99.0],
}

EXPECTED_GROWTH = [
    ("PASS", 110.0, 100.0, 10.0, 100.91, 9.01, 10.0, 9.01),
    ("EDGE8", 1080.0, 992.0, 8.87, 1000.0, 8.0, 8.87, 8.0),
    ("EDGE10", 1100.0, 990.0, 11.11, 1000.0, 10.0, 11.11, 10.0),
    ("WHIP", 110.0, 100.0, 10.0, 100.91, 9.01, 40.0, -31.83),
    ("WHIP", 55.0, 110.0, -50.0, 96.82, -43.19, 40.0, -31.83),
    ("WHIP", 99.0, 55.0, 80.0, 96.73, 2.35, 40.0, -31.83),
]


def test_steady_growth_worked_series(spark):
    df = series(spark, GROWTH_SERIES)
    got = screen.steady_growth(df).drop("trade_date").collect()
    assert sorted(tuple(r) for r in got) == sorted(EXPECTED_GROWTH)


def test_warmup_is_independent_of_lookback(spark):
    df = series(spark, {"WHIP": GROWTH_SERIES["WHIP"]})
    got = screen.steady_growth(df, warmup=11).collect()
    assert len(got) == 2 and {r.total_pct_change for r in got} == {30.0}


def test_diagnostics_explain_each_outcome(spark):
    df = series(spark, GROWTH_SERIES)
    got = {r.ticker: r.outcome for r in screen.screen_diagnostics(df).collect()}
    assert got == {
        "PASS": "selected",
        "EDGE8": "selected",
        "EDGE10": "selected",
        "WHIP": "selected",
        "CALM": "below_band",
        "SPIKE": "above_band",
        "SHORT": "warming_up",
        "FALL": "not_growing",
        "FLAT": "not_growing",
    }


def test_daily_close_sums_rows_sharing_a_time(spark):
    t9, t10 = dt.datetime(2024, 3, 4, 9), dt.datetime(2024, 3, 4, 10)
    df = spark.createDataFrame(
        [(t9, None, None, None, 100.0, None, "A", "stock")] * 2
        + [(t9, None, None, None, 100.0, None, "B", "stock"), (t10, None, None, None, 100.0, None, "B", "stock")],
        BAR_SCHEMA,
    )
    got = sorted((r.ticker, r.time, r.close, r.n_rows) for r in bars.daily_close(df).collect())
    assert got == [("A", t9, 200.0, 2), ("B", t9, 100.0, 1), ("B", t10, 100.0, 1)]


def test_trailing_window_keeps_ninety_one_dates(spark):
    days = [dt.datetime(2023, 12, 31), dt.datetime(2024, 1, 1), dt.datetime(2024, 3, 31)]
    df = spark.createDataFrame([(d, None, None, None, 1.0, None, "A", "stock") for d in days], BAR_SCHEMA)
    kept = sorted(r.time for r in bars.trailing_window(df).collect())
    assert kept == days[1:]


def board_and_watchlist(spark):
    at = dt.datetime(2024, 3, 4, 2, 0, 0, 123456)
    board = spark.createDataFrame(
        [(at, t, 50000.0, 60000.0, 40000.0, p, 1000.0, None, None, None) for t, p in
         [("AAA", 44000.0), ("BBB", 45000.0), ("CCC", 45100.0), ("DDD", None), ("AA", 1000.0)]],
        "captured_at timestamp_ntz, stock_code string, ref_px double, ceil_px double, floor_px double, "
        "match_px double, total_vol double, high_px double, low_px double, foreign_buy double",
    )
    watchlist = spark.createDataFrame(
        [(i + 1, t, 50000.0, dt.datetime(2024, 1, 1)) for i, t in enumerate(["AAA", "bbb ", " CCC", "DDD"])],
        "watch_id long, ticker string, expected_price double, added_at timestamp_ntz",
    )
    return board, watchlist


def test_expected_price_alerts(spark):
    board, watchlist = board_and_watchlist(spark)
    got = [(r.ticker, r.alert_no, r.snapshot_size, r.limit_price) for r in
           alerts.price_alerts(board, watchlist).orderBy("alert_no").collect()]
    assert got == [("AAA", 1, 4, 45000.0), ("BBB", 2, 4, 45000.0)]


def test_alerts_as_coded(spark):
    board, watchlist = board_and_watchlist(spark)
    got = [(r.ticker, r.alert_no, r.limit_price) for r in
           alerts.price_alerts_as_coded(board, watchlist).orderBy("alert_no").collect()]
    assert [(t, n) for t, n, _ in got] == [("AAA", 1), ("BBB", 2), ("CCC", 3)]
    assert [round(x, 6) for _, _, x in got] == [48400.0, 49500.0, 49610.0]


def test_offsets_are_dropped_not_applied(spark):
    df = spark.createDataFrame([("2024-03-04 09:00:00+07:00",), ("2024-03-04 09:00:00+0700",), ("x",), ("2024-02-30 09:00:00",)], "t string")
    got = [r.p for r in df.select(parse_wall_clock(F.col("t")).alias("p")).collect()]
    assert got == [dt.datetime(2024, 3, 4, 9)] * 2 + [None, None]


def test_snapshot_time_is_exchange_local(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 4, 18, 0, 0, 999999),)], "t timestamp_ntz")
    assert df.select(snapshot_time(F.col("t")).alias("q")).first().q == dt.datetime(2024, 3, 5, 1, 0, 0)


def b64(text: str) -> str:
    return base64.b64encode(text.encode("utf-8")).decode("ascii")


BODY = '{"Ticker":"AAA","Reference":50000.0,"Ceiling":60000.0,"Floor":40000.0,"Matched":44000.0,"Volume":1200.0,"Datetime":"2024-03-04 09:00:00"}'


def test_message_outcomes(spark):
    cases = {
        "ok": b64(BODY),
        "nan": b64(BODY.replace("44000.0", "NaN")),
        "t_sep": b64(BODY.replace("2024-03-04 09:00:00", "2024-03-04T09:00:00")),
        "b64": "%%%",
        "unpadded": b64(BODY)[:-1],
        "utf8": "/w==",
        "cut": b64("{oops"),
        "quoted": b64(BODY.replace("44000.0", '"12"')),
        "num_ticker": b64(BODY.replace('"AAA"', "12")),
        "bad_time": b64(BODY.replace("2024-03-04 09:00:00", "04/03/2024 09:00")),
        "array": b64("[" + BODY + "]"),
        "empty": "",
        "braces": b64("{}"),
        "no_time": b64('{"Ticker":"AAA"}'),
    }
    df = spark.createDataFrame([(k, dt.datetime(2024, 3, 4, 2), v) for k, v in cases.items()], "message_id string, publish_time timestamp_ntz, data string")
    got = {r.message_id: r.reason for r in classify_messages(df).collect()}
    assert got == {
        "ok": None, "nan": None, "t_sep": None,
        "b64": "bad_base64", "unpadded": "bad_base64", "utf8": "bad_utf8",
        "cut": "bad_json", "quoted": "bad_json", "num_ticker": "bad_json", "bad_time": "bad_json",
        "array": "bad_json", "empty": "bad_json",
        "braces": "missing_key", "no_time": "missing_key",
    }
    quotes = {r.message_id: r for r in accepted_quotes(classify_messages(df)).collect()}
    assert quotes["nan"].matched_price is None
    assert quotes["ok"].matched_price == 44000.0
    assert quotes["t_sep"].quote_time == dt.datetime(2024, 3, 4, 9)


def test_strict_datetime_separator(spark):
    rows = [("t", dt.datetime(2024, 3, 4, 2), b64(BODY.replace("2024-03-04 09:00:00", "2024-03-04T09:00:00"))),
            ("s", dt.datetime(2024, 3, 4, 2), b64(BODY))]
    df = spark.createDataFrame(rows, "message_id string, publish_time timestamp_ntz, data string")
    got = {r.message_id: r.reason for r in classify_messages(df, t_separator=False).collect()}
    assert got == {"t": "bad_json", "s": None}


def test_message_bodies_that_are_not_one_strict_object(spark):
    """Deliberately malformed bodies, made up for the test."""
    good = '{"Ticker":"AAA","Datetime":"2024-01-02 09:00:00","Matched":%s}'
    bodies = {
        good % '"NaN"': "bad_json", good % "Infinity": "bad_json", good % '"Infinity"': "bad_json", good % "1" + "{}": "bad_json",
        "{'Ticker':\"AAA\",\"Datetime\":\"2024-01-02 09:00:00\"}": "bad_json",
        '{"Ticker":5,"Datetime":"2024-01-02 09:00:00","More":{"Ticker":"AAA"}}': "bad_json",
        good % "NaN": None, good % "1" + "\n": None, good % "null" + "\t": None, "{}": "missing_key",
    }
    rows = [(str(i), dt.datetime(2024, 1, 2), base64.b64encode(b.encode()).decode()) for i, b in enumerate(bodies)]
    got = classify_messages(spark.createDataFrame(rows, "message_id string, publish_time timestamp_ntz, data string"))
    assert {r.message_id: r.reason for r in got.collect()} == {str(i): reason for i, reason in enumerate(bodies.values())}


def test_faults_that_typed_fields_do_not_show(spark):
    """Malformed and unusual bodies, made up for the test."""
    body = '{"Ticker":%s,"Matched":%s,"Datetime":"2024-01-02 09:00:00"}'
    bodies = {
        body % ('"AAA"', '1,"Matched":2'): "bad_json", body % ('"AAA"', 'null,"Matched":2'): "bad_json", body % ('"AAA"', '"-INF"'): "bad_json",
        body % ("true", "1"): "bad_json", body % ('["AAA"]', "1"): "bad_json", body % ('"AAA"', "1") + "}": "bad_json", body % ("null", "1"): "missing_key",
        body % ('"true"', "1"): None, body % ('"5"', "1"): None, body % ('"A,}"', "1"): None, body % ('"AAA"', '1,"More":{"Matched":"x"}'): None,
    }
    data = [(base64.b64encode(b.encode()).decode(), reason) for b, reason in bodies.items()]
    data += [(b64(BODY + " " * (-len(BODY) % 3))[:-1] + "\n", "bad_base64"), ("QQ =", "bad_base64"), ("A===", "bad_base64"), ("====", "bad_base64")]
    rows = [(str(i), dt.datetime(2024, 1, 2), d) for i, (d, _) in enumerate(data)]
    got = {r.message_id: r for r in classify_messages(spark.createDataFrame(rows, "message_id string, publish_time timestamp_ntz, data string")).collect()}
    assert [got[str(i)].reason for i in range(len(data))] == [reason for _, reason in data]
    assert [r.ticker for r in got.values() if r.reason is None] == ["true", "5", "A,}", "AAA"]
    assert {r.matched_price for r in got.values() if r.reason is None} == {1.0}


def test_letters_of_several_bytes_hide_no_fault(spark):
    """Bodies with letters outside ASCII, made up for the test."""
    body = '{"Ticker":"SÀN","Matched":1%s,"Datetime":"2024-01-02 09:00:00"}'
    bodies = {body % "": None, body % ',"Matched":2': "bad_json", body % "" + "}": "bad_json", body % ',"Sàn":"HNX"': None}
    rows = [(str(i), dt.datetime(2024, 1, 2), b64(b)) for i, b in enumerate(bodies)]
    got = {r.message_id: r.reason for r in classify_messages(spark.createDataFrame(rows, "message_id string, publish_time timestamp_ntz, data string")).collect()}
    assert [got[str(i)] for i in range(len(bodies))] == list(bodies.values())

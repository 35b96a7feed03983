"""Streaming jobs on small made-up feeds: results equal the batch jobs, and
a restart from the checkpoint neither repeats nor loses input."""

import base64
import datetime as dt
import json
import os

from pyspark.sql import functions as F

from marketlake.functions import messages as msg
from marketlake.operators import alerts
from marketlake.streaming import jobs
from marketlake.streaming.sinks import read_batches, run_available
from marketlake.streaming.sources import BOARD_SCHEMA, LINE_SCHEMA, MESSAGE_SCHEMA, stream_landed_csv, stream_parquet


def message(mid, published, ticker, when, matched, volume):
    body = {"Ticker": ticker, "Reference": 100.0, "Ceiling": 107.0, "Floor": 93.0,
            "Matched": matched, "Volume": volume, "Datetime": when}
    if ticker is None:
        body = {"Datetime": when}
    return (mid, published, base64.b64encode(json.dumps(body).encode()).decode())


# Made-up quote messages: two tickers over two hours, a late copy, a broken one.
DAY = dt.datetime(2024, 3, 4)
FIRST = [
    message("m1", DAY + dt.timedelta(hours=2, minutes=1), "AAA", "2024-03-04 09:01:00", 100.0, 10.0),
    message("m2", DAY + dt.timedelta(hours=2, minutes=30), "AAA", "2024-03-04 09:30:00", 101.0, 20.0),
    message("m3", DAY + dt.timedelta(hours=2, minutes=31), "BBB", "2024-03-04 09:31:00", None, 0.0),
    ("m4", DAY + dt.timedelta(hours=2, minutes=32), "%%%"),
]
SECOND = [
    message("m5", DAY + dt.timedelta(hours=3, minutes=5), "AAA", "2024-03-04 10:05:00", 99.0, 30.0),
    message("m6", DAY + dt.timedelta(hours=5), "AAA", "2024-03-04 09:45:00", 98.0, 25.0),
]
HEARTBEATS = [
    message("h1", DAY + dt.timedelta(days=5), None, "2024-03-09 09:00:00", None, None),
    message("h2", DAY + dt.timedelta(days=6), None, "2024-03-10 09:00:00", None, None),
]


def land(spark, rows, path, schema=MESSAGE_SCHEMA):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)


def test_ingest_survives_a_restart(spark, scratch_dir):
    landing, out = scratch_dir + "/landing", scratch_dir + "/out"
    land(spark, FIRST, landing + "/00000")
    def stream():
        return stream_parquet(spark, landing, MESSAGE_SCHEMA, files_per_trigger=1)

    run_available(jobs.stream_ingest_quotes(stream(), out + "/quotes", out + "/rejects", out + "/ck"))
    land(spark, SECOND, landing + "/00001")
    run_available(jobs.stream_ingest_quotes(stream(), out + "/quotes", out + "/rejects", out + "/ck"))
    run_available(jobs.stream_ingest_quotes(stream(), out + "/quotes", out + "/rejects", out + "/ck"))
    got = spark.read.parquet(out + "/quotes")
    assert sorted(r.message_id for r in got.collect()) == ["m1", "m2", "m3", "m5", "m6"]
    assert [r.reason for r in spark.read.parquet(out + "/rejects").collect()] == ["bad_base64"]


def test_hourly_snapshots_close_on_heartbeats(spark, scratch_dir):
    landing, out = scratch_dir + "/landing", scratch_dir + "/out"
    for i, rows in enumerate([FIRST, SECOND, HEARTBEATS[:1], HEARTBEATS[1:]]):
        land(spark, rows, f"{landing}/{i:05d}")
    stream = stream_parquet(spark, landing, MESSAGE_SCHEMA, files_per_trigger=1)
    run_available(jobs.stream_quote_snapshots(stream, out + "/snap", out + "/ck", every="1 hour"))
    got = sorted((r.ticker, r.window_start.hour, r.matched_price, r.volume) for r in spark.read.parquet(out + "/snap").collect())
    assert got == [("AAA", 9, 98.0, 25.0), ("AAA", 10, 99.0, 30.0), ("BBB", 9, None, 0.0)]


def test_latest_board_keeps_newest_quote(spark, scratch_dir):
    landing, out = scratch_dir + "/landing", scratch_dir + "/out"
    land(spark, FIRST, landing + "/00000")
    land(spark, SECOND, landing + "/00001")
    stream = stream_parquet(spark, landing, MESSAGE_SCHEMA, files_per_trigger=1)
    run_available(jobs.stream_latest_quotes(stream, out + "/board", out + "/ck"))
    got = {r.ticker: (r.message_id, r.matched_price) for r in jobs.latest_board(spark, out + "/board").collect()}
    assert got == {"AAA": ("m5", 99.0), "BBB": ("m3", None)}


def test_alert_stream_equals_batch_alerts(spark, scratch_dir):
    landing, out = scratch_dir + "/landing", scratch_dir + "/out"
    # Made-up board: three fetches five minutes apart, one repeated row, one padded code.
    t0 = dt.datetime(2024, 3, 4, 2, 0, 0, 500000)
    rows = []
    for k in range(3):
        at = t0 + dt.timedelta(minutes=5 * k)
        rows += [(at, "AAA", 100.0, 107.0, 93.0, 80.0 + k, 10.0, None, None, None),
                 (at, "BBB ", 100.0, 107.0, 93.0, 95.0, 10.0, None, None, None)]
    rows.append(rows[0])
    land(spark, rows, landing + "/00000", BOARD_SCHEMA)
    land(spark, rows[:1], landing + "/00001", BOARD_SCHEMA)
    watchlist = spark.createDataFrame(
        [(1, "aaa", 100.0, DAY), (2, "BBB", 100.0, DAY), (3, "AAA", None, DAY)],
        "watch_id long, ticker string, expected_price double, added_at timestamp_ntz",
    )
    stream = stream_parquet(spark, landing, BOARD_SCHEMA, files_per_trigger=1)
    run_available(jobs.stream_price_alerts(stream, watchlist, out + "/alerts", out + "/ck"))
    streamed = spark.read.parquet(out + "/alerts").select("quote_time", "ticker", "watch_id", "matched_price", "limit_price")
    batch = alerts.price_alerts(spark.createDataFrame(rows, BOARD_SCHEMA), watchlist).select(streamed.columns)
    assert streamed.count() == 3
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_publish_stream_equals_batch_publish(spark, scratch_dir):
    landing, out = scratch_dir + "/landing", scratch_dir + "/out"
    # Made-up board rows: a watched ticker twice (one exact repeat) and an unwatched one.
    at = dt.datetime(2024, 3, 4, 2, 0, 0, 250000)
    rows = [(at, "AAA ", 100.0, 107.0, 93.0, float("nan"), 10.0, None, None, None),
            (at, "AAA ", 100.0, 107.0, 93.0, float("nan"), 10.0, None, None, None),
            (at, "ZZZ", 100.0, 107.0, 93.0, 99.0, 10.0, None, None, None)]
    # A day later come a row from two days before, which is new, and a repeat.
    late = (at - dt.timedelta(days=2), *rows[0][1:])
    land(spark, rows, landing + "/00000", BOARD_SCHEMA)
    land(spark, [(at + dt.timedelta(days=1), *rows[2][1:])], landing + "/00001", BOARD_SCHEMA)
    land(spark, [late, rows[0]], landing + "/00002", BOARD_SCHEMA)
    watchlist = spark.createDataFrame([(1, "aaa", 100.0, DAY)], "watch_id long, ticker string, expected_price double, added_at timestamp_ntz")
    stream = stream_parquet(spark, landing, BOARD_SCHEMA, files_per_trigger=1)
    run_available(jobs.stream_publish_quotes(stream, watchlist, out + "/topic", out + "/ck"))
    got = spark.read.parquet(out + "/topic").orderBy(F.desc("quote_time")).collect()
    assert len(got) == 2 and got[0].ticker == "AAA" and '"Matched":null' in got[0].value
    decoded = msg.accepted_quotes(msg.classify_messages(spark.createDataFrame([("x", at, got[0].data)], MESSAGE_SCHEMA)))
    assert decoded.first().quote_time == dt.datetime(2024, 3, 4, 9, 0, 0)


def test_landed_csv_files_load_with_line_numbers(spark, scratch_dir):
    landing, out = scratch_dir + "/landing/intraday/v2/2024-03-04", scratch_dir + "/out"
    os.makedirs(landing)
    # Made-up hourly file with one bad line and a blank last line.
    with open(landing + "/feed.csv", "w") as f:
        f.write("time,open,high,low,close,volume,ticker,type\n")
        f.write("2024-03-04 09:00:00+07:00,10.0,11.0,9.0,10.5,100.0,AAA,stock\n")
        f.write("2024-03-04 10:00:00+0700,N/A,11.0,9.0,10.5,100.0,AAA,stock\n")
        f.write("\n")
    lines = stream_landed_csv(spark, scratch_dir + "/landing")
    run_available(jobs.stream_load_bars(lines, out + "/bars", out + "/rejects", out + "/ck"))
    bars = spark.read.parquet(out + "/bars").collect()
    assert [(r.line_no, r.time, r.close) for r in bars] == [(2, dt.datetime(2024, 3, 4, 9), 10.5)]
    assert [r.line_no for r in spark.read.parquet(out + "/rejects").collect()] == [3]


def test_stream_decoder_matches_batch_decoder(spark):
    rows = FIRST + SECOND
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    accepted = msg.accepted_quotes(msg.classify_messages(df))
    assert accepted.count() == 5
    assert accepted.where(F.col("ticker") == "BBB").first().matched_price is None


def test_ingest_holds_raw_data_of_rejected_messages_only(spark):
    rows = jobs.ingested_messages(spark.createDataFrame(FIRST + SECOND, MESSAGE_SCHEMA)).collect()
    sent = {m[0]: m[2] for m in FIRST + SECOND}
    assert {r.reason is None for r in rows} == {True, False}
    assert all(r.data == (None if r.reason is None else sent[r.message_id]) for r in rows)


def test_alert_stream_survives_a_restart(spark, scratch_dir):
    landing, out = scratch_dir + "/landing", scratch_dir + "/out"
    # Made-up board: six fetches five minutes apart, landed in two parts.
    t0 = dt.datetime(2024, 3, 4, 2, 0, 0, 500000)
    rows = [(t0 + dt.timedelta(minutes=5 * k), "AAA", 100.0, 107.0, 93.0, 85.0 + k, 10.0 * k, None, None, None) for k in range(6)]
    watchlist = spark.createDataFrame([(1, "AAA", 100.0, DAY)], "watch_id long, ticker string, expected_price double, added_at timestamp_ntz")

    def run():
        stream = stream_parquet(spark, landing, BOARD_SCHEMA, files_per_trigger=1)
        run_available(jobs.stream_price_alerts(stream, watchlist, out + "/alerts", out + "/ck"))

    land(spark, rows[:3], landing + "/00000", BOARD_SCHEMA)
    run()
    land(spark, rows[3:], landing + "/00001", BOARD_SCHEMA)
    run()
    run()
    got = sorted(r.matched_price for r in spark.read.parquet(out + "/alerts").collect())
    assert got == [85.0, 86.0, 87.0, 88.0, 89.0, 90.0]


def test_landed_csv_stream_loads_each_file_once(spark, scratch_dir):
    landing, out = scratch_dir + "/landing/intraday/v1/2024-03-04", scratch_dir + "/out"
    os.makedirs(landing)

    def write(name, closes):
        # Made-up legacy (time-last) hourly file.
        with open(f"{landing}/{name}", "w") as f:
            f.write("time,open,high,low,close,volume,ticker,type\n")
            for h, c in zip((9, 10), closes):
                f.write(f"10.0,11.0,9.0,{c},100.0,AAA,stock,2024-03-04 {h:02d}:00:00\n")

    def run():
        lines = stream_landed_csv(spark, scratch_dir + "/landing", files_per_trigger=1)
        run_available(jobs.stream_load_bars(lines, out + "/bars", out + "/rejects", out + "/ck"))

    write("feed_000.csv", [10.5, 10.6])
    run()
    write("feed_000_retry1.csv", [10.5, 10.6])
    run()
    run()
    bars = spark.read.parquet(out + "/bars").collect()
    assert sorted((r.file_name.rsplit("/", 1)[-1], r.line_no, r.close) for r in bars) == [
        ("feed_000.csv", 2, 10.5), ("feed_000.csv", 3, 10.6),
        ("feed_000_retry1.csv", 2, 10.5), ("feed_000_retry1.csv", 3, 10.6),
    ]


def test_new_checkpoint_keeps_earlier_rows(spark, scratch_dir):
    landing, out = scratch_dir + "/landing", scratch_dir + "/out"
    for i, rows in enumerate([FIRST, SECOND]):
        land(spark, rows, f"{landing}{i}/00000")
        stream = stream_parquet(spark, f"{landing}{i}", MESSAGE_SCHEMA)
        run_available(jobs.stream_ingest_quotes(stream, out + "/quotes", out + "/rejects", f"{out}/ck{i}"))
        run_available(jobs.stream_latest_quotes(stream, out + "/board", f"{out}/board-ck{i}"))
    assert sorted(r.message_id for r in read_batches(spark, out + "/quotes").collect()) == ["m1", "m2", "m3", "m5", "m6"]
    assert {r.ticker: r.message_id for r in jobs.latest_board(spark, out + "/board").collect()} == {"AAA": "m5", "BBB": "m3"}


def test_message_from_the_future_costs_no_window(spark, scratch_dir):
    landing, out = scratch_dir + "/landing", scratch_dir + "/out"
    # Made-up message without a ticker, dated far ahead of its arrival.
    future = [message("x", DAY + dt.timedelta(hours=2), None, "2099-01-01 09:00:00", None, None)]
    for i, rows in enumerate([future, FIRST, SECOND, HEARTBEATS[:1], HEARTBEATS[1:]]):
        land(spark, rows, f"{landing}/{i:05d}")
    stream = stream_parquet(spark, landing, MESSAGE_SCHEMA, files_per_trigger=1)
    run_available(jobs.stream_quote_snapshots(stream, out + "/snap", out + "/ck"))
    assert spark.read.parquet(out + "/snap").count() == 3


def test_quote_before_its_hour_begins_gives_no_second_snapshot(spark, scratch_dir):
    landing, out = scratch_dir + "/landing", scratch_dir + "/out"
    # Made-up quotes of one hour: the first arrives two seconds before that hour begins.
    early = message("m1", DAY + dt.timedelta(hours=2, minutes=59, seconds=58), "AAA", "2024-03-04 10:00:05", 100.0, 10.0)
    later = message("m2", DAY + dt.timedelta(hours=3, minutes=30), "AAA", "2024-03-04 10:30:00", 101.0, 20.0)
    for i, rows in enumerate([[early], [later], HEARTBEATS[:1], HEARTBEATS[1:]]):
        land(spark, rows, f"{landing}/{i:05d}")
    stream = stream_parquet(spark, landing, MESSAGE_SCHEMA, files_per_trigger=1)
    run_available(jobs.stream_quote_snapshots(stream, out + "/snap", out + "/ck"))
    got = [(r.ticker, r.window_start, r.matched_price) for r in jobs.quote_snapshots(spark, out + "/snap").collect()]
    assert got == [("AAA", DAY + dt.timedelta(hours=10), 101.0)]


def test_changes_report_each_drop_and_recovery_once(spark, scratch_dir):
    landing, out = scratch_dir + "/landing", scratch_dir + "/out"
    # Made-up prices against a limit of 90; the first snapshot of each file continues the last file's state.
    t0 = dt.datetime(2024, 3, 4, 2)
    prices = [95.0, 90.0, 80.0, None, 85.0, 91.0, 92.0, 70.0]
    rows = [(t0 + dt.timedelta(minutes=5 * k), "AAA", 100.0, 107.0, 93.0, p, 10.0, None, None, None) for k, p in enumerate(prices)]
    watchlist = spark.createDataFrame([(1, "AAA", 100.0, DAY)], "watch_id long, ticker string, expected_price double, added_at timestamp_ntz")

    def run():
        stream = stream_parquet(spark, landing, BOARD_SCHEMA, files_per_trigger=1)
        run_available(jobs.stream_alert_changes(stream, watchlist, out + "/events", out + "/states", out + "/ck"))

    for i, part in enumerate([rows[:3], rows[3:5], rows[1:2], rows[5:]]):
        land(spark, part, f"{landing}/{i:05d}", BOARD_SCHEMA)
        run()
    run()
    got = read_batches(spark, out + "/events").orderBy("captured_at").collect()
    assert [(r.event, r.matched_price) for r in got] == [("drop", 90.0), ("recover", 91.0), ("drop", 70.0)]


# Made-up landed lines: the second file corrects one bar, empties a price and adds a bar; its last line is broken.
LINES = [
    ("landing/intraday/v2/day1.csv", [
        "2024-03-04 09:00:00+07:00,1,2,1,2,10,AAA,stock",
        "2024-03-04 10:00:00+07:00,2,3,2,3,10,AAA,stock",
        "2024-03-04 10:00:00+07:00,2,3,2,4,10,AAA,stock",
    ]),
    ("landing/intraday/v2/day1_retry1.csv", [
        "2024-03-04 09:00:00+07:00,1,2,1,,12,AAA,stock",
        "2024-03-04 11:00:00+07:00,5,5,5,5,10,AAA,stock",
        "2024-03-04 10:00:00+07:00,N/A,3,2,9,10,AAA,stock",
    ]),
]


def test_upserted_bars_do_not_depend_on_file_order_or_restarts(spark, scratch_dir):
    def land(run, number, file):
        name, lines = LINES[file]
        rows = [(name, i + 2, line, DAY + dt.timedelta(hours=file)) for i, line in enumerate(lines)]
        spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.parquet(f"{run}/landing/{number}")

    tables = []
    for order in ((0, 1), (1, 0)):
        run = os.path.join(scratch_dir, "".join(map(str, order)))
        for number, file in enumerate(order):
            land(run, number, file)
            for _ in range(2):  # the second run starts from the checkpoint and finds nothing new
                stream = stream_parquet(spark, run + "/landing", LINE_SCHEMA, files_per_trigger=1)
                run_available(jobs.stream_upsert_bars(stream, run + "/bars", run + "/rejected", run + "/checkpoint"))
        tables.append(sorted(tuple(r) for r in jobs.current_bars(spark, run + "/bars").select("time", "close", "volume", "line_no").collect()))
        assert [r["line"] for r in read_batches(spark, run + "/rejected").collect()] == [LINES[1][1][2]]
    at = lambda hour: dt.datetime(2024, 3, 4, hour)
    assert tables[0] == tables[1] == [(at(9), None, 12.0, 2), (at(10), 4.0, 10.0, 4), (at(11), 5.0, 10.0, 3)]

"""The message classifier against a plain-Python statement of the rules, on
generated messages (all made up for the test)."""

import base64
import binascii
import datetime as dt
import json
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketlake.functions.messages import classify_messages, decode_quotes

NUMBER_KEYS = ["Reference", "Ceiling", "Floor", "Matched", "Volume"]
DATETIME_RE = re.compile(r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}")


def expected(data: str):
    """(reason, decoded values) by the rules, written without Spark."""
    if not (re.fullmatch(r"[A-Za-z0-9+/]*={0,2}", data) and len(data) % 4 == 0):
        return "bad_base64", None
    try:
        raw = base64.b64decode(data, validate=True)
    except binascii.Error:
        return "bad_base64", None
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8", None
    try:
        body = json.loads(text)
    except ValueError:
        return "bad_json", None
    if not isinstance(body, dict) or not text.rstrip().endswith("}"):
        return "bad_json", None
    ticker, when = body.get("Ticker"), body.get("Datetime")
    if ticker is not None and not isinstance(ticker, str):
        return "bad_json", None
    if when is not None and not isinstance(when, str):
        return "bad_json", None
    quote_time = None
    if isinstance(when, str):
        if not DATETIME_RE.fullmatch(when):
            return "bad_json", None
        try:
            quote_time = dt.datetime.fromisoformat(when.replace("T", " "))
        except ValueError:
            return "bad_json", None
    for k in NUMBER_KEYS:
        v = body.get(k)
        if v is not None and (isinstance(v, (str, bool, list, dict))):
            return "bad_json", None
    if ticker is None or when is None:
        return "missing_key", None
    values = [None if body.get(k) is None or math.isnan(body[k]) else float(body[k]) for k in NUMBER_KEYS]
    return None, (ticker, quote_time, *values)


def b64(text: str) -> str:
    return base64.b64encode(text.encode("utf-8")).decode("ascii")


clock = st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2030, 1, 1))
odd_times = st.one_of(
    st.sampled_from(["2024-02-30 09:00:00", "04/03/2024 09:00", "2024-03-04 9:00:00", ""]),
    st.none(),
    st.integers(0, 10),
)
good_numbers = st.one_of(st.none(), st.floats(allow_infinity=False, width=64), st.integers(-(10**9), 10**9))
bad_numbers = st.one_of(st.floats(min_value=0, max_value=1e6).map(str), st.booleans())
good_tickers = st.text(min_size=0, max_size=6)
bad_tickers = st.one_of(st.none(), st.integers(0, 99))


@st.composite
def bodies(draw):
    body = {}
    if draw(st.integers(0, 7)):
        body["Ticker"] = draw(bad_tickers if draw(st.integers(0, 7)) == 0 else good_tickers)
    if draw(st.integers(0, 7)):
        if draw(st.integers(0, 7)):
            sep = draw(st.sampled_from([" ", "T"]))
            body["Datetime"] = draw(clock).replace(microsecond=0).isoformat(sep=sep)
        else:
            body["Datetime"] = draw(odd_times)
    for k in NUMBER_KEYS:
        if draw(st.booleans()):
            body[k] = draw(bad_numbers if draw(st.integers(0, 15)) == 0 else good_numbers)
    if draw(st.integers(0, 9)) == 0:
        body["Ghi chú"] = draw(st.text(max_size=30))
    text = json.dumps(body, ensure_ascii=draw(st.booleans()))
    kind = draw(st.integers(0, 19))
    if kind == 0:
        return b64(text[: max(1, len(text) // 2)])
    if kind == 1:
        return b64(text)[:-1]
    if kind == 2:
        return base64.b64encode(b"\xff\xfe" + text.encode()).decode()
    if kind == 3:
        return draw(st.sampled_from(["", "%%%", "bm90IGpzb24", b64("[1, 2]"), b64("null"), b64("12")]))
    return b64(text)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(bodies(), min_size=150, max_size=150))
def test_classifier_follows_the_rules(spark, messages):
    rows = [(str(i), dt.datetime(2024, 3, 4), m) for i, m in enumerate(messages)]
    got = {
        r.message_id: (r.reason, None if r.reason else (r.ticker, r.quote_time, r.ref_price, r.ceiling_price,
                                                          r.floor_price, r.matched_price, r.volume))
        for r in classify_messages(spark.createDataFrame(rows, "message_id string, publish_time timestamp_ntz, data string")).collect()
    }
    for i, m in enumerate(messages):
        assert got[str(i)] == expected(m), m


def test_text_that_looks_like_a_bare_nan_is_left_alone(spark):
    """Made-up tickers that hold the token; the price beside them is a real bare NaN."""
    tickers = ["A:NaN,B", 'x":NaN,', "NaN"]
    bodies = ['{"Ticker": %s, "Matched" : NaN, "Volume": 5, "Datetime": "2024-03-04 09:00:00"}' % json.dumps(t) for t in tickers]
    rows = [(str(i), dt.datetime(2024, 3, 4), base64.b64encode(b.encode()).decode()) for i, b in enumerate(bodies)]
    quotes = decode_quotes(spark.createDataFrame(rows, "message_id string, publish_time timestamp_ntz, data string"))
    got = {r["message_id"]: (r["ticker"], r["matched_price"], r["volume"]) for r in quotes.collect()}
    assert got == {str(i): (t, None, 5.0) for i, t in enumerate(tickers)}

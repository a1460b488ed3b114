"""Classification and parsing of vendor responses, on small made-up bodies."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from barsmith.operators.bars import dedupe_landed_bars
from barsmith.operators.payloads import (
    classify_payloads,
    landed_bars,
    parse_daily_bars,
    payload_quarantine,
    payload_verdicts,
)
from barsmith.schemas import LANDING

T0 = dt.datetime(2026, 10, 1, 18, 0, 0)


def entry(o="24.1000", h="25.3500", lo="23.7500", c="24.8600", v="731900"):
    e = {"1. open": o, "2. high": h, "3. low": lo, "4. close": c, "5. volume": v}
    return {k: x for k, x in e.items() if x is not None}


def series(**days):
    return json.dumps({"Meta Data": {"2. Symbol": "X"}, "Time Series (Daily)": days})


def good(date="2024-01-02", **kw):
    return json.dumps({"Time Series (Daily)": {date: entry(**kw)}})


# Each case: (body, symbol, expected status, expected quarantine reason, bars).
# All bodies are made up for the test.
CASES = [
    (good(), "aapl", "ok", None, 1),
    ('{"Error Message": "x", "Note": "y"}', "AAPL", "error", "error", 0),
    ('{"Note": "x"}', "AAPL", "rate_limit", "rate_limit", 0),
    ('{"Note": "slow down", "Time Series (Daily)": {"2024-01-02": ' + json.dumps(entry()) + "}}", "AAPL", "rate_limit", "rate_limit", 0),
    ('{"Information": "x"}', "AAPL", "api_limit", "api_limit", 0),
    ("{}", "AAPL", "empty", None, 0),
    ("<html><body>502</body></html>", "AAPL", "malformed", "malformed", 0),
    ("", "AAPL", "malformed", "malformed", 0),
    ('{"Time Series (Daily)": {"2024-01-02": {"1. open"', "AAPL", "malformed", "malformed", 0),
    ("[1, 2]", "AAPL", "malformed", "malformed", 0),
    ('{"Time Series (Daily)": {}} trailing', "AAPL", "malformed", "malformed", 0),
    ('{"Time Series (Daily)": {}}', "AAPL", "ok", None, 0),
    (good() + "\n\t ", "AAPL", "ok", None, 1),
    ('{"Time Series (Daily)": "none"}', "AAPL", "ok", "bad_entry", 0),
    (good(v=None), "AAPL", "ok", "bad_entry", 0),
    (good(v="1.5"), "AAPL", "ok", "bad_entry", 0),
    (good(date="2024-02-30"), "AAPL", "ok", "bad_entry", 0),
    (good(date="2024-1-2"), "AAPL", "ok", "bad_entry", 0),
    (good(lo=""), "AAPL", "ok", "bad_entry", 0),
    (good(c="123456789.5000"), "AAPL", "ok", "bad_entry", 0),
    (good(c="99999999.99995"), "AAPL", "ok", "bad_entry", 0),
    (good(c="1e3"), "AAPL", "ok", "bad_entry", 0),
    (good(), "ABCDEFGHIJK", "ok", "symbol_too_long", 0),
    (good(o="0.0000", lo="-1", h="-2"), "AAPL", "ok", None, 1),
    # Text that forgiving readers take for JSON.
    ("{'Note': 'x'}", "AAPL", "malformed", "malformed", 0),
    (good().replace('"', "'"), "AAPL", "malformed", "malformed", 0),
    ('{"Note": "two\nlines"}', "AAPL", "malformed", "malformed", 0),
    ('{"Time Series (Daily)": {}, "x": NaN}', "AAPL", "malformed", "malformed", 0),
    ('{"Note": "two\\nlines"}', "AAPL", "rate_limit", "rate_limit", 0),
    (good(date="0000-01-02"), "AAPL", "ok", "bad_entry", 0),
    (good(date="0001-01-01"), "AAPL", "ok", None, 1),
    (series(**{"2024-01-02": entry(), "2024-01-03": entry(c="25.0200")}), " aapl", "ok", None, 2),
]


@pytest.fixture(scope="module")
def landed(spark):
    rows = [(i, sym, "compact", T0, T0, body) for i, (body, sym, *_rest) in enumerate(CASES)]
    # Repeat one landed file: copies must count once.
    rows.append(rows[0])
    return spark.createDataFrame(rows, LANDING)


def test_status_and_message(spark, landed):
    got = {r.fetch_id: r for r in classify_payloads(landed).collect()}
    assert len(got) == len(CASES)
    for i, (_, sym, status, _, _) in enumerate(CASES):
        assert got[i].status == status, (i, got[i])
        assert got[i].symbol == sym.upper()
    assert got[1].message == "x"
    assert got[0].message is None


def test_quarantine_reasons(spark, landed):
    got = {r.fetch_id: r.reason for r in payload_quarantine(landed).collect()}
    for i, (_, _, _, reason, _) in enumerate(CASES):
        assert got.get(i) == reason, (i, CASES[i][0])


def test_bars_of_accepted_responses(spark, landed):
    bars = parse_daily_bars(landed).collect()
    per_fetch = {}
    for b in bars:
        per_fetch[b.fetch_id] = per_fetch.get(b.fetch_id, 0) + 1
    for i, (*_, n) in enumerate(CASES):
        assert per_fetch.get(i, 0) == n, (i, CASES[i][0])
    first = [b for b in bars if b.fetch_id == 0][0]
    assert (first.symbol, first.date, first.close, first.volume) == ("AAPL", dt.date(2024, 1, 2), Decimal("24.8600"), 731900)
    # An untrimmed request keeps its spelling.
    assert {b.symbol for b in bars if b.fetch_id == len(CASES) - 1} == {" AAPL"}


def test_repeated_date_keeps_last_entry(spark):
    # Made-up body that repeats a date: the later entry wins.
    body = (
        '{"Time Series (Daily)": {"2024-01-02": ' + json.dumps(entry(c="1.0000"))
        + ', "2024-01-03": ' + json.dumps(entry(c="3.0000"))
        + ', "2024-01-02": ' + json.dumps(entry(c="2.0000")) + "}}"
    )
    df = spark.createDataFrame([(1, "X", "compact", T0, T0, body)], LANDING)
    got = {r.date: r.close for r in parse_daily_bars(df).collect()}
    assert got == {dt.date(2024, 1, 2): Decimal("2.0000"), dt.date(2024, 1, 3): Decimal("3.0000")}


def test_first_landed_wins(spark):
    later = T0 + dt.timedelta(hours=1)
    rows = [
        (10, "X", "compact", T0, later, good(c="2.0000")),
        (11, "X", "compact", later, T0, good(c="1.0000")),
        (12, "X", "compact", T0, T0, good(c="9.0000")),
    ]
    df = spark.createDataFrame(rows, LANDING)
    out = dedupe_landed_bars(landed_bars(payload_verdicts(df))).collect()
    # Earliest landing wins; among equal landing times, the earliest fetch.
    assert [(r.close, r.fetch_id) for r in out] == [(Decimal("9.0000"), 12)]


def test_partial_bars_end_at_the_close(spark):
    from barsmith.operators.bars import partial_bars

    day = "2026-10-01"
    rows = [
        (20, "X", "compact", dt.datetime(2026, 10, 1, 20, 59, 59), T0, good(date=day)),
        (21, "X", "compact", dt.datetime(2026, 10, 1, 21, 0, 0), T0, good(date=day)),
        (22, "X", "compact", dt.datetime(2026, 10, 2, 10, 0, 0), T0, good(date=day)),
    ]
    df = spark.createDataFrame(rows, LANDING)
    got = [r.fetch_id for r in partial_bars(landed_bars(payload_verdicts(df))).collect()]
    assert got == [20]


def test_text_after_the_object_and_trailing_line_breaks_are_refused(spark):
    # Deliberately corrupted bodies, made up for this test.
    series = '{"Time Series (Daily)": {}}'
    good = '{"Time Series (Daily)": {"2026-01-02": {"1. open": "%s", "2. high": "2", "3. low": "1", "4. close": "1", "5. volume": "%s"}}}'
    bodies = [series + "] {}", '{"a":1}],[{"b":2}', series + ",1", series + " \n", good % ("12.5\\n", "100"), good % ("12.5", "100\\n"), good % ("12.5", "100")]
    when = dt.datetime(2026, 1, 3)
    rows = spark.createDataFrame([(i, "ABC", "compact", when, when, b) for i, b in enumerate(bodies)], LANDING)
    statuses = {r.fetch_id: r.status for r in classify_payloads(rows).collect()}
    assert [statuses[i] for i in range(4)] == ["malformed", "malformed", "malformed", "ok"]
    assert [r.fetch_id for r in parse_daily_bars(rows).collect()] == [6]

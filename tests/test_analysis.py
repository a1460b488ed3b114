"""Outages, versions, drawdowns, market slopes and clean histories on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from barsmith.operators import versions
from barsmith.operators.history import clean_history
from barsmith.operators.metrics import compute_metrics, metric_rows
from barsmith.operators.outages import vendor_outages
from barsmith.operators.risk import market_beta, max_drawdown
from barsmith.operators.splits import split_adjusted_metrics
from barsmith.operators.versions import bar_versions, metrics_as_known
from barsmith.schemas import METRIC_COLUMNS

T0 = dt.datetime(2026, 10, 1, 9, 58, 0)
BARS = "symbol string, date date, open decimal(12,4), high decimal(12,4), low decimal(12,4), close decimal(12,4), volume long"
MONDAY = dt.date(2026, 9, 7)


def day(n):
    return MONDAY + dt.timedelta(days=n)


def bar(symbol, n, close, volume=1000):
    return (symbol, day(n), *[Decimal(str(close))] * 4, volume)


def test_outages_end_after_five_quiet_minutes(spark):
    minutes = {1: (0, "malformed", "A"), 2: (5, "api_limit", "a "), 3: (10.1, "rate_limit", "B"), 4: (10.1, "error", "C"), 5: (2, "ok", "A"), 6: (5, "empty", "A"), 7: (7, "ok", "A")}
    rows = [(i, s, T0 + dt.timedelta(minutes=m), status) for i, (m, status, s) in minutes.items()]
    verdicts = spark.createDataFrame([*rows, *rows[:3]], "fetch_id long, symbol string, fetched_at timestamp_ntz, status string")
    got = sorted(vendor_outages(verdicts).collect())
    five, later = T0 + dt.timedelta(minutes=5), T0 + dt.timedelta(minutes=10.1)
    assert [tuple(r) for r in got] == [(T0, five, 2, 2, 2), (later, later, 1, 1, 0)]


def test_drawdown_ignores_splits_and_finds_the_recovery(spark):
    closes = [90, 120, 60, 90, 120, 130]  # a real fall by half, on ordinary volume
    rows = [bar("REAL", i, c) for i, c in enumerate(closes)]
    rows += [bar("SPLIT", 0, 90), bar("SPLIT", 1, 30, 3000), bar("SPLIT", 2, 27, 3000)]
    rows += [bar("UP", i, c) for i, c in enumerate([1, 1, 2])] + [bar("ZERO", 0, 0)]
    got = {r.symbol: tuple(r)[1:] for r in max_drawdown(spark.createDataFrame(rows, BARS)).collect()}
    assert got == {
        "REAL": (Decimal("-0.500000"), day(1), day(2), day(4)),
        "SPLIT": (Decimal("-0.100000"), day(1), day(2), None),
        "UP": (Decimal("0.000000"), None, None, None),
    }


def test_market_beta_matches_a_least_squares_line(spark):
    rng = np.random.default_rng(4)
    series = {s: np.round(50 + rng.normal(size=30).cumsum(), 2) for s in "ABC"}
    rows = [bar(s, i, c) for s, closes in series.items() for i, c in enumerate(closes) if (s, i) != ("B", 12)]
    rows += [bar("FLAT", i, 5) for i in range(3)] + [bar("ONE", i, 5) for i in range(2)]
    returns: dict[int, dict[str, float]] = {i: {} for i in range(30)}
    for s, closes in [*series.items(), ("FLAT", [5] * 3), ("ONE", [5] * 2)]:
        for i in range(1, len(closes)):
            if s != "B" or i not in (12, 13):  # the return across the missing day spans two days
                returns[i][s] = closes[i] / closes[i - 1] - 1
    market = {i: float(np.mean(list(r.values()))) for i, r in returns.items() if r}
    got = {r.symbol: r for r in market_beta(spark.createDataFrame(rows, BARS)).collect()}
    assert set(got) == {"A", "B", "C", "FLAT"} and (got["FLAT"].returns, got["FLAT"].correlation) == (2, None)
    for s in "ABC":
        days = [i for i in returns if s in returns[i]]
        x, y = [market[i] for i in days], [returns[i][s] for i in days]
        assert got[s].returns == len(days)
        assert (got[s].beta, got[s].correlation) == pytest.approx((np.polyfit(x, y, 1)[0], np.corrcoef(x, y)[0, 1]))


def sightings(spark, landed, stored):
    landing = [(i, "X", day(n), *[Decimal(c)] * 4, 5, at) for i, n, c, at in landed]
    held = [("X", day(n), *[Decimal(c)] * 4, 5, at) for n, c, at in stored]
    return (
        spark.createDataFrame(landing, f"fetch_id long, {BARS}, fetched_at timestamp_ntz"),
        spark.createDataFrame(held, f"{BARS}, ingested_at timestamp_ntz"),
    )


def test_a_value_that_returns_is_a_new_version_and_days_see_only_their_past(spark):
    at = [dt.datetime(2026, 9, 10 + i, 18) for i in range(5)]
    landed, stored = sightings(
        spark, [(1, 0, "2", at[1]), (1, 0, "2", at[1]), (2, 0, "2", at[2]), (3, 0, "1", at[3]), (4, 1, "3", at[4])], [(0, "1", at[0]), (0, "9", at[1])]
    )
    versions = bar_versions(landed, stored)
    got = sorted((r.date, r.valid_from, r.valid_to, int(r.close), r.sightings) for r in versions.collect())
    assert got == [(day(0), at[0], at[1], 1, 1), (day(0), at[1], at[3], 2, 2), (day(0), at[3], None, 1, 1), (day(1), at[4], None, 3, 1)]
    known = sorted((r.known_on.day, r.date, int(r.close), r.daily_return) for r in metrics_as_known(landed, versions).collect())
    assert known == [(11, day(0), 2, None), (12, day(0), 2, None), (13, day(0), 1, None), (14, day(1), 3, Decimal("2.000000"))]


def test_known_metrics_need_only_the_bars_that_the_latest_row_looks_at(spark, monkeypatch):
    at = [dt.datetime(2026, 9, 10 + i, 18) for i in range(4)]
    # Old bars, a gap and a correction arrive later than newer bars.
    late = [(1, 300, "7", at[0]), (2, 0, "2", at[1]), (2, 270, "5", at[1]), (3, 301, "8", at[2]), (3, 290, "4", at[2]), (4, 280, "6", at[3])]
    landed, stored = sightings(spark, late, [(n, str(3 + n % 5), at[0]) for n in range(1, 300) if n not in range(265, 275)])
    history, asked = bar_versions(landed, stored), []
    monkeypatch.setattr(versions, "metric_rows", lambda bars: asked.append(bars.count()) or metric_rows(bars))
    got = {r.known_on: r for r in metrics_as_known(landed, history).collect()}
    assert len(got) == 4 and asked[0] <= 4 * 62
    for moment in at:
        known = history.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
        latest = compute_metrics(known).orderBy(F.desc("date")).first()
        assert [got[moment.date()][c] for c in METRIC_COLUMNS] == [latest[c] for c in METRIC_COLUMNS]


def test_clean_history_takes_the_best_source_of_each_day(spark):
    noon, night = dt.datetime(2026, 9, 8, 12), dt.datetime(2026, 9, 20, 12)
    landed = spark.createDataFrame(
        [(1, *bar("AB", 0, 10), night), (2, *bar("AB", 1, 11), noon), (3, *bar("ab ", 0, 12), night)], f"fetch_id long, {BARS}, fetched_at timestamp_ntz"
    )
    stored = spark.createDataFrame([bar("AB ", 0, 13), bar("AB", 2, 14)], BARS)
    bulk = [(7, *bar("AB", 1, 15), None), (5, *bar("AB", 1, 16), None), (6, *bar("AB", 2, 17), None), (8, *[None] * 7, "missing"), (9, *bar("AB", 3, 7, 2000), None)]
    got = clean_history(landed, stored, spark.createDataFrame(bulk, f"row_id long, {BARS}, reason string")).orderBy("date").collect()
    assert [(r.symbol, int(r.close), r.source) for r in got] == [("AB", 10, "complete"), ("AB", 16, "bulk"), ("AB", 14, "stored"), ("AB", 7, "bulk")]
    kept = spark.createDataFrame([bar("AB", 0, 10), bar("AB", 1, 16), bar("AB", 2, 14), bar("AB", 3, 7, 2000)], BARS)
    expected = split_adjusted_metrics(kept).orderBy("date").collect()
    assert [(r.adjusted_close, r.ma_7, r.daily_return) for r in got] == [(r.close, r.ma_7, r.daily_return) for r in expected]
    assert [int(r.adjusted_close) for r in got] == [5, 8, 7, 7]

"""Pages, histories and universe queries."""

from __future__ import annotations

import datetime as dt

import pytest

from barsmith.operators import pages
from barsmith.sources import tables


def test_page_arguments_are_checked(spark, sf0001):
    bars = tables.read_bars(spark, sf0001)
    for limit, offset in [(501, 0), (-1, 0), (10, -1)]:
        with pytest.raises(ValueError):
            pages.raw_prices(bars, "ZQVX", limit=limit, offset=offset)


def test_pages_concatenate_to_the_range(spark, sf001):
    bars = tables.read_bars(spark, sf001)
    start, end = dt.date(2026, 3, 2), dt.date(2026, 8, 31)
    full = pages.raw_prices(bars, "zqvx", start, end, limit=500).collect()
    stitched = []
    for offset in range(0, len(full) + 20, 20):
        stitched += pages.raw_prices(bars, "zqvx", start, end, limit=20, offset=offset).collect()
    assert stitched == full
    assert [r.date for r in full] == sorted((r.date for r in full), reverse=True)
    assert all(start <= r.date <= end for r in full)


def test_empty_pages_and_required_rows(spark, sf0001):
    bars = tables.read_bars(spark, sf0001)
    assert pages.raw_prices(bars, "NO SUCH").count() == 0
    assert pages.raw_prices(bars, "zqvx", limit=0).count() == 0
    with pytest.raises(LookupError):
        pages.raw_prices(bars, "NO SUCH", require_rows=True)


def test_symbol_is_upper_cased_not_trimmed(spark, sf001):
    bars = tables.read_bars(spark, sf001)
    assert pages.read_history(bars, "zqvx").count() == pages.read_history(bars, "ZQVX").count() > 0
    assert pages.read_history(bars, " zqvx").count() == 0


def test_per_symbol_page_equals_single_symbol_page(spark, sf001):
    metrics = tables.read_metrics(spark, sf001)
    per_symbol = pages.metrics_page_per_symbol(metrics, limit=20, offset=5).where("symbol = 'ZQVX'")
    single = pages.price_metrics(metrics, "ZQVX", limit=20, offset=5)
    assert [r.date for r in per_symbol.orderBy("date").collect()] == sorted(r.date for r in single.collect())


def test_trailing_history_keeps_latest(spark, sf001):
    bars = tables.read_bars(spark, sf001)
    got = pages.trailing_history(bars, 3).where("symbol = 'ZQVX'").collect()
    latest = sorted((r.date for r in bars.where("symbol = 'ZQVX'").collect()), reverse=True)[:3]
    assert sorted(r.date for r in got) == sorted(latest)
    assert pages.trailing_history(bars, "full").count() == bars.count()


def test_bar_anomalies_lists_every_problem(spark):
    from decimal import Decimal as D

    from barsmith.operators.reports import bar_anomalies
    from barsmith.schemas import BARS

    ts = dt.datetime(2026, 1, 1)
    rows = [
        (1, "A", dt.date(2026, 1, 2), D("10"), D("12"), D("9"), D("11"), 5, ts),
        (2, "B", dt.date(2026, 1, 2), D("13"), D("9"), D("12"), D("0"), 5, ts),
        (3, "C", dt.date(2026, 1, 2), D("8"), D("12"), D("9"), D("11"), 5, ts),
    ]
    got = {r.symbol: r.problems for r in bar_anomalies(spark.createDataFrame(rows, BARS)).collect()}
    assert got == {
        "B": ["low_above_high", "open_outside", "close_outside", "non_positive"],
        "C": ["open_outside"],
    }

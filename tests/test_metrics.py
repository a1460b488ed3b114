"""Metric values against independently derived expectations."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from barsmith.operators.metrics import compute_metrics, metric_frame
from barsmith.schemas import BARS

# A made-up series that rises and falls within a few percent.
CLOSES = [f"{40 + i * i * 7 % 23 / 4:.2f}" for i in range(30)]


def rounded(value: Decimal | float, places: str) -> str:
    return str(Decimal(value).quantize(Decimal(places), ROUND_HALF_UP))


def expected_metrics(closes: list[str]) -> list[tuple]:
    """ma_7, ma_21, ma_50, volatility_21, daily_return and cumulative_return, by their definitions."""
    prices, out = [Decimal(c) for c in closes], []
    returns = [float(b / a - 1) for a, b in zip(prices, prices[1:])]
    for i, price in enumerate(prices):
        means = [rounded(sum(prices[max(0, i - n + 1) : i + 1]) / min(n, i + 1), "0.0001") for n in (7, 21, 50)]
        recent = returns[max(0, i - 21) : i]
        spread = rounded(statistics.stdev(recent) * math.sqrt(252), "0.000001") if len(recent) > 1 else None
        changes = [rounded(price / base - 1, "0.000001") for base in (prices[i - 1], prices[0])] if i else [None, None]
        out.append((*means, spread, *changes))
    return out


GOLDEN = expected_metrics(CLOSES)


def weekdays(start: dt.date, n: int) -> list[dt.date]:
    out, d = [], start
    while len(out) < n:
        if d.weekday() < 5:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


def bars_frame(spark, symbol: str, closes: list[str], start=dt.date(2025, 3, 3)):
    rows = [
        (i, symbol, d, Decimal(c), Decimal(c) + Decimal("0.45"), Decimal(c) - Decimal("0.7"), Decimal(c), 1_200, dt.datetime(2025, 9, 1))
        for i, (d, c) in enumerate(zip(weekdays(start, len(closes)), closes))
    ]
    return spark.createDataFrame(rows, BARS)


def as_str(v):
    return None if v is None else f"{v}"


def test_golden_series(spark):
    out = compute_metrics(bars_frame(spark, "AAPL", CLOSES)).orderBy("date").collect()
    assert [r.close for r in out] == [Decimal(c).quantize(Decimal("0.0001")) for c in CLOSES]
    got = [
        (as_str(r.ma_7), as_str(r.ma_21), as_str(r.ma_50), as_str(r.volatility_21), as_str(r.daily_return), as_str(r.cumulative_return))
        for r in out
    ]
    assert got == GOLDEN


def test_columns_types_and_row_count(spark):
    df = compute_metrics(bars_frame(spark, "AAPL", CLOSES))
    assert df.columns == [
        "symbol", "date", "close", "ma_7", "ma_21", "ma_50",
        "volatility_21", "daily_return", "cumulative_return",
    ]
    types = dict(df.dtypes)
    assert types["ma_7"] == "decimal(12,4)" and types["volatility_21"] == "decimal(12,6)"
    assert df.count() == len(CLOSES)


def test_input_order_and_other_symbols_do_not_matter(spark):
    base = bars_frame(spark, "AAPL", CLOSES)
    shuffled_rows = base.collect()
    random.Random(7).shuffle(shuffled_rows)
    other = bars_frame(spark, "MSFT", list(reversed(CLOSES)))
    mixed = spark.createDataFrame(shuffled_rows, BARS).unionByName(other)
    alone = compute_metrics(base).collect()
    together = compute_metrics(mixed).where(F.col("symbol") == "AAPL").collect()
    assert sorted(alone) == sorted(together)


@pytest.mark.parametrize(
    "closes, daily, cumulative, vol",
    [
        (["10"], [None], [None], [None]),
        (["5", "5", "5"], [None, "0", "0"], [None, "0", "0"], [None, None, "0"]),
        # A zero close: the return after it is undefined and the series goes on.
        (
            ["10", "0", "5", "10"],
            [None, "-1.000000", None, "1.000000"],
            [None, "-1.000000", "-0.500000", "0"],
            [None, None, None, "22.449944"],
        ),
    ],
)
def test_edge_series(spark, closes, daily, cumulative, vol):
    out = compute_metrics(bars_frame(spark, "EDGE", closes)).orderBy("date").collect()

    def dec(values):
        return [None if v is None else Decimal(v) for v in values]

    assert [r.daily_return for r in out] == dec(daily)
    assert [r.cumulative_return for r in out] == dec(cumulative)
    assert [r.volatility_21 for r in out] == dec(vol)


def test_zero_first_close_leaves_cumulative_null(spark):
    out = compute_metrics(bars_frame(spark, "ZERO", ["0", "1", "2"])).orderBy("date").collect()
    assert [r.cumulative_return for r in out] == [None, None, None]


def test_unstorable_value_drops_the_symbol_only(spark):
    # A jump from a sub-cent close makes a return of about a million: not storable.
    bad = bars_frame(spark, "PENNY", ["0.0001", "123.0000"])
    good = bars_frame(spark, "FINE", ["10", "11"])
    out = compute_metrics(bad.unionByName(good))
    assert {r.symbol for r in out.collect()} == {"FINE"}


def test_volatility_is_not_negative_and_windows_count_rows(spark):
    # Calendar gaps must not matter: windows count bars.
    gappy = bars_frame(spark, "GAP", CLOSES[:10]).unionByName(
        bars_frame(spark, "GAP", CLOSES[10:], start=dt.date(2025, 8, 4))
    )
    out = compute_metrics(gappy).orderBy("date").collect()
    assert [as_str(r.ma_7) for r in out] == [g[0] for g in GOLDEN]
    assert all(r.volatility_21 is None or r.volatility_21 >= 0 for r in out)


def test_raw_return_is_unrounded(spark):
    out = metric_frame(bars_frame(spark, "AAPL", CLOSES)).orderBy("date").collect()
    assert out[1].raw_return == pytest.approx(float(CLOSES[1]) / float(CLOSES[0]) - 1, rel=1e-12)

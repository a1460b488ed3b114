"""Unadjusted splits: which bars count, and metrics over adjusted closes."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from barsmith.operators.metrics import compute_metrics
from barsmith.operators.splits import split_adjusted_metrics, split_candidates

SCHEMA = "symbol string, date date, open decimal(12,4), high decimal(12,4), low decimal(12,4), close decimal(12,4), volume bigint"


def frame(spark, series: dict[str, list[tuple[str, int]]]):
    rows = [
        (symbol, dt.date(2025, 3, 3) + dt.timedelta(days=i), *[Decimal(close)] * 4, volume)
        for symbol, bars in series.items()
        for i, (close, volume) in enumerate(bars)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_bounds_are_inclusive_and_exact(spark):
    bars = frame(spark, {
        "LOWEST": [("100", 1000), ("45", 1200)],
        "BELOW": [("100", 1000), ("44.9999", 1200)],
        "BUSIEST": [("90", 10), ("30", 42)],
        "BUSIER": [("90", 10), ("30", 43)],
        "IDLE": [("80", 0), ("20", 0)],
        "HUGE": [("80", 2**61), ("20", 2**63 - 1)],
    })
    assert {(r.symbol, r.factor) for r in split_candidates(bars).collect()} == {("LOWEST", 2), ("BUSIEST", 3), ("HUGE", 4)}


def test_adjusted_metrics_match_exact_fractions(spark):
    series = [("90.01", 100), ("91", 100), ("30.5", 300), ("31", 310), ("15.25", 620), ("15.3", 600)]
    got = sorted(split_adjusted_metrics(frame(spark, {"S": series})).collect())
    divisors = [6, 6, 2, 2, 1, 1]
    exact = [Fraction(close) / d for (close, _), d in zip(series, divisors, strict=True)]

    def rounded(value: Fraction, places: str) -> Decimal:
        return (Decimal(value.numerator) / Decimal(value.denominator)).quantize(Decimal(places), ROUND_HALF_UP)

    for i, row in enumerate(got):
        assert row.close == rounded(exact[i], "0.0001")
        assert row.ma_7 == rounded(sum(exact[: i + 1]) / (i + 1), "0.0001")
        assert row.daily_return == (rounded(exact[i] / exact[i - 1] - 1, "0.000001") if i else None)
    assert got[-1].close == Decimal("15.3")


def test_symbols_without_splits_keep_their_metrics(spark):
    bars = frame(spark, {"PLAIN": [(f"{50 + i % 7}.{i % 10}005", 100 + i) for i in range(60)]})
    assert sorted(split_adjusted_metrics(bars).collect()) == sorted(compute_metrics(bars).collect())

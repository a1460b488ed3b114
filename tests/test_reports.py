"""Reports checked against brute force, exact round trips, and their physical plans."""

from __future__ import annotations

import json
import math

from pyspark.sql import functions as F

from barsmith import jobs
from barsmith.operators.metrics import metric_frame
from barsmith.operators.reports import metric_records, return_quantiles_approx
from barsmith.sources import tables
from barsmith.schemas import METRIC_COLUMNS


def test_json_records_round_trip(spark, odd):
    metrics = tables.read_metrics(spark, odd)
    stored = {(r.symbol, r.date): r for r in metrics.collect()}
    records = metric_records(metrics).collect()
    assert len(records) == len(stored)
    for r in records:
        parsed = json.loads(r.record)
        assert list(parsed) == METRIC_COLUMNS
        row = stored[(r.symbol, r.date)]
        assert parsed["date"] == row.date.isoformat() and parsed["symbol"] == row.symbol
        for c in METRIC_COLUMNS[2:]:
            v = getattr(row, c)
            assert (parsed[c] is None) if v is None else float(parsed[c]) == float(v)


def test_json_export_writes_json_lines(spark, sf0001, tmp_path):
    out = str(tmp_path / "records")
    df = jobs.export_metrics_json(spark, sf0001, out)
    lines = [json.loads(x.value) for x in spark.read.text(out).collect()]
    assert len(lines) == df.count() == tables.read_metrics(spark, sf0001).count()


def test_quantiles_within_rank_tolerance(spark, sf001):
    bars = tables.read_bars(spark, sf001)
    approx = {r.symbol: r for r in return_quantiles_approx(bars).collect()}
    raw = metric_frame(bars).where(F.col("raw_return").isNotNull()).select("symbol", "raw_return").collect()
    by_symbol: dict[str, list[float]] = {}
    for r in raw:
        by_symbol.setdefault(r.symbol, []).append(r.raw_return)
    assert set(approx) == set(by_symbol)
    for symbol, values in by_symbol.items():
        values.sort()
        n = len(values)
        assert approx[symbol].n_returns == n
        slack = max(1, math.ceil(0.01 * n))
        for q, col in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            target = math.ceil(q * n)
            got = getattr(approx[symbol], col)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack, (symbol, col)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_metrics_plan_has_one_exchange_and_no_python(spark, sf001):
    plan = plan_text(jobs.compute_metrics(spark, sf001))
    assert plan.count("Exchange hashpartitioning(symbol") == 1
    assert "Exchange" not in plan.replace("Exchange hashpartitioning(symbol", "")
    assert "Python" not in plan and "ArrowEval" not in plan


def test_page_filters_reach_the_scan(spark, sf001):
    plan = plan_text(jobs.raw_prices(spark, sf001))
    assert "PushedFilters: [IsNotNull(symbol), IsNotNull(date), EqualTo(symbol,ZQVX)" in plan
    assert "TakeOrderedAndProject" in plan


def test_payload_parse_runs_in_the_jvm(spark, sf001):
    plan = plan_text(jobs.parse_daily_bars(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan

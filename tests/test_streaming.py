"""Streaming loads: batch sizes, restarts and re-delivered files change nothing."""

from __future__ import annotations

import shutil
import os
import datetime as dt

import pytest
from pyspark.sql import functions as F

from barsmith import jobs
from barsmith.operators.payloads import classify_payloads
from barsmith.plans import loads
from barsmith.plans.scratch import new_folder
from barsmith.plans.store import Store
from barsmith.schemas import METRIC_COLUMNS
from barsmith.sources import tables
from barsmith.streaming import incremental

RUN = dt.datetime(2027, 1, 4, 18, 0, 0)


@pytest.fixture(scope="module")
def landing(spark, sf0001, tmp_path_factory):
    """The landed responses split into one file per landing week, written in landing order."""
    folder = str(tmp_path_factory.mktemp("landing"))
    payloads = tables.read_payloads(spark, sf0001).withColumn("week", F.date_trunc("week", "landed_at"))
    weeks = [r.week for r in payloads.select("week").distinct().orderBy("week").collect()]
    for i, week in enumerate(weeks):
        part = payloads.where(F.col("week") == F.lit(week)).drop("week")
        part.coalesce(1).write.parquet(f"{folder}/w{i:03d}")
        (name,) = [f for f in os.listdir(f"{folder}/w{i:03d}") if f.endswith(".parquet")]
        shutil.copy(f"{folder}/w{i:03d}/{name}", f"{folder}/landed-{i:03d}.parquet")
        shutil.rmtree(f"{folder}/w{i:03d}")
    return folder


def fresh_store(spark, folder):
    return Store(spark, new_folder(spark, "stream-test"), buckets=2).load(
        tables.read_bars(spark, folder), tables.read_metrics(spark, folder)
    )


def metric_values(store):
    return sorted(store.metrics().select(*METRIC_COLUMNS).collect())


def test_stream_equals_one_load_and_survives_restart_and_redelivery(spark, sf0001, landing):
    wl = tables.read_watchlist(spark, sf0001)
    one_shot = fresh_store(spark, sf0001)
    loads.daily_refresh(one_shot, tables.read_payloads(spark, sf0001), wl, RUN)

    streamed = fresh_store(spark, sf0001)
    ckpt = new_folder(spark, "stream-test-ckpt")
    incremental.incremental_refresh_stream(
        spark, streamed, landing, wl, ckpt, glob="landed-*.parquet", max_files_per_trigger=2
    )
    assert metric_values(streamed) == metric_values(one_shot)
    bars = sorted(streamed.bars().select("symbol", "date", "close").collect())
    assert bars == sorted(one_shot.bars().select("symbol", "date", "close").collect())

    # A restart with nothing new, then a re-delivered file: values stay the same.
    incremental.incremental_refresh_stream(spark, streamed, landing, wl, ckpt, glob="landed-*.parquet")
    shutil.copy(f"{landing}/landed-000.parquet", f"{landing}/landed-999.parquet")
    try:
        incremental.incremental_refresh_stream(spark, streamed, landing, wl, ckpt, glob="landed-*.parquet")
        assert metric_values(streamed) == metric_values(one_shot)
        assert sorted(streamed.bars().select("symbol", "date", "close").collect()) == bars
    finally:
        os.remove(f"{landing}/landed-999.parquet")


def test_status_counts_count_each_response_once(spark, sf0001, landing):
    out = new_folder(spark, "status-test")
    ckpt = new_folder(spark, "status-test-ckpt")
    incremental.stream_status_counts(spark, landing, out, ckpt, glob="landed-*.parquet", max_files_per_trigger=3)
    shutil.copy(f"{landing}/landed-001.parquet", f"{landing}/landed-998.parquet")
    try:
        incremental.stream_status_counts(spark, landing, out, ckpt, glob="landed-*.parquet")
    finally:
        os.remove(f"{landing}/landed-998.parquet")
    got = sorted(spark.read.parquet(out).collect())
    expected = sorted(
        classify_payloads(tables.read_payloads(spark, sf0001))
        .groupBy("symbol", "status").agg(F.count(F.lit(1)).alias("payloads")).collect()
    )
    assert got == expected


def test_landing_kept_as_a_folder_is_streamed_whole_in_any_order(spark, sf0001, tmp_path):
    """Three part files, the oldest responses delivered last, as one table folder."""
    payloads = tables.read_payloads(spark, sf0001)
    newest_first = payloads.orderBy(F.desc("landed_at")).repartitionByRange(3, F.desc("landed_at"))
    newest_first.write.parquet(f"{tmp_path}/price_payloads.parquet")
    for name in ("daily_prices", "price_metrics", "watchlist"):
        shutil.copy(f"{sf0001}/{name}.parquet", tmp_path)
    folder = str(tmp_path)
    assert sorted(jobs.stream_status_counts(spark, folder).collect()) == sorted(jobs.stream_status_counts(spark, sf0001).collect())
    assert jobs.stream_new_bars(spark, folder).select("symbol", "date").exceptAll(
        jobs.insert_new_bars(spark, sf0001).select("symbol", "date")
    ).isEmpty()
    assert jobs.stream_new_bars(spark, folder).count() == jobs.insert_new_bars(spark, sf0001).count() > 0

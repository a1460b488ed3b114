"""The store: creation, appends, upserts and the load laws."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

import pytest

from barsmith.operators.bars import conform_bars
from barsmith.operators.merge import upsert_metrics
from barsmith.operators.metrics import compute_metrics
from barsmith.plans import loads
from barsmith.plans.scratch import new_folder
from barsmith.plans.store import Store
from barsmith.schemas import BAR_COLUMNS, BARS, BULK_BARS, LANDING, METRIC_COLUMNS, METRICS
from barsmith.sources import tables

RUN1 = dt.datetime(2027, 1, 4, 18, 0, 0)
RUN2 = dt.datetime(2027, 1, 5, 18, 0, 0)


def store_from(spark, folder, buckets=4):
    return Store(spark, new_folder(spark, "test-store"), buckets=buckets).load(
        tables.read_bars(spark, folder), tables.read_metrics(spark, folder)
    )


def test_create_is_safe_to_repeat(spark, sf0001):
    store = store_from(spark, sf0001)
    before = store.bars().count()
    store.create().create()
    assert store.bars().count() == before > 0


def test_rerun_changes_only_calculated_at(spark, sf0001):
    store = store_from(spark, sf0001)
    payloads, wl = tables.read_payloads(spark, sf0001), tables.read_watchlist(spark, sf0001)
    first = loads.daily_refresh(store, payloads, wl, RUN1)
    bars1 = sorted(store.bars().select("symbol", "date", "close", "ingested_at").collect())
    metrics1 = sorted(store.metrics().select(*METRIC_COLUMNS).collect())
    assert first.new_bars.count() > 0
    second = loads.daily_refresh(store, payloads, wl, RUN2)
    assert second.new_bars.count() == 0
    assert sorted(store.bars().select("symbol", "date", "close", "ingested_at").collect()) == bars1
    assert sorted(store.metrics().select(*METRIC_COLUMNS).collect()) == metrics1
    stamps = {r.calculated_at for r in store.metrics().join(second.run_symbols, "symbol", "left_semi").collect()}
    assert stamps == {RUN2}
    ids = store.bars().select("id")
    assert ids.distinct().count() == ids.count()
    ids = store.metrics().select("id")
    assert ids.distinct().count() == ids.count()


def test_new_bars_get_run_time_and_old_keep_theirs(spark, sf0001):
    store = store_from(spark, sf0001)
    before = {(r.symbol, r.date): r.ingested_at for r in store.bars().collect()}
    loads.ingest_bars(store, tables.read_payloads(spark, sf0001), None, RUN1)
    after = {(r.symbol, r.date): r.ingested_at for r in store.bars().collect()}
    assert all(after[k] == v for k, v in before.items())
    assert {v for k, v in after.items() if k not in before} == {RUN1}


def test_upsert_replaces_nulls_and_keeps_other_rows(spark):
    old = spark.createDataFrame(
        [("A", dt.date(2024, 1, 1), Decimal("1"), Decimal("1"), Decimal("1"), Decimal("1"), Decimal("0.5"), Decimal("0.1"), Decimal("0.1")),
         ("B", dt.date(2024, 1, 1), Decimal("2"), None, None, None, None, None, None)],
        "symbol string, date date, close decimal(12,4), ma_7 decimal(12,4), ma_21 decimal(12,4), ma_50 decimal(12,4), "
        "volatility_21 decimal(12,6), daily_return decimal(12,6), cumulative_return decimal(12,6)",
    )
    new = old.where("symbol = 'A'").select(
        "symbol", "date", "close", "ma_7", "ma_21", "ma_50",
        F.lit(None).cast("decimal(12,6)").alias("volatility_21"), "daily_return", "cumulative_return",
    )
    merged = {r.symbol: r for r in upsert_metrics(old, new).collect()}
    assert merged["A"].volatility_21 is None and merged["B"].close == Decimal("2.0000")
    twice = upsert_metrics(upsert_metrics(old, new), new).collect()
    assert sorted(twice) == sorted(merged.values())


def test_store_upsert_touches_only_its_symbols(spark, sf0001):
    store = store_from(spark, sf0001, buckets=3)
    before = {(r.symbol, r.date): r for r in store.metrics().collect()}
    one = store.bars().where("symbol = 'ZQVX'")
    result = store.upsert_metrics(compute_metrics(one), store.buckets_of(one), RUN1)
    after = {(r.symbol, r.date): r for r in store.metrics().collect()}
    assert result.rows_written == one.count()
    for key, row in before.items():
        if key[0] != "ZQVX":
            assert after[key] == row
    assert all(after[k].calculated_at == RUN1 for k in after if k[0] == "ZQVX")
    assert store.metrics_of("ZQVX").count() >= one.count()


def test_rebuild_equals_compute(spark, sf0001):
    store = store_from(spark, sf0001)
    n = loads.rebuild_all_metrics(store, RUN1)
    expected = sorted(compute_metrics(tables.read_bars(spark, sf0001)).collect())
    assert sorted(store.metrics().select(*METRIC_COLUMNS).collect()) == expected
    assert n == len(expected)


def test_replay_by_landing_day_equals_one_load(spark, sf0001):
    from compare import diff_rows, duck_rows

    payloads, wl = tables.read_payloads(spark, sf0001), tables.read_watchlist(spark, sf0001)
    replayed = store_from(spark, sf0001, buckets=1)
    per_day = loads.replay_landing_days(replayed, payloads, wl, RUN1).collect()
    assert not diff_rows(per_day, duck_rows(loads.REPLAY_LANDING_DAYS_SQL, sf0001))
    once = store_from(spark, sf0001, buckets=1)
    loads.daily_refresh(once, payloads, wl, RUN1)
    assert sorted(replayed.metrics().select(*METRIC_COLUMNS).collect()) == sorted(
        once.metrics().select(*METRIC_COLUMNS).collect()
    )
    assert sorted(replayed.bars().select("symbol", "date", "close").collect()) == sorted(
        once.bars().select("symbol", "date", "close").collect()
    )


def landed(spark, responses):
    """Landing rows of made-up vendor responses, each a landing day, a symbol and closes by date."""
    rows = []
    for i, (day, symbol, closes) in enumerate(responses):
        entry = lambda c: {"1. open": c, "2. high": c, "3. low": c, "4. close": c, "5. volume": "1"}
        body = json.dumps({"Time Series (Daily)": {str(d): entry(c) for d, c in closes.items()}})
        at = dt.datetime(2026, 10, day, 12)
        rows.append((i, symbol, "compact", at, at, body))
    return spark.createDataFrame(rows, LANDING)


def test_replay_leaves_what_each_day_leaves_and_stages_each_row_once(spark, monkeypatch):
    first = dt.date(2026, 1, 1)
    on = lambda *days: {first + dt.timedelta(d): str(10 + d % 7) for d in days}
    stored = [(i, "AA", d, *[Decimal(c)] * 4, 1, RUN1) for i, (d, c) in enumerate(on(*range(10, 150), *range(160, 200)).items())]
    odd = {n: first + dt.timedelta(n) for n in range(4)}
    responses = [
        (1, "AA", on(198, 199)), (2, "AA", on(199, 200)), (3, "AA", on(155, 201)), (4, "AA", on(5, 202)), (5, "AA", on(202)),
        # A return too large for its column, until the bars around it arrive.
        (1, "BB", {odd[1]: "1"}), (2, "BB", {odd[1]: "0.0001", odd[3]: "2000000"}), (3, "BB", {odd[0]: "100", odd[2]: "1000"}), (4, "BB", {}),
    ]
    payloads = landed(spark, responses)
    stores = [Store(spark, new_folder(spark, "days"), buckets=1).load(spark.createDataFrame(stored, BARS), spark.createDataFrame([], METRICS)) for _ in range(2)]
    content = lambda store: sorted(store.metrics().select(*METRIC_COLUMNS, "calculated_at").collect())
    staged, states, put, write = {}, [], Store.put_metrics, loads.written

    def put_and_look(store, rows):
        put(store, rows)
        states.append(content(store))

    def write_and_count(df, name, *folders, **options):
        out = write(df, name, *folders, **options)
        staged[name] = out.count()
        return out

    monkeypatch.setattr(Store, "put_metrics", put_and_look)
    monkeypatch.setattr(loads, "written", write_and_count)
    loads.replay_landing_days(stores[0], payloads, None, RUN1)
    monkeypatch.undo()
    expected = []
    for day in range(1, 6):
        loads.daily_refresh(stores[1], payloads.where(F.dayofmonth("landed_at") == day), None, RUN1)
        expected.append(content(stores[1]))
    assert states == expected
    # The history, once more from its new first bar on, 46 rows after the filled gap, and the other new bars.
    assert staged["replay-metrics"] < 2.5 * len(stored)


@pytest.fixture
def small_partitions(spark):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    yield
    spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")


def many_keys(spark):
    key = F.concat(F.lit("S"), F.col("id") % 500).alias("symbol"), F.date_add(F.lit("2000-01-01").cast("date"), (F.col("id") / 500).cast("int")).alias("date")
    return spark.range(0, 200_000, 1, 8).select(*key)


def rows_per_file(rows):
    return [f["count"] for f in rows.groupBy(F.input_file_name()).count().collect()]


def test_a_bucket_is_written_by_several_tasks(spark, small_partitions):
    prices = [F.rand(i).cast("decimal(12,4)").alias(c) for i, c in enumerate(BAR_COLUMNS[2:6])]
    store = Store(spark, new_folder(spark, "split"), buckets=1).create()
    store.append_bars(many_keys(spark).select("*", *prices, F.lit(1).cast("bigint").alias("volume")), RUN1)
    files = rows_per_file(store.bars())
    assert sum(files) == 200_000 and max(files) < 100_000
    assert store.bars().select("id").distinct().count() == 200_000


def test_an_upserted_bucket_is_sorted_by_several_tasks(spark, small_partitions, monkeypatch):
    values = [F.rand(i).cast(METRICS[c].dataType).alias(c) for i, c in enumerate(METRIC_COLUMNS[2:])]
    store, files, replace = Store(spark, new_folder(spark, "split"), buckets=1).create(), [], Store._replace_buckets
    monkeypatch.setattr(Store, "_replace_buckets", lambda store, rows: files.extend(rows_per_file(rows)) or replace(store, rows))
    assert store.upsert_metrics(many_keys(spark).select("*", *values), [0], RUN1).rows_written == 200_000
    assert sum(files) == 200_000 and max(files) < 100_000
    assert store.metrics().select("id").distinct().count() == 200_000


def test_a_write_into_buckets_needs_no_second_sort(spark, capsys):
    store = Store(spark, new_folder(spark, "sorted-once"), buckets=4)
    numbered = store._partitioned(many_keys(spark)).withColumn("id", F.monotonically_increasing_id())
    numbered.sortWithinPartitions("bucket").explain()  # the order in which a write into folders takes its rows
    assert capsys.readouterr().out.count("Sort [") == 1


def test_verdicts_are_written_in_small_files(spark):
    # Made-up empty responses, more for each task than one file may hold.
    now = F.lit(RUN1).alias("fetched_at"), F.lit(RUN1).alias("landed_at")
    rows = spark.range(0, 12_000, 1, 8).select(F.col("id").alias("fetch_id"), F.lit("ABC").alias("symbol"), F.lit("compact").alias("outputsize"), *now, F.lit("{}").alias("body"))
    files = rows_per_file(loads.landed_verdicts(rows.repartition(4)))
    assert sum(files) == 12_000 and max(files) <= loads.RESPONSES_PER_FILE


def test_conform_rounds_and_gives_reasons(spark):
    # Made-up rows from some other source, with text prices and odd values.
    good = ("abc", "2024-01-02", "1.00005", "2", "1", "1.5", "100")
    bad = {
        "missing": good[:2] + (None,) + good[3:],
        "symbol_too_long": ("ABCDEFGHIJK", *good[1:]),
        "bad_date": ("abc", "2024-02-30", *good[2:]),
        "bad_date ": ("abc", "0000-01-02", *good[2:]),
        "bad_price": good[:3] + ("1e2",) + good[4:],
        "price_overflow": good[:2] + ("123456789.5",) + good[3:],
        "bad_volume": good[:6] + ("1.5",),
    }
    rows = spark.createDataFrame([(i, *r) for i, r in enumerate([good, *bad.values()])], BULK_BARS)
    fitted = {r.row_id: r for r in conform_bars(rows).collect()}
    assert (fitted[0].symbol, fitted[0].open, fitted[0].volume, fitted[0].reason) == ("ABC", Decimal("1.0001"), 100, None)
    assert [fitted[i].reason for i in range(1, 8)] == [reason.strip() for reason in bad] and fitted[3].symbol is None


def test_reopened_store_keeps_its_buckets_and_unique_keys(spark, sf0001):
    store = store_from(spark, sf0001, buckets=5)
    with pytest.raises(ValueError):
        Store(spark, store.root, buckets=6)
    again = Store(spark, store.root)
    assert again.buckets == 5
    again.upsert_metrics(compute_metrics(again.bars()), again.buckets_of(again.bars()))
    metrics = again.metrics()
    assert metrics.count() == metrics.select("symbol", "date").distinct().count()


def test_create_store_tables_keeps_the_loaded_rows(spark, sf0001):
    from barsmith import jobs

    got = {r.table: r for r in jobs.create_store_tables(spark, sf0001).collect()}
    assert got["daily_prices"].rows == tables.read_bars(spark, sf0001).count()
    assert got["price_metrics"].rows == tables.read_metrics(spark, sf0001).count()


def test_repeated_load_leaves_side_tables_unchanged(spark, sf0001):
    store = store_from(spark, sf0001)
    payloads = tables.read_payloads(spark, sf0001)
    first = loads.daily_refresh(store, payloads, None, RUN1)
    report_schema = first.report.schema
    before = sorted(r.fetch_id for r in store.quarantine().collect())
    reports = store.read_report("load_reports", report_schema).count()
    loads.daily_refresh(store, payloads, None, RUN1)
    assert sorted(r.fetch_id for r in store.quarantine().collect()) == before
    assert len(before) == len(set(before)) > 0
    assert store.read_report("load_reports", report_schema).count() == reports > 0


def test_bulk_import_reports_and_sets_rows_aside(spark):
    rows = spark.createDataFrame(
        [(1, "abc", "2025-03-03", "1", "1", "1", "1", "5"), (2, "ABC", "2025-03-03", "2", "2", "2", "2", "6"),
         (3, "ABC", "2025-03-04", "x", "1", "1", "1", "5"), (4, "ABC", "2025-03-04", "3", "3", "3", "3", "7")],
        BULK_BARS,
    )
    store = Store(spark, new_folder(spark, "import-store"), buckets=2).create()
    report = loads.import_history(store, rows, RUN1).first()
    assert (report.bars_inserted, report.metric_rows) == (2, 2)
    assert sorted((r.symbol, int(r.close), r.ingested_at) for r in store.bars().collect()) == [("ABC", 1, RUN1), ("ABC", 3, RUN1)]
    refused = store.read_report("bulk_quarantine", "row_id long, reason string").collect()
    assert [(r.row_id, r.reason) for r in refused] == [(3, "bad_price")]
    again = loads.import_history(store, rows, RUN2).first()
    assert (again.bars_inserted, again.metric_rows) == (0, 2)


def test_a_load_reads_only_its_buckets_and_parses_once(spark, sf0001):
    store = store_from(spark, sf0001, buckets=8)
    payloads = tables.read_payloads(spark, sf0001).where("upper(symbol) = 'ZQVX'")
    (own,) = store.buckets_of(payloads.select(F.upper("symbol").alias("symbol")))
    for path in (store.bars_path, store.metrics_path):  # files that no reader can open, in every other bucket
        for bucket in set(range(8)) - {own}:
            spark.createDataFrame([("not Parquet",)], "value string").coalesce(1).write.mode("append").text(f"{path}/bucket={bucket}")
    scanned = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            scanned.add(batch.num_rows)
            yield batch

    result = loads.daily_refresh(store, payloads.mapInArrow(counted, payloads.schema), None, RUN1)
    assert result.metrics_written > 0 and result.report.count() == 1
    assert scanned.value == payloads.count()
    scanned.value = 0
    loads.load_report(payloads.mapInArrow(counted, payloads.schema), tables.read_bars(spark, sf0001)).collect()
    assert scanned.value == payloads.count()


def test_stamp_audit_refreshes_symbols_without_landed_bars(spark, sf0001, monkeypatch):
    from barsmith import jobs

    stores = []
    copy = jobs._store_copy
    monkeypatch.setattr(jobs, "_store_copy", lambda *args: stores.append(copy(*args)) or stores[-1])
    jobs.stamp_audit(spark, sf0001, RUN2)
    (store,) = stores
    computed = compute_metrics(store.bars()).select("symbol").distinct()
    assert {r.calculated_at for r in store.metrics().join(store.bars(), ["symbol", "date"], "left_semi").join(computed, "symbol", "left_semi").collect()} == {RUN2}

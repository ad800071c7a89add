"""Streaming jobs: restart from checkpoint equals one uninterrupted run,
and streaming equals batch."""

from __future__ import annotations

import json
import os

from ticktide import schemas
from ticktide.operators import prices
from ticktide.sources import snapshots
from ticktide.sources.tables import TableStore
from ticktide.streaming import jobs as streams

CATALOG = "id int, name string, highalch int, limit int, members string"


def poll(epoch, entries):
    return {"data": {str(i): {"high": h, "highTime": ht, "low": lo, "lowTime": lt}
                     for i, (h, ht, lo, lt) in entries.items()}}


def land(folder, name, body):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as fh:
        fh.write(body if isinstance(body, str) else json.dumps(body))


def test_tick_stream_restart_equals_batch(spark, scratch):
    landing, ckpt = f"{scratch}/landing", f"{scratch}/ckpt"
    store = TableStore(spark, f"{scratch}/tables")
    catalog = spark.createDataFrame([(1, "Cog", 50, 100, "true")], CATALOG)
    land(landing, "1m_prices_1000.json", poll(1000, {1: (10, 990, 9, 50), 2: (20, 995, 19, 996)}))
    land(landing, "1m_prices_latest.json", poll(0, {1: (10, 990, 9, 980)}))
    streams.run_tick_stream(streams.landed_file_stream(spark, landing), catalog, store, ckpt)
    # Second wave, made up for the test: a repeated tick, a newer one, and a
    # deliberately truncated poll.
    land(landing, "1m_prices_1060.json", poll(1060, {1: (10, 990, 8, 1050), 2: (20, 995, 19, 996)}))
    land(landing, "1m_prices_1070.json", '{"data": {"1": {"high": 5')
    streams.run_tick_stream(streams.landed_file_stream(spark, landing), catalog, store, ckpt)
    got = sorted((r.id, r.price, r.time, r.highorlow, r.name) for r in
                 store.read("ticks_enriched").collect())
    assert got == [(1, 8, 1050, "low", "Cog"), (1, 10, 990, "high", "Cog"),
                   (2, 19, 996, "low", None), (2, 20, 995, "high", None)]
    batch = snapshots.parse_tick_snapshots(snapshots.read_landed_files(spark, landing), True)
    epoch = snapshots.file_epoch("path")
    fresh = batch.where(epoch.isNotNull() & (batch.time > epoch - 900))
    batch_keys = sorted(tuple(r) for r in fresh.select("id", "time", "highorlow")
                        .distinct().collect())
    assert batch_keys == sorted((g[0], g[2], g[3]) for g in got)


def test_ingest_stream_reads_each_file_once(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/raw", f"{scratch}/ckpt"
    land(landing, "1m_prices_1.json", poll(1, {1: (10, 1, 9, 1)}))
    streams.run_tick_ingest_stream(streams.landed_file_stream(spark, landing), out, ckpt)
    land(landing, "1m_prices_2.json", poll(2, {1: (10, 1, 9, 1)}))
    streams.run_tick_ingest_stream(streams.landed_file_stream(spark, landing), out, ckpt)
    streams.run_tick_ingest_stream(streams.landed_file_stream(spark, landing), out, ckpt)
    assert spark.read.parquet(out).count() == 4


def test_archive_source_moves_only_committed_files(spark, scratch):
    landing, archive = f"{scratch}/landing", f"{scratch}/archive"
    for k in range(3):
        land(landing, f"1m_prices_{k}.json", poll(k, {1: (10, k, 9, k)}))
    stream = streams.landed_file_stream(spark, landing, max_files_per_trigger=1,
                                        archive_dir=archive)
    streams.run_tick_ingest_stream(stream, f"{scratch}/raw", f"{scratch}/ckpt")
    archived = [f for _, _, files in os.walk(archive) for f in files if f.endswith(".json")]
    assert spark.read.parquet(f"{scratch}/raw").count() == 6
    assert len(archived) >= 2
    assert len(archived) + len(os.listdir(landing)) == 3


def test_looking_up_many_files_takes_few_tasks(spark, scratch):
    cores = spark.sparkContext.defaultParallelism
    for k in range(4 * cores + 40):
        land(f"{scratch}/landing", f"1m_prices_{k}.json", poll(k, {1: (10, k, 9, k)}))
    query = streams.run_tick_ingest_stream(streams.landed_file_stream(spark, f"{scratch}/landing"),
                                           f"{scratch}/raw", f"{scratch}/ckpt")
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
    tasks = [tracker.getStageInfo(s).numTasks for s in stages]
    assert len(tasks) > 1 and max(tasks) <= 4 * cores


def test_last_price_stream_never_takes_an_older_bar(spark, scratch):
    landing = f"{scratch}/landing"
    catalog = spark.createDataFrame([(1, "Cog", 50, 100, "true")], CATALOG)
    store = TableStore(spark, f"{scratch}/tables")
    bar = lambda h, hour: {"data": {"1": {"avgHighPrice": h, "highPriceVolume": 50,
                                          "avgLowPrice": h - 1, "lowPriceVolume": 50}},
                           "timestamp": hour}
    land(landing, "1h_prices_7300.json", bar(30, 7200))
    streams.run_last_price_stream(streams.landed_file_stream(spark, landing), catalog, store,
                                  f"{scratch}/ckpt")
    land(landing, "1h_prices_9000.json", bar(10, 3600))
    streams.run_last_price_stream(streams.landed_file_stream(spark, landing), catalog, store,
                                  f"{scratch}/ckpt")
    got = [(r.id, r.avg1HourHigh, r.time) for r in store.read("bars_last_enriched").collect()]
    assert got == [(1, 30, 7200)]


def test_hourly_bronze_stream_inserts_only_new_hours(spark, scratch):
    landing = f"{scratch}/landing"
    store = TableStore(spark, f"{scratch}/tables")
    store.create("bars", schemas.BARS)
    store.append(spark.createDataFrame([(5, 1, 20, 1, 20, 3600)],
                                       "id int, avg1HourHigh int, avg1HourHighVolume int, "
                                       "avg1HourLow int, avg1HourLowVolume int, time bigint"),
                 "bars")
    body = lambda hour: {"data": {"1": {"avgHighPrice": 3, "highPriceVolume": 20,
                                        "avgLowPrice": 2, "lowPriceVolume": 20}},
                         "timestamp": hour}
    land(landing, "1h_prices_4000.json", body(3600))
    land(landing, "1h_prices_7300.json", body(7200))
    land(landing, "1h_prices_9000.json", body(7200))
    streams.run_hourly_bronze_stream(streams.landed_file_stream(spark, landing), store,
                                     f"{scratch}/ckpt")
    got = sorted(tuple(r) for r in store.read("bars").collect())
    assert got == [(1, 3, 20, 2, 20, 7200), (5, 1, 20, 1, 20, 3600)]
    assert prices.latest_snapshot(store.read("bars")).count() == 1


def test_late_poll_and_future_trade_survive_a_restart(spark, scratch):
    landing, store = f"{scratch}/landing", TableStore(spark, f"{scratch}/tables")
    run = lambda: streams.run_tick_dedupe_stream(
        streams.landed_file_stream(spark, landing), store, f"{scratch}/ckpt")
    land(landing, "1m_prices_90000.json", poll(90000, {1: (10, 89990, 9, 9_000_000)}))
    run()
    land(landing, "1m_prices_50000.json", poll(50000, {1: (11, 49990, 9, 49980)}))
    run()
    assert sorted(r.time for r in store.read("ticks").collect()) == [49980, 49990, 89990, 9_000_000]


def test_streams_read_every_file_of_a_table(spark, small, scratch):
    from ticktide.plans import streams as runs
    for name in ("tick_snapshots", "item_catalog"):
        (spark.read.parquet(f"{small}/{name}.parquet").repartition(3)
         .write.parquet(f"{scratch}/{name}.parquet"))
    for run in (runs.stream_ingest_ticks, runs.tick_stream_job, runs.stream_enrich_ticks):
        expected = run(spark, small).count()
        assert expected > 0
        assert run(spark, scratch).count() == expected

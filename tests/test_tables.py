"""Versioned tables and merges: replay safety and merge semantics."""

from __future__ import annotations

from ticktide import schemas
from ticktide.operators import prices
from ticktide.plans import jobs
from ticktide.sources.tables import (
    TableStore,
    enforce_contract,
    merge_insert_batch,
    merge_insert_new,
    update_matched,
    value_range,
)

TICK = "id int, price int, time bigint, highorlow string"
BAR = ("id int, avg1HourHigh int, avg1HourHighVolume int, avg1HourLow int, "
       "avg1HourLowVolume int, time bigint")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_insert_new_keeps_stored_rows_and_replays_to_nothing(spark, scratch):
    store = TableStore(spark, scratch)
    store.create("ticks", schemas.TICKS_CLEANSED)
    store.append(spark.createDataFrame([(1, 10, 100, "high")], TICK), "ticks")
    source = spark.createDataFrame(
        [(1, 11, 100, "high"), (2, 5, 100, "low"), (2, 6, 100, "low")], TICK)
    inserted = merge_insert_new(store, "ticks", source, ["id", "time", "highorlow"])
    assert rows(inserted) == [(2, 5, 100, "low"), (2, 6, 100, "low")]
    again = merge_insert_new(store, "ticks", source, ["id", "time", "highorlow"])
    assert again.count() == 0
    assert rows(store.read("ticks")) == [(1, 10, 100, "high"), (2, 5, 100, "low"),
                                         (2, 6, 100, "low")]


def test_insert_batch_never_completes_a_partial_hour(spark, scratch):
    store = TableStore(spark, scratch)
    store.create("bars", schemas.BARS)
    store.append(spark.createDataFrame([(1, 5, 20, 4, 20, 3600)], BAR), "bars")
    source = spark.createDataFrame([(2, 5, 20, 4, 20, 3600), (2, 6, 20, 5, 20, 7200)], BAR)
    merge_insert_batch(store, "bars", source)
    merge_insert_batch(store, "bars", source)
    assert rows(store.read("bars")) == [(1, 5, 20, 4, 20, 3600), (2, 6, 20, 5, 20, 7200)]


def test_update_only_versus_upsert_and_no_older_replacement(spark):
    target = spark.createDataFrame([(1, 5, 20, 4, 20, 7200), (2, 5, 20, 4, 20, 3600)], BAR)
    source = spark.createDataFrame([(1, 9, 20, 8, 20, 3600), (2, 7, 20, 6, 20, 7200),
                                    (3, 1, 20, 1, 20, 7200)], BAR)
    update_only = rows(update_matched(target, source, ["id"], insert_missing=False))
    assert update_only == [(1, 9, 20, 8, 20, 3600), (2, 7, 20, 6, 20, 7200)]
    upsert = rows(update_matched(target, source, ["id"], insert_missing=True, order_col="time"))
    assert upsert == [(1, 5, 20, 4, 20, 7200), (2, 7, 20, 6, 20, 7200), (3, 1, 20, 1, 20, 7200)]


def test_replace_while_reading_same_table(spark, scratch):
    store = TableStore(spark, scratch)
    store.create("ticks", schemas.TICKS_RAW)
    store.append(spark.createDataFrame([(1, 10, 100, "high")] * 3, TICK), "ticks")
    store.replace(store.read("ticks").dropDuplicates(), "ticks")
    assert rows(store.read("ticks")) == [(1, 10, 100, "high")]


def test_contract_splits_rows_and_names_first_failure(spark):
    df = spark.createDataFrame([(1, None, 20, None, 20, 3600), (None, 5, 20, 4, 20, 3600),
                                (3, 5, None, 4, None, 3600)], BAR)
    accepted, rejected = enforce_contract(df, schemas.BARS)
    assert accepted.count() == 1
    assert sorted(r.reason for r in rejected.collect()) == ["avg1HourHighVolume", "id"]


def test_hourly_job_replay_changes_nothing(spark, odd):
    store = jobs.new_store(spark, "replay")
    store.create("bars", schemas.BARS, seeds=[f"{odd}/bars_raw.parquet"])
    from ticktide.plans.inputs import MarketTables
    m = MarketTables(spark, odd)
    first = rows(jobs.run_hourly_ingest(store, m.hour_snapshots, m.catalog, m.recipe_lines))
    tables = {t: store.read(t).count() for t in
              ("bars", "bars_cleansed", "bars_enriched", "recipe_profit")}
    second = rows(jobs.run_hourly_ingest(store, m.hour_snapshots, m.catalog, m.recipe_lines))
    assert first == second
    assert tables == {t: store.read(t).count() for t in tables}
    assert store.read("recipe_profit").count() > 0


def test_tick_job_replay_changes_nothing(spark, odd):
    from ticktide.plans.inputs import MarketTables
    m = MarketTables(spark, odd)
    store = jobs.new_store(spark, "tick-replay")
    store.create("ticks_raw", schemas.TICKS_RAW, seeds=[f"{odd}/ticks_raw.parquet"])
    first = rows(jobs.run_tick_ingest(store, m.tick_snapshots, m.catalog, 1738713600))
    second = rows(jobs.run_tick_ingest(store, m.tick_snapshots, m.catalog, 1738713600))
    assert first == second and first
    assert rows(prices.dedupe_rows(store.read("ticks_raw"))) == rows(store.read("ticks_raw"))


def test_late_older_hour_still_updates_last_price(spark, scratch):
    import json
    from ticktide.sources.tables import TableStore as Store
    catalog = spark.createDataFrame([(1, "Cog", 50, 100, "true"), (2, "Bolt", 5, 10, "false")],
                                    "id int, name string, highalch int, limit int, members string")
    lines = spark.createDataFrame([], "output string, input_qty double, input string, "
                                      "skill string, id_output int, id_input int")
    store = Store(spark, f"{scratch}/tables")
    store.create("bars", schemas.BARS)

    def poll(hour, items):
        # An hourly snapshot made up for the test.
        data = {str(i): {"avgHighPrice": p, "highPriceVolume": 50, "avgLowPrice": p - 1,
                         "lowPriceVolume": 50} for i, p in items.items()}
        return (f"l/1h_prices_{hour + 4000}.json", json.dumps({"data": data, "timestamp": hour}))

    landed = spark.createDataFrame([poll(3600, {1: 10, 2: 20}), poll(10800, {1: 12})],
                                   "path string, body string")
    jobs.run_hourly_ingest(store, landed, catalog, lines)
    late = spark.createDataFrame([poll(7200, {2: 25})], "path string, body string")
    got = {r.id: (r.avg1HourHigh, r.time) for r in
           jobs.run_hourly_ingest(store, late, catalog, lines).collect()}
    assert got == {1: (12, 10800), 2: (25, 7200)}


def test_tick_job_completes_an_interrupted_run(spark, scratch):
    store = TableStore(spark, f"{scratch}/tables")
    for name, schema in (("ticks_raw", schemas.TICKS_RAW), ("ticks_cleansed", schemas.TICKS_CLEANSED),
                         ("ticks_enriched", schemas.TICKS_ENRICHED)):
        store.create(name, schema)
    # A tick that reached the cleansed table before a run stopped.
    store.append(spark.createDataFrame([(1, 10, 1000, "high")], TICK), "ticks_cleansed")
    catalog = spark.createDataFrame([(1, "Cog", 50, 100, "true")],
                                    "id int, name string, highalch int, limit int, members string")
    polls = spark.createDataFrame([], "path string, body string")
    got = rows(jobs.run_tick_ingest(store, polls, catalog, as_of=1200, maintain=False))
    assert got == [(1, 10, 1000, "high", "Cog", 50, 100, "true")]


def test_hourly_job_does_not_duplicate_an_hour_written_before_a_stop(spark, scratch):
    import json
    store = TableStore(spark, f"{scratch}/tables")
    catalog = spark.createDataFrame([(1, "Cog", 50, 100, "true")],
                                    "id int, name string, highalch int, limit int, members string")
    lines = spark.createDataFrame([], "output string, input_qty double, input string, "
                                      "skill string, id_output int, id_input int")
    store.create("bars", schemas.BARS)
    store.create("bars_cleansed", schemas.BARS)
    jobs.hour_manifest(store, "bars_cleansed")
    # A run stopped after writing hour 3600 to the cleansed layer but before
    # recording the hour; the snapshot below is made up for the test.
    bar = (1, 10, 50, 9, 50, 3600)
    store.append(spark.createDataFrame([bar], BAR), "bars")
    store.append(spark.createDataFrame([bar], BAR), "bars_cleansed")
    body = json.dumps({"data": {"1": {"avgHighPrice": 10, "highPriceVolume": 50,
                                      "avgLowPrice": 9, "lowPriceVolume": 50}},
                       "timestamp": 3600})
    landed = spark.createDataFrame([("l/1h_prices_4000.json", body)], "path string, body string")
    jobs.run_hourly_ingest(store, landed, catalog, lines)
    assert rows(store.read("bars_cleansed")) == [bar]
    assert store.read("bars_enriched").count() == 1


def test_tick_job_completes_a_logged_run_that_stopped(spark, scratch):
    store = TableStore(spark, f"{scratch}/tables")
    catalog = spark.createDataFrame([(1, "Cog", 50, 100, "true")],
                                    "id int, name string, highalch int, limit int, members string")
    polls = spark.createDataFrame([], "path string, body string")
    jobs.run_tick_ingest(store, polls, catalog, as_of=1000, maintain=False)
    # A later run at as_of 2000 logged its start and cleansed a tick, then stopped.
    store.append(spark.createDataFrame([(2000, 1100, False)], schemas.TICK_INGEST_RUNS),
                 "tick_ingest_runs")
    store.append(spark.createDataFrame([(1, 10, 1500, "high")], TICK), "ticks_cleansed")
    got = rows(jobs.run_tick_ingest(store, polls, catalog, as_of=9000, maintain=False))
    assert got == [(1, 10, 1500, "high", "Cog", 50, 100, "true")]
    runs = store.read("tick_ingest_runs")
    assert runs.where("done").select("as_of").distinct().count() == 3
    again = rows(jobs.run_tick_ingest(store, polls, catalog, as_of=9000, maintain=False))
    assert again == got


def test_value_range_bounds_the_target_scan(spark):
    df = spark.createDataFrame([(1, 10, 500, "high"), (1, 10, None, "low"), (2, 7, 300, "low")],
                               "id int, price int, time long, highorlow string")
    span = value_range(df, "time")
    assert sorted(r.time for r in df.where(span).collect()) == [300, 500]
    assert value_range(df.where("time is null"), "time") is None
    assert value_range(df.limit(0), "time") is None


def test_a_replace_stopped_at_any_step_leaves_a_whole_version(spark, scratch, monkeypatch):
    store = TableStore(spark, f"{scratch}/tables")
    one, two = (spark.createDataFrame([(n,)], "n int") for n in (1, 2))
    store.replace(one, "t")
    for step in ("write_text", "rename"):
        def stopped(*args, **kwargs):
            raise KeyboardInterrupt
        with monkeypatch.context() as m:
            m.setattr(type(store.fs), step, stopped)
            try:
                store.replace(two, "t")
            except KeyboardInterrupt:
                pass
        assert [r.n for r in store.read("t").collect()] in ([1], [2])
    store.replace(two, "t")
    assert [r.n for r in store.read("t").collect()] == [2]

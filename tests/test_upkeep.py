"""Jobs that correct stored tables: each changes what it must, and nothing on a second run."""

from __future__ import annotations

import json

import pytest

from ticktide import schemas
from ticktide.operators import crafting, prices, quality, ticks
from ticktide.operators.history import history, load_download, with_attributes_then
from ticktide.plans import upkeep
from ticktide.sources.day_tables import DAY, DayTable
from ticktide.sources.tables import TableStore

TICK = "id int, price int, time long, highorlow string"
BAR = "id int, avg1HourHigh int, avg1HourHighVolume int, avg1HourLow int, avg1HourLowVolume int, time long"
SHEET = "skill string, level string, input_cost string, num_needed string"
CATALOG = "id int, name string, highalch int, limit int, members string"


def rows(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


def files(table: DayTable) -> set[str]:
    return {f for day in table.days() for f in table.read([day]).inputFiles()}


def test_day_table_changes_only_touched_days(spark, scratch):
    stored = [(1, 5, 10, "high"), (1, 5, 10, "high"), (1, 6, DAY + 1, "low"), (2, 7, 2 * DAY, "low"),
              (3, 1, -5, "low")]
    table = DayTable(spark, f"{scratch}/ticks", schemas.TICKS_RAW)
    table.replace_days(spark.createDataFrame(stored, TICK))
    before = files(table)
    landed = spark.createDataFrame([(2, 8, 2 * DAY, "low"), (2, 7, 2 * DAY, "low"), (9, 9, 3 * DAY, "high")], TICK)
    got = {str(r.day): tuple(r)[1:] for r in upkeep.run_tick_day_load(table, landed, as_of=2 * DAY).collect()}
    assert got == {"1969-12-31": (1, 0, 1, False, True), "1970-01-01": (2, 0, 1, True, True),
                   "1970-01-02": (1, 0, 1, False, False), "1970-01-03": (1, 1, 2, True, False),
                   "1970-01-04": (0, 1, 1, True, False)}
    assert rows(table.read()) == [(1, 6, DAY + 1, "low"), (2, 7, 2 * DAY, "low"), (2, 8, 2 * DAY, "low"),
                                  (9, 9, 3 * DAY, "high")]
    after = files(table)
    assert {f for f in after if "day=1970-01-02" in f} <= before
    assert len(table.superseded()) == 3
    table.remove_superseded()
    assert table.superseded() == [] and table.read().count() == 4

    again = upkeep.run_tick_day_load(table, landed, as_of=2 * DAY)
    assert not any(r.changed for r in again.collect()) and files(table) == after


def test_late_tick_corrects_only_its_hour(spark, scratch):
    table = DayTable(spark, f"{scratch}/candles", schemas.CANDLES, time="hour")
    first = [(1, 10, 3600, "high"), (1, 10, 3600, "high"), (1, 8, 3600, "high"), (1, 12, 7100, "high"),
             (1, 5, 7200, "high"), (1, 5, DAY, "low")]
    upkeep.run_candles(table, spark.createDataFrame(first, TICK))
    others = [(1, "high", 7200, 1, 5, 5, 5, 5), (1, "low", DAY, 1, 5, 5, 5, 5)]
    assert rows(table.read()) == sorted([(1, "high", 3600, 3, 8, 12, 8, 12), *others])
    late = [(1, 99, 7150, "high")]
    before = files(table)
    upkeep.run_candles(table, spark.createDataFrame(first + late, TICK), spark.createDataFrame(late, TICK))
    assert rows(table.read()) == sorted([(1, "high", 3600, 4, 8, 99, 8, 99), *others])
    assert len(files(table) & before) == 1  # the other day's
    pointers = table.days()
    upkeep.run_candles(table, spark.createDataFrame(first + late, TICK))
    assert table.days() == pointers


def test_outliers_go_and_lone_or_equal_ticks_stay(spark):
    data = [(1, 100 + i % 3, i, "high") for i in range(40)] + [(1, 900, 50, "high"), (1, 900, 51, "low"),
                                                              *[(2, 7, i, "low") for i in range(5)]]
    flagged = ticks.flag_outliers(spark.createDataFrame(data + data[:9], TICK))
    assert flagged.count() == len(data)
    assert rows(flagged.where("outlier").drop("outlier")) == [(1, 900, 50, "high")]


def bar(item: int, time: int, volume: int = 20, price: int = 5) -> tuple:
    return item, price, volume, price, volume, time


def hour_file(spark, time: int | None, *entries: tuple[str, int | None]):
    data = {k: {"avgHighPrice": 5, "highPriceVolume": v, "avgLowPrice": 5, "lowPriceVolume": v} for k, v in entries}
    return spark.createDataFrame([(f"h_{time}.json", json.dumps({"data": data, "timestamp": time}))],
                                 "path string, body string")


def test_partly_held_hours_are_completed_in_every_layer(spark, scratch, monkeypatch):
    store = TableStore(spark, f"{scratch}/store")
    store.create("bars", schemas.BARS)
    store.append(spark.createDataFrame([bar(1, 3600, price=9)], BAR), "bars")
    catalog = spark.createDataFrame([(1, "a", 1, 1, "true"), (2, "b", 1, 1, "true")], CATALOG)
    landed = hour_file(spark, 3600, ("1", 20), ("2", 20), ("3", 30), ("4", 3), ("5", None)).union(
        hour_file(spark, 7200, ("1", 20))).union(hour_file(spark, None, ("6", 20)))

    append, calls = store.append, []

    def stops_after_bronze(df, name):
        if name == "bars_cleansed":
            raise RuntimeError("stopped")
        calls.append(name)
        append(df, name)

    monkeypatch.setattr(store, "append", stops_after_bronze)
    with pytest.raises(RuntimeError, match="stopped"):
        upkeep.run_hour_repair(store, landed, catalog)
    assert "bars" in calls
    monkeypatch.undo()
    for _ in range(2):
        added = upkeep.run_hour_repair(store, landed, catalog)
        assert rows(added) == [bar(2, 3600), bar(3, 3600, 30), bar(4, 3600, 3)]
        assert rows(store.read("bars")) == sorted([bar(1, 3600, price=9), *rows(added)])
        assert [r[0] for r in rows(store.read("bars_cleansed"))] == [2, 3]
        assert [r[0] for r in rows(store.read("bars_enriched"))] == [2]
        assert sorted(r.reason for r in store.read("bars_rejected").collect()) == ["avg1HourHighVolume", "time"]


def test_catalog_history_keeps_versions(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    kind = "id long, name string, limit long"
    downloads = {10: [(1, "a", None), (2, "b", 5)], 20: [(1, "a", None), (3, "c", 1)], 30: [(1, "a", 7), (2, "b", 5)]}
    want = [(1, "a", None, 10, 30, False), (1, "a", 7, 30, None, True), (2, "b", 5, 10, 20, False),
            (2, "b", 5, 30, None, True), (3, "c", 1, 20, 30, False)]
    for at, items in [*downloads.items(), (30, downloads[30]), (40, downloads[30])]:
        load_download(store, "items", spark.createDataFrame(items, kind), at)
    found = history(store, "items")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
    with pytest.raises(ValueError, match="can't follow"):
        load_download(store, "items", spark.createDataFrame(downloads[20], kind), 20)
    then = with_attributes_then(spark.createDataFrame([(1, 9), (1, 29), (1, 30), (2, 25)], "id long, time long"), found)
    assert sorted(map(tuple, then.collect()), key=str) == sorted(
        [(1, 9, None, None), (1, 29, "a", None), (1, 30, "a", 7), (2, 25, None, None)], key=str)


def test_making_beats_buying_through_chains_and_cycles(spark):
    names = ["ore", "bar", "sword", "ring", "gem", "lost"]
    catalog = spark.createDataFrame([(i, n, 1, 1, "true") for i, n in enumerate(names)] + [(9, "ore", 1, 1, "true")],
                                    CATALOG)
    bars = spark.createDataFrame([bar(0, 0, price=9), bar(0, 3600, price=4), bar(9, 0, price=3), bar(1, 0, price=50),
                                  bar(2, 0, volume=3), bar(3, 0, price=8)], BAR)
    sheets = spark.createDataFrame([
        ("smith", "bar", "2 × ore", "5"), ("smith", "sword", "3 × bar\n1 ×  ore", "10"),
        ("smith", "ring", "1 × gem", "1"), ("smith", "gem", "1 × ring", "N/A"), ("smith", "sword", "1 x ore", "3"),
        ("smith", "lost", "1 × unknown", "3"), ("smith", None, "1 × ore", None)], SHEET)
    got = {r.id: (r.buy_price, r.cost) for r in crafting.make_or_buy_cost(bars, sheets, catalog).collect()}
    assert got == {0: (4, 4.0), 9: (3, 3.0), 1: (50, 6.0), 2: (None, 21.0), 3: (8, 8.0), 4: (None, 8.0)}


def test_training_cost_is_ordered_best_first(spark):
    catalog = spark.createDataFrame([(1, "a", 1, 1, "true"), (2, "b", 1, 1, "true")], CATALOG)
    bars = spark.createDataFrame([bar(1, 0, price=10), bar(2, 0, price=100)], BAR)
    sheets = spark.createDataFrame([("x", "b", "9 × a", "4"), ("x", "b", "1 × a", "2"), ("x", "b", "1 × a", "2"),
                                    ("w", "a", "1 × b", " 10 "), ("w", "a", "1 × b", "0")], SHEET)
    got = [tuple(r) for r in crafting.skill_training_cost(bars, sheets, catalog).collect()]
    assert got == [("w", 1, "a", 10.0, -90.2, pytest.approx(-9.02)), ("x", 2, "b", 2.0, 88.0, 44.0),
                   ("x", 2, "b", 4.0, 8.0, 2.0)]


def test_gaps_count_between_observed_hours(spark):
    seen = {1: [0, 1, 5], 2: [2], 3: []}
    data = [bar(item, 3600 * h) for item, hours in seen.items() for h in hours]
    data += [bar(7, 3600 * h) for h in (0, 1, 2, 3, 5, 6)] + [(3, None, 20, 5, 20, 0)] + data[:2]
    items = spark.createDataFrame([(1,), (2,), (3,), (4,)], "id int")
    got = sorted(map(tuple, quality.price_gap_report(spark.createDataFrame(data, BAR), items).collect()))
    # Hour 4 is nobody's, so it neither counts nor breaks a gap.
    assert got == [(1, 3, 3, 2, 5 * 3600), (2, 1, 5, 3, 2 * 3600), (3, 0, 6, 6, None)]


def test_free_quotes_are_ordered_newest_first(spark):
    catalog = spark.createDataFrame([(1, "a", 1, 1, "false"), (2, "b", 1, 1, "false"), (3, "c", 1, 1, "true")], CATALOG)
    data = [(1, 5, 10, "high"), (1, 7, 10, "high"), (1, 9, 4, "high"), (1, 8, 3, "low"), (2, 2, 11, "low"),
            (3, 1, 99, "low")]
    got = [tuple(r) for r in ticks.free_account_quotes(spark.createDataFrame(data, TICK), catalog).collect()]
    assert got == [(2, "b", None, None, 2, 11, None), (1, "a", 7, 10, 8, 3, -1)]


def test_attribute_filter_by_membership(spark):
    catalog = spark.createDataFrame([(1, "a", 1, 100, "false"), (2, "b", 1, 100, "true")], CATALOG)
    data = spark.createDataFrame([(1, 5, 1, "high"), (2, 5, 1, "high")], TICK)
    got = {m: [r.id for r in prices.filter_attributes(data, catalog, members=m).orderBy("id").collect()]
           for m in (None, True, False)}
    assert got == {None: [1, 2], True: [2], False: [1]}


def test_late_catalog_items_are_completed_once(spark, scratch):
    old = spark.createDataFrame([(1, "Axe", 5, 70, "true")], CATALOG)
    new = spark.createDataFrame([(1, "Axe", 99, 70, "true"), (2, "Bow", None, 8, "false"),
                                 (4, "Cap", 1, 1, "true")], CATALOG)
    all_ticks = spark.createDataFrame([(1, 5, 10, "high"), (2, 6, DAY, "low"), (2, 6, DAY, "low"),
                                       (2, 7, DAY, "low"), (3, 8, 2 * DAY, "high")], TICK)
    bars = [(1, 9, 20, 8, 20, 3600), (2, 9, 20, 8, 20, 3600), (2, 9, 20, 8, 20, 3600), (2, 7, 20, 8, 20, 7200),
            (2, 9, 3, 8, 20, 10800), (3, 9, 20, 8, 20, 3600), (4, 9, 20, 8, 20, 3600)]
    store = TableStore(spark, f"{scratch}/store")
    table = DayTable(spark, f"{scratch}/ticks", schemas.TICKS_ENRICHED)
    upkeep.build_enriched(store, table, all_ticks, spark.createDataFrame(bars, BAR), old)
    before = files(table)
    # As if an earlier run had stopped after the last prices.
    known = store.read("bars_cleansed").where("id = 4")
    upkeep.refresh_last_price(store, prices.enrich_hourly(known, new))

    report = upkeep.run_catalog_repair(store, table, new)
    assert rows(report) == [(2, "Bow", 2, 2, 7200), (4, "Cap", 0, 1, 3600)]
    got = {(r.id, r.price): (r.name, r.highalch, r.limit, r.members) for r in table.read().collect()}
    assert got == {(1, 5): ("Axe", 5, 70, "true"), (2, 6): ("Bow", None, 8, "false"),
                   (2, 7): ("Bow", None, 8, "false"), (3, 8): (None,) * 4}
    assert len(files(table) & before) == 2  # days without ticks of learned items
    assert rows(store.read("bars_enriched").select("id", "time", "highalch")) == [
        (1, 3600, 5), (2, 3600, None), (2, 7200, None), (4, 3600, 1)]
    assert rows(store.read("bars_last_enriched").select("id", "time")) == [(1, 3600), (2, 7200), (4, 3600)]

    days, stored = table.days(), [store.state(n).version for n in ("bars_enriched", "bars_last_enriched")]
    assert upkeep.run_catalog_repair(store, table, new).isEmpty()
    assert (table.days(), [store.state(n).version for n in ("bars_enriched", "bars_last_enriched")]) == (days, stored)


def test_rows_in_order_are_stored_without_a_shuffle(spark, scratch):
    table = DayTable(spark, f"{scratch}/ticks", schemas.TICKS_RAW)
    stored = [(k, 5, k % 2, "high") for k in range(8)]
    table.replace_days(spark.createDataFrame(stored, TICK).coalesce(1), in_order=True)
    assert len(files(table)) == 1 and rows(table.read()) == stored
    table.replace_days(table.read().unionByName(spark.createDataFrame([(9, 5, 1, "low")], TICK).coalesce(1)), in_order=True)
    assert len(files(table)) == 2 and rows(table.read()) == [*stored, (9, 5, 1, "low")]


def test_imputation_error_uses_the_nearest_earlier_price(spark):
    bars = [(1, 100, 20, 1, 20, 0), (1, 100, 20, 1, 20, 0), (1, 90, 20, 1, 20, 0), (1, 50, 20, 1, 20, 3600),
            (1, 40, 20, 1, 20, 3 * 3600), (2, 10, 20, 1, 20, 3600), (2, None, 20, 1, 20, 7200),
            (2, 20, 20, 1, 20, 3 * 3600), (3, 7, 20, 1, 20, 3600)]
    got = rows(quality.imputation_error_report(spark.createDataFrame(bars, BAR)))
    assert got == [(1, 1, 1, 1.0, 1.0), (2, 2, 2, pytest.approx(0.375), 0.5)]

"""Parsing landed snapshots: known polls, hourly files and dirty inputs."""

from __future__ import annotations

import json

from ticktide.sources import snapshots

# A tick poll made up for the test; item 71 has never traded on the low side.
TICK_POLL = {"data": {
    "3": {"high": 41, "highTime": 5000, "low": 39, "lowTime": 4950},
    "9": {"high": 1200, "highTime": 4100, "low": 1150, "lowTime": 4990},
    "71": {"high": 8, "highTime": 17, "low": None, "lowTime": None},
}}


def landed(spark, rows):
    return spark.createDataFrame(rows, "path string, body string")


def test_tick_poll_gives_a_tick_for_each_traded_side(spark):
    raw = landed(spark, [("l/1m_prices_5001.json", json.dumps(TICK_POLL))])
    got = sorted(tuple(r) for r in snapshots.parse_tick_snapshots(raw).collect())
    assert got == [(3, 39, 4950, "low"), (3, 41, 5000, "high"), (9, 1150, 4990, "low"),
                   (9, 1200, 4100, "high"), (71, 8, 17, "high")]


def test_hourly_bar_parses_with_snapshot_hour(spark):
    # An hour made up for the test.
    body = {"data": {"3": {"avgHighPrice": 40, "highPriceVolume": 55,
                           "avgLowPrice": 38, "lowPriceVolume": 60}}, "timestamp": 3600}
    raw = landed(spark, [("l/1h_prices_7900.json", json.dumps(body))])
    assert [tuple(r) for r in snapshots.parse_hourly_bars(raw).collect()] == [(3, 40, 55, 38, 60, 3600)]


def test_a_bad_value_only_costs_its_own_entry(spark):
    # Deliberately bad keys and values, made up for the test.
    good = {"high": 5, "highTime": 10, "low": 4, "lowTime": 11}
    body = {"data": {"1": good, "2": {**good, "high": 7.5}, "x": good, "4": 12,
                     "5": {**good, "low": 99_999_999_999}, "6": {**good, "high": "cheap"}}}
    raw = landed(spark, [("l/1m_prices_20.json", json.dumps(body))])
    got = sorted((r.id, r.highorlow) for r in snapshots.parse_tick_snapshots(raw).collect())
    assert got == [(1, "high"), (1, "low"), (2, "low"), (5, "high"), (6, "low")]
    assert snapshots.unreadable(raw).count() == 0
    assert [r.path for r in snapshots.unreadable(raw, hourly=True).collect()] == [
        "l/1m_prices_20.json"]
    assert {r.time for r in snapshots.parse_hourly_bars(raw).collect()} == {None}
    assert snapshots.landed_bars(raw).count() == 0


def test_bar_check_names_the_first_column_that_fails(spark):
    good = {"avgHighPrice": 5, "highPriceVolume": 20, "avgLowPrice": None, "lowPriceVolume": 20}
    # Deliberately bad entries, made up for the test.
    bad = {"x": ("id", {}), "2": ("avg1HourHighVolume", {"highPriceVolume": None, "avgHighPrice": 10 ** 30}),
           "3": ("avg1HourLowVolume", {"lowPriceVolume": 2 ** 31}), "4": ("avg1HourHigh", {"avgHighPrice": 7.5}),
           "5": ("avg1HourHigh", {"avgHighPrice": 10 ** 30}), "6": ("avg1HourLow", {"avgLowPrice": "cheap"}),
           "7": (None, {})}
    data = {key: good | change for key, (_, change) in bad.items()}
    raw = landed(spark, [("l/1h_prices_1.json", json.dumps({"data": data, "timestamp": 3600})),
                         ("l/1h_prices_2.json", json.dumps({"data": {"7": good, "x": good}}))])
    got = sorted((r.path[-6], str(r.id), r.reason) for r in snapshots.check_hourly_bars(raw).collect())
    want = [("1", "None" if key == "x" else key, reason) for key, (reason, _) in bad.items()]
    assert got == sorted([*want, ("2", "7", "time"), ("2", "None", "id")], key=str)
    assert all(r.avg1HourHigh in (None, 5) for r in snapshots.check_hourly_bars(raw).collect())


def test_absent_key_is_zero_but_explicit_null_stays_null(spark):
    body = {"data": {"5": {"avgHighPrice": None, "highPriceVolume": 0, "avgLowPrice": 40},
                     "7": {}}, "timestamp": 3600}
    raw = landed(spark, [("l/1h_prices_4000.json", json.dumps(body))])
    got = {r.id: tuple(r)[1:] for r in snapshots.parse_hourly_bars(raw).collect()}
    assert got[5] == (None, 0, 40, 0, 3600)
    assert got[7] == (0, 0, 0, 0, 3600)


def test_dirty_bodies_give_no_rows_and_are_quarantined(spark):
    # Bodies made up for the test, including a deliberately truncated one.
    raw = landed(spark, [
        ("l/1m_prices_10.json", '{"data": {}}'),
        ("l/1m_prices_11.json", "{}"),
        ("l/1m_prices_12.json", '{"data": {"1": {"high": 5'),
        ("l/1m_prices_13.json", '{"data": {"3": {"high": 9}}}'),
        ("l/1m_prices_14.json", '{"data": {"4": {"high": 9, "highTime": 20, "low": 8}}}'),
    ])
    assert snapshots.parse_tick_snapshots(raw).collect() == [(4, 9, 20, "high")]
    quarantined = sorted(r.path for r in snapshots.unreadable(raw).collect())
    assert quarantined == ["l/1m_prices_11.json", "l/1m_prices_12.json"]
    zero = sorted(tuple(r) for r in snapshots.parse_ticks_zero_default(raw).collect())
    assert zero == sorted([(3, 9, 0, "high"), (3, 0, 0, "low"),
                           (4, 9, 20, "high"), (4, 8, 0, "low")])


def test_validation_and_archive_manifest(spark):
    # File names and bodies made up for the test, some deliberately malformed.
    raw = landed(spark, [
        ("l/1m_prices_100.json", '{"data": {"1": {}, "2": {}}}'),
        ("l/1m_prices_latest.json", '{"data": {}}'),
        ("l/1m_prices_200.json.tmp", "[1, 2]"),
        ("l/1m_prices_300.json", '{"data": 5}'),
    ])
    got = {r.path: tuple(r)[1:] for r in snapshots.validate_snapshots(raw).collect()}
    assert got["l/1m_prices_100.json"] == (100, True, True, 2)
    assert got["l/1m_prices_latest.json"] == (None, True, True, 0)
    assert got["l/1m_prices_200.json.tmp"] == (None, False, False, None)
    assert got["l/1m_prices_300.json"] == (300, True, False, None)
    manifest = {r.path: (r.epoch, r.archive) for r in
                snapshots.archive_manifest(raw.select("path"), as_of=500, min_age=300).collect()}
    assert manifest["l/1m_prices_100.json"] == (100, True)
    assert manifest["l/1m_prices_300.json"] == (300, False)
    assert manifest["l/1m_prices_latest.json"] == (None, False)


def test_landed_folder_reads_one_row_per_file(spark, scratch):
    for name, body in (("1m_prices_1.json", TICK_POLL), ("1m_prices_2.json", {"data": {}})):
        with open(f"{scratch}/{name}", "w") as fh:
            json.dump(body, fh, indent=2)
    raw = snapshots.read_landed_files(spark, scratch)
    assert raw.count() == 2
    assert snapshots.parse_tick_snapshots(raw).count() == 5


def test_archive_moves_only_old_files_with_an_epoch(spark, scratch):
    from ticktide.sources import landing
    land, archive = f"{scratch}/landing", f"{scratch}/archive"
    import os
    os.makedirs(land)
    for name in ("1m_prices_1000.json", "1m_prices_1900.json", "1m_prices_latest.json"):
        with open(f"{land}/{name}", "w") as fh:
            fh.write('{"data": {}}')
    manifest = landing.landing_manifest(spark, land, as_of=2000, min_age=300)
    assert landing.archive_files(spark, manifest, archive) == 1
    assert sorted(os.listdir(archive)) == ["1m_prices_1000.json"]
    assert sorted(os.listdir(land)) == ["1m_prices_1900.json", "1m_prices_latest.json"]

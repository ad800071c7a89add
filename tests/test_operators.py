"""Small operators: sheet reading, grids, splits, ranking, watch-lists."""

from __future__ import annotations

import json

from ticktide.operators import prices, recipes
from ticktide.sources import dimensions

BAR = ("id int, avg1HourHigh int, avg1HourHighVolume int, avg1HourLow int, "
       "avg1HourLowVolume int, time bigint")


def test_recipe_sheet_headers_are_mapped(spark, scratch):
    # A scraped sheet made up for the test, with its shifted headers.
    records = [{"Level": "Gear", "Input Cost": "2 × Cog\n1 × Plate", "# Needed": "12.5"},
               {"Level": "Cog", "Input Cost": "1 × Ore", "# Needed": "N/A"}]
    path = f"{scratch}/crafting.json"
    with open(path, "w") as fh:
        json.dump(records, fh, indent=2)
    sheet = dimensions.read_recipe_sheet(spark, path, "Crafting")
    assert sheet.columns == ["skill", "level", "input_cost", "num_needed"]
    lines = dimensions.read_recipe_lines(sheet).count()
    xp = {r.output: r.xp for r in dimensions.read_recipe_xp(sheet).collect()}
    assert lines == 3 and xp == {"Gear": 12.5, "Cog": None}


def test_grid_densify_and_split(spark):
    bars = spark.createDataFrame([(1, 5, 20, 4, 20, 3600), (2, None, 0, 4, 20, 7200)], BAR)
    items = spark.createDataFrame([(1,), (2,)], "id int")
    grid = recipes.item_time_grid(items, bars)
    assert grid.count() == 4
    dense = recipes.densify_prices(bars, grid)
    observed, missing = prices.split_observed_missing(dense)
    assert observed.count() == 1 and missing.count() == 3


def test_rank_and_top_k(spark):
    df = spark.createDataFrame([(1, 3.0), (2, None), (3, 5.0), (4, 3.0)], "id int, m double")
    assert [r.id for r in prices.rank_by_metric(df, "m").collect()] == [3, 1, 4, 2]
    assert [r.id for r in prices.rank_by_metric(df, "m", n=2).collect()] == [3, 1]


def test_watch_lists_and_liquidity_thresholds(spark):
    bars = spark.createDataFrame([(1, 5, 10, 4, 50, 0), (2, 5, 11, 4, 11, 0),
                                  (3, 5, 50, 4, 10, 0)], BAR)
    assert [r.id for r in prices.filter_liquid(bars).collect()] == [2]
    ticks = spark.createDataFrame([(1, 10, 5, "high"), (2, 10, 5, "low"), (3, 10, 5, "low")],
                                  "id int, price int, time bigint, highorlow string")
    include = spark.createDataFrame([(1,), (2,)], "id int")
    exclude = spark.createDataFrame([(2,)], "id int")
    kept = prices.filter_items(ticks, include, exclude)
    assert kept.columns == ticks.columns and [r.id for r in kept.collect()] == [1]

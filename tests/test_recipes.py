"""Recipe pricing: the worked example, dirty sheets, and brute-force checks."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ticktide.operators import recipes
from ticktide.operators.prices import impute_latest_prices
from ticktide.plans import jobs, reports
from ticktide.plans.inputs import MarketTables
from ticktide.sources import dimensions

BAR_SCHEMA = ("id int, avg1HourHigh int, avg1HourHighVolume int, avg1HourLow int, "
              "avg1HourLowVolume int, time bigint")
LINE_SCHEMA = ("output string, input_qty double, input string, skill string, "
               "id_output int, id_input int")


def widget_case(spark, thread_priced=True):
    """One widget takes 2 bars and 0.25 thread; thread last traded an hour ago."""
    bars = [(1, 1000, 50, 900, 50, 7200), (2, 210, 50, 200, 50, 7200)]
    if thread_priced:
        bars.append((3, 9, 50, 7, 50, 3600))
    lines = [("widget", 2.0, "bar", "Crafting", 1, 2),
             ("widget", 0.25, "thread", "Crafting", 1, 3)]
    return spark.createDataFrame(bars, BAR_SCHEMA), spark.createDataFrame(lines, LINE_SCHEMA)


def test_worked_profit_example(spark):
    bars, lines = widget_case(spark)
    row = recipes.recipe_profit(bars, lines).collect()[0]
    assert row.time == 7200
    assert (row.total_input_cost_high, row.total_input_cost_low) == (422.3, 401.8)
    assert (row.profit_low_est, row.profit_high_est) == (459.7, 578.2)


def test_never_priced_input_drops_recipe_unless_partial(spark):
    bars, lines = widget_case(spark, thread_priced=False)
    assert recipes.recipe_profit(bars, lines).count() == 0
    row = recipes.recipe_profit(bars, lines, allow_partial=True).collect()[0]
    assert (row.profit_low_est, row.profit_high_est) == (462.0, 580.0)


def test_imputation_never_alters_observed_rows(spark):
    bars, lines = widget_case(spark)
    imputed = impute_latest_prices(bars, recipes.recipe_item_universe(lines))
    prices = {r.id: r for r in imputed.collect()}
    assert not prices[1].imputed and prices[1].avg1HourHigh == 1000
    assert prices[3].imputed and prices[3].time == 7200 and prices[3].avg1HourHigh == 9


def test_dirty_recipe_lines(spark):
    # Sheet rows made up for the test, with the scraped dirt the parser meets.
    sheets = spark.createDataFrame([
        ("Smithing", "Gear", "1.5 × Cog\n2 x Bolt\nPlate\n3 ×  Rivet \nN/A × Nut", "1,200"),
        ("Smithing", None, "1 × Cog", "5"),
        ("Smithing", "Gear", None, " 12.5 "),
    ], "skill string, level string, input_cost string, num_needed string")
    lines = [tuple(r) for r in dimensions.read_recipe_lines(sheets).collect()]
    assert lines == [("Gear", 1.5, "Cog", "Smithing"), ("Gear", 3.0, "Rivet ", "Smithing")]
    rejected = [r.line for r in dimensions.rejected_recipe_lines(sheets).collect()]
    assert rejected == ["2 x Bolt", "Plate", "N/A × Nut"]
    xp = [(r.output, r.xp) for r in dimensions.read_recipe_xp(sheets).collect()]
    assert sorted(xp, key=str) == sorted([("Gear", None), ("Gear", 12.5)], key=str)


def test_history_newest_hour_equals_flagship(spark, medium):
    m = MarketTables(spark, medium)
    bars, lines = m.priced_bars, m.recipe_lines
    flagship = recipes.recipe_profit(bars, lines)
    history = recipes.recipe_profit_history(bars, lines)
    newest = history.where(F.col("time") == flagship.select(F.max("time")).scalar())
    assert sorted(map(tuple, newest.collect())) == sorted(map(tuple, flagship.collect()))


def test_forward_fill_never_reads_a_later_hour(spark, odd):
    m = MarketTables(spark, odd)
    filled = recipes.fill_price_gaps(m.priced_bars, recipes.recipe_item_universe(m.recipe_lines),
                                     "previous").toPandas()
    bars = m.priced_bars.toPandas()
    for row in filled[filled.filled].head(200).itertuples():
        earlier = bars[(bars.id == row.id) & (bars.time < row.time)]
        assert not earlier.empty
        prev = earlier[earlier.time == earlier.time.max()]
        assert row.avg1HourHigh in set(prev.avg1HourHigh) or pd.isna(row.avg1HourHigh)


def test_dedupe_profit_by_key_matches_brute_force(spark, odd):
    history = reports.recipe_profit_history(spark, odd).toPandas()
    got = reports.dedupe_profit_by_key(spark, odd).toPandas()
    expected = (history.sort_values(["time", "profit_low_est"], ascending=False,
                                    na_position="last")
                .groupby(["output", "skill"], as_index=False).head(1))
    key = ["output", "skill"]
    assert len(got) == len(expected) == history[key].drop_duplicates().shape[0]
    merged = got.merge(expected, on=key, suffixes=("", "_bf"))
    assert (merged.time == merged.time_bf).all()
    assert ((merged.profit_low_est == merged.profit_low_est_bf)
            | merged.profit_low_est.isna()).all()


def test_average_recipe_profit_matches_brute_force(spark, odd):
    as_of = 1738713600
    got = reports.average_recipe_profit(spark, odd, as_of=as_of).toPandas()
    history = reports.recipe_profit_history(spark, odd).toPandas()
    recent = history[history.time >= as_of - 172800]
    expected = recent.groupby(["id_output", "skill"]).agg(
        n=("time", "size"), low=("profit_low_est", "mean"), high=("profit_high_est", "mean"))
    assert len(got) == len(expected)
    for row in got.itertuples():
        exp = expected.loc[(row.id_output, row.skill)]
        assert row.n_hours == exp.n
        assert row.avg_profit_low_est == pytest.approx(exp.low, abs=0.006)
        assert row.avg_profit_high_est == pytest.approx(exp.high, abs=0.006)


def test_backfill_keeps_stored_rows_and_fills_every_hour(spark, odd):
    gold = reports.recipe_profit_history(spark, odd).toPandas()
    filled = jobs.recipe_profit_backfill(spark, odd).toPandas()
    assert len(filled) == len(gold)
    assert filled[["time", "id_output", "skill"]].duplicated().sum() == 0

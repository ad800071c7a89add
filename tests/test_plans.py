"""Physical plans: no Python UDFs, filters reach the scan, no cartesian products."""

from __future__ import annotations

import pytest

from ticktide import schemas
from ticktide.operators import quality, ticks
from ticktide.plans import reports
from ticktide.sources.tables import TableStore, rows_with_new_keys, value_range

REPORTS = ["recipe_profit", "recipe_profit_history", "volatility_screen", "redemption_screen",
           "tick_price_stats", "duplicate_audit", "shop_arbitrage_fx", "fill_price_gaps_previous",
           "watchlist_report", "conversion_spread"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_udf_or_cartesian_product(spark, small, name):
    plan = plan_text(getattr(reports, name)(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_time_filter_reaches_the_scan(spark, small):
    plan = plan_text(reports.filter_recent(spark, small))
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time," in plan


def test_scan_reads_only_needed_columns(spark, small):
    plan = plan_text(reports.rows_per_time(spark, small))
    assert "ReadSchema: struct<time:bigint>" in plan


def test_time_bounded_merge_prunes_the_target_scan(spark, scratch):
    store = TableStore(spark, f"{scratch}/tables")
    store.create("ticks_cleansed", schemas.TICKS_CLEANSED)
    store.append(spark.createDataFrame([(1, 10, 100, "high"), (2, 5, 900, "low")],
                                       schemas.TICKS_CLEANSED), "ticks_cleansed")
    new = spark.createDataFrame([(1, 11, 800, "high"), (3, 4, 850, "low")], schemas.TICKS_CLEANSED)
    target = store.read("ticks_cleansed").where(value_range(new, "time"))
    plan = plan_text(rows_with_new_keys(target, new, ["id", "time", "highorlow"]))
    assert "GreaterThanOrEqual(time,800)" in plan and "LessThanOrEqual(time,850)" in plan


def test_more_ticks_are_audited_in_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(ticks, "TICKS_PER_TASK", 10)
    rows = spark.createDataFrame([(k % 50, 5, k % 50, "high") for k in range(100)], schemas.TICKS_RAW)
    audit = quality.duplicate_audit(rows)
    assert ", 11), REPARTITION_BY_NUM" in plan_text(audit)
    assert tuple(audit.first()) == (100, 50, 50, 0)
    assert [ticks.tick_partitions(n) for n in (0, 10**8, 10**10)] == [1, 200, 2000]

"""Distinct ticks: repeats are removed after the one shuffle, in as many partitions as the ticks need."""

from __future__ import annotations

from ticktide import schemas
from ticktide.operators import ticks


def test_repeats_are_removed_after_the_shuffle(spark, monkeypatch):
    monkeypatch.setattr(ticks, "TICKS_PER_TASK", 10)
    rows = spark.createDataFrame([(k % 50, 5, k % 50, "high") for k in range(100)], schemas.TICKS_RAW)
    distinct = ticks.distinct_ticks(rows)
    plan = distinct._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange")
    assert distinct.rdd.getNumPartitions() == 11
    assert sorted(r.id for r in distinct.collect()) == list(range(50))

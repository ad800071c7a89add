"""Price statistics: trailing means, tick dispersion, hourly pivots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ticktide.functions import round_half_up
from ticktide.operators.ticks import distinct_ticks
from ticktide.sources.snapshots import TICK_COLUMNS


def trailing_averages(bars: DataFrame, as_of: int, seconds: int = 86400) -> DataFrame:
    """Per item, unweighted means of both prices and both volumes, 2 dp.

    Covers bars with ``time >= as_of - seconds``; repeated rows count as
    they are and null prices are skipped.
    """
    recent = bars.where(F.col("time") >= as_of - seconds)
    return recent.groupBy("id").agg(
        round_half_up(F.avg("avg1HourHigh"), 2).alias("avg_24hr_High"),
        round_half_up(F.avg("avg1HourHighVolume"), 2).alias("avg_24hr_High_Volume"),
        round_half_up(F.avg("avg1HourLow"), 2).alias("avg_24hr_Low"),
        round_half_up(F.avg("avg1HourLowVolume"), 2).alias("avg_24hr_Low_Volume"),
    )


def tick_price_stats(ticks: DataFrame) -> DataFrame:
    """Per item and side over distinct ticks: count, mean and sample
    standard deviation of the price, both rounded to 2 dp.

    The deviation is null for a single tick. Mean and variance are
    algebraic aggregates, so a heavily traded item is reduced map-side.
    """
    d = distinct_ticks(ticks.select(*TICK_COLUMNS))
    return d.groupBy("id", "highorlow").agg(
        F.count(F.lit(1)).alias("n"),
        round_half_up(F.avg("price"), 2).alias("avg_price"),
        round_half_up(F.stddev_samp("price"), 2).alias("std_price"),
    )


def most_active(df: DataFrame, n: int, measure: str = "rows") -> DataFrame:
    """Top ``n`` ids by row count (``rows``) or distinct hours (``hours``),
    ties to the smaller id, with their ``rank`` 1..n.

    The ranking runs over one row per id, after a partial aggregate.
    """
    if measure == "hours":
        counts = df.groupBy("id").agg(F.count_distinct("time").alias("_n"))
    else:
        counts = df.groupBy("id").agg(F.count(F.lit(1)).alias("_n"))
    top = counts.orderBy(F.desc("_n"), F.asc("id")).limit(n)
    # Ranks ``n`` rows only, after the limit.
    rank = F.row_number().over(Window.orderBy(F.desc("_n"), F.asc("id")))
    return top.withColumn("rank", rank).select("id", "rank")


def pivot_prices(bars: DataFrame, chosen: DataFrame, n: int = 3) -> DataFrame:
    """One row per hour, one column ``p1..pn`` per chosen item's high price.

    ``chosen`` holds ``id, rank``. The pivot values are fixed (``1..n``)
    so the output schema does not depend on the data and no extra job is
    needed to discover them. ``max`` replaces an order-dependent ``first``.
    """
    picked = bars.join(chosen, "id")
    wide = (picked.groupBy("time").pivot("rank", list(range(1, n + 1)))
            .agg(F.max("avg1HourHigh")))
    return wide.select("time", *[F.col(str(k)).alias(f"p{k}") for k in range(1, n + 1)])

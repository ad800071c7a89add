"""Operators over all raw ticks: candles, quotes and outliers.

Ticks are the largest table, repeat often and arrive late. A distinct over all columns
spreads a much traded item over many tasks; what follows are partial aggregates per item.
A task that removes repeats holds its distinct ticks in memory, so the number of tasks follows
the number of ticks (:func:`spread_ticks`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOUR = 3600
TICKS_PER_TASK, MOST_TICKS_PER_TASK = 250_000, 5_000_000
# Up to so many partitions Spark writes a shuffle without sorting it in memory first.
UNSORTED_PARTITIONS = 200


def tick_partitions(n_ticks: int) -> int:
    """How many partitions keep the memory of a task that groups ticks small, for any number of ticks."""
    return max(min(n_ticks // TICKS_PER_TASK + 1, UNSORTED_PARTITIONS), n_ticks // MOST_TICKS_PER_TASK)


def spread_ticks(ticks: DataFrame, *keys: str) -> DataFrame:
    """``ticks`` dealt by ``keys`` into :func:`tick_partitions`; counting a Parquet table reads only footers."""
    return ticks.repartition(tick_partitions(ticks.count()), *keys)


def distinct_ticks(ticks: DataFrame) -> DataFrame:
    """``ticks`` without repeated rows. Few repeats share a file, so they are only removed after the shuffle."""
    return spread_ticks(ticks, *ticks.columns).dropDuplicates()


def hourly_candles(ticks: DataFrame) -> DataFrame:
    """Opening, highest, lowest and closing price per item, side and hour of trade.

    Repeated ticks count once. Of several prices in the first or last second the smallest counts.
    """
    first = F.min(F.struct("time", "price"))
    last = F.min(F.struct(-F.col("time"), "price"))
    return (distinct_ticks(ticks)
            .groupBy("id", "highorlow", (F.col("time") - F.pmod("time", F.lit(HOUR))).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_ticks"), first["price"].alias("open_price"),
                 F.max("price").alias("max_price"), F.min("price").alias("min_price"),
                 last["price"].alias("close_price")))


def free_account_quotes(ticks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Newest high and low trade of each item that needs no membership, newest first.

    Both sides come out of one aggregate. Of several prices at the newest time the highest
    counts. A side that never traded is null, and so is the spread then.
    """
    def newest(side: str):
        return F.max(F.when(F.col("highorlow") == side, F.struct("time", "price"))).alias(side)

    quotes = (ticks.where(F.col("highorlow").isin("high", "low")).groupBy("id")
              .agg(newest("high"), newest("low")))
    free = catalog.where(F.col("members") == "false").select("id", "name")
    return (quotes.join(free, "id")
            .select("id", "name", F.col("high.price").alias("high"), F.col("high.time").alias("high_time"),
                    F.col("low.price").alias("low"), F.col("low.time").alias("low_time"))
            .withColumn("spread", F.col("high").cast("bigint") - F.col("low"))
            .orderBy(F.desc(F.greatest("high_time", "low_time")), "id"))


def flag_outliers(ticks: DataFrame, deviations: float = 3, salts: int = 32) -> DataFrame:
    """Distinct ticks with ``outlier``: priced further from their item's mean than allowed.

    Mean and sample deviation are those of all ticks of an item and side, outliers included. A
    single tick is never one. Each item's statistics are repeated ``salts`` times and its ticks
    dealt over them, so that a join which shuffles doesn't send an item to one task.
    """
    distinct = distinct_ticks(ticks)
    stats = (distinct.groupBy("id", "highorlow")
             .agg(F.avg("price").alias("mean"), F.stddev_samp("price").alias("deviation"))
             .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))))
    far = F.abs(F.col("price") - F.col("mean")) > deviations * F.col("deviation")
    return (distinct.withColumn("salt", F.pmod(F.hash("time", "price"), F.lit(salts)))
            .join(stats, ["id", "highorlow", "salt"])
            .select(*ticks.columns, F.coalesce(far, F.lit(False)).alias("outlier")))

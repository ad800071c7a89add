"""Market screens over ticks, bars and the catalog.

Each screen is one lazy plan: tick statistics are partial aggregates per
``(id, side)``, the trailing means are per-id aggregates over a time-pruned
scan of bars, and the "latest hour" is a scalar subquery. Thresholds and the
clock (``as_of``) are parameters; nothing reads the wall clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticktide.functions import local_time, redemption_margin, round_half_up
from ticktide.functions.columns import DEFAULT_TZ
from ticktide.operators.prices import latest_snapshot
from ticktide.operators.stats import tick_price_stats, trailing_averages
from ticktide.sources.snapshots import TICK_COLUMNS


def _usable(catalog: DataFrame, min_limit: int) -> DataFrame:
    return catalog.where(F.col("limit") >= min_limit)


def volatility_screen(ticks: DataFrame, bars: DataFrame, catalog: DataFrame, as_of: int,
                      min_limit: int = 70, min_std: float = 2.0,
                      min_high_volume: float = 5000, side: str = "low") -> DataFrame:
    """Volatile, liquid items ranked by how far the latest hourly high sits
    below its trailing 24-hour mean (most negative ``dip`` first).

    Tick statistics cover all distinct ticks of items with a trade limit of
    at least ``min_limit``. Metrics use the already-rounded mean and
    deviation. The latest hour is the newest bronze hour, so items absent
    from it drop out.
    """
    stats = tick_price_stats(ticks.join(_usable(catalog, min_limit).select("id"), "id",
                                        "left_semi"))
    latest = latest_snapshot(bars).select("id", "avg1HourHigh", "avg1HourHighVolume",
                                          "avg1HourLow", "avg1HourLowVolume")
    day = trailing_averages(bars, as_of)
    joined = (stats.join(catalog.select("id", "name", "highalch", "limit"), "id")
              .join(day, "id").join(latest, "id"))
    shift = round_half_up(F.col("avg1HourHigh") - F.col("avg_price"), 2)
    out = joined.select(
        "id", "name", "highorlow", "n", "avg_price", "std_price", "limit", "highalch",
        "avg1HourHigh", "avg1HourHighVolume", "avg_24hr_High", "avg_24hr_High_Volume",
        round_half_up(F.try_divide("std_price", "avg_price"), 3).alias("cv"),
        redemption_margin("highalch", "avg_price").alias("redemption_margin"),
        shift.alias("shift"),
        round_half_up(F.try_divide(shift, F.col("avg_price")), 2).alias("shift_ratio"),
        (F.col("std_price") * F.col("limit")).alias("std_x_limit"),
        round_half_up(F.col("avg1HourHigh") - F.col("avg_24hr_High"), 2).alias("dip"),
    )
    return (out.where((F.col("highorlow") == side) & (F.col("std_price") >= min_std)
                      & (F.col("avg_24hr_High_Volume") > min_high_volume))
            .orderBy(F.asc_nulls_last("dip"), "id"))


def relative_volatility_screen(ticks: DataFrame, bars: DataFrame, catalog: DataFrame,
                               min_limit: int = 70, min_std: float = 2.0,
                               min_high_volume: int = 1000, side: str = "low") -> DataFrame:
    """Items ranked by coefficient of variation of tick prices, with the
    newest bronze hour's high price and volume."""
    stats = tick_price_stats(ticks.join(_usable(catalog, min_limit).select("id"), "id",
                                        "left_semi"))
    latest = latest_snapshot(bars).select("id", "avg1HourHigh", "avg1HourHighVolume")
    joined = stats.where((F.col("highorlow") == side) & (F.col("std_price") >= min_std)) \
        .join(latest, "id")
    return (joined.where(F.col("avg1HourHighVolume") > min_high_volume)
            .select("id", "avg_price", "std_price", "avg1HourHigh", "avg1HourHighVolume",
                    round_half_up(F.try_divide("std_price", "avg_price"), 3).alias("cv"),
                    round_half_up(F.col("avg_price") - F.col("avg1HourHigh"), 2)
                    .alias("shift"))
            .orderBy(F.desc_nulls_last("cv"), "id"))


def redemption_screen(ticks: DataFrame, bars: DataFrame, catalog: DataFrame, as_of: int,
                      recent: int = 86400, min_limit: int = 70,
                      min_high_volume: float = 100, min_margin: float = 400,
                      side: str = "high") -> DataFrame:
    """Recent ticks priced well under the item's redemption value.

    The grain is the tick. Liquidity is the item's mean hourly high-side
    volume over the 24 hours before ``as_of``.
    """
    recent_ticks = (ticks.where((F.col("time") >= as_of - recent)
                                & (F.col("highorlow") == side))
                    .select(*TICK_COLUMNS).distinct())
    volume = (bars.where(F.col("time") >= as_of - 86400).groupBy("id")
              .agg(round_half_up(F.avg("avg1HourHighVolume"), 2)
                   .alias("avg_24hr_High_Volume")))
    joined = (recent_ticks.join(_usable(catalog, min_limit)
                                .select("id", "name", "highalch", "limit"), "id")
              .join(volume.where(F.col("avg_24hr_High_Volume") >= min_high_volume), "id"))
    margin = redemption_margin("highalch", "price")
    return (joined.select("id", "name", "price", "time", "highalch", "limit",
                          "avg_24hr_High_Volume", margin.alias("margin"))
            .where(F.col("margin") >= min_margin)
            .orderBy(F.desc("margin"), "id", "time"))


def watchlist_report(ticks: DataFrame, bars: DataFrame, catalog: DataFrame,
                     watch: DataFrame, as_of: int, seconds: int = 43200,
                     tz: str = DEFAULT_TZ) -> DataFrame:
    """Chosen items' recent ticks with local time, redemption margin and
    trailing 24-hour mean prices; no thresholds."""
    recent = (ticks.where(F.col("time") >= as_of - seconds)
              .join(watch.select("id").distinct(), "id", "left_semi")
              .select(*TICK_COLUMNS).distinct())
    day = (bars.where(F.col("time") >= as_of - 86400).groupBy("id")
           .agg(round_half_up(F.avg("avg1HourHigh"), 2).alias("avg_24hr_High"),
                round_half_up(F.avg("avg1HourLow"), 2).alias("avg_24hr_Low")))
    joined = recent.join(catalog.select("id", "name", "highalch"), "id").join(day, "id")
    return joined.select(
        "id", "name", "price", "time", "highorlow",
        local_time("time", tz).alias("local_time"),
        redemption_margin("highalch", "price").alias("margin"),
        "avg_24hr_High", "avg_24hr_Low")


def item_price_history(ticks: DataFrame, items: DataFrame, since: int,
                       tz: str = DEFAULT_TZ, newest_first: bool = False) -> DataFrame:
    """Chosen items' distinct ticks after ``since``, oldest (or newest) first,
    with local time. Ordered on the epoch, so a repeated daylight-saving hour
    sorts correctly."""
    chosen = (ticks.where(F.col("time") > since)
              .join(items.select("id").distinct(), "id", "left_semi")
              .select(*TICK_COLUMNS).distinct())
    return (chosen.withColumn("local_time", local_time("time", tz))
            .orderBy(F.desc("time") if newest_first else F.asc("time"), "highorlow", "price"))


def flip_margin_screen(bars: DataFrame, catalog: DataFrame, keep: float = 0.98) -> DataFrame:
    """Items worth buying at the low price and selling at the high price.

    On the newest hour of ``bars``: ``margin = round(keep * high - low, 2)``
    per unit after tax; the tradable quantity is the thinner side's volume,
    capped by the item's trade limit when it has one; ``potential`` is the
    margin on that quantity. Items with a positive margin, largest potential
    first.
    """
    now = latest_snapshot(bars).join(catalog.select("id", "name", "limit"), "id")
    volume = F.least("avg1HourHighVolume", "avg1HourLowVolume")
    quantity = F.coalesce(F.least(F.col("limit"), volume), volume)
    margin = F.round(F.lit(str(keep)).cast("decimal(10,6)") * F.col("avg1HourHigh").cast("decimal(38,10)")
                     - F.col("avg1HourLow").cast("decimal(38,10)"), 2)
    out = now.select(
        "id", "name", "time", "avg1HourHigh", "avg1HourLow", "limit",
        volume.alias("volume"), margin.cast("double").alias("margin"),
        F.round(margin * quantity.cast("decimal(38,10)"), 2).cast("double").alias("potential"))
    return out.where(F.col("margin") > 0).orderBy(F.desc_nulls_last("potential"), "id")

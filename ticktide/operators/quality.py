"""Data-quality and coverage reports over the bronze tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticktide.functions import local_time
from ticktide.functions.columns import DEFAULT_TZ
from ticktide.operators.recipes import observed_hours
from ticktide.operators.ticks import distinct_ticks, spread_ticks
from ticktide.sources.snapshots import TICK_COLUMNS


def duplicate_audit(ticks: DataFrame) -> DataFrame:
    """Row count, distinct rows, repeats, and keys carrying several prices.

    Two aggregation levels: whole rows (with their multiplicity), then the
    ``(id, time, highorlow)`` key. The ticks are hash-partitioned once on that
    key, which also satisfies the row-level grouping, so the table crosses
    the network a single time; a heavily traded item is spread by ``time``. There
    are more partitions for more ticks, so a task's memory stays the same.
    """
    keyed = spread_ticks(ticks, "id", "time", "highorlow")
    rows = keyed.groupBy(*TICK_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    keys = rows.groupBy("id", "time", "highorlow").agg(
        F.count(F.lit(1)).alias("prices"), F.sum("copies").alias("copies"))
    totals = keys.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum("prices"), F.lit(0)).cast("bigint").alias("n_distinct"),
        F.count_if(F.col("prices") > 1).cast("bigint").alias("n_conflicting_keys"),
    )
    return totals.select("n_rows", "n_distinct",
                         (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated"),
                         "n_conflicting_keys")


def data_freshness(sources: dict[str, DataFrame], tz: str = DEFAULT_TZ) -> DataFrame:
    """Newest ``time`` per named source, raw and as local wall-clock text."""
    frames = [df.agg(F.max("time").alias("max_time")).select(
        F.lit(name).alias("source"), "max_time") for name, df in sources.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.withColumn("local_time", local_time("max_time", tz))


def rows_per_time(df: DataFrame) -> DataFrame:
    """Rows per hour (repeats counted): coverage, or a staleness histogram."""
    return df.groupBy("time").agg(F.count(F.lit(1)).alias("n"))


def rows_per_item(bars: DataFrame, as_of: int | None = None,
                  lookback: int | None = None) -> DataFrame:
    """Distinct hours each item traded in, optionally within a lookback.

    ``lookback=None`` counts all history.
    """
    if as_of is not None and lookback is not None:
        bars = bars.where(F.col("time") >= as_of - lookback)
    return bars.groupBy("id").agg(F.count_distinct("time").cast("bigint").alias("hours"))


def share_above_price(ticks: DataFrame, threshold: int = 35000) -> DataFrame:
    """Share of distinct ticks priced above ``threshold`` and the count below.

    A price equal to the threshold counts in neither.
    """
    d = distinct_ticks(ticks.select(*TICK_COLUMNS))
    return d.agg(
        F.try_divide(F.count_if(F.col("price") > threshold).cast("double"),
                     F.count(F.lit(1)).cast("double")).alias("share_above"),
        F.count_if(F.col("price") < threshold).cast("bigint").alias("n_below"),
    )


def unmapped_item_report(ticks: DataFrame, bars: DataFrame, catalog: DataFrame) -> DataFrame:
    """Traded ids missing from the catalog, with tick and bar counts.

    Mapped ids, nearly all rows, are dropped before anything is shuffled for
    duplicates; each table is then reduced to one row per id.
    """
    ticks, bars = (df.join(catalog.select("id"), "id", "left_anti").select(*df.columns)
                   for df in (ticks, bars))
    t = (ticks.select(*TICK_COLUMNS).distinct().groupBy("id")
         .agg(F.count(F.lit(1)).alias("n_ticks"), F.max("time").alias("t_max")))
    b = (bars.distinct().groupBy("id")
         .agg(F.count(F.lit(1)).alias("n_bars"), F.max("time").alias("b_max")))
    both = t.join(b, "id", "full")
    return both.select(
        "id",
        F.coalesce("n_ticks", F.lit(0)).cast("bigint").alias("n_ticks"),
        F.coalesce("n_bars", F.lit(0)).cast("bigint").alias("n_bars"),
        F.greatest("t_max", "b_max").alias("last_time"),
    )


def price_gap_report(bars: DataFrame, items: DataFrame) -> DataFrame:
    """Per item of ``items`` with a bar, in how many hours its high price is observed or missing.

    Hours are those in which ``bars`` has any row. Each item's observed hours are numbered and
    sorted; ``longest_gap`` is the longest run between two neighbours or up to either end. Both
    lists are bounded by the hours that ``bars`` spans, whatever the traffic.
    """
    hours = observed_hours(bars)
    seen = F.when(F.col("avg1HourHigh").isNotNull(), F.col("time"))
    observed = (bars.join(items, "id", "left_semi").groupBy("id")
                .agg(F.sort_array(F.collect_set(seen)).alias("seen"))
                .withColumn("hours", hours))
    at = F.transform("seen", lambda t: F.array_position("hours", t).cast("int"))
    bounds = observed.select(
        "id", "seen", F.size("hours").alias("n"),
        F.concat(F.array(F.lit(0)), at, F.array(F.size("hours") + 1)).alias("at"))
    gaps = F.transform(F.slice("at", F.lit(2), F.size("at") - 1), lambda here, i: here - F.col("at")[i] - 1)
    return bounds.select(
        "id", F.size("seen").cast("bigint").alias("n_observed"),
        (F.col("n") - F.size("seen")).cast("bigint").alias("n_missing"),
        F.array_max(gaps).cast("bigint").alias("longest_gap"), F.array_max("seen").alias("last_observed"))


def imputation_error_report(bars: DataFrame) -> DataFrame:
    """How far an item's last-known high price is off, by its age in whole hours.

    Each price but an item's first is compared with the one before it, which would have stood in
    for it had it been missing. An item's price in an hour is its highest there, so the window
    runs over one row per hour at most, whatever the traffic. Prices that are null or not above
    zero count as missing.
    """
    prices = (bars.where(F.col("avg1HourHigh") > 0).groupBy("id", "time")
              .agg(F.max("avg1HourHigh").alias("price")))
    earlier = Window.partitionBy("id").orderBy("time")
    pairs = (prices.withColumns({"known": F.lag("price").over(earlier), "since": F.lag("time").over(earlier)})
             .where(F.col("known").isNotNull())
             .select("id", F.floor((F.col("time") - F.col("since")) / 3600).cast("bigint").alias("age_hours"),
                     (F.abs(F.col("known") - F.col("price")) / F.col("price")).alias("error")))
    # Items first: counting distinct ones then needs no second pass over the pairs.
    per_item = pairs.groupBy("age_hours", "id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("error").alias("total"), F.max("error").alias("most"))
    return per_item.groupBy("age_hours").agg(
        F.sum("n").alias("n_prices"), F.count(F.lit(1)).alias("n_items"),
        (F.sum("total") / F.sum("n")).alias("mean_error"), F.max("most").alias("max_error"))

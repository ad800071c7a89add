"""Hourly-bar and tick operators: cleansing, enrichment, latest prices.

Scale notes. Bars are keyed by ``(id, time)``; an item has at most one row
per hour it traded, so per-item groups are bounded by the number of hours,
not by traffic. Ticks are the large table and one item may carry a large
share of them, so tick operators aggregate with map-side partial
aggregation (``groupBy``) rather than windows partitioned by item. The
catalog is a dimension bounded by the item-id domain; joins to it are left
to the planner, which broadcasts it when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` (re-checked at run time by AQE)
and falls back to a sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticktide.sources.snapshots import BAR_COLUMNS, TICK_COLUMNS

MIN_VOLUME = 10
CATALOG_ATTRS = ["name", "highalch", "limit", "members"]
ENRICHED_BAR_COLUMNS = BAR_COLUMNS + CATALOG_ATTRS
ENRICHED_TICK_COLUMNS = TICK_COLUMNS + CATALOG_ATTRS
MEASURES = ["avg1HourHigh", "avg1HourHighVolume", "avg1HourLow", "avg1HourLowVolume"]


def filter_liquid(bars: DataFrame, min_volume: int = MIN_VOLUME) -> DataFrame:
    """Bars where **both** sides traded strictly more than ``min_volume``."""
    return bars.where((F.col("avg1HourHighVolume") > min_volume)
                      & (F.col("avg1HourLowVolume") > min_volume))


def enrich_hourly(bars: DataFrame, catalog: DataFrame) -> DataFrame:
    """Inner join to the catalog on id; bars of unmapped items vanish."""
    return bars.join(catalog.select("id", *CATALOG_ATTRS), "id") \
        .select(*ENRICHED_BAR_COLUMNS)


def enrich_ticks(ticks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left join to the catalog on id; unmapped items keep null attributes."""
    return ticks.join(catalog.select("id", *CATALOG_ATTRS), "id", "left") \
        .select(*ENRICHED_TICK_COLUMNS)


def mapped(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows whose id is in the catalog (a semi join; no columns added)."""
    return df.join(catalog.select("id"), "id", "left_semi").select(*df.columns)


def priced_bars(bars_raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct liquid bars of catalogued items: the bars recipes are priced on."""
    return mapped(filter_liquid(bars_raw.dropDuplicates()), catalog)


def enriched_bars(bars_raw: DataFrame, catalog: DataFrame, distinct: bool = True) -> DataFrame:
    """Cleansed (liquid) bars with catalog attributes."""
    bars = bars_raw.dropDuplicates() if distinct else bars_raw
    return enrich_hourly(filter_liquid(bars), catalog)


def latest_time(df: DataFrame, col: str = "time") -> Column:
    """The table-wide maximum of ``col`` as a scalar subquery.

    The subquery yields one value, so nothing is collected to the driver
    and the filter it feeds stays inside one plan.
    """
    return df.select(F.max(col)).scalar()


def latest_snapshot(df: DataFrame) -> DataFrame:
    """All rows at the table-wide newest time."""
    return df.where(F.col("time") == latest_time(df))


def latest_per_item(df: DataFrame, key: str = "id") -> DataFrame:
    """Each item's rows at its own maximum time; ties are all kept.

    Planned as a partial aggregate of the per-item maximum followed by a
    join back on ``(id, time)``, so a heavily traded item does not pile
    into one window partition.
    """
    newest = df.groupBy(key).agg(F.max("time").alias("time"))
    return df.join(newest, [key, "time"], "left_semi").select(*df.columns)


def items_missing_now(candidates: DataFrame, items: DataFrame) -> DataFrame:
    """Last-known rows of ``items`` that have no row at the newest time.

    ``candidates`` are the priced rows; ``items`` is a one-column frame of
    ids to consider. Items never priced give nothing.
    """
    now = latest_time(candidates)
    relevant = candidates.join(items.select("id").distinct(), "id", "left_semi")
    latest = latest_per_item(relevant)
    return latest.where(F.col("time") < now)


def impute_latest_prices(bars: DataFrame, items: DataFrame) -> DataFrame:
    """Prices for the newest hour, with last-known bars for absent items.

    Every bar at the newest time ``T`` is kept as observed. Each item of
    ``items`` with no bar at ``T`` but some earlier bar contributes its
    bars at its own latest time, volumes included, restamped to ``T`` and
    flagged ``imputed``. Staleness is unbounded.
    """
    now = latest_time(bars)
    observed = bars.where(F.col("time") == now).select(
        *BAR_COLUMNS, F.lit(False).alias("imputed"))
    stale = items_missing_now(bars, items).select(
        "id", *MEASURES, now.alias("time"), F.lit(True).alias("imputed"))
    return observed.unionByName(stale)


def one_bar_per_hour(bars: DataFrame) -> DataFrame:
    """One bar per ``(id, time)``.

    Repeated keys with different prices are rare feed glitches; the bar with
    the largest high price (then low price, then volumes) is kept so results
    are deterministic. Aggregated with ``max`` over a struct, which plans as
    a partial hash aggregate.
    """
    best = F.max(F.struct(*[F.col(m) for m in MEASURES])).alias("_bar")
    return (bars.groupBy("id", "time").agg(best)
            .select("id", *[F.col(f"_bar.{m}").alias(m) for m in MEASURES], "time"))


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct."""
    return df.dropDuplicates()


def filter_recent(df: DataFrame, as_of: int, seconds: int, inclusive: bool = True) -> DataFrame:
    """Rows traded within ``seconds`` before ``as_of``; no upper bound."""
    cut = as_of - seconds
    return df.where(F.col("time") >= cut) if inclusive else df.where(F.col("time") > cut)


def filter_time_range(df: DataFrame, start: int, end: int) -> DataFrame:
    """Rows with ``start <= time <= end``."""
    return df.where(F.col("time").between(start, end))


def filter_items(df: DataFrame, include: DataFrame | None = None,
                 exclude: DataFrame | None = None) -> DataFrame:
    """Apply watch-lists given as one-column DataFrames of ids.

    Lists are joined (semi/anti) rather than inlined as ``IN`` literals, so
    they can be of any length.
    """
    cols = df.columns
    if include is not None:
        df = df.join(include.select("id").distinct(), "id", "left_semi")
    if exclude is not None:
        df = df.join(exclude.select("id").distinct(), "id", "left_anti")
    return df.select(*cols)


def filter_attributes(ticks: DataFrame, catalog: DataFrame, max_price: int = 10000,
                      min_limit: int = 70, side: str = "high", members: bool | None = None) -> DataFrame:
    """Cheap ticks on one side for items with a usable trade limit.

    A null limit, or an unmapped id, fails the test. ``members`` keeps only the items that need
    a membership, or only those that don't.
    """
    if members is not None:
        catalog = catalog.where(F.col("members") == str(members).lower())
    joined = ticks.join(catalog.select("id", "limit"), "id", "left")
    return (joined.where((F.col("price") < max_price) & (F.col("limit") >= min_limit)
                         & (F.col("highorlow") == side))
            .select(*TICK_COLUMNS, "limit"))


def split_observed_missing(grid: DataFrame, col: str = "avg1HourHigh") -> tuple[DataFrame, DataFrame]:
    """Split dense grid rows on whether ``col`` is present."""
    return grid.where(F.col(col).isNotNull()), grid.where(F.col(col).isNull())


def project_price_role(bars: DataFrame, role: str) -> DataFrame:
    """Bars renamed for a recipe role: ``id_<role>`` and ``<role>_avg_high`` etc."""
    return bars.select(
        F.col("id").alias(f"id_{role}"), "time",
        F.col("avg1HourHigh").alias(f"{role}_avg_high"),
        F.col("avg1HourHighVolume").alias(f"{role}_high_volume"),
        F.col("avg1HourLow").alias(f"{role}_avg_low"),
        F.col("avg1HourLowVolume").alias(f"{role}_low_volume"))


def rank_by_metric(df: DataFrame, metric: str, descending: bool = True,
                   keys: tuple[str, ...] = ("id",), n: int | None = None) -> DataFrame:
    """Global sort on a metric (ties by ``keys``); ``n`` keeps the top rows.

    With ``n`` Spark plans a top-k (``TakeOrderedAndProject``) instead of a
    full sort.
    """
    order = F.desc_nulls_last(metric) if descending else F.asc_nulls_last(metric)
    out = df.orderBy(order, *keys)
    return out.limit(n) if n is not None else out

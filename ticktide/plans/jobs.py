"""Batch jobs that maintain the bronze, silver and gold tables.

Every job writes through a :class:`~ticktide.sources.tables.TableStore` and
is safe to replay: inserts are keyed anti-joins, rewrites replace a table
only after the new version is complete. The ``run_*`` functions take a store
and DataFrames; the ``(spark, folder)`` functions run a job over a market
folder into a fresh store under the session's checkpoint folder, seeded from
the folder's bronze tables without copying them, and return the job's main
table as read back from storage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktide import schemas
from ticktide.operators import prices, recipes
from ticktide.operators.ticks import distinct_ticks
from ticktide.plans.inputs import REPORT_AS_OF, MarketTables
from ticktide.session import checkpoint_root, fresh_work_dir
from ticktide.sources import dimensions, snapshots
from ticktide.sources.tables import (
    TableStore,
    enforce_contract,
    merge_insert_batch,
    merge_insert_new,
    rows_of_new_batches,
    rows_with_new_keys,
    update_matched,
    value_range,
)

log = logging.getLogger(__name__)

TICK_KEY = ["id", "time", "highorlow"]
BAR_KEY = ["id", "time"]
PROFIT_KEY = ["time", "id_output", "skill"]


def new_store(spark: SparkSession, purpose: str) -> TableStore:
    checkpoint_root(spark)
    return TableStore(spark, fresh_work_dir(spark, purpose))


def _write_checked(store: TableStore, df: DataFrame, name: str, schema) -> DataFrame:
    """Replace ``name`` with rows meeting ``schema``; quarantine the rest."""
    accepted, rejected = enforce_contract(df, schema)
    store.create(name, schema)
    store.replace(accepted, name)
    store.replace(rejected, f"{name}_rejected")
    return store.read(name)


def _row_counts(store: TableStore, job: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """Record a job's row counts before and after in the ``audit`` table."""
    rows_after = after.select(F.count(F.lit(1))).scalar()
    counts = before.agg(F.count(F.lit(1)).alias("rows_before")).select(
        F.lit(job).alias("job"), "rows_before", rows_after.alias("rows_after"))
    store.append(counts, "audit")
    return counts


def quarantine(store: TableStore, landed: DataFrame, name: str, hourly: bool = False) -> None:
    """Record landed files that cannot be parsed, once per path."""
    store.create(name, schemas.SNAPSHOT_FILES)
    merge_insert_new(store, name, snapshots.unreadable(landed, hourly), ["path"], return_inserted=False)


# ---- dimensions -------------------------------------------------------------
def run_dimension_load(store: TableStore, catalog_raw: DataFrame, sheets: DataFrame,
                       shops_raw: DataFrame) -> DataFrame:
    """Load catalog, recipes and shops into typed tables, replacing each whole.

    Writes ``item_mapping``; raw and resolved recipe lines and recipe xp;
    raw and resolved shop prices. Rows that break a NOT NULL column or a
    type go to ``<table>_rejected``; unreadable recipe lines go to
    ``recipe_lines_quarantine``. Returns the resolved recipe lines.
    """
    catalog = _write_checked(store, dimensions.load_item_catalog(catalog_raw),
                             "item_mapping", schemas.ITEM_MAPPING)
    lines = _write_checked(store, dimensions.read_recipe_lines(sheets),
                           "recipe_lines", schemas.RECIPE_LINES)
    store.replace(dimensions.rejected_recipe_lines(sheets), "recipe_lines_quarantine")
    _write_checked(store, dimensions.resolve_recipe_lines(lines, catalog),
                   "recipe_lines_resolved", schemas.RECIPE_LINES_RESOLVED)
    xp = _write_checked(store, dimensions.read_recipe_xp(sheets), "recipe_xp",
                        schemas.RECIPE_XP)
    _write_checked(store, dimensions.resolve_recipe_xp(xp, catalog), "recipe_xp_resolved",
                   schemas.RECIPE_XP_RESOLVED)
    shops = _write_checked(store, dimensions.load_shop_listing(shops_raw), "shop_prices",
                           schemas.SHOP_PRICES)
    _write_checked(store, dimensions.resolve_shop_items(shops, catalog),
                   "shop_prices_resolved", schemas.SHOP_PRICES_RESOLVED)
    return store.read("recipe_lines_resolved")


def dimension_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load all dimensions of a market folder; returns resolved recipe lines."""
    m = MarketTables(spark, folder)
    store = new_store(spark, "dimensions")
    return run_dimension_load(store, m.table("item_catalog"), m.sheets,
                              m.table("shop_listings"))


def load_item_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the item mapping table from the raw catalog; returns it."""
    store = new_store(spark, "item-mapping")
    raw = MarketTables(spark, folder).table("item_catalog")
    return _write_checked(store, dimensions.load_item_catalog(raw), "item_mapping",
                          schemas.ITEM_MAPPING)


def load_shop_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the shop price table from raw listings; returns it."""
    store = new_store(spark, "shop-prices")
    raw = MarketTables(spark, folder).table("shop_listings")
    return _write_checked(store, dimensions.load_shop_listing(raw), "shop_prices",
                          schemas.SHOP_PRICES)


def read_recipe_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write readable recipe lines and quarantine unreadable ones; returns
    the readable lines."""
    store = new_store(spark, "recipe-lines")
    sheets = MarketTables(spark, folder).sheets
    store.replace(dimensions.rejected_recipe_lines(sheets), "recipe_lines_quarantine")
    return _write_checked(store, dimensions.read_recipe_lines(sheets), "recipe_lines",
                          schemas.RECIPE_LINES)


def read_recipe_xp(spark: SparkSession, folder: str) -> DataFrame:
    """Every sheet row's xp reward; rows without a numeric xp are kept out
    of the typed ``recipe_xp`` table (they land in ``recipe_xp_rejected``)."""
    store = new_store(spark, "recipe-xp")
    xp = dimensions.read_recipe_xp(MarketTables(spark, folder).sheets)
    _write_checked(store, xp, "recipe_xp", schemas.RECIPE_XP)
    return xp


# ---- landed files -------------------------------------------------------------
def validate_tick_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Validate landed tick files and quarantine the unusable ones."""
    raw = MarketTables(spark, folder).tick_snapshots
    report = snapshots.validate_snapshots(raw)
    store = new_store(spark, "tick-validation")
    store.replace(snapshots.unreadable(raw), "tick_snapshots_quarantine")
    return report


def enforce_bar_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Split parsed hourly bars into rows the bronze table accepts and rows
    it rejects; write both. Returns every row with its verdict."""
    checked = snapshots.check_hourly_bars(MarketTables(spark, folder).hour_snapshots)
    accepted = F.col("reason").isNull()
    store = new_store(spark, "bar-contract")
    store.create("bars", schemas.BARS)
    store.append(checked.where(accepted), "bars")
    store.replace(checked.where(~accepted), "bars_rejected")
    return checked.select("path", "id", "avg1HourHighVolume", "avg1HourLowVolume", "time",
                          accepted.alias("accepted"), "reason")


# ---- ticks ----------------------------------------------------------------------
def run_tick_ingest(store: TableStore, polls: DataFrame, catalog: DataFrame, as_of: int,
                    lookback: int = 900, maintain: bool = True, ttl: int = 86400) -> DataFrame:
    """Landed polls -> raw ticks -> cleansed -> enriched, then maintenance.

    Unreadable polls are quarantined. Parsed ticks are appended to
    ``ticks_raw``; distinct raw ticks traded after ``as_of - lookback`` are
    merged insert-only into ``ticks_cleansed`` (keyed by item, time and side;
    stored rows never change), and every cleansed tick whose key is not yet
    in ``ticks_enriched`` is added there with catalog attributes, so a run
    interrupted between the two steps is completed by the next one. With ``maintain`` the raw table is then compacted and expired.
    Returns the enriched table.
    """
    store.create("ticks_raw", schemas.TICKS_RAW)
    store.create("ticks_cleansed", schemas.TICKS_CLEANSED)
    store.create("ticks_enriched", schemas.TICKS_ENRICHED)
    since = as_of - lookback
    unfinished = _unfinished_tick_runs(store)
    store.append(_tick_runs(store, [(as_of, since)], False), "tick_ingest_runs")
    quarantine(store, polls, "tick_snapshots_quarantine")
    store.append(snapshots.parse_tick_snapshots(polls), "ticks_raw")
    recent = prices.filter_recent(store.read("ticks_raw"), as_of, lookback, inclusive=False)
    # Keys include the trade time, so only stored rows after ``since`` can match.
    merge_insert_new(store, "ticks_cleansed", recent.dropDuplicates(), TICK_KEY,
                     return_inserted=False, within=F.col("time") > since)
    # Cleansed rows not yet enriched were written by this run or by one that
    # stopped early; none is older than the earliest such run's ``since``.
    bound = None if unfinished is None else min([since] + [r[1] for r in unfinished])
    cleansed, enriched = store.read("ticks_cleansed"), store.read("ticks_enriched")
    if bound is not None:
        cleansed = cleansed.where(F.col("time") > bound)
        enriched = enriched.where(F.col("time") > bound)
    pending = rows_with_new_keys(enriched, cleansed, TICK_KEY)
    store.append(prices.enrich_ticks(pending, catalog), "ticks_enriched")
    store.append(_tick_runs(store, sorted({(as_of, since), *(unfinished or [])}), True),
                 "tick_ingest_runs")
    if maintain:
        run_tick_compaction(store, after=as_of - ttl)
    return store.read("ticks_enriched")


def _tick_runs(store: TableStore, runs: list[tuple[int, int]], done: bool) -> DataFrame:
    return store.spark.createDataFrame([(a, b, done) for a, b in runs], schemas.TICK_INGEST_RUNS)


def _unfinished_tick_runs(store: TableStore) -> list[tuple[int, int]] | None:
    """``(as_of, since)`` of logged runs that started and never finished, or
    ``None`` for a store without a run log (its history is unknown, so the
    next run compares whole tables once). Only runs that stopped early are
    listed, so the list stays short."""
    if not store.exists("tick_ingest_runs"):
        store.create("tick_ingest_runs", schemas.TICK_INGEST_RUNS)
        return None
    runs = store.read("tick_ingest_runs")
    unfinished = (runs.where(~F.col("done"))
                  .join(runs.where("done").select("as_of"), "as_of", "left_anti")
                  .select("as_of", "since").distinct())
    return [(r["as_of"], r["since"]) for r in unfinished.collect()]


def run_tick_compaction(store: TableStore, after: int | None = None) -> DataFrame:
    """Rewrite ``ticks_raw`` without repeated rows; audit the counts.

    With ``after``, the same rewrite also drops ticks traded at that time or
    earlier, before they are shuffled.

    Rows are range-partitioned on trade time before the distinct (the one
    shuffle; repeats of a tick come from separate polls, so a map-side
    distinct would remove little), so each written file covers its own time
    range and the trailing-window reads of later runs skip whole files by
    their Parquet statistics.
    """
    before = store.read("ticks_raw")
    kept = before if after is None else before.where(F.col("time") > after)
    store.replace(kept.repartitionByRange("time").dropDuplicates(), "ticks_raw")
    return _row_counts(store, "tick_raw_compaction", before, store.read("ticks_raw"))


def run_tick_retention(store: TableStore, as_of: int, ttl: int = 86400) -> DataFrame:
    """Keep raw ticks traded after ``as_of - ttl`` (trade time, not arrival)."""
    before = store.read("ticks_raw")
    store.replace(before.where(F.col("time") > as_of - ttl), "ticks_raw")
    return _row_counts(store, "tick_raw_retention", before, store.read("ticks_raw"))


def _tick_store(spark: SparkSession, folder: str, purpose: str) -> TableStore:
    store = new_store(spark, purpose)
    store.create("ticks_raw", schemas.TICKS_RAW, seeds=[f"{folder.rstrip('/')}/ticks_raw.parquet"])
    return store


def tick_ingest_job(spark: SparkSession, folder: str, as_of: int = REPORT_AS_OF,
                    lookback: int = 900) -> DataFrame:
    """Ingest the folder's landed polls on top of its raw tick table."""
    m = MarketTables(spark, folder)
    store = _tick_store(spark, folder, "tick-ingest")
    return run_tick_ingest(store, m.tick_snapshots, m.catalog, as_of, lookback)


def tick_raw_compaction_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the raw tick table without repeated rows; returns it."""
    store = _tick_store(spark, folder, "tick-compaction")
    counts = run_tick_compaction(store).collect()
    log.info("tick compaction: %s", counts)
    return store.read("ticks_raw")


def tick_raw_retention_job(spark: SparkSession, folder: str, as_of: int = REPORT_AS_OF,
                           ttl: int = 86400) -> DataFrame:
    """Expire raw ticks older than ``ttl`` before ``as_of``; returns the table."""
    store = _tick_store(spark, folder, "tick-retention")
    counts = run_tick_retention(store, as_of, ttl).collect()
    log.info("tick retention: %s", counts)
    return store.read("ticks_raw")


def merge_insert_new_ticks(spark: SparkSession, folder: str, stored_before: int = 1738630800,
                           source_from: int = 1738627200) -> DataFrame:
    """Insert-only merge of recent raw and landed ticks into a cleansed table.

    The target starts as the distinct raw ticks before ``stored_before``;
    the source is the distinct raw ticks from ``source_from`` on plus every
    landed poll's ticks. The overlap exercises keys already stored. The
    polls are parsed once.
    """
    m = MarketTables(spark, folder)
    store = new_store(spark, "tick-merge")
    store.create("ticks_cleansed", schemas.TICKS_CLEANSED)
    store.append(distinct_ticks(m.ticks.where(F.col("time") < stored_before)), "ticks_cleansed")
    landed = (m.ticks.where(F.col("time") >= source_from)
              .unionByName(snapshots.parse_tick_snapshots(m.tick_snapshots)).checkpoint())
    merge_insert_new(store, "ticks_cleansed", distinct_ticks(landed), TICK_KEY, return_inserted=False,
                     within=value_range(landed, "time"))
    return store.read("ticks_cleansed")


# ---- hourly bars -------------------------------------------------------------------
def refresh_last_price(store: TableStore, new_rows: DataFrame,
                       name: str = "bars_last_enriched") -> None:
    """Upsert each item's latest bar: the table becomes, per item, every
    distinct row at the newest time over stored and new rows. An older bar
    arriving late never replaces a newer one; replaying a batch is a no-op.
    The table holds one row per item (plus rare ties), so it is rewritten
    whole."""
    combined = store.read(name).unionByName(new_rows)
    store.replace(prices.latest_per_item(combined).dropDuplicates(), name)


def hour_manifest(store: TableStore, table: str) -> str:
    """Name of the table listing the hours ``table`` holds.

    Layers are written one whole hour at a time, so a small table of hours
    tells which hours a layer still lacks without scanning it. A missing
    manifest is built once from the layer itself.
    """
    name = f"{table}_hours"
    if not store.exists(name):
        store.create(name, schemas.HOURS)
        if store.holds_files(table):
            store.append(store.read(table).select("time").distinct(), name)
    return name


def pending_hours(hours_below: DataFrame, done: DataFrame) -> list[int]:
    """Hours present below and not yet processed, as a sorted list.

    The list has one value per hour of history at most, so it is collected
    and used as a literal ``time IN (...)`` filter, which Parquet row-group
    statistics prune on; the large tables are then read only where needed.
    """
    todo = (hours_below.select("time").distinct()
            .join(done.select("time").distinct(), "time", "left_anti"))
    return sorted(r.time for r in todo.collect())


def insert_hours(store: TableStore, table: str, rows: DataFrame, hours: list[int]) -> None:
    """Append ``rows`` of ``hours`` that ``table`` does not hold, then record
    the hours. The hour-level anti-join reads the target only at those
    hours, and makes a replay after an interruption insert nothing twice."""
    if not hours:
        return
    in_hours = F.col("time").isin(hours)
    stored = store.read(table).where(in_hours)
    store.append(rows_of_new_batches(stored, rows.where(in_hours), "time"), table)
    spark = store.spark
    store.append(spark.createDataFrame([(h,) for h in hours], schemas.HOURS),
                 hour_manifest(store, table))


def run_hourly_ingest(store: TableStore, landed: DataFrame, catalog: DataFrame,
                      lines: DataFrame) -> DataFrame:
    """Landed hourly snapshots through bronze, silver and gold.

    1. Parse with the fixed schema; unreadable files go to quarantine.
    2. Insert bars of hours bronze does not hold at all.
    3. Insert-only merge of liquid bars into ``bars_cleansed`` and, with
       catalog attributes, into ``bars_enriched``.
    4. Upsert the last-price table with the enriched hours it has not yet
       folded in, so a late, older hour still updates items whose last bar
       predates it.
    5. Insert-only merge of the newest hour's recipe profit into gold, priced
       from the last-price table (one row per item).

    Each layer keeps a manifest of its hours (``<layer>_hours``); a step
    reads the hours the layer below has and this one lacks, and only those
    hours of the large tables. An interrupted run is completed by the next
    one, and a replay changes no table. Returns the last-price table.
    """
    for name, schema in (("bars", schemas.BARS), ("bars_cleansed", schemas.BARS),
                         ("bars_enriched", schemas.BARS_ENRICHED),
                         ("bars_last_enriched", schemas.BARS_ENRICHED),
                         ("recipe_profit", schemas.RECIPE_PROFIT)):
        store.create(name, schema)
    quarantine(store, landed, "hour_snapshots_quarantine", hourly=True)
    parsed = snapshots.landed_bars(landed).checkpoint()  # read twice below
    bronze_hours = store.read(hour_manifest(store, "bars"))
    insert_hours(store, "bars", parsed, pending_hours(parsed, bronze_hours))

    layers = (("bars", "bars_cleansed", lambda df: prices.filter_liquid(df).dropDuplicates()),
              ("bars_cleansed", "bars_enriched", lambda df: prices.enrich_hourly(df, catalog)))
    for below, table, step in layers:
        hours = pending_hours(store.read(hour_manifest(store, below)),
                              store.read(hour_manifest(store, table)))
        insert_hours(store, table, step(store.read(below).where(F.col("time").isin(hours))),
                     hours)

    hours = pending_hours(store.read(hour_manifest(store, "bars_enriched")),
                          store.read(hour_manifest(store, "bars_last_enriched")))
    if hours:
        refresh_last_price(store, store.read("bars_enriched").where(F.col("time").isin(hours)))
        store.append(store.spark.createDataFrame([(h,) for h in hours], schemas.HOURS),
                     hour_manifest(store, "bars_last_enriched"))
    current = store.read("bars_last_enriched").select(*snapshots.BAR_COLUMNS)
    merge_insert_new(store, "recipe_profit", recipes.recipe_profit(current, lines), PROFIT_KEY,
                     return_inserted=False)
    return store.read("bars_last_enriched")


def _bar_store(spark: SparkSession, folder: str, purpose: str) -> TableStore:
    store = new_store(spark, purpose)
    store.create("bars", schemas.BARS, seeds=[f"{folder.rstrip('/')}/bars_raw.parquet"])
    return store


def hourly_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the folder's landed hourly snapshots on top of its bronze bars."""
    m = MarketTables(spark, folder)
    store = _bar_store(spark, folder, "hourly-ingest")
    return run_hourly_ingest(store, m.hour_snapshots, m.catalog, m.recipe_lines)


def merge_insert_batch_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze bars plus landed hours that bronze does not hold at all."""
    m = MarketTables(spark, folder)
    store = _bar_store(spark, folder, "bar-batch-merge")
    landed = snapshots.landed_bars(m.hour_snapshots)
    merge_insert_batch(store, "bars", landed, "time", return_inserted=False,
                       within=value_range(landed, "time"))
    return store.read("bars")


def _last_price_merge(spark: SparkSession, folder: str, insert_missing: bool,
                      stored_before: int) -> DataFrame:
    m = MarketTables(spark, folder)
    enriched = prices.enriched_bars(m.bars, m.catalog)
    store = new_store(spark, "last-price")
    store.create("bars_last_enriched", schemas.BARS_ENRICHED)
    store.replace(prices.latest_per_item(enriched.where(F.col("time") < stored_before)),
                  "bars_last_enriched")
    source = prices.latest_per_item(enriched)
    merged = update_matched(store.read("bars_last_enriched"), source, ["id"], insert_missing,
                            order_col="time" if insert_missing else None)
    store.replace(merged, "bars_last_enriched")
    return store.read("bars_last_enriched")


def last_price_update_only(spark: SparkSession, folder: str,
                           stored_before: int = 1738540800) -> DataFrame:
    """Update-only merge: stored items take their newest bar, new items are ignored."""
    return _last_price_merge(spark, folder, False, stored_before)


def last_price_upsert(spark: SparkSession, folder: str,
                      stored_before: int = 1738540800) -> DataFrame:
    """Upsert: stored items take their newest bar and unseen items are added."""
    return _last_price_merge(spark, folder, True, stored_before)


# ---- gold ----------------------------------------------------------------------
def recipe_profit_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the newest hour's recipe profit into the gold table; returns it."""
    m = MarketTables(spark, folder)
    store = new_store(spark, "gold")
    store.create("recipe_profit", schemas.RECIPE_PROFIT)
    merge_insert_new(store, "recipe_profit", recipes.recipe_profit(m.liquid_bars, m.recipe_lines),
                     PROFIT_KEY, return_inserted=False)
    return store.read("recipe_profit")


def run_profit_backfill(store: TableStore, bars: DataFrame, lines: DataFrame,
                        mode: str = "previous", return_inserted: bool = True) -> DataFrame | None:
    """Insert profit rows for every hour the gold table lacks; stored rows
    are left as they are. Returns the inserted rows."""
    store.create("recipe_profit", schemas.RECIPE_PROFIT)
    history = recipes.recipe_profit_history(bars, lines, mode)
    return merge_insert_new(store, "recipe_profit", history, PROFIT_KEY, return_inserted)


def recipe_profit_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Gold after the hourly job's newest hour plus a backfill of all others."""
    m = MarketTables(spark, folder)
    store = new_store(spark, "gold-backfill")
    store.create("recipe_profit", schemas.RECIPE_PROFIT)
    bars, lines = m.priced_bars, m.recipe_lines
    merge_insert_new(store, "recipe_profit", recipes.recipe_profit(bars, lines), PROFIT_KEY,
                     return_inserted=False)
    run_profit_backfill(store, bars, lines, return_inserted=False)
    return store.read("recipe_profit")

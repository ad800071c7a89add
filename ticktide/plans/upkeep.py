"""Jobs that correct stored tables: late ticks, repeats, expired days, outliers, missing bars.

They change only the parts of a table that need it, can be stopped at any step and run again,
and do nothing on a second run. The ``run_*`` functions take tables; the ``(spark, folder)``
functions apply them to a market folder in a fresh store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktide import schemas
from ticktide.operators import prices, ticks
from ticktide.plans.inputs import REPORT_AS_OF, MarketTables
from ticktide.plans.jobs import BAR_KEY, new_store, refresh_last_price, run_dimension_load
from ticktide.session import checkpoint_root, fresh_work_dir
from ticktide.sources import dimensions, snapshots
from ticktide.sources.day_tables import DAY, DayTable, trade_day
from ticktide.sources.tables import TableStore, rows_with_new_keys

DAY_REPORT = "day date, n_stored long, n_new long, n_distinct long, changed boolean, expired boolean"


# ---- ticks by day ------------------------------------------------------------
def _day_names(df: DataFrame, time: str = "time") -> list[str]:
    """The days that ``df`` touches; one value for each day of history at most."""
    return [r.day for r in df.select(trade_day(time).cast("string").alias("day")).distinct().collect()]


def run_tick_day_load(table: DayTable, landed: DataFrame, as_of: int, ttl: int = DAY) -> DataFrame:
    """Add landed ticks to a table split by day, remove repeated rows, then expire old days.

    Only days that landed ticks touch, and days not yet known to be free of repeats, are read; only
    those that change are written. A day expires whole, once it ended ``ttl`` seconds before
    ``as_of``. Returns a row of counts for each day.
    """
    stored = table.days()
    touched = _day_names(landed)
    suspects = [day for day, entry in stored.items() if day in touched or not entry["distinct"]]
    merged = (table.read(suspects).withColumn("stored", F.lit(1))
              .unionByName(landed.withColumn("stored", F.lit(0)))
              .groupBy(*snapshots.TICK_COLUMNS).agg(F.sum("stored").alias("stored")))
    counts = merged.groupBy(trade_day().alias("day")).agg(
        F.sum("stored").alias("n_stored"), F.count_if(F.col("stored") == 0).alias("n_new"),
        F.count(F.lit(1)).alias("n_distinct")).select(F.col("day").cast("string").alias("day"),
                                                      "n_stored", "n_new", "n_distinct").collect()
    found = {day: tuple(n) for day, *n in counts}
    found |= {day: (entry["rows"], 0, entry["rows"]) for day, entry in stored.items() if day not in found}
    changed = {day for day, (n_stored, n_new, n_distinct) in found.items() if n_new or n_stored > n_distinct}
    report = (table.spark.createDataFrame([(day, *n, day in changed) for day, n in found.items()], (
        "day string, n_stored long, n_new long, n_distinct long, changed boolean"))
        .withColumn("day", F.col("day").cast("date"))
        .withColumn("expired", (F.unix_date("day") + 1).cast("bigint") * DAY <= as_of - ttl)
        .select("day", "n_stored", "n_new", "n_distinct", "changed", "expired"))
    expired = {str(r.day) for r in report.where("expired").select("day").collect()}
    rewritten = sorted(changed - expired)
    rows = merged.where(trade_day().cast("string").isin(rewritten))
    table.replace_days(rows, rewritten + sorted(expired & stored.keys()), distinct=True)
    table.mark_distinct(sorted(found.keys() - changed))
    return report


def tick_day_table_job(spark: SparkSession, folder: str, as_of: int = REPORT_AS_OF) -> DataFrame:
    """Split the folder's raw ticks by day, then load its landed polls and expire old days."""
    m = MarketTables(spark, folder)
    checkpoint_root(spark)
    table = DayTable(spark, fresh_work_dir(spark, "ticks-by-day"), schemas.TICKS_RAW)
    table.replace_days(m.ticks)
    report = run_tick_day_load(table, snapshots.parse_tick_snapshots(m.tick_snapshots), as_of)
    table.remove_superseded()
    return report


# ---- candles ---------------------------------------------------------------------
def _day_digests(candles: DataFrame) -> dict:
    """A digest of each day's candles; one row for each day."""
    row = F.xxhash64(*schemas.CANDLES.names)
    found = candles.groupBy(trade_day("hour").cast("string").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(row).alias("all"), F.bit_xor(F.hash(row)).alias("more"))
    return {r.day: tuple(r)[1:] for r in found.collect()}


def run_candles(table: DayTable, all_ticks: DataFrame, new_ticks: DataFrame | None = None) -> None:
    """Bring stored candles up to ``all_ticks``, of which ``new_ticks`` are new (default: all).

    A late tick corrects the candle of the hour it was traded in. Only days with new ticks are
    computed, and only those with other candles than before are written.
    """
    days = None
    if new_ticks is not None:
        days = _day_names(new_ticks)
        all_ticks = all_ticks.where(trade_day().cast("string").isin(days))
    fresh = ticks.hourly_candles(all_ticks)
    before, after = _day_digests(table.read(days)), _day_digests(fresh)
    changed = sorted(day for day in before.keys() | after.keys() if before.get(day) != after.get(day))
    if changed:
        table.replace_days(fresh.where(trade_day("hour").cast("string").isin(changed)), changed)


def tick_candle_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly candles of all raw ticks of a folder, written to a table and read back."""
    checkpoint_root(spark)
    table = DayTable(spark, fresh_work_dir(spark, "tick-candles"), schemas.CANDLES, time="hour")
    run_candles(table, MarketTables(spark, folder).ticks)
    return table.read()


# ---- outliers --------------------------------------------------------------------
def remove_outlier_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw ticks without those priced far from their item's mean.

    Both kinds are written in one pass; the outliers are the quarantine.
    """
    checkpoint_root(spark)
    path = fresh_work_dir(spark, "tick-outliers")
    flagged = ticks.flag_outliers(MarketTables(spark, folder).ticks)
    flagged.write.partitionBy("outlier").parquet(path)
    return spark.read.schema(flagged.schema).parquet(path).where(~F.col("outlier")).drop("outlier")


# ---- partly loaded hours ---------------------------------------------------------------
def run_hour_repair(store: TableStore, landed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add landed bars to hours that bronze holds without them, and carry them through the layers.

    What is missing is first noted in ``bars_repaired``. Each layer then gets the noted bars whose
    item and hour it lacks, so a run that stopped between two layers is completed by the next.
    Stored bars never change. Bars that break the table's contract go to ``bars_rejected``.
    Returns all bars added so far.
    """
    for name, schema in (("bars", schemas.BARS), ("bars_cleansed", schemas.BARS), ("bars_repaired", schemas.BARS),
                         ("bars_enriched", schemas.BARS_ENRICHED)):
        store.create(name, schema)
    checked = snapshots.check_hourly_bars(landed)
    rejected = checked.where(F.col("reason").isNotNull())
    store.create("bars_rejected", rejected.schema)
    store.append(rejected.subtract(store.read("bars_rejected")), "bars_rejected")

    accepted = checked.where(F.col("reason").isNull()).select(*snapshots.BAR_COLUMNS).dropDuplicates()
    landed_hours = [r.time for r in accepted.select("time").distinct().collect()]  # one for each file at most
    in_hours = F.col("time").isin(landed_hours)
    bronze = store.read("bars").where(in_hours)
    partly = accepted.join(bronze.select("time").distinct(), "time", "left_semi").select(*accepted.columns)
    missing = rows_with_new_keys(bronze, partly, BAR_KEY)
    store.append(missing.subtract(store.read("bars_repaired")), "bars_repaired")

    noted = store.read("bars_repaired").where(in_hours)
    layers = {"bars": noted, "bars_cleansed": prices.filter_liquid(noted),
              "bars_enriched": prices.enriched_bars(noted, catalog)}
    for name, rows in layers.items():
        store.append(rows_with_new_keys(store.read(name).where(in_hours), rows, BAR_KEY), name)
    return store.read("bars_repaired")


def repair_partial_hours_job(spark: SparkSession, folder: str) -> DataFrame:
    """Complete the folder's partly held hours from its landed snapshots; returns the added bars."""
    m = MarketTables(spark, folder)
    store = new_store(spark, "hour-repair")
    store.create("bars", schemas.BARS, seeds=[f"{folder.rstrip('/')}/bars_raw.parquet"])
    return run_hour_repair(store, m.hour_snapshots, m.catalog)


# ---- items that the catalog learns late ------------------------------------------------
def build_enriched(store: TableStore, table: DayTable, all_ticks: DataFrame, bars: DataFrame,
                   catalog: DataFrame) -> None:
    """Fill the enriched tables of a new store from whole raw ones.

    Ticks go to ``table``, those of unknown items without attributes. Bars go to ``bars_cleansed``
    and, if their item is known, to ``bars_enriched`` and ``bars_last_enriched``.
    """
    # The one shuffle puts ticks in order of time; the join must keep it, so it gets only traded items.
    traded = catalog.join(all_ticks.select("id").distinct(), "id", "left_semi")
    distinct = all_ticks.repartitionByRange(ticks.tick_partitions(all_ticks.count()), "time").dropDuplicates()
    table.replace_days(prices.enrich_ticks(distinct, F.broadcast(traded)), distinct=True, in_order=True)
    store.create("bars_cleansed", schemas.BARS)
    store.replace(prices.filter_liquid(bars).dropDuplicates(), "bars_cleansed")
    for name in ("bars_enriched", "bars_last_enriched"):
        store.create(name, schemas.BARS_ENRICHED)
    store.replace(prices.enrich_hourly(store.read("bars_cleansed"), catalog), "bars_enriched")
    refresh_last_price(store, store.read("bars_enriched"))


def run_catalog_repair(store: TableStore, table: DayTable, catalog: DataFrame) -> DataFrame:
    """Complete what was stored before the catalog knew an item.

    Stored ticks without attributes get them; only days that hold such ticks are written. Cleansed
    bars that the enriched ones lack are added there and to the last prices. Rows of items that
    were known stay as they are, even if the catalog has other attributes for them now. The last
    prices come before the bars that they are found by, so the next run completes one that stopped.
    Returns what this run completed, a row for each item.
    """
    items = catalog.select("id", *prices.CATALOG_ATTRS).where(F.col("name").isNotNull())
    nameless = (table.read().where(F.col("name").isNull()).join(items.select("id"), "id", "left_semi")
                .groupBy("id", trade_day().cast("string").alias("day")).agg(F.count(F.lit(1)).alias("n"))
                .checkpoint())

    # Counts tell which items lack bars; only theirs are compared one by one.
    cleansed, enriched = store.read("bars_cleansed"), store.read("bars_enriched")
    due, held = (bars.groupBy("id").agg(F.count(F.lit(1)).alias(n))
                 for bars, n in ((cleansed, "due"), (enriched, "held")))
    behind = due.join(held, "id", "left").where(F.col("due") > F.coalesce("held", F.lit(0))).select("id")
    missing = rows_with_new_keys(enriched.join(behind, "id", "left_semi"),
                                 cleansed.join(behind, "id", "left_semi"), BAR_KEY)
    added = prices.enrich_hourly(missing, items).checkpoint()

    days = [r.day for r in nameless.select("day").distinct().collect()]
    if days:
        # Only the learned items, so that stored ticks are joined where they are read, day by day.
        now = F.broadcast(items.join(nameless.select("id").distinct(), "id", "left_semi")
                          .select("id", F.struct(*prices.CATALOG_ATTRS).alias("now")))
        learned = F.col("name").isNull() & F.col("now").isNotNull()
        filled = [F.when(learned, F.col("now")[c]).otherwise(F.col(c)).alias(c) for c in prices.CATALOG_ATTRS]
        table.replace_days(table.read(days).join(now, "id", "left").select(*snapshots.TICK_COLUMNS, *filled), days,
                           distinct=all(entry["distinct"] for day, entry in table.days().items() if day in days),
                           in_order=True)
    if not added.isEmpty():
        refresh_last_price(store, added)
        store.append(added, "bars_enriched")

    n_ticks = nameless.groupBy("id").agg(F.sum("n").alias("n_ticks"))
    n_bars = added.groupBy("id").agg(F.count(F.lit(1)).alias("n_bars"), F.max("time").alias("last_time"))
    return n_ticks.join(n_bars, "id", "full").join(items, "id").select(
        "id", "name", F.coalesce("n_ticks", F.lit(0)).alias("n_ticks"),
        F.coalesce("n_bars", F.lit(0)).alias("n_bars"), "last_time")


# ---- dimensions ------------------------------------------------------------------------
def run_dimension_files(store: TableStore, catalog_raw: DataFrame, recipe_files: str, shop_files: str,
                        sheet_columns: dict[str, str] = dimensions.SHEET_COLUMNS) -> DataFrame:
    """Load one file for each skill and each store into the dimension tables.

    ``sheet_columns`` maps the recipe files' headers, which vary in case, to column names.
    Lines that can't be read go to ``recipe_lines_quarantine``. Returns what became of each file.
    """
    sheets = dimensions.read_source_files(store.spark, recipe_files, "skill", sheet_columns)
    shops = dimensions.read_source_files(store.spark, shop_files, "store", dimensions.LISTING_COLUMNS)
    run_dimension_load(store, catalog_raw, sheets, shops)
    return dimensions.union_listings(dimensions.recipe_file_outcomes(sheets, catalog_raw),
                                     dimensions.shop_file_outcomes(shops, catalog_raw))

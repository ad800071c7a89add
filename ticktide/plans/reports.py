"""Named reports over a market folder.

Each function takes ``(spark, folder)`` (plus keyword parameters with the
analysts' usual defaults) and returns a lazy DataFrame; nothing is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktide.operators import arbitrage, crafting, prices, quality, recipes, screens, stats, ticks
from ticktide.plans.inputs import REPORT_AS_OF, MarketTables
from ticktide.session import checkpoint_root
from ticktide.sources import dimensions, snapshots

HOUR = 3600
DAY = 86400


# ---- quality and coverage ------------------------------------------------
def duplicate_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Raw tick rows, distinct rows, repeats and keys with several prices."""
    return quality.duplicate_audit(MarketTables(spark, folder).ticks)


def data_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Newest trade time and newest bar hour, raw and in New York time."""
    m = MarketTables(spark, folder)
    return quality.data_freshness({"ticks": m.ticks, "bars": m.bars})


def rows_per_time(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze bar rows per hour."""
    return quality.rows_per_time(MarketTables(spark, folder).bars)


def rows_per_item(spark: SparkSession, folder: str, as_of: int = REPORT_AS_OF,
                  lookback: int = 14 * DAY) -> DataFrame:
    """Distinct hours each item traded in over the last two weeks."""
    return quality.rows_per_item(MarketTables(spark, folder).bars, as_of, lookback)


def share_above_price(spark: SparkSession, folder: str, threshold: int = 35000) -> DataFrame:
    """Share of distinct ticks above a price and the count below it."""
    return quality.share_above_price(MarketTables(spark, folder).ticks, threshold)


def unmapped_item_report(spark: SparkSession, folder: str) -> DataFrame:
    """Traded ids missing from the catalog with their tick and bar counts."""
    m = MarketTables(spark, folder)
    return quality.unmapped_item_report(m.ticks, m.bars, m.catalog)


# ---- statistics ----------------------------------------------------------
def trailing_averages(spark: SparkSession, folder: str, as_of: int = REPORT_AS_OF) -> DataFrame:
    """Per item 24-hour means of bronze bar prices and volumes."""
    return stats.trailing_averages(MarketTables(spark, folder).bars, as_of)


def tick_price_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per item and side mean and sample deviation of distinct tick prices."""
    return stats.tick_price_stats(MarketTables(spark, folder).ticks)


def pivot_prices(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """Hourly high price of the ``n`` items with the most bar hours."""
    bars = MarketTables(spark, folder).bars
    return stats.pivot_prices(bars, stats.most_active(bars, n, "hours"), n)


def item_price_history(spark: SparkSession, folder: str, as_of: int = REPORT_AS_OF,
                       lookback: int = 2 * DAY) -> DataFrame:
    """The most traded item's distinct ticks of the last two days."""
    trades = MarketTables(spark, folder).ticks
    return screens.item_price_history(trades, stats.most_active(trades, 1), as_of - lookback)


# ---- hourly bars -----------------------------------------------------------
def filter_liquid(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze bars where both sides traded more than ten units."""
    return prices.filter_liquid(MarketTables(spark, folder).bars)


def filter_time_range(spark: SparkSession, folder: str, start: int = 1737331200,
                      end: int = 1737936000) -> DataFrame:
    """Bronze bars inside an inclusive time range (default 2025-01-20 to 01-27)."""
    return prices.filter_time_range(MarketTables(spark, folder).bars, start, end)


def enrich_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Liquid bars with catalog attributes; unmapped items vanish."""
    m = MarketTables(spark, folder)
    return prices.enriched_bars(m.bars, m.catalog, distinct=False)


def latest_per_item(spark: SparkSession, folder: str) -> DataFrame:
    """Each item's newest enriched bar, all ties kept."""
    m = MarketTables(spark, folder)
    return prices.latest_per_item(
        prices.enriched_bars(m.bars, m.catalog, distinct=False)).dropDuplicates()


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Every enriched bar at the table-wide newest hour (repeats kept)."""
    m = MarketTables(spark, folder)
    return prices.latest_snapshot(prices.enriched_bars(m.bars, m.catalog, distinct=False))


# ---- ticks -------------------------------------------------------------------
def enrich_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ticks with catalog attributes; unmapped items keep nulls."""
    m = MarketTables(spark, folder)
    return prices.enrich_ticks(prices.dedupe_rows(m.ticks), m.catalog)


def filter_recent(spark: SparkSession, folder: str, as_of: int = REPORT_AS_OF,
                  lookback: int = DAY) -> DataFrame:
    """Ticks traded within the trailing day (inclusive)."""
    return prices.filter_recent(MarketTables(spark, folder).ticks, as_of, lookback)


def _gilded(catalog: DataFrame) -> DataFrame:
    return catalog.where(F.col("name").startswith("Gilded ")).select("id")


def filter_items(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks of the 'Gilded' watch-list, excluding members' items."""
    m = MarketTables(spark, folder)
    cat = m.catalog
    members = cat.where(F.col("members") == "true").select("id")
    return prices.filter_items(m.ticks, include=_gilded(cat), exclude=members)


def filter_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Cheap high-side ticks of items with a trade limit of at least 70."""
    m = MarketTables(spark, folder)
    return prices.filter_attributes(m.ticks, m.catalog)


# ---- landed snapshots --------------------------------------------------------
def validate_tick_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed tick file: epoch, readability, data presence, item count."""
    return snapshots.validate_snapshots(MarketTables(spark, folder).tick_snapshots)


def explode_tick_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """One row per poll and item with both sides' latest price and time."""
    return snapshots.explode_tick_snapshots(MarketTables(spark, folder).tick_snapshots)


def parse_tick_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Tick rows of every landed poll."""
    return snapshots.parse_tick_snapshots(MarketTables(spark, folder).tick_snapshots)


def parse_ticks_zero_default(spark: SparkSession, folder: str) -> DataFrame:
    """Tick rows by the older parser (absent key -> 0, nothing dropped)."""
    return snapshots.parse_ticks_zero_default(MarketTables(spark, folder).tick_snapshots)


def parse_hourly_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Bars of every landed hourly snapshot, with their file path."""
    return snapshots.parse_hourly_bars(MarketTables(spark, folder).hour_snapshots,
                                       keep_path=True)


def tick_archive_manifest(spark: SparkSession, folder: str, as_of: int = REPORT_AS_OF,
                          min_age: int = 300) -> DataFrame:
    """Landed tick files old enough to archive (five minutes)."""
    paths = MarketTables(spark, folder).tick_snapshots.select("path")
    return snapshots.archive_manifest(paths, as_of, min_age)


def hour_archive_manifest(spark: SparkSession, folder: str, as_of: int = REPORT_AS_OF,
                          min_age: int = 18000) -> DataFrame:
    """Landed hourly files old enough to archive (five hours)."""
    paths = MarketTables(spark, folder).hour_snapshots.select("path")
    return snapshots.archive_manifest(paths, as_of, min_age)


# ---- dimensions ----------------------------------------------------------------
def resolve_recipe_xp(spark: SparkSession, folder: str) -> DataFrame:
    """Recipe xp rows with the output's catalog id."""
    m = MarketTables(spark, folder)
    return dimensions.resolve_recipe_xp(dimensions.read_recipe_xp(m.sheets), m.catalog)


def resolve_shop_items(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed shop listings with catalog ids by exact name."""
    return MarketTables(spark, folder).resolved_shops


def filter_shop_allowlist(spark: SparkSession, folder: str,
                          stores: tuple[str, ...] = ("Ironbridge Smithy",),
                          name_part: str = "ingot") -> DataFrame:
    """Resolved listings of an allowed store or of an allowed item."""
    m = MarketTables(spark, folder)
    ids = m.catalog.where(F.col("name").contains(name_part)).select("id")
    return dimensions.filter_shop_allowlist(m.resolved_shops, ids, list(stores))


def unresolved_recipe_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recipe lines naming an output or input that is not in the catalog."""
    m = MarketTables(spark, folder)
    return dimensions.unresolved_recipe_lines(m.sheets, m.catalog)


# ---- recipes -------------------------------------------------------------------
def recipe_item_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ids that are a recipe output or input."""
    return recipes.recipe_item_universe(MarketTables(spark, folder).recipe_lines)


def traded_recipe_items(spark: SparkSession, folder: str) -> DataFrame:
    """Recipe items that traded, with their number of bar hours."""
    m = MarketTables(spark, folder)
    return recipes.traded_recipe_items(m.bars, recipes.recipe_item_universe(m.recipe_lines))


def items_missing_now(spark: SparkSession, folder: str) -> DataFrame:
    """Last-known bars of recipe items absent from the newest hour."""
    m = MarketTables(spark, folder)
    bars = m.priced_bars
    found = prices.items_missing_now(bars, dimensions.recipe_item_ids(m.sheets, m.catalog))
    return found.select(*snapshots.BAR_COLUMNS)


def impute_latest_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Newest-hour prices with last-known bars for absent recipe items."""
    m = MarketTables(spark, folder)
    return prices.impute_latest_prices(m.priced_bars, recipes.recipe_item_universe(m.recipe_lines))


def recipe_input_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Summed input cost per recipe in the newest hour (observed prices)."""
    m = MarketTables(spark, folder)
    return recipes.recipe_input_cost(m.priced_bars, m.recipe_lines)


def recipe_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Worst- and best-case recipe profit for the newest hour."""
    m = MarketTables(spark, folder)
    return recipes.recipe_profit(m.liquid_bars, m.recipe_lines)


def fill_price_gaps_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Dense recipe-item history, gaps filled with each item's newest bar."""
    m = MarketTables(spark, folder)
    return recipes.fill_price_gaps(m.priced_bars, dimensions.recipe_item_ids(m.sheets, m.catalog),
                                   mode="latest")


def fill_price_gaps_previous(spark: SparkSession, folder: str) -> DataFrame:
    """Dense recipe-item history, gaps filled forward from earlier bars."""
    m = MarketTables(spark, folder)
    return recipes.fill_price_gaps(m.priced_bars, dimensions.recipe_item_ids(m.sheets, m.catalog),
                                   mode="previous")


def recipe_profit_history(spark: SparkSession, folder: str, mode: str = "previous") -> DataFrame:
    """Recipe profit for every observed hour on a forward-filled history."""
    m = MarketTables(spark, folder)
    return recipes.recipe_profit_history(m.priced_bars, m.recipe_lines, mode)


def recipe_profit_same_side(spark: SparkSession, folder: str, as_of: int = REPORT_AS_OF,
                            lookback: int = 2 * DAY) -> DataFrame:
    """Same-side profit from observed prices over the last 48 hours."""
    m = MarketTables(spark, folder)
    bars = m.priced_bars.where(F.col("time") >= as_of - lookback)
    return recipes.recipe_profit_same_side(bars, m.recipe_lines)


def average_recipe_profit(spark: SparkSession, folder: str, as_of: int = REPORT_AS_OF,
                          lookback: int = 2 * DAY) -> DataFrame:
    """Mean recipe profit across the hours of the last 48 hours."""
    m = MarketTables(spark, folder)
    history = recipes.recipe_profit_history(m.priced_bars, m.recipe_lines,
                                            since=as_of - lookback)
    return recipes.average_recipe_profit(history)


def dedupe_profit_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """One profit row per output and skill: newest hour, best low estimate."""
    m = MarketTables(spark, folder)
    history = recipes.recipe_profit_history(m.priced_bars, m.recipe_lines)
    return recipes.dedupe_profit_by_key(history)


def reconcile_recipe_inputs(spark: SparkSession, folder: str, since: int = 1738540800) -> DataFrame:
    """Recipe input needs against liquid input prices per hour since ``since``."""
    m = MarketTables(spark, folder)
    return recipes.reconcile_recipe_inputs(m.bars, m.recipe_lines, since)


def conversion_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly after-tax spread of each recipe output over its inputs."""
    m = MarketTables(spark, folder)
    return recipes.conversion_spread(m.bars, m.sheets, m.catalog)


# ---- screens -------------------------------------------------------------------
def volatility_screen(spark: SparkSession, folder: str, as_of: int = REPORT_AS_OF,
                      min_high_volume: float = 5000) -> DataFrame:
    """Volatile liquid items whose latest high sits below the 24-hour mean."""
    m = MarketTables(spark, folder)
    return screens.volatility_screen(m.ticks, m.bars, m.catalog, as_of,
                                     min_high_volume=min_high_volume)


def relative_volatility_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Items ranked by the coefficient of variation of tick prices."""
    m = MarketTables(spark, folder)
    return screens.relative_volatility_screen(m.ticks, m.bars, m.catalog)


def redemption_screen(spark: SparkSession, folder: str, as_of: int = REPORT_AS_OF,
                      recent: int = DAY) -> DataFrame:
    """Recent high-side ticks priced well under redemption value."""
    m = MarketTables(spark, folder)
    return screens.redemption_screen(m.ticks, m.bars, m.catalog, as_of, recent)


def redemption_screen_2h(spark: SparkSession, folder: str, as_of: int = REPORT_AS_OF) -> DataFrame:
    """The redemption screen over the last two hours of ticks."""
    return redemption_screen(spark, folder, as_of, recent=2 * HOUR)


def watchlist_report(spark: SparkSession, folder: str, as_of: int = REPORT_AS_OF,
                     seconds: int = 12 * HOUR) -> DataFrame:
    """The 'Gilded' items' recent ticks with margins and 24-hour means."""
    m = MarketTables(spark, folder)
    return screens.watchlist_report(m.ticks, m.bars, m.catalog, _gilded(m.catalog), as_of,
                                    seconds)


# ---- arbitrage -------------------------------------------------------------------
def shop_arbitrage(spark: SparkSession, folder: str) -> DataFrame:
    """Coin-priced shop listings against every bronze bar of their item."""
    m = MarketTables(spark, folder)
    return arbitrage.shop_arbitrage(m.resolved_shops, m.bars)


def shop_arbitrage_fx(spark: SparkSession, folder: str) -> DataFrame:
    """The currency-priced shop, converted at the currency item's prices.

    The currency is the item with the most bronze bar rows.
    """
    m = MarketTables(spark, folder)
    currency = stats.most_active(m.bars, 1)
    return arbitrage.shop_arbitrage_fx(m.resolved_shops, m.bars, currency)


def recipe_profit_partial(spark: SparkSession, folder: str) -> DataFrame:
    """Newest-hour recipes with unpriced inputs, costed over priced lines."""
    m = MarketTables(spark, folder)
    return recipes.recipe_profit_partial(m.priced_bars, m.recipe_lines)


def flip_margin_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Newest-hour after-tax high/low flip margins, by potential on tradable volume."""
    m = MarketTables(spark, folder)
    return screens.flip_margin_screen(m.priced_bars, m.catalog)


# ---- making items ------------------------------------------------------------
def make_or_buy_cost(spark: SparkSession, folder: str) -> DataFrame:
    """The least each recipe item costs, bought or made through chains of recipes."""
    m = MarketTables(spark, folder)
    checkpoint_root(spark)
    return crafting.make_or_buy_cost(m.bars, m.sheets, m.catalog)


def skill_training_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Every recipe's worst-case profit per point of xp, each skill's best first."""
    m = MarketTables(spark, folder)
    return crafting.skill_training_cost(m.bars, m.sheets, m.catalog)


def price_gap_report(spark: SparkSession, folder: str, as_of: int = REPORT_AS_OF,
                     lookback: int = 14 * DAY) -> DataFrame:
    """Observed and missing hours of each traded recipe item over the last two weeks."""
    m = MarketTables(spark, folder)
    bars = m.liquid_bars.where(F.col("time") >= as_of - lookback)
    return quality.price_gap_report(bars, recipes.recipe_item_universe(m.recipe_lines))


def free_account_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Newest trades and spread of every item that needs no membership, newest first."""
    m = MarketTables(spark, folder)
    return ticks.free_account_quotes(m.ticks, m.catalog)


def imputation_error_report(spark: SparkSession, folder: str) -> DataFrame:
    """Error of last-known prices by their age, over all liquid bars of catalogued items."""
    return quality.imputation_error_report(MarketTables(spark, folder).liquid_bars)

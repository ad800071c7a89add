"""The input tables of a market folder.

A market folder holds one Parquet dataset per table, ``<name>.parquet``:

* ``tick_snapshots``, ``hour_snapshots`` - landed JSON polls, ``(path, body)``.
* ``ticks_raw`` - bronze ticks ``id, price, time, highorlow``, appended per poll.
* ``bars_raw``  - bronze hourly bars.
* ``item_catalog``, ``recipe_sheets``, ``shop_listings`` - raw dimensions.

Reads select only the columns each table contributes, so scans prune
columns; filters applied later are pushed into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ticktide.operators.prices import filter_liquid, mapped, priced_bars
from ticktide.operators.recipes import recipe_lines
from ticktide.sources.dimensions import load_item_catalog, load_shop_listing, resolve_shop_items
from ticktide.sources.snapshots import BAR_COLUMNS, TICK_COLUMNS

# Clock of the bundled market history (2025-02-05 00:00 UTC, the end of its
# span). Reports take ``as_of`` explicitly; this is only their default.
REPORT_AS_OF = 1738713600


@dataclass
class MarketTables:
    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")

    @property
    def ticks(self) -> DataFrame:
        return self.table("ticks_raw").select(*TICK_COLUMNS)

    @property
    def bars(self) -> DataFrame:
        return self.table("bars_raw").select(*BAR_COLUMNS)

    @property
    def catalog(self) -> DataFrame:
        return load_item_catalog(self.table("item_catalog"))

    @property
    def sheets(self) -> DataFrame:
        return self.table("recipe_sheets").select("skill", "level", "input_cost", "num_needed")

    @property
    def shops(self) -> DataFrame:
        return load_shop_listing(self.table("shop_listings"))

    @property
    def resolved_shops(self) -> DataFrame:
        return resolve_shop_items(self.shops, self.catalog)

    @property
    def tick_snapshots(self) -> DataFrame:
        return self.table("tick_snapshots").select("path", "body")

    @property
    def hour_snapshots(self) -> DataFrame:
        return self.table("hour_snapshots").select("path", "body")

    @property
    def priced_bars(self) -> DataFrame:
        """Distinct liquid bars of catalogued items."""
        return priced_bars(self.bars, self.catalog)

    @property
    def liquid_bars(self) -> DataFrame:
        """As ``priced_bars``, but with repeated rows, for uses that they don't change."""
        return mapped(filter_liquid(self.bars), self.catalog)

    @property
    def recipe_lines(self) -> DataFrame:
        return recipe_lines(self.sheets, self.catalog)

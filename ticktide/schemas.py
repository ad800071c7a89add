"""Typed table contracts.

``nullable=False`` marks a NOT NULL column. Parquet does not enforce it, so
writers split rows with :func:`ticktide.sources.tables.enforce_contract`
and send the failures to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _s(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


I, L, D, S, B = IntegerType(), LongType(), DoubleType(), StringType(), BooleanType()

TICKS_RAW = _s(("id", I, False), ("price", I, False), ("time", L, False),
               ("highorlow", S, False))
TICKS_CLEANSED = _s(("id", I, False), ("price", I, False), ("time", L, False),
                    ("highorlow", S, True))
TICKS_ENRICHED = _s(("id", I, False), ("price", I, False), ("time", L, False),
                    ("highorlow", S, True), ("name", S, True), ("highalch", I, True),
                    ("limit", I, True), ("members", S, True))
# One row when a tick ingest run starts (done false) and one per run it
# completes (done true); ``since`` is the earliest trade time the run cleanses.
TICK_INGEST_RUNS = _s(("as_of", L, False), ("since", L, False), ("done", B, False))
BARS = _s(("id", I, False), ("avg1HourHigh", I, True), ("avg1HourHighVolume", I, False),
          ("avg1HourLow", I, True), ("avg1HourLowVolume", I, False), ("time", L, False))
BARS_ENRICHED = StructType(BARS.fields + [
    StructField("name", S, False), StructField("highalch", I, True),
    StructField("limit", I, True), StructField("members", S, False)])
ITEM_MAPPING = _s(("id", I, False), ("name", S, False), ("highalch", I, True),
                  ("limit", I, True), ("members", S, False))
RECIPE_LINES = _s(("output", S, False), ("input_qty", D, False), ("input", S, False),
                  ("skill", S, False))
RECIPE_LINES_RESOLVED = StructType(RECIPE_LINES.fields + [
    StructField("id_output", I, False), StructField("id_input", I, False)])
RECIPE_XP = _s(("output", S, False), ("xp", D, False), ("skill", S, False))
RECIPE_XP_RESOLVED = StructType(RECIPE_XP.fields + [StructField("id", I, False)])
SHOP_PRICES = _s(("name", S, True), ("stock", I, True), ("sell_price", I, True),
                 ("buy_price", I, True), ("store", S, True))
SHOP_PRICES_RESOLVED = StructType(SHOP_PRICES.fields + [StructField("id", I, True)])
RECIPE_PROFIT = _s(("time", L, False), ("output", S, False), ("skill", S, False),
                   ("output_avg_high", I, True), ("output_high_volume", I, True),
                   ("output_avg_low", I, True), ("output_low_volume", I, True),
                   ("id_output", I, False), ("total_input_cost_high", D, True),
                   ("total_input_cost_low", D, True), ("profit_low_est", D, True),
                   ("profit_high_est", D, True))
HOURS = _s(("time", L, False))
SNAPSHOT_FILES = _s(("path", S, False), ("body", S, True))
CANDLES = _s(("id", I, False), ("highorlow", S, False), ("hour", L, False), ("n_ticks", L, False),
             ("open_price", I, False), ("max_price", I, False), ("min_price", I, False),
             ("close_price", I, False))

"""Streaming jobs run over a market folder.

The folder's ``tick_snapshots`` and ``hour_snapshots`` tables hold landed
files as rows; they are read as a stream (``readStream`` over the folder,
filtered to the table's Parquet files), processed by the jobs in :mod:`ticktide.streaming.jobs` until
everything landed is consumed, and the resulting table is returned. Sinks
and checkpoints go to a fresh folder under the session's checkpoint root,
so each call is an independent, restartable run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticktide import schemas
from ticktide.operators import prices
from ticktide.plans.inputs import MarketTables
from ticktide.plans.jobs import new_store
from ticktide.session import FileSystem, checkpoint_root, fresh_work_dir
from ticktide.streaming import jobs as streams


def _snapshot_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table's landed files, whether it is one Parquet file or a folder of them."""
    path = f"{folder.rstrip('/')}/{table}.parquet"
    if FileSystem(spark, path).is_folder(path):
        return streams.landed_table_stream(spark, path)
    return streams.landed_table_stream(spark, folder, f"{table}.parquet")


def _work(spark: SparkSession, purpose: str) -> str:
    checkpoint_root(spark)
    return fresh_work_dir(spark, purpose)


def stream_ingest_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Landed tick polls streamed into a raw tick table, each file once."""
    work = _work(spark, "stream-ingest-ticks")
    streams.run_tick_ingest_stream(_snapshot_stream(spark, folder, "tick_snapshots"),
                                   f"{work}/ticks_raw", f"{work}/_checkpoint")
    return spark.read.schema(schemas.TICKS_RAW).parquet(f"{work}/ticks_raw")


def stream_dedupe_ticks(spark: SparkSession, folder: str, lateness: int = 900) -> DataFrame:
    """Fresh ticks of landed polls, deduplicated by item, time and side."""
    store = new_store(spark, "stream-dedupe-ticks")
    streams.run_tick_dedupe_stream(_snapshot_stream(spark, folder, "tick_snapshots"), store,
                                   f"{store.root}/_checkpoint", lateness)
    return store.read("ticks")


def tick_stream_job(spark: SparkSession, folder: str, lateness: int = 900) -> DataFrame:
    """Landed polls streamed into deduplicated, enriched fresh ticks."""
    store = new_store(spark, "tick-stream")
    catalog = MarketTables(spark, folder).catalog
    streams.run_tick_stream(_snapshot_stream(spark, folder, "tick_snapshots"), catalog, store,
                            f"{store.root}/_checkpoint", lateness)
    return store.read("ticks_enriched")


def stream_enrich_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct landed tick, enriched with catalog attributes."""
    store = new_store(spark, "stream-enrich-ticks")
    catalog = MarketTables(spark, folder).catalog
    streams.run_tick_enrich_stream(_snapshot_stream(spark, folder, "tick_snapshots"), catalog,
                                   store, f"{store.root}/_checkpoint")
    return store.read("ticks_enriched")


def hourly_bronze_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze bars plus landed hours streamed in when bronze lacks them."""
    store = new_store(spark, "hourly-bronze-stream")
    store.create("bars", schemas.BARS, seeds=[f"{folder.rstrip('/')}/bars_raw.parquet"])
    streams.run_hourly_bronze_stream(_snapshot_stream(spark, folder, "hour_snapshots"),
                                     store, f"{store.root}/_checkpoint")
    return store.read("bars")


def last_price_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each item's last liquid, catalogued bar, kept current from landed hours.

    The state table starts as the latest bars of the bronze history.
    """
    m = MarketTables(spark, folder)
    store = new_store(spark, "last-price-stream")
    store.create("bars_last_enriched", schemas.BARS_ENRICHED)
    catalog = m.catalog
    store.replace(prices.latest_per_item(
        prices.enriched_bars(m.bars, catalog, distinct=False)).dropDuplicates(),
                  "bars_last_enriched")
    streams.run_last_price_stream(_snapshot_stream(spark, folder, "hour_snapshots"), catalog,
                                  store, f"{store.root}/_checkpoint")
    return store.read("bars_last_enriched")

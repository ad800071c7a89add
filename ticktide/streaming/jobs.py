"""Structured Streaming twins of the ingest jobs.

Sources are streams of landed snapshots ``(path, body)``: either a folder of
JSON files (:func:`landed_file_stream`, one row per file) or a folder of
Parquet rows holding landed files (:func:`landed_table_stream`). Every job
writes through a checkpointed sink, so a stopped query restarts where it
left off and never reads a file twice:

* append sinks (``parquet`` file sink) are exactly-once;
* ``foreachBatch`` sinks use keyed anti-joins against the target table, so
  re-running a batch after a failure inserts nothing twice.

Queries are started with ``trigger(availableNow=True)`` by the ``run_*``
helpers, which process everything landed so far and stop; in production the
same builders run with a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticktide import schemas
from ticktide.operators import prices
from ticktide.plans.jobs import quarantine, refresh_last_price
from ticktide.sources import snapshots
from ticktide.sources.tables import TableStore, merge_insert_batch, merge_insert_new, value_range

TICK_KEY = ["id", "time", "highorlow"]


def landed_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                       archive_dir: str | None = None) -> DataFrame:
    """Stream a landing folder of JSON files as ``(path, body)`` rows.

    The whole file is one row (``wholetext``), so the read schema is fixed
    and nothing is inferred. With ``archive_dir`` the source moves each file
    there once the batch that read it is committed.

    Spark looks up a batch's files with a task for each, which takes longer than reading
    them. So the session gets a limit of a few tasks a core, unless it has one already.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    limit = str(4 * spark.sparkContext.defaultParallelism)
    spark.conf.set(key, spark.conf.get(key, limit))
    reader = spark.readStream.format("text").option("wholetext", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if archive_dir:
        reader = (reader.option("cleanSource", "archive")
                  .option("sourceArchiveDir", archive_dir))
    return reader.load(path).select(F.col("_metadata.file_path").alias("path"),
                                    F.col("value").alias("body"))


def landed_table_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream Parquet files of landed snapshots (``path, body``) from ``folder``.

    ``file_glob`` picks the files of one table when several share the folder.
    """
    reader = spark.readStream.schema(schemas.SNAPSHOT_FILES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder).select("path", "body")


def _run(writer, checkpoint: str) -> StreamingQuery:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


# ---- ticks --------------------------------------------------------------------
def ingest_ticks(stream: DataFrame) -> DataFrame:
    """Every landed poll's ticks, each file once; repeats across polls stay."""
    return snapshots.parse_tick_snapshots(stream)


def fresh_ticks(polls: DataFrame, lateness: int = 900) -> DataFrame:
    """Ticks of polls named with an epoch, at most ``lateness`` seconds older
    than their poll, one per ``(id, time, highorlow)``.

    Lateness is measured against the poll's own epoch, so a poll may land at any
    time. Of several prices for one key the lowest is kept.
    """
    ticks = snapshots.parse_tick_snapshots(polls, keep_path=True)
    epoch = snapshots.file_epoch("path")
    fresh = ticks.where(epoch.isNotNull() & (F.col("time") > epoch - lateness))
    return (fresh.groupBy(*TICK_KEY).agg(F.min("price").alias("price"))
            .select("id", "price", "time", "highorlow"))


def run_tick_ingest_stream(stream: DataFrame, raw_path: str, checkpoint: str) -> StreamingQuery:
    """Append every landed poll's ticks to the raw tick folder."""
    return _run(ingest_ticks(stream).writeStream.format("parquet").outputMode("append")
                .option("path", raw_path), checkpoint)


def _merge_ticks(stream: DataFrame, store: TableStore, checkpoint: str, table: str,
                 keys: list[str], ticks_of: Callable[[DataFrame], DataFrame],
                 finish: Callable[[DataFrame], DataFrame] = lambda ticks: ticks) -> StreamingQuery:
    """Merge each batch's ticks insert-only into ``table``.

    The table itself is the memory of what was seen, read only over the batch's range
    of trade times. So no streaming state is kept, a late poll or a trade time in the
    future loses nothing, and a replayed batch adds nothing.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        ticks = ticks_of(batch).persist()
        try:
            span = value_range(ticks, "time")
            if span is not None:
                merge_insert_new(store, table, finish(ticks), keys, return_inserted=False,
                                 within=span)
        finally:
            ticks.unpersist()

    return _run(stream.writeStream.foreachBatch(merge), checkpoint)


def run_tick_dedupe_stream(stream: DataFrame, store: TableStore, checkpoint: str,
                           lateness: int = 900, table: str = "ticks") -> StreamingQuery:
    """Add fresh ticks whose key ``table`` does not hold yet."""
    store.create(table, schemas.TICKS_RAW)
    return _merge_ticks(stream, store, checkpoint, table, TICK_KEY,
                        lambda polls: fresh_ticks(polls, lateness))


def run_tick_stream(stream: DataFrame, catalog: DataFrame, store: TableStore, checkpoint: str,
                    lateness: int = 900, table: str = "ticks_enriched") -> StreamingQuery:
    """Landed polls -> fresh, deduplicated ticks -> catalog attributes -> table.

    The catalog is a static table joined to each micro-batch (left, so
    unmapped items keep null attributes).
    """
    store.create(table, schemas.TICKS_ENRICHED)
    return _merge_ticks(stream, store, checkpoint, table, TICK_KEY,
                        lambda polls: fresh_ticks(polls, lateness),
                        lambda ticks: prices.enrich_ticks(ticks, catalog))


def run_tick_enrich_stream(stream: DataFrame, catalog: DataFrame, store: TableStore,
                           checkpoint: str, table: str = "ticks_enriched") -> StreamingQuery:
    """Enrich every newly landed distinct tick into an enriched tick table.

    Each micro-batch is merged insert-only on all four tick columns, so a
    tick seen again in a later poll (or a replayed batch) is not added twice
    and no unbounded streaming state is kept.
    """
    store.create(table, schemas.TICKS_ENRICHED)
    return _merge_ticks(stream, store, checkpoint, table, ["id", "price", "time", "highorlow"],
                        lambda polls: snapshots.parse_tick_snapshots(polls).dropDuplicates(),
                        lambda ticks: prices.enrich_ticks(ticks, catalog))


# ---- hourly bars ------------------------------------------------------------------
def run_hourly_bronze_stream(stream: DataFrame, store: TableStore, checkpoint: str,
                             table: str = "bars") -> StreamingQuery:
    """Insert landed hours into bronze bars, only for hours bronze lacks.

    Unreadable files go to ``hour_snapshots_quarantine``. Within a batch the
    bars of one file per hour are kept (the file with the smallest path),
    so a re-fetched hour is not loaded twice; a later batch carrying a hour
    already stored inserts nothing.
    """
    store.create(table, schemas.BARS)

    def merge(batch: DataFrame, batch_id: int) -> None:
        quarantine(store, batch, "hour_snapshots_quarantine", hourly=True)
        bars = snapshots.parse_hourly_bars(batch, keep_path=True).where(F.col("time").isNotNull())
        first = bars.groupBy("time").agg(F.min("path").alias("path"))
        chosen = (bars.join(first, ["time", "path"], "left_semi")
                  .select(*snapshots.BAR_COLUMNS).dropDuplicates())
        # Only stored hours inside the batch's range can collide with it.
        span = value_range(first, "time")
        if span is not None:
            merge_insert_batch(store, table, chosen, "time", return_inserted=False,
                               within=span)

    return _run(stream.writeStream.foreachBatch(merge), checkpoint)


def run_last_price_stream(stream: DataFrame, catalog: DataFrame, store: TableStore,
                          checkpoint: str, table: str = "bars_last_enriched") -> StreamingQuery:
    """Keep each item's last liquid, catalogued bar current.

    Each batch's bars are filtered and enriched, then upserted so that every
    item holds its rows at its newest time; an older bar arriving later
    never replaces a newer one, and replaying a batch changes nothing.
    """
    store.create(table, schemas.BARS_ENRICHED)

    def merge(batch: DataFrame, batch_id: int) -> None:
        bars = snapshots.landed_bars(batch)
        enriched = prices.enrich_hourly(prices.filter_liquid(bars), catalog)
        refresh_last_price(store, enriched, table)

    return _run(stream.writeStream.foreachBatch(merge), checkpoint)

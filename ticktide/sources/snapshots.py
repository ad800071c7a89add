"""Landed price snapshots: reading, validating and parsing.

A snapshot is one JSON document per poll, keyed by item id::

    tick poll:   {"data": {"<id>": {"high", "highTime", "low", "lowTime"}}}
    hourly bars: {"data": {"<id>": {"avgHighPrice", "highPriceVolume",
                                     "avgLowPrice", "lowPriceVolume"}},
                  "timestamp": <hour start>}

Snapshots arrive as rows of ``(path, body)``: either a table of landed files
or a directory read with :func:`read_landed_files`. Bodies are parsed on the
executors with one fixed schema, ``data`` as a map of entries, so the plan does
not grow with the number of items and no inference pass is needed. Each entry is
then parsed as a map of its own, and each field converted on its own: a value that
isn't a whole number becomes null without touching the rest of its file. A map also
keeps the difference between an absent key and an explicit JSON null, which the
hourly parser needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktide.functions import file_epoch

SNAPSHOT_SCHEMA = "array<struct<data: map<string, string>, timestamp: string>>"

TICK_COLUMNS = ["id", "price", "time", "highorlow"]
BAR_COLUMNS = ["id", "avg1HourHigh", "avg1HourHighVolume", "avg1HourLow",
               "avg1HourLowVolume", "time"]

# Hourly snapshot field -> bronze bar column.
BAR_FIELDS = {
    "avgHighPrice": "avg1HourHigh",
    "highPriceVolume": "avg1HourHighVolume",
    "avgLowPrice": "avg1HourLow",
    "lowPriceVolume": "avg1HourLowVolume",
}


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of landed JSON files as ``(path, body)``, one row per file."""
    return (spark.read.text(path, wholetext=True)
            .select(F.col("_metadata.file_path").alias("path"),
                    F.col("value").alias("body")))


def with_parsed(raw: DataFrame) -> DataFrame:
    """Add ``snap``: the body parsed with the fixed snapshot schema.

    Bodies that are not one JSON object, and bodies whose ``data`` is not an
    object, give a null ``snap.data``.
    """
    # As the only element of an array, a second object in the body is an error.
    snap = F.get(F.from_json(F.concat(F.lit("["), "body", F.lit("]")), SNAPSHOT_SCHEMA), F.lit(0))
    return raw.withColumn("snap", snap)


def readable_with_data(raw: DataFrame) -> DataFrame:
    """Rows whose body parses and carries a ``data`` object."""
    return with_parsed(raw).where(F.col("snap.data").isNotNull())


def _hour() -> Column:
    return F.col("snap.timestamp").try_cast("bigint")


def unreadable(raw: DataFrame, hourly: bool = False) -> DataFrame:
    """Rows that cannot be parsed or carry no ``data``: the quarantine.

    With ``hourly`` a file without a whole-number ``timestamp`` belongs there too.
    """
    bad = F.col("snap.data").isNull()
    return (with_parsed(raw).where(bad | _hour().isNull() if hourly else bad)
            .select("path", "body"))


def _entries(raw: DataFrame, *extra: str) -> DataFrame:
    """One row per ``(file, data entry)``: path, key and the entry's map.

    Entries that are not objects give no row.
    """
    entries = readable_with_data(raw).select("path", *extra,
                                             F.explode("snap.data").alias("key", "text"))
    return (entries.withColumn("entry", F.from_json("text", "map<string, string>"))
            .where(F.col("entry").isNotNull()).drop("text"))


def _field(entry: Column, name: str) -> Column:
    return entry[name].try_cast("bigint")


def _zero_if_absent(entry: Column, name: str) -> Column:
    """Absent key gives 0, explicit JSON null stays null."""
    return F.when(F.map_contains_key(entry, name), _field(entry, name)).otherwise(F.lit(0))


def explode_tick_snapshots(raw: DataFrame) -> DataFrame:
    """Each poll to one row per item with both sides' latest price and time."""
    e = F.col("entry")
    return _entries(raw).select(
        "path",
        F.col("key").try_cast("int").alias("id"),
        _field(e, "high").alias("high"),
        _field(e, "highTime").alias("highTime"),
        _field(e, "low").alias("low"),
        _field(e, "lowTime").alias("lowTime"),
    )


def _sides(high_price: Column, high_time: Column, low_price: Column,
           low_time: Column) -> Column:
    return F.array(
        F.struct(high_price.alias("price"), high_time.alias("time"),
                 F.lit("high").alias("highorlow")),
        F.struct(low_price.alias("price"), low_time.alias("time"),
                 F.lit("low").alias("highorlow")),
    )


def tick_rows(raw: DataFrame, *extra: str) -> DataFrame:
    """Poll entries unpivoted to one row per side, before any null handling.

    A single generator produces both sides, so the source is scanned once.
    """
    e = F.col("entry")
    sides = _sides(*[_field(e, name) for name in ("high", "highTime", "low", "lowTime")])
    return (_entries(raw, *extra)
            .select("path", *extra, F.col("key").try_cast("int").alias("id"),
                    F.inline(sides)))


def parse_tick_snapshots(raw: DataFrame, keep_path: bool = False) -> DataFrame:
    """Tick rows ``id, price, time, highorlow``; a side without both a price
    and a time gives no row, so a one-sided entry gives one tick. Entries whose
    key is no item id and prices that do not fit the table's type give none."""
    cols = (["path"] if keep_path else []) + [
        "id", F.col("price").try_cast("int").alias("price"), "time", "highorlow"]
    return tick_rows(raw).select(*cols).dropna(subset=["id", "price", "time"])


def parse_ticks_zero_default(raw: DataFrame) -> DataFrame:
    """Older tick parser: an absent key becomes 0, an explicit null stays
    null, and every entry gives exactly two rows."""
    e = F.col("entry")
    sides = _sides(_zero_if_absent(e, "high"), _zero_if_absent(e, "highTime"),
                   _zero_if_absent(e, "low"), _zero_if_absent(e, "lowTime"))
    return (_entries(raw)
            .select(F.col("key").try_cast("int").alias("id"), F.inline(sides))
            .select("id", F.col("price").try_cast("int").alias("price"), "time",
                    "highorlow"))


def parse_hourly_bars(raw: DataFrame, keep_path: bool = False,
                      wide: bool = False) -> DataFrame:
    """Hourly snapshot entries to bars stamped with the snapshot's hour.

    An absent measure gives 0 and an explicit JSON null stays null. With
    ``wide=True`` ids and measures stay 64-bit so a contract check can see
    values that do not fit the table's 32-bit columns; otherwise such values
    become null. Bars of a file without an hour have a null time.
    """
    e = F.col("entry")
    kind = "bigint" if wide else "int"
    cols = (["path"] if keep_path else []) + [F.col("key").try_cast(kind).alias("id")]
    for field, column in BAR_FIELDS.items():
        cols.append(_zero_if_absent(e, field).try_cast(kind).alias(column))
    return _entries(raw, "snap").select(*cols, _hour().alias("time"))


def landed_bars(raw: DataFrame) -> DataFrame:
    """Distinct bars of all landed files that name their hour."""
    return parse_hourly_bars(raw).where(F.col("time").isNotNull()).dropDuplicates()


def check_hourly_bars(raw: DataFrame) -> DataFrame:
    """Every landed bar with ``reason``: the first column that keeps it out of the bar table.

    ``id``, both volumes and ``time`` must be there, and every value must fit its type, prices
    included; a value that doesn't is shown as null. Ids and times come first, then prices.
    """
    e = F.col("entry")
    texts = {"id": F.col("key"), "time": F.col("snap.timestamp")} | {
        column: F.when(F.map_contains_key(e, field), e[field]).otherwise(F.lit("0"))
        for field, column in BAR_FIELDS.items()}
    values = {name: text.try_cast("bigint" if name == "time" else "int") for name, text in texts.items()}
    volumes = ["avg1HourHighVolume", "avg1HourLowVolume"]
    reason = F.coalesce(*[F.when(values[c].isNull(), F.lit(c)) for c in ("id", *volumes, "time")],
                        *[F.when(texts[c].isNotNull() & values[c].isNull(), F.lit(c))
                          for c in ("avg1HourHigh", "avg1HourLow")])
    return _entries(raw, "snap").select("path", *[values[c].alias(c) for c in BAR_COLUMNS], reason.alias("reason"))


def validate_snapshots(raw: DataFrame) -> DataFrame:
    """Per landed file: name epoch, readable JSON object, ``data`` present,
    number of items."""
    whole = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), "array<map<string, string>>")
    has_data = F.col("snap.data").isNotNull()
    return with_parsed(raw).select(
        "path",
        file_epoch("path").alias("epoch"),
        F.get(whole, F.lit(0)).isNotNull().alias("readable"),
        has_data.alias("has_data"),
        F.when(has_data, F.size("snap.data")).cast("int").alias("n_items"),
    )


def archive_manifest(paths: DataFrame, as_of: int, min_age: int) -> DataFrame:
    """Which landed files are old enough to archive, by their name's epoch.

    Names without an epoch are listed with a null epoch and never archived,
    instead of failing the run.
    """
    epoch = file_epoch("path")
    return paths.select(
        "path",
        epoch.alias("epoch"),
        F.coalesce(epoch < F.lit(as_of - min_age), F.lit(False)).alias("archive"),
    )

"""Parquet tables with append, whole-table replace and keyed merges.

Plain Parquet cannot overwrite a table that the same plan reads, and has no
``MERGE``. A table here is a folder of numbered versions plus a small
numbered pointer files (JSON: version, schema, and any read-only seed
locations), of which the newest counts. Appends add files to the current
version; a replace writes a complete new version first and only then adds a
pointer to it. Pointers are never replaced or removed, so a job stopped at any
step leaves either the old or the new version readable. Seed locations let a
table start from existing Parquet data without copying it.

Merges are DataFrame functions that compute the rows to add (anti/semi
joins on the key) and append or replace; they assume a single writer per
table.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticktide.session import FileSystem


@dataclass
class TableState:
    version: int
    schema: StructType
    seeds: list[str]


class TableStore:
    """A folder of named, versioned Parquet tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark, self.root)

    # ---- layout -------------------------------------------------------
    def _dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _pointer(self, name: str, number: int) -> str:
        return f"{self._dir(name)}/_pointers/{number:09d}.json"

    def _pointer_numbers(self, name: str) -> list[int]:
        """Numbers of all complete pointers; unfinished ones have another name."""
        return sorted(int(n[:-5]) for n in self.fs.names(f"{self._dir(name)}/_pointers")
                      if n.endswith(".json") and n[:-5].isdigit())

    def _version_dir(self, name: str, version: int) -> str:
        return f"{self._dir(name)}/v{version:06d}"

    def state(self, name: str) -> TableState | None:
        numbers = self._pointer_numbers(name)
        if not numbers:
            return None
        text = self.fs.read_text(self._pointer(name, numbers[-1]))
        raw = json.loads(text)
        return TableState(raw["version"], StructType.fromJson(raw["schema"]),
                          list(raw.get("seeds", [])))

    def _commit(self, name: str, state: TableState) -> None:
        payload = {"version": state.version, "schema": state.schema.jsonValue(),
                   "seeds": state.seeds}
        number = max(self._pointer_numbers(name), default=0) + 1
        self.fs.write_text(self._pointer(name, number), json.dumps(payload))

    def _unused_version(self, name: str) -> int:
        st = self.state(name)
        written = [int(n[1:]) for n in self.fs.names(self._dir(name)) if n[1:].isdigit()]
        return max([0 if st is None else st.version, *written]) + 1

    def exists(self, name: str) -> bool:
        return self.state(name) is not None

    def holds_files(self, name: str) -> bool:
        """Whether the table has seed data or written files (no job runs)."""
        st = self.state(name)
        return st is not None and (bool(st.seeds)
                                   or self.fs.exists(self._version_dir(name, st.version)))

    # ---- reads --------------------------------------------------------
    def read(self, name: str) -> DataFrame:
        st = self.state(name)
        if st is None:
            raise KeyError(f"table {name!r} does not exist in {self.root}")
        reader = self.spark.read.schema(st.schema)
        parts = [reader.parquet(p) for p in st.seeds]
        vdir = self._version_dir(name, st.version)
        if self.fs.exists(vdir):
            parts.append(reader.option("recursiveFileLookup", "true").parquet(vdir))
        if not parts:
            return self.spark.createDataFrame([], st.schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    # ---- writes -------------------------------------------------------
    def create(self, name: str, schema: StructType, seeds: list[str] | None = None) -> None:
        """Create the table if absent, optionally starting from seed data.

        Data that a stopped job left without a pointer never becomes the new table's.
        """
        if not self.exists(name):
            self._commit(name, TableState(self._unused_version(name), schema, list(seeds or [])))

    def append(self, df: DataFrame, name: str) -> None:
        """Blind append; duplicates are allowed."""
        st = self.state(name)
        if st is None:
            self.create(name, df.schema)
            st = self.state(name)
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in st.schema.fields])
        df.write.mode("append").parquet(self._version_dir(name, st.version))

    def replace(self, df: DataFrame, name: str) -> None:
        """Replace the table whole, even when ``df`` reads from it.

        The new version is complete on storage before the pointer moves.
        """
        st = self.state(name)
        version = self._unused_version(name)
        schema = df.schema if st is None else st.schema
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        df.write.parquet(self._version_dir(name, version))
        self._commit(name, TableState(version, schema, []))


# ---- merges ----------------------------------------------------------
def rows_with_new_keys(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Source rows whose key occurs nowhere in the target.

    The source is not deduplicated: two new rows with one key both pass.
    """
    return (source.join(target.select(*keys).distinct(), keys, "left_anti")
            .select(*source.columns))


def _insert(store: TableStore, name: str, new_rows: DataFrame,
            return_inserted: bool) -> DataFrame | None:
    """Append ``new_rows``; with ``return_inserted`` they are first
    checkpointed to the shared checkpoint folder, so the returned frame does
    not change once the target grows. Otherwise the append is a single job:
    the target's files are listed when the plan is built, so the rows it
    writes cannot feed back into the anti-join."""
    if return_inserted:
        new_rows = new_rows.checkpoint(eager=True)
    store.append(new_rows, name)
    return new_rows if return_inserted else None


def merge_insert_new(store: TableStore, name: str, source: DataFrame,
                     keys: list[str], return_inserted: bool = True,
                     within=None) -> DataFrame | None:
    """Insert-only merge: append source rows with unseen keys.

    ``within`` is an optional predicate on the target that holds for every
    stored row able to share a key with a source row (for time-keyed rows, a
    literal time range covering the source). It is pushed into the target's
    Parquet scan, so the merge reads the slice of the table the source can
    collide with rather than all of it. Replaying the same source inserts
    nothing.
    """
    target = store.read(name)
    if within is not None:
        target = target.where(within)
    return _insert(store, name, rows_with_new_keys(target, source, keys), return_inserted)


def value_range(df: DataFrame, column: str):
    """Column predicate ``lo <= column <= hi`` over the range ``df`` spans,
    with literal bounds so it reaches a Parquet scan; ``None`` when ``df`` has
    no non-null value. One aggregate row reaches the driver."""
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return F.col(column).between(F.lit(row["lo"]), F.lit(row["hi"]))


def rows_of_new_batches(target: DataFrame, source: DataFrame, batch_col: str) -> DataFrame:
    """Source rows whose batch value (an hour) the target does not hold at all.

    A batch partly present in the target is not completed.
    """
    return (source.join(target.select(batch_col).distinct(), batch_col, "left_anti")
            .select(*source.columns))


def merge_insert_batch(store: TableStore, name: str, source: DataFrame,
                       batch_col: str = "time", return_inserted: bool = True,
                       within=None) -> DataFrame | None:
    """Insert a snapshot only if no stored row has its batch value.

    ``within`` narrows the target scan as in :func:`merge_insert_new`.
    """
    target = store.read(name)
    if within is not None:
        target = target.where(within)
    return _insert(store, name, rows_of_new_batches(target, source, batch_col),
                   return_inserted)


def update_matched(target: DataFrame, source: DataFrame, keys: list[str],
                   insert_missing: bool, order_col: str | None = None) -> DataFrame:
    """Merge result where source rows replace the target rows of their key.

    ``insert_missing=False`` is an update-only merge (keys only in the
    source are ignored); ``True`` is an upsert. With ``order_col`` a source
    key whose value there is older than the target's keeps the target rows,
    so an older bar arriving late never replaces a newer one.
    """
    src_keys = source.select(*keys).distinct()
    tgt_keys = target.select(*keys).distinct()
    if order_col is not None:
        tgt_latest = target.groupBy(*keys).agg(F.max(order_col).alias("_tgt_max"))
        src_latest = source.groupBy(*keys).agg(F.max(order_col).alias("_src_max"))
        stale = (src_latest.join(tgt_latest, keys)
                 .where(F.col("_src_max") < F.col("_tgt_max")).select(*keys))
        source = source.join(stale, keys, "left_anti").select(*source.columns)
        src_keys = source.select(*keys).distinct()
    kept_target = target.join(src_keys, keys, "left_anti").select(*target.columns)
    taken = source if insert_missing else \
        source.join(tgt_keys, keys, "left_semi").select(*source.columns)
    return kept_target.unionByName(taken)


def merge_update_matched(store: TableStore, name: str, source: DataFrame,
                         keys: list[str], insert_missing: bool,
                         order_col: str | None = None) -> None:
    """Apply :func:`update_matched` to a stored table (replace whole)."""
    merged = update_matched(store.read(name), source, keys, insert_missing, order_col)
    store.replace(merged, name)


def flag_contract(df: DataFrame, schema: StructType) -> DataFrame:
    """``df`` with ``reason``: the first column (in schema order) whose value
    does not fit its type or is null in a NOT NULL column; null if none."""
    reason = F.lit(None).cast("string")
    for field in reversed(schema.fields):
        src = F.col(field.name)
        bad = src.isNotNull() & src.try_cast(field.dataType).isNull()
        if not field.nullable:
            bad = bad | src.isNull()
        reason = F.when(bad, F.lit(field.name)).otherwise(reason)
    return df.withColumn("reason", reason)


def enforce_contract(df: DataFrame, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Split rows into those meeting ``schema`` and those rejected.

    Each column is cast with ``try_cast``; a value that does not fit the
    type, or a null in a NOT NULL column, rejects the row. ``reason`` names
    the first failing column in schema order.
    """
    checked = flag_contract(df, schema)
    accepted = (checked.where(F.col("reason").isNull())
                .select(*[F.col(f.name).try_cast(f.dataType).alias(f.name)
                          for f in schema.fields]))
    rejected = checked.where(F.col("reason").isNotNull())
    return accepted, rejected

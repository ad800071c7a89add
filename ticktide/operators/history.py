"""History of a slowly changing table: each version of a row with the time it was valid.

Two stored tables make up the history. Closed versions are only ever appended; the open ones,
one for each key, are replaced whole.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticktide.sources.tables import TableStore, merge_insert_new


def history(store: TableStore, name: str) -> DataFrame:
    """Every version with ``valid_from``, ``valid_to`` (null while open) and ``is_current``."""
    opened = store.read(f"{name}_open").withColumn("valid_to", F.lit(None).cast("bigint"))
    return (store.read(f"{name}_closed").unionByName(opened)
            .withColumn("is_current", F.col("valid_to").isNull()))


def load_download(store: TableStore, name: str, download: DataFrame, loaded_at: int, key: str = "id") -> None:
    """Bring the history up to a whole download of the table, made at ``loaded_at``.

    A key that is gone or has other attributes closes its version; new and changed ones open
    one. Nulls equal nulls. Of several rows with one key the smallest counts. The newest download
    may be loaded again, also to complete a run that stopped: nothing changes twice. An older one
    than the last change is refused, as closed versions never change.
    """
    attributes = [c for c in download.columns if c != key]
    rows = (download.groupBy(key).agg(F.min(F.struct(*attributes)).alias("row"))
            .select(key, *[F.col("row")[a].alias(a) for a in attributes]))
    opening = rows.withColumn("valid_from", F.lit(loaded_at).cast("bigint"))
    store.create(f"{name}_open", opening.schema)
    store.create(f"{name}_closed", opening.withColumn("valid_to", F.lit(loaded_at).cast("bigint")).schema)
    opened, closed = store.read(f"{name}_open"), store.read(f"{name}_closed")
    last = max(opened.agg(F.max("valid_from")).first()[0] or loaded_at,
               closed.agg(F.max("valid_to")).first()[0] or loaded_at)
    if loaded_at < last:
        raise ValueError(f"a download of {loaded_at} can't follow one of {last}")
    same = reduce(and_, [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in [key, *attributes]])
    both = opened.alias("old").join(rows.alias("new"), same, "left_semi")
    kept = both.select(*opening.columns)
    new = opening.join(kept.select(key), key, "left_anti").select(*opening.columns)
    ended = (opened.join(kept.select(key), key, "left_anti").select(*opening.columns)
             .withColumn("valid_to", F.lit(loaded_at).cast("bigint")))
    if new.isEmpty() and ended.isEmpty():
        return
    merge_insert_new(store, f"{name}_closed", ended, [key, "valid_from"], return_inserted=False)
    store.replace(kept.unionByName(new), f"{name}_open")


def with_attributes_then(rows: DataFrame, versions: DataFrame, key: str = "id", time: str = "time") -> DataFrame:
    """``rows`` with the attributes that were valid at their ``time``; null where none were.

    A key has few versions, so its rows are joined to all of them and one stays.
    """
    found = versions.drop("is_current").withColumnRenamed(key, "_key")
    valid = ((F.col(key) == F.col("_key")) & (F.col(time) >= F.col("valid_from"))
             & (F.col("valid_to").isNull() | (F.col(time) < F.col("valid_to"))))
    return rows.join(found, valid, "left").drop("_key", "valid_from", "valid_to")

"""Helpers that several text operators share: word splitting, row maps, stored tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticktide.session import fresh_work_dir

# ASCII letters are lower-cased, other ASCII signs but digits become blanks;
# the bytes of all other characters stay.
_ALNUM = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
    for b in range(256))


def alnum_words(text: bytes | None) -> list[bytes]:
    """Words of ASCII letters, digits and any non-ASCII characters, A-Z lower-cased."""
    return text.translate(_ALNUM).split() if text else []


def blank_words(text: bytes | None) -> list[bytes]:
    """Runs of anything but ASCII white space, A-Z lower-cased."""
    return text.lower().split() if text else []


def utf8(column: str) -> Column:
    """A text column as its UTF-8 bytes, so that Python needn't encode it again."""
    return F.col(column).cast("binary")


def bound_batches(df: DataFrame) -> DataFrame:
    """``df``, after limiting what Spark hands to Python at once to a few megabytes.

    By default that is 64 MB, of which an executor holds several copies for every task. A limit
    that the session has already is left alone.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    limit = str(4 << 20)
    df.sparkSession.conf.set(key, df.sparkSession.conf.get(key, limit))
    return df


def map_rows(df: DataFrame, function: Callable[..., tuple], schema: str) -> DataFrame:
    """One output row ``function(*values)`` for each row of ``df``, in Arrow batches."""
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = (batch[c].array for c in batch.columns)
            yield pd.DataFrame([function(*row) for row in zip(*values, strict=True)],
                               columns=names, dtype=object)

    return bound_batches(df).mapInPandas(run, schema)


def text_slices(batch: pa.RecordBatch, column: str, size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``size`` bytes of text each; a longer text comes alone."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0), np.int64)
    part = np.cumsum(sizes) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
    for first, end in zip(cuts[:-1], cuts[1:], strict=True):
        if end > first:
            yield batch.slice(first, end - first)


def with_arrow_columns(df: DataFrame, text: str, added: StructType,
                       function: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """``df`` with the ``added`` columns, in place of any that have their names.

    ``function`` makes them for a few megabytes of the column ``text`` at a time.
    """
    names = {name.lower() for name in added.names}
    kept = [f for f in df.schema if f.name.lower() not in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text):
                columns = [part[f.name] for f in kept] + function(part)
                yield pa.RecordBatch.from_arrays(columns, [f.name for f in kept] + added.names)

    return bound_batches(df).mapInArrow(run, StructType([*kept, *added]))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read again.

    This cuts the lineage: what follows survives a lost executor without
    computing ``df`` anew.
    """
    path = fresh_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sample_rows(df: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` rows of ``df``: those whose ``key`` hashes lowest, on every run alike.

    Only keys are ranked; the rows themselves are then found by a broadcast of so many
    keys. Rows with a null key are never drawn.
    """
    drawn = (df.select(key).filter(F.col(key).isNotNull()).distinct()
             .orderBy(F.xxhash64(key), key).limit(most))
    return df.join(F.broadcast(drawn), key, "left_semi")


def local_rows(df: DataFrame, parts: int = 8) -> Iterator[Row]:
    """The rows of a small table, a part at a time, in any order.

    The table is dealt into ``parts`` first: each part is a job of its own, and a scan of
    many files would otherwise start one for every split.
    """
    return df.repartition(parts).toLocalIterator(prefetchPartitions=True)

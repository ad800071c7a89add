"""Parquet tables with one partition per UTC day, of which single days can be replaced.

Each write makes a new folder with a partition for every day it holds. A small numbered pointer
file, of which the newest counts, tells in which folder each day lies, how many rows it has and
whether they are known to be distinct. So a change writes only the days it touches, other days'
files stay as they are, and a run that stops leaves the old table readable. One writer at a time
is assumed.

Replaced and dropped days stay on storage until :meth:`DayTable.remove_superseded` frees those that
this object wrote. What earlier runs left is only listed, by :meth:`DayTable.superseded`.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ticktide.session import FileSystem

DAY = 86400


def trade_day(time: str = "time") -> Column:
    """The UTC calendar day of Unix seconds, whatever the session's zone."""
    return F.date_from_unix_date(F.floor(F.col(time) / DAY).cast("int"))


class DayTable:
    """A table split by the day of its column ``time``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, time: str = "time"):
        self.spark, self.path, self.schema, self.time = spark, path.rstrip("/"), schema, time
        self.fs = FileSystem(spark, self.path)
        self._written: set[str] = set()

    def _numbers(self, folder: str) -> list[int]:
        found = (n.removesuffix(".json").removeprefix("v") for n in self.fs.names(f"{self.path}/{folder}"))
        return sorted(int(n) for n in found if n.isdigit())

    def days(self) -> dict[str, dict]:
        """Each stored day with its ``version``, ``rows`` and whether they are ``distinct``."""
        numbers = self._numbers("_pointers")
        return json.loads(self.fs.read_text(f"{self.path}/_pointers/{numbers[-1]:09d}.json")) if numbers else {}

    def _folder(self, day: str, version: int) -> str:
        return f"{self.path}/data/v{version:06d}/day={day}"

    def read(self, days: list[str] | None = None) -> DataFrame:
        """All rows, or those of some days; no other day's files are opened."""
        paths = [self._folder(day, entry["version"]) for day, entry in self.days().items()
                 if days is None or day in days]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths).select(*self.schema.names)

    def replace_days(self, rows: DataFrame, days: list[str] | None = None, distinct: bool = False,
                     in_order: bool = False) -> None:
        """Replace ``days`` (default: all) by ``rows``; a day without rows is dropped.

        ``rows`` may read from the table. They must not belong to other days. With ``in_order`` each
        of their partitions already holds few days or small ones, as those read from the table do,
        and they are written without a shuffle.
        """
        before = self.days()
        gone = before if days is None else {d: e for d, e in before.items() if d in days}
        after = {d: e for d, e in before.items() if d not in gone}
        if days is None or days:
            version = max([0, *self._numbers("data")]) + 1
            target = f"{self.path}/data/v{version:06d}"
            rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema]).withColumn("day", trade_day(self.time))
            (rows if in_order else rows.repartitionByRange(self.time)).write.partitionBy("day").parquet(target)
            written = (self.spark.read.schema(StructType([*self.schema.fields, StructField("day", StringType())])).parquet(target)
                       .groupBy("day").count().collect())  # a row for each day
            for day, n in written:
                after[day] = {"version": version, "rows": n, "distinct": distinct}
                self._written.add(self._folder(day, version))
        self._commit(before, after)

    def mark_distinct(self, days: list[str]) -> None:
        """Remember that the rows of ``days`` have turned out to be distinct."""
        before = self.days()
        self._commit(before, {d: e | {"distinct": e["distinct"] or d in days} for d, e in before.items()})

    def _commit(self, before: dict[str, dict], after: dict[str, dict]) -> None:
        if after != before:
            number = max([0, *self._numbers("_pointers")]) + 1
            self.fs.write_text(f"{self.path}/_pointers/{number:09d}.json", json.dumps(after, sort_keys=True))

    def superseded(self) -> list[str]:
        """Folders of days that the table no longer uses."""
        used = {self._folder(day, entry["version"]) for day, entry in self.days().items()}
        return [folder for version in self._numbers("data")
                for name in self.fs.names(f"{self.path}/data/v{version:06d}") if name.startswith("day=")
                if (folder := f"{self.path}/data/v{version:06d}/{name}") not in used]

    def remove_superseded(self) -> None:
        """Free the storage of days that this object wrote and has replaced or dropped since.

        Frames read before the change can't be used any more.
        """
        for folder in self._written.intersection(self.superseded()):
            self.fs.remove(folder)
            self._written.discard(folder)

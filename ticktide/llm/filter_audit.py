"""Shows how five text filters interact, whatever the order they are applied in.

Which filters a document fails decides its fate under every order, so the audit only counts
documents by that set of failures. Four filters look at a text alone. The fifth drops a text
that a document with a smaller id has too, which may turn up later.

*Incremental retraction.* Files are streamed in micro-batches until none is left. For each
text, known by a 128-bit hash, the stream's state keeps the smallest id so far and what was
counted for it. When a smaller id arrives, that count is taken back and the document is counted
again as a copy. A stopped audit goes on where it was if it is given the same folder.
"""

from __future__ import annotations

import json
import string
from collections import Counter
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from xxhash import xxh3_128_digest

from ticktide.llm.common import map_rows, utf8
from ticktide.session import FileSystem

FILTERS = "ABCDE"
# A cell is a set of failed filters as bits, and above them whether a document is labelled
# good or toxic.
COPY, GOOD, TOXIC = 16, 32, 64
_UPPER = string.ascii_uppercase.encode()
_SIGNS = b"#$%&*|"
_INNER = bytes(range(0x80, 0xC0))  # bytes that don't start a character
_LAST_ID = 2 ** 63 - 1


def failures(text: bytes | None) -> int:
    """The filters that a text fails by itself.

    A: fewer than 50 words. B: under 65 % of them distinct. C: over 5 % of its characters are
    A to Z. D: holds one of the signs ``#$%&*|``.
    """
    text = text or b""
    words = text.split()
    upper = len(text) - len(text.translate(None, _UPPER))
    failed = (len(words) < 50, 100 * len(set(words)) < 65 * len(words),
              100 * upper > 5 * len(text.translate(None, _INNER)),
              len(text.translate(None, _SIGNS)) < len(text))
    return sum(bit << i for i, bit in enumerate(failed))


def _combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows that count alike as one. What isn't the smallest id here is a copy for certain."""
    for batch in batches:
        least = batch.groupby("same")["doc_id"].transform("min")
        batch["cell"] = batch["cell"].where(batch["doc_id"] == least, batch["cell"] | COPY)
        batch["doc_id"] = least
        yield (batch.groupby(["same", "doc_id", "part", "cell"], as_index=False).size()
               .rename(columns={"size": "n"}))


def _count(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes of the counters by new documents whose texts share a state key."""
    texts = json.loads(state.get[0]) if state.exists else {}
    changes: Counter = Counter()
    for frame in frames:
        columns = (frame[c].tolist() for c in ("same", "doc_id", "part", "cell", "n"))
        for same, doc_id, part, cell, n in zip(*columns, strict=True):
            if not cell & COPY:
                least, held = texts.get(same, (None, []))
                if least is None or doc_id < least:
                    for old_part, old, count in held:
                        changes[old_part, old] -= count
                        changes[old_part, old | COPY] += count
                    texts[same] = doc_id, [(part, cell, n)]
                elif doc_id == least:
                    held.append((part, cell, n))
                else:
                    cell |= COPY
            changes[part, cell] += n
    state.update((json.dumps(texts),))
    yield pd.DataFrame([(*at, n) for at, n in changes.items() if n], columns=["part", "cell", "n"])


def count_failures(docs: DataFrame, labels: DataFrame, work: str, keys: int = 1 << 20) -> DataFrame:
    """``part, cell, n``: how many documents of a streamed table fail which filters.

    ``docs`` is a stream of ``doc_id, text, source``; ``labels`` (``doc_id, quality, toxic``) is
    read anew for each micro-batch. Null texts are empty, a null source is the part ``""``. Rows
    with the same id and text aren't copies of each other; a null ``doc_id`` counts as larger
    than all others. ``work`` is a shared folder for the stream's state and counters.

    The texts are spread over ``keys`` state keys by their hashes. One for every hundred
    documents is right: each call of the state's function then serves many texts.
    """
    spark = docs.sparkSession
    checked = map_rows(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), utf8("text")),
                       lambda doc_id, part, text: (doc_id, part, xxh3_128_digest(text or b""), failures(text)),
                       "doc_id long, part string, same binary, cell long")
    marks = labels.groupBy("doc_id").agg(
        (F.coalesce(F.max((F.col("quality") == 1).cast("int")), F.lit(0)) * GOOD
         + F.coalesce(F.max((F.col("toxic") == 1).cast("int")), F.lit(0)) * TOXIC).alias("marks"))
    rows = checked.join(marks, "doc_id", "left").select(
        F.coalesce("doc_id", F.lit(_LAST_ID)).alias("doc_id"), "part", F.hex("same").alias("same"),
        (F.col("cell") + F.coalesce("marks", F.lit(0))).alias("cell"))
    changes = (rows.mapInPandas(_combine, "same string, doc_id long, part string, cell long, n long")
               .withColumn("key", F.pmod(F.xxhash64("same"), F.lit(keys)))
               .groupBy("key").applyInPandasWithState(
                   _count, "part string, cell long, n long", "texts string", "update",
                   GroupStateTimeout.NoTimeout))

    def keep(batch: DataFrame, number: int) -> None:
        # A batch that is run again replaces what it wrote.
        (batch.groupBy("part", "cell").agg(F.sum("n").alias("n"))
         .write.mode("overwrite").parquet(f"{work}/counters/batch={number}"))

    query = (changes.writeStream.outputMode("update").foreachBatch(keep)
             .option("checkpointLocation", f"{work}/state").trigger(availableNow=True).start())
    query.awaitTermination()
    if not FileSystem(spark, work).exists(f"{work}/counters"):  # no files, so no batches
        return spark.createDataFrame([], "part string, cell long, n long")
    counters = spark.read.schema("part string, cell long, n long").parquet(f"{work}/counters")
    return counters.groupBy("part", "cell").agg(F.sum("n").alias("n")).filter("n != 0")


def _orders() -> tuple[pd.DataFrame, np.ndarray]:
    """All orders and steps, and which cells each of their measures counts."""
    cells = np.arange(2 * TOXIC)
    rows, counted = [], []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, at in enumerate(order, 1):
            fails, gone = cells & 1 << at != 0, cells & before != 0
            removed = fails & ~gone
            counted.append([~gone & ~fails, removed, fails & gone, cells & 31 == 1 << at,
                            removed & (cells & GOOD != 0), removed & (cells & TOXIC != 0)])
            rows.append(("".join(FILTERS[i] for i in order), step, FILTERS[at]))
            before |= 1 << at
    return pd.DataFrame(rows, columns=["filter_order", "step", "filter"]), np.array(counted, np.int64)


def report_orders(counters: DataFrame) -> DataFrame:
    """For each part, order of the filters and step, what that step's filter does.

    ``kept`` documents are left after it and ``removed`` go; ``redundant`` ones fail it but went
    before; ``unique_fails`` fail no other. ``good_lost`` and ``toxic_lost`` are the labelled
    ones among those removed. ``shapley`` sums what the filter removes over all orders.
    """
    orders, counted = _orders()
    measures = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]

    def report(found: pd.DataFrame) -> pd.DataFrame:  # at most one row for each cell
        n = np.zeros(counted.shape[2], np.int64)
        np.add.at(n, found["cell"].to_numpy(), found["n"].to_numpy())
        out = pd.concat([orders, pd.DataFrame(counted @ n, columns=measures)], axis=1)
        out["shapley"] = out.groupby("filter")["removed"].transform("sum")
        return out.assign(part=found["part"].iloc[0])

    return counters.groupBy("part").applyInPandas(report, (
        "part string, filter_order string, step int, filter string, "
        + ", ".join(f"{m} long" for m in [*measures, "shapley"])))

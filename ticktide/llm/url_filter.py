"""Exact URL rules through a cascade of Bloom filters.

A rule is a host with its subdomains and the beginning of a path. Every URL has a few
candidate keys: its last host labels with the beginning of its path, cut in each shape
that some rule has. The first filter holds the listed keys. The second holds the keys
of the whole corpus that pass the first without being listed, the third the listed
keys that pass the second, and so on until nothing passes by mistake. For every key of
that corpus the depth at which it fails then tells exactly whether it is listed, so
URLs are judged without a join. A second cascade tells block rules from allow rules.

The filters grow with the rules, not with the corpus, and their size is checked
before they are sent to the executors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticktide.llm.common import stored

_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class BloomFilter:
    """Bits of one level; ``level`` makes its hashes differ from other levels'."""

    level: int
    bits: int
    hashes: int
    words: np.ndarray | None = None

    def places(self, h1: np.ndarray, h2: np.ndarray) -> Iterator[np.ndarray]:
        with np.errstate(over="ignore"):
            a = (h1 ^ np.uint64(self.level + 1)) * _MIX
            a ^= a >> np.uint64(29)
            b = (h2 + np.uint64(self.level) * _MIX) | np.uint64(1)
            for i in range(self.hashes):
                x = a + np.uint64(i) * b
                yield (x ^ (x >> np.uint64(32))) % np.uint64(self.bits)

    def holds(self, h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
        found = np.ones(len(h1), bool)
        for at in self.places(h1, h2):
            found &= (self.words[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1
        return found


def _unsigned(column: pd.Series) -> np.ndarray:
    return column.to_numpy(np.int64).view(np.uint64)


def build_filter(keys: DataFrame, count: int, level: int, false_rate: float,
                 max_bytes: int) -> BloomFilter:
    """A filter over the ``key`` rows of ``keys``, gathered as 64-bit words."""
    hashes = max(1, round(-math.log2(false_rate)))
    bits = 64 * math.ceil(max(64.0, count * hashes / math.log(2)) / 64)
    if bits / 8 > max_bytes:
        raise ValueError(f"the rules need a filter of {bits // 8} bytes; max_bytes is {max_bytes}")
    empty = BloomFilter(level, bits, hashes)

    def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = np.unique(np.concatenate(
                [*empty.places(_unsigned(batch["h1"]), _unsigned(batch["h2"]))]))
            yield pd.DataFrame({"word": (at >> np.uint64(6)).astype(np.int64),
                                "set": (np.uint64(1) << (at & np.uint64(63))).view(np.int64)})

    found = (keys.select(*_named_hashes()).mapInPandas(part, "word long, set long")
             .groupBy("word").agg(F.bit_or("set").alias("set")).toPandas())
    words = np.zeros(bits // 64, np.uint64)
    words[found["word"].to_numpy(np.int64)] = _unsigned(found["set"])
    return BloomFilter(level, bits, hashes, words)


def _named_hashes() -> list[Column]:
    return [h.alias(name) for h, name in zip(_hashes(F.col("key")), ("h1", "h2"), strict=True)]


def in_cascade(levels: list[BloomFilter], key: Column) -> Column:
    """Whether ``key`` is listed: it is if it gets through an odd number of levels."""

    @F.pandas_udf("boolean")
    def listed(h1: pd.Series, h2: pd.Series) -> pd.Series:
        a, b = _unsigned(h1), _unsigned(h2)
        inside, answer = np.ones(len(a), bool), np.zeros(len(a), bool)
        for depth, level in enumerate(levels):
            inside[inside] = level.holds(a[inside], b[inside])
            answer[inside] = depth % 2 == 0
        return pd.Series(answer)

    return listed(*_hashes(key))


def _hashes(key: Column) -> tuple[Column, Column]:
    return F.xxhash64(key, F.lit(1)), F.xxhash64(key, F.lit(2))


def build_cascade(listed: DataFrame, universe: DataFrame, max_bytes: int = 256 << 20
                  ) -> list[BloomFilter]:
    """Filters that answer exactly for every ``key`` of ``listed`` and ``universe``."""
    listed = stored(listed.select("key").distinct(), "url-listed")
    n = listed.count()
    if not n:
        return []
    others = universe.agg(F.approx_count_distinct("key")).first()[0]
    rate = min(0.5, max(1e-9, n * math.sqrt(0.5) / max(others, 1)))
    levels = [build_filter(listed, n, 0, rate, max_bytes)]
    wrong = universe.select("key").filter(in_cascade(levels, F.col("key"))).distinct()
    inside, outside = listed, stored(wrong.join(listed, "key", "left_anti"), "url-wrong")
    while n := outside.count():
        levels.append(build_filter(outside, n, len(levels), 0.5, max_bytes))
        # Keys of the other side that the new level holds as well are the next to encode.
        held = inside.filter(in_cascade(levels[-1:], F.col("key")))
        inside, outside = outside, stored(held, "url-level")
    return levels


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://`` or for null."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)"))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return (F.coalesce(F.translate(host, upper, lower), F.lit("")), F.coalesce(path, F.lit("")))


def filter_urls(urls: DataFrame, rules: DataFrame, default: str = "allow",
                max_bytes: int = 256 << 20) -> DataFrame:
    """Adds ``host, path, rule, verdict`` to the rows of ``urls`` (a column ``url``).

    ``rules`` has ``host, path, verdict`` (allow or block), with no row twice; a rule
    listed with both verdicts blocks. A rule fits its host and all subdomains if the
    path starts with the rule's; the longest wins, and of equally long ones the one
    with the longer host. URLs without a rule, null URLs among them, get ``default``.
    Columns of those four names in ``urls`` are replaced.
    """
    rules = rules.select(F.concat("host", "path").alias("key"), "verdict",
                         F.size(F.split("host", r"\.")).alias("labels"),
                         F.length("path").alias("chars"))
    # One row for each way to cut a URL: at most host labels times path lengths.
    shapes = sorted(tuple(r) for r in rules.select("labels", "chars").distinct().collect())
    host, path = url_parts(F.col("url"))
    urls = urls.drop("rule", "verdict").withColumns({"host": host, "path": path})
    if not shapes:
        return urls.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    n_labels = F.length("host") - F.length(F.replace("host", F.lit("."), F.lit(""))) + 1
    cut = [F.when((n_labels >= labels) & (F.length("path") >= chars),
                  F.concat(F.substring_index("host", ".", -labels),
                           F.substring("path", 1, chars))) for labels, chars in shapes]
    universe = urls.select(F.explode(F.array(*cut)).alias("key")).filter("key IS NOT NULL")
    listed = build_cascade(rules, universe, max_bytes)
    blocked = build_cascade(rules.filter("verdict = 'block'"), rules, max_bytes)

    names = [f"__cut{i}" for i in range(len(cut))]
    longest = sorted(range(len(shapes)), key=lambda i: (shapes[i][0], shapes[i][1]), reverse=True)

    fits = [F.when(F.col(names[i]).isNotNull() & in_cascade(listed, F.col(names[i])),
                   F.struct(F.length(names[i]).alias("chars"), F.lit(shapes[i][0]).alias("labels"),
                            F.col(names[i]).alias("rule"))) for i in longest]
    best = F.greatest(*fits) if len(fits) > 1 else fits[0]
    return (urls.withColumns(dict(zip(names, cut, strict=True)))
            .withColumn("rule", best.getField("rule"))
            .withColumn("verdict", F.when(F.col("rule").isNull(), F.lit(default))
                        .when(in_cascade(blocked, F.col("rule")), F.lit("block")).otherwise(F.lit("allow")))
            .drop(*names))

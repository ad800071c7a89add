"""Scores texts with an interpolated modified Kneser-Ney model of word pairs.

*Counting.* Tasks count the word pairs of their texts, known by 64-bit hashes, and send the
counts on in arrays, one for each range of hashes. Whoever merges a range writes it to the
model folder as a sorted array and passes on what each word needs: how many words it
follows, and how often and how variedly it is followed. Ranges are as many as the texts
demand, and hashes spread evenly over them however common a word is.

*Scoring.* Workers map the model's files into memory and look up the sorted hashes of a
batch of texts, so only the pages that these touch are read, and workers of one machine
share them. The model folder must therefore lie on a file system that all machines mount.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from ticktide.llm.common import blank_words, bound_batches, with_arrow_columns
from ticktide.session import fresh_work_dir

START, END = xxh3_64_intdigest(b" start"), xxh3_64_intdigest(b" end")  # no word holds a blank
TOKENS = 3_000_000  # tokens whose pairs a task counts at once
RANGE = 24_000_000  # bytes of text for each range of hashes
# What the model knows of a word: its count, how many words it follows, how many tokens and
# different words follow it, and how many of these do so once, twice, three and four times.
FIELDS = ["count", "follows", "followed", "followers", "once", "twice", "thrice", "four"]


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' words, each text between START and END, and where each text starts."""
    found, starts = [], [0]
    for text in texts.cast(pa.large_binary()).to_pylist():
        words = blank_words(text)
        hashes = np.empty(len(words) + 2, np.uint64)
        hashes[0], hashes[-1] = START, END
        hashes[1:-1] = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        found.append(hashes)
        starts.append(starts[-1] + len(hashes))
    return np.concatenate(found or [np.zeros(0, np.uint64)]), np.array(starts)


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A hash for each pair of word hashes."""
    mixed = (first ^ (first >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + second
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(27))


def _range(keys: np.ndarray, ranges: int) -> np.ndarray:
    """The number of each hash's range; ranges follow the order of hashes."""
    return (((keys >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)).astype(np.int64)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, the sums of their rows of ``counts``, and a place of each key."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
    sums = np.add.reduceat(counts[order], first, axis=0) if len(keys) else counts
    return keys[first], sums, order[first]


def _rows(keys: np.ndarray, ranges: int, *columns: np.ndarray) -> Iterator[tuple]:
    """The number and the bytes of every range of sorted ``keys`` and of their ``columns``."""
    bounds = np.searchsorted(_range(keys, ranges), np.arange(ranges + 1))
    for number in np.flatnonzero(np.diff(bounds)):
        part = slice(bounds[number], bounds[number + 1])
        yield int(number), *[c[part].tobytes("F") for c in columns]


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)],
                                      schema=schema)


def _write(folder: str, name: str, array: np.ndarray) -> None:
    """A whole array file; a task that runs twice replaces it by the same."""
    part = os.path.join(folder, f".{name}-{uuid.uuid4().hex}")
    with open(part, "wb") as out:
        np.save(out, array)
    os.replace(part, os.path.join(folder, f"{name}.npy"))


_PAIRS = pa.schema([("part", pa.int32()), ("first", pa.binary()), ("second", pa.binary()), ("n", pa.binary())])
_WORDS = pa.schema([("part", pa.int32()), ("field", pa.int32()), ("word", pa.binary()), ("n", pa.binary())])


def _count_pairs(ranges: int):
    """Word pairs of texts, counted in stretches of about ``TOKENS`` and cut into ranges."""
    def counted(kept: list[tuple]) -> Iterator[pa.RecordBatch]:
        first, second = (np.concatenate(c) for c in zip(*kept, strict=True))
        keys, n, at = _summed(_pair(first, second), np.ones(len(first), np.uint64))
        for row in _rows(keys, ranges, first[at], second[at], n):
            yield _batch([row], _PAIRS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, size = [], 0
        for batch in batches:
            for at in range(0, len(batch), 500):
                tokens, _ = _tokens(batch["text"].slice(at, 500))
                real = tokens[1:] != np.uint64(START)
                kept.append((tokens[:-1][real], tokens[1:][real]))
                size += len(kept[-1][0])
                if size >= TOKENS:
                    yield from counted(kept)
                    kept, size = [], 0
        if size:
            yield from counted(kept)

    return run


def _merge_pairs(folder: str, ranges: int):
    """Writes one range of pairs; gives what its pairs add to the fields of their words."""
    def run(key: tuple, table: pa.Table) -> pa.Table:
        first, second, n = (np.frombuffer(b"".join(table[c].to_pylist()), np.uint64)
                            for c in ("first", "second", "n"))
        keys, n, at = _summed(_pair(first, second), n)
        first, second = first[at], second[at]
        name = f"{key[0].as_py():06d}"
        _write(folder, f"pairs-{name}", keys)
        _write(folder, f"times-{name}", n.astype(np.uint32) if n.max() < 2 ** 32 else n)
        one = np.ones(len(n), np.uint64)
        words, sums, _ = _summed(second, np.column_stack([n, one]))
        rows = [(part, 0, *data) for part, *data in _rows(words, ranges, words, sums)]
        seen = [(n == i).astype(np.uint64) for i in (1, 2, 3, 4)]
        words, sums, _ = _summed(first, np.column_stack([n, one, *seen]))
        rows += [(part, 2, *data) for part, *data in _rows(words, ranges, words, sums)]
        return pa.Table.from_batches([_batch(rows, _WORDS)])

    return run


def _merge_words(folder: str):
    """Writes one range of words with all their fields; gives the sums that the model needs."""
    def run(key: tuple, table: pa.Table) -> pa.Table:
        words, counts = [], []
        for row in table.to_pylist():
            words.append(np.frombuffer(row["word"], np.uint64))
            n = np.zeros((len(words[-1]), len(FIELDS)), np.uint64)
            found = np.frombuffer(row["n"], np.uint64).reshape(len(n), -1, order="F")
            n[:, row["field"]:row["field"] + found.shape[1]] = found
            counts.append(n)
        keys, n, _ = _summed(np.concatenate(words), np.concatenate(counts))
        _write(folder, f"words-{key[0].as_py():06d}", keys)
        _write(folder, f"fields-{key[0].as_py():06d}", n[:, :6].astype(np.uint32) if n.max() < 2 ** 32 else n[:, :6])
        totals = [n[:, 0].sum(), (n[:, 0] > 0).sum(), n[:, 1].sum(), *[(n[:, 1] == i).sum() for i in (1, 2, 3, 4)],
                  *n[:, 4:].sum(axis=0)]
        return pa.table({name: pa.array([int(v)], pa.int64()) for name, v in zip(_TOTALS, totals, strict=True)})

    return run


_TOTALS = ["tokens", "words", "pairs", *[f"follows_{i}" for i in (1, 2, 3, 4)], *[f"times_{i}" for i in (1, 2, 3, 4)]]


def discounts(n: list[int]) -> np.ndarray:
    """What counts of 0, 1, 2 and more lose, from how many counts are 1, 2, 3 and 4.

    Where too little text makes an estimate impossible, a count of i loses i / 2, at most 1.
    """
    out = [0.0]
    for i in (1, 2, 3):
        if all(n):
            value = i - (i + 1) * n[0] / (n[0] + 2 * n[1]) * n[i] / n[i - 1]
            out.append(min(max(value, 0.05), i - 0.05))
        else:
            out.append(min(i / 2, 1.0))
    return np.array(out)


@lru_cache(maxsize=512)
def _mapped(path: str) -> np.ndarray | None:
    return np.load(path, mmap_mode="r") if os.path.exists(path) else None


@dataclass(frozen=True)
class PairModel:
    """Where a model's sorted arrays lie, and its totals."""

    folder: str
    ranges: int
    tokens: int
    words: int
    pairs: int
    freed: float  # what discounts take from all counts of the words that a word follows
    word_discounts: np.ndarray
    pair_discounts: np.ndarray

    def _find(self, kind: str, values: str, keys: np.ndarray, width: int) -> np.ndarray:
        """Rows of ``values`` for sorted ``keys``; zeros where a key is unknown."""
        out = np.zeros((len(keys), width), np.float64)
        bounds = np.searchsorted(_range(keys, self.ranges), np.arange(self.ranges + 1))
        for number in np.flatnonzero(np.diff(bounds)):
            known = _mapped(f"{self.folder}/{kind}-{number:06d}.npy")
            if known is None:
                continue
            part = slice(bounds[number], bounds[number + 1])
            at = np.minimum(np.searchsorted(known, keys[part]), len(known) - 1)
            hit = known[at] == keys[part]
            rows = _mapped(f"{self.folder}/{values}-{number:06d}.npy")
            out[part][hit] = rows[at[hit]].reshape(-1, width)
        return out

    def score(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Tokens, known tokens, unigram and model log10 probability of each text."""
        tokens, starts = _tokens(texts)
        keys, place = np.unique(tokens, return_inverse=True)
        count, follows, followed, followers, once, twice = self._find("words", "fields", keys, 6).T
        base = np.log10((count + 0.5) / (self.tokens + 0.5 * (self.words + 1)))

        # A word's share of all pairs that differ, plus an equal share of what discounts freed.
        less = self.word_discounts
        alone = np.maximum(follows - less[np.minimum(follows, 3).astype(int)], 0)
        alone = ((alone + self.freed / (self.words + 1)) / self.pairs if self.pairs
                 else np.ones(len(keys)))

        less = self.pair_discounts
        spared = less[1] * once + less[2] * twice + less[3] * (followers - once - twice)
        real = np.ones(len(tokens), bool)
        real[starts[:-1]] = False  # START is no token
        last = np.flatnonzero(real)
        a, b = place[last - 1], place[last]
        pairs, which = np.unique(_pair(keys[a], keys[b]), return_inverse=True)
        n = self._find("pairs", "times", pairs, 1)[:, 0][which]
        n -= less[np.minimum(n, 3).astype(int)]
        total = np.maximum(followed[a], 1)
        back = np.where(followed[a] > 0, spared[a] / total, 1.0)
        model = np.log10(n / total + back * alone[b])

        text = starts[:-1] - np.arange(len(starts) - 1)  # where each text's tokens start
        sums = [np.add.reduceat(v, text) if len(text) else v for v in
                (count[b] > 0, base[b], model)] if len(b) else [np.zeros(0)] * 3
        return np.diff(starts) - 1, *sums


def _mounted(path: str) -> str:
    """A folder's plain path, by which every machine can open its files."""
    parts = urlsplit(path)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"the model needs a shared folder that all machines mount, not {path}")
    return unquote(parts.path)


def fit_pairs(docs: DataFrame, range_bytes: int = RANGE) -> PairModel:
    """A model of all word pairs in ``docs`` (``text``); null texts count as empty.

    ``range_bytes`` is the text for each range of hashes. A task merges one range, which takes
    about ten times that memory; larger ranges suit very large corpora.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = size // range_bytes + 1
    folder = _mounted(fresh_work_dir(docs.sparkSession, "word-pairs"))
    os.makedirs(folder)
    pairs = bound_batches(texts).mapInArrow(_count_pairs(ranges), "part int, first binary, second binary, n binary")
    words = pairs.groupBy("part").applyInArrow(_merge_pairs(folder, ranges),
                                               "part int, field int, word binary, n binary")
    found = words.groupBy("part").applyInArrow(_merge_words(folder), ", ".join(f"{c} long" for c in _TOTALS))
    total = found.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in _TOTALS]).first()
    follows = [total[f"follows_{i}"] for i in (1, 2, 3, 4)]
    less = discounts(follows)
    freed = less[1] * follows[0] + less[2] * follows[1] + less[3] * (total["words"] - follows[0] - follows[1])
    return PairModel(folder, ranges, total["tokens"], total["words"], total["pairs"], float(freed),
                     less, discounts([total[f"times_{i}"] for i in (1, 2, 3, 4)]))


def score_texts(docs: DataFrame, model: PairModel) -> DataFrame:
    """Adds ``n_tokens, n_known, base_score, score`` to each row of ``docs`` (``text``).

    Both scores are log10 probabilities of the whole text and its end: ``base_score`` by single
    words, ``score`` by the model. Null texts are scored as empty ones. ``perplexity`` is
    ``10 ** (-score / n_tokens)``.
    """
    added = StructType.fromDDL("n_tokens long, n_known long, base_score double, score double")

    def columns(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(v, t) for v, t in zip(
            (v.astype(np.int64) if i < 2 else v for i, v in enumerate(model.score(batch["text"]))),
            (pa.int64(), pa.int64(), pa.float64(), pa.float64()), strict=True)]

    return with_arrow_columns(docs, "text", added, columns)

"""Removes long passages that occur more than once in a corpus, byte by byte.

Every string of a given length that also starts anywhere else goes, in all places. Not
every suffix of the corpus is sorted: each such string names an anchor within itself, the
place of the least hash of its grams (shorter strings), so equal strings have equal anchors. Anchors whose
gram occurs once are dropped. An anchor's context spans all strings that name it. Where all
contexts of a gram are equal, all of their strings repeat.

The contexts of other grams are compared as suffixes from the anchor on, and backwards from
it. They are merge-sorted; two suffixes are compared by a binary search for their longest
common extension over prefix polynomial hashes, so a comparison takes a logarithmic number
of steps. Extensions of neighbours are verified against the bytes. Strings that agree in
both orders repeat. Grams with very many different contexts are not sorted in one task:
the hashes of their strings are counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticktide.llm.common import map_rows, stored, utf8

LENGTH = 400
_BLOCK = 1 << 20
_U = np.uint64


def gram_size(length: int) -> int:
    """Bytes of a gram for strings of ``length``: long enough to be rare, short enough to choose from."""
    return min(128, length // 3)


class Polynomials:
    """Prefix hashes of bytes: sums of random byte values times powers of an odd base."""

    def __init__(self, seed: int, places: int):
        rng = np.random.default_rng(seed)
        self.values = rng.integers(0, 1 << 64, 256, dtype=np.uint64, endpoint=False)
        base = int(rng.integers(1, 1 << 62)) * 8 + 5
        self.powers, self.inverse = (
            np.cumprod(np.concatenate([[_U(1)], np.full(places, b % (1 << 64), np.uint64)]))
            for b in (base, pow(base, -1, 1 << 64)))

    def prefixes(self, text: np.ndarray) -> np.ndarray:
        """Hashes of all beginnings of ``text``, along its last axis."""
        terms = self.values[text] * self.powers[:text.shape[-1]]
        start = np.zeros((*text.shape[:-1], 1), np.uint64)
        return np.concatenate([start, np.cumsum(terms, axis=-1, dtype=np.uint64)], axis=-1)

    def between(self, prefixes: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the strings from ``first`` to ``end``, wherever they stand."""
        mixed = (prefixes[end] - prefixes[first]) * self.inverse[first]
        mixed ^= mixed >> _U(32)
        mixed *= _U(0x9E3779B97F4A7C15)
        return mixed ^ (mixed >> _U(29))


class Anchors:
    """Finds the anchors of texts for strings of ``length`` bytes. Made once for each task."""

    def __init__(self, length: int) -> None:
        self.length = length
        self.one = Polynomials(1, _BLOCK + length)
        self.two = Polynomials(2, _BLOCK + length)

    def of(self, text: bytes) -> np.ndarray:
        """Rows of gram hash, context hash, anchor, context's first byte and end.

        Repeated contexts of one text give two rows and, with gram 0 and context 0, rows
        that only say which bytes they cover.
        """
        rows = [np.zeros((0, 5), np.int64)]
        for start in range(0, len(text) - self.length + 1, _BLOCK):
            found = self._block(np.frombuffer(text, np.uint8, min(
                _BLOCK + self.length - 1, len(text) - start), start))
            found[:, 2:] += start
            rows.append(found)
        return np.concatenate(rows)

    def _block(self, text: np.ndarray) -> np.ndarray:
        n, gram = len(text), gram_size(self.length)
        prefixes = self.one.prefixes(text)
        at = np.arange(n - gram + 1)
        grams = self.one.between(prefixes, at, at + gram)
        # The least hash of each window, and of equal ones the first.
        least = (grams & _U(0xFFFFFFFF00000000)) | at.astype(np.uint64)
        width, wanted = 1, self.length - gram + 1
        while width < wanted:
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        anchor = (least & _U(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        end = np.concatenate([first[1:], [len(anchor)]]) - 1 + self.length
        anchor = anchor[first]
        context = self.two.between(self.two.prefixes(text), first, end)
        rows = np.stack([grams[anchor].view(np.int64), context.view(np.int64), anchor, first, end],
                        axis=1)
        order = np.lexsort((rows[:, 1], rows[:, 0]))
        same = (rows[order[1:], :2] == rows[order[:-1], :2]).all(axis=1)
        if not same.any():
            return rows
        repeated = np.zeros(len(rows), bool)
        repeated[order[1:][same]] = repeated[order[:-1][same]] = True
        starts = order[np.concatenate([[True], ~same])]  # one of each context
        spans = _union(first[repeated], end[repeated])
        own = np.concatenate([np.zeros((len(spans), 3), np.int64), spans], axis=1)
        return np.concatenate([rows[starts], rows[starts[repeated[starts]]], own])


def _union(first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Rows of first and end of the spans that the given ones cover together."""
    order = np.argsort(first, kind="stable")
    first, end = first[order], np.maximum.accumulate(end[order])
    new = np.flatnonzero(np.concatenate([[True], first[1:] > end[:-1]])) if len(first) else first
    last = np.concatenate([new[1:], [len(first)]]) - 1 if len(first) else first
    return np.stack([first[new], end[last]], axis=1).astype(np.int64)


class Suffixes:
    """Byte strings to sort, one a row of ``text``, each ``size`` long."""

    def __init__(self, text: np.ndarray, size: np.ndarray):
        self.text, self.size = text, size
        self.seed = 3
        self._hash()

    def _hash(self) -> None:
        self.prefixes = Polynomials(self.seed, self.text.shape[1]).prefixes(self.text)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the longest common beginning, by binary search over prefix hashes."""
        low, high = np.zeros(len(a), np.int64), np.minimum(self.size[a], self.size[b])
        while (low < high).any():
            middle = (low + high + 1) // 2
            equal = self.prefixes[a, middle] == self.prefixes[b, middle]
            low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
        return low

    def before(self, a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        """Whether string ``a`` comes before ``b``, or is equal where that counts too."""
        n = self.common(a, b)
        over_a, over_b = n == self.size[a], n == self.size[b]
        last = self.text.shape[1] - 1
        at = np.minimum(n, last)
        smaller = self.text[a, at] < self.text[b, at]
        return np.where(over_a | over_b, np.where(over_a & over_b, or_equal, over_a), smaller)

    def sort(self, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Order of the rows within their (already adjoining) groups, and common lengths.

        A merge sort of all groups at once: each string finds its place in the run that
        its own is merged with. The second result says how much a row in that order has in
        common with the one before; -1 at the start of a group.
        """
        while True:
            order, common = self._sort(group)
            a, b = order[1:], order[:-1]
            within = np.arange(self.text.shape[1]) < common[1:, None]
            if not ((self.text[a] != self.text[b]) & within).any():
                return order, common
            self.seed += 1  # two different strings had one hash
            self._hash()

    def _sort(self, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = len(group)
        new = np.concatenate([[True], group[1:] != group[:-1]])
        start = np.maximum.accumulate(np.where(new, np.arange(n), 0))
        count = np.diff(np.concatenate([np.flatnonzero(new), [n]]))
        stop = start + np.repeat(count, count)
        order, width = np.arange(n), 1
        while width < count.max():
            place = np.arange(n)
            run = (place - start) // width
            other = start + (run ^ 1) * width
            own = np.flatnonzero(other < stop)
            low, high = other[own], np.minimum(other[own] + width, stop[own])
            begin, later = low.copy(), run[own] % 2 == 1
            while (open_ := low < high).any():
                at = np.flatnonzero(open_)
                middle = (low[at] + high[at]) // 2
                # Of equal strings, those of the earlier run stay first.
                less = self.before(order[middle], order[own[at]], later[at])
                low[at], high[at] = np.where(less, middle + 1, low[at]), np.where(less, high[at], middle)
            to = place.copy()
            to[own] = (start[own] + (run[own] & ~1) * width + (own - start[own] - run[own] * width)
                       + (low - begin))
            merged = np.empty_like(order)
            merged[to] = order
            order, width = merged, width * 2
        common = np.full(n, -1)
        common[1:] = np.where(new[1:], -1, self.common(order[1:], order[:-1]))
        return order, common


def repeated_strings(group: np.ndarray, count: np.ndarray, contexts: list[bytes],
                     back: np.ndarray, length: int) -> list[list[tuple[int, int]]]:
    """For each context, the bytes (from its anchor on) that repeated strings cover.

    Rows of a group adjoin. ``count`` says how often a context occurs, ``back`` how many
    of its bytes stand before the anchor.
    """
    m, ahead = len(group), np.array([len(c) for c in contexts]) - back
    most = length - gram_size(length)  # bytes of a context before its anchor
    right, left = np.zeros((m, length), np.uint8), np.zeros((m, most + 1), np.uint8)
    for i, (context, b) in enumerate(zip(contexts, back, strict=True)):
        text = np.frombuffer(context, np.uint8)
        right[i, :ahead[i]] = text[b:]
        left[i, :b] = text[:b][::-1]
    orders = [Suffixes(text, size).sort(group) for text, size in ((right, ahead), (left, back))]
    found: list[list[int]] = [[] for _ in range(m)]
    for offset in range(most + 1):
        has = np.flatnonzero((back >= offset) & (ahead >= length - offset))
        if not len(has):
            continue
        # Strings that start `offset` before the anchor are equal if both parts are.
        parts = []
        for (order, common), need in zip(orders, (length - offset, offset), strict=True):
            part = np.empty(m, np.int64)
            part[order] = np.cumsum(common < need)
            parts.append(part[has])
        _, same = np.unique(parts[0] * (m + 1) + parts[1], return_inverse=True)
        for i in has[np.bincount(same, count[has])[same] > 1]:
            found[i].append(offset)
    out = []
    for offsets in found:
        first = -np.array(offsets[::-1], np.int64)
        out.append([tuple(s) for s in _union(first, first + length).tolist()])
    return out


def _sorted_groups(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Applies ``repeated_strings`` to rows sorted by gram; groups may span batches."""
    def judge(rows: pd.DataFrame) -> pd.DataFrame:
        spans = repeated_strings(*(rows[c].to_numpy(np.int64) for c in ("gram", "n")),
                                 rows["bytes"].tolist(), rows["back"].to_numpy(np.int64), length)
        rows = rows[["gram", "context"]].assign(spans=spans).explode("spans").dropna()
        return pd.DataFrame({"gram": rows["gram"], "context": rows["context"],
                             "first": [s[0] for s in rows["spans"]],
                             "end": [s[1] for s in rows["spans"]]})

    held: list[pd.DataFrame] = []
    for batch in batches:
        last = batch["gram"].to_numpy() == batch["gram"].iloc[-1]
        if not last.all():
            yield judge(pd.concat([*held, batch[~last]]))
            held = []
        elif held and held[-1]["gram"].iloc[-1] != batch["gram"].iloc[-1]:
            yield judge(pd.concat(held))
            held = []
        held.append(batch[last])
    if held:
        yield judge(pd.concat(held))


def _cut_contexts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of each wanted context (``gram, context, n, key, at, first, end``)."""
    places = wanted.groupBy("key").agg(F.collect_list(F.struct(
        "gram", "context", "n", "at", "first", "end")).alias("places"))
    return (docs.dropDuplicates(["key"]).join(places, "key")
            .select("text", F.explode("places").alias("p")).select(
                "p.gram", "p.context", "p.n", (F.col("p.at") - F.col("p.first")).alias("back"),
                F.substring("text", F.col("p.first") + 1, F.col("p.end") - F.col("p.first"))
                .alias("bytes")))


def find_repeats(docs: DataFrame, most_contexts: int = 20_000, length: int = LENGTH) -> DataFrame:
    """Spans ``key, first, end`` of repeated bytes, in no order and possibly overlapping.

    ``docs`` has ``key`` (a hash of id and text) and ``text`` as bytes. Grams with more
    than ``most_contexts`` different contexts are counted by string hash.
    """
    made: list[Anchors] = []

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        made[:] = made or [Anchors(length)]
        for batch in batches:
            found = [made[0].of(text) for text in batch["text"]]
            keys = np.repeat(batch["key"].to_numpy(np.int64), [len(f) for f in found])
            rows = np.concatenate(found)
            yield pd.DataFrame({"key": keys, **dict(zip(
                ("gram", "context", "at", "first", "end"), rows.T, strict=True))})

    every = stored(docs.select("key", "text").mapInPandas(
        anchors, "key long, gram long, context long, at long, first long, end long"), "anchors")
    own = (F.col("gram") == 0) & (F.col("context") == 0)
    rest = every.filter(~own)
    grams = rest.groupBy("gram").count().filter("count > 1").drop("count")
    shared = stored(rest.join(grams, "gram"), "shared-anchors")
    contexts = shared.groupBy("gram", "context").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "at", "first", "end")).alias("one"))
    kinds = contexts.groupBy("gram").agg(F.count("*").alias("kinds"))
    contexts = stored(contexts.join(kinds, "gram").select("gram", "context", "n", "kinds", "one.*"),
                      "contexts")

    clear = contexts.filter("kinds = 1").select(
        "gram", "context", (F.col("first") - F.col("at")).alias("from"),
        (F.col("end") - F.col("at")).alias("to"))
    mixed = _cut_contexts(docs, contexts.filter((F.col("kinds") > 1)
                                                & (F.col("kinds") <= most_contexts)))
    judged = (mixed.repartition("gram").sortWithinPartitions("gram")
              .mapInPandas(lambda batches: _sorted_groups(batches, length), "gram long, context long, first long, end long"))

    def strings(gram: int, context: int, n: int, back: int, text: bytes) -> tuple:
        return gram, context, n, [(hashlib.blake2b(text[i:i + length], digest_size=16).digest(),
                                   i - back) for i in range(len(text) - length + 1)]

    hot = map_rows(_cut_contexts(docs, contexts.filter(F.col("kinds") > most_contexts)), strings,
                   "gram long, context long, n long, strings array<struct<hash:binary,`from`:long>>")
    hot = hot.select("gram", "context", "n", F.inline("strings"))
    often = hot.groupBy("hash").agg(F.sum("n").alias("all")).filter("all > 1")
    counted = hot.join(often, "hash").select("gram", "context", "from",
                                             (F.col("from") + length).alias("to"))
    verdicts = stored(clear.union(judged).union(counted), "repeated-contexts")
    return (shared.join(verdicts, ["gram", "context"])
            .select("key", (F.col("at") + F.col("from")).alias("first"),
                    (F.col("at") + F.col("to")).alias("end"))
            .union(every.filter(own).select("key", "first", "end")))


def remove_repeats(docs: DataFrame, most_contexts: int = 20_000, length: int = LENGTH) -> DataFrame:
    """Adds ``kept`` (bytes), ``n_bytes, n_removed, n_spans`` to the rows of ``docs``.

    Strings of ``length`` bytes go where they occur more than once.
    ``kept`` is what remains of ``text`` and may end or begin within a character. Null
    texts count as empty. Rows that repeat are repeats of each other. Columns of ``docs``
    with these names are replaced.
    """
    names = ("kept", "n_bytes", "n_removed", "n_spans")
    docs = docs.drop(*names)
    key = F.xxhash64("doc_id", "text")
    plain = docs.select(key.alias("key"), utf8("text").alias("text")).filter(F.length("text") >= length)
    spans = (find_repeats(plain, most_contexts, length).groupBy("key")
             .agg(F.collect_set(F.struct("first", "end")).alias("spans")))

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for one, found in zip(text, spans, strict=True):
            one = one or b""
            gone = [] if found is None else _union(
                *np.array([(s["first"], s["end"]) for s in found], np.int64).reshape(-1, 2).T).tolist()
            edges = [0, *(x for span in gone for x in span), len(one)]
            kept = b"".join(one[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            rows.append((kept, len(one), len(one) - len(kept), len(gone)))
        return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    return (docs.withColumn("__key", key).join(spans.toDF("__key", "__spans"), "__key", "left")
            .withColumn("__cut", cut(utf8("text"), "__spans"))
            .withColumns({c: F.col(f"__cut.{c}") for c in names}).drop("__key", "__spans", "__cut"))


def whole_characters(kept: Column) -> Column:
    """Remaining bytes as text; characters that were cut in two are left out."""

    @F.pandas_udf("string")
    def decoded(kept: pd.Series) -> pd.Series:
        return kept.map(lambda b: b.decode("utf-8", "ignore"), na_action="ignore")

    return decoded(kept)

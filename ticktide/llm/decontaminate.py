"""Removes benchmark passages from training text with a suffix automaton.

The automaton accepts every run of words that occurs in some benchmark item. A text's
words are streamed through it; at each word it knows the longest run ending there that
some item holds too. A run of ``window`` words, or a whole shorter item, is a hit.

Very large benchmarks are split into automata of ``max_words`` words. Their results are
stored in between, so no worker holds more than one of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticktide.llm.common import alnum_words, local_rows, stored, utf8

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
HITS = "array<struct<first: long, last: long>>"


@dataclass
class ItemAutomaton:
    """Generalised suffix automaton over the words of benchmark items.

    ``moves[s]`` maps a word to the next state, ``link[s]`` is the state of the longest
    suffix that occurs elsewhere too, ``length[s]`` the longest run of the state.
    ``whole[s]`` is the state of the last ``window`` words of a run in ``s``, and
    ``ends[s]`` the nearest one, from ``s`` along the links, at which a short item ends.
    Both save a walk along the links at every word.
    """

    window: int
    moves: list[dict[bytes, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    items: dict[int, frozenset[int]] = field(default_factory=dict)
    short: dict[int, list[tuple[int, int]]] = field(default_factory=dict)
    whole: list[int] = field(default_factory=list)
    ends: list[int] = field(default_factory=list)

    def _state(self, length: int, moves: dict[bytes, int], link: int) -> int:
        self.length.append(length)
        self.moves.append(moves)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, state: int, word: bytes, length: int) -> int:
        """The part of ``moves[state][word]`` whose runs have at most ``length`` words."""
        old = self.moves[state][word]
        if self.length[old] == length:
            return old
        new = self._state(length, dict(self.moves[old]), self.link[old])
        self.link[old] = new
        while state >= 0 and self.moves[state].get(word) == old:
            self.moves[state][word] = new
            state = self.link[state]
        return new

    def _add_word(self, last: int, word: bytes) -> int:
        if word in self.moves[last]:
            return self._split(last, word, self.length[last] + 1)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.moves[last]:
            self.moves[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word, self.length[last] + 1)
        return new

    def build(self, texts: Iterable[list[bytes]]) -> ItemAutomaton:
        """Adds all items; their numbers are their places in ``texts``."""
        texts = list(texts)
        for words in texts:
            last = 0
            for word in words:
                last = self._add_word(last, word)
        # A link leads to shorter runs, so it is settled first.
        order = sorted(range(1, len(self.length)), key=self.length.__getitem__)
        self.whole = list(range(len(self.length)))
        for state in order:
            if self.length[self.link[state]] >= self.window:
                self.whole[state] = self.whole[self.link[state]]
        found: dict[int, frozenset[int]] = {}
        for item, words in enumerate(texts):
            state, alone = 0, frozenset([item])
            for place, word in enumerate(words, 1):
                state = self.moves[state][word]
                if place >= self.window:
                    at = self.whole[state]
                    found[at] = found[at] | alone if at in found else alone
            if 0 < len(words) < self.window:
                self.short.setdefault(state, []).append((len(words), item))
        self.items = found
        self.ends = [0] * len(self.length)
        for state in order:
            self.ends[state] = state if state in self.short else self.ends[self.link[state]]
        return self

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Hit runs of places (first, last), joined where they touch, and the items hit."""
        moves, link, length = self.moves, self.link, self.length
        spans: list[tuple[int, int]] = []
        found: set[int] = set()
        state = matched = 0
        for place, word in enumerate(words):
            while word not in moves[state]:
                if not state:
                    break
                state = link[state]
                matched = length[state]
            else:
                state = moves[state][word]
                matched += 1
                reach = 0
                if matched >= self.window:
                    reach = self.window
                    found |= self.items[self.whole[state]]
                at = self.ends[state]
                while at:
                    for n, item in self.short[at]:
                        if n <= matched:
                            reach = max(reach, n)
                            found.add(item)
                    at = self.ends[link[at]]
                if reach:
                    first = place - reach + 1
                    while spans and spans[-1][1] >= first - 1:
                        first = min(first, spans.pop()[0])
                    spans.append((first, place))
        return spans, found


def _joined(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def _scanner(ids: list[str], automaton: ItemAutomaton):
    """Adds what ``automaton`` finds in a text to spans and items found before."""

    @F.pandas_udf(f"n_words long, spans {HITS}, items array<string>")
    def scan(text: pd.Series, spans: pd.Series, items: pd.Series) -> pd.DataFrame:
        rows = []
        for one, before, known in zip(text, spans, items, strict=True):
            words = alnum_words(one)
            found, hit = automaton.scan(words)
            old = [(s["first"], s["last"]) for s in before]
            rows.append((len(words),
                         [{"first": a, "last": b} for a, b in _joined([*old, *found])],
                         sorted({*known, *(ids[i] for i in hit)})))
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return scan


def find_benchmark_words(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                         max_words: int = 500_000) -> DataFrame:
    """Adds ``n_words, spans, items`` to ``docs`` (replacing columns of these names).

    ``spans`` holds the first and last place of each run of hit words, ``items`` the
    ids (as text) of the benchmark items found, sorted. Null and empty texts have no
    words; items without words are never found; repeated items are found together.
    A worker holds an automaton of ``max_words`` words, about 500 bytes for each.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), utf8("text"))
    blocks: list[tuple[list[str], ItemAutomaton]] = []
    names: list[str] = []
    texts: list[list[bytes]] = []
    size = 0
    for item_id, text in local_rows(items):
        words = alnum_words(text)
        if texts and size + len(words) > max_words:
            blocks.append((names, ItemAutomaton(window).build(texts)))
            names, texts, size = [], [], 0
        names.append(item_id or "")
        texts.append(words)
        size += len(words)
    blocks.append((names, ItemAutomaton(window).build(texts)))

    docs = docs.drop("n_words", "spans", "items").withColumns({
        "n_words": F.lit(0).cast("long"), "spans": F.array().cast(HITS),
        "items": F.array().cast("array<string>")})
    for number, (ids, automaton) in enumerate(blocks):
        if number:
            docs = stored(docs, "benchmark-words")
        docs = (docs.withColumn("__scan", _scanner(ids, automaton)(utf8("text"), "spans", "items"))
                .withColumns({c: F.col(f"__scan.{c}") for c in ("n_words", "spans", "items")})
                .drop("__scan"))
    return docs


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                          max_coverage: float = 0.5) -> DataFrame:
    """``docs`` without benchmark passages; columns stay as they are.

    Hit words and what stands between them are cut out. A document of whose words more
    than ``max_coverage`` are hit is dropped. Texts without hits stay byte for byte.
    """

    @F.pandas_udf("string")
    def cut(text: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for one, runs in zip(text, spans, strict=True):
            if one is None:
                out.append(None)
                continue
            at, kept = 0, []
            ends = [m.span() for m in _WORD.finditer(one)]
            for run in runs:
                kept.append(one[at:ends[run["first"]][0]])
                at = ends[run["last"]][1]
            out.append((b"".join(kept) + one[at:]).decode())
        return pd.Series(out, dtype=object)

    inner = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "text")
    hits = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    found = (find_benchmark_words(inner, benchmark, window)
             .filter(hits <= F.col("n_words") * max_coverage)
             .withColumn("text", F.when(F.size("spans") > 0, cut(utf8("text"), "spans"))
                         .otherwise(F.col("text"))))
    return found.select(*[F.col("text") if c == "text" else F.col(f"doc.`{c}`").alias(c)
                          for c in docs.columns])

"""Exact similarity join of documents by their word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches
``THRESHOLD``. Equal sets are joined first and stand for one set from then on.

*Index.* Two similar sets share a shingle among the first fifth of each, in whatever
order all sets keep. Only these positions are indexed, rare shingles first. A sample of
documents tells which shingles are common; it steers the cost, not the result.

*Relations between sets.* In a group of very similar sets, comparing all pairs would
repeat the same answer. So every set is first compared with one leader that it shares most
indexed shingles with, and takes over its label if they link; an index list is skipped
where it holds one label. Only sets of different labels are then still compared. They are found
by their rarest common block of shingles, if from there on both have as many indexed shingles as
similar sets of their sizes must share. So what a whole family shares leads to few pairs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from ticktide.llm.common import blank_words, map_rows, sample_rows, stored, utf8
from ticktide.llm.components import connected_components

SHINGLE = 5
THRESHOLD = 80  # hundredths
_FACTORS = [np.uint64(f) for f in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB,
                                   0xD6E8FEB86659FD93, 0xA0761D6478BD642F)]


def shingle_set(text: bytes | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's runs of five words.

    A shorter text has one shingle, all its words; a text without words has none.
    """
    words = blank_words(text)
    if len(words) < SHINGLE:
        return np.array([xxh3_64_intdigest(b" ".join(words), 1)] if words else [], np.uint64)
    each = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - SHINGLE + 1
    mixed = sum(each[i:i + n] * factor for i, factor in enumerate(_FACTORS))
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def _common_shingles(docs: DataFrame, documents: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that several of the sampled documents have, sorted, and how many do."""
    sample = map_rows(sample_rows(docs, "doc_id", documents).select(utf8("text")).distinct(),
                      lambda text: (shingle_set(text).view(np.int64),), "s array<long>")
    found = (sample.select(F.explode("s").alias("s")).groupBy("s").count().filter("count > 1")
             .toPandas())
    common = found["s"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(common)
    return common[order], found["count"].to_numpy(np.int64)[order]


def _overlap(a: Column, b: Column) -> Column:
    """Fewest shingles that sets of sizes ``a`` and ``b`` share if they link."""
    return F.ceil((a + b) * THRESHOLD / (100 + THRESHOLD))


def _needed(a: Column, b: Column) -> Column:
    """Fewest indexed shingles among them."""
    return _overlap(a, b) - F.ceil(F.greatest(a, b) * THRESHOLD / 100) + 1


def _may_link(share: str) -> Column:
    """Whether sizes and positions of two index entries let their sets link at all.

    The column ``share`` bounds how many indexed shingles a set can share with another.

    Two sets share at most what lies before a common shingle in both, and what follows it in both.
    So blocks that stand early in one set and late in the other are skipped.
    """
    a, b = F.col("size"), F.col("size_b")
    most = F.least("last", "last_b") + F.least(a - F.col("first"), b - F.col("first_b"))
    return ((F.least(a, b) * 100 >= F.greatest(a, b) * THRESHOLD) & (most >= _overlap(a, b))
            & (F.least(share, f"{share}_b") >= _needed(a, b)))


def _blocks(index: DataFrame) -> DataFrame:
    """One entry for each set and block of shingles that the same sets hold.

    A passage that many documents share gives dozens of equal index lists, of which one is
    enough. Blocks are known by a hash of their sets; if two had the same, sets would only be
    compared in vain. ``weight`` is how many of a block's shingles the set has, and ``first`` and
    ``last`` are their positions. ``n`` sets hold the block.
    """
    lists = (index.groupBy("shingle").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("x"),
        F.sum(F.xxhash64("doc_id", F.lit(1)).cast("decimal(38,0)")).alias("y"))
        .filter("n > 1").select("shingle", "n", F.xxhash64("n", "x", "y").alias("block")))
    return (index.join(lists, "shingle").groupBy("block", "n", "doc_id", "size")
            .agg(F.count("*").alias("weight"), F.min("at").alias("first"), F.max("at").alias("last")))


def _open_pairs(entries: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of sets with different labels that may still link, some more than once.

    The higher label of a pair is never the least of its block.
    """
    least = entries.groupBy("block").agg(F.min("label").alias("least"))
    others = entries.join(least, "block").filter("label > least").drop("least")
    others = others.toDF(*[c if c == "block" else f"{c}_b" for c in others.columns])
    return (entries.join(others, "block").filter((F.col("label") < F.col("label_b")) & _may_link("onward"))
            .select(F.col("doc_id").alias("a"), F.col("doc_id_b").alias("b")))


def _linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the ``a, b`` pairs whose whole sets reach the threshold."""
    both = (pairs.select("a", "b").join(texts.toDF("a", "text_a"), "a")
            .join(texts.toDF("b", "text_b"), "b"))
    last: dict[str, tuple] = {}

    def compare(a: int, b: int, text_a: bytes, text_b: bytes) -> tuple:
        one = shingle_set(text_a)
        if last.get("b", (None,))[0] != text_b:  # a leader's rows follow one another
            last["b"] = text_b, shingle_set(text_b)
        other = last["b"][1]
        shared = len(one) + len(other) - len(np.union1d(one, other))
        union = len(one) + len(other) - shared
        return a, b, 100 * shared >= THRESHOLD * union

    return (map_rows(both.select("a", "b", "text_a", "text_b"), compare,
                     "a long, b long, linked boolean").filter("linked").select("a", "b"))


def similar_documents(docs: DataFrame, sampled: int = 8000, leader_turns: int = 2) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest ``doc_id`` that links lead to. Null and empty texts
    have no shingles and only themselves. Rows with one ``doc_id`` count as one document
    that links by any of its texts; rows without a ``doc_id`` link with nothing.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    common, counts = _common_shingles(docs, sampled)

    def describe(doc_id: int, text: bytes | None) -> tuple:
        found = shingle_set(text)
        n = len(found)
        at = np.minimum(np.searchsorted(common, found), max(len(common) - 1, 0))
        often = np.where(common[at] == found, counts[at], 0) if len(common) else np.zeros(n, int)
        first = np.argsort(often, kind="stable")[:n - (n * THRESHOLD + 99) // 100 + 1]
        rare = often[first] == 0
        signed = found.view(np.int64)
        return (doc_id, n, xxh3_128_digest(found.tobytes()) if n else None,
                signed[first[rare]], signed[first[~rare]])

    sets = stored(map_rows(docs.select("doc_id", utf8("text")), describe, (
        "doc_id long, n_shingles long, same binary, rare array<long>, often array<long>")),
        "shingle-sets")

    # One row for each set and shingle of its index; shingles of a single set are dropped.
    known = sets.filter("same IS NOT NULL AND doc_id IS NOT NULL")
    classes = known.groupBy("same").agg(F.min(F.struct(
        "doc_id", F.col("n_shingles").alias("size"), "rare", "often")).alias("x")).select("x.*")
    rare = classes.select("doc_id", "size", F.posexplode("rare").alias("at", "shingle"))
    rare = (rare.withColumn("n", F.count("*").over(W.partitionBy("shingle"))).filter("n > 1")
            .drop("n"))
    often = (classes.select("doc_id", "size", F.size("rare").alias("before"),
                            F.posexplode("often").alias("at", "shingle"))
             .select("doc_id", "size", (F.col("at") + F.col("before")).alias("at"), "shingle"))
    # `held` bounds how many indexed shingles a set can share with any other, and `onward` how many
    # with one that has no rarer block in common with it.
    own = W.partitionBy("doc_id")
    index = stored(_blocks(stored(rare.union(often), "shingle-index"))
                   .withColumn("onward", F.sum("weight").over(own.orderBy(F.desc("n"), F.desc("block"))))
                   .withColumn("held", F.sum("weight").over(own)).drop("n"), "shingle-blocks")
    texts = stored(docs.join(index.select("doc_id").distinct(), "doc_id")
                   .select("doc_id", utf8("text").alias("text")), "candidate-texts")

    # Sets with the same label are known to be connected.
    entries = index.withColumn("label", F.col("doc_id"))
    links = None
    for turn in range(leader_turns):
        # Who shares most of its index stands in the middle of its group and leads best;
        # later turns add chance, so that others lead too.
        chance = F.pmod(F.xxhash64("doc_id", F.lit(turn)), F.lit(1000)) / 1000 * (turn / leader_turns)
        lead = F.col("held") / F.col("size") * (1 - chance)
        leaders = (entries.groupBy("block").agg(
            F.max(F.struct(lead.alias("lead"), F.col("doc_id").alias("b"),
                           F.col("size").alias("size_b"), F.col("held").alias("held_b"),
                           *[F.col(c).alias(f"{c}_b") for c in ("weight", "first", "last")],
                           F.col("label").alias("label_b"))).alias("leader"),
            F.min("label").alias("least"), F.max("label").alias("most"))
            .filter("least != most").select("block", "leader.*"))
        led = (entries.join(leaders, "block").filter((F.col("label") != F.col("label_b")) & _may_link("held"))
               .groupBy(F.col("doc_id").alias("a"), "b", "size", "size_b", "label", "label_b")
               .agg(F.sum(F.least("weight", "weight_b")).alias("n"))
               .filter(F.col("n") >= _needed(F.col("size"), F.col("size_b")))
               .groupBy("a").agg(F.max_by(F.struct("b", "label", "label_b"),
                                          F.struct("n", "b")).alias("x")).select("a", "x.*"))
        led = stored(led, "led")
        new = stored(_linked(led, texts), "similar-links")
        links = new if links is None else links.union(new)
        # Labels only move to lower ones, so they can't swap; then once more along the way.
        moves = (led.join(new, ["a", "b"])
                 .groupBy(F.greatest("label", "label_b").alias("label"))
                 .agg(F.min(F.least("label", "label_b")).alias("to")))
        further = moves.toDF("to", "next")
        moves = moves.join(further, "to", "left").select("label", F.coalesce("next", "to").alias("to"))
        entries = (entries.join(moves, "label", "left")
                   .withColumn("label", F.coalesce("to", "label")).drop("to"))

    # What leaders haven't joined.
    entries = stored(entries, "labelled-index") if leader_turns else entries
    rest = _open_pairs(entries).distinct()
    new = stored(_linked(rest, texts), "similar-links")
    links = new if links is None else links.union(new)

    # Rows of equal sets, and rows with one id, belong together as well.
    equal = (known.select("doc_id", "same").join(
        known.groupBy("same").agg(F.min("doc_id").alias("b")), "same")
        .select(F.col("doc_id").alias("a"), "b").filter("a != b"))
    found = connected_components(links.union(equal))
    return (sets.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component", "doc_id").alias("component_id")))


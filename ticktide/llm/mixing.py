"""Mixes sources to target weights by systematic sampling.

A source's target is its share of the mix by weight, but at most ``max_repeat``
times its own size; what that cuts off is shared anew among the others. Within a
source every document is expected ``target / size`` times. Documents stand in an
order of size, their expected copies are summed along it, one random offset is
added, and a document is taken once for each whole number that its step crosses.

Long runs of the order are counted in strata (a band of sizes and a hash slot), so
that no task has to sort a whole source: only the counts of strata are summed along
the source. The offset is the best of ``offsets`` evenly spread ones that start at a
random place, which keeps small sources with a few long documents near their target.

Null or empty texts have size 0 and are taken 0 words. A null source is a source of
its own. Repeated rows count as rows of their own. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ticktide.llm.common import stored


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float,
                   max_repeat: float) -> DataFrame:
    """``source, source_size, target`` for ``source, size`` rows.

    Weights repeat over the sources in code-point order, null last. The windows here
    run over one row for each source.
    """
    order = W.orderBy(F.col("source").asc_nulls_last())
    each = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("place", (F.row_number().over(order) - 1) % len(weights))
            .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                               F.col("place") + 1))
            .withColumn("most", F.col("source_size") * float(max_repeat))
            .withColumn("level", F.col("most") / F.col("weight")))
    # Sources reach their limit in the order of `level`. The mix's own level is the one
    # that the first source below its limit gets when all before it stand at theirs;
    # the sources after that one would get less.
    rising = W.orderBy("level", F.col("source").asc_nulls_last())
    before = rising.rowsBetween(W.unboundedPreceding, -1)
    everything = W.partitionBy()
    each = (each
            .withColumn("left", F.sum("source_size").over(everything) * float(share)
                        - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
            .withColumn("open", F.sum("weight").over(
                rising.rowsBetween(W.currentRow, W.unboundedFollowing)))
            .withColumn("own", F.col("left") / F.col("open"))
            .withColumn("mix_level", F.max(F.when(F.col("level") > F.col("own"), F.col("own")))
                        .over(everything)))
    target = F.least("most", F.coalesce(F.col("mix_level") * F.col("weight"), F.col("most")))
    return each.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                max_repeat: float = 2, seed: int = 17, offsets: int = 32,
                slots: int = 64) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies, taken`` for each document.

    ``share`` is the mix's size as a multiple of all sizes. ``copies`` says how often
    the mix holds the document, ``taken`` how many words these copies have.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
    sizes = stored(docs.select("doc_id", "source", words.cast("long").alias("size")), "mix-sizes")
    targets = source_targets(sizes, weights, share, max_repeat)

    # A stratum holds documents of nearly one size; the slot splits even equal sizes.
    key = ["source_key", "band", "slot"]
    dealt = (sizes
             .withColumn("source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
             .withColumn("band", F.floor(8 * F.log2(F.col("size") + F.lit(1.0))))
             .withColumn("slot", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(slots))))
    along = W.partitionBy("source_key").orderBy(F.desc("band"), "slot")
    starts = (dealt.groupBy(*key).agg(F.count("*").alias("n"))
              .withColumn("start", F.sum("n").over(along) - F.col("n")).drop("n"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    placed = (dealt
              .withColumn("row", F.row_number().over(
                  W.partitionBy(*key).orderBy(F.desc("size"), "doc_id")))
              .join(starts, key)
              .join(targets.withColumn("rate", rate).withColumn(
                  "source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
                  .drop("source"), "source_key")
              .withColumn("end", (F.col("start") + F.col("row")) * F.col("rate"))
              .withColumn("begin", (F.col("start") + F.col("row") - 1) * F.col("rate")))
    placed = stored(placed.select("doc_id", "source", "source_key", "size", "source_size",
                                  "target", "begin", "end"), "mix-places")

    def crossed(offset):
        return F.floor(F.col("end") + offset) - F.floor(F.col("begin") + offset)

    start = F.pmod(F.xxhash64("source_key", F.lit(seed)), F.lit(1 << 20)) / F.lit(1 << 20)
    tried = [start + F.lit(i / offsets) for i in range(offsets)]
    misses = [F.struct(F.abs(F.sum(crossed(at) * F.col("size")) - F.first("target")).alias("miss"),
                       F.first(at).alias("offset")) for at in tried]
    best = placed.groupBy("source_key").agg(F.least(*misses).getField("offset").alias("offset"))
    copies = crossed(F.col("offset")).cast("long")
    return (placed.join(best, "source_key")
            .withColumn("copies", copies)
            .withColumn("taken", F.col("copies") * F.col("size"))
            .select("doc_id", "source", "size", "source_size", "target", "copies", "taken"))

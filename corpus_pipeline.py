"""Turns raw documents into a training corpus, stage by stage.

Every stage takes the documents that the one before it kept, reread from Parquet, and
works on all of them. ``run`` applies all stages to a folder's ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktide.llm.common import stored
from ticktide.llm.decontaminate import remove_benchmark_text
from ticktide.llm.jaccard_join import similar_documents
from ticktide.llm.mixing import mix_sources
from ticktide.llm.quality import score_quality
from ticktide.llm.queries import quality_model, table
from ticktide.llm.suffix_dedup import remove_repeats, whole_characters

PASSAGE = 200  # bytes from which a repeated passage is cut: less than 50 words of prose take


def _with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``docs``; ``n_chars`` follows the text."""
    return changed.select(*[F.length("text").cast(docs.schema[c].dataType).alias(c)
                            if c == "n_chars" else F.col(f"`{c}`") for c in docs.columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier scores below one half."""
    model = quality_model(docs, table(spark, sf_dir, "labels"))
    return score_quality(docs, model).filter("score >= 0.5").select(
        *[F.col(f"`{c}`") for c in docs.columns])


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of similar ones."""
    others = similar_documents(docs).filter("doc_id != component_id").select("doc_id").distinct()
    return (docs.join(others, "doc_id", "left_anti").withColumn("__text", F.xxhash64("text"))
            .dropDuplicates(["doc_id", "__text"]).select(*[F.col(f"`{c}`") for c in docs.columns]))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that occur elsewhere too; documents without any other text go."""
    cut = remove_repeats(docs, length=PASSAGE).filter("n_removed = 0 OR n_removed < n_bytes")
    text = F.when(F.col("n_removed") > 0, whole_characters(F.col("kept"))).otherwise(F.col("text"))
    return _with_text(docs, cut.withColumn("text", text))


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts benchmark passages; documents that mostly consist of them go."""
    return _with_text(docs, remove_benchmark_text(docs, table(spark, sf_dir, "benchmark")))


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or drops documents so that each source comes near its weight in the mix.

    Adds ``copy``, which counts a document's copies from 1.
    """
    docs = docs.withColumn("__key", F.md5(F.to_json(F.struct("doc_id", F.md5("text")))))
    copies = (mix_sources(docs.select(F.col("__key").alias("doc_id"), "source", "text"))
              .filter("copies > 0").select(F.col("doc_id").alias("__key"), "copies"))
    return (docs.join(copies, "__key")
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
            .drop("__key", "copies"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", remove_repeated_passages),
    ("benchmark passages", remove_benchmark_passages),
    ("source mix", mix_by_weight),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus that all stages make of the ``documents`` in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)

"""The text operators applied to the tables of a folder, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktide.llm.common import utf8
from ticktide.llm.decontaminate import find_benchmark_words
from ticktide.llm.fill_in_middle import rearrange, restore
from ticktide.llm.filter_audit import count_failures, report_orders
from ticktide.llm.fingerprints import fingerprint_versions
from ticktide.llm.jaccard_join import similar_documents
from ticktide.llm.language_id import fit_languages, identify_languages
from ticktide.llm.language_model import fit_pairs, score_texts
from ticktide.llm.license_scan import scan_licenses
from ticktide.llm.mixing import mix_sources
from ticktide.llm.quality import StyleModel, fit_quality, score_quality
from ticktide.llm.suffix_dedup import remove_repeats
from ticktide.llm.toxicity import fit_toxicity, score_toxicity
from ticktide.llm.url_filter import filter_urls
from ticktide.session import fresh_work_dir

URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"),
             ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"),
             ("net", "/fr/", "block")]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL under ``URL_RULES``."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = table(spark, folder, "pages").select("page_id", "url")
    return filter_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def fold(parts: int) -> Column:
    """A document's fold, by the CRC of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(0))


def learning_rows(docs: DataFrame, labels: DataFrame, label: str, parts: int, held_out: int
                  ) -> tuple[DataFrame, DataFrame, float]:
    """Texts and positive ids outside the held-out fold, and the positives' share there."""
    docs = docs.select("doc_id", "text").filter(fold(parts) != held_out)
    labels = labels.select("doc_id", F.col(label).alias("label")).filter(fold(parts) != held_out)
    prior = labels.agg(F.avg("label")).first()[0]
    return docs, labels.filter("label = 1").select("doc_id"), 0.5 if prior is None else prior


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learnt without fold 2 of 4."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = fit_toxicity(*learning_rows(docs, table(spark, folder, "labels"), "toxic", 4, 2))
    return score_toxicity(docs, model).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def quality_model(docs: DataFrame, labels: DataFrame) -> StyleModel:
    """A quality model learnt without fold 1 of 3."""
    return fit_quality(*learning_rows(docs, labels, "quality", 3, 1))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt without fold 1 of 3."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return score_quality(docs, quality_model(docs, table(spark, folder, "labels"))).select(
        "doc_id", (fold(3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every page, from its text, markup and host."""
    model = fit_languages(table(spark, folder, "documents").select("doc_id", "text", "lang"))
    return identify_languages(table(spark, folder, "pages"), model)


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in passages of benchmark items."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmark_words(docs, table(spark, folder, "benchmark"))
    hits = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.select("doc_id", "n_words", hits.alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that every document names."""
    return scan_licenses(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    return mix_sources(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that links of similar word shingles join."""
    return similar_documents(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without passages that occur elsewhere too."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                       F.sha2("kept", 256).alias("kept_sha256"))


def version_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it."""
    return fingerprint_versions(table(spark, folder, "documents"))


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged to train filling in its middle, and restored again."""
    arranged = rearrange(table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    return restore(arranged).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))


def document_stream(spark: SparkSession, folder: str, batches: int = 4) -> DataFrame:
    """The ``documents`` as a stream of about so many micro-batches of whole files."""
    path = f"{folder.rstrip('/')}/documents.parquet"
    docs = spark.read.parquet(path)
    files = docs.inputFiles()
    reader = spark.readStream.schema(docs.schema).option("maxFilesPerTrigger", len(files) // batches + 1)
    if files and files[0].endswith("/documents.parquet"):  # a file, no folder
        return reader.option("pathGlobFilter", "documents.parquet").parquet(folder)
    return reader.parquet(path)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes under every order of them."""
    counters = count_failures(document_stream(spark, folder), table(spark, folder, "labels"),
                              fresh_work_dir(spark, "filter-audit"),
                              keys=table(spark, folder, "documents").count() // 100 + 1)
    return report_orders(counters)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, by a model learnt without fold 1 of 5."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = fit_pairs(docs.filter(fold(5) != 1))
    return score_texts(docs, model).select(
        "doc_id", (fold(5) == 1).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).alias("train_tokens"), "base_score", "score")

"""Finds the language of web pages by weighing several kinds of evidence together.

* The visible text, by naive Bayes on three-byte sequences.
* The language that the markup declares, trusted as far as it agrees with the texts.
* The page's host. Languages are counted for each host by grouped aggregation; hosts
  with few pages lean on their address suffix (``org``), and this on all pages.

Every language that labelled texts have gets a model, fitted on a bounded sample of its own
texts. All counts over pages cover all pages.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticktide.llm.common import local_rows, stored, utf8
from ticktide.llm.url_filter import url_parts

_SLOTS = 1 << 16
_HIDDEN = re.compile(rb"(?is)<(script|style|nav|footer)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>")


def _sequences(text: bytes) -> np.ndarray:
    """A slot for each three-byte sequence of the lower-cased text."""
    b = np.frombuffer(text.lower(), np.uint8).astype(np.uint32)
    return (b[:-2] * 7919 + b[1:-1] * 263 + b[2:]) % _SLOTS if len(b) > 2 else b[:0]


@dataclass(frozen=True)
class LanguageModel:
    """Log probability of each sequence slot (rows) in each language (columns)."""

    languages: list[str]
    table: np.ndarray

    def log_likelihood(self, text: bytes) -> np.ndarray:
        """Mean over the text's sequences, scaled as if at most 100 were independent."""
        at = _sequences(text)
        if not len(at):
            return np.zeros(len(self.languages))
        return self.table[at].mean(axis=0) * min(len(at) / 3, 100)


def visible_text(html: bytes | None) -> bytes:
    """A page without its markup, scripts, navigation and footer."""
    return _HIDDEN.sub(b" ", html) if html else b""


def fit_languages(texts: DataFrame, most: int = 4000) -> LanguageModel:
    """A model from ``doc_id, text, lang`` rows; rows without a text or language don't count.

    It knows every language of the rows, however rare. Of a language with more than ``most``
    texts, about so many are drawn by their hash, on every run alike.
    """
    texts = texts.filter("text IS NOT NULL AND lang IS NOT NULL")
    # One row for each language.
    sizes = {r["lang"]: r["count"] for r in texts.groupBy("lang").count().collect()}
    large = {lang: n for lang, n in sizes.items() if n > most}
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40)) / (1 << 40)
    drawn = ~F.col("lang").isin(*large)
    for lang, n in large.items():
        drawn |= (F.col("lang") == lang) & (place < most / n)
    parts = max(8, sum(min(n, most) for n in sizes.values()) // 2000)
    counts: dict[str, np.ndarray] = {}
    for lang, text in local_rows(texts.filter(drawn).select("lang", utf8("text")), parts):
        found = np.bincount(_sequences(text), minlength=_SLOTS)
        counts[lang] = counts.get(lang, 0) + found
    names = sorted(counts)
    table = np.array([counts[n] for n in names], float).reshape(len(names), _SLOTS).T + 0.5
    return LanguageModel(names, np.log(table / table.sum(axis=0)).astype(np.float32))


def identify_languages(pages: DataFrame, model: LanguageModel, lean: float = 5.0) -> DataFrame:
    """``page_id, host, declared, text_lang, lang, probability`` for each page.

    ``pages`` has ``page_id, url, html``. ``declared`` is the markup's language if the
    model knows it, else null. ``lean`` is how many pages the prior of the next wider
    group counts for. A page without text is judged by its markup and host; with a
    model of no languages all answers are null.
    """
    names = model.languages
    if not names:
        return pages.select("page_id", url_parts(F.col("url"))[0].alias("host"), *[
            F.lit(None).cast(kind).alias(c) for c, kind in (
                ("declared", "string"), ("text_lang", "string"), ("lang", "string"),
                ("probability", "double"))])

    @F.pandas_udf("array<double>")
    def evidence(html: pd.Series) -> pd.Series:
        return pd.Series([model.log_likelihood(visible_text(h)).tolist() for h in html],
                         dtype=object)

    tag = F.regexp_extract("html", r"(?i)<html[^>]*\blang\s*=\s*[\"']?([a-z]+)", 1)
    known = F.array(*[F.lit(n) for n in names])
    places = range(1, len(names) + 1)

    def shares(logs):
        """Probabilities from their logarithms, whatever constant these lack."""
        parts = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
        total = F.aggregate(parts, F.lit(0.0), lambda a, x: a + x)
        return F.transform(parts, lambda x: x / total)

    seen = pages.select("page_id", url_parts(F.col("url"))[0].alias("host"),
                        F.lower(tag).alias("declared"), evidence(utf8("html")).alias("text_log"))
    seen = stored(seen.withColumns({
        "suffix": F.substring_index("host", ".", -1),
        "declared": F.when(F.array_contains(known, F.col("declared")), F.col("declared")),
        "text_share": shares(F.col("text_log"))}), "page-languages")

    def counted(*keys: str, name: str) -> DataFrame:
        sums = F.array(*[F.sum(F.element_at("text_share", i)) for i in places])
        return seen.groupBy(*keys).agg(sums.alias(name))

    def smoothed(counts, wider):
        total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x) + lean
        return F.transform(F.arrays_zip(counts.alias("n"), wider.alias("p")),
                           lambda x: (x["n"] + lean * x["p"]) / total)

    # One row for each known declared language.
    agree = {r["declared"]: r["n"] for r in counted("declared", name="n").collect()}
    everywhere = np.sum([agree[k] for k in agree], axis=0) + 1 if agree else np.ones(len(names))
    everywhere = everywhere / everywhere.sum()
    trust = {k: np.log((np.array(agree[k]) + 0.5) / (sum(
        np.array(n) for n in agree.values()) + 0.5 * (len(names) + 1))) for k in agree if k}
    said = F.array(*[F.lit(0.0)] * len(names))
    for name, logs in trust.items():
        said = F.when(F.col("declared") == name, F.array(*[F.lit(float(x)) for x in logs])).otherwise(said)

    suffixes = counted("suffix", name="in_suffix")
    hosts = counted("suffix", "host", name="in_host")
    overall = F.array(*[F.lit(float(x)) for x in everywhere])
    priors = (hosts.join(suffixes, "suffix").select("host", smoothed(
        F.col("in_host"), smoothed(F.col("in_suffix"), overall)).alias("prior")))
    logs = F.transform(F.arrays_zip("text_log", said.alias("said"), "prior"),
                       lambda x: x["text_log"] + x["said"] + F.log(x["prior"]))
    judged = (seen.join(priors, "host").withColumn("share", shares(logs)))

    def likeliest(share):
        return F.element_at(known, F.array_position(share, F.array_max(share)).cast("int"))

    some_text = F.array_max("text_log") != F.array_min("text_log")
    return judged.select("page_id", "host", "declared",
                         F.when(some_text, likeliest(F.col("text_share"))).alias("text_lang"),
                         likeliest(F.col("share")).alias("lang"),
                         F.array_max("share").alias("probability"))

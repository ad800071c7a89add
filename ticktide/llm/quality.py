"""Scores texts for quality, learning from trusted good texts and unlabelled web text.

A text is described by how it is written: lengths, repetition, letter case, signs and
line breaks. Each measure is cut into bins at quantiles of the unlabelled texts, so that
both too little and too much of something can count against a text. The classifier
minimises the non-negative positive-unlabelled risk with an estimated class prior.
"""

from __future__ import annotations

import string
from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticktide.llm.common import map_rows, sample_rows, utf8
from ticktide.llm.pu_learning import fit_nnpu, sigmoid

_UPPER = string.ascii_uppercase.encode()
_LETTERS = string.ascii_letters.encode()
_DIGITS = string.digits.encode()
_SIGNS = b"!\"#$%&'()*+/:;<=>?@[\\]^_`{|}~"


def style(text: bytes | None) -> list[float]:
    """Measures of how a text is written; all 0 for a text without words."""
    words = text.split() if text else []
    if not words:
        return [0.0] * 11
    n, size = len(words), len(text)

    def amount(of: bytes) -> int:
        return size - len(text.translate(None, of))

    counts = Counter(words)
    letters = amount(_LETTERS)
    return [float(np.log(n)), len(counts) / n, max(counts.values()) / n,
            sum(map(eq, words, words[1:])) / n, size / n, amount(_UPPER) / (letters + 1),
            amount(_SIGNS) / n, text.count(b"|") / n, amount(_DIGITS) / size,
            (text.count(b".") + text.count(b",")) / n, text.count(b"\n") / n]


@dataclass(frozen=True)
class StyleModel:
    """Bin edges for each measure, and a weight for each bin."""

    edges: np.ndarray
    weights: np.ndarray
    bias: float

    def bins(self, measures: np.ndarray) -> np.ndarray:
        """The number of each measure's bin, counted on over the measures."""
        n = self.edges.shape[1] + 1
        found = [np.searchsorted(edges, column, side="right") + i * n
                 for i, (edges, column) in enumerate(zip(self.edges, measures.T, strict=True))]
        return np.stack(found, axis=1)

    def score(self, measures: np.ndarray) -> np.ndarray:
        return sigmoid(self.weights[self.bins(measures)].sum(axis=1) + self.bias)


def _measured(docs: DataFrame) -> np.ndarray:
    rows = map_rows(docs.select(utf8("text")), lambda text: (style(text),), "style array<double>")
    return np.array([r[0] for r in rows.collect()], float).reshape(-1, 11)


def fit_quality(docs: DataFrame, good_ids: DataFrame, prior: float, most_positive: int = 8000,
                most_unlabelled: int = 8000, bins: int = 12) -> StyleModel:
    """A model from ``docs`` (``doc_id, text``), in which ``good_ids`` are trusted.

    ``prior`` is the expected share of good texts. Only the measures of the sampled
    texts reach the driver. Without positives every text gets the prior as its score.
    """
    good = docs.join(F.broadcast(sample_rows(good_ids, "doc_id", most_positive)
                                 .select("doc_id")), "doc_id", "left_semi")
    good, mixed = _measured(good), _measured(sample_rows(docs, "doc_id", most_unlabelled))
    cuts = np.linspace(0, 1, bins + 1)[1:-1]
    edges = np.quantile(mixed, cuts, axis=0).T if len(mixed) else np.zeros((11, bins - 1))
    empty = StyleModel(edges, np.zeros(11 * bins), 0.0)

    def features(measures: np.ndarray) -> np.ndarray:
        return np.eye(11 * bins, dtype=np.float32)[empty.bins(measures)].sum(axis=1)

    fitted = fit_nnpu(features(good), features(mixed), prior, steps=1500, rate=0.1, decay=1e-4)
    return StyleModel(edges, fitted[:-1], float(fitted[-1]))


def score_quality(docs: DataFrame, model: StyleModel) -> DataFrame:
    """Adds ``score`` (0 to 1, replacing such a column) from the whole text of each row.

    Null and empty texts are scored as texts whose measures are all 0.
    """

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([style(t) for t in text], float).reshape(-1, 11)))

    return docs.withColumn("score", score(utf8("text")))

"""Scores texts for toxicity, learning from confirmed toxic texts and unlabelled ones.

The classifier looks at which telling words a text has anywhere, so a few toxic words
count in a very long text too. Telling words are those that confirmed toxic texts have
far more often than unlabelled ones. It is fitted with numpy by non-negative
positive-unlabelled learning on at most ``most_positive`` and ``most_unlabelled`` texts.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticktide.llm.common import alnum_words, local_rows, sample_rows, utf8
from ticktide.llm.pu_learning import fit_nnpu, sigmoid


@dataclass(frozen=True)
class WordModel:
    """A weight for each telling word, and the bias of texts without any."""

    weights: dict[bytes, float]
    bias: float


def _word_sets(docs: DataFrame) -> list[set[bytes]]:
    return [set(alnum_words(r[0])) for r in local_rows(docs.select(utf8("text")).distinct())]


def fit_toxicity(docs: DataFrame, toxic_ids: DataFrame, prior: float, most_positive: int = 3000,
                 most_unlabelled: int = 9000, most_words: int = 400) -> WordModel:
    """A model from ``docs`` (``doc_id, text``), in which ``toxic_ids`` are confirmed toxic.

    ``prior`` is the expected share of toxic texts. Equal texts count once. Without
    positives every text gets the prior as its score.
    """
    toxic = _word_sets(docs.join(F.broadcast(sample_rows(toxic_ids, "doc_id", most_positive)
                                             .select("doc_id")), "doc_id", "left_semi"))
    mixed = _word_sets(sample_rows(docs, "doc_id", most_unlabelled))
    in_toxic, in_mixed = (Counter(w for words in sets for w in words) for sets in (toxic, mixed))

    def excess(word: bytes) -> float:
        share = (in_mixed[word] + 1) / (len(mixed) + 2)
        return (in_toxic[word] / len(toxic) - share) / np.sqrt(share / len(toxic))

    known = [w for w, n in in_toxic.items() if n >= max(2, len(toxic) // 200)]
    words = sorted((w for w in known if excess(w) > 4), key=lambda w: (-excess(w), w))[:most_words]
    place = {w: i for i, w in enumerate(words)}

    def features(sets: list[set[bytes]]) -> np.ndarray:
        x = np.zeros((len(sets), len(words)), np.float32)
        for row, own in enumerate(sets):
            x[row, [place[w] for w in own if w in place]] = 1
        return x

    fitted = fit_nnpu(features(toxic), features(mixed), prior, steps=1000, rate=0.1, decay=1e-4)
    return WordModel(dict(zip(words, fitted[:-1].tolist(), strict=True)), float(fitted[-1]))


def score_toxicity(docs: DataFrame, model: WordModel) -> DataFrame:
    """Adds ``score`` (0 to 1, replacing such a column) from the whole text of each row.

    Null and empty texts get the score of a text without telling words.
    """

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        weights = model.weights
        telling = weights.keys()
        return pd.Series(sigmoid(np.array(
            [model.bias + sum(weights[w] for w in telling & set(alnum_words(t))) for t in text],
            float)))

    return docs.withColumn("score", score(utf8("text")))

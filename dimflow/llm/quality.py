"""Quality classifier: supervised subword embeddings.

A document is the mean of learned vectors, one for each of its words and
character n-grams, looked up by hash; a softmax over that mean gives the class.
Stochastic gradient descent in numpy learns the vectors from a bounded labelled
sample.  Because the model is linear in the mean, scoring needs one number per
hash bucket, so whole texts are scored in a few passes over their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.llm.hashing import Slab, segment_sums, slabs, utf8
from dimflow.llm.samples import labelled_sample

BUCKET_BITS = 17
DIMENSIONS = 8
NGRAMS = (2, 4)
REPEATED = 0  # bucket of the marker for a word that equals the one before it


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def features(texts: Sequence[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bucket numbers of each kind of feature, with each text's first and last one."""
    slab = Slab(texts)
    words = slab.words()
    yield _buckets(words), slab.offsets[:-1], slab.offsets[1:]
    repeats = np.concatenate([[0], np.flatnonzero(words[1:] == words[:-1]) + 1])[1:]
    first = np.searchsorted(repeats, slab.offsets[:-1], side="right")
    yield np.full(len(repeats), REPEATED), first, np.maximum(first, np.searchsorted(repeats, slab.offsets[1:]))
    characters = np.flatnonzero((slab.data & 0xC0) != 0x80)
    begin = np.searchsorted(characters, slab.text_starts[:-1])
    end = np.searchsorted(characters, slab.text_ends)
    for n in NGRAMS:
        codes = _buckets(slab.hash(characters[:-n], characters[n:]) + np.uint64(n))
        yield codes, np.minimum(begin, len(codes)), np.clip(end - n + 1, np.minimum(begin, len(codes)), len(codes))


@dataclass
class QualityModel:
    """``weights[b]`` is what bucket ``b`` adds to the log-odds of class 1."""

    weights: np.ndarray
    bias: float

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        """Probability of class 1 for each text; NULL and empty texts get the bias alone."""
        odds = []
        for part in slabs(utf8(texts)):
            total, count = np.zeros(len(part)), np.zeros(len(part))
            for codes, first, last in features(part):
                total += segment_sums(self.weights[codes], first, last)
                count += last - first
            odds.append(total / np.maximum(count, 1) + self.bias)
        return 1 / (1 + np.exp(-np.clip(np.concatenate(odds) if odds else np.zeros(0), -500, 500)))


def fit(texts: Sequence[str], y: np.ndarray, weight: np.ndarray, epochs: int = 8, rate: float = 2.0) -> QualityModel:
    """Learn bucket vectors and the softmax by stochastic gradient descent.

    With no rows, or one class only, the model knows only the classes' shares.
    """
    share = (np.sum(weight * y) + 1) / (np.sum(weight) + 2)
    bias = float(np.log(share / (1 - share)))
    if len(set(y)) < 2:
        return QualityModel(np.zeros(1 << BUCKET_BITS), bias)
    rows: list[tuple[np.ndarray, np.ndarray]] = []
    for text in utf8(texts):
        codes = np.concatenate([c[a[0] : b[0]] for c, a, b in features([text])])
        found, counts = np.unique(codes, return_counts=True)
        rows.append((found, (counts / max(len(codes), 1)).astype(np.float32)[:, None]))
    rng = np.random.default_rng(0)
    vectors = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    output = np.zeros((DIMENSIONS, 2), np.float32)
    offset = np.array([0, bias], np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(rows)):
            found, part = rows[i]
            taken = vectors[found]
            mean = (part * taken).sum(0)
            logits = mean @ output + offset
            p = np.exp(logits - logits.max())
            error = p / p.sum()
            error[y[i]] -= 1
            error *= min(weight[i], 3.0)
            back = output @ error
            output -= step * 0.1 * np.outer(mean, error)
            offset -= step * 0.01 * error
            vectors[found] = taken - step * 20 * part * back
    direction = output[:, 1] - output[:, 0]
    return QualityModel((vectors @ direction).astype(np.float64), float(offset[1] - offset[0]))


def fit_quality(
    docs: DataFrame, labels: DataFrame, label: str = "quality", learnable: Column | None = None, per_class: int = 1000
) -> QualityModel:
    """Fit on at most ``per_class`` labelled documents of each class."""
    sample = labelled_sample(docs, labels, label, per_class, learnable)
    return fit(sample["text"].tolist(), sample["y"].to_numpy(int), sample["weight"].to_numpy(float))


def with_quality(docs: DataFrame, model: QualityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add each document's probability of being good; every row is kept."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.score(batch.tolist()))

    return docs.withColumn(score, scored(F.col(text)))

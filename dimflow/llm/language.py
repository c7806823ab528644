"""Language identification: sparse multinomial logistic regression.

Features are TF-IDF weights of hashed character n-grams.  Document frequencies
are counted over every learnable document; the weights are learned from a bounded
sample with the follow-the-regularised-leader method under elastic-net penalties,
and a temperature fitted on set-aside rows turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimflow.llm.hashing import slabs

BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
NGRAMS = 3
UNDETERMINED = "und"


def term_counts(texts: Sequence[str]) -> Iterator[np.ndarray]:
    """For each text, how often each bucket of character n-grams occurs."""
    encoded = [t.lower().encode("utf-32-le", "replace") for t in texts]
    for part in slabs(encoded):
        characters = np.frombuffer(b"".join(part), np.uint32)
        codes, grams = [], np.zeros(len(characters), np.uint32)
        for n in range(1, NGRAMS + 1):
            grams = grams[: len(characters) - n + 1] * np.uint32(0x01000193) + characters[n - 1 :] + np.uint32(n)
            mixed = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x85EBCA6B)
            codes.append((mixed >> np.uint32(32 - BUCKET_BITS)).astype(np.int64))
        end = 0
        for text in part:
            start, end = end, end + len(text) // 4
            own = np.concatenate([c[start : max(start, end - n)] for n, c in enumerate(codes)])
            yield np.bincount(own, minlength=BUCKETS)


@dataclass
class LanguageModel:
    """``languages[k]`` is scored by column ``k`` of ``weights``."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def vector(self, counts: np.ndarray) -> np.ndarray:
        x = counts * self.idf
        return x / max(float(np.sqrt(x @ x)), 1e-12)

    def logits(self, texts: Sequence[str]) -> np.ndarray:
        rows = [self.vector(c) @ self.weights + self.bias for c in term_counts(texts)]
        return np.array(rows).reshape(len(rows), len(self.languages))

    def predict(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and its probability; ``und`` and 0 for a text without a letter."""
        found = [UNDETERMINED] * len(texts)
        score = np.zeros(len(texts))
        real = [i for i, t in enumerate(texts) if isinstance(t, str) and next(filter(str.isalpha, t), None)]
        if real and self.languages:
            p = softmax(self.logits([texts[i] for i in real]) / self.temperature)
            best = p.argmax(1)
            score[real] = p[np.arange(len(real)), best]
            for i, k in zip(real, best, strict=True):
                found[i] = self.languages[k]
        return found, score


def softmax(logits: np.ndarray) -> np.ndarray:
    p = np.exp(logits - logits.max(1, keepdims=True))
    return p / p.sum(1, keepdims=True)


def fit(
    texts: Sequence[str],
    langs: Sequence[str],
    idf: np.ndarray,
    epochs: int = 3,
    alpha: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.01,
) -> LanguageModel:
    """Learn sparse weights and the temperature from labelled texts.

    A short excerpt of every text is learned too, so that a few words suffice
    later.  Every fifth text is kept aside to fit the temperature.
    """
    languages = sorted(set(langs))
    size = len(languages)
    model = LanguageModel(languages, idf, np.zeros((BUCKETS, size)), np.zeros(size))
    if size < 2:
        return model
    rng = np.random.default_rng(0)
    order = rng.permutation(len(texts))
    aside, learned = order[::5], np.setdiff1d(order, order[::5])
    rows = []
    for i in learned:
        start = int(rng.integers(0, max(1, len(texts[i]) - 40)))
        for counts in term_counts([texts[i], texts[i][start : start + 40]]):
            used = np.flatnonzero(counts)
            rows.append((np.append(used, BUCKETS), np.append(model.vector(counts)[used], 0.3), languages.index(langs[i])))
    z, n = np.zeros((BUCKETS + 1, size)), np.zeros((BUCKETS + 1, size))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - l1, 0)
        return -shrunk / ((1 + np.sqrt(n)) / alpha + l2)

    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            used, x, k = rows[i]
            zs, ns = z[used], n[used]
            w = weights(zs, ns)
            error = softmax((x @ w)[None])[0]
            error[k] -= 1
            gradient = x[:, None] * error
            grown = ns + gradient**2
            z[used] = zs + gradient - (np.sqrt(grown) - np.sqrt(ns)) / alpha * w
            n[used] = grown
    learned_weights = weights(z, n)
    model.weights, model.bias = learned_weights[:-1], learned_weights[-1] * 0.3
    if len(aside):
        logits = model.logits([texts[i] for i in aside])
        true = np.array([languages.index(langs[i]) for i in aside])
        grid = np.geomspace(0.05, 5, 60)
        losses = [-np.log(softmax(logits / t)[np.arange(len(true)), true] + 1e-12).mean() for t in grid]
        model.temperature = float(grid[int(np.argmin(losses))])
    return model


def inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    """Smoothed IDF of every bucket over all rows of ``docs``.

    Each task sends one count per bucket, so what is gathered depends on the
    number of buckets, not on the number of documents.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, rows = np.zeros(BUCKETS + 1, np.int64), 0
        for batch in batches:
            texts = [t for t in batch["text"] if isinstance(t, str)]
            rows += len(texts)
            for counts in term_counts(texts):
                seen[:-1] += counts > 0
        seen[-1] = rows
        used = np.flatnonzero(seen)
        yield pd.DataFrame({"bucket": used, "docs": seen[used]})

    counted = docs.select("text").mapInPandas(count, "bucket long, docs long")
    found = counted.groupBy("bucket").agg(F.sum("docs").alias("docs")).toPandas()
    frequency = np.zeros(BUCKETS + 1)
    frequency[found["bucket"]] = found["docs"]
    return np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 1


def fit_language(docs: DataFrame, learnable: Column | None = None, per_language: int = 500) -> LanguageModel:
    """Fit on at most ``per_language`` documents of each value of ``lang``.

    Rows with a NULL text or language teach nothing.  ``learnable`` is a condition
    on ``doc_id`` that keeps held-out rows away.
    """
    usable = docs.select("doc_id", "text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    if learnable is not None:
        usable = usable.where(learnable)
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = usable.select("doc_id", "lang").withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= per_language)
    picked = ids.select("doc_id").distinct()  # at most per_language rows of each language
    sample = usable.join(F.broadcast(picked), "doc_id").toPandas().sort_values(["doc_id", "text"])
    return fit(sample["text"].tolist(), sample["lang"].tolist(), inverse_document_frequencies(usable))


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text", lang: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the predicted language and its probability; every row is kept."""

    @F.pandas_udf("lang string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, p = model.predict(batch.tolist())
            yield pd.DataFrame({"lang": found, "score": p})

    found = docs.withColumn("_found", predicted(F.col(text)))
    return found.withColumn(lang, F.col("_found.lang")).withColumn(score, F.col("_found.score")).drop("_found")

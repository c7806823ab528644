"""Toxicity: a convolutional text classifier with thresholds set by language.

A word's embedding is the sum of learned vectors of the word and its first four
and six letters, looked up by hash, so unseen endings of a known stem are
recognised.  Filters of several widths slide over the whole text; each filter's
largest response feeds a logistic output.  The weights are trained in numpy on a
bounded labelled sample; the thresholds come from all other labelled documents.  The
language that sets the threshold is read from the text itself.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.llm import language
from dimflow.llm.hashing import NOT_WORD, Slab, slabs, utf8
from dimflow.llm.samples import labelled_sample, usable_labels

BUCKET_BITS = 18
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 6
PREFIXES = (4, 6)
BINS = 50  # of scores for each unit of log-odds, when thresholds are set
THRESHOLD = 0.3  # a calibrated score at or above it means toxic


def word_buckets(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word, one column per hashed piece, and each text's first word."""
    slab = Slab([t.lower() for t in texts], NOT_WORD)
    hashes = [slab.words()]
    hashes += [slab.hash(slab.starts, np.minimum(slab.starts + n, slab.ends)) + np.uint64(n) for n in PREFIXES]
    return (np.stack(hashes, 1) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), slab.offsets


@dataclass
class ToxicityModel:
    vectors: np.ndarray
    kernels: list[np.ndarray]  # per width: (width, dimensions, filters)
    kernel_bias: np.ndarray
    output: np.ndarray
    bias: float
    languages: language.LanguageModel | None = None
    thresholds: dict[str, float] = field(default_factory=dict)  # log-odds from which a text is toxic
    default: float = 0.0
    learned: dict[int, int] = field(default_factory=dict)  # class of each document trained on, a bounded number

    def embed(self, buckets: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word vectors with a text's end padded by zeros, where each text begins, and each word's row.

        A text without words has one row of zeros in the place of a word.
        """
        lengths = np.diff(offsets)
        room = np.maximum(lengths, 1) + max(WIDTHS) - 1
        begin = np.cumsum(room) - room
        x = np.zeros((room.sum(), DIMENSIONS), np.float32)
        place = np.arange(len(buckets)) + np.repeat(begin - offsets[:-1], lengths)
        x[place] = self.vectors[buckets].sum(1)
        return x, begin, place

    def responses(self, x: np.ndarray, begin: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Every filter's response at every word; a filter never starts after a text's last word."""
        found = []
        for kernel in self.kernels:
            out = x @ kernel[0]
            for t in range(1, len(kernel)):
                out[:-t] += x[t:] @ kernel[t]
            found.append(out)
        after = np.ones(len(x), bool)
        after[begin] = after[place] = False
        response = np.concatenate(found, 1)
        response[after] = -np.inf
        return response

    def log_odds(self, texts: Sequence[bytes]) -> np.ndarray:
        odds = []
        for part in slabs(texts):
            x, begin, place = self.embed(*word_buckets(part))
            pooled = np.maximum.reduceat(self.responses(x, begin, place), begin, axis=0)
            odds.append(np.maximum(pooled + self.kernel_bias, 0) @ self.output + self.bias)
        return np.concatenate(odds) if odds else np.zeros(0)

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        """Probability-like score; ``THRESHOLD`` falls on each language's own threshold."""
        odds = self.log_odds(utf8(texts))
        if self.languages is not None and self.thresholds:
            langs, _ = self.languages.predict(texts)
            odds = odds - np.array([self.thresholds.get(x, self.default) for x in langs])
        else:
            odds = odds - self.default
        return 1 / (1 + np.exp(-np.clip(odds + np.log(THRESHOLD / (1 - THRESHOLD)), -500, 500)))


def _new_model(rows: list[np.ndarray], y: np.ndarray, rng: np.random.Generator) -> ToxicityModel:
    """Small random weights; the first dimension starts as each bucket's log-odds of class 1."""
    vectors = rng.normal(0, 0.02, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    seen = np.zeros((2, 1 << BUCKET_BITS))
    for row, k in zip(rows, y, strict=True):
        seen[k, np.unique(row)] += 1
    rate = (seen + 1) / (np.array([[np.sum(y == 0)], [np.sum(y == 1)]]) + 2)
    evidence = np.log(rate[1] / rate[0])
    vectors[:, 0] = np.where(seen.sum(0) > 1, np.clip(evidence, -3, 3), 0) / 3
    kernels = [rng.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
    for kernel in kernels:
        kernel[0, 0] += 0.7
    bias = np.full(FILTERS * len(WIDTHS), -0.3, np.float32)
    output = np.full(FILTERS * len(WIDTHS), 0.3, np.float32)
    return ToxicityModel(vectors, kernels, bias, output, -2.0)


def fit(texts: Sequence[str], y: np.ndarray, weight: np.ndarray, epochs: int = 12, batch: int = 32, rate: float = 0.1) -> ToxicityModel:
    """Train the network by stochastic gradient descent with per-weight step sizes.

    If all labels are of one class, every text is taken for that class; without labels, for clean.
    """
    rng = np.random.default_rng(0)
    rows = [word_buckets([t])[0] for t in utf8(texts)]
    model = _new_model(rows, y, rng)
    if len(set(y)) < 2:
        model.output[:] = 0
        model.bias = 5.0 if np.any(y) else -5.0
        return model
    squares = [np.full_like(a, 1e-3) for a in (model.vectors, *model.kernels, model.kernel_bias, model.output)]
    owner = [(k, f) for k in range(len(WIDTHS)) for f in range(FILTERS)]
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for chosen in np.array_split(order, max(1, len(order) // batch)):
            parts = [rows[i] for i in chosen]
            buckets = np.concatenate(parts)
            offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
            x, begin, place = model.embed(buckets, offsets)
            response = model.responses(x, begin, place)
            ends = np.append(begin[1:], len(x))
            best = np.stack([a + response[a:b].argmax(0) for a, b in zip(begin, ends, strict=True)])
            hidden = np.maximum(np.take_along_axis(response, best, 0) + model.kernel_bias, 0)
            p = 1 / (1 + np.exp(-(hidden @ model.output + model.bias)))
            error = ((p - y[chosen]) * np.minimum(weight[chosen], 3) / len(chosen)).astype(np.float32)
            back = np.outer(error, model.output) * (hidden > 0)
            kernel_steps = [np.zeros_like(k) for k in model.kernels]
            vector_step = np.zeros_like(x)
            for j, (k, f) in enumerate(owner):
                for t in range(WIDTHS[k]):
                    at = best[:, j] + t
                    kernel_steps[k][t, :, f] += back[:, j] @ x[at]
                    np.add.at(vector_step, at, back[:, j, None] * model.kernels[k][t, :, f])
            moved = np.flatnonzero(np.any(vector_step[place], 1))
            touched, where = np.unique(buckets[moved], return_inverse=True)
            sums = np.zeros((len(touched), DIMENSIONS), np.float32)
            np.add.at(sums, where.reshape(-1), np.repeat(vector_step[place[moved]], buckets.shape[1], 0))
            squares[0][touched] += sums**2
            model.vectors[touched] -= rate * sums / np.sqrt(squares[0][touched])
            steps = [*kernel_steps, back.sum(0), hidden.T @ error]
            for weights, square, step in zip([*model.kernels, model.kernel_bias, model.output], squares[1:], steps, strict=True):
                square += step**2
                weights -= rate * step / np.sqrt(square)
            model.bias -= rate * float(error.sum())
    return model


def best_threshold(odds: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> float:
    """The log-odds that separate the classes with the least weight of mistakes.

    ``clean`` and ``toxic`` are the weights of each class at the rising values ``odds``.
    Among equally good cuts it takes the middle of the widest gap.
    """
    wrong = np.concatenate([[0], np.cumsum(toxic)]) + np.concatenate([np.cumsum(clean[::-1])[::-1], [0]])
    cuts = np.concatenate([[odds[0] - 2], odds, [odds[-1] + 2]])
    gaps = np.diff(cuts)
    best = np.flatnonzero(wrong <= wrong.min() + 1e-9 * wrong.max())
    k = best[np.argmax(gaps[best])]
    return float(cuts[k] + gaps[k] / 2)


def calibrate(model: ToxicityModel, counts: pd.DataFrame, trained: Sequence[int] = (0, 0), least: int = 20) -> None:
    """Set a threshold for all texts, and one for each language with enough texts of both classes.

    ``counts`` has the number of labelled texts for each ``lang, y, bin``.  ``trained`` has the number of clean and
    toxic texts left out of it because the model learned from them; the others of their
    class stand for them, so each class weighs as much as it does in all labels.
    """
    found = [int(counts.loc[counts["y"] == k, "count"].sum()) for k in (0, 1)]
    if not all(found):
        return

    def threshold(rows: pd.DataFrame) -> float:
        table = rows.pivot_table(index="bin", columns="y", values="count", aggfunc="sum", fill_value=0).sort_index()
        clean, toxic = (table[k].to_numpy(float) * (1 + trained[k] / found[k]) for k in (0, 1))
        return best_threshold((table.index.to_numpy() + 0.5) / BINS, clean, toxic)

    model.default = threshold(counts)
    if model.languages is None:
        return
    for lang, own in counts.groupby("lang"):
        if min(own.loc[own["y"] == k, "count"].sum() for k in (0, 1)) >= least:
            model.thresholds[lang] = threshold(own)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", learnable: Column | None = None, per_class: int = 1500
) -> ToxicityModel:
    """Train on at most ``per_class`` labelled documents of each class; thresholds are still to be set.

    A quarter of the sample is not learned from, so that it can help to set them.  The language model
    learns from the same sample, where ``lang`` is known, and counts terms over all learnable documents.
    """
    sample = labelled_sample(docs, labels, label, per_class, learnable)
    texts, y = np.array(sample["text"], object), sample["y"].to_numpy(int)
    aside = np.arange(len(y)) % 4 == 3
    model = fit(texts[~aside], y[~aside], sample["weight"].to_numpy(float)[~aside])
    model.learned = {int(i): int(k) for i, k in zip(sample["doc_id"][~aside], y[~aside], strict=True)}
    known = sample.dropna(subset="lang")
    if len(known):
        usable = docs.where("text IS NOT NULL")
        idf = language.inverse_document_frequencies(usable if learnable is None else usable.where(learnable))
        model.languages = language.fit(known["text"].tolist(), known["lang"].tolist(), idf, epochs=1)
    return model


def with_evidence(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``_odds``, the log-odds of each text, and ``_lang``, the language read from it (NULL for a NULL text).

    Thresholds and scores need nothing else, so a text is read once.
    """

    @F.pandas_udf("odds double, lang string")
    def evidence(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.tolist()
            langs = model.languages.predict(texts)[0] if model.languages is not None else [language.UNDETERMINED] * len(texts)
            langs = [lang if isinstance(t, str) else None for lang, t in zip(langs, texts, strict=True)]
            yield pd.DataFrame({"odds": model.log_odds(utf8(texts)), "lang": langs})

    found = docs.withColumn("_evidence", evidence(F.col(text)))
    return found.withColumns({"_odds": F.col("_evidence.odds"), "_lang": F.col("_evidence.lang")}).drop("_evidence")


def set_thresholds(
    model: ToxicityModel, evidence: DataFrame, labels: DataFrame, label: str = "toxic", learnable: Column | None = None
) -> None:
    """Set the thresholds from all learnable labelled documents that the model didn't learn from.

    ``evidence`` has ``doc_id`` and the columns of :func:`with_evidence`.  Only those meet the labels, never
    the texts, and the counts that reach the driver depend on languages and score bins only.
    """
    if len(set(model.learned.values())) < 2:
        return
    learned = evidence.sparkSession.createDataFrame([(i,) for i in model.learned], "doc_id long")
    others = usable_labels(labels, label, learnable).groupBy("doc_id").agg(F.max("y").alias("y"))
    others = others.join(F.broadcast(learned), "doc_id", "left_anti")  # at most 2 * per_class ids
    clipped = F.greatest(F.least("_odds", F.lit(100.0)), F.lit(-100.0))
    binned = evidence.where("_lang IS NOT NULL").select("doc_id", F.col("_lang").alias("lang"), F.floor(clipped * BINS).alias("bin"))
    counts = binned.join(others, "doc_id").groupBy("lang", "y", "bin").agg(F.count("*").alias("count"))
    calibrate(model, counts.toPandas(), np.bincount(list(model.learned.values()), minlength=2))


def score_of(model: ToxicityModel) -> Column:
    """The score that :meth:`ToxicityModel.score` gives, from the columns of :func:`with_evidence`."""
    threshold = F.lit(model.default)
    if model.languages is not None:
        for lang, own in model.thresholds.items():
            threshold = F.when(F.col("_lang") == lang, own).otherwise(threshold)
    odds = F.col("_odds") - threshold + float(np.log(THRESHOLD / (1 - THRESHOLD)))
    return 1 / (1 + F.exp(-F.greatest(F.least(odds, F.lit(500.0)), F.lit(-500.0))))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", learnable: Column | None = None, per_class: int = 1500
) -> ToxicityModel:
    """Train a model and set its thresholds."""
    model = train_toxicity(docs, labels, label, learnable, per_class)
    set_thresholds(model, with_evidence(docs.select("doc_id", "text"), model), labels, label, learnable)
    return model


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add each document's toxicity score; every row is kept."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.score(batch.tolist()))

    return docs.withColumn(score, scored(F.col(text)))

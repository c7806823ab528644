"""Substring dedup: remove long word sequences that occur earlier in the corpus.

Seed and extend.  Every window of words picks the smallest hash of the short word
runs in it as its anchor (winnowing), so equal windows meet at equal anchors and an
anchor serves several neighbouring windows.  Occurrences join on anchors; around a
shared anchor, matches extend both ways window by window, and windows that overlap
merge into maximal repeats.

Each task first drops what its own texts repeat, so a passage that a third of all
documents hold reaches the join once for each task, not once for each document.

A document is known by its id and a hash of its text.  A repeated row is the same
document, not a copy of it, and texts that share an id stay apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.llm.hashing import Slab, mix, powers, slabs, utf8

ANCHOR_WORDS = 6
UNIT_BYTES = 1 << 21
HASH_BYTES = 5  # of a window's hash, beside the 64 bits of its anchor


def _runs(starts: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """First index of each run of consecutive starts in one document."""
    return np.flatnonzero(np.append(True, (np.diff(starts) != 1) | (np.diff(documents) != 0)))[: len(starts)]


def text_version(text: str = "text") -> Column:
    """Tells apart the texts of one ``doc_id``."""
    return F.xxhash64(text)


def _anchors(text_ids: np.ndarray, versions: np.ndarray, texts: list[bytes], window: int) -> Iterator[pd.DataFrame]:
    """Rows for the join from different documents in order; local repeats become finished spans."""
    slab = Slab(texts)
    words = slab.words()
    count = len(words) - window + 1
    owner = np.repeat(np.arange(len(texts)), np.diff(slab.offsets))
    if count <= 0:
        return
    power, inverse = powers(len(words) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * power[: len(words)], dtype=np.uint64)])
    grams = mix((sums[ANCHOR_WORDS:] - sums[:-ANCHOR_WORDS]) * inverse[: len(words) - ANCHOR_WORDS + 1])
    whole = mix((sums[window:] - sums[:-window]) * inverse[:count])
    span, least = 1, grams
    while 2 * span <= window - ANCHOR_WORDS + 1:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    rest = window - ANCHOR_WORDS + 1 - span
    least = np.minimum(least[: len(least) - rest], least[rest:])[:count]
    inside = np.flatnonzero(owner[:count] == owner[window - 1 :])
    whole, least, owner = whole[inside], least[inside], owner[inside]
    starts = inside - slab.offsets[owner]
    _, first = np.unique(whole, return_index=True)
    new = np.zeros(len(whole), bool)
    new[first] = True
    old = np.flatnonzero(~new)
    if len(old):
        begin = _runs(starts[old], owner[old])
        end = np.append(begin[1:], len(old)) - 1
        ids = text_ids[owner[old][begin]]
        yield pd.DataFrame({
            "anchor": mix(ids.astype(np.uint64) + starts[old][begin].astype(np.uint64)).view(np.int64), "doc_id": ids,
            "version": versions[owner[old][begin]], "start": starts[old][begin], "stop": starts[old][end] + window, "windows": None,
        })
    starts, owner, least, whole = starts[new], owner[new], least[new], whole[new]
    change = np.append(True, (np.diff(starts) != 1) | (np.diff(owner) != 0) | (least[1:] != least[:-1]))[: len(starts)]
    begin = np.flatnonzero(change)
    cut = np.ascontiguousarray(whole.view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES]).tobytes()
    ends = np.append(begin[1:], len(starts))
    yield pd.DataFrame({
        "anchor": least[begin].view(np.int64), "doc_id": text_ids[owner[begin]], "version": versions[owner[begin]],
        "start": starts[begin], "stop": -1,
        "windows": [cut[HASH_BYTES * a : HASH_BYTES * b] for a, b in zip(begin.tolist(), ends.tolist(), strict=True)],
    })


def _seeds(window: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.drop_duplicates(["doc_id", "version"]).sort_values(["doc_id", "version"])
            ids, versions, place = batch["doc_id"].to_numpy(np.int64), batch["version"].to_numpy(np.int64), 0
            for part in slabs(utf8(batch["text"].tolist()), UNIT_BYTES):
                own = slice(place, place + len(part))
                yield from _anchors(ids[own], versions[own], list(part), window)
                place += len(part)

    return run


def _already_covered(places: np.ndarray, starts: np.ndarray, sizes: np.ndarray, before: tuple | None) -> tuple[np.ndarray, tuple]:
    """How many of each row's first windows earlier rows of the same place hold too.

    ``places`` has a row for anchor, document and version, and rows are sorted by place and
    start, so a window is held before if an earlier row of the place ends after it.
    ``before`` is the last place of the rows before these and where its windows ended.
    """
    new = np.append(True, np.any(places[1:] != places[:-1], 1))
    group = np.cumsum(new)
    high = int((starts + sizes).max()) + 1
    if before is not None and before[0] == tuple(places[0]):
        high = max(high, before[1] + 1)
        first = before[1]
    else:
        first = 0
    ends = np.maximum.accumulate(np.concatenate([[group[0] * high + first], group * high + starts + sizes]))
    covered = np.clip(ends[:-1] - group * high - starts, 0, sizes)
    return covered, (tuple(places[-1]), int(ends[-1] - group[-1] * high))


def _extend(window: int):
    """Spans of windows seen before, from rows sorted by anchor, document and start."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, seen = None, np.zeros(0, np.uint64)  # the latest anchor and its windows so far
        before = None
        for batch in batches:
            finished = batch["stop"].to_numpy() >= 0
            yield batch.loc[finished, ["doc_id", "version", "start", "stop"]]
            rows = batch[~finished]
            anchor = rows["anchor"].to_numpy(np.int64)
            if not len(anchor):
                continue
            if anchor[0] != last:
                seen = seen[:0]
            last = anchor[-1]
            same = anchor[1:] == anchor[:-1]
            shared = np.append(same, True) | np.insert(same, 0, len(seen) > 0)
            places = rows[["anchor", "doc_id", "version"]].to_numpy(np.int64)
            sizes = rows["windows"].str.len().to_numpy(np.int64) // HASH_BYTES
            covered, before = _already_covered(places, rows["start"].to_numpy(np.int64), sizes, before)
            rows, anchor, sizes, covered = rows[shared], anchor[shared], sizes[shared], covered[shared]
            data = np.frombuffer(b"".join(rows["windows"]), np.uint8).reshape(-1, HASH_BYTES)
            keys = np.zeros((len(data), 8), np.uint8)
            keys[:, :HASH_BYTES] = data
            owner = np.repeat(np.arange(len(rows)), sizes)
            offset = np.arange(len(keys)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            fresh = offset >= covered[owner]  # the others came with another copy of the row
            owner, offset = owner[fresh], offset[fresh]
            keys = mix(keys.view(np.uint64).ravel()[fresh] + mix(anchor.view(np.uint64))[owner])
            found, first = np.unique(np.concatenate([seen, keys]), return_index=True)
            known = np.ones(len(seen) + len(keys), bool)
            known[first] = False
            latest = keys[anchor[owner] == last]
            seen = np.unique(np.concatenate([seen, latest]) if anchor[0] == last else latest)
            old = np.flatnonzero(known[len(known) - len(keys) :])
            if len(old):
                starts = rows["start"].to_numpy(np.int64)[owner[old]] + offset[old]
                ids = rows["doc_id"].to_numpy(np.int64)[owner[old]]
                versions = rows["version"].to_numpy(np.int64)[owner[old]]
                begin = _runs(starts, owner[old])
                end = np.append(begin[1:], len(old)) - 1
                yield pd.DataFrame({
                    "doc_id": ids[begin], "version": versions[begin], "start": starts[begin], "stop": starts[end] + window,
                })

    return run


def repeated_spans(docs: DataFrame, window: int = 20) -> DataFrame:
    """``doc_id, version, spans``: the words covered by windows that also start earlier.

    Earlier means in a document of smaller ``doc_id``, or before in the same document.
    ``version`` is the text's :func:`text_version`, which also orders the texts of one id.
    Rows that repeat both id and text are one document.
    ``spans`` is an array of structs ``start, stop`` of word numbers, which may overlap.
    Words are split at ASCII white space and compared as they are.  Documents
    without a repeat, a text or an id have no row.
    """
    texts = docs.select("doc_id", text_version().alias("version"), "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    seeds = texts.mapInPandas(_seeds(window), "anchor long, doc_id long, version long, start long, stop long, windows binary")
    joined = seeds.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "version", "start")
    spans = joined.mapInPandas(_extend(window), "doc_id long, version long, start long, stop long")
    return spans.groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def kept_words(count: int, spans) -> np.ndarray:
    """Which of ``count`` words no span covers."""
    change = np.zeros(count + 1, np.int64)
    for start, stop in spans if spans is not None else ():
        change[start] += 1
        change[stop] -= 1
    return np.cumsum(change[:-1]) == 0


def without_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """The documents without the words that :func:`repeated_spans` finds.

    Kept words keep the white space before them.  Every row and column stays; a text
    that repeats in full becomes empty.
    """

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series, spans: pd.Series) -> pd.Series:
        found = []
        for text, own in zip(texts, spans, strict=True):
            if own is None or not isinstance(text, str):
                found.append(text)
                continue
            data = text.encode("utf-8", "replace")
            slab = Slab([data])
            kept = kept_words(len(slab.starts), [(s["start"], s["stop"]) for s in own])
            before = np.append(1, slab.ends[:-1])
            parts = [data[a - 1 : b - 1] for a, b in zip(before[kept].tolist(), slab.ends[kept].tolist(), strict=True)]
            found.append(b"".join(parts).lstrip().decode("utf-8"))
        return pd.Series(found, dtype=object)

    spans = repeated_spans(docs, window).toDF("_doc_id", "_version", "_spans")
    joined = docs.join(spans, (docs["doc_id"] == spans["_doc_id"]) & (text_version() == spans["_version"]), "left")
    return joined.withColumn("text", cleaned("text", "_spans")).drop("_doc_id", "_version", "_spans")

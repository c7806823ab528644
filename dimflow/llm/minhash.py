"""Document fingerprints by MinHash.

A text's word shingles are hashed, and each of many universal hash functions keeps
its smallest value.  The share of equal values in two fingerprints estimates the
Jaccard similarity of the texts.  Near copies are found by joining bands of
fingerprints and checking the true similarity.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm.hashing import Slab, mix, slabs, utf8

SHINGLE = 5
FUNCTIONS = 128
BANDS = 32
_SEEDS = mix(np.arange(1, 2 * FUNCTIONS + 1, dtype=np.uint64)) >> np.uint64(32)
_FACTORS, _SHIFTS = (_SEEDS[:FUNCTIONS] | np.uint64(1)).astype(np.uint32), _SEEDS[FUNCTIONS:].astype(np.uint32)


def shingle_hashes(texts: Sequence[bytes], size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's word shingles and where each text's begin.

    A text with fewer words has one shingle of all its words; so has an empty one.
    """
    slab = Slab(texts)
    counts = np.diff(slab.offsets)
    shingles = np.maximum(counts - size + 1, 1)
    begin = np.concatenate([[0], np.cumsum(shingles)])
    within = np.arange(begin[-1]) - np.repeat(begin[:-1], shingles)
    first = np.repeat(slab.offsets[:-1], shingles) + within
    words = np.append(slab.words(), np.zeros(size, np.uint64))
    total = np.zeros(len(first), np.uint64)
    length = np.repeat(np.minimum(counts, size), shingles)
    for i in range(size):
        total = mix(total + np.where(i < length, words[first + i], np.uint64(i)))
    return total, begin[:-1]


def signatures(texts: Sequence[bytes]) -> np.ndarray:
    """One row of ``FUNCTIONS`` 16-bit values for each text.

    They are the low bits of the smallest hashes: the high ones are near 0 in any long text.
    """
    rows = []
    for part in slabs(texts):
        hashes, begin = shingle_hashes(part)
        values = (hashes >> np.uint64(32)).astype(np.uint32)
        least = [np.minimum.reduceat(values * a + b, begin) for a, b in zip(_FACTORS, _SHIFTS, strict=True)]
        rows.append(np.stack(least, 1).astype("<u2"))
    return np.concatenate(rows) if rows else np.zeros((0, FUNCTIONS), "<u2")


def with_signature(docs: DataFrame, text: str = "text", name: str = "signature") -> DataFrame:
    """Add each whole text's signature as bytes; NULL text counts as empty."""

    @F.pandas_udf("binary")
    def signed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([row.tobytes() for row in signatures(utf8(batch.tolist()))], dtype=object)

    return docs.withColumn(name, signed(F.col(text)))


def near_copies(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Pairs ``a, b, similarity`` of different texts at least so similar, ``a < b``.

    Equal texts count once, under their smallest ``doc_id``; join them by text.
    Texts that agree on a whole band of their signatures are candidates, and the
    Jaccard similarity of their shingle sets decides.  Rows with a NULL id or text
    take no part.
    """

    @F.pandas_udf("array<long>")
    def shingles(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = []
            for part in slabs(utf8(batch.tolist())):
                hashes, begin = shingle_hashes(part)
                found += [np.unique(h).view(np.int64) for h in np.split(hashes, begin[1:])]
            yield pd.Series(found, dtype=object)

    texts = docs.where("text IS NOT NULL AND doc_id IS NOT NULL").groupBy("text").agg(F.min("doc_id").alias("doc_id"))
    width = 2 * FUNCTIONS // BANDS
    bands = F.array(*[F.xxhash64(F.lit(i), F.substring("signature", 1 + i * width, width)) for i in range(BANDS)])
    banded = with_signature(texts).select("doc_id", F.explode(bands).alias("band"))
    pairs = banded.alias("x").join(banded.alias("y"), "band").where("x.doc_id < y.doc_id")
    pairs = pairs.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct()
    sets = texts.select("doc_id", shingles("text").alias("set"))
    pairs = pairs.join(sets.toDF("a", "sa"), "a").join(sets.toDF("b", "sb"), "b")
    common = F.size(F.array_intersect("sa", "sb"))
    jaccard = common / (F.size("sa") + F.size("sb") - common)
    return pairs.select("a", "b", jaccard.alias("similarity")).where(F.col("similarity") >= similarity)


def with_edited_copy(docs: DataFrame, partitions: int) -> DataFrame:
    """Fingerprint each text, its edited copy and its neighbour, one row each.

    The neighbour is the next document by descending ``doc_id``; the first follows the
    last.  The edited copy has the last third of its characters replaced by the first
    as many of the neighbour.  Columns: ``doc_id, n_chars, edited, signature,
    edited_signature, next_signature``.

    Documents are dealt to ranges of ids whose bounds are quantiles, so every range is
    of bounded size, and the first text of each range is copied to the range before it.
    Rows with a NULL id take no part; NULL text counts as empty.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where("doc_id IS NOT NULL")
    shares = [i / partitions for i in range(1, partitions)]
    bounds = np.unique(np.array(docs.approxQuantile("doc_id", shares, 0.2 / partitions) if shares else [], float))

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.to_numpy(float)).astype("int32"))

    ranged = docs.withColumn("range", range_of("doc_id"))
    heads = ranged.groupBy("range").agg(F.max("doc_id").alias("doc_id")).orderBy("range").collect()  # one row a range
    above = [r["range"] for r in heads[1:]] + [r["range"] for r in heads[:1]]
    copies = docs.sparkSession.createDataFrame(
        [(h["doc_id"], to) for h, to in zip(heads, above, strict=True)], "doc_id long, range int"
    )
    copies = docs.join(F.broadcast(copies), "doc_id").select("doc_id", "text", "range", F.lit(1).alias("copy"))

    def edit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple] = []
        for batch in batches:
            rows = held + list(batch.itertuples(index=False, name=None))
            for first in range(0, len(rows) - 1, 500):
                part = rows[first : first + 501]
                signed = signatures(utf8([r[1] for r in part]))
                own = [i for i in range(len(part) - 1) if not part[i][3]]
                edited = []
                for i in own:
                    text, following = part[i][1], part[i + 1][1]
                    cut = len(text) // 3
                    edited.append(text[: len(text) - cut] + following[:cut])
                changed = signatures(utf8(edited))
                yield pd.DataFrame({
                    "doc_id": [part[i][0] for i in own], "n_chars": [len(part[i][1]) for i in own], "edited": edited,
                    "signature": [signed[i].tobytes() for i in own], "edited_signature": [r.tobytes() for r in changed],
                    "next_signature": [signed[i + 1].tobytes() for i in own],
                })
            held = rows[-1:]

    schema = "doc_id long, n_chars long, edited string, signature binary, edited_signature binary, next_signature binary"
    dealt = ranged.withColumn("copy", F.lit(0)).select("doc_id", "text", "range", "copy").unionAll(copies)
    ordered = dealt.repartition(partitions, "range").sortWithinPartitions("range", "copy", F.desc("doc_id"), "text")
    return ordered.mapInPandas(edit, schema)


def likeness(a: str, b: str):
    """Share of equal values in two signature columns."""

    @F.pandas_udf("double")
    def equal(x: pd.Series, y: pd.Series) -> pd.Series:
        left, right = (np.frombuffer(b"".join(s), "<u2").reshape(-1, FUNCTIONS) for s in (x, y))
        return pd.Series((left == right).mean(1))

    return equal(a, b)

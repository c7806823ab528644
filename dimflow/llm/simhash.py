"""Near-duplicate documents by SimHash fingerprints.

A fingerprint keeps, for each of 64 bits, what most of a text's shingles hash to.
Documents link when their fingerprints differ in few bits.  Equal fingerprints
collapse first.  The others meet in buckets that agree on half of their bits, and
each bucket is compared with its bit planes stored vertically: one machine
operation updates the distances of 64 pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm.components import connected_components
from dimflow.llm.hashing import utf8
from dimflow.session import ensure_checkpoint_dir

BITS = 64
TILE = 256
LARGEST_BUCKET = 16384  # fingerprints compared in one task; larger buckets are linked by flipped bits


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the whole text as a signed 64-bit number; no word gives 0.

    Words are split at ASCII white space after lower-casing A-Z.  A text with
    fewer words than a shingle hashes as one.
    """
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) > shingle else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(run), 42) for run in runs], np.uint64)
    total = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        total += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view(np.int64)[0])


def with_fingerprint(docs: DataFrame, shingle: int = 3, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add each document's fingerprint as a long; NULL text counts as empty."""

    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([fingerprint(t, shingle) for t in utf8(batch.tolist())], dtype="int64")

    return docs.withColumn(name, hashed(F.col(text)))


def planes(prints: np.ndarray) -> np.ndarray:
    """Bit planes: row ``j`` holds bit ``j`` of every fingerprint, 64 to a word."""
    padded = np.zeros(-(-len(prints) // 64) * 64, np.uint64)
    padded[: len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)


def within(queries: np.ndarray, columns: np.ndarray, radius: int) -> np.ndarray:
    """For each query, a bit for every fingerprint of ``columns`` at most ``radius`` bits away.

    Carry-save counters, one bit plane for each binary digit, hold all distances;
    a count that outgrows them stays marked.  Once every pair is too far apart,
    the remaining planes are skipped.
    """
    shape = (len(queries), columns.shape[1])
    digits = [np.zeros(shape, np.uint64) for _ in range(radius.bit_length())]
    over = np.zeros(shape, np.uint64)
    flips = (np.uint64(0) - ((queries[None, :] >> np.arange(BITS, dtype=np.uint64)[:, None]) & np.uint64(1)))[:, :, None]

    def too_far() -> np.ndarray:
        above, equal = over.copy(), ~over
        for k in reversed(range(len(digits))):
            if radius >> k & 1:
                equal &= digits[k]
            else:
                above |= equal & digits[k]
                equal &= ~digits[k]
        return above

    for j in range(BITS):
        carry = columns[j] ^ flips[j]
        for digit in digits:
            carry, digit[:] = digit & carry, digit ^ carry
        over |= carry
        if j % 8 == 7 and j > 8 and over.all() and np.all(too_far() == ~np.uint64(0)):
            return np.zeros(shape, np.uint64)
    return ~too_far()


def local_links(prints: np.ndarray, ids: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the comparison of all ``prints`` connects: id and smallest id."""
    size = len(prints)
    columns = planes(prints)
    near = np.zeros((size, columns.shape[1]), np.uint64)
    step = TILE // 64
    for q in range(0, size, TILE):
        for c in range(0, columns.shape[1], step):
            near[q : q + TILE, c : c + step] = within(prints[q : q + TILE], columns[:, c : c + step], radius)
    near = near.view(np.uint8)
    label = np.full(size, -1)
    for start in np.argsort(ids, kind="stable"):
        if label[start] >= 0:
            continue
        label[start] = start
        front = np.array([start])
        while len(front):
            reached = np.bitwise_or.reduce(near[front], axis=0)
            found = np.flatnonzero(np.unpackbits(reached, bitorder="little")[:size])
            front = found[label[found] < 0]
            label[front] = start
    moved = np.flatnonzero(label != np.arange(size))
    return ids[moved], ids[label[moved]]


def _compare(radius: int):
    """Compare rows that arrive sorted by bucket; a too large bucket is passed on with no partner."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[np.ndarray] = []  # columns: bucket, fingerprint, id
        rows, passing = 0, None

        def linked(block: np.ndarray) -> Iterator[pd.DataFrame]:
            same = block[1:, 0] == block[:-1, 0]
            shared = np.append(same, False) | np.insert(same, 0, False)
            prints, first = np.unique(block[shared, 1], return_index=True)
            ids = block[shared, 2][first]
            if len(prints) > 1:
                a, b = local_links(prints.view(np.uint64), ids, radius)
                yield pd.DataFrame({"fingerprint": 0, "a": a, "b": b})

        for batch in batches:
            values = batch.to_numpy(np.int64)
            if passing is not None:  # the rest of a bucket that was too large
                rest = values[:, 0] == passing
                yield pd.DataFrame({"fingerprint": values[rest, 1], "a": values[rest, 2], "b": None})
                values = values[~rest]
                if not len(values):
                    continue
                passing = None
            held.append(values)
            rows += len(values)
            if rows < 2 * TILE:
                continue
            block = np.concatenate(held)
            cuts = np.append(np.flatnonzero(block[1:, 0] != block[:-1, 0]) + 1, len(block))
            done = 0
            while len(block) - done > 2 * TILE:
                # up to the last bucket that still fits, or one larger bucket
                k = max(np.searchsorted(cuts, done + 2 * TILE, side="right") - 1, np.searchsorted(cuts, done, side="right"))
                end = int(cuts[k])
                if end - done > LARGEST_BUCKET:
                    part = block[done:end]
                    yield pd.DataFrame({"fingerprint": part[:, 1], "a": part[:, 2], "b": None})
                    passing = part[0, 0] if end == len(block) else None
                elif end == len(block):
                    break
                else:
                    yield from linked(block[done:end])
                done = end
            held, rows = [block[done:]], len(block) - done
        if rows:
            yield from linked(np.concatenate(held))

    return run


def _flipped(crowded: DataFrame, radius: int) -> DataFrame:
    """Links between the fingerprints of crowded buckets, found without comparing them.

    Two fingerprints are at most ``2 * r`` bits apart exactly if changing up to
    ``r`` bits of each can make them equal.  At most one fingerprint for every
    change meets at a value, so the lists stay short whatever the data.
    """
    changed = crowded.select("fingerprint", "a", F.col("fingerprint").alias("value"))
    for _ in range(-(-radius // 2)):
        masks = F.array(F.lit(0).cast("long"), *[F.shiftleft(F.lit(1).cast("long"), i) for i in range(BITS)])
        changed = changed.select("fingerprint", "a", F.explode(masks).alias("mask"), "value").select(
            "fingerprint", "a", F.col("value").bitwiseXOR(F.col("mask")).alias("value")
        )
    met = changed.groupBy("value").agg(F.collect_set(F.struct("a", "fingerprint")).alias("met")).where("size(met) > 1")
    pairs = met.select(F.explode("met").alias("x"), "met").select("x", F.explode("met").alias("y")).where("x.a > y.a")
    near = F.bit_count(F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint"))) <= radius
    return pairs.where(near).select(F.col("x.a").alias("a"), F.col("y.a").alias("b"))


def near_duplicates(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Add ``component_id``, the smallest ``doc_id`` reachable over links, to each row.

    ``prints`` has ``doc_id`` and ``fingerprint``, both long; it should be stored,
    since it is read several times.  Fingerprints within ``radius`` bits link.
    Cutting 64 bits into ``radius + 2`` blocks leaves at least two equal blocks in
    any linked pair, so a bucket for each two blocks misses none.  Rows with a NULL
    id get a NULL component; an empty table gives an empty result.
    """
    spark = prints.sparkSession
    ensure_checkpoint_dir(spark)
    distinct = prints.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    bounds = np.linspace(0, BITS, radius + 3).astype(int)
    masks = [sum(1 << b for b in range(bounds[i], bounds[i + 1])) for i in range(radius + 2)]
    keys = []
    for n, (i, j) in enumerate(combinations(range(radius + 2), 2)):
        mask = masks[i] | masks[j]
        mask -= (mask >> 63) << 64  # as a signed number
        keys.append(F.xxhash64(F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long")), F.lit(n)))
    buckets = distinct.select(F.explode(F.array(*keys)).alias("bucket"), "fingerprint", "first")
    links = (
        buckets.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInPandas(_compare(radius), "fingerprint long, a long, b long")
        .checkpoint()
    )
    crowded = links.where("b IS NULL").select("fingerprint", "a").distinct()
    edges = links.where("b IS NOT NULL").select("a", "b").unionAll(_flipped(crowded, radius))
    found = connected_components(edges)
    component = F.coalesce("component", "first").alias("component_id")
    labels = distinct.join(found, distinct["first"] == found["node"], "left").select("fingerprint", component)
    joined = prints.join(labels, "fingerprint", "left")
    return joined.withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id")))

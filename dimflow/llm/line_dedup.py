"""Line dedup: remove lines that equal or nearly equal an earlier line.

Near-equal lines are found by a segment-partition edit join.  A line is cut into one
segment more than the edits allowed, so an edited copy keeps at least one of them
whole, moved by a few characters at most.  Segments are indexed by line length and
position; other lines probe the index with the few substrings that could match, and a
banded bit-parallel edit distance verifies each candidate pair.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.llm.components import connected_components
from dimflow.session import ensure_checkpoint_dir

EDITS = 2
COMPARED = 12  # in shorter lines a few edits change most of a word, so only equal ones are alike
# Where lines are removed:
SHORTEST = 12  # shorter lines (braces, list marks, headings) repeat by nature and stay
FUZZY = 40  # shorter lines must be equal; a few edits could make another phrase of them


def edit_distances(left: Sequence[str], right: Sequence[str], limit: int) -> np.ndarray:
    """Edit distance of each pair of texts; ``limit + 1`` stands for anything above.

    Only the band of ``2 * limit + 1`` cells around the diagonal is kept, as two
    bit vectors of vertical steps, and all pairs advance together column by column.
    Bit ``limit`` lies on the main diagonal, and the band moves down a row each column.
    """
    count = len(left)
    swap = [len(a) > len(b) for a, b in zip(left, right, strict=True)]
    short = [b if s else a for a, b, s in zip(left, right, swap, strict=True)]
    long = [a if s else b for a, b, s in zip(left, right, swap, strict=True)]
    rows, columns = np.array([len(t) for t in short]), np.array([len(t) for t in long])
    result = np.full(count, limit + 1)
    width = 2 * limit + 1
    open_pairs = np.flatnonzero(columns - rows <= limit)
    for part in np.array_split(open_pairs[np.argsort(columns[open_pairs])], len(open_pairs) // 1000 + 1):
        if not len(part):
            continue
        high = int(columns[part].max())
        a = np.zeros((high + width + 1, len(part)), np.uint32)  # rows outside the text match nothing
        b = np.full((high, len(part)), 1, np.uint32)
        for k, i in enumerate(part):
            a[limit : limit + rows[i], k] = np.frombuffer(short[i].encode("utf-32-le", "replace"), np.uint32) + 2
            b[: columns[i], k] = np.frombuffer(long[i].encode("utf-32-le", "replace"), np.uint32) + 2
        one, top = np.int64(1), np.int64(1) << (width - 1)
        every = np.int64((1 << width) - 1)
        # below the diagonal the first column rises by one a row
        up = np.full(len(part), every & ~((one << limit) - one), np.int64)
        down = np.zeros(len(part), np.int64)
        score = np.full(len(part), limit)  # at the lowest cell of the band
        final = np.where(columns[part] == 0, 0, limit + 1)
        for j in range(high):
            match = np.zeros(len(part), np.int64)
            for t in range(width):
                match |= (a[j + t] == b[j]).astype(np.int64) << t
            diagonal = (((match & up) + up) ^ up) | match | down
            right_up = down | ~(diagonal | up)
            right_down = diagonal & up
            score += (diagonal & top) == 0
            moved = (diagonal & every) >> 1
            up, down = (right_down | ~(moved | right_up)) & every, moved & right_up & every
            ended = np.flatnonzero(columns[part] == j + 1)
            if len(ended):  # climb from the lowest cell to the last row of the short text
                value = score[ended].copy()
                for t in range(width - 1, 0, -1):
                    row = j + 1 - limit + t
                    climb = row > rows[part[ended]]
                    value -= climb * ((up[ended] >> (t - 1) & 1) - (down[ended] >> (t - 1) & 1))
                final[ended] = value
        result[part] = np.minimum(final, limit + 1)
    return result


def pair_parities(texts: Sequence[str]) -> np.ndarray:
    """64 bits for each text: is the number of its character pairs with that hash odd?

    An edit removes or adds at most four pairs, so it flips at most four bits.
    """
    bits = np.zeros((len(texts), 64), np.uint8)
    for row, text in zip(bits, texts, strict=True):
        codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
        row[:] = np.bincount((codes[:-1] * np.uint32(31) + codes[1:]) % np.uint32(64), minlength=64) & 1
    return np.packbits(bits, axis=1).view(np.int64).ravel()


def _segments(length: Column, i: int, edits: int) -> tuple[Column, Column]:
    """Start and size of segment ``i`` of a line; the last segments take what doesn't divide."""
    parts = edits + 1
    base, larger = F.floor(length / parts), length % parts
    return base * i + F.greatest(F.lit(0), larger - (parts - i)), base + (F.lit(i) >= parts - larger).cast("int")


def _indexed(text: Column, length: Column, edits: int) -> list[Column]:
    keys = []
    for i in range(edits + 1):
        start, size = _segments(length, i, edits)
        keys.append(F.xxhash64(length, F.lit(i), text.substr((start + 1).cast("int"), size.cast("int"))))
    return keys


def _probes(text: Column, length: Column, edits: int) -> list[Column]:
    """Substrings that could equal a segment of a line up to ``edits`` characters shorter.

    Edits before a segment move it by at most their number, and the edits after it
    have to make up for the rest of the difference in length.  ``own`` marks the line's
    own segments.
    """
    keys = []
    for shorter in range(edits + 1):
        other = length - shorter
        for i in range(edits + 1):
            start, size = _segments(other, i, edits)
            for move in range(max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1):
                key = F.xxhash64(other, F.lit(i), text.substr((start + 1 + move).cast("int"), size.cast("int")))
                keys.append(F.struct(key.alias("key"), F.lit(shorter == move == 0).alias("own")))
    return keys


def _occurrences(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``here, content, id`` of every line of that length; ``here.version`` tells the texts of one ``doc_id`` apart."""
    lines = docs.where("doc_id IS NOT NULL").select(
        "doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n", -1)).alias("line", "content")
    )
    return lines.where(F.length("content") >= shortest).select(
        F.struct("doc_id", "line", "version").alias("here"), "content", F.xxhash64("content").alias("id")
    )


def _candidates(texts: DataFrame, edits: int) -> DataFrame:
    """``id, content, buckets`` of the lines that share a segment with another line.

    A bucket is a segment with its place and line length.  Its head is the smallest id of
    the lines that own the segment.  Each line meets only the head here, so the rows grow
    with the lines however many share a segment.
    """
    length = F.length("content")
    index = texts.select("id", F.explode(F.array(*_indexed(F.col("content"), length, edits))).alias("key"))
    heads = index.groupBy("key").agg(F.min("id").alias("head"), F.count("*").alias("owners"))
    probes = texts.select("id", F.inline(F.array(*_probes(F.col("content"), length, edits))))
    met = probes.join(heads, "key").where("id <> head OR owners > 1")
    ends = F.array(F.struct("id", "own"), F.struct(F.col("head").alias("id"), F.lit(True).alias("own")))
    buckets = met.select("key", "head", F.inline(ends)).groupBy("id").agg(F.collect_set(F.struct("key", "own", "head")).alias("buckets"))
    return texts.join(buckets, "id")


def near_equal_classes(texts: DataFrame, edits: int = EDITS) -> DataFrame:
    """``node, component`` for each of the distinct lines ``id, content`` within ``edits`` edits of another.

    Lines are in one class if a chain of such links joins them.  First each line is
    compared with the heads of its buckets, which joins a family of like lines without
    listing its pairs.  Then the lines of a bucket that are still in different classes
    are compared with each other, so no link between classes is lost; the join itself
    leaves out pairs whose character pairs differ more than the edits allow.
    """
    ensure_checkpoint_dir(texts.sparkSession)

    @F.pandas_udf("long")
    def parities(contents: pd.Series) -> pd.Series:
        return pd.Series(pair_parities(contents.tolist()))

    lines = _candidates(texts, edits).withColumn("parities", parities("content")).checkpoint()

    @F.pandas_udf("int")
    def distance(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series(edit_distances(x.tolist(), y.tolist(), edits).astype("int32"))

    def near(pairs: DataFrame) -> DataFrame:
        ordered = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        contents = lines.select("id", "content")
        known = ordered.join(contents.toDF("a", "ta"), "a").join(contents.toDF("b", "tb"), "b")
        return known.where(distance("ta", "tb") <= edits).select("a", "b")

    entries = lines.select("id", "parities", F.inline("buckets"))
    families = connected_components(near(entries.where("id <> head").select(F.col("id").alias("a"), F.col("head").alias("b"))))
    own, heads = families.toDF("id", "class"), families.toDF("head", "head_class")
    entries = entries.join(own, "id", "left").join(heads, "head", "left").select(
        "key", "id", "parities", (F.col("own") & (F.col("id") != F.col("head"))).alias("indexed"),
        F.coalesce("class", "id").alias("class"), F.coalesce("head_class", "head").alias("main"),
    )
    indexed = entries.where("indexed").select("key", F.struct("id", "class", "parities").alias("x"), "main")
    probing = entries.select(F.col("key").alias("probe"), F.struct("id", "class", "parities").alias("y"), F.col("main").alias("own_main"))
    alike = F.expr(f"x.class <> y.class AND bit_count(x.parities ^ y.parities) <= {4 * edits}")

    def strangers(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(right, (F.col("key") == F.col("probe")) & alike).select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))

    links = near(
        strangers(indexed.where("x.class <> main"), probing).unionAll(
            strangers(indexed.where("x.class = main"), probing.where("y.class <> own_main"))
        )
    )
    return connected_components(families.toDF("a", "b").unionAll(links))


def _placed_lines(docs: DataFrame, edits: int, shortest: int = SHORTEST, fuzzy: int = FUZZY) -> DataFrame:
    """:func:`distinct_lines` with the ``version`` of the text in each place."""
    lines = _occurrences(docs, shortest)
    places = lines.groupBy("id").agg(F.min("here").alias("place"), F.count("*").alias("copies"))
    texts = lines.where(F.length("content") >= fuzzy).groupBy("id").agg(F.first("content").alias("content"))
    classes = near_equal_classes(texts, edits).toDF("id", "class")
    firsts = classes.join(places, "id").groupBy("class").agg(F.min("place").alias("first"))
    joined = places.join(classes.join(firsts, "class"), "id", "left")
    return joined.select("id", "place", "copies", F.coalesce("first", "place").alias("first"))


def distinct_lines(docs: DataFrame, edits: int = EDITS, shortest: int = SHORTEST, fuzzy: int = FUZZY) -> DataFrame:
    """One row for each distinct line of at least ``shortest`` characters.

    ``id`` hashes the line, ``place`` is its first ``doc_id, line``, ``copies`` counts its
    occurrences, and ``first`` is the first place of any line of its class: lines of at
    least ``fuzzy`` characters that are joined by links of at most ``edits`` edits.  Rows
    with a NULL id or text have no lines.
    """
    place, first = (F.struct(f"{x}.doc_id", f"{x}.line").alias(x) for x in ("place", "first"))
    return _placed_lines(docs, edits, shortest, fuzzy).select("id", place, "copies", first)


def without_repeated_lines(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """The documents with only the first line of each class of equal or nearly equal lines.

    Every row and column stays; a text that repeats in full becomes empty.  Rows that
    repeat both id and text are one document, and texts that share an id stay apart.
    """
    repeated = _placed_lines(docs, edits).where("copies > 1 OR first <> place")
    removed = _occurrences(docs).select("id", "here").join(repeated, "id").where("here <> first")
    removed = removed.groupBy(F.col("here.doc_id").alias("_doc_id"), F.col("here.version").alias("_version")).agg(
        F.collect_set("here.line").alias("_removed")
    )
    parts = F.split("text", "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), "_removed")
    text = F.array_join(F.transform(kept, lambda i: F.get(parts, i)), "\n")
    same = (docs["doc_id"] == removed["_doc_id"]) & (F.xxhash64("text") == removed["_version"])
    cleaned = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(text)
    return docs.join(removed, same, "left").withColumn("text", cleaned).drop("_doc_id", "_version", "_removed")

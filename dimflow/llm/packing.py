"""Pack tokenised documents into fixed windows with next to no padding.

Full windows are cut off long documents first.  What is left of each document is
combined: sets of two or three lengths that fill a window exactly are enumerated,
non-negative least squares finds how often to repeat each set so that together
they use up the histogram of lengths, and the counts are rounded.  The few pieces
left over are packed greedily, cut where a window ends.

Each task packs its own documents in bounded blocks, so nothing is shuffled and
no sequence spans two tasks.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from dimflow.llm.hashing import slabs
from dimflow.llm.word_cache import CACHED_WORDS, WordCache

BLOCK_TOKENS = 1 << 22
SLAB_CHARACTERS = 1 << 20
UNUSUAL = re.compile("[\x01\x1c-\x1f]").search
# Letters, digits and signs that composing leaves alone and that have one lower-case letter each
LATIN = re.compile("[!-~\xa1-\u012f\u0131-\u017f]*").fullmatch
VISIBLE = re.compile("[!-~]+").fullmatch
FILLS = 12  # updates of the least-squares solution


class WordTokens:
    """Ids of texts as little-endian 32-bit numbers.

    The tokenizer never joins across white space, so each distinct word is encoded
    once.  Where its definition cuts words by a pattern, the parts of new words in Latin
    letters are looked up too: the same letters come with many signs around them.
    New parts are encoded many at a time, parted by a control character that
    stands for itself.  Texts that hold it, or one of the control characters that only
    Python takes for white space, are encoded whole.
    """

    PART = "\x01"
    _loaded: tuple[str, WordTokens] | None = None

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.part = self.whole(self.PART)
        self.pattern, self.lower = cutting_rule(definition)
        self.parts = WordCache(self._encode_parts)
        self.cache = WordCache(self._encode_words if self.pattern and len(self.part) == 1 else self._encode, 2 * CACHED_WORDS)

    @classmethod
    def of(cls, definition: str) -> WordTokens:
        """One instance for all tasks of a Python worker."""
        if cls._loaded is None or cls._loaded[0] != definition:
            cls._loaded = definition, cls(definition)
        return cls._loaded[1]

    def forget(self) -> None:
        """Free the words kept; a Python worker outlives its tasks."""
        self.cache.known, self.parts.known = {}, {}

    def whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _encode_words(self, words: list[str]) -> list[bytes]:
        latin = [w for w in words if LATIN(w)]
        text = self._joined(latin)
        parts = self.pattern.findall(text.lower() if self.lower else text)
        found = dict(zip(latin, self._divided(self.parts.ids([parts])[0]), strict=True)) if latin else {}
        others = [w for w in words if w not in found]
        found.update(zip(others, self._encode(others), strict=True))
        return [found[w] for w in words]

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        """Ids of matches of the pattern; the model reads visible ASCII signs as they are."""
        model = self.tokenizer.model.tokenize
        found = {p: array("I", [t.id for t in model(p)]).tobytes() for p in parts if VISIBLE(p)}
        others = [p for p in parts if p not in found and p != self.PART]
        found.update(zip(others, self._encode(others), strict=True))
        found[self.PART] = self.part.tobytes()
        return [found[p] for p in parts]

    def _joined(self, words: list[str]) -> str:
        return f" {self.PART} ".join(words)

    def _divided(self, data: bytes) -> list[bytes]:
        """The ids of each of the words that were joined."""
        ends = (4 * np.flatnonzero(np.frombuffer(data, "<u4") == self.part[0])).tolist()
        return [data[a:b] for a, b in zip([0, *(e + 4 for e in ends)], [*ends, len(data)], strict=True)]

    def _encode(self, words: list[str]) -> list[bytes]:
        if len(self.part) != 1:
            return [self.whole(w).tobytes() for w in words]
        found = []
        for first in range(0, len(words), 1000):
            found += self._divided(self.whole(self._joined(words[first : first + 1000])).tobytes())
        return found

    def ids(self, texts: Sequence[str]) -> list[bytes]:
        odd = [UNUSUAL(t) is not None for t in texts]
        plain = [t.lower() if self.lower and t.isascii() else t for t in texts]
        found = self.cache.ids([[] if o else t.split() for t, o in zip(plain, odd, strict=True)])
        return [self.whole(t).tobytes() if o else i for t, o, i in zip(texts, odd, found, strict=True)]


def cutting_rule(definition: str) -> tuple[regex.Pattern | None, bool]:
    """The pattern whose matches a tokenizer encodes one by one, and whether it ignores case.

    There is no pattern if the tokenizer changes or cuts words in any other way.
    """
    rules = json.loads(definition)
    cutter, normalizer = rules.get("pre_tokenizer") or {}, rules.get("normalizer") or {}
    steps = cutter.get("pretokenizers", [])
    changes = normalizer.get("normalizers", [])
    spaces = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
    plain = all(n == spaces or n["type"] in ("NFC", "Lowercase") for n in changes) and [s["type"] for s in steps] == ["Split", "ByteLevel"]
    if not plain or not steps[0]["invert"] or "Regex" not in steps[0]["pattern"] or steps[1]["use_regex"] or steps[1]["add_prefix_space"]:
        return None, False
    return regex.compile(steps[0]["pattern"]["Regex"]), any(n["type"] == "Lowercase" for n in changes)


def exact_fills(lengths: np.ndarray, window: int) -> np.ndarray:
    """All sets of two or three of the ``lengths`` that add up to ``window``; 0 stands for none."""
    present = np.zeros(window + 1, bool)
    present[lengths] = True
    present[0] = True
    found = []
    for a in lengths[lengths <= window // 2]:  # a <= b <= c; a set of two has no c
        b = np.arange(a, (window - a) // 2 + 1)
        b = b[present[b] & present[window - a - b]]
        found.append(np.stack([np.full(len(b), a), b, window - a - b], 1))
        if present[window - a]:
            found.append(np.array([[a, window - a, 0]]))
    return np.concatenate(found) if found else np.zeros((0, 3), int)


def repeat_counts(fills: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """How often to use each set: non-negative least squares against the histogram.

    Multiplicative updates keep the solution non-negative and never raise the error.
    """
    used = (fills > 0).astype(float)
    target = histogram.astype(float)
    target[0] = 0
    x = np.full(len(fills), target.sum() / max(len(fills), 1) / 3)
    wanted = (target[fills] * used).sum(1)
    for _ in range(FILLS):
        reached = np.bincount(fills.ravel(), (x[:, None] * used).ravel(), minlength=len(histogram))
        x *= wanted / np.maximum((reached[fills] * used).sum(1), 1e-9)
    return x


def pack(lengths: np.ndarray, window: int) -> np.ndarray:
    """Rows ``document, start, length, sequence, offset`` that hold every token once.

    Sequences are filled to ``window``.  What remains at the very end is cut into
    sequences whose lengths are powers of two, which need no padding either.
    """
    pieces: list[tuple[int, int, int, int, int]] = []
    sequence = 0
    for d in np.flatnonzero(lengths >= window):
        for start in range(0, int(lengths[d]) - window + 1, window):
            pieces.append((d, start, window, sequence, 0))
            sequence += 1
    tails = lengths % window
    histogram = np.bincount(tails, minlength=window + 1)
    waiting: dict[int, list[int]] = {}
    for d in np.argsort(tails, kind="stable")[np.sum(tails == 0) :]:
        waiting.setdefault(int(tails[d]), []).append(d)
    fills = exact_fills(np.array(sorted(waiting), int), window)
    x = repeat_counts(fills, histogram)
    unused = histogram.copy()
    unused[0] = 1  # a set of two has no third length
    order = np.argsort(-x, kind="stable")
    for chunk in np.split(order, range(1000, len(order), 1000)):
        for k in chunk[np.all(unused[fills[chunk]] > 0, axis=1)]:
            fill = [int(n) for n in fills[k] if n]
            for _ in range(max(1, round(x[k]))):
                if any(len(waiting[n]) < fill.count(n) for n in fill):
                    break
                offset = 0
                for n in fill:
                    d = waiting[n].pop()
                    unused[n] -= 1
                    pieces.append((d, lengths[d] - n, n, sequence, offset))
                    offset += n
                sequence += 1
    left = [(d, n) for n in sorted(waiting, reverse=True) for d in waiting[n]]
    rest = sum(n for _, n in left)
    room, offset = 0, 0
    for d, n in left:
        start = lengths[d] - n
        while n:
            if not room:
                room = min(window, 1 << (rest.bit_length() - 1))
                offset = 0
            part = min(n, room)
            pieces.append((d, start, part, sequence, offset))
            start, n, room, offset, rest = start + part, n - part, room - part, offset + part, rest - part
            sequence += not room
    return np.array(pieces, np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, window: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise and pack every document; one row for each piece.

    ``tokenizer`` is the JSON definition of a tokenizer that splits at white space.
    Each document's ids are followed by ``end_id``; a NULL text has no other id.
    ``ids`` holds a piece's ids as little-endian unsigned 32-bit numbers.  ``start``
    and ``doc_tokens`` place it in its document, ``sequence_id`` and ``offset`` in its
    sequence.  Repeated rows are packed as often as they occur, and the ids of
    documents may be NULL.
    """
    end = np.array([end_id], "<u4").tobytes()
    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordTokens.of(tokenizer)
        names: list[int | None] = []
        tokens: list[bytes] = []
        held, sequence = 0, TaskContext.get().partitionId() << 32

        def packed() -> Iterator[pd.DataFrame]:
            nonlocal names, tokens, held, sequence
            lengths = np.array([len(t) // 4 for t in tokens], np.int64)
            rows = pack(lengths, window)
            for part in np.array_split(rows, len(rows) // 5000 + 1):
                document, start, length, number, offset = part.T
                yield pd.DataFrame({
                    "doc_id": pd.array([names[d] for d in document], "Int64"), "start": start, "length": length,
                    "doc_tokens": lengths[document], "sequence_id": sequence + number, "offset": offset,
                    "ids": [tokens[d][4 * s : 4 * (s + n)] for d, s, n in part[:, :3].tolist()],
                })
            sequence += int(rows[:, 3].max()) + 1
            names, tokens, held = [], [], 0

        for batch in batches:
            texts = [t if isinstance(t, str) else "" for t in batch["text"]]
            place = 0
            for part in slabs(texts, SLAB_CHARACTERS):
                ids = [i + end for i in encoder.ids(part)]
                names += [None if pd.isna(d) else int(d) for d in batch["doc_id"].iloc[place : place + len(part)]]
                tokens += ids
                place += len(part)
                held += sum(map(len, ids)) // 4
                if held >= BLOCK_TOKENS:
                    yield from packed()
        encoder.forget()
        if tokens:
            yield from packed()

    return docs.selectExpr(f"`{doc_id}` AS doc_id", f"`{text}` AS text").mapInPandas(run, schema)

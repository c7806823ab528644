"""Byte-level BPE encoding and decoding with a public rank file.

Every piece of the split pattern is merged on its own.  A segment tree over the
piece's byte positions stores the leftmost pair of lowest rank; after each merge
only the merged token's pairs with its live neighbours change, and each change
updates one path of the tree.  The trees of many short pieces are kept side by side in
numpy arrays and merge together; long pieces have a tree each.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Sequence

import numpy as np
import regex

from dimflow.llm.word_cache import WordCache

START = "\0"  # marks the word that starts a text
UNUSUAL = re.compile(r" (?!\S)|\0").search
SHORT = 64  # bytes of the longest piece that merges side by side with others
NONE = 1 << 62


class ByteBpe:
    """An encoding from the text of a rank file: base64 bytes and rank on each line."""

    _loaded: tuple[bytes, str, ByteBpe] | None = None

    def __init__(self, ranks: bytes, pattern: str):
        self.split = regex.compile(pattern).findall
        rank = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines()) if a}
        self.tokens = {r: t for t, r in rank.items()}
        self.bytes = np.array([rank[bytes([b])] for b in range(256)])
        pairs = [
            (rank[t[:i]] << 32 | rank[t[i:]], r)
            for t, r in rank.items() for i in range(1, len(t)) if t[:i] in rank and t[i:] in rank
        ]
        self.merges = dict(pairs)
        keys, values = np.array([*pairs, (NONE, NONE)], np.int64).T
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        self.words = WordCache(self._encode_words)
        self.pieces = WordCache(self._merge)
        names = sorted(self.tokens)
        self.text = np.zeros((max(names) + 1, len(str(max(names))) + 1), np.uint8)
        for r in names:
            self.text[r, : len(str(r)) + 1] = list(b"%d " % r)

    @classmethod
    def of(cls, ranks: bytes, pattern: str) -> ByteBpe:
        """One instance for all tasks of a Python worker."""
        if cls._loaded is None or cls._loaded[:2] != (ranks, pattern):
            cls._loaded = ranks, pattern, cls(ranks, pattern)
        return cls._loaded[2]

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each merged pair, ``NONE`` where there is none or a side is missing (-1)."""
        key = np.where((left < 0) | (right < 0), NONE - 1, left << 32 | right)
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.values[at], NONE)

    def merge_together(self, pieces: Sequence[bytes], size: int) -> list[bytes]:
        """Token ids of pieces of at most ``size`` bytes, a power of two; one tree in each column."""
        many = len(pieces)
        data = np.frombuffer(b"".join(p.ljust(size, b"\0") for p in pieces), np.uint8).reshape(many, size).T
        lengths = np.array([len(p) for p in pieces])
        place = np.arange(size)[:, None]
        # an extra last row stands for the missing neighbours at both ends
        token = np.full((size + 1, many), -1, np.int64)
        token[:size] = np.where(place < lengths, self.bytes[data], -1)
        after = np.tile(np.minimum(np.arange(1, size + 2), size)[:, None], (1, many))
        before = np.tile(np.append(np.arange(-1, size - 1), size)[:, None] % (size + 1), (1, many))
        tree = np.full((2 * size, many), NONE, np.int64)

        def leaf(at: np.ndarray, column: np.ndarray) -> np.ndarray:
            rank = self.pair_ranks(token[at, column], token[after[at, column], column])
            return np.where(rank < NONE, rank * size + at, NONE)

        columns = np.arange(many)
        for i in range(size):
            tree[size + i] = leaf(np.full(many, i), columns)
        for node in range(size - 1, 0, -1):
            tree[node] = np.minimum(tree[2 * node], tree[2 * node + 1])
        while len(columns := columns[tree[1, columns] < NONE]):
            best = tree[1, columns]
            at = best % size
            gone = after[at, columns]
            follower = after[gone, columns]
            token[at, columns] = best // size
            token[gone, columns] = -1
            after[at, columns] = follower
            before[follower, columns] = at
            previous = before[at, columns]
            tree[size + at, columns] = leaf(at, columns)
            tree[size + gone, columns] = NONE
            exists = previous < size
            tree[size + previous[exists], columns[exists]] = leaf(previous[exists], columns[exists])
            for changed in (at, gone, np.where(exists, previous, at)):
                node = (size + changed) >> 1
                while node[0]:
                    tree[node, columns] = np.minimum(tree[2 * node, columns], tree[2 * node + 1, columns])
                    node = node >> 1
        flat = token[:size].T
        live = flat >= 0
        ids, ends = flat[live].astype("<u4").tobytes(), (4 * np.cumsum(live.sum(1))).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def merge_alone(self, piece: bytes) -> list[int]:
        """Token ids of one long piece, with a tree of its own."""
        count = len(piece)
        size = 1 << (count - 1).bit_length()
        token = self.bytes[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        rank = self.merges.get
        tree = [NONE] * (2 * size)
        for i in range(count - 1):
            r = rank(token[i] << 32 | token[i + 1])
            tree[size + i] = NONE if r is None else r * size + i
        for node in range(size - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < NONE:
            merged, at = divmod(tree[1], size)
            gone = after[at]
            token[at], token[gone] = merged, -1
            follower = after[at] = after[gone]
            if follower < count:
                before[follower] = at
            changed = {gone: None, at: follower}
            if before[at] >= 0:
                changed[before[at]] = at
            for i, right in changed.items():
                r = None if right is None or right >= count else rank(token[i] << 32 | token[right])
                node = size + i
                tree[node] = NONE if r is None else r * size + i
                while node := node >> 1:
                    least = min(tree[2 * node], tree[2 * node + 1])
                    if tree[node] == least:
                        break
                    tree[node] = least
        return [t for t in token if t >= 0]

    def _merge(self, pieces: list[str]) -> list[bytes]:
        """Ids of pieces, as 32-bit numbers."""
        data = [p.encode("utf-8", "replace") for p in pieces]
        found: list[bytes] = [b""] * len(data)
        by_size: dict[int, list[int]] = {}
        for i, piece in enumerate(data):
            if len(piece) > SHORT:
                found[i] = np.array(self.merge_alone(piece), "<u4").tobytes()
            else:
                by_size.setdefault(max(4, 1 << (len(piece) - 1).bit_length()), []).append(i)
        for size, own in by_size.items():
            for i, ids in zip(own, self.merge_together([data[i] for i in own], size), strict=True):
                found[i] = ids
        return found

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of words that follow a space, or start a text if marked so."""
        return self.pieces.ids([self.split(w[1:] if w[:1] == START else " " + w) for w in words])

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Token ids of each text, without special tokens.

        The pattern always splits before a space that precedes a visible character, so
        words are encoded once and kept.  Texts with other white space after a space are
        split whole.
        """
        parts = []
        for text in texts:
            if UNUSUAL(text):
                parts.append([])
            else:
                words = text.split(" ")
                words[0] = START + words[0]
                parts.append(words)
        found = self.words.ids(parts)
        odd = [i for i, p in enumerate(parts) if not p]
        for i, ids in zip(odd, self.pieces.ids([self.split(texts[i]) for i in odd]), strict=True):
            found[i] = ids
        return [np.frombuffer(ids, "<u4") for ids in found]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))

    def decimal(self, ids: np.ndarray) -> bytes:
        """The ids as decimal numbers, joined by one space."""
        digits = self.text[ids].ravel()
        return digits[digits > 0].tobytes()[:-1]

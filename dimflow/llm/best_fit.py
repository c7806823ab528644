"""Pack tokenised documents whole into as few windows as possible.

Documents are packed online by best fit: each goes to the open sequence it fills
best.  Open sequences stand in a bitset keyed by their free space, so that one is found
with a shift and a lowest set bit.  Their number is fixed; when one too many is open,
the fullest closes.  Only documents longer than a window are cut.

Each task packs its own documents and feeds them in bounded blocks from long to short,
which leaves the short ones for the gaps.  Nothing is shuffled, and no sequence
spans two tasks.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from dimflow.llm.hashing import slabs
from dimflow.llm.word_cache import CACHED_WORDS, WordCache

OPEN_SEQUENCES = 4096
BLOCK_TOKENS = 1 << 22
SLAB_CHARACTERS = 1 << 20
# White space stays with the word after it, where a byte-level tokenizer cuts. Python also
# counts four control characters as white space, which Unicode doesn't.
SPACED_WORDS = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+").findall
SIGNS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"  # ASCII signs; an apostrophe may belong to the letters after it


class OpenSequences:
    """Sequences with room left, found by the free space they have."""

    def __init__(self, window: int, limit: int = OPEN_SEQUENCES):
        self.window = window
        self.limit = limit
        self.started = 0
        self.count = 0
        self.rooms = 0  # bit n is set if a sequence with n free places is open
        self.with_room: list[list[int]] = [[] for _ in range(window + 1)]

    def _take(self, room: int) -> int:
        """An open sequence with ``room`` free places, now closed."""
        sequence = self.with_room[room].pop()
        if not self.with_room[room]:
            self.rooms ^= 1 << room
        self.count -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and offset for the next piece, of 1 to ``window`` tokens."""
        fitting = self.rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(room)
        else:
            room, sequence = self.window, self.started
            self.started += 1
        left = room - length
        if left:
            if self.count == self.limit:
                self._take((self.rooms & -self.rooms).bit_length() - 1)
            self.with_room[left].append(sequence)
            self.rooms |= 1 << left
            self.count += 1
        return sequence, self.window - room


class ByteTokens:
    """Ids of texts from a byte-level tokenizer, as little-endian 32-bit numbers.

    The tokenizer never joins a word with white space after it, so each distinct word is
    encoded once, together with the white space before it.  It also parts letters from signs, so the
    letters of most words go straight to its model, once for all signs that follow them.
    """

    _loaded: tuple[str, ByteTokens] | None = None

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.symbols = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.letters = WordCache(self._encode_letters)
        self.words = WordCache(self._encode_words, 2 * CACHED_WORDS)

    @classmethod
    def of(cls, definition: str) -> ByteTokens:
        """One instance for all tasks of a Python worker, words included."""
        if cls._loaded is None or cls._loaded[0] != definition:
            cls._loaded = definition, cls(definition)
        return cls._loaded[1]

    def _encode_alone(self, words: list[str]) -> list[bytes]:
        found: list[bytes] = []
        for first in range(0, len(words), 10_000):
            part = self.tokenizer.encode_batch_fast(words[first : first + 10_000], add_special_tokens=False)
            found += [array("I", word.ids).tobytes() for word in part]
        return found

    def _encode_letters(self, words: list[str]) -> list[bytes]:
        """Ids of parts of words that the tokenizer never cuts."""
        model, symbols = self.tokenizer.model.tokenize, self.symbols
        space = symbols(" ")[0][0]  # other ASCII signs stand for themselves
        spelt = (w.replace(" ", space) if w.isascii() else symbols(w)[0][0] for w in words)
        return [array("I", [token.id for token in model(w)]).tobytes() for w in spelt]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        cut, others = [], []
        for w in words:
            letters = w.rstrip(SIGNS)
            if w[0] == " " and letters[1:].isalpha():
                cut.append((w, letters, w[len(letters) :]))
            else:
                others.append(w)
        found = dict(zip(others, self._encode_alone(others), strict=True))
        self.letters.ids([[part for _, *parts in cut for part in parts if part]])
        known = self.letters.known
        found.update((w, known[letters] + known[signs] if signs else known[letters]) for w, letters, signs in cut)
        return [found[w] for w in words]

    def ids(self, texts: Sequence[str]) -> list[bytes]:
        return self.words.ids([SPACED_WORDS(t) for t in texts])


def pieces_of(length: int, window: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: full windows, after a shorter first piece if any is."""
    first = length % window or window
    return [(0, first), *((start, window) for start in range(first, length, window))]


def pack_whole(docs: DataFrame, tokenizer: str, end_id: int, window: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise every document and pack it whole where it fits; one row for each piece.

    ``tokenizer`` is the JSON definition of a byte-level tokenizer.  Each document's ids are
    followed by ``end_id``, which is all a NULL or empty text has.  ``ids`` holds a piece's ids as
    little-endian unsigned 32-bit numbers.  ``piece`` and ``start`` place it in its document,
    ``sequence_id`` and ``offset`` in its sequence.  Repeated rows are packed as often as they
    occur, ids may be NULL, and an empty table gives no pieces.
    """
    end = np.array([end_id], "<u4").tobytes()
    schema = "doc_id long, piece int, start long, length long, sequence_id long, offset long, ids binary"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = ByteTokens.of(tokenizer)
        sequences = OpenSequences(window)
        task = TaskContext.get().partitionId() << 32
        held: list[tuple[int | None, bytes]] = []
        tokens = 0

        def packed() -> Iterator[pd.DataFrame]:
            cut = [(n, d, k, s) for d, (_, ids) in enumerate(held) for k, (s, n) in enumerate(pieces_of(len(ids) // 4, window))]
            cut.sort(key=lambda piece: -piece[0])
            for first in range(0, len(cut), 5000):
                rows = []
                for n, d, k, start in cut[first : first + 5000]:
                    sequence, offset = sequences.place(n)
                    name, ids = held[d]
                    rows.append((name, k, start, n, task + sequence, offset, ids[4 * start : 4 * (start + n)]))
                found = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "sequence_id", "offset", "ids"])
                yield found.astype({"doc_id": "Int64"})

        for batch in batches:
            texts = [t if isinstance(t, str) else "" for t in batch["text"]]
            names = [None if pd.isna(d) else int(d) for d in batch["doc_id"]]
            place = 0
            for part in slabs(texts, SLAB_CHARACTERS):
                ids = [i + end for i in encoder.ids(part)]
                held += zip(names[place : place + len(part)], ids, strict=True)
                place += len(part)
                tokens += sum(map(len, ids)) // 4
                if tokens >= BLOCK_TOKENS:
                    yield from packed()
                    held, tokens = [], 0
        if held:
            yield from packed()

    return docs.selectExpr(f"`{doc_id}` AS doc_id", f"`{text}` AS text").mapInPandas(run, schema)

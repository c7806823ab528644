"""Token ids of texts, put together from the ids of their distinct words."""

from __future__ import annotations

from collections.abc import Callable, Sequence

CACHED_WORDS = 1 << 19


class WordCache:
    """Encodes each new word once and keeps its ids; the cache starts anew when full.

    ``encode`` gives the ids of words as bytes that can be joined.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], limit: int = CACHED_WORDS):
        self.encode = encode
        self.limit = limit
        self.known: dict[str, bytes] = {}

    def ids(self, texts: Sequence[list[str]]) -> list[bytes]:
        """Joined ids of the words of each text."""
        if len(self.known) > self.limit:
            self.known = {}
        new = list(set().union(*texts).difference(self.known))
        if new:
            self.known.update(zip(new, self.encode(new), strict=True))
        get = self.known.__getitem__
        return [b"".join(map(get, words)) for words in texts]

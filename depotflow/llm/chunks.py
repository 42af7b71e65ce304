"""Token ids of whole texts from a cache of their space-separated chunks.

A byte-level tokenizer never joins a character with a space that follows it, so a
text can be cut before each such space and every distinct chunk encoded once.
Natural text repeats its words, which makes this several times faster than
encoding each text, with the same ids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import regex

SPACE_AT_END = regex.compile(r"\s\Z")
#: White space with what follows it; the cut for texts with runs of white space.
RUNS = regex.compile(r"\s*\S+|\s+")
#: Chunks held at a time, and characters cut up at a time, to bound a worker's memory.
HELD, PART = 400_000, 1_000_000
#: Short chunks are the frequent ones; they stay when the cache is emptied.
SHORT = 6


class ChunkCache:
    """``encode`` takes chunks and returns the little-endian unsigned 32-bit ids of each."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        self.encode = encode
        self.spaced: dict[str, bytes | None] = {}  # chunk without its leading space; None if it ends in white space
        self.whole: dict[str, bytes] = {}

    def _learn(self, texts: list[list[str]]) -> None:
        if len(self.spaced) + len(self.whole) > HELD:
            self.spaced = {c: ids for c, ids in self.spaced.items() if len(c) <= SHORT}
            self.whole.clear()
        new = list({c for chunks in texts for c in chunks[1:]}.difference(self.spaced))
        plain = [c for c in new if c and not SPACE_AT_END.search(c)]
        self.spaced.update(dict.fromkeys(new))
        self.spaced.update(zip(plain, self.encode([" " + c for c in plain])))
        self._learn_whole([chunks[0] for chunks in texts])

    def _learn_whole(self, chunks: list[str]) -> None:
        new = list(set(chunks).difference(self.whole))
        self.whole.update(zip(new, self.encode(new)))

    def _needs_runs(self, chunks: list[str]) -> bool:
        """Whether white space other than single spaces stands next to a cut."""
        return (not chunks[0] or SPACE_AT_END.search(chunks[0]) is not None
                or None in map(self.spaced.__getitem__, chunks[1:]))

    def ids(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        at = 0
        while at < len(texts):
            end, size = at, 0
            while end < len(texts) and (end == at or size + len(texts[end]) <= PART):
                size += len(texts[end])
                end += 1
            part = [t.split(" ") for t in texts[at:end]]
            self._learn(part)
            runs = {n: RUNS.findall(texts[n]) for n, chunks in enumerate(part, at) if self._needs_runs(chunks)}
            self._learn_whole([c for chunks in runs.values() for c in chunks])
            for n, chunks in enumerate(part, at):
                if n in runs:
                    yield b"".join(map(self.whole.__getitem__, runs[n]))
                else:
                    yield self.whole[chunks[0]] + b"".join(map(self.spaced.__getitem__, chunks[1:]))
            at = end

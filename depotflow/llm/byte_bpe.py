"""Encode texts with a byte-pair vocabulary, and decode the ids.

Merges are replayed over many words at once. An index leads from the ranks of
mergeable pairs to the places where they stand; ranks are taken in order, and only
the pairs next to a merge are looked up anew.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from depotflow.llm.chunks import ChunkCache
from depotflow.session import ship_package

#: How texts are split before merging, as published with the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BETWEEN, GONE, NEVER = -1, -2, 1 << 40
#: A pair of tokens is kept as one number.
SHIFT, MASK = 20, (1 << 20) - 1
#: The index keeps places of this many neighbouring ranks (as a power of two) together.
WINDOW = 11
#: Words of more bytes are merged one by one, since each step below merges one pair in every word.
LONG = 64
#: Pairs of tokens that a worker remembers for the longer ones.
HELD = 100_000
PLACE = LONG.bit_length()


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from a file of base64 tokens with their ranks."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class MergeReplay:
    """Byte-pair encoding by merging the best-ranked pairs of all words first."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        halves = ((ranks.get(token[:i]), ranks.get(token[i:]), rank)
                  for token, rank in ranks.items() for i in range(1, len(token)))
        pairs = sorted((left << SHIFT | right, rank) for left, right, rank in halves
                       if left is not None and right is not None)
        self.pairs, self.merged = np.array([*pairs, (NEVER << SHIFT, NEVER)]).T.copy()
        self.known: dict[int, int] = {}  # rank of the pairs that long words held, or NEVER
        self.pattern = regex.compile(PATTERN)

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of what each two tokens make together, or NEVER."""
        pair = left << SHIFT | right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.merged[at], NEVER)

    def words(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as little-endian unsigned 32-bit integers."""
        found = {word: np.array([self.ranks[word]], "<u4").tobytes() for word in words if word in self.ranks}
        short = [word for word in words if word not in found and len(word) <= LONG]
        found.update(zip(short, self._short_words(short)))
        return [found[word] if word in found else self._long_word(word) for word in words]

    def _short_words(self, words: list[bytes]) -> list[bytes]:
        """Merge the best-ranked pair of every word, the leftmost of equals, until none is left."""
        gaps = np.concatenate([[0], np.cumsum([len(word) + 1 for word in words], dtype=np.int64)])
        ids = np.zeros(gaps[-1] + 1, np.int64)
        ids[gaps] = BETWEEN
        ids[ids != BETWEEN] = self.single[np.frombuffer(b"".join(words), np.uint8)]
        word_of = np.cumsum(ids == BETWEEN) - 1
        after, before = np.arange(1, len(ids) + 1), np.arange(-1, len(ids) - 1)
        ranks = np.append(self._pair_ranks(ids[:-1], ids[1:]), NEVER)
        places: list[list[np.ndarray]] = [[] for _ in range((len(self.ranks) >> WINDOW) + 1)]

        def index(new: np.ndarray) -> None:
            new = new[ranks[new] < NEVER]
            windows = ranks[new] >> WINDOW
            order = np.argsort(windows, kind="stable")
            cuts = np.flatnonzero(np.diff(windows[order])) + 1
            for part in np.split(new[order], cuts) if len(new) else ():
                places[ranks[part[0]] >> WINDOW].append(part)

        index(np.arange(len(ids)))
        for window, waiting in enumerate(places):
            end_rank = (window + 1) << WINDOW
            at = np.concatenate(waiting) if waiting else np.array([], np.int64)
            waiting.clear()
            while len(at := at[ranks[at] < end_rank]):
                # word, rank and place in the word as one number; its smallest is the word's next merge
                word = word_of[at]
                order = np.sort((word << SHIFT | ranks[at]) << PLACE | at - gaps[word])
                first = order[np.diff(order >> SHIFT + PLACE, prepend=-1) > 0]
                i = gaps[first >> SHIFT + PLACE] + (first & (1 << PLACE) - 1)
                j, start = after[i], before[i]
                end = after[j]
                ids[i], ids[j], ranks[j] = ranks[i], GONE, NEVER
                after[i], before[end] = end, i
                ranks[i] = self._pair_ranks(ids[i], ids[end])
                inside = ids[start] >= 0
                start = start[inside]
                ranks[start] = self._pair_ranks(ids[start], ids[i[inside]])
                touched = np.concatenate([start, i])
                now = ranks[touched] < end_rank
                index(touched[~now])
                at = np.concatenate([at, touched[now]])
        ends = 4 * np.cumsum(ids >= 0)[gaps]
        flat = ids[ids >= 0].astype("<u4").tobytes()
        return [flat[a:b] for a, b in zip(ends.tolist(), ends[1:].tolist())]

    def _long_word(self, word: bytes) -> bytes:
        """The same for one word, with all places of a rank merged in one go."""
        ids = [BETWEEN, *self.single[np.frombuffer(word, np.uint8)].tolist(), BETWEEN]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        if len(self.known) > HELD:
            self.known.clear()
        pairs = self.known
        new = np.array(list({ids[i] << SHIFT | ids[i + 1] for i in range(1, len(ids) - 2)}.difference(pairs)), np.int64)
        pairs.update(zip(new.tolist(), self._pair_ranks(new >> SHIFT, new & MASK).tolist()))
        places: dict[int, list[int]] = {}
        for i in range(1, len(ids) - 2):
            rank = pairs[ids[i] << SHIFT | ids[i + 1]]
            if rank < NEVER:
                places.setdefault(rank, []).append(i)
        waiting = list(places)
        heapify(waiting)
        while waiting:
            rank = heappop(waiting)
            found = sorted(places.pop(rank, ()))  # within a word, the leftmost pair goes first
            for n, i in enumerate(found):
                left, j = ids[i], after[i]
                if left < 0 or ids[j] < 0 or pairs[left << SHIFT | ids[j]] != rank:
                    continue
                end, start = after[j], before[i]
                ids[i], ids[j] = rank, GONE
                after[i], before[end] = end, i
                better = False
                for at, pair in ((start, ids[start] << SHIFT | rank), (i, rank << SHIFT | ids[end])):
                    if pair < 0:  # the word ends here
                        continue
                    new = pairs.get(pair)
                    if new is None:
                        new = pairs[pair] = int(self._pair_ranks(pair >> SHIFT, pair & MASK))
                    if new < NEVER:
                        if new in places:
                            places[new].append(at)
                        else:
                            places[new] = [at]
                            heappush(waiting, new)
                        better |= new < rank
                if better:  # a pair that goes first has appeared: the rest of this rank waits
                    places.setdefault(rank, []).extend(found[n + 1:])
                    heappush(waiting, rank)
                    break
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()

    def chunks(self, chunks: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        split = [self.pattern.findall(chunk) for chunk in chunks]
        distinct = list({word for words in split for word in words})
        known = dict(zip(distinct, self.words([word.encode() for word in distinct])))
        return [b"".join(map(known.__getitem__, words)) for words in split]


@lru_cache(maxsize=2)
def _encoder(content: bytes) -> ChunkCache:
    """Kept by a worker from task to task."""
    return ChunkCache(MergeReplay(read_ranks(content)).chunks)


@lru_cache(maxsize=2)
def _tokens(content: bytes) -> pa.Array:
    """The bytes of each rank."""
    ranks = read_ranks(content)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return pa.array(tokens, pa.large_binary())


def _decoded(ids: pa.Array, content: bytes) -> pa.Array:
    ids = ids.fill_null(pa.scalar([], ids.type))
    offsets = pa.array(np.asarray(ids.offsets) - ids.offsets[0].as_py(), pa.int32())
    lists = pa.ListArray.from_arrays(offsets, _tokens(content).take(ids.flatten()))
    return pc.binary_join(lists, pa.scalar(b"", pa.large_binary())).cast(pa.binary())


def bpe_codec(spark: SparkSession, ranks_file: str):
    """Three column functions over one vocabulary.

    ``encode`` turns a text into ``array<int>`` ids, ``decode`` turns ids into the
    bytes they stand for, and ``recode`` does both in one pass over the texts, as a
    struct of ``ids`` and ``decoded``. A null text has no ids and null ids have no
    bytes: both give empty results. The rank file is read once here and sent to the
    executors. Splitting follows the published pattern; strings of special tokens
    are ordinary text.
    """
    ship_package(spark)
    content = spark.sparkContext.broadcast(Path(ranks_file).read_bytes())

    def coded(texts: pa.Array) -> pa.Array:
        found = list(_encoder(content.value).ids([t or "" for t in texts.to_pylist()]))
        offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in found])]).astype(np.int32)
        ids = b"".join(found)
        found.clear()
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(ids, "<i4")))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return coded(texts)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return _decoded(ids, content.value)

    @F.arrow_udf("struct<ids: array<int>, decoded: binary>")
    def recode(texts: pa.Array) -> pa.Array:
        ids = coded(texts)
        return pa.StructArray.from_arrays([ids, _decoded(ids, content.value)], ["ids", "decoded"])

    # or else Spark encodes again for each use of the ids
    return encode.asNondeterministic(), decode, recode.asNondeterministic()


def joined_ids(ids: Column) -> Column:
    """Decimal ids separated by one space."""
    return F.array_join(ids.cast("array<string>"), " ")

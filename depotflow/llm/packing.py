"""Pack tokenised documents into training sequences of a fixed length.

Whole windows of long documents become sequences of their own. Each remaining
piece goes to the fill level that keeps the sum of squared counts of partly filled
windows smallest, which steers the levels towards ones that later pieces complete.
Each task packs its own documents; when it ends, what is still partly filled is
laid end to end and cut, so at most one sequence per task needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from depotflow.llm.byte_bpe import PATTERN, read_ranks
from depotflow.session import ship_package

SEQUENCE_TOKENS = 1024
END_ID = 0
#: Strings that are one token wherever a text holds them.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
#: Sequences of one task are numbered from its partition number times this.
TASK_SEQUENCES = 1 << 33
PIECE = [("start", T.LongType()), ("length", T.LongType()), ("doc_tokens", T.LongType()),
         ("sequence_id", T.LongType()), ("offset", T.LongType()), ("ids", T.BinaryType())]


class LevelPacker:
    """Sum-of-squares packing: ``levels[h]`` counts the open windows filled up to ``h``."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.levels = np.zeros(capacity + 1, np.int64)
        self.windows: dict[int, list[list]] = {}

    def add(self, piece: tuple, size: int) -> list | None:
        """Place a piece of ``size`` < capacity; returns the pieces of the window if that fills it."""
        old = self.levels[:self.capacity - size + 1]
        new = self.levels[size:]
        growth = np.where(old > 0, 2 * (new - old) + 2, np.iinfo(np.int64).max)
        growth[-1] -= old[-1] > 0  # a full window no longer counts
        growth[0] = 2 * new[0] + 1  # opening a window
        level = len(growth) - 1 - int(np.argmin(growth[::-1]))  # the fullest of equals
        window = []
        if level:
            self.levels[level] -= 1
            window = self.windows[level].pop()
        window.append(piece)
        if level + size == self.capacity:
            return window
        self.levels[level + size] += 1
        self.windows.setdefault(level + size, []).append(window)
        return None

    def rest(self) -> Iterator[tuple]:
        """The pieces of all windows still open, fullest first."""
        for level in sorted(self.windows, reverse=True):
            for window in self.windows[level]:
                yield from window


@lru_cache(maxsize=2)
def _tokenizer(content: bytes) -> tiktoken.Encoding:
    """Kept by a worker from task to task."""
    return tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=read_ranks(content),
                             special_tokens=SPECIAL_TOKENS)


def _sequences(documents: Iterator[tuple], capacity: int) -> Iterator[list[tuple]]:
    """Lists of pieces ``(document, start, ids, document tokens)``, one list per sequence."""
    packer = LevelPacker(capacity)
    for key, ids in documents:
        whole = len(ids) - len(ids) % capacity
        for start in range(0, whole, capacity):
            yield [(key, start, ids[start:start + capacity], len(ids))]
        if whole < len(ids):
            # a copy, or else the piece would keep its whole document in memory
            full = packer.add((key, whole, ids[whole:].copy(), len(ids)), len(ids) - whole)
            if full:
                yield full
    window, filled = [], 0
    for key, start, ids, total in packer.rest():
        while len(ids):
            part = ids[:capacity - filled]
            window.append((key, start, part, total))
            start, ids, filled = start + len(part), ids[len(part):], filled + len(part)
            if filled == capacity:
                yield window
                window, filled = [], 0
    if window:
        yield window


def pack_documents(docs: DataFrame, ranks_file: str, id_column: str = "doc_id", text: str = "text",
                   capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Cut all documents into pieces and the pieces into sequences of ``capacity`` tokens.

    Returns a row per piece: ``doc_id``, ``start`` (the document's tokens before it),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (place in the sequence) and
    ``ids`` (little-endian unsigned 32-bit). Each document ends with ``end_id``; a null
    or empty text is that one token. Every token lies in exactly one piece.
    ``ranks_file`` holds the byte-level vocabulary, base64 tokens with their ranks.
    """
    ship_package(docs.sparkSession)
    content = docs.sparkSession.sparkContext.broadcast(Path(ranks_file).read_bytes())
    source = docs.select(docs[id_column].alias("doc_id"), docs[text].cast("string").alias("text"))
    schema = T.StructType([source.schema["doc_id"], *[T.StructField(n, t) for n, t in PIECE]])
    names = [f.name for f in schema]
    from pyspark.sql.pandas.types import to_arrow_schema
    arrow = to_arrow_schema(schema)
    end = np.array([end_id], "<u4")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(content.value)

        def documents():
            for batch in batches:
                for key, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                    ids = tokenizer.encode_to_numpy(text.as_py() or "", allowed_special="all")
                    yield key, np.concatenate([ids, end])

        number, rows = TaskContext.get().partitionId() * TASK_SEQUENCES, []
        for pieces in _sequences(documents(), capacity):
            offset = 0
            for key, start, ids, total in pieces:
                rows.append((key, start, len(ids), total, number, offset, ids.tobytes()))
                offset += len(ids)
            number += 1
            if len(rows) >= 4096:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], names)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], names)

    return source.mapInArrow(pack, schema)

"""Line up the tokens that two tokenizers, A and B, make of the same texts.

Both cut a text into byte ranges. Where ranges of A and B end together, the text can be
cut for both, and the tokens between two such cuts form a group. Tokens of one group are
linked; how many documents link two ids tells how well they correspond.

One state vector holds a position in A's and B's tokens for every text of a batch. Each
step moves all of them at once: whichever token ends first is passed, and where both end
together the group is closed. Texts that are done leave the vector. Long texts enter it in
several pieces, so that no text sets the pace for a whole batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.llm.byte_bpe import PATTERN, read_ranks
from depotflow.llm.columns import attach_facts, stage
from depotflow.session import ship_package

#: Tokens after which a long text may be cut into another piece, and how far to look for a common end.
PIECE_TOKENS, REACH = 2048, 64
#: Characters aligned at a time, to bound a worker's memory.
PORTION = 2_000_000
#: Groups with more links are counted by distinct ids, not link by link.
WIDE_GROUP = 256


class Aligner:
    """Both tokenizers, with the bytes of every id."""

    def __init__(self, ranks: bytes, pieces: bytes):
        known = read_ranks(ranks)
        self.a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=known, special_tokens={})
        self.a_bytes = [b""] * (max(known.values()) + 1)
        for token, rank in known.items():
            self.a_bytes[rank] = token
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.a_lengths = np.array([len(t) for t in self.a_bytes])
        self.b_lengths = np.array([len(t) for t in self.b_bytes])
        # an id with what follows it in the written groups
        self.words = [str(i) + mark for i in range(max(len(self.a_bytes), len(self.b_bytes))) for mark in ",|;"]

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of A and B; none if either tokenizer changes the text."""
        if text:
            whole = " " + text
            a, b, expected = self.a.encode_ordinary(whole), self.b.encode(text), whole.encode()
            if (b"".join(map(self.a_bytes.__getitem__, a)) == expected
                    and b"".join(map(self.b_bytes.__getitem__, b)) == expected):
                return np.array(a, np.int64), np.array(b, np.int64)
        return np.zeros(0, np.int64), np.zeros(0, np.int64)


@lru_cache(maxsize=2)
def _aligner(ranks: bytes, pieces: bytes) -> Aligner:
    """Kept by a worker from task to task."""
    return Aligner(ranks, pieces)


def cut_long_texts(a_ends: np.ndarray, b_ends: np.ndarray, a_from: np.ndarray, b_from: np.ndarray,
                   a_to: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """More places to start from: about every ``PIECE_TOKENS`` tokens, where both tokenizers have an end."""
    extra = []
    for start, stop in zip(a_from, a_to):
        for at in range(start + PIECE_TOKENS, stop - REACH, PIECE_TOKENS):
            near = a_ends[at:at + REACH]
            there = np.minimum(np.searchsorted(b_ends, near), len(b_ends) - 1)
            both = np.flatnonzero(b_ends[there] == near)
            if len(both):
                extra.append((at + both[0] + 1, there[both[0]] + 1))
    more = np.array(extra, np.int64).reshape(-1, 2)
    return np.sort(np.concatenate([a_from, more[:, 0]])), np.sort(np.concatenate([b_from, more[:, 1]]))


def align(a_ends: np.ndarray, b_ends: np.ndarray, a_from: np.ndarray, b_from: np.ndarray,
          a_to: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First token of A and of B of every group, for texts laid end to end.

    ``a_ends`` and ``b_ends`` are the ascending byte offsets at which tokens end. Text k
    starts at tokens ``a_from[k]`` and ``b_from[k]``; A's tokens end before ``a_to[k]``.
    """
    a, b, stop = a_from.copy(), b_from.copy(), a_to
    a_starts, b_starts = [a_from], [b_from]
    while len(a):
        a_end, b_end = a_ends[a], b_ends[b]
        a += a_end <= b_end
        b += b_end <= a_end
        cut = a_end == b_end
        going = ~cut | (a < stop)
        inside = cut & going
        if inside.any():
            a_starts.append(a[inside])
            b_starts.append(b[inside])
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    return np.sort(np.concatenate(a_starts)), np.sort(np.concatenate(b_starts))


def linked_pairs(document: np.ndarray, a_ids: np.ndarray, b_ids: np.ndarray, a_from: np.ndarray, b_from: np.ndarray,
                 a_count: np.ndarray, b_count: np.ndarray, b_size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(document, a * b_size + b, links)`` for every pair of ids that a document links."""
    links = a_count * b_count
    few = links <= WIDE_GROUP
    group = np.repeat(np.flatnonzero(few), links[few])
    nth = np.arange(len(group)) - np.repeat(np.cumsum(links[few]) - links[few], links[few])
    pair = a_ids[a_from[group] + nth // b_count[group]] * b_size + b_ids[b_from[group] + nth % b_count[group]]
    documents, pairs, times = [document[group]], [pair], [np.ones(len(group), np.int64)]
    for g in np.flatnonzero(~few):
        a, a_times = np.unique(a_ids[a_from[g]:a_from[g] + a_count[g]], return_counts=True)
        b, b_times = np.unique(b_ids[b_from[g]:b_from[g] + b_count[g]], return_counts=True)
        pairs.append((a[:, None] * b_size + b).ravel())
        times.append((a_times[:, None] * b_times).ravel())
        documents.append(np.full(len(pairs[-1]), document[g]))
    document, pair, times = np.concatenate(documents), np.concatenate(pairs), np.concatenate(times)
    order = np.lexsort((pair, document))
    document, pair = document[order], pair[order]
    first = np.flatnonzero(np.concatenate([[True], (document[1:] != document[:-1]) | (pair[1:] != pair[:-1])])[:len(pair)])
    return document[first], pair[first], np.add.reduceat(times[order], first) if len(first) else times


def _align_portion(aligner: Aligner, texts: list[str | None]) -> dict[str, object]:
    """Per text: counts, the written groups' digest, and the linked pairs with their links."""
    tokens = [aligner.tokens(t) for t in texts]
    n_a, n_b = (np.array([len(t[k]) for t in tokens], np.int64) for k in (0, 1))
    a_ids, b_ids = (np.concatenate([t[k] for t in tokens]) for k in (0, 1))
    a_offset, b_offset = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b
    a_ends, b_ends = np.cumsum(aligner.a_lengths[a_ids]), np.cumsum(aligner.b_lengths[b_ids])

    full = np.flatnonzero(n_a)
    a_from, b_from = cut_long_texts(a_ends, b_ends, a_offset[full], b_offset[full], (a_offset + n_a)[full])
    a_from, b_from = align(a_ends, b_ends, a_from, b_from, np.append(a_from[1:], len(a_ids)))
    a_count, b_count = np.diff(a_from, append=len(a_ids)), np.diff(b_from, append=len(b_ids))
    document = full[np.searchsorted(a_offset[full], a_from, "right") - 1] if len(full) else full

    # all tokens in the order in which the groups are written, each with the mark after it
    written = np.empty(len(a_ids) + len(b_ids), np.int64)
    written[np.arange(len(a_ids)) + np.repeat(b_from, a_count)] = a_ids * 3
    written[np.arange(len(b_ids)) + np.repeat(a_from + a_count, b_count)] = b_ids * 3
    written[a_from + a_count + b_from - 1] += 1
    written[a_from + a_count + b_from + b_count - 1] += 2
    digests = []
    for start, size in zip((a_offset + b_offset).tolist(), (n_a + n_b).tolist()):
        words = "".join(map(aligner.words.__getitem__, written[start:start + size].tolist()))
        digests.append(hashlib.sha256(words[:-1].encode()).hexdigest() if size else "")

    sums = lambda values: np.bincount(document, values, len(texts)).astype(np.int64)
    owner, pairs, links = linked_pairs(document, a_ids, b_ids, a_from, b_from, a_count, b_count, len(aligner.b_bytes))
    offsets = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(texts)))]).astype(np.int32)
    return {"n_a": n_a, "n_b": n_b, "n_groups": sums(np.ones(len(document))), "n_links": sums(a_count * b_count),
            "groups_sha256": digests, "pairs": pa.ListArray.from_arrays(offsets, pa.array(pairs)),
            "links": pa.ListArray.from_arrays(offsets, pa.array(links))}


ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, links array<long>"


def align_documents(docs: DataFrame, ranks_file: str, pieces_file: str, id_column: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Align every document: ``doc_id`` and the columns of ``ALIGNED``, a row per document.

    ``pairs`` are the linked pairs of ids, each as A's id times the size of B's vocabulary
    plus B's id; ``links`` says how often each is linked. ``ranks_file`` holds byte-level
    tokens and their ranks (A), ``pieces_file`` a sentencepiece model (B). A is given a
    space before the text, since B adds one. A null or empty text, and one that a
    tokenizer changes, has no tokens.
    """
    ship_package(docs.sparkSession)
    files = docs.sparkSession.sparkContext.broadcast((Path(ranks_file).read_bytes(), Path(pieces_file).read_bytes()))
    source = docs.select(docs[id_column].alias("doc_id"), docs[text].cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        for batch in batches:
            texts = batch["text"].to_pylist()
            at = 0
            while at < len(texts):
                end = size = at
                size = 0
                while end < len(texts) and (end == at or size + len(texts[end] or "") <= PORTION):
                    size += len(texts[end] or "")
                    end += 1
                found = _align_portion(aligner, texts[at:end])
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"].slice(at, end - at), **found})
                at = end

    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, {ALIGNED}")


def token_correspondence(docs: DataFrame, ranks_file: str, pieces_file: str, id_column: str = "doc_id",
                         text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Aligned documents with how well their links agree with the corpus, and the corpus's pairs.

    The documents have ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links
    to the B id that most documents link with that A id, ties included), ``count_sum`` (over
    all links, how many documents have that pair) and ``groups_sha256``, the digest of the
    groups' ids. The pairs have ``a``, ``b``, ``documents`` and ``is_best``. Repeated rows count
    as documents of their own.
    """
    aligned = stage(align_documents(docs, ranks_file, pieces_file, id_column, text)
                    .withColumn("row", F.monotonically_increasing_id()), "aligned")
    size = sentencepiece.SentencePieceProcessor(model_file=pieces_file).get_piece_size()
    counts = (aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("documents"))
              .withColumn("a", F.expr(f"pair div {size}")))
    highest = counts.groupBy("a").agg(F.max("documents").alias("most"))
    pairs = stage(counts.join(highest, "a").select(
        "pair", "a", (F.col("pair") % size).alias("b"), "documents", (F.col("documents") == F.col("most")).alias("is_best")),
        "token-pairs")

    held = aligned.select("row", F.explode(F.arrays_zip("pairs", "links")).alias("p")).select(
        "row", F.col("p.pairs").alias("pair"), F.col("p.links").alias("links"))
    agreement = (attach_facts(held, pairs.select("pair", "documents", "is_best"), "pair", "documents").groupBy("row").agg(
        F.sum(F.when(F.col("is_best"), F.col("links")).otherwise(0)).alias("n_best"),
        F.sum(F.col("links") * F.col("documents")).alias("count_sum")))
    documents = (aligned.drop("pairs", "links").join(agreement, "row", "left").fillna(0, ["n_best", "count_sum"])
                 .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))
    return documents, pairs.drop("pair")

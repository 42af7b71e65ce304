"""Near-duplicate documents by SimHash, found with BK-trees.

A document's 64-bit fingerprint has the majority bits of its shingles' hashes;
near-copies differ in few bits. Equal fingerprints are merged first. The rest is
cut into shards such that two fingerprints within the radius share at least one:
of ``n`` blocks of bits, ``n - radius`` must be equal. Each shard becomes a BK-tree,
where a node's children are keyed by their distance to it, so that a search
follows only the edges within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depotflow.llm.columns import stage
from depotflow.llm.components import connected_components
from depotflow.plans.grouped import map_sorted_groups
from depotflow.session import ship_package

BITS = 64
SHINGLE_WORDS = 4
MAX_BITS_APART = 4
#: Fingerprints per tree that the choice of blocks aims at.
TREE_SIZE = 64
LINKS = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])


def simhash(text: str, shingle: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a text: a bit is set if it is in over half the shingle hashes.

    Words are split at ASCII white space with A-Z in lower case. A text with fewer
    words than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle, len(words)) - 1
    spans = zip(starts[:len(words) - last].tolist(), ends[last:].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], 42) for s, e in spans], "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


class BKTree:
    """Integers by Hamming distance; found ones can be taken out, and emptied branches are skipped."""

    def __init__(self, items: list[int]):
        self.items, self.children, self.parent = items, [{} for _ in items], [-1] * len(items)
        self.left = [1] * len(items)  # items not yet taken, in and below each node
        self.taken = [False] * len(items)
        for i in range(1, len(items)):
            at = 0
            while True:
                self.left[at] += 1
                apart = (items[i] ^ items[at]).bit_count()
                below = self.children[at].get(apart)
                if below is None:
                    self.children[at][apart], self.parent[i] = i, at
                    break
                at = below

    def take(self, i: int) -> None:
        self.taken[i] = True
        while i >= 0:
            self.left[i] -= 1
            i = self.parent[i]

    def take_near(self, item: int, radius: int) -> list[int]:
        """Take out and return the nodes within ``radius`` of ``item``."""
        found, open_ = [], [0]
        while open_:
            at = open_.pop()
            if not self.left[at]:
                continue
            apart = (item ^ self.items[at]).bit_count()
            if apart <= radius and not self.taken[at]:
                found.append(at)
            children = self.children[at]
            if len(children) > 2 * radius:
                open_ += [children[d] for d in range(apart - radius, apart + radius + 1) if d in children]
            else:
                open_ += [c for d, c in children.items() if abs(d - apart) <= radius]
        for i in found:
            self.take(i)
        return found


def linked(items: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect what is connected within ``radius``: fewer than there are items."""
    tree = BKTree(items)
    for i, first in enumerate(items):
        if tree.taken[i]:
            continue
        tree.take(i)
        open_ = [first]
        while open_:
            for j in tree.take_near(open_.pop(), radius):
                open_.append(items[j])
                yield first, items[j]


def shard_masks(n: int, radius: int, tree_size: int = TREE_SIZE) -> list[int]:
    """Bit masks of which at least one is untouched by any ``radius`` changed bits.

    More fingerprints get more blocks, so that more bits name a shard and trees
    keep their size.
    """
    for blocks in range(radius + 1, BITS):
        fixed = (blocks - radius) * BITS // blocks
        if n >> fixed <= tree_size or comb(blocks + 1, radius) > 500:
            break
    cuts = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    return [sum(kept) for kept in combinations(parts, blocks - radius)]


def fingerprint_links(fingerprints: DataFrame, radius: int, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values within ``radius`` bits."""
    signed = lambda x: x - (1 << BITS) if x >> (BITS - 1) else x
    masks = shard_masks(fingerprints.count(), radius, tree_size)
    shards = F.explode(F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(
        F.lit(signed(m)).cast("long")).alias("part")) for i, m in enumerate(masks)]))
    spread = fingerprints.select("fingerprint", shards.alias("s")).select("fingerprint", "s.*")

    def tree_links(group: dict) -> list[tuple]:
        if len(group["fingerprint"]) < 2:
            return []
        items = group["fingerprint"].view(np.uint64).tolist()
        return [(signed(a), signed(b)) for a, b in linked(items, radius)]

    return map_sorted_groups(spread, ["mask", "part"], tree_links, LINKS)


def fingerprint_of(text: str, shingle: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column, as a signed 64-bit integer; a null text counts as empty."""
    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        found = np.fromiter((simhash(t.as_py() or "", shingle) for t in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return fingerprint(F.col(text))


def fingerprint_groups(marked: DataFrame, radius: int, tree_size: int = TREE_SIZE) -> DataFrame:
    """Group of every distinct fingerprint of ``marked`` (``doc_id``, ``fingerprint``).

    Returns ``fingerprint`` and ``first``, the fingerprint and the id of the group's first
    document: the one with the smallest id, or one without an id if no other is there.
    """
    distinct = stage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "distinct")
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), radius, tree_size))
    grouped = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "doc_id", F.coalesce("root", "fingerprint").alias("root"))
    by_id = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "fingerprint")
    first = grouped.groupBy("root").agg(F.min(by_id).alias("least")).select(
        "root", F.struct("least.fingerprint", "least.doc_id").alias("first"))
    return stage(grouped.join(first, "root").select("fingerprint", "first"), "groups")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                    shingle: int = SHINGLE_WORDS, radius: int = MAX_BITS_APART,
                    tree_size: int = TREE_SIZE) -> DataFrame:
    """Fingerprint and group of every document.

    Returns ``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest id
    that links of at most ``radius`` differing bits lead to, its own included. A
    null text counts as empty; all texts without words share fingerprint 0. Rows
    with the same id all come back; a null id is never a group's smallest unless
    the group has no other.
    """
    ship_package(docs.sparkSession)
    marked = stage(docs.select(F.col(id_column).alias("doc_id"),
                               fingerprint_of(text, shingle).alias("fingerprint")), "fingerprints")
    groups = fingerprint_groups(marked, radius, tree_size)
    return marked.join(groups, "fingerprint").select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates, columns as they came.

    It is the one with the smallest id. Of rows that share both that id and the
    fingerprint, one stays, and so does one row of a group without any id.
    """
    ship_package(docs.sparkSession)
    marked = stage(docs.select(F.struct("*").alias("document"), F.struct(
        fingerprint_of("text").alias("fingerprint"), "doc_id").alias("key")), "fingerprints")
    first = fingerprint_groups(marked.select("key.*"), MAX_BITS_APART).select(
        F.col("first").alias("key")).distinct()
    return marked.join(first, "key", "left_semi").dropDuplicates(["key"]).select("document.*")

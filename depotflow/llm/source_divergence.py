"""How differently the sources of a language use its words.

Every source gets a smoothed share for each of the language's common terms. Two sources
differ by the summed distance of their shares; a source also differs from its language
in single terms.

A source's counts are the leaves of a segment tree over term ids. The ids are cut into
blocks, and the subtrees of one block of all sources meet in one task. There, subtrees
with the same counts are one node, whoever they belong to. Two trees are compared from
their roots down, and each pair of nodes that turns up is followed once, however often
it occurs: the long stretches of terms that neither source has cost a few steps.
Shares are whole numbers, so that all sums are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.llm.columns import stage
from depotflow.session import ship_package

#: Every byte of a text to itself, A-Z to lower case, and other ASCII characters to a blank: terms are what is left.
BYTES = bytes(b if b > 127 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))
#: Bytes split into terms at a time, and counts a task holds before it hands them on.
PART, HELD = 1 << 22, 500_000
COUNTED = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()),
                     ("documents", pa.int64())])
MIN_DOCUMENTS = 30
#: Added to every count; and a share of 1 in whole numbers.
SMOOTHING, UNIT = 5, 1_000_000_000
TOP_TERMS = 50
#: Leaves that the subtrees of one block have together; bounds what a task holds.
BLOCK_LEAVES = 1 << 17


def _parts(text: str) -> Iterator[list[bytes]]:
    """The terms of a text, in lists of bounded length."""
    data, at = text.encode().translate(BYTES), 0
    while at < len(data):
        end = data.find(b" ", at + PART)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents per language, source and term, summed over as many documents as fit."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def summed():
        for (lang, source), (n, documents) in counts.items():
            columns = {"lang": [lang] * len(n), "source": [source] * len(n), "term": [t.decode() for t in n],
                       "n": list(n.values()), "documents": [documents[t] for t in n]}
            yield pa.RecordBatch.from_pydict(columns, schema=COUNTED)
        counts.clear()

    held = 0
    for batch in batches:
        for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text"))):
            n, documents = counts.setdefault((lang, source), (Counter(), Counter()))
            held -= len(n)
            own: set[bytes] = set()
            for terms in _parts(text):
                n.update(terms)
                own.update(terms)
            documents.update(own)
            held += len(n)
            if held > HELD:
                yield from summed()
                held = 0
    yield from summed()


def term_counts(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Occurrences ``n`` per ``lang``, ``source`` and ``term``, for terms of enough documents of the language.

    ``total`` has the occurrences in the whole language.
    """
    found = docs.select("lang", "source", "text").mapInArrow(
        _count_terms, "lang string, source string, term string, n long, documents long")
    # one shuffle serves the sums per source and those per language
    summed = found.repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    language = Window.partitionBy("lang", "term")
    return (summed.withColumns({"total": F.sum("n").over(language), "documents": F.sum("documents").over(language)})
            .where(F.col("documents") >= min_documents).drop("documents"))


def with_term_ids(counts: DataFrame, block_leaves: int = BLOCK_LEAVES) -> DataFrame:
    """Add ``block`` and ``place``, which together number a language's terms, and the block's ``width``.

    Blocks are filled by hash, so no task sorts all terms. In a block, rare terms stand
    together: most sources have none of them, and share the nodes above.
    """
    terms = counts.select("lang", "term", "total").distinct()
    sources = counts.select("lang", "source").distinct().groupBy("lang").agg(F.count(F.lit(1)).alias("sources"))
    blocks = (terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms")).join(sources, "lang")
              .select("lang", F.ceil(F.col("terms") * F.col("sources") / block_leaves).alias("blocks")))
    placed = terms.join(blocks, "lang").withColumn("block", F.pmod(F.xxhash64("term"), "blocks"))
    by_total = Window.partitionBy("lang", "block").orderBy(F.desc("total"), "term")
    placed = placed.select("lang", "term", "block", (F.row_number().over(by_total) - 1).alias("place"),
                           F.count(F.lit(1)).over(Window.partitionBy("lang", "block")).alias("width"))
    return counts.join(placed, ["lang", "term"])


def shares(counts: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """``1 + floor(UNIT * counts / total)``, digit by digit to stay within 64 bits."""
    result = np.zeros(np.broadcast(counts, total).shape, np.int64)
    rest = counts
    for _ in range(3):
        rest = rest * 1000
        result = result * 1000 + rest // total
        rest = rest % total
    return result + 1


class SharedTrees:
    """Segment trees over the rows of ``counts``, with one node per distinct subtree of each level.

    ``roots`` has a node per row. ``levels`` lead from the roots to the leaves: the left
    and right child of every node. ``leaves`` has the count of every leaf node.
    """

    def __init__(self, counts: np.ndarray):
        rows, width = counts.shape
        depth = max(int(width - 1).bit_length(), 0)
        self.padding = (1 << depth) - width
        # places past the last term hold -1, a count that no term has
        padded = np.pad(counts, ((0, 0), (0, self.padding)), constant_values=-1)
        self.leaves, nodes = np.unique(padded, return_inverse=True)
        nodes = nodes.reshape(padded.shape)
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        known = len(self.leaves)
        while nodes.shape[1] > 1:
            pairs, up = np.unique(nodes[:, 0::2] * known + nodes[:, 1::2], return_inverse=True)
            self.levels.insert(0, (pairs // known, pairs % known))
            nodes, known = up.reshape(rows, -1), len(pairs)
        self.roots = nodes[:, 0]

    def leaf_pairs(self, one: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Compare row ``one`` with ``others``: (other, its leaf's count, the one's count, how often)."""
        other, mine, theirs = np.arange(len(others)), np.full(len(others), self.roots[one]), self.roots[others]
        times = np.ones(len(others), np.int64)
        for left, right in self.levels:
            other, times = np.tile(other, 2), np.tile(times, 2)
            mine = np.concatenate([left[mine], right[mine]])
            theirs = np.concatenate([left[theirs], right[theirs]])
            size = max(int(mine.max()), int(theirs.max())) + 1
            met, first, group = np.unique((other * size + mine) * size + theirs, return_index=True, return_inverse=True)
            times = np.bincount(group.ravel(), times, len(met)).astype(np.int64)
            other, mine, theirs = other[first], mine[first], theirs[first]
        real = self.leaves[mine] >= 0
        return other[real], self.leaves[theirs[real]], self.leaves[mine[real]], times[real]


def _price_block(block: pd.DataFrame, top: int) -> Iterator[tuple]:
    """Rows ``(source, part, item, value)`` of one block: partial distances, and its best terms per source.

    ``block`` lists all sources of the language (``term`` null, ``n`` and ``smoothed``
    their totals) and the counts above zero.
    """
    is_source = block["place"].isna()
    sources = block[is_source].sort_values("source")
    names, smoothed = sources["source"].to_numpy(), sources["smoothed"].to_numpy(np.int64)
    cells = block[~is_source]
    width = int(block["width"].iloc[0])
    place = cells["place"].to_numpy(np.int64)
    row = np.searchsorted(names, cells["source"].to_numpy())
    counts = np.zeros((len(names), width), np.int64)
    counts[row, place] = cells["n"].to_numpy(np.int64)

    trees = SharedTrees(counts)
    for one in range(len(names) - 1):
        others = np.arange(one + 1, len(names))
        other, theirs, mine, times = trees.leaf_pairs(one, others)
        apart = np.abs(shares(mine + SMOOTHING, smoothed[one]) - shares(theirs + SMOOTHING, smoothed[others][other]))
        value = np.zeros(len(others), np.int64)
        np.add.at(value, other, apart * times)
        yield from ((names[one], "pair", names[o], int(v)) for o, v in zip(others, value))

    terms = np.empty(width, object)
    terms[place] = cells["term"].to_numpy()
    language = shares(counts.sum(axis=0) + SMOOTHING, int(sources["language_smoothed"].iloc[0]))
    for s in range(len(names)):
        above = shares(counts[s] + SMOOTHING, smoothed[s]) - language
        found = np.flatnonzero((counts[s] > 0) & (above > 0))
        if len(found) > top:  # all that could be among the best, ties included
            found = found[above[found] >= np.partition(above[found], -top)[-top]]
        yield from ((names[s], "term", terms[t], int(above[t])) for t in found)


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                      min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS,
                      block_leaves: int = BLOCK_LEAVES) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1, highest
    value first, ties by item). Part ``pair`` has every other source of the language, with
    the summed difference of all term shares; part ``term`` has up to ``top_terms`` terms
    that the source uses more than its language does, with the difference.

    Null texts, languages and sources count as empty strings. A source without any kept
    term is compared like the others; in a language without kept terms all distances are
    0. Every row is a document, repeated rows too.
    """
    ship_package(docs.sparkSession)
    read = lambda c: F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(""))
    docs = docs.select(read(lang).alias("lang"), read(source).alias("source"), read(text).alias("text"))
    counts = stage(term_counts(docs, min_documents), "term-counts")
    counts = stage(with_term_ids(counts, block_leaves), "term-ids")

    groups = docs.select("lang", "source").distinct()
    blocks = counts.select("lang", "block", "width").distinct()
    terms = blocks.groupBy("lang").agg(F.sum("width").alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    smoothed = lambda n: n + SMOOTHING * F.col("terms")
    sources = stage(groups.join(totals, ["lang", "source"], "left").fillna(0, ["n"]).join(terms, "lang", "left"), "sources")
    languages = sources.groupBy("lang", "terms").agg(F.sum("n").alias("n"))

    listed = (sources.join(blocks, "lang").join(languages.select("lang", smoothed(F.col("n")).alias("language_smoothed")), "lang")
              .select("lang", "block", "width", "source", smoothed(F.col("n")).alias("smoothed"), "language_smoothed"))
    cells = counts.select("lang", "block", "width", "source", "term", "place", "n")
    priced = (listed.unionByName(cells, allowMissingColumns=True).groupBy("lang", "block")
              .applyInPandas(_priced(top_terms), "lang string, source string, part string, item string, value long"))
    priced = stage(priced, "priced")

    other = sources.select("lang", F.col("source").alias("item"))
    one_way = priced.where("part = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both_ways = one_way.union(one_way.select("lang", "item", "source", "value"))
    pairs = (sources.select("lang", "source").join(other, "lang").where("source != item")
             .join(both_ways, ["lang", "source", "item"], "left").fillna(0, ["value"])
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    best = priced.where("part = 'term'").withColumn("rank", rank).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", rank).unionByName(best)


def _priced(top: int):
    def fn(block: pd.DataFrame) -> pd.DataFrame:
        rows = pd.DataFrame(_price_block(block, top), columns=["source", "part", "item", "value"])
        return rows.assign(lang=block["lang"].iloc[0])[["lang", "source", "part", "item", "value"]]
    return fn

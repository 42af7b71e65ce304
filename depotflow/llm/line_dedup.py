"""Drop lines that many documents share, such as menus and licence lines.

Lines are hashed and counted by document. The hashes of common lines go into
shards of a minimal perfect hash: bit levels that give each hash its own slot in
two compact arrays, one of fingerprints and one of counts. Documents then look
their lines up in those arrays, so neither lines nor texts are shuffled.

The arrays are broadcast in waves of a bounded size. A corpus with more common
lines than fit one wave takes another pass over the documents per wave.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.llm.columns import BLANKS, ascii_lower, let, stage
from depotflow.session import ship_package

#: Hashes per shard on average, and bytes of arrays that are broadcast at a time.
SHARD_KEYS = 1 << 18
WAVE_BYTES = 64 << 20
INDEX = "shard long, n_bits array<long>, bits binary, fingerprints binary, counts binary"


def line_hashes(text: Column) -> Column:
    """A hash per line of the stripped, lower-cased line; null for a blank one."""
    return F.transform(F.split(ascii_lower(text), "\n"), lambda line: let(
        F.btrim(line, F.lit(BLANKS)), lambda key: F.when(key != "", F.xxhash64(key))))


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        x = (keys ^ np.uint64(level * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(29))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Maps n known 64-bit keys to 0..n-1, in about three bits a key.

    At each level the keys hash into a bit array; those alone in their place set
    the bit, the others go to the next level. A key's number is the count of set
    bits before its own.
    """

    def __init__(self, n_bits: list[int], words: np.ndarray):
        self.n_bits, self.words = n_bits, words
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys``: distinct unsigned 64-bit integers."""
        n_bits, words = [], [np.zeros(0, np.uint64)]
        while len(keys):
            size = -(-2 * len(keys) // 64) * 64
            at = _slots(keys, len(n_bits), size)
            alone = np.bincount(at, minlength=size) == 1
            words.append(np.packbits(alone, bitorder="little").view(np.uint64))
            n_bits.append(size)
            keys = keys[~alone[at]]
        return cls(n_bits, np.concatenate(words))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; any number or -1 for a key that was not among the known ones."""
        found, rest, start = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.n_bits):
            at = start + _slots(keys[rest], level, size)
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            below = word[hit] & ((np.uint64(1) << bit[hit]) - np.uint64(1))
            found[rest[hit]] = self.before[at[hit] >> 6] + np.bitwise_count(below)
            rest, start = rest[~hit], start + size
        return found


def _build_shard(rows: pd.DataFrame) -> pd.DataFrame:
    keys = rows["hash"].to_numpy(np.int64).view(np.uint64)
    table = PerfectHash.build(keys)
    at = table.find(keys)
    fingerprints, counts = np.zeros(len(keys), np.uint64), np.zeros(len(keys), np.uint32)
    fingerprints[at] = keys
    counts[at] = np.minimum(rows["n"].to_numpy(), 0xFFFFFFFF)
    return pd.DataFrame({"shard": [rows["shard"].iloc[0]], "n_bits": [table.n_bits],
                         "bits": [table.words.tobytes()], "fingerprints": [fingerprints.tobytes()],
                         "counts": [counts.tobytes()]})


def common_line_index(docs: DataFrame, text: str, min_documents: int) -> tuple[DataFrame, int]:
    """The shards' arrays for lines found in ``min_documents`` documents or more, and how many shards."""
    counts = (docs.select(F.explode(F.array_distinct(line_hashes(F.col(text)))).alias("hash"))
              .where("hash is not null").groupBy("hash").agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") >= min_documents))
    counts = stage(counts, "common-lines")
    shards = -(-counts.count() // SHARD_KEYS)
    if shards:
        counts = counts.withColumn("shard", F.pmod("hash", F.lit(shards)))
        counts = counts.groupBy("shard").applyInPandas(_build_shard, INDEX)
    return counts, shards


def _waves(index: DataFrame, wave_bytes: int) -> Iterator[dict]:
    """Shards by number, in groups of at most ``wave_bytes`` (one shard at least)."""
    wave, size = {}, 0
    for row in index.toLocalIterator():
        own = len(row.bits) + len(row.fingerprints) + len(row.counts)
        if wave and size + own > wave_bytes:
            yield wave
            wave, size = {}, 0
        wave[row.shard], size = row, size + own
    if wave:
        yield wave


def _lookup(wave, shards: int, min_documents: int):
    """An Arrow function from line hashes to whether each line is common."""
    tables: dict = {}

    def table(shard: int):
        if shard not in tables:
            row = wave.value[shard]
            tables[shard] = (PerfectHash(row.n_bits, np.frombuffer(row.bits, np.uint64)),
                             np.frombuffer(row.fingerprints, np.uint64),
                             np.frombuffer(row.counts, np.uint32))
        return tables[shard]

    @F.arrow_udf("array<boolean>")
    def common(hashes: pa.Array) -> pa.Array:
        lengths = hashes.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        flat = hashes.flatten()
        known = flat.is_valid().to_numpy(zero_copy_only=False)
        signed = flat.fill_null(0).to_numpy(zero_copy_only=False)
        out, shard = np.zeros(len(signed), bool), signed % shards
        for s in wave.value:
            rows = np.flatnonzero(known & (shard == s))
            keys = signed[rows].view(np.uint64)
            perfect, fingerprints, counts = table(s)
            at = perfect.find(keys)
            out[rows] = (at >= 0) & (fingerprints[at] == keys) & (counts[at] >= min_documents)
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(out))

    return common


def drop_common_lines(docs: DataFrame, carry: list[str] | None = None, text: str = "text",
                      min_documents: int = 10, wave_bytes: int = WAVE_BYTES) -> DataFrame:
    """Take out every line that ``min_documents`` or more documents hold.

    Lines are compared without the white space around them and with A-Z in lower
    case; blank lines are never dropped. Returns ``document`` (a struct of the
    ``carry`` columns, by default all), ``kept_text``, ``n_lines`` and
    ``n_dropped``. A null or empty text is one blank line, and ``kept_text`` is
    then empty. Each row counts as a document, so rows repeated ten times lose
    all their lines. Two lines with the same 64-bit hash count as equal.
    """
    spark = docs.sparkSession
    ship_package(spark)
    index, shards = common_line_index(docs, text, min_documents)
    carried = F.struct(*[F.col(f"`{c}`") for c in (carry or docs.columns)])
    lines = docs.select(carried.alias("document"),
                        F.coalesce(F.col(text), F.lit("")).alias("whole"),
                        F.array().cast("array<boolean>").alias("common"))
    for n, wave in enumerate(_waves(index, wave_bytes) if shards else ()):
        if n:
            lines = stage(lines, "line-wave")
        found = _lookup(spark.sparkContext.broadcast(wave), shards, min_documents)
        either = F.zip_with("common", "now", lambda a, b: F.coalesce(a, F.lit(False)) | b)
        lines = (lines.withColumn("now", found(line_hashes(F.col("whole"))))
                 .withColumn("common", either).drop("now"))
    kept = F.filter(F.split("whole", "\n"),
                    lambda _, i: ~F.coalesce(F.get("common", i), F.lit(False)))
    return lines.select(
        "document", F.array_join(kept, "\n").alias("kept_text"),
        F.size(F.split("whole", "\n")).cast("long").alias("n_lines"),
        F.size(F.filter("common", lambda x: x)).cast("long").alias("n_dropped"))


def without_common_lines(docs: DataFrame, min_documents: int = 10) -> DataFrame:
    """The documents with their common lines taken out, columns as they came; a null text stays null."""
    cleaned = drop_common_lines(docs, min_documents=min_documents)
    text = F.when(F.col("document.text").isNotNull(), F.col("kept_text"))
    return cleaned.select(*[(text if c == "text" else F.col(f"document.`{c}`")).alias(c)
                            for c in docs.columns])

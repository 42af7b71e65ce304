"""Put documents into shards of equal counts that keep copies of a text together.

Balanced label propagation: documents start spread over all shards. In each step a
document linked to copies elsewhere moves to the shard that holds most of them, as
far as that shard's quota allows. Documents without links then fill up all shards
to the same count.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotflow.llm.columns import attach_facts, stage

SHARDS = 40
#: Rows that are numbered together; larger inputs have more blocks, not larger ones.
BLOCK = 1 << 15


def _numbered(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``number``, from 0 without gaps within ``keys``, in the order of ``spot``.

    Rows are numbered within blocks of consecutive spots; the blocks' counts give
    each block its first number, so no task sorts more than a block.
    """
    rows = rows.withColumn("block", F.floor(F.col("spot") / BLOCK))
    parts = [*keys, "block"]
    inside = F.row_number().over(Window.partitionBy(*parts).orderBy("spot")) - 1
    before = Window.partitionBy(*keys).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    first = rows.groupBy(*parts).agg(F.count(F.lit(1)).alias("n")).select(
        *parts, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    return (rows.withColumn("inside", inside).join(first, parts)
            .withColumn("number", F.col("first") + F.col("inside")).drop("block", "inside", "first"))


def _by_shard(values: dict[int, int], shard: Column) -> Column:
    """A number per shard, as an expression over the shard column."""
    return F.get(F.array(*[F.lit(values[s]).cast("long") for s in sorted(values)]), shard)


def _counts(rows: DataFrame, shards: int) -> dict[int, int]:
    found = {r.shard: r.n for r in rows.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {s: found.get(s, 0) for s in range(shards)}


def let_in(flows: dict[tuple[int, int], int], room: dict[int, int]) -> tuple[dict[int, float], dict[int, int]]:
    """Which share of the rows that want into each shard may enter, and how many that are.

    ``flows`` counts rows by the shard they leave and the one they want. Rows that want to
    leave make room for others; if they must stay, the next step is stricter.
    """
    wanted = {s: sum(n for (_, to), n in flows.items() if to == s) for s in room}
    free = {s: max(0, room[s] + sum(n for (left, _), n in flows.items() if left == s)) for s in room}
    return {s: min(1.0, free[s] / wanted[s]) if wanted[s] else 0.0 for s in room}, free


def propagate_labels(linked: DataFrame, quotas: dict[int, int]) -> DataFrame:
    """Move linked rows towards the shards of their group, within the quotas.

    ``linked`` has ``spot`` (unique), ``group`` and ``shard``. A group gathers in the shard
    that holds most of it; once that moves nobody, in the one with room that does. If more
    rows want into a shard than it has room for, a share of them is let in: whole groups
    where they are small, single rows of a large one. The quotas hold on average; the caller
    levels the rest. Every move adds to the larger part of a group, so moving comes to an end.
    """
    for open_only in (False, True):
        for step in count():
            loads = _counts(linked, len(quotas))
            room = {s: quotas[s] - loads[s] for s in quotas}
            cells = linked.groupBy("group", "shard").agg(F.count(F.lit(1)).alias("n"))
            weight = F.struct("n", F.xxhash64("group", "shard").alias("order"), "shard")
            best = (cells.where(_by_shard(room, F.col("shard")) > 0) if open_only else cells).groupBy("group").agg(
                F.max(weight).alias("best"))
            moves = stage(cells.join(best, "group")
                          .where(F.col("best") > weight).select("group", "shard", "n", F.col("best.shard").alias("to")), "moves")
            flows = {(r.shard, r.to): r.n for r in moves.groupBy("shard", "to").agg(F.sum("n").alias("n")).collect()}
            if not flows:
                break
            share, free = let_in(flows, room)
            small = F.col("n") * 20 <= _by_shard(free, F.col("to"))
            ticket = F.pmod(F.when(small, F.xxhash64("group", F.lit(step))).otherwise(
                F.xxhash64("spot", F.lit(step))), F.lit(1_000_000))
            enters = ticket < _by_shard({s: int(1e6 * share[s]) for s in share}, F.col("to"))
            linked = stage(attach_facts(linked.select("spot", "group", "shard"), moves, ["group", "shard"], "n").select(
                "spot", "group", F.when(enters, F.col("to")).otherwise(F.col("shard")).cast("int").alias("shard"),
                F.coalesce(enters, F.lit(False)).alias("moved")), "labels")
            if linked.where("moved").isEmpty():
                break
    return linked


def shard_documents(docs: DataFrame, shards: int = SHARDS, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Shard and place of every document; shard counts differ by one at most.

    Returns ``doc_id``, ``size`` (bytes of the text plus 16), ``text_crc32``, ``shard``
    and ``slot``, gapless from 0 within a shard. Equal texts are links; a null text
    equals an empty one. Each row is placed, repeated ones too.
    """
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = stage(docs.select(
        F.col(id_column).alias("doc_id"), (F.octet_length(content) + 16).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"), F.xxhash64(content).alias("group"),
        F.monotonically_increasing_id().alias("spot")), "documents")
    total = rows.count()
    quotas = {s: total // shards + (s < total % shards) for s in range(shards)}
    groups = stage(rows.groupBy("group").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "groups")
    start = F.pmod(F.xxhash64("spot"), F.lit(shards)).cast("int")
    linked = stage(attach_facts(rows.select("spot", "group"), groups, "group", "n").where("n is not null")
                   .select("spot", "group", start.alias("shard")), "linked")
    linked = _numbered(propagate_labels(linked, quotas).select("spot", "shard"), ["shard"])
    # what is over a quota gives up its place and fills gaps like an unlinked document
    placed = stage(linked.where(F.col("number") < _by_shard(quotas, F.col("shard"))), "placed")
    taken = _counts(placed, shards)
    ends, gaps = [], 0
    for s in range(shards):
        gaps += quotas[s] - taken[s]
        ends.append(gaps)
    free = _numbered(rows.select("spot").join(placed, "spot", "left_anti"), [])
    shard = F.size(F.filter(F.array(*[F.lit(e).cast("long") for e in ends]), lambda e: e <= F.col("number")))
    first = {s: ends[s] - (quotas[s] - taken[s]) - taken[s] for s in range(shards)}
    filled = free.withColumn("shard", shard).select(
        "spot", "shard", (F.col("number") - _by_shard(first, F.col("shard"))).alias("number"))
    places = placed.select("spot", "shard", "number").union(filled)
    return rows.join(places, "spot").select("doc_id", "size", "text_crc32", "shard",
                                            F.col("number").cast("long").alias("slot"))

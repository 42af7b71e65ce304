"""Run a Python function over many small groups with one Python call per batch.

``applyInPandas`` pays a fixed cost per group, and building a pandas frame per
group costs more again; both dominate when a job has many thousands of small
groups (one per plan, run or vehicle class). Here the rows are hash-partitioned
by the group key and sorted within each partition, so a group's rows are
contiguous; ``mapInPandas`` then streams each partition batch by batch and
calls the function once per complete group with that group's columns as numpy
array slices. Memory holds one Arrow batch plus the one group that straddles a
batch boundary, so it is bounded by the group size, never by the partition.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.session import ship_package

log = logging.getLogger(__name__)

Group = dict  # column name -> numpy array slice of one group


def _starts(cols: Group, keys: list[str], n: int) -> np.ndarray:
    change = np.zeros(n, dtype=bool)
    change[0] = True
    for k in keys:
        a = cols[k]
        change[1:] |= a[1:] != a[:-1]
    return np.flatnonzero(change)


def map_sorted_groups(df: DataFrame, keys: list[str], fn: Callable[[Group], list[tuple]],
                      schema, order: list[str] | tuple = (),
                      on_error: Callable[[Group], list[tuple]] | None = None) -> DataFrame:
    """Apply ``fn`` to each group of rows equal in ``keys``, rows sorted by ``order``.

    ``fn`` gets one group as a dict of numpy arrays and returns a list of row
    tuples in the field order of ``schema``. If it fails for a group, the error is
    logged and ``on_error`` gives that group's rows; without it the job fails.
    """
    ship_package(df.sparkSession)
    names = [f.name for f in schema.fields]

    def emit(rows):
        return pd.DataFrame.from_records(rows, columns=names)

    def rows_of(group: Group) -> list[tuple]:
        try:
            return fn(group)
        except Exception:
            if on_error is None:
                raise
            log.exception("no result for the group %s", [group[k][0] for k in keys])
            return on_error(group)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending: Group | None = None
        for batch in batches:
            if batch.empty:
                continue
            cols = {c: batch[c].to_numpy() for c in batch.columns}
            if pending is not None:
                cols = {c: np.concatenate([pending[c], cols[c]]) for c in cols}
            n = len(next(iter(cols.values())))
            starts = _starts(cols, keys, n)
            rows: list[tuple] = []
            for s, e in zip(starts[:-1], starts[1:]):
                rows.extend(rows_of({c: v[s:e] for c, v in cols.items()}))
            pending = {c: v[starts[-1]:] for c, v in cols.items()}
            if rows:
                yield emit(rows)
        if pending is not None:
            rows = rows_of(pending)
            if rows:
                yield emit(rows)

    # A fixed task count: adaptive execution would merge the small shuffle of
    # group rows into a few tasks and leave most cores idle while Python works.
    spark = df.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                4 * spark.sparkContext.defaultParallelism)
    return (df.repartition(tasks, *keys).sortWithinPartitions(*keys, *order)
            .mapInPandas(run, schema))


def on_first_row(rows: DataFrame, facts: DataFrame, keys: list[str], id_col: str = "client_id") -> DataFrame:
    """Join ``facts``, one row per group, only to the rows that have their group's least ``id_col``.

    For what Python needs once per group, such as a plan's whole fleet: beside every row it would
    outweigh the rows themselves. :func:`map_sorted_groups` with ``order=[id_col]`` has it on the first row.
    """
    first = rows.groupBy(*keys).agg(F.min(id_col).alias(id_col)).join(facts, keys)
    return rows.join(first, [*keys, id_col], "left")


def bounded_chunks(df: DataFrame, keys: list[str], units: list[str], id_col: str,
                   size: int) -> DataFrame:
    """Cut each ``keys`` group into chunks of consecutive units of about ``size`` to 2 * size rows.

    Rows are counted per unit (a coarse position such as an area or a bearing
    bin) with a grouped aggregate; a unit with more than ``size`` rows is split
    by a hash of ``id_col``, so a hot unit becomes several parts. A running sum
    over the parts of each group, in unit order, gives every part its first
    row number, and the chunk is that number divided by ``size``. Only part
    counts are windowed, never the rows themselves, so no task holds a whole
    group. Parts of a split unit are balanced by the hash, so a chunk's size
    bound is statistical, not exact. Adds ``chunk`` (from 0, no gaps) and
    ``chunks`` (per group).
    """
    counts = (df.groupBy(*keys, *units).agg(F.count(F.lit(1)).alias("_c"))
              .select(*keys, *units, F.ceil(F.col("_c") / F.lit(size)).cast("int").alias("_parts")))
    parted = (df.join(counts, keys + units)
              .withColumn("_part", F.pmod(F.xxhash64(id_col), F.col("_parts")).cast("int"))
              .drop("_parts"))
    per = parted.groupBy(*keys, *units, "_part").agg(F.count(F.lit(1)).alias("_n"))
    w = (Window.partitionBy(*keys).orderBy(*units, "_part")
         .rowsBetween(Window.unboundedPreceding, -1))
    per = per.select(*keys, *units, "_part",
                     F.floor(F.coalesce(F.sum("_n").over(w), F.lit(0)) / F.lit(size))
                     .alias("_raw"))
    # a part longer than ``size`` skips chunk numbers; number the chunks densely
    per = per.select(*keys, *units, "_part",
                     (F.dense_rank().over(Window.partitionBy(*keys).orderBy("_raw")) - 1)
                     .cast("int").alias("chunk"))
    chunks = per.groupBy(*keys).agg((F.max("chunk") + 1).cast("int").alias("chunks"))
    return (parted.join(per, keys + units + ["_part"]).join(chunks, keys)
            .drop("_part"))


def lightest_first(df: DataFrame, keys: list[str], weight: str, room: str, id_col: str = "client_id",
                   step: int = 1000) -> DataFrame:
    """The rows of each group that can find a place, where ``room`` says how many places there are.

    Groups with no more rows than places stay whole. Of others, the lightest rows are
    taken until there are as many as places, rounded up to full steps. So what one task
    gets is bounded by a plan's fleet and never grows with the data, and no task sorts
    all rows of a group.
    """
    crowded = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"), F.max(room).alias("_room"))
               .where(F.col("_rows") > F.col("_room")).select(*keys))
    if crowded.isEmpty():
        return df
    weight_class = F.floor(F.log2(F.greatest(F.col(weight), F.lit(0)) + 1) * 8).cast("int")
    chosen = (bounded_chunks(df.join(crowded, keys, "left_semi").withColumn("_class", weight_class), keys, ["_class"],
                             id_col, step).where(F.col("chunk") * step < F.col(room)))
    return df.join(crowded, keys, "left_anti").unionByName(chosen.select(*df.columns))

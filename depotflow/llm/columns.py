"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.session import scratch_path

#: ASCII white space: what separates words, and what is stripped from lines.
BLANKS = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other letter as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    Cuts the lineage so that later steps do not repeat earlier ones; the files
    outlive lost executors.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tasks_for(df: DataFrame) -> int:
    """How many tasks a shuffle before Python work is spread over."""
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")),
               2 * spark.sparkContext.defaultParallelism)


def attach_facts(rows: DataFrame, facts: DataFrame, key: str | list[str], uses: str, most: int = 200_000) -> DataFrame:
    """Left join of one row of ``facts`` per ``key`` to ``rows``, whatever share a key holds.

    ``uses`` says how many rows have the key. Keys with at least one ``most``-th of all
    uses are broadcast: there can be no more than ``most`` of them, however large the
    corpus. The others are shuffled, and none of them is large enough to fill a task.
    """
    total = facts.agg(F.sum(F.col(uses).cast("decimal(38,0)"))).first()[0] or 0
    is_common = F.col(uses).cast("decimal(38,0)") * most >= F.lit(total)
    common = facts.where(is_common).withColumn("_common", F.lit(True))
    met = rows.join(F.broadcast(common), key, "left")
    known = met.where("_common").drop("_common")
    others = met.where("_common IS NULL").select(*rows.columns).join(facts.where(~is_common), key, "left")
    return known.unionByName(others)

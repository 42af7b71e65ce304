"""Road metres for node pairs that the distance service gave none for.

A road is longer than the straight line by a factor that depends on the depot's roads
and on how far apart the two points are. The factors are learned from all stored
matrices, per depot and band of straight-line distance. Where a depot has few pairs in
a band, its factor is drawn towards that of all depots together.

Metres are summed as whole numbers, so the same responses always give the same factors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depotflow.functions.geo import haversine_km
from depotflow.operators.distances import latest_blocks
from depotflow.session import cut_lineage, work_root

#: Distance bands: below 512 m, then each twice as far as the one before, the last without an end.
BANDS = 8
#: A depot's factor in a band weighs as much as the common one once it rests on this many pairs.
COMMON_PAIRS = 1000

_NODES = T.StructType([T.StructField("destinations", T.ArrayType(T.StructType(
    [T.StructField("location", T.ArrayType(T.DoubleType()))])))])
_SUMS = [f"{kind}_{band}" for kind in ("road", "line") for band in range(BANDS)]


def band_of(line_m: Column) -> Column:
    """Number of the distance band, from 0."""
    octave = F.floor(F.log2(F.greatest(line_m, F.lit(1.0)))).cast("int")
    return F.least(F.greatest(octave - 8, F.lit(0)), F.lit(BANDS - 1))


def matrix_blocks(responses: DataFrame) -> DataFrame:
    """The response that counts for each block of a matrix, read from JSON: its rows and all nodes' points."""
    nodes = F.from_json("body", _NODES).getField("destinations")
    return latest_blocks(responses).select(
        "matrix_id", "depot_id", "node_count", "first_source", "received_at", "response_id",
        F.col("_d").alias("rows"),
        F.transform(nodes, lambda n: F.get(n["location"], F.lit(1))).alias("latitudes"),
        F.transform(nodes, lambda n: F.get(n["location"], F.lit(0))).alias("longitudes"))


def node_pairs(blocks: DataFrame, factors: DataFrame | None = None) -> DataFrame:
    """Ordered pairs of different nodes of every matrix, with road metres if known and straight ones.

    ``factors`` adds columns per ``matrix_id``. They are joined before rows become
    pairs, so that pairs themselves are never shuffled.
    """
    newest = F.struct(F.size("latitudes"), "received_at", "response_id")
    matrices = (blocks.groupBy("matrix_id")
                .agg(F.max("node_count").alias("nodes"), F.max("depot_id").alias("depot_id"),
                     F.max_by(F.struct("latitudes", "longitudes"), newest).alias("at"))
                .where("nodes > 1"))
    if factors is not None:
        matrices = matrices.join(factors, "matrix_id")
    last = F.col("nodes") - 1
    sources = matrices.select("matrix_id", F.explode(F.sequence(F.lit(0), last)).alias("src"))
    rows = (blocks.select("matrix_id", "first_source", F.posexplode("rows").alias("place", "metres"))
            .select("matrix_id", (F.col("first_source") + F.col("place")).cast("int").alias("src"), "metres"))
    pairs = (sources.join(rows, ["matrix_id", "src"], "left").join(matrices, "matrix_id")
             .withColumn("dst", F.explode(F.sequence(F.lit(0), last))).where("src <> dst"))
    point = lambda node: (F.get("at.latitudes", node), F.get("at.longitudes", node))
    line = haversine_km(*point(F.col("src")), *point(F.col("dst"))) * 1000.0
    extra = [c for c in factors.columns if c != "matrix_id"] if factors is not None else []
    return pairs.select("matrix_id", "depot_id", "src", "dst",
                        F.get("metres", F.col("dst")).cast("long").alias("road_m"), line.alias("line_m"), *extra)


def observed_metres(pairs: DataFrame) -> DataFrame:
    """Per matrix: road metres, straight millimetres per band, and pairs, where both lengths are known."""
    both = pairs.where("road_m is not null and line_m is not null").withColumn("band", band_of(F.col("line_m")))
    length = {"road": F.col("road_m"), "line": F.round(F.col("line_m") * 1000).cast("long")}
    sums = [F.coalesce(F.sum(F.when(F.col("band") == band, length[kind])), F.lit(0)).alias(f"{kind}_{band}")
            for kind in ("road", "line") for band in range(BANDS)]
    return both.groupBy("matrix_id", "depot_id").agg(F.count(F.lit(1)).alias("pairs"), *sums)


def _total(kind: str, prefix: str = "") -> Column:
    return sum((F.col(f"{prefix}{kind}_{band}") for band in range(1, BANDS)), F.col(f"{prefix}{kind}_0"))


def _factors(depot, road: Column, line: Column, pairs: Column) -> Column:
    """A factor per band. ``depot(name)`` gives a depot's sums; the others are those of all depots."""
    road, line = road.cast("double"), line.cast("double")
    common = road * 1000.0 / F.nullif(line, F.lit(0.0))
    weight = line / F.nullif(pairs, F.lit(0)) * COMMON_PAIRS
    known = (pairs > 0) & (line > 0)
    return F.array(*[F.when(known, (depot(f"road_{b}") * 1000.0 + common * weight) / (depot(f"line_{b}") + weight))
                     .otherwise(F.lit(1.0)) for b in range(BANDS)])


def _sums() -> list[Column]:
    return [F.coalesce(F.sum(c), F.lit(0)).alias(f"all_{c}") for c in ["pairs", *_SUMS]]


def learned_factors(observed: DataFrame) -> DataFrame:
    """``factors`` per depot, and those for any other depot in a row without ``depot_id``."""
    every = observed.agg(*_sums()).first()
    road, line = (F.lit(sum(every[f"all_{kind}_{b}"] for b in range(BANDS))) for kind in ("road", "line"))
    pairs = F.lit(every["all_pairs"])
    depots = observed.groupBy("depot_id").agg(*_sums()).select(
        "depot_id", _factors(lambda name: F.col(f"all_{name}"), road, line, pairs).alias("factors"))
    others = observed.sparkSession.range(1).select(
        F.lit(None).cast("long").alias("depot_id"), _factors(lambda name: F.lit(0), road, line, pairs).alias("factors"))
    return depots.where("depot_id is not null").unionByName(others)


def factors_without_own(observed: DataFrame, matrices: DataFrame) -> DataFrame:
    """``factors`` per matrix, learned from all other matrices; 1 where there are none."""
    every = observed.agg(*_sums()).first()
    own = matrices.select("matrix_id", "depot_id").join(observed.drop("depot_id"), "matrix_id", "left").fillna(0, ["pairs", *_SUMS])
    depots = observed.groupBy("depot_id").agg(*_sums())
    both = own.join(depots, "depot_id", "left").fillna(0, [f"all_{c}" for c in ["pairs", *_SUMS]])
    rest = {kind: F.lit(sum(every[f"all_{kind}_{b}"] for b in range(BANDS))) - _total(kind) for kind in ("road", "line")}
    return both.select("matrix_id", _factors(lambda name: F.col(f"all_{name}") - F.col(name), rest["road"], rest["line"],
                                             F.lit(every["all_pairs"]) - F.col("pairs")).alias("factors"))


def save_factors(factors: DataFrame, learned_at: dt.datetime | None = None) -> str:
    """Add ``factors`` to those kept under the work folder; earlier ones stay. Returns the path."""
    path = f"{work_root(factors.sparkSession).rstrip('/')}/road_factors"
    now = F.lit(learned_at or dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    factors.withColumn("learned_at", now).coalesce(1).write.mode("append").parquet(path)
    return path


def latest_factors(spark: SparkSession, path: str) -> DataFrame:
    """The factors learned last, for :func:`estimated_metres`."""
    kept = spark.read.parquet(path)
    return kept.join(kept.agg(F.max("learned_at").alias("learned_at")), "learned_at").drop("learned_at")


def estimated_metres(pairs: DataFrame, factors: DataFrame, line_m: str = "line_m") -> DataFrame:
    """Add ``estimate_m`` to pairs of any plan with ``depot_id`` and straight metres, without a matrix of their own."""
    elsewhere = factors.where("depot_id is null").select("factors").first()
    default = F.array(*[F.lit(f) for f in elsewhere.factors])
    factor = F.get(F.coalesce("factors", default), band_of(F.col(line_m)))
    return (pairs.join(factors.where("depot_id is not null"), "depot_id", "left")
            .withColumn("estimate_m", F.col(line_m) * factor).drop("factors"))


def estimate_road_distances(responses: DataFrame) -> DataFrame:
    """Road metres estimated for every ordered pair of different nodes of each stored matrix.

    A matrix's own distances never change its estimates, so that they can be held against
    them. The factors learned from all matrices are kept for plans without a matrix.
    """
    blocks = cut_lineage(matrix_blocks(responses))
    observed = cut_lineage(observed_metres(node_pairs(blocks)))
    save_factors(learned_factors(observed))
    matrices = blocks.groupBy("matrix_id").agg(F.max("depot_id").alias("depot_id"))
    pairs = node_pairs(blocks, factors_without_own(observed, matrices))
    estimate = F.col("line_m") * F.get("factors", band_of(F.col("line_m")))
    return pairs.select("matrix_id", "src", "dst", "road_m", "line_m", estimate.alias("estimate_m"))

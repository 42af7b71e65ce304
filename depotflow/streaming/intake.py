"""Streaming jobs over order lines as they arrive.

Order lines land as parquet files in a folder; each job reads them with
Structured Streaming, keeps its progress in a checkpoint under the session's
``spark.checkpoint.dir``, and writes results so that a restart neither loses
nor double-counts lines:

* what later batches need is kept per batch;
* ``foreachBatch`` sinks write each micro-batch to a folder named by its batch
  id with overwrite, so a replayed batch rewrites the same files;
* the file sink used for appended rows has its own exactly-once log.

Readers of a keyed result take, per key, the row of the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depotflow import PLAN, schemas
from depotflow.functions.fixed import floored_weight, nan_to_null
from depotflow.operators import demand, quality
from depotflow.session import scratch_path
from depotflow.sources.tables import Tables, table_path


def read_line_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Order lines from a folder (or glob) of parquet files, as a stream."""
    reader = spark.readStream.schema(schemas.ORDER_LINES)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    df = reader.parquet(source)
    return df.withColumns({c: nan_to_null(c) for c in
                           ["latitude", "longitude", "product_weight", "product_value",
                            "product_quantity"]})


def _latest(df: DataFrame, keys) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return df.withColumn("_rk", F.row_number().over(w)).where("_rk = 1").drop("_rk", "batch_id")


def _batch_writer(path: str):
    def write(df: DataFrame, batch_id: int) -> None:
        (df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}"))
    return write


# ---- intake profile ------------------------------------------------------------

PROFILE_COLUMNS = PLAN + ["lines", "orders", "clients", "on_time_lines", "late_lines",
                          "total_weight", "total_value", "last_created_at"]


def _order_state(lines: DataFrame) -> DataFrame:
    late = quality.late_flag()
    return (lines.groupBy(*PLAN, "order_id", "client_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum(F.when(late, 1).otherwise(0)).alias("late_lines"),
                 F.sum("product_weight").alias("weight"),
                 F.sum("product_value").alias("value"),
                 F.max("created_at").alias("last_created_at")))


def _merged_orders(states: DataFrame) -> DataFrame:
    return states.groupBy(*PLAN, "order_id", "client_id").agg(
        *[F.sum(c).alias(c) for c in ("lines", "late_lines", "weight", "value")],
        F.max("last_created_at").alias("last_created_at"))


def profile_from_orders(orders: DataFrame) -> DataFrame:
    """Plan rows of the intake profile from per-order state rows."""
    return (orders.groupBy(*PLAN)
            .agg(F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("orders"),
                 F.countDistinct("client_id").alias("clients"),
                 (F.sum("lines") - F.sum("late_lines")).alias("on_time_lines"),
                 F.sum("late_lines").alias("late_lines"),
                 F.sum("weight").alias("total_weight"), F.sum("value").alias("total_value"),
                 F.max("last_created_at").alias("last_created_at"))
            .select(*PROFILE_COLUMNS))


def start_intake_profile(spark: SparkSession, source: str, out: str, checkpoint: str,
                         max_files: int | None = None):
    """Start the stream; orders and plan rows go under ``out``, a folder per micro-batch.

    ``out/plans/batch_id=N`` holds the rows of all plans after batch N, with ``state_batch``, the
    batch that last changed their delivery day. ``out/orders/batch_id=N`` holds all orders so far
    of the delivery days that batch N changed. A batch reads the plan rows of the batch before
    it and the orders of the days it touches, never the rest of the history. It writes only its own
    folders, so a batch that runs again after a stop gives the same result.
    """
    orders_path, plans_path = f"{out}/orders", f"{out}/plans"

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        new = _order_state(batch).persist()
        days = new.select("delivery_date").distinct()
        orders, others = new, None
        if batch_id > 0:
            before = session.read.parquet(f"{plans_path}/batch_id={batch_id - 1}")
            others = before.join(days, "delivery_date", "left_anti")
            held = before.join(days, "delivery_date").select("delivery_date", F.col("state_batch").alias("batch_id")).distinct()
            folders = [f"{orders_path}/batch_id={r.batch_id}" for r in held.select("batch_id").distinct().collect()]
            if folders:
                kept = session.read.option("basePath", orders_path).parquet(*folders)
                kept = kept.join(F.broadcast(held), ["delivery_date", "batch_id"], "left_semi")
                orders = _merged_orders(new.unionByName(kept.select(*new.columns)))
        written = f"{orders_path}/batch_id={batch_id}"
        (orders.hint("rebalance", "delivery_date")
         .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("delivery_date").parquet(written))
        plans = profile_from_orders(session.read.schema(new.schema).parquet(written)).withColumn("state_batch", F.lit(batch_id))
        (plans.unionByName(others) if others else plans).write.mode("overwrite").parquet(f"{plans_path}/batch_id={batch_id}")
        new.unpersist()

    return (read_line_stream(spark, source, max_files).writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_intake_profile(spark: SparkSession, out: str) -> DataFrame:
    """Current plan rows: those written by the latest batch."""
    plans = spark.read.parquet(f"{out}/plans")
    return plans.join(plans.agg(F.max("batch_id").alias("batch_id")), "batch_id").select(*PROFILE_COLUMNS)


def stream_intake_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the intake-profile stream over a folder's order lines and return its final rows."""
    base = scratch_path(spark, "intake-profile")
    q = start_intake_profile(spark, table_path(data_dir, "order_lines") + "*", f"{base}/out",
                             f"{base}/checkpoint")
    q.awaitTermination()
    return read_intake_profile(spark, f"{base}/out")


# ---- late lines ----------------------------------------------------------------

def start_late_order_lines(spark: SparkSession, source: str, out: str, checkpoint: str,
                           max_files: int | None = None):
    """Append every late line to a parquet file sink (exactly-once through its log)."""
    late = quality.late_order_lines(read_line_stream(spark, source, max_files))
    return (late.writeStream.format("parquet").outputMode("append").option("path", out)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def late_order_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the late-lines stream over a folder's order lines and return all rows written."""
    base = scratch_path(spark, "late-lines")
    q = start_late_order_lines(spark, table_path(data_dir, "order_lines") + "*", f"{base}/out",
                               f"{base}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{base}/out")


# ---- dedicated alerts ----------------------------------------------------------

CLIENT = PLAN + ["client_id"]
ALERT_COLUMNS = CLIENT + ["first_alert_at", "weight_at_alert", "dedicated_at_end"]

#: What is kept of a client: what arrived for it at each moment, and what that came to by then.
_TIMELINE_SCHEMA = T.StructType([
    T.StructField("delivery_date", T.DateType()),
    T.StructField("depot_id", T.LongType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("restricted", T.IntegerType()),
    T.StructField("alerted", T.BooleanType()),
    T.StructField("is_new", T.BooleanType()),
    T.StructField("client_weight", T.DoubleType()),
    T.StructField("is_dedicated", T.BooleanType()),
    T.StructField("batch_id", T.IntegerType()),
])


def _merged_moments(moments: DataFrame) -> DataFrame:
    return moments.groupBy(*CLIENT, "created_at").agg(
        F.sum(F.col("weight").cast(demand.EXACT_WEIGHT)).cast("double").alias("weight"),
        *[F.max(c).alias(c) for c in ("restricted", "alerted", "is_new")])


def _client_timelines(moments: DataFrame, fleet: DataFrame) -> DataFrame:
    """Per client and moment: its weight up to then and whether that needs a vehicle of its own.

    Also ``alerted``, whether an earlier batch sent an alert for the client, and ``is_new``, whether
    this one brought lines for it. Lines that arrive out of order take their place by created_at.
    """
    client = Window.partitionBy(*CLIENT)
    until_then = client.orderBy("created_at")
    sums = moments.select(
        *CLIENT, "created_at", "weight", F.max("restricted").over(until_then).alias("restricted"),
        *[F.max(c).over(client).alias(c) for c in ("alerted", "is_new")],
        F.sum(F.col("weight").cast(demand.EXACT_WEIGHT)).over(until_then).cast("double").alias("client_weight"))
    return demand.mark_dedicated(sums, fleet)


def _client_alerts(timelines: DataFrame) -> DataFrame:
    """Clients with new lines that need, or once seemed to need, a vehicle of their own."""
    first = F.min(F.when(F.col("is_dedicated"), F.struct("created_at", "client_weight")))
    return (timelines.where("is_new").groupBy(*CLIENT)
            .agg(first.alias("first"), F.max_by("is_dedicated", "created_at").alias("dedicated_at_end"),
                 F.max("alerted").alias("alerted"))
            .where(F.col("alerted") | F.col("first").isNotNull())
            .select(*CLIENT, F.col("first.created_at").alias("first_alert_at"),
                    F.col("first.client_weight").alias("weight_at_alert"), "dedicated_at_end", "alerted"))


def start_dedicated_alerts(spark: SparkSession, source: str, fleet: DataFrame,
                           restricted_areas: DataFrame, out: str, checkpoint: str,
                           max_files: int | None = None):
    """Alert when a client's accumulated floored weight makes it need its own vehicle.

    ``out/alerts`` gets one row per client, when it first needs a vehicle;
    ``out/moments`` gets every correction, for :func:`read_dedicated_alerts`.
    ``out/timelines/batch_id=N`` holds the clients' timelines of the delivery days that batch N
    changed, and ``out/days/batch_id=N`` the batch that last changed each day. A batch reads only
    the days it touches and writes only its own folders, so one that runs again after a
    stop gives the same result.
    """
    timelines_path, days_path = f"{out}/timelines", f"{out}/days"
    lines = demand.flag_restricted(read_line_stream(spark, source, max_files), restricted_areas)
    # a line without a day or a moment has no place on a timeline
    arriving = lines.where(F.col("delivery_date").isNotNull() & F.col("created_at").isNotNull()).select(
        *CLIENT, "created_at", F.coalesce(floored_weight("product_weight"), F.lit(0.0)).alias("weight"), "restricted",
        F.lit(False).alias("alerted"), F.lit(True).alias("is_new"))

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = _merged_moments(batch).persist()
        days = batch.select("delivery_date").distinct().withColumn("state_batch", F.lit(batch_id))
        moments = batch
        if batch_id > 0:
            before = session.read.parquet(f"{days_path}/batch_id={batch_id - 1}")
            held = before.join(days.select("delivery_date"), "delivery_date", "left_semi").withColumnRenamed("state_batch", "batch_id")
            days = days.unionByName(before.join(days, "delivery_date", "left_anti"))
            folders = [f"{timelines_path}/batch_id={r.batch_id}" for r in held.select("batch_id").distinct().collect()]
            if folders:
                kept = (session.read.schema(_TIMELINE_SCHEMA).option("basePath", timelines_path).parquet(*folders)
                        .join(F.broadcast(held), ["delivery_date", "batch_id"], "left_semi"))
                moments = _merged_moments(batch.unionByName(kept.withColumns(
                    {"alerted": F.col("alerted") | F.col("is_dedicated"), "is_new": F.lit(False)}).select(*batch.columns)))
        written = f"{timelines_path}/batch_id={batch_id}"
        (_client_timelines(moments, fleet).hint("rebalance", "delivery_date")
         .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("delivery_date").parquet(written))
        found = _client_alerts(session.read.schema(_TIMELINE_SCHEMA).parquet(written)).persist()
        _batch_writer(f"{out}/alerts")(found.where("not alerted").drop("alerted"), batch_id)
        _batch_writer(f"{out}/moments")(found.drop("alerted"), batch_id)
        _batch_writer(days_path)(days, batch_id)
        found.unpersist()
        batch.unpersist()

    return (arriving.writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_dedicated_alerts(spark: SparkSession, out: str) -> DataFrame:
    """Per client that needed a vehicle of its own at some moment: the first such moment."""
    rows = _latest(spark.read.parquet(f"{out}/moments"), PLAN + ["client_id"])
    return rows.where("first_alert_at is not null").select(*ALERT_COLUMNS)


def stream_dedicated_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dedicated-client alert stream over a folder's order lines."""
    t = Tables(spark, data_dir)
    base = scratch_path(spark, "dedicated-alerts")
    q = start_dedicated_alerts(spark, table_path(data_dir, "order_lines") + "*", t.fleet(),
                               t.restricted_areas(), f"{base}/out", f"{base}/checkpoint")
    q.awaitTermination()
    return read_dedicated_alerts(spark, f"{base}/out")

"""Drivers for the vehicles of every plan, so that they keep meeting clients they know.

Whom a driver knows depends on all earlier days, so the days of one depot and vehicle
class are settled one after another. Depots and classes share no drivers and run side by
side. A task holds one day's runs and who has met whom so far; both are limited by what
the fleet can visit.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow import PLAN
from depotflow.functions.labels import driver_label
from depotflow.operators.fleet import plan_sizes
from depotflow.session import ship_package

_COLUMNS = PLAN + ["vehicle_id", "run_number", "driver_id", "clients", "known_clients"]
_SCHEMA = ("delivery_date date, depot_id long, vehicle_id int, run_number int, driver_id long, clients long, "
           "known_clients long")


def best_matching(known: np.ndarray) -> np.ndarray:
    """A column for each row such that no exchange of two columns, free ones included, raises the sum.

    Starts with the highest values, first rows first. Gives -1 to rows for which no column is left.
    """
    rows, columns = known.shape
    size = max(rows, columns)
    value = np.zeros((size, size), np.int64)
    value[:rows, :columns] = known
    column, free = np.full(size, -1), np.ones(size, bool)
    for at in np.argsort(-value, axis=None, kind="stable"):
        row, to = divmod(int(at), size)
        if column[row] < 0 and free[to]:
            column[row], free[to] = to, False
    while True:
        taken = value[:, column]  # what a row would get from each other row's column
        own = np.diagonal(taken)
        gain = taken + taken.T - own[:, None] - own[None, :]
        a, b = divmod(int(np.argmax(gain)), size)
        if gain[a, b] <= 0:
            break
        column[[a, b]] = column[[b, a]]
    return np.where(column[:rows] < columns, column[:rows], -1)


def _one_day(runs: list, drivers: list[int], known_by: dict[int, set]) -> Iterator[tuple]:
    """The runs of one day with their drivers; afterwards ``known_by`` has each client's drivers of that day too.

    Of the drivers who know none of the day's clients, as many as there are vehicles are looked at: they are all alike.
    """
    vehicles = defaultdict(set)
    for run in runs:
        vehicles[run.vehicle_id].update(run.client_ids)
    known = [Counter(d for c in clients for d in known_by.get(c, ())) for clients in vehicles.values()]
    familiar = set().union(*known)
    strangers = islice((d for d in drivers if d not in familiar), len(vehicles))
    drivers = sorted([*(d for d in drivers if d in familiar), *strangers])
    counts = np.array([[of[d] for d in drivers] for of in known], np.int64)
    chosen = best_matching(counts.reshape(len(vehicles), len(drivers)))
    driver = {v: drivers[c] if c >= 0 else None for v, c in zip(vehicles, chosen)}
    for run in runs:
        who = driver[run.vehicle_id]
        meets = sum(who in known_by.get(c, ()) for c in run.client_ids) if who is not None else 0
        yield (run.delivery_date, run.depot_id, run.vehicle_id, run.run_number, who, len(run.client_ids), meets)
    for vehicle, who in driver.items():
        if who is not None:
            for client in vehicles[vehicle]:
                known_by[client].add(who)


def _day_after_day(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each crew's drivers come first, then its runs by day."""
    rows = (row for batch in batches for row in batch.itertuples(index=False))
    for _, crew in groupby(rows, key=lambda r: (r.depot_id, r.vehicle_class)):
        drivers, known_by, done = [], defaultdict(set), []
        for (is_run, date), day in groupby(crew, key=lambda r: (r.is_run, r.delivery_date)):
            if not is_run:
                drivers += [(int(r.driver_id), date, None if pd.isna(r.last_day) else r.last_day) for r in day]
                continue
            at_work = sorted({d for d, first, last in drivers if first <= date and (last is None or last >= date)})
            done += _one_day(list(day), at_work, known_by)
            if len(done) > 10_000:
                yield _frame(done)
                done = []
        yield _frame(done)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=_COLUMNS).astype({"driver_id": "Int64"})


def roster_drivers(visits: DataFrame, vehicles: DataFrame, drivers: DataFrame) -> DataFrame:
    """One row per run that carries clients, with its driver and how many of its clients that driver knows.

    ``visits`` has a row per client on a run. A driver works for one depot, in one vehicle
    class, from ``first_day`` to ``last_day``, and keeps a vehicle for all its runs of a plan.
    Where drivers run out, the driver's columns are null. ``driver_id`` is unique in ``drivers``.
    """
    ship_package(visits.sparkSession)
    runs = (visits.groupBy(*PLAN, "vehicle_id", "run_number").agg(F.collect_set("client_id").alias("client_ids"))
            .join(vehicles.select(*PLAN, "vehicle_id", "vehicle_class"), PLAN + ["vehicle_id"]))
    tasks = int(visits.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # a driver is one row for all days, not part of every run
    crews = drivers.where("first_day is not null").select(
        "depot_id", "vehicle_class", F.col("first_day").alias("delivery_date"), "last_day", "driver_id",
        F.lit(-1).alias("vehicle_id"), F.lit(0).alias("run_number"), F.lit(False).alias("is_run"))
    rows = crews.unionByName(runs.withColumns({"is_run": F.lit(True), "driver_id": F.lit(-1).cast("long")}), allowMissingColumns=True)
    chosen = (rows.repartition(tasks, "depot_id", "vehicle_class")
              .sortWithinPartitions("depot_id", "vehicle_class", "is_run", "delivery_date", "vehicle_id", "run_number")
              .mapInPandas(_day_after_day, _SCHEMA))
    run_id = F.col("vehicle_id") + F.col("V") * (F.col("run_number") - 1)
    return (chosen.join(plan_sizes(vehicles), PLAN).join(drivers.select("driver_id", "driver_name", "plate"), "driver_id", "left")
            .select(*PLAN, run_id.cast("long").alias("run_id"), "vehicle_id", "run_number", "driver_id", "driver_name",
                    "plate", driver_label(F.trim("driver_name"), "run_number").alias("driver_label"), "clients",
                    "known_clients"))

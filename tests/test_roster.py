"""Drivers for planned runs, on days worked out by hand. All names and plates are made up."""

import datetime as dt
from itertools import permutations

import numpy as np

from depotflow import schemas
from depotflow.plans.roster import best_matching, roster_drivers

DAYS = [dt.date(2024, 5, d) for d in (1, 2, 3)]


def _roster(spark, visits, drivers, vans=2):
    visits = spark.createDataFrame(
        visits, "delivery_date date, depot_id long, vehicle_id int, run_number int, client_id long")
    vehicles = spark.createDataFrame([(d, 1, v, "van") for d in DAYS for v in range(vans)],
                                     "delivery_date date, depot_id long, vehicle_id int, vehicle_class string")
    found = roster_drivers(visits, vehicles, spark.createDataFrame(drivers, schemas.DRIVERS)).collect()
    return {(r.delivery_date.day, r.vehicle_id, r.run_number): r for r in found}


def _driver(key, name="Ada", depot=1, kind="van", first=DAYS[0], last=None):
    return (key, name, depot, kind, f"P {key}", first, last)


def test_drivers_follow_their_clients_to_other_vehicles(spark):
    visits = [(DAYS[0], 1, 0, 1, 10), (DAYS[0], 1, 0, 2, 11), (DAYS[0], 1, 1, 1, 20),
              (DAYS[1], 1, 0, 1, 20), (DAYS[1], 1, 1, 1, 10), (DAYS[1], 1, 1, 2, 11), (DAYS[1], 1, 1, 2, 12)]
    found = _roster(spark, visits, [_driver(7, " Ada "), _driver(8, "BO")])
    first = found[1, 0, 1].driver_id
    assert found[1, 0, 2].driver_id == found[2, 1, 1].driver_id == found[2, 1, 2].driver_id == first
    assert {k: (r.run_id, r.clients, r.known_clients) for k, r in found.items()} == {
        (1, 0, 1): (0, 1, 0), (1, 0, 2): (2, 1, 0), (1, 1, 1): (1, 1, 0),
        (2, 0, 1): (0, 1, 1), (2, 1, 1): (1, 1, 1), (2, 1, 2): (3, 2, 1)}
    ada = next(r for k, r in found.items() if r.driver_id == 7 and k[2] == 1)
    assert (ada.driver_name, ada.plate, ada.driver_label) == (" Ada ", "P 7", "مندوب Ada-1")


def test_only_drivers_at_work_for_the_depot_and_class_drive(spark):
    visits = [(d, 1, v, 1, 10 + v) for d in DAYS for v in (0, 1)]
    found = _roster(spark, visits, [_driver(1, last=DAYS[1]), _driver(2, first=DAYS[2]), _driver(3, depot=2),
                                    _driver(4, kind="truck"), _driver(5, first=DAYS[1], last=DAYS[1])])
    at_work = {d: sorted((found[d, v, 1].driver_id for v in (0, 1)), key=lambda x: x or 0) for d in (1, 2, 3)}
    assert at_work == {1: [None, 1], 2: [1, 5], 3: [None, 2]}
    empty = next(r for r in found.values() if r.driver_id is None)
    assert (empty.driver_name, empty.plate, empty.driver_label, empty.known_clients) == (None, None, None, 0)


def test_no_drivers_and_no_visits(spark):
    assert _roster(spark, [(DAYS[0], 1, 0, 1, 10)], [])[1, 0, 1].driver_id is None
    assert _roster(spark, [], [_driver(1)]) == {}


def test_no_exchange_raises_the_number_of_known_clients():
    random = np.random.default_rng(3)
    for rows, columns in [(1, 1), (3, 5), (5, 3), (4, 4), (2, 0)] * 10:
        known = random.integers(0, 6, (rows, columns))
        chosen = best_matching(known)
        used = [c for c in chosen if c >= 0]
        assert len(used) == len(set(used)) == min(rows, columns)
        value = lambda to: sum(known[r, c] for r, c in enumerate(to) if c >= 0)
        free = [c for c in range(columns) if c not in used]
        for r in range(rows):
            assert all(value([*chosen[:r], c, *chosen[r + 1:]]) <= value(chosen) for c in free)
        for a, b in permutations(range(rows), 2):
            swapped = chosen.copy()
            swapped[[a, b]] = chosen[[b, a]]
            assert value(swapped) <= value(chosen)


def test_drivers_without_work_cost_next_to_nothing(spark):
    visits = [(d, 1, v, 1, 10 + v) for d in DAYS for v in (0, 1)]
    found = _roster(spark, visits, [_driver(k) for k in range(20_000)])
    assert [(k[0], r.driver_id, r.known_clients) for k, r in sorted(found.items())] == [
        (1, 0, 0), (1, 1, 0), (2, 0, 1), (2, 1, 1), (3, 0, 1), (3, 1, 1)]

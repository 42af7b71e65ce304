"""The weight forecast against a plain version, and that it looks at nothing later than its cut."""

import datetime as dt
import random
import statistics

from depotflow.operators.outlook import demand_outlook

START = dt.date(2024, 5, 1)
LINES = "delivery_date date, depot_id long, created_at timestamp_ntz, product_weight double"


def _lines():
    """Made-up lines of 30 days, from nine days before to three days after delivery; some without weight."""
    rng = random.Random(5)
    for day in range(30):
        for _ in range(12):
            date = START + dt.timedelta(day)
            came = dt.datetime.combine(date, dt.time()) - dt.timedelta(hours=rng.randrange(-72, 216))
            yield date, rng.choice([1, 2]), came, rng.choice([None, 1.0, 2.0, 5.0, 40.0])


def _plain(lines, date, depot, ahead):
    def kilograms(day, since, until):
        at = lambda days: dt.datetime.combine(day, dt.time()) + dt.timedelta(days)
        return sum(w or 0 for d, p, c, w in lines if (d, p) == (day, depot) and at(since) <= c < at(until))
    earlier = [START + dt.timedelta(n) for n in range((date - START).days - 7)]
    usual = statistics.median([kilograms(d, -ahead, 2) for d in earlier]) if earlier else 0
    booked = kilograms(date, -100, -ahead)
    return booked, booked + usual, kilograms(date, -100, 100)


def test_matches_a_plain_version(spark):
    lines = list(_lines())
    plans = [(START + dt.timedelta(n), depot) for n in range(30) for depot in (1, 2)]
    fleet = spark.createDataFrame(plans * 2, "delivery_date date, depot_id long")
    found = demand_outlook(spark.createDataFrame(lines, LINES), fleet).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == {
        (*plan, ahead): _plain(lines, *plan, ahead) for plan in plans for ahead in range(1, 7)}
    assert len(found) == len(plans) * 6


def test_later_lines_change_no_forecast(spark):
    lines = list(_lines())
    date, ahead = START + dt.timedelta(20), 3
    cut = dt.datetime.combine(date - dt.timedelta(ahead), dt.time())
    fleet = spark.createDataFrame([(START + dt.timedelta(n), 1) for n in range(30)], "delivery_date date, depot_id long")
    forecast = lambda rows: demand_outlook(spark.createDataFrame(rows, LINES), fleet).where(
        f"delivery_date = '{date}' and days_ahead = {ahead}").first().forecast_kg
    assert forecast(lines) == forecast([r for r in lines if r[2] < cut])

"""Forecasts of a plan's weight from the orders that are in some days before delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow import PLAN

#: Days after the start of the delivery day until a plan's weight counts as final for later forecasts.
SETTLED_DAYS = 2
#: Days of earlier plans that a forecast learns from.
HISTORY_DAYS = 120


def demand_outlook(lines: DataFrame, fleet: DataFrame, days: int = 6, history: int = HISTORY_DAYS) -> DataFrame:
    """Per plan of ``fleet`` and ``days_ahead``: kilograms booked, forecast and final.

    A forecast is what is booked at the cut, the start of the day ``days_ahead`` before delivery,
    plus what usually still came after that: the median over the depot's plans of the ``history``
    days before. Only plans whose lines were all in before the earliest cut are learnt from, and of those
    only lines of before that moment, so later lines never change a forecast. Without earlier
    plans the forecast is what is booked.
    """
    kg = F.coalesce(F.sum("product_weight"), F.lit(0.0))
    came = F.greatest(F.lit(-SETTLED_DAYS), F.least(F.lit(days + 1), F.datediff("delivery_date", F.to_date("created_at"))))
    daily = lines.groupBy(*PLAN, came.alias("came")).agg(kg.alias("kg"))
    ahead = F.explode(F.sequence(F.lit(1), F.lit(days))).alias("days_ahead")
    sum_of = lambda which: F.coalesce(F.sum(F.when(which, F.col("kg"))), F.lit(0.0))
    # a line of the day before the cut came days_ahead + 1 days before delivery
    booked = F.col("came") > F.col("days_ahead")
    plans = (fleet.select(*PLAN).distinct().select(*PLAN, ahead).join(daily, PLAN, "left")
             .groupBy(*PLAN, "days_ahead")
             .agg(sum_of(booked).alias("booked_kg"), sum_of(~booked & (F.col("came") > -SETTLED_DAYS)).alias("later_kg"),
                  sum_of(F.lit(True)).alias("final_kg")))
    gap = days + SETTLED_DAYS
    before = (Window.partitionBy("depot_id", "days_ahead").orderBy(F.datediff("delivery_date", F.lit("1970-01-01")))
              .rangeBetween(-gap - history, -gap))
    usual = F.coalesce(F.percentile("later_kg", F.lit(0.5)).over(before), F.lit(0.0))
    return plans.select(*PLAN, "days_ahead", "booked_kg", (F.col("booked_kg") + usual).alias("forecast_kg"), "final_kg")

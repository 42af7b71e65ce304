"""The planning jobs agree with each other on the same tables."""

from pyspark.sql import functions as F

from depotflow import PLAN, jobs


def test_planned_clients_and_vehicles_agree(spark, sf001):
    cost = jobs.planned_route_cost(spark, sf001).agg(
        F.sum("routable_clients").alias("routable"), F.sum("routed_clients").alias("routed"), F.sum("vehicles_used").alias("used")).first()
    use = jobs.vehicle_utilisation(spark, sf001).agg(F.sum("clients").alias("routed"), F.sum("vehicles_used").alias("used")).first()
    assert (cost.routed, cost.used) == (use.routed, use.used)
    left = jobs.unassigned_lines(spark, sf001).where("reason != 'null_key'").select(*PLAN, "client_id").distinct().count()
    assert cost.routable == cost.routed + left == jobs.client_stops(spark, sf001).count()

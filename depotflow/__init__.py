"""Delivery planning and analytics on Spark.

From order lines, areas, products, depots and the daily fleet, the library
repairs delivery coordinates, rolls up demand, sets aside clients that need a
vehicle of their own, builds distance tables, packs and routes the rest of each
plan under the fleet's rules, audits and costs plans, and writes run sheets,
order manifests and route geometry. A plan is one (delivery_date, depot_id);
every job handles all plans of its input in one Spark job.
"""

PLAN = ["delivery_date", "depot_id"]

"""Groups for Python: a hot unit is split into chunks in order, and what a group shares comes once."""

from pyspark.sql import functions as F

from depotflow.plans.grouped import bounded_chunks, on_first_row


def test_hot_unit_is_split_and_order_kept(spark):
    # one plan: area 1 holds most clients (a hot key), areas 2 and 3 a few; a second plan is small
    rows = [(1, 1, c) for c in range(1000)] + [(1, 2, 5000 + c) for c in range(30)]
    rows += [(1, 3, 6000 + c) for c in range(5)] + [(2, 1, c) for c in range(7)]
    df = spark.createDataFrame(rows, "plan long, area long, client_id long")
    out = bounded_chunks(df, ["plan"], ["area"], "client_id", 100).cache()
    assert out.count() == len(rows)
    assert out.select("client_id", "plan").distinct().count() == len(rows)
    sizes = out.groupBy("plan", "chunk").count().collect()
    assert max(r["count"] for r in sizes) < 200
    per_plan = {r["plan"]: r for r in out.groupBy("plan").agg(
        F.max("chunk").alias("top"), F.max("chunks").alias("chunks")).collect()}
    assert per_plan[1]["chunks"] == per_plan[1]["top"] + 1 >= 6
    assert per_plan[2]["chunks"] == 1
    spans = {r["area"]: (r["lo"], r["hi"]) for r in out.where("plan = 1").groupBy("area").agg(
        F.min("chunk").alias("lo"), F.max("chunk").alias("hi")).collect()}
    assert spans[1][1] <= spans[2][0] and spans[2][1] <= spans[3][0]
    # chunk numbers have no gaps
    used = sorted(r["chunk"] for r in out.where("plan = 1").select("chunk").distinct().collect())
    assert used == list(range(per_plan[1]["chunks"]))


def test_what_a_group_shares_is_on_its_first_row_only(spark):
    rows = spark.createDataFrame([(1, 7), (1, 3), (1, 9), (2, 5)], "plan long, client_id long")
    fleets = spark.createDataFrame([(1, ["van", "truck"]), (3, ["van"])], "plan long, fleet array<string>")
    got = on_first_row(rows, fleets, ["plan"]).orderBy("plan", "client_id").collect()
    assert [(r.client_id, r.fleet) for r in got] == [(3, ["van", "truck"]), (7, None), (9, None), (5, None)]

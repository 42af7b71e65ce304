import pytest
from pyspark.sql import functions as F

from depotflow.functions.geo import haversine_km


def test_distances_of_missing_equal_and_opposite_points(spark):
    rows = [(1.0, 2.0, 1.0, 2.0), (0.0, 0.0, 0.0, 180.0), (None, 0.0, 0.0, 0.0), (0.0, 0.0, 0.0, None)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    same, opposite, *missing = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    assert same == 0 and opposite == pytest.approx(20015.087, abs=0.001) and missing == [None, None]


def test_a_distance_works_out_its_angles_once(spark):
    assert str(haversine_km(*map(F.col, "abcd"))).lower().count("cos(") == 2

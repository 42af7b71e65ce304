"""Fixed schemas of the input tables.

Every reader casts to these types, so a source that stores ids as int or
numbers as strings still yields the same plan.
"""

from __future__ import annotations

from pyspark.sql import types as T

ORDER_LINES = T.StructType([
    T.StructField("delivery_date", T.DateType()),
    T.StructField("depot_id", T.LongType()),
    T.StructField("region_id", T.LongType()),
    T.StructField("region_name", T.StringType()),
    T.StructField("sub_region_id", T.LongType()),
    T.StructField("sub_region_name", T.StringType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("order_number", T.StringType()),
    T.StructField("trip_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("product_quantity", T.DoubleType()),
    T.StructField("product_weight", T.DoubleType()),
    T.StructField("product_value", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("order_coordinates", T.StringType()),
    T.StructField("location_matched", T.IntegerType()),
    T.StructField("is_belong", T.IntegerType()),
    T.StructField("delivery_period", T.IntegerType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

SUB_REGIONS = T.StructType([
    T.StructField("sub_region_id", T.LongType()),
    T.StructField("subregion_latitude", T.DoubleType()),
    T.StructField("subregion_longitude", T.DoubleType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_number", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("case_content_description", T.StringType()),
    T.StructField("unit_weight_kg", T.DoubleType()),
    T.StructField("list_price", T.DoubleType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

DEPOTS = T.StructType([
    T.StructField("depot_id", T.LongType()),
    T.StructField("depot_name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

FLEET = T.StructType([
    T.StructField("delivery_date", T.DateType()),
    T.StructField("depot_id", T.LongType()),
    T.StructField("vehicle_class", T.StringType()),
    T.StructField("class_order", T.IntegerType()),
    T.StructField("vehicle_count", T.IntegerType()),
    T.StructField("max_runs", T.IntegerType()),
    T.StructField("max_weight", T.DoubleType()),
    T.StructField("max_orders", T.IntegerType()),
    T.StructField("slot_cost", T.DoubleType()),
    T.StructField("min_value", T.DoubleType()),
    T.StructField("fixed_cost", T.DoubleType()),
    T.StructField("restricted_ok", T.BooleanType()),
])

RESTRICTED_AREAS = T.StructType([
    T.StructField("sub_region_id", T.LongType()),
    T.StructField("reason", T.StringType()),
])

MATRIX_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("matrix_id", T.LongType()),
    T.StructField("delivery_date", T.DateType()),
    T.StructField("depot_id", T.LongType()),
    T.StructField("first_source", T.IntegerType()),
    T.StructField("node_count", T.IntegerType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

DRIVERS = T.StructType([
    T.StructField("driver_id", T.LongType()),
    T.StructField("driver_name", T.StringType()),
    T.StructField("depot_id", T.LongType()),
    T.StructField("vehicle_class", T.StringType()),
    T.StructField("plate", T.StringType()),
    T.StructField("first_day", T.DateType()),
    T.StructField("last_day", T.DateType()),
])

CLIENT_HOURS = T.StructType([
    T.StructField("client_id", T.LongType()),
    T.StructField("opens_minute", T.IntegerType()),
    T.StructField("closes_minute", T.IntegerType()),
    T.StructField("service_minutes", T.IntegerType()),
])

PLAN_KEY = ["delivery_date", "depot_id"]

TABLE_SCHEMAS = {
    "order_lines": ORDER_LINES,
    "sub_regions": SUB_REGIONS,
    "products": PRODUCTS,
    "depots": DEPOTS,
    "fleet": FLEET,
    "restricted_areas": RESTRICTED_AREAS,
    "matrix_responses": MATRIX_RESPONSES,
    "drivers": DRIVERS,
    "client_hours": CLIENT_HOURS,
}

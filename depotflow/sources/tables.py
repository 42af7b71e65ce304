"""Readers for the planner's input tables.

Each reader selects only the columns it names and casts them to the fixed
schema, so Catalyst prunes the scan and pushes filters to the files. Doubles
that are NaN in the source are read as null wherever NaN means "unknown".
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow import schemas
from depotflow.functions.fixed import nan_to_null

PRODUCT_COLUMNS = ["product_id", "product_number", "product_name", "category", "brand",
                   "case_content_description"]

ORDER_LINE_NAN_COLUMNS = ["latitude", "longitude", "product_weight", "product_quantity",
                          "product_value"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_typed(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a parquet table and cast every column to ``schema``."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _null_nan(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.withColumns({c: nan_to_null(c) for c in columns})


def read_order_lines(spark: SparkSession, path: str, dates=None, regions=None,
                     nan_columns: Iterable[str] = ORDER_LINE_NAN_COLUMNS) -> DataFrame:
    """Order lines, optionally limited to some delivery dates and regions.

    ``dates`` and ``regions`` become ``isin`` filters that reach the scan.
    """
    df = read_typed(spark, path, schemas.ORDER_LINES)
    if dates is not None:
        df = df.where(F.col("delivery_date").isin([F.lit(d).cast("date") for d in dates]))
    if regions is not None:
        df = df.where(F.col("region_id").isin(list(regions)))
    return _null_nan(df, nan_columns)


def read_sub_regions(spark: SparkSession, path: str) -> DataFrame:
    """Area coordinate lookup; NaN is null, 0 is kept for the repair to judge."""
    df = read_typed(spark, path, schemas.SUB_REGIONS)
    return _null_nan(df, ["subregion_latitude", "subregion_longitude"])


def read_products(spark: SparkSession, path: str) -> DataFrame:
    """The six catalogue columns that plan lines and run sheets print, as stored."""
    return read_typed(spark, path, schemas.PRODUCTS).select(*PRODUCT_COLUMNS)


def read_product_status(spark: SparkSession, path: str) -> DataFrame:
    return read_typed(spark, path, schemas.PRODUCTS).select("product_id", "is_active")


def read_depots(spark: SparkSession, path: str) -> DataFrame:
    return read_typed(spark, path, schemas.DEPOTS)


def read_fleet(spark: SparkSession, path: str) -> DataFrame:
    """Fleet per plan and class; copies of a (date, depot, class) row collapse."""
    return (read_typed(spark, path, schemas.FLEET)
            .dropDuplicates(["delivery_date", "depot_id", "vehicle_class"]))


def read_restricted_areas(spark: SparkSession, path: str) -> DataFrame:
    return read_typed(spark, path, schemas.RESTRICTED_AREAS)


def read_matrix_responses(spark: SparkSession, path: str) -> DataFrame:
    return read_typed(spark, path, schemas.MATRIX_RESPONSES)


def read_drivers(spark: SparkSession, path: str) -> DataFrame:
    return read_typed(spark, path, schemas.DRIVERS)


def read_client_hours(spark: SparkSession, path: str) -> DataFrame:
    return read_typed(spark, path, schemas.CLIENT_HOURS)


class Tables:
    """The input tables of one data folder, read lazily by name."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    def order_lines(self, dates=None, regions=None) -> DataFrame:
        return read_order_lines(self.spark, self.path("order_lines"), dates, regions)

    def raw_order_lines(self) -> DataFrame:
        """Order lines cast to schema with NaN left as NaN."""
        return read_typed(self.spark, self.path("order_lines"), schemas.ORDER_LINES)

    def sub_regions(self) -> DataFrame:
        return read_sub_regions(self.spark, self.path("sub_regions"))

    def products(self) -> DataFrame:
        return read_products(self.spark, self.path("products"))

    def product_status(self) -> DataFrame:
        return read_product_status(self.spark, self.path("products"))

    def depots(self) -> DataFrame:
        return read_depots(self.spark, self.path("depots"))

    def fleet(self) -> DataFrame:
        return read_fleet(self.spark, self.path("fleet"))

    def client_hours(self) -> DataFrame:
        return read_client_hours(self.spark, self.path("client_hours"))

    def drivers(self) -> DataFrame:
        return read_drivers(self.spark, self.path("drivers"))

    def restricted_areas(self) -> DataFrame:
        return read_restricted_areas(self.spark, self.path("restricted_areas"))

    def matrix_responses(self) -> DataFrame:
        return read_matrix_responses(self.spark, self.path("matrix_responses"))

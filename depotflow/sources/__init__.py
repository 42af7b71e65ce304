"""Readers and writers of the planner's tables."""

from depotflow.sources.tables import (PRODUCT_COLUMNS, Tables, read_depots, read_fleet,
                                      read_matrix_responses, read_order_lines, read_products,
                                      read_restricted_areas, read_sub_regions, read_typed,
                                      table_path)

__all__ = ["PRODUCT_COLUMNS", "Tables", "read_depots", "read_fleet", "read_matrix_responses",
           "read_order_lines", "read_products", "read_restricted_areas", "read_sub_regions",
           "read_typed", "table_path"]

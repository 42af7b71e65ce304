"""Reference SQL (DuckDB dialect) stating what some jobs return.

The tests run these over the same parquet tables, registered as views under
their table names, and compare with the Spark jobs. They restate the rules
plainly and are not used by the jobs themselves.
"""

# Order lines with NaN read as null and the location text parsed (repair step 1).
_LINES = r"""
lines AS (
  SELECT * REPLACE (
      CASE WHEN lower(CAST(latitude AS VARCHAR)) LIKE '%nan' THEN NULL ELSE latitude END AS latitude,
      CASE WHEN lower(CAST(longitude AS VARCHAR)) LIKE '%nan' THEN NULL ELSE longitude END AS longitude,
      CASE WHEN lower(CAST(product_weight AS VARCHAR)) LIKE '%nan' THEN NULL ELSE product_weight END AS product_weight,
      CASE WHEN lower(CAST(product_value AS VARCHAR)) LIKE '%nan' THEN NULL ELSE product_value END AS product_value,
      CASE WHEN lower(CAST(product_quantity AS VARCHAR)) LIKE '%nan' THEN NULL ELSE product_quantity END AS product_quantity)
  FROM order_lines
),
parsed AS (
  SELECT *,
    list_transform(string_split(order_coordinates, ','),
                   lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS parts
  FROM lines
),
parsed2 AS (
  SELECT *,
    order_coordinates IS NOT NULL
      AND list_bool_and(list_transform(parts, lambda x: regexp_full_match(
            x, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')))
      AND len(parts) <= 2 AS usable
  FROM parsed
),
step1 AS (
  SELECT *,
    CASE WHEN usable THEN CAST(parts[1] AS DOUBLE) ELSE 0.0 END AS p_lat,
    CASE WHEN usable AND len(parts) >= 2 THEN CAST(parts[2] AS DOUBLE) END AS p_lon
  FROM parsed2
)"""

# Repair steps 2-7 on top of _LINES.
_REPAIRED = _LINES + r""",
step2 AS (
  SELECT s.* REPLACE (
      CASE WHEN s.latitude IS NULL OR s.longitude IS NULL
                OR coalesce(s.p_lat = 0 OR s.p_lon = 0, false) THEN 0 ELSE s.is_belong END
        AS is_belong,
      CASE WHEN coalesce(s.p_lat = 0 OR s.p_lon = 0, false) THEN 0 ELSE s.location_matched END
        AS location_matched),
    coalesce(CASE WHEN lower(CAST(r.subregion_latitude AS VARCHAR)) LIKE '%nan' THEN NULL ELSE r.subregion_latitude END,
             s.latitude) AS a_lat,
    coalesce(CASE WHEN lower(CAST(r.subregion_longitude AS VARCHAR)) LIKE '%nan' THEN NULL ELSE r.subregion_longitude END,
             s.longitude) AS a_lon,
    d.latitude AS d_lat, d.longitude AS d_lon
  FROM step1 s
  LEFT JOIN sub_regions r USING (sub_region_id)
  LEFT JOIN depots d USING (depot_id)
),
step4 AS (
  SELECT *,
    coalesce(location_matched = 0 AND is_belong = 0, false) AS snapped
  FROM step2
),
step5 AS (
  SELECT *,
    coalesce(CASE WHEN snapped THEN a_lat ELSE p_lat END, p_lat) AS o_lat,
    coalesce(CASE WHEN snapped THEN a_lon ELSE p_lon END, p_lon) AS o_lon
  FROM step4
),
step6 AS (
  SELECT * REPLACE (coalesce(a_lat, o_lat) AS a_lat, coalesce(a_lon, o_lon) AS a_lon)
  FROM step5
),
repaired AS (
  SELECT *,
    CASE WHEN o_lat IS NULL OR o_lat = 0 THEN d_lat ELSE o_lat END AS order_latitude,
    CASE WHEN o_lon IS NULL OR o_lon = 0 THEN d_lon ELSE o_lon END AS order_longitude,
    CASE WHEN a_lat IS NULL OR a_lat = 0 THEN d_lat ELSE a_lat END AS area_latitude,
    CASE WHEN a_lon IS NULL OR a_lon = 0 THEN d_lon ELSE a_lon END AS area_longitude,
    CASE WHEN delivery_period = 2 THEN 1 ELSE 0 END AS second_leg
  FROM step6
)"""

_ORDERS = r""",
orders AS (
  SELECT delivery_date, depot_id, order_id, min(client_id) AS client_id,
    min(region_id) AS region_id, min(sub_region_id) AS sub_region_id,
    coalesce(sum(CASE WHEN product_weight = 0 THEN 0.1::DOUBLE ELSE product_weight END), 0.0)
      AS order_weight,
    coalesce(sum(product_value), 0.0) AS order_value,
    max(CASE WHEN delivery_period = 2 THEN 1 ELSE 0 END) AS second_leg,
    max(CASE WHEN sub_region_id IN (SELECT sub_region_id FROM restricted_areas) THEN 1 ELSE 0 END)
      AS restricted,
    count(*) AS line_count
  FROM lines GROUP BY ALL
),
limits AS (
  SELECT delivery_date, depot_id,
    max(CASE WHEN vehicle_class = 'van' THEN max_weight END) AS van_limit,
    max(CASE WHEN vehicle_class = 'tricycle' THEN max_weight END) AS tri_limit
  FROM fleet GROUP BY ALL
),
clients AS (
  SELECT o.delivery_date, o.depot_id, o.client_id, sum(order_weight) AS client_weight,
    sum(order_value) AS client_value, max(restricted) AS restricted, count(*) AS orders,
    coalesce(sum(order_weight) > any_value(van_limit)
      OR (max(restricted) = 1 AND sum(order_weight) > any_value(tri_limit)
          AND sum(order_weight) < any_value(van_limit)), false) AS is_dedicated
  FROM orders o LEFT JOIN limits l USING (delivery_date, depot_id)
  GROUP BY ALL
)"""



def hav_km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Haversine km (radius 6,371) as an inline SQL expression."""
    return (f"(2 * 6371.0 * asin(sqrt(least(1.0, greatest(0.0, "
            f"pow(sin(radians(({lat2}) - ({lat1})) / 2), 2) + cos(radians({lat1})) "
            f"* cos(radians({lat2})) * pow(sin(radians(({lon2}) - ({lon1})) / 2), 2))))))")


MACROS_SQL = "SELECT 1"

REPAIR_COORDINATES_SQL = "WITH " + _REPAIRED + r"""
SELECT delivery_date, depot_id, client_id, order_id, product_id, sub_region_id,
  order_latitude, order_longitude, area_latitude, area_longitude,
  location_matched, is_belong, second_leg
FROM repaired"""

ROLL_UP_ORDERS_SQL = "WITH " + _LINES + _ORDERS + r"""
SELECT delivery_date, depot_id, order_id, client_id, region_id, sub_region_id,
  order_weight, order_value, second_leg, restricted, line_count FROM orders"""

CLIENT_WEIGHTS_SQL = "WITH " + _LINES + _ORDERS + r"""
SELECT delivery_date, depot_id, client_id, client_weight, client_value, restricted, orders
FROM clients"""

DEDICATED_CLIENT_SLICE_SQL = "WITH " + _REPAIRED + _ORDERS + r""",
pts AS (
  SELECT delivery_date, depot_id, client_id, max(order_latitude) AS lat,
    max(order_longitude) AS lon
  FROM repaired GROUP BY ALL
)
SELECT c.delivery_date, c.depot_id, c.client_id, c.client_weight, c.restricted,
  c.orders AS order_count, p.lat AS client_latitude, p.lon AS client_longitude,
  """ + hav_km("d.latitude", "d.longitude", "p.lat", "p.lon") + r""" AS depot_km
FROM clients c
JOIN pts p USING (delivery_date, depot_id, client_id)
JOIN depots d USING (depot_id)
WHERE c.is_dedicated"""

CLIENT_STOPS_SQL = "WITH " + _REPAIRED + _ORDERS + r""",
per_pair AS (
  SELECT delivery_date, depot_id, client_id, region_id, sub_region_id,
    min(sub_region_name) AS area_name, min(region_name) AS region_name
  FROM repaired GROUP BY ALL
),
firsts AS (
  SELECT * FROM per_pair
  QUALIFY row_number() OVER (PARTITION BY delivery_date, depot_id, client_id
                             ORDER BY region_id, sub_region_id) = 1
),
agg AS (
  SELECT delivery_date, depot_id, client_id,
    trunc(coalesce(sum(product_weight::DECIMAL(30,9)), 0) * 1000)::BIGINT AS demand_g,
    trunc(coalesce(sum(product_value::DECIMAL(30,6)), 0))::BIGINT AS value_total,
    max(second_leg) AS second_leg,
    max(CASE WHEN sub_region_id IN (SELECT sub_region_id FROM restricted_areas) THEN 1 ELSE 0 END)
      AS restricted,
    max(order_latitude) AS stop_latitude, max(order_longitude) AS stop_longitude
  FROM repaired GROUP BY ALL
)
SELECT a.delivery_date, a.depot_id, a.client_id, demand_g, value_total, a.second_leg,
  a.restricted, f.region_id, f.sub_region_id, f.region_name, f.area_name,
  stop_latitude, stop_longitude, 1 AS stop_count
FROM agg a JOIN firsts f USING (delivery_date, depot_id, client_id)
JOIN clients c USING (delivery_date, depot_id, client_id)
WHERE NOT c.is_dedicated"""

# Fleet rows repeated for one (date, depot, class) are copies; keep one.
_FLEET = r"""
f AS (SELECT DISTINCT ON (delivery_date, depot_id, vehicle_class) * FROM fleet)"""

FLEET_SLOTS_SQL = "WITH " + _FLEET + r""",
v AS (SELECT *, unnest(range(vehicle_count)) AS vehicle_index FROM f WHERE vehicle_count > 0),
s AS (SELECT *, unnest(range(1, max_runs + 1)) AS run FROM v WHERE max_runs > 0)
SELECT delivery_date, depot_id,
       CAST(row_number() OVER (PARTITION BY delivery_date, depot_id
                               ORDER BY class_order, vehicle_class, vehicle_index, run) - 1
            AS INTEGER) AS slot_id,
       vehicle_class, CAST(vehicle_index AS INTEGER) AS vehicle_index, CAST(run AS INTEGER) AS run,
       max_weight, max_orders, slot_cost, min_value, restricted_ok
FROM s
"""

FLEET_VEHICLES_SQL = "WITH " + _FLEET + r""",
v AS (SELECT *, unnest(range(vehicle_count)) AS vehicle_index FROM f WHERE vehicle_count > 0)
SELECT delivery_date, depot_id,
       CAST(row_number() OVER (PARTITION BY delivery_date, depot_id
                               ORDER BY class_order, vehicle_class, vehicle_index) - 1
            AS INTEGER) AS vehicle_id,
       vehicle_class, max_runs, max_weight, max_orders, fixed_cost, restricted_ok
FROM v
"""

# Identical lines: every column equal, nulls equal to nulls and NaN to NaN.
DUPLICATE_LINES_SQL = r"""
SELECT delivery_date, depot_id, order_id, product_id, product_quantity, product_weight,
       product_value, created_at, count(*) AS copies
FROM order_lines
GROUP BY delivery_date, depot_id, region_id, region_name, sub_region_id, sub_region_name,
         client_id, order_id, order_number, trip_id, product_id, product_quantity,
         product_weight, product_value, latitude, longitude, order_coordinates,
         location_matched, is_belong, delivery_period, created_at
HAVING count(*) >= 2
"""

DEPOT_PRODUCT_TOTALS_SQL = r"""
WITH l AS (
  SELECT delivery_date, depot_id, product_id, order_id,
         CASE WHEN lower(CAST(product_quantity AS VARCHAR)) LIKE '%nan' THEN NULL ELSE product_quantity END AS q,
         CASE WHEN lower(CAST(product_weight AS VARCHAR)) LIKE '%nan' THEN NULL ELSE product_weight END AS w,
         CASE WHEN lower(CAST(product_value AS VARCHAR)) LIKE '%nan' THEN NULL ELSE product_value END AS v
  FROM order_lines)
SELECT l.delivery_date, l.depot_id, l.product_id, p.product_name, p.case_content_description,
       sum(l.q) AS quantity, sum(l.w) AS weight, sum(l.v) AS value,
       count(*) AS lines, count(DISTINCT l.order_id) AS orders
FROM l LEFT JOIN products p ON l.product_id = p.product_id
GROUP BY l.delivery_date, l.depot_id, l.product_id, p.product_name, p.case_content_description
"""

_AREA_POINTS = r""",
area_points AS (
  SELECT delivery_date, depot_id, sub_region_id, min(region_id) AS region_id,
         max(area_latitude) AS area_latitude, max(area_longitude) AS area_longitude
  FROM repaired GROUP BY delivery_date, depot_id, sub_region_id
)"""

AREA_POINTS_SQL = "WITH " + _REPAIRED + _AREA_POINTS + r"""
SELECT delivery_date, depot_id, sub_region_id, region_id, area_latitude, area_longitude
FROM area_points"""

AREA_DISTANCES_SQL = "WITH " + _REPAIRED + _AREA_POINTS + r""",
pairs AS (
  SELECT a.delivery_date, a.depot_id, a.sub_region_id AS area_a, b.sub_region_id AS area_b,
         """ + hav_km("a.area_latitude", "a.area_longitude", "b.area_latitude",
                      "b.area_longitude") + r""" AS km
  FROM area_points a JOIN area_points b USING (delivery_date, depot_id)
)
SELECT delivery_date, depot_id, area_a, area_b, km,
       CAST(round_even(km * 1000, 0) AS BIGINT) AS distance_fixed
FROM pairs"""

UNKNOWN_PRODUCT_LINES_SQL = "WITH " + _LINES + r""",
tagged AS (
  SELECT l.*, CASE WHEN l.product_id IS NULL THEN 'null_product'
                   WHEN p.product_id IS NULL THEN 'unknown_product'
                   WHEN NOT p.is_active THEN 'inactive_product' END AS reason
  FROM lines l LEFT JOIN products p ON l.product_id = p.product_id
)
SELECT delivery_date, depot_id, reason, count(*) AS lines, count(DISTINCT order_id) AS orders,
       sum(product_weight) AS weight, sum(product_value) AS value
FROM tagged WHERE reason IS NOT NULL
GROUP BY delivery_date, depot_id, reason"""

# Intake counts: the coordinate text read as in repair step 1, location flags as after step 2.
INTAKE_PROFILE_SQL = "WITH " + _REPAIRED + r"""
SELECT delivery_date, depot_id, count(*) AS lines, count(DISTINCT order_id) AS orders,
       count(DISTINCT client_id) AS clients,
       count(*) FILTER (WHERE product_id IS NULL) AS null_products,
       count(*) FILTER (WHERE product_weight = 0) AS zero_weight_lines,
       count(*) FILTER (WHERE coalesce(p_lat = 0 OR p_lon = 0, false)) AS zero_coordinate_lines,
       count(DISTINCT client_id) FILTER (WHERE location_matched = 0) AS unmatched_clients,
       sum(product_weight) AS total_weight, sum(product_value) AS total_value
FROM step2
GROUP BY delivery_date, depot_id"""

LATE_ORDER_LINES_SQL = r"""
SELECT delivery_date, depot_id, client_id, order_id, product_id, created_at,
       date_diff('minute', CAST(delivery_date AS TIMESTAMP), created_at) AS minutes_late
FROM order_lines
WHERE created_at >= CAST(delivery_date AS TIMESTAMP)"""

_ORDER_COLUMNS = r"""o.delivery_date, o.depot_id, o.order_id, o.client_id, o.region_id, o.sub_region_id,
       o.order_weight, o.order_value, o.second_leg, o.restricted, o.line_count"""

DEDICATED_ORDERS_SQL = "WITH " + _LINES + _ORDERS + r"""
SELECT """ + _ORDER_COLUMNS + r"""
FROM orders o JOIN clients c USING (delivery_date, depot_id, client_id)
WHERE c.is_dedicated"""

ROUTABLE_ORDERS_SQL = "WITH " + _LINES + _ORDERS + r"""
SELECT """ + _ORDER_COLUMNS + r"""
FROM orders o JOIN clients c USING (delivery_date, depot_id, client_id)
WHERE NOT c.is_dedicated"""

# Per plan and client: per-axis maximum of the repaired order point.
_CLIENT_POINTS = r""",
client_pts AS (
  SELECT delivery_date, depot_id, client_id, max(order_latitude) AS client_latitude,
         max(order_longitude) AS client_longitude, count(*) AS lines,
         any_value(d_lat) AS d_lat, any_value(d_lon) AS d_lon
  FROM repaired GROUP BY delivery_date, depot_id, client_id
)"""

CLIENT_DEPOT_DISTANCES_SQL = "WITH " + _REPAIRED + _CLIENT_POINTS + r"""
SELECT delivery_date, depot_id, client_id, client_latitude, client_longitude,
       """ + hav_km("d_lat", "d_lon", "client_latitude", "client_longitude") + r""" AS depot_km,
       lines
FROM client_pts"""

CLIENT_POINTS_SQL = "WITH " + _REPAIRED + _CLIENT_POINTS + _ORDERS + r"""
SELECT o.delivery_date, o.depot_id, o.order_id, o.client_id, p.client_latitude, p.client_longitude
FROM orders o LEFT JOIN client_pts p USING (delivery_date, depot_id, client_id)"""

DISTINCT_LINES_SQL = "WITH " + _LINES + r"""
SELECT delivery_date, depot_id, order_id, order_number, product_id, product_quantity,
       product_weight, product_value, count(*) AS copies
FROM lines
GROUP BY delivery_date, depot_id, order_id, order_number, product_id, product_quantity,
         product_weight, product_value"""

LOAD_PRODUCTS_SQL = r"""
SELECT product_id, product_number, product_name, category, brand, case_content_description
FROM products"""

LOAD_SUB_REGIONS_SQL = r"""
SELECT sub_region_id,
  CASE WHEN lower(CAST(subregion_latitude AS VARCHAR)) LIKE '%nan' THEN NULL
       ELSE subregion_latitude END AS subregion_latitude,
  CASE WHEN lower(CAST(subregion_longitude AS VARCHAR)) LIKE '%nan' THEN NULL
       ELSE subregion_longitude END AS subregion_longitude
FROM sub_regions"""

AREA_DEMAND_DAILY_SQL = "WITH " + _LINES + _ORDERS + r"""
SELECT delivery_date, depot_id, sub_region_id, sum(line_count) AS lines, count(*) AS orders,
       count(DISTINCT client_id) AS clients, sum(order_weight) AS weight,
       sum(order_value) AS value, sum(second_leg) AS second_leg_orders,
       CAST(max(restricted) AS INTEGER) AS restricted
FROM orders GROUP BY delivery_date, depot_id, sub_region_id"""

MULTI_AREA_CLIENTS_SQL = r"""
WITH per AS (
  SELECT delivery_date, depot_id, client_id, sub_region_id, count(*) AS n
  FROM order_lines GROUP BY delivery_date, depot_id, client_id, sub_region_id),
o AS (
  SELECT delivery_date, depot_id, client_id, count(DISTINCT order_id) AS orders
  FROM order_lines GROUP BY delivery_date, depot_id, client_id)
SELECT p.delivery_date, p.depot_id, p.client_id, list_sort(list(p.sub_region_id)) AS areas,
       any_value(o.orders) AS orders,
       first(p.sub_region_id ORDER BY p.n DESC, p.sub_region_id) AS main_area
FROM per p JOIN o USING (delivery_date, depot_id, client_id)
GROUP BY p.delivery_date, p.depot_id, p.client_id
HAVING count(*) >= 2"""

COMPATIBLE_AREAS_SQL = ("SELECT delivery_date, depot_id, area_a, area_b, distance_fixed FROM ("
                        + AREA_DISTANCES_SQL + ") WHERE distance_fixed <= 12000")

# Codes by first appearance in (region, area, order) order of each plan's routable orders.
DENSE_CODES_SQL = "WITH " + _LINES + _ORDERS + r""",
ro AS (SELECT o.* FROM orders o JOIN clients c USING (delivery_date, depot_id, client_id)
       WHERE NOT c.is_dedicated),
s AS (SELECT *, row_number() OVER (PARTITION BY delivery_date, depot_id
                                   ORDER BY region_id, sub_region_id, order_id) - 1 AS order_code
      FROM ro),
cc AS (SELECT delivery_date, depot_id, client_id,
              row_number() OVER (PARTITION BY delivery_date, depot_id ORDER BY min(order_code)) - 1
                AS client_code
       FROM s GROUP BY delivery_date, depot_id, client_id),
ac AS (SELECT delivery_date, depot_id, sub_region_id,
              row_number() OVER (PARTITION BY delivery_date, depot_id ORDER BY min(order_code)) - 1
                AS area_code
       FROM s GROUP BY delivery_date, depot_id, sub_region_id),
rc AS (SELECT delivery_date, depot_id, region_id,
              row_number() OVER (PARTITION BY delivery_date, depot_id ORDER BY min(order_code)) - 1
                AS region_code
       FROM s GROUP BY delivery_date, depot_id, region_id)
SELECT s.delivery_date, s.depot_id, s.order_id, CAST(s.order_code AS INTEGER) AS order_code,
       CAST(cc.client_code AS INTEGER) AS client_code, CAST(ac.area_code AS INTEGER) AS area_code,
       CAST(rc.region_code AS INTEGER) AS region_code
FROM s JOIN cc USING (delivery_date, depot_id, client_id)
       JOIN ac USING (delivery_date, depot_id, sub_region_id)
       JOIN rc USING (delivery_date, depot_id, region_id)"""

# Kept good body per block; one row per cell; complete when kept rows cover every source.
ROAD_DISTANCES_SQL = r"""
WITH good AS (
  SELECT * FROM matrix_responses
  WHERE json_type(json_extract(body, '$.distances')) = 'ARRAY'),
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY matrix_id, first_source
                                 ORDER BY received_at DESC, response_id DESC) AS rk
    FROM good) WHERE rk = 1),
blocks AS (
  SELECT matrix_id, delivery_date, depot_id, node_count, first_source,
         CAST(json_extract(body, '$.distances') AS DOUBLE[][]) AS d
  FROM kept),
r1 AS (SELECT *, unnest(generate_series(1, len(d))) AS i FROM blocks),
r2 AS (SELECT matrix_id, delivery_date, depot_id, node_count,
              CAST(first_source + i - 1 AS INTEGER) AS src, d[i] AS rowv FROM r1),
c1 AS (SELECT *, unnest(generate_series(1, len(rowv))) AS j FROM r2),
cov AS (SELECT matrix_id, count(DISTINCT src) >= any_value(node_count) AS matrix_complete
        FROM r2 GROUP BY matrix_id)
SELECT c1.matrix_id, delivery_date, depot_id, src, CAST(j - 1 AS INTEGER) AS dst,
       CAST(trunc(rowv[j]) AS BIGINT) AS distance_m, cov.matrix_complete
FROM c1 JOIN cov USING (matrix_id)"""

PLAN_CAPACITY_CHECK_SQL = "WITH " + _LINES + _ORDERS + "," + _FLEET + r""",
fl AS (
  SELECT delivery_date, depot_id, CAST(sum(vehicle_count * max_runs) AS BIGINT) AS run_slots,
         sum(vehicle_count * max_runs * max_weight) AS capacity_kg,
         CAST(sum(vehicle_count * max_runs * max_orders) AS BIGINT) AS stop_capacity
  FROM f GROUP BY delivery_date, depot_id),
pc AS (
  SELECT delivery_date, depot_id,
         count(*) FILTER (WHERE NOT is_dedicated) AS routable_clients,
         coalesce(sum(client_weight) FILTER (WHERE NOT is_dedicated), 0.0) AS routable_weight,
         count(*) FILTER (WHERE is_dedicated) AS dedicated_clients,
         coalesce(sum(client_weight) FILTER (WHERE is_dedicated), 0.0) AS dedicated_weight
  FROM clients GROUP BY delivery_date, depot_id)
SELECT pc.delivery_date, pc.depot_id, routable_clients, routable_weight, dedicated_clients,
       dedicated_weight, coalesce(run_slots, 0) AS run_slots,
       coalesce(capacity_kg, 0.0) AS capacity_kg, coalesce(stop_capacity, 0) AS stop_capacity,
       greatest(0.0, routable_weight - coalesce(capacity_kg, 0.0)) AS shortfall_kg,
       routable_weight > coalesce(capacity_kg, 0.0)
         OR routable_clients > coalesce(stop_capacity, 0) AS tight
FROM pc LEFT JOIN fl USING (delivery_date, depot_id)"""

PROBLEM_PROFILE_SQL = "WITH " + _REPAIRED + _AREA_POINTS + _ORDERS + "," + _FLEET + r""",
ad AS (
  SELECT a.delivery_date, a.depot_id,
         max(""" + hav_km("a.area_latitude", "a.area_longitude", "b.area_latitude",
                         "b.area_longitude") + r""") AS max_area_km
  FROM area_points a JOIN area_points b USING (delivery_date, depot_id)
  GROUP BY a.delivery_date, a.depot_id),
fl AS (
  SELECT delivery_date, depot_id,
         sum(vehicle_count) FILTER (WHERE vehicle_class IN ('van', 'tricycle')) AS reloads
  FROM f GROUP BY delivery_date, depot_id),
cl AS (
  SELECT delivery_date, depot_id, count(*) FILTER (WHERE is_dedicated) AS dedicated_clients,
         count(*) FILTER (WHERE NOT is_dedicated) AS routable_clients
  FROM clients GROUP BY delivery_date, depot_id),
ro AS (
  SELECT o.delivery_date, o.depot_id, count(*) AS routable_orders
  FROM orders o JOIN clients c USING (delivery_date, depot_id, client_id)
  WHERE NOT c.is_dedicated GROUP BY o.delivery_date, o.depot_id)
SELECT cl.delivery_date, cl.depot_id, coalesce(ro.routable_orders, 0) AS routable_orders,
       dedicated_clients, routable_clients,
       CAST(1 + coalesce(fl.reloads, 0) + routable_clients AS BIGINT) AS node_count,
       coalesce(ad.max_area_km, 0.0) AS max_area_km
FROM cl LEFT JOIN ro USING (delivery_date, depot_id) LEFT JOIN fl USING (delivery_date, depot_id)
        LEFT JOIN ad USING (delivery_date, depot_id)"""

MATRIX_RESPONSE_ERRORS_SQL = r"""
WITH r AS (
  SELECT *, coalesce(json_type(json_extract(body, '$.distances')) = 'ARRAY', false) AS good
  FROM matrix_responses),
g AS (
  SELECT *, row_number() OVER (PARTITION BY matrix_id, first_source
                               ORDER BY received_at DESC, response_id DESC) AS rk
  FROM r WHERE good),
nulls AS (
  SELECT matrix_id,
         sum(len(list_filter(flatten(CAST(json_extract(body, '$.distances') AS DOUBLE[][])),
                             lambda x: x IS NULL))) AS null_cells
  FROM g WHERE rk = 1 GROUP BY matrix_id),
m AS (
  SELECT matrix_id, any_value(delivery_date) AS delivery_date, any_value(depot_id) AS depot_id,
         any_value(node_count) AS node_count, count(*) AS responses,
         count(*) FILTER (WHERE NOT good) AS error_responses,
         CAST(ceil(any_value(node_count) / floor(3500 / any_value(node_count))) AS BIGINT)
           AS expected_blocks
  FROM r GROUP BY matrix_id),
gb AS (
  SELECT matrix_id, count(*) - count(DISTINCT first_source) AS duplicate_blocks,
         count(DISTINCT first_source) AS good_blocks
  FROM r WHERE good GROUP BY matrix_id)
SELECT m.matrix_id, delivery_date, depot_id, node_count, responses, error_responses,
       coalesce(duplicate_blocks, 0) AS duplicate_blocks, expected_blocks,
       expected_blocks - coalesce(good_blocks, 0) AS missing_blocks,
       CAST(coalesce(null_cells, 0) AS BIGINT) AS null_cells,
       expected_blocks - coalesce(good_blocks, 0) = 0 AS complete
FROM m LEFT JOIN gb USING (matrix_id) LEFT JOIN nulls USING (matrix_id)"""

ROUTE_NODES_SQL = "WITH stops AS (" + CLIENT_STOPS_SQL + ")," + _FLEET + r""",
plans AS (SELECT DISTINCT delivery_date, depot_id FROM stops),
rf AS (SELECT f.* FROM f JOIN plans USING (delivery_date, depot_id)
       WHERE vehicle_class IN ('van', 'tricycle') AND vehicle_count > 0),
rv AS (SELECT *, unnest(range(vehicle_count)) AS k FROM rf),
reloads AS (
  SELECT delivery_date, depot_id, vehicle_class, max_weight, max_orders,
         row_number() OVER (PARTITION BY delivery_date, depot_id
                            ORDER BY class_order, vehicle_class, k) AS node_id
  FROM rv),
nr AS (SELECT delivery_date, depot_id, sum(vehicle_count) AS n FROM rf
       GROUP BY delivery_date, depot_id)
SELECT p.delivery_date, p.depot_id, 0 AS node_id, 'depot' AS kind,
       CAST(NULL AS VARCHAR) AS vehicle_class, CAST(NULL AS BIGINT) AS client_id,
       d.latitude, d.longitude, CAST(0 AS BIGINT) AS demand_g, 0 AS stops,
       CAST(0 AS BIGINT) AS value
FROM plans p JOIN depots d USING (depot_id)
UNION ALL
SELECT r.delivery_date, r.depot_id, CAST(r.node_id AS INTEGER), 'reload', r.vehicle_class, NULL,
       d.latitude, d.longitude, CAST(trunc(-r.max_weight * 1000) AS BIGINT),
       CAST(-r.max_orders AS INTEGER), CAST(0 AS BIGINT)
FROM reloads r JOIN depots d USING (depot_id)
UNION ALL
SELECT s.delivery_date, s.depot_id,
       CAST(coalesce(nr.n, 0) + row_number() OVER (PARTITION BY s.delivery_date, s.depot_id
                                                    ORDER BY region_id, sub_region_id, client_id)
            AS INTEGER),
       'client', NULL, s.client_id, s.stop_latitude, s.stop_longitude, s.demand_g,
       CAST(s.stop_count AS INTEGER), s.value_total
FROM stops s LEFT JOIN nr USING (delivery_date, depot_id)"""

# Road metres from the plan's chosen matrix where it has the plan's node count, else great-circle.
STOP_DISTANCES_SQL = ("WITH nodes AS (" + ROUTE_NODES_SQL + "), road AS (" + ROAD_DISTANCES_SQL
                      + r"""),
gm AS (
  SELECT delivery_date, depot_id, matrix_id, node_count, max(received_at) AS latest
  FROM matrix_responses
  WHERE coalesce(json_type(json_extract(body, '$.distances')) = 'ARRAY', false)
  GROUP BY delivery_date, depot_id, matrix_id, node_count),
ch AS (SELECT * FROM gm QUALIFY row_number() OVER (PARTITION BY delivery_date, depot_id
                                                   ORDER BY latest DESC, matrix_id DESC) = 1),
n AS (SELECT delivery_date, depot_id, count(*) AS node_total FROM nodes
      GROUP BY delivery_date, depot_id),
usable AS (SELECT ch.delivery_date, ch.depot_id, ch.matrix_id
           FROM ch JOIN n USING (delivery_date, depot_id) WHERE ch.node_count = n.node_total),
rd AS (SELECT u.delivery_date, u.depot_id, r.src, r.dst, r.distance_m
       FROM road r JOIN usable u ON r.matrix_id = u.matrix_id
        AND r.delivery_date = u.delivery_date AND r.depot_id = u.depot_id
       WHERE r.distance_m IS NOT NULL)
SELECT a.delivery_date, a.depot_id, a.node_id AS src, b.node_id AS dst,
       coalesce(rd.distance_m, CAST(trunc(""" + hav_km("a.latitude", "a.longitude",
                                                       "b.latitude", "b.longitude")
                      + r""" * 1000.0) AS BIGINT)) AS distance_m,
       CASE WHEN rd.distance_m IS NOT NULL THEN 'road' ELSE 'great_circle' END AS source
FROM nodes a JOIN nodes b USING (delivery_date, depot_id)
LEFT JOIN rd ON rd.delivery_date = a.delivery_date AND rd.depot_id = a.depot_id
             AND rd.src = a.node_id AND rd.dst = b.node_id""")

ARC_COSTS_SQL = ("WITH nodes AS (" + ROUTE_NODES_SQL + "), dist AS (" + STOP_DISTANCES_SQL
                 + r""")
SELECT d.delivery_date, d.depot_id, d.src, d.dst, d.distance_m,
       CAST(CASE WHEN s.kind IN ('depot', 'reload') AND t.kind IN ('depot', 'reload') THEN 100000
                 WHEN d.dst = 0 THEN 0 ELSE d.distance_m END AS BIGINT) AS cost
FROM dist d
JOIN nodes s ON s.delivery_date = d.delivery_date AND s.depot_id = d.depot_id AND s.node_id = d.src
JOIN nodes t ON t.delivery_date = d.delivery_date AND t.depot_id = d.depot_id AND t.node_id = d.dst
WHERE d.src <> d.dst""")

"""Ready-made jobs: each reads the input tables of a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds one parquet
table per input (``order_lines.parquet``, ``fleet.parquet``, ...). Results are
lazy, but for the route jobs, which first write what their steps share; nothing
is collected to the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow import PLAN
from depotflow.operators import demand, distances, fleet, outlook, plan_quality, planning_views, quality, repair, reports, road_estimates
from depotflow.plans import late_orders, opening_hours, packed_routes, packing, room, roster, routing, what_if
from depotflow.session import cut_lineage
from depotflow.sources.tables import Tables


class PlanInputs:
    """Derived tables of one data folder that the steps of a job share.

    With ``stored``, those that several steps read are written to the checkpoint
    folder once, so that the order lines are not rolled up again for each.
    """

    STORED = ("orders", "split", "stops", "vehicles", "way_nodes")

    def __init__(self, spark: SparkSession, data_dir: str, stored: bool = False):
        self.t = Tables(spark, data_dir)
        self.stored = stored
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = cut_lineage(build()) if self.stored and name in self.STORED else build()
        return self._cache[name]

    @property
    def lines(self) -> DataFrame:
        return self._get("lines", self.t.order_lines)

    @property
    def repaired(self) -> DataFrame:
        return self._get("repaired", lambda: repair.repair_coordinates(
            self.lines, self.t.sub_regions(), self.t.depots()))

    @property
    def orders(self) -> DataFrame:
        return self._get("orders", lambda: demand.roll_up_orders(
            self.lines, self.t.restricted_areas()))

    @property
    def split(self) -> DataFrame:
        return self._get("split", lambda: demand.client_split(self.orders, self.t.fleet()))

    @property
    def stops(self) -> DataFrame:
        return self._get("stops", lambda: demand.client_stops(
            self.repaired, self.t.restricted_areas(), self.split))

    @property
    def nodes(self) -> DataFrame:
        return self._get("nodes", lambda: distances.route_nodes(
            self.stops, self.t.fleet(), self.t.depots()))

    @property
    def vehicles(self) -> DataFrame:
        """The vehicles that routes can need."""
        return self._get("vehicles", lambda: fleet.fleet_vehicles(fleet.needed_fleet(self.t.fleet(), self.stops)))

    @property
    def way_nodes(self) -> DataFrame:
        """The nodes that routes can pass: those of ``nodes`` but for reloads of other vehicles."""
        return self._get("way_nodes", lambda: distances.route_nodes(
            self.stops, fleet.needed_fleet(self.t.fleet(), self.stops), self.t.depots()))


def dedicated_client_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plan, the clients that need a vehicle of their own, with weight and depot distance."""
    p = PlanInputs(spark, data_dir)
    return demand.dedicated_client_slice(p.orders, p.repaired, p.t.fleet(), p.t.depots())


def repair_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line with a usable order point and area point."""
    p = PlanInputs(spark, data_dir)
    return p.repaired.select(*repair.REPAIR_COLUMNS)


def roll_up_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order with floored weight, value, second-leg and restricted flags."""
    return PlanInputs(spark, data_dir).orders


def client_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plan and client: floored weight, value, restricted flag and order count."""
    return demand.client_weights(PlanInputs(spark, data_dir).orders)


def client_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """One routing stop per routable (not dedicated) client and plan."""
    return PlanInputs(spark, data_dir).stops


# ---- intake and data quality -------------------------------------------------

def intake_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plan: intake counts and totals before any repair."""
    return quality.intake_profile(Tables(spark, data_dir).order_lines())


def area_demand_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily demand per area and depot."""
    p = PlanInputs(spark, data_dir)
    return quality.area_demand_daily(p.orders, p.t.restricted_areas())


def depot_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Picking totals per plan and product."""
    t = Tables(spark, data_dir)
    return quality.depot_product_totals(t.order_lines(), t.products())


def unknown_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose product is missing, unknown or inactive, per plan and reason."""
    t = Tables(spark, data_dir)
    return quality.unknown_product_lines(t.order_lines(), t.product_status())


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines received more than once, identical in every column."""
    return quality.duplicate_lines(Tables(spark, data_dir).raw_order_lines())


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with exact repeats collapsed, with the number of copies."""
    return quality.distinct_lines(Tables(spark, data_dir).order_lines())


def area_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area: spellings of its name and the most frequent one."""
    return quality.area_name_variants(Tables(spark, data_dir).order_lines())


def multi_area_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients whose lines in one plan name more than one area."""
    return quality.multi_area_clients(Tables(spark, data_dir).order_lines())


def coordinate_quality_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area: lines that needed coordinate repair, by kind."""
    t = Tables(spark, data_dir)
    lines = t.order_lines()
    steps = repair.repair_coordinates(lines, t.sub_regions(), t.depots(), keep_steps=True)
    return quality.coordinate_quality_by_area(steps, lines, t.sub_regions())


def client_location_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client: spread of its readable locations around its usual point."""
    return quality.client_location_drift(Tables(spark, data_dir).order_lines())


def late_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that arrived after their delivery day began (batch form)."""
    return quality.late_order_lines(Tables(spark, data_dir).order_lines())


def late_plans(spark: SparkSession, data_dir: str, cutoff_hours: float = 0) -> DataFrame:
    """Plans with lines at or after their cut-off."""
    return quality.late_plans(Tables(spark, data_dir).order_lines(), cutoff_hours)


def next_day_plan_keys(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Plans for the day after the run date, with their date keys."""
    return quality.next_day_plan_keys(Tables(spark, data_dir).order_lines(), as_of)


def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six product columns that plan lines and run sheets print."""
    return Tables(spark, data_dir).products()


def load_sub_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The area coordinate lookup, NaN read as null."""
    return Tables(spark, data_dir).sub_regions()


# ---- demand ------------------------------------------------------------------

def client_depot_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plan and client: repaired client point and its distance from the depot."""
    p = PlanInputs(spark, data_dir)
    return demand.client_depot_distances(p.repaired, p.t.depots())


def client_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with its client's point."""
    p = PlanInputs(spark, data_dir)
    return demand.attach_client_points(p.orders, p.repaired)


def dedicated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders of clients that get a vehicle of their own."""
    p = PlanInputs(spark, data_dir)
    return demand.dedicated_orders(p.orders, p.split)


def routable_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that go through packing and routing."""
    p = PlanInputs(spark, data_dir)
    return demand.routable_orders(p.orders, p.split)


def area_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """One point per plan and area."""
    return demand.area_points(PlanInputs(spark, data_dir).repaired)


def dedicated_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly per depot: dedicated clients and their share of weight."""
    return planning_views.dedicated_demand_trend(PlanInputs(spark, data_dir).split)


def plan_capacity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plan: routable demand against the fleet's run capacity."""
    p = PlanInputs(spark, data_dir)
    return fleet.plan_capacity_check(p.split, p.t.fleet())


def dense_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact 0-based codes of each plan's routable orders, clients, areas and regions."""
    p = PlanInputs(spark, data_dir)
    return planning_views.dense_codes(demand.routable_orders(p.orders, p.split))


# ---- fleet and distances -----------------------------------------------------

def fleet_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packing slots per plan."""
    return fleet.fleet_slots(Tables(spark, data_dir).fleet())


def fleet_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles per plan, numbered in class order."""
    return fleet.fleet_vehicles(Tables(spark, data_dir).fleet()).select(*fleet.VEHICLE_COLUMNS)


def area_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle distances between every ordered pair of a plan's areas."""
    return distances.area_distances(demand.area_points(PlanInputs(spark, data_dir).repaired))


def compatible_areas(spark: SparkSession, data_dir: str, max_km: float = 12.0) -> DataFrame:
    """Area pairs of a plan close enough to share one load."""
    return distances.compatible_areas(area_distances(spark, data_dir), max_km)


def route_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routing nodes per plan: depot, reloads, clients."""
    p = PlanInputs(spark, data_dir)
    return p.nodes


def stop_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed metres between every two routing nodes of a plan."""
    p = PlanInputs(spark, data_dir)
    return distances.stop_distances(p.nodes, p.t.matrix_responses())


def arc_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routing cost of every arc between a plan's nodes."""
    p = PlanInputs(spark, data_dir)
    return distances.arc_costs(distances.stop_distances(p.nodes, p.t.matrix_responses()), p.nodes)


def distance_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plan: node pairs with road distances and with great-circle fallbacks."""
    p = PlanInputs(spark, data_dir)
    return distances.distance_source_coverage(p.nodes, p.t.matrix_responses())


def road_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored road-distance responses as a directed distance table per matrix."""
    return distances.road_distances(Tables(spark, data_dir).matrix_responses())


def estimate_road_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated road metres for every node pair of the stored matrices, also where the service gave none."""
    return road_estimates.estimate_road_distances(Tables(spark, data_dir).matrix_responses())


def matrix_response_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored matrix: error, duplicate and missing blocks and null cells."""
    return distances.matrix_response_errors(Tables(spark, data_dir).matrix_responses())


def road_distance_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each plan's node list split into matrix requests of at most 3,500 cells."""
    return distances.road_distance_requests(PlanInputs(spark, data_dir).nodes)


def problem_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plan: routable orders, dedicated and routable clients, nodes, largest area distance."""
    p = PlanInputs(spark, data_dir)
    return planning_views.problem_profile(p.orders, p.split, p.t.fleet(),
                                          distances.area_distances(demand.area_points(p.repaired)))


# ---- planning ----------------------------------------------------------------

def assign_loads(spark: SparkSession, data_dir: str, max_km: float = 12.0,
                 enforce_min_value: bool = False) -> DataFrame:
    """Pack each plan's routable orders into vehicle-run slots under the packing rules."""
    return _packed_orders(PlanInputs(spark, data_dir), max_km, enforce_min_value)


def _packed_orders(p: PlanInputs, max_km: float = 12.0, enforce_min_value: bool = False) -> DataFrame:
    routable = demand.routable_orders(p.orders, p.split)
    near = distances.compatible_areas(distances.area_distances(demand.area_points(p.repaired)), max_km)
    return packing.assign_loads(routable, fleet.fleet_slots(fleet.needed_fleet(p.t.fleet(), p.split)), near, enforce_min_value)


def build_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each plan's routable clients into ordered runs within the fleet's limits."""
    return _runs(PlanInputs(spark, data_dir, stored=True))


def _runs(p: PlanInputs) -> DataFrame:
    return routing.build_routes(p.stops, p.vehicles, p.way_nodes,
                                p.t.matrix_responses(), p.t.depots())


def assign_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put each plan's runs onto vehicles, two per van or tricycle, one per truck."""
    p = PlanInputs(spark, data_dir, stored=True)
    return _on_vehicles(p, cut_lineage(_runs(p)))


def _on_vehicles(p: PlanInputs, runs: DataFrame) -> DataFrame:
    return routing.assign_vehicles(runs, p.stops, p.vehicles, p.way_nodes,
                                   p.t.matrix_responses())


class Planned:
    """The plans that the daily job would make for a data folder: who is visited where, and who is not and why."""

    def __init__(self, p: PlanInputs):
        vehicles = p.vehicles
        runs = cut_lineage(_runs(p))
        on_vehicles = cut_lineage(_on_vehicles(p, runs))
        self.plans = p.lines.select(*PLAN).dropna().distinct()
        loaded = room.planned_visits(runs, on_vehicles, p.stops, vehicles, p.t.depots())
        self.loaded = loaded
        self.visits = loaded.select(*PLAN, "client_id", "vehicle_id", "run_number", "seq")
        self.left_out = room.left_out(loaded, runs, on_vehicles, p.stops, vehicles)


def unassigned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines that the daily job cannot plan, each with the reason, for dispatchers."""
    p = PlanInputs(spark, data_dir, stored=True)
    has_key = reports.has_keys()
    planned = Planned(p)
    dedicated = p.split.where("is_dedicated").select(*PLAN, "client_id")
    served = planned.visits.select(*PLAN, "client_id").unionByName(dedicated)
    return reports.unassigned_lines(p.lines.where(has_key), served, planned.left_out, p.lines.where(~has_key)).select(
        *PLAN, "client_id", "order_id", "order_number", "sub_region_id", "product_id", "product_quantity",
        "product_weight", "product_value", "reason")


def route_opening_hours(spark: SparkSession, data_dir: str, speed_kmh: float = opening_hours.SPEED_KMH) -> DataFrame:
    """Routes that reach each client while it takes deliveries, with the minute of every stop."""
    p = PlanInputs(spark, data_dir, stored=True)
    return opening_hours.route_opening_hours(p.way_nodes, p.vehicles, p.t.matrix_responses(),
                                             p.t.client_hours(), speed_kmh)


def route_packed_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes in which every packed load is one run, so that the packing rules hold on the road too."""
    p = PlanInputs(spark, data_dir, stored=True)
    return packed_routes.route_packed_loads(cut_lineage(_packed_orders(p)), p.stops, p.vehicles,
                                            p.way_nodes, p.t.matrix_responses())


def insert_late_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late order lines fitted into the routes of their plans, without moving any stop."""
    return late_orders.insert_late_orders(Tables(spark, data_dir))


def planned_route_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plan: metres, vehicles and cost of the routes built for it, to follow from day to day."""
    p = PlanInputs(spark, data_dir, stored=True)
    planned = Planned(p)
    return plan_quality.planned_route_cost(planned.plans, planned.visits, p.stops, p.vehicles, p.way_nodes,
                                           p.t.matrix_responses())


def roster_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every planned run with a real driver, chosen so that drivers keep meeting clients they know."""
    p = PlanInputs(spark, data_dir, stored=True)
    return roster.roster_drivers(Planned(p).visits, p.vehicles, p.t.drivers())


def vehicle_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plan and vehicle class: how much of its weight and stop capacity the built routes use."""
    p = PlanInputs(spark, data_dir, stored=True)
    planned = Planned(p)
    return plan_quality.vehicle_utilisation(planned.plans, planned.visits, p.stops, p.vehicles, p.t.fleet())


def fleet_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plan and vehicle class: what one vehicle more or fewer would change."""
    p = PlanInputs(spark, data_dir, stored=True)
    planned = Planned(p)
    return what_if.fleet_what_if(planned.plans, p.t.fleet(), p.vehicles, planned.loaded,
                                 planned.left_out, p.stops, p.way_nodes, p.t.matrix_responses(), p.t.depots())


def cost_to_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client over all its deliveries: metres and vehicle cost against the value of its goods."""
    p = PlanInputs(spark, data_dir, stored=True)
    planned = Planned(p)
    alone = demand.dedicated_client_slice(p.orders, p.repaired, p.t.fleet(), p.t.depots(), p.split)
    first = alone.select(*PLAN).distinct().withColumns({"next_load": F.lit(0), "V": F.lit(0)})
    return plan_quality.cost_to_serve(p.lines, planned.visits, reports.number_dedicated(alone, first, p.t.depots()), p.stops,
                                      p.vehicles, p.way_nodes, p.t.matrix_responses())


def demand_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each plan's final weight forecast one to six days ahead from the orders already in."""
    t = Tables(spark, data_dir)
    return outlook.demand_outlook(t.order_lines(), t.fleet())

"""Traffic density analytics that complement the congestion mart."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.airports import CONTINENTAL_US
from skyledger.functions.aviation import (
    is_monitored,
    may_be_holding,
    severity_rank,
    station_airport,
)
from skyledger.functions.columns import ColumnOrName, alias_columns
from skyledger.functions.geo import is_in_box
from skyledger.functions.measures import delay_measures
from skyledger.functions.times import hour_start
from skyledger.operators.boxes import join_boxes
from skyledger.operators.components import connected_components
from skyledger.plans import congestion
from skyledger.plans.congestion import AIRPORT_HOUR
from skyledger.runtime.checkpoints import materialize

ZONE_CELLS_PER_DEGREE = 8
MIN_FIXES_PER_CELL = 3

# (north, east) offsets to four of a cell's eight neighbours. Edges are undirected, so the other four are redundant.
_FORWARD_NEIGHBOURS = ((0, 1), (1, -1), (1, 0), (1, 1))


def compute_hourly_airport_conditions(
    flights: DataFrame, weather: DataFrame, positions: DataFrame
) -> DataFrame:
    """Join arrivals, worst weather and traffic per monitored airport and hour, pre-aggregating each source."""

    def aggregate_hourly(
        df: DataFrame, airport: ColumnOrName, time_column: str, *measures: Column
    ) -> DataFrame:
        keys = alias_columns(
            dict(zip(AIRPORT_HOUR, (airport, hour_start(time_column))))
        )
        return (
            df.filter(is_monitored(airport) & F.col(time_column).isNotNull())
            .groupBy(*keys)
            .agg(*measures)
        )

    arrival_measures = delay_measures("cancelled_flights", "avg_delay_minutes")
    arrivals = aggregate_hourly(
        flights,
        "arr_iata",
        "arr_scheduled_utc",
        F.count("*").alias("arrivals"),
        *arrival_measures,
    )
    max_severity = F.max(severity_rank("flight_category")).alias("worst_severity_rank")
    hourly_weather = aggregate_hourly(
        weather, station_airport("icao_id"), "obs_timestamp", max_severity
    )
    traffic = congestion.traffic_metrics(congestion.timed_airport_positions(positions))
    return (
        arrivals.join(hourly_weather, list(AIRPORT_HOUR), "full")
        .join(
            traffic.select(*AIRPORT_HOUR, "aircraft_count", "possible_holding"),
            list(AIRPORT_HOUR),
            "full",
        )
        .fillna(
            0, ["arrivals", "cancelled_flights", "aircraft_count", "possible_holding"]
        )
    )


def compute_airfield_congestion(
    positions: DataFrame, airfields: DataFrame
) -> DataFrame:
    """Count distinct aircraft per airfield and hour, along with the peak count in any single snapshot."""
    airfield_positions = join_boxes(
        positions.dropna(subset="position_timestamp"), airfields.drop("airport_name")
    )
    observations = (
        congestion.with_traffic_columns(airfield_positions)
        .groupBy(*AIRPORT_HOUR, "icao24", "fetched_at")
        .agg(
            F.bool_or(~F.col("on_ground")).alias("airborne"),
            F.bool_or("possible_holding_pattern").alias("holding"),
        )
    )
    # Aggregate at both grains in one pass: rows with a non-null `icao24` are per aircraft, the rest per snapshot.
    grouping_sets = [[*AIRPORT_HOUR, "icao24"], [*AIRPORT_HOUR, "fetched_at"]]
    rolled_up = observations.groupingSets(
        grouping_sets, *AIRPORT_HOUR, "icao24", "fetched_at"
    ).agg(
        F.count("*").alias("sightings"),
        F.bool_or("airborne").alias("airborne"),
        F.bool_or("holding").alias("holding"),
    )
    is_aircraft = F.col("icao24").isNotNull()
    return rolled_up.groupBy(*AIRPORT_HOUR).agg(
        F.count_if(is_aircraft).alias("aircraft_count"),
        F.count_if(is_aircraft & F.col("airborne")).alias("aircraft_airborne"),
        F.count_if(is_aircraft & F.col("holding")).alias("possible_holding"),
        F.max(F.when(~is_aircraft, F.col("sightings"))).alias("peak_aircraft"),
    )


def find_holding_zones(raw_positions: DataFrame) -> DataFrame:
    """Find grid cells with repeated low, level flight and group adjacent cells into zones using connected components.

    A zone is identified by its minimum cell key. The polled area has fewer than 100,000 cells, which bounds the data
    size after the first aggregation.
    """
    cell_columns = {
        "cell_y": F.floor(F.col("latitude") * ZONE_CELLS_PER_DEGREE).cast("int"),
        "cell_x": F.floor(F.col("longitude") * ZONE_CELLS_PER_DEGREE).cast("int"),
    }
    dense_cells = materialize(
        raw_positions.filter(is_in_box(CONTINENTAL_US) & may_be_holding())
        .groupBy(*alias_columns(cell_columns))
        .agg(F.count_distinct("icao24", "time_position").alias("fixes"))
        .filter(F.col("fixes") >= MIN_FIXES_PER_CELL)
    ).withColumn("node", F.struct(*cell_columns))

    def offset_cell(dy: int, dx: int) -> Column:
        return F.struct(
            *alias_columns(
                {"cell_y": F.col("cell_y") + dy, "cell_x": F.col("cell_x") + dx}
            )
        )

    neighbours = F.array(*[offset_cell(dy, dx) for dy, dx in _FORWARD_NEIGHBOURS])
    candidate_edges = dense_cells.select(
        "node", F.explode(neighbours).alias("neighbour")
    )
    edges = candidate_edges.join(
        dense_cells.select(F.col("node").alias("neighbour")), "neighbour", "left_semi"
    )
    cell_zones = dense_cells.join(
        connected_components(edges), "node", "left"
    ).withColumn("zone", F.coalesce("component", "node"))
    return cell_zones.select(
        *cell_columns,
        "fixes",
        F.col("zone.cell_y").alias("zone_y"),
        F.col("zone.cell_x").alias("zone_x"),
        F.count("*").over(Window.partitionBy("zone")).alias("zone_cells"),
    )

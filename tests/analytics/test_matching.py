from random import Random

import pytest

from skyledger.analytics import matching
from skyledger.analytics.matching import SHARED_CALLSIGN_THRESHOLD, match_tracks
from skyledger.analytics.rotations import (
    trace_delay_propagation,
    compute_turnaround_times,
)
from skyledger.queries import inputs, sql
from skyledger.sources.feeds import FLIGHTS, POSITIONS
from tests.support.awkward import write_awkward_tables
from tests.support.compare import assert_same_rows, run_sql
from tests.support.rows import (
    make_flight,
    make_position,
    staged_flights,
    staged_positions,
    values,
    write_parquet_file,
)


@pytest.mark.parametrize("shared_above", [0, SHARED_CALLSIGN_THRESHOLD])
def test_shared_callsign_optimization_matches_reference_sql(
    spark, tmp_path, shared_above
):
    rng = Random(12)
    flights = [
        make_flight(
            f"S{i}",
            rng.randrange(2_400),
            takes=rng.choice([30, 95, 300]),
            flight_icao="SHARED",
        )
        for i in range(60)
    ]
    positions = [
        make_position(
            f"{address:06x}",
            60 * minute,
            callsign="SHARED",
            baro_altitude=rng.choice([900.0, 9000.0]),
        )
        for address in range(600)
        for start in [rng.choice([1_200, rng.randrange(3_000)])]
        for minute in range(start, start + rng.randint(1, 9))
    ]
    write_awkward_tables(tmp_path)
    write_parquet_file(
        tmp_path / f"{FLIGHTS.raw_table}.parquet", FLIGHTS.raw_schema, flights
    )
    write_parquet_file(
        tmp_path / f"{POSITIONS.raw_table}.parquet", POSITIONS.raw_schema, positions
    )
    actual = match_tracks(
        inputs.flights(spark, str(tmp_path)),
        inputs.positions(spark, str(tmp_path)),
        shared_above,
    )
    assert_same_rows(
        actual, run_sql(sql.statement("flight_track_match"), str(tmp_path))
    )


def test_intermediate_rows_scale_linearly_when_flights_share_a_window(
    spark, monkeypatch
):
    row_counts = []
    original_with_leader = matching._with_leader

    def spy_with_leader(count_dfs, keys):
        row_counts[-1] += sum(df.count() for df in count_dfs)
        return original_with_leader(count_dfs, keys)

    monkeypatch.setattr(matching, "_with_leader", spy_with_leader)
    for size in (150, 300):
        flights_df = staged_flights(
            spark, [make_flight(f"S{i}", flight_icao="SHARED") for i in range(size)]
        )
        positions_df = staged_positions(
            spark, [make_position(f"{i:06x}", callsign="SHARED") for i in range(size)]
        )
        row_counts.append(0)
        assert (
            values(match_tracks(flights_df, positions_df), "icao24", "fixes")
            == [("000000", size)] * size
        )
    assert row_counts[1] <= 2 * row_counts[0]


def test_delay_propagates_to_any_depth_until_an_on_time_departure(spark):
    airports, legs = ["ORD", "ATL"], range(60)
    flights = [
        make_flight(
            f"X{leg:02}",
            180 * leg,
            flight_icao=f"XQN{leg}",
            dep_delayed=0.0 if leg == 50 else 10.0,
        )
        | {
            "dep_iata": airports[leg % 2],
            "arr_iata": airports[1 - leg % 2],
            "arr_delayed": 15.0,
        }
        for leg in legs
    ]
    positions = [
        make_position(second=180 * 60 * leg, callsign=f"XQN{leg}") for leg in legs
    ]
    staged_dfs = staged_flights(spark, flights), staged_positions(spark, positions)
    expected_chains = [("X00", depth) for depth in range(50)] + [
        ("X50", depth) for depth in range(10)
    ]
    assert (
        values(trace_delay_propagation(*staged_dfs), "root_flight_iata", "depth")
        == expected_chains
    )
    assert ("ATL", 30, 60.0, 55.0, 30, 5.0) in values(
        compute_turnaround_times(*staged_dfs)
    )

"""Test the business logic of the staging models and marts on inputs small enough to verify by hand."""

import pytest

from skyledger.plans import dashboards, marts, staging
from skyledger.plans.models import Models
from skyledger.plans.quality import QualityGateError, Verdict, run_column_tests
from skyledger.sources.feeds import FLIGHTS, POSITIONS, WEATHER
from tests.support.rows import (
    EWR_JFK_OVERLAP_COORDINATES,
    DAY,
    NOON,
    day,
    make_flight,
    make_position,
    raw,
    make_weather_report,
    staged_flights,
    staged_positions,
    staged_weather,
    values,
)


def test_flight_deduplication_keeps_latest_full_record_and_breaks_ties_by_greatest_row(
    spark,
):
    records = [
        make_flight("X1", fetched=60, status="active"),
        make_flight("X1", fetched=0, status="landed", arr_delayed=9.0),
        make_flight("X2", dep_gate="A1", arr_delayed=1.0),
        make_flight("X2", dep_gate=None, arr_delayed=2.0),
        make_flight("X3", dep_time_utc=None, fetched=1, live="a", _source="second"),
        make_flight("X3", dep_time_utc=None, fetched=1, live="b", _source="first"),
        make_flight(None),
    ]
    flights = staging.flights(raw(spark, FLIGHTS, records))
    assert values(
        flights, "flight_iata", "flight_status", "arr_delay_minutes", "source"
    ) == [
        ("X1", "active", None, FLIGHTS.source),
        ("X2", "landed", 1, FLIGHTS.source),
        ("X3", "landed", None, "first"),
    ]


def test_delay_mart_counts_flight_observation_pairs(spark):
    flights = [
        make_flight("X1", arr_delayed=30.0),
        make_flight("X2", arr_delayed=-5.0),
        make_flight("X3", status="cancelled"),
        make_flight("X4", arr_iata="XAA"),
    ]
    reports = [
        make_weather_report(temp=1.0),
        make_weather_report(observed=-9_000, temp=2.0),
        make_weather_report("PATL", fltcat=None, temp=None),
    ]
    mart = marts.airport_delays(
        staged_flights(spark, flights), staged_weather(spark, reports)
    )
    assert [tuple(row) for row in mart.collect()] == [
        ("ATL", DAY, "VFR", 6, 2, 2, 12.5, 30, 33.33, 33.33, 1.5, 5.0),
        ("ATL", DAY, None, 3, 1, 1, 12.5, 30, 33.33, 33.33, None, 5.0),
        ("XAA", DAY, None, 1, 0, 0, None, None, 0.0, 0.0, None, None),
    ]


def test_most_delayed_can_be_filled_by_single_flight(spark):
    flights = staged_flights(
        spark, [make_flight(f"X{i}", arr_delayed=float(i)) for i in range(30)]
    )
    weather = staged_weather(
        spark, [make_weather_report(fltcat="IFR")] * 3 + [make_weather_report()] * 25
    )
    actual = dashboards.most_delayed_from_staging(flights, weather).collect()
    assert (
        actual
        == dashboards.most_delayed(marts.flight_details(flights, weather)).collect()
    )
    assert [(row.flight_iata, row.weather_category) for row in actual] == [
        ("X29", "IFR")
    ] * 3 + [("X29", "VFR")] * 17


def test_congestion_counts_distinct_aircraft_and_averages_over_positions(spark):
    positions = [
        make_position("a", baro_altitude=1000.0),
        make_position("a", 60, baro_altitude=1000.0),
        make_position("a", 120, on_ground=True),
        make_position("b", baro_altitude=4000.0),
        make_position("c", on_ground=None, baro_altitude=10.0),
        make_position("late", date=day(1)),
        make_position("both", **EWR_JFK_OVERLAP_COORDINATES),
        make_position("elsewhere", latitude=0.0),
    ]
    mart = marts.airport_congestion(staged_positions(spark, positions))
    assert values(
        mart.drop("airport_name", "snapshot_date", "avg_airborne_velocity_ms")
    ) == [
        ("ATL", NOON, 1, 0, 1, 0, 9000.0),
        ("ATL", NOON, 3, 1, 2, 1, 2000.0),
        ("EWR", NOON, 1, 0, 1, 0, 9000.0),
        ("JFK", NOON, 1, 0, 1, 0, 9000.0),
    ]


def test_verdict_reports_failed_column_tests(spark):
    models = Models.from_raw(
        raw(spark, FLIGHTS, [make_flight(airline_iata=None)]),
        raw(spark, WEATHER, [make_weather_report(), make_weather_report(fltcat="vfr")]),
        raw(spark, POSITIONS, [make_position()]),
    )
    verdict = Verdict.of(run_column_tests(models.for_testing()))
    assert [failure[:4] for failure in verdict.failures] == [
        (marts.FLIGHT_DETAILS, "airline_iata", "not_null", 2),
        (marts.WEATHER_IMPACT, "flight_category", "accepted_values", 1),
        (marts.WEATHER_IMPACT, "weather_severity_rank", "not_null", 1),
    ]
    with pytest.raises(QualityGateError, match="airline_iata fails 2 rows"):
        verdict.enforce()

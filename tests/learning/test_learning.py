from collections import Counter
from datetime import datetime, time, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from skyledger.analytics.weather import with_weather_at_both_ends
from skyledger.learning import risk
from skyledger.learning.approaches import score_track_anomalies
from skyledger.learning.forecast import forecast_congestion
from skyledger.queries import inputs, predictions
from tests.support.compare import query_reference_sql
from tests.support.exact import area_under_roc
from tests.support.flying import Leg, simulate_flight
from tests.support.rows import (
    day,
    make_flight,
    make_weather_report,
    staged_flights,
    staged_positions,
    staged_weather,
    values,
)

CATEGORY_RANKS = {"VFR": -1, "MVFR": 1, "IFR": 2, "LIFR": 3}
LABELS = {
    predictions.late_arrival_model: "CASE flight_status WHEN 'landed' THEN arr_delay_minutes > 0 END",
    predictions.cancellation_model: "MAP {'cancelled': true, 'landed': false, 'active': false}[flight_status]",
}


@pytest.mark.parametrize("model", LABELS)
def test_holdout_auc_is_no_worse_than_weather_only_baseline(spark, data_dir, model):
    query = f"""SELECT flight_iata, dep_time_utc, {LABELS[model]}, arr_flight_category
                FROM stated WHERE flight_date >= DATE '{predictions.CUTOFF}'"""
    holdout_rows = query_reference_sql("dated_arrivals", data_dir, query)
    weather_rank = {row[:2]: CATEGORY_RANKS.get(row[3], 0) for row in holdout_rows}
    scored_rows = model(spark, data_dir).collect()
    assert Counter(row[:3] for row in scored_rows) == Counter(
        row[:3] for row in holdout_rows
    )
    assert all(0 <= probability <= 1 for *_, probability in scored_rows)
    labeled_rows = [row for row in scored_rows if row[2] is not None]
    labels = [row[2] for row in labeled_rows]
    minority_class_count = min(labels.count(True), labels.count(False))
    if minority_class_count:
        baseline_auc = area_under_roc(
            labels, [weather_rank[row[:2]] for row in labeled_rows]
        )
        sampling_noise = 0.02 + 0.7 / minority_class_count**0.5
        assert (
            area_under_roc(labels, [row[3] for row in labeled_rows])
            >= baseline_auc - sampling_noise
        )


def test_risk_model_learns_from_history_without_target_leakage(spark):
    rng, hours = Random(9), range(-96, 36)
    lifr_hours = {hour for hour in hours if rng.random() < 0.3}
    weather = [
        make_weather_report(
            observed=60 * hour, fltcat="LIFR" if hour in lifr_hours else "VFR"
        )
        for hour in hours
    ]
    flights = []
    for hour in hours:
        for airline, base_cancel_rate in {"X": 0.02, "Y": 0.02, "Z": 0.45}.items():
            status = (
                "cancelled"
                if rng.random() < base_cancel_rate + 0.5 * (hour in lifr_hours)
                else "landed"
            )
            flights.append(
                make_flight(
                    f"{airline}1",
                    60 * hour,
                    takes=30,
                    airline_iata=airline,
                    status=status,
                )
            )
    same_feature_flights = [
        make_flight("T1", 24 * 60, status="cancelled", arr_delayed=500.0),
        make_flight("T2", 24 * 60),
    ]
    incomplete_flight = make_flight(
        "U1", 24 * 60, airline_iata=None, arr_iata="XAA", dep_time=None, status=None
    )
    flights_df = with_weather_at_both_ends(
        staged_flights(spark, [*flights, *same_feature_flights, incomplete_flight]),
        staged_weather(spark, weather),
    )

    scored_rows = risk.predict_cancellation_risk(flights_df, cutoff=day(1)).collect()
    probabilities = {row.flight_iata: row.cancel_probability for row in scored_rows}
    assert len(scored_rows) == 3 * 24 + 3
    assert probabilities["T1"] == probabilities["T2"] and 0 < probabilities["U1"] < 1
    assert (
        area_under_roc(
            *zip(*[row[2:] for row in scored_rows if row.is_cancelled is not None])
        )
        > 0.8
    )


@pytest.mark.parametrize("model", LABELS)
def test_fit_converges_within_tolerance_or_raises(spark, data_dir, monkeypatch, model):
    fitted_models = []
    original_fit = LogisticRegression.fit
    monkeypatch.setattr(
        LogisticRegression,
        "fit",
        lambda *args: fitted_models.append(original_fit(*args)) or fitted_models[-1],
    )
    model(spark, data_dir)
    losses = fitted_models[0].summary.objectiveHistory
    assert (
        len(losses) < risk.ITERATION_LIMIT / 10
        and losses[-2] - losses[-1] < risk.TOLERANCE * losses[0]
    )
    monkeypatch.setattr(risk, "ITERATION_LIMIT", 5)
    with pytest.raises(RuntimeError, match="didn't settle"):
        model(spark, data_dir)


def test_forecast_beats_mean_baseline_without_lookahead(spark, data_dir):
    cutoff = datetime.combine(predictions.CUTOFF, time.min)
    positions_df = inputs.positions(spark, data_dir)
    forecast_df = forecast_congestion(positions_df, cutoff)
    rows = forecast_df.collect()
    assert {row.hour_window for row in rows} == {
        cutoff + timedelta(hours=hour) for hour in range(24)
    }
    counts = {
        (airport, hour): count
        for airport, hour, count, *_ in query_reference_sql(
            "stream_congestion", data_dir
        )
    }
    for airport, hour, actual, baseline, _ in rows:
        history = {
            start: count
            for (code, start), count in counts.items()
            if code == airport and start < cutoff
        }
        hours = (cutoff - min(history)) / timedelta(hours=1)
        assert (actual, baseline) == (
            counts.get((airport, hour), 0),
            pytest.approx(sum(history.values()) / hours),
        )
    assert sum(abs(row.forecast_aircraft - row.actual_aircraft) for row in rows) < sum(
        abs(row.baseline_aircraft - row.actual_aircraft) for row in rows
    )
    train_df = positions_df.filter(
        F.col("position_timestamp").cast("date") < predictions.CUTOFF
    )
    assert values(
        forecast_congestion(train_df, cutoff).drop("actual_aircraft")
    ) == values(forecast_df.drop("actual_aircraft"))


def test_flight_phase_clusters_converge_and_cover_all_airborne_positions(
    spark, data_dir
):
    query = """SELECT baro_altitude, velocity, vertical_rate, holding FROM stated
               WHERE NOT on_ground AND baro_altitude + velocity + vertical_rate IS NOT NULL"""
    rows = np.array(query_reference_sql("flagged_positions", data_dir, query))
    points, holding = rows[:, :3], rows[:, 3]
    phases = sorted(predictions.flight_phase_clusters(spark, data_dir).collect())
    centroids = np.array([phase[1:4] for phase in phases])
    stddevs = points.std(axis=0)
    assignments = np.linalg.norm(
        (points[:, None] - centroids) / stddevs, axis=2
    ).argmin(axis=1)
    assert [phase.cluster for phase in phases] == [0, 1, 2, 3, 4]
    for phase, centroid in zip(phases, centroids):
        cluster_mask = assignments == phase.cluster
        assert (phase.reports, phase.holding_reports) == (
            cluster_mask.sum(),
            holding[cluster_mask].sum(),
        )
        assert (
            np.linalg.norm((points[cluster_mask].mean(axis=0) - centroid) / stddevs)
            <= 0.05
        )


def test_flags_aborted_and_off_path_approaches_as_anomalies(spark):
    descent = Leg(4, vertical_rate=-5)
    climb = Leg(2, 90, vertical_rate=5)
    tracks = {
        **{f"usual {i}": {"legs": [Leg(5, vertical_rate=-5)]} for i in range(20)},
        "go_around": {"legs": [descent, climb, Leg(3, 60, vertical_rate=-5)]},
        "broken_off": {"legs": [descent, Leg(3, vertical_rate=8)]},
        "diversion": {
            "legs": [
                descent,
                Leg(3, vertical_rate=8),
                Leg(20),
                Leg(6, vertical_rate=-5),
            ]
        },
        "off_path": {
            "legs": [Leg(5, vertical_rate=-5)],
            "start": (34.0, -84.3),
            "heading": 200.0,
        },
        "departure": {"legs": [Leg(5, vertical_rate=10)]},
    }
    rows = [
        row
        for name, track in tracks.items()
        for row in simulate_flight(name, altitude=1500, speed=80, **track)
    ]
    findings = dict(
        values(
            score_track_anomalies(staged_positions(spark, rows)), "icao24", "finding"
        )
    )
    assert findings == {name: name.split()[0] for name in tracks if name != "departure"}


def test_next_descent_location_distinguishes_diversion_from_go_around(spark):
    holding_legs = [Leg(2, vertical_rate=-5), Leg(8, 90)]
    outbound_legs = [Leg(4, vertical_rate=8), Leg(20), Leg(14, vertical_rate=-5)]
    go_around_legs = [
        Leg(8, vertical_rate=-5),
        Leg(2, 90, vertical_rate=5),
        Leg(8, 45),
        Leg(3, vertical_rate=-5),
    ]
    departure = simulate_flight("takeoff", outbound_legs, 0, 80)
    tracks = {
        "diverted": simulate_flight("diverted", holding_legs + outbound_legs, 2600, 80),
        "gap": [
            row
            for minute, row in enumerate(
                simulate_flight("gap", go_around_legs, 2600, 80)
            )
            if not 10 <= minute < 18
        ],
        "neighbour": simulate_flight(
            "neighbour",
            [*holding_legs, Leg(7, vertical_rate=-5)],
            2600,
            80,
            start=(40.7, -74.0),
            heading=270.0,
        ),
        "takeoff": [departure[0] | {"vertical_rate": None}, *departure[1:]],
        "short": simulate_flight("short", holding_legs, 2600, 80)[:1],
    }
    actual = score_track_anomalies(
        staged_positions(spark, [row for track in tracks.values() for row in track]),
        deviations=9,
    )
    assert values(actual, "icao24", "finding", "lowest_altitude") == [
        ("diverted", "diversion", 2000),
        ("gap", "go_around", 200),
        ("gap", "usual", 200),
        ("neighbour", "usual", 200),
        ("neighbour", "usual", 2000),
        ("short", "usual", 2300),
    ]

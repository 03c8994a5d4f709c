"""Machine learning queries. Models are trained on the data before a cutoff or on the full dataset."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics.weather import with_weather_at_both_ends
from skyledger.learning import approaches, forecast, phases, risk
from skyledger.queries import inputs

CUTOFF = date(2024, 3, 1)


def late_arrival_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the late arrival probability for each flight on or after the cutoff."""
    return risk.predict_late_arrival_risk(
        _flights_with_weather(spark, data_dir), cutoff
    )


def cancellation_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the cancellation probability for each flight on or after the cutoff."""
    return risk.predict_cancellation_risk(
        _flights_with_weather(spark, data_dir), cutoff
    )


def congestion_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Forecast aircraft counts per monitored airport for the 24 hours starting at the cutoff."""
    return forecast.forecast_congestion(
        inputs.positions(spark, data_dir), datetime.combine(cutoff, time.min)
    )


def flight_phase_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster positions into five flight phases and report the share of each flagged by the holding rule."""
    return phases.cluster_flight_phases(inputs.positions(spark, data_dir))


def unusual_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score inbound tracks against each monitored airport's typical paths, and flag go-arounds and diversions."""
    return approaches.score_track_anomalies(inputs.positions(spark, data_dir))


def _flights_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_weather_at_both_ends(
        inputs.flights(spark, data_dir), inputs.weather(spark, data_dir)
    )

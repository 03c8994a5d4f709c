"""Wind conditions on final approach, which the flight category does not capture."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.analytics.weather import build_weather_timeline
from skyledger.functions.aviation import (
    is_monitored,
    is_on_final_approach,
    station_airport,
)
from skyledger.functions.casts import integer_number
from skyledger.plans.congestion import AIRPORT_HOUR, timed_airport_positions

# Maximum permitted landing tailwind for most airliners.
TAILWIND_LIMIT_KNOTS = 10


def compute_approach_winds(positions: DataFrame, weather: DataFrame) -> DataFrame:
    """Aggregate headwind and crosswind over final-approach positions per monitored airport and hour.

    Each position is as-of joined to a weather report, and the wind is resolved along the aircraft's track. Both
    components are null if no report matches or the wind is variable. A negative headwind is a tailwind.
    """
    monitored_weather = weather.filter(is_monitored(station_airport("icao_id")))
    wind_timeline = build_weather_timeline(
        monitored_weather, ["wind_speed_knots", "wind_dir"]
    )
    approach_positions = timed_airport_positions(positions).filter(
        is_on_final_approach() & F.col("true_track").isNotNull()
    )
    wind_angle = F.radians(integer_number("wind.wind_dir") - F.col("true_track"))
    wind_speed = F.col("wind.wind_speed_knots")
    wind_components = wind_timeline.attach(
        approach_positions, "airport_iata", "position_timestamp", "wind"
    ).withColumns(
        {
            "headwind": wind_speed * F.cos(wind_angle),
            "crosswind": F.abs(wind_speed * F.sin(wind_angle)),
        }
    )
    # Round so that floating-point error does not flag a tailwind that is exactly at the limit.
    exceeds_tailwind_limit = F.round("headwind", 6) < -TAILWIND_LIMIT_KNOTS
    return wind_components.groupBy(*AIRPORT_HOUR).agg(
        F.count("*").alias("reports"),
        F.count("headwind").alias("reports_with_wind"),
        F.avg("headwind").alias("avg_headwind_knots"),
        F.max("crosswind").alias("max_crosswind_knots"),
        F.count_if(exceeds_tailwind_limit).alias("tailwind_reports"),
    )

"""Aviation business rules shared across models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.airports import MONITORED_AIRPORTS, MONITORED_CODES
from skyledger.functions.columns import ColumnOrName, as_column, is_true
from skyledger.functions.times import HOUR

# Flight categories in order of increasing weather severity.
FLIGHT_CATEGORIES = ("VFR", "MVFR", "IFR", "LIFR")
INSTRUMENT_CATEGORIES = ("IFR", "LIFR")

# An airborne aircraft may be holding if its altitude and absolute vertical rate are below these thresholds.
HOLDING_CEILING_M = 3000
LEVEL_FLIGHT_RATE_MS = 2.0

# An aircraft descending below this altitude is assumed to be on final approach.
FINAL_APPROACH_M = 1000

# How long a weather report remains valid, unless a newer one supersedes it.
REPORT_VALID_SECONDS = 2 * HOUR


def severity_rank(category: ColumnOrName) -> Column:
    """Rank a flight category from 1 (VFR) to 4 (LIFR), returning null for any other value."""
    category = as_column(category)
    return F.coalesce(
        *[
            F.when(category == name, rank)
            for rank, name in enumerate(FLIGHT_CATEGORIES, start=1)
        ]
    )


def station_airport(station_id: ColumnOrName) -> Column:
    """Derive the airport code from a weather station ID by dropping the leading region letter."""
    return F.substr(as_column(station_id), F.lit(2))


def is_monitored(airport_code: ColumnOrName) -> Column:
    """Check whether the code exactly matches that of a monitored airport."""
    return as_column(airport_code).isin(*MONITORED_CODES)


def airport_name(airport_code: ColumnOrName) -> Column:
    """Look up the full name of a monitored airport."""
    airport_code = as_column(airport_code)
    return F.coalesce(
        *[
            F.when(airport_code == airport.iata, airport.name)
            for airport in MONITORED_AIRPORTS
        ]
    )


def may_be_holding() -> Column:
    """Check whether an aircraft is in level flight at low altitude. False if a measurement is missing."""
    is_low_altitude = F.col("baro_altitude") < HOLDING_CEILING_M
    is_level = F.abs("vertical_rate") < LEVEL_FLIGHT_RATE_MS
    return is_true(~F.col("on_ground") & is_low_altitude & is_level)


def is_on_final_approach() -> Column:
    """Check whether an airborne aircraft is descending below `FINAL_APPROACH_M`. Missing inputs can yield null."""
    is_descending = F.col("vertical_rate") <= -LEVEL_FLIGHT_RATE_MS
    return (
        ~F.col("on_ground")
        & (F.col("baro_altitude") < FINAL_APPROACH_M)
        & is_descending
    )


def is_cancelled() -> Column:
    return F.col("flight_status") == "cancelled"


def is_delayed() -> Column:
    """Check whether a flight has a positive arrival delay. Null if the delay is unknown."""
    return F.col("arr_delay_minutes") > 0

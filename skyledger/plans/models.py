"""The staging models for a single run and their downstream models."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from skyledger.plans import marts, pairing, staging
from skyledger.runtime.checkpoints import materialize

STG_FLIGHTS = "stg_flights"
STG_WEATHER = "stg_weather"
STG_POSITIONS = "stg_positions"
FLIGHTS_WITH_WEATHER = "int_flights_with_weather"


@dataclass(frozen=True)
class Models:
    """Staged flights, weather and positions. Flights are materialized so every model can read them cheaply."""

    flights: DataFrame
    weather: DataFrame
    positions: DataFrame

    @classmethod
    def from_raw(
        cls, raw_flights: DataFrame, raw_weather: DataFrame, raw_positions: DataFrame
    ) -> "Models":
        """Stage the raw feeds. Flights are deduplicated once here; the other two are projections and stay lazy."""
        flights = materialize(staging.flights(raw_flights))
        return cls(
            flights, staging.weather(raw_weather), staging.positions(raw_positions)
        )

    def staged(self) -> dict[str, DataFrame]:
        """Return the staging models keyed by name."""
        return {
            STG_FLIGHTS: self.flights,
            STG_WEATHER: self.weather,
            STG_POSITIONS: self.positions,
        }

    def mart(self, name: str) -> DataFrame:
        """Build one of `marts.MARTS` in its storage sort order."""
        if name == marts.AIRPORT_CONGESTION:
            return marts.airport_congestion(self.positions)
        if name == marts.AIRPORT_DELAYS:
            return marts.airport_delays(self.flights, self.weather)
        row_level_builders = {
            marts.FLIGHT_DETAILS: marts.flight_details,
            marts.WEATHER_IMPACT: marts.weather_impact,
        }
        return row_level_builders[name](self.flights, self.weather, stored=True)

    def for_testing(self) -> dict[str, DataFrame]:
        """Return the models to test before any is written. The row-level marts are pre-aggregated, not fully built."""
        return {
            **self.staged(),
            marts.AIRPORT_DELAYS: self.mart(marts.AIRPORT_DELAYS),
            marts.FLIGHT_DETAILS: pairing.counted_pairs(
                self.flights, self.weather, ["flight_date", "airline_iata"]
            ),
            marts.WEATHER_IMPACT: marts.counted_weather_impact(
                self.flights, self.weather
            ),
            marts.AIRPORT_CONGESTION: self.mart(marts.AIRPORT_CONGESTION),
        }

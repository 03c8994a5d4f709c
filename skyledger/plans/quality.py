"""Column tests for the staging models and marts, and the quality gate enforced before publishing."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from skyledger.functions.aviation import FLIGHT_CATEGORIES
from skyledger.plans import marts
from skyledger.plans.models import STG_FLIGHTS, STG_POSITIONS, STG_WEATHER
from skyledger.plans.pairing import count_where


@dataclass(frozen=True)
class ColumnTest:
    """A not-null test or, if `accepted` is given, an accepted-values test that allows nulls."""

    model: str
    column: str
    accepted: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return "accepted_values" if self.accepted else "not_null"

    def fails(self) -> Column:
        """Return a predicate that is true for rows that fail the test. It never evaluates to null."""
        value = F.col(self.column)
        return (
            value.isNotNull() & ~value.isin(*self.accepted)
            if self.accepted
            else value.isNull()
        )


def not_null(model: str, *columns: str) -> list[ColumnTest]:
    return [ColumnTest(model, column) for column in columns]


# All of these tests must pass before the marts are published.
COLUMN_TESTS = (
    *not_null(STG_POSITIONS, "icao24", "position_timestamp"),
    *not_null(STG_FLIGHTS, "flight_iata", "arr_iata", "dep_iata"),
    *not_null(STG_WEATHER, "icao_id", "obs_timestamp"),
    *not_null(
        marts.AIRPORT_DELAYS,
        "airport_iata",
        "flight_date",
        "total_flights",
        "cancellation_rate_pct",
    ),
    *not_null(marts.FLIGHT_DETAILS, "flight_date", "arr_iata", "airline_iata"),
    *not_null(
        marts.WEATHER_IMPACT, "airport_iata", "flight_category", "weather_severity_rank"
    ),
    ColumnTest(marts.WEATHER_IMPACT, "flight_category", accepted=FLIGHT_CATEGORIES),
    *not_null(
        marts.AIRPORT_CONGESTION, "airport_iata", "hour_window", "aircraft_count"
    ),
)


class QualityGateError(RuntimeError):
    """Raised when at least one column test fails."""


@dataclass(frozen=True)
class Verdict:
    """The failed tests of a run, as result rows from `run_column_tests`."""

    failures: tuple[Row, ...]

    @classmethod
    def of(cls, results: DataFrame) -> "Verdict":
        """Evaluate the tests and collect the failures."""
        return cls(tuple(sorted(results.filter(~F.col("passed")).collect())))

    @property
    def passed(self) -> bool:
        return not self.failures

    def failures_of(self, model: str) -> int:
        return sum(failure.model == model for failure in self.failures)

    def describe(self) -> str:
        messages = [
            f"{failure.test_name} on {failure.model}.{failure.column_name} fails {failure.failing_rows} rows"
            for failure in self.failures
        ]
        return "; ".join(messages) or "all tests passed"

    def enforce(self) -> None:
        """Raise `QualityGateError` if any test failed."""
        if not self.passed:
            raise QualityGateError(self.describe())


def run_column_tests(
    models: Mapping[str, DataFrame], tests: Sequence[ColumnTest] = COLUMN_TESTS
) -> DataFrame:
    """Return one row per test with its failing row count. All tests for a model share a single scan."""

    def run_model_tests(model: str) -> DataFrame:
        df = models[model]
        outcomes = [
            F.struct(
                F.lit(model).alias("model"),
                F.lit(test.column).alias("column_name"),
                F.lit(test.name).alias("test_name"),
                count_where(df, test.fails()).alias("failing_rows"),
            )
            for test in tests
            if test.model == model
        ]
        return df.agg(F.array(*outcomes).alias("outcomes")).select(F.inline("outcomes"))

    all_results = reduce(
        DataFrame.union,
        map(run_model_tests, dict.fromkeys(test.model for test in tests)),
    )
    return all_results.withColumn("passed", F.col("failing_rows") == 0)

"""Quarantine rows that would fail data quality tests and publish the marts from the valid rows."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.aviation import FLIGHT_CATEGORIES
from skyledger.jobs.build import write_marts
from skyledger.jobs.lakehouse import Lakehouse
from skyledger.jobs.publish import publish_marts
from skyledger.plans.models import STG_FLIGHTS, STG_POSITIONS, STG_WEATHER, Models
from skyledger.plans.quality import ColumnTest, Verdict, not_null, run_column_tests
from skyledger.runtime.concurrency import side_by_side
from skyledger.runtime.frames import create_summary_df
from skyledger.storage.folders import replace_folder

# A staged row that passes these checks cannot fail any column test, in staging or in a mart.
ADMISSION_TESTS = (
    *not_null(STG_FLIGHTS, "arr_iata", "dep_iata", "airline_iata", "flight_date"),
    *not_null(STG_WEATHER, "obs_timestamp"),
    ColumnTest(STG_WEATHER, "flight_category", accepted=FLIGHT_CATEGORIES),
    *not_null(STG_POSITIONS, "position_timestamp"),
)


def split(model: str, df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a staging model into valid and invalid rows. Invalid rows list their failed checks in `reasons`."""
    violations: dict[str, Column] = {
        f"{test.column}:{test.name}": test.fails()
        for test in ADMISSION_TESTS
        if test.model == model
    }
    is_invalid = reduce(operator.or_, violations.values())
    reasons = F.array_compact(
        F.array(
            *[F.when(condition, reason) for reason, condition in violations.items()]
        )
    )
    return df.filter(~is_invalid), df.filter(is_invalid).withColumn("reasons", reasons)


def quarantine_and_publish(lake: Lakehouse, models: Models) -> DataFrame:
    """Write invalid rows to the quarantine folder, then build, test and publish the marts from the valid rows."""
    splits = {model: split(model, df) for model, df in models.staged().items()}

    def quarantine_rows(model: str) -> tuple[int, int]:
        valid_df, invalid_df = splits[model]
        quarantined_df = replace_folder(
            invalid_df.hint("rebalance"), f"{lake.quarantine_root}/{model}"
        )
        return valid_df.count(), quarantined_df.count()

    summary_rows = [
        (model, *counts)
        for model, counts in side_by_side(lake.spark, quarantine_rows, splits).items()
    ]
    valid_models = Models(*(valid_df for valid_df, _ in splits.values()))
    Verdict.of(
        run_column_tests(
            {**valid_models.staged(), **write_marts(valid_models, lake.mart_root)}
        )
    ).enforce()
    summary_rows += [
        (mart, counts.table_rows, 0) for mart, counts in publish_marts(lake).items()
    ]
    return create_summary_df(
        lake.spark,
        "dataset string, kept_rows bigint, quarantined_rows bigint",
        summary_rows,
    )

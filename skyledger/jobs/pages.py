"""Write the datasets used by the dashboard pages and their charts."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from skyledger.jobs.lakehouse import Lakehouse
from skyledger.plans import charts, dashboards, marts
from skyledger.runtime.concurrency import side_by_side
from skyledger.runtime.frames import create_summary_df
from skyledger.storage.folders import replace_folder


class PageDataset(NamedTuple):
    """A dashboard dataset definition: its name, page, source mart and transformation."""

    name: str
    page: str
    mart: str
    derive: Callable[[DataFrame], DataFrame]


PAGE_DATASETS = (
    PageDataset(
        "dash_airport_delays", "index", marts.AIRPORT_DELAYS, dashboards.airport_delays
    ),
    PageDataset(
        "dash_flight_details",
        "flights",
        marts.FLIGHT_DETAILS,
        dashboards.flight_details,
    ),
    PageDataset(
        "dash_most_delayed", "flights", marts.FLIGHT_DETAILS, dashboards.most_delayed
    ),
    PageDataset(
        "dash_airline_delays",
        "flights",
        marts.FLIGHT_DETAILS,
        dashboards.airline_delays,
    ),
    PageDataset(
        "dash_weather_impact",
        "weather",
        marts.WEATHER_IMPACT,
        dashboards.weather_impact,
    ),
    PageDataset(
        "dash_congestion", "congestion", marts.AIRPORT_CONGESTION, dashboards.congestion
    ),
    PageDataset(
        "dash_holding", "congestion", marts.AIRPORT_CONGESTION, dashboards.holding
    ),
)

CHART_DATASETS = (
    PageDataset(
        "chart_airport_summary", "index", marts.AIRPORT_DELAYS, charts.airport_summary
    ),
    PageDataset("chart_totals", "index", marts.AIRPORT_DELAYS, charts.totals),
    PageDataset(
        "chart_delay_by_category",
        "weather",
        marts.WEATHER_IMPACT,
        charts.delay_by_category,
    ),
    PageDataset(
        "chart_severity_by_airport",
        "weather",
        marts.WEATHER_IMPACT,
        charts.severity_by_airport,
    ),
    PageDataset(
        "chart_aircraft_by_airport",
        "congestion",
        marts.AIRPORT_CONGESTION,
        charts.aircraft_by_airport,
    ),
    PageDataset(
        "chart_congestion_series",
        "congestion",
        marts.AIRPORT_CONGESTION,
        charts.congestion_series,
    ),
)


def refresh_dashboards(
    lake: Lakehouse, datasets: Sequence[PageDataset] = PAGE_DATASETS
) -> DataFrame:
    """Rebuild the datasets from the published tables and return the row count read back from each."""

    def refresh_dataset(dataset: PageDataset) -> int:
        df = dataset.derive(lake.spark.table(lake.table_name(dataset.mart)))
        return replace_folder(df, f"{lake.dashboard_root}/{dataset.name}").count()

    row_counts = side_by_side(lake.spark, refresh_dataset, datasets)
    summary_rows = [
        (dataset.name, dataset.page, count) for dataset, count in row_counts.items()
    ]
    return create_summary_df(
        lake.spark, "dataset string, page string, row_count bigint", summary_rows
    )

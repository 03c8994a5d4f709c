"""Cluster positions into flight phases by altitude, speed and vertical rate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.aviation import may_be_holding
from skyledger.operators.kmeans import kmeans
from skyledger.runtime.frames import create_summary_df

NUM_PHASES = 5

_MEASURES = ("baro_altitude", "velocity", "vertical_rate")
_SCHEMA = (
    "cluster int, center_altitude double, center_velocity double, center_vertical_rate double, "
    "reports bigint, holding_reports bigint"
)


def cluster_flight_phases(
    positions: DataFrame, num_phases: int = NUM_PHASES
) -> DataFrame:
    """Return k-means clusters of airborne positions by ascending altitude, with counts of holding rule matches."""
    airborne_df = positions.filter(~F.col("on_ground")).dropna(subset=_MEASURES)
    clusters = kmeans(
        airborne_df, _MEASURES, num_phases, {"holding": F.count_if(may_be_holding())}
    )
    summary_rows = [
        (i, *cluster.centre, cluster.rows, cluster.metrics["holding"])
        for i, cluster in enumerate(clusters)
    ]
    return create_summary_df(positions.sparkSession, _SCHEMA, summary_rows)

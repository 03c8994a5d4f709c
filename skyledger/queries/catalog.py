"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyledger.queries import (
    airspace,
    conditions,
    feeds,
    pages,
    predictions,
    punctuality,
    streams,
    upkeep,
    warehouse,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in (
        feeds,
        warehouse,
        pages,
        upkeep,
        punctuality,
        conditions,
        airspace,
        streams,
        predictions,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}

"""Storage layout for a deployment."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from skyledger.storage.raw_store import RawStore

DEFAULT_DATABASE = "skyledger"


@dataclass(frozen=True)
class Lakehouse:
    """Standard paths under a local or remote root, and the catalog database for the published marts."""

    spark: SparkSession
    root: str
    database: str = DEFAULT_DATABASE

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def raw(self) -> RawStore:
        return RawStore(self.spark, self.path("raw"))

    @property
    def mart_root(self) -> str:
        return self.path("marts")

    @property
    def test_results(self) -> str:
        return self.path("test_results")

    @property
    def table_root(self) -> str:
        return self.path("tables")

    @property
    def dashboard_root(self) -> str:
        return self.path("dashboards")

    @property
    def quarantine_root(self) -> str:
        return self.path("quarantine")

    def table_name(self, mart: str) -> str:
        return f"{self.database}.{mart}"

"""Checkpointing of intermediate results to the shared directory configured in `spark.checkpoint.dir`.

Data stored there survives executor loss, so a failed executor never forces a job to recompute from scratch.
"""

import atexit
import tempfile
import threading
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.columns import alias_columns, zero_if_null
from skyledger.runtime.files import literal_path
from skyledger.runtime.sizing import broadcast_if_small, row_bytes

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors. `spark.checkpoint.dir` is optional only in local mode."""
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            sc.setCheckpointDir(configured_dir or _local_scratch_folder())
    return configured_dir or sc.getCheckpointDir()


def _local_scratch_folder() -> str:
    """Create a temporary directory that is removed on process exit."""
    temp_dir = tempfile.TemporaryDirectory(
        prefix="skyledger-", ignore_cleanup_errors=True, delete=False
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame and truncate its lineage, for plans that reuse it or iterate on it."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize a DataFrame as Parquet, so the planner has accurate size statistics.

    A checkpoint from `materialize` inherits its plan's size estimate. Joins multiply estimates, so in an iterative
    self-join the number of digits in the estimate grows exponentially until planning stalls.
    """
    path = new_folder(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(literal_path(path))


@dataclass(frozen=True)
class MaterializedFrame:
    """A materialized DataFrame and the statistics collected while writing it."""

    rows: DataFrame
    count: int
    size_bytes: int
    metrics: dict[str, Any]

    def join_side(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if its measured size allows, otherwise a sort-merge hint."""
        return broadcast_if_small(self.rows, self.size_bytes)


def materialize_with_stats(df: DataFrame, **metrics: Column) -> MaterializedFrame:
    """Materialize a DataFrame and collect its row count, size and any extra metrics in the same pass."""
    observation = Observation()
    metric_exprs = {
        "_count": F.count("*"),
        "_bytes": zero_if_null(F.sum(row_bytes(df))),
        **metrics,
    }
    materialized_df = materialize(df.observe(observation, *alias_columns(metric_exprs)))
    stats = observation.get
    return MaterializedFrame(
        materialized_df,
        stats["_count"],
        stats["_bytes"],
        {name: stats[name] for name in metrics},
    )

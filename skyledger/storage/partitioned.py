"""Partitioned tables with atomic, idempotent updates that rewrite only the affected partitions."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.runtime.checkpoints import materialize_with_stats
from skyledger.runtime.files import Location, literal_path
from skyledger.runtime.frames import create_empty_df
from skyledger.storage.folders import BlueGreenFolder

# The partition key column. Values may contain only letters, digits and hyphens.
PARTITION_COLUMN = "part"


class PartitionedTable:
    """A table with two slots per partition, `<path>/slot=NAME.0` and `slot=NAME.1`, and an index of the active ones.

    An update writes to the inactive slots and then swaps the index, so it is atomic for readers and an interrupted
    write leaves the table unchanged. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._indexes = BlueGreenFolder(spark, f"{self.path}/_index")

    def parts(self) -> list[str]:
        return sorted(self._index()["slots"])

    def read(
        self, schema: StructType | str, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        """Read the given partitions, or all by default. Pruned partitions incur no file listing."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        slots = self._index()["slots"]
        selected_partitions = sorted(
            slots if partitions is None else slots.keys() & set(partitions)
        )
        if not selected_partitions:
            return create_empty_df(self.spark, schema)
        paths = [
            literal_path(f"{self.path}/slot={part}.{slots[part]}")
            for part in selected_partitions
        ]
        return self.spark.read.schema(schema).parquet(*paths)

    def merge(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        change_id: str | None = None,
        mark_stored: str | None = None,
    ) -> list[str]:
        """Merge `updates` into the table and return the affected partitions.

        `merge_fn` takes the union of the updates and those partitions' stored rows, and returns their new contents.
        To distinguish the two, set `mark_stored` to the name of a flag column to add, which is true for stored rows.
        """
        partitions = []
        if self.parts():
            materialized = materialize_with_stats(
                updates, parts=F.collect_set(PARTITION_COLUMN)
            )
            updates = materialized.rows
            partitions = materialized.metrics["parts"]
        stored = self.read(updates.schema, partitions)
        if mark_stored:
            stored = stored.withColumn(mark_stored, F.lit(True))
            updates = updates.withColumn(mark_stored, F.lit(False))
        return self.replace(
            merge_fn(stored.unionByName(updates)), partitions, change_id
        )

    def replace(
        self, df: DataFrame, partitions: Iterable[str], change_id: str | None = None
    ) -> list[str]:
        """Overwrite `partitions` and any other partition present in `df`, which may be derived from this table.

        A write with the same `change_id` as the last one is skipped as a replay. Returns the affected partitions.
        """
        index = self._index()
        if change_id is not None and change_id == index["change_id"]:
            return index["changed"]
        slot_zero_partitions = " ".join(
            part for part, slot in index["slots"].items() if slot == 0
        )
        inactive_slot = F.array_contains(
            F.split(F.lit(slot_zero_partitions), " "), F.col(PARTITION_COLUMN)
        ).cast("int")
        observation = Observation()
        output_df = df.hint("rebalance", PARTITION_COLUMN).withColumn(
            "slot", F.concat_ws(".", PARTITION_COLUMN, inactive_slot)
        )
        writer = output_df.observe(
            observation, F.collect_set(PARTITION_COLUMN).alias("parts")
        ).write.partitionBy("slot")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )

        written_slots = {
            part: int(index["slots"].get(part) == 0)
            for part in observation.get["parts"]
        }
        changed_partitions = {*partitions, *written_slots}
        slots = {
            part: slot
            for part, slot in index["slots"].items()
            if part not in changed_partitions
        } | written_slots
        with self._indexes.next_version() as path:
            index_json = json.dumps(
                {
                    "slots": slots,
                    "change_id": change_id,
                    "changed": sorted(changed_partitions),
                }
            )
            Location(self.spark, path).write_text(index_json, overwrite=True)
        return sorted(changed_partitions)

    def _index(self) -> dict:
        path = self._indexes.current_path()
        return (
            json.loads(Location(self.spark, path).read_text())
            if path
            else {"slots": {}, "change_id": None}
        )

"""Date-partitioned Parquet tables, updated a few partitions at a time.

Partitions remain plain Parquet that any engine can read. One job may append while another swaps files, but partition
rewrites require a single writer.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from datetime import date
from typing import Self, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger.runtime.checkpoints import materialize_with_stats
from skyledger.runtime.concurrency import side_by_side
from skyledger.runtime.files import Location
from skyledger.runtime.frames import create_empty_df
from skyledger.sources.layouts import strict_reader
from skyledger.storage.folders import IncompleteFolderError

Result = TypeVar("Result")


class DatePartitionedTable:
    """A table partitioned as `<path>/<day_column>=YYYY-MM-DD`. The partition column is never null."""

    def __init__(self, spark: SparkSession, path: str, day_column: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.day_column = day_column

    def day_path(self, day: date) -> str:
        return f"{self.path}/{self.day_column}={day.isoformat()}"

    def days(self) -> list[date]:
        """List the partition dates, oldest first."""
        prefix = f"{self.day_column}="
        names = Location(self.spark, self.path).names()
        return [
            date.fromisoformat(name.removeprefix(prefix))
            for name in names
            if name.startswith(prefix)
        ]

    def size_bytes(self, day: date) -> int:
        """Return the total size of a partition's files, or 0 if it has none."""
        return Location(self.spark, self.day_path(day)).size_bytes()

    def days_of(self, df: DataFrame) -> list[date]:
        """Return the distinct partition dates in `df`. The collect is bounded to one row per calendar day."""
        return sorted(day for (day,) in df.select(self.day_column).distinct().collect())

    def read(
        self, schema: StructType | str, days: Iterable[date] | None = None
    ) -> DataFrame:
        """Read the partitions for `days`, or all partitions by default. Other partitions are never listed."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return self.between_changes(
            lambda: self._scan(
                schema, self.days() if days is None else self._stored(days)
            )
        )

    def between_changes(
        self, read_fn: Callable[[], Result], as_writer: bool = False
    ) -> Result:
        """Return the result of `read_fn`, retrying if it overlapped with a concurrent change.

        Writers recover a pending change first; readers raise `IncompleteFolderError` instead.
        """
        while True:
            if as_writer:
                self.recover()
            changes_before = pending, _ = self._changes()
            if pending and not as_writer:
                raise IncompleteFolderError(
                    f"{self.path} is being rewritten; wait for that job or run it again"
                )
            try:
                result = read_fn()
            except Exception:
                if not pending and self._changes() == changes_before:
                    raise
            else:
                if not pending and self._changes() == changes_before:
                    return result

    def append(self, df: DataFrame) -> None:
        """Append `df`. Each task writes one file per date, so rows sharing a task and date become visible together."""
        self.recover()
        options = {
            "maxRecordsPerFile": 0,
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
            # Use a unique attempt ID: Hadoop commits all finished tasks under it, including those of a killed job.
            "mapreduce.job.application.attempt.id": 1
            + uuid.uuid4().int % 1_000_000_000,
        }
        df.write.mode("append").options(**options).partitionBy(self.day_column).parquet(
            self.path
        )

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance `df` by date to avoid writing many small files after a shuffle. Large partitions are split."""
        return df.hint("rebalance", self.day_column)

    def unseen(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return the rows whose key isn't in their partition yet. Appending only these makes retries idempotent."""
        self.recover()
        if not self._exists():
            return df
        join_keys = [*key_cols, self.day_column]
        days = self._stored(self.days_of(df))
        schema = df.select(*join_keys).schema
        existing_keys_df = self.between_changes(
            lambda: materialize_with_stats(self._scan(schema, days).distinct()),
            as_writer=True,
        ).join_side()
        return df.join(
            existing_keys_df,
            [df[name].eqNullSafe(existing_keys_df[name]) for name in join_keys],
            "left_anti",
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`. Use only for data that can be recomputed after a partial write."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(self.day_column).parquet(self.path)

    def rewrite(
        self, df: DataFrame, days: Iterable[date], change_id: str | None = None
    ) -> None:
        """Replace the partitions for `days` and any others in `df`. An already applied `change_id` is skipped."""
        change_id = change_id or uuid.uuid4().hex
        if not self.has_applied(change_id):
            with self.rewriting(days, df.schema, change_id) as staging_table:
                staging_table.append(self.gathered(df))

    @contextmanager
    def rewriting(
        self, days: Iterable[date], schema: StructType, change_id: str | None = None
    ) -> Iterator[Self]:
        """Yield an empty staging table. On success, swap in its partitions and truncate the rest of `days`.

        A manifest in `_pending` is the commit point: a failure before it leaves this table untouched, and after it the
        next writer completes the change.
        """
        self.recover()
        with Location(
            self.spark, f"{self.path}/_staging"
        ).staging_folder() as staging_dir:
            staging_table = DatePartitionedTable(
                self.spark, staging_dir.path, self.day_column
            )
            yield staging_table
            staged_days = set(staging_table.days())
            manifest = {
                "schema": schema.jsonValue(),
                "emptied": list(map(str, self._stored(set(days) - staged_days))),
            }
            self._commit(staging_dir, manifest, change_id or staging_dir.name)

    @contextmanager
    def exchanging(
        self,
        old_files: Mapping[date, Sequence[str]],
        commit_lock: AbstractContextManager = nullcontext(),
    ) -> Iterator[Self]:
        """Yield an empty staging table. On success, its files replace `old_files`, leaving other files untouched.

        Replaced files are archived under `_replaced`. The change is committed like a rewrite, holding `commit_lock`.
        """
        with Location(
            self.spark, f"{self.path}/_staging"
        ).staging_folder() as staging_dir:
            yield DatePartitionedTable(self.spark, staging_dir.path, self.day_column)
            with commit_lock:
                self._commit(
                    staging_dir,
                    {
                        "replaced": {
                            str(day): list(names) for day, names in old_files.items()
                        }
                    },
                    staging_dir.name,
                )

    def recover(self) -> None:
        """Roll forward any committed but unapplied changes. Every writer calls this first."""
        for change_id in self._pending():
            pending_file = self._note("_pending", change_id)
            applied_file = self._note("_applied", change_id)
            try:
                manifest = json.loads(pending_file.read_text())
                (self._exchange if "replaced" in manifest else self._apply)(manifest)
            except Exception:
                # A concurrent job may have finished applying the same file swap first.
                if not applied_file.exists():
                    raise
            pending_file.ensure_moved_to(applied_file)

    def has_applied(self, change_id: str) -> bool:
        """Recover any pending changes, then return whether `change_id` has been applied."""
        self.recover()
        return self._note("_applied", change_id).exists()

    def _commit(self, staging_dir: Location, manifest: dict, change_id: str) -> None:
        temp_file = staging_dir / "_note"
        temp_file.write_text(json.dumps({"staged": staging_dir.name, **manifest}))
        temp_file.move_to(self._note("_pending", change_id))
        self.recover()

    def _exists(self) -> bool:
        return Location(self.spark, self.path).exists()

    def _stored(self, days: Iterable[date]) -> list[date]:
        """Return the `days` that have a partition. Checking each one keeps batch cost independent of table history."""
        return [
            day
            for day in sorted(set(days))
            if Location(self.spark, self.day_path(day)).exists()
        ]

    def _pending(self) -> list[str]:
        change_ids = Location(self.spark, f"{self.path}/_pending").data_names()
        return [
            change_id
            for change_id in change_ids
            if not self._note("_applied", change_id).exists()
        ]

    def _changes(self) -> tuple[list[str], list[str]]:
        """Return the pending and applied change IDs."""
        return (
            self._pending(),
            Location(self.spark, f"{self.path}/_applied").data_names(),
        )

    def _note(self, state: str, change_id: str) -> Location:
        return Location(self.spark, f"{self.path}/{state}/{change_id}")

    def _apply(self, manifest: dict) -> None:
        """Publish staged partitions to the table. Safe to retry after a failure at any point."""
        schema = StructType.fromJson(manifest["schema"])
        staging_table = DatePartitionedTable(
            self.spark, f"{self.path}/_staging/{manifest['staged']}", self.day_column
        )

        def publish_partition(day: date) -> None:
            source = Location(self.spark, staging_table.day_path(day))
            target = Location(self.spark, self.day_path(day))
            if source.renames_atomically() and not target.exists():
                source.move_to(target)
            else:
                self.overwrite(
                    staging_table._scan(schema, [day]).coalesce(len(source.names()))
                )

        side_by_side(self.spark, publish_partition, staging_table.days())
        for day in map(date.fromisoformat, manifest["emptied"]):
            create_empty_df(self.spark, schema).drop(self.day_column).write.mode(
                "overwrite"
            ).parquet(self.day_path(day))

    def _exchange(self, manifest: dict) -> None:
        """Publish staged files and archive the ones they replace. Idempotent and safe to run concurrently."""
        staging_table = DatePartitionedTable(
            self.spark, f"{self.path}/_staging/{manifest['staged']}", self.day_column
        )
        archive_table = DatePartitionedTable(
            self.spark, f"{self.path}/_replaced/{uuid.uuid4().hex}", self.day_column
        )
        for day, replaced_names in manifest["replaced"].items():
            staging_dir, target_dir, archive_dir = (
                Location(self.spark, table.day_path(date.fromisoformat(day)))
                for table in (staging_table, self, archive_table)
            )
            for name in staging_dir.data_names():
                (staging_dir / name).ensure_moved_to(target_dir / name)
            side_by_side(
                self.spark,
                lambda name: (target_dir / name).ensure_moved_to(archive_dir / name),
                replaced_names,
            )

    def _scan(self, schema: StructType, days: Sequence[date]) -> DataFrame:
        if not days:
            return create_empty_df(self.spark, schema)
        reader = strict_reader(self.spark).schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self.day_path, days)).select(*schema.names)

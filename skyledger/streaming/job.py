"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skyledger.runtime.checkpoints import shared_folder
from skyledger.sources.feeds import Feed
from skyledger.sources.streams import FileStream


class StreamingJob(ABC):
    """A streaming query and the tables it maintains under one root directory.

    The checkpoint is stored there too, because the tables and the stream offsets must stay consistent.
    Spark replays an uncommitted batch on restart, so `apply` must be idempotent.
    """

    # The input feeds, in the order that `prepare` takes their raw rows.
    feeds: tuple[Feed, ...] = ()

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply stateless transformations. Filters and projections made here are pushed down to the scan."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one prepared micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's stored output."""

    def start(
        self, *streams: FileStream | DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start with trigger interval `every`, such as '1 minute'. If omitted, process the available data and stop.

        The inputs must be either all file streams, or all streaming DataFrames of raw rows from any other source.
        """
        shared_folder(self.spark)
        if isinstance(streams[0], FileStream):
            writer = self._over_files(*streams)
        else:
            writer = self.prepare(*streams).writeStream.foreachBatch(self.apply)
        writer_with_trigger = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer_with_trigger.option(
            "checkpointLocation", f"{self.root}/checkpoint"
        ).start()

    def drain(self, *streams: FileStream | DataFrame) -> Self:
        """Process everything that has arrived since the last run."""
        self.start(*streams).awaitTermination()
        return self

    def _over_files(self, *streams: FileStream) -> DataStreamWriter:
        def process_batch(files_df: DataFrame, batch_id: int) -> None:
            files = files_df.collect()
            raw_dfs = [
                stream.read([path for path, stream_index in files if stream_index == i])
                for i, stream in enumerate(streams)
            ]
            self.apply(self.prepare(*raw_dfs), batch_id)

        path_streams = [
            stream.arrivals().withColumn("stream", F.lit(i))
            for i, stream in enumerate(streams)
        ]
        return reduce(DataFrame.union, path_streams).writeStream.foreachBatch(
            process_batch
        )

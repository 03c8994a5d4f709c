"""Streaming ingestion of saved API responses."""

from pyspark.sql import DataFrame

from skyledger.jobs.landing import Landed, land
from skyledger.sources.feeds import Feed
from skyledger.storage.raw_store import RawStore
from skyledger.streaming.job import StreamingJob


class StreamingIngestion(StreamingJob):
    """Append a stream of payloads to the raw store, deduplicating by payload ID.

    Reuses batch ingestion instead of Spark's file sink, whose metadata log would hide from readers any file that a
    batch run or compaction adds to the same directory. `landed` accumulates counts across this instance's batches.
    """

    def __init__(self, store: RawStore, feed: Feed, root: str):
        super().__init__(store.spark, root)
        self._store = store
        self._feed = feed
        self.landed = Landed(payloads=0, unusable=0, rows=0)

    def prepare(self, payloads: DataFrame) -> DataFrame:
        return payloads

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.landed += land(self._store, self._feed, batch_df)

    def read(self) -> DataFrame:
        return self._store.read(self._feed)
